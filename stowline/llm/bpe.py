"""Byte-level BPE tokenization from a ranks file, producing the same token ids as tiktoken.

Encoding runs in three steps within one task, with no shuffle. Texts are split into words and indexed. Spark's
higher-order functions then apply the ranked merges to the bytes of each word the task has not seen yet,
looking up ranks in a literal map. Finally, each text's word indices are expanded to token ids.
"""

import base64
import heapq
import json
import zlib
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from stowline.llm.batches import (
    list_lengths,
    build_list_array,
    null_to_empty,
    chunk_by_size,
    chunk_texts,
)
from stowline.llm.tokenizing import read_vocabulary
from stowline.llm.words import MAX_CACHED_WORDS, WordIndexer, WordTokenCache

# Pre-tokenization pattern for GPT-2's vocabulary and those derived from it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Encoding runs two Python workers per task. With Spark's default, each holds two copies of batches of up to 64 MB.
PREFERRED_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# During the fold, each pair of adjacent tokens is bit-packed into a long: the merge rank, then one byte each for
# the pair's start, end and split offsets. The smallest long is therefore the next merge to apply.
_LONGEST_FOLDED_WORD = 255
_RANK, _START, _END, _CUT = 24, 16, 8, 0
_NO_MERGE = 2**31 - 1

# Matches a character with no category in Arrow's Unicode tables, the oldest among the libraries used here.
_UNKNOWN_CATEGORY_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\pC]"

_WORDS_PER_CHUNK = 400_000

Ranks = Mapping[bytes, int]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read ranks from a .tiktoken file. Each line holds a base64-encoded token and its rank, which is also its id."""
    lines = [
        line.split() for line in read_vocabulary(path).splitlines() if line.strip()
    ]
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    remembered_words: int = MAX_CACHED_WORDS,
) -> DataFrame:
    """Tokenize each row's text and return its `doc_id` and token `ids`.

    Each match of `pattern`, which must have no capture groups, is encoded separately. There are no special tokens.
    Null or empty texts produce no ids, and texts are never truncated. Rank ties go to the leftmost merge.
    Rows are encoded independently, so null and duplicate ids pass through and empty input gives empty output.
    Other columns are ignored.
    """
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) >= _NO_MERGE
    ):
        raise ValueError(
            f"The ranks must cover all 256 single bytes and be below {_NO_MERGE}"
        )
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(dict(ranks))
    indexed = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    ).mapInArrow(
        lambda batches: _index_words(
            batches, pattern, lambda: broadcast_ranks.value, remembered_words
        ),
        "doc_id long, words array<int>, first_new int, new array<binary>",
    )
    encoded_words = _with_rank_map(
        ranks,
        lambda get_rank: F.transform("new", lambda word: _encode_word(word, get_rank)),
    )
    return indexed.withColumn("new", encoded_words).mapInArrow(
        _expand_to_token_ids, "doc_id long, ids array<int>"
    )


def decode(ids: Column | str, ranks: Ranks) -> Column:
    """Decode an array of token ids to bytes. Null or unknown ids become U+FFFD, and a null array returns null."""
    by_id = {rank: base64.b64encode(token).decode() for token, rank in ranks.items()}
    tokens = F.from_json(
        F.lit(json.dumps([by_id.get(rank) for rank in range(max(by_id) + 1)])),
        "array<binary>",
    )
    # Casts between binary and string preserve the bytes, and joining strings takes linear time, unlike a fold.
    strings = tokens.cast("array<string>")
    return F.array_join(
        F.transform(ids, lambda token_id: F.get(strings, token_id)), "", "�"
    ).cast("binary")


def _with_rank_map(
    ranks: Ranks, body: Callable[[Callable[[Column], Column]], Column]
) -> Column:
    """Call `body` with a function that looks up a token's rank in a single shared literal.

    The literal maps hex-encoded tokens to ranks. It is bucketed by CRC because Spark's map lookup is a linear scan.
    """
    buckets: list[dict[str, int]] = [{} for _ in ranks]
    for token, rank in ranks.items():
        buckets[zlib.crc32(token) % len(buckets)][token.hex().upper()] = rank
    literal = F.from_json(
        F.lit(json.dumps([bucket or None for bucket in buckets])),
        "array<map<string,int>>",
    )
    return _let(
        literal,
        lambda maps: body(
            lambda token: maps[F.crc32(token) % len(buckets)][F.hex(token)]
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it.

    Aggregating over an empty array avoids allocating an array and re-deriving the body's type on every evaluation.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def _encode_word(word: Column, get_rank: Callable[[Column], Column]) -> Column:
    """Encode a word of at most `_LONGEST_FOLDED_WORD` bytes to ids. `get_rank` returns a token's rank, or null."""

    def get_span_rank(start: Column, end: Column) -> Column:
        return _let(F.substring(word, start + 1, end - start), get_rank)

    def pack_pair(start: Column, split: Column, end: Column) -> Column:
        merge_rank = F.coalesce(get_span_rank(start, end), F.lit(_NO_MERGE)).cast(
            "long"
        )
        return F.shiftleft(merge_rank, _RANK) + (
            F.shiftleft(start, _START) + F.shiftleft(end, _END) + split
        )

    def unpack(pair: Column, shift: int) -> Column:
        return (
            (F.shiftright(pair, shift) if shift else pair)
            .bitwiseAND(_LONGEST_FOLDED_WORD)
            .cast("int")
        )

    def apply_merge(pairs: Column, best: Column, start: Column, end: Column) -> Column:
        def update_pair(pair: Column) -> Column:
            split = unpack(pair, _CUT)
            left = pack_pair(unpack(pair, _START), start, end)
            right = pack_pair(start, end, unpack(pair, _END))
            return (
                F.when(split == start, left).when(split == end, right).otherwise(pair)
            )

        return F.transform(F.filter(pairs, lambda pair: pair != best), update_pair)

    def merge_best_pair(pairs: Column, _: Column) -> Column:
        def try_merge(best: Column) -> Column:
            start = unpack(best, _START)
            end = unpack(best, _END)
            merged = _let(
                start,
                lambda start: _let(
                    end, lambda end: apply_merge(pairs, best, start, end)
                ),
            )
            return F.when(best < _NO_MERGE << _RANK, merged).otherwise(pairs)

        return _let(F.array_min(pairs), try_merge)

    def to_token_ids(pairs: Column) -> Column:
        left_ids = F.transform(
            pairs, lambda pair: get_span_rank(unpack(pair, _START), unpack(pair, _CUT))
        )
        return F.array_append(
            left_ids, get_span_rank(unpack(F.element_at(pairs, -1), _CUT), size)
        )

    size = F.octet_length(word)
    byte_pairs = F.transform(
        F.array_repeat(F.lit(0), size - 1), lambda _, i: pack_pair(i, i + 1, i + 2)
    )
    token_ids = F.aggregate(
        F.array_repeat(F.lit(0), size - 2), byte_pairs, merge_best_pair, to_token_ids
    )
    return F.when(F.isnull(get_rank(word)), token_ids).otherwise(
        F.array(get_rank(word))
    )


def _index_words(
    batches: Iterator[pa.RecordBatch],
    pattern: str,
    get_ranks: Callable[[], Ranks],
    remembered_words: int,
) -> Iterator[pa.RecordBatch]:
    """Convert texts to word indices. Each chunk's first row also holds its `new` words and their starting index."""
    splitter = regex.compile(pattern)
    indexer = WordIndexer(remembered_words)
    # `regex` recognizes newer letters and digits than tiktoken. Mask them with `tokenizers`, whose Unicode tables
    # match tiktoken's.
    mask_unassigned = normalizers.Replace(Regex(r"\p{Cn}"), "\ufffd").normalize_str

    def pre_tokenize(text: str, has_unknown_chars: bool) -> list[str] | list[bytes]:
        if has_unknown_chars:
            words = [
                text[match.start() : match.end()]
                for match in splitter.finditer(mask_unassigned(text))
            ]
        else:
            words = splitter.findall(text)
        if 4 * max(map(len, words), default=0) <= _LONGEST_FOLDED_WORD:
            return words
        return [
            piece
            for word in words
            for piece in _split_long_word(word.encode(), get_ranks())
        ]

    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            rows = batch[chunk]
            has_unknown = pc.match_substring_regex(
                rows["text"], _UNKNOWN_CATEGORY_PATTERN
            ).to_pylist()
            words = pa.array(
                list(map(pre_tokenize, rows["text"].to_pylist(), has_unknown)),
                pa.list_(pa.binary()),
            )
            word_indices, first_new_index, new_words = indexer.number(words)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "words": word_indices,
                    "first_new": pa.array(
                        [first_new_index] + [None] * (len(rows) - 1), pa.int32()
                    ),
                    "new": build_list_array(
                        new_words, np.array([0] + [len(new_words)] * len(rows))
                    ),
                }
            )


def _expand_to_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cache = WordTokenCache()
    for batch in batches:
        chunk_starts = np.flatnonzero(
            batch["first_new"].is_valid().to_numpy(zero_copy_only=False)
        )
        for start, stop in pairwise(sorted({0, *chunk_starts, len(batch)})):
            rows = batch[start:stop]
            if rows["first_new"][0].is_valid:
                cache.learn(rows["first_new"][0].as_py(), rows["new"].flatten())
            for chunk in chunk_by_size(list_lengths(rows["words"]), _WORDS_PER_CHUNK):
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"][chunk],
                        "ids": cache.spell_out(rows["words"][chunk]),
                    }
                )


def _split_long_word(word: bytes, ranks: Ranks) -> list[bytes]:
    """Split a long word into its BPE tokens using a heap, avoiding the quadratic fold. Short words are left whole."""
    if len(word) <= _LONGEST_FOLDED_WORD or word in ranks:
        return [word]
    size = len(word)
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    merge_heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int) -> None:
        split = next_start[start]
        if (
            split < size
            and (rank := ranks.get(word[start : next_start[split]])) is not None
        ):
            heapq.heappush(merge_heap, (rank, start, split, next_start[split]))

    for start in range(size):
        push_candidate(start)
    while merge_heap:
        _, start, split, end = heapq.heappop(merge_heap)
        if next_start[start] == split and next_start[split] == end:
            next_start[start], next_start[split], prev_start[end] = end, 0, start
            push_candidate(start)
            if start:
                push_candidate(prev_start[start])
    return [
        word[start : next_start[start]] for start in range(size) if next_start[start]
    ]
