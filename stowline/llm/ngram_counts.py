"""Count the n-grams in a corpus and join the counts back to their tokens.

One row per token would shuffle many times the corpus size, so documents are stored in blocks of about a million
tokens. A block sends each distinct n-gram once, in one packed request per hash range. The reducer for that range
sums the counts and responds in the same key order. An n-gram takes one entry per block regardless of its
frequency, and the counts are never broadcast or collected.

The numbers of blocks and ranges both grow with the corpus, so sending from every block to every range doesn't
scale. Instead, a block sends to at most `FAN_OUT` wider ranges. A relay merges the requests for one such range from
a bounded number of senders, forwards requests for its subranges, and routes the responses back. Each relay level
multiplies the supported corpus size by `FAN_OUT`.

Words and n-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stowline.llm.batches import (
    to_global_id,
    list_lengths,
    lengths_to_offsets,
    chunk_texts,
)
from stowline.llm.words import split_words
from stowline.scratch import materialize, materialize_and_release

BLOCK_BYTES = 8 * 1024 * 1024
TOKENS_PER_RANGE = 2_000_000
FAN_OUT = 4096

_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "is_deleted": pa.bool_(),
        "tokens": pa.int64(),
        "train_tokens": pa.int64(),
        "train_documents": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "trains": pa.list_(pa.bool_()),
        "lengths": pa.binary(),
        "vocabulary": pa.binary(),
        "codes": pa.binary(),
    }
)
_ROUTING_FIELDS = {
    "sender": pa.int64(),
    "is_deleted": pa.bool_(),
    "order": pa.int32(),
    "range": pa.int32(),
}
_REQUEST_SCHEMA = pa.schema(
    _ROUTING_FIELDS | {"keys": pa.binary(), "counts": pa.binary()}
)
_RESPONSE_SCHEMA = pa.schema(
    _ROUTING_FIELDS
    | {"counts": pa.binary(), "retained_counts": pa.binary(), "distinct": pa.int64()}
)

_BOS_KEY = np.uint64(1)


class Totals(NamedTuple):
    """Total token and document counts."""

    tokens: int
    documents: int


class Block:
    """A block of tokenized documents. Each consists of its ASCII-lowercased words and an end-of-document token."""

    def __init__(self, row: dict):
        self.doc_ids = pa.array(row["doc_ids"], pa.int64())
        self.trains = np.array(row["trains"], bool)
        self.lengths = _unpack(row["lengths"]).astype(np.int64)
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self._tokens = _unpack(row["vocabulary"])[_unpack(row["codes"])]

    def shifted(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `values` by one token, using `fill_value` for the first token of each document."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram keys of this order, and the index of the one ending at each token."""
        keys = self._tokens
        for _ in range(order - 1):
            keys = _mix64(self.shifted(keys, _BOS_KEY)) ^ self._tokens
        return np.unique(keys, return_inverse=True)


# Takes a block and one array per order, holding the training count of the n-gram that ends at each token.
BlockFunction = Callable[[Block, list[np.ndarray]], pa.Table]


class NgramCounts:
    """N-gram counts up to `order` over the training rows of `docs` (`doc_id`, `text`, `trains`, `is_deleted`).

    Retained rows, meaning training rows that are not deleted, are also counted separately.
    """

    def __init__(
        self,
        docs: DataFrame,
        order: int,
        block_bytes: int,
        tokens_per_range: int,
        fan_out: int,
    ):
        if order < 1 or fan_out < 2:
            raise ValueError("order must be at least 1, and fan_out at least 2")
        self.order = order
        blocks = docs.mapInArrow(
            lambda batches: _split_into_blocks(batches, block_bytes),
            from_arrow_schema(_BLOCK_SCHEMA),
        )
        self._blocks = materialize(blocks.withColumn("block", to_global_id("block")))
        retained_cols = [
            F.when(~F.col("is_deleted"), F.col(name))
            for name in ("train_tokens", "train_documents")
        ]
        sums = self._blocks.agg(
            *map(F.sum, ["tokens", "train_tokens", "train_documents", *retained_cols])
        ).first()
        num_tokens, *train_totals = [value or 0 for value in sums]
        self.totals = Totals(*train_totals[:2])
        self.retained_totals = Totals(*train_totals[2:])

        num_ranges = max(
            num_tokens // tokens_per_range + 1,
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        answers = [
            _count_ngrams(self._blocks, n, fan_out_by_level(num_ranges, fan_out))
            for n in range(1, order + 1)
        ]
        self._answers = reduce(DataFrame.union, answers)
        self.distinct_tokens = answers[0].agg(F.sum("distinct")).first()[0] or 0

    def map_blocks(self, function: BlockFunction, schema: str) -> DataFrame:
        """Apply `function` to every block, using counts from all training rows."""
        return _apply_with_counts(
            self._blocks,
            self._answers.drop("retained_counts"),
            self.order,
            function,
            schema,
        )

    def map_deleted_blocks(self, function: BlockFunction, schema: str) -> DataFrame:
        """Apply `function` to the blocks of deleted rows, using counts from the retained rows."""
        answers = (
            self._answers.where("is_deleted")
            .drop("counts")
            .withColumnRenamed("retained_counts", "counts")
        )
        return _apply_with_counts(
            self._blocks.where("is_deleted"), answers, self.order, function, schema
        )


def fan_out_by_level(num_ranges: int, fan_out: int) -> list[int]:
    """Return each level's fan-out, at most `fan_out`, to reach at least `num_ranges` ranges in the fewest levels."""
    levels = next(levels for levels in count(1) if fan_out**levels >= num_ranges)
    return [
        next(factor for factor in count(1) if factor**levels >= num_ranges)
    ] * levels


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    block_ids = count()
    for batch in batches:
        for is_deleted in (False, True):
            subset = batch.filter(pc.equal(batch["is_deleted"], is_deleted))
            for chunk in chunk_texts(subset["text"], block_bytes):
                block = {
                    "block": next(block_ids),
                    "is_deleted": is_deleted,
                } | _tokenize_block(subset[chunk])
                yield pa.RecordBatch.from_pylist([block], _BLOCK_SCHEMA)


def _tokenize_block(batch: pa.RecordBatch) -> dict:
    words = split_words(pc.ascii_lower(batch["text"]))
    encoded = words.flatten().dictionary_encode()
    lengths = list_lengths(words) + 1
    # Words are never empty, so the empty string can serve as the end-of-document token.
    vocabulary = [b"", *encoded.dictionary.cast(pa.binary()).to_pylist()]
    train_mask = batch["trains"].to_numpy(zero_copy_only=False)
    return {
        "tokens": int(lengths.sum()),
        "train_tokens": int(lengths[train_mask].sum()),
        "train_documents": int(train_mask.sum()),
        "doc_ids": batch["doc_id"].to_pylist(),
        "trains": train_mask,
        "lengths": _pack(lengths),
        "vocabulary": _pack(
            np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        ),
        "codes": _pack(
            np.insert(encoded.indices.to_numpy() + 1, np.cumsum(lengths - 1), 0)
        ),
    }


def _count_ngrams(blocks: DataFrame, order: int, fan_outs: list[int]) -> DataFrame:
    """Count the n-grams of one order and return the responses to every block's requests."""
    requests = blocks.mapInArrow(
        lambda batches: _emit_requests(batches, order, fan_outs[0]),
        from_arrow_schema(_REQUEST_SCHEMA),
    )
    return _resolve_requests(requests, fan_outs[0], fan_outs[1:])


def _resolve_requests(
    requests: DataFrame, num_ranges: int, fan_outs: list[int]
) -> DataFrame:
    """Return one response per request. The `num_ranges` ranges are subdivided by `fan_outs` before being reduced."""
    if fan_outs:
        return _relay_requests(requests, num_ranges, fan_outs)
    spark = requests.sparkSession
    # A task processes its ranges sequentially, so its memory use doesn't depend on how many it is assigned.
    num_partitions = min(
        num_ranges,
        max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        ),
    )
    by_range = requests.repartitionById(num_partitions, "range").sortWithinPartitions(
        "range"
    )
    # Requests are many times larger than responses, so free their disk space before processing the next order.
    return materialize_and_release(
        by_range.mapInArrow(_answer_requests, from_arrow_schema(_RESPONSE_SCHEMA))
    )


def _relay_requests(
    requests: DataFrame, num_ranges: int, fan_outs: list[int]
) -> DataFrame:
    """Resolve requests via relays. A range gets one relay per reducer, so a relay holds no more keys than a reducer."""
    fan_out = fan_outs[0]
    relay_id = F.pmod(F.xxhash64("sender"), math.prod(fan_outs))
    relays = materialize(requests.withColumn("relay", relay_id)).groupBy(
        "relay", "is_deleted", "range"
    )
    merged = relays.applyInArrow(
        lambda asked: _forward_requests(asked, num_ranges, fan_out),
        from_arrow_schema(_REQUEST_SCHEMA),
    )
    answers = _resolve_requests(merged, num_ranges * fan_out, fan_outs[1:]).withColumn(
        "part_of", F.expr(f"int(range div {fan_out})")
    )
    cogrouped = relays.cogroup(answers.groupBy("sender", "is_deleted", "part_of"))
    return materialize_and_release(
        cogrouped.applyInArrow(_relay_responses, from_arrow_schema(_RESPONSE_SCHEMA))
    )


def _emit_requests(
    batches: Iterator[pa.RecordBatch], order: int, num_ranges: int
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        block = Block(row)
        keys, key_indices = block.ngrams(order)
        counts = np.bincount(
            key_indices[np.repeat(block.trains, block.lengths)], minlength=len(keys)
        )
        routing = {
            "sender": row["block"],
            "is_deleted": row["is_deleted"],
            "order": order,
        }
        yield pa.RecordBatch.from_pylist(
            _build_range_requests(routing, keys, counts, range(num_ranges), num_ranges),
            _REQUEST_SCHEMA,
        )


def _forward_requests(asked: pa.Table, num_ranges: int, fan_out: int) -> pa.Table:
    """Merge a relay's incoming requests for one range and split them across its `fan_out` subranges."""
    requests = asked.to_pylist()
    keys, key_indices = _pop_keys(requests)
    counts = np.zeros(len(keys), np.uint64)
    for request, indices in zip(requests, key_indices):
        counts[indices] += _unpack(request["counts"])
    routing = requests[0] | {"sender": requests[0]["relay"]}
    parent_range = requests[0]["range"]
    keys += _range_lower_bound(parent_range, num_ranges)
    subranges = range(parent_range * fan_out, (parent_range + 1) * fan_out)
    return pa.Table.from_pylist(
        _build_range_requests(routing, keys, counts, subranges, num_ranges * fan_out),
        _REQUEST_SCHEMA,
    )


def _answer_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, group in groupby(_iter_rows(batches), lambda row: row["range"]):
        requests = list(group)
        keys, key_indices = _pop_keys(requests)
        retained, deleted = np.zeros((2, len(keys)), np.uint64)
        for request, indices in zip(requests, key_indices):
            (deleted if request["is_deleted"] else retained)[indices] += _unpack(
                request["counts"]
            )
        counts = retained + deleted
        for request, indices in zip(requests, key_indices):
            request["counts"] = _pack(counts[indices])
            request["retained_counts"] = (
                _pack(retained[indices]) if request["is_deleted"] else None
            )
        requests[0]["distinct"] = np.count_nonzero(counts)
        yield pa.RecordBatch.from_pylist(requests, _RESPONSE_SCHEMA)


def _relay_responses(asked: pa.Table, answers: pa.Table) -> pa.Table:
    """Build responses to a relay's incoming requests from the `answers` to the requests it forwarded."""
    requests = asked.to_pylist()
    sorted_answers = answers.sort_by("range")
    _, key_indices = _pop_keys(requests)
    for name in (
        ("counts", "retained_counts") if requests[0]["is_deleted"] else ("counts",)
    ):
        counts = _unpack_all(sorted_answers[name])
        for request, indices in zip(requests, key_indices):
            request[name] = _pack(counts[indices])
    requests[0]["distinct"] = pc.sum(answers["distinct"]).as_py()
    return pa.Table.from_pylist(requests, _RESPONSE_SCHEMA)


def _build_range_requests(
    routing: dict,
    keys: np.ndarray,
    counts: np.ndarray,
    range_ids: range,
    num_ranges: int,
) -> list[dict]:
    """Build one request per non-empty hash range. `keys` must be sorted and fall within the ranges in `range_ids`."""
    lower_bounds = np.array(
        [_range_lower_bound(range_id, num_ranges) for range_id in range_ids]
    )
    offsets = np.append(np.searchsorted(keys, lower_bounds), len(keys))
    requests = []
    for index in np.flatnonzero(np.diff(offsets)):
        key_slice = slice(offsets[index], offsets[index + 1])
        deltas = np.diff(keys[key_slice], prepend=lower_bounds[index])
        requests.append(
            routing
            | {
                "range": range_ids[index],
                "keys": _pack(deltas),
                "counts": _pack(counts[key_slice]),
            }
        )
    return requests


def _pop_keys(requests: list[dict]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Remove and decode the keys from one range's requests.

    Return the distinct keys, relative to the range's lower bound, and each request's indices into them.
    """
    keys = [np.cumsum(_unpack(request.pop("keys"))) for request in requests]
    offsets = lengths_to_offsets([len(request_keys) for request_keys in keys])[1:-1]
    keys, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
    return keys, np.split(key_indices, offsets)


def _range_lower_bound(range_id: int, num_ranges: int) -> np.uint64:
    return np.uint64((range_id << 64) // num_ranges)


def _apply_with_counts(
    blocks: DataFrame,
    answers: DataFrame,
    order: int,
    function: BlockFunction,
    schema: str,
) -> DataFrame:
    def apply_to_block(block_table: pa.Table, block_answers: pa.Table) -> pa.Table:
        block = Block(block_table.to_pylist()[0])
        sorted_answers = block_answers.sort_by("range")
        counts = []
        for n in range(1, order + 1):
            _, key_indices = block.ngrams(n)
            packed = sorted_answers.filter(pc.equal(sorted_answers["order"], n))[
                "counts"
            ]
            counts.append(_unpack_all(packed).astype(float)[key_indices])
        return function(block, counts)

    answers = answers.select("sender", "order", "range", "counts")
    return (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("sender"))
        .applyInArrow(apply_to_block, schema)
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place: a 64-bit bijection in which every input bit affects every output bit."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        keys ^= keys >> np.uint64(shift)
        keys *= np.uint64(factor)
    keys ^= keys >> np.uint64(31)
    return keys


def _pack(values: np.ndarray) -> bytes:
    """Compress a non-empty array of unsigned integers, stored as byte planes with the least significant first."""
    byte_width = max((int(values.max()).bit_length() + 7) // 8, 1)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :byte_width].T
    return bytes([byte_width]) + zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, : len(planes)] = planes.T
    return values.view("<u8").ravel()


def _unpack_all(packed: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([_unpack(part) for part in packed.to_pylist()])
