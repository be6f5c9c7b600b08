"""Encode text as token IDs using a vocabulary file from the `tokenizers` library."""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stowline.llm.batches import build_list_array, chunk_texts
from stowline.llm.words import WordIndexer, WordTokenCache, split_words

# Vocabularies are broadcast to every executor. The largest public ones are about half this size.
MAX_VOCABULARY_BYTES = 64 * 1024 * 1024

_BYTES_PER_CALL = 2048
_WORD_SEPARATOR = "`"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path to `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    """Read a vocabulary file on the driver, raising ValueError if it is too large to broadcast."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} has more than {MAX_VOCABULARY_BYTES} bytes")
    return Path(path).read_text(encoding="utf-8")


class TextEncoder:
    """A broadcast tokenizer for use in tasks. It adds no special tokens and never truncates or pads.

    `by_word` tokenizes each distinct word once, which is several times faster but produces the same IDs only if
    the tokenizer drops whitespace. With `specials_as_text`, special tokens in the input are encoded as plain text.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by_word: bool = False,
        specials_as_text: bool = False,
    ):
        tokenizer = Tokenizer.from_str(read_vocabulary(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Share one instance across a Python worker's tasks, because the library never frees an instance's word cache.
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._by_word = by_word
        self._specials_as_text = specials_as_text

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        """Yield small batches of rows with the token IDs of their `text`, which must not be null. Runs inside a task."""
        tokenizer = None
        indexer = WordIndexer()
        cache = WordTokenCache()
        for batch in batches:
            tokenizer = tokenizer or self._load()
            for chunk in chunk_texts(batch["text"]):
                rows = batch[chunk]
                if self._by_word:
                    word_ids, first_new_id, new_words = indexer.number(
                        split_words(rows["text"])
                    )
                    cache.learn(first_new_id, _encode_words(tokenizer, new_words))
                    yield rows, cache.spell_out(word_ids)
                else:
                    yield rows, _ids(tokenizer, rows["text"])

    def _load(self) -> Tokenizer:
        # Each task has one core, so the library's thread pool would only add overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = self._tokenizer.value
        tokenizer.encode_special_tokens = self._specials_as_text
        return tokenizer


def _ids(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    batches = (
        texts[chunk].to_pylist() for chunk in chunk_texts(texts, _BYTES_PER_CALL)
    )
    encoded = (
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in batches
    )
    return pa.array(
        [encoding.ids for batch in encoded for encoding in batch], pa.list_(pa.int32())
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode words like `_ids`, but joined with a separator, because per-call overhead exceeds the cost of a word."""
    separator_ids = _ids(tokenizer, pa.array([_WORD_SEPARATOR]))[0].as_py()
    parts = [_ids(tokenizer, words[:0])]
    for chunk in chunk_texts(words, _BYTES_PER_CALL):
        text = f" {_WORD_SEPARATOR} ".join([*words[chunk].to_pylist(), ""])
        ids = np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )
        ends = np.flatnonzero(ids == separator_ids) if len(separator_ids) == 1 else []
        if len(ends) == chunk.stop - chunk.start:
            parts.append(
                build_list_array(
                    np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
                )
            )
        else:
            parts.append(_ids(tokenizer, words[chunk]))
    return pa.concat_arrays(parts)
