"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, 1985).

A piece longer than 1/(k+1) and at most 1/k of the sequence capacity belongs to size class k, and a sequence of
that class holds exactly k pieces. Tasks are independent, so each one packs its own documents as it reads them,
with one open sequence per size class and no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stowline.llm.batches import to_global_id, null_to_empty
from stowline.llm.tokenizing import TextEncoder

ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)
_PIECES_PER_BATCH = 1000


class Piece(NamedTuple):
    """A slice of `length` token `ids`, at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack(
    docs: DataFrame,
    encoder: TextEncoder,
    end_id: int,
    capacity: int = 4096,
    num_classes: int = 32,
    max_padding: float = 0.03,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per `Piece` with its `sequence_id` and `offset` in the sequence.

    Token `ids` are encoded as `ID_TYPE`, and `end_id` is appended to each document. A document is split if it exceeds
    `capacity`, or if its size class would leave more than the `max_padding` fraction of a sequence empty. With
    `max_padding=1`, documents that fit are never split. Pieces of at most 1/`num_classes` of a sequence form the
    last size class, whose sequences are filled until the next piece doesn't fit.

    Null or empty text encodes to just `end_id`. Each row is a separate document, even with a null or duplicate id,
    and pieces of the same class are packed in input order. Empty input produces empty output. Other columns are
    ignored.
    """
    if capacity < 1 or num_classes < 1:
        raise ValueError("capacity and classes must be positive")

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch, id_lists in encoder.encode(batches):
            for doc_id, id_list in zip(batch["doc_id"].to_pylist(), id_lists):
                ids = np.append(id_list.values.to_numpy(), end_id).astype(ID_TYPE)
                for start, length in split_document(
                    len(ids), capacity, num_classes, max_padding
                ):
                    yield Piece(
                        doc_id,
                        start,
                        length,
                        len(ids),
                        ids[start : start + length].tobytes(),
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed_rows = _assign_offsets(
            pack_harmonic_bins(iter_pieces(batches), capacity, num_classes)
        )
        while rows := list(islice(packed_rows, _PIECES_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows)), _PIECE_SCHEMA)

    texts = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    pieces = texts.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))
    return pieces.withColumn("sequence_id", to_global_id("sequence_id"))


def assemble(pieces: DataFrame, pad_id: int, capacity: int = 4096) -> DataFrame:
    """Assemble the output of `pack` into sequences: `sequence_id`, `ids` padded to `capacity`, and piece `lengths`."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    padded = F.call_function(
        "rpad", concatenated, F.lit(capacity * ID_TYPE.itemsize), padding
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", padded.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def split_document(
    num_tokens: int, capacity: int, num_classes: int, max_padding: float
) -> Iterator[tuple[int, int]]:
    """Yield the start and length of each piece of a document.

    If a piece would need too much padding in its size class, split off the longest prefix that fits the next class.
    """
    start = 0
    while start < num_tokens:
        length = min(num_tokens - start, capacity)
        size_class = capacity // length
        if (
            size_class < num_classes
            and size_class * length < (1 - max_padding) * capacity
        ):
            length = (
                length
                if length == capacity // size_class
                else capacity // (size_class + 1)
            )
        yield start, length
        start += length


def pack_harmonic_bins(
    pieces: Iterable[Piece], capacity: int, num_classes: int
) -> Iterator[list[Piece]]:
    """Pack pieces with one open bin per size class. Bins still open at the end are repacked by first-fit decreasing."""
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    last_class_tokens = 0
    for piece in pieces:
        size_class = min(capacity // piece.length, num_classes)
        if size_class == num_classes:
            if last_class_tokens + piece.length > capacity:
                yield open_bins.pop(num_classes)
                last_class_tokens = 0
            last_class_tokens += piece.length
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class < num_classes:
            yield open_bins.pop(size_class)
    yield from _first_fit_decreasing(
        [piece for open_bin in open_bins.values() for piece in open_bin], capacity
    )


def _first_fit_decreasing(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    bins: list[list[Piece]] = []
    remaining_capacity: list[int] = []
    for piece in sorted(pieces, key=lambda piece: -piece.length):
        index = next(
            (
                index
                for index, free in enumerate(remaining_capacity)
                if free >= piece.length
            ),
            len(bins),
        )
        if index == len(bins):
            bins.append([])
            remaining_capacity.append(capacity)
        bins[index].append(piece)
        remaining_capacity[index] -= piece.length
    return bins


def _assign_offsets(bins: Iterable[list[Piece]]) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(bins):
        offset = 0
        for piece in pieces:
            yield *piece, sequence_id, offset
            offset += piece.length
