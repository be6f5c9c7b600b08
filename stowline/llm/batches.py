"""Helpers for processing Arrow batches within a task in bounded memory."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Word-level processing uses about twenty times as much memory as the input text.
CHUNK_BYTES = 2 * 1024 * 1024


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most `max_size`. An oversized row gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            int(
                np.searchsorted(
                    ends, ends[start] - sizes[start] + max_size, side="right"
                )
            ),
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of texts with at most `max_bytes` bytes each. The texts must be non-null."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list. The lists must be non-null."""
    return pc.list_value_length(lists).to_numpy()


def build_list_array(
    values: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_global_id(local_id_col: str) -> Column:
    """Convert a zero-based, per-partition index to a globally unique id that is stable across task retries."""
    return F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col(local_id_col)
