"""Grace hash deduplication of the records within one task (Kitsuregawa, Tanaka and Moto-Oka, 1983).

Each record has a binary `content`, a `doc_id`, a `copies` count of the rows it represents, and any other columns.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from stowline.llm.batches import chunk_texts
from stowline.llm.shards import SpillFile

FAN_OUT = 16

SeededHash = Callable[[pa.Buffer, int], int]


def deduplicate_records(
    batches: Iterable[pa.RecordBatch], memory_bytes: int, spill_dir: str, depth: int = 0
) -> Iterator[pa.RecordBatch]:
    """Keep the record with the smallest `doc_id` for each content, summing `copies` over its duplicates.

    Records are merged in memory while the distinct ones fit in half of `memory_bytes`, so duplicates never cause
    a spill. Beyond that, they are hash-partitioned into spill files with a new seed and deduplicated recursively.
    """
    chunks = (
        batch[rows]
        for batch in batches
        for rows in chunk_texts(batch["content"], memory_bytes // 8)
    )
    buffered, buffered_bytes = [], 0
    for chunk in chunks:
        buffered.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes > memory_bytes:
            buffered = list(merge_equal(buffered))
            buffered_bytes = sum(batch.nbytes for batch in buffered)
            if buffered_bytes > memory_bytes // 2 and sum(map(len, buffered)) > 1:
                all_batches = chain(_drain_batches(buffered), chunks)
                yield from _deduplicate_with_spill(
                    all_batches, chunk.schema, memory_bytes, spill_dir, depth + 1
                )
                return
    yield from merge_equal(buffered)


def merge_equal(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate records that fit in memory, with the same semantics as `deduplicate_records`."""
    if not batches:
        return
    groups = first_occurrence_indices(
        [content.as_buffer() for batch in batches for content in batch["content"]]
    )
    records = pa.Table.from_batches(batches)
    id_order = pc.sort_indices(records["doc_id"]).to_numpy()
    keep_mask = np.zeros(len(records), bool)
    keep_mask[id_order[np.unique(groups[id_order], return_index=True)[1]]] = True
    copies = np.zeros(len(records), np.int64)
    np.add.at(copies, groups, records["copies"].to_numpy())
    start = 0
    for batch in batches:
        rows = slice(start, start + len(batch))
        start = rows.stop
        position = batch.schema.get_field_index("copies")
        yield batch.set_column(
            position, batch.field(position), pa.array(copies[groups[rows]])
        ).filter(keep_mask[rows])


def first_occurrence_indices(
    contents: list[pa.Buffer], hash_of: SeededHash = xxhash.xxh3_64_intdigest
) -> np.ndarray:
    """Return the index of the first occurrence of each content.

    Uses linear probing with a load factor of at most 0.5. Hash collisions are resolved by comparing bytes.
    """
    slots: list[int | None] = [None] * (2 * len(contents))
    first_indices = np.empty(len(contents), np.int64)
    for index, content in enumerate(contents):
        slot = hash_of(content, 0) % len(slots)
        while slots[slot] is not None and not content.equals(contents[slots[slot]]):
            slot = (slot + 1) % len(slots)
        if slots[slot] is None:
            slots[slot] = index
        first_indices[index] = slots[slot]
    return first_indices


def _deduplicate_with_spill(
    batches: Iterable[pa.RecordBatch],
    schema: pa.Schema,
    memory_bytes: int,
    spill_dir: str,
    depth: int,
) -> Iterator[pa.RecordBatch]:
    with ExitStack() as stack:
        files = [
            stack.enter_context(SpillFile(spill_dir, schema)) for _ in range(FAN_OUT)
        ]
        for batch in batches:
            hashes = (
                xxhash.xxh64_intdigest(content.as_buffer(), depth)
                for content in batch["content"]
            )
            buckets = np.fromiter(hashes, np.uint64, len(batch)) % FAN_OUT
            for bucket in np.unique(buckets):
                files[bucket].write(batch.filter(buckets == bucket))
        for file in files:
            yield from deduplicate_records(file.read(), memory_bytes, spill_dir, depth)


def _drain_batches(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pop and yield each batch so that its memory can be freed once it is spilled."""
    while batches:
        yield batches.pop(0)
