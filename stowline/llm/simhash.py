"""Near-duplicate detection with SimHash (Charikar, 2002) and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

Fingerprints within Hamming distance d match in at least one of d + 1 blocks, so only those that share a block
are compared. The same holds for the remaining bits within a bucket, so oversized buckets are split recursively
on blocks of those bits. This preserves every match while keeping each bucket small enough for one task.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.llm.batches import list_lengths, null_to_empty, chunk_by_size
from stowline.operators.graphs import connected_components
from stowline.operators.lookup import lookup_join, salted_lookup_join
from stowline.scratch import coalesce_for_write, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_SIZE = 2048
SEED = 42

_BITS = 64
_HASHES_PER_CHUNK = 1 << 16
_FINGERPRINTS_PER_FILE = 250_000


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash as a long: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence of a shingle counts.
    A text shorter than `shingle_words` words is a single shingle. Null or blank text returns zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py().lower().split(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(null_to_empty(text).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest ID in its connected component.

    Texts are never truncated, and blank texts are grouped like any others. Duplicate rows get the same result.
    `component_id` is null only if every ID in the group is null. Empty input produces empty output, and other
    columns are ignored.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    return with_component_minimum(
        fingerprints, "doc_id", max_distance
    ).withColumnRenamed("minimum", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group from `find_near_duplicate_groups`.

    Null IDs sort last. If several rows tie for the smallest ID, only one is kept. All columns are returned
    unchanged, and extra columns may have any name.
    """
    key_columns = ["has_no_id", "id", "text_hash"]
    keyed_docs = docs.select(
        F.isnull("doc_id"),
        F.coalesce("doc_id", F.lit(0)),
        F.xxhash64(null_to_empty("text")),
        F.struct("*"),
    ).toDF(*key_columns, "row")
    fingerprints = materialize(
        keyed_docs.select(
            F.struct(*key_columns).alias("key"),
            fingerprint("row.text", shingle_words).alias("fingerprint"),
        )
    )
    key_status = (
        with_component_minimum(fingerprints, "key", max_distance)
        .groupBy("key")
        .agg(
            F.bool_or(F.expr("key = minimum")).alias("stays"),
            F.count("*").alias("repeats"),
        )
    )
    # Join only the keys to drop or deduplicate, which avoids shuffling the texts unless there are many such keys.
    affected_keys = materialize(
        key_status.filter("NOT stays OR repeats > 1").select("key.*", "stays")
    )
    result = lookup_join(
        keyed_docs, affected_keys.select(*key_columns), key_columns, "left_anti"
    ).select("row")
    tied_keys = affected_keys.filter("stays").select(*key_columns)
    if not tied_keys.isEmpty():
        result = result.union(
            lookup_join(keyed_docs, tied_keys, key_columns, "left_semi")
            .dropDuplicates(key_columns)
            .select("row")
        )
    return result.select("row.*")


def with_component_minimum(
    df: DataFrame, column: str, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Add the `minimum` of `column` over each connected component of `fingerprint`. Scans `df` several times."""
    row_count = df.count()
    nodes = df.groupBy("fingerprint").agg(F.min(column).alias("minimum"))
    nodes = materialize(coalesce_for_write(nodes, row_count, _FINGERPRINTS_PER_FILE))
    edges = find_spanning_edges(nodes.select("fingerprint"), max_distance, bucket_size)
    components = connected_components(edges).selectExpr(
        "node AS fingerprint", "component"
    )
    connected = materialize(
        coalesce_for_write(
            nodes.join(components, "fingerprint"), row_count, _FINGERPRINTS_PER_FILE
        )
    )
    minima = connected.groupBy("component").agg(F.min("minimum").alias("minimum"))
    relabelled = salted_lookup_join(
        connected.drop("minimum"), minima, ["component"], "inner"
    ).drop("component")
    labels = nodes.join(connected, "fingerprint", "left_anti").unionByName(relabelled)
    return salted_lookup_join(df, labels, ["fingerprint"], "inner")


def find_spanning_edges(
    nodes: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) that give distinct fingerprints the same components as all pairs within `max_distance`."""
    if not 0 <= max_distance < _BITS or bucket_size < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to 63, and a bucket must hold 2^max_distance fingerprints"
        )
    bucket_key = ["mask", "shared_bits"]
    pending, masks, finalized = (
        nodes.select("fingerprint", F.lit(0).cast("long").alias("mask")),
        {0},
        [],
    )
    while masks:
        refinements = {mask: _refine_masks(mask, max_distance + 1) for mask in masks}
        mask_map = F.create_map(
            *[
                F.lit(item)
                for mask, refined in refinements.items()
                for item in (mask, refined)
            ]
        )
        members = pending.withColumn(
            "mask", F.explode(mask_map.cast("map<long,array<long>>")[F.col("mask")])
        )
        members = members.withColumn("shared_bits", F.expr("fingerprint & mask"))
        sizes = coalesce_for_write(
            members.groupBy(*bucket_key).count(),
            pending.count(),
            _FINGERPRINTS_PER_FILE,
        )
        oversized = materialize(
            sizes.filter(F.col("count") > bucket_size).drop("count")
        )
        count, masks = oversized.agg(F.count("*"), F.collect_set("mask")).first()
        finalized.append(
            lookup_join(members, oversized, bucket_key, "left_anti", at_most=count)
            if count
            else members
        )
        if count:
            pending = materialize(
                lookup_join(
                    members, oversized, bucket_key, "left_semi", at_most=count
                ).drop("shared_bits")
            )
    buckets = (
        reduce(DataFrame.unionByName, finalized)
        .groupBy(*bucket_key)
        .agg(F.collect_list("fingerprint").alias("held"))
    )
    candidates = buckets.filter("size(held) > 1").select("held")
    return candidates.mapInArrow(
        lambda batches: _verify_candidates(batches, max_distance), "a long, b long"
    )


def _simhash(words: list[bytes], shingle_words: int) -> int:
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    shingle_count = len(words) - width + 1
    for _ in range(0, shingle_count, _HASHES_PER_CHUNK):
        chunk = np.fromiter(islice(hashes, _HASHES_PER_CHUNK), "<u8")
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.int32)
        )
    return int(np.packbits(2 * bit_counts > shingle_count).view("<i8")[0])


def _refine_masks(mask: int, num_blocks: int) -> list[int]:
    """Split the unset bits of `mask` into `num_blocks` blocks and return `mask` extended by each, as signed longs."""
    unset_bits = [
        1 << bit if bit < _BITS - 1 else -(1 << bit)
        for bit in range(_BITS)
        if not mask >> bit & 1
    ]
    bounds = [block * len(unset_bits) // num_blocks for block in range(num_blocks + 1)]
    return [mask + sum(unset_bits[start:stop]) for start, stop in pairwise(bounds)]


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each bucket's fingerprints (`held`) pairwise and emit edges from each local component's root to its members."""
    for batch in batches:
        for chunk in chunk_by_size(list_lengths(batch["held"]), _HASHES_PER_CHUNK):
            buckets = batch["held"][chunk]
            hashes = buckets.flatten().to_numpy()
            sizes = list_lengths(buckets)
            bucket_end = np.repeat(np.cumsum(sizes), sizes)
            roots = np.arange(len(hashes))
            left = np.arange(len(hashes))
            for offset in range(1, sizes.max()):
                left = left[left + offset < bucket_end[left]]
                matches = left[
                    np.bitwise_count(
                        (hashes[left] ^ hashes[left + offset]).view(np.uint64)
                    )
                    <= max_distance
                ]
                _union_roots(roots, matches, matches + offset)
            is_non_root = roots != np.arange(len(hashes))
            yield pa.record_batch(
                {"a": hashes[roots[is_non_root]], "b": hashes[is_non_root]}
            )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each (`left`, `right`) pair in place, with full path compression."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
