"""Test SimHash clustering against a brute-force pairwise reference."""

import random

import numpy as np
import pytest
import xxhash

from stowline.llm import queries, simhash
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_table_rows,
    to_sorted_tuples,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words][
        : len(words)
    ]
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def reference_clusters(rows, max_distance=3):
    """Return each (id, unsigned fingerprint) row with the minimum ID of its connected component."""
    groups = []
    for row in rows:
        linked = [
            group
            for group in groups
            if any((row[1] ^ other[1]).bit_count() <= max_distance for other in group)
        ]
        groups = [group for group in groups if group not in linked] + [
            sum(linked, [row])
        ]
    return [
        (*row, min((i for i, _ in group if i is not None), default=None))
        for group in groups
        for row in group
    ]


def test_edge_case_fingerprints_and_groups_match_reference(spark):
    extra_texts = [
        "ONE",
        "a b c d",
        "É a b",
        "é a b",
        EDGE_CASE_DOCUMENTS[-1][1] + " x",
        generate_text(140_000, seed=2),
    ]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(extra_texts, 20)]
    actual = simhash.find_near_duplicate_groups(
        documents(spark, rows, clashing=True)
    ).collect()
    expected = reference_clusters(
        [(i, reference_fingerprint(text)) for i, text in rows]
    )
    assert to_sorted_tuples(
        (i, fingerprint % 2**64, group) for i, fingerprint, group in actual
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("max_distance, bucket_size", [(3, 2048), (3, 60), (1, 8)])
def test_splitting_oversized_buckets_preserves_components(
    spark, either_size, max_distance, bucket_size
):
    rng = random.Random(max_distance)

    def flip_bits(bits, count):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(40):
        chain.append(flip_bits(chain[-1], max_distance + (step % 10 == 9)))
    fingerprints = [
        *chain,
        *[flip_bits(centre, rng.randint(1, 6)) for _ in range(400)],
        *[centre] * 50,
    ]
    rows = list(enumerate(rng.sample(fingerprints, len(fingerprints))))
    signed_df = spark.createDataFrame(
        [(i, bits - (bits >> 63 << 64)) for i, bits in rows],
        "id long, fingerprint long",
    )
    result_df = simhash.with_component_minimum(
        signed_df, "id", max_distance, bucket_size
    ).select("id", "minimum")
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (i, group) for i, _, group in reference_clusters(rows, max_distance)
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark, either_size):
    long_text = generate_text(3000, seed=5)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (31, long_text),
        (30, long_text + " again"),
        (32, generate_text(3000, seed=6)),
    ]
    docs_df = documents(spark, rows, clashing=True)
    retained_rows = {
        row
        for row in EDGE_CASE_DOCUMENTS
        if row[0] not in (2, 3, 7) and row != (None, "One")
    }
    expected_df = documents(
        spark,
        [*retained_rows, (30, long_text + " again"), (32, generate_text(3000, seed=6))],
        clashing=True,
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and to_sorted_tuples(
        deduplicated_df
    ) == to_sorted_tuples(expected_df)


def test_query_matches_reference_on_sample_corpus(spark, data_dirs):
    rows = read_table_rows(data_dirs["medium"], "documents", "doc_id", "text")
    groups = reference_clusters([(i, reference_fingerprint(text)) for i, text in rows])
    expected = [(i, f"{bits:016x}", group) for i, bits, group in groups]
    assert to_sorted_tuples(
        queries.near_copies(spark, data_dirs["medium"])
    ) == to_sorted_tuples(expected)
