"""Tests for exact deduplication: hand-computed cases, a SQL reference, and spilling under memory limits."""

import hashlib
import random
from collections import Counter

import duckdb
import pyarrow as pa

from stowline.llm import exact_dedup, grace, queries
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    to_sorted_tuples,
)


def make_record_batches(contents):
    table = pa.table(
        {
            "content": contents,
            "doc_id": range(len(contents), 0, -1),
            "copies": [1] * len(contents),
        }
    )
    return table.to_batches(max_chunksize=50)


def test_assigns_duplicate_groups_to_edge_case_rows(spark, either_size):
    groups = exact_dedup.find_duplicate_groups(
        documents(spark, EDGE_CASE_DOCUMENTS, clashing=True)
    ).collect()
    singletons = [(i, i, 1, True) for i in (3, 5, 9, 9, None, -5)]
    pairs = [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (4, 4, 2, True),
        (None, 4, 2, False),
        (6, 6, 2, True),
        (7, 6, 2, False),
    ]
    assert to_sorted_tuples(row[:4] for row in groups) == to_sorted_tuples(
        [*singletons, *pairs, (8, 8, 2, True), (8, 8, 2, True)]
    )
    digests = {row.doc_id: row.text_sha256 for row in groups}
    assert digests[3] == hashlib.sha256(b" ").hexdigest()
    assert digests[7] == hashlib.sha256(b"the same text twice").hexdigest()


def test_keeps_one_unmodified_row_per_text(spark):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS, clashing=True)
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs_df)
    expected_rows = {
        row
        for row in EDGE_CASE_DOCUMENTS
        if row[0] not in (2, 7) and row != (None, "One")
    }
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        documents(spark, expected_rows, clashing=True)
    )


def test_is_sensitive_to_case_surrounding_spaces_and_nonstandard_whitespace(spark):
    texts = ["a b", "A b", " a b", "a b ", "a b", "a\x1cb", "ab"]
    assert exact_dedup.drop_exact_duplicates(
        documents(spark, enumerate(texts))
    ).count() == len(texts)


def test_spilling_and_skew_do_not_change_results(spark):
    rng = random.Random(0)
    rows = [
        (i, generate_text(20, seed=0 if i % 3 == 0 else rng.randrange(400)))
        for i in range(1500)
    ]
    expected = {text: i for i, text in reversed(rows)}
    deduplicated_df = exact_dedup.drop_exact_duplicates(
        documents(spark, rows), memory_bytes=8000
    )
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        (i, text) for text, i in expected.items()
    )


def test_repartitions_buckets_until_they_fit_in_memory_and_removes_spill_files(
    tmp_path, monkeypatch
):
    buffered_bytes = []
    original_merge = grace.merge_equal

    def merge_and_record_size(batches):
        buffered_bytes.append(sum(batch.nbytes for batch in batches))
        return original_merge(batches)

    monkeypatch.setattr(grace, "merge_equal", merge_and_record_size)
    contents = [b"%0100d" % (i % 1000) for i in range(2500)]
    result = pa.Table.from_batches(
        list(
            grace.deduplicate_records(
                make_record_batches(contents), 4000, str(tmp_path)
            )
        )
    ).to_pylist()
    assert {row["content"]: row["copies"] for row in result} == Counter(contents)
    assert sorted(row["doc_id"] for row in result) == list(range(1, 1001))
    assert max(buffered_bytes) < 5000 and len(buffered_bytes) > grace.FAN_OUT**2
    assert not list(tmp_path.iterdir())


def test_deduplicates_records_larger_than_the_memory_limit(tmp_path):
    oversized_batches = make_record_batches([b"a" * 500, b"b" * 500] * 60)
    result = pa.Table.from_batches(
        list(grace.deduplicate_records(oversized_batches, 100, str(tmp_path)))
    )
    assert sorted(zip(result["doc_id"].to_pylist(), result["copies"].to_pylist())) == [
        (1, 60),
        (2, 60),
    ]


def test_hash_collisions_do_not_merge_distinct_contents():
    contents = [
        pa.py_buffer(content) for content in (b"a", b"b", b"", b"a", b"ab", b"b")
    ]
    assert grace.first_occurrence_indices(
        contents, hash_of=lambda content, seed: 11
    ).tolist() == [0, 1, 2, 0, 4, 1]


def test_query_matches_reference_sql(spark, data_dirs):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dirs['medium']}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DEDUP_SQL).fetchall()
    assert to_sorted_tuples(
        queries.exact_copies(spark, data_dirs["medium"])
    ) == to_sorted_tuples(expected)
