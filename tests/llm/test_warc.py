"""Test that WARC archives round-trip exactly and can be read without the index."""

import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from stowline.llm import queries, warc
from stowline.llm.shards import write_shards
from tests.llm.corpus import (
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
    write_corpus_folder,
)

# Synthetic pages. The payload of page 8 mimics a WARC record, and the URL of page 9 attempts header injection.
PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (3, "http://c.example/", "<p>same</p>"),
    (2, None, "<p>same</p>"),
    (None, "http://n.example/", "<p>same</p>"),
    (4, "http://d.example/", None),
    (5, "http://e.example/", ""),
    (6, "http://f.example/é", generate_text(100_000, seed=0)),
    (7, "http://g.example/", "<p>a repeated row</p>"),
    (7, "http://g.example/", "<p>a repeated row</p>"),
    (8, "http://h.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n🙂"),
    (9, "http://i.example/\r\nWARC-Type: revisit", "<p>same </p>"),
]


def make_pages_df(spark, rows=PAGES):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def read_warc_headers(folder):
    for path in Path(folder).glob("archives/*"):
        with gzip.open(path) as archive:
            while version := archive.readline():
                assert version == b"WARC/1.1\r\n"
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(archive.readline, b"\r\n")
                )
                archive.read(int(headers["Content-Length"]))
                assert archive.read(4) == b"\r\n\r\n"
                yield headers


def test_edge_case_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, either_size
):
    index_df = warc.write_archives(
        with_conflicting_columns(make_pages_df(spark)), str(tmp_path), archive_bytes=600
    )
    actual = warc.read_pages(index_df, index_df).collect()
    assert to_sorted_tuples(
        (row.page_id, row.html) for row in actual
    ) == to_sorted_tuples((i, html or "") for i, _, html in PAGES)
    urls = {row.page_id: row.url for row in actual}
    assert (urls[1], urls[2], urls[6]) == (
        "http://a.example/",
        "about:blank",
        "http://f.example/%C3%A9",
    )

    records = list(read_warc_headers(tmp_path))
    page_id_by_record = {
        record["WARC-Record-ID"]: record.get("WARC-Page-ID") for record in records
    }
    revisits = {
        r.get("WARC-Page-ID"): page_id_by_record[r["WARC-Refers-To"]]
        for r in records
        if r["WARC-Type"] == "revisit"
    }
    assert len(records) == len(PAGES) and revisits == {
        "1": "3",
        "2": "3",
        None: "3",
        "4": "5",
    }


def test_revisits_of_same_payload_are_distributed_across_tasks(spark, tmp_path):
    rows = [(i, f"http://{i}.example/", "<p>Not found</p>") for i in range(200)]
    index_df = warc.write_archives(
        make_pages_df(spark, rows), str(tmp_path), archive_bytes=1
    )
    actual = (
        warc.read_pages(index_df, index_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row[:3] for row in actual) == rows
    assert max(Counter(row.task for row in actual).values()) < len(rows) / 2


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    index_df = warc.write_archives(
        make_pages_df(spark), str(tmp_path), min_revisit_bytes=len("<p>same</p>")
    )
    assert {
        row.page_id for row in index_df.filter("record_type = 'revisit'").collect()
    } == {1, 2, None}


def test_parses_only_selected_records_and_reports_corrupt_offset(spark, tmp_path):
    rows = [(i, f"http://{i}.example/", generate_text(50, seed=i)) for i in range(9)]
    index_df = warc.write_archives(
        make_pages_df(spark, rows).coalesce(1), str(tmp_path)
    )
    corrupt_record = index_df.filter("page_id = 4").first()
    with open(corrupt_record.path, "r+b") as archive:
        archive.seek(corrupt_record.offset + corrupt_record.length // 2)
        archive.write(b"\0\0\0\0")
    actual = warc.read_records(
        with_conflicting_columns(index_df.filter("page_id % 2 = 1"))
    ).collect()
    assert (
        sorted((row.page_id, row.url, row.payload.decode()) for row in actual)
        == rows[1::2]
    )
    with pytest.raises(
        Exception, match=f"Damaged record at byte {corrupt_record.offset}"
    ):
        warc.read_records(index_df).collect()


def test_coalesces_nearby_ranges_up_to_max_read_size():
    ranges = [
        (0, 10),
        (0, 10),
        (10, 10),
        (25, 10),
        (41, 10),
        (51, 30),
        (81, 1),
        (200, 500),
    ]
    reads = [
        (start, end, len(members))
        for start, end, members in warc.coalesce_ranges(ranges, max_gap=5, max_read=40)
    ]
    assert reads == [(0, 35, 4), (41, 81, 2), (81, 82, 1), (200, 700, 1)]
    assert list(warc.coalesce_ranges([])) == []


def test_task_retry_does_not_duplicate_files(spark, tmp_path):
    def write_and_fail_once(batches):
        for batch in batches:
            list(
                write_shards(
                    [(None, b"abc"), (None, b"def")],
                    str(tmp_path),
                    ".bin",
                    shard_bytes=3,
                )
            )
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")
            yield batch

    assert (
        spark.range(1, numPartitions=1)
        .mapInArrow(write_and_fail_once, "id long")
        .count()
        == 1
    )
    assert [path.read_bytes() for path in sorted(tmp_path.iterdir())] == [
        b"abc",
        b"def",
    ]


def test_query_reports_full_payload_size_and_digest_for_revisits(spark, tmp_path):
    folder = write_corpus_folder(
        tmp_path, pages=[dict(page_id=i, url=url, html=html) for i, url, html in PAGES]
    )
    response_by_revisit = {1: 3, 2: 3, None: 3, 4: 5}
    expected = [
        (
            i,
            len(payload := (html or "").encode()),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "revisit" if i in response_by_revisit else "response",
            response_by_revisit.get(i),
        )
        for i, _, html in PAGES
    ]
    assert to_sorted_tuples(queries.archived_pages(spark, folder)) == to_sorted_tuples(
        expected
    )
