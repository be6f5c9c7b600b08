"""Tests for streaming feeds and stored datasets. Broker addresses and credentials are dummy values."""

from datetime import datetime, timezone
from pathlib import Path

import pytest

from stowline.schemas import LONG, TOPIC_RECORD, VOLUME_VERSION, columns
from stowline.sources.datasets import read_validated_parquet
from stowline.sources.feeds import KafkaFeed, FolderFeed, Credentials, as_topic_records
from stowline.sources.replay import replay_in_batches
from stowline.streaming.runner import (
    CATCH_UP_TRIGGER,
    Pace,
    await_queries,
    start_foreach_batch,
)
from tests.support import (
    make_df,
    record,
    settings,
    collect_sorted_tuples,
    write_parquet_file,
)


def batch_sizes(spark, feed, run, batch_cap=None):
    sizes, stream = [], feed.stream(spark, batch_cap)
    await_queries(
        start_foreach_batch(
            stream,
            lambda batch: sizes.append(batch.size),
            [feed],
            run,
            CATCH_UP_TRIGGER,
        )
    )
    return sizes


def test_kafka_options_start_at_earliest_limit_batch_size_and_tolerate_data_loss():
    assert KafkaFeed("broker.example:9092", "items").options(batch_cap=50, tasks=8) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "items",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": "8",
        "maxOffsetsPerTrigger": "50",
    }


def test_kafka_credentials_are_escaped_and_repr_hides_password():
    tls_options = {"kafka.security.protocol": "SASL_SSL"}
    feed = KafkaFeed(
        "broker.example:9092", "items", Credentials("loader", 'a"b\\c'), tls_options
    )
    options = feed.options(batch_cap=None, tasks=1)
    assert options["kafka.sasl.jaas.config"].endswith(
        r'required username="loader" password="a\"b\\c";'
    )
    assert (options["kafka.sasl.mechanism"], options["kafka.security.protocol"]) == (
        "PLAIN",
        "SASL_SSL",
    )
    assert "password" not in repr(feed)


def test_kafka_backlog_is_summed_across_partitions(spark):
    feed = KafkaFeed("broker.example:9092", "items")
    progress = {
        "endOffset": {"items": {"0": 10, "1": 5}},
        "latestOffset": {"items": {"0": 25, "1": 5}},
    }
    assert feed.backlog(spark, "unused", progress) == 15
    assert feed.backlog(spark, "unused", progress | {"latestOffset": None}) == 0


def test_kafka_rows_are_converted_to_topic_records_in_utc(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    sent_at = datetime(2024, 3, 10, 2, 30)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        kafka_df = make_df(
            spark,
            [(b"k", b"v", "items", 1, 7, sent_at.replace(tzinfo=timezone.utc), 0)],
            kafka_schema,
        )
        records_df = as_topic_records(kafka_df)
        assert records_df.schema.simpleString() == TOPIC_RECORD.simpleString()
        assert collect_sorted_tuples(records_df) == [
            (7, 1, "items", sent_at, 0, b"k", b"v")
        ]


@pytest.mark.parametrize(
    ("batch_cap", "sizes"), [(None, [9]), (7, [6, 3]), (1, [3, 3, 3])]
)
def test_folder_feed_batch_cap_defers_messages_without_data_loss(
    spark, inbox, run, batch_cap, sizes
):
    for _ in range(3):
        inbox.send({}, {}, {})
    assert (
        batch_sizes(spark, FolderFeed(inbox.feed.path, "items"), run, batch_cap)
        == sizes
    )


def test_stream_created_on_empty_folder_reads_multiple_files_per_batch(
    spark, inbox, run
):
    feed = FolderFeed(inbox.feed.path, "items")
    sizes = []
    stream = feed.stream(spark, batch_cap=500_000)
    for _ in range(3):
        inbox.send({}, {}, {})
    await_queries(
        start_foreach_batch(
            stream,
            lambda batch: sizes.append(batch.size),
            [feed],
            run,
            CATCH_UP_TRIGGER,
        )
    )
    assert sizes == [9]


@pytest.mark.parametrize(
    ("cap", "files", "is_cached"),
    [(50, None, True), (None, None, False), (50, 1, False)],
)
def test_batch_is_cached_only_when_bounded_by_cap(
    spark, inbox, run, cap, files, is_cached
):
    inbox.send({}, {}, {})
    feed = FolderFeed(inbox.feed.path, "items", files_per_batch=files)
    processed_batches = []

    def process_batch(batch):
        processed_batches.append((batch.size, batch.rows.is_cached))

    await_queries(
        start_foreach_batch(
            feed.stream(spark, cap), process_batch, [feed], run, Pace(cap)
        )
    )
    assert processed_batches == [(3, is_cached)]
    assert not list(Path(run.checkpoint_root).rglob("*.parquet"))


def test_single_file_is_replayed_in_multiple_batches(spark, tmp_path, run):
    write_parquet_file(
        tmp_path / "topic.parquet",
        [record(offset, {}) for offset in range(10)],
        TOPIC_RECORD,
    )
    feed = replay_in_batches(
        spark, str(tmp_path / "topic.parquet"), "items", TOPIC_RECORD, batches=3
    )
    assert sorted(batch_sizes(spark, feed, run)) == [2, 4, 4]


def test_schema_validation_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    write_parquet_file(
        tmp_path / "volumes.parquet", [(1, 2)], columns(nm_id=LONG, vol=LONG)
    )
    with pytest.raises(
        ValueError,
        match="vol should be double but is bigint; version_ts should be .* but is missing",
    ):
        read_validated_parquet(spark, str(tmp_path / "volumes.parquet"), VOLUME_VERSION)
