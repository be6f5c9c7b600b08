"""Health checks for the input feeds."""

from pyspark.sql import DataFrame, SparkSession

from stowline.plans import feed_health
from stowline.queries.workspace import read_for_parsing
from stowline.sources.datasets import TOPICS, read_dataset
from stowline.streaming.runner import ITEM_TRIGGER


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and bytes per trigger interval of the main job, to help tune its maximum batch size."""
    return feed_health.summarize_triggers(
        read_for_parsing(spark, data_dir), ITEM_TRIGGER.interval_seconds
    )


def replay_start_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the starting offsets for replaying the item feed from a given day without missing messages."""
    return feed_health.find_restart_offsets(read_dataset(spark, data_dir, "item_topic"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing offset ranges in each feed, which the jobs silently skip."""
    return feed_health.find_offset_gaps(_read_both_topics(spark, data_dir))


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the partition skew caused by each feed's message keys."""
    return feed_health.summarize_partition_skew(_read_both_topics(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late, out-of-order and future-dated archived events per partition and day."""
    return feed_health.summarize_arrival_delays(
        read_dataset(spark, data_dir, "item_archive")
    )


def warehouse_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each warehouse's ten longest gaps between messages, which can indicate a stalled producer."""
    return feed_health.find_longest_message_gaps(
        read_dataset(spark, data_dir, "item_archive")
    )


def _read_both_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_health.union_feeds(
        {name: read_dataset(spark, data_dir, name) for name in TOPICS}
    )
