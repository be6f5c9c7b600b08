"""Archive raw messages beyond the broker's retention period and deduplicate resent messages."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stowline.operators.skew import deduplicate_within_partitions
from stowline.plans.feed_health import union_feeds
from stowline.schemas import DATE, TEXT, TOPIC_RECORD, columns
from stowline.sources.feeds import Feed, FolderFeed
from stowline.sources.sinks import Sink, align_to_sink_schema
from stowline.streaming.runner import (
    ITEM_TRIGGER,
    Batch,
    Pace,
    Run,
    start_foreach_batch,
    start_stream,
)

ARCHIVED_RECORD = columns(TOPIC_RECORD, msg_date=DATE)
UNIQUE_RECORD = columns(TOPIC_RECORD, payload_sha256=TEXT)


def start_archiving(
    spark: SparkSession, feed: Feed, root: str, run: Run, pace: Pace = ITEM_TRIGGER
) -> StreamingQuery:
    """Archive every record unmodified under `<root>/feed=<topic>/msg_date=<date>`."""
    records_df = feed.stream(spark, pace.batch_cap).withColumn(
        "msg_date", F.to_date("msg_time")
    )
    writer = records_df.writeStream.format("parquet").partitionBy("msg_date")
    return start_stream(
        spark,
        writer.option("path", archived_feed(root, feed.topic).path),
        feed.topic,
        run,
        pace,
    )


def archived_feed(root: str, topic: str) -> FolderFeed:
    """Return a topic's archive as a feed that any job can replay."""
    return FolderFeed(f"{root}/feed={topic}", topic)


def read_archive(spark: SparkSession, root: str, topics: Iterable[str]) -> DataFrame:
    """Read the archived records for `topics`, including the `msg_date` and `feed` columns."""
    reader = spark.read.schema(ARCHIVED_RECORD)
    return union_feeds(
        {topic: reader.parquet(archived_feed(root, topic).path) for topic in topics}
    )


def start_deduplication(
    spark: SparkSession, feed: Feed, unique: Sink, run: Run, pace: Pace = ITEM_TRIGGER
) -> StreamingQuery:
    """Append one record per distinct payload to `unique`, dropping null and empty payloads.

    The state store keeps the SHA-256 of every payload with no watermark, so even very late duplicates are dropped.
    """
    records_df = feed.stream(spark, pace.batch_cap).filter(F.length("msg_value") > 0)
    deduplicated_df = (
        deduplicate_within_partitions(
            records_df.withColumn("digest", F.unhex(F.sha2("msg_value", 256))), "digest"
        )
        .dropDuplicates(["digest"])
        .withColumn("payload_sha256", F.lower(F.hex("digest")))
    )

    def process_batch(batch: Batch) -> None:
        unique.append(batch.rows, batch.load)

    return start_foreach_batch(
        align_to_sink_schema(unique, deduplicated_df), process_batch, [feed], run, pace
    )
