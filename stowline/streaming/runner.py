"""Trigger configuration, checkpointing and micro-batch handling shared by all streaming jobs."""

import json
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stowline.scratch import staged, staged_in_files
from stowline.session import preferring, is_local_mode
from stowline.sources.feeds import Feed
from stowline.sources.files import Location

# State can exceed executor memory, so keep it on disk in RocksDB unless the session is configured otherwise.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local filesystem, Spark's default checkpoint file manager spawns several subprocesses per rename.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_POLL_SECONDS = 2


@dataclass(frozen=True)
class Pace:
    """Trigger settings: process at most `batch_cap` messages every `interval_seconds`, indefinitely.

    Without an interval, the job processes all available messages and then stops.
    """

    batch_cap: int | None = None
    interval_seconds: float | None = None


# Trigger settings for the two live feeds.
ITEM_TRIGGER = Pace(batch_cap=500_000, interval_seconds=50)
PAIR_TRIGGER = Pace(batch_cap=50, interval_seconds=5)

CATCH_UP_TRIGGER = Pace()
ZERO_INTERVAL_TRIGGER = Pace(interval_seconds=0)


@dataclass(frozen=True)
class Run:
    """Checkpoint settings for a job. A new `version` reprocesses the feed from the earliest message.

    `after_batch` is called with the batch ID after the batch is written, before it is committed to the checkpoint.
    """

    job: str
    checkpoint_root: str
    version: str = "v1"
    after_batch: Callable[[int], None] | None = None

    def checkpoint(self, topic: str) -> str:
        """Return this job's checkpoint location for `topic`."""
        return "/".join(
            [self.checkpoint_root.rstrip("/"), self.job, topic, self.version]
        )


@dataclass(frozen=True)
class Batch:
    """A staged, non-empty micro-batch.

    `load` is the load name, used as the idempotency key for writes. It includes the query ID from the checkpoint,
    so it is stable across retries and unique to this batch, even if the job restarts after losing its checkpoint.
    """

    rows: DataFrame
    size: int
    number: int
    load: str


def start_stream(
    spark: SparkSession, writer: DataStreamWriter, topic: str, run: Run, pace: Pace
) -> StreamingQuery:
    """Start `writer` with the job's query name, checkpoint location and trigger."""
    checkpoint = run.checkpoint(topic)
    if pace.interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(pace.interval_seconds * 1000)} milliseconds"
        )
    with preferring(spark, _build_stream_settings(spark, checkpoint)):
        query_name = f"{run.job}-{run.version}-{zlib.crc32(checkpoint.encode()):08x}"
        return writer.start(queryName=query_name, checkpointLocation=checkpoint)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[Batch], None],
    feeds: Sequence[Feed],
    run: Run,
    pace: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each non-empty micro-batch of `stream_df`, which reads `feeds`.

    Each batch is materialized once and released afterwards. Batches bounded by the batch cap are cached. Unbounded
    batches may contain an entire backlog, so they are staged as Parquet under the checkpoint location.
    """
    spark = stream_df.sparkSession
    topic = "+".join(feed.topic for feed in feeds)
    use_cache = pace.batch_cap and all(feed.heeds_cap(spark) for feed in feeds)

    @cache
    def get_query_id() -> str:
        return json.loads(
            Location(spark, f"{run.checkpoint(topic)}/metadata").read_text()
        )["id"]

    def stage_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with (
            staged(batch_df)
            if use_cache
            else staged_in_files(batch_df, below=run.checkpoint(topic))
        ) as staged_df:
            if row_count := staged_df.count():
                process_batch(
                    Batch(
                        staged_df, row_count, batch_id, f"{get_query_id()}-{batch_id}"
                    )
                )
        if run.after_batch:
            run.after_batch(batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        stage_and_process
    )
    return start_stream(spark, writer, topic, run, pace)


def await_queries(
    *queries: StreamingQuery, meanwhile: Sequence[Callable[[], None]] = ()
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    The `meanwhile` callbacks run every few seconds, and once more after the last query terminates.
    """
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
            for callback in meanwhile:
                callback()
    finally:
        for query in queries:
            query.stop()


def _build_stream_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    settings = dict(_ROCKSDB_STATE_CONF)
    if Location(spark, checkpoint).qualified().startswith("file:"):
        settings |= _LOCAL_CHECKPOINT_CONF
    if is_local_mode(spark):
        # Each shuffle partition has its own state store, so the default of 200 only adds overhead in local mode.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings
