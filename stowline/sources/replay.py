"""Replay a stored table as a streaming feed, for backfills and trial runs."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowline.functions.times import time_literal
from stowline.scratch import new_scratch_path
from stowline.sources.datasets import read_validated_parquet
from stowline.sources.feeds import FolderFeed
from stowline.sources.files import Location

# Small enough that each batch of a copied table has enough files for many parallel tasks.
_ROWS_PER_FILE = 5000
_MAX_FILES_PER_BATCH = 1000


def replay_in_batches(
    spark: SparkSession, path: str, topic: str, schema: StructType, batches: int
) -> FolderFeed:
    """Return a feed that replays all rows at `path` in at most `batches` batches, for any table or cluster size.

    A table with at least `batches` files is read in place. Otherwise it is first copied into smaller files.
    """
    df = read_validated_parquet(spark, path, schema)
    file_count = len(df.inputFiles())
    if file_count < batches:
        batch_size = max(1, math.ceil(df.count() / batches))
        rows_per_file = math.ceil(
            batch_size
            / min(_MAX_FILES_PER_BATCH, math.ceil(batch_size / _ROWS_PER_FILE))
        )
        path = new_scratch_path(spark)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        file_count = len(spark.read.schema(schema).parquet(path).inputFiles())
    return FolderFeed(path, topic, schema, math.ceil(file_count / batches))


class TimedReplay:
    """A feed that starts empty and replays stored messages one `msg_time` period at a time.

    `boundaries` are the timestamps at which a new period starts. A job that catches up after each delivery reads
    every period, even an empty one, as exactly one batch.
    """

    def __init__(self, records_df: DataFrame, topic: str, boundaries: Sequence[str]):
        scratch_dir = Location(
            records_df.sparkSession, new_scratch_path(records_df.sparkSession)
        )
        self._held = scratch_dir / "held"
        self._inbox = scratch_dir / "inbox"
        self._pending = [f"period={index}" for index in range(len(boundaries) + 1)]
        self.feed = FolderFeed(self._inbox.path, topic, records_df.schema)

        period = sum(
            (
                (F.col("msg_time") >= time_literal(boundary)).cast("int")
                for boundary in boundaries
            ),
            F.lit(0),
        )
        records_df.withColumn("period", period).write.partitionBy("period").parquet(
            self._held.path
        )
        for name in set(self._pending) - set(self._held.names()):
            records_df.limit(0).write.parquet((self._held / name).path)
        self._inbox.make_folder()

    def deliver_next(self) -> None:
        """Publish the next period's messages to the feed."""
        name = self._pending.pop(0)
        (self._held / name).move_to(self._inbox / name)
