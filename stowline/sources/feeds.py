"""Streaming message sources: a live Kafka topic, or a directory of Parquet files with the same schema."""

import re
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from stowline.functions.times import to_utc_ntz
from stowline.operators.skew import is_underpartitioned, repartition_to_cores
from stowline.schemas import MESSAGE_ID, TOPIC_RECORD
from stowline.sources.files import Location

# A conservative estimate of a message's size in Parquet; a typical message takes a quarter of this.
_STORED_MESSAGE_BYTES = 256


class Feed(Protocol):
    """A source that streaming jobs consume from its earliest message."""

    topic: str

    def stream(self, spark: SparkSession, batch_cap: int | None) -> DataFrame:
        """Stream the messages, limited to about `batch_cap` per trigger. Excess messages are deferred, not dropped."""

    def heeds_cap(self, spark: SparkSession) -> bool:
        """Return whether `batch_cap` affects how much each trigger reads."""

    def backlog(self, spark: SparkSession, checkpoint: str, progress: dict) -> int:
        """Return the number of unread messages after a batch, given Spark's source `progress` for that batch."""


@dataclass(frozen=True)
class Credentials:
    """A username and password. The password is omitted from the repr to keep it out of logs."""

    user: str
    password: str = field(repr=False)


@dataclass(frozen=True)
class KafkaFeed:
    """A Kafka topic source. Requires Spark's Kafka connector on the classpath.

    Offsets that the broker no longer retains are skipped instead of failing the job.
    `extra_options` are applied to Spark's reader last, e.g. `startingOffsets` or TLS settings.
    """

    servers: str
    topic: str
    login: Credentials | None = None
    extra_options: dict[str, str] = field(default_factory=dict, repr=False)

    def options(self, batch_cap: int | None, tasks: int) -> dict[str, str]:
        """Return the reader options. `tasks` sets `minPartitions`, which splits a skewed partition across tasks."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "minPartitions": str(tasks),
        }
        if batch_cap:
            options["maxOffsetsPerTrigger"] = str(batch_cap)
        if self.login:
            options |= {
                "kafka.security.protocol": "SASL_PLAINTEXT",
                "kafka.sasl.mechanism": "PLAIN",
                "kafka.sasl.jaas.config": "org.apache.kafka.common.security.plain.PlainLoginModule required"
                f" username={_quoted(self.login.user)} password={_quoted(self.login.password)};",
            }
        return options | self.extra_options

    def stream(self, spark: SparkSession, batch_cap: int | None) -> DataFrame:
        """Read the topic as a stream of topic records."""
        options = self.options(batch_cap, spark.sparkContext.defaultParallelism)
        return as_topic_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def heeds_cap(self, spark: SparkSession) -> bool:
        """Return True, since the Kafka source always applies the batch cap."""
        return True

    def backlog(self, spark: SparkSession, checkpoint: str, progress: dict) -> int:
        """Return the consumer lag at the end of the batch, summed over all partitions."""
        end_offsets = progress["endOffset"].get(self.topic, {})
        latest_offsets = (progress.get("latestOffset") or {}).get(self.topic, {})
        return sum(
            max(offset - end_offsets.get(partition, offset), 0)
            for partition, offset in latest_offsets.items()
        )


def _quoted(text: str) -> str:
    return '"' + re.sub(r'(["\\])', r"\\\1", text) + '"'


def as_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the topic record schema."""
    return kafka_df.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        "topic",
        to_utc_ntz(F.col("timestamp")).alias("msg_time"),
        F.col("timestampType").alias("msg_time_type"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


@dataclass(frozen=True)
class FolderFeed:
    """A file source that reads one Parquet file, or the Parquet files arriving anywhere under a directory.

    Each trigger reads one or more whole files: `files_per_batch` if set, otherwise as many as fit in the batch
    cap, estimated from the largest existing file. If there are no files yet, a byte limit is used instead. The
    ingestion jobs split a trigger that still exceeds the cap into several batches.
    """

    path: str
    topic: str
    schema: StructType = field(default_factory=lambda: TOPIC_RECORD)
    files_per_batch: int | None = None

    def stored(self, spark: SparkSession) -> DataFrame:
        """Read the rows that have arrived so far as a batch DataFrame."""
        return (
            spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def stream(self, spark: SparkSession, batch_cap: int | None) -> DataFrame:
        """Stream the files, oldest first."""
        reader = spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if Location(spark, self.path).is_file():
            return self._stream_file(spark, reader)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        elif batch_cap:
            reader = reader.options(**self._limit_for(spark, batch_cap))
        # By default Spark ignores files over a week older than the newest one, even if they have only just arrived.
        return reader.option("maxFileAge", "36500d").parquet(self.path)

    def heeds_cap(self, spark: SparkSession) -> bool:
        """Return whether the batch cap applies. It is ignored for a single file or when `files_per_batch` is set."""
        return not self.files_per_batch and not Location(spark, self.path).is_file()

    def backlog(self, spark: SparkSession, checkpoint: str, progress: dict) -> int:
        """Count the rows in files still unread after the batch, skipping files older than the latest one read."""
        log_df = (
            spark.read.schema("path string, timestamp long, batchId long")
            .option("ignoreMissingFiles", True)
            .json(f"{checkpoint}/sources/0")
            .filter(F.col("batchId") <= progress["endOffset"]["logOffset"])
        )
        max_mtime = F.lit(log_df.agg(F.max("timestamp")).first()[0])
        recent_df = self.stored(spark).filter(
            F.col("_metadata.file_modification_time") >= F.timestamp_millis(max_mtime)
        )
        counts_df = recent_df.groupBy(
            _normalize_file_uri("_metadata.file_path")
        ).count()
        unread_df = counts_df.join(
            log_df.filter(F.col("timestamp") == max_mtime).select(
                _normalize_file_uri("path")
            ),
            "file",
            "left_anti",
        )
        return unread_df.agg(F.sum("count")).first()[0] or 0

    def _stream_file(self, spark: SparkSession, reader: DataStreamReader) -> DataFrame:
        # Spark only streams a single file if its path is a glob pattern.
        stream_df = reader.parquet(f"{self.path[:-1]}[{self.path[-1]}]")
        if self.schema == TOPIC_RECORD and is_underpartitioned(self.stored(spark)):
            return repartition_to_cores(stream_df, MESSAGE_ID.names)
        return stream_df

    def _limit_for(self, spark: SparkSession, batch_cap: int) -> dict[str, int]:
        max_file_rows = (
            self.stored(spark)
            .groupBy("_metadata.file_path")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        if max_file_rows:
            return {"maxFilesPerTrigger": max(1, batch_cap // max_file_rows)}
        return {"maxBytesPerTrigger": batch_cap * _STORED_MESSAGE_BYTES}


def _normalize_file_uri(col_name: str) -> Column:
    """Collapse the slashes after a URI's scheme to one, and alias the result as `file`."""
    return F.regexp_replace(col_name, ":/+", ":/").alias("file")
