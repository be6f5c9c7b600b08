"""Input datasets and an isolated output directory for a single query."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stowline.operators.skew import is_underpartitioned, repartition_to_cores
from stowline.schemas import MESSAGE_ID, REJECTED_MESSAGE
from stowline.scratch import new_scratch_path
from stowline.sources.datasets import DATASETS, dataset_path, read_dataset
from stowline.sources.feeds import FolderFeed
from stowline.sources.folders import Folder
from stowline.sources.replay import TimedReplay, replay_in_batches
from stowline.sources.tables import Table
from stowline.streaming.runner import Run
from stowline.streaming.service import Job
from stowline.streaming.settings import read_jobs, write_settings

# Number of micro-batches used to replay a stored table through stateful jobs.
REPLAY_BATCH_COUNT = 3


def read_for_parsing(
    spark: SparkSession, data_dir: str, name: str = "item_topic"
) -> DataFrame:
    """Read a stored topic, repartitioning it if needed so that parsing uses all cores."""
    records_df = read_dataset(spark, data_dir, name)
    return (
        repartition_to_cores(records_df, MESSAGE_ID.names)
        if is_underpartitioned(records_df)
        else records_df
    )


class Workspace:
    """Reads datasets from a data directory and provides tables and checkpoints in an isolated output directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._output = new_scratch_path(spark)

    def input_path(self, name: str) -> str:
        """Return the path of an input dataset."""
        return dataset_path(self.data_dir, name)

    def read(self, name: str) -> DataFrame:
        """Read an input dataset."""
        return read_dataset(self.spark, self.data_dir, name)

    def read_volumes(self) -> DataFrame:
        """Read the current contents of the input volume table."""
        return self.read("product_volumes")

    def feed(self, name: str, batches: int = REPLAY_BATCH_COUNT) -> FolderFeed:
        """Return a feed that streams an input dataset in at most `batches` micro-batches."""
        return replay_in_batches(
            self.spark, self.input_path(name), name, DATASETS[name], batches
        )

    def replay(self, name: str, cutoffs: Sequence[str]) -> TimedReplay:
        """Return a replay that delivers a stored topic one time range at a time, split at `cutoffs`."""
        return TimedReplay(
            read_for_parsing(self.spark, self.data_dir, name), name, cutoffs
        )

    def path(self, name: str) -> str:
        """Return a path under the output directory."""
        return f"{self._output}/{name}"

    def folder(self, name: str, schema: StructType) -> Folder:
        """Return a plain Parquet sink under the output directory."""
        return Folder(self.spark, self.path(name), schema)

    def table(self, name: str, schema: StructType, key: Sequence[str] = ()) -> Table:
        """Return a table under the output directory that supports upserts and atomic writes."""
        return Table(self.spark, self.path(name), schema, key)

    def catalog_copy(self, name: str) -> str:
        """Copy an input dataset to a regular Spark catalog table and return the table name."""
        table_name = f"{name}_{uuid.uuid4().hex}"
        self.read(name).write.option("path", self.path(name)).saveAsTable(
            table_name, "parquet"
        )
        return table_name

    def rejects(self) -> Folder:
        """Return the dead-letter table for rejected messages."""
        return self.folder("rejects", REJECTED_MESSAGE)

    def run(self, job_name: str, version: str = "v1") -> Run:
        """Return a job's run configuration, with checkpoints under the output directory."""
        return Run(job_name, self.path("checkpoints"), version)

    def job_settings(self, kind: str, topic: str) -> dict:
        """Build the settings for an ingestion job that reads a stored topic and writes to the output directory.

        A stored topic consists entirely of backlog, so it is processed as a single batch.
        """
        return {
            "name": kind,
            "kind": kind,
            "source": {"topic": topic, "path": self.input_path(topic)},
            "destination": self.path(f"{kind}/loads"),
            "rejects": self.path(f"{kind}/rejects"),
            "checkpoint_root": self.path("checkpoints"),
            "batch_cap": None,
        }

    def jobs(self, *settings: dict) -> list[Job]:
        """Write `settings` to a file in the output directory and load the jobs from it."""
        write_settings(self.spark, self.path("jobs.json"), settings)
        return read_jobs(self.spark, self.path("jobs.json"))
