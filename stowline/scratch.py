"""Caching, checkpointing and staging of intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stowline.session import preferring, is_local_mode
from stowline.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Compressing cached columns takes as long as parsing the messages, and staged rows are read only a few times.
_UNCOMPRESSED_CACHE_CONF = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which all executors can reach.

    Only a single-process session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not checkpoint_dir and not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="stowline-"))
    return (checkpoint_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch directory path accessible to all executors."""
    return f"{get_shared_folder(spark)}/stowline-{uuid.uuid4().hex}"


def coalesce_for_write(
    rows: DataFrame, max_rows: int, rows_per_file: int = 500_000
) -> DataFrame:
    """Coalesce shuffle output of at most `max_rows` rows to avoid writing many small files."""
    return rows.coalesce(max_rows // rows_per_file + 1)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and delete the upstream shuffle files without waiting for garbage collection."""
    checkpointed_df = materialize(rows)
    rows.rdd.cleanShuffleDependencies()
    return checkpointed_df


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet files, which support column pruning but are not cleaned up by Spark.

    Use this in iterative algorithms. A checkpoint inherits Spark's size estimate, which every join multiplies
    until, after a dozen iterations, planning takes longer than execution. Files report their actual size.
    """
    scratch_path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse within the block and unpersist on exit, even on error.

    Lineage is preserved, so Spark can recompute cached partitions after an executor is lost.
    """
    with preferring(rows.sparkSession, _UNCOMPRESSED_CACHE_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def staged_in_files(
    rows: DataFrame, *partition_by: str, below: str | None = None
) -> Iterator[DataFrame]:
    """Like `staged`, but write Parquet to the shared directory so that large datasets cannot fill executor disks.

    `below` sets the parent of the staging directory. A job that always passes its own dedicated path overwrites
    any files left behind by a killed run.
    """
    spark = rows.sparkSession
    staging_dir = Location(
        spark, f"{below}/staged" if below else new_scratch_path(spark)
    )
    try:
        rows.write.parquet(
            staging_dir.path, "overwrite", partitionBy=partition_by or None
        )
        yield spark.read.schema(rows.schema).parquet(staging_dir.path)
    finally:
        staging_dir.remove()
