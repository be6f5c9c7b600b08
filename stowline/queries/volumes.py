"""Maintenance and lookup queries for the product volume table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.jobs.maintenance import merge_volumes
from stowline.plans import volumes
from stowline.queries.workspace import Workspace, read_for_parsing
from stowline.schemas import DOUBLE, LONG, TEXT, TIME, VOLUME_VERSION, columns
from stowline.sources.datasets import read_dataset


def current_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the versioned volume table to the latest record for each product."""
    workspace = Workspace(spark, data_dir)
    compacted_table = workspace.folder(
        "volumes",
        columns(nm_id=LONG, volume_sm=DOUBLE, version_ts=TIME, stored_rows=LONG),
    )
    current_df = volumes.get_current_versions(
        workspace.read_volumes(), stored_rows=F.count("*")
    )
    compacted_table.replace(current_df.withColumnRenamed("vol", "volume_sm"))
    return compacted_table.read()


def volumes_for_batch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day of the feed, return the current volumes of the products that appear on that day."""
    return volumes.get_daily_volumes(
        read_for_parsing(spark, data_dir), _read_volume_versions(spark, data_dir)
    )


def any_volume_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up at most one volume row per archived message, with nulls for unmatched messages."""
    return volumes.join_current_volumes(
        read_dataset(spark, data_dir, "item_archive"),
        _read_volume_versions(spark, data_dir),
    )


def merge_volume_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the volume updates into a table of current volumes and report the merge outcome for each product."""
    workspace = Workspace(spark, data_dir)
    target_table = workspace.table(
        "volumes", columns(VOLUME_VERSION, outcome=TEXT), key=["nm_id"]
    )
    target_table.replace(
        volumes.get_current_versions(workspace.read_volumes()).withColumn(
            "outcome", F.lit("unchanged")
        )
    )
    merge_volumes(
        workspace.read("volume_updates"),
        target_table,
        workspace.folder("set_aside", VOLUME_VERSION),
        "volume_updates",
    )
    return target_table.read()


def volume_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history table from stored versions and updates, with one row per product and period of unchanged volume."""
    workspace = Workspace(spark, data_dir)
    history_table = workspace.folder("history", volumes.VOLUME_PERIOD)
    history_table.replace(
        volumes.build_validity_periods(
            volumes.union_updates(
                workspace.read_volumes(), workspace.read("volume_updates")
            )
        )
    )
    return history_table.read()


def volume_as_of_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's loaded volume alongside the volume valid at event time, using an as-of join."""
    return volumes.join_volumes_as_of_event(
        read_dataset(spark, data_dir, "item_loads"),
        _read_volume_versions(spark, data_dir),
    )


def products_without_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loaded products that need a volume measurement, with the number of items affected."""
    return volumes.find_unmeasured_products(
        read_dataset(spark, data_dir, "item_loads"),
        _read_volume_versions(spark, data_dir),
    )


def volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers among each product's stored volumes, such as values recorded in the wrong unit."""
    return volumes.find_volume_outliers(_read_volume_versions(spark, data_dir))


def _read_volume_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "product_volumes")
