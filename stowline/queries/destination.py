"""Queries that repair the loaded destination table and keep it and its summaries in sync with the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.jobs import maintenance, totals
from stowline.plans.feed_health import reconcile
from stowline.plans.items import get_accepted_messages, enrich
from stowline.plans.volumes import union_updates
from stowline.queries.workspace import Workspace, read_for_parsing
from stowline.schemas import BOOLEAN, ITEM_LOAD, LONG, TEXT, columns
from stowline.scratch import staged_in_files
from stowline.sources.datasets import read_dataset


def repair_missing_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill volumes in a copy of the destination for products measured since the load."""
    workspace = Workspace(spark, data_dir)
    destination = workspace.table("loads", columns(ITEM_LOAD, repaired=BOOLEAN))
    destination.replace(
        workspace.read("item_loads").withColumn("repaired", F.lit(False))
    )
    maintenance.backfill_missing_volumes(
        destination,
        union_updates(workspace.read_volumes(), workspace.read("volume_updates")),
    )
    return destination.read()


def remove_replayed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the destination without the exact duplicates caused by replayed batches."""
    workspace = Workspace(spark, data_dir)
    deduplicated = workspace.folder("loads", columns(ITEM_LOAD, copies=LONG))
    maintenance.deduplicate_loads(workspace.read("item_loads"), deduplicated)
    return deduplicated.read()


def merge_topic_into_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a copy of the destination, so redelivered and corrected events replace existing rows."""
    workspace = Workspace(spark, data_dir)
    target = workspace.table(
        "loads", columns(ITEM_LOAD, outcome=TEXT), key=maintenance.EVENT_KEY
    )
    target.replace(workspace.read("item_loads").withColumn("outcome", F.lit("kept")))
    records = read_for_parsing(spark, data_dir)
    maintenance.merge_messages(
        records, workspace.read_volumes(), target, workspace.rejects(), "item_topic"
    )
    return target.read()


def refresh_supplier_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the destination's daily supplier summary, then incrementally merge the feed into it."""
    workspace = Workspace(spark, data_dir)
    summary = totals.supplier_days_folder(spark, workspace.path("supplier_days"))
    totals.add_to_supplier_days(summary, workspace.read("item_loads"), "item_loads")
    fields = ["supplier_id", "dt", "nm_id", "is_surplus", "has_excise"]
    with staged_in_files(
        get_accepted_messages(read_for_parsing(spark, data_dir), fields)
    ) as events:
        totals.add_to_supplier_days(
            summary,
            enrich(events, workspace.read_volumes(), events.count()),
            "item_topic",
        )
    return summary.read()


def reconcile_topic_with_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed and destination by day: events in both, not yet loaded, or no longer in the feed."""
    return reconcile(
        read_for_parsing(spark, data_dir), read_dataset(spark, data_dir, "item_loads")
    )
