"""Event corrections, conflict detection and entity resolution for items and variants."""

from pyspark.sql import DataFrame, SparkSession

from stowline.plans import identity
from stowline.sources.datasets import read_dataset


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final version of each archived event, regardless of the order in which corrections arrived."""
    return identity.apply_event_corrections(
        read_dataset(spark, data_dir, "item_archive")
    )


def variant_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with multiple variants across the entire pair feed, including conflicts that span batches."""
    return identity.find_multi_variant_items(
        read_dataset(spark, data_dir, "pair_topic")
    )


def barcode_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find barcodes that were loaded for more than one variant."""
    return identity.find_multi_variant_barcodes(
        read_dataset(spark, data_dir, "item_loads")
    )


def flatten_external_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-text external IDs into a table mapping order numbers, marking codes and other IDs to items."""
    return identity.extract_external_ids(read_dataset(spark, data_dir, "item_loads"))


def item_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group item IDs that refer to the same physical item, matching on stickers, device numbers and serial numbers."""
    return identity.resolve_physical_items(
        read_dataset(spark, data_dir, "item_archive")
    )


def variant_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group variants into connected components, linking those that were reported for the same item."""
    return identity.group_connected_variants(
        read_dataset(spark, data_dir, "pair_topic")
    )


def relabel_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each loaded item's relabel chain back to its original ID, flagging broken chains and cycles."""
    return identity.trace_original_item_ids(read_dataset(spark, data_dir, "item_loads"))
