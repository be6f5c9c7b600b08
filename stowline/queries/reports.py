"""Warehouse intake and inventory reports."""

from pyspark.sql import DataFrame, SparkSession

from stowline.plans import intake, stock
from stowline.queries.workspace import read_for_parsing
from stowline.sources.datasets import read_dataset


def warehouse_intake_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up events, items and volume from raw messages by office, warehouse and day, with subtotals."""
    return intake.build_warehouse_rollup(
        read_for_parsing(spark, data_dir),
        read_dataset(spark, data_dir, "product_volumes"),
    )


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each delivery's items, volume, surplus and receiving duration."""
    return intake.summarize_deliveries(read_dataset(spark, data_dir, "item_loads"))


def tare_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the contents of each container."""
    return intake.summarize_containers(read_dataset(spark, data_dir, "item_loads"))


def place_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the items and volume at each storage location, based on each item's latest event."""
    return intake.compute_occupancy(read_dataset(spark, data_dir, "item_loads"))


def place_stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each storage location's daily ledger of arrivals, departures, and closing item count and volume."""
    return stock.build_stock_ledger(read_dataset(spark, data_dir, "item_loads"))


def top_products_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's ten most handled products."""
    return intake.rank_weekly_products(read_dataset(spark, data_dir, "item_loads"))


def product_rolling_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, rolling seven-day and cumulative event counts and volume per product."""
    return intake.compute_rolling_product_totals(
        read_dataset(spark, data_dir, "item_loads")
    )


def shelf_life_at_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the remaining shelf life of each supplier's items at their first scan."""
    return intake.summarize_shelf_life(read_dataset(spark, data_dir, "item_loads"))


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report item state transition counts and dwell times."""
    return intake.summarize_state_transitions(
        read_dataset(spark, data_dir, "item_loads")
    )
