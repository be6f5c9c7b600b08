"""Sketch-based approximate queries and machine learning models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.learning import forecast, suppliers, surplus, volumes
from stowline.operators import bloom
from stowline.plans import estimates
from stowline.plans.volumes import extract_lookup_keys
from stowline.queries.workspace import Workspace, read_for_parsing
from stowline.scratch import materialize, staged_in_files
from stowline.sources.datasets import read_dataset


def approx_distinct_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct counts of items, products and employees directly from the raw feed."""
    return estimates.estimate_daily_cardinality(read_for_parsing(spark, data_dir))


def approx_rolling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per warehouse and day, and merge them into seven-day and cumulative distinct product counts."""
    workspace = Workspace(spark, data_dir)
    sketches = workspace.table("sketches", estimates.PRODUCT_SKETCH)
    sketches.replace(estimates.build_product_sketches(workspace.read("item_archive")))
    return estimates.estimate_rolling_cardinality(sketches.read())


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per warehouse, to help choose a late-data threshold."""
    return estimates.estimate_delay_quantiles(
        read_dataset(spark, data_dir, "item_archive")
    )


def approx_volume_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the feed's products and use it to prefilter the volume table, with no false negatives."""
    workspace = Workspace(spark, data_dir)
    filter_table = workspace.table("feed_keys", bloom.BLOOM_FILTER)
    with staged_in_files(
        extract_lookup_keys(read_for_parsing(spark, data_dir)).select("nm_id")
    ) as keys:
        filter_table.replace(bloom.build_bloom_filter(keys, "nm_id"))
    candidates = bloom.apply_bloom_filter(
        workspace.read_volumes().select("nm_id"), filter_table.read(), "nm_id"
    )
    return candidates.groupBy("nm_id").agg(F.count("*").alias("stored_rows"))


def learn_missing_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each loaded product's volume from supply and packaging features, without using its own label."""
    loads = read_dataset(spark, data_dir, "item_loads")
    versions = read_dataset(spark, data_dir, "product_volumes")
    return volumes.predict_volumes(loads, versions)


def learn_surplus_risk(
    spark: SparkSession, data_dir: str, test_from: str = "2024-02-12"
) -> DataFrame:
    """Train a surplus classifier on items scanned before `test_from`, save it and score every item."""
    workspace = Workspace(spark, data_dir)
    examples = materialize(
        surplus.build_item_examples(workspace.read("item_loads"), test_from)
    )
    surplus.train(examples, workspace.path("model"))
    return surplus.score(examples, workspace.path("model"))


def forecast_warehouse_intake(
    spark: SparkSession, data_dir: str, first_day: str = "2023-12-18"
) -> DataFrame:
    """Forecast daily message counts per warehouse for the two weeks from `first_day`, alongside the actuals."""
    daily_counts = forecast.count_daily_messages(
        read_dataset(spark, data_dir, "item_archive")
    )
    return forecast.forecast_messages(daily_counts, date.fromisoformat(first_day))


def cluster_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster suppliers into five segments by the quantity and type of goods they supply."""
    return suppliers.segment_suppliers(
        suppliers.build_supplier_profiles(read_dataset(spark, data_dir, "item_loads"))
    )
