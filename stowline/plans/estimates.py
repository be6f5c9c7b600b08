"""Cardinality and quantile estimates from mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowline.functions.times import seconds_between
from stowline.operators.parsing import parse_messages
from stowline.plans.feed_health import get_messages_with_event_time
from stowline.schemas import BINARY, DATE, ITEM_EVENT, LONG, columns, select_fields

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

PRODUCT_SKETCH = columns(wh_id=LONG, msg_date=DATE, products=BINARY)

_DAILY_ESTIMATES = {
    "shk_id": "est_items",
    "nm_id": "est_products",
    "employee_id": "est_employees",
}


def estimate_daily_cardinality(records: DataFrame) -> DataFrame:
    """Count messages and estimate distinct items, products and employees per msg_time date."""
    estimates = [
        F.hll_sketch_estimate(F.hll_sketch_agg(field, HLL_PRECISION)).alias(name)
        for field, name in _DAILY_ESTIMATES.items()
    ]
    return (
        parse_messages(records, select_fields(ITEM_EVENT, _DAILY_ESTIMATES))
        .groupBy(F.to_date("msg_time").alias("msg_date"))
        .agg(F.count("*").alias("messages"), *estimates)
    )


def build_product_sketches(archive: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of product ids per warehouse and msg_time date."""
    return (
        archive.dropna(subset=["wh_id", "nm_id"])
        .groupBy("wh_id", F.to_date("msg_time").alias("msg_date"))
        .agg(F.hll_sketch_agg("nm_id", HLL_PRECISION).alias("products"))
    )


def estimate_rolling_cardinality(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate rolling 7-day and cumulative distinct products per warehouse."""
    cumulative_window = Window.partitionBy("wh_id").orderBy("day")
    rolling_window = cumulative_window.rangeBetween(-6, 0)
    return sketches.withColumn("day", F.unix_date("msg_date")).select(
        "wh_id",
        "msg_date",
        F.count("*").over(rolling_window).cast("int").alias("days_covered"),
        F.hll_sketch_estimate(F.hll_union_agg("products").over(rolling_window)).alias(
            "est_products_7d"
        ),
        F.hll_sketch_estimate(
            F.hll_union_agg("products").over(cumulative_window)
        ).alias("est_products_to_date"),
    )


def estimate_delay_quantiles(archive: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 delay in seconds from event time to message time per warehouse."""
    delay = seconds_between(F.col("event_utc"), F.col("msg_time"))
    return (
        get_messages_with_event_time(archive.filter(F.isnotnull("wh_id")), "wh_id")
        .groupBy("wh_id")
        .agg(
            F.count("*").alias("messages"),
            F.percentile_approx(delay, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
        )
        .selectExpr(
            "wh_id",
            "messages",
            "q[0] AS p50_seconds",
            "q[1] AS p90_seconds",
            "q[2] AS p99_seconds",
        )
    )
