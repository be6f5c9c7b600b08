"""Warehouse intake reports.

The destination often has multiple rows per item and uses 0 for unknown ids. Most reports therefore
aggregate to one row per item first, which also distributes skewed groups across all tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowline.functions.times import (
    NEVER_EXPIRES_DESTINATION_YEAR,
    UNKNOWN_DATE,
    seconds_between,
)
from stowline.operators.conform import fill_defaults
from stowline.operators.medians import median_per_key
from stowline.operators.ranking import (
    first_per_key,
    last_per_key,
    most_frequent,
    top_n_per_key,
)
from stowline.operators.sequences import with_previous_row
from stowline.plans.items import (
    get_accepted_messages,
    enrich,
    has_event_time,
    has_event_key,
)
from stowline.scratch import materialize

SHORT_SHELF_LIFE_DAYS = 30


def count_distinct_nonzero(id_col: str) -> Column:
    """Return an aggregate expression that counts distinct non-zero ids."""
    return F.count_distinct(F.nullifzero(id_col))


def is_perishable() -> Column:
    """Check that a loaded row has a real expiry date rather than an "unknown" or "never expires" sentinel."""
    return F.year("expire_dt").between(1971, int(NEVER_EXPIRES_DESTINATION_YEAR) - 1)


def build_warehouse_rollup(records: DataFrame, volume_versions: DataFrame) -> DataFrame:
    """Roll up rows, items and volume of accepted messages by day, warehouse, office and grand total (`grain`)."""
    rollup_cols = ["office_id", "wh_id", "event_date"]
    messages = get_accepted_messages(
        records, ["office_id", "wh_id", "shk_id", "nm_id", "dt"]
    )
    scan_counts = materialize(
        fill_defaults(messages, ["office_id", "wh_id"])
        .withColumn("event_date", F.to_date("dt"))
        .groupBy(*rollup_cols, "shk_id", "nm_id")
        .agg(F.count("*").alias("scans"))
    )
    grain = (
        F.when(F.isnotnull("event_date"), "day")
        .when(F.isnotnull("wh_id"), "warehouse")
        .when(F.isnotnull("office_id"), "office")
        .otherwise("total")
    )
    return (
        enrich(scan_counts, volume_versions, scan_counts.count())
        .rollup(*rollup_cols)
        .agg(
            F.sum("scans").alias("row_count"),
            count_distinct_nonzero("shk_id").alias("item_count"),
            F.expr("sum(scans * volume_sm) AS total_volume"),
            F.expr("sum(if(volume_sm = 0, scans, 0)) AS unmeasured_rows"),
        )
        .select(grain.alias("grain"), "*")
    )


def summarize_deliveries(loads: DataFrame) -> DataFrame:
    """Summarize items, surplus, volume, receiving time range, products and lines per delivery (gi_id)."""
    valid_df = loads.filter((F.col("gi_id") != 0) & has_event_key())
    totals = (
        valid_df.groupBy("gi_id", "shk_id")
        .agg(
            F.min("dt").alias("dt"),
            F.max("volume_sm").alias("volume"),
            F.expr("bool_or(is_surplus = 1) AS surplus"),
        )
        .groupBy("gi_id")
        .agg(
            F.count("*").alias("item_count"),
            F.count_if("surplus").alias("surplus_items"),
            F.sum("volume").alias("total_volume"),
            F.min("dt").alias("started_dt"),
            F.max("dt").alias("finished_dt"),
        )
    )
    distinct_counts = valid_df.groupBy("gi_id").agg(
        count_distinct_nonzero("nm_id").alias("products"),
        count_distinct_nonzero("invdet_id").alias("delivery_lines"),
    )
    return totals.join(distinct_counts, "gi_id")


def summarize_containers(loads: DataFrame) -> DataFrame:
    """Summarize items, products and volume per container (tare), with the type reported for the most items."""
    valid_df = loads.filter("tare <> 0 AND shk_id <> 0")
    totals = (
        valid_df.groupBy("tare", "shk_id")
        .agg(F.max("volume_sm").alias("volume"))
        .groupBy("tare")
        .agg(
            F.count("*").alias("item_count"),
            F.sum("volume").alias("total_volume"),
            F.expr("count_if(volume = 0) AS unmeasured_items"),
        )
    )
    product_counts = valid_df.groupBy("tare").agg(
        count_distinct_nonzero("nm_id").alias("products")
    )
    container_types = (
        valid_df.groupBy("tare", F.nullif("tare_type", F.lit("")).alias("tare_type"))
        .agg(F.count_distinct("shk_id").alias("items"))
        .groupBy("tare")
        .agg(
            F.coalesce(most_frequent("tare_type", "items"), F.lit("")).alias(
                "tare_type"
            )
        )
    )
    return (
        totals.join(product_counts, "tare")
        .join(container_types, "tare")
        .select(
            "tare",
            "tare_type",
            "item_count",
            "products",
            "total_volume",
            "unmeasured_items",
        )
    )


def compute_occupancy(loads: DataFrame) -> DataFrame:
    """Aggregate items, products and volume per storage location, using the latest record for each item."""
    order_cols = ["dt", "place_id", "nm_id", "volume_sm"]
    return (
        last_per_key(
            loads.filter("shk_id <> 0").select("shk_id", *order_cols),
            ["shk_id"],
            order_cols,
        )
        .groupBy("place_id")
        .agg(
            F.count("*").alias("item_count"),
            count_distinct_nonzero("nm_id").alias("products"),
            F.sum("volume_sm").alias("total_volume"),
            F.min("dt").alias("oldest_dt"),
        )
    )


def rank_weekly_products(loads: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by item count per week (starting Monday), with their share of the weekly total."""
    product_totals = (
        loads.filter((F.col("nm_id") != 0) & has_event_key())
        .groupBy(
            F.trunc(F.to_date("dt"), "week").alias("week_start"), "nm_id", "shk_id"
        )
        .agg(F.max("volume_sm").alias("volume"))
        .groupBy("week_start", "nm_id")
        .agg(F.count("*").alias("item_count"), F.sum("volume").alias("total_volume"))
    )
    product_totals = materialize(product_totals)
    weekly_totals = product_totals.groupBy("week_start").agg(
        F.sum("item_count").alias("week_items")
    )
    return (
        top_n_per_key(
            product_totals,
            ["week_start"],
            [F.desc("item_count"), F.asc("nm_id")],
            top_n,
            "product_rank",
        )
        .join(weekly_totals, "week_start")
        .selectExpr(
            "week_start",
            "product_rank",
            "nm_id",
            "item_count",
            "total_volume",
            "item_count / week_items AS item_share",
        )
    )


def compute_rolling_product_totals(loads: DataFrame) -> DataFrame:
    """Compute daily and rolling 7-day row counts and volume per product, plus a cumulative row count."""
    cumulative_window = Window.partitionBy("nm_id").orderBy("day")
    rolling_window = cumulative_window.rangeBetween(-6, 0)
    return (
        loads.filter(has_event_time())
        .groupBy("nm_id", F.to_date("dt").alias("event_date"))
        .agg(F.count("*").alias("row_count"), F.sum("volume_sm").alias("day_volume"))
        .withColumn("day", F.unix_date("event_date"))
        .withColumns(
            {
                "rows_7d": F.sum("row_count").over(rolling_window),
                "volume_7d": F.sum("day_volume").over(rolling_window),
                "rows_to_date": F.sum("row_count").over(cumulative_window),
            }
        )
        .drop("day")
    )


def summarize_shelf_life(loads: DataFrame) -> DataFrame:
    """Summarize each supplier's items by remaining shelf life at their first scan."""
    order_cols = ["dt", "expire_dt", "supplier_id", "volume_sm"]
    first_scans = first_per_key(
        loads.filter(has_event_key()).select("shk_id", *order_cols),
        ["shk_id"],
        order_cols,
    )
    expiry = F.to_date("expire_dt")
    days_left = F.datediff(expiry, F.to_date("dt"))
    sentinel_label = F.when(expiry == F.to_date(F.lit(UNKNOWN_DATE)), "unknown").when(
        F.year(expiry) >= int(NEVER_EXPIRES_DESTINATION_YEAR), "unlimited"
    )
    shelf_life = (
        sentinel_label.when(days_left < 0, "expired")
        .when(days_left <= SHORT_SHELF_LIFE_DAYS, "short")
        .otherwise("long")
    )
    return first_scans.groupBy("supplier_id", shelf_life.alias("shelf_life")).agg(
        F.count("*").alias("item_count"),
        F.sum("volume_sm").alias("total_volume"),
        F.min(F.when(sentinel_label.isNull(), days_left)).alias("min_days_left"),
    )


def summarize_state_transitions(loads: DataFrame) -> DataFrame:
    """Count item transitions between each pair of states, with the exact mean and median wait time."""
    events = loads.filter(has_event_key()).select("shk_id", "dt", "state_id").distinct()
    # Stored timestamps have one-second precision, which bounds an item's distinct events in each daily chunk.
    transitions = materialize(
        with_previous_row(events, ["shk_id"], ["dt", "state_id"], F.to_date("dt"))
        .filter(F.isnotnull("previous"))
        .select(
            F.col("previous.state_id").alias("from_state"),
            F.col("state_id").alias("to_state"),
            seconds_between(F.col("previous.dt"), F.col("dt")).alias("wait"),
        )
    )
    wait_stats = median_per_key(
        transitions,
        ["from_state", "to_state"],
        "wait",
        transitions=F.count("*"),
        mean=F.avg("wait"),
    )
    return wait_stats.selectExpr(
        "from_state",
        "to_state",
        "transitions",
        "mean AS mean_wait_seconds",
        "median AS median_wait_seconds",
    )
