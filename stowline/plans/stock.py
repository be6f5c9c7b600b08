"""Daily inventory ledger per storage location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowline.operators.ranking import last_per_key

# Volumes below this are summed as decimals, so an item's arrival and departure cancel without rounding error.
_MAX_DECIMAL_VOLUME = 1e13
_DECIMAL_TYPE = "decimal(28,15)"


def build_stock_ledger(loads: DataFrame) -> DataFrame:
    """Return arrivals, departures, and closing item count and volume for each location and date with a movement.

    An item's location comes from its latest row as of the end of each date, so intraday stops are ignored. Rows are
    reduced to one per item and date, then per location and date, so window partitions have at most one row per date.
    """
    order_cols = ["dt", "place_id", "nm_id", "volume_sm"]
    events = loads.filter("shk_id <> 0").selectExpr(
        "shk_id", "date(dt) AS stock_date", *order_cols
    )
    daily_latest = last_per_key(events, ["shk_id", "stock_date"], order_cols)
    current_state = F.struct("place_id", "volume_sm")
    previous_state = F.lag(current_state).over(
        Window.partitionBy("shk_id").orderBy("stock_date")
    )
    postings = (
        daily_latest.select(
            "stock_date", current_state.alias("now"), previous_state.alias("before")
        )
        .withColumn("moved", F.expr("NOT now.place_id <=> before.place_id"))
        .selectExpr(
            "stock_date", "moved", "stack(2, 1, now, -1, before) AS (sign, held)"
        )
        .filter(F.isnotnull("held"))
        .select("stock_date", "moved", "sign", "held.*")
    )
    deltas = _build_posting_deltas(F.col("sign"), F.col("volume_sm"))
    daily_deltas = postings.groupBy("place_id", "stock_date").agg(
        F.expr("count_if(moved AND sign = 1) AS arrived"),
        F.expr("count_if(moved AND sign = -1) AS departed"),
        *[F.sum(delta).alias(name) for name, delta in deltas.items()],
    )
    running_window = (
        Window.partitionBy("place_id")
        .orderBy("stock_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        daily_deltas.withColumns(
            {name: F.sum(name).over(running_window) for name in deltas}
        )
        .filter("arrived + departed > 0")
        .selectExpr(
            "place_id",
            "stock_date",
            "arrived",
            "departed",
            "items AS closing_items",
            "double(zeroifnull(exact)) + if(huge_items > 0, huge, 0)"
            " + if(above_all > 0, double('Infinity'), 0) - if(below_all > 0, double('Infinity'), 0) AS closing_volume",
        )
    )


def _build_posting_deltas(sign: Column, volume: Column) -> dict[str, Column]:
    """Return a posting's contribution to each running total.

    Infinities can't be subtracted, so they are counted instead. NaN counts as both positive and negative infinity.
    """
    fits_decimal = F.abs(volume) < _MAX_DECIMAL_VOLUME
    is_finite = F.abs(volume) < float("inf")
    return {
        "items": sign,
        "exact": F.when(fits_decimal, (sign * volume).cast(_DECIMAL_TYPE)),
        "huge": F.when(is_finite & ~fits_decimal, sign * volume),
        "huge_items": F.when(is_finite & ~fits_decimal, sign),
        "above_all": F.when(~is_finite & (volume > 0), sign),
        "below_all": F.when(~is_finite & (-volume > 0), sign),
    }
