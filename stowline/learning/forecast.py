"""Forecast daily message counts per warehouse.

A forecast is the product of the warehouse's level, a weekday seasonality factor and the global trend.
Deliveries make daily counts very noisy, so per-warehouse seasonality and the trend are shrunk towards
their priors unless the history supports them. All history is used, with exponentially decaying weights.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stowline.scratch import materialize

# Half-life of the sample weights. Weights are constant within each week to avoid favouring any weekday.
HALF_LIFE_WEEKS = 8

# Relative prior standard deviations: a warehouse's weekday factor around the global one, and weekly growth around 0.
_WEEKDAY_PRIOR_STDDEV = 0.1
_WEEKLY_GROWTH_PRIOR_STDDEV = 0.03


def count_daily_messages(archive_df: DataFrame) -> DataFrame:
    """Count distinct `messages` per warehouse and `day` of msg_time."""
    grouped = archive_df.filter(F.isnotnull("wh_id")).groupBy(
        "wh_id", F.to_date("msg_time").alias("day")
    )
    return grouped.agg(
        F.count_distinct("msg_partition", "msg_offset").alias("messages")
    )


def forecast_messages(
    daily_df: DataFrame, forecast_start: date, horizon_days: int = 14
) -> DataFrame:
    """Return `forecast` and `actual` message counts from `forecast_start` for each warehouse with prior history.

    The model is fitted only on days before `forecast_start`.
    """
    daily_df = materialize(daily_df)
    history_df = materialize(_build_weighted_history(daily_df, forecast_start))
    forecast_dates = _explode_date_range(
        F.lit(forecast_start), F.lit(forecast_start + timedelta(horizon_days - 1))
    )
    growth_df = (
        _estimate_daily_growth(history_df)
        .withColumn("day", forecast_dates)
        .selectExpr(
            "day",
            "greatest(1 + zeroifnull(growth * (unix_date(day) - centre)), 0) AS growth_factor",
        )
    )
    return (
        history_df.groupBy("wh_id")
        .agg(F.max("level").alias("level"))
        .select("*", forecast_dates.alias("day"))
        .withColumn("weekday", F.weekday("day"))
        .join(_estimate_weekday_factors(history_df), ["wh_id", "weekday"], "left")
        .join(growth_df, "day")
        .join(daily_df, ["wh_id", "day"], "left")
        .selectExpr(
            "wh_id",
            "day AS forecast_date",
            "zeroifnull(messages) AS actual",
            "level * coalesce(weekday_factor, 1) * growth_factor AS forecast",
        )
    )


def _explode_date_range(start: Column, end: Column) -> Column:
    return F.explode(
        F.transform(
            F.sequence(F.lit(0), F.datediff(end, start)),
            lambda offset: F.date_add(start, offset),
        )
    )


def _build_weighted_history(daily_df: DataFrame, forecast_start: date) -> DataFrame:
    """Zero-fill each warehouse's days since its first message, adding a decay `weight` and weighted mean `level`."""
    history_df = daily_df.filter(F.col("day") < forecast_start)
    age_weeks = F.floor((F.datediff(F.lit(forecast_start), "day") - 1) / 7)
    return (
        history_df.groupBy("wh_id")
        .agg(F.min("day").alias("since"))
        .select(
            "wh_id",
            _explode_date_range(
                F.col("since"), F.lit(forecast_start - timedelta(1))
            ).alias("day"),
        )
        .join(history_df, ["wh_id", "day"], "left")
        .fillna({"messages": 0})
        .withColumns(
            {
                "weekday": F.weekday("day"),
                "weight": F.pow(0.5, age_weeks / HALF_LIFE_WEEKS),
            }
        )
        .withColumn("level", _weighted_mean("messages", Window.partitionBy("wh_id")))
    )


def _weighted_mean(expr: str, window: WindowSpec | None = None) -> Column:
    """Return the weighted mean of a SQL expression, as an aggregate or over a window."""
    sums = [F.sum(F.expr(f"weight * ({expr})")), F.sum("weight")]
    return F.try_divide(*[total.over(window) if window else total for total in sums])


def _effective_sample_size() -> Column:
    """Return an aggregate expression for Kish's effective sample size of the weighted rows."""
    return F.expr("try_divide(pow(sum(weight), 2), sum(weight * weight))")


def _estimate_weekday_factors(history_df: DataFrame) -> DataFrame:
    """Estimate weekday factors per warehouse, shrinking noisier estimates further towards the global factor."""
    global_factors_df = history_df.groupBy("weekday").agg(
        F.try_divide(_weighted_mean("messages"), _weighted_mean("level")).alias(
            "common"
        )
    )
    warehouse_window = Window.partitionBy("wh_id")
    weekday_stats_df = (
        history_df.withColumn("ratio", F.try_divide("messages", "level"))
        .groupBy("wh_id", "weekday")
        .agg(
            _weighted_mean("ratio").alias("own"),
            _weighted_mean("ratio * ratio").alias("square"),
            _effective_sample_size().alias("weeks"),
        )
        .withColumn(
            "variance",
            F.expr("try_divide(greatest(square - own * own, 0) * weeks, weeks - 1)"),
        )
        .withColumn(
            "dispersion",
            F.try_divide(
                F.sum("variance").over(warehouse_window),
                F.sum("own").over(warehouse_window),
            ),
        )
    )
    prior_variance = F.pow(F.col("common") * _WEEKDAY_PRIOR_STDDEV, 2)
    warehouse_weight = F.zeroifnull(
        F.try_divide(
            prior_variance, prior_variance + F.expr("dispersion * common / weeks")
        )
    )
    factor = F.col("common") + warehouse_weight * (F.col("own") - F.col("common"))
    return weekday_stats_df.join(global_factors_df, "weekday").select(
        "wh_id", "weekday", factor.alias("weekday_factor")
    )


def _estimate_daily_growth(history_df: DataFrame) -> DataFrame:
    """Return one row with the relative daily `growth` across all warehouses and its reference day (`centre`)."""
    weekday_window = Window.partitionBy("weekday")
    regression_df = (
        history_df.groupBy(F.unix_date("day").alias("x"), "weekday", "weight")
        .agg(F.expr("try_divide(sum(messages), sum(level)) AS busy"))
        .withColumns(
            {
                "dx": F.col("x") - _weighted_mean("x", weekday_window),
                "dy": F.col("busy") - _weighted_mean("busy", weekday_window),
            }
        )
        .agg(
            _weighted_mean("x").alias("centre"),
            *[
                _weighted_mean(f"d{left} * d{right}").alias(left + right)
                for left, right in ("xx", "xy", "yy")
            ],
            _effective_sample_size().alias("days"),
        )
        .withColumn("slope", F.expr("if(xx > 1, xy / xx, NULL)"))
        .withColumn(
            "slope_variance",
            F.expr("try_divide(greatest(yy - slope * xy, 0), xx * (days - 1))"),
        )
    )
    prior_variance = (_WEEKLY_GROWTH_PRIOR_STDDEV / 7) ** 2
    return regression_df.select(
        "centre",
        (
            F.col("slope") * prior_variance / (F.col("slope_variance") + prior_variance)
        ).alias("growth"),
    )
