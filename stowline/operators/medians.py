"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.operators.lookup import lookup_join


def median_per_key(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    accuracy: int = 10_000,
    **aggregates: Column,
) -> DataFrame:
    """Compute the exact `median` of `value_col` per key, plus any named aggregates. Scans `df` twice.

    Spark's exact median holds every distinct value of a group in one task. For large groups, a quantile sketch
    first finds bounds just below and above the median, and all values are clamped to them. This preserves the
    median while reducing the distinct values to a few per `accuracy` input values.
    """
    margin = 3 / accuracy
    bounds = F.percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy)
    bounds_df = (
        df.groupBy(*keys)
        .agg(bounds.alias("_bracket"), F.count(value_col).alias("_values"))
        .filter(F.col("_values") > accuracy)
        .selectExpr(*keys, "_bracket[0] AS _low", "_bracket[1] AS _high")
    )
    value = F.col(value_col)
    low = F.col("_low")
    high = F.col("_high")
    clamped = F.when(value < low, low).when(value > high, high).otherwise(value)
    return (
        lookup_join(df, bounds_df, keys)
        .groupBy(*keys)
        .agg(
            F.median(clamped).alias("median"),
            *[agg_expr.alias(name) for name, agg_expr in aggregates.items()],
        )
    )
