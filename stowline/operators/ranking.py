"""Select rows and values per group, using map-side reduction before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by `order`, plus any named aggregates over the key's rows.

    Nulls sort first and NaN last. The remaining columns break ties, so the result is independent of input order.
    """
    return _select_one_per_key(df, keys, order, F.max, aggregates)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like `last_per_key`, but return the first row per key by `order`."""
    return _select_one_per_key(df, keys, order, F.min, aggregates)


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
    aggregates: dict[str, Column],
) -> DataFrame:
    tiebreaker_cols = [
        name for name in df.columns if name not in keys and name not in order
    ]
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(F.struct(*order, *tiebreaker_cols)).alias("_row"),
        *[agg_expr.alias(name) for name, agg_expr in aggregates.items()],
    )
    return aggregated_df.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns], *aggregates
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the mode of pre-counted values. Ignores nulls and picks the smallest value on a tie."""
    candidate = F.struct(
        F.negative(count_col).alias("rarity"), F.col(value_col).alias("value")
    )
    return F.min(F.when(F.isnotnull(value_col), candidate))["value"]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows per key by `order`, with a 1-based row number in `rank_col`.

    For limits up to 1000, Spark applies the limit in each task before the shuffle, so large groups add no extra cost.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(F.col(rank_col) <= n)
