"""Skew-resistant operators on ordered rows that never shuffle all rows of a key into one task.

Instead of using a plain window by key, these split each key's rows into chunks along the sort order.
Chunks are processed in parallel, then combined by a second, small window over the chunk boundaries.

`chunk_expr` arguments must be non-decreasing in the sort order. They must either inherently bound the
chunk size, as an offset block does, or come from `with_quantile_periods`.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowline.functions.times import (
    seconds_between,
    shift_seconds,
    time_bucket,
    default_timestamp,
)
from stowline.operators.lookup import lookup_join
from stowline.scratch import materialize

PERIOD = "_period"

# Several periods per task keep the load roughly balanced under hash partitioning.
_PERIODS_PER_TASK = 4
# Limits the size of the quantile sketch used to find period boundaries.
_MAX_PERIODS = 10_000


def with_quantile_periods(df: DataFrame, time_col: str) -> DataFrame:
    """Add `PERIOD`, which buckets the non-null `time_col` into periods with similar row counts. Scans `df` twice.

    Unlike hourly or daily buckets, quantile buckets also split traffic bursts.
    """
    num_periods = min(
        _PERIODS_PER_TASK
        * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MAX_PERIODS,
    )
    seconds_df = df.withColumn(
        "_seconds", seconds_between(default_timestamp(), F.col(time_col))
    )
    splits = seconds_df.approxQuantile(
        "_seconds", [i / num_periods for i in range(1, num_periods)], 0.25 / num_periods
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=sorted({-math.inf, *splits, math.inf}),
        inputCol="_seconds",
        outputCol=PERIOD,
    )
    return bucketizer.transform(seconds_df).select(
        *df.columns, F.col(PERIOD).cast("int")
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], chunk_expr: Column
) -> DataFrame:
    """Add `previous`, a struct of the preceding row's non-key columns; null for the first row of each key.

    `order_cols` must uniquely identify the rows within a key.
    """
    value_cols = [
        *order_cols,
        *[name for name in df.columns if name not in keys and name not in order_cols],
    ]
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order_cols)
    chunked = df.withColumn("_chunk", chunk_expr).repartition(*keys, "_chunk")

    lagged_rows = chunked.withColumn(
        "previous", F.lag(F.struct(*value_cols)).over(chunk_window)
    ).filter(F.isnotnull("previous"))
    boundaries = chunked.groupBy(*keys, "_chunk").agg(
        F.min(F.struct(*value_cols)).alias("_first"),
        F.max(F.struct(*value_cols)).alias("_last"),
    )
    cross_chunk_window = Window.partitionBy(*keys).orderBy("_chunk")
    first_rows = boundaries.select(
        *keys, "_first.*", F.lag("_last").over(cross_chunk_window).alias("previous")
    )
    return lagged_rows.drop("_chunk").unionByName(first_rows)


def with_row_index(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], index_col: str
) -> DataFrame:
    """Add a zero-based row index per non-null key, sorted by `order_cols`, which must be unique within a key.

    Range partitioning produces evenly sized chunks, so this suits any distribution of `order_cols`. Finding
    the ranges scans `df` twice, so stage it first if it is expensive to compute.
    """
    # Range boundaries are non-deterministic, so materialize the chunks for the steps below.
    chunks = df.repartitionByRange(*keys, *order_cols).sortWithinPartitions(
        *keys, *order_cols
    )
    position_exprs = {
        "_chunk": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    numbered = materialize(chunks.withColumns(position_exprs))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_count = F.zeroifnull(F.sum("_rows").over(preceding_window))
    offsets = (
        numbered.groupBy(*keys, "_chunk")
        .agg(F.count("*").alias("_rows"), F.min("_row").alias("_first_row"))
        .select(
            *keys, "_chunk", (preceding_count - F.col("_first_row")).alias("_shift")
        )
    )
    return lookup_join(numbered, offsets, [*keys, "_chunk"]).select(
        *df.columns, F.expr("_row + _shift").alias(index_col)
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    chunk_expr: Column,
) -> DataFrame:
    """Fill nulls in `value_col` with the last preceding non-null value for the same key.

    `order_col` must be non-null and may only have ties between rows with the same value.
    """
    chunked = df.withColumn("_chunk", chunk_expr)
    last_non_null = F.last(value_col, ignorenulls=True)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Seed each chunk with the last value from earlier chunks. Seed rows have a null `order_col`, so they sort first.
    seed_rows = (
        chunked.groupBy(*keys, "_chunk")
        .agg(
            F.max_by(value_col, F.when(F.isnotnull(value_col), F.col(order_col))).alias(
                value_col
            )
        )
        .withColumn(value_col, last_non_null.over(preceding_window))
        .filter(F.isnotnull(value_col))
    )
    fill_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        chunked.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(value_col, last_non_null.over(fill_window))
        .filter(F.isnotnull(order_col))
        .drop("_chunk")
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    chunk_expr: Column,
) -> DataFrame:
    """Return one row per run of consecutive rows with the same `value_col`, using null-safe equality.

    The result has the keys, `value_col`, `run_start` (the first `order_col` value), `run_end` (the start of
    the next run, null for the last) and `run_rows`. `order_col` must be unique within a key.
    """
    single_row_runs = df.select(
        *keys,
        value_col,
        chunk_expr.alias("_chunk"),
        F.col(order_col).alias("run_start"),
        F.lit(None).cast(df.schema[order_col].dataType).alias("run_end"),
        F.lit(1).alias("run_rows"),
    )
    runs = _merge_adjacent_runs(single_row_runs, [*keys, "_chunk"], value_col).drop(
        "_chunk"
    )
    # Only a chunk's first and last run can continue in another chunk.
    is_boundary_run = (F.col("_run") == 1) | F.isnull("run_end")
    merged_runs = _merge_adjacent_runs(runs.filter(is_boundary_run), keys, value_col)
    return runs.filter(~is_boundary_run).unionByName(merged_runs).drop("_run")


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Merge each open run (null `run_end`) with the next if their values match, or close it where the next starts."""
    window = Window.partitionBy(*keys).orderBy("run_start")
    continues_run = (
        (F.row_number().over(window) > 1)
        & F.lag("run_end").over(window).isNull()
        & F.lag(value_col).over(window).eqNullSafe(F.col(value_col))
    )
    flagged = runs.withColumns(
        {
            "_starts": ~continues_run,
            "_end": F.coalesce("run_end", F.lead("run_start").over(window)),
        }
    )
    return (
        flagged.withColumn(
            "_run",
            F.count_if("_starts").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "_run")
        .agg(
            F.min(value_col).alias(value_col),
            F.min("run_start").alias("run_start"),
            F.max_by("_end", "run_start").alias("run_end"),
            F.sum("run_rows").alias("run_rows"),
        )
    )


def merge_intervals(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, gap_seconds: int
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `gap_seconds` apart, summing all other columns.

    Intervals that start in the same `gap_seconds` bucket always merge, so they are pre-aggregated before
    the shuffle. This leaves at most one row per key and bucket, regardless of input size.
    """
    sum_cols = [name for name in df.columns if name not in (*keys, start_col, end_col)]
    aggs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *[F.sum(name).alias(name) for name in sum_cols],
    ]
    buckets = df.groupBy(
        *keys, time_bucket(F.col(start_col), gap_seconds).alias("_slot")
    ).agg(*aggs)

    window = Window.partitionBy(*keys).orderBy("_slot")
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "_starts", F.col(start_col) > shift_seconds(previous_max_end, gap_seconds)
        )
        .withColumn(
            "_span",
            F.count_if("_starts").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "_span")
        .agg(*aggs)
        .drop("_span")
    )
