"""Band joins, which match rows on equal keys and timestamps within a tolerance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.functions.times import shift_seconds, time_bucket
from stowline.operators.skew import SALT, salt_hot_keys

# Each task cross-joins its share of a hot bucket, so one side needs much finer salting than in a lookup join.
_BURST_ROW_COST = 100


def explode_adjacent_buckets(timestamp: Column, bucket_seconds: int) -> Column:
    """Return a generator expression that emits the time bucket of `timestamp` and the two adjacent buckets."""
    bucket = time_bucket(timestamp, bucket_seconds)
    return F.explode(F.array(bucket - 1, bucket, bucket + 1))


def band_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    tolerance_seconds: int,
) -> DataFrame:
    """Join rows with equal keys whose timestamps are at most `tolerance_seconds` apart. Scans both sides twice.

    Rows are compared only within the same or adjacent time buckets, so cost scales with the number of matches
    rather than quadratically with rows per key. Buckets that are hot on either side are salted in two dimensions.
    """
    bucket_keys = [*keys, "_slot"]
    left_df = left_df.withColumn(
        "_slot", time_bucket(F.col(left_time_col), tolerance_seconds)
    )
    right_df = right_df.withColumn(
        "_slot", explode_adjacent_buckets(F.col(right_time_col), tolerance_seconds)
    )
    left_df, right_df = (
        df.withColumnRenamed(SALT, "_strip")
        for df in salt_hot_keys(left_df, right_df, bucket_keys, _BURST_ROW_COST)
    )
    right_df, left_df = salt_hot_keys(right_df, left_df, [*bucket_keys, "_strip"])

    join_keys = [*bucket_keys, "_strip", SALT]
    # An explicit count stops Spark from coalescing partitions that have small input but large join output.
    left_df = left_df.repartition(
        int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *join_keys
    )
    right_time = F.col(right_time_col)
    within_tolerance = F.col(left_time_col).between(
        shift_seconds(right_time, -tolerance_seconds),
        shift_seconds(right_time, tolerance_seconds),
    )
    return (
        left_df.join(right_df, join_keys)
        .filter(within_tolerance)
        .drop("_slot", "_strip", SALT)
    )
