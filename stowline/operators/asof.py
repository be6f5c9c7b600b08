"""As-of (point-in-time) joins against versioned tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.operators.sequences import PERIOD, forward_fill, with_quantile_periods
from stowline.operators.skew import SALT, salt_hot_keys

# Caps the salts per key to limit replication when a hot key also has many versions.
_MAX_LANES = 64


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    as_of: Column,
    valid_from_col: str,
) -> DataFrame:
    """Join each row to the latest version of its key whose `valid_from_col` is at or before `as_of`.

    Adds the version's non-key columns, which are null if no version matches. Ties between versions with the
    same timestamp are broken by their remaining columns.

    Instead of a physical join that pairs each row with every version of its key, rows and versions are unioned
    and sorted, and each version is forward-filled into the rows that follow it.
    """
    value_cols = [name for name in versions_df.columns if name not in keys]
    changes_df = versions_df.dropna(subset=[*keys, valid_from_col]).select(
        *keys,
        F.col(valid_from_col).alias("_at"),
        F.struct(*value_cols).alias("_version")
    )
    probe_df = df.withColumn("_at", as_of)
    # Time periods can't split rows that share a timestamp, such as rows containing only defaults. Hot keys
    # are therefore also salted, with all of their versions replicated to each salt.
    salted_df, changes_df = salt_hot_keys(
        probe_df.filter(F.isnotnull("_at")), changes_df, keys, max_salts=_MAX_LANES
    )
    timeline_df = with_quantile_periods(
        salted_df.unionByName(changes_df, allowMissingColumns=True), "_at"
    )
    ordered_df = timeline_df.withColumn(
        "_order", F.struct("_at", F.isnull("_version").alias("is_row"), "_version")
    )
    filled_df = forward_fill(
        ordered_df, [*keys, SALT], "_order", "_version", F.col(PERIOD)
    ).filter("_order.is_row")
    result_df = filled_df.unionByName(
        probe_df.filter(F.isnull("_at")), allowMissingColumns=True
    )
    return result_df.select(*df.columns, "_version.*")
