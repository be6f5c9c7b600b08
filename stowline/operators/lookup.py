"""Many-to-one joins, which find at most one match per row and so never fan out."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField

from stowline.operators.ranking import first_per_key, last_per_key
from stowline.operators.skew import SALT, salt_hot_keys
from stowline.schemas import BINARY, BOOLEAN, DATE, DOUBLE, INT, LONG, TEXT, TIME
from stowline.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.stowline.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_FIXED_WIDTH_TYPES = (BOOLEAN, DATE, DOUBLE, INT, LONG, TIME)
_WORD_BYTES = 8

MAX_LISTED_KEYS = 20_000
_KEY_RANGES = 64


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    at_most: int | None = None,
) -> DataFrame:
    """Join `df` to a lookup table that has one row per key. `how` is left, inner, left_semi or left_anti.

    The lookup table is broadcast only if it is known to be small enough. Otherwise both sides are shuffled and
    the hot keys of `df` are salted. This scans `df` twice, so stage it first if it is expensive to compute.

    `at_most` is a known upper bound on the lookup table's row count. If it is missing or inconclusive, the
    table is eagerly materialized and measured.
    """
    lookup_df, can_broadcast = _check_broadcastable(lookup_df, at_most)
    if not can_broadcast:
        return salted_lookup_join(df, lookup_df, keys, how)
    return _select_left_columns_first(
        df, df.join(F.broadcast(lookup_df), list(keys), how)
    )


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like `lookup_join`, but skip the size check and broadcast. Use for lookup tables about as large as `df`."""
    salted_df, salted_lookup_df = salt_hot_keys(df, lookup_df, keys)
    return _select_left_columns_first(
        df, salted_df.join(salted_lookup_df, [*keys, SALT], how).drop(SALT)
    )


def semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], at_most: int | None = None
) -> DataFrame:
    """Return the rows whose key exists in `other_df`. `at_most` is an upper bound on its row count."""
    return lookup_join(
        df, other_df.select(*keys).distinct(), keys, "left_semi", at_most
    )


def prefilter_lookup_table(
    lookup_df: DataFrame, df: DataFrame, keys: Sequence[str], at_most: int | None = None
) -> DataFrame:
    """Filter a lookup table to the join keys in `df`, if that is possible without shuffling the table.

    If there are too many keys to broadcast, filtering costs more than it saves and the table is returned unchanged.
    """
    keys_df, can_broadcast = _check_broadcastable(df.select(*keys).distinct(), at_most)
    return (
        lookup_df.join(F.broadcast(keys_df), list(keys), "left_semi").select(
            *lookup_df.columns
        )
        if can_broadcast
        else lookup_df
    )


def build_key_pushdown_filter(
    df: DataFrame, key: str, max_listed: int = MAX_LISTED_KEYS
) -> Column:
    """Build a predicate that matches every integer `key` in `df` and can be pushed down to Parquet or a database.

    Uses an IN list, or a few covering ranges if there are more than `max_listed` keys. `df` should be staged.
    """
    keys_df = df.select(key).dropna().distinct()
    key_values = keys_df.limit(max_listed + 1).toArrow()[key].to_pylist()
    if len(key_values) <= max_listed:
        return F.expr(
            f"`{key}` IN ({', '.join(f'{value}L' for value in key_values)})"
            if key_values
            else "false"
        )
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    bucket_width = (max_key - min_key) // _KEY_RANGES + 1
    ranges = (
        keys_df.groupBy(F.expr(f"`{key}` DIV {bucket_width}"))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return F.expr(
        " OR ".join(
            f"`{key}` >= {low}L AND `{key}` <= {high}L" for _, low, high in ranges
        )
    )


def any_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    at_most: int | None = None,
) -> DataFrame:
    """Deduplicate `lookup_df` to the last row per key by `order`, then left join to it. Unmatched rows get nulls."""
    return lookup_join(df, last_per_key(lookup_df, keys, order), keys, at_most=at_most)


def any_self_join(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aliases: Mapping[str, str],
    at_most: int | None = None,
) -> DataFrame:
    """Add columns from the first row of each key by `order`. `aliases` maps source column names to output names."""
    first_df = first_per_key(
        df.select(*dict.fromkeys([*keys, *order, *aliases])), keys, order
    )
    lookup_df = first_df.select(
        *keys, *[F.col(name).alias(new_name) for name, new_name in aliases.items()]
    )
    return lookup_join(df, lookup_df, keys, at_most=at_most)


def is_broadcastable_by_row_count(df: DataFrame, at_most: int | None) -> bool:
    """Return whether the row count bound alone shows that `df` can be broadcast. Requires fixed-width columns."""
    if at_most is None or any(
        field.dataType not in _FIXED_WIDTH_TYPES for field in df.schema
    ):
        return False
    return at_most * _estimate_fixed_row_bytes(df) <= _get_broadcast_threshold(
        df.sparkSession
    )


def _select_left_columns_first(left_df: DataFrame, joined_df: DataFrame) -> DataFrame:
    return joined_df.select(*dict.fromkeys([*left_df.columns, *joined_df.columns]))


def _check_broadcastable(df: DataFrame, at_most: int | None) -> tuple[DataFrame, bool]:
    """Return `df`, materialized if its size had to be measured, and whether it is small enough to broadcast."""
    if is_broadcastable_by_row_count(df, at_most):
        return df, True
    df = materialize(df)
    return df, _measure_size_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def _estimate_fixed_row_bytes(df: DataFrame) -> int:
    return _WORD_BYTES * (1 + len(df.columns))


def _measure_size_bytes(df: DataFrame) -> int:
    variable_sizes = [
        _estimate_variable_bytes(field)
        for field in df.schema
        if field.dataType not in _FIXED_WIDTH_TYPES
    ]
    return (
        df.agg(
            F.sum(sum(variable_sizes, F.lit(_estimate_fixed_row_bytes(df))))
        ).first()[0]
        or 0
    )


def _estimate_variable_bytes(field: StructField) -> Column:
    if field.dataType in (TEXT, BINARY):
        size = F.octet_length(field.name)
    elif (
        isinstance(field.dataType, ArrayType)
        and field.dataType.elementType in _FIXED_WIDTH_TYPES
    ):
        size = F.array_size(field.name) * _WORD_BYTES
    else:
        size = F.octet_length(F.col(field.name).cast("string")) * _WORD_BYTES
    return F.coalesce(size, F.lit(0))
