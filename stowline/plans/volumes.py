"""Transformations for the versioned product volume table.

A product's rows are ordered by version_ts and then vol, nulls first. The last row is the current version.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.functions.times import from_destination_time
from stowline.operators.asof import as_of_join
from stowline.operators.conform import fill_defaults
from stowline.operators.lookup import any_join, lookup_join
from stowline.operators.medians import median_per_key
from stowline.operators.parsing import parse_messages
from stowline.operators.ranking import last_per_key
from stowline.operators.sequences import PERIOD, collapse_runs, with_quantile_periods
from stowline.schemas import (
    BOOLEAN,
    DOUBLE,
    ITEM_EVENT,
    LONG,
    MESSAGE_ID,
    TIME,
    VOLUME_VERSION,
    columns,
    select_fields,
)
from stowline.scratch import materialize

VERSION_ORDER = ("version_ts", "vol")
VOLUME_PERIOD = columns(
    nm_id=LONG,
    valid_from=TIME,
    valid_to=TIME,
    vol=DOUBLE,
    is_current=BOOLEAN,
    versions=LONG,
)

OUTLIER_FACTOR = 10
OUTLIER_MIN_MEASUREMENTS = 3


def has_version_key() -> Column:
    """Check that nm_id and version_ts are non-null, as both are required to rank a volume row."""
    return F.isnotnull("nm_id") & F.isnotnull("version_ts")


def is_valid_volume(vol: Column) -> Column:
    """Check that a volume is finite and positive."""
    return (vol > 0) & (vol < float("inf"))


def union_updates(versions: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the stored versions with the updates that have a complete version key."""
    return versions.unionByName(updates.filter(has_version_key()))


def get_current_versions(versions: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each product's current row, plus any named aggregates over its rows. The version_ts column is optional."""
    return last_per_key(
        versions,
        ["nm_id"],
        [name for name in VERSION_ORDER if name in versions.columns],
        **aggregates
    )


def build_volume_lookup_table(versions: DataFrame) -> DataFrame:
    """Return each product's current volume using the destination's column names."""
    return get_current_versions(versions).selectExpr("nm_id", "vol AS volume_sm")


def extract_lookup_keys(records: DataFrame) -> DataFrame:
    """Parse each record's volume lookup key, nm_id, defaulting to 0 when it is missing."""
    return fill_defaults(
        parse_messages(records, select_fields(ITEM_EVENT, ["nm_id"])), ["nm_id"]
    )


def get_daily_volumes(records: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the current volumes of the products referenced by messages on each msg_time date."""
    keys = (
        extract_lookup_keys(records)
        .selectExpr("date(msg_time) AS batch_date", "nm_id")
        .distinct()
    )
    return keys.join(get_current_versions(versions), "nm_id").selectExpr(
        "batch_date", "nm_id", "vol AS volume_sm"
    )


def join_current_volumes(archive: DataFrame, versions: DataFrame) -> DataFrame:
    """Deduplicate archived messages and left join each to its product's current version."""
    messages = archive.select(*MESSAGE_ID.names, "nm_id").distinct()
    joined = any_join(
        messages, versions, ["nm_id"], VERSION_ORDER, at_most=versions.count()
    )
    return joined.selectExpr(
        *messages.columns, "version_ts IS NOT NULL AS matched", "vol", "version_ts"
    )


def get_effective_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each product's latest update if it is new to `current` ('inserted') or supersedes its row ('updated')."""
    stored = current.select("nm_id", F.struct(*VERSION_ORDER).alias("stored"))
    outcome = F.when(F.isnull("stored"), "inserted").when(
        F.struct(*VERSION_ORDER) > F.col("stored"), "updated"
    )
    return (
        get_current_versions(updates.filter(has_version_key()))
        .join(stored, "nm_id", "left")
        .select(*VOLUME_VERSION.names, outcome.alias("outcome"))
        .filter(F.isnotnull("outcome"))
    )


def build_validity_periods(versions: DataFrame) -> DataFrame:
    """Build each product's SCD Type 2 volume history. valid_to is exclusive, and null for the current period."""
    keyed_versions = with_quantile_periods(
        versions.filter(has_version_key()), "version_ts"
    )
    deduplicated = keyed_versions.groupBy("nm_id", "version_ts", PERIOD).agg(
        F.max("vol").alias("vol")
    )
    return collapse_runs(
        deduplicated, ["nm_id"], "version_ts", "vol", F.col(PERIOD)
    ).selectExpr(
        "nm_id",
        "run_start AS valid_from",
        "run_end AS valid_to",
        "vol",
        "run_end IS NULL AS is_current",
        "run_rows AS versions",
    )


def join_volumes_as_of_event(loads: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each loaded row to the volume (`volume_then`) and version in effect at its event time."""
    events = loads.select("shk_id", "nm_id", "dt", "volume_sm")
    joined = as_of_join(
        events, versions, ["nm_id"], from_destination_time(F.col("dt")), "version_ts"
    )
    return joined.withColumnRenamed("vol", "volume_then")


def with_repaired_volumes(loads: DataFrame, versions: DataFrame) -> DataFrame:
    """Backfill zero volumes with the product's current volume, if positive, and flag those rows as `repaired`."""
    positive_volumes = (
        get_current_versions(versions).filter("vol > 0").select("nm_id", "vol")
    )
    joined = lookup_join(
        loads.filter("volume_sm = 0"),
        positive_volumes,
        ["nm_id"],
        at_most=versions.count(),
    )
    backfilled = joined.withColumns(
        {"volume_sm": F.coalesce("vol", "volume_sm"), "repaired": F.isnotnull("vol")}
    )
    # Nonzero rows bypass the join, which would shuffle them if the lookup table is too large to broadcast.
    return (
        loads.filter("volume_sm <> 0")
        .withColumn("repaired", F.lit(False))
        .unionByName(backfilled.drop("vol"))
    )


def find_unmeasured_products(loads: DataFrame, versions: DataFrame) -> DataFrame:
    """Find loaded products whose current volume is absent, null or not positive, with affected row and item counts."""
    product_stats = (
        loads.filter("nm_id <> 0")
        .groupBy("nm_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.nullifzero("shk_id")).alias("item_count"),
            F.max("dt").alias("last_dt"),
        )
    )
    reason = (
        F.when(F.isnull("version_ts"), "absent")
        .when(F.isnull("vol"), "null_volume")
        .when(F.col("vol") <= 0, "not_positive")
    )
    return (
        product_stats.join(get_current_versions(versions), "nm_id", "left")
        .select("nm_id", reason.alias("reason"), "row_count", "item_count", "last_dt")
        .filter(F.isnotnull("reason"))
    )


def find_volume_outliers(versions: DataFrame) -> DataFrame:
    """Find measurements over `OUTLIER_FACTOR` times above or below their product's median, flagging current ones."""
    measurements = materialize(
        versions.filter(is_valid_volume(F.col("vol"))).distinct()
    )
    medians = median_per_key(
        measurements,
        ["nm_id"],
        "vol",
        count=F.count("*"),
        low=F.min("vol"),
        high=F.max("vol"),
    )

    def is_outlier(col_name: str) -> Column:
        vol, median = F.col(col_name), F.col("median")
        return (vol > median * OUTLIER_FACTOR) | (vol * OUTLIER_FACTOR < median)

    products_with_outliers = (
        medians.filter(
            (F.col("count") >= OUTLIER_MIN_MEASUREMENTS)
            & (is_outlier("low") | is_outlier("high"))
        )
        .join(get_current_versions(versions), "nm_id")
        .selectExpr("nm_id", "median", "version_ts AS current_ts", "vol AS current_vol")
    )
    return (
        lookup_join(
            measurements,
            products_with_outliers,
            ["nm_id"],
            "inner",
            at_most=versions.count(),
        )
        .filter(is_outlier("vol"))
        .selectExpr(
            "nm_id",
            "version_ts",
            "vol",
            "median AS median_vol",
            "version_ts = current_ts AND vol <=> current_vol AS is_current",
        )
    )
