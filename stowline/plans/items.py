"""Validation, cleaning and enrichment rules for item messages in the main job.

Batch and streaming jobs share these functions to keep their behavior consistent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.functions.times import parse_event_time, parse_expiry, default_timestamp
from stowline.operators.conform import (
    TargetColumn,
    get_accepted_rows,
    conform,
    fill_defaults,
)
from stowline.operators.lookup import lookup_join, prefilter_lookup_table
from stowline.operators.parsing import parse_messages
from stowline.plans.volumes import build_volume_lookup_table
from stowline.schemas import ITEM_EVENT, ITEM_LOAD, select_fields

# The source tag that both feeds write to the destination's entry column.
FEED_ENTRY = "shkCreate_kafka"

# Messages carry signed 64-bit integers, so ids cannot exceed the signed maximum.
UNSIGNED_64 = (0, 2**63 - 1)
UNSIGNED_32 = (0, 2**32 - 1)

# Valid ranges for the destination's unsigned id columns. Only supplier_box_id is signed.
_LIMITS = {
    "shk_id": UNSIGNED_64,
    "chrt_id": UNSIGNED_64,
    "nm_id": UNSIGNED_64,
    "employee_id": UNSIGNED_64,
    "place_id": UNSIGNED_64,
    "tare": UNSIGNED_64,
    "gi_id": UNSIGNED_64,
    "supplier_id": UNSIGNED_32,
    "invdet_id": UNSIGNED_64,
}
_CONVERSIONS = {"dt": parse_event_time, "expire_dt": parse_expiry}

# The 18 destination columns that come from the message itself.
STAGED_COLUMNS = {
    field.name: TargetColumn(
        field.name,
        field.dataType,
        _CONVERSIONS.get(field.name),
        _LIMITS.get(field.name),
    )
    for field in ITEM_LOAD
    if field.name in ITEM_EVENT.names
}


def has_event_time() -> Column:
    """Check that a cleaned or loaded row has a non-default event time."""
    return F.col("dt") != default_timestamp()


def has_event_key() -> Column:
    """Check that a cleaned or loaded row has both a non-zero item id and a non-default event time."""
    return (F.col("shk_id") != 0) & has_event_time()


def clean_events(events: DataFrame) -> DataFrame:
    """Conform parsed events to the 18 staged columns; see `conform` for the result."""
    return conform(events, list(STAGED_COLUMNS.values()))


def clean_messages(
    records: DataFrame, fields: Sequence[str] = tuple(STAGED_COLUMNS)
) -> DataFrame:
    """Parse and conform topic records, one row per record; malformed payloads get default values.

    Only `fields` and the fields that can fail validation are parsed. Fields not in the destination
    schema are left as parsed. Split the result with `get_accepted_rows` and `get_rejected_rows`.
    """
    targets = [
        target
        for target in STAGED_COLUMNS.values()
        if target.can_refuse or target.name in fields
    ]
    return conform(
        parse_messages(
            records,
            select_fields(ITEM_EVENT, [*[target.name for target in targets], *fields]),
        ),
        targets,
    )


def get_accepted_messages(
    records: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the record columns in `keep` and the cleaned `fields` of messages that the main job would load."""
    return get_accepted_rows(clean_messages(records, fields)).selectExpr(*keep, *fields)


def with_current_volume(
    df: DataFrame, volume_versions: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Add `volume_sm`, the current volume of each row's product; null if there is none.

    The volume table is prefiltered to the products in `df`, which should be staged. The lookup side of
    the join then has at most `row_count` rows, regardless of the table's size.
    """
    filtered_versions = prefilter_lookup_table(
        volume_versions, df, ["nm_id"], at_most=row_count
    )
    return lookup_join(
        df, build_volume_lookup_table(filtered_versions), ["nm_id"], at_most=row_count
    )


def with_entry(df: DataFrame, entry: str = FEED_ENTRY) -> DataFrame:
    """Add the `entry` column, which identifies the source feed."""
    return df.withColumn("entry", F.lit(entry))


def enrich(
    df: DataFrame, volume_versions: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Enrich accepted rows with the current product volume (0 if unknown) and the source feed tag."""
    return with_entry(
        fill_defaults(
            with_current_volume(df, volume_versions, row_count), ["volume_sm"]
        )
    )
