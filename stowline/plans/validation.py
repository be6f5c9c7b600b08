"""Field-level validation and profiling of messages."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.functions import payloads, times
from stowline.operators.conform import TargetColumn, is_rejected, invalid_field_names
from stowline.operators.parsing import parse_messages, with_pushdown_barrier
from stowline.plans.items import STAGED_COLUMNS, clean_messages
from stowline.schemas import BOOLEAN, ITEM_EVENT, LONG, MESSAGE_ID, TEXT, select_fields

REQUIRED_FIELDS = ("shk_id", "dt")

# String fields accept any JSON value, so only the others can have a type mismatch.
_TYPED_FIELDS = [field.name for field in ITEM_EVENT if field.dataType != TEXT]
_FLAG_FIELDS = [field.name for field in ITEM_EVENT if field.dataType == BOOLEAN]
_FIELD_STATES = {"absent": 0, "json_null": 1, "mistyped": 2, "filled": 3}


def validate_event_times(events: DataFrame) -> DataFrame:
    """Return each event's dt in UTC and the destination time zone, with status 'ok', 'missing' or 'invalid'."""
    is_missing = F.isnull("dt")
    utc = F.col("event_utc")
    return events.withColumn("event_utc", times.parse_utc(F.col("dt"))).select(
        *MESSAGE_ID.names,
        F.when(is_missing, "missing")
        .when(utc.isNull(), "invalid")
        .otherwise("ok")
        .alias("status"),
        "event_utc",
        F.when(is_missing, times.default_timestamp())
        .otherwise(times.to_destination_time(utc))
        .alias("event_local"),
    )


def validate_expiry_dates(events: DataFrame) -> DataFrame:
    """Return each event's expiry as it would be stored, with status 'ok', 'sentinel', 'missing' or 'invalid'."""
    raw_expiry = F.col("expire_dt")
    status = (
        F.when(raw_expiry.isNull(), "missing")
        .when(F.isnull("expiry"), "invalid")
        .when(
            times.date_part(raw_expiry).contains(times.NEVER_EXPIRES_SOURCE_YEAR),
            "sentinel",
        )
        .otherwise("ok")
    )
    expiry = times.parse_expiry(F.coalesce(raw_expiry, F.lit(times.UNKNOWN_DATE)))
    return events.withColumn("expiry", expiry).select(
        *MESSAGE_ID.names, status.alias("status"), "expiry"
    )


def summarize_conformance(events: DataFrame) -> DataFrame:
    """Count conforming, defaulted and invalid values for each staged column."""

    def build_stats(target: TargetColumn) -> Column:
        non_null = F.count(target.name)
        valid = F.count(target.fitted())
        return F.struct(
            F.lit(target.name).alias("column_name"),
            non_null.alias("present"),
            valid.alias("conforming"),
        )

    return (
        events.agg(
            F.count("*").alias("total"),
            F.array(*map(build_stats, STAGED_COLUMNS.values())).alias("lines"),
        )
        .select("total", F.inline("lines"))
        .selectExpr(
            "column_name",
            "conforming",
            "total - present AS defaulted",
            "present - conforming AS invalid",
        )
    )


def count_rejections(records: DataFrame) -> DataFrame:
    """Count the messages rejected by the main job per msg_time date, warehouse and invalid field.

    A message is counted once for each invalid field. `sole_reason` counts messages with no other invalid field.
    """
    return (
        clean_messages(records, ["wh_id"])
        .filter(is_rejected())
        .withColumn("field_name", F.explode(invalid_field_names()))
        .groupBy(F.to_date("msg_time").alias("msg_date"), "wh_id", "field_name")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.size(invalid_field_names()) == 1).alias("sole_reason"),
        )
    )


def with_faults(records: DataFrame) -> DataFrame:
    """Add `faults`, an array of (field_name, reason) validation errors that is empty for valid records.

    An unparseable payload gets a single error, 'no_payload' or 'malformed'. Otherwise each field gets
    the first applicable error of 'mistyped', 'missing', 'invalid_time' and 'out_of_range'.
    """
    targets_to_validate = [
        target for target in STAGED_COLUMNS.values() if target.can_refuse
    ]
    parsed = _with_mistyped_fields(
        records, [target.name for target in targets_to_validate]
    )
    field_errors = F.concat(
        F.transform(
            "mistyped_fields", lambda name: _build_field_error(name, F.lit("mistyped"))
        ),
        F.array_compact(F.array(*map(_get_value_error, targets_to_validate))),
    )
    payload_error = _build_field_error(
        F.lit(""),
        F.when(F.length("msg_value") > 0, "malformed").otherwise("no_payload"),
    )
    errors = F.when(F.col("readable"), field_errors).otherwise(F.array(payload_error))
    return with_pushdown_barrier(parsed, "faults", errors).select(
        *records.columns, "faults"
    )


def recovered_fields(records: DataFrame) -> DataFrame:
    """Return one row per mistyped field, with its value coerced to an integer or boolean where unambiguous.

    Integers are recovered from values like "12" and 12.0, booleans from 1, 0, "true" and "false".
    """
    mistyped_values = (
        _with_mistyped_fields(records)
        .filter("mistyped")
        .select(
            *MESSAGE_ID.names,
            "mistyped_fields",
            F.explode(payloads.parse_tagged_map(_decode_payload())),
        )
        .withColumn("field_name", payloads.string_value(F.col("key")))
        .filter("array_contains(mistyped_fields, field_name)")
    )
    text = payloads.string_value(F.col("value"))
    number = payloads.number_literal(F.col("value"))
    integer_text = F.when(text.rlike(r"\A-?\d+\z"), text).when(
        number.rlike(r"\A-?\d+\.0+\z"), F.substring_index(number, ".", 1)
    )
    boolean_value = F.when(number.isin("1", "0"), number == "1").when(
        text.isin("true", "false"), text == "true"
    )
    is_boolean_field = F.col("field_name").isin(_FLAG_FIELDS)
    return mistyped_values.select(
        *MESSAGE_ID.names,
        "field_name",
        F.when(~is_boolean_field, integer_text.try_cast("long")).alias(
            "recovered_integer"
        ),
        F.when(is_boolean_field, boolean_value).alias("recovered_flag"),
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Count absent, null, mistyped, populated and distinct values per schema field across parseable messages.

    Every field of every message is aggregated, so the grouping keys are kept narrow: field and state are encoded
    as integers, and integer and boolean values aren't cast to strings.
    """
    field_name = F.lit(ITEM_EVENT.names)[F.col("position")]
    state = (
        F.when(F.isnotnull("number") | F.isnotnull("text"), _FIELD_STATES["filled"])
        .when(
            F.array_contains("mistyped_fields", field_name), _FIELD_STATES["mistyped"]
        )
        .when(F.array_contains("sent_fields", field_name), _FIELD_STATES["json_null"])
        .otherwise(_FIELD_STATES["absent"])
    )
    has_state = {name: F.col("state") == code for name, code in _FIELD_STATES.items()}
    # Spark's fast hash map doesn't support null keys. The state distinguishes these placeholders from a real 0 or "".
    value_keys = [F.coalesce("number", F.lit(0)), F.coalesce("text", F.lit(""))]
    # Ensure every field has an output row even if no message is parseable.
    all_fields = records.sparkSession.range(1).select(
        F.explode(F.lit([*range(len(ITEM_EVENT))])).alias("position")
    )
    return (
        _explode_fields(records)
        .groupBy("position", state.alias("state"), *value_keys)
        .count()
        .unionByName(all_fields, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            *[
                F.sum(F.when(has_state[name], F.col("count")).otherwise(0)).alias(name)
                for name in _FIELD_STATES
            ],
            F.count_if(has_state["filled"]).alias("distinct_values"),
        )
        .select(field_name.alias("field_name"), *_FIELD_STATES, "distinct_values")
    )


def undeclared_members(records: DataFrame) -> DataFrame:
    """Count top-level fields that aren't in the schema by name and JSON type, with first and last seen times."""
    has_undeclared = F.exists(
        F.json_object_keys(_decode_payload()), lambda name: ~_is_declared(name)
    )
    return (
        records.filter(
            F.when(has_undeclared, payloads.is_json_object(_decode_payload()))
        )
        .select("msg_time", F.explode(payloads.parse_tagged_map(_decode_payload())))
        .select(
            payloads.string_value(F.col("key")).alias("member_name"),
            payloads.json_type(F.col("value")).alias("json_type"),
            "msg_time",
        )
        .filter(~_is_declared(F.col("member_name")))
        .groupBy("member_name", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )


def _with_mistyped_fields(
    records: DataFrame, extra_fields: Iterable[str] = ()
) -> DataFrame:
    """Parse records and add `mistyped_fields`, the names of fields that had a JSON value but were parsed as null.

    Only the few payloads with a type mismatch are parsed a second time to identify those fields.
    """
    parsed = parse_messages(
        records, select_fields(ITEM_EVENT, [*_TYPED_FIELDS, *extra_fields])
    )
    entries = F.map_entries(payloads.parse_json_map(_decode_payload()))
    non_null_keys = F.filter(entries, lambda entry: entry["value"].isNotNull())["key"]
    parsed_as_null = F.array(*[F.when(F.isnull(name), name) for name in _TYPED_FIELDS])
    mistyped_fields = F.when(
        F.col("mistyped"), F.array_intersect(non_null_keys, parsed_as_null)
    ).otherwise(F.array())
    return parsed.withColumn("mistyped_fields", mistyped_fields)


def _explode_fields(records: DataFrame) -> DataFrame:
    """Return one row per parseable message and schema field, with the message's `mistyped_fields` and `sent_fields`.

    `position` is the field's index in the schema. Integers and booleans go in `number`, all other values in `text`.
    """
    numbers = {
        field.name: F.col(field.name).cast(LONG)
        for field in ITEM_EVENT
        if field.dataType in (LONG, BOOLEAN)
    }
    strings = {
        name: F.col(name).cast(TEXT) for name in ITEM_EVENT.names if name not in numbers
    }
    return (
        _with_mistyped_fields(records, ITEM_EVENT.names)
        .filter("readable")
        .select(
            "mistyped_fields",
            F.json_object_keys(_decode_payload()).alias("sent_fields"),
            F.array(
                *[numbers.get(name, F.lit(None)) for name in ITEM_EVENT.names]
            ).alias("numbers"),
            F.array(
                *[strings.get(name, F.lit(None)) for name in ITEM_EVENT.names]
            ).alias("texts"),
        )
        .select("*", F.posexplode("numbers").alias("position", "number"))
        .selectExpr(
            "mistyped_fields",
            "sent_fields",
            "position",
            "number",
            "texts[position] AS text",
        )
    )


def _get_value_error(target: TargetColumn) -> Column:
    """Return a field's validation error, excluding type mismatches, or null if there is none."""
    name = F.lit(target.name)
    is_null = F.isnull(target.name)
    reason = F.lit("out_of_range" if target.limits else "invalid_time")
    error = F.when(
        ~is_null & target.fitted().isNull(), _build_field_error(name, reason)
    )
    if target.name not in REQUIRED_FIELDS:
        return error
    return error.when(
        is_null & ~F.array_contains("mistyped_fields", name),
        _build_field_error(name, F.lit("missing")),
    )


def _build_field_error(field_name: Column, reason: Column) -> Column:
    return F.struct(field_name.alias("field_name"), reason.alias("reason"))


def _is_declared(name: Column) -> Column:
    return name.isin(ITEM_EVENT.names)


def _decode_payload() -> Column:
    return payloads.decode(F.col("msg_value"))
