"""Parse raw records into one column per schema field."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowline.functions import payloads
from stowline.functions.payloads import (
    CORRUPT_RECORD_COLUMN,
    decode,
    is_json_object,
    parse_object,
)
from stowline.schemas import TEXT


def with_pushdown_barrier(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream filters.

    Spark pushes a predicate through a projection by inlining the projected expressions, which would
    re-parse a payload for every field tested. A generator blocks this pushdown.
    """
    return df.withColumn(col_name, F.explode(F.array(expr)))


def parse_messages(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the JSON object in `msg_value` and add a column for each field in `schema`. No records are dropped.

    If the payload is not a single JSON object, `readable` is false and all fields are null. If a value has the
    wrong type, `mistyped` is true and only that field is null. Include only the fields you need in `schema`,
    since the parser skips the rest.
    """
    text = F.col("_text")
    string_fields = [field.name for field in schema if field.dataType == TEXT]
    parsed_df = df.withColumn("_text", decode(F.col("msg_value"))).withColumn(
        "_parsed", parse_object(text, schema)
    )
    # Spark flags both type mismatches and malformed JSON as corrupt, so only flagged payloads are rechecked.
    corrupt_record = F.col(f"_parsed.{CORRUPT_RECORD_COLUMN}")
    sanitized_text = payloads.quote_huge_numbers(text)
    event = F.when(
        corrupt_record.isNull() | is_json_object(corrupt_record), F.col("_parsed")
    )
    validated_df = parsed_df.withColumn(
        "_read",
        event.when(
            is_json_object(sanitized_text), parse_object(sanitized_text, schema)
        ),
    )
    # Likewise, re-parse losslessly only when a string field may have lost numeric precision.
    needs_reparse = reduce(
        or_,
        [payloads.may_be_rounded(F.col("_read")[name]) for name in string_fields],
        F.lit(False),
    )
    lossless_map = F.transform_values(
        payloads.parse_tagged_map(text), lambda _, value: payloads.untag_value(value)
    )

    def restore_string_fields(field_map: Column) -> Column:
        return reduce(
            lambda acc, name: acc.withField(name, field_map[f":{name}"]),
            string_fields,
            F.col("_read"),
        )

    corrected_event = F.when(
        needs_reparse, F.transform(F.array(lossless_map), restore_string_fields)[0]
    ).otherwise(F.col("_read"))
    return with_pushdown_barrier(validated_df, "_event", corrected_event).selectExpr(
        *df.columns,
        "_event IS NOT NULL AS readable",
        f"_event.{CORRUPT_RECORD_COLUMN} IS NOT NULL AS mistyped",
        *[f"_event.`{name}`" for name in schema.names],
    )
