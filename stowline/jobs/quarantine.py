"""Split a feed into valid and quarantined messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from stowline.operators.lookup import is_broadcastable_by_row_count
from stowline.plans.validation import with_faults
from stowline.schemas import MESSAGE_ID, TEXT, TOPIC_RECORD, columns
from stowline.sources.sinks import align_to_sink_schema
from stowline.sources.tables import Table

QUARANTINED_MESSAGE = columns(
    TOPIC_RECORD, faults=ArrayType(columns(field_name=TEXT, reason=TEXT))
)


def quarantine_invalid_records(
    records_df: DataFrame, valid_table: Table, quarantine_table: Table
) -> None:
    """Overwrite both tables, routing each record unchanged to one. Invalid records include their validation errors."""
    validated_df = with_faults(records_df)
    is_valid = F.size("faults") == 0
    quarantine_table.replace(
        align_to_sink_schema(quarantine_table, validated_df.filter(~is_valid))
    )

    invalid_ids_df = quarantine_table.read().select(*MESSAGE_ID.names)
    if is_broadcastable_by_row_count(invalid_ids_df, at_most=invalid_ids_df.count()):
        valid_df = records_df.join(
            F.broadcast(invalid_ids_df), MESSAGE_ID.names, "left_anti"
        )
    else:
        # Revalidating all payloads is cheaper than shuffling them.
        valid_df = validated_df.filter(is_valid)
    valid_table.replace(align_to_sink_schema(valid_table, valid_df))
    validate_split(records_df, valid_table.read(), invalid_ids_df)


def validate_split(records_df: DataFrame, *split_dfs: DataFrame) -> None:
    """Raise unless the splits together contain every input message exactly once and nothing else."""
    deltas_df = records_df.selectExpr(*MESSAGE_ID.names, "-1 AS surplus")
    for split_df in split_dfs:
        deltas_df = deltas_df.unionByName(
            split_df.selectExpr(*MESSAGE_ID.names, "1 AS surplus")
        )
    mismatch = (
        deltas_df.groupBy(*MESSAGE_ID.names)
        .agg(F.sum("surplus").alias("surplus"))
        .filter("surplus <> 0")
        .first()
    )
    if mismatch:
        reason = "was lost" if mismatch.surplus < 0 else "was written once too often"
        raise RuntimeError(
            f"The message at offset {mismatch.msg_offset} of partition {mismatch.msg_partition} {reason}"
        )
