"""Serialize parsed messages back into topic records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.operators.parsing import parse_messages
from stowline.schemas import BINARY, ITEM_EVENT, MESSAGE_ID, TEXT
from stowline.sources.folders import Folder
from stowline.sources.sinks import align_to_sink_schema


def republish(archive_df: DataFrame, topic: str, destination: Folder) -> None:
    """Overwrite `destination` with one topic record per archived message and validate the round trip.

    Payloads omit null fields, and the message key is the product id. No cleaning is applied.
    """
    messages_df = archive_df.select(
        *MESSAGE_ID.names,
        "msg_time",
        F.col("nm_id").cast(TEXT).cast(BINARY).alias("msg_key"),
        F.to_json(F.struct(*ITEM_EVENT.names), {"ignoreNullFields": "true"})
        .cast(BINARY)
        .alias("msg_value"),
    )
    records_df = messages_df.distinct().withColumns(
        {"topic": F.lit(topic), "msg_time_type": F.lit(0)}
    )
    destination.replace(align_to_sink_schema(destination, records_df))
    validate_round_trip(archive_df, destination.read())


def validate_round_trip(archive_df: DataFrame, records_df: DataFrame) -> None:
    """Raise unless parsing `records_df` reproduces every message in `archive_df`. Only ids and hashes are shuffled."""
    hash_inputs = [
        expr for name in ITEM_EVENT.names for expr in (F.isnull(name), F.col(name))
    ]
    comparison_cols = [*MESSAGE_ID.names, F.xxhash64(*hash_inputs).alias("digest")]
    parsed_df = (
        parse_messages(records_df, ITEM_EVENT)
        .filter("readable")
        .select(*comparison_cols)
    )
    if (
        mismatch := archive_df.select(*comparison_cols)
        .join(parsed_df, parsed_df.columns, "left_anti")
        .first()
    ):
        raise RuntimeError(
            f"The fields at offset {mismatch.msg_offset} of partition {mismatch.msg_partition} didn't come back"
        )
