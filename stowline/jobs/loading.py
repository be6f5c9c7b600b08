"""Batch-load stored messages into a destination using the same rules as the streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowline.functions.times import floor_time
from stowline.operators.conform import (
    keep_rejected_payloads,
    get_rejected_rows,
    sorted_out,
    waive_violations,
)
from stowline.operators.lookup import lookup_join
from stowline.plans.items import STAGED_COLUMNS, clean_events, clean_messages, enrich
from stowline.plans.pairs import clean_pairs, self_match
from stowline.schemas import ARCHIVED_EVENT, ITEM_LOAD, MESSAGE_ID, TEXT, TIME, columns
from stowline.scratch import materialize
from stowline.sources.folders import Folder
from stowline.sources.sinks import Sink, align_to_sink_schema
from stowline.sources.tables import Table

BACKFILLED_ITEM = columns(MESSAGE_ID, ITEM_LOAD)
BATCHED_ITEM_LOAD = columns(MESSAGE_ID, ITEM_LOAD, batch_start=TIME)
REJECTED_EVENT = columns(ARCHIVED_EVENT, rejection=TEXT)


def date_partitioned_folder(
    spark: SparkSession, path: str, schema: StructType
) -> Folder:
    """Return a folder of loaded items partitioned by `event_date`, derived from dt."""
    return Folder(spark, path, schema, event_date=F.to_date("dt"))


def backfill_items(
    records_df: DataFrame,
    versions_df: DataFrame,
    destination: Folder | Table,
    rejects: Folder | Table,
) -> None:
    """Clean and enrich an entire stored topic, overwriting `destination` and `rejects`."""
    with sorted_out(keep_rejected_payloads(clean_messages(records_df))) as (
        valid_df,
        rejected_df,
    ):
        rejects.replace(align_to_sink_schema(rejects, rejected_df))
        destination.replace(
            align_to_sink_schema(
                destination, enrich(valid_df, versions_df, valid_df.count())
            )
        )


def backfill_pairs(
    records_df: DataFrame, destination: Folder | Table, rejects: Folder | Table
) -> None:
    """Self-match an entire stored two-field topic as one batch, overwriting `destination` and `rejects`."""
    with sorted_out(keep_rejected_payloads(clean_pairs(records_df))) as (
        valid_df,
        rejected_df,
    ):
        rejects.replace(align_to_sink_schema(rejects, rejected_df))
        destination.replace(
            align_to_sink_schema(destination, self_match(valid_df, valid_df.count()))
        )


def load_archive(
    archive_df: DataFrame,
    versions_df: DataFrame,
    destination: Sink,
    rejects: Sink,
    load_id: str,
) -> None:
    """Deduplicate, clean, enrich and append parsed messages from the archive.

    Rejected messages keep all their original archived fields. Rerunning with the same `load_id`
    is idempotent.
    """
    messages_df = archive_df.select(*MESSAGE_ID.names, *STAGED_COLUMNS).distinct()
    with sorted_out(clean_events(messages_df)) as (valid_df, _):
        destination.append(
            align_to_sink_schema(
                destination, enrich(valid_df, versions_df, valid_df.count())
            ),
            load_id,
        )
    # Revalidating the archive is cheaper than carrying all its fields through the shuffle above.
    rejected_df = get_rejected_rows(
        clean_events(archive_df.withColumn("archived", F.struct(*archive_df.columns)))
    )
    rejects.append(
        align_to_sink_schema(
            rejects, rejected_df.select("archived.*", "rejection")
        ).distinct(),
        load_id,
    )


def reload_rejects(
    rejects: Folder | Table,
    versions_df: DataFrame,
    destination: Sink,
    waived_fields: Sequence[str],
    load_id: str,
) -> None:
    """Reload rejected item messages whose only violations are in `waived_fields`, using defaults for those fields.

    All other messages stay in `rejects`. The ingestion job must remain stopped until this succeeds;
    if it is interrupted, rerun it with the same `load_id`.
    """
    rejects.prepare()
    with sorted_out(
        waive_violations(clean_messages(rejects.read()), waived_fields)
    ) as (valid_df, rejected_df):
        destination.append(
            align_to_sink_schema(
                destination, enrich(valid_df, versions_df, valid_df.count())
            ),
            load_id,
        )
        rejects.replace(align_to_sink_schema(rejects, rejected_df), load_id)


def load_valid_batches(
    records_df: DataFrame,
    versions_df: DataFrame,
    destination: Table,
    quarantine: Sink,
    interval_seconds: int,
    load_id: str,
) -> DataFrame:
    """Load only batches in which every message is valid, and return an audit summary of all batches.

    A batch is one partition's messages within one msg_time interval. All raw records of a blocked batch
    go to `quarantine`, and this job can reload them once they are fixed. The destination must have
    msg_partition and batch_start columns, because the summary's load metrics are read back from it.
    """
    batch_keys = ["msg_partition", "batch_start"]
    records_df = records_df.withColumn(
        "batch_start", floor_time(F.col("msg_time"), interval_seconds)
    )
    with sorted_out(keep_rejected_payloads(clean_messages(records_df))) as (
        valid_df,
        rejected_df,
    ):
        bad_offsets_df = rejected_df.selectExpr(*batch_keys, "msg_offset AS bad_offset")
        batch_stats_df = materialize(
            bad_offsets_df.unionByName(
                valid_df.select(*batch_keys), allowMissingColumns=True
            )
            .groupBy(*batch_keys)
            .agg(
                F.count("*").alias("messages"),
                F.count("bad_offset").alias("bad_messages"),
                F.min("bad_offset").alias("first_bad_offset"),
            )
        )
        message_count, blocked_count = batch_stats_df.agg(
            F.sum("messages"), F.count("first_bad_offset")
        ).first()
        blocked_df = batch_stats_df.filter("bad_messages > 0").select(*batch_keys)
        loadable_df = lookup_join(
            valid_df, blocked_df, batch_keys, "left_anti", at_most=blocked_count
        )
        quarantine.append(
            align_to_sink_schema(
                quarantine,
                lookup_join(
                    records_df,
                    blocked_df,
                    batch_keys,
                    "left_semi",
                    at_most=blocked_count,
                ),
            ),
            load_id,
        )
        destination.append(
            align_to_sink_schema(
                destination, enrich(loadable_df, versions_df, message_count)
            ),
            load_id,
        )

    load_stats_df = (
        destination.read_load(load_id)
        .groupBy(*batch_keys)
        .agg(
            F.count("*").alias("loaded_rows"), F.sum("volume_sm").alias("loaded_volume")
        )
    )
    return batch_stats_df.join(load_stats_df, batch_keys, "left").withColumns(
        {name: F.zeroifnull(name) for name in ("loaded_rows", "loaded_volume")}
    )
