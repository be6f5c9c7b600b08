"""The two ingestion jobs and their shared loading pipeline, which can be reused for other feeds."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stowline.operators.conform import (
    get_accepted_rows,
    fill_defaults,
    keep_rejected_payloads,
    reject_where,
    get_rejected_rows,
)
from stowline.operators.sequences import with_row_index
from stowline.plans.items import STAGED_COLUMNS, clean_messages, enrich
from stowline.plans.pairs import clean_pairs, self_match
from stowline.schemas import ITEM_EVENT, MESSAGE_ID
from stowline.sources.feeds import Feed
from stowline.sources.sinks import Sink, append_if_nonempty, align_to_sink_schema
from stowline.streaming.runner import (
    ITEM_TRIGGER,
    PAIR_TRIGGER,
    Batch,
    Pace,
    Run,
    start_foreach_batch,
)
from stowline.streaming.volumes import VolumeLookup, VolumeSource

# Transforms raw topic records into the output format of `conform`.
CleanFn = Callable[[DataFrame], DataFrame]
# Takes a batch's staged, accepted rows and an upper bound on their count, and adds the remaining destination columns.
CompleteFn = Callable[[DataFrame, int], DataFrame]

_ARRIVAL_ORDER = ("msg_time", *MESSAGE_ID.names)

_log = logging.getLogger(__name__)


class RejectedMessageError(ValueError):
    """Raised when a message is invalid for the destination and no rejects sink is configured."""


def start_enrichment(
    spark: SparkSession,
    feed: Feed,
    volumes: VolumeSource,
    destination: Sink,
    rejects: Sink | None,
    run: Run,
    pace: Pace = ITEM_TRIGGER,
    *,
    fields: Sequence[str] = tuple(STAGED_COLUMNS),
) -> StreamingQuery:
    """Start the main job: clean item messages, enrich them with current product volumes and append them.

    Each batch uses the volumes as of processing time. `fields` lists the message fields to load and must match
    those in the destination. Fields beyond the standard 18 use their default for nulls and never cause a rejection.
    The destination may also include msg_partition, msg_offset, msg_time and batch_id.
    """
    if mismatched_fields := set(fields) ^ (
        set(destination.schema.names) & set(ITEM_EVENT.names)
    ):
        raise ValueError(
            f"The loaded fields and the destination's columns differ in {sorted(mismatched_fields)}"
        )
    volume_lookup = VolumeLookup(volumes)

    def clean_records(records_df: DataFrame) -> DataFrame:
        return fill_defaults(
            clean_messages(records_df, fields), set(fields) - STAGED_COLUMNS.keys()
        )

    def add_volumes(df: DataFrame, row_count: int) -> DataFrame:
        return enrich(df, volume_lookup.versions_for(df), row_count)

    return start_loading(
        spark, feed, clean_records, add_volumes, destination, rejects, run, pace
    )


def start_self_match(
    spark: SparkSession,
    feed: Feed,
    destination: Sink,
    rejects: Sink | None,
    run: Run,
    pace: Pace = PAIR_TRIGGER,
) -> StreamingQuery:
    """Start the second job: match each pair message to its item's first message in the same batch and append it."""
    return start_loading(
        spark, feed, clean_pairs, self_match, destination, rejects, run, pace
    )


def start_loading(
    spark: SparkSession,
    feed: Feed,
    clean_fn: CleanFn,
    complete_fn: CompleteFn,
    destination: Sink,
    rejects: Sink | None,
    run: Run,
    pace: Pace,
) -> StreamingQuery:
    """Load a feed in micro-batches with exactly-once semantics.

    Without `rejects`, the job fails fast: a rejected message stops it before any of that batch is written.
    No `batch_id` exceeds the batch cap, regardless of the input file layout; see `_with_batch_ids`.
    """
    destination.prepare()

    def process_batch(batch: Batch) -> None:
        df = _with_batch_ids(batch, pace.batch_cap)
        rejected_count = _write_rejected_messages(
            get_rejected_rows(df), rejects, batch.load
        )
        if accepted_count := batch.size - rejected_count:
            destination.append(
                align_to_sink_schema(
                    destination, complete_fn(get_accepted_rows(df), accepted_count)
                ),
                batch.load,
            )
        _log.info(
            "%s: batch %d has %d loaded and %d rejected",
            run.job,
            batch.number,
            accepted_count,
            rejected_count,
        )

    cleaned_df = clean_fn(feed.stream(spark, pace.batch_cap))
    validated_df = reject_where(cleaned_df, destination.refusals(cleaned_df))
    return start_foreach_batch(
        keep_rejected_payloads(validated_df), process_batch, [feed], run, pace
    )


def _with_batch_ids(batch: Batch, batch_cap: int | None) -> DataFrame:
    """Add the micro-batch number as a `batch_id` column.

    A micro-batch larger than `batch_cap` is split into chunks of that size, in a single pass and in arrival order.
    Each subsequent chunk's ID is offset by a further 2^32 to avoid collisions with other micro-batches.
    """
    base_id = F.lit(batch.number).cast("long")
    if not batch_cap or batch.size <= batch_cap:
        return batch.rows.withColumn("batch_id", base_id)
    indexed_df = with_row_index(
        batch.rows.withColumn("batch_id", base_id),
        ["batch_id"],
        _ARRIVAL_ORDER,
        "position",
    )
    return indexed_df.withColumn(
        "batch_id", base_id + F.shiftleft(F.expr(f"position DIV {batch_cap}"), 32)
    ).drop("position")


def _write_rejected_messages(
    rejected_df: DataFrame, rejects: Sink | None, load_name: str
) -> int:
    """Write rejected messages and return their count. Raise if there are any and `rejects` is None."""
    if rejects is not None:
        return append_if_nonempty(rejects, rejected_df, load_name)
    if (
        first := rejected_df.select(*MESSAGE_ID.names, "rejection")
        .orderBy(*MESSAGE_ID.names)
        .first()
    ):
        raise RejectedMessageError(
            f"Offset {first.msg_offset} of partition {first.msg_partition}: {first.rejection}"
        )
    return 0
