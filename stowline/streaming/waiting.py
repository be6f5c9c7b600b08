"""A variant of the main job that defers events until their product has a measured volume."""

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stowline.operators.conform import (
    get_accepted_rows,
    keep_rejected_payloads,
    get_rejected_rows,
)
from stowline.operators.lookup import lookup_join
from stowline.plans.items import STAGED_COLUMNS, clean_messages, enrich
from stowline.schemas import ITEM_LOAD, MESSAGE_ID, columns, select_fields
from stowline.sources.feeds import Feed
from stowline.sources.sinks import Sink, append_if_nonempty, align_to_sink_schema
from stowline.sources.tables import Table
from stowline.streaming.runner import (
    ITEM_TRIGGER,
    Batch,
    Pace,
    Run,
    start_foreach_batch,
)
from stowline.streaming.volumes import VolumeLookup, VolumeSource

PENDING_ITEM = columns(MESSAGE_ID, select_fields(ITEM_LOAD, STAGED_COLUMNS))


def start_measured_enrichment(
    spark: SparkSession,
    feed: Feed,
    volumes: VolumeSource,
    destination: Table,
    pending: Table,
    rejects: Sink,
    run: Run,
    pace: Pace = ITEM_TRIGGER,
) -> StreamingQuery:
    """Load messages whose product has a positive volume (outcome 'at_once') and append the rest to `pending`.

    The destination must have msg_partition and msg_offset columns; `outcome` is optional.
    """
    volume_lookup = VolumeLookup(volumes)

    def process_batch(batch: Batch) -> None:
        if (
            append_if_nonempty(rejects, get_rejected_rows(batch.rows), batch.load)
            < batch.size
        ):
            accepted_df = get_accepted_rows(batch.rows)
            versions_df = volume_lookup.versions_for(accepted_df)
            pending_df = _load_measured(
                accepted_df, batch.size, versions_df, destination, batch.load, "at_once"
            )
            pending.append(align_to_sink_schema(pending, pending_df), batch.load)

    cleaned_df = clean_messages(feed.stream(spark, pace.batch_cap))
    return start_foreach_batch(
        keep_rejected_payloads(cleaned_df), process_batch, [feed], run, pace
    )


def retry_pending_items(
    versions_df: DataFrame, destination: Table, pending: Table
) -> None:
    """Move pending rows whose product now has a volume to the destination (outcome 'on_retry').

    Call this between batches, e.g. from `Run.after_batch`, or while the job is stopped. The load ID
    is derived from the number of completed retries, so an interrupted retry is resumed rather than duplicated.
    """
    completed_retries = bisect_left(
        range(2**31), True, key=lambda attempt: not pending.has(f"retry-{attempt}")
    )
    load_id = f"retry-{completed_retries}"
    pending_df = pending.read()
    pending.replace(
        _load_measured(
            pending_df,
            pending_df.count(),
            versions_df,
            destination,
            load_id,
            "on_retry",
        ),
        load_id,
    )


def _load_measured(
    df: DataFrame,
    row_count: int,
    versions_df: DataFrame,
    destination: Table,
    load_id: str,
    outcome: str,
) -> DataFrame:
    """Append rows with a positive volume to the destination and return the remaining rows.

    The remainder comes from an anti join against the destination, since volumes may change before a replay.
    """
    measured_df = (
        enrich(df, versions_df, row_count)
        .filter("volume_sm > 0")
        .selectExpr("*", f"'{outcome}' AS outcome")
    )
    destination.append(align_to_sink_schema(destination, measured_df), load_id)
    loaded_ids_df = destination.read_load(load_id).select(*MESSAGE_ID.names)
    return lookup_join(
        df, loaded_ids_df, MESSAGE_ID.names, "left_anti", at_most=row_count
    )
