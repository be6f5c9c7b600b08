"""Table maintenance: upserts, repairs, deduplication and compaction.

The jobs also produce per-row audit columns (`outcome`, `repaired`, `copies`), which are written only if
the target table's schema includes them.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.operators.conform import keep_rejected_payloads, reject_where, sorted_out
from stowline.operators.lookup import prefilter_lookup_table
from stowline.operators.ranking import last_per_key
from stowline.plans.items import STAGED_COLUMNS, clean_messages, enrich, has_event_time
from stowline.plans.volumes import (
    has_version_key,
    get_effective_updates,
    with_repaired_volumes,
)
from stowline.schemas import ITEM_LOAD, MESSAGE_ID
from stowline.scratch import materialize_as_parquet
from stowline.sources.folders import Folder
from stowline.sources.sinks import Sink, align_to_sink_schema
from stowline.sources.tables import Table

# Columns that identify an event.
EVENT_KEY = ("shk_id", "dt")

ROWS_PER_FILE = 500_000


def merge_messages(
    records_df: DataFrame,
    versions_df: DataFrame,
    target: Table,
    rejects: Sink,
    load_id: str,
) -> None:
    """Upsert cleaned and enriched messages into a destination keyed by `EVENT_KEY`.

    The latest message for an event replaces all its existing rows ('updated') or is added ('inserted').
    Messages that fail validation or lack an item id or event time go to `rejects`.
    """
    arrival_order = ["msg_time", *MESSAGE_ID.names]
    validated_df = reject_where(
        clean_messages(records_df),
        {"shk_id": F.col("shk_id") == 0, "dt": ~has_event_time()},
    )
    with sorted_out(keep_rejected_payloads(validated_df)) as (valid_df, rejected_df):
        rejects.append(align_to_sink_schema(rejects, rejected_df), load_id)
        latest_df = materialize_as_parquet(
            last_per_key(
                valid_df.select(*STAGED_COLUMNS, *arrival_order),
                EVENT_KEY,
                arrival_order,
            )
        )

    event_count = latest_df.count()
    existing_df = target.read(
        lambda df: prefilter_lookup_table(df, latest_df, EVENT_KEY, at_most=event_count)
    )
    existing_keys_df = (
        existing_df.select(*EVENT_KEY)
        .distinct()
        .withColumn("outcome", F.lit("updated"))
    )
    upserts_df = latest_df.join(existing_keys_df, list(EVENT_KEY), "left").fillna(
        {"outcome": "inserted"}
    )
    target.upsert(
        align_to_sink_schema(target, enrich(upserts_df, versions_df, event_count)),
        load_id,
    )


def merge_volumes(
    updates_df: DataFrame, target: Table, rejects: Sink, load_id: str
) -> None:
    """Upsert raw changes into the current volumes table keyed by nm_id, ignoring stale and duplicate updates."""
    rejects.append(
        align_to_sink_schema(rejects, updates_df.filter(~has_version_key())), load_id
    )
    target.upsert(
        align_to_sink_schema(target, get_effective_updates(target.read(), updates_df)),
        load_id,
    )


def backfill_missing_volumes(
    destination: Folder | Table, versions_df: DataFrame
) -> None:
    """Backfill rows loaded without a volume using their product's current volume."""
    destination.prepare()
    destination.replace(
        align_to_sink_schema(
            destination, with_repaired_volumes(destination.read(), versions_df)
        )
    )


def deduplicate_loads(loads_df: DataFrame, destination: Folder | Table) -> None:
    """Overwrite `destination` with the distinct rows of `loads_df`, which may be read from `destination` itself."""
    destination.replace(
        align_to_sink_schema(
            destination,
            loads_df.groupBy(*ITEM_LOAD.names).agg(F.count("*").alias("copies")),
        )
    )


def compact_closed_dates(
    destination: Folder, cutoff_date: date, rows_per_file: int = ROWS_PER_FILE
) -> list[str]:
    """Compact the event date partitions before `cutoff_date` and return the dates that were rewritten.

    Skips later partitions, which jobs still append to, and partitions already within the file count and
    size limits. The rewritten rows are verified against the originals before anything is replaced.
    """
    destination.prepare()
    event_date = F.to_date("dt")
    closed_df = destination.read().filter(event_date < cutoff_date)
    file_stats_df = closed_df.groupBy(
        event_date.cast("string").alias("day"), F.input_file_name().alias("file")
    ).count()
    needs_compaction = F.expr(
        f"count(*) > ceil(sum(count) / {rows_per_file}) OR max(count) > {2 * rows_per_file} AS untidy"
    )
    dates = sorted(
        row.day
        for row in file_stats_df.groupBy("day")
        .agg(needs_compaction)
        .filter("untidy")
        .collect()
    )

    def verify_rewrite(rewritten_df: DataFrame) -> None:
        # List the partitions again to avoid overwriting rows that another job has appended in the meantime.
        _verify_checksums(destination.read(dates), rewritten_df)

    if dates:
        destination.rewrite(
            destination.read(dates),
            dates,
            rows_per_file=rows_per_file,
            check=verify_rewrite,
        )
    return dates


def _verify_checksums(original_df: DataFrame, rewritten_df: DataFrame) -> None:
    def compute_checksums(df: DataFrame) -> set:
        checksum = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
        return set(
            df.groupBy(F.to_date("dt").cast("string"))
            .agg(F.count("*"), checksum)
            .collect()
        )

    if mismatches := compute_checksums(original_df) ^ compute_checksums(rewritten_df):
        raise RuntimeError(
            f"The rewritten rows of {min(mismatches)[0]} differ from the stored ones, which stay"
        )
