"""Incremental sessionization of employee scans as rows arrive in the destination.

Spark's session windows emit a session only after the watermark closes it, and then drop late scans.
This job uses the stored sessions as its state, so arbitrarily late scans can still extend or merge them.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stowline.functions.times import DAY, shift_seconds, time_bucket
from stowline.operators.sequences import merge_intervals
from stowline.plans.items import has_event_time
from stowline.schemas import DOUBLE, LONG, TIME, columns
from stowline.sources.feeds import Feed
from stowline.sources.folders import Folder
from stowline.sources.sinks import align_to_sink_schema
from stowline.streaming.runner import (
    ITEM_TRIGGER,
    Batch,
    Pace,
    Run,
    start_foreach_batch,
)

SESSION = columns(
    employee_id=LONG, first_dt=TIME, last_dt=TIME, scans=LONG, total_volume=DOUBLE
)


def sessions_folder(spark: SparkSession, path: str) -> Folder:
    """Return the sessions folder, partitioned by first and last day number, e.g. `days=19783_19784`."""
    return Folder(
        spark, path, SESSION, days=F.concat_ws("_", _day("first_dt"), _day("last_dt"))
    )


def start_sessions(
    spark: SparkSession,
    loads: Feed,
    sessions: Folder,
    run: Run,
    pace: Pace = ITEM_TRIGGER,
    gap_seconds: int = 600,
) -> StreamingQuery:
    """Group each employee's scans into sessions, split on inactivity gaps longer than `gap_seconds`."""
    scans_df = (
        loads.stream(spark, pace.batch_cap)
        .filter((F.col("employee_id") != 0) & has_event_time())
        .selectExpr(
            "employee_id",
            "dt AS first_dt",
            "dt AS last_dt",
            "1L AS scans",
            "volume_sm AS total_volume",
        )
    )
    return start_foreach_batch(
        scans_df,
        lambda batch: _merge_scans(batch, sessions, gap_seconds),
        [loads],
        run,
        pace,
    )


def _merge_scans(batch: Batch, sessions: Folder, gap_seconds: int) -> None:
    """Rewrite the partitions whose day range is within `gap_seconds` of a scan. These cover all affected sessions."""
    sessions.prepare()
    if sessions.has(batch.load):
        return
    scan_ranges = (
        batch.rows.select(_day("first_dt", -gap_seconds), _day("last_dt", gap_seconds))
        .distinct()
        .collect()
    )
    partition_ranges = {
        name: [int(day) for day in name.split("_")] for name in sessions.partitions()
    }
    affected_partitions = [
        name
        for name, (first, last) in partition_ranges.items()
        if any(first <= end and start <= last for start, end in scan_ranges)
    ]
    intervals_df = batch.rows.unionByName(sessions.read(affected_partitions))
    merged_df = merge_intervals(
        intervals_df, ["employee_id"], "first_dt", "last_dt", gap_seconds
    )
    sessions.rewrite(
        align_to_sink_schema(sessions, merged_df), affected_partitions, batch.load
    )


def _day(timestamp_col: str, offset_seconds: int = 0) -> Column:
    return time_bucket(shift_seconds(F.col(timestamp_col), offset_seconds), DAY)
