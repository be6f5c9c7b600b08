"""Record streaming throughput metrics and warn when a job falls behind."""

import json
import logging
from datetime import datetime

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from stowline.schemas import BOOLEAN, DOUBLE, LONG, TEXT, TIME, columns
from stowline.sources.feeds import Feed
from stowline.sources.sinks import Sink
from stowline.streaming.runner import Run

BATCH_REPORT = columns(
    stream_id=TEXT,
    batch_id=LONG,
    started_utc=TIME,
    messages=LONG,
    duration_seconds=DOUBLE,
    messages_per_second=DOUBLE,
    backlog_messages=LONG,
    falling_behind=BOOLEAN,
)

_log = logging.getLogger(__name__)


class ProgressRecorder:
    """Appends a metrics row to `report` for each batch of `feed` that `query` completes.

    A job is falling behind when a batch takes longer than the trigger interval, `interval_seconds`.
    If the process is killed, metrics for the most recent batches may be lost.
    """

    def __init__(
        self,
        query: StreamingQuery,
        feed: Feed,
        run: Run,
        report: Sink,
        interval_seconds: float,
    ):
        self.query = query
        self.feed = feed
        self.checkpoint = run.checkpoint(feed.topic)
        self.report = report
        self.interval_seconds = interval_seconds
        self._last_batch = -1

    def record(self) -> None:
        """Write metrics for newly completed batches. Spark retains only 100 updates, so call at least that often."""
        updates = [json.loads(progress.json) for progress in self.query.recentProgress]
        new_batches = [
            update
            for update in updates
            if "addBatch" in update["durationMs"]
            and update["batchId"] > self._last_batch
        ]
        if new_batches:
            self._last_batch = new_batches[-1]["batchId"]
            arrow_table = pa.Table.from_pylist(
                [self._line(batch) for batch in new_batches],
                to_arrow_schema(BATCH_REPORT),
            )
            metrics_df = self.report.spark.createDataFrame(arrow_table, BATCH_REPORT)
            self.report.append(metrics_df, f"{self.query.id}-{self._last_batch}")

    def _line(self, progress: dict) -> dict:
        (source,) = progress["sources"]
        message_count = source["numInputRows"]
        duration_seconds = max(progress["durationMs"]["triggerExecution"], 1) / 1000
        backlog = self.feed.backlog(self.report.spark, self.checkpoint, source)
        falling_behind = duration_seconds > self.interval_seconds
        if falling_behind:
            warning = "%s is falling behind: batch %d took %.1f s of %.1f s, and %d messages wait"
            _log.warning(
                warning,
                self.query.name,
                progress["batchId"],
                duration_seconds,
                self.interval_seconds,
                backlog,
            )
        return {
            "stream_id": str(self.query.id),
            "batch_id": progress["batchId"],
            "started_utc": datetime.fromisoformat(progress["timestamp"]).replace(
                tzinfo=None
            ),
            "messages": message_count,
            "duration_seconds": duration_seconds,
            "messages_per_second": message_count / duration_seconds,
            "backlog_messages": backlog,
            "falling_behind": falling_behind,
        }
