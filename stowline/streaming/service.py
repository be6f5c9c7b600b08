"""Run ingestion jobs concurrently."""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from stowline.sources.feeds import Feed
from stowline.sources.files import Location
from stowline.sources.folders import Folder
from stowline.sources.sinks import Sink
from stowline.sources.tables import Table
from stowline.streaming.loading import CleanFn, CompleteFn, start_loading
from stowline.streaming.monitoring import ProgressRecorder
from stowline.streaming.runner import Pace, Run, await_queries


@dataclass(frozen=True)
class Job:
    """An ingestion job's source, transformations, sinks and run settings."""

    feed: Feed
    clean: CleanFn
    complete: CompleteFn
    destination: Sink
    rejects: Sink | None
    report: Sink | None
    run: Run
    pace: Pace

    def outputs(self) -> dict[str, Sink]:
        """Return the job's configured sinks, keyed by role."""
        sinks = {
            "destination": self.destination,
            "rejects": self.rejects,
            "report": self.report,
        }
        return {role: sink for role, sink in sinks.items() if sink is not None}

    def start(self, spark: SparkSession, catch_up: bool = False) -> StreamingQuery:
        """Start the job. It runs indefinitely or, with `catch_up`, until all available messages are processed."""
        trigger = replace(self.pace, interval_seconds=None) if catch_up else self.pace
        return start_loading(
            spark,
            self.feed,
            self.clean,
            self.complete,
            self.destination,
            self.rejects,
            self.run,
            trigger,
        )


def validate_disjoint_locations(spark: SparkSession, jobs: Sequence[Job]) -> None:
    """Raise if any two output or checkpoint locations are identical or nested."""
    locations = []
    for job in jobs:
        checkpoint = Location(spark, job.run.checkpoint(job.feed.topic))
        locations.append((f"the checkpoint of {job.run.job}", checkpoint.qualified()))
        locations += [
            (f"the {role} of {job.run.job}", sink.address())
            for role, sink in job.outputs().items()
        ]
    for (first_label, first_path), (second_label, second_path) in combinations(
        locations, 2
    ):
        if f"{first_path}/".startswith(
            f"{second_path}/"
        ) or f"{second_path}/".startswith(f"{first_path}/"):
            raise ValueError(
                f"Each job needs places of its own, but {first_label} and {second_label} overlap"
            )


def run_jobs(spark: SparkSession, jobs: Sequence[Job], catch_up: bool = False) -> None:
    """Run jobs concurrently until one fails or, with `catch_up`, until all available messages are processed."""
    queries, recorders = [], []
    with ExitStack() as stack:
        for job in jobs:
            query = job.start(spark, catch_up)
            stack.callback(query.stop)
            queries.append(query)
            if job.report:
                recorders.append(
                    ProgressRecorder(
                        query, job.feed, job.run, job.report, job.pace.interval_seconds
                    )
                )
        await_queries(*queries, meanwhile=[recorder.record for recorder in recorders])


def compact_outputs(jobs: Sequence[Job]) -> None:
    """Compact the small files that micro-batches leave in `Folder` and `Table` sinks. The jobs must be stopped."""
    for job in jobs:
        for sink in job.outputs().values():
            if isinstance(sink, Table):
                sink.compact()
            elif isinstance(sink, Folder) and sink.location.exists():
                sink.prepare()
                sink.replace(sink.read().hint("rebalance"))
