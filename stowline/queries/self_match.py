"""Queries for the self-match job, which pairs messages within a batch, and for running both ingestion jobs together."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stowline.jobs.loading import backfill_pairs
from stowline.plans.feed_health import count_processed_messages, union_feeds
from stowline.plans.pairs import self_match_per_trigger
from stowline.queries.workspace import Workspace
from stowline.schemas import MESSAGE_ID, PAIR_LOAD, TRACED_PAIR_LOAD
from stowline.sources.datasets import read_dataset
from stowline.streaming.drills import replay_with_restart
from stowline.streaming.loading import start_self_match
from stowline.streaming.runner import PAIR_TRIGGER, Pace, await_queries
from stowline.streaming.service import run_jobs
from stowline.streaming.settings import ENRICH, SELF_MATCH


def self_match_stream(
    spark: SparkSession, data_dir: str, batch_cap: int | None = None
) -> DataFrame:
    """Stream the pair topic, join each message to its item's first message in the batch, and append the pairs.

    The stored topic is processed as one batch, or split by `batch_cap` in arrival order. Batch boundaries do not
    depend on the file layout or the cluster.
    """
    workspace = Workspace(spark, data_dir)
    feed = workspace.feed("pair_topic", batches=1)
    destination = workspace.folder("pairs", TRACED_PAIR_LOAD)
    await_queries(
        start_self_match(
            spark,
            feed,
            destination,
            workspace.rejects(),
            workspace.run("self_match"),
            Pace(batch_cap),
        )
    )
    return destination.read()


def self_match_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the self-match job from the stored topic in one batch, so each item matches a single variant."""
    workspace = Workspace(spark, data_dir)
    destination = workspace.folder("pairs", PAIR_LOAD)
    backfill_pairs(workspace.read("pair_topic"), destination, workspace.rejects())
    return destination.read()


def self_match_restart(
    spark: SparkSession,
    data_dir: str,
    cuts: tuple[str, str] = ("2024-03-01", "2024-03-06"),
) -> DataFrame:
    """Crash the self-match job after it writes the second of three batches; the replay preserves that batch's matches."""
    workspace = Workspace(spark, data_dir)
    replay = workspace.replay("pair_topic", cuts)
    destination = workspace.folder("pairs", TRACED_PAIR_LOAD)
    start_query = partial(
        start_self_match, spark, replay.feed, destination, workspace.rejects()
    )
    replay_with_restart(replay, start_query, workspace.run("self_match"))
    return destination.read().selectExpr(
        *MESSAGE_ID.names, "int(batch_id) AS batch_no", *PAIR_LOAD.names
    )


def self_match_by_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce in one pass the self-match job's output with its live trigger of 50 messages every 5 seconds."""
    records_df = read_dataset(spark, data_dir, "pair_topic")
    return self_match_per_trigger(
        records_df, PAIR_TRIGGER.interval_seconds, PAIR_TRIGGER.batch_cap
    )


def run_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both jobs concurrently from one settings file and count the processed messages per feed and partition."""
    workspace = Workspace(spark, data_dir)
    jobs = workspace.jobs(
        workspace.job_settings(ENRICH, "item_topic")
        | {"traced": True, "volumes": workspace.input_path("product_volumes")},
        workspace.job_settings(SELF_MATCH, "pair_topic") | {"traced": True},
    )
    run_jobs(spark, jobs, catch_up=True)
    counts_df = union_feeds(
        {
            job.feed.topic: count_processed_messages(
                job.destination.read(), job.rejects.read()
            )
            for job in jobs
        }
    )
    return counts_df.select("feed", *counts_df.columns[:-1])
