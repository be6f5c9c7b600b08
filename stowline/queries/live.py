"""Streaming jobs that maintain archives, aggregates and state, each run to completion by replaying stored tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stowline.functions.times import DAY
from stowline.jobs.republishing import republish
from stowline.operators.parsing import parse_messages
from stowline.queries.workspace import Workspace
from stowline.schemas import (
    ITEM_EVENT,
    MESSAGE_ID,
    TOPIC_RECORD,
    VOLUME_VERSION,
    select_fields,
)
from stowline.sources.datasets import TOPICS
from stowline.streaming import archive, live_tables, matching, sessions
from stowline.streaming.drills import catch_up_with_restart
from stowline.streaming.runner import CATCH_UP_TRIGGER, await_queries


def archive_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both raw feeds partitioned by date, and list each stored message with its payload hash."""
    workspace = Workspace(spark, data_dir)
    root = workspace.path("archive")
    run = workspace.run("archive")
    await_queries(
        *[
            archive.start_archiving(
                spark, workspace.feed(topic, batches=1), root, run, CATCH_UP_TRIGGER
            )
            for topic in TOPICS
        ]
    )
    return archive.read_archive(spark, root, TOPICS).selectExpr(
        "feed",
        *MESSAGE_ID.names,
        "topic",
        "msg_time",
        "msg_time_type",
        "msg_date",
        "hex(msg_key) AS key_hex",
        "bigint(length(msg_value)) AS payload_bytes",
        "sha2(msg_value, 256) AS payload_sha256",
    )


def republish_archive(
    spark: SparkSession, data_dir: str, topic: str = "item_archive"
) -> DataFrame:
    """Serialize the parsed archive back into keyed JSON messages that any consumer of the feed can read."""
    workspace = Workspace(spark, data_dir)
    sink = workspace.folder("records", TOPIC_RECORD)
    republish(workspace.read("item_archive"), topic, sink)
    return sink.read().selectExpr(
        *MESSAGE_ID.names,
        "msg_time",
        "string(msg_key) AS key_text",
        "string(msg_value) AS payload",
        "size(json_object_keys(string(msg_value))) AS members",
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages by payload, however late they are redelivered, across a crash and restart."""
    workspace = Workspace(spark, data_dir)
    feed = workspace.feed("item_topic")
    sink = workspace.folder("unique", archive.UNIQUE_RECORD)
    catch_up_with_restart(
        partial(archive.start_deduplication, spark, feed, sink), workspace.run("unique")
    )
    deduplicated = parse_messages(
        sink.read(), select_fields(ITEM_EVENT, ["shk_id", "nm_id"])
    )
    return deduplicated.select("payload_sha256", "shk_id", "nm_id", *MESSAGE_ID.names)


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain totals per event-time hour and state, updating earlier hours when late events arrive."""
    workspace = Workspace(spark, data_dir)
    feed = workspace.feed("item_topic")
    sink = live_tables.hourly_intake_folder(spark, workspace.path("hours"))
    await_queries(
        live_tables.start_hourly_intake(
            spark,
            feed,
            workspace.read_volumes,
            sink,
            workspace.run("hours"),
            CATCH_UP_TRIGGER,
        )
    )
    return sink.read()


def stream_sliding_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the rate of unparseable and rejected messages in one-hour windows sliding every 15 minutes."""
    workspace = Workspace(spark, data_dir)
    sink = workspace.table("windows", live_tables.ERROR_WINDOW, key=["window_start"])
    await_queries(
        live_tables.start_error_rate(
            spark,
            workspace.feed("item_topic"),
            sink,
            workspace.run("errors"),
            CATCH_UP_TRIGGER,
        )
    )
    return sink.read()


def stream_employee_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each employee's scans, merging sessions when a late scan closes the gap between them."""
    workspace = Workspace(spark, data_dir)
    sink = sessions.sessions_folder(spark, workspace.path("sessions"))
    await_queries(
        sessions.start_sessions(
            spark,
            workspace.feed("item_loads"),
            sink,
            workspace.run("sessions"),
            CATCH_UP_TRIGGER,
        )
    )
    return sink.read()


def stream_item_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each item's latest state and location across a crash and restart."""
    workspace = Workspace(spark, data_dir)
    feed = workspace.feed("item_topic")
    sink = workspace.table("items", live_tables.ITEM_STATE, key=["shk_id"])
    catch_up_with_restart(
        partial(live_tables.start_item_state, spark, feed, sink), workspace.run("items")
    )
    return sink.read()


def stream_match_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each pair message to its item's full events within ten minutes, retaining unmatched messages."""
    workspace = Workspace(spark, data_dir)
    matches = workspace.folder("matches", matching.MATCH)
    seen = matching.seen_folder(spark, workspace.path("seen"), DAY)
    pair_feed = workspace.feed("pair_topic")
    item_feed = workspace.feed("item_topic")
    await_queries(
        matching.start_matching(
            spark,
            pair_feed,
            item_feed,
            matches,
            seen,
            workspace.run("matching"),
            CATCH_UP_TRIGGER,
        )
    )
    return matching.read_confirmations(matches, seen)


def stream_volume_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming updates into the current volume table across a crash and restart."""
    workspace = Workspace(spark, data_dir)
    num_buckets = live_tables.compute_bucket_count(workspace.read_volumes().count())
    current_volumes = live_tables.current_volumes_folder(
        spark, workspace.path("volumes"), num_buckets
    )
    feed = workspace.feed("volume_updates")
    rejects = workspace.folder("set_aside", VOLUME_VERSION)
    live_tables.seed_current_volumes(workspace.read_volumes(), current_volumes)
    start_query = partial(
        live_tables.start_volume_upserts, spark, feed, current_volumes, rejects
    )
    catch_up_with_restart(start_query, workspace.run("volumes"))
    return current_volumes.read()


def approx_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the stream's most frequent products (heavy hitters) without keeping a count for every product."""
    workspace = Workspace(spark, data_dir)
    sink = workspace.table("hot_products", live_tables.HOT_PRODUCT)
    await_queries(
        live_tables.start_hot_products(
            spark,
            workspace.feed("item_topic"),
            sink,
            workspace.run("hot_products"),
            CATCH_UP_TRIGGER,
        )
    )
    return sink.read()
