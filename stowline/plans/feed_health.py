"""Feed health reports: throughput, gaps, delays, partition skew and reconciliation with the destination."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowline.functions.payloads import decode, is_json_object
from stowline.functions.times import DAY, HOUR, MINUTE, parse_utc, seconds_between
from stowline.operators.lookup import lookup_join
from stowline.operators.parsing import with_pushdown_barrier
from stowline.operators.ranking import most_frequent, top_n_per_key
from stowline.operators.sequences import (
    PERIOD,
    with_quantile_periods,
    with_previous_row,
)
from stowline.plans.items import get_accepted_messages
from stowline.schemas import MESSAGE_ID

# Ordered operations split each topic partition into blocks of 2**16 offsets, which caps the messages per block.
_OFFSET_BLOCK_BITS = 16


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the records of several feeds, adding the feed name as `feed`."""
    return reduce(
        DataFrame.unionByName,
        [records.withColumn("feed", F.lit(name)) for name, records in feeds.items()],
    )


def get_messages_with_event_time(archive: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the id, msg_time, `event_utc` and `extra_cols` of archived messages with a valid dt, deduplicated."""
    valid_messages = with_pushdown_barrier(
        archive, "event_utc", parse_utc(F.col("dt"))
    ).filter(F.isnotnull("event_utc"))
    return valid_messages.select(
        *MESSAGE_ID.names, "msg_time", "event_utc", *extra_cols
    ).distinct()


def summarize_triggers(records: DataFrame, interval_seconds: int) -> DataFrame:
    """Count messages, malformed messages and payload bytes per trigger interval."""
    grouped = records.groupBy(
        F.window("msg_time", f"{interval_seconds} seconds").start.alias("batch_start")
    )
    return grouped.agg(
        F.count("*").alias("messages"),
        F.count_if(~is_json_object(decode(F.col("msg_value")))).alias(
            "unreadable_messages"
        ),
        _sum_payload_bytes().alias("payload_bytes"),
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages of each `feed` and partition."""
    messages = records.select("feed", *MESSAGE_ID.names, "msg_time")
    return (
        with_previous_row(
            messages,
            ["feed", "msg_partition"],
            ["msg_offset"],
            _offset_block("msg_offset"),
        )
        .filter("msg_offset - 1 > previous.msg_offset")
        .selectExpr(
            "feed",
            "msg_partition",
            "previous.msg_offset + 1 AS first_missing",
            "msg_offset - 1 AS last_missing",
            "msg_offset - previous.msg_offset - 1 AS missing_count",
            "previous.msg_time AS time_before",
            "msg_time AS time_after",
        )
    )


def find_restart_offsets(records: DataFrame) -> DataFrame:
    """Find, per partition and date, the offset that replays all messages from that date on, and the replay size."""
    messages = records.select(
        *MESSAGE_ID.names,
        F.to_date("msg_time").alias("from_date"),
        _offset_block("msg_offset").alias("block"),
    )
    date_desc_window = Window.partitionBy("msg_partition").orderBy(F.desc("from_date"))
    start_offsets = (
        messages.groupBy("msg_partition", "from_date")
        .agg(F.min("msg_offset").alias("first_offset"), F.count("*").alias("messages"))
        .select(
            "msg_partition",
            "from_date",
            F.min("first_offset").over(date_desc_window).alias("start_offset"),
            F.sum("messages").over(date_desc_window).alias("wanted_messages"),
        )
    )
    # Count messages per segment, split at block boundaries and start offsets, then take a reverse cumulative sum.
    starts_by_block = start_offsets.groupBy(
        "msg_partition", _offset_block("start_offset").alias("block")
    ).agg(F.collect_set("start_offset").alias("starts"))
    segment_start = F.coalesce(
        F.expr("array_max(filter(starts, start -> start <= msg_offset))"),
        F.shiftleft("block", _OFFSET_BLOCK_BITS),
    )
    offset_desc_window = Window.partitionBy("msg_partition").orderBy(
        F.desc("start_offset")
    )
    replay_counts = (
        lookup_join(messages, starts_by_block, ["msg_partition", "block"])
        .groupBy("msg_partition", segment_start.alias("start_offset"))
        .count()
        .withColumn("replayed_messages", F.sum("count").over(offset_desc_window))
    )
    return start_offsets.join(
        replay_counts, ["msg_partition", "start_offset"]
    ).selectExpr(
        "msg_partition",
        "from_date",
        "start_offset",
        "replayed_messages",
        "replayed_messages - wanted_messages AS earlier_messages",
    )


def summarize_partition_skew(records: DataFrame) -> DataFrame:
    """Report load relative to the feed mean, distinct message keys and the top key per `feed` and partition."""
    key_stats = records.groupBy("feed", "msg_partition", "msg_key").agg(
        F.count("*").alias("messages"), _sum_payload_bytes().alias("payload_bytes")
    )
    partition_stats = key_stats.groupBy("feed", "msg_partition").agg(
        F.sum("messages").alias("messages"),
        F.sum("payload_bytes").alias("payload_bytes"),
        F.count("msg_key").alias("distinct_keys"),
        F.hex(most_frequent("msg_key", "messages")).alias("top_key_hex"),
        F.max(F.when(F.isnull("msg_key"), 0).otherwise(F.col("messages"))).alias(
            "top_key_messages"
        ),
    )
    return partition_stats.selectExpr(
        "feed",
        "msg_partition",
        "messages",
        "payload_bytes",
        "messages / avg(messages) OVER (PARTITION BY feed) AS load_ratio",
        "distinct_keys",
        "top_key_hex",
        "top_key_messages",
    )


def summarize_arrival_delays(archive: DataFrame) -> DataFrame:
    """Count late, out-of-order and future-dated events per partition and msg_time date."""
    messages = with_previous_row(
        get_messages_with_event_time(archive),
        ["msg_partition"],
        ["msg_offset"],
        _offset_block("msg_offset"),
    )
    delay = F.col("delay")
    return (
        messages.withColumn(
            "delay", seconds_between(F.col("event_utc"), F.col("msg_time"))
        )
        .groupBy("msg_partition", F.to_date("msg_time").alias("msg_date"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(delay > MINUTE).alias("over_minute"),
            F.count_if(delay > HOUR).alias("over_hour"),
            F.count_if(delay > DAY).alias("over_day"),
            F.count_if(delay < -MINUTE).alias("future_dated"),
            F.count_if(F.col("event_utc") < F.col("previous.event_utc")).alias(
                "out_of_order"
            ),
        )
    )


def find_longest_message_gaps(archive: DataFrame, top_n: int = 10) -> DataFrame:
    """Find the `top_n` longest time gaps between consecutive messages for each warehouse."""
    timestamps = with_quantile_periods(
        archive.filter(F.isnotnull("wh_id")).select("wh_id", "msg_time"), "msg_time"
    ).distinct()
    gaps = (
        with_previous_row(timestamps, ["wh_id"], ["msg_time"], F.col(PERIOD))
        .filter(F.isnotnull("previous"))
        .selectExpr(
            "wh_id", "previous.msg_time AS silent_from", "msg_time AS silent_until"
        )
        .withColumn(
            "silent_seconds",
            seconds_between(F.col("silent_from"), F.col("silent_until")),
        )
    )
    longest_gaps = top_n_per_key(
        gaps,
        ["wh_id"],
        [F.desc("silent_seconds"), F.asc("silent_from")],
        top_n,
        "silence_rank",
    )
    return longest_gaps.select(
        "wh_id", "silence_rank", "silent_from", "silent_until", "silent_seconds"
    )


def reconcile(records: DataFrame, loads: DataFrame) -> DataFrame:
    """Compare feed and destination per event date: row counts and matched and unmatched events (item and time)."""
    source_df = get_accepted_messages(records, ["shk_id", "dt"]).selectExpr(
        "*", "1 AS sent", "0 AS loaded"
    )
    destination_df = loads.selectExpr("shk_id", "dt", "0 AS sent", "1 AS loaded")
    return (
        source_df.unionByName(destination_df)
        .groupBy("shk_id", "dt")
        .agg(F.sum("sent").alias("sent"), F.sum("loaded").alias("loaded"))
        .groupBy(F.to_date("dt").alias("event_date"))
        .agg(
            F.sum("sent").alias("topic_rows"),
            F.sum("loaded").alias("loaded_rows"),
            F.expr("count_if(sent > 0 AND loaded > 0) AS in_both"),
            F.expr("count_if(loaded = 0) AS only_in_topic"),
            F.expr("count_if(sent = 0) AS only_in_loads"),
        )
    )


def count_processed_messages(loaded: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the loaded and rejected message counts and the processed offset range per partition."""
    processed = loaded.selectExpr(*MESSAGE_ID.names, "true AS loaded").unionByName(
        rejected.selectExpr(*MESSAGE_ID.names, "false AS loaded")
    )
    return processed.groupBy("msg_partition").agg(
        F.count_if("loaded").alias("loaded_rows"),
        F.count_if(~F.col("loaded")).alias("rejected_messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def _offset_block(offset_col: str) -> Column:
    return F.shiftright(offset_col, _OFFSET_BLOCK_BITS)


def _sum_payload_bytes() -> Column:
    return F.sum(F.coalesce(F.length("msg_value"), F.lit(0)))
