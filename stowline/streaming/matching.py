"""Streaming reconciliation of the two-field pair feed against the full item feed.

Spark's stream-stream outer join requires watermarks and would drop matches when one feed lags the other by more
than the watermark delay. Instead, previously seen IDs are stored in a time-partitioned folder, and each batch reads
only the partitions near its own message times.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stowline.functions.times import HOUR, shift_seconds, time_bucket
from stowline.operators.bands import band_join, explode_adjacent_buckets
from stowline.operators.lookup import semi_join
from stowline.operators.parsing import parse_messages
from stowline.plans.feed_health import union_feeds
from stowline.schemas import (
    BOOLEAN,
    INT,
    LONG,
    MESSAGE_ID,
    PAIR_EVENT,
    TEXT,
    TIME,
    columns,
)
from stowline.scratch import staged_in_files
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

SEEN_MESSAGE = columns(MESSAGE_ID, PAIR_EVENT, msg_time=TIME, feed=TEXT)
MATCH = columns(
    pair_partition=INT,
    pair_offset=LONG,
    item_partition=INT,
    item_offset=LONG,
    shk_id=LONG,
    pair_chrt_id=LONG,
    item_chrt_id=LONG,
    same_variant=BOOLEAN,
)


def seen_folder(spark: SparkSession, path: str, period_seconds: int = HOUR) -> Folder:
    """Return the folder of seen IDs, partitioned by msg_time period. `period_seconds` can't change once data exists."""
    period = time_bucket(F.col("msg_time"), period_seconds)
    return Folder(spark, path, SEEN_MESSAGE, **{f"period_of_{period_seconds}s": period})


def start_matching(
    spark: SparkSession,
    pair_feed: Feed,
    item_feed: Feed,
    matches: Folder,
    seen_messages: Folder,
    run: Run,
    pace: Pace = ITEM_TRIGGER,
    tolerance_seconds: int = 600,
) -> StreamingQuery:
    """Join the two feeds on item ID and append all matches that are at most `tolerance_seconds` apart.

    Each match is written by the batch in which the second of its two messages arrives.
    """

    def process_batch(batch: Batch) -> None:
        # Commit the matches before appending to `seen_messages`, so a retried batch never joins with its own rows there.
        if not matches.has(batch.load):
            candidates_df = _read_match_candidates(
                seen_messages, batch, tolerance_seconds
            ).withColumn("is_new", F.lit(False))
            with staged_in_files(
                batch.rows.withColumn("is_new", F.lit(True)).unionByName(candidates_df)
            ) as messages_df:
                matches.append(
                    align_to_sink_schema(
                        matches, _find_new_matches(messages_df, tolerance_seconds)
                    ),
                    batch.load,
                )
        seen_messages.append(batch.rows, batch.load)

    records_df = union_feeds(
        {
            "pair": pair_feed.stream(spark, pace.batch_cap),
            "item": item_feed.stream(spark, pace.batch_cap),
        }
    )
    ids_df = align_to_sink_schema(
        seen_messages, parse_messages(records_df, PAIR_EVENT).filter("shk_id > 0")
    )
    return start_foreach_batch(ids_df, process_batch, [pair_feed, item_feed], run, pace)


def read_confirmations(matches: Folder, seen_messages: Folder) -> DataFrame:
    """Return all matches, plus one row with null item columns for each pair message that is still unmatched."""
    join_keys = ["pair_partition", "pair_offset"]
    pairs_df = _select_join_side(seen_messages.read(), "pair").select(
        *join_keys, "shk_id", "pair_chrt_id"
    )
    matched_df = matches.read()
    unmatched_df = pairs_df.join(
        matched_df.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def _read_match_candidates(
    seen_messages: Folder, batch: Batch, tolerance_seconds: int
) -> DataFrame:
    """Read the previously seen messages that could match this batch."""
    msg_time = F.col("msg_time")
    lower_bounds_df = seen_messages.with_partition(
        batch.rows.select(
            shift_seconds(msg_time, -tolerance_seconds).alias("msg_time")
        ),
        "first",
    )
    bounds_df = seen_messages.with_partition(
        lower_bounds_df.withColumn(
            "msg_time", shift_seconds(msg_time, 2 * tolerance_seconds)
        ),
        "last",
    )
    period_ranges = bounds_df.select("first", "last").distinct().collect()
    periods = {
        str(period)
        for first, last in period_ranges
        for period in range(int(first), int(last) + 1)
    }
    join_keys_df = batch.rows.select(
        "shk_id", explode_adjacent_buckets(msg_time, tolerance_seconds).alias("slot")
    )
    bucketed_df = seen_messages.read(periods).withColumn(
        "slot", time_bucket(msg_time, tolerance_seconds)
    )
    return semi_join(
        bucketed_df, join_keys_df, ["shk_id", "slot"], at_most=3 * batch.size
    ).drop("slot")


def _find_new_matches(messages_df: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Join new pair messages to all item messages, and previously seen pair messages to new item messages only."""
    pair_is_new_values = F.when(F.col("item_is_new"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    items_df = _select_join_side(messages_df, "item").withColumn(
        "pair_is_new", F.explode(pair_is_new_values)
    )
    matched_df = band_join(
        _select_join_side(messages_df, "pair"),
        items_df,
        ["shk_id", "pair_is_new"],
        "pair_time",
        "item_time",
        tolerance_seconds,
    )
    return matched_df.withColumn("same_variant", F.expr("pair_chrt_id = item_chrt_id"))


def _select_join_side(messages_df: DataFrame, feed_name: str) -> DataFrame:
    """Select one feed's messages and prefix every column except shk_id with the feed name."""
    feed_df = messages_df.filter(F.col("feed") == feed_name).drop("feed")
    return feed_df.toDF(
        *[
            name if name == "shk_id" else f"{feed_name}_{name.removeprefix('msg_')}"
            for name in feed_df.columns
        ]
    )
