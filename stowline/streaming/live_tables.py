"""Tables maintained incrementally from a streaming feed.

No watermarks are used, so late messages always update the rows they belong to. The cost per batch doesn't grow
over a job's lifetime: a batch either rewrites only the affected partitions of a `Folder`, or takes its rows from
Spark's state store and just writes them to a `Table` keyed by its first column.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stowline.functions.times import HOUR, floor_time
from stowline.jobs.totals import merge_increment
from stowline.operators.parsing import parse_messages
from stowline.operators.ranking import last_per_key
from stowline.plans.items import (
    get_accepted_messages,
    clean_messages,
    enrich,
    has_event_time,
)
from stowline.plans.volumes import get_current_versions, has_version_key
from stowline.schemas import (
    DOUBLE,
    ITEM_EVENT,
    LONG,
    MESSAGE_ID,
    TEXT,
    TIME,
    VOLUME_VERSION,
    columns,
    select_fields,
)
from stowline.sources.feeds import Feed
from stowline.sources.folders import Folder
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

HOURLY_INTAKE = columns(
    hour_start=TIME,
    state_id=TEXT,
    row_count=LONG,
    total_volume=DOUBLE,
    surplus_rows=LONG,
)
ERROR_WINDOW = columns(
    window_start=TIME,
    window_end=TIME,
    messages=LONG,
    unreadable_messages=LONG,
    rejected_messages=LONG,
    error_rate=DOUBLE,
)
ITEM_STATE = columns(
    shk_id=LONG,
    nm_id=LONG,
    state_id=TEXT,
    place_id=LONG,
    tare=LONG,
    first_dt=TIME,
    last_dt=TIME,
    messages=LONG,
)
CURRENT_VOLUME = columns(VOLUME_VERSION, updates_seen=LONG)
HOT_PRODUCT = columns(nm_id=LONG, est_messages=LONG, total_messages=LONG)

_PRODUCTS_PER_BUCKET = 250_000
_FEWEST_BUCKETS = 16

# This many counters keeps the frequent-items sketch's error below 0.03% of the total message count.
_HOT_PRODUCT_COUNTERS = 10_000


def hourly_intake_folder(spark: SparkSession, path: str) -> Folder:
    """Return the folder of totals per hour and state, partitioned by month."""
    return Folder(
        spark, path, HOURLY_INTAKE, month=F.trunc(F.to_date("hour_start"), "month")
    )


def start_hourly_intake(
    spark: SparkSession,
    feed: Feed,
    volumes: VolumeSource,
    totals: Folder,
    run: Run,
    pace: Pace = ITEM_TRIGGER,
) -> StreamingQuery:
    """Maintain the row count, total volume and surplus count of accepted messages per event-time hour and state."""
    volume_lookup = VolumeLookup(volumes)

    def aggregate_totals(df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name)
            for name in ("row_count", "total_volume", "surplus_rows")
        ]
        return df.groupBy("hour_start", "state_id").agg(*sum_exprs)

    def process_batch(batch: Batch) -> None:
        increment_df = enrich(
            batch.rows, volume_lookup.versions_for(batch.rows), batch.size
        ).selectExpr(
            "hour_start",
            "state_id",
            "1 AS row_count",
            "volume_sm AS total_volume",
            "is_surplus AS surplus_rows",
        )
        merge_increment(totals, increment_df, aggregate_totals, batch.load)

    events_df = (
        get_accepted_messages(
            feed.stream(spark, pace.batch_cap),
            ["dt", "state_id", "nm_id", "is_surplus"],
        )
        .filter(has_event_time())
        .withColumn("hour_start", floor_time(F.col("dt"), HOUR))
    )
    return start_foreach_batch(events_df.drop("dt"), process_batch, [feed], run, pace)


def start_error_rate(
    spark: SparkSession,
    feed: Feed,
    windows: Table,
    run: Run,
    pace: Pace = ITEM_TRIGGER,
    length: str = "60 minutes",
    step: str = "15 minutes",
) -> StreamingQuery:
    """Track the rate of unreadable and rejected messages over sliding windows of msg_time."""
    error_rates_df = (
        clean_messages(feed.stream(spark, pace.batch_cap), fields=[])
        .groupBy(F.window("msg_time", length, step))
        .agg(
            F.count("*").alias("messages"),
            F.expr("count_if(NOT readable) AS unreadable_messages"),
            F.expr("count_if(unfit_fields <> '') AS rejected_messages"),
        )
        .selectExpr(
            "*",
            "window.start AS window_start",
            "window.end AS window_end",
            "(unreadable_messages + rejected_messages) / messages AS error_rate",
        )
    )
    return _start_upserts(error_rates_df, windows, feed, run, pace)


def start_item_state(
    spark: SparkSession, feed: Feed, items: Table, run: Run, pace: Pace = ITEM_TRIGGER
) -> StreamingQuery:
    """Maintain each item's latest state and location by event time. Late-arriving older events don't overwrite them."""
    arrival_cols = ["msg_time", *MESSAGE_ID.names]
    fields = ["shk_id", "dt", "nm_id", "state_id", "place_id", "tare"]
    events_df = get_accepted_messages(
        feed.stream(spark, pace.batch_cap), fields, keep=arrival_cols
    ).filter("shk_id <> 0")
    latest_df = last_per_key(
        events_df,
        ["shk_id"],
        ["dt", *arrival_cols],
        first_dt=F.min("dt"),
        messages=F.count("*"),
    )
    return _start_upserts(
        latest_df.withColumnRenamed("dt", "last_dt"), items, feed, run, pace
    )


def compute_bucket_count(max_products: int) -> int:
    """Return a bucket count that keeps each update's rewrite small for a table of up to `max_products` products."""
    return max(max_products // _PRODUCTS_PER_BUCKET, _FEWEST_BUCKETS)


def current_volumes_folder(
    spark: SparkSession, path: str, num_buckets: int = _FEWEST_BUCKETS
) -> Folder:
    """Return the current volumes folder, hash-partitioned by product. `num_buckets` can't change once data exists."""
    return Folder(
        spark,
        path,
        CURRENT_VOLUME,
        **{f"bucket_of_{num_buckets}": F.pmod(F.xxhash64("nm_id"), num_buckets)},
    )


def seed_current_volumes(versions_df: DataFrame, current: Folder) -> None:
    """Initialize the current volumes table from the version history. Do nothing if it is already seeded."""
    current.replace(
        get_current_versions(versions_df).withColumn(
            "updates_seen", F.lit(0).cast("long")
        ),
        "seed",
    )


def start_volume_upserts(
    spark: SparkSession,
    feed: Feed,
    current: Folder,
    set_aside: Sink,
    run: Run,
    pace: Pace = ITEM_TRIGGER,
) -> StreamingQuery:
    """Upsert changes into the current volumes table, handling late, duplicate and out-of-order updates."""

    def merge_versions(df: DataFrame) -> DataFrame:
        latest_df = get_current_versions(df, all_seen=F.sum("updates_seen"))
        return latest_df.selectExpr(*VOLUME_VERSION.names, "all_seen AS updates_seen")

    def process_batch(batch: Batch) -> None:
        if (
            append_if_nonempty(
                set_aside, batch.rows.filter(~has_version_key()), batch.load
            )
            < batch.size
        ):
            updates_df = batch.rows.filter(has_version_key()).withColumn(
                "updates_seen", F.lit(1)
            )
            merge_increment(current, updates_df, merge_versions, batch.load)

    return start_foreach_batch(
        feed.stream(spark, pace.batch_cap), process_batch, [feed], run, pace
    )


def start_hot_products(
    spark: SparkSession,
    feed: Feed,
    hot: Table,
    run: Run,
    pace: Pace = ITEM_TRIGGER,
    min_share: float = 0.0015,
) -> StreamingQuery:
    """Track the products whose estimated share of messages is at least `min_share`.

    The state is a single fixed-size frequent-items sketch, merged from the per-task sketches.
    """
    messages_df = parse_messages(
        feed.stream(spark, pace.batch_cap), select_fields(ITEM_EVENT, ["nm_id"])
    )
    top_k_df = messages_df.filter(F.isnotnull("nm_id")).selectExpr(
        f"approx_top_k(nm_id, {int(2 / min_share)}, {_HOT_PRODUCT_COUNTERS}) AS leaders",
        "count(*) AS total_messages",
    )

    def process_batch(batch: Batch) -> None:
        estimates_df = batch.rows.selectExpr(
            "inline(leaders) AS (nm_id, est_messages)", "total_messages"
        )
        hot.replace(
            estimates_df.filter(
                F.col("est_messages") >= F.col("total_messages") * min_share
            ),
            batch.load,
        )

    return start_foreach_batch(
        top_k_df, process_batch, [feed], run, pace, output_mode="complete"
    )


def _start_upserts(
    aggregated_df: DataFrame, table: Table, feed: Feed, run: Run, pace: Pace
) -> StreamingQuery:
    """Upsert the updated groups of a streaming aggregation into `table` on each batch."""

    def process_batch(batch: Batch) -> None:
        table.upsert(batch.rows, batch.load)

    return start_foreach_batch(
        align_to_sink_schema(table, aggregated_df),
        process_batch,
        [feed],
        run,
        pace,
        output_mode="update",
    )
