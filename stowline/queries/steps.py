"""Individual steps of the two ingestion jobs, each applied to a full table so its output can be inspected."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions import payloads, times
from stowline.operators.conform import get_accepted_rows, fill_defaults
from stowline.operators.lookup import any_join, any_self_join, semi_join
from stowline.operators.parsing import parse_messages
from stowline.plans import items, pairs, volumes
from stowline.plans.feed_health import summarize_triggers
from stowline.queries.workspace import Workspace, read_for_parsing
from stowline.schemas import (
    ITEM_EVENT,
    ITEM_LOAD,
    MESSAGE_ID,
    PAIR_EVENT,
    PAIR_LOAD,
    TOPIC_RECORD,
    columns,
    select_fields,
)
from stowline.scratch import staged, materialize_as_parquet
from stowline.sources.database import Database, DatabaseTable, create_embedded_database
from stowline.sources.datasets import read_dataset
from stowline.sources.sinks import align_to_sink_schema
from stowline.streaming.loading import start_enrichment, start_self_match
from stowline.streaming.runner import (
    CATCH_UP_TRIGGER,
    PAIR_TRIGGER,
    Batch,
    await_queries,
    start_foreach_batch,
)


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pair topic from the earliest offset and return its records with hex-encoded keys and payloads."""
    workspace = Workspace(spark, data_dir)
    feed = workspace.feed("pair_topic", batches=1)
    destination = workspace.folder("records", TOPIC_RECORD)

    def write_batch(batch: Batch) -> None:
        destination.append(batch.rows, batch.load)

    await_queries(
        start_foreach_batch(
            feed.stream(spark, None),
            write_batch,
            [feed],
            workspace.run("land"),
            CATCH_UP_TRIGGER,
        )
    )
    return destination.read().withColumns(
        {"msg_key": F.hex("msg_key"), "msg_value": F.hex("msg_value")}
    )


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each item payload to a string, or null if it is not valid UTF-8."""
    decoded_payload = F.try_validate_utf8(payloads.decode(F.col("msg_value")))
    return read_dataset(spark, data_dir, "item_topic").select(
        *MESSAGE_ID.names, decoded_payload.alias("payload")
    )


def parse_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each pair payload against its schema, flagging whether it is readable and whether it has a type mismatch."""
    parsed_df = parse_messages(read_dataset(spark, data_dir, "pair_topic"), PAIR_EVENT)
    return parsed_df.select(
        *MESSAGE_ID.names, "readable", "mistyped", *PAIR_EVENT.names
    )


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each item message to the fields the destination needs, without cleaning them."""
    parsed_df = parse_messages(
        read_for_parsing(spark, data_dir),
        select_fields(ITEM_EVENT, items.STAGED_COLUMNS),
    )
    return parsed_df.selectExpr(*MESSAGE_ID.names, *items.STAGED_COLUMNS)


def parse_iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived dt into a UTC timestamp."""
    return _select_raw_and_transformed(
        spark, data_dir, "dt", times.parse_utc(F.col("dt")).alias("event_utc")
    )


def shift_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each archived msg_time to the destination time zone."""
    local_time = times.to_destination_time(F.col("msg_time"))
    return _select_raw_and_transformed(
        spark, data_dir, "msg_time", local_time.alias("msg_local")
    )


def date_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date part of each archived expire_dt, dropping the time and time zone."""
    return _select_raw_and_transformed(
        spark,
        data_dir,
        "expire_dt",
        times.date_part(F.col("expire_dt")).alias("date_text"),
    )


def replace_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the "never expires" sentinel year in each archived expire_dt with the destination's equivalent."""
    replaced = times.replace_never_expires(F.col("expire_dt"))
    return _select_raw_and_transformed(
        spark, data_dir, "expire_dt", replaced.alias("replaced")
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date prefix of each archived expire_dt into a timestamp at midnight."""
    midnight = times.parse_midnight(times.date_part(F.col("expire_dt")))
    return _select_raw_and_transformed(
        spark, data_dir, "expire_dt", midnight.alias("midnight")
    )


def fill_null_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the archived expire_dt and ext_ids with their default strings."""
    archive_df = _read_archive(spark, data_dir, "expire_dt", "ext_ids")
    return fill_defaults(archive_df, ["ext_ids"]).fillna(
        {"expire_dt": times.UNKNOWN_DATE}
    )


def coerce_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls with false in the two archived flags that the destination stores."""
    return fill_defaults(
        _read_archive(spark, data_dir, "has_excise", "is_surplus"),
        ["has_excise", "is_surplus"],
    )


def fill_type_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill every null in the archive with the default for its data type."""
    return fill_defaults(
        _read_archive(spark, data_dir, *ITEM_EVENT.names), ITEM_EVENT.names
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the archive to the destination types and report the fields that fail validation in each message."""
    return items.clean_events(_read_archive(spark, data_dir, *items.STAGED_COLUMNS))


def batch_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each accepted message's current volume (null if unmatched), caching the parsed batch for both reads."""
    messages_df = items.get_accepted_messages(
        read_for_parsing(spark, data_dir), ["nm_id"], keep=MESSAGE_ID.names
    )
    with staged(messages_df) as batch_df:
        return materialize_as_parquet(
            items.with_current_volume(
                batch_df, _read_volume_versions(spark, data_dir), batch_df.count()
            )
        )


def batch_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages and bytes per trigger of the self-match job."""
    return summarize_triggers(
        read_dataset(spark, data_dir, "pair_topic"), PAIR_TRIGGER.interval_seconds
    )


def dimension_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the volume table with its declared schema."""
    return _read_volume_versions(spark, data_dir)


def semi_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the volume table to the item feed's lookup keys with a semi join."""
    return semi_join(
        _read_volume_versions(spark, data_dir),
        volumes.extract_lookup_keys(read_for_parsing(spark, data_dir)),
        ["nm_id"],
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest volume record for each product, including pending updates."""
    updates_df = read_dataset(spark, data_dir, "volume_updates")
    return volumes.get_current_versions(
        volumes.union_updates(_read_volume_versions(spark, data_dir), updates_df)
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current volumes with columns renamed to match the destination."""
    return volumes.build_volume_lookup_table(_read_volume_versions(spark, data_dir))


def left_any_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each archived row to a single volume, defaulting null product IDs and unmatched volumes to 0."""
    archive_df = fill_defaults(_read_archive(spark, data_dir, "nm_id"), ["nm_id"])
    versions_df = _read_volume_versions(spark, data_dir)
    joined_df = any_join(
        archive_df,
        versions_df,
        ["nm_id"],
        volumes.VERSION_ORDER,
        at_most=versions_df.count(),
    )
    return fill_defaults(joined_df, ["vol"]).drop("version_ts")


def self_any_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-join the archive to add the variant from each item's first message."""
    archive_df = fill_defaults(
        _read_archive(spark, data_dir, *PAIR_EVENT.names), PAIR_EVENT.names
    )
    return any_self_join(
        archive_df,
        ["shk_id"],
        MESSAGE_ID.names,
        {"chrt_id": "chrt_id_new"},
        at_most=archive_df.count(),
    )


def lineage_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the feed's lineage tag to each archived row."""
    return items.with_entry(_read_archive(spark, data_dir, "shk_id"))


def append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the loaded rows to a plain Parquet directory and read them back."""
    workspace = Workspace(spark, data_dir)
    table = workspace.folder("loads", ITEM_LOAD)
    table.append(workspace.read("item_loads"), "item_loads")
    return table.read()


def jdbc_sink(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    table_name: str = "item_loads",
) -> DataFrame:
    """Append the loaded rows to a JDBC table and read them back. Uses an embedded database by default."""
    table = DatabaseTable(
        spark,
        database or create_embedded_database(spark),
        table_name,
        ITEM_LOAD,
        split_by=["shk_id"],
    )
    table.append(read_dataset(spark, data_dir, "item_loads"), "item_loads")
    return table.read()


def stream_foreach_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and append the accepted pair messages one micro-batch at a time."""
    workspace = Workspace(spark, data_dir)
    feed = workspace.feed("pair_topic")
    destination = workspace.folder("pairs", columns(MESSAGE_ID, PAIR_EVENT))

    def write_batch(batch: Batch) -> None:
        destination.append(
            align_to_sink_schema(destination, get_accepted_rows(batch.rows)), batch.load
        )

    await_queries(
        start_foreach_batch(
            pairs.clean_pairs(feed.stream(spark, None)),
            write_batch,
            [feed],
            workspace.run("load"),
            CATCH_UP_TRIGGER,
        )
    )
    return destination.read()


def stream_resume(
    spark: SparkSession, data_dir: str, stop_at: str = "2024-03-04"
) -> DataFrame:
    """Run the self-match job on the messages before `stop_at`, then resume it from its checkpoint."""
    workspace = Workspace(spark, data_dir)
    replay = workspace.replay("pair_topic", [stop_at])
    destination = workspace.folder("pairs", PAIR_LOAD)
    for _ in ("first run", "resumed run"):
        replay.deliver_next()
        await_queries(
            start_self_match(
                spark,
                replay.feed,
                destination,
                workspace.rejects(),
                workspace.run("self_match"),
                CATCH_UP_TRIGGER,
            )
        )
    return destination.read()


def enrich_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the entire item feed without writing to a destination."""
    accepted_df = materialize_as_parquet(
        items.get_accepted_messages(
            read_for_parsing(spark, data_dir), list(items.STAGED_COLUMNS)
        )
    )
    return items.enrich(
        accepted_df, _read_volume_versions(spark, data_dir), accepted_df.count()
    )


def enrich_pipeline_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment job over several micro-batches, keeping the source message ID on each output row."""
    workspace = Workspace(spark, data_dir)
    feed = workspace.feed("item_topic")
    destination = workspace.folder("loads", columns(MESSAGE_ID, ITEM_LOAD))
    await_queries(
        start_enrichment(
            spark,
            feed,
            workspace.read_volumes,
            destination,
            workspace.rejects(),
            workspace.run("enrich"),
            CATCH_UP_TRIGGER,
        )
    )
    return destination.read()


def self_match_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-match the entire pair feed as one batch without writing to a destination."""
    cleaned_df = pairs.clean_pairs(read_dataset(spark, data_dir, "pair_topic"))
    accepted_df = materialize_as_parquet(
        get_accepted_rows(cleaned_df).select(*MESSAGE_ID.names, *PAIR_EVENT.names)
    )
    return pairs.self_match(accepted_df, accepted_df.count()).select(*PAIR_LOAD.names)


def self_match_pipeline_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the self-match job over its backlog in one micro-batch and return the five-column destination table."""
    workspace = Workspace(spark, data_dir)
    feed = workspace.feed("pair_topic", batches=1)
    destination = workspace.folder("pairs", PAIR_LOAD)
    await_queries(
        start_self_match(
            spark,
            feed,
            destination,
            workspace.rejects(),
            workspace.run("self_match"),
            CATCH_UP_TRIGGER,
        )
    )
    return destination.read()


def _read_archive(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return read_dataset(spark, data_dir, "item_archive").selectExpr(
        *MESSAGE_ID.names, *fields
    )


def _select_raw_and_transformed(
    spark: SparkSession, data_dir: str, field: str, after: Column
) -> DataFrame:
    return _read_archive(spark, data_dir, field).select("*", after)


def _read_volume_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "product_volumes")
