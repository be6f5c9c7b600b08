"""Message parsing and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from stowline.jobs.quarantine import QUARANTINED_MESSAGE, quarantine_invalid_records
from stowline.operators.parsing import parse_messages
from stowline.plans import codes, validation
from stowline.queries.workspace import Workspace, read_for_parsing
from stowline.schemas import ITEM_EVENT, MESSAGE_ID, TOPIC_RECORD
from stowline.sources.datasets import read_dataset


def parse_item_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and parse all 43 schema fields of every item message."""
    parsed = parse_messages(read_for_parsing(spark, data_dir), ITEM_EVENT)
    return parsed.selectExpr(*MESSAGE_ID.names, "readable", *ITEM_EVENT.names)


def quarantine_item_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into valid and quarantined messages, and list every validation error."""
    workspace = Workspace(spark, data_dir)
    quarantine = workspace.table("quarantine", QUARANTINED_MESSAGE)
    quarantine_invalid_records(
        read_for_parsing(spark, data_dir),
        workspace.table("sound", TOPIC_RECORD),
        quarantine,
    )
    return quarantine.read().selectExpr(*MESSAGE_ID.names, "inline(faults)")


def normalize_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize archived event times in mixed time zones and formats to UTC and the destination time zone."""
    return validation.validate_event_times(
        read_dataset(spark, data_dir, "item_archive")
    )


def normalize_expiry_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived expiry strings into the dates that the destination would store."""
    return validation.validate_expiry_dates(
        read_dataset(spark, data_dir, "item_archive")
    )


def staging_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conforming, defaulted and invalid values per column before loading the archive."""
    return validation.summarize_conformance(
        read_dataset(spark, data_dir, "item_archive")
    )


def recover_mistyped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover IDs and booleans that strict parsing sets to null because of a JSON type mismatch."""
    return validation.recovered_fields(read_for_parsing(spark, data_dir))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count absent, null, mistyped, populated and distinct values for each schema field."""
    return validation.profile_fields(read_for_parsing(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields sent by producers that aren't in the declared schema."""
    return validation.undeclared_members(read_for_parsing(spark, data_dir))


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages rejected by the main job per day, warehouse and field, to identify which producer to fix."""
    return validation.count_rejections(read_for_parsing(spark, data_dir))


def code_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spellings of state and container codes in the destination, with the canonical code for each."""
    return codes.count_code_spellings(read_dataset(spark, data_dir, "item_loads"))
