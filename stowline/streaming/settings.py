"""JSON settings that define the ingestion jobs and their data locations. See the README for the format."""

import json
import os
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from stowline import schemas
from stowline.jobs.loading import date_partitioned_folder
from stowline.jobs.maintenance import EVENT_KEY
from stowline.plans.items import clean_messages, enrich
from stowline.plans.pairs import clean_pairs, self_match
from stowline.sources.catalog import CatalogTable
from stowline.sources.database import Database, DatabaseTable
from stowline.sources.datasets import read_validated_parquet
from stowline.sources.feeds import KafkaFeed, Feed, FolderFeed, Credentials
from stowline.sources.files import Location
from stowline.sources.folders import Folder
from stowline.sources.sinks import Sink
from stowline.sources.tables import Table
from stowline.streaming.loading import CleanFn, CompleteFn
from stowline.streaming.monitoring import BATCH_REPORT
from stowline.streaming.runner import ITEM_TRIGGER, PAIR_TRIGGER, Pace, Run
from stowline.streaming.service import Job, validate_disjoint_locations
from stowline.streaming.volumes import VolumeLookup

ENRICH, SELF_MATCH = "enrich", "self_match"

_REQUIRED = ("name", "kind", "source", "destination", "rejects", "checkpoint_root")
_OPTIONAL = (
    "version",
    "batch_cap",
    "interval_seconds",
    "traced",
    "report",
    "versioned_volumes",
)
_CREDENTIAL_KEYS = ("user", "password_variable")
_DATABASE_TABLE_KEYS = ("column_types", "scratch_schema", "refuse_far_years")


class _JobKind(NamedTuple):
    """Cleaning function, output schemas, upsert key and default trigger for a job kind."""

    clean: CleanFn
    columns: StructType
    traced_columns: StructType
    key: Sequence[str]
    pace: Pace


_JOB_KINDS = {
    ENRICH: _JobKind(
        clean_messages,
        schemas.ITEM_LOAD,
        schemas.TRACED_ITEM_LOAD,
        EVENT_KEY,
        ITEM_TRIGGER,
    ),
    SELF_MATCH: _JobKind(
        clean_pairs,
        schemas.PAIR_LOAD,
        schemas.TRACED_PAIR_LOAD,
        ["shk_id"],
        PAIR_TRIGGER,
    ),
}


def read_jobs(spark: SparkSession, path: str) -> list[Job]:
    """Load jobs from a settings file. Raises if a setting is missing or unknown, or if two jobs share a location."""
    settings = json.loads(Location(spark, path).read_text())
    _validate_setting_keys(path, settings, ["jobs"])
    jobs = [_build_job(spark, job_settings) for job_settings in settings["jobs"]]
    validate_disjoint_locations(spark, jobs)
    return jobs


def write_settings(spark: SparkSession, path: str, jobs: Sequence[dict]) -> None:
    """Create a settings file from the settings of each job."""
    Location(spark, path).create(json.dumps({"jobs": jobs}, indent=2))


def _validate_setting_keys(
    context: str,
    settings: dict,
    required: Collection[str],
    optional: Collection[str] = (),
) -> None:
    if missing := set(required) - settings.keys():
        raise ValueError(f"{context} lacks the settings {sorted(missing)}")
    if unknown := settings.keys() - {*required, *optional}:
        raise ValueError(f"{context} has the unknown settings {sorted(unknown)}")


def _build_job(spark: SparkSession, settings: dict) -> Job:
    context = f"Job {settings.get('name')}"
    kind = _JOB_KINDS.get(settings.get("kind"))
    if kind is None:
        raise ValueError(f"{context}: kind must be {ENRICH} or {SELF_MATCH}")
    is_enrich_job = settings["kind"] == ENRICH
    _validate_setting_keys(
        context,
        settings,
        (*_REQUIRED, "volumes") if is_enrich_job else _REQUIRED,
        _OPTIONAL,
    )

    def build_optional_sink(setting_key: str, schema: StructType) -> Sink | None:
        return (
            _table(spark, settings[setting_key], schema, key=[])
            if settings.get(setting_key)
            else None
        )

    destination_schema = kind.traced_columns if settings.get("traced") else kind.columns
    is_versioned = settings.get("versioned_volumes", True)
    return Job(
        feed=_build_feed(settings["source"]),
        clean=kind.clean,
        complete=(
            _build_enrich_fn(spark, settings["volumes"], is_versioned)
            if is_enrich_job
            else self_match
        ),
        destination=_table(
            spark, settings["destination"], destination_schema, kind.key
        ),
        rejects=build_optional_sink("rejects", schemas.REJECTED_MESSAGE),
        report=build_optional_sink("report", BATCH_REPORT),
        run=Run(
            settings["name"],
            settings["checkpoint_root"],
            settings.get("version", Run.version),
        ),
        pace=_build_trigger_config(context, settings, kind.pace),
    )


def _build_trigger_config(context: str, settings: dict, default: Pace) -> Pace:
    batch_cap = settings.get("batch_cap", default.batch_cap)
    interval_seconds = settings.get("interval_seconds", default.interval_seconds)
    if batch_cap is not None and not (isinstance(batch_cap, int) and batch_cap > 0):
        raise ValueError(
            f"{context}: batch_cap must be a whole number above 0, or null for no cap"
        )
    if not (isinstance(interval_seconds, int | float) and interval_seconds >= 0):
        raise ValueError(
            f"{context}: interval_seconds must be a number that isn't negative"
        )
    return Pace(batch_cap, interval_seconds)


def _build_feed(source: dict) -> Feed:
    if "path" in source:
        _validate_setting_keys("A folder source", source, ["topic", "path"])
        return FolderFeed(source["path"], source["topic"])
    _validate_setting_keys(
        "A broker source", source, ["topic", "servers"], [*_CREDENTIAL_KEYS, "options"]
    )
    return KafkaFeed(
        source["servers"],
        source["topic"],
        _read_credentials(source),
        source.get("options", {}),
    )


def _read_credentials(settings: dict) -> Credentials | None:
    """Read credentials. The password comes from the named environment variable, never from the settings file."""
    if "user" not in settings:
        return None
    password = os.environ.get(settings.get("password_variable", ""))
    if password is None:
        raise ValueError(
            f"password_variable must name an environment variable with the password of {settings['user']}"
        )
    return Credentials(settings["user"], password)


def _table(
    spark: SparkSession, table_spec: str | dict, schema: StructType, key: Sequence[str]
) -> Sink:
    """Build the sink for `table_spec`. `key` is the upsert key; its first column also partitions database reads."""
    if isinstance(table_spec, str):
        table = Table(spark, table_spec, schema, key)
        return table if table.commits() else Folder(spark, table_spec, schema)
    if "dated_folder" in table_spec:
        _validate_setting_keys("A folder by event date", table_spec, ["dated_folder"])
        return date_partitioned_folder(spark, table_spec["dated_folder"], schema)
    if "url" not in table_spec:
        _validate_setting_keys("A catalog table", table_spec, ["table"], ["path"])
        return CatalogTable(spark, table_spec["table"], schema, table_spec.get("path"))
    _validate_setting_keys(
        "A database table",
        table_spec,
        ["url", "table"],
        [*_CREDENTIAL_KEYS, "connections", "options", *_DATABASE_TABLE_KEYS],
    )
    connections = table_spec.get("connections", Database.connections)
    database = Database(
        table_spec["url"],
        _read_credentials(table_spec),
        connections,
        extra_options=table_spec.get("options", {}),
    )
    table_options = {
        name: table_spec[name] for name in _DATABASE_TABLE_KEYS if name in table_spec
    }
    return DatabaseTable(
        spark, database, table_spec["table"], schema, key[:1], **table_options
    )


def _build_enrich_fn(
    spark: SparkSession, table_spec: str | dict, is_versioned: bool
) -> CompleteFn:
    """Build the main job's final step, which enriches each batch with the volumes as of processing time."""
    table = _table(
        spark,
        table_spec,
        schemas.VOLUME_VERSION if is_versioned else schemas.PRODUCT_VOLUME,
        key=["nm_id"],
    )
    if isinstance(table, Folder):
        volume_lookup = VolumeLookup(
            lambda: read_validated_parquet(spark, table.location.path, table.schema)
        )
    else:
        volume_lookup = VolumeLookup(
            table if isinstance(table, DatabaseTable) else table.read
        )
    return lambda df, row_count: enrich(df, volume_lookup.versions_for(df), row_count)
