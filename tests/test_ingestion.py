"""Tests for the two streaming ingestion jobs: batching, restarts, volume updates, versioning and monitoring."""

import os
from collections import Counter
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stowline.operators.conform import TargetColumn, conform
from stowline.operators.parsing import parse_messages
from stowline.plans.items import STAGED_COLUMNS
from stowline.queries.self_match import self_match_stream
from stowline.schemas import (
    ITEM_LOAD,
    LONG,
    MESSAGE_ID,
    REJECTED_MESSAGE,
    TEXT,
    TRACED_ITEM_LOAD,
    TRACED_PAIR_LOAD,
    VOLUME_VERSION,
    columns,
)
from stowline.sources.catalog import CatalogTable
from stowline.sources.database import DatabaseTable, create_embedded_database
from stowline.streaming.drills import crash_after_batch
from stowline.streaming.loading import start_enrichment, start_loading, start_self_match
from stowline.streaming.monitoring import BATCH_REPORT, ProgressRecorder
from stowline.streaming.releases import Releases
from stowline.streaming.runner import (
    CATCH_UP_TRIGGER,
    ITEM_TRIGGER,
    PAIR_TRIGGER,
    Pace,
    await_queries,
)
from stowline.streaming.waiting import (
    PENDING_ITEM,
    retry_pending_items,
    start_measured_enrichment,
)
from tests.support import (
    at,
    make_df,
    split_data_folder,
    collect_sorted_tuples,
    values,
    write_parquet_file,
)


@pytest.fixture
def volumes(spark, table):
    volumes_table = table("volumes", VOLUME_VERSION)
    volumes_table.append(make_df(spark, [(10, 2.5, at(0))], VOLUME_VERSION), "first")
    return volumes_table


@pytest.fixture
def destination(folder):
    return folder("loads", TRACED_ITEM_LOAD)


@pytest.fixture
def rejects(folder):
    return folder("rejects", REJECTED_MESSAGE)


@pytest.fixture
def start(spark, inbox, volumes, destination, rejects):
    return partial(
        start_enrichment, spark, inbox.feed, volumes.read, destination, rejects
    )


def append_volume_version(volumes, product_id, volume):
    volumes.append(
        make_df(volumes.spark, [(product_id, volume, at(1))], VOLUME_VERSION),
        f"product-{product_id}",
    )


def test_each_streaming_job_has_its_own_default_trigger():
    assert start_enrichment.__defaults__ == (ITEM_TRIGGER,) == (Pace(500_000, 50),)
    assert start_self_match.__defaults__ == (PAIR_TRIGGER,) == (Pace(50, 5),)


def test_crash_between_write_and_checkpoint_causes_no_loss_or_duplicates(
    inbox, start, run, destination, rejects
):
    inbox.send({"shk_id": 1})
    inbox.send({"shk_id": 2}, {"shk_id": 2}, {"shk_id": -1})
    assert crash_after_batch(1, start, run)

    inbox.send({"shk_id": 3})
    processed_batch_ids = []
    for _ in range(2):
        await_queries(
            start(
                replace(run, after_batch=processed_batch_ids.append), CATCH_UP_TRIGGER
            )
        )
    assert processed_batch_ids == [1, 2]
    assert collect_sorted_tuples(destination.read(), "batch_id", "shk_id") == [
        (0, 1),
        (1, 2),
        (1, 2),
        (2, 3),
    ]
    assert collect_sorted_tuples(rejects.read(), "msg_value", "rejection") == [
        (b'{"shk_id": -1}', "invalid shk_id")
    ]


def test_restart_removes_staged_files_from_crashed_run(inbox, start, run, destination):
    inbox.send({"shk_id": 1})
    crash_after_batch(0, start, run)
    orphan_file = Path(run.checkpoint(inbox.feed.topic)) / "staged" / "half.parquet"
    write_parquet_file(orphan_file, [(9,)], columns(shk_id=LONG))
    await_queries(start(run, CATCH_UP_TRIGGER))
    assert (
        values(destination.read(), "shk_id") == [1] and not orphan_file.parent.exists()
    )


def test_run_with_new_checkpoint_is_not_treated_as_replay(
    inbox, start, run, destination
):
    inbox.send({"shk_id": 1})
    for version in ("v1", "v2"):
        await_queries(start(replace(run, version=version), CATCH_UP_TRIGGER))
    assert collect_sorted_tuples(destination.read(), "batch_id", "shk_id") == [
        (0, 1),
        (0, 1),
    ]


def test_batches_without_valid_rows_leave_no_output_or_cached_data(
    spark, inbox, start, run, destination
):
    spark.catalog.clearCache()
    inbox.send()
    inbox.send({"shk_id": -1})
    await_queries(start(run, CATCH_UP_TRIGGER))
    assert not destination.location.exists()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_running_query_picks_up_volume_updates_between_batches(
    inbox, start, run, volumes, destination
):
    inbox.send({"nm_id": 10})
    query = start(run, Pace(interval_seconds=0.1))
    try:
        query.processAllAvailable()
        append_volume_version(volumes, 10, 4.0)
        inbox.send({"nm_id": 10})
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted_tuples(destination.read(), "msg_offset", "volume_sm") == [
        (0, 2.5),
        (1, 4.0),
    ]


def test_strict_mode_fails_on_invalid_message_before_writing_batch(
    spark, inbox, volumes, destination, run
):
    inbox.send({"shk_id": 1})
    inbox.send({"shk_id": 2}, {"dt": "soon"})
    with pytest.raises(
        StreamingQueryException, match="Offset 2 of partition 0: invalid dt"
    ):
        await_queries(
            start_enrichment(
                spark,
                inbox.feed,
                volumes.read,
                destination,
                None,
                run,
                CATCH_UP_TRIGGER,
            )
        )
    assert values(destination.read(), "shk_id") == [1]


def test_timestamp_outside_sql_range_is_rejected_when_configured(
    spark, inbox, volumes, rejects, run
):
    inbox.send(
        {"shk_id": 1, "dt": "9999-12-31T20:59:59Z"}, {"dt": "9999-12-31T21:00:00Z"}
    )
    database = create_embedded_database(spark)
    loads = DatabaseTable(
        spark,
        database,
        "loads",
        ITEM_LOAD,
        ["shk_id"],
        {"dt": "TIMESTAMP"},
        refuse_far_years=True,
    )
    await_queries(
        start_enrichment(
            spark, inbox.feed, volumes.read, loads, rejects, run, CATCH_UP_TRIGGER
        )
    )
    assert values(loads.read(), "shk_id") == [1]
    assert collect_sorted_tuples(rejects.read(), "msg_value", "rejection") == [
        (b'{"dt": "9999-12-31T21:00:00Z"}', "invalid dt")
    ]


def test_self_match_is_stateless_across_batches(spark, inbox, table, rejects, run):
    inbox.send(
        *[{"shk_id": 1, "chrt_id": variant} for variant in (-5, 100, 200)],
        {"shk_id": 2},
    )
    inbox.send({"shk_id": 1, "chrt_id": 300})
    pairs = table("pairs", TRACED_PAIR_LOAD)
    await_queries(
        start_self_match(spark, inbox.feed, pairs, rejects, run, CATCH_UP_TRIGGER)
    )
    assert collect_sorted_tuples(pairs.read(), "msg_offset", "chrt_id_new") == [
        (1, 100),
        (2, 100),
        (3, 0),
        (4, 300),
    ]
    assert values(rejects.read(), "msg_offset") == [0]


def test_file_exceeding_batch_cap_is_split_identically_on_replay(
    spark, inbox, folder, rejects, run
):
    inbox.send(
        *[{"shk_id": 1, "chrt_id": variant} for variant in (-5, 100, 200, 300, 400)]
    )
    inbox.send({"shk_id": 1, "chrt_id": 500})
    pairs = folder("pairs", TRACED_PAIR_LOAD)
    start = partial(start_self_match, spark, inbox.feed, pairs, rejects)
    assert crash_after_batch(0, start, run, Pace(batch_cap=2))
    await_queries(start(run, Pace(batch_cap=2)))
    expected = [
        (100, 0, 100),
        (200, 2**32, 200),
        (300, 2**32, 200),
        (400, 2**33, 400),
        (500, 1, 500),
    ]
    assert (
        collect_sorted_tuples(pairs.read(), "chrt_id", "batch_id", "chrt_id_new")
        == expected
    )


@pytest.mark.parametrize("batch_cap", [None, 50])
def test_self_match_of_stored_topic_is_independent_of_file_layout(
    spark, data_dirs, tmp_path, batch_cap
):
    split_dirs = [
        split_data_folder(data_dirs["small"], tmp_path / str(num_files), num_files)
        for num_files in (16, 40)
    ]
    baseline_rows, rows_16_files, rows_40_files = (
        collect_sorted_tuples(self_match_stream(spark, path, batch_cap))
        for path in [data_dirs["small"], *split_dirs]
    )
    assert baseline_rows == rows_16_files == rows_40_files
    batch_sizes = Counter(batch_id for _, _, batch_id, *_ in baseline_rows)
    assert max(batch_sizes.values()) == (batch_cap or len(baseline_rows))


def test_schema_mismatch_raises_and_adding_columns_is_idempotent(
    spark, inbox, volumes, rejects, run, tmp_path
):
    original_table = CatalogTable(spark, "widened", ITEM_LOAD, str(tmp_path / "loads"))
    evolved_table = CatalogTable(spark, "widened", columns(ITEM_LOAD, wh_id=LONG))
    start = partial(
        start_enrichment,
        spark,
        inbox.feed,
        volumes.read,
        rejects=rejects,
        run=run,
        pace=CATCH_UP_TRIGGER,
    )
    fields = [*STAGED_COLUMNS, "wh_id"]
    inbox.send({"shk_id": 1, "wh_id": 7})
    await_queries(start(original_table))
    with pytest.raises(ValueError, match=r"differ in \['wh_id'\]"):
        start(original_table, fields=fields)
    with pytest.raises(ValueError, match="has the columns"):
        start(evolved_table, fields=fields)

    existing_files = set(original_table.read().inputFiles())
    evolved_table.add_missing_columns()
    evolved_table.add_missing_columns()
    inbox.send({"shk_id": 2, "wh_id": -7}, {"shk_id": 3})
    await_queries(start(evolved_table, fields=fields))
    assert collect_sorted_tuples(evolved_table.read(), "shk_id", "wh_id") == [
        (1, 0),
        (2, -7),
        (3, 0),
    ]
    assert existing_files < set(evolved_table.read().inputFiles())


def test_custom_feed_is_loaded_with_its_own_schema_and_sql(
    spark, inbox, table, rejects, run
):
    def parse_and_conform(records_df):
        return conform(
            parse_messages(records_df, columns(grams=LONG)),
            [TargetColumn("grams", LONG, limits=(0, 9999))],
        )

    def add_batch_max(batch_df, _):
        return batch_df.sparkSession.sql(
            "SELECT grams, (SELECT max(grams) FROM {batch}) AS top FROM {batch}",
            batch=batch_df,
        )

    inbox.send({"grams": 5}, {"grams": 8}, {"grams": 10_000})
    weights = table("weights", "grams long, top long")
    await_queries(
        start_loading(
            spark,
            inbox.feed,
            parse_and_conform,
            add_batch_max,
            weights,
            rejects,
            run,
            CATCH_UP_TRIGGER,
        )
    )
    assert collect_sorted_tuples(weights.read()) == [(5, 8), (8, 8)]


def test_new_version_is_promoted_only_when_complete(
    spark, inbox, volumes, run, tmp_path
):
    releases = Releases(spark, str(tmp_path / "releases"))

    def make_start_fn(version):
        tables = releases.destination(version), releases.rejects(version)
        return partial(start_enrichment, spark, inbox.feed, volumes.read, *tables)

    inbox.send({"nm_id": 10})
    inbox.send({"nm_id": 11})
    await_queries(make_start_fn("v1")(run, CATCH_UP_TRIGGER))
    with pytest.raises(LookupError):
        releases.read()
    releases.publish("v1")

    append_volume_version(volumes, 10, 4.0)
    crash_after_batch(0, make_start_fn("v2"), replace(run, version="v2"))
    with pytest.raises(RuntimeError, match="v2 lacks 1 rows"):
        releases.promote("v2")
    assert releases.current_version() == "v1"

    await_queries(make_start_fn("v2")(replace(run, version="v2"), CATCH_UP_TRIGGER))
    assert values(releases.promote("v2"), "changed_rows") == [1]
    assert values(releases.read(), "volume_sm") == [0.0, 4.0]
    assert values(releases.destination("v1").read(), "volume_sm") == [0.0, 2.5]


def test_interrupted_retry_leaves_each_message_in_exactly_one_table(
    spark, inbox, table, volumes, rejects, run, monkeypatch
):
    loaded = table("loads", columns(MESSAGE_ID, ITEM_LOAD, outcome=TEXT))
    pending = table("waiting", PENDING_ITEM)
    inbox.send({"nm_id": 10}, {"nm_id": 11}, {"nm_id": 12})
    await_queries(
        start_measured_enrichment(
            spark,
            inbox.feed,
            volumes.read,
            loaded,
            pending,
            rejects,
            run,
            CATCH_UP_TRIGGER,
        )
    )

    def fail_write(*_):
        raise OSError("broke off")

    append_volume_version(volumes, 11, 4.0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="broke off"):
        patch.setattr(pending, "replace", fail_write)
        retry_pending_items(volumes.read(), loaded, pending)
    append_volume_version(volumes, 12, 6.0)
    retry_pending_items(volumes.read(), loaded, pending)
    assert (values(loaded.read(), "nm_id"), values(pending.read(), "nm_id")) == (
        [10, 11],
        [12],
    )

    retry_pending_items(volumes.read(), loaded, pending)
    assert collect_sorted_tuples(loaded.read(), "volume_sm", "outcome") == [
        (2.5, "at_once"),
        (4.0, "on_retry"),
        (6.0, "on_retry"),
    ]
    assert pending.read().isEmpty()


def test_progress_is_recorded_across_runs_and_slow_batch_logs_warning(
    inbox, start, run, table, caplog
):
    report = table("report", BATCH_REPORT)

    def catch_up(interval_seconds):
        query = start(run, CATCH_UP_TRIGGER)
        await_queries(
            query,
            meanwhile=[
                ProgressRecorder(
                    query, inbox.feed, run, report, interval_seconds
                ).record
            ],
        )

    inbox.send({}, {})
    inbox.send({})
    catch_up(interval_seconds=3600)
    assert "falling behind" not in caplog.text
    inbox.send({})
    catch_up(interval_seconds=0.001)
    assert "falling behind: batch 2" in caplog.text
    report_rows = collect_sorted_tuples(
        report.read(), "batch_id", "messages", "backlog_messages", "falling_behind"
    )
    assert report_rows == [(0, 2, 1, False), (1, 1, 0, False), (2, 1, 0, True)]


def test_backlog_is_correct_after_unrecorded_batches(inbox, start, run, table):
    for _ in range(4):
        inbox.send({}, {})
    for path in inbox.folder.iterdir():
        os.utime(path, (1, 1))
    crash_after_batch(1, start, run)
    query = start(run, CATCH_UP_TRIGGER)
    report = table("report", BATCH_REPORT)
    await_queries(
        query, meanwhile=[ProgressRecorder(query, inbox.feed, run, report, 3600).record]
    )
    assert collect_sorted_tuples(report.read(), "batch_id", "backlog_messages") == [
        (1, 4),
        (2, 2),
        (3, 0),
    ]
