"""Tests for the stateful streaming jobs: late data, duplicate messages and crash recovery."""

from datetime import datetime
from functools import partial

import pytest

from stowline.schemas import ITEM_LOAD, TOPIC_RECORD, VOLUME_VERSION
from stowline.sources.folders import Folder
from stowline.streaming import archive, live_tables, matching, sessions
from stowline.streaming.drills import catch_up_with_restart
from stowline.streaming.runner import (
    CATCH_UP_TRIGGER,
    Run,
    await_queries,
    start_foreach_batch,
)
from tests.support import (
    FolderFeedHarness,
    at,
    make_df,
    make_load_row,
    collect_sorted_tuples,
    values,
    write_parquet_file,
)

SECONDS_PER_YEAR = 365 * 86400
# `at(0)` in whole days and whole hours since the Unix epoch.
FIRST_DAY, FIRST_HOUR = 19_783, 474_804


def test_archive_stores_raw_records_exactly_once_and_is_replayable(
    spark, inbox, run, table, tmp_path
):
    # The malformed payloads are synthetic test data.
    inbox.send(b"\xff\xfe", None)
    inbox.send(b"", time=at(86400))
    root = str(tmp_path / "archive")
    for _ in range(2):
        await_queries(
            archive.start_archiving(spark, inbox.feed, root, run, CATCH_UP_TRIGGER)
        )
    partitions = sorted(
        path.name for path in tmp_path.glob("archive/feed=topic/msg_date=*")
    )
    assert partitions == ["msg_date=2024-03-01", "msg_date=2024-03-02"]

    replayed = table("replayed", TOPIC_RECORD)
    feed = archive.archived_feed(root, "topic")
    stream = feed.stream(spark, None)
    replay_config = Run("replay", run.checkpoint_root)
    await_queries(
        start_foreach_batch(
            stream,
            lambda batch: replayed.append(batch.rows, batch.load),
            [feed],
            replay_config,
            CATCH_UP_TRIGGER,
        )
    )
    assert collect_sorted_tuples(replayed.read()) == collect_sorted_tuples(
        inbox.feed.stored(spark)
    )


def test_duplicate_payloads_are_dropped_across_years_and_restarts(
    spark, inbox, run, table
):
    inbox.send('{"a":1}', '{"a":1}', None, "")
    inbox.send('{"a": 1}', time=at(SECONDS_PER_YEAR))
    inbox.send('{"a":1}', '{"a": 1}', '{"a":2}', time=at(-SECONDS_PER_YEAR))
    deduplicated = table("unique", archive.UNIQUE_RECORD)
    catch_up_with_restart(
        partial(archive.start_deduplication, spark, inbox.feed, deduplicated), run
    )
    assert values(deduplicated.read(), "msg_value") == [
        b'{"a": 1}',
        b'{"a":1}',
        b'{"a":2}',
    ]


def test_late_event_updates_only_its_hour_and_state(spark, inbox, run, tmp_path):
    def make_event(time, state):
        return {"dt": time, "state_id": state, "nm_id": 10}

    def read_volumes():
        return make_df(spark, [(10, 2.5, at(0))], VOLUME_VERSION)

    inbox.send(
        make_event("2020-01-01T09:00", "NEW"), make_event("2020-01-01T09:30", "PUT")
    )
    inbox.send(make_event("2024-03-01T09:00", "NEW"), make_event(None, "NEW"))
    inbox.send(make_event("2020-01-01T09:59:59", "NEW"))
    totals = live_tables.hourly_intake_folder(spark, str(tmp_path / "hours"))
    catch_up_with_restart(
        partial(
            live_tables.start_hourly_intake, spark, inbox.feed, read_volumes, totals
        ),
        run,
    )
    late_event_hour = datetime(2020, 1, 1, 12)
    assert collect_sorted_tuples(totals.read()) == [
        (late_event_hour, "NEW", 2, 5.0, 0),
        (late_event_hour, "PUT", 1, 2.5, 0),
        (at(0), "NEW", 1, 2.5, 0),
    ]


def test_late_message_updates_its_four_sliding_windows(spark, inbox, run, table):
    inbox.send({}, {}, None)
    inbox.send({}, time=at(SECONDS_PER_YEAR))
    inbox.send({"shk_id": -1})
    windows = table("windows", live_tables.ERROR_WINDOW, key=["window_start"])
    catch_up_with_restart(
        partial(live_tables.start_error_rate, spark, inbox.feed, windows), run
    )
    assert [row[2:] for row in collect_sorted_tuples(windows.read())] == [
        (4, 1, 1, 0.5)
    ] * 4 + [(1, 0, 0, 0.0)] * 4


def test_late_event_does_not_overwrite_newer_item_state(spark, inbox, run, table):
    for time, state in [
        ("2024-03-01T09:00", "NEW"),
        ("2024-03-01T09:02", "PUT"),
        ("2024-03-01T08:59", "RET"),
    ]:
        inbox.send({"shk_id": 1, "dt": time, "state_id": state}, {"state_id": state})
    items = table("items", live_tables.ITEM_STATE, key=["shk_id"])
    catch_up_with_restart(
        partial(live_tables.start_item_state, spark, inbox.feed, items), run
    )
    assert collect_sorted_tuples(
        items.read(), "state_id", "first_dt", "last_dt", "messages"
    ) == [("PUT", at(-60), at(120), 3)]


def test_stale_volume_updates_are_counted_but_not_applied(spark, run, table, tmp_path):
    updates = FolderFeedHarness(tmp_path / "updates", VOLUME_VERSION)
    updates.deliver((1, 5.0, at(10)))
    updates.deliver((1, 9.0, at(5)), (3, None, at(0)), (None, 1.0, at(0)))
    updates.deliver((2, 1.0, None))
    current_volumes = live_tables.current_volumes_folder(
        spark, str(tmp_path / "volumes")
    )
    rejected_updates = table("aside", VOLUME_VERSION)
    for _ in range(2):
        live_tables.seed_current_volumes(
            make_df(spark, [(1, 1.0, at(0)), (2, 2.0, at(0))], VOLUME_VERSION),
            current_volumes,
        )
        catch_up_with_restart(
            partial(
                live_tables.start_volume_upserts,
                spark,
                updates.feed,
                current_volumes,
                rejected_updates,
            ),
            run,
        )
    assert collect_sorted_tuples(current_volumes.read()) == [
        (1, 5.0, at(10), 2),
        (2, 2.0, at(0), 0),
        (3, None, at(0), 1),
    ]
    assert values(rejected_updates.read(), "nm_id") == [None, 2]


def test_hot_products_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, inbox, run, table
):
    for batch in range(3):
        rare_products = [
            {"nm_id": product} for product in range(100 + batch, 60_000, 3)
        ]
        inbox.send(*[{"nm_id": 1}] * 50, *rare_products, *[{"nm_id": 2}] * 15)
    hot_products = table("hot", live_tables.HOT_PRODUCT)
    catch_up_with_restart(
        partial(live_tables.start_hot_products, spark, inbox.feed, hot_products), run
    )
    assert collect_sorted_tuples(hot_products.read()) == [
        (1, pytest.approx(150, abs=60), 59_900 + 195)
    ]


def test_late_scan_merges_two_sessions(spark, run, tmp_path):
    loads = FolderFeedHarness(tmp_path / "loads", ITEM_LOAD)
    for seconds in ([0, 1801], [1200, 1200], [600], [-600]):
        loads.deliver(
            *[
                make_load_row(employee_id=1, dt=at(second), volume_sm=1.0)
                for second in seconds
            ]
        )
    sessions_table = sessions.sessions_folder(spark, str(tmp_path / "sessions"))
    catch_up_with_restart(
        partial(sessions.start_sessions, spark, loads.feed, sessions_table), run
    )
    assert collect_sorted_tuples(sessions_table.read()) == [
        (1, at(-600), at(1200), 5, 5.0),
        (1, at(1801), at(1801), 1, 1.0),
    ]


@pytest.mark.parametrize("order", [("pairs", "items"), ("items", "pairs")])
def test_feeds_are_matched_when_either_is_a_year_ahead(
    spark, run, folder, tmp_path, order
):
    feeds = {name: FolderFeedHarness(tmp_path / name) for name in order}
    matches = folder("matches", matching.MATCH)
    seen = matching.seen_folder(spark, str(tmp_path / "seen"))
    for name, seconds in zip(order, (0, 600)):
        feeds[name].send({"shk_id": 1, "chrt_id": 5}, time=at(seconds))
        feeds[name].send({"shk_id": 1}, time=at(SECONDS_PER_YEAR + 2 * seconds))
        await_queries(
            matching.start_matching(
                spark,
                feeds["pairs"].feed,
                feeds["items"].feed,
                matches,
                seen,
                run,
                CATCH_UP_TRIGGER,
            )
        )
    confirmations_df = matching.read_confirmations(matches, seen)
    assert collect_sorted_tuples(
        confirmations_df, "pair_offset", "item_offset", "same_variant"
    ) == [(0, 0, True), (1, None, None)]


def test_session_extended_past_midnight_leaves_no_stale_rows(spark, run, tmp_path):
    loads = FolderFeedHarness(tmp_path / "loads", ITEM_LOAD)
    midnight = 12 * 3600
    for scans in ([(1, -300), (2, 5000)], [(1, 900)], [(1, 300)]):
        loads.deliver(
            *[
                make_load_row(employee_id=employee, dt=at(midnight + second))
                for employee, second in scans
            ]
        )
    sessions_table = sessions.sessions_folder(spark, str(tmp_path / "sessions"))
    await_queries(
        sessions.start_sessions(
            spark, loads.feed, sessions_table, run, CATCH_UP_TRIGGER
        )
    )
    assert collect_sorted_tuples(
        spark.read.parquet(sessions_table.location.path), "employee_id", "scans"
    ) == [(1, 3), (2, 1)]


@pytest.fixture
def files_read(monkeypatch):
    """Record the number of input files for each subsequent `Folder.read` call."""
    file_counts, original_read = [], Folder.read

    def read_and_count_files(*args):
        df = original_read(*args)
        file_counts.append(len(df.inputFiles()))
        return df

    monkeypatch.setattr(Folder, "read", read_and_count_files)
    return file_counts


@pytest.mark.parametrize("earlier_batches", [10, 1000])
def test_session_batch_reads_one_file_regardless_of_history_size(
    spark, run, tmp_path, files_read, earlier_batches
):
    for age in range(earlier_batches):
        session = (1, at(-86400 * age), at(-86400 * age), 1, 0.0)
        day = FIRST_DAY - age
        write_parquet_file(
            tmp_path / f"sessions/days={day}_{day}/0.parquet",
            [session],
            sessions.SESSION,
        )
    loads = FolderFeedHarness(tmp_path / "loads", ITEM_LOAD)
    sessions_table = sessions.sessions_folder(spark, str(tmp_path / "sessions"))
    loads.deliver(make_load_row(employee_id=1, dt=at(60)))
    await_queries(
        sessions.start_sessions(
            spark, loads.feed, sessions_table, run, CATCH_UP_TRIGGER
        )
    )
    assert files_read == [1]
    assert values(sessions_table.read([f"{FIRST_DAY}_{FIRST_DAY}"]), "scans") == [2]


@pytest.mark.parametrize("earlier_batches", [10, 1000])
def test_matching_batch_reads_two_files_regardless_of_history_size(
    spark, run, folder, tmp_path, files_read, earlier_batches
):
    for age in range(earlier_batches):
        message = (0, age, 1, 5, at(-3600 * age), "item")
        write_parquet_file(
            tmp_path / f"seen/period_of_3600s={FIRST_HOUR - age}/0.parquet",
            [message],
            matching.SEEN_MESSAGE,
        )
    pairs = FolderFeedHarness(tmp_path / "pairs")
    items = FolderFeedHarness(tmp_path / "items")
    matches = folder("matches", matching.MATCH)
    seen = matching.seen_folder(spark, str(tmp_path / "seen"))
    pairs.send({"shk_id": 1})
    await_queries(
        matching.start_matching(
            spark, pairs.feed, items.feed, matches, seen, run, CATCH_UP_TRIGGER
        )
    )
    assert files_read == [2]
    assert values(matches.read(), "item_offset") == [0]


def test_each_volume_upsert_reads_only_its_bucket_file(
    spark, run, folder, tmp_path, files_read
):
    updates = FolderFeedHarness(tmp_path / "updates", VOLUME_VERSION)
    rejected_updates = folder("aside", VOLUME_VERSION)
    current_volumes = live_tables.current_volumes_folder(spark, f"{tmp_path}/volumes")
    versions_df = make_df(
        spark, [(product, 1.0, at(0)) for product in range(99)], VOLUME_VERSION
    )
    live_tables.seed_current_volumes(versions_df, current_volumes)
    for version in range(1, 5):
        updates.deliver((7, 2.0, at(version)))
    await_queries(
        live_tables.start_volume_upserts(
            spark,
            updates.feed,
            current_volumes,
            rejected_updates,
            run,
            CATCH_UP_TRIGGER,
        )
    )
    assert files_read == [1] * 4
    assert len(current_volumes.read().inputFiles()) == 16
