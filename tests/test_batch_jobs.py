"""Tests for the batch jobs' side outputs and idempotency."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from stowline.jobs import loading, maintenance, republishing, totals
from stowline.jobs.quarantine import (
    QUARANTINED_MESSAGE,
    validate_split,
    quarantine_invalid_records,
)
from stowline.schemas import (
    ARCHIVED_EVENT,
    ITEM_LOAD,
    PAIR_LOAD,
    REJECTED_MESSAGE,
    TOPIC_RECORD,
    VOLUME_VERSION,
)
from tests.support import (
    at,
    make_df,
    make_load_row,
    record,
    collect_sorted_tuples,
    values,
)

# The invalid payloads are synthetic test data.
INPUT_RECORDS = [
    record(0, {"shk_id": 1, "nm_id": 10, "dt": "2024-03-01T22:00Z"}),
    record(1, {"shk_id": -2, "dt": "2024-03-01", "expire_dt": "never"}),
    record(2, "cut off {", time=at(100)),
    record(
        3,
        {"shk_id": 3, "nm_id": 10, "dt": "2024-03-01", "expire_dt": "never"},
        time=at(200),
    ),
]
FIRST_EVENT_TIME = datetime(2024, 3, 2, 1)


@pytest.fixture
def records(spark):
    return make_df(spark, INPUT_RECORDS, TOPIC_RECORD)


@pytest.fixture
def versions(spark):
    return make_df(spark, [(10, 2.5, at(0))], VOLUME_VERSION)


@pytest.fixture
def rejects(folder):
    return folder("rejects", REJECTED_MESSAGE)


def payloads_at(*offsets):
    return [(offset, INPUT_RECORDS[offset]["msg_value"]) for offset in offsets]


def test_item_backfill_partitions_by_date_and_keeps_rejected_payloads(
    spark, tmp_path, records, versions, rejects
):
    path = str(tmp_path / "loads")
    for _ in range(2):
        loading.backfill_items(
            records,
            versions,
            loading.date_partitioned_folder(spark, path, loading.BACKFILLED_ITEM),
            rejects,
        )
    loaded_df = spark.read.parquet(path)
    assert collect_sorted_tuples(loaded_df, "shk_id", "volume_sm") == [
        (0, 0.0),
        (1, 2.5),
    ]
    assert {path.split("/")[-2] for path in loaded_df.inputFiles()} == {
        "event_date=1970-01-01",
        "event_date=2024-03-02",
    }
    assert collect_sorted_tuples(
        rejects.read(), "msg_offset", "msg_value"
    ) == payloads_at(1, 3)


def test_pair_backfill_rerun_writes_no_duplicates(
    spark, tmp_path, folder, records, rejects
):
    for _ in range(2):
        loading.backfill_pairs(records, folder("pairs", PAIR_LOAD), rejects)
    assert values(spark.read.parquet(str(tmp_path / "pairs")), "shk_id_new") == [
        0,
        1,
        3,
    ]
    assert collect_sorted_tuples(
        rejects.read(), "msg_offset", "msg_value"
    ) == payloads_at(1)


def test_reload_moves_only_waived_rejects_to_destination(
    table, records, versions, rejects
):
    destination = table("loads", ITEM_LOAD)
    loading.backfill_items(records, versions, destination, rejects)
    for load_id in ("waived", "waived", "once_more"):
        loading.reload_rejects(rejects, versions, destination, ["expire_dt"], load_id)
    assert collect_sorted_tuples(destination.read(), "shk_id", "volume_sm") == [
        (0, 0.0),
        (1, 2.5),
        (3, 2.5),
    ]
    assert collect_sorted_tuples(
        rejects.read(), "msg_offset", "msg_value"
    ) == payloads_at(1)


def test_load_archive_appends_once_without_rewriting_existing_files(
    spark, table, versions, no_caching
):
    fields = [{"shk_id": 1}, {"shk_id": 1}, {"dt": "x", "wh_id": 5}]
    events = [record(offset, None) | event for offset, event in enumerate(fields)]
    destination = table("loads", ITEM_LOAD)
    rejects = table("rejects", loading.REJECTED_EVENT)
    destination.append(make_df(spark, [make_load_row(shk_id=9)], ITEM_LOAD), "earlier")
    existing_files = set(destination.read().inputFiles())
    for _ in range(2):
        loading.load_archive(
            make_df(spark, events * 2, ARCHIVED_EVENT),
            versions,
            destination,
            rejects,
            "archive",
        )
    assert values(destination.read(), "shk_id") == [1, 1, 9]
    assert existing_files < set(destination.read().inputFiles())
    assert collect_sorted_tuples(rejects.read(), "dt", "wh_id", "rejection") == [
        ("x", 5, "invalid dt")
    ]


def test_invalid_batch_is_fully_quarantined_without_blocking_others(
    table, records, versions
):
    destination = table("loads", loading.BATCHED_ITEM_LOAD)
    quarantine = table("held", TOPIC_RECORD)
    for _ in range(2):
        batch_summary_df = loading.load_valid_batches(
            records, versions, destination, quarantine, 50, "load"
        )
    assert collect_sorted_tuples(
        batch_summary_df, "messages", "first_bad_offset", "loaded_rows"
    ) == [(1, None, 1), (1, 3, 0), (2, 1, 0)]
    assert values(destination.read(), "msg_offset") == [2]
    assert collect_sorted_tuples(
        quarantine.read(), "msg_offset", "msg_value"
    ) == payloads_at(0, 1, 3)


def test_merge_upserts_by_event_key_and_rejects_missing_keys(
    spark, table, records, versions, rejects
):
    target = table("loads", ITEM_LOAD, key=maintenance.EVENT_KEY)
    target.replace(
        make_df(
            spark,
            [make_load_row(shk_id=1, dt=FIRST_EVENT_TIME), make_load_row(shk_id=7)] * 2,
            ITEM_LOAD,
        )
    )
    maintenance.merge_messages(records, versions, target, rejects, "first")
    merged_rows = collect_sorted_tuples(target.read())
    assert collect_sorted_tuples(target.read(), "shk_id", "volume_sm") == [
        (1, 2.5),
        (7, 0.0),
        (7, 0.0),
    ]
    assert collect_sorted_tuples(
        rejects.read(), "msg_offset", "msg_value"
    ) == payloads_at(1, 2, 3)
    maintenance.merge_messages(records, versions, target, rejects, "again")
    assert collect_sorted_tuples(target.read()) == merged_rows


def test_merge_volumes_ignores_stale_updates_and_rejects_incomplete_ones(
    spark, table, versions
):
    current_volumes = table("volumes", VOLUME_VERSION, key=["nm_id"])
    rejected_updates = table("set_aside", VOLUME_VERSION)
    current_volumes.replace(versions)
    updates_df = make_df(
        spark,
        [(10, 9.0, at(-1)), (11, None, at(0)), (None, 1.0, at(0)), (12, 1.0, None)],
        VOLUME_VERSION,
    )
    maintenance.merge_volumes(updates_df, current_volumes, rejected_updates, "first")
    assert values(rejected_updates.read(), "nm_id") == [None, 12]
    maintenance.merge_volumes(updates_df, current_volumes, rejected_updates, "again")
    assert collect_sorted_tuples(current_volumes.read()) == [
        (10, 2.5, at(0)),
        (11, None, at(0)),
    ]


def test_destination_is_backfilled_and_deduplicated_in_place(spark, table, versions):
    destination = table("loads", ITEM_LOAD)
    rows = [
        make_load_row(nm_id=10),
        make_load_row(nm_id=10),
        make_load_row(nm_id=10, volume_sm=1.0),
        make_load_row(nm_id=11),
    ]
    destination.append(make_df(spark, rows, ITEM_LOAD), "earlier")
    for _ in range(2):
        maintenance.backfill_missing_volumes(destination, versions)
        maintenance.deduplicate_loads(destination.read(), destination)
        assert collect_sorted_tuples(destination.read(), "nm_id", "volume_sm") == [
            (10, 1.0),
            (10, 2.5),
            (11, 0.0),
        ]


def test_increment_is_applied_once_and_late_rows_count_by_event_date(spark, tmp_path):
    summary = totals.supplier_days_folder(spark, str(tmp_path / "summary"))
    totals.add_to_supplier_days(
        summary, make_df(spark, [make_load_row(dt=at(5))], ITEM_LOAD), "base"
    )
    increment_df = make_df(
        spark, [make_load_row(dt=at(0)), make_load_row(dt=at(86400))], ITEM_LOAD
    )
    for _ in range(2):
        totals.add_to_supplier_days(summary, increment_df, "increment")
    daily_totals = collect_sorted_tuples(
        summary.read(), "event_date", "row_count", "last_dt"
    )
    assert daily_totals == [
        (date(2024, 3, 1), 2, at(5)),
        (date(2024, 3, 2), 1, at(86400)),
    ]


def test_each_message_is_routed_unchanged_to_valid_or_quarantine_table(table, records):
    valid_table = table("sound", TOPIC_RECORD)
    quarantine = table("quarantine", QUARANTINED_MESSAGE)
    quarantine_invalid_records(records, valid_table, quarantine)
    assert collect_sorted_tuples(
        valid_table.read(), "msg_offset", "msg_value"
    ) == payloads_at(0)
    assert collect_sorted_tuples(
        quarantine.read(), "msg_offset", "msg_value"
    ) == payloads_at(1, 2, 3)
    validation_errors = quarantine.read().filter("msg_offset = 1").first().faults
    assert validation_errors == [
        ("shk_id", "out_of_range"),
        ("expire_dt", "invalid_time"),
    ]


def test_validate_split_raises_on_missing_or_duplicate_message(records):
    with pytest.raises(RuntimeError, match="offset 0 of partition 0 was lost"):
        validate_split(records, records.filter("msg_offset > 0"))
    with pytest.raises(
        RuntimeError, match="offset 3 of partition 0 was written once too often"
    ):
        validate_split(records, records, records.filter("msg_offset = 3"))


WHOLE_TABLE_JOBS = {
    "items": lambda records, versions, table, rejects: loading.backfill_items(
        records, versions, table("loads", ITEM_LOAD), rejects
    ),
    "pairs": lambda records, _, table, rejects: loading.backfill_pairs(
        records, table("pairs", PAIR_LOAD), rejects
    ),
    "sound_batches": lambda records, versions, table, _: loading.load_valid_batches(
        records.filter("msg_offset = 0"),
        versions,
        table("loads", loading.BATCHED_ITEM_LOAD),
        table("held", TOPIC_RECORD),
        50,
        "a",
    ),
    "merge": lambda records, versions, table, rejects: maintenance.merge_messages(
        records,
        versions,
        table("loads", ITEM_LOAD, key=maintenance.EVENT_KEY),
        rejects,
        "a",
    ),
}


@pytest.fixture
def no_caching(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.range(0)), "persist", lambda *_: pytest.fail("A table was cached")
    )


@pytest.mark.parametrize("job", WHOLE_TABLE_JOBS)
def test_full_topic_is_parsed_once_without_caching(
    spark, table, records, versions, rejects, no_caching, job
):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("binary")
    def count_reads(payload):
        read_count.add(payload == first_payload)
        return payload

    first_payload = INPUT_RECORDS[0]["msg_value"]
    WHOLE_TABLE_JOBS[job](
        records.withColumn("msg_value", count_reads("msg_value")),
        versions,
        table,
        rejects,
    )
    assert read_count.value == 1


def test_republish_is_idempotent_and_validation_detects_changed_payload(spark, folder):
    events = [record(0, None) | {"shk_id": 2**53 + 1, "ext_ids": "{}"}, record(1, None)]
    archive_df = make_df(spark, events * 2, ARCHIVED_EVENT)
    records = folder("records", TOPIC_RECORD)
    for _ in range(2):
        republishing.republish(archive_df, "history", records)
    payloads = [b'{"shk_id":9007199254740993,"ext_ids":"{}"}', b"{}"]
    assert collect_sorted_tuples(
        records.read(), "topic", "msg_time_type", "msg_value"
    ) == [("history", 0, payload) for payload in payloads]
    with pytest.raises(RuntimeError, match="offset 0 of partition 0 didn't come back"):
        republishing.validate_round_trip(
            archive_df, records.read().withColumn("msg_value", F.lit(b"{}"))
        )


def test_compacts_only_closed_partitions_with_too_many_files(spark, tmp_path):
    def list_files(day):
        return sorted(tmp_path.glob(f"loads/event_date=2024-03-0{day}/*.parquet"))

    destination = loading.date_partitioned_folder(
        spark, str(tmp_path / "loads"), ITEM_LOAD
    )
    destination.append(
        make_df(spark, [make_load_row(dt=at(86400))], ITEM_LOAD), "already_compact"
    )
    for load_id in "abcde":
        destination.append(
            make_df(
                spark,
                [make_load_row(dt=at(0)), make_load_row(dt=at(2 * 86400))] * 2,
                ITEM_LOAD,
            ),
            load_id,
        )
    original_rows = collect_sorted_tuples(destination.read())
    untouched_files = list_files(2) + list_files(3)
    compacted_dates = [
        maintenance.compact_closed_dates(destination, date(2024, 3, 3), rows_per_file=4)
        for _ in range(2)
    ]
    assert compacted_dates == [["2024-03-01"], []]
    assert (
        2 <= len(list_files(1)) <= 3
        and list_files(2) + list_files(3) == untouched_files
    )
    assert (
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "loads")).drop("event_date")
        )
        == original_rows
    )
    assert [path.name for path in tmp_path.iterdir()] == ["loads"]


def test_compaction_aborts_on_concurrent_write_to_closed_partition(
    spark, tmp_path, monkeypatch
):
    destination = loading.date_partitioned_folder(spark, str(tmp_path), ITEM_LOAD)
    row_df = make_df(spark, [make_load_row()], ITEM_LOAD)
    original_rewrite = destination.rewrite

    def rewrite_after_late_row(*args, **kwargs):
        destination.append(row_df, "late")
        original_rewrite(*args, **kwargs)

    for load_id in "ab":
        destination.append(row_df, load_id)
    monkeypatch.setattr(destination, "rewrite", rewrite_after_late_row)
    with pytest.raises(RuntimeError, match="rows of 1970-01-01 differ"):
        maintenance.compact_closed_dates(destination, date(2024, 1, 1))
    assert destination.read().count() == 3
