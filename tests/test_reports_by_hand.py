"""Tests for report tie-breaking and boundary cases, using small inputs and hand-computed results.

All rows are synthetic, including the deliberately malformed payloads and strings.
"""

from datetime import date, datetime, timedelta

import pytest

from stowline.queries.registry import get_all_queries
from tests.support import (
    at,
    sort_rows,
    make_load_row,
    record,
    collect_sorted_tuples,
    write_data_folder,
)

SECONDS_PER_DAY = 86400
TODAY = date(2024, 3, 1)
UNKNOWN = datetime(1970, 1, 1)
NAN, INF = float("nan"), float("inf")


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a query on the given tables and collects the sorted rows."""
    return lambda name, **tables: collect_sorted_tuples(
        get_all_queries()[name](spark, write_data_folder(tmp_path, **tables))
    )


def day(offset_days):
    return TODAY + timedelta(offset_days)


def make_load_rows(column_names, *rows, **defaults):
    return [
        make_load_row(**defaults | dict(zip(column_names.split(), row, strict=True)))
        for row in rows
    ]


def archive(column_names, *rows):
    return [
        record(offset, None) | dict(zip(column_names.split(), row, strict=True))
        for offset, row in enumerate(rows)
    ]


def topic(*payloads):
    return [
        record(offset, payload, time=at(offset))
        for offset, payload in enumerate(payloads)
    ]


def make_pair_records(*id_pairs):
    return topic(*[{"shk_id": item, "chrt_id": variant} for item, variant in id_pairs])


def test_rollup_counts_distinct_items_per_group_and_buckets_days_in_destination_time_zone(
    result,
):
    scan = {"shk_id": 1, "nm_id": 10, "office_id": 7, "wh_id": 5}
    scans_around_midnight = [
        scan | {"dt": time} for time in ("2024-03-01T20:59:59Z", "2024-03-01T21:00Z")
    ]
    messages = topic(*scans_around_midnight, "?", scan | {"tare": -1})
    assert result(
        "warehouse_intake_rollup",
        item_topic=messages,
        product_volumes=[(10, 2.0, at(0))],
    ) == [
        ("day", 0, 0, UNKNOWN.date(), 1, 0, 0.0, 1),
        ("day", 7, 5, day(0), 1, 1, 2.0, 0),
        ("day", 7, 5, day(1), 1, 1, 2.0, 0),
        ("office", 0, None, None, 1, 0, 0.0, 1),
        ("office", 7, None, None, 2, 1, 4.0, 0),
        ("total", None, None, None, 3, 1, 4.0, 1),
        ("warehouse", 0, 0, None, 1, 0, 0.0, 1),
        ("warehouse", 7, 5, None, 2, 1, 4.0, 0),
    ]


def test_delivery_summary_uses_earliest_time_and_max_volume_per_item(result):
    rows = make_load_rows(
        "gi_id shk_id dt volume_sm is_surplus nm_id invdet_id",
        (1, 1, at(0), 2.0, 0, 10, 2**53),
        (1, 1, at(99), 5.0, 1, 0, 2**53 + 1),
        (1, 2, at(10), 1.0, 0, 10, 0),
        (1, 3, UNKNOWN, 9.0, 1, 11, 1),
        (1, 0, at(0), 9.0, 1, 11, 1),
        (0, 4, at(0), 9.0, 1, 11, 1),
    )
    assert result("delivery_summary", item_loads=rows * 2) == [
        (1, 2, 1, 6.0, at(0), at(10), 1, 2)
    ]


def test_container_type_is_chosen_by_distinct_item_count_then_byte_order(result):
    rows = make_load_rows(
        "tare shk_id tare_type volume_sm nm_id",
        *[(1, 1, "box", 2.0, 10)] * 3,
        (1, 1, "", 0.0, 0),
        (1, 2, "BOX", 0.0, 11),
        (1, 2, "", -1.0, 11),
        (2, 1, "", 4.0, 0),
        (2, 0, "PAL", 4.0, 12),
        (0, 3, "PAL", 4.0, 12),
    )
    assert result("tare_contents", item_loads=rows) == [
        (1, "BOX", 2, 2, 2.0, 1),
        (2, "", 1, 0, 4.0, 0),
    ]


def test_occupancy_uses_latest_event_and_breaks_ties_by_highest_place_id(result):
    rows = make_load_rows(
        "shk_id dt place_id nm_id volume_sm",
        (1, at(0), 9, 10, 1.0),
        (1, at(5), 3, 99, 9.0),
        (1, at(5), 4, 10, 2.0),
        (2, UNKNOWN, 4, 0, 3.0),
        (3, at(1), 0, 10, 4.0),
        (0, at(9), 4, 11, 5.0),
    )
    assert result("place_occupancy", item_loads=rows) == [
        (0, 1, 1, 4.0, at(1)),
        (4, 2, 1, 5.0, UNKNOWN),
    ]


def test_stock_ledger_ignores_intraday_moves_and_closes_empty_places_at_exactly_zero(
    result,
):
    rows = make_load_rows(
        "shk_id dt place_id volume_sm",
        (1, at(0), 5, 0.1),
        (2, at(0), 9, 0.2),
        (2, at(1), 5, 0.2),
        (1, at(SECONDS_PER_DAY), 5, 0.7),
        (2, at(2 * SECONDS_PER_DAY), 6, INF),
        (1, at(3 * SECONDS_PER_DAY), 0, 1e20),
        (2, at(3 * SECONDS_PER_DAY), 0, 0.0),
        (0, at(0), 5, 9.0),
    )
    assert result("place_stock_ledger", item_loads=rows * 2) == [
        (0, day(3), 2, 0, 2, 1e20),
        (5, day(0), 2, 0, 2, 0.3),
        (5, day(2), 0, 1, 1, 0.7),
        (5, day(3), 0, 1, 0, 0.0),
        (6, day(2), 1, 0, 1, INF),
        (6, day(3), 0, 1, 0, 0.0),
    ]


def test_top_products_ends_week_on_sunday_and_breaks_ties_by_lowest_product_id(result):
    sunday_night = datetime(2024, 3, 3, 23, 59, 59)
    rows = make_load_rows(
        "nm_id shk_id dt volume_sm",
        *[(product, product, sunday_night, 1.0) for product in range(1, 12)],
        (11, 11, at(0), 5.0),
        (11, 12, at(0), 2.0),
        (1, 1, sunday_night + timedelta(seconds=1), 3.0),
        (2, 2, UNKNOWN, 3.0),
    )
    monday = date(2024, 2, 26)
    assert result("top_products_by_week", item_loads=rows) == [
        (monday, 1, 11, 2, 7.0, 2 / 12),
        *[(monday, product + 1, product, 1, 1.0, 1 / 12) for product in range(1, 10)],
        (date(2024, 3, 4), 1, 1, 1, 3.0, 1.0),
    ]


def test_rolling_intake_window_spans_seven_calendar_days(result):
    rows = make_load_rows(
        "dt volume_sm",
        (at(0), 1.0),
        (at(0), 1.0),
        (at(6 * SECONDS_PER_DAY), 4.0),
        (at(7 * SECONDS_PER_DAY), 8.0),
        (UNKNOWN, 16.0),
    )
    assert result("product_rolling_intake", item_loads=rows) == [
        (0, day(0), 2, 2.0, 2, 2.0, 2),
        (0, day(6), 1, 4.0, 3, 6.0, 3),
        (0, day(7), 1, 8.0, 2, 12.0, 4),
    ]


def test_shelf_life_is_short_from_zero_to_thirty_days(result):
    expiries = [
        *[datetime(2024, 3, 1) + timedelta(days_left) for days_left in (-1, 0, 30, 31)],
        datetime(2259, 12, 31),
    ]
    items = [
        (item, at(0), expiry)
        for item, expiry in enumerate([*expiries, datetime(2260, 1, 1), UNKNOWN], 1)
    ]
    ignored_rows = [(1, at(1), UNKNOWN), (1, at(0), expiries[3]), (8, UNKNOWN, UNKNOWN)]
    rows = make_load_rows("shk_id dt expire_dt", *items, *ignored_rows, volume_sm=1.0)
    assert result("shelf_life_at_intake", item_loads=rows) == [
        (0, "expired", 1, 1.0, -1),
        (0, "long", 2, 2.0, 31),
        (0, "short", 2, 2.0, 0),
        (0, "unknown", 1, 1.0, None),
        (0, "unlimited", 1, 1.0, None),
    ]


def test_state_transitions_break_ties_by_byte_order_and_interpolate_median(result):
    repeated_state_rows = [
        row
        for item, duration in enumerate((1, 2, 4, 13), 2)
        for row in ((item, at(0), "A"), (item, at(duration), "A"))
    ]
    rows = make_load_rows(
        "shk_id dt state_id",
        (1, at(0), "a"),
        (1, at(0), "B"),
        (1, at(5), ""),
        (1, UNKNOWN, "C"),
        *repeated_state_rows,
    )
    expected = [
        ("A", "A", 4, 5.0, 3.0),
        ("B", "a", 1, 0.0, 0.0),
        ("a", "", 1, 5.0, 5.0),
    ]
    assert result("state_transitions", item_loads=rows * 2) == expected


def test_trigger_window_includes_start_and_excludes_end(result):
    messages = [
        record(0, "{}"),
        record(1, None, time=at(49.999999)),
        record(2, "é", time=at(50)),
    ]
    assert result("batch_row_counts", item_topic=messages) == [
        (at(0), 2, 1, 2),
        (at(50), 1, 1, 2),
    ]


def test_replay_starts_at_lowest_offset_on_or_after_date(result):
    messages = [
        record(offset, None, time=at(SECONDS_PER_DAY * days))
        for offset, days in ((1, 0), (3, 2), (4, 0), (9, 1))
    ]
    expected = [(0, day(0), 1, 4, 0), (0, day(1), 3, 3, 1), (0, day(2), 3, 3, 2)]
    assert result("replay_start_offsets", item_topic=messages) == expected


def test_offset_gaps_are_detected_per_feed_and_partition(result):
    messages = [
        record(5, None),
        record(6, None, time=at(9)),
        record(8, None, time=at(2)),
        record(99, None, partition=1),
    ]
    assert result(
        "offset_gaps",
        item_topic=messages,
        pair_topic=[record(7, None), record(2**40, None)],
    ) == [
        ("item_topic", 0, 7, 7, 1, at(9), at(2)),
        ("pair_topic", 0, 8, 2**40 - 1, 2**40 - 8, at(0), at(0)),
    ]


def test_top_key_ties_are_broken_by_unsigned_byte_order(result):
    keyed_messages = [
        record(offset, "ab", key=key)
        for offset, key in enumerate([b"\xff", b"\x7a", None])
    ]
    assert result(
        "partition_balance",
        item_topic=[*keyed_messages, record(0, None, partition=1)],
        pair_topic=keyed_messages[:1],
    ) == [
        ("item_topic", 0, 3, 6, 1.5, 2, "7A", 1),
        ("item_topic", 1, 1, 0, 0.5, 0, None, 0),
        ("pair_topic", 0, 1, 2, 1.0, 1, "FF", 1),
    ]


def test_late_arrival_thresholds_are_exclusive(result):
    delays = [
        60,
        60,
        60.000001,
        3600,
        3601,
        SECONDS_PER_DAY,
        SECONDS_PER_DAY + 1,
        -60,
        -60.000001,
    ]
    rows = archive(
        "dt", *[(at(-delay).isoformat(),) for delay in delays], ("soon",), (None,)
    )
    assert result("late_arrivals", item_archive=rows * 2) == [
        (0, TODAY, 9, 5, 3, 1, 1, 5)
    ]


def test_equal_inactivity_gaps_are_ranked_by_start_time(result):
    rows = archive(
        "wh_id msg_time",
        *[(1, at(second)) for second in [0, *range(11), 12.5]],
        (2, at(0)),
        (None, at(99)),
    )
    assert result("warehouse_silences", item_archive=rows) == [
        (1, 1, at(10), at(12.5), 2.5),
        *[(1, second + 2, at(second), at(second + 1), 1.0) for second in range(9)],
    ]


def test_applies_latest_correction_by_utc_time_then_arrival_time(result):
    rows = archive(
        "shk_id dt correction_dt msg_time state_id",
        (1, "2024-03-01T09:00:00.9Z", "2024-03-01T10:00:00.000001Z", at(0), None),
        (1, "2024-03-01T12:00+03:00", "2024-03-01T13:00+03:00", at(1), "B"),
        (1, "2024-03-01T09:00", "pending", at(2), "C"),
        (2, "2024-03-01T09:00", None, at(5), "D"),
        (2, "2024-03-01T09:00", "pending", at(4), "E"),
        (3, "soon", None, at(0), "F"),
    )
    assert result("apply_corrections", item_archive=rows * 2) == [
        (1, at(0), 0, 0, None, None, datetime(2024, 3, 1, 10, 0, 0, 1), 3),
        (2, at(0), 0, 3, "D", None, None, 2),
    ]


def test_most_frequent_variant_ties_are_broken_by_lowest_id(result):
    messages = make_pair_records(
        (1, 0),
        (1, 9),
        (1, 8),
        (1, 9),
        (1, 8),
        (1, 7),
        (2, 5),
        (2, 5),
        (2, -1),
        (0, 1),
        (0, 2),
    )
    assert result("variant_conflicts", pair_topic=messages) == [
        (1, 3, 5, 8, 2, at(1), at(5))
    ]


def test_barcodes_are_trimmed_and_keep_leading_zeros(result):
    rows = make_load_rows(
        "barcode chrt_id nm_id",
        (" 07\t", 9, 1),
        ("07\r\n", 8, 0),
        ("07", 0, 2),
        ("7", 7, 1),
        (" 07", 6, 1),
        (" ", 1, 1),
        ("", 2, 1),
    )
    assert result("barcode_conflicts", item_loads=rows * 2) == [("07", 2, 1, 4, 8)]


def test_external_ids_include_only_strings_and_integers_from_valid_json_objects(result):
    rows = make_load_rows(
        "shk_id dt ext_ids",
        (1, at(5), '{"marks":["a ","a ",-7,1.0,null,true,["b"]],"Order":12}'),
        (1, at(0), '{"Order":"12"}'),
        (2, at(0), '{"order":"A","prev_shk":9},"x":1'),
        (3, at(0), '{"order":"A"},{"order":"B"}'),
        (0, at(0), '{"order":"A"}'),
    )
    expected = [
        (1, "Order", "12", at(0)),
        (1, "marks", "-7", at(5)),
        (1, "marks", "a ", at(5)),
    ]
    assert result("flatten_external_ids", item_loads=rows) == expected


def test_items_are_linked_only_by_matching_positive_identifiers_of_same_type(result):
    rows = archive(
        "shk_id wbsticker_id imei",
        (3, 5, 0),
        (2, 5, 6),
        (1, -1, 6),
        (4, 6, 0),
        (5, -1, None),
        (0, 6, 6),
    )
    assert result("item_identity_groups", item_archive=rows) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
    ]


def test_variants_are_linked_by_shared_items_not_id_collisions(result):
    messages = make_pair_records(
        (1, 7), (1, 6), (2, 6), (2, 5), (2, 5), (7, 1), (0, 1), (0, 5)
    )
    expected = [(1, 1, 1, 1), (5, 5, 3, 2), (6, 5, 3, 2), (7, 5, 3, 2)]
    assert result("variant_link_groups", pair_topic=messages) == expected


def test_relabel_origins_follow_lowest_predecessor_id(result):
    links = [(2, 1), (3, 2), (3, 50), (4, 99), (5, 5), (6, 5)]
    relabel_rows = [
        (item, f'{{"prev_shk":{predecessor}}}') for item, predecessor in links
    ]
    rows = make_load_rows(
        "shk_id ext_ids",
        *relabel_rows,
        (1, '{"prev_shk":"2"}'),
        (7, '{"order":"A","prev_shk":9},"x":1'),
    )
    assert result("relabel_origins", item_loads=rows) == [
        (1, 1, 0, "original"),
        (2, 1, 1, "traced"),
        (3, 1, 2, "traced"),
        (4, 99, 1, "lost"),
        (5, None, None, "loop"),
        (6, None, None, "loop"),
        (7, 7, 0, "original"),
    ]


def test_daily_batch_keys_get_current_volume_even_if_null(result):
    messages = topic({"nm_id": 1, "tare": -1}, {"nm_id": 1}, "?", {"nm_id": 3})
    messages += [record(9, {"nm_id": 2}, time=at(SECONDS_PER_DAY))]
    versions = [(0, 7.0, at(0)), (1, None, at(1)), (1, -1.0, at(1)), (1, 9.0, at(0))]
    versions += [(2, 4.0, at(0)), (2, None, at(9 * SECONDS_PER_DAY))]
    expected = [(day(0), 0, 7.0), (day(0), 1, -1.0), (day(1), 2, None)]
    assert (
        result("volumes_for_batch_keys", item_topic=messages, product_volumes=versions)
        == expected
    )


def test_lookup_does_not_duplicate_rows_or_match_null_keys(result):
    rows = archive("nm_id", (1,), (None,), (2,))
    versions = [(1, None, at(0)), (1, None, at(0)), (0, 1.0, at(0))]
    assert result(
        "any_volume_lookup", item_archive=rows * 2, product_volumes=versions
    ) == [
        (0, 0, 1, True, None, at(0)),
        (0, 1, None, False, None, None),
        (0, 2, 2, False, None, None),
    ]


def test_reverting_to_earlier_volume_starts_new_validity_period(result):
    existing_versions = [
        (1, 5.0, at(0)),
        (1, 4.0, at(1)),
        (1, None, at(2)),
        (1, None, at(3)),
    ]
    updates = [
        (1, 5.0, at(1)),
        (1, 5.0, at(4)),
        (1, None, at(4)),
        (1, 9.0, None),
        (None, 9.0, at(0)),
    ]
    assert result(
        "volume_history", product_volumes=existing_versions, volume_updates=updates
    ) == [
        (1, at(0), at(2), 5.0, False, 2),
        (1, at(2), at(4), None, False, 2),
        (1, at(4), None, 5.0, True, 1),
    ]


def test_as_of_join_includes_version_start_and_adjusts_for_destination_utc_offset(
    result,
):
    utc_offset_seconds = 3 * 3600
    rows = make_load_rows(
        "shk_id dt",
        (1, at(utc_offset_seconds - 1)),
        (2, at(utc_offset_seconds)),
        (2, at(utc_offset_seconds)),
        (3, at(utc_offset_seconds + 5)),
        (4, UNKNOWN),
    )
    versions = [
        (0, 1.0, at(0)),
        (0, 2.0, at(0)),
        (0, None, at(0)),
        (0, None, at(5)),
        (1, 9.0, at(-9)),
    ]
    actual = result("volume_as_of_event", item_loads=rows, product_volumes=versions)
    expected = [
        (1, None, None),
        (2, 2.0, at(0)),
        (2, 2.0, at(0)),
        (3, None, at(5)),
        (4, None, None),
    ]
    assert [(item, *version) for item, _, _, _, *version in actual] == expected


def test_products_without_volume_considers_only_current_version(result):
    scans = [(1, 0, at(9)), *[(product, 1, at(0)) for product in (0, 1, 1, 2, 3, 4)]]
    rows = make_load_rows("nm_id shk_id dt", *scans, volume_sm=5.0)
    versions = [
        (2, 1.0, at(0)),
        (2, None, at(1)),
        (3, 0.0, at(0)),
        (3, None, at(0)),
        (4, -1.0, at(0)),
        (4, 0.1, at(0)),
    ]
    assert result(
        "products_without_volume", item_loads=rows, product_volumes=versions
    ) == [
        (1, "absent", 3, 1, at(9)),
        (2, "null_volume", 1, 1, at(0)),
        (3, "not_positive", 1, 1, at(0)),
    ]


def test_outliers_differ_from_median_by_more_than_factor_of_ten(result):
    versions = [
        (1, volume, at(version))
        for version, volume in enumerate([0.5, 1.0, 9.0, 11.0, 100.0, 101.0])
    ]
    insufficient_versions = [
        (2, volume, at(0)) for volume in (1.0, 1.0, 99.0, 0.0, None, INF, NAN)
    ]
    expected = [(1, at(0), 0.5, 10.0, False), (1, at(5), 101.0, 10.0, True)]
    assert (
        result(
            "volume_outliers",
            product_volumes=versions + versions[:2] + insufficient_versions,
        )
        == expected
    )


def test_reconciliation_matches_only_on_item_and_event_time(result):
    events = [
        {"shk_id": item, "dt": "2024-03-01T09:00:00.5Z"} for item in (1, 1, 2, -1)
    ]
    rows = make_load_rows(
        "shk_id dt", (1, at(0)), (2, at(1)), (2, at(1)), state_id="OTHER"
    )
    expected = [(UNKNOWN.date(), 1, 0, 0, 1, 0), (TODAY, 3, 3, 1, 1, 1)]
    assert (
        result(
            "reconcile_topic_with_loads",
            item_topic=topic(*events, None),
            item_loads=rows,
        )
        == expected
    )


def test_each_column_is_validated_against_its_own_range(result):
    rows = archive(
        "supplier_id shk_id supplier_box_id dt barcode has_excise",
        (2**32 - 1, 0, -1, "2024-02-29", "", False),
        (2**32, -1, None, "2023-02-29", None, None),
    )
    counts = {
        name: tuple(column_counts)
        for name, *column_counts in result(
            "staging_conformance", item_archive=rows + rows[:1]
        )
    }
    expected_constrained = dict.fromkeys(["supplier_id", "shk_id", "dt"], (2, 0, 1))
    expected_unconstrained = dict.fromkeys(
        ["supplier_box_id", "barcode", "has_excise"], (2, 1, 0)
    )
    assert (
        len(counts) == 18
        and counts
        == dict.fromkeys(counts, (0, 3, 0))
        | expected_constrained
        | expected_unconstrained
    )


def test_event_times_are_truncated_not_rounded(result):
    raw_timestamps = [
        "2024-03-01T23:59:59.999999999+18:00",
        "20240301T090000",
        None,
        "",
        "2024-03-01T09:00+18:01",
    ]
    assert [
        row[2:]
        for row in result(
            "normalize_event_times", item_archive=archive("dt", *zip(raw_timestamps))
        )
    ] == [
        (
            "ok",
            datetime(2024, 3, 1, 5, 59, 59, 999999),
            datetime(2024, 3, 1, 8, 59, 59),
        ),
        ("ok", datetime(2024, 3, 1, 9), at(0)),
        ("missing", None, UNKNOWN),
        *[("invalid", None, None)] * 2,
    ]


def test_expiry_date_ignores_time_zone(result):
    raw_dates = [
        "2025-06-30T23:59:59-05:00",
        "2270-01-01",
        "2271-01-01",
        None,
        "2270-02-30",
        "2025-6-3",
    ]
    assert [
        row[2:]
        for row in result(
            "normalize_expiry_dates", item_archive=archive("expire_dt", *zip(raw_dates))
        )
    ] == [
        ("ok", datetime(2025, 6, 30)),
        ("sentinel", datetime(2260, 1, 1)),
        ("ok", datetime(2271, 1, 1)),
        ("missing", UNKNOWN),
        *[("invalid", None)] * 2,
    ]


def test_rejected_message_counts_toward_batch_size_limit(result):
    # Offsets decrease over time so that arrival order differs from match order.
    messages = [
        record(99 - step, {"chrt_id": 99 - step if step else -1}, time=at(step / 100))
        for step in range(52)
    ]
    actual = result(
        "self_match_by_trigger",
        pair_topic=[*messages, record(0, {"chrt_id": 7}, time=at(5))],
    )
    first_batch = [(offset, at(0), 0, 50) for offset in range(50, 99)]
    expected = [(0, at(5), 0, 7), (48, at(0), 1, 48), (49, at(0), 1, 48), *first_batch]
    assert sort_rows((row[1], row[2], row[3], row[7]) for row in actual) == expected
