"""Tests for lookup, as-of and band joins: correctness against brute force, and skew handling."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stowline.operators.asof import as_of_join
from stowline.operators.bands import band_join
from stowline.operators.lookup import (
    BROADCAST_BYTES_SETTING,
    any_join,
    any_self_join,
    semi_join,
    lookup_join,
    prefilter_lookup_table,
)
from stowline.operators.skew import ROWS_PER_SALT_SETTING, SALT, salt_hot_keys
from stowline.plans.items import enrich
from stowline.plans.volumes import get_current_versions
from stowline.schemas import VOLUME_VERSION
from tests.support import (
    LARGE_DATA_CONF,
    at,
    fail_first_task_attempt,
    make_df,
    sort_rows,
    physical_plan,
    settings,
    collect_sorted_tuples,
    values,
)

KEYS = st.sampled_from([None, 1, 1, 1, 2, 3, 4])
PAIRS = st.lists(st.tuples(KEYS, st.integers(0, 9)), min_size=20, max_size=40)
SECONDS = st.sampled_from(
    [-86400, -1, 0, 1, 599, 600, 600.000001, 1200, 3599, 3600, 90000]
)
TIMESTAMPED_ROWS = st.lists(
    st.tuples(KEYS, SECONDS.map(at), st.integers(0, 3)), min_size=15, max_size=30
)


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("left", [(None, None)] + [(1, "a")] * 9 + [(2, None)]),
        ("inner", [(1, "a")] * 9),
        ("left_semi", [(1,)] * 9),
        ("left_anti", [(None,), (2,)]),
    ],
)
def test_lookup_join_keeps_duplicates_and_never_matches_null_keys(
    spark, either_size, how, expected
):
    df = make_df(spark, [(1,)] * 9 + [(2,), (None,)], "k long")
    lookup_df = make_df(spark, [(1, "a"), (3, "b"), (None, "c")], "k int, v string")
    assert collect_sorted_tuples(lookup_join(df, lookup_df, ["k"], how)) == expected


@given(PAIRS, PAIRS)
def test_any_join_selects_max_match_per_key(spark, either_size, rows, lookup_rows):
    max_by_key = {
        key: value for key, value in sort_rows(lookup_rows) if key is not None
    }
    joined_df = any_join(
        make_df(spark, rows, "k int, a int"),
        make_df(spark, lookup_rows, "k int, b int"),
        ["k"],
        ["b"],
    )
    assert collect_sorted_tuples(joined_df) == sort_rows(
        (key, value, max_by_key.get(key)) for key, value in rows
    )


@given(PAIRS)
def test_any_self_join_selects_first_value_per_key(spark, either_size, pairs):
    rows = [(key, position, value) for position, (key, value) in enumerate(pairs)]
    first_by_key = {key: value for key, value in reversed(pairs) if key is not None}
    joined_df = any_self_join(
        make_df(spark, rows, "k int, place int, v int").repartition(3),
        ["k"],
        ["place"],
        {"v": "new"},
    )
    assert collect_sorted_tuples(joined_df) == sort_rows(
        (*row, first_by_key.get(row[0])) for row in rows
    )


def test_enrich_uses_latest_volume_and_defaults_to_zero(spark, either_size):
    versions = [
        (10, 9.0, at(1)),
        (10, 2.0, at(2)),
        (20, 3.0, at(1)),
        (20, 4.0, at(1)),
        (20, None, at(1)),
    ]
    versions += [(40, 5.0, at(1)), (40, None, at(2)), (0, 7.0, at(1))]
    products_df = make_df(spark, [(0,), (10,), (20,), (30,), (40,)], "nm_id long")
    enriched_df = enrich(products_df, make_df(spark, versions, VOLUME_VERSION))
    assert collect_sorted_tuples(enriched_df, "nm_id", "volume_sm") == [
        (0, 7.0),
        (10, 2.0),
        (20, 4.0),
        (30, 0.0),
        (40, 0.0),
    ]


def test_nan_volume_ranks_highest_in_tie_break(spark):
    versions_df = make_df(
        spark,
        [(1, float("inf"), at(0)), (1, float("nan"), at(0)), (1, None, at(0))],
        VOLUME_VERSION,
    )
    assert collect_sorted_tuples(
        get_current_versions(versions_df).select(F.isnan("vol"))
    ) == [(True,)]


@given(TIMESTAMPED_ROWS, PAIRS)
def test_get_current_versions_is_idempotent_and_commutes_with_semi_join(
    spark, version_rows, batch_rows
):
    versions_df = make_df(
        spark,
        [(key, float(vol), time) for key, time, vol in version_rows],
        VOLUME_VERSION,
    )
    batch_df = make_df(spark, batch_rows[:3], "nm_id long, other int")
    filtered_first_df = get_current_versions(
        semi_join(versions_df, batch_df, ["nm_id"], at_most=3)
    )
    deduplicated_first_df = semi_join(
        get_current_versions(get_current_versions(versions_df)),
        batch_df,
        ["nm_id"],
        at_most=3,
    )
    assert collect_sorted_tuples(filtered_first_df) == collect_sorted_tuples(
        deduplicated_first_df
    )


def test_lookup_table_is_broadcast_only_within_byte_threshold(spark):
    df = spark.range(100)
    narrow_df = spark.range(10).withColumn("v", F.lit("x"))
    wide_df = spark.range(10).withColumn("v", F.lit("x" * 200))
    with settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        assert SALT not in physical_plan(lookup_join(df, narrow_df, ["id"], at_most=10))
        assert SALT not in physical_plan(
            lookup_join(df, spark.range(10), ["id"], at_most=10**9)
        )
        assert SALT in physical_plan(lookup_join(df, wide_df, ["id"], at_most=10))
        assert SALT in physical_plan(lookup_join(df, spark.range(100), ["id"]))


def test_prefilter_applies_only_to_small_key_sets(spark):
    with settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        assert (
            prefilter_lookup_table(spark.range(500), spark.range(10), ["id"]).count()
            == 10
        )
        assert (
            prefilter_lookup_table(spark.range(500), spark.range(100), ["id"]).count()
            == 500
        )


@pytest.mark.parametrize("hot_key", ["-7L", "CAST(NULL AS long)"])
def test_salting_splits_only_the_hot_key(spark, hot_key):
    skewed_df = spark.range(60_000).selectExpr(
        "id", f"if(id < 20000, {hot_key}, id) AS k"
    )
    with settings(spark, {ROWS_PER_SALT_SETTING: "1000"}):
        salted_df, replicated_df = salt_hot_keys(
            skewed_df, skewed_df.select("k").distinct(), ["k"]
        )
    assert salted_df.groupBy("k", SALT).count().agg(F.max("count")).first()[0] < 1500
    assert replicated_df.count() < 40_000 + 30


def test_salted_join_is_correct_after_task_retries(spark):
    df = fail_first_task_attempt(
        spark.range(300, numPartitions=3).selectExpr("least(id, 5) AS k")
    )
    with settings(spark, LARGE_DATA_CONF):
        joined_df = lookup_join(
            df, spark.range(6).selectExpr("id AS k", "id * 10 AS v"), ["k"]
        )
        assert Counter(values(joined_df, "v")) == {
            0: 1,
            10: 1,
            20: 1,
            30: 1,
            40: 1,
            50: 295,
        }


@given(TIMESTAMPED_ROWS, TIMESTAMPED_ROWS)
def test_as_of_join_selects_latest_version_at_or_before_row_time(
    spark, either_size, rows, versions
):
    def get_version_as_of(key, time):
        candidates = [
            (valid_from, value)
            for version_key, valid_from, value in versions
            if version_key == key is not None and valid_from <= time
        ]
        return max(candidates, default=(None, None))

    left_df = make_df(spark, rows, "k int, time timestamp_ntz, a int")
    right_df = make_df(spark, versions, "k int, since timestamp_ntz, b int")
    joined_df = as_of_join(left_df, right_df, ["k"], F.col("time"), "since")
    assert collect_sorted_tuples(joined_df) == sort_rows(
        (*row, *get_version_as_of(*row[:2])) for row in rows
    )


@given(TIMESTAMPED_ROWS, TIMESTAMPED_ROWS)
def test_band_join_returns_each_pair_within_tolerance_once(
    spark, either_size, left_rows, right_rows
):
    expected = [
        (key, time, a, other_time, b)
        for key, time, a in left_rows
        for other_key, other_time, b in right_rows
        if key is not None
        and key == other_key
        and abs((time - other_time).total_seconds()) <= 600
    ]
    left_df = make_df(spark, left_rows, "k int, time timestamp_ntz, a int")
    right_df = make_df(spark, right_rows, "k int, other_time timestamp_ntz, b int")
    assert collect_sorted_tuples(
        band_join(left_df, right_df, ["k"], "time", "other_time", 600)
    ) == sort_rows(expected)


@pytest.mark.parametrize(("lefts", "rights"), [(1, 6000), (6000, 1)])
def test_band_join_distributes_skew_on_either_side_across_tasks(spark, lefts, rights):
    left_df = spark.range(lefts).selectExpr(
        "1 AS k", "TIMESTAMP_NTZ '2024-03-01' AS time", "id AS a"
    )
    right_df = spark.range(rights).selectExpr(
        "1 AS k", "TIMESTAMP_NTZ '2024-03-01' AS other_time", "id AS b"
    )
    with settings(spark, LARGE_DATA_CONF | {ROWS_PER_SALT_SETTING: "100"}):
        joined_df = band_join(left_df, right_df, ["k"], "time", "other_time", 600)
        rows_per_task = Counter(
            values(joined_df.select(F.spark_partition_id().alias("task")), "task")
        )
    assert rows_per_task.total() == 6000
    assert max(rows_per_task.values()) < 3000
