"""Tests comparing the chunked sequence operators with plain Python reference implementations."""

from collections import Counter
from itertools import groupby

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stowline.operators.sequences import (
    collapse_runs,
    forward_fill,
    merge_intervals,
    with_quantile_periods,
    with_row_index,
    with_previous_row,
)
from tests.support import at, make_df, sort_rows, collect_sorted_tuples

SCHEMA = "k int, place int, v int"
ROWS = st.lists(
    st.tuples(
        st.sampled_from([1, 1, 1, 2, 3]),
        st.integers(-30, 30),
        st.sampled_from([None, None, 1, 1, 2]),
    ),
    min_size=30,
    max_size=60,
    unique_by=lambda row: row[:2],
)
CHUNK_SIZES = st.sampled_from([4, 1, 9, 100])


def group_sorted_rows_by_key(rows):
    """Return a sorted list of rows for each key."""
    return [
        list(group) for _, group in groupby(sort_rows(rows), key=lambda row: row[0])
    ]


@given(ROWS, CHUNK_SIZES)
def test_finds_previous_row_across_chunks(spark, rows, chunk_size):
    expected = [
        (*row, group[index - 1][1:] if index else None)
        for group in group_sorted_rows_by_key(rows)
        for index, row in enumerate(group)
    ]
    actual_df = with_previous_row(
        make_df(spark, rows, SCHEMA),
        ["k"],
        ["place"],
        F.floor(F.col("place") / chunk_size),
    )
    assert collect_sorted_tuples(actual_df) == expected


@given(ROWS, CHUNK_SIZES)
def test_forward_fills_across_chunks(spark, rows, chunk_size):
    expected = []
    for group in group_sorted_rows_by_key(rows):
        last_non_null = None
        for key, position, value in group:
            last_non_null = last_non_null if value is None else value
            expected.append((key, position, last_non_null))
    actual_df = forward_fill(
        make_df(spark, rows, SCHEMA),
        ["k"],
        "place",
        "v",
        F.floor(F.col("place") / chunk_size),
    )
    assert collect_sorted_tuples(actual_df) == expected


def test_quantile_periods_are_time_ordered_and_split_subsecond_bursts(spark):
    times = [(at(step / 1000),) for step in range(1000)] + [
        (at(step * 86400),) for step in range(-1000, 1000)
    ]
    periods = [
        period
        for _, period in collect_sorted_tuples(
            with_quantile_periods(make_df(spark, times, "time timestamp_ntz"), "time")
        )
    ]
    assert periods == sorted(periods)
    assert max(Counter(periods).values()) < len(times) / 10


@given(ROWS)
def test_row_index_is_contiguous_across_chunks(spark, either_size, rows):
    expected = [
        (*row, index)
        for group in group_sorted_rows_by_key(rows)
        for index, row in enumerate(group)
    ]
    assert (
        collect_sorted_tuples(
            with_row_index(make_df(spark, rows, SCHEMA), ["k"], ["place"], "position")
        )
        == expected
    )


@given(ROWS, CHUNK_SIZES)
def test_collapses_runs_across_chunks(spark, rows, chunk_size):
    expected = []
    for group in group_sorted_rows_by_key(rows):
        runs = [list(run) for _, run in groupby(group, key=lambda row: row[2])]
        for run, end in zip(runs, [next_run[0][1] for next_run in runs[1:]] + [None]):
            key, start, value = run[0]
            expected.append((key, value, start, end, len(run)))
    actual_df = collapse_runs(
        make_df(spark, rows, SCHEMA),
        ["k"],
        "place",
        "v",
        F.floor(F.col("place") / chunk_size),
    )
    assert collect_sorted_tuples(actual_df) == sort_rows(expected)


@given(
    st.lists(
        st.tuples(
            st.integers(1, 2), st.integers(0, 200), st.sampled_from([0, 0, 3, 40])
        ),
        min_size=20,
    )
)
def test_merges_intervals_that_overlap_or_are_within_gap(spark, intervals):
    expected = []
    for group in group_sorted_rows_by_key(intervals):
        merged = []
        for key, start, length in group:
            if merged and start <= merged[-1][2] + 10:
                _, merged_start, merged_end, count = merged.pop()
                merged.append(
                    (key, merged_start, max(merged_end, start + length), count + 1)
                )
            else:
                merged.append((key, start, start + length, 1))
        expected += [
            (key, at(merged_start), at(merged_end), count)
            for key, merged_start, merged_end, count in merged
        ]

    rows = [(key, at(start), at(start + length), 1) for key, start, length in intervals]
    intervals_df = make_df(
        spark, rows, "k int, since timestamp_ntz, until timestamp_ntz, n int"
    )
    assert (
        collect_sorted_tuples(
            merge_intervals(intervals_df, ["k"], "since", "until", gap_seconds=10)
        )
        == expected
    )
