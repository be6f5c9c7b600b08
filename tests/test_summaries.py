"""Tests for ranking within groups, exact medians and the Bloom filter."""

import random
import statistics

from pyspark.sql import functions as F

from stowline.operators import bloom
from stowline.operators.medians import median_per_key
from stowline.operators.ranking import (
    first_per_key,
    last_per_key,
    most_frequent,
    top_n_per_key,
)
from stowline.operators.skew import deduplicate_within_partitions
from tests.support import make_df, physical_plan, collect_sorted_tuples, values


def test_first_and_last_per_key_sort_nulls_first_and_break_ties_on_other_columns(spark):
    df = make_df(
        spark,
        [(1, 5, "a"), (1, 5, "b"), (1, None, "z"), (None, 1, None)],
        "k int, rank int, v string",
    )
    assert collect_sorted_tuples(last_per_key(df, ["k"], ["rank"], n=F.count("*"))) == [
        (None, 1, None, 1),
        (1, 5, "b", 3),
    ]
    assert collect_sorted_tuples(first_per_key(df, ["k"], ["rank"])) == [
        (None, 1, None),
        (1, None, "z"),
    ]


def test_most_frequent_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    counts = [(1, None, 9), (1, "b", 3), (1, "a", 3), (1, "0", 2), (2, None, 1)]
    counts_df = make_df(spark, counts, "k int, v string, n long")
    assert collect_sorted_tuples(
        counts_df.groupBy("k").agg(most_frequent("v", "n"))
    ) == [(1, "a"), (2, None)]


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_key(
        spark.range(100).selectExpr("least(id, 1) AS k", "id"),
        ["k"],
        [F.desc("id")],
        2,
        "rank",
    )
    assert "Partial" in physical_plan(top_df)
    assert collect_sorted_tuples(top_df) == [(0, 0, 1), (1, 98, 2), (1, 99, 1)]


def test_medians_stay_exact_when_large_groups_are_clamped(spark, either_size):
    rng = random.Random(1)
    groups = {
        size: [rng.lognormvariate(0, 3) for _ in range(size)]
        for size in (1, 2, 50, 51, 1000, 1001)
    }
    groups[0] = [1.0] * 300 + [9.0] * 300
    df = make_df(
        spark,
        [(key, value) for key, group in groups.items() for value in group],
        "k int, v double",
    )
    medians_df = median_per_key(df.repartition(5), ["k"], "v", accuracy=50)
    assert dict(collect_sorted_tuples(medians_df)) == {
        key: statistics.median(group) for key, group in groups.items()
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, either_size
):
    bloom_filter_df = bloom.build_bloom_filter(spark.range(0, 40_000, 2), "id")
    candidate_ids = values(
        bloom.apply_bloom_filter(spark.range(40_000), bloom_filter_df, "id"), "id"
    )
    assert set(candidate_ids) >= set(range(0, 40_000, 2))
    assert len(candidate_ids) < 20_000 * 1.01
    assert bloom_filter_df.count() < 20_000 / 3


def test_deduplicates_hot_key_within_each_partition(spark):
    skewed_df = spark.range(3000, numPartitions=3).selectExpr("least(id, 2) AS k")
    assert values(deduplicate_within_partitions(skewed_df, "k"), "k") == [0, 1, 2, 2, 2]
