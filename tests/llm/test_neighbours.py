"""Tests for approximate nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest

from stowline.llm import queries
from stowline.llm.forest import Forest
from stowline.llm.neighbours import nearest_neighbours
from stowline.llm.sampling import sample_by_hash
from tests.llm.corpus import read_table_rows, to_sorted_tuples, with_conflicting_columns

NAN, INF = float("nan"), float("inf")


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def recall(neighbours, vectors, query_ids, k=5):
    """Return recall@k of `neighbours`, asserting that their scores are exact and correctly ranked."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        scores = unit_vectors @ unit_vectors[query_id]
        scores[query_id] = -2
        query_neighbours = sorted(
            row[1:] for row in neighbours if row.query_id == query_id
        )
        ranks, ids, actual_scores = map(list, zip(*query_neighbours))
        assert ranks == list(range(1, k + 1)) and actual_scores == sorted(
            actual_scores, reverse=True
        )
        assert actual_scores == pytest.approx(scores[ids], abs=1e-12)
        hits += (scores[ids] >= np.sort(scores)[-k] - 1e-12).sum()
    return hits / (k * len(query_ids))


def test_search_yields_each_leaf_once_starting_with_the_query_leaves():
    vectors = np.random.default_rng(0).standard_normal((40, 6))
    forest = Forest.grow(vectors, trees=3, depth=5, seed=0)
    leaves = list(forest.search(vectors[7] + 0.01))
    assert sorted(leaves) == list(range(3 * 32))
    assert leaves[:3] == forest.leaves(vectors[7:8] + 0.01)[0].tolist()


def test_clustered_vectors_need_few_probes_and_recall_holds_out_of_sample(spark):
    rng = np.random.default_rng(1)
    vectors = np.repeat(
        rng.standard_normal((200, 24)), 20, axis=0
    ) + 0.2 * rng.standard_normal((4000, 24))
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result = nearest_neighbours(
        embeddings_df.filter("vec_id % 10 = 0"),
        embeddings_df,
        leaf_rows=32,
        sample_rows=200,
        sample_queries=80,
    )
    assert result.recall >= 0.97 and result.probes * 32 < len(vectors) / 4
    assert recall(result.neighbours.collect(), vectors, range(0, 4000, 10)) >= 0.9


def test_tiling_preserves_results_and_duplicates_break_ties_by_lowest_id(
    spark, either_size
):
    vectors = np.random.default_rng(2).standard_normal((600, 8))
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    queries_df = embeddings_df.filter("vec_id % 2 = 0")
    untiled, tiled = (
        nearest_neighbours(
            queries_df, embeddings_df, trees=2, leaf_rows=16, tile_rows=size
        ).neighbours.collect()
        for size in (8192, 100)
    )
    assert to_sorted_tuples(untiled) == to_sorted_tuples(tiled)
    assert [row.vec_id for row in sorted(untiled) if row.query_id == 6] == [
        0,
        3,
        9,
        12,
        15,
    ]
    assert [row.vec_id for row in sorted(untiled) if row.query_id == 594] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_handles_edge_case_vectors(spark):
    invalid_rows = [
        (10, None),
        (11, []),
        (12, [0.0, -0.0]),
        (13, [1.0, None]),
        (14, [1.0, NAN]),
        (15, [-INF, 1.0]),
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (2, [-1e-320]),
        (3, [0.0, 2.0]),
        (3, [0.0, 2.0]),
        (4, [0.0, -1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, [*valid_rows, *invalid_rows, (None, [1.0, 0.0])])
    )
    neighbours_df = nearest_neighbours(
        embeddings_df.filter("vec_id = 0 OR vec_id >= 10"), embeddings_df
    ).neighbours
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 1, pytest.approx(0.5**0.5)),
        (0, 2, 3, 0),
        (0, 3, 4, 0),
        (0, 4, 2, -1),
    ]


def test_vectors_differing_only_in_magnitude_break_ties_by_lowest_id(spark):
    embeddings_df = make_embeddings_df(
        spark, [(i, [2.0**-i, 2.0 ** (1 - i)]) for i in range(400)]
    )
    neighbours_df = nearest_neighbours(
        embeddings_df.filter("vec_id IN (1, 399)"), embeddings_df, k=2, leaf_rows=16
    ).neighbours
    assert [row[:3] for row in sorted(neighbours_df.collect())] == [
        (1, 1, 0),
        (1, 2, 2),
        (399, 1, 0),
        (399, 2, 1),
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        to_sorted_tuples(
            sample_by_hash(spark.range(0, 9000, 1, num_partitions), "id", 9000, 50)
        )
        for num_partitions in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == 50


def test_single_vector_has_no_neighbours(spark):
    embeddings_df = make_embeddings_df(spark, [(0, [1.0, 2.0])])
    assert nearest_neighbours(embeddings_df, embeddings_df).neighbours.collect() == []


def test_query_recall_is_at_least_90_percent(spark, data_dirs):
    ids, vectors = zip(
        *sorted(
            read_table_rows(data_dirs["large"], "embeddings", "vec_id", "embedding")
        )
    )
    assert list(ids) == list(range(len(ids)))
    neighbours = queries.similar_embeddings(spark, data_dirs["large"]).collect()
    assert len(neighbours) == 5 * len(ids[::50])
    assert recall(neighbours, np.array(vectors), ids[::50]) >= 0.9
