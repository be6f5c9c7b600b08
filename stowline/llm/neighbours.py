"""Approximate nearest neighbour search by cosine similarity, using a forest of random-projection trees.

The forest is built from a bounded sample, and every row is indexed in one leaf of each tree. A query selects the
leaves to probe using only the forest. Rows and queries are then cogrouped into cells of adjacent leaves, where the
candidates are ranked exactly. The number of probes per query is calibrated against a brute-force search.

Inputs have `vec_id` and `embedding` columns. Rows with a null id are dropped, as are vectors that are null, empty,
all zero or contain a null or non-finite component. Duplicate ids are resolved by keeping the greatest vector. Short
vectors are zero-padded. Other columns are ignored, and empty input produces empty output.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from stowline.llm.batches import list_lengths, build_list_array
from stowline.llm.forest import Forest
from stowline.llm.sampling import sample_by_hash
from stowline.operators.lookup import lookup_join
from stowline.operators.ranking import last_per_key, top_n_per_key
from stowline.scratch import materialize, materialize_and_release

# A cell is a subtree of 2^5 leaves. A cell with more rows or queries than fit in a tile is split into several tiles.
_CELL_LEVELS = 5
TILE_ROWS = 8192
# Each tree shuffles a copy of the vectors, so limit how many copies are on disk at once.
_TREES_PER_PASS = 2

# Caps the size of the sample collected to the driver, regardless of vector dimension.
_MAX_SAMPLE_VALUES = 8_000_000
_SCORES_PER_CHUNK = 1_000_000

# Matrix products may round the same pair differently. Pairs this close to the top-k cutoff are rescored individually.
_ROUNDING_TOLERANCE = 1e-12

_PAIR_SCHEMA = "query_id long, vec_id long, score double"


class SearchResult(NamedTuple):
    """The `neighbours` found, the number of leaves probed per query (`probes`), and the measured `recall`."""

    neighbours: DataFrame
    probes: int
    recall: float


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    target_recall: float = 0.97,
    trees: int = 8,
    leaf_rows: int = 128,
    sample_rows: int = 16_384,
    sample_queries: int = 256,
    tile_rows: int = TILE_ROWS,
    seed: int = 0,
) -> SearchResult:
    """Find each query's `k` nearest neighbours in `corpus`, excluding the row with the query's own id.

    The neighbours have columns `query_id`, `rank` (1-based), `vec_id` and `score`. The score is the cosine
    similarity in double precision, and ties go to the smaller id. The forest is built from at most `sample_rows`
    rows. All queries probe the same number of leaves, calibrated on at most `sample_queries` queries to reach
    `target_recall` against their exact neighbours in the full corpus.
    """
    # Only the first k + 1 identical vectors can appear in a result, so drop the rest to bound the cost of duplicates.
    corpus = materialize(
        top_n_per_key(
            _clean_vectors(corpus), ["vector"], [F.col("id")], k + 1, "copy"
        ).drop("copy")
    )
    queries = materialize(_clean_vectors(queries))
    (row_count, row_dim), (query_count, query_dim) = (
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (corpus, queries)
    )
    if not row_count or not query_count:
        return SearchResult(
            _rank_candidates(corpus.sparkSession.createDataFrame([], _PAIR_SCHEMA), k),
            0,
            1.0,
        )
    dim = max(row_dim, query_dim)
    depth = ((row_count - 1) // max(leaf_rows, 2 * k)).bit_length()
    _, sample = _sample_vectors(corpus, row_count, sample_rows, dim, seed)
    forest = Forest.grow(sample, trees if depth else 1, depth, seed)

    @F.arrow_udf("array<long>")
    def assign_leaves(vectors: pa.Array) -> pa.Array:
        leaves = forest.leaves(_normalize_vectors(vectors, dim))
        return build_list_array(
            leaves.ravel(), np.arange(len(leaves) + 1) * leaves.shape[1]
        )

    index = materialize(corpus.withColumn("leaves", assign_leaves("vector")))
    calibration_ids, calibration_queries = _sample_vectors(
        queries, query_count, sample_queries, dim, seed
    )
    probes, recall = _calibrate_probes(
        forest, index, calibration_ids, calibration_queries, k, target_recall
    )
    num_passes = math.ceil(len(forest.directions) / _TREES_PER_PASS)
    pairs = _search_cells(
        index, _assign_probes(queries, forest, probes), dim, k, tile_rows, num_passes
    )
    return SearchResult(_rank_candidates(pairs, k), probes, recall)


def _clean_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    valid = vectors.filter(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda value: value != 0)
    )
    return last_per_key(valid, ["id"], ["vector"])


def _sample_vectors(
    df: DataFrame, row_count: int, max_rows: int, dim: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the ids and unit vectors of a bounded sample of rows."""
    sample_size = max(min(max_rows, _MAX_SAMPLE_VALUES // dim), 1)
    sample = (
        sample_by_hash(df, "id", row_count, sample_size, seed).toArrow().sort_by("id")
    )
    return sample["id"].to_numpy(), _normalize_vectors(
        sample["vector"].combine_chunks(), dim
    )


def _calibrate_probes(
    forest: Forest,
    index: DataFrame,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    target_recall: float,
) -> tuple[int, float]:
    """Return the probe count needed to reach `target_recall` (at least two per tree) and the recall it achieves."""

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            vectors = _normalize_vectors(batch["vector"], queries.shape[1])
            all_pairs = [(np.arange(len(queries)), np.arange(len(ids)))]
            query_idx, row_idx, scores = _top_k_candidates(
                query_ids, queries, ids, vectors, all_pairs, k
            )
            yield pa.record_batch(
                {
                    "query": query_idx,
                    "id": ids[row_idx],
                    "score": scores,
                    "leaves": batch["leaves"].take(row_idx),
                }
            )

    def count_required_probes(neighbours: pa.Table) -> pa.Table:
        missing, required = list(map(set, neighbours["leaves"].to_pylist())), []
        for probes, leaf in enumerate(
            forest.search(queries[neighbours["query"][0].as_py()]), 1
        ):
            required += [probes for leaves in missing if leaf in leaves]
            missing = [leaves for leaves in missing if leaf not in leaves]
            if not missing:
                break
        return pa.table({"probes": required})

    candidates = index.mapInArrow(
        brute_force_search, "query long, id long, score double, leaves array<long>"
    )
    ground_truth = top_n_per_key(
        candidates, ["query"], [F.desc("score"), F.col("id")], k, "rank"
    )
    required = (
        ground_truth.groupBy("query")
        .applyInArrow(count_required_probes, "probes long")
        .toArrow()["probes"]
        .to_numpy()
    )
    min_probes = 2 * len(forest.directions)
    if not len(required):
        return min_probes, 1.0
    probes = max(
        min_probes, int(np.quantile(required, target_recall, method="inverted_cdf"))
    )
    return probes, float(np.mean(required <= probes))


def _assign_probes(queries: DataFrame, forest: Forest, probes: int) -> DataFrame:
    """Add a `visits` column listing the leaves that each query probes, grouped by cell."""
    visit_type = pa.struct({"cell": pa.int64(), "leaves": pa.list_(pa.int64())})

    def group_probes_by_cell(vector: np.ndarray) -> list[tuple[int, list[int]]]:
        leaves = sorted(islice(forest.search(vector), probes))
        return [
            (cell, list(cell_leaves))
            for cell, cell_leaves in groupby(leaves, lambda leaf: leaf >> _CELL_LEVELS)
        ]

    @F.arrow_udf("array<struct<cell:long,leaves:array<long>>>")
    def plan_visits(vectors: pa.Array) -> pa.Array:
        unit_vectors = _normalize_vectors(vectors, forest.directions.shape[2])
        return pa.concat_arrays(
            [
                pa.array([group_probes_by_cell(vector)], pa.list_(visit_type))
                for vector in unit_vectors
            ]
        )

    # The search is CPU-heavy relative to the input size, so Spark must not coalesce these partitions.
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(
        queries.repartition(num_partitions, "id").withColumn(
            "visits", plan_visits("vector")
        )
    )


def _search_cells(
    index: DataFrame,
    queries: DataFrame,
    dim: int,
    k: int,
    tile_rows: int,
    num_passes: int,
) -> DataFrame:
    """Return each query's top `k` candidates from every tile it probes. Each pass processes a subset of the cells."""
    entries = index.select("id", "vector", F.explode("leaves").alias("leaf"))
    entries = entries.withColumn("cell", F.shiftright("leaf", _CELL_LEVELS))
    query_probes = queries.select("id", "vector", F.inline("visits"))
    cell_members = entries.selectExpr("cell", "true AS is_row").union(
        query_probes.selectExpr("cell", "false")
    )
    salt_counts = cell_members.groupBy("cell").agg(
        F.ceil(F.count_if("is_row") / tile_rows).alias("row_parts"),
        F.ceil(F.count_if(~F.col("is_row")) / tile_rows).alias("query_parts"),
    )
    skewed_cells = materialize(salt_counts.filter("row_parts * query_parts > 1"))
    skewed_count = skewed_cells.count()

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        salted = lookup_join(df, skewed_cells, ["cell"], at_most=skewed_count).fillna(
            1, ["row_parts", "query_parts"]
        )
        salted = salted.withColumn(
            f"{side}_part", F.pmod(F.xxhash64("id"), f"{side}_parts")
        )
        salted = salted.withColumn(
            f"{other_side}_part",
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_parts") - 1)),
        )
        return salted.toDF(*salted.columns).groupBy("cell", "row_part", "query_part")

    def rank_cells(cell_filter: Column) -> DataFrame:
        tiles = group_by_tile(query_probes.filter(cell_filter), "query", "row").cogroup(
            group_by_tile(entries.filter(cell_filter), "row", "query")
        )
        return tiles.applyInArrow(
            lambda query_tile, row_tile: _rank_tile(query_tile, row_tile, dim, k),
            _PAIR_SCHEMA,
        )

    pass_results = [
        materialize_and_release(rank_cells(F.col("cell") % num_passes == i))
        for i in range(num_passes)
    ]
    return reduce(DataFrame.union, pass_results)


def _rank_tile(query_tile: pa.Table, row_tile: pa.Table, dim: int, k: int) -> pa.Table:
    query_ids = query_tile["id"].to_numpy()
    ids = row_tile["id"].to_numpy()
    queries, vectors = (
        _normalize_vectors(table["vector"].combine_chunks(), dim)
        for table in (query_tile, row_tile)
    )
    probe_lists = query_tile["leaves"].combine_chunks()
    row_leaves = row_tile["leaf"].to_numpy()
    probed_leaves = probe_lists.flatten().to_numpy()
    probe_query_idx = np.repeat(np.arange(len(probe_lists)), list_lengths(probe_lists))
    candidate_groups = [
        (probe_query_idx[probed_leaves == leaf], np.flatnonzero(row_leaves == leaf))
        for leaf in np.intersect1d(probed_leaves, row_leaves)
    ]
    query_idx, row_idx, scores = _top_k_candidates(
        query_ids, queries, ids, vectors, candidate_groups, k
    )
    return pa.table(
        {"query_id": query_ids[query_idx], "vec_id": ids[row_idx], "score": scores}
    )


def _top_k_candidates(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    candidate_groups: list[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, row indices and scores of each query's top `k` rows across its candidate groups."""

    def rescore_top_k(
        query_idx: np.ndarray, row_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        chunks = np.array_split(
            np.arange(len(query_idx)),
            1 + len(query_idx) * queries.shape[1] // _SCORES_PER_CHUNK,
        )
        scores = np.concatenate(
            [
                (queries[query_idx[chunk]] * vectors[row_idx[chunk]]).sum(axis=1)
                for chunk in chunks
            ]
        )
        order = np.lexsort((ids[row_idx], -scores, query_idx))
        # Deduplicate pairs: in a shallow forest one cell spans several trees, and each can produce the same pair.
        order = np.delete(
            order,
            1
            + np.flatnonzero(
                (np.diff(query_idx[order]) == 0) & (np.diff(ids[row_idx[order]]) == 0)
            ),
        )
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        return query_idx[top_k], row_idx[top_k], scores[top_k]

    cutoffs = np.full(len(queries), -2.0)
    candidates = [np.empty((2, 0), np.int64)]
    for group_query_idx, row_idx in candidate_groups:
        for query_idx in np.array_split(
            group_query_idx,
            1 + len(group_query_idx) * len(row_idx) // _SCORES_PER_CHUNK,
        ):
            scores = queries[query_idx] @ vectors[row_idx].T
            scores[query_ids[query_idx, None] == ids[row_idx]] = -np.inf
            if len(row_idx) >= k:
                cutoffs[query_idx] = np.maximum(
                    cutoffs[query_idx],
                    np.partition(scores, -k, axis=1)[:, -k] - _ROUNDING_TOLERANCE,
                )
            query_hits, row_hits = np.nonzero(scores >= cutoffs[query_idx, None])
            pairs = query_idx[query_hits], row_idx[row_hits]
            has_ties = len(query_hits) > k * len(query_idx)
            candidates.append(
                np.stack(rescore_top_k(*pairs)[:2] if has_ties else pairs)
            )
    return rescore_top_k(*np.concatenate(candidates, axis=1))


def _normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < list_lengths(vectors)[:, None]] = (
        vectors.flatten().to_numpy()
    )
    # Scaling by a power of two is exact, and avoids overflow and underflow when squaring extreme components.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.sqrt(np.square(matrix).sum(axis=1, keepdims=True))


def _rank_candidates(pairs: DataFrame, k: int) -> DataFrame:
    distinct_pairs = pairs.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_n_per_key(
        distinct_pairs, ["query_id"], [F.desc("score"), F.col("vec_id")], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
