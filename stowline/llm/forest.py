"""A forest of random-projection trees over unit vectors (Dasgupta and Freund, 2008).

All nodes on one level of a tree share a projection direction (Hyvönen et al., 2016), so one matrix product
computes all of a vector's projections, and the forest stays small regardless of depth.
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_ROWS_PER_MEDIAN = 8


class Forest(NamedTuple):
    """Complete binary trees in heap layout: node 1 is the root, and node n has children 2n and 2n + 1.

    `directions` is indexed by tree, level and component. `splits` holds per-node thresholds for each tree's upper
    levels, and `level_splits` holds per-level thresholds for deeper nodes, which have too few samples to fit.
    Leaf ids are consecutive across the forest, in tree order.
    """

    directions: np.ndarray
    splits: np.ndarray
    level_splits: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, trees: int, depth: int, seed: int) -> "Forest":
        """Fit a forest with median splits along random directions, biased towards the sample's high-variance axes."""
        rng = np.random.default_rng(seed)
        centred = sample - sample.mean(axis=0)
        directions = np.stack(
            [rng.standard_normal((depth, len(sample))) @ centred for _ in range(trees)]
        )
        directions += 1e-9 * rng.standard_normal(directions.shape)
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        fitted_depth = min(depth, (len(sample) // _ROWS_PER_MEDIAN).bit_length())
        splits = np.zeros((trees, 1 << fitted_depth))
        level_splits = np.zeros((trees, depth))
        for tree in range(trees):
            projections = directions[tree] @ sample.T
            level_splits[tree] = np.median(projections, axis=1)
            node_rows = [np.arange(len(sample))]
            for level in range(fitted_depth):
                parent_rows, node_rows = node_rows, []
                for node, rows in enumerate(parent_rows, 1 << level):
                    values = projections[level, rows]
                    splits[tree, node] = (
                        np.median(values) if len(rows) else level_splits[tree, level]
                    )
                    node_rows += [
                        rows[values <= splits[tree, node]],
                        rows[values > splits[tree, node]],
                    ]
        return cls(directions, splits, level_splits)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        trees, depth, _ = self.directions.shape
        nodes = np.ones((len(vectors), trees), np.int64)
        for level in range(depth):
            is_fitted = 1 << level < self.splits.shape[1]
            splits = (
                self.splits[np.arange(trees), nodes]
                if is_fitted
                else self.level_splits[:, level]
            )
            nodes = 2 * nodes + (vectors @ self.directions[:, level].T > splits)
        return nodes + ((np.arange(trees) - 1) << depth)

    def search(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order.

        A single priority queue holds the unexplored branches of all trees. A branch's cost is the sum of squared
        distances from the vector to the splits that must be crossed to reach it.
        """
        trees, depth, _ = self.directions.shape
        projections = (self.directions @ vector).tolist()
        fitted_nodes = self.splits.shape[1]
        queue = [(0.0, tree, 1) for tree in range(trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            for level in range(node.bit_length() - 1, depth):
                split = (
                    self.splits.item(tree, node)
                    if node < fitted_nodes
                    else self.level_splits.item(tree, level)
                )
                margin = projections[tree][level] - split
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + ((tree - 1) << depth)
