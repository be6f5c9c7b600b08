"""Tests comparing connected components and root tracing with pure-Python reference implementations."""

import random

from pyspark.sql import functions as F

from stowline.operators.graphs import (
    connected_components,
    link_by_shared_values,
    trace_to_roots,
)
from tests.support import make_df, sort_rows, collect_sorted_tuples


def reference_connected_components(edges):
    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)
    return sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )


def reference_root_and_depth(node, parents):
    visited = set()
    while node in parents:
        if node in visited:
            return None, None
        visited.add(node)
        node = parents[node]
    return node, len(visited)


def test_connected_components_on_chain_star_cycle_and_random_graphs(spark, either_size):
    rng = random.Random(1)
    chain = [(node, node + 1) for node in range(150)]
    star = [(2**63 - 1, node) for node in range(1000, 1100)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-1, -2), (-9, -9)]
    random_edges = [
        (rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(60)
    ]
    edges = chain + star + cycle + random_edges
    components_df = connected_components(
        make_df(spark, edges, "a long, b long"), size=F.count("*")
    )
    assert collect_sorted_tuples(components_df) == reference_connected_components(edges)


def test_nodes_sharing_a_value_are_linked_without_generating_all_pairs(spark):
    nodes_df = make_df(
        spark,
        [(node, "shared") for node in range(1, 101)] + [(500, "own")],
        "node long, mark string",
    )
    assert collect_sorted_tuples(link_by_shared_values(nodes_df, "node")) == [
        (1, node) for node in range(1, 101)
    ]


def test_trace_to_roots_resolves_long_chains_and_detects_cycles(spark, either_size):
    chain = {node: node + 1 for node in range(1, 70)}
    fan_in = dict.fromkeys(range(100, 130), 33)
    cycles = {
        200: 200,
        210: 211,
        211: 212,
        212: 210,
        220: 221,
        221: 220,
        230: 231,
        231: 210,
    }
    parents = chain | fan_in | cycles
    roots_df = trace_to_roots(make_df(spark, parents.items(), "node long, parent long"))
    assert collect_sorted_tuples(roots_df, "node", "root", "hops") == sort_rows(
        (node, *reference_root_and_depth(node, parents)) for node in parents
    )
