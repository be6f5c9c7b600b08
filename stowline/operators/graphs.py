"""Graph algorithms on numeric node IDs, with iteration counts logarithmic in the longest path length."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.operators.lookup import lookup_join
from stowline.scratch import coalesce_for_write, materialize_as_parquet


def link_by_shared_values(df: DataFrame, node_col: str) -> DataFrame:
    """Build edges (`a`, `b`) connecting nodes whose rows match on every column except `node_col`.

    Each node is linked to the smallest node in its group, so n nodes need n - 1 edges rather than all pairs.
    """
    group_cols = [name for name in df.columns if name != node_col]
    hubs_df = (
        df.groupBy(*group_cols)
        .agg(F.min(node_col).alias("a"), F.max(node_col).alias("_greatest"))
        .filter("a < _greatest")
        .drop("_greatest")
    )
    return lookup_join(df, hubs_df, group_cols, "inner").select(
        "a", F.col(node_col).alias("b")
    )


def connected_components(edges_df: DataFrame, **aggregates: Column) -> DataFrame:
    """Label each `node` that has an edge (`a`, `b`) to another with the smallest node in its `component`.

    Any named aggregates are computed per component and added to each of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): in each iteration, every node takes the label
    of a nearby node with a small hash, and nodes with the same label are merged. This removes a constant fraction
    of the nodes regardless of graph topology. The label mappings are then composed in reverse order.
    """
    label_history = []
    edges_df = materialize_as_parquet(_simplify_edges(edges_df))
    while node_bound := 2 * edges_df.count():
        labels_df = _compute_node_labels(
            edges_df, step=len(label_history), node_bound=node_bound
        )
        label_history.append((labels_df, node_bound))
        for endpoint in ("a", "b"):
            edges_df = _relabel_nodes(edges_df, endpoint, labels_df, node_bound)
        edges_df = materialize_as_parquet(
            coalesce_for_write(_simplify_edges(edges_df), node_bound)
        )

    final_labels_df, label_bound = (
        label_history.pop() if label_history else (edges_df.toDF("node", "name"), 0)
    )
    for labels_df, node_bound in reversed(label_history):
        final_labels_df = _relabel_nodes(
            labels_df, "name", final_labels_df, label_bound
        )
        label_bound = node_bound
    final_labels_df = materialize_as_parquet(final_labels_df)
    components_df = final_labels_df.groupBy("name").agg(
        F.min("node").alias("component"),
        *[agg_expr.alias(name) for name, agg_expr in aggregates.items()],
    )
    return lookup_join(
        final_labels_df, components_df, ["name"], "inner", at_most=label_bound
    ).drop("name")


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and remove self-loops."""
    return (
        edges_df.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _compute_node_labels(edges_df: DataFrame, step: int, node_bound: int) -> DataFrame:
    """Compute a label (`name`) for each `node` by twice moving to the lowest-ranked of itself and its neighbours.

    The first iteration ranks nodes by ID, which immediately collapses the star graphs from `link_by_shared_values`.
    """

    def rank(node_col: str) -> Column:
        return F.xxhash64(F.lit(step), node_col) if step else F.col(node_col)

    min_endpoint = F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b"))
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("name")
    )
    labels_df = materialize_as_parquet(
        coalesce_for_write(
            candidates_df.groupBy("node").agg(
                F.min_by("name", rank("name")).alias("name")
            ),
            node_bound,
        )
    )
    return materialize_as_parquet(
        _relabel_nodes(labels_df, "name", labels_df, node_bound)
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, labels_df: DataFrame, at_most: int
) -> DataFrame:
    """Replace each node in `node_col` with its label from `labels_df`, leaving unmatched nodes unchanged."""
    joined_df = lookup_join(
        df, labels_df.toDF(node_col, "_new"), [node_col], at_most=at_most
    )
    return joined_df.withColumn(node_col, F.coalesce("_new", node_col)).drop("_new")


def trace_to_roots(edges_df: DataFrame) -> DataFrame:
    """Find each node's `root` and its distance in `hops`, given one `parent` per `node`. A root has no parent.

    Both are null for nodes that are part of a cycle or lead into one.

    Uses pointer jumping: every unresolved node doubles its hop count in each iteration. As long as any of them
    has a root, at least one resolves per iteration, so if none do, all remaining nodes must reach a cycle.
    """
    active_df = materialize_as_parquet(
        edges_df.selectExpr("node", "parent AS root", "1 AS hops", "false AS finished")
    )
    active_count = active_df.count()
    pointers_df = active_df
    pointer_count = active_count
    resolved_df = active_df.limit(0)
    while active_count:
        ancestors_df = pointers_df.toDF("root", "_root", "_hops", "_finished")
        updated_df = materialize_as_parquet(
            lookup_join(
                active_df, ancestors_df, ["root"], at_most=pointer_count
            ).selectExpr(
                "node",
                "coalesce(_root, root) AS root",
                "hops + coalesce(_hops, 0) AS hops",
                "coalesce(_finished, true) AS finished",
            )
        )
        pointers_df = resolved_df.unionByName(updated_df)
        resolved_df = pointers_df.filter("finished")
        active_df = updated_df.filter("NOT finished")
        previous_count = active_count
        active_count = active_df.count()
        if active_count == previous_count:
            break
    return resolved_df.drop("finished").unionByName(
        active_df.select("node"), allowMissingColumns=True
    )
