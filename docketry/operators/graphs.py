"""Connected components and shortest paths, using only aggregations and joins so they scale to high-degree nodes."""

from itertools import count

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from docketry.functions.sql import to_columns
from docketry.operators.joins import lookup
from docketry.workspace import IterationTable, materialize

# Path doubling is used only while it yields at most this many candidates per known path.
_MAX_CANDIDATES_PER_PATH = 4
_ITERATIONS_BEFORE_ENCODING = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (``a``, ``b``) with a ``component``, the id of one of its nodes.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each iteration relabels every node with the id
    that has the lowest hash among itself and its neighbors. On average, any graph shrinks by a constant factor per
    iteration. This only halves a star graph, so the first iterations use the minimum id instead, which collapses
    compact clusters immediately.
    """
    label_mappings = []
    edge_table = IterationTable("edges")
    edges = edge_table.replace(edges.select("a", "b").distinct())
    for seed in count():
        neighbors = edges.selectExpr(
            "stack(4, a, b, a, a, b, a, b, b) AS (node, neighbour)"
        )
        min_by_hash = f"min(struct(xxhash64({seed}, neighbour), neighbour)).neighbour"
        new_label = F.expr(
            "min(neighbour)" if seed < _ITERATIONS_BEFORE_ENCODING else min_by_hash
        )
        label_mapping = materialize(
            neighbors.groupBy("node").agg(new_label.alias("component")), "renaming"
        )
        label_mappings.append(label_mapping)
        contracted_edges = _relabel_nodes(
            _relabel_nodes(edges, "a", label_mapping), "b", label_mapping
        ).filter("a <> b")
        edges = edge_table.replace(
            contracted_edges.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )
        if edges.isEmpty():
            break

    components = label_mappings.pop()
    for label_mapping in reversed(label_mappings):
        components = _relabel_nodes(label_mapping, "component", components)
    return components.select("node", "component")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` between all distinct nodes connected by directed ``edges`` (``source``, ``target``).

    Each iteration extends the longest paths found so far. If the estimated join size is small, as it is for long
    chains, they are extended by all known paths, doubling the length covered. In a dense graph they are extended by
    one edge. Each iteration materializes only new pairs, so every path is written once.
    """
    one_hop_paths = edges.filter("source <> target").selectExpr(
        "source", "target", "1 AS hops"
    )
    paths = materialize(one_hop_paths.distinct(), "paths")
    max_hops = 1
    while True:
        sizes = _estimate_doubling_sizes(paths, max_hops)
        if not sizes.candidates:
            return paths
        stride = (
            max_hops
            if sizes.candidates <= _MAX_CANDIDATES_PER_PATH * sizes.known
            else 1
        )
        frontier = paths.filter(f"hops = {max_hops}").selectExpr(
            "source", "target AS via"
        )
        extensions = paths.filter(f"hops <= {stride}").selectExpr(
            "source AS via", "target", f"hops + {max_hops} AS hops"
        )
        candidates = (
            lookup(frontier, extensions.hint("merge"), ["via"])
            .filter("source <> target")
            .drop("via")
        )
        shortest = candidates.groupBy("source", "target").agg(
            F.expr("min(hops) AS hops")
        )
        paths = paths.unionByName(
            materialize(
                shortest.join(paths, ["source", "target"], "left_anti"), "paths"
            )
        )
        max_hops += stride


def _relabel_nodes(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    new_labels = label_mapping.selectExpr(f"node AS {column}", "component AS new_name")
    return lookup(df, new_labels, [column], "left").selectExpr(
        f"* EXCEPT ({column}, new_name)", f"coalesce(new_name, {column}) AS {column}"
    )


def _estimate_doubling_sizes(paths: DataFrame, max_hops: int) -> Row:
    """Count the ``known`` paths and the ``candidates`` that joining the longest paths to all of them would produce."""
    endpoints = f"stack(2, target, CAST(hops = {max_hops} AS INT), 0, source, 0, 1) AS (node, arriving, leaving)"
    return (
        paths.selectExpr(endpoints)
        .groupBy("node")
        .agg(*to_columns("sum(arriving) AS arriving", "sum(leaving) AS leaving"))
        .agg(
            *to_columns(
                "sum(leaving) AS known",
                "sum(CAST(arriving AS DOUBLE) * leaving) AS candidates",
            )
        )
        .first()
    )
