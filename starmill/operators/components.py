"""Connected components by iterative graph contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import lookup_join
from starmill.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` labels for the graph with undirected edges ``(a, b)``.

    Each iteration merges every node into a neighbour, chosen by a reseeded hash order. That
    removes a constant fraction of the nodes regardless of topology, so a chain of ``n`` nodes takes
    about ``log n`` iterations, each over fewer edges. There is no iteration limit. Each iteration
    is materialised, so losing an executor requires recomputing at most one of them.
    """
    merges = []
    for seed in count():
        merges.append(materialize(_merge_targets(edges, seed)))
        edges = materialize(_contract_edges(edges, merges[-1]))
        if edges.isEmpty():
            break
    labels = merges.pop()
    for previous_merge in reversed(merges):
        labels = _compose_merges(previous_merge, labels)
    return labels


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node two hops along the path of lowest-ranked neighbours."""
    ranked_endpoints = ", ".join(
        f"struct(xxhash64({seed}, {endpoint}), {endpoint} AS node)"
        for endpoint in ("a", "b")
    )
    parents = (
        edges.selectExpr(
            "explode(array(a, b)) AS node", f"least({ranked_endpoints}) AS neighbour"
        )
        .groupBy("node")
        .agg(F.min("neighbour")["node"].alias("component"))
    )
    return _compose_merges(parents, parents)


def _compose_merges(first: DataFrame, second: DataFrame) -> DataFrame:
    lookup_df = second.selectExpr("node AS component", "component AS onward")
    return lookup_join(first, lookup_df, "component", "left").selectExpr(
        "node", "coalesce(onward, component) AS component"
    )


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges,
            merges.selectExpr(f"node AS {endpoint}", f"component AS to_{endpoint}"),
            endpoint,
        )
    return (
        edges.filter("to_a != to_b")
        .selectExpr("least(to_a, to_b) AS a", "greatest(to_a, to_b) AS b")
        .distinct()
    )
