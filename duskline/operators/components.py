"""Connected components of graphs of any size and diameter."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskline.frames import with_group_totals
from duskline.session import checkpoint

MAX_TASK_EDGES = 2_000_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Label every ``node`` of each ``graph`` with the smallest node in its component, as ``root``.

    Edges are given as ``left`` and ``right``. While there are too many for one task, each node is contracted into a
    random node of its neighbourhood. Each round shrinks the graph by a constant factor, regardless of its diameter
    (Bögeholz, Brand and Todor, 2020).
    """
    return _contract_components(edges, max_task_edges, level=0)


def union_nodes(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union pairs of nodes in place. On entry and exit, ``roots`` maps each node to the smallest in its component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _contract_components(
    edges: DataFrame, max_task_edges: int, level: int
) -> DataFrame:
    """Solve small graphs in tasks; otherwise contract nodes into representatives, recurse, and map the result back."""
    canonical_edges = edges.filter("left != right").selectExpr(
        "graph", "least(left, right) left", "greatest(left, right) right"
    )
    links = checkpoint(canonical_edges.distinct())
    if links.count() <= max_task_edges:
        return links.groupBy("graph").applyInArrow(
            _components_in_task, "graph int, node bigint, root bigint"
        )

    neighbourhoods = links.selectExpr("graph", "array(left, right) AS ends").selectExpr(
        "graph",
        "explode(ends) AS node",
        f"array_min(transform(ends, id -> struct(xxhash64({level}, id), id))) AS pick",
    )
    representatives = checkpoint(
        neighbourhoods.groupBy("graph", "node").agg(F.min("pick")["id"].alias("head"))
    )
    for endpoint in ("left", "right"):
        with_representative = links.join(
            representatives.withColumnRenamed("node", endpoint), ["graph", endpoint]
        )
        links = with_representative.drop(endpoint).withColumnRenamed("head", endpoint)
    contracted_roots = _contract_components(
        links, max_task_edges, level + 1
    ).withColumnRenamed("node", "head")
    members = representatives.join(
        contracted_roots, ["graph", "head"], "left"
    ).selectExpr("graph", "node", "struct(graph, coalesce(root, head)) AS component")
    with_root = with_group_totals(
        checkpoint(members), "component", [F.min("node").alias("root")], salt_by="node"
    )
    return with_root.drop("component")


def _components_in_task(links: pa.Table) -> pa.Table:
    """Compute the component root of each node in a single graph that fits in memory."""
    nodes, endpoints = np.unique(
        [links["left"].to_numpy(), links["right"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    union_nodes(roots, *endpoints.reshape(2, -1))
    return pa.table(
        {
            "graph": pa.repeat(links["graph"][0], len(nodes)),
            "node": nodes,
            "root": nodes[roots],
        }
    )
