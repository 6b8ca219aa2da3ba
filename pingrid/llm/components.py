"""Distributed connected components over an edge list, without collecting a component in one task."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pingrid.execution import release_staged, get_shuffle_partitions, stage
from pingrid.frames import aggregate_by
from pingrid.llm.batches import coalesce_by_row_count, map_groups
from pingrid.operators.skew import salted_join

EDGES_PER_SLICE = 1_000_000


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the ``left``/``right`` pairs and return the smallest index in each element's set.

    ``roots`` describes the existing sets in the same format, initially ``arange(n)``.
    """
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _to_star_edges(links: pa.Table) -> pa.Table:
    """Reduce the edges to star graphs that link each node to the smallest node in its component."""
    endpoints = np.stack([links["node"].to_numpy(), links["root"].to_numpy()])
    nodes, (left, right) = np.unique(endpoints, return_inverse=True)
    roots = nodes[union_find(np.arange(len(nodes)), left, right)]
    return pa.table({"node": nodes[nodes != roots], "root": roots[nodes != roots]})


def connected_components(
    links: DataFrame, edges_per_slice: int = EDGES_PER_SLICE
) -> DataFrame:
    """Return each ``node`` of a two-column edge list and its ``component`` (smallest reachable node).

    Self-loops and edges with a null endpoint are ignored. Each iteration hash-partitions the edges
    by their larger endpoint into slices of about ``edges_per_slice``, reduces each slice to star
    graphs, and then repoints every edge to the smallest neighbour of its smaller endpoint. The edge
    count never grows, and path lengths halve with each iteration. ``links`` is read twice, so it
    should be materialized.
    """
    src_col, dst_col = links.columns
    edges_df = links.filter(f"{src_col} != {dst_col}").selectExpr(
        f"bigint(greatest({src_col}, {dst_col})) AS node",
        f"bigint(least({src_col}, {dst_col})) AS root",
    )
    edge_count = edges_df.count()
    num_slices = max(
        get_shuffle_partitions(links.sparkSession), ceil(edge_count / edges_per_slice)
    )
    previous_staged: list[DataFrame] = []
    while True:
        sliced_df = edges_df.selectExpr(
            "*", f"pmod(xxhash64(node), {num_slices}) AS slice"
        )
        reduced_df = map_groups(
            sliced_df, ["slice"], _to_star_edges, "node bigint, root bigint"
        )
        stars_df, _ = stage(
            coalesce_by_row_count(reduced_df, edge_count, edges_per_slice)
        )
        release_staged(*previous_staged)
        candidates_df = stars_df.union(stars_df.select("root", "root"))
        min_max_df = aggregate_by(
            candidates_df, ["node"], {"component": "min(root)", "highest": "max(root)"}
        )
        labels_df, metrics = stage(
            coalesce_by_row_count(min_max_df, edge_count, edges_per_slice),
            disputed="count_if(component != highest)",
        )
        if not metrics["disputed"]:
            return labels_df.drop("highest")
        root_labels_df = labels_df.selectExpr("node AS root", "component")
        relabeled_df = salted_join(
            stars_df, root_labels_df, ["root"], "inner", unique_right=True
        )
        edges_df = relabeled_df.selectExpr("node", "component AS root")
        previous_staged = [stars_df, labels_df]
