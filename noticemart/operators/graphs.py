"""Exact graph algorithms implemented as iterative joins. Each iteration is materialized to shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noticemart.session import Materializer, materialize


def connected_components(
    edges: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Label each `node` in the undirected edge list (`a`, `b`) with its connected `component`.

    Uses iterative graph contraction: each node merges into the minimum of itself and its neighbours under some
    ordering. A new pseudo-random ordering eliminates at least a quarter of the nodes in expectation, so even a long
    chain takes a logarithmic number of iterations, each smaller than the last (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). Each ordering is used for two iterations: after the first, a hub has the
    minimum label of all its neighbours, so they all merge into it in the second.

    Neighbours are only aggregated with `min`, never collected into a list. Nodes that have only self-loops are
    excluded.
    """
    edges = materializer(edges.select("a", "b").where(F.col("a") != F.col("b")))
    merge_mappings = []
    while not edges.isEmpty():
        merge_mappings.append(
            materializer(_choose_merge_targets(edges, seed=len(merge_mappings) // 2))
        )
        edges = materializer(_contract_edges(edges, merge_mappings[-1]))
    if not merge_mappings:
        return edges.toDF("node", "component")
    labels = merge_mappings.pop()
    for mapping in reversed(merge_mappings):
        final_labels = labels.toDF("component", "_final")
        labels = mapping.join(final_labels, "component", "left").select(
            "node", F.coalesce("_final", "component").alias("component")
        )
    return labels


def resolve_roots(pointers: DataFrame) -> DataFrame:
    """Resolve each `node` to its `root` by following `target` pointers. A cycle resolves to its smallest node.

    Expects one row per node, every target to be a node, and terminal nodes to point to themselves.
    Uses pointer jumping, so a chain of n nodes takes about log2(n) iterations.
    """
    jumps = materialize(pointers.select("node", "target", F.col("node").alias("least")))
    previous_target_count = None
    while True:
        next_jumps = jumps.toDF("target", "_next", "_least_ahead")
        jumps = materialize(
            jumps.join(next_jumps, "target").select(
                "node",
                F.col("_next").alias("target"),
                F.least("least", "_least_ahead").alias("least"),
                (F.col("_least_ahead") < F.col("least")).alias("_improved"),
            )
        )
        target_count, improved_count = jumps.agg(
            F.count_distinct("target"), F.count_if("_improved")
        ).first()
        jumps = jumps.drop("_improved")
        # Once the target set stops shrinking, all targets are on cycles. Once no minimum changes, each covers its cycle.
        if target_count == previous_target_count and not improved_count:
            roots = jumps.select(
                F.col("node").alias("target"), F.col("least").alias("root")
            )
            return jumps.join(roots, "target").select("node", "root")
        previous_target_count = target_count


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours under the ordering for `seed`.

    Seed 0 orders by node ID, which collapses a star centred on its smallest node in one iteration.
    """

    def sort_key(node_col: str) -> Column:
        return F.xxhash64(node_col, F.lit(seed)) if seed else F.col(node_col)

    min_endpoint = F.when(sort_key("a") <= sort_key("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", sort_key("offer")).alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = (
        edges.join(mapping.toDF("a", "_a"), "a")
        .join(mapping.toDF("b", "_b"), "b")
        .where(F.col("_a") != F.col("_b"))
    )
    return remapped.select(
        F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")
    ).distinct()
