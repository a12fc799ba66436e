"""Connected components and chain resolution, each in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changetrail.operators.joins import join_on
from changetrail.storage.scratch import checkpoint, truncate_lineage, materialize


def _relabel(edges: DataFrame, labels: DataFrame, endpoint: str) -> DataFrame:
    return (
        join_on(edges, labels.toDF(endpoint, "label"), [endpoint])
        .withColumn(endpoint, F.col("label"))
        .drop("label")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the two-column `edges` with a `label`, the representative node of its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node into the
    lowest-ranked node of its neighbourhood and drops self-loops, so the graph shrinks geometrically. The first
    iteration ranks by node id, which immediately contracts a star centred on its smallest node. Each later one
    ranks by a new hash, so no ordering of ids along a long path can slow convergence. Every iteration is
    materialized as a table, whose known size lets the small, late iterations avoid shuffles.
    """
    edges = edges.toDF("a", "b")
    both_directions = F.array(
        F.expr("struct(a AS node, b AS other)"), F.expr("struct(b AS node, a AS other)")
    )
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        iteration = len(mappings)
        node, neighbour = (
            F.struct(
                (
                    F.xxhash64(F.lit(iteration), endpoint) if iteration else F.lit(0)
                ).alias("rank"),
                F.col(endpoint).alias("id"),
            )
            for endpoint in ("node", "other")
        )
        representative = F.min(F.least(node, neighbour))["id"]
        mapping = materialize(
            edges.select(F.inline(both_directions))
            .groupBy("node")
            .agg(representative.alias("label"))
        )
        contracted = _relabel(_relabel(edges, mapping, "a"), mapping, "b").where(
            "a != b"
        )
        edges = materialize(
            contracted.select(F.least("a", "b"), F.greatest("a", "b"))
            .toDF("a", "b")
            .distinct()
        )
        mappings.append(mapping)

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = join_on(mapping, labels.toDF("label", "final"), ["label"], "left")
        labels = labels.select("node", F.coalesce("final", "label").alias("label"))
    return labels


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Find the terminal node of each node's chain, given two-column `edges` from a node to its only successor.

    Returns `node`, `successor`, `end` and `hops`; the last two are null if the path enters a cycle. Uses pointer
    jumping: each iteration extends every unresolved path by the path from its last node, doubling its length.
    If an iteration resolves no new path, there are no longer chains and the remaining paths lead to cycles.
    """
    paths = edges.toDF("node", "successor").selectExpr(
        "*", "successor AS tip", "1L AS hops", "false AS done"
    )
    paths = checkpoint(paths)
    previous_done_count = 0
    iteration = 0
    while True:
        jumps = paths.select(
            F.col("node").alias("tip"), F.struct("tip", "hops", "done").alias("jump")
        )
        extended = join_on(paths.where("NOT done"), jumps, ["tip"], "left").selectExpr(
            "node",
            "successor",
            "coalesce(jump.tip, tip) AS tip",
            "hops + coalesce(jump.hops, 0) AS hops",
            "coalesce(jump.done, true) AS done",
        )
        paths = truncate_lineage(paths.where("done").unionByName(extended), iteration)
        done_count, total_count = paths.agg(F.count_if("done"), F.count("*")).first()
        if done_count in (previous_done_count, total_count):
            return paths.selectExpr(
                "node",
                "successor",
                "if(done, tip, NULL) AS end",
                "if(done, hops, NULL) AS hops",
            )
        previous_done_count = done_count
        iteration = iteration + 1
