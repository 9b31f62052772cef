"""Graph algorithms that traverse to any depth in a logarithmic number of iterations.

Each iteration is materialized, so query plans stay short and a lost executor forces at most one
iteration to be recomputed.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by, struct, zeroifnull

from chartloom.operators.blocks import map_blocks
from chartloom.operators.kernels import merge_nodes
from chartloom.operators.lookup import Lookup
from chartloom.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
    release,
)

_EDGES_PER_BLOCK = 500_000


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every reachable (`source`, `target`) pair of a directed graph with its minimum `hops`.

    Every node reaches itself in 0 hops. A shortest path longer than the current search depth starts
    with a known path of exactly that depth, so each iteration extends only those and doubles it.
    """
    initial_paths_expr = (
        "stack(3, source, source, 0, target, target, 0, source, target, 1)"
    )

    def materialize_shortest(candidates_df: DataFrame) -> tuple[DataFrame, int]:
        min_hops_df = candidates_df.groupBy("source", "target").agg(
            F.min("hops").alias("hops")
        )
        return materialize_with_metric(min_hops_df, zeroifnull(F.max("hops")))

    paths_df, max_hops = materialize_shortest(
        edges.selectExpr(f"{initial_paths_expr} AS (source, target, hops)")
    )
    depth = 1
    while max_hops >= depth:
        frontier_df = paths_df.filter(col("hops") == depth).selectExpr(
            "source", "target AS via"
        )
        outgoing_df = paths_df.filter("hops > 0").withColumnRenamed("source", "via")
        extended_df = frontier_df.join(outgoing_df, "via").withColumn(
            "hops", col("hops") + depth
        )
        previous_df, depth = paths_df, 2 * depth
        paths_df, max_hops = materialize_shortest(
            previous_df.unionByName(extended_df.drop("via"))
        )
        release(previous_df)
    return paths_df


def chain_ends(successors: DataFrame) -> DataFrame:
    """Resolve each chain to its terminal `target` and `hops`, given one `target` per `source`.

    Both are null for a chain that leads into a cycle. Each iteration applies pointer jumping to
    the unresolved chains. If an iteration resolves none, only cycles remain, because any longer
    terminating chain would contain a shorter one that had just been resolved.
    """
    initial_df = successors.select(
        "source", "target", lit(1).cast("bigint").alias("hops")
    )
    chains_df = materialize(initial_df.withColumn("ended", lit(False)))
    resolved_count = 0
    while True:
        next_df = chains_df.toDF("target", "next_target", "next_hops", "next_ended")
        advanced_df = (
            chains_df.filter("NOT ended")
            .join(next_df, "target", "left")
            .selectExpr(
                "source",
                "coalesce(next_target, target) AS target",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_ended, true) AS ended",
            )
        )
        previous_df = chains_df
        previous_resolved_count = resolved_count
        chains_df, (resolved_count, total_count) = materialize_with_metric(
            chains_df.filter("ended").unionByName(advanced_df),
            struct(count_if("ended"), count("*")),
        )
        release(previous_df)
        if resolved_count in (previous_resolved_count, total_count):
            return chains_df.selectExpr(
                "source",
                "if(ended, target, NULL) AS target",
                "int(if(ended, hops, NULL)) AS hops",
            )


def connected_components(
    edges: DataFrame, block_edges: int = _EDGES_PER_BLOCK
) -> DataFrame:
    """Assign each `node` of the undirected (`source`, `target`) edges an arbitrary `component` id.

    Each iteration contracts the nodes connected within a block of edges and keeps only the edges
    between contracted nodes, so a giant component shrinks instead of overloading a single task.
    """
    parent_lookups: list[Lookup] = []
    edges, edge_count = materialize_with_count(_simplify_edges(edges))
    while edge_count:
        blocks_df = edges.coalesce(math.ceil(edge_count / block_edges))
        parent_lookup = Lookup(
            _assign_parent_nodes(blocks_df, block_edges, seed=len(parent_lookups)),
            "node",
        )
        parent_lookups.append(parent_lookup)
        if edge_count <= block_edges:
            break
        for endpoint in ("source", "target"):
            edges = (
                parent_lookup.join(edges, node=endpoint)
                .drop(endpoint)
                .withColumnRenamed("parent", endpoint)
            )
        edges, edge_count = materialize_with_count(_simplify_edges(edges))

    labels_df = (parent_lookups.pop().rows if parent_lookups else edges).toDF(
        "node", "component"
    )
    for parent_lookup in reversed(parent_lookups):
        relabelled_df = Lookup(labels_df, "node").join(
            parent_lookup.rows, node="parent"
        )
        labels_df = relabelled_df.selectExpr(
            "node", "coalesce(component, parent) AS component"
        )
    return labels_df


def _assign_parent_nodes(edges: DataFrame, block_edges: int, seed: int) -> DataFrame:
    """Map each `node` to the single `parent` it is merged into in this iteration."""
    node_type = edges.schema["source"].dataType.simpleString()
    schema = f"node {node_type}, parent {node_type}, draw BIGINT"
    candidates_df = map_blocks(
        edges, functools.partial(merge_nodes, seed=seed), block_edges, schema
    )
    return candidates_df.groupBy("node").agg(min_by("parent", "draw").alias("parent"))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    canonical_df = edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return canonical_df.filter("source != target").distinct()
