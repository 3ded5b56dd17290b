"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.cluster import materialize
from blotter.llm.corpus import lookup_table


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with the `root` of its connected component.

    Uses randomized contraction (Bögeholz, Brand and Todor 2020). Each iteration relabels every
    node with its lowest-hash neighbor, including itself, and drops the resulting self-loops. The
    graph shrinks by a constant factor on average, even if it is one long chain. Iterations use
    partial aggregation and salted joins, so no task receives all the edges of a high-degree node.
    """
    edge_list = edge_list.toDF("node", "other")
    edges = materialize(edge_list.union(edge_list.select("other", "node")))
    label_maps = []
    while not label_maps or not edges.isEmpty():
        candidates = edges.select(
            "node", F.explode(F.array("node", "other")).alias("root")
        )
        root_hash = F.xxhash64(F.lit(len(label_maps)), "root")
        labels = candidates.groupBy("node").agg(
            F.min_by("root", root_hash).alias("root")
        )
        label_maps.append(lookup_table(labels, "node"))
        for _ in range(2):
            relabeled = label_maps[-1].join(edges, "inner")
            edges = relabeled.select(
                F.col("other").alias("node"), F.col("root").alias("other")
            )
        edges = materialize(edges.filter(F.col("node") != F.col("other")).distinct())

    roots = label_maps.pop()
    for label_map in reversed(label_maps):
        joined = roots.join(label_map.table.toDF("origin", "node"))
        resolved = joined.select("origin", F.coalesce("root", "node")).toDF(
            "node", "root"
        )
        roots = lookup_table(resolved, "node")
    return roots.table
