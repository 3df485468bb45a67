"""Connected components by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetlens.llm.texts import written


def _with_lowest(pairs: DataFrame) -> DataFrame:
    """Each (node, other) pair beside the lowest id among the node and its others."""
    lowest = pairs.groupBy("node").agg(F.min("other").alias("lowest"))
    return pairs.join(lowest.select("node", F.least("node", "lowest").alias("lowest")), "node")


def _shape(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that an edge (node, other) of ``edges`` touches
    other than as a root; the root is the smallest id of its component.

    Large and small star steps alternate until the edges stop changing, which
    takes a number of passes logarithmic in the longest chain. Only per-node
    minima are aggregated, so a hub with many edges is never gathered.
    Self-loops and repeated edges do no harm; no edges give no rows.
    """
    edges = edges.select("node", "other").where("node <> other").distinct()
    edges, before = written(edges, "links"), None
    while (now := _shape(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = written(_with_lowest(both).where("other > node")
                        .select(F.col("other").alias("node"), F.col("lowest").alias("other")).distinct(), "links")
        down = large.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        lowest = _with_lowest(down)
        small = lowest.select(F.explode(F.array("node", "other")).alias("node"), F.col("lowest").alias("other"))
        edges = written(small.where("node <> other").distinct(), "links")
    return edges.select("node", F.col("other").alias("root"))
