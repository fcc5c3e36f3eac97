"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsboard.session import cut_lineage


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hangs the neighbours of every node under the smallest node of its neighbourhood: the larger
    neighbours in the large step, the smaller ones and the node itself in the small step."""
    if large:
        around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    around = cut_lineage(around.distinct(), "links")
    centre = cut_lineage(around.groupBy("a").agg(F.least("a", F.min("b")).alias("centre")), "centres")
    joined = around.join(centre, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("centre").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("centre").alias("b")).union(
            centre.select("a", F.col("centre").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (long columns ``a, b``); the component is its
    smallest node. Alternating large and small star steps need a number of rounds that grows with
    the logarithm of the longest chain; no step gathers the neighbours of a node in one task."""
    links = cut_lineage(links.where("a <> b").select("a", "b").distinct(), "links")
    nodes = links.select(F.col("a").alias("node")).union(links.select(F.col("b").alias("node"))).distinct()

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    now = mark(links)
    while now[0]:
        links = cut_lineage(_star(_star(links, True), False), "links")
        before, now = now, mark(links)
        if now == before:
            break
    roots = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("component"))
