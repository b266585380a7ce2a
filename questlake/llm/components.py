"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlake.sources.parquet import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component): the smallest node reachable from each node that has a link.

    Alternates two steps until every component is a star around its smallest node: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Paths shrink
    geometrically, so long chains need few steps.  Each step is written to the shared
    folder; an empty input gives an empty result.
    """

    def passed_on(edges: DataFrame, larger: bool) -> DataFrame:
        """Edges from neighbours of each node to the smallest node around it."""
        if larger:
            edges = edges.union(edges.select("low", "high"))
        least = edges.groupBy("high").agg(F.min("low").alias("near")).select(
            "high", F.least("near", "high").alias("near")).transform(stored, "links")
        out = edges.join(least, "high")
        if larger:
            out = out.where("low > high").select(F.col("low").alias("high"), F.col("near").alias("low"))
        else:
            out = out.select(F.col("low").alias("high"), F.col("near").alias("low")).union(
                least.select("high", F.col("near").alias("low")))
        return out.where("high != low").distinct().transform(stored, "links")

    def all_stars(edges: DataFrame) -> bool:
        """Whether every node has either one smaller neighbour or only larger ones."""
        ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("up")).union(edges.select("low", F.lit(0)))
        nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("all"))
        return not nodes.agg(F.max((F.col("up") > 0) & (F.col("all") > 1))).first()[0]

    edges = links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).where(
        "high != low").distinct().transform(stored, "links")
    while not all_stars(edges):
        edges = passed_on(passed_on(edges, True), False)
    return (edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))
