"""Connected components of a graph whose edges need not fit into one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
        F.struct(F.col("b").alias("u"), F.col("a").alias("v")))).alias("e")).select("e.u", "e.v")


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or smaller and own) neighbours to its smallest neighbour."""
    around = _both_ways(edges)
    if not large:
        around = around.filter("v < u")
    least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = around.join(least, "u")
    if large:
        moved = moved.filter("v > u").select(F.col("m").alias("a"), F.col("v").alias("b"))
    else:
        moved = moved.select(F.col("m").alias("a"), F.col("v").alias("b")).unionByName(
            least.select(F.col("m").alias("a"), F.col("u").alias("b")))
    return moved.filter("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node in edges (a, b): the smallest id that it is linked to.

    Alternates large-star and small-star steps until the edges stop changing, which takes few
    steps even for long chains. Every step is checkpointed. No edges give no rows.
    """
    edges = edges.select("a", "b").filter("a != b").distinct().checkpoint()
    seen = None
    while True:
        edges = _star(_star(edges, large=True), large=False).checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return edges.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("component")).unionByName(
        edges.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct())
