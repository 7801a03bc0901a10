"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.scratch import written


def _stars(edges: DataFrame, upward: bool) -> DataFrame:
    """Hang each vertex's neighbours on the smallest vertex around it.

    ``upward``: of the larger neighbours of every vertex; otherwise of the smaller
    ones, the vertex itself included. Both keep the components.
    """
    if upward:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges
    lowest = around.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("centre"), F.least("a", "low").alias("low"))
    hung = around.join(lowest, around["a"] == lowest["centre"])
    if upward:
        moved = hung.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = hung.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            lowest.select("centre", "low"))
    return moved.filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex`` and ``component`` (its smallest vertex) for every vertex of an edge.

    ``edges`` has two columns of vertices of one type. Alternates the two star
    steps, in which the largest star a step builds is spread over its members'
    rows, until the edges no longer change; the number of rounds grows with the
    logarithm of the longest chain. Self-loops, repeated edges and either direction
    are allowed; a vertex that has only a self-loop, or a null end, is left out.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a != b")
    edges = written(edges.distinct(), "edges")
    print_of = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    before, now = None, edges.agg(*print_of).first()
    while now != before:
        edges = written(_stars(_stars(edges, upward=True), upward=False), "edges")
        before, now = now, edges.agg(*print_of).first()
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
