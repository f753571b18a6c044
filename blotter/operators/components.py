"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.sources.sinks import fresh_path, write_table


def _starred(edges: DataFrame, larger: bool) -> DataFrame:
    """Point nodes to the smallest neighbour of a node: its larger neighbours, or else itself and the smaller ones."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
    joined = edges.join(lowest, "a")
    moved = joined.where("b > a" if larger else "b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = lowest.where("a != low").select("a", F.col("low").alias("b"))
    return moved.unionByName(own).where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (long columns ``a``, ``b``) the smallest node it is connected to.

    Columns ``node`` and ``component``. Two steps take turns until nothing changes: all
    larger neighbours of a node are moved to its smallest one, then the node and its smaller
    neighbours are. Each needs one aggregation and one join, the number of rounds grows with
    the logarithm of the nodes, and no node's neighbours are gathered. Loops and repeated
    edges do no harm; nodes without an edge to another are not listed.
    """
    spark = edges.sparkSession
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = write_table(edges, fresh_path(spark, "edges")), None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
        edges = write_table(_starred(_starred(edges, True), False), fresh_path(spark, "edges"))
