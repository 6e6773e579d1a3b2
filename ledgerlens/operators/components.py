"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest node beside it.

    Only the minimum is aggregated, so a node with very many neighbours is
    reduced before the shuffle and its list is never gathered.
    """
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    beside = both if larger else both.where("b < a")
    least = beside.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
    least = least.withColumn("m", F.least("m", "node"))
    kept = both.where("b > a") if larger else both.where("b < a")
    moved = kept.join(least, kept.a == least.node).select(F.col("b").alias("x"), "m")
    if not larger:
        moved = moved.union(least.select(F.col("node").alias("x"), "m"))
    return (
        moved.where("x <> m")
        .select(F.greatest("x", "m").alias("a"), F.least("x", "m").alias("b"))
        .distinct()
    )


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label every node of an undirected graph with the smallest node it reaches.

    Alternates the "large star" and "small star" steps, which keep the edge
    count bounded by the input and need about log(n) rounds, each cut by a
    checkpoint. Returns ``node`` and ``component``; nodes without an edge to
    another node, and edges with a null end, are left out. No edges give no rows.
    """
    real = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    now = checkpoint(real.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if mark == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = mark
        now = checkpoint(_stars(_stars(now, larger=True), larger=False))
