"""Connected groups of linked ids, by alternating star contractions on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionAll(least.select("a", F.col("m").alias("b")))


def connected_groups(edges: DataFrame) -> DataFrame:
    """``(id, root)`` for every id in ``edges`` (columns ``a`` and ``b``, longs), where ``root`` is the smallest id linked to it.

    Each round is written to the shared folder; the number of rounds grows with
    the logarithm of the ids. A root has itself as root. Nulls and self-links are ignored.
    """
    clean = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, before = stored(clean, "links"), None
    while True:
        state = current.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if state == before:
            break
        before = state
        stars = _small_star(_large_star(current).distinct()).where("a <> b").distinct()
        current = stored(stars, "links")
    return current.select(F.col("a").alias("id"), F.col("b").alias("root")).unionAll(
        current.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())
