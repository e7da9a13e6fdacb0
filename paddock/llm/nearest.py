"""Exact top-k inner-product search over a vector-approximation file.

Vectors are stored twice: exactly, and as one byte per component (its cell
between the smallest and largest value of a block). Cells bound the score of a
pair from both sides, so a search scans the small file, keeps what can still be
among the best, and reads exact vectors in the order of their bounds until no
unread one can reach the kth result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.config import shuffle_partitions
from paddock.llm.common import stored, table

BLOCK_ROWS = 4096
QUERY_ROWS = 512
BLOCK = "dim int, block long, ids binary, low binary, step binary, cells binary"


def _approximate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pack vectors of one length into blocks of cells."""
    for frame in frames:
        for dim, part in frame.groupby(frame["vector"].str.len()):
            for start in range(0, len(part), BLOCK_ROWS):
                ids = part["rep"].to_numpy(np.int64)[start : start + BLOCK_ROWS]
                exact = np.stack(part["vector"].iloc[start : start + BLOCK_ROWS].to_numpy()).astype(np.float64)
                low, step = exact.min(axis=0), np.ptp(exact, axis=0) / 255
                cells = np.floor((exact - low) / np.where(step > 0, step, 1)).clip(0, 255).astype(np.uint8)
                yield pd.DataFrame([(dim, ids.min(), ids.tobytes(), low.tobytes(), step.tobytes(), cells.tobytes())],
                                   columns=["dim", "block", "ids", "low", "step", "cells"])


def _bounded(best: int):
    """Score bounds of each query against a block; what ``best`` others surely beat is left out."""

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                ids, low, step = np.frombuffer(row.ids, np.int64), np.frombuffer(row.low), np.frombuffer(row.step)
                cells = np.frombuffer(row.cells, np.uint8).reshape(len(ids), row.dim)
                # One cell of slack on either side covers rounding.
                floor, ceiling = low + (cells - 1.0) * step, low + (cells + 2.0) * step
                asked = np.stack([q["vector"] for q in row.queries]).astype(np.float64)
                up, down = np.maximum(asked, 0), np.minimum(asked, 0)
                upper, lower = up @ ceiling.T + down @ floor.T, up @ floor.T + down @ ceiling.T
                if len(ids) > best:
                    sure = np.partition(lower, len(ids) - best, axis=1)[:, len(ids) - best]
                    q, c = np.nonzero(upper >= sure[:, None])
                else:
                    q, c = np.indices(upper.shape).reshape(2, -1)
                query_ids = np.array([x["id"] for x in row.queries], np.int64)
                yield pd.DataFrame({"query_id": query_ids[q], "rep": ids[c], "lower": lower[q, c], "upper": upper[q, c]})

    return scan


def _score_bounds(exact: DataFrame, queries: DataFrame, count: int, best: int) -> DataFrame:
    """``(query_id, rep, lower, upper)`` of what can be among the ``best`` of its block, for ``count`` queries.

    Every block of cells meets every group of queries once, on (group, lane). More groups need fewer lanes to
    occupy all tasks, so the copies of queries grow with the tasks and not with the queries too. They are joined
    by a shuffle: their size is judged before they are copied, so a broadcast could fill the driver.
    """
    groups = max(1, -(-count // QUERY_ROWS))
    lanes = -(-2 * shuffle_partitions(exact.sparkSession) // groups)
    asked = (queries.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups))).groupBy(F.size("vector").alias("dim"), "group")
             .agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
             .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))))
    cells = (exact.select("rep", "vector").mapInPandas(_approximate, BLOCK)
             .withColumn("lane", F.pmod(F.xxhash64("block"), F.lit(lanes)).cast("int"))
             .withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))))
    return cells.join(asked.hint("merge"), ["dim", "group", "lane"]).mapInPandas(
        _bounded(best), "query_id long, rep long, lower double, upper double")


def _product(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``(query_id, rank, id, score)``: for every row chosen by ``is_query``, the ``k`` other rows of the
    largest inner product, all of them if there are fewer, ties to the smaller id.

    ``vector`` holds ``array<bigint>`` and ``id`` is a long. Null vectors, empty
    ones and those holding a null take no part; vectors are compared with those
    of their own length. Rows with a null id are left out, repeated ids are
    separate candidates, except that a query never finds its own id.

    Equal vectors are searched once: only their k + 1 smallest ids can be among
    the results of any query.
    """
    spark = vectors.sparkSession
    clean = F.col("id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())
    given = stored(vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector"), is_query.alias("asked")).where(clean),
                   "vectors")
    alike = Window.partitionBy("vector").orderBy("id")
    exact = stored(given.select("id", "vector").withColumn("r", F.row_number().over(alike)).where(F.col("r") <= k + 1)
                   .groupBy("vector").agg(F.min("id").alias("rep"), F.sort_array(F.collect_list("id")).alias("ids")), "exact-vectors")

    queries = given.where("asked").select("id", "vector").distinct()
    # One more than k, as the query's own vector may be among the best.
    bounds = stored(_score_bounds(exact, queries, queries.count(), k + 1), "score-bounds")

    by_lower = Window.partitionBy("query_id").orderBy(F.desc("lower"))
    sure = (bounds.withColumn("r", F.row_number().over(by_lower)).where(F.col("r") <= k + 1).groupBy("query_id")
            .agg(F.when(F.count("*") > k, F.min("lower")).otherwise(F.lit(float("-inf"))).alias("sure")))
    in_order = Window.partitionBy("query_id").orderBy(F.desc("upper"), "rep")
    visits = stored(bounds.join(sure, "query_id").where("upper >= sure").select("query_id", "rep", "upper")
                    .withColumn("visit", F.row_number().over(in_order)), "visits")

    def read(some: DataFrame) -> DataFrame:
        scored = (some.join(exact.hint("merge"), "rep").join(queries.select(F.col("id").alias("query_id"), F.col("vector").alias("wanted")), "query_id")
                  .select("query_id", F.explode("ids").alias(id), _product("vector", "wanted").alias("score")))
        return scored.where(F.col(id) != F.col("query_id"))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), id)
    ranked = lambda df: df.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    first = stored(ranked(read(visits.where(F.col("visit") <= 2 * k))), "first-visits")
    reached = first.where(F.col("rank") == k).select("query_id", F.col("score").alias("kth"))
    rest = visits.where(F.col("visit") > 2 * k).join(reached, "query_id", "left").where("kth is null or upper >= kth")
    return ranked(first.drop("rank").unionByName(read(rest))).select("query_id", "rank", id, "score")


def fixed_point(vector: Column, scale: int = 256) -> Column:
    """Components as ``floor(scale * x)``; null if any is null, not finite or so large that an inner product
    could exceed 64 bits."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    largest = F.sqrt(F.lit(2.0**62) / F.size(vector))
    odd = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) * scale > largest))
    return F.when(~odd, F.transform(wide, lambda x: F.floor(x * scale)))


def nearest_embeddings(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The best matches of every fiftieth embedding among all others, on fixed-point components."""
    vectors = table(spark, root, "embeddings").select("vec_id", fixed_point(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0, k)
