"""Mixing sources to target weights by the cube method.

A source's target over its size is how often each of its documents should be taken:
whole copies, and a chance of one more. The chances are settled by the cube method's flight:
whenever three documents are open, their chances move along the one direction
that changes neither the expected words nor the expected documents, until one
of them is 0 or 1. A source is flown in blocks over many tasks; each block leaves
two documents open at most, and those are flown again together until one block is left. Its
last two documents are the landing, which fills the target to the word.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.joining import join_small
from paddock.llm.common import stored, table
from paddock.llm.order import numbered

BLOCK_ROWS = 5_000
CERTAIN = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``sizes`` (``source, source_size``, one row a source) with ``target``, the words to take of each source.

    ``weights`` go to the sources by code point, null last, and repeat. The targets add up to ``share`` times
    all sizes. None is above ``most`` times its source's size: what is above goes to the others by weight.
    """
    places = numbered(sizes.withColumn("last", F.col("source").isNull()), None, ["last", "source"], "place", "sources")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    sizes = stored(places.select("source", "source_size", weight.alias("weight")), "source-sizes")
    limit, level, full = most * F.col("source_size"), 0.0, -1
    # A source that is full once stays full, as the level only rises.
    while True:
        above = F.col("weight") * level >= limit
        now = sizes.agg(F.sum("source_size").alias("all"), F.count_if(above).alias("full"), F.sum(F.when(above, limit)).alias("fixed"),
                        F.sum(F.when(~above, F.col("weight"))).alias("free")).first()
        if now["full"] == full or not now["free"]:
            return sizes.select("source", "source_size", F.least(limit, F.col("weight") * level).alias("target"))
        full, level = now["full"], (share * now["all"] - (now["fixed"] or 0)) / now["free"]


def _move(chances: list[float], sizes: list[int], coin: random.Random) -> list[float]:
    """Chances of three documents moved until one is certain; their sum and expected size stay."""
    a, b, c = sizes
    way = (c - b, a - c, b - a) if (a, b) != (b, c) else (1, -1, 0)
    room = lambda sign: min(((1 - p) if sign * w > 0 else p) / abs(w) for p, w in zip(chances, way) if w)
    ahead, back = room(1), room(-1)
    step = ahead if coin.random() * (ahead + back) < back else -back
    moved = [p + step * w for p, w in zip(chances, way)]
    return [0.0 if p < CERTAIN else 1.0 if p > 1 - CERTAIN else p for p in moved]


def _fly(frame: pd.DataFrame) -> pd.DataFrame:
    """Settle the chances of a block; if it is the source's only one, also land what stays open."""
    frame = frame.sort_values(["deal", "size"], kind="stable").reset_index(drop=True)
    sizes, chances = frame["size"].tolist(), frame["chance"].tolist()
    coin, open = random.Random(int(frame["deal"].iloc[0])), []
    for i in range(len(frame)):
        open.append(i)
        if len(open) == 3:
            for k, p in zip(open, _move([chances[k] for k in open], [sizes[k] for k in open], coin)):
                chances[k] = p
            open = [k for k in open if 0 < chances[k] < 1]
    more = [int(p) * n if p in (0, 1) else None for p, n in zip(chances, sizes)]
    if frame["blocks"].iloc[0] == 1:
        left = round(sum(chances[k] * sizes[k] for k in open))
        for k in open:
            more[k] = min(left, sizes[k])
            left -= more[k]
    return frame.assign(chance=chances, taken=pd.array(more, dtype="Int64") + frame["whole"] * frame["size"])


def mix_sources(docs: DataFrame, size: Column, source: Column, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2, id: str = "doc_id") -> DataFrame:
    """``(id, size, source_size, target, taken)``: how many words of each document the mix takes, repeats counted.

    See :func:`source_targets` for the targets. A source's ``taken`` add up to its target, rounded. Documents are taken whole, once or
    several times, but for one at most in each source, which is cut. The choice depends only on the rows, so reruns agree.
    A null size is 0, a null source is a source, repeated rows are separate documents, and an empty table gives no rows.
    """
    rows = stored(docs.select(F.col(id), source.cast("string").alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size")), "sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("filled"))
    totals = stored(totals, "source-totals")
    targets = join_small(source_targets(totals.select("source", "source_size"), weights, share, most), totals.select("source", "filled"), ["source"])
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rows = join_small(rows, targets, ["source"]).withColumn("whole", F.floor(rate + CERTAIN))
    rows = rows.withColumn("chance", F.when(F.col("size") > 0, F.greatest(rate - F.col("whole"), F.lit(0.0))).otherwise(F.lit(0.0)))
    result = [id, "size", "source_size", "target", "taken"]
    sure = F.col("chance") <= CERTAIN
    done = rows.where(sure).withColumn("taken", F.col("whole") * F.col("size")).select(result)
    blocks = lambda n: F.ceil(n / BLOCK_ROWS)
    open = rows.where(~sure).withColumns({"deal": F.xxhash64("source", id, "size"), "blocks": blocks(F.col("filled")), "taken": F.lit(None).cast("long")})
    most_blocks = totals.agg(F.max(blocks(F.col("filled")))).first()[0] or 0
    while most_blocks:
        flown = stored(open.groupBy("source", F.pmod(F.col("deal"), F.col("blocks"))).applyInPandas(_fly, open.schema), "flown")
        done = done.unionByName(flown.where("taken is not null").select(result))
        # Blocks leave two open documents each, so the next blocks are known without a count.
        open = flown.where("taken is null").withColumns({"blocks": blocks(2 * F.col("blocks")), "deal": F.xxhash64("deal", "blocks")})
        most_blocks = -(-2 * most_blocks // BLOCK_ROWS) if most_blocks > 1 else 0
    return done


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words to take of every document for a mix of half as many words again, the sources weighed 5, 2, 1 in turn."""
    words = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return mix_sources(table(spark, root, "documents"), words, F.col("source"))
