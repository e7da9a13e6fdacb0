"""Best-fit packing of documents into fixed-size training sequences.

Documents are dealt to shards of about equal size, and each shard packs its own,
longest first. Bins are kept in the order of the room they have left and carry
two bitmaps: the source slots and the duplicate clusters they hold. A document
goes to the first bin, from the tightest fit upwards, that shares no bit with it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.config import broadcast_allowed
from paddock.joining import join_small
from paddock.llm.common import stored, table
from paddock.llm.near_copies import similar_texts

SHARD_ROWS = 20_000


class Bins:
    """Open bins by remaining room. Bins alike in room and bitmaps are interchangeable and kept together,
    so a run of copies, which all need a bin of their own, is passed over in one step."""

    def __init__(self, capacity: int):
        self.capacity, self.count = capacity, 0
        self.rooms: list[int] = []
        self.alike: dict[int, dict[tuple[int, int], list[int]]] = {}

    def place(self, length: int, source: int, cluster: int) -> int:
        """The bin that a document goes to, a new one if none has room and no conflict."""
        for i in range(bisect_left(self.rooms, length), len(self.rooms)):
            room = self.rooms[i]
            for held, bins in self.alike[room].items():
                if not held[0] & source and not held[1] & cluster:
                    number = bins.pop()
                    if not bins:
                        del self.alike[room][held]
                        if not self.alike[room]:
                            del self.alike[room], self.rooms[i]
                    self._keep(number, room - length, (held[0] | source, held[1] | cluster))
                    return number
        self.count += 1
        self._keep(self.count - 1, self.capacity - length, (source, cluster))
        return self.count - 1

    def _keep(self, number: int, room: int, held: tuple[int, int]) -> None:
        if room > 0:
            if room not in self.alike:
                self.alike[room] = {}
                insort(self.rooms, room)
            self.alike[room].setdefault(held, []).append(number)


def _pack(capacity: int, id: str):
    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "cluster", id, "start"], ascending=[False, True, True, True], kind="stable")
        bins = Bins(capacity)
        slots = {s: 1 << i for i, s in enumerate(sorted(frame["slot"].unique()))}
        # Only a cluster met twice in this shard can cause a conflict.
        repeated = frame["cluster"].value_counts()
        bits = {c: 1 << i for i, c in enumerate(sorted(repeated.index[repeated > 1]))}
        frame["bin"] = [bins.place(n, slots[s], bits.get(c, 0)) for n, s, c in zip(frame["length"], frame["slot"], frame["cluster"])]
        frame["position"] = frame.groupby("bin").cumcount()
        frame["bin_id"] = frame["shard"].astype(str) + "-" + frame["bin"].astype(str)
        return frame[["bin_id", "position", id, "start", "length"]]

    return pack


def pack_documents(docs: DataFrame, length: Column, source: Column, cluster: Column, id: str = "doc_id",
                   capacity: int = 2048) -> DataFrame:
    """``(bin_id, position, id, start, length)``: which part of which document fills which training sequence.

    A document longer than ``capacity`` is cut into full pieces and a rest.
    Documents with the same ``cluster`` never share a bin. A source may take as
    many places in a bin as its share of all documents would give it in a bin of
    average documents, and half as many again, so a dominant source neither crowds
    bins nor leaves them half empty. Documents with a null or no length are left
    out; a null source counts as a source, a null cluster as a document without
    copies. Repeated rows are separate documents.
    """
    alone = F.xxhash64(F.lit("alone"), F.col(id))
    rows = stored(docs.select(F.col(id), length.cast("long").alias("size"), F.coalesce(source.cast("string"), F.lit("")).alias("source"),
                       F.when(cluster.isNotNull(), F.xxhash64(cluster)).otherwise(alone).alias("cluster")).where("size > 0"), "lengths")
    whole = F.floor((F.col("size") - 1) / capacity)
    piece = F.explode(F.sequence(F.lit(0).cast("long"), whole))
    rows = rows.select(id, "source", "cluster", "size", piece.alias("piece"))
    rows = rows.withColumns({"start": F.col("piece") * capacity, "length": F.least(F.lit(capacity), F.col("size") - F.col("piece") * capacity)})
    shares = rows.where(F.col("length") < capacity).groupBy("source").agg(F.count("*").alias("n"), F.sum("length").alias("words"))
    total = shares.agg(F.sum("n").alias("all"), F.sum("words").alias("words")).first()
    per_bin = capacity * (total["all"] or 0) / max(1, total["words"] or 0)
    quotas = shares.select("source", F.ceil(1.5 * per_bin * F.col("n") / (total["all"] or 1)).alias("quota"))
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    dealt = join_small(rows, quotas, ["source"]).select(
        id, "start", "length", "cluster",
        F.xxhash64("source", F.pmod(F.xxhash64(id, "piece"), F.coalesce("quota", F.lit(1)))).alias("slot"),
        F.pmod(F.xxhash64(id, "piece", F.lit("shard")), F.lit(shards)).alias("shard"))
    schema = T.StructType([T.StructField("bin_id", T.StringType()), T.StructField("position", T.LongType()),
                           T.StructField(id, docs.schema[id].dataType), T.StructField("start", T.LongType()), T.StructField("length", T.LongType())])
    return dealt.groupBy("shard").applyInPandas(_pack(capacity, id), schema)


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+"))


def packed_documents(spark: SparkSession, root: str, capacity: int = 2048) -> DataFrame:
    """Training sequences of ``capacity`` words from all documents, near copies apart and sources mixed.

    Texts without a word have no near copies; equal ones are still kept apart.
    """
    docs = table(spark, root, "documents")
    # An id may be repeated with another text, which has copies of its own.
    row = F.xxhash64("doc_id", "text").alias("row")
    classes = stored(similar_texts(docs.select(row, "text"), id="row").distinct(), "copy-classes")
    small = broadcast_allowed(classes, classes.count())
    narrow = docs.select("doc_id", "source", row, word_count(F.col("text")).alias("words"), F.xxhash64("text").alias("same_text"))
    known = narrow.join(F.broadcast(classes) if small else classes, "row", "left")
    return pack_documents(known, F.col("words"), F.col("source"), F.coalesce("group_id", "same_text"), capacity=capacity)
