"""Exact copies of whole texts by compressed tries, range by range.

Copies within one input file's part meet in a small trie first, so a text that a
third of all documents share leaves each part once. The tries also tell where
texts differ: the shortest prefixes that part neighbouring texts are the
bounds of the ranges, long where many texts begin alike. Each range then gets
one trie over whole texts, whose terminals hold the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.config import shuffle_partitions
from paddock.llm.common import stored, text_slices

# Bytes of text that meet in one trie before the ranges are dealt, and the bounds each such trie offers.
LOAD_BYTES = 1 << 26
BOUNDS_PER_LOAD = 64
BOUNDS_PER_RANGE = 16


class Node:
    __slots__ = ("label", "children", "id", "rows")

    def __init__(self, label: str, id=None, rows: list[int] | None = None):
        self.label, self.children, self.id, self.rows = label, {}, id, rows or []


def _shared(label: str, text: str, at: int) -> int:
    """How many characters of ``label`` the text has from ``at`` on."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """A compressed trie of texts; where a text ends, its smallest id and the rows that have it."""

    def __init__(self):
        self.root = Node("")

    def add(self, text: str, id, row: int) -> None:
        node, at = self.root, 0
        while at < len(text):
            below = node.children.get(text[at])
            if below is None:
                node.children[text[at]] = Node(text[at:], id, [row])
                return
            if not text.startswith(below.label, at):
                shared = _shared(below.label, text, at)
                upper = Node(below.label[:shared])
                below.label = below.label[shared:]
                upper.children[below.label[0]] = below
                node.children[text[at]] = below = upper
            node, at = below, at + len(below.label)
        if not node.rows or id < node.id:
            node.id, node.rows = id, [row]
        elif id == node.id:
            node.rows.append(row)

    def terminals(self) -> Iterator[tuple[list[int], int]]:
        """For each text, in order, the rows with its smallest id, and the length of the shortest prefix
        that no earlier text has."""
        stack, branch = [(self.root, 0)], 0
        while stack:
            node, start = stack.pop()
            branch = start + 1 if branch is None else branch
            if node.rows:
                yield node.rows, branch
                branch = None
            end = start + len(node.label)
            stack += [(node.children[c], end) for c in sorted(node.children, reverse=True)]


def _first_copies(batches: Iterator[pa.RecordBatch], id: str) -> Iterator[pa.RecordBatch]:
    """Settle copies within a load; the text stays with rows that may have a copy elsewhere."""
    held, size = [], 0
    for batch in text_slices(batches):
        held.append(batch)
        size += batch.nbytes
        if size > LOAD_BYTES:
            yield _settle(held, id)
            held, size = [], 0
    if held:
        yield _settle(held, id)


def _settle(held: list[pa.RecordBatch], id: str) -> pa.RecordBatch:
    rows = pa.Table.from_batches(held).combine_chunks()
    texts, trie = rows["text"].to_pylist(), TextTrie()
    named = rows[id].is_valid().to_numpy()
    for row, (text, key) in enumerate(zip(texts, rows[id].to_pylist())):
        if key is not None:
            trie.add(text, key, row)
    open, bounds = np.zeros(len(texts), bool), [None] * len(texts)
    each = max(1, sum(map(len, texts)) // BOUNDS_PER_LOAD)
    passed = 0
    for first, branch in trie.terminals():
        open[first] = True
        passed += len(texts[first[0]])
        if passed >= each:
            bounds[first[0]], passed = texts[first[0]][:branch], 0
    # A row without an id has nothing to compare and is no copy.
    copy = pa.array(named, mask=open)
    rows = rows.set_column(rows.schema.get_field_index("text"), "text", pa.compute.if_else(pa.array(open), rows["text"], pa.scalar(None, pa.string())))
    rows = rows.append_column("copy", copy).append_column("bound", pa.array(bounds, pa.string()))
    return rows.combine_chunks().to_batches()[0]


def _copies_in_range(batches: Iterator[pa.RecordBatch], id: str) -> Iterator[pa.RecordBatch]:
    trie, narrow, count = TextTrie(), [], 0
    for batch in batches:
        for row, (text, key) in enumerate(zip(batch.column("text").to_pylist(), batch.column(id).to_pylist()), count):
            if text is not None:
                trie.add(text, key, row)
        count += batch.num_rows
        narrow.append(batch.drop_columns(["text"]))
    first = np.zeros(count, bool)
    for rows, _ in trie.terminals():
        first[rows] = True
    start = 0
    for batch in narrow:
        copy = pa.compute.coalesce(batch.column("copy"), pa.array(~first[start : start + batch.num_rows]))
        yield batch.set_column(batch.schema.get_field_index("copy"), "copy", copy)
        start += batch.num_rows


def mark_copies(docs: DataFrame, id: str = "doc_id") -> DataFrame:
    """``docs`` with ``copy`` instead of ``text``: whether a row with a smaller id has exactly the same text.

    A null text is an empty one. A row with a null id is no copy and makes none. Repeated rows are treated alike.
    ``docs`` must have no columns named ``copy`` or ``bound``.
    """
    spark = docs.sparkSession
    texts = docs.withColumn("text", F.coalesce("text", F.lit("")))
    narrow = T.StructType([T.StructField(f.name, f.dataType) for f in texts.drop("text").schema]).add("copy", "boolean")
    wide = T.StructType([T.StructField(f.name, f.dataType) for f in texts.schema]).add("copy", "boolean").add("bound", "string")
    settled = stored(texts.mapInArrow(lambda batches: _first_copies(batches, id), wide), "settled-texts")
    offered = settled.where("bound is not null").select("bound")
    count = offered.count()
    # The trie of a range is held in memory, so a range gets no more text than a load, however few partitions a shuffle has.
    ranges = max(shuffle_partitions(spark), -(-count // BOUNDS_PER_LOAD))
    # Bounds only steer how evenly the ranges are filled, so a part of those offered is enough.
    every = max(1, count // (BOUNDS_PER_RANGE * ranges))
    bounds = sorted(r[0] for r in offered.where(F.monotonically_increasing_id() % every == 0).collect())
    bounds = sorted({bounds[i * len(bounds) // ranges] for i in range(1, ranges)}) if bounds else []
    at = F.lit(0)
    if bounds:
        # The number of bounds up to the text, by halving.
        table, steps = F.array(*map(F.lit, bounds)), [1 << k for k in reversed(range(len(bounds).bit_length()))]
        at = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda n, step: F.when(F.get(table, n + step - 1) <= F.col("text"), n + step).otherwise(n))
    anywhere = F.pmod(F.xxhash64(id), F.lit(ranges)).cast("int")
    dealt = settled.drop("bound").repartitionById(ranges, F.when(F.col("text").isNull(), anywhere).otherwise(at))
    return dealt.mapInArrow(lambda batches: _copies_in_range(batches, id), narrow)
