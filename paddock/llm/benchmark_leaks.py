"""Finds passages of benchmark items in training documents.

Items form a small inverted index with BM25 weights, whose postings are cut into
blocks of a few items, each with the largest weight it holds. Every document is cut
into overlapping passages, and each passage is a query. Blocks whose largest weights
cannot add up to the threshold are skipped; within the others, the search moves from
pivot to pivot: the first item that the terms up to it could lift over the threshold.
What scores above the threshold is verified by the word shingles that passage and item share.

A score is the share of an item's own BM25 weight that a passage covers, so one
threshold suits items of any length. Term statistics are taken over all items, so a
score doesn't depend on how the index is divided.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.common import flat_words, lower, shingles, stored, table, text_slices

SHINGLE_WORDS = 5
# Items of a block of postings: it is skipped or searched as a whole.
BLOCK_ITEMS = 4
# Items whose passages are scored against one index; a task holds all of these.
INDEX_ITEMS = 1024
# Items whose index is sent to every task at once; more are searched in further passes.
ITEMS_PER_PASS = 10_000
K1, B = 1.2, 0.75


@dataclass
class Item:
    """An item's id, the BM25 weights of its distinct terms (1 in all) and the shingles of its parts."""

    id: object
    words: int
    terms: np.ndarray
    weights: np.ndarray
    question: np.ndarray
    answer: np.ndarray
    whole: np.ndarray

    @classmethod
    def build(cls, id, question: np.ndarray, answer: np.ndarray, idf: Callable[[np.ndarray], np.ndarray], mean_words: float) -> Item:
        text = np.concatenate([question, answer])
        terms, tf = np.unique(text, return_counts=True)
        weights = idf(terms) * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(text) / mean_words))
        return cls(id, len(text), terms, weights / weights.sum(), *map(_shingle_set, (question, answer, text)))

    def overlaps(self, passage: np.ndarray) -> tuple[float, float | None, float | None]:
        """The share of the item's shingles that a passage holds: of both parts together, the question and the answer.

        If both parts are too short for a shingle, the item's text as a whole is compared.
        """
        held = [int(np.isin(part, passage, assume_unique=True).sum()) for part in (self.question, self.answer)]
        size = [len(self.question), len(self.answer)]
        shares = [h / n if n else None for h, n in zip(held, size)]
        if not sum(size):
            return float(np.isin(self.whole, passage, assume_unique=True).mean()), *shares
        return sum(held) / sum(size), *shares


class ItemIndex:
    """Postings of items of up to ``stride`` words, by term and then by item, in blocks with their largest weight."""

    def __init__(self, stride: int, items: list[Item]):
        self.stride, self.items = stride, items
        self.blocks = -(-len(items) // BLOCK_ITEMS)
        item = np.repeat(np.arange(len(items)), [len(x.terms) for x in items])
        self.terms, term = np.unique(np.concatenate([x.terms for x in items]), return_inverse=True)
        order = np.lexsort((item, term))
        self.item, self.weight = item[order], np.concatenate([x.weights for x in items])[order]
        # A posting block is known by its term and its number.
        self.key, self.first = np.unique(term[order] * self.blocks + self.item // BLOCK_ITEMS, return_index=True)
        self.highest = np.maximum.reduceat(self.weight, self.first)
        self.first = np.append(self.first, len(self.item))
        self.starts = np.searchsorted(self.key, np.arange(len(self.terms) + 1) * self.blocks)

    def search(self, words: np.ndarray, starts: np.ndarray, threshold: float) -> Iterator[tuple[int, int, int, int, float]]:
        """``(document, item, first word, end, score)`` of every passage and item from ``threshold`` on."""
        known = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        at = np.flatnonzero(self.terms[known] == words)
        if not len(at):
            return
        strides = -(-np.diff(starts) // self.stride)
        first = np.concatenate([[0], np.cumsum(strides)])
        doc = np.searchsorted(starts, at, side="right") - 1
        # The distinct terms of every stretch; a passage is a stretch and the next one of the same document.
        held = np.unique((first[doc] + (at - starts[doc]) // self.stride) * len(self.terms) + known[at])
        stretch, term = held // len(self.terms), held % len(self.terms)
        follows = np.ones(first[-1], bool)
        follows[first[1:][strides > 0] - 1] = False
        follows = np.flatnonzero(follows)

        count = np.diff(self.starts)[term]
        posting = np.arange(count.sum()) + np.repeat(self.starts[term] - np.concatenate([[0], np.cumsum(count)[:-1]]), count)
        cell = np.repeat(stretch, count) * self.blocks + self.key[posting] % self.blocks
        reach = np.bincount(cell, self.highest[posting], first[-1] * self.blocks).reshape(-1, self.blocks)
        reach[follows] += reach[follows + 1]
        begins = np.searchsorted(stretch, np.arange(first[-1] + 1))
        document = np.searchsorted(first, np.arange(first[-1]), side="right") - 1
        for number, block in zip(*np.nonzero(reach >= threshold - 1e-9)):
            d = document[number]
            last = min(number + 2, first[d + 1])
            begin = starts[d] + (number - first[d]) * self.stride
            end = min(begin + 2 * self.stride, starts[d + 1])
            for item, score in self._pivots(np.unique(term[begins[number] : begins[last]]), block, threshold):
                yield int(d), item, int(begin), int(end), score

    def _pivots(self, terms: np.ndarray, block: int, threshold: float) -> Iterator[tuple[int, float]]:
        """``(item, score)`` of the block's items that ``terms`` lift to the threshold."""
        key = terms * self.blocks + block
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        at = at[self.key[at] == key]
        # Per term: its next item, the largest weight it can add, and where its postings stand and end.
        lists = [[int(self.item[i]), high, i, end]
                 for high, i, end in zip(self.highest[at].tolist(), self.first[at].tolist(), self.first[at + 1].tolist())]
        while lists:
            lists.sort()
            reach, pivot = 0.0, None
            for item, high, *_ in lists:
                reach += high
                if reach >= threshold - 1e-9:
                    pivot = item
                    break
            if pivot is None:
                return
            if lists[0][0] == pivot:
                score = sum(float(self.weight[x[2]]) for x in lists if x[0] == pivot)
                if score >= threshold - 1e-9:
                    yield pivot, score
                pivot += 1
            for x in lists:
                while x[2] < x[3] and self.item[x[2]] < pivot:
                    x[2] += 1
                if x[2] < x[3]:
                    x[0] = int(self.item[x[2]])
            lists = [x for x in lists if x[2] < x[3]]


def _shingle_set(words: np.ndarray) -> np.ndarray:
    if len(words) < SHINGLE_WORDS:
        return np.zeros(0, np.uint64)
    return np.unique(shingles(words, np.array([0, len(words)]), SHINGLE_WORDS)[0])


def _split(column: pa.StringArray) -> list[np.ndarray]:
    words, starts = flat_words(column)
    return [words[s:e] for s, e in zip(starts[:-1], starts[1:])]


def _with_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the number of words and the distinct terms of each item."""
    for batch in batches:
        texts = [np.concatenate(x) for x in zip(_split(batch.column("question")), _split(batch.column("answer")))]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([len(t) for t in texts], pa.int64()), pa.array([np.unique(t) for t in texts], pa.list_(pa.int64()))],
            names=[*batch.schema.names, "words", "terms"])


def _indexes(items: pa.Table, frequencies: pa.Table, total: int, mean_words: float) -> list[ItemIndex]:
    """Indexes of items of similar length, so that passages suit the items they are compared with.

    ``frequencies`` gives, for each term of these items, how many of all ``total`` items hold it.
    """
    if not items.num_rows:
        return []
    items, frequencies = items.combine_chunks(), frequencies.sort_by("term")
    terms, df = frequencies.column("term").to_numpy(), frequencies.column("df").to_numpy()

    def idf(some: np.ndarray) -> np.ndarray:
        held = df[np.searchsorted(terms, some)]
        return np.log(1 + (total - held + 0.5) / (held + 0.5))

    classes: dict[int, list[Item]] = {}
    parts = (_split(items.column(name).chunk(0)) for name in ("question", "answer"))
    for id, question, answer in zip(items.column("item").to_pylist(), *parts):
        item = Item.build(id, question, answer, idf, mean_words)
        classes.setdefault(max(32, 1 << (item.words - 1).bit_length()), []).append(item)
    return [ItemIndex(stride, own[k : k + INDEX_ITEMS]) for stride, own in sorted(classes.items()) for k in range(0, len(own), INDEX_ITEMS)]


def find_leaks(docs: DataFrame, items: DataFrame, question: Column, answer: Column, id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", threshold: float = 0.5, overlap: float = 0.5) -> DataFrame:
    """``(id, item_id, score, question_overlap, answer_overlap)`` for every item that a document holds.

    ``score`` is the highest of any passage, and doesn't depend on which other passages or passes there are. An item
    counts as held if a passage that scores from ``threshold`` on has at least the share ``overlap`` of the five-word
    shingles of its question and answer together; the two overlaps are given apart, null for a part of fewer than
    five words. If both parts are that short, the shingles of the whole item count.

    Items of fewer than five words cannot be told from chance and are left out,
    as are null texts. Repeated rows of either table give repeated findings.
    """
    given = items.select(F.col(item_id).alias("item"), lower(question).alias("question"), lower(answer).alias("answer"))
    with_terms = T.StructType([*given.schema.fields, *T._parse_datatype_string("words long, terms array<long>").fields])
    given = stored(given.mapInArrow(_with_terms, with_terms).where(F.col("words") >= SHINGLE_WORDS), "items")
    total, mean_words = given.agg(F.count("*"), F.avg("words")).first()
    frequencies = stored(given.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")), "item-terms")
    passes = max(1, -(-total // ITEMS_PER_PASS))
    schema = T.StructType([T.StructField(id, docs.schema[id].dataType), T.StructField(item_id, items.schema[item_id].dataType),
                           *(T.StructField(x, T.DoubleType()) for x in ("score", "question_overlap", "answer_overlap"))])
    texts = docs.select(id, lower(F.col(text)).alias("text"))
    found = None
    for number in range(passes):
        part = given.where(F.pmod(F.xxhash64("item", "question"), F.lit(passes)) == number)
        held = frequencies.join(part.select(F.explode("terms").alias("term")).distinct(), "term")
        shared = docs.sparkSession.sparkContext.broadcast(
            _indexes(part.select("item", "question", "answer").toArrow(), held.toArrow(), total, mean_words))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                words, starts = flat_words(batch.column("text"))
                rows = []
                for index in shared.value:
                    best: dict = {}
                    for d, i, start, end, score in index.search(words, starts, threshold):
                        share, *shares = index.items[i].overlaps(_shingle_set(words[start:end]))
                        if share >= overlap and share > 0:
                            row = (score, *shares)
                            best[d, i] = max(best.get((d, i), row), row, key=lambda r: r[0])
                    rows += [(d, index.items[i].id, *row) for (d, i), row in best.items()]
                columns = list(zip(*rows)) or [()] * 5
                arrays = [batch.column(id).take(pa.array(columns[0], pa.int64())),
                          pa.array(columns[1], shared_type), *(pa.array(c, pa.float64()) for c in columns[2:])]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

        shared_type = part.select("item").limit(0).toArrow().schema.field("item").type
        one = texts.mapInArrow(search, schema)
        found = one if found is None else found.unionAll(one)
    return found


def last_sentence(text: Column) -> tuple[Column, Column]:
    """An item given as one text, as a question and the answer that ends it (null if it is one sentence)."""
    answer = F.regexp_extract(text, r"(?s)[.!?]\s+([^.!?]+[.!?]*\s*)$", 1)
    return F.substring(text, F.lit(1), F.length(text) - F.length(answer)), F.nullif(answer, F.lit(""))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents, from a search with every passage of every document."""
    items = table(spark, root, "benchmark")
    return find_leaks(table(spark, root, "documents"), items, *last_sentence(F.col("text")))
