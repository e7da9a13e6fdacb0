"""Reading, storing and tokenising helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.config import broadcast_allowed, scratch_folder

# Factors by position within a word; longer words reuse them.
POSITION = np.random.default_rng(1).integers(1, 2**63, 4096, dtype=np.uint64) | np.uint64(1)
# Matches a text with at least one word, as ``flat_words`` finds them.
HAS_WORD = r"[0-9A-Za-z\x{C0}-\x{1FFF}\x{2080}-\x{2FFF}\x{3040}-\x{10FFFF}]"
# Bytes of a slice of texts that is worked on at once.
SLICE_BYTES = 1 << 21


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so later
    steps neither recompute it nor depend on the executors that made it."""
    path = scratch_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_ids(docs: DataFrame, ids: DataFrame, id: str = "doc_id") -> DataFrame:
    """``docs`` without the rows whose ``id`` is in ``ids`` (a column of the same name)."""
    gone = stored(ids.select(F.col(id).alias("_gone")).distinct(), "dropped-ids")
    small = broadcast_allowed(gone, gone.count())
    return docs.join(F.broadcast(gone) if small else gone, F.col(id) == F.col("_gone"), "left_anti")


def without_repeated_rows(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of those that repeat both id and text. Rows without an id stay.

    Only ids and hashes are shuffled, and of the texts those that repeat.
    """
    digests = docs.where(F.col(id).isNotNull()).groupBy(F.col(id).alias("_again"), F.xxhash64(text)).count()
    twice = stored(digests.where("count > 1").select("_again").distinct(), "repeated-ids")
    if twice.isEmpty():
        return docs
    same = F.col(id) == F.col("_again")
    return docs.join(twice, same, "left_anti").unionByName(docs.join(twice, same, "left_semi").dropDuplicates([id, text]))


def lower(text: Column) -> Column:
    """Lower-case text, empty for null: what ``flat_words`` reads."""
    return F.lower(F.coalesce(text, F.lit("")))


def _text_bytes(column: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a batch of texts end to end, and where each text starts (and the last ends)."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _word_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to words: ASCII letters and digits, and what is beyond
    ASCII except Latin-1 symbols and general and CJK punctuation."""
    kind = np.zeros(256, bool)
    kind[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
    inside = kind[data]
    symbol = np.flatnonzero(data == 0xC2)
    marks = np.flatnonzero((data[:-2] == 0xE2) & ((data[1:-1] & 0xFE) == 0x80) | (data[:-2] == 0xE3) & (data[1:-1] == 0x80))
    for first, length in ((symbol, 2), (marks, 3)):
        for k in range(length):
            inside[first + k] = False
    return inside


def flat_words(column: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a batch of lower-case texts end to end, and where
    each text starts (and the last ends). Equal words have equal hashes, from 0 to 2**63."""
    data, texts = _text_bytes(column)
    inside = np.concatenate([[False], _word_bytes(data), [False]])
    edge = inside[1:] != inside[:-1]
    # A text's end also ends a word.
    border = texts[1:-1]
    border = border[(border > 0) & (border < len(data))]
    touching = np.unique(border[inside[border] & inside[border + 1]])
    changes = np.flatnonzero(edge)
    begin, end = changes[::2], changes[1::2]
    if len(touching):
        begin, end = np.sort(np.concatenate([begin, touching])), np.sort(np.concatenate([end, touching]))
    hashes = np.zeros(len(begin), np.uint64)
    for k in range(0, len(begin), 100_000):
        b, e = begin[k : k + 100_000], end[k : k + 100_000]
        size = e - b
        first = np.concatenate([[0], np.cumsum(size)[:-1]])
        place = np.arange(size.sum()) - np.repeat(first, size)
        letters = data[place + np.repeat(b, size)].astype(np.uint64) + np.uint64(1)
        hashes[k : k + 100_000] = np.add.reduceat(letters * POSITION[place & 4095], first)
    return (mix(hashes) >> np.uint64(1)).astype(np.int64), np.searchsorted(begin, texts)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice have about ``SLICE_BYTES`` (one text at least)."""
    for batch in batches:
        ends = np.cumsum(pa.compute.binary_length(batch.column(column)).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
            yield batch.slice(start, end - start)
            start = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of the SplitMix64 generator)."""
    with np.errstate(over="ignore"):
        x = x.astype(np.uint64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of every run of ``size`` words within a document, end to end,
    with each document's start. A document of fewer words is one shingle; one without words has none."""
    with np.errstate(over="ignore"):
        lengths = np.diff(starts)
        counts = np.where(lengths == 0, 0, np.maximum(lengths - size + 1, 1))
        out = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(out[-1]) - np.repeat(out[:-1], counts) + np.repeat(starts[:-1], counts)
        ends = np.repeat(starts[1:], counts)
        hashes = np.zeros(len(at), np.uint64)
        padded = np.concatenate([words, np.zeros(size, np.int64)]).astype(np.uint64)
        for k in range(size):
            word = np.where(at + k < ends, padded[at + k], np.uint64(2**64 - 1))
            hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + word)
        return hashes, out
