"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame; its result is
written as Parquet and read again as the next stage's documents. All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.benchmark_leaks import find_leaks, last_sentence
from paddock.llm.common import stored, table, without_ids, without_repeated_rows
from paddock.llm.language import UNKNOWN, language_of, learn_languages
from paddock.llm.line_copies import repeated_lines, without_lines
from paddock.llm.near_copies import near_copies
from paddock.llm.packing import pack_documents, word_count

# A document whose best language has less than this share of the score has no clear language.
CLEAR_LANGUAGE = 0.4


def keep_clear_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters or without a clear language, null texts included, and rows that are there twice."""
    docs = without_repeated_rows(docs)
    found = docs.withColumn("_found", language_of(spark, learn_languages(docs))("text"))
    return found.where((F.col("_found.lang_pred") != UNKNOWN) & (F.col("_found.score") >= CLEAR_LANGUAGE)).drop("_found")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out lines that repeat earlier ones, and documents of which nothing is left.

    Lines may differ in one character of every twenty, three at most, but not in
    their digits: the rows of a table are not repeats of each other.
    """
    repeated = stored(repeated_lines(docs, chars_per_edit=20, same_digits=True), "repeated-lines")
    cut = without_lines(docs, repeated)
    return cut.where(F.trim("text") != "").withColumn("n_chars", F.length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return without_ids(docs, near_copies(docs).where("doc_id <> class_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = table(spark, root, "benchmark")
    return without_ids(docs, find_leaks(docs, items, *last_sentence(F.col("text"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Assign the documents that are left to training sequences of 2048 words."""
    return pack_documents(docs, word_count(F.col("text")), F.col("source"), F.xxhash64("text"), capacity=2048)


STAGES = [
    ("language", keep_clear_language),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``root``."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
