"""Language identification by word frequency with a character n-gram fallback.

A word seen in training scores its log frequency in every language. An unseen
word is scored by its longest character n-grams that were seen, falling back to
shorter ones; a word without any known n-gram counts for no language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.common import stored, table

# Characters like ½ and ⅷ, which count as word characters but are no letters.
NUMERALS = "".join(c for c in map(chr, range(0x20000)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
WORD = re.compile(rf"[^\W\d_{NUMERALS}]+")
UNKNOWN = "und"
LONGEST_GRAM = 5


@dataclass
class LanguageModel:
    """Log frequencies per language: one row per word or n-gram, one column per language."""

    languages: list[str]
    words: dict[str, int]
    word_rows: np.ndarray
    grams: dict[str, int]
    gram_rows: np.ndarray


def _log_frequencies(counts: pa.Table, key: str, languages: list[str], totals: dict) -> tuple[dict, np.ndarray]:
    keys, langs = (counts[c].combine_chunks().dictionary_encode() for c in (key, "lang"))
    names = {k: i for i, k in enumerate(keys.dictionary.to_pylist())}
    table_ = np.full((len(names), len(languages)), 0.5)
    column = np.array([languages.index(x) for x in langs.dictionary.to_pylist()], np.int64)
    table_[keys.indices.to_numpy(), column[langs.indices.to_numpy()]] += counts["n"].to_numpy()
    table_ /= np.array([totals.get(x, 0) + 1.0 for x in languages])
    return names, np.log(table_, out=table_).astype(np.float32)


def _most_frequent(counts: DataFrame, key: str, limit: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("n"), key)
    return counts.withColumn("r", F.row_number().over(order)).where(F.col("r") <= limit).drop("r")


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang", id: str = "doc_id", docs_per_language: int = 2000,
                    grams_per_language: int = 50_000) -> LanguageModel:
    """Fit a model on about ``docs_per_language`` documents of each language (all, if fewer), chosen by a hash of the id.

    Every word of these documents is known to the model, and the ``grams_per_language`` most frequent n-grams. Rows with a null text or language are skipped; without any labelled row the
    model knows no language and every prediction is ``und``.
    """
    labelled = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    # One row per language, and the part of its documents to read.
    shares = labelled.groupBy("lang").agg((F.lit(docs_per_language) / F.count("*")).alias("share"))
    chosen = labelled.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0))
    counts = stored(chosen.select("lang", words.alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n")),
                    "language-words")
    sized = counts.select("lang", "n", F.concat(F.lit("^"), "word", F.lit("$")).alias("edged"),
                            F.explode(F.sequence(F.lit(1), F.lit(LONGEST_GRAM))).alias("size")).where("size <= length(edged)")
    placed = sized.withColumn("at", F.explode(F.sequence(F.lit(1), F.length("edged") - F.col("size") + 1)))
    grams = stored(placed.groupBy("lang", F.substring("edged", F.col("at"), F.col("size")).alias("gram")).agg(F.sum("n").alias("n")), "language-grams")
    total = lambda found: {r["lang"]: r["n"] for r in found.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    totals, gram_totals = total(counts), total(grams)
    languages = sorted(totals)
    return LanguageModel(
        languages,
        *_log_frequencies(counts.toArrow(), "word", languages, totals),
        *_log_frequencies(_most_frequent(grams, "gram", grams_per_language).toArrow(), "gram", languages, gram_totals),
    )


class TokenScores(dict):
    """Maps a token - what stands between white space - to its row: the summed
    scores of its words, then their number. A token gets its row when first met."""

    def __init__(self, model: LanguageModel, remembered: int = 200_000):
        super().__init__(model.words)
        self.model, self.remembered = model, remembered
        self.gram_rows = model.gram_rows.tolist()
        self.rows = np.zeros((len(model.words) + 1024, len(model.languages) + 1), np.float32)
        self.rows[: len(model.words), :-1] = model.word_rows
        self.rows[: len(model.words), -1] = 1

    def __missing__(self, token: str) -> int:
        at = len(self)
        if at == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[at] = 0
        for word in WORD.findall(token):
            known = self.model.words.get(word)
            if known is None:
                self.rows[at, :-1] += self._from_grams(f"^{word}$")
                self.rows[at, -1] += 1
            else:
                self.rows[at] += self.rows[known]
        self[token] = at
        return at

    def _from_grams(self, edged: str) -> list[float] | float:
        find = self.model.grams.get
        for size in range(min(LONGEST_GRAM, len(edged)), 0, -1):
            known = [g for i in range(len(edged) - size + 1) if (g := find(edged[i : i + size])) is not None]
            if known:
                return [sum(scores) / len(known) for scores in zip(*(self.gram_rows[g] for g in known))]
        return 0.0

    def forget(self) -> None:
        """Drop remembered tokens once there are many; call between texts."""
        if len(self) > len(self.model.words) + self.remembered:
            self.clear()
            self.update(self.model.words)

    def predict(self, text: str | None) -> tuple[str, float]:
        tokens = text.lower().split() if text and self.model.languages else []
        at = np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))
        *total, words = self.rows[at].sum(axis=0, dtype=np.float64)
        self.forget()
        if not words:
            return UNKNOWN, 0.0
        mean = np.array(total) / words
        odds = np.exp((mean - mean.max()) * min(words, 10))
        best = int(odds.argmax())
        return self.model.languages[best], float(odds[best] / odds.sum())


def language_of(spark: SparkSession, model: LanguageModel):
    """A column function from a text to ``struct<lang_pred, score>``."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = TokenScores(shared.value)
        for texts in batches:
            yield pd.DataFrame([scores.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict


def identify_language(docs: DataFrame, model: LanguageModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` for every row of ``docs``, read from its whole text.

    A null text or one without a letter gives ``und`` with score 0. The score is
    the share of the best language among all, from the mean word score and at
    most ten words' worth of evidence, so that it stays comparable between short and long
    texts. Ties go to the language first in alphabetical order.
    """
    found = docs.select(F.col(id), language_of(docs.sparkSession, model)(text).alias("found"))
    return found.select(id, "found.lang_pred", "found.score")


def held_out_fifth(doc_id: Column | str) -> Column:
    """True for the documents kept out of training: a fifth of all, by the checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learnt from the documents that are not held out."""
    docs = table(spark, root, "documents")
    model = learn_languages(docs.where(~held_out_fifth("doc_id")))
    return identify_language(docs, model).select("doc_id", held_out_fifth("doc_id").alias("held_out"), "lang_pred", "score")
