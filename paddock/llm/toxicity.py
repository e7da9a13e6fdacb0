"""Toxicity scores from a small convolutional text classifier trained in numpy.

Words are hashed into embedding rows. Filters of several widths run over a whole
text, the strongest response of each filter is kept, and a logistic layer turns
these into a score. A threshold is calibrated for every language; the language of a
text is guessed from the same hashed words, so only the text decides its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.config import broadcast_allowed
from paddock.llm.common import flat_words, lower, stored, table, text_slices

BUCKETS = 1 << 16
WIDTHS = (1, 2, 3)
FILTERS = 8
SIZE = 8
DECISION = 0.3
# Bins that a unit of the logit is cut into when thresholds are set.
BINS = 50


def _starts_nonempty(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents that have words, and where they start."""
    full = np.flatnonzero(np.diff(starts))
    return full, starts[full]


@dataclass
class TextCnn:
    embedding: np.ndarray
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: float = 0.0
    languages: np.ndarray = field(default_factory=lambda: np.zeros((BUCKETS, 1), np.float32))
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def responses(self, words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
        """Filter responses at every word; a text is followed by silence, so short texts have responses too."""
        rows = self.embedding[words]
        out = rows @ self.filters[width][0]
        ends = np.repeat(starts[1:], np.diff(starts))
        for k in range(1, width):
            inside = np.flatnonzero(np.arange(len(words)) + k < ends)
            out[inside] += rows[inside + k] @ self.filters[width][k]
        return out

    def pooled(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The strongest response of every filter in each document, 0 at least."""
        out = np.zeros((len(starts) - 1, len(WIDTHS) * FILTERS), np.float32)
        full, at = _starts_nonempty(starts)
        if len(full):
            for i, width in enumerate(WIDTHS):
                peaks = np.maximum.reduceat(self.responses(words, starts, width), at, axis=0)
                out[full, i * FILTERS : (i + 1) * FILTERS] = np.maximum(peaks, 0)
        return out

    def language(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The likeliest language of each document by its words, 0 without any."""
        out = np.zeros(len(starts) - 1, np.int64)
        full, at = _starts_nonempty(starts)
        if len(full):
            out[full] = np.add.reduceat(self.languages[words], at, axis=0).argmax(axis=1)
        return out

    def logits(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self.pooled(words, starts) @ self.weights + self.bias

    def scores(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1, shifted so that a language's threshold is always ``DECISION``."""
        shifted = self.logits(words, starts) - self.thresholds[self.language(words, starts)]
        return 1 / (1 + np.exp(-np.clip(shifted + np.log(DECISION / (1 - DECISION)), -30, 30)))


def _warm_start(words: np.ndarray, starts: np.ndarray, toxic: np.ndarray, rng: np.random.Generator) -> TextCnn:
    """A network whose first embedding component is each bucket's log odds of toxicity."""
    bad, good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for label, start, end in zip(toxic, starts[:-1], starts[1:]):
        (bad if label else good)[np.unique(words[start:end])] += 1
    odds = np.log((bad + 0.5) / (toxic.sum() + 1)) - np.log((good + 0.5) / ((1 - toxic).sum() + 1))
    embedding = rng.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32)
    embedding[:, 0] = odds * (bad + good) / (bad + good + 5)
    filters = {w: rng.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS}
    weights = rng.normal(0, 0.1, len(WIDTHS) * FILTERS)
    for i, w in enumerate(WIDTHS):
        filters[w][:, 0, 0] = 1
        weights[i * FILTERS] = 1
    return TextCnn(embedding, filters, weights, float(np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1)) - 2))


def _adam(value: np.ndarray, gradient: np.ndarray, memory: dict, key, step: int, rate: float) -> None:
    m, v = memory.setdefault(key, (np.zeros_like(value), np.zeros_like(value)))
    m += 0.1 * (gradient - m)
    v += 0.01 * (gradient**2 - v)
    value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def _train(words: np.ndarray, starts: np.ndarray, toxic: np.ndarray, epochs: int, batch: int, seed: int) -> TextCnn:
    rng = np.random.default_rng(seed)
    net = _warm_start(words, starts, toxic, rng)
    memory, step = {}, 0
    usable = np.flatnonzero(np.diff(starts))
    for _ in range(epochs):
        for chosen in np.array_split(rng.permutation(usable), max(1, len(usable) // batch)):
            step += 1
            texts = [words[starts[i] : starts[i + 1]] for i in chosen]
            flat, at = np.concatenate(texts), np.concatenate([[0], np.cumsum([len(t) for t in texts])])
            peaks, places = [], []
            for width in WIDTHS:
                response = net.responses(flat, at, width)
                place = np.stack([s + response[s:e].argmax(axis=0) for s, e in zip(at[:-1], at[1:])])
                places.append(place)
                peaks.append(np.take_along_axis(response, place, axis=0))
            pooled = np.maximum(np.concatenate(peaks, axis=1), 0)
            error = (1 / (1 + np.exp(-np.clip(pooled @ net.weights + net.bias, -30, 30))) - toxic[chosen]) / len(chosen)
            back = (error[:, None] * net.weights) * (pooled > 0)
            moved, changes = [], []
            for i, width in enumerate(WIDTHS):
                part = back[:, i * FILTERS : (i + 1) * FILTERS].astype(np.float32)
                gradient = np.zeros_like(net.filters[width])
                for k in range(width):
                    position = places[i] + k
                    inside = position < at[1:, None]
                    ids = flat[np.minimum(position, len(flat) - 1)]
                    push = part * inside
                    gradient[k] = np.einsum("nfd,nf->df", net.embedding[ids], push)
                    moved.append(ids.ravel())
                    changes.append((push[:, :, None] * net.filters[width][k].T).reshape(-1, SIZE))
                _adam(net.filters[width], gradient, memory, width, step, 0.003)
            _adam(net.weights, pooled.T @ error + 1e-4 * net.weights, memory, "weights", step, 0.01)
            net.bias -= 0.5 * float(error.sum())
            np.subtract.at(net.embedding, np.concatenate(moved), 0.5 * np.concatenate(changes))
    return net


def _best_threshold(bins: pd.DataFrame) -> float:
    """The cut with the best F1, halfway between the bins of scores around it."""
    bins = bins.groupby("bin")[["n", "toxic"]].sum().sort_index(ascending=False)
    f1 = 2 * bins["toxic"].cumsum() / (bins["n"].cumsum() + bins["toxic"].sum())
    best = int(f1.to_numpy().argmax())
    after = bins.index[best + 1] if best + 1 < len(bins) else bins.index[best] - BINS
    return float((bins.index[best] + after + 1) / 2 / BINS)


def _calibrate(net: TextCnn, rows: DataFrame) -> np.ndarray:
    """A threshold for each language from the scores of ``rows`` (``text`` and ``toxic``), counted in bins on Spark."""
    shared = rows.sparkSession.sparkContext.broadcast(net)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, starts = flat_words(batch.column("text"))
            words %= BUCKETS
            bins = np.floor(np.clip(shared.value.logits(words, starts), -50, 50) * BINS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(shared.value.language(words, starts)), pa.array(bins), batch.column("toxic")],
                                             names=["language", "bin", "toxic"])

    scored = rows.select("text", "toxic").mapInArrow(score, "language long, bin long, toxic int")
    bins = scored.groupBy("language", "bin").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).toPandas()
    common = _best_threshold(bins) if bins["toxic"].sum() >= 5 else 0.0
    thresholds = np.full(net.languages.shape[1], common)
    for language, own in bins.groupby("language"):
        if own["toxic"].sum() >= 20:
            thresholds[language] = _best_threshold(own)
    return thresholds


def learn_toxicity(labelled: DataFrame, text: str = "text", toxic: str = "toxic", lang: str = "lang", id: str = "doc_id",
                   epochs: int = 6, batch: int = 64, seed: int = 7, fitted_rows: int = 8000) -> TextCnn:
    """Train on up to ``fitted_rows`` rows of ``labelled``, and set the thresholds by all others.

    The rows to train on, four fifths of all at most, are read on the driver as word hashes; the others are
    scored on Spark. Rows with a null label are skipped. A language with fewer
    than 20 toxic rows among the others shares the common threshold.
    """
    known = labelled.where(F.col(toxic).isNotNull()).select(
        lower(F.col(text)).alias("text"), F.col(toxic).cast("int").alias("toxic"),
        F.coalesce(lang, F.lit("")).alias("lang"), F.xxhash64(F.col(id)).alias("order"))
    fitted = min(fitted_rows, max(1, known.count() * 4 // 5))
    last = known.select("order").orderBy("order").limit(fitted).agg(F.max("order")).first()[0]
    if last is None:
        return _warm_start(np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, np.int64), np.random.default_rng(seed))
    # Rows that repeat an id could exceed the number.
    rows = known.where(F.col("order") <= last).limit(fitted).toArrow().sort_by("order").combine_chunks()
    words, starts = flat_words(rows.column("text").chunk(0))
    words = (words % BUCKETS).astype(np.int32)
    labels, names = rows.column("toxic").to_numpy(), rows.column("lang").to_pandas()
    del rows
    net = _train(words, starts, labels, epochs, batch, seed)

    languages = sorted(set(names))
    counts = np.full((BUCKETS, len(languages)), 0.1)
    for name, start, end in zip(names, starts[:-1], starts[1:]):
        np.add.at(counts, (words[start:end], languages.index(name)), 1)
    net.languages = np.log(counts / counts.sum(axis=0)).astype(np.float32)
    net.thresholds = _calibrate(net, known.where(F.col("order") > last))
    return net


def score_toxicity(docs: DataFrame, net: TextCnn, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, score, predicted)`` for every row, from its whole text.

    ``predicted`` is 1 from a score of ``DECISION`` on. A null text is an empty
    one; it gets the score of a text without any filter response.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)
    schema = T.StructType([T.StructField(id, docs.schema[id].dataType), T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, starts = flat_words(batch.column("text"))
            scores = shared.value.scores(words % BUCKETS, starts)
            yield pa.RecordBatch.from_arrays([batch.column(id), pa.array(scores.astype(np.float64))], names=[id, "score"])

    scored = docs.select(id, lower(F.col(text)).alias("text")).mapInArrow(score, schema)
    return scored.withColumn("predicted", (F.col("score") >= DECISION).cast("int"))


def held_out_quarter(doc_id: Column | str) -> Column:
    """True for the documents whose labels are kept from training: a quarter of all, by the checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, root: str, labelled_rows: int = 8000) -> DataFrame:
    """Toxicity of every document, fitted to at most ``labelled_rows`` labels and calibrated by all others that are not held out."""
    docs = table(spark, root, "documents")
    labels = table(spark, root, "labels").where(~held_out_quarter("doc_id") & F.col("toxic").isNotNull())
    labels = stored(labels.select("doc_id", "toxic"), "labels")
    small = broadcast_allowed(labels, labels.count())
    texts = docs.select("doc_id", "text", "lang")
    net = learn_toxicity(texts.join(F.broadcast(labels) if small else labels, "doc_id"), fitted_rows=labelled_rows)
    return score_toxicity(docs, net).select("doc_id", held_out_quarter("doc_id").alias("held_out"), "score", "predicted")
