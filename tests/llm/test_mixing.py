"""Mixing of sources: targets by plain filling, totals to the word. All documents are made up."""

import random
import re
from collections import defaultdict

from paddock.llm import mixing
from paddock.llm.mixing import mix_sources, mixed_documents
from pyspark.sql import functions as F


def _targets(sizes):
    """Shares by weight; what a full source can't take is shared out again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), 1.5 * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level >= 2 * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in free}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        free -= full
    return target


def _check(rows, taken):
    sizes, sums, source_of = defaultdict(int), defaultdict(int), {r[0]: r[1] for r in rows}
    for _, source, size in rows:
        sizes[source] += size or 0
    targets = _targets(sizes)
    partial = defaultdict(int)
    for r in taken:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and abs(r.target - targets[source]) < 1e-6 * (1 + r.target)
        assert 0 <= r.taken <= 2 * r.size
        sums[source] += r.taken
        partial[source] += r.size > 0 and r.taken % r.size != 0
    assert len(taken) == len(rows)
    assert all(abs(sums[s] - targets[s]) <= 1 for s in targets) and max(partial.values(), default=0) <= 1
    return targets


def test_sources_meet_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 50)
    rng = random.Random(1)
    rows = [(i, "hot" if i % 3 else rng.choice(["a", "b", "é", None, "", "z"]), rng.choice([0, None, 1, 7, 7, 500, rng.randrange(3000)])) for i in range(8000)]
    rows += [(8000, "lone", 11), (8001, "zero", 0), (8002, "\U0001f600", 90_000)]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, source string, words int, taken int, target int")
    mix = lambda d: mix_sources(d, F.col("words"), F.col("source"))
    taken = mix(docs).collect()
    targets = _check(rows, taken)
    assert {(r.doc_id, r.taken) for r in mix(docs.repartition(3)).collect()} == {(r.doc_id, r.taken) for r in taken}
    # As many documents are taken as their chances add up to.
    hot = [r for r, (_, s, _) in zip(sorted(taken), rows) if s == "hot" and r.size]
    rate = targets["hot"] / hot[0].source_size
    assert abs(sum(r.taken / r.size for r in hot) - rate * len(hot)) <= 3


def test_words_of_documents(spark, scratch):
    texts = ["a  b\tc\n", None, "", "é x \x1f", "w " * 30_000, "a  b\tc\n"]
    rows = [(i, t, "s" if i < 4 else None) for i, t in enumerate(texts)] + [(0, texts[0], "s"), (None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    got = mixed_documents(spark, scratch)
    assert got.columns == ["doc_id", "size", "source_size", "target", "taken"]
    found = [(r.doc_id, r.size) for r in got.collect()]
    expected = [(r[0], len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))) for r in rows]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert mix_sources(got.where("false").withColumn("source", F.lit("x")), F.col("size"), F.col("source")).count() == 0
