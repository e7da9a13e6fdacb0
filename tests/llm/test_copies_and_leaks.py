"""Searches for copies compared with plain versions over all pairs. All texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from corpus_pipeline import STAGES
from paddock.llm.benchmark_leaks import find_leaks, last_sentence
from paddock.llm.common import without_repeated_rows
from paddock.llm.line_copies import repeated_lines, without_lines
from paddock.llm.near_copies import POSITIONS, _compare_buckets, _leave_pivots, document_near_copies, near_copies
from pyspark.sql import functions as F


def _shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_match_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdef", k=4))
    bases = [[word() for _ in range(n)] for n in (3, 8, 60, 60, 400)]
    texts = []
    for _ in range(700):  # one base gives a group far larger than a comparison block
        words = list(bases[2] if rng.random() < 0.7 else rng.choice(bases))
        for _ in range(rng.choice([0, 1, 1, 2, 5])):
            words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words))
    texts += [None, "", "--", *(" ".join(word() for _ in range(40)) for _ in range(100))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, root string")
    found = {r.doc_id: r for r in near_copies(docs).collect()}
    sets = {i: s for i, t in enumerate(texts) if (s := _shingles(t))}
    assert set(found) == set(sets)
    for i, a in sets.items():
        linked = [j for j, b in sets.items() if i != j and len(a & b) >= 0.8 * len(a | b) - 1e-9]
        assert found[i].n_links == len(linked), i
        assert all(found[j].class_id == found[i].class_id <= i for j in linked)


def test_rows_near_a_pivot_are_linked_to_it_once():
    pivot, other = (np.full(POSITIONS, x, np.uint16).tobytes() for x in (1, 2))
    # Row 5 shares eight buckets with its near copy 1; row 6 shares them too and is unlike it.
    frame = pd.DataFrame([(node, id, sketch, 1, pivot) for node in range(8) for id, sketch in ((1, pivot), (5, pivot), (6, other))],
                         columns=["node", "id", "sketch", "pivot", "pivot_sketch"])
    out = pd.concat(_leave_pivots(0.5, 0.8)(iter([frame])))
    assert out["id"].value_counts().to_dict() == {1: 8, 6: 8, 5: 1}
    assert out.loc[out["linked"], "id"].tolist() == [5]


def test_buckets_are_compared_whole_wherever_batches_end():
    one, two = (np.full(POSITIONS, x, np.uint16) for x in (1, 2))
    half = np.where(np.arange(POSITIONS) % 2, one, two)
    # Half is loosely like both of the others, which are unlike each other.
    rows = [(1, 10, one), (1, 11, two), (1, 12, half), (2, 13, one), (3, 20, two), (3, 21, two), (3, 22, two), (4, 30, one), (4, 31, two)]
    node, ids, sketches = zip(*rows)
    whole = pa.RecordBatch.from_arrays([pa.array(node), pa.array(ids), pa.array([s.tobytes() for s in sketches])], names=["node", "id", "sketch"])
    for size in range(1, len(rows) + 1):
        batches = (whole.slice(i, size) for i in range(0, len(rows), size))
        links = {(r["a"], r["b"]) for out in _compare_buckets(0.5, 0.9)(batches) for r in out.to_pylist()}
        assert links == {(12, 10), (12, 11), (21, 20), (22, 20)}, size


def test_repeated_rows_count_once_each_and_every_document_has_a_row(spark, scratch):
    words = [f"w{i}" for i in range(60)]
    first, second = " ".join(words), " ".join([*words[:-1], "other"])
    rows = [(1, first), (1, first), (2, second), (3, "\U0001f600"), (4, "\u00aa"), (5, "\u3002\u2014"), (6, None), (7, "\u4e2d\u6587")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = sorted(tuple(r) for r in document_near_copies(spark, scratch).select("doc_id", "class_id", "n_copies", "n_links").collect())
    assert found == [(1, 1, 2, 2), (1, 1, 2, 2), (2, 1, 1, 2), *((i, i, 1, 0) for i in range(3, 8))]


def test_no_documents_have_no_copies(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_copies(empty).count() == 0
    assert repeated_lines(empty).count() == 0


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 3])
def test_repeated_lines_match_all_pairs(spark, edits):
    rng = random.Random(4)
    bases = ["".join(rng.choices("abcdé ", k=n)).strip() for n in (20, 21, 45, 90) for _ in range(4)]
    lines = []
    for _ in range(420):
        line = list(rng.choice(bases))
        for _ in range(rng.choice([0, 1, 1, 2] if edits == 1 else [0, 1, 2, 3, 4])):
            at = rng.randrange(len(line))
            line[at : at + rng.choice([0, 1])] = rng.choice(["", "x", "é"])
        lines.append("".join(line).strip())
    docs = spark.createDataFrame([(i, "\n".join(lines[i * 7 : i * 7 + 7]), 1) for i in range(60)] + [(99, None, 1), (None, "x" * 30, 1)],
                                 "doc_id long, text string, line int")
    found = repeated_lines(docs, min_chars=18, edits=edits)
    expected = {}
    for i, line in enumerate(lines):
        near = [_distance(line, x) for x in lines[:i] if x == line or min(len(x), len(line)) >= 18 and abs(len(x) - len(line)) <= edits]
        if line and near and min(near) <= edits:
            # An equal line is named before all others, then the first one near enough.
            expected[i // 7, i % 7] = 0 if 0 in near else next(n for n in near if n <= edits)
    assert {(r.doc_id, r.line_no): r.edits for r in found.collect()} == expected
    left = {r.doc_id: r.text for r in without_lines(docs.where("doc_id is not null"), found).collect()}
    assert left[99] is None
    for i in range(60):
        assert left[i] == "\n".join(x for k, x in enumerate(lines[i * 7 : i * 7 + 7]) if (i, k) not in expected)


def test_short_lines_repeat_exactly(spark):
    docs = spark.createDataFrame([(1, "So be it.\n\n}"), (2, "So be it!\n\n}\n So be it. ")], "doc_id long, text string")
    found = sorted(tuple(r) for r in repeated_lines(docs).collect())
    assert found == [(2, 2, 1, 2, 0), (2, 3, 1, 0, 0)]


def test_numbered_lines_are_not_repeats(spark):
    # Made-up lines: rows of a list, a longer line with one letter changed, and a short one.
    lines = [f"Row {i:03} of the price list: {31 + i}.00" for i in range(30)]
    lines += ["The hall opens at nine and closes late.", "The hall opens at nine and closes date.", "Twenty letters in row", "Twenty lettres in row"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = repeated_lines(docs, chars_per_edit=20, same_digits=True)
    assert [tuple(r) for r in found.collect()] == [(31, 0, 30, 0, 1)]
    cut = STAGES[1][1](spark, docs.withColumn("n_chars", F.length("text")), "")
    assert {r.doc_id for r in cut.collect()} == {*range(34)} - {31}


def test_repeated_rows_are_kept_once(spark):
    rows = [(1, "a", {"k": 1}), (1, "a", {"k": 1}), (1, "b", None), (2, None, None), (2, None, None), (None, "a", None), (None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, extra map<string,int>")
    found = [(r.doc_id, r.text) for r in without_repeated_rows(docs).collect()]
    assert Counter(found) == {(1, "a"): 1, (1, "b"): 1, (2, None): 1, (None, "a"): 2}


def _plain_bm25(docs, items, threshold=0.5):
    """``{(doc, item): score}`` from scoring every passage of every document against every item."""
    split = lambda text: re.findall(r"[^\W_]+", (text or "").lower())
    kept = {i: split(text) for i, text in items.items() if len(split(text)) >= 5}
    mean = sum(map(len, kept.values())) / len(kept)
    df = Counter(word for words in kept.values() for word in set(words))
    found = {}
    for i, words in kept.items():
        weights = {w: math.log(1 + (len(kept) - df[w] + 0.5) / (df[w] + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(words) / mean))
                   for w, n in Counter(words).items()}
        stride = max(32, 1 << (len(words) - 1).bit_length())
        question, answer = (split(part) for part in items[i].split(". ")) if ". " in items[i] else (words, [])
        runs = [{tuple(part[k : k + 5]) for k in range(len(part) - 4)} for part in (question, answer)]
        if not any(runs):
            runs = [{tuple(words[k : k + 5]) for k in range(len(words) - 4)}, set()]
        for d, text in docs.items():
            held = split(text)
            for at in range(0, len(held), stride):
                passage = held[at : at + 2 * stride]
                score = sum(x for w, x in weights.items() if w in passage) / sum(weights.values())
                inside = {tuple(passage[k : k + 5]) for k in range(len(passage) - 4)}
                if score >= threshold and sum(len(r & inside) for r in runs) >= sum(map(len, runs)) / 2:
                    found[d, i] = max(found.get((d, i), 0), score)
    return found


@pytest.mark.parametrize("per_pass", [10_000, 15])
def test_leaks_match_plain_bm25_over_all_passages(spark, monkeypatch, per_pass):
    monkeypatch.setattr("paddock.llm.benchmark_leaks.ITEMS_PER_PASS", per_pass)
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdef", k=rng.choice([1, 3, 3])))
    items = [" ".join(word() for _ in range(rng.choice([3, 12, 30, 70]))) + ". " + " ".join(word() for _ in range(rng.choice([3, 6]))) + "."
             for _ in range(60)]
    docs = []
    for i in range(300):
        words = [word() for _ in range(rng.randint(0, 300))]
        if i % 3 == 0:
            leak = rng.choice(items).split()
            at = rng.randint(0, len(words))
            words[at:at] = leak[: len(leak) * rng.choice([2, 3, 4, 6]) // 6]
        docs.append((i, " ".join(words), 0.0))
    table = spark.createDataFrame(docs + [(900, None, 0.0)], "doc_id long, text string, score double")
    bench = spark.createDataFrame(list(enumerate([*items, None, "", "too short"])), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in find_leaks(table, bench, *last_sentence(F.col("text"))).collect()}
    expected = _plain_bm25({d: text for d, text, _ in docs}, dict(enumerate(items)))
    assert len(expected) > 50
    assert found == pytest.approx(expected)
    assert find_leaks(table, bench.where("false"), *last_sentence(F.col("text"))).count() == 0


def test_every_stage_takes_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns = docs.columns
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, odd)
        assert docs.columns == columns
        docs = docs.checkpoint()
        assert docs.count() > 0
    assert STAGES[-1][1](spark, docs, odd).count() >= docs.count()
