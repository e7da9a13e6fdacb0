"""The filter audit against filters applied one by one in plain Python. All documents are made up."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from paddock.llm import tries
from paddock.llm.filter_audit import document_filter_audit
from paddock.llm.tries import TextTrie, mark_copies


def _fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        *("A" if len(words) < 200 else ""), *("B" if 100 * len(set(words)) < 50 * len(words) else ""),
        *("C" if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text) else ""), *("D" if re.search("[#$%&*|]", text) else ""),
    }


def _rows():
    rng = random.Random(5)
    word = lambda: rng.choice(["é", "Wort", "stone", "x" * 9, "\U0001f600", "a b", "A", "$"] + [f"w{rng.randrange(10**6)}"] * 20)
    texts = [rng.choice(" \n\t").join(word() for _ in range(rng.choice([0, 1, 150, 199, 200, 201, 260]))) for _ in range(120)]
    texts += [" ".join(["same", "words"] * 300), None, "", "  ", texts[5] + "x", texts[5][:-1]]
    return [(i * 13 % 3001, texts[7] if i % 3 == 0 else rng.choice(texts), rng.choice(["s", "t", None, ""])) for i in range(3001)]


def test_audit_equals_filtering_in_every_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(tries, "LOAD_BYTES", 100_000)
    rows = _rows()
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 3001, 4)] + [(1, None, None), (None, 1, 1), (9999, 1, 1)]
    docs = spark.createDataFrame([(*r, 0, 1) for r in rows] + [(None, rows[0][1], "s", 0, 1)], "doc_id long, text string, source string, failed int, copy int")
    docs.repartition(5).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    first, fails = {}, defaultdict(list)
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(text or "", i)
    good, toxic = {l[0] for l in labels if l[1] == 1}, {l[0] for l in labels if l[2] == 1}
    for i, text, source in [*rows, (None, rows[0][1], "s")]:
        fails[source or ""].append((i, _fails(text or "") | ({"E"} if i is not None and first[text or ""] < i else set())))
    expected = {}
    for part, docs in fails.items():
        total = Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                total[f] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in d[1] for d in docs) - len(gone), sum(d[1] == {f} for d in docs),
                    len([d for d in gone if d[0] in good and d[0] is not None]), len([d for d in gone if d[0] in toxic and d[0] is not None])]
        for (p, order, step), row in expected.items():
            if p == part:
                row.append(total[order[step - 1]])
    got = document_filter_audit(spark, scratch)
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r)[:3]: list(r)[3:] for r in got.collect()} == expected


def test_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert mark_copies(docs).columns == ["doc_id", "copy"] and mark_copies(docs).count() == 0


def test_ranges_grow_with_the_texts_and_not_with_the_shuffle(spark):
    texts = spark.range(0, 4000, 1, 16).select(F.col("id").alias("doc_id"), F.sha2((F.col("id") % 3900).cast("string"), 256).alias("text"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        found = mark_copies(texts).withColumn("range", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {r["doc_id"] for r in found if r["copy"]} == set(range(3900, 4000))
    assert max(Counter(r["range"] for r in found).values()) < 1000


def test_trie_terminals_come_in_text_order():
    rng = random.Random(2)
    texts = ["".join(rng.choices("abé\U0001f600", k=rng.randrange(7))) for _ in range(3000)]
    trie = TextTrie()
    for i, text in enumerate(texts):
        trie.add(text, -i, i)
    found = list(trie.terminals())
    order = sorted(set(texts))
    assert [texts[rows[0]] for rows, _ in found] == order
    assert all(-rows[0] == min(-i for i, t in enumerate(texts) if t == texts[rows[0]]) for rows, _ in found)
    for (rows, length), last in zip(found[1:], order):
        text = texts[rows[0]]
        assert last < text[:length] <= text and text[: length - 1] <= last
