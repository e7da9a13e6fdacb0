"""Vector search, chat format, packing and archive audit. All chats and records are made up."""

import random
from hashlib import sha256

from paddock.llm.chat import PART_TYPE, chat_digests, format_chats, learnt_text, parse_chat
from paddock.llm.fixity import audit
from paddock.llm.nearest import _score_bounds, fixed_point, top_k
from paddock.llm.packing import pack_documents, packed_documents
from pyspark.sql import functions as F


def test_top_k_equals_full_search(spark):
    rng = random.Random(6)
    vectors = [[rng.gauss(0, 0.3) for _ in range(8)] for _ in range(300)]
    vectors += [vectors[0]] * 40 + [None, [None] * 8, [float("nan")] * 8, [1e30] * 8, [], [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    whole = table.select("vec_id", fixed_point(F.col("embedding")).alias("vector"), "score")
    clean = {r.vec_id: r.vector for r in whole.collect() if r.vector and None not in r.vector}
    expected = []
    for q in [i for i in clean if i % 10 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(clean[q], v)), i) for i, v in clean.items() if i != q and len(v) == len(clean[q]))
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, top_k(whole, F.col("vec_id") % 10 == 0).collect())) == sorted(expected)
    assert top_k(whole.where("false"), F.lit(True)).count() == 0


def test_chat_round_trip(spark):
    said = [r"\### <|end|> ok", "a\\<|says|>\n$1", None, "", "é<", "|x"]
    rows = [(1, i, "assistant" if i % 2 else "user", t, 0) for i, t in enumerate(said)] + [(None, None, None, None, 0), (2, 1, "<|turn|>", "x", 0)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    part = F.array(F.struct(F.lit("text").alias("kind"), F.col("text"), F.lit(None).cast("string").alias("uri"), F.lit(1).alias("units")))
    done = format_chats(chats.withColumn("parts", part.cast(PART_TYPE)))
    back = {r.conv_id: r for r in done.select("conv_id", parse_chat(F.col("formatted")).alias("turns"),
                                              learnt_text(F.col("formatted"), F.col("loss_spans")).alias("learnt")).collect()}
    assert [(t.role, t.text) for t in back[1].turns] == [(r[2], r[3] or "") for r in rows[:6]]
    assert back[1].learnt == "".join(t or "" for t in said[1::2])
    assert [(t.role, t.text) for t in back[2].turns] == [("<|turn|>", "x")]
    assert chat_digests(chats).count() == 3 and chat_digests(chats.where("false")).count() == 0


def test_no_parts_can_form_a_marker(spark):
    rng = random.Random(11)
    piece = lambda: "".join(rng.choices(["<", "|", "\\", ">", "<|", "|>", "<|end|>", "<|says|>", "<|turn|>", "end", "\n", "$1"], k=rng.randrange(5)))
    rows, expected = [], {}
    for conv in range(60):
        turns = []
        for turn in range(3):
            role, texts = piece(), [piece() for _ in range(3)]
            rows.append((conv, turn, role, [("text", t, None, None) for t in texts]))
            turns.append((role, "".join(texts)))
        expected[conv] = turns
    rows.append((99, 0, "user", [("text", "a <", None, None), ("end|>x", None, "u", None), ("text", "|end|> b", None, None)]))
    done = format_chats(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {PART_TYPE}"))
    back = {r.conv_id: r.turns for r in done.select("conv_id", parse_chat(F.col("formatted")).alias("turns")).collect()}
    assert len(back.pop(99)) == 1 and {c: [(t.role, t.text) for t in turns] for c, turns in back.items()} == expected


def test_digests_equal_those_of_the_texts(spark):
    rows = [(1, 0, "user", "a|b"), (1, 1, "assistant", "\\é\U0001f600"), (1, 2, "assistant", None), (1, 3, "assistant", "<|end|>")]
    row = chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    digest = lambda text: sha256(text.encode()).hexdigest()
    learnt = "".join(r[3] or "" for r in rows[1:])
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (4, len(learnt), digest(learnt))
    assert row.turns_sha256 == digest("".join(f"{r[2]}\n{r[3] or ''}\n" for r in rows))


def test_attachments_become_numbered_placeholders(spark):
    parts = [("text", "see", None, None), ("image", None, "a.png", 2), ("text", "and", None, None), ("audio", None, "b.wav", None), ("odd", None, "c", 9)]
    row = format_chats(spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {PART_TYPE}")).first()
    assert row.formatted == "<|turn|>user<|says|>see<|image:1|>and<|audio:2|><|odd:3|><|end|>"
    assert [(a.number, a.kind, a.uri, a.tokens) for a in row.attachments] == [(1, "image", "a.png", 512), (2, "audio", "b.wav", 25), (3, "odd", "c", 0)]
    assert row.expanded_tokens == 537 and row.loss_spans == []


def test_packing_keeps_every_word_and_copies_apart(spark):
    rng = random.Random(7)
    sizes = [rng.choice([0, 1, 5, 30, 99, 100, 101, 350]) for _ in range(500)]
    rows = [(i, n, "hot" if i % 3 else f"s{i % 7}", i % 20 if i % 4 == 0 else None, 0) for i, n in enumerate(sizes)]
    docs = spark.createDataFrame(rows + [(900, None, None, None, 0)], "doc_id long, size int, source string, copy int, start int")
    packed = pack_documents(docs, F.col("size"), F.col("source"), F.col("copy"), capacity=100).collect()
    words, bins = [0] * 500, {}
    for p in packed:
        words[p.doc_id] += p.length
        bins.setdefault(p.bin_id, []).append(p)
    assert words == sizes
    for held in bins.values():
        assert sum(p.length for p in held) <= 100
        copies = [rows[p.doc_id][3] for p in held if rows[p.doc_id][3] is not None]
        assert len(copies) == len(set(copies))
    assert pack_documents(docs.where("false"), F.col("size"), F.col("source"), F.col("copy")).count() == 0


def test_packing_keeps_near_copies_apart(spark, scratch):
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words), " ".join([*words[:-1], "other"]), "-- --", "-- --", " ".join(reversed(words))]
    docs = spark.createDataFrame([(i, t, f"s{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    held = {r.doc_id: r.bin_id for r in packed_documents(spark, scratch).collect()}
    assert len(held) == 5 and len(set(held.values())) == 2
    assert held[0] != held[1] and held[2] != held[3]


def test_audit_finds_every_damaged_record(spark):
    rows = [("a" if i < 700 else "b", i * 5000, bytes([i % 256]) * 9) for i in range(1000)] + [("c", 0, None), (None, 0, b"x")]
    table = lambda x: spark.createDataFrame(x, "archive string, offset long, content binary")
    changed = [r for i, r in enumerate(rows) if i != 40]
    changed[500] = (*changed[500][:2], b"other")
    changed.append(("b", 10**9, b"new"))
    found = {(r.archive, r.offset, r.state) for r in audit(table(rows), table(changed)).collect()}
    assert found == {("a", 200_000, "missing"), ("a", 501 * 5000, "altered"), ("b", 10**9, "extra")}
    assert audit(table(rows), table(rows + rows[:3])).count() == 0
    assert audit(table(rows[:2]), table([])).count() == 2


def test_search_sends_no_copies_of_vectors_through_the_driver(spark):
    # Small as the tables are, each group of queries meets each block, so a copied side must not be broadcast.
    exact = spark.range(3000).select(F.col("id").alias("rep"), F.array("id", 7 - F.col("id")).alias("vector"))
    queries = exact.where("rep % 2 = 0").select(F.col("rep").alias("id"), "vector")
    bounds = _score_bounds(exact, queries, 1500, 6)
    assert bounds.select("query_id").distinct().count() == 1500
    assert "Broadcast" not in bounds._jdf.queryExecution().executedPlan().toString()
