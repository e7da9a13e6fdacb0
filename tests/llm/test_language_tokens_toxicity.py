"""Text in these tests is made up."""

import os
import random
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from paddock.llm.language import identify_language, learn_languages
from paddock.llm.tokens import count_tokens, most_frequent
from paddock.llm.toxicity import document_toxicity, learn_toxicity, score_toxicity

SYLLABLES = {"xa": ["ka", "lo", "mi"], "xb": ["tre", "sch", "un"]}


def _sentence(rng, lang, words=30):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_language_of_unseen_and_odd_texts(spark):
    rng = random.Random(1)
    rows = [(i, _sentence(rng, lang), lang, "clash") for i, lang in enumerate(["xa", "xb"] * 40)]
    docs = spark.createDataFrame(rows + [(90, None, "xa", ""), (91, "kalo", None, "")], "doc_id long, text string, lang string, score string")
    model = learn_languages(docs)
    asked = [(1, "KALOMIKALO, milokamilo!"), (2, "schtreunsch"), (3, None), (4, ""), (5, "12 -- 3"), (5, "kalo " * 20_000)]
    found = identify_language(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()
    assert [r.lang_pred for r in found] == ["xa", "xb", "und", "und", "und", "xa"]
    assert all(0 <= r.score <= 1 for r in found)


def test_numerals_are_no_letters_and_copies_are_learnt(spark):
    rows = [(i, "der Fluss ist sehr breit" if i % 2 else "the river is very wide", "de" if i % 2 else "en") for i in range(6000)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["de", "en"]
    texts = ["12 ½ ²", "ⅷ", "the river", "breit½"]
    found = identify_language(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["und", "und", "en", "de"]



def test_no_labelled_text_knows_no_language(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = learn_languages(empty)
    one = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert identify_language(one, model).first().lang_pred == "und"
    assert identify_language(empty, model).count() == 0


def test_token_counts_equal_the_library(spark, sf001):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = [None, "", " \n\t", "it's I'LL <|endoftext|>a<|startoftext|>", "İstanbul ΟΔΟΣ é x y\x1cz", "a" * 5000,
           "don't\r\nstop\x0bnow", "12345 ６７", "́ x", "same", "same"]
    given = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(300).collect()]
    texts = list(enumerate(odd + given)) + [(9, "same")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, n int")
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, path, frequent=50).collect()}
    assert found == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in texts}


def test_most_frequent_rows_stay_within_the_bound(spark):
    rows = spark.createDataFrame([(n,) for n in [1] * 50 + [2] * 20 + [7] * 5 + [5000, 5001, 10**12]], "n long")
    for most, kept in ((100, 78), (77, 28), (27, 8), (2, 1), (0, 0)):
        assert most_frequent(rows, most).count() == kept


def test_toxicity_separates_unseen_texts(spark):
    # "vrok" stands for an insult.
    rng = random.Random(2)
    rows = []
    for i in range(900):
        words = _sentence(rng, rng.choice(["xa", "xb"]), rng.randint(5, 60)).split()
        if bad := i % 5 == 0:
            words[rng.randrange(len(words))] = "vrok"
        rows.append((i, " ".join(words), int(bad), "xa", 1.0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string, score double")
    net = learn_toxicity(docs.where("doc_id < 600"))
    odd = spark.createDataFrame([(-1, None, 0, "xa", 0.0), (-2, "", 0, "xa", 0.0)], docs.schema)
    found = {r.doc_id: r for r in score_toxicity(docs.where("doc_id >= 600").union(odd), net).collect()}
    right = np.mean([found[i].predicted == rows[i][2] for i in range(600, 900)])
    assert right > 0.97
    assert found[-1].score == found[-2].score and found[-1].predicted == 0
    assert score_toxicity(docs.where(F.lit(False)), net).count() == 0


def test_toxicity_thresholds_use_all_labels(spark, scratch, monkeypatch):
    # "vrok" stands for an insult; in one language it is also said without harm.
    rng = random.Random(3)
    rows = []
    for i in range(1600):
        lang, bad = ("xa", "xb")[i % 2], i % 10 < 2
        said = ["vrok"] * (bad or lang == "xb" and rng.random() < 0.2)
        rows.append((i, " ".join([_sentence(rng, lang, 20), *said]), int(bad), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string")
    # A column of the documents that is named like the label is not the label.
    docs.withColumn("toxic", F.lit("?")).write.parquet(f"{scratch}/documents.parquet")
    docs.select("doc_id", "toxic").write.parquet(f"{scratch}/labels.parquet")
    nets = []
    monkeypatch.setattr("paddock.llm.toxicity.score_toxicity", lambda docs, net: nets.append(net) or score_toxicity(docs, net))
    document_toxicity(spark, scratch, labelled_rows=300)
    # The 300 rows alone have too few toxic ones of either language for a threshold of its own.
    assert len(set(nets[0].thresholds)) == 2


def test_learning_holds_little_more_than_the_model(spark):
    # Made-up words: 100,000 different ones in one language.
    docs = spark.range(100).selectExpr("id doc_id", "'xx' lang", "concat_ws(' ', transform(sequence(1, 1000), i -> translate(hex(id * 1000 + i + 1000000), '0123456789', 'ghijklmnop'))) text")
    learn_languages(docs.limit(1))
    tracemalloc.start()
    model = learn_languages(docs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(model.words) == 100_000
    assert peak < 40_000_000
