"""Token counts of documents without materialising token ids.

A pre-token is a run of characters between blanks. Each distinct one is counted
by the tokenizer once; documents only carry how often they hold it. The most
frequent pre-tokens - most of any text - are summed where a document is read,
the rest by a join.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.common import stored, table

def pre_tokens(text: str | None) -> Counter:
    """How often a text holds each run of characters between spaces, tabs and line ends."""
    found = Counter((text or "").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" "))
    found.pop("", None)
    return found


def piece_counts(docs: DataFrame, tokenizer_json: str, text: str = "text", held: int = 300_000) -> DataFrame:
    """``(token, n, pieces)`` per distinct pre-token: its frequency and the number of tokens it becomes."""

    def tally(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for frame in frames:
            for value in frame[text]:
                seen.update(pre_tokens(value))
                if len(seen) > held:
                    yield pd.DataFrame({"token": list(seen), "n": list(seen.values())})
                    seen = Counter()
        yield pd.DataFrame({"token": pd.Series(list(seen), dtype=object), "n": pd.Series(list(seen.values()), dtype="int64")})

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for frame in frames:
            frame["pieces"] = [len(x) for x in tokenizer.encode_batch(frame["token"].tolist(), add_special_tokens=False)]
            yield frame

    distinct = docs.select(text).mapInPandas(tally, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return distinct.mapInPandas(encode, "token string, n long, pieces long")


def most_frequent(pieces: DataFrame, most: int) -> DataFrame:
    """The rows of the highest frequencies ``n``, ``most`` at most; those of equal or almost equal frequency go in together."""
    level = F.when(F.col("n") < 1024, F.col("n")).otherwise(1024 + F.floor(8 * F.log2("n")))
    held, lowest = 0, None
    # Some 1,500 levels at most, whatever the number of rows.
    for row in sorted(pieces.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row["count"]
        if held > most:
            break
        lowest = row["level"]
    return pieces.where(level >= lowest if lowest is not None else F.lit(False))


def count_tokens(docs: DataFrame, tokenizer_path: str, id: str = "doc_id", text: str = "text",
                 frequent: int = 200_000) -> DataFrame:
    """``(id, n_bytes, n_tokens)`` for every document, as encoding its whole text would give.

    ``tokenizer_path`` is a ``tokenizers`` JSON file whose tokens never span or
    hold white space. Special tokens are not added; their strings inside a text
    count as the library counts them. A null text is empty: 0 bytes, 0 tokens.
    Rows repeating both id and text are returned once. ``frequent`` bounds the
    pre-tokens sent to every task.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    pieces = stored(piece_counts(docs, tokenizer_json, text), "token-pieces")
    head = most_frequent(pieces, frequent).select("token", "pieces").toPandas()
    known = docs.sparkSession.sparkContext.broadcast(dict(zip(head["token"], head["pieces"].tolist())))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size_of = known.value.get
        for frame in frames:
            rows = []
            for key, digest, value in zip(frame[id], frame["digest"], frame[text]):
                total = 0
                for token, n in pre_tokens(value).items():
                    size = size_of(token)
                    if size is None:
                        rows.append((key, digest, None, token, n))
                    else:
                        total += size * n
                rows.append((key, digest, len((value or "").encode()), None, total))
            yield pd.DataFrame(rows, columns=[id, "digest", "n_bytes", "token", "n"]).astype({"n_bytes": "Int64"})

    schema = T.StructType([T.StructField(id, docs.schema[id].dataType), *T._parse_datatype_string(
        "digest long, n_bytes long, token string, n long").fields])
    found = stored(docs.select(id, text, F.xxhash64(text).alias("digest")).mapInPandas(count, schema), "token-frequencies")
    rare = (found.where("token is not null").join(pieces.select("token", "pieces"), "token")
            .groupBy(id, "digest").agg(F.sum(F.col("n") * F.col("pieces")).alias("n"))
            .select(id, "digest", F.lit(None).cast("long").alias("n_bytes"), "n", F.lit(0).alias("copies")))
    whole = found.where("token is null").select(id, "digest", "n_bytes", "n", F.lit(1).alias("copies"))
    # A repeated row adds the same tokens again, so the sum is a multiple of the copies.
    return (whole.unionByName(rare).groupBy(id, "digest")
            .agg(F.max("n_bytes").alias("n_bytes"), (F.sum("n") / F.sum("copies")).cast("long").alias("n_tokens"))
            .drop("digest"))


def document_token_counts(spark: SparkSession, root: str, tokenizer: str = "word_bpe_49k.json", limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of ``limit`` tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer)
    counts = count_tokens(table(spark, root, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
