"""How quality filters act together: what each removes in every order of application.

Each document gets one bit per filter that it fails. Documents with the same bits
are counted together, and every order is worked out from these few counts.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import table
from paddock.llm.tries import mark_copies


def _steps(names: str) -> list[dict]:
    """Every order of the filters, step by step: the bit of the step's filter and those of the filters before it."""
    steps = []
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append({"filter_order": "".join(names[k] for k in order), "step": step, "own": 1 << i, "before": before})
            before |= 1 << i
    return steps


def audit_filters(failed: DataFrame, names: str) -> DataFrame:
    """The effect of each filter at each step of every order of the filters.

    ``failed`` has a row per document: ``part``, ``failed`` (bit i for the i-th letter of ``names``), and whether it
    is labelled ``good`` and ``toxic``. One row per part, order and step: documents ``kept`` after the step and
    ``removed`` in it; ``redundant``, removed before though this filter fails them too; ``unique_fails``, failing only
    this filter; ``good_lost`` and ``toxic_lost``, the labelled ones removed here; ``shapley``, what this filter
    removes summed over all orders. An empty table gives no rows; a null label counts as no.
    """
    count = lambda c: F.count_if(c).alias(c)
    counts = failed.groupBy("part", "failed").agg(F.count("*").alias("all"), count("good"), count("toxic"))
    # At most 2 ** len(names) counts a part.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "all", "good", "toxic")).alias("counts"))
    steps = F.from_json(F.lit(json.dumps(_steps(names))), "array<struct<filter_order: string, step: int, own: int, before: int>>")
    own, before = F.col("own"), F.col("before")

    def total(matches, value=lambda c: c["all"]) -> Column:
        return F.aggregate("counts", F.lit(0).cast("long"), lambda n, c: n + F.when(matches(c["failed"]), value(c)).otherwise(0).cast("long"))

    passed = lambda f: f.bitwiseAND(before) == 0
    fails = lambda f: f.bitwiseAND(own) != 0
    here = lambda f: passed(f) & fails(f)
    # Each filter that a document fails comes first among them in an equal share of the orders.
    in_orders = lambda c: c["all"] * (F.lit(factorial(len(names))) / F.bit_count(c["failed"]))
    return parts.select("part", "counts", F.inline(steps)).select(
        "part", "filter_order", "step", total(lambda f: passed(f) & ~fails(f)).alias("kept"), total(here).alias("removed"),
        total(lambda f: fails(f) & ~passed(f)).alias("redundant"), total(lambda f: f == own).alias("unique_fails"),
        total(here, lambda c: c["good"]).alias("good_lost"), total(here, lambda c: c["toxic"]).alias("toxic_lost"),
        total(fails, in_orders).alias("shapley"))


def failed_filters(docs: DataFrame, filters: list[Column], id: str = "doc_id") -> DataFrame:
    """``docs`` with ``failed`` instead of ``text``: bit i for the i-th of ``filters`` and the next bit for a copy
    of a text with a smaller id. A filter that gives null is passed."""
    bits = sum((F.when(f, F.lit(1 << i)).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    marked = mark_copies(docs.withColumn("failed", bits), id)
    return marked.withColumn("failed", F.col("failed") + F.when(F.col("copy"), F.lit(1 << len(filters))).otherwise(0)).drop("copy")


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """Five filters on all documents, by source: A too short, B repetitive, C many capitals, D markup signs, E exact copy.

    A null source is an empty one, as is a null text. Labels of an unknown document don't count.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = table(spark, root, "documents").select("doc_id", text.alias("text"), F.coalesce("source", F.lit("")).alias("part"))
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    docs = docs.withColumns({"words": F.size(words), "different": F.size(F.array_distinct(words))})
    filters = [
        F.col("words") < 200,
        100 * F.col("different") < 50 * F.col("words"),
        100 * F.regexp_count("text", F.lit("[A-Z]")) > 2 * F.length("text"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    failed = failed_filters(docs, filters).select("doc_id", "part", "failed")
    labels = table(spark, root, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_filters(failed.join(labels, "doc_id", "left"), "ABCDE")
