"""Lines that repeat an earlier line of the corpus, exactly or but for a few edits.

Equal lines are grouped by hash. Lines that differ by up to k inserted, deleted or
changed characters are found by segments: of a line cut into k + 1, at least one
occurs unchanged in the other, shifted by no more than the edits around it. Lines that share a
segment form a bucket and are compared there, crowded buckets in blocks over many
tasks, so no pair is ever a row. Everything here is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.config import broadcast_allowed
from paddock.llm.common import stored, table

# Lines of a bucket that are compared at once.
BLOCK = 128
PLACE = ["doc", "no"]


def text_lines(docs: DataFrame, id: str, text: str) -> DataFrame:
    """``(doc, no, line, hash, check)`` per line that is not empty, without white space at its ends."""
    lines = docs.where(F.col(id).isNotNull()).select(F.col(id).alias("doc"), F.posexplode(F.split(text, "\n")).alias("no", "line"))
    lines = lines.withColumn("line", F.trim("line")).where("line <> ''")
    return lines.withColumns({"hash": F.xxhash64("line"), "check": F.hash("line")})


def _probes(edits: int) -> list[tuple[int, int, int]]:
    """``(segment, longer, shift)``: where a line is cut to meet a line that is ``longer`` characters shorter.

    Edits before a segment shift it, and so do those after it, seen from the
    line's end. One that is shifted further than its number from either end
    leaves another segment that matches. The line's own segments come with 0 and 0.
    """
    return [(i, longer, shift) for longer in range(edits + 1) for i in range(edits + 1)
            for shift in range(max(-i, longer - edits + i), min(i, longer + edits - i) + 1)]


def _buckets(lines: DataFrame, edits: int, same_digits: bool) -> DataFrame:
    """``(doc, no, bucket, own)`` for every segment of a line (``own``) and every part of it that may be another line's segment.

    With ``same_digits``, only lines with the same digits in the same order share buckets.
    """
    digits = F.regexp_replace("line", r"\D+", "") if same_digits else F.lit("")
    probes = F.array(*(F.struct(*(F.lit(x).alias(n) for x, n in zip(p, ("i", "longer", "shift")))) for p in _probes(edits)))
    cut = lines.select(*PLACE, "line", F.length("line").alias("n"), digits.alias("digits"))
    cut = cut.select("*", F.explode(probes).alias("p")).select(*PLACE, "line", "n", "digits", "p.*")
    size = F.col("n") - F.col("longer")
    start, end = (F.floor((F.col("i") + k) * size / (edits + 1)).cast("int") for k in (0, 1))
    part = F.substring("line", start + F.col("shift") + 1, end - start)
    return cut.select(*PLACE, F.xxhash64(size, "i", part, *(["digits"] if same_digits else [])).alias("bucket"), ((F.col("longer") == 0) & (F.col("shift") == 0)).alias("own"))


def _near_lines(lines: DataFrame, edits: int, chars_per_edit: int, same_digits: bool) -> DataFrame:
    """``(doc, no, near)``: for distinct lines, the place of the first earlier line within ``edits``, and its distance."""
    rows = _buckets(lines, edits, same_digits)
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size"), F.max("own").alias("owned"))
    shared = stored(sizes.where("size > 1 and owned").select("bucket", "size"), "shared-segments")
    small = broadcast_allowed(shared, shared.count())
    met = stored(rows.join(F.broadcast(shared) if small else shared, "bucket"), "bucket-lines")

    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    met = met.withColumn("block", F.pmod(F.xxhash64(*PLACE), blocks).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    small = broadcast_allowed(met, met.count())
    held = lines.select(*PLACE, "line").join(F.broadcast(met) if small else met, PLACE)
    groups = held.groupBy("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).agg(
        F.sort_array(F.collect_list(F.struct(F.struct(*PLACE).alias("place"), "own", "block", "line"))).alias("held"))

    def first_near(late):
        def step(found, early):
            # Lines of one block are compared where the block meets itself.
            apart = (F.col("i") == F.col("j")) | (early["block"] != late["block"])
            distance = F.levenshtein(early["line"], late["line"], edits)
            near = (early["place"] < late["place"]) & apart & (early["own"] | late["own"]) & (distance >= 0)
            if chars_per_edit:
                near = near & (distance * chars_per_edit <= F.least(F.length(early["line"]), F.length(late["line"])))
            return F.when(found.isNotNull(), found).when(near, F.struct(early["place"].alias("place"), distance.alias("edits")))

        nothing = F.lit(None).cast(f"struct<place:{place},edits:int>")
        return F.struct(late["place"].alias("late"), F.aggregate("held", nothing, step).alias("near"))

    place = groups.select(F.col("held")[0]["place"]).schema[0].dataType.simpleString()
    found = groups.select(F.explode(F.transform("held", first_near)).alias("f")).select("f.*").where("near is not null")
    return found.groupBy("late").agg(F.min("near").alias("near")).select("late.*", "near")


def repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", min_chars: int = 20,
                   edits: int = 3, chars_per_edit: int = 0, same_digits: bool = False) -> DataFrame:
    """``(id, line_no, kept_id, kept_line_no, edits)`` for every line that repeats an earlier one.

    Earlier means a smaller id, or an earlier line of the same document. ``edits`` is
    0 for an equal line - the first such is named. Otherwise the first line that
    differs by at most the given ``edits`` is named, with the characters inserted, deleted or changed; white
    space at line ends does not count. A line may be named that itself repeats a
    still earlier one. Lines are numbered from 0.

    ``chars_per_edit`` allows one edit for so many characters of the shorter line, up to ``edits``. With
    ``same_digits``, lines that differ in their digits - rows of a table, numbered headings - aren't repeats.

    Lines under ``min_chars`` characters are only compared for equality, as an
    edit can make another word of them. Empty lines, null texts and null ids are never reported. Rows that repeat an id are read as one document.
    """
    lines = text_lines(docs, id, text)
    distinct = stored(lines.groupBy("hash", "check").agg(F.min(F.struct(*PLACE)).alias("place"), F.any_value("line").alias("line"))
                      .select("hash", "check", "place.*", "line"), "distinct-lines")
    near = _near_lines(distinct.where(F.length("line") >= min_chars), edits, chars_per_edit, same_digits)
    classes = distinct.drop("line").join(near, PLACE, "left").select(
        "hash", "check", F.struct(*PLACE).alias("first"), "near")
    found = lines.select(*PLACE, "hash", "check").join(classes, ["hash", "check"])
    copied = F.struct(*PLACE) != F.col("first")
    kept = F.when(copied, F.col("first")).otherwise(F.col("near.place"))
    return found.where(copied | F.col("near").isNotNull()).select(
        F.col("doc").alias(id), F.col("no").alias("line_no"), kept["doc"].alias("kept_id"), kept["no"].alias("kept_line_no"),
        F.when(copied, 0).otherwise(F.col("near.edits")).alias("edits"))


def without_lines(docs: DataFrame, repeated: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the lines named by ``repeated`` (columns ``id`` and ``line_no``) taken out of their texts."""
    gone = repeated.groupBy(F.col(id).alias("_doc")).agg(F.collect_set("line_no").alias("_gone"))
    left = F.filter(F.split(text, "\n"), lambda line, no: ~F.array_contains("_gone", no))
    joined = docs.join(gone, F.col(id) == F.col("_doc"), "left")
    return joined.withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(left, "\n"))).drop("_doc", "_gone")


def document_line_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the documents that repeats an earlier one."""
    return repeated_lines(table(spark, root, "documents"))
