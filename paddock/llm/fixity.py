"""Fixity audit of replicated web archives with Merkle trees.

Records of an archive file are hashed, hashes are combined over ordered offset
ranges, and those again over wider ranges up to one root per archive. Two
replicas are compared by their roots; only ranges whose hashes differ are
opened, down to the records that were changed, lost or added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import stored

RANGE_BYTES = 1 << 16
FANOUT = 16


def warc_record(url: Column, date: Column, payload: Column) -> Column:
    """The bytes of a WARC response record with the payload's digest in its header."""
    body = F.coalesce(payload, F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nWARC-Date: "), date, F.lit("\r\nWARC-Payload-Digest: sha256:"), F.sha2(body, 256),
        F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def _combined(digests: Column) -> Column:
    return F.sha2(F.concat_ws(",", digests).cast("binary"), 256)


def merkle_levels(records: DataFrame) -> list[DataFrame]:
    """Trees of all archives, level by level from the records to the roots.

    ``records`` has ``(archive, offset, content)``. Level 0 has ``(archive, node, offset, digest)``
    per record, where ``node`` is its range; higher levels have ``(archive, node, parent, digest)``.
    A range of ``RANGE_BYTES`` has at most as many records, so no group outgrows a task.
    """
    leaves = stored(
        records.where("archive is not null and offset is not null")
        .select("archive", "offset", F.sha2(F.coalesce(F.col("content"), F.lit("").cast("binary")), 256).alias("digest"))
        .distinct().withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)), "record-hashes")
    levels, child, order = [leaves], leaves, "offset"
    last = leaves.agg(F.max("node")).first()[0] or 0
    while True:
        level = child.groupBy("archive", F.col("node" if len(levels) == 1 else "parent").alias("node")).agg(
            F.array_sort(F.collect_list(F.struct(order, "digest"))).alias("parts"))
        parts = F.transform("parts", lambda p: F.concat(p[order].cast("string"), F.lit(":"), p["digest"]))
        child = stored(level.select("archive", "node", F.floor(F.col("node") / FANOUT).alias("parent"),
                                    _combined(parts).alias("digest")), "range-hashes")
        levels.append(child)
        order = "node"
        if last == 0:
            return levels
        last //= FANOUT


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """``(archive, offset, state, expected, found)`` for every record on which two replicas disagree.

    ``state`` is ``altered``, ``missing`` (from the replica) or ``extra``. Rows
    without an archive or offset are not part of a file and are left out; a null
    content is an empty one, and a repeated row counts once. If a replica holds
    several contents at one offset, each that the other lacks is reported. Equal
    or empty replicas give no rows.
    """
    left, right = merkle_levels(original), merkle_levels(replica)
    # Trees of different heights are compared from the lower root's level down.
    top = min(len(left), len(right)) - 1
    open_ranges = None
    for level in range(top, 0, -1):
        a, b = (x[level].select("archive", "node", "parent", "digest") for x in (left, right))
        if open_ranges is not None:
            a, b = (x.join(open_ranges, ["archive", "parent"], "left_semi") for x in (a, b))
        differing = a.join(b.withColumnRenamed("digest", "other").drop("parent"), ["archive", "node"], "full").where(
            ~F.col("digest").eqNullSafe(F.col("other")))
        open_ranges = stored(differing.select("archive", F.col("node").alias("parent")), "differing-ranges")
    inside = open_ranges.withColumnRenamed("parent", "node")
    a, b = (x[0].join(inside, ["archive", "node"], "left_semi").select("archive", "offset", "digest") for x in (left, right))
    lost, new = (x.join(y, ["archive", "offset", "digest"], "left_anti") for x, y in ((a, b), (b, a)))
    return lost.withColumnRenamed("digest", "expected").join(
        new.withColumnRenamed("digest", "found"), ["archive", "offset"], "full").select(
        "archive", "offset",
        F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("altered").alias("state"),
        "expected", "found")
