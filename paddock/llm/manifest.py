"""A Merkle manifest of a dataset, with a proof for each document.

Every document is a leaf. The leaves of a source form a tree in the order of their
ids, and the roots of the sources form a tree above them. Proofs are made by
blocks of neighbouring leaves, as an octopus multiproof: a block works out which
nodes its proofs need and can't derive from the leaves it holds, fetches each
of them once, derives the nodes shared by its leaves, and reads every leaf's own
proof off the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.joining import join_small
from paddock.llm.common import stored, table
from paddock.llm.order import numbered

FANOUT = 3
# Leaves that one call works on: a whole subtree of so many levels.
BLOCK_LEVELS = 7
# The number of the tree whose leaves are the roots of the sources.
TOP = -1
NODE = "tree long, level int, index long, digest string"


class Manifest(NamedTuple):
    """``leaves``: the rows given, with ``tree, index, size``. ``nodes``: ``tree, level, index, digest`` above
    the leaves. ``sources``: the number of source trees. ``root``: the digest of all, null for an empty dataset."""

    leaves: DataFrame
    nodes: DataFrame
    sources: int
    root: str | None


def leaf_digest(*values: Column) -> Column:
    """The digest of a record: each value as its UTF-8 byte count, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def combined(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _grow(frame: pd.DataFrame) -> pd.DataFrame:
    """The nodes above one block of neighbouring nodes, up to the block's or the tree's root."""
    frame = frame.sort_values("index")
    tree, level, index, width = (int(frame[c].iloc[0]) for c in ("tree", "level", "index", "width"))
    digests, made = list(frame["digest"]), []
    for _ in range(BLOCK_LEVELS):
        if width == 1:
            break
        digests = [combined(digests[i : i + FANOUT]) for i in range(0, len(digests), FANOUT)]
        level, index, width = level + 1, index // FANOUT, -(-width // FANOUT)
        made += [(tree, level, index + i, width, d) for i, d in enumerate(digests)]
    return pd.DataFrame(made, columns=["tree", "level", "index", "width", "digest"])


def _trees(nodes: DataFrame) -> DataFrame:
    """Everything above the given bottom nodes ``(tree, level, index, width, digest)``; ``width`` is the number of
    nodes on the level. Each pass climbs ``BLOCK_LEVELS`` levels."""
    grown = []
    while nodes.where("width > 1").limit(1).count():
        block = F.floor(F.col("index") / FANOUT**BLOCK_LEVELS)
        above = nodes.where("width > 1").groupBy("tree", block.alias("block")).applyInPandas(_grow, "tree long, level int, index long, width long, digest string")
        grown.append(stored(above, "tree-nodes"))
        top = grown[-1].agg(F.max("level")).first()[0]
        nodes = grown[-1].where(F.col("level") == top)
    if not grown:
        return nodes.limit(0)
    whole = grown[0]
    for more in grown[1:]:
        whole = whole.unionByName(more)
    return whole


def build_manifest(leaves: DataFrame) -> Manifest:
    """The trees over ``leaves``, which have ``(source, id, leaf)`` and may have more columns.

    A null source is a source and comes first, as does a null id. Rows equal in source and id are
    ordered by their digest; repeated rows are leaves of their own. An empty table has no root.
    """
    placed = numbered(leaves, "source", ["id", "leaf"], "index", "size")
    sources = numbered(placed.where("index = 0").select("source", "size"), None, ["source"], "tree", "sources")
    sources = stored(sources, "sources")
    placed = stored(join_small(placed, sources.select("source", "tree"), ["source"]), "leaves")
    first = sources.first()
    if first is None:
        return Manifest(placed, stored(placed.sparkSession.createDataFrame([], NODE), "tree-nodes"), 0, None)
    bottom = placed.select("tree", F.lit(0).alias("level"), "index", F.col("size").alias("width"), F.col("leaf").alias("digest"))
    nodes = _trees(bottom)
    roots = bottom.where("width = 1").unionByName(nodes.where("width = 1"))
    roots = stored(roots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("index"),
                                F.lit(first["sources"]).cast("long").alias("width"), "digest"), "source-roots")
    top = roots.unionByName(_trees(roots))
    root = top.where("width = 1").first()["digest"]
    return Manifest(placed, nodes.unionByName(top).select("tree", "level", "index", "digest"), first["sources"], root)


def missing_nodes(held: np.ndarray, width: int) -> Iterator[tuple[int, int]]:
    """Level and index of the nodes that the proofs of the held leaves need and the held leaves don't give."""
    level = 0
    while width > 1:
        runs = np.unique(held // FANOUT)
        needed = (runs[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        for i in np.setdiff1d(needed[needed < width], held):
            yield level, int(i)
        held, width, level = runs, -(-width // FANOUT), level + 1


def _climb(held: dict[int, str], width: int, fetched: dict[tuple[int, int], str]) -> tuple[list[dict[int, tuple[str, str]]], str]:
    """Per level, the siblings before and after each derived node; and the tree's root."""
    steps, level = [], 0
    while width > 1:
        step, above = {}, {}
        for run in sorted({i // FANOUT for i in held}):
            nodes = range(run * FANOUT, min(width, (run + 1) * FANOUT))
            digests = [held.get(i) or fetched[level, i] for i in nodes]
            for k, i in enumerate(nodes):
                if i in held:
                    step[i] = "".join(digests[:k]), "".join(digests[k + 1 :])
            above[run] = combined(digests)
        steps.append(step)
        held, width, level = above, -(-width // FANOUT), level + 1
    return steps, held[0]


def prove(manifest: Manifest, chosen: DataFrame) -> DataFrame:
    """``chosen`` (any rows of ``manifest.leaves``) with ``subroot`` and the proofs ``before`` and ``after``.

    The two lists hold, from the leaf up through its source's tree to the root of all, the digests left and
    right of the path, joined; a level on which the path has no neighbours has two empty texts.
    :func:`folded` computes the root from them. No rows give no proofs.
    """
    sources = manifest.sources
    chosen = chosen.withColumn("block", F.floor(F.col("index") / FANOUT**BLOCK_LEVELS))

    def missing(frame: pd.DataFrame) -> pd.DataFrame:
        tree, block, size = (int(frame[c].iloc[0]) for c in ("tree", "block", "size"))
        wanted = [(tree, block, tree, *at) for at in missing_nodes(np.unique(frame["index"]), size)]
        wanted += [(tree, block, TOP, *at) for at in missing_nodes(np.array([tree]), sources)]
        return pd.DataFrame(wanted, columns=["tree", "block", "of", "level", "index"])

    wanted = stored(chosen.select("tree", "block", "index", "size").groupBy("tree", "block").applyInPandas(
        missing, "tree long, block long, of long, level int, index long"), "missing-nodes")
    leaves = manifest.leaves.select("tree", F.lit(0).alias("level"), "index", F.col("leaf").alias("digest"))
    at = ["of", "level", "index"]
    found = manifest.nodes.unionByName(leaves).withColumnRenamed("tree", "of").join(wanted.select(*at).distinct(), at, "left_semi")
    fetched = join_small(wanted, found, at, "inner")

    def expand(key: tuple, frame: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        tree = int(key[0])
        known = {TOP: {}, tree: {}}
        for of, level, index, digest in zip(nodes["of"], nodes["level"], nodes["index"], nodes["digest"]):
            known[of][level, index] = digest
        steps, subroot = _climb(dict(zip(frame["index"], frame["leaf"])), int(frame["size"].iloc[0]), known[tree])
        above, _ = _climb({tree: subroot}, sources, known[TOP])
        top = [next(iter(step.values())) for step in above]
        paths = [[step[i // FANOUT**k] for k, step in enumerate(steps)] + top for i in frame["index"]]
        return frame.assign(subroot=subroot, before=[[b for b, _ in p] for p in paths], after=[[a for _, a in p] for p in paths])

    schema = chosen.withColumns({"subroot": F.lit(""), "before": F.array(F.lit("")), "after": F.array(F.lit(""))}).schema
    return chosen.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInPandas(expand, schema).drop("block")


def folded(leaf: Column) -> Column:
    """The root that ``leaf`` gives with the siblings in ``before`` and ``after``."""
    return F.aggregate(F.arrays_zip("before", "after"), leaf, lambda d, s: F.sha2(F.concat(s["before"], d, s["after"]), 256))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every document's proof of belonging to the dataset, and whether a copy without line feeds still passes it.

    One row per document: ``doc_id``, its digest ``leaf``, its source's ``subroot``, the ``root`` of all,
    ``proof_sha256`` (all siblings from the leaf to the root, hashed), ``folded_root`` and ``verified``. Half of
    the documents, by the CRC of their id, are checked as if a copy had lost its line feeds: those that had any
    fail. A null id is never altered.
    """
    docs = table(spark, root, "documents")
    record = lambda text: leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    copy = F.when(altered, F.replace(F.col("text"), F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    manifest = build_manifest(docs.select(F.col("doc_id").alias("id"), "source", record(F.col("text")).alias("leaf"), record(copy).alias("copy")))
    siblings = F.array_join(F.flatten(F.transform(F.arrays_zip("before", "after"), lambda s: F.array(s["before"], s["after"]))), "")
    again = folded(F.col("copy"))
    return prove(manifest, manifest.leaves).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", F.lit(manifest.root).alias("root"), F.sha2(siblings, 256).alias("proof_sha256"),
        again.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
