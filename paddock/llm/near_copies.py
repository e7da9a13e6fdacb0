"""Near-duplicate documents by a chosen-path join on word shingles.

Texts with the same shingles are one class. Classes carry a MinHash sketch. At
each node of a random tree a class follows the sketch positions chosen there into
the child named by its value, so only classes that share sampled shingles stay
together. Small buckets are compared directly. In large ones, classes near the first
one are linked to it and leave, and the others are split again. The
tree is repeated with other choices until the target recall is reached.

What this finds only has to connect: candidates form loose clusters, and within
a cluster all pairs are compared exactly, in blocks, without listing them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.config import broadcast_allowed
from paddock.llm.common import HAS_WORD, flat_words, lower, mix, shingles, stored, table, text_slices
from paddock.llm.components import connected_groups

POSITIONS = 64
SHINGLE_WORDS = 5
# A bucket up to this size is compared directly.
SMALL_BUCKET = 500
DEEPEST = 5
# Levels after which few buckets are still large.
USUAL_DEPTH = 2
# Classes compared at once within a cluster.
BLOCK = 256
SKETCH = "id long, content binary, n int, sketch binary"


def _factors() -> tuple[np.ndarray, np.ndarray]:
    seeds = mix(np.arange(1, 2 * POSITIONS + 1))
    return (seeds[:POSITIONS] | np.uint64(1)).astype(np.uint32) | np.uint32(1), seeds[POSITIONS:].astype(np.uint32)


def _sketches(size: int):
    """Digest and MinHash sketch (16 bits a position) of each document's distinct shingles."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, plus = _factors()
        for batch in text_slices(batches):
            hashes, starts = shingles(*flat_words(batch.column("text")), size)
            full = np.flatnonzero(np.diff(starts))
            least = np.zeros((len(full), POSITIONS), np.uint16)
            if len(full):
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                for i in range(POSITIONS):
                    lows = np.minimum.reduceat(short * times[i] + plus[i], starts[full])
                    least[:, i] = (mix(lows) & np.uint64(0xFFFF)).astype(np.uint16)
            sets = [np.unique(hashes[starts[i] : starts[i + 1]]) for i in full]
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(full)),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([len(s) for s in sets], pa.int32()),
                pa.array([row.tobytes() for row in least], pa.binary()),
            ], names=["id", "content", "n", "sketch"])

    return sketch


def _descend(share: float):
    """Send each row to the children of its node: a position is followed with probability 1 / (share * POSITIONS)."""
    chosen = np.uint64(int(2**64 / (share * POSITIONS)))

    def step(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = mix(np.arange(1, POSITIONS + 1) * 7919)
        for frame in frames:
            for start in range(0, len(frame), 4096):
                part = frame.iloc[start : start + 4096]
                values = np.frombuffer(b"".join(part["sketch"]), np.uint16).reshape(-1, POSITIONS)
                doors = mix(part["node"].to_numpy(np.int64).astype(np.uint64)[:, None] ^ columns)
                row, position = np.nonzero(doors < chosen)
                child = mix(doors[row, position] + np.uint64(1) + values[row, position].astype(np.uint64))
                yield pd.DataFrame({"node": child.astype(np.int64), "id": part["id"].to_numpy()[row],
                                    "sketch": part["sketch"].to_numpy()[row]})

    return step


def _groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Groups of two rows or more from frames sorted by ``keys``; a group may span frames."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        changed = np.zeros(len(frame), bool)
        for key in keys:
            values = frame[key].to_numpy()
            changed[1:] |= values[1:] != values[:-1]
            changed[0] |= not held or held[-1][key].iloc[-1] != values[0]
        cuts = np.flatnonzero(changed)
        if not len(cuts):
            held.append(frame)
            continue
        if held:
            whole = pd.concat([*held, frame.iloc[: cuts[0]]])
            if len(whole) > 1:
                yield whole
        for i in np.flatnonzero(np.diff(cuts) > 1):
            yield frame.iloc[cuts[i] : cuts[i + 1]]
        held = [frame.iloc[cuts[-1] :]]
    if held and sum(map(len, held)) > 1:
        yield pd.concat(held)


def _sketch_rows(column: pa.BinaryArray) -> np.ndarray:
    """A column of sketches as one row of values each."""
    _, _, data = column.buffers()
    return np.frombuffer(data, np.uint16, len(column) * POSITIONS, column.offset * 2 * POSITIONS).reshape(-1, POSITIONS)


def _alike(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The share of positions at which sketches agree, row by row."""
    # Eight flags are added at once: each byte of a sum counts up to eight, and the product gathers them in the top byte.
    flags = (left == right).view(np.uint64).sum(axis=1, dtype=np.uint64)
    return ((flags * np.uint64(0x0101010101010101)) >> np.uint64(56)) / POSITIONS


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Nodes, ids and sketches of batches sorted by node, cut so that no bucket is split."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        part = [batch.column("node").to_numpy(), batch.column("id").to_numpy(), _sketch_rows(batch.column("sketch"))]
        last = int(np.searchsorted(part[0], part[0][-1]))
        if last or held and held[-1][0][-1] != part[0][-1]:
            yield [np.concatenate(c) for c in zip(*held, [c[:last] for c in part])]
            held = []
        held.append([c[last:] for c in part])
    if held:
        yield [np.concatenate(c) for c in zip(*held)]


def _compare_buckets(loose: float, tight: float):
    """Link the classes of a bucket whose sketches are alike.

    All buckets take a step at once: the first class left in each is compared with the others there. A class very close to
    it is linked and not compared again: as distances add up, whatever is near the one is loosely near the other.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, ids, sketches in _whole_buckets(batches):
            left, group = np.arange(len(ids)), np.arange(len(ids))
            while len(left):
                begins = np.flatnonzero(np.concatenate([[True], node[left[1:]] != node[left[:-1]]]))
                first = np.repeat(left[begins], np.diff(np.append(begins, len(left))))
                left, first = left[left != first], first[left != first]
                alike = _alike(sketches[left], sketches[first])
                near = alike >= loose
                # One link joins two groups; more would say nothing new.
                others, member = np.unique(group[left[near]], return_index=True)
                a, b = left[near][member], first[near][member]
                new = others != group[b]
                if new.any():
                    yield pa.RecordBatch.from_arrays([pa.array(ids[a[new]]), pa.array(ids[b[new]])], names=["a", "b"])
                    joined = np.arange(len(ids))
                    joined[others] = group[b]
                    group[left] = joined[group[left]]
                left = left[alike < tight]

    return compare


def _leave_pivots(near: float, close: float):
    """Compare each row with the pivot of its large bucket: ``linked`` if their sketches are alike by ``near``, and
    ``stays`` unless they are so by ``close``. Of rows that leave, one for each pivot is enough, however many buckets they share."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own, pivot = (np.frombuffer(b"".join(frame[c]), np.uint16).reshape(-1, POSITIONS) for c in ("sketch", "pivot_sketch"))
            alike = _alike(own, pivot)
            same = (frame["id"] == frame["pivot"]).to_numpy()
            out = frame[["node", "id", "sketch", "pivot"]].assign(linked=(alike >= near) & ~same, stays=(alike < close) | same)
            yield out[out["stays"] | ~out.duplicated(["id", "pivot", "linked", "stays"])]

    return compare


def _survival(levels: int) -> float:
    """The chance that a pair at the threshold is still together after so many levels: it takes one common path on average."""
    chance = 1.0
    for _ in range(levels):
        chance = 1 - math.exp(-chance)
    return chance


def _runs(recall: float, levels: int) -> int:
    return math.ceil(math.log(1 - recall) / math.log(1 - _survival(levels)))


def _candidates(classes: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Links ``(a, b)`` between classes that met in a bucket and have similar sketches.

    The runs are enough for a pair that meets within :data:`USUAL_DEPTH` levels. Classes whose buckets are still large then
    are run again among themselves, as often as a pair needs to get to the deepest level together.
    """
    usual, deep = _runs(recall, USUAL_DEPTH), _runs(recall, DEEPEST)
    links, crowded = _descend_all(classes, similarity, 1, usual)
    if crowded is not None:
        again = classes.join(stored(crowded.select("id").distinct(), "crowded-classes"), "id", "left_semi")
        links = links.unionAll(_descend_all(again, similarity, usual + 1, deep)[0])
    return links


def _descend_all(classes: DataFrame, similarity: float, first_run: int, last_run: int) -> tuple[DataFrame, DataFrame | None]:
    """The links found in some runs, and the rows left in large buckets at :data:`USUAL_DEPTH`, if there are any."""
    step = _descend(similarity)
    fields = "node long, id long, sketch binary"
    runs = F.sequence(F.lit(first_run).cast("long"), F.lit(last_run).cast("long"))
    rows = classes.select(F.explode(runs).alias("node"), "id", "sketch")
    distance = 1 - similarity
    links, level, crowded = [], 0, None
    while True:
        rows = stored(rows.mapInPandas(step, fields), "paths")
        level += 1
        buckets = rows.groupBy("node").agg(F.count("*").alias("count"), F.min("id").alias("pivot"))
        sketches = classes.select(F.col("id").alias("pivot"), F.col("sketch").alias("pivot_sketch"))
        large = stored(buckets.where(F.col("count") > SMALL_BUCKET).join(sketches, "pivot").drop("count"), "large-buckets")
        last = level == DEEPEST or large.isEmpty()
        if not last and broadcast_allowed(large, large.count()):
            large = F.broadcast(large)
        small = rows if last else rows.join(large, "node", "left_anti")
        links.append(stored(small.repartition("node").sortWithinPartitions("node", "id").select("node", "id", "sketch").mapInArrow(
            _compare_buckets(1 - 2 * distance, 1 - distance / 2), "a long, b long").distinct(), "candidates"))
        if last:
            break
        # What is similar to a row near the pivot is at most twice as far from the pivot, so such rows can leave once
        # all that is so near is linked to the pivot. Sketches are off by up to a tenth.
        met = stored(rows.join(large, "node").select("node", "id", "sketch", "pivot", "pivot_sketch").mapInPandas(_leave_pivots(0.9 - 2 * distance, similarity),
                                                           f"{fields}, pivot long, linked boolean, stays boolean"), "near-pivots")
        links.append(met.where("linked").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct())
        rows = met.where("stays").select("node", "id", "sketch")
        crowded = rows if level == USUAL_DEPTH else crowded
    out = links[0]
    for more in links[1:]:
        out = out.unionAll(more)
    return out, crowded


def _incidence(sets: list[np.ndarray], names: np.ndarray) -> np.ndarray:
    """One row per set, one column per name, 1 where the set has it."""
    out = np.zeros((len(sets), len(names)), np.float32)
    for i, members in enumerate(sets):
        inside = members[(members >= names[0]) & (members <= names[-1])]
        at = np.searchsorted(names, inside)
        out[i, at[names[at] == inside]] = 1
    return out


def _roots(linked: np.ndarray) -> np.ndarray:
    """The first member of each row's connected group in a symmetric matrix of links."""
    roots = np.full(len(linked), -1)
    for start in range(len(linked)):
        edge = np.array([start]) if roots[start] < 0 else np.array([], int)
        while len(edge):
            roots[edge] = start
            edge = np.flatnonzero(linked[edge].any(axis=0) & (roots < 0))
    return roots


def _compare_blocks(similarity: float):
    """Compare two blocks of a cluster exactly: per class how many documents are linked to it, and the head of its group."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pair in _groups(frames, ["root", "i", "j"]):
            # A repeated row is one of the copies that its class counts.
            pair = pair.drop_duplicates("id")
            sets = [np.frombuffer(s, np.uint64) for s in pair["shingles"]]
            names, held = np.unique(np.concatenate(sets), return_counts=True)
            names = names[held > 1]
            both = np.zeros((len(sets), len(sets)), np.float32)
            for start in range(0, len(names), 8192):
                part = _incidence(sets, names[start : start + 8192])
                both += part @ part.T
            sizes = np.array([len(s) for s in sets], np.float32)
            linked = both >= similarity * (sizes[:, None] + sizes - both) - 1e-4
            np.fill_diagonal(linked, False)
            if pair["i"].iloc[0] != pair["j"].iloc[0]:
                # Pairs within a block are counted where the block meets itself.
                linked &= pair["block"].to_numpy()[:, None] != pair["block"].to_numpy()
            found = np.flatnonzero(linked.any(axis=1))
            ids = pair["id"].to_numpy()
            yield pd.DataFrame({"a": ids[found], "b": ids[_roots(linked)[found]],
                                "links": (linked @ pair["copies"].to_numpy(np.int64))[found]})

    return compare


def _shingle_sets(size: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, starts = shingles(*flat_words(batch.column("text")), size)
            sets = [np.unique(hashes[s:e]).tobytes() for s, e in zip(starts[:-1], starts[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("root", "id", "copies", "blocks")), pa.array(sets, pa.binary())],
                                             names=["root", "id", "copies", "blocks", "shingles"])

    return build


def _texts(docs: DataFrame, id: str, text: str) -> DataFrame:
    return docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")


def _classes(texts: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Every text's sketch, and one row per class of texts with the same shingles."""
    sketched = stored(texts.select("id", lower(F.col("text")).alias("text")).mapInArrow(_sketches(size), SKETCH), "sketches")
    return sketched, stored(sketched.groupBy("content").agg(F.min("id").alias("id"), F.count("*").alias("copies"),
                                                            F.first("sketch").alias("sketch")), "classes")


def similar_texts(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = 0.8, recall: float = 0.99,
                  size: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, group_id)`` for every document with a word: groups that hold all near copies, judged by sketches alone.

    Texts are read once and no pair is compared exactly, so a group may also hold texts that are somewhat less similar than
    ``similarity``. For keeping near copies apart that is enough; :func:`near_copies` tells exactly which texts are near copies.
    Nulls, ids and repeated rows are treated as there.
    """
    sketched, classes = _classes(_texts(docs, id, text), size)
    groups = connected_groups(_candidates(classes, similarity, recall))
    named = classes.select("content", "id").join(groups, "id", "left").select("content", F.coalesce("root", "id").alias("group_id"))
    return sketched.select(F.col("id").alias(id), "content").join(named, "content").drop("content")


def near_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = 0.8, recall: float = 0.99,
                size: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, class_id, n_copies, n_links)`` for every document with a word.

    Two documents are linked if their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``similarity``. ``class_id`` is the smallest id that a
    document is connected to by links, its own if there are none. ``n_links``
    counts all documents linked to it and ``n_copies`` those with the same shingles, itself included.

    Ids are longs. A text of fewer than ``size`` words is one shingle. Documents
    without a word or id are left out; repeated rows are copies of each other.
    ``recall`` is the least chance that the join meets a pair at the threshold.
    """
    texts = _texts(docs, id, text)
    sketched, classes = _classes(texts, size)
    clusters = connected_groups(_candidates(classes, similarity, recall))
    blocks = clusters.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = stored(clusters.join(blocks, "root").join(classes.select("id", "copies"), "id"), "cluster-members")
    few = broadcast_allowed(members, members.count())
    sets = (texts.join(F.broadcast(members) if few else members, "id")
            .select("root", "id", "copies", "blocks", lower(F.col("text")).alias("text"))
            .mapInArrow(_shingle_sets(size), "root long, id long, copies long, blocks int, shingles binary"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = (sets.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).withColumn("other", other)
             .select("root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "copies", "shingles"))
    compared = stored(pairs.repartition("root", "i", "j").sortWithinPartitions("root", "i", "j", "id")
                      .mapInPandas(_compare_blocks(similarity), "a long, b long, links long"), "compared")

    groups = connected_groups(compared.select("a", "b"))
    links = compared.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    described = classes.select("content", "id", "copies").join(groups, "id", "left").join(links, "id", "left").select(
        "content", F.coalesce("root", "id").alias("class_id"), F.col("copies").alias("n_copies"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketched.select(F.col("id").alias(id), "content").join(described, "content").drop("content")


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes and link counts of all documents; one without a word is a class of its own."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = near_copies(docs)
    wordless = docs.where(~F.coalesce("text", F.lit("")).rlike(HAS_WORD))
    return found.unionByName(wordless.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("n_copies"),
                                             F.lit(0).cast("long").alias("n_links")))
