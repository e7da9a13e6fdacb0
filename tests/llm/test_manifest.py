"""The dataset manifest against trees built in plain Python. All records are made up."""

import random
import zlib
from hashlib import sha256

import numpy as np
import pytest
from paddock.llm.manifest import build_manifest, document_manifest, folded, missing_nodes, prove
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, tree int"


def _h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _record(r, text):
    values = [r[0], r[3], r[2], r[4], text]
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _paths(nodes):
    """The root of a list of digests and, per digest, the siblings of each level as (before, after)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i - i % 3
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1 : first + 3])))
        nodes, at = [_h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], paths


def _expected(rows):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for s in sources:
        own = sorted((r for r in rows if r[3] == s), key=lambda r: (r[0] is not None, r[0] or 0, _record(r, r[1])))
        trees.append((own, *_paths([_record(r, r[1]) for r in own])))
    root, tops = _paths([t[1] for t in trees])
    out = []
    for (own, subroot, paths), top in zip(trees, tops):
        for r, path in zip(own, paths):
            text = r[1]
            if r[0] is not None and text is not None and zlib.crc32(str(r[0]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            digest = _record(r, text)
            for before, after in path + top:
                digest = _h(before, digest, after)
            out.append((r[0], _record(r, r[1]), subroot, root, _h(*[x for s in path + top for x in s]), digest, digest == root))
    return out


def _rows(n):
    rng = random.Random(n)
    pick = lambda: "hot" if rng.random() < 0.8 else rng.choice([None, "", "é", "z", "~", "\U0001f600", "single" + str(rng.randrange(9))])
    rows = [(i * 7 % n, rng.choice(["a\nb", "x" * 5000, "", None, f"é{i}"]), rng.choice([None, "en"]), pick(), rng.choice([None, i]), "x", 1) for i in range(n)]
    return rows


@pytest.mark.parametrize("n", [1, 2, 4, 3500])
def test_manifest_equals_plain_trees(spark, scratch, n):
    rows = _rows(n)
    if n > 4:
        rows += [rows[0], rows[0], (None, None, None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    got = document_manifest(spark, scratch)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    order = lambda r: (r[0] is not None, *map(str, r))
    assert sorted(map(tuple, got.collect()), key=order) == sorted(_expected(rows), key=order)


def test_empty_table_gives_no_rows(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert document_manifest(spark, scratch).count() == 0


def test_some_leaves_are_proved_with_fetched_neighbours(spark):
    rows = [(i, "a" if i < 2600 else f"s{i % 5}", _h(str(i))) for i in range(2800)]
    manifest = build_manifest(spark.createDataFrame(rows, "id long, source string, leaf string"))
    proofs = prove(manifest, manifest.leaves.where("id % 97 = 3")).select("id", folded(F.col("leaf")).alias("root"), folded(F.lit("0")).alias("wrong")).collect()
    assert sorted(r.id for r in proofs) == [i for i in range(2800) if i % 97 == 3]
    assert {r.root for r in proofs} == {manifest.root} and manifest.root not in {r.wrong for r in proofs}


def test_only_underivable_nodes_are_missing():
    assert list(missing_nodes(np.arange(10), 10)) == []
    assert list(missing_nodes(np.array([0, 1, 2, 3]), 10)) == [(0, 4), (0, 5), (1, 2), (2, 1)]
    assert list(missing_nodes(np.array([9]), 10)) == [(2, 0)]
