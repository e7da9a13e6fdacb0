"""Ratings, typed loading, places and name keys compared with plain Python. All teams and results are made up."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from paddock.functions.names import name_key
from paddock.operators import common, placed, values_below
from paddock.operators.typed import typed_rows
from paddock.plans import results


def _dense_ratings(rows):
    """The same least squares, solved as one dense system of all teams and seasons."""
    rows = [r for r in rows if r[0] is not None and r[3] is not None]
    names, seasons = sorted({r[0] for r in rows}), sorted({r[1:3] for r in rows}, key=str)
    table = np.zeros((len(rows) + len(names), len(names) + len(seasons)))
    x = np.array([r[3] for r in rows] + [0.0] * len(names))
    for i, r in enumerate(rows):
        table[i, names.index(r[0])] = table[i, len(names) + seasons.index(r[1:3])] = 1
    table[len(rows) :, : len(names)] = np.eye(len(names))
    fitted = np.linalg.lstsq(table, x, rcond=None)[0]
    return {t: fitted[i] + x[: len(rows)].mean() for i, t in enumerate(names)}


def _season_results():
    rng = random.Random(4)
    rows = []
    for i in range(900):
        group = rng.randrange(3)  # teams of different groups never meet
        team = f"team {group}-{int(rng.random() ** 2 * 20)}"
        rows.append((team, rng.choice([f"c{group}", f"d{group}"]), rng.randrange(2011, 2019), rng.gauss(500 + 100 * group, 80)))
    return rows + [("always", "c0", 2011, 900.0)] * 300 + [(None, "c0", 2011, 5.0), ("no result", "c0", 2011, None), ("one", None, None, 10.0)]


def test_every_row_is_typed_or_quarantined(spark):
    rows = [
        ("1", "57H", "ochschule X", "3.5", "Withdrawn"), ("1", "57", "Hochschule X", "3.5", "Withdrawn"), ("1", "57", "Hochschule X", "3.5", "Withdrawn"),
        ("2", "8É", None, "1", "9"), ("2 ", "8", "a", "1", "9"), (None, None, None, None, None), ("3", "9", "b", "x", "1e2"),
        ("3", "9", "b", "-.5", "1e2"), ("1234567890123456789", "9", "b", "1", "1"), ("4", "9", "b", "1", "DNF"), ("4", "9HH", "b", "1", "PRES ONLY"),
    ]
    df = spark.createDataFrame(rows, "Place string, CarNum string, Team string, CostScore string, TotalScore string")
    split = typed_rows(df, ["Place", "CarNum"], ["CostScore"], "TotalScore")
    order = lambda found: sorted(map(tuple, found.collect()), key=str)
    assert split.typed.dtypes == [("Place", "bigint"), ("CarNum", "bigint"), ("Team", "string"), ("CostScore", "double"), ("TotalScore", "double"), ("status", "string")]
    assert order(split.typed) == sorted([(1, 57, "Hochschule X", 3.5, None, "withdrawn"), (None,) * 6, (3, 9, "b", -0.5, 100.0, None)], key=str)
    assert order(split.quarantined) == sorted([rows[3], rows[4], rows[6], rows[8], rows[9], rows[10]], key=str)


def test_typed_load_writes_both_tables(spark, odd, scratch):
    stored = spark.read.parquet(f"{odd}/overall.parquet")
    stored.unionByName(stored.limit(1).withColumns({"CarNum": F.lit("7X?"), "TotalScore": F.lit("12")})).write.parquet(f"{scratch}/overall.parquet")
    returned = results.standings_typed_load(spark, scratch, f"{scratch}/out")
    typed, aside = spark.read.parquet(f"{scratch}/out/standings"), spark.read.parquet(f"{scratch}/out/quarantine")
    assert sorted(map(str, typed.select(returned.columns).collect())) == sorted(map(str, returned.collect()))
    assert [(r.CarNum, r.TotalScore) for r in aside.collect()] == [("7X?", "12")]


def test_places_have_gaps_after_ties(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["big"] * 8 + ["small", None]), rng.choice([1.5, None, *[round(rng.random(), 2) for _ in range(9)]]), i) for i in range(4000)]
    df = spark.createDataFrame(rows, "field string, time double, row int")
    found = {r.row: (r.place, r.best) for r in placed(df, "time", ["field"], least="best").collect()}
    fields = defaultdict(list)
    for f, t, _ in rows:
        if t is not None:
            fields[f].append(t)
    assert found == {i: (None, None) if t is None else (1 + sum(x < t for x in fields[f]), min(fields[f])) for f, t, i in rows}
    assert placed(df.where("false"), "time", ["field"]).count() == 0
    # Points that are only looked up don't count.
    below = values_below(df.where("time is not null"), ["field"], "time", F.col("row") % 2 == 0, "below", "least").collect()
    counted = defaultdict(list)
    for f, t, i in rows:
        if t is not None and i % 2 == 0:
            counted[f].append(t)
    assert all((r.below, r.least) == (sum(x < r.time for x in counted[r.field]), min(counted[r.field])) for r in below)


@pytest.mark.parametrize("names", [
    ["The University of Évry", "univ of evry", "UNIV. OF ÉVRY", " the Univ-of Evry"],
    ["Institute of Technology, Łódź", "Inst of Tech Łodz"],
    ["Theodor Institute", "theodor inst"],
])
def test_spellings_share_a_key(spark, names):
    keys = [r.k for r in spark.createDataFrame([(n,) for n in names], "name string").select(name_key(F.col("name")).alias("k")).collect()]
    assert len(set(keys)) == 1 and keys[0]


def test_different_names_keep_their_keys(spark):
    names = ["Universityville", "Univille", "The", "Univ of A", "Univ of B", "東京大学", "京都大学"]
    rows = spark.createDataFrame([(n,) for n in [*names, "", "--", None]], "name string").select("name", name_key(F.col("name")).alias("k")).collect()
    keys = {r.name: r.k for r in rows}
    assert len({keys[n] for n in names}) == len(names) and keys[""] is keys["--"] is keys[None] is keys["The"] is None


def test_scores_at_the_edge_of_the_tolerance(spark, odd, scratch):
    tables = {t for t, _ in results.SCORE_SOURCES.values()}
    text = lambda cols: ", ".join(f"{c} string" for c in cols) + ", year long, competition string"
    write = lambda rows, cols, t: spark.createDataFrame(rows, text(cols)).write.parquet(f"{scratch}/{t}.parquet")
    write([("near", "10.0", 2011, "c"), ("edge", "10.0", 2011, "c"), ("far", "10.0", 2011, "c"), ("two", "1", 2011, "c"), ("two", "20", 2011, "c"),
           ("lone", "5", 2011, "c"), (None, "5", 2011, "c"), ("near", "10.0", 2011, "c"), ("word", "DQ", 2011, "c")], ["Team", "CostScore"], "overall")
    for t in tables:
        score = "EnduranceScore" if t == "endurance" else "Score"
        rows = [("near", "10.05", 2011, "c"), ("edge", "10.052", 2011, "c"), ("far", "9", 2011, "c"), ("two", "19.95", 2011, "c"), ("other", "3", 2011, "c")]
        write(rows if t == "cost" else [], ["Team", score], t)
    assert [tuple(r) for r in results.score_reconciliation(spark, scratch).collect()] == [("c", 2011, "CostScore", 2, 2, 1, 1)]


def test_scores_of_seasons_of_any_size(spark, scratch, monkeypatch):
    # Made-up scores: a season of 60 rows and small ones, level and close scores, words, empty cells, rows without a team and repeated rows.
    rng = random.Random(6)
    sides = {"overall": list(results.SCORE_SOURCES)} | {table: [score] for table, score in results.SCORE_SOURCES.values()}
    for table, columns in sides.items():
        seasons = [("big", 2012)] * 60 + [("small", 2011), ("small", 2012)] * 6
        rows = [(rng.choice(["a", "b", "c", "d", None]), *[rng.choice([None, "DQ", "7", "7.04", "7.1", "7.2", "-0", "0"]) for _ in columns], y, c) for c, y in seasons]
        schema = ", ".join(f"{c} string" for c in ["Team", *columns]) + ", year long, competition string"
        spark.createDataFrame(rows + rows[::5], schema).write.parquet(f"{scratch}/{table}.parquet")
    found = results.score_reconciliation(spark, scratch)
    rows = sorted(map(tuple, found.collect()))
    assert len(rows) == 24 and all(any(r[i] for r in rows) for i in range(3, 7))
    # All seasons are small: their scores are shuffled once.
    plan = found._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 1
    for most in (300, 1):
        monkeypatch.setattr(common, "GROUP_ROWS", most)
        assert sorted(map(tuple, results.score_reconciliation(spark, scratch).collect())) == rows
