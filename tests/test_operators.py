import pytest

from paddock.operators import (
    filter_rows,
    group_agg,
    group_count,
    join_view,
    normalize,
    previous_row_delta,
    ranked,
    select_columns,
    sort_numeric,
    team_weakness,
    year_delta,
)
from paddock.sources import Source

# Invented standings rows, one competition, with the dirty cells the tables hold.
ROWS = [
    ("A", 2019, "50"),
    ("A", 2023, "100"),
    ("B", 2023, "20"),
    ("C", 2023, "20.0"),
    ("D", 2023, "2e1"),
    ("E", 2023, "withdrawn"),
    ("F", 2023, "106F"),
    ("A", 2024, "0"),
    ("B", 2024, "0"),
    ("A", 2025, "DNA"),
]
# Team, year -> zscore, pct_gap, rank, delta
EXPECTED = {
    ("A", 2019): (None, 0.0, 1, None),
    ("A", 2023): (1.5, 0.0, 2, 50.0),
    ("B", 2023): (-0.5, 0.8, 1, None),
    ("C", 2023): (-0.5, 0.8, 1, None),
    ("D", 2023): (-0.5, 0.8, 1, None),
    ("E", 2023): (None, None, None, None),
    ("F", 2023): (None, None, None, None),
    ("A", 2024): (None, None, 1, -100.0),
    ("B", 2024): (None, None, 1, -20.0),
    ("A", 2025): (None, None, None, None),
}


@pytest.fixture()
def small(spark):
    return spark.createDataFrame(
        [(t, y, v, "testcup") for t, y, v in ROWS], "Team string, year bigint, TotalScore string, competition string"
    )


def by_key(df, col):
    return {(r["Team"], r["year"]): r[col] for r in df.collect()}


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-9)


def test_zscore(small):
    got = by_key(normalize(small, "TotalScore", "zscore", "year"), "TotalScore_zscore")
    assert all(close(got[k], EXPECTED[k][0]) for k in EXPECTED), got


def test_pct_gap(small):
    got = by_key(normalize(small, "TotalScore", "pct_gap", "year"), "TotalScore_pct_gap")
    assert all(close(got[k], EXPECTED[k][1]) for k in EXPECTED), got


def test_dense_rank_ascending_nulls_unranked(small):
    out = ranked(small, "TotalScore", "year")
    assert dict(out.dtypes)["TotalScore_rank"] == "bigint"
    got = by_key(out, "TotalScore_rank")
    assert got == {k: v[2] for k, v in EXPECTED.items()}


def test_rank_within_event_means_competition(small):
    a = by_key(ranked(small, "TotalScore", "event"), "TotalScore_rank")
    b = by_key(ranked(small, "TotalScore", "competition"), "TotalScore_rank")
    assert a == b
    assert a[("A", 2023)] == 4  # 0, 20, 50, 100 pooled over years


def test_delta_against_previous_row(small):
    got = by_key(previous_row_delta(small, "TotalScore", "Team", ("year", "competition")), "TotalScore_delta")
    assert all(close(got[k], EXPECTED[k][3]) for k in EXPECTED), got


def test_year_delta_one_team_in_order(small):
    out = year_delta(small, "TotalScore", "A")
    rows = out.collect()
    assert [r["year"] for r in rows] == [2019, 2023, 2024, 2025]
    assert [r["TotalScore_delta"] for r in rows] == [None, 50.0, -100.0, None]
    assert out.columns == small.columns + ["TotalScore_delta"]


def test_delta_spans_range_partitions(spark):
    # Many rows of one team, so the team is split over several sorted ranges.
    rows = [("hot", 2000 + i // 4, f"c{i % 4}", str(i)) for i in range(400)]
    rows += [("cold", 2001, "c0", "5"), ("cold", 2002, "c0", "9")]
    df = spark.createDataFrame(rows, "Team string, year bigint, competition string, TotalScore string")
    out = previous_row_delta(df, "TotalScore").collect()
    hot = [r for r in out if r["Team"] == "hot"]
    assert [r["TotalScore"] for r in hot] == [str(i) for i in range(400)]
    assert hot[0]["TotalScore_delta"] is None
    assert all(r["TotalScore_delta"] == 1.0 for r in hot[1:])
    cold = [r["TotalScore_delta"] for r in out if r["Team"] == "cold"]
    assert cold == [None, 4.0]


def test_group_sums_and_means(small):
    sums = {r["year"]: r["TotalScore"] for r in group_agg(small, ["year"], "sum").collect()}
    assert sums == {2019: 50.0, 2023: 160.0, 2024: 0.0, 2025: 0.0}
    means = {r["year"]: r["TotalScore"] for r in group_agg(small, ["year"], "mean").collect()}
    assert means[2025] is None and means[2023] == 40.0
    out = group_agg(small, ["year"], "sum")
    assert out.columns == ["year", "Team", "TotalScore", "competition"]
    assert {r["Team"] for r in out.collect()} == {0.0}


def test_group_null_key_is_a_group(spark):
    df = spark.createDataFrame([(None, "1"), (None, "2"), ("x", "3")], "k string, v string")
    got = {r["k"]: r["count"] for r in group_count(df, ["k"]).collect()}
    assert got == {None: 2, "x": 1}
    assert group_agg(df, ["k", "v"], "max").count() == 3


def test_filters(small):
    assert filter_rows(small, teams=["A"]).count() == 4
    assert filter_rows(small, teams=[]).count() == 0
    assert filter_rows(small, years=[2023, 2024]).count() == 8
    assert filter_rows(small, events=["testcup"]).count() == 10
    assert filter_rows(small, events=["accel"]).count() == 0
    assert filter_rows(small, teams=["A"], years=[2024]).count() == 1
    with pytest.raises(ValueError):
        filter_rows(small)


def test_null_team_never_matches(spark):
    df = spark.createDataFrame([(None, 2020), ("A", 2020)], "Team string, year bigint")
    assert filter_rows(df, teams=["A"]).count() == 1


def test_select_and_missing_columns(small):
    assert select_columns(small, ["TotalScore", "Team"]).columns == ["TotalScore", "Team"]
    with pytest.raises(ValueError):
        select_columns(small, [])
    with pytest.raises(ValueError):
        select_columns(small, ["Nope"])
    dropped = small.select("Team", "TotalScore")
    with pytest.raises(ValueError):
        filter_rows(dropped, years=[2023])
    with pytest.raises(ValueError):
        normalize(dropped, "TotalScore", "zscore", "year")


def test_sort_numeric_nulls_last_both_ways(small):
    desc = [r["TotalScore"] for r in sort_numeric(small, "TotalScore", descending=True).collect()]
    assert desc[0] == "100" and desc[1] == "50"
    assert set(desc[-3:]) == {"withdrawn", "106F", "DNA"}
    asc = [r["TotalScore"] for r in sort_numeric(small, "TotalScore").collect()]
    assert asc[:2] == ["0", "0"] and set(asc[-3:]) == {"withdrawn", "106F", "DNA"}
    text = sort_numeric(small, "Team").collect()
    assert len(text) == 10


def test_join_view_multiplies_and_suffixes(spark):
    overall = spark.createDataFrame(
        [("1", "7", "A", "500", 2024, "cup"), ("2", "8", "B", "400", 2024, "cup"), ("3", "9", None, "1", 2024, "cup")],
        "Place string, CarNum string, Team string, TotalScore string, year bigint, competition string",
    )
    profile = spark.createDataFrame(
        [("7", "A", "US", 2023, "cup"), ("7", "A", "USA", 2024, "cup"), ("5", None, "DE", 2024, "cup")],
        "CarNum string, Team string, Country string, year bigint, competition string",
    )
    source = Source(spark, tables={"team_information": profile, "overall": overall})
    out = join_view(overall, source, "team_profile", "Team")
    assert out.columns[:6] == overall.columns
    assert out.columns[6:] == ["CarNum_right", "Country", "EngineCylinders", "Displacement_cc", "Weight_kg",
                               "Weight_lbs", "year_right", "competition_right"]
    rows = out.collect()
    assert len(rows) == 4
    assert sorted(r["Country"] for r in rows if r["Team"] == "A") == ["US", "USA"]
    assert [r["Country"] for r in rows if r["Team"] is None] == [None]


def test_views_fill_missing_columns_and_drop_season_columns(spark):
    overall = spark.createDataFrame(
        [("1", "7", "A", "500", 2024, "cup")],
        "Place string, CarNum string, Team string, TotalScore string, year bigint, competition string",
    )
    source = Source(spark, tables={"overall": overall}, years=[2024], competitions=["cup"])
    v = source.view("overall_standings")
    assert v.columns[-2:] == ["year", "competition"] and v.first()["CostScore"] is None
    dyn = source.view("dynamic_events")
    assert "year" not in dyn.columns and dyn.count() == 1
    assert Source(spark, tables={"overall": overall}, years=[]).view("static_events").count() == 0
    assert Source(spark, tables={"overall": overall}, competitions=["other"]).view("static_events").count() == 0


def test_team_weakness_picks_lowest_relative_event(spark):
    rows = []
    for year in (2023, 2024):
        rows.append(("A", year, "cup", "10", "70", "140", "90", "70", "120", "270", "90"))
        rows.append(("B", year, "cup", "90", "10", "20", "10", "10", "10", "10", "10"))
        rows.append(("C", year, "cup", "50", "40", "80", "50", "40", "60", "140", "50"))
    cols = ["CostScore", "PresentationScore", "DesignScore", "AccelerationScore", "SkidPadScore",
            "AutocrossScore", "EnduranceScore", "EfficiencyScore"]
    df = spark.createDataFrame(rows, ["Team", "year", "competition"] + cols)
    got = {r["Team"]: r for r in team_weakness(df).collect()}
    assert got["A"]["weakest_event"] == "CostScore"
    assert got["B"]["strongest_event"] == "CostScore"
    assert got["A"]["seasons"] == 2


def test_delta_over_many_copies_of_one_row(spark):
    # One row repeated many times, as a re-delivered page would produce.
    rows = [("copy", 2024, "c0", "7")] * 300 + [("copy", 2023, "c0", "5")]
    df = spark.createDataFrame(rows, "Team string, year bigint, competition string, TotalScore string")
    out = previous_row_delta(df, "TotalScore").collect()
    deltas = [r["TotalScore_delta"] for r in out]
    assert deltas[0] is None and deltas[1] == 2.0
    assert deltas[2:] == [0.0] * 299


def test_operators_on_empty_input(spark, sf001):
    from paddock.plans.standings import event_zscores, team_season_changes

    empty = Source(spark, sf001, years=[]).view("overall_standings")
    assert normalize(empty, "TotalScore", "zscore", "year").count() == 0
    assert normalize(empty, "TotalScore", "pct_gap", "competition").count() == 0
    assert ranked(empty, "TotalScore", "year").count() == 0
    assert previous_row_delta(empty, "TotalScore").count() == 0
    assert sort_numeric(empty, "TotalScore").count() == 0
    assert group_agg(empty, ["year"], "sum").count() == 0
    assert team_weakness(empty).count() == 0
    assert join_view(empty, Source(spark, sf001, years=[]), "team_profile", "Team").count() == 0
    assert year_delta(empty, "TotalScore", "Nobody").count() == 0
    assert team_season_changes(spark, sf001, team="No Such Team").count() == 0


def test_salted_join_equals_plain_join(spark):
    from collections import Counter

    from paddock.operators.join import hot_keys, salted_left_join

    # A hot team with many (partly identical) rows and several partners, cold
    # teams, a team without partners, and rows without a team.
    left_rows = [("hot", str(i % 7)) for i in range(600)] + [(f"t{i}", "1") for i in range(40)]
    left_rows += [(None, "x")] * 5 + [("lonely", "2")] * 3
    right_rows = [("hot", f"p{i}") for i in range(4)] + [(f"t{i}", "q") for i in range(0, 40, 2)]
    right_rows += [(None, "n")]
    left = spark.createDataFrame(left_rows, "Team string, v string")
    right = spark.createDataFrame(right_rows, "Team string, w string")
    assert [k for k, _ in hot_keys(left, ["Team"], 0.05)[0]] == [("hot",)]
    salted = salted_left_join(left, right, "Team", share=0.05)
    plain = left.join(right, on="Team", how="left")
    assert Counter(tuple(r[c] for c in plain.columns) for r in salted.collect()) == Counter(
        tuple(r) for r in plain.collect())
    assert salted.count() == 600 * 4 + 20 * 1 + 20 + 5 + 3
    # The other way round the hot team has many partners, on both sides at once too.
    for a, b in ((right, left), (left, left.withColumnRenamed("v", "w"))):
        b = b.toDF("Team", "other")
        expected = Counter(map(tuple, a.join(b, on="Team", how="left").collect()))
        assert Counter(map(tuple, salted_left_join(a, b, "Team", share=0.05).collect())) == expected


def test_rows_without_a_team_are_dealt_evenly(spark):
    from pyspark.sql import functions as F

    from paddock.operators.join import salted_left_join

    left = spark.range(8000).select(F.when(F.col("id") % 2 == 0, F.concat(F.lit("t"), F.col("id"))).alias("Team"), "id")
    right = left.where("Team is not null").select("Team", F.col("id").alias("other"))
    held = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in held}
    try:
        for k, v in held.items():
            spark.conf.set(k, v)
        tasks = salted_left_join(left, right, "Team").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in tasks) == 8000
    assert max(r["count"] for r in tasks) < 2 * 8000 / 8


@pytest.mark.parametrize("small", [True, False])
def test_a_null_season_is_ranked_alike_by_both_joins(spark, monkeypatch, small):
    import paddock.operators.rank as rank_module

    monkeypatch.setattr(rank_module, "broadcast_allowed", lambda df, rows: small)
    rows = [("5", None), ("7", None), ("5", 2020), ("x", 2020)]
    found = rank_module.ranked(spark.createDataFrame(rows, "score string, year long"), "score").collect()
    assert sorted(map(tuple, found), key=str) == sorted([("5", None, 1), ("7", None, 2), ("5", 2020, 1), ("x", 2020, None)], key=str)


def test_rank_without_broadcast_matches(spark, sf001, monkeypatch):
    from collections import Counter

    import paddock.operators.rank as rank_module

    v = Source(spark, sf001).view("overall_standings")
    expected = Counter(tuple(r) for r in ranked(v, "TotalScore", "year").collect())
    monkeypatch.setattr(rank_module, "broadcast_allowed", lambda df, rows: False)
    # A tiny share makes every frequent value of the season a salted key.
    import paddock.operators.join as join_module

    original = join_module.salted_left_join
    monkeypatch.setattr(join_module, "salted_left_join", lambda l, r, on, share=None: original(l, r, on, 0.001))
    got = Counter(tuple(r) for r in ranked(v, "TotalScore", "year").collect())
    assert got == expected
