"""Properties every season of the standings must satisfy, checked on the
sf0.01 tables: one operator at a time, as a user would call them."""

from collections import defaultdict

from pyspark.sql import functions as F

from paddock.operators import filter_rows, group_agg, group_count, join_view, normalize, ranked, year_delta
from paddock.plans.standings import most_active_teams
from paddock.sources import Source


def standings(spark, root, years=None, competitions=None):
    return Source(spark, root, years, competitions).view("overall_standings")


def test_zscores_sum_to_zero_per_year(spark, sf001):
    z = normalize(standings(spark, sf001), "TotalScore", "zscore", "year")
    sums = z.groupBy("year").agg(F.sum("TotalScore_zscore").alias("s")).collect()
    assert sums and all(abs(r["s"] or 0.0) < 1e-6 for r in sums)


def test_gap_is_zero_for_leader_and_never_negative(spark, sf001):
    g = normalize(standings(spark, sf001, years=[2024]), "TotalScore", "pct_gap", "year")
    stats = g.agg(F.min("TotalScore_pct_gap").alias("lo")).first()
    assert stats["lo"] == 0.0


def test_rank_starts_at_one_and_has_no_gaps(spark, sf001):
    r = ranked(standings(spark, sf001, years=[2024, 2025]), "TotalScore", "year")
    per_year = defaultdict(set)
    for row in r.where(F.col("TotalScore_rank").isNotNull()).select("year", "TotalScore_rank").collect():
        per_year[row["year"]].add(row["TotalScore_rank"])
    for ranks in per_year.values():
        assert ranks == set(range(1, max(ranks) + 1))


def test_filters_match_row_counts(spark, sf001):
    v = standings(spark, sf001, years=[2024, 2025])
    assert {r["year"] for r in filter_rows(v, years=[2025]).collect()} == {2025}
    assert filter_rows(v, events=["no_such_event"]).count() == 0
    team = most_active_teams(v, 1)[0]
    one = filter_rows(v, teams=[team], years=[2024]).collect()
    assert all(r["Team"] == team and r["year"] == 2024 for r in one)


def test_count_has_two_columns_and_one_row_per_year(spark, sf001):
    v = standings(spark, sf001, years=[2023, 2024, 2025])
    counts = group_count(v, ["year"])
    assert counts.columns == ["year", "count"] and counts.count() == 3
    assert group_agg(v, ["year"], "sum").count() == 3


def test_delta_first_row_null_and_single_team(spark, sf001):
    v = standings(spark, sf001)
    team = most_active_teams(v, 1)[0]
    rows = year_delta(v, "TotalScore", team).collect()
    assert rows[0]["TotalScore_delta"] is None
    assert {r["Team"] for r in rows} == {team}
    assert [r["year"] for r in rows] == sorted(r["year"] for r in rows)


def test_join_keeps_every_standings_row(spark, sf001):
    source = Source(spark, sf001, years=[2024, 2025])
    v = source.view("overall_standings")
    joined = join_view(v, source, "team_profile", "Team")
    assert {"TotalScore", "Country"} <= set(joined.columns)
    left_keys = v.select("Team", "year", "competition", "Place", "TotalScore").distinct().count()
    assert joined.select("Team", "year", "competition", "Place", "TotalScore").distinct().count() == left_keys
    assert joined.count() >= v.count()
