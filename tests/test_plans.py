"""The physical plans have the shape the library promises at scale."""

import pytest
from pyspark.sql import functions as F

from paddock.operators import join_view, normalize, ranked
from paddock.plans import documents, events, standings, views
from paddock.sources import Source, union_layouts


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "PythonUDF", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")

QUERY_JOBS = [
    standings.season_standings_zscore, standings.standings_for_seasons, standings.standings_with_profiles,
    standings.standings_zscore_by_competition, standings.standings_gap_to_leader,
    standings.standings_rank_by_year, standings.team_season_changes, standings.standings_by_total,
    standings.season_sums, standings.team_score_history, standings.event_zscores,
    standings.country_score_means, standings.weakest_events, events.accel_time_rank,
    events.season_lap_means, views.overall_standings_view, documents.page_flags, documents.endurance_lap_rows,
    documents.cleaned_page_cells, documents.ingest_outcomes,
]


@pytest.mark.parametrize("job", QUERY_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_query_plans(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_season_statistics_are_broadcast_not_windowed(spark, sf001):
    df = normalize(Source(spark, sf001).view("overall_standings"), "TotalScore", "zscore", "year")
    plan = plan_of(df)
    assert "BroadcastHashJoin" in plan
    assert "Window" not in plan
    # The large side is read once and never shuffled for the statistics.
    assert "Exchange hashpartitioning(year" not in plan


def test_rank_has_no_season_window(spark, sf001):
    df = ranked(Source(spark, sf001).view("overall_standings"), "TotalScore", "year")
    plan = plan_of(df)
    # The only window runs over one summary row per (range, season).
    assert "windowspecdefinition(year" not in plan and "BroadcastHashJoin" in plan
    for line in plan.splitlines():
        if line.strip().startswith(("Window ", "+- Window ", ":- Window ")) or " Window [" in line:
            assert "__k_" in line


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf001):
    df = Source(spark, sf001, years=[2024], competitions=["lakeshore"]).view("overall_standings")
    plan = plan_of(df.select("Team", "TotalScore"))
    read_schema = plan.split("ReadSchema: ", 1)[1]
    assert "CostScore" not in read_schema
    assert "PushedFilters: [IsNotNull(year), IsNotNull(competition), EqualTo(year,2024)" in plan


def test_team_filter_pushed_to_scan(spark, sf001):
    df = standings.standings_of_teams(spark, sf001, teams=["A", "B"])
    assert "In(Team, [A,B])" in plan_of(df)


def test_country_means_join_aggregates_not_rows(spark, sf001):
    plan = plan_of(standings.country_score_means(spark, sf001))
    # Both sides are aggregated per team before the join.
    join_at = plan.index("Join")
    assert plan.count("HashAggregate", join_at) >= 2


def test_join_rejects_taken_suffix(spark):
    left = spark.createDataFrame([("A", "1", "x")], "Team string, CarNum string, CarNum_right string")
    right = spark.createDataFrame([("A", "7")], "Team string, CarNum string")
    source = Source(spark, tables={"team_information": right.withColumn("year", F.lit(2024).cast("bigint"))
                                   .withColumn("competition", F.lit("c"))})
    with pytest.raises(ValueError):
        join_view(left, source, "team_profile", "Team")


def test_union_layouts_fills_missing_columns(spark):
    old = spark.createDataFrame([("1", "7", "A", "Final", "90", 2012, "c")],
                                "Place string, CarNum string, Team string, Status string, Score string, "
                                "year bigint, competition string")
    new = spark.createDataFrame([("1", "9", "B", "-5", "80", "2", "Sem", "71", 2024, "c")],
                                "Place string, CarNum string, Team string, DocumentPenalty string, RawScore string, "
                                "LatePenalty string, Status string, Score string, year bigint, competition string")
    both = union_layouts([old, new, old])
    rows = both.collect()
    assert len(rows) == 3
    assert sorted(c for c in both.columns) == sorted(set(old.columns) | set(new.columns))
    assert [r["RawScore"] for r in rows if r["Team"] == "A"] == [None, None]
