"""Running a request held as data: a view over chosen seasons followed by an
ordered list of operator steps.

A step is a mapping with an ``op`` name and that operator's arguments, for
example ``{"op": "sort", "by": "TotalScore", "descending": True}``. Steps fold
left to right with ``DataFrame.transform``; Spark's analyser checks column
names when the plan is built, and each operator checks its own arguments.

Row order is kept only when nothing but ``filter`` and ``select`` steps
follow a ``sort``: the other steps shuffle, and a distributed result has no
order unless it is sorted last.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from paddock.functions import number_sql
from paddock.operators import (
    filter_rows,
    group_agg,
    join_view,
    normalize,
    ranked,
    select_columns,
    sort_numeric,
    team_weakness,
    year_delta,
)
from paddock.sources import Source

STEP_NAMES = ("filter", "select", "group", "join", "sort", "normalize", "ranked", "year_delta", "weakness")


def apply_step(df: DataFrame, source: Source, step: Mapping) -> DataFrame:
    """Apply one operator step to ``df``; ``source`` serves joins."""
    op = step.get("op")
    a = {k: v for k, v in step.items() if k != "op"}
    if op == "filter":
        return filter_rows(df, teams=a.get("teams"), years=a.get("years"), events=a.get("events"))
    if op == "select":
        return select_columns(df, list(a["columns"]))
    if op == "group":
        return group_agg(df, list(a["by"]), a["agg"])
    if op == "join":
        return join_view(df, source, a["view"], a["on"])
    if op == "sort":
        return sort_numeric(df, a["by"], bool(a.get("descending", False)))
    if op == "normalize":
        return normalize(df, a["column"], a["method"], a["within"])
    if op == "ranked":
        return ranked(df, a["column"], a["within"])
    if op == "year_delta":
        return year_delta(df, a["column"], a["team"])
    if op == "weakness":
        return team_weakness(df, teams=[a["team"]] if "team" in a else None)
    raise ValueError(f"unknown step {op!r}; known: {STEP_NAMES}")


def run_request(
    spark: SparkSession,
    root: str,
    view: str,
    years: Sequence[int] | None,
    competitions: Sequence[str] | None,
    steps: Sequence[Mapping],
) -> DataFrame:
    """The view over the given seasons with every step applied in order."""
    source = Source(spark, root, None if years is None else list(years),
                    None if competitions is None else list(competitions))
    df = source.view(view)
    for step in steps:
        df = df.transform(lambda d, s=step: apply_step(d, source, s))
    return df


def season_leaders_request(spark: SparkSession, root: str) -> DataFrame:
    """Overall standings of every season with each total's z-score and dense
    rank within its year, highest total first."""
    return run_request(
        spark, root, "overall_standings", None, None,
        [
            {"op": "normalize", "column": "TotalScore", "method": "zscore", "within": "year"},
            {"op": "ranked", "column": "TotalScore", "within": "year"},
            {"op": "sort", "by": "TotalScore", "descending": True},
        ],
    )


SEASON_LEADERS_REQUEST_SQL = f"""
SELECT Place, CarNum, Team, Penalty, CostScore, PresentationScore, DesignScore, AccelerationScore, SkidPadScore,
       AutocrossScore, EnduranceScore, EfficiencyScore, TotalScore, year, competition,
       (x - AVG(x) OVER (PARTITION BY year)) / NULLIF(STDDEV_SAMP(x) OVER (PARTITION BY year), 0) AS TotalScore_zscore,
       CASE WHEN x IS NOT NULL THEN DENSE_RANK() OVER (PARTITION BY year ORDER BY x) END AS TotalScore_rank
FROM (SELECT *, {number_sql('TotalScore')} AS x FROM overall WHERE year BETWEEN 2011 AND 2025)
ORDER BY x DESC NULLS LAST
"""
