"""Row filters and column projection.

List membership is the only predicate: team names, years and competitions.
``None`` means "do not filter on this"; an empty list keeps no rows. All three
are plain predicates, so Spark pushes them into the Parquet scan (row-group
statistics, or folder pruning for partitioned tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.common import require_columns
from paddock.sources.tables import in_list


def filter_rows(
    df: DataFrame,
    teams: list[str] | None = None,
    years: list[int] | None = None,
    events: list[str] | None = None,
    team_col: str = "Team",
    year_col: str = "year",
    competition_col: str = "competition",
) -> DataFrame:
    """Keep rows meeting every given list.

    ``teams`` matches ``Team`` exactly (a null team never matches), ``years``
    matches ``year`` and ``events`` matches the **competition** column.
    """
    if teams is None and years is None and events is None:
        raise ValueError("give at least one of teams, years, events")
    if teams is not None:
        require_columns(df, team_col)
        df = df.where(in_list(F.col(team_col), teams))
    if years is not None:
        require_columns(df, year_col)
        df = df.where(in_list(F.col(year_col), [int(y) for y in years]))
    if events is not None:
        require_columns(df, competition_col)
        df = df.where(in_list(F.col(competition_col), events))
    return df


def filter_teams(df: DataFrame, teams: list[str]) -> DataFrame:
    """Rows whose team is listed; spelling, case and accents must match."""
    return filter_rows(df, teams=teams)


def filter_years(df: DataFrame, years: list[int]) -> DataFrame:
    """Rows whose year is listed."""
    return filter_rows(df, years=years)


def filter_events(df: DataFrame, events: list[str]) -> DataFrame:
    """Rows whose competition is listed."""
    return filter_rows(df, events=events)


def select_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the named columns, in the given order, unchanged."""
    if not columns:
        raise ValueError("select needs at least one column")
    require_columns(df, *columns)
    return df.select(*columns)
