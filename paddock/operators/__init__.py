"""Composable ``DataFrame -> DataFrame`` operators over result tables.

Use them directly or with ``DataFrame.transform``::

    df.transform(lambda d: filter_rows(d, years=[2024])).transform(
        lambda d: sort_numeric(d, "TotalScore", descending=True))
"""

from paddock.operators.aggregate import (
    group_agg,
    group_count,
    group_max,
    group_mean,
    group_min,
    group_sum,
)
from paddock.operators.filters import filter_events, filter_rows, filter_teams, filter_years, select_columns
from paddock.operators.join import join_view
from paddock.operators.leaders import event_leaders
from paddock.operators.normalize import normalize, normalize_columns, normalize_pct_gap, normalize_zscore
from paddock.operators.place import placed, values_below
from paddock.operators.rank import ranked
from paddock.operators.sequence import previous_row_delta, year_delta
from paddock.operators.sort import sort_numeric
from paddock.operators.weakness import team_weakness

__all__ = [
    "event_leaders",
    "filter_events",
    "filter_rows",
    "filter_teams",
    "filter_years",
    "group_agg",
    "group_count",
    "group_max",
    "group_mean",
    "group_min",
    "group_sum",
    "join_view",
    "normalize",
    "normalize_columns",
    "normalize_pct_gap",
    "normalize_zscore",
    "placed",
    "previous_row_delta",
    "ranked",
    "select_columns",
    "sort_numeric",
    "team_weakness",
    "values_below",
    "year_delta",
]
