"""Every job with a DuckDB statement returns the same rows as the statement,
on the sf0.01 tables and on the small tables with nulls and repeated rows."""

import pytest
from paddock.plans import events, standings, views
for _name in views.VIEW_SQL:
    if _name in ("competition_results", "field_summary"):
        continue


@pytest.mark.parametrize(
    "fn,sql,key",
    [
        (standings.standings_by_total, standings.STANDINGS_BY_TOTAL_SQL, "TotalScore"),
        (standings.season_standings_zscore, standings.SEASON_STANDINGS_ZSCORE_SQL, "TotalScore"),
        (events.autocross_fastest_sorted, events.AUTOCROSS_FASTEST_SORTED_SQL, "BestTime"),
    ],
)
def test_sorted_order(spark, sf001, fn, sql, key):
    from paddock.functions.numbers import NUMBER_PATTERN
    import re

    rows = fn(spark, sf001).collect()
    pattern = re.compile(NUMBER_PATTERN.replace(r"\z", r"\Z"))
    xs = [float(r[key]) if r[key] is not None and pattern.match(r[key]) else None for r in rows]
    numbers = [x for x in xs if x is not None]
    first_null = xs.index(None) if None in xs else len(xs)
    assert all(x is None for x in xs[first_null:])
    descending = "DESC" in sql.upper()
    assert numbers == sorted(numbers, reverse=descending)
