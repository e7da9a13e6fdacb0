"""Races whose fields fit in a task and races whose fields don't give the same results."""

import random

import pytest

from paddock.operators import common, place, placed
from paddock.plans import races
from paddock.schemas import TABLE_COLUMNS


def stored(spark, root, table, columns, rng):
    """Store made-up results: one season of 60 rows, small ones, level times, words for numbers, empty cells and repeated rows."""
    cell = lambda c: rng.choice([None, "x"]) if rng.random() < 0.1 else str(rng.randint(1, 9)) if c == "CarNum" else rng.choice("ab") if c == "Team" else f"{rng.randint(20, 40) / 10}"
    seasons = [("big", 2012)] * 60 + [("small", 2011), ("small", 2012), ("small", 2015)] * 5
    rows = [(*[cell(c) for c in columns], year, competition) for competition, year in seasons]
    schema = ", ".join(f"{c} string" for c in columns) + ", year long, competition string"
    spark.createDataFrame(rows + rows[::7], schema).write.parquet(f"{root}/{table}.parquet")


def rows_of(df):
    return sorted(([round(v, 6) if isinstance(v, float) else v for v in r] for r in df.collect()), key=str)


@pytest.fixture()
def races_stored(spark, scratch):
    rng = random.Random(4)
    for table in (*races.RUNS, "endurance_lap"):
        stored(spark, scratch, table, TABLE_COLUMNS[table], rng)
    return scratch


JOBS = [races.places_lost_to_cones, races.endurance_running_order]


@pytest.mark.parametrize("job", JOBS)
def test_fields_of_any_size(spark, races_stored, monkeypatch, job):
    found = rows_of(job(spark, races_stored))
    assert len(found) > 100 and any(None in r for r in found)
    for most in (20, 1):
        monkeypatch.setattr(common, "GROUP_ROWS", most)
        assert rows_of(job(spark, races_stored)) == found


@pytest.mark.parametrize("job", JOBS)
def test_only_large_fields_are_spread_out(spark, races_stored, monkeypatch, job):
    spread, values_below = [], place.values_below
    for module in (place, races):
        monkeypatch.setattr(module, "values_below", lambda points, *a: spread.append({r.competition for r in points.collect()}) or values_below(points, *a))
    job(spark, races_stored)
    monkeypatch.setattr(common, "GROUP_ROWS", 20)
    job(spark, races_stored)
    assert spread == [set(), {"big"}]


def test_small_fields_are_placed_like_any_other(spark):
    rows = [("a", 2.0), ("a", 1.0), ("a", 2.0), ("a", None), ("a", 3.0), (None, 5.0), (None, -0.0), (None, 0.0), ("b", None)]
    df = spark.createDataFrame(rows, "field string, time double")
    both = [placed(df, "time", ["field"], least="best", small_fields=small) for small in (True, False)]
    assert both[0].dtypes == both[1].dtypes and rows_of(both[0]) == rows_of(both[1])
