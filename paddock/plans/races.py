"""Jobs that replay the events: positions lap by lap, and places lost to penalties.

Each job takes a session and the root folder of the stored tables. Next to each is a
DuckDB statement over the same tables that states what it returns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.config import shuffle_partitions
from paddock.functions import number_sql, to_number
from paddock.operators import placed, values_below
from paddock.operators.common import join_small, split_by_group_size
from paddock.schemas import MAX_STORED_LAPS, lap_columns
from paddock.sources import Source

SEASON = ["competition", "year"]

# Seasons whose last stored lap column holds the total time.
TOTAL_AS_LAST_LAP = [2012, 2015]
LAST_LAP = lap_columns(MAX_STORED_LAPS)[-1]


def endurance_running_order(spark: SparkSession, root: str) -> DataFrame:
    """Every car's elapsed time, position and gap to the leader after each lap that it completed.

    ``competition, year, CarNum, Team, lap, elapsed, position, gap``. Laps after the first one without a time don't count, and
    rows that are stored twice count once. Cars level after a lap share a position. Any number of lap columns is read.
    """
    small, large = map(_lap_times, split_by_group_size(Source(spark, root).table("endurance_lap"), SEASON))
    # Cars are brought together with their season before they become a row for each lap.
    small = small.repartition(shuffle_partitions(spark), *SEASON)
    place = lambda cars, **how: placed(_elapsed(cars), "elapsed", [*SEASON, "lap"], "position", least="leader", **how)
    order = place(small, small_fields=True).unionByName(place(large))
    return order.select(*SEASON, "CarNum", "Team", "lap", "elapsed", "position", (F.col("elapsed") - F.col("leader")).alias("gap"))


def _lap_times(table: DataFrame) -> DataFrame:
    """One row per car with its lap times as numbers."""
    laps = [c for c in table.columns if c.startswith("Lap")]
    time = lambda c: F.when(~F.col("year").isin(TOTAL_AS_LAST_LAP), to_number(c)) if c == LAST_LAP else to_number(c)
    return table.distinct().select(*SEASON, "CarNum", "Team", F.array(*[time(c) for c in laps]).alias("times"))


def _elapsed(cars: DataFrame) -> DataFrame:
    """Each car's elapsed time after each lap that it completed."""
    # A missing time makes the sum null, and it stays null.
    start = F.struct(F.lit(0.0).alias("sum"), F.array().cast("array<double>").alias("sums"))
    after = lambda done, t: F.struct((done["sum"] + t).alias("sum"), F.concat(done["sums"], F.array(done["sum"] + t)).alias("sums"))
    sums = F.aggregate("times", start, after, lambda done: done["sums"])
    order = cars.select(*SEASON, "CarNum", "Team", F.posexplode(sums).alias("lap", "elapsed")).where("elapsed is not null")
    return order.select(*SEASON, "CarNum", "Team", (F.col("lap") + 1).alias("lap"), F.round("elapsed", 3).alias("elapsed"))


_LAPS = lap_columns(MAX_STORED_LAPS)[2:]
_LAP_TIMES = ", ".join(f"CASE WHEN year NOT IN (2012, 2015) THEN {number_sql(c)} END" if c == LAST_LAP else number_sql(c) for c in _LAPS)
ENDURANCE_RUNNING_ORDER_SQL = f"""
WITH cars AS (SELECT competition, year, CarNum, Team, [{_LAP_TIMES}] AS t FROM (SELECT DISTINCT * FROM endurance_lap)),
     laps AS (SELECT competition, year, CarNum, Team, CAST(unnest(range(1, coalesce(list_position(t, NULL), len(t) + 1))) AS INTEGER) AS lap, t FROM cars),
     sums AS (SELECT competition, year, CarNum, Team, lap, round(list_sum(t[1:lap]), 3) AS elapsed FROM laps)
SELECT *, rank() OVER field AS position, elapsed - min(elapsed) OVER (PARTITION BY competition, year, lap) AS gap
FROM sums WINDOW field AS (PARTITION BY competition, year, lap ORDER BY elapsed)
"""

# The runs of an entry: their time and their time with penalties. A skid pad run has a right and a left circle.
_PLAIN_RUNS = [([f"Run{i}_Time"], f"Run{i}_AdjTime") for i in range(1, 5)]
RUNS = {
    "accel": _PLAIN_RUNS,
    "skid": [([f"{run}_Right", f"{run}_Left"], f"{run}_AdjTime") for run in ("D1R1", "D1R2", "D2R1", "D2R2")],
    "autocross": _PLAIN_RUNS,
}


def places_lost_to_cones(spark: SparkSession, root: str) -> DataFrame:
    """How many places cones and leaving the course cost each entry in acceleration, skid pad and autocross.

    ``event, competition, year, CarNum, Team, best, clean_best, place, places_lost``: the best time as it counted, the best time without
    penalties, the place, and how many entries before it a clean run would have reached. Only runs with a counted time have a
    clean one. Rows that are stored twice count once; entries without a best or clean time are left out.
    """
    source, field = Source(spark, root), ["event", *SEASON]
    small, large = zip(*[[_entries(part, event) for part in split_by_group_size(source.table(event), SEASON)] for event in RUNS])
    found = _found_by_sorting(reduce(DataFrame.unionByName, small), field).unionByName(_found_by_lookup(reduce(DataFrame.unionByName, large), field))
    return found.select(*field, "CarNum", "Team", "best", "clean_best", (F.col("before") + 1).alias("place"), (F.col("before") - F.col("still_before")).alias("places_lost"))


def _entries(table: DataFrame, event: str) -> DataFrame:
    """The entries of an event that have a best time and a clean one."""
    def clean(times: list[str], counted: str) -> Column:
        return F.when(to_number(counted).isNotNull(), reduce(Column.__add__, map(to_number, times)) / len(times))

    fastest = F.round(F.least(*[clean(*run) for run in RUNS[event]]), 4)
    entries = table.distinct().select(F.lit(event).alias("event"), *SEASON, "CarNum", "Team", to_number("BestTime").alias("best"), fastest.alias("clean_best"))
    return entries.where("best is not null and clean_best is not null").withColumn("clean_best", F.least("best", "clean_best"))


def _with_times(entries: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each entry with its best time, which counts in the field, and again with its clean time if that is smaller, which is only looked up."""
    best, clean = F.struct(F.col("best").alias("time"), F.lit(True).alias("counted")), F.struct(F.col("clean_best").alias("time"), F.lit(False).alias("counted"))
    return entries.select(*columns, F.inline(F.array_compact(F.array(best, F.when(F.col("clean_best") < F.col("best"), clean)))))


def _found_by_sorting(entries: DataFrame, field: list[str]) -> DataFrame:
    """Append how many best times of the field are smaller than an entry's best time (``before``) and than its clean time
    (``still_before``). Each field is brought together in one task and sorted there."""
    together = entries.repartition(shuffle_partitions(entries.sparkSession), *field).withColumn("entry", F.monotonically_increasing_id())
    whole = Window.partitionBy(*field)
    # Counted from the slowest one, level times included, so that what is left of the field is faster.
    times = _with_times(together, "*").withColumn("others", F.count_if("counted").over(whole.orderBy(F.desc("time"))))
    times = times.withColumn("before", F.count_if("counted").over(whole) - F.col("others"))
    # The clean time, if it was looked up, has fewer before it.
    times = times.withColumn("still_before", F.min("before").over(Window.partitionBy(*field, "entry")))
    return times.where("counted").drop("entry", "time", "counted", "others")


def _found_by_lookup(entries: DataFrame, field: list[str]) -> DataFrame:
    """The same for fields of any size: they stay spread out, and both times are looked up among the field's best times."""
    faster = values_below(_with_times(entries, *field), field, "time", F.col("counted"), "faster", "least").drop("least")
    # There may be as many times as entries, so they are never broadcast.
    placed_by = lambda df, time, out: join_small(df, faster.select(*field, F.col("time").alias(time), F.col("faster").alias(out)), [*field, time], row_limit=0)
    return placed_by(placed_by(entries, "best", "before"), "clean_best", "still_before")


def _entries_sql(event: str) -> str:
    clean = ", ".join(
        f"CASE WHEN {number_sql(adjusted)} IS NOT NULL THEN ({' + '.join(map(number_sql, times))}) / {len(times)} END" for times, adjusted in RUNS[event])
    return f"SELECT '{event}' AS event, competition, year, CarNum, Team, {number_sql('BestTime')} AS best, round(least({clean}), 4) AS clean FROM (SELECT DISTINCT * FROM {event})"


PLACES_LOST_TO_CONES_SQL = f"""
WITH entries AS (SELECT row_number() OVER () AS entry, event, competition, year, CarNum, Team, best, least(best, clean) AS clean_best
                 FROM ({' UNION ALL '.join(map(_entries_sql, RUNS))}) WHERE best IS NOT NULL AND clean IS NOT NULL)
SELECT e.event, e.competition, e.year, e.CarNum, e.Team, any_value(e.best) AS best, any_value(e.clean_best) AS clean_best,
       1 + COUNT(o.entry) AS place, COUNT(o.entry) FILTER (o.best >= e.clean_best) AS places_lost
FROM entries e LEFT JOIN entries o ON e.event = o.event AND e.competition = o.competition AND e.year = o.year AND o.best < e.best
GROUP BY e.entry, e.event, e.competition, e.year, e.CarNum, e.Team
"""
