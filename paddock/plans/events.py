"""Jobs over the event detail tables (acceleration, skid pad, autocross, laps,
efficiency, design, cost), each with a DuckDB statement of its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import number_sql, to_number
from paddock.operators import group_agg, group_count, normalize, ranked, sort_numeric
from paddock.sources import Source

LAPS = [f"Lap{i}" for i in range(1, 12)]


def accel_time_rank(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of acceleration best times within each year, fastest first."""
    a = Source(spark, root).table("accel").select("Team", "year", "competition", "BestTime")
    return ranked(a, "BestTime", "year")


ACCEL_TIME_RANK_SQL = f"""
SELECT Team, year, competition, BestTime,
       CASE WHEN x IS NOT NULL THEN DENSE_RANK() OVER (PARTITION BY year ORDER BY x) END AS BestTime_rank
FROM (SELECT *, {number_sql('BestTime')} AS x FROM accel)
"""


def cost_rank_by_competition(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of cost event scores within each competition, lowest first."""
    c = Source(spark, root).table("cost").select("Team", "year", "competition", "Score")
    return ranked(c, "Score", "competition")


COST_RANK_BY_COMPETITION_SQL = f"""
SELECT Team, year, competition, Score,
       CASE WHEN x IS NOT NULL THEN DENSE_RANK() OVER (PARTITION BY competition ORDER BY x) END AS Score_rank
FROM (SELECT *, {number_sql('Score')} AS x FROM cost)
"""


def skid_time_gap(spark: SparkSession, root: str) -> DataFrame:
    """Fractional gap of each skid pad best time to the year's largest one."""
    s = Source(spark, root).table("skid").select("Team", "year", "competition", "BestTime")
    return normalize(s, "BestTime", "pct_gap", "year")


SKID_TIME_GAP_SQL = f"""
SELECT Team, year, competition, BestTime,
       (MAX(x) OVER (PARTITION BY year) - x) / NULLIF(MAX(x) OVER (PARTITION BY year), 0) AS BestTime_pct_gap
FROM (SELECT *, {number_sql('BestTime')} AS x FROM skid)
"""


def autocross_fastest_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Autocross entries by best time, fastest first, non-numbers last."""
    a = Source(spark, root).table("autocross").select("Team", "BestTime", "year", "competition")
    return sort_numeric(a, "BestTime", descending=False)


AUTOCROSS_FASTEST_SORTED_SQL = (
    f"SELECT Team, BestTime, year, competition FROM autocross ORDER BY {number_sql('BestTime')} ASC NULLS LAST"
)


def season_lap_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each endurance lap position (1 to 11) per competition and year."""
    laps = Source(spark, root).table("endurance_lap")
    return group_agg(laps, ["competition", "year"], "mean", LAPS)


SEASON_LAP_MEANS_SQL = (
    "SELECT competition, year, "
    + ", ".join(f"AVG({number_sql(c)}) AS {c}" for c in LAPS)
    + " FROM endurance_lap GROUP BY competition, year"
)


def fuel_type_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Mean efficiency factor and efficiency score per fuel type."""
    e = Source(spark, root).table("efficiency")
    return group_agg(e, ["FuelType"], "mean", ["FuelEfficiency", "Score"])


FUEL_TYPE_EFFICIENCY_SQL = (
    f"SELECT FuelType, AVG({number_sql('FuelEfficiency')}) AS FuelEfficiency, "
    f"AVG({number_sql('Score')}) AS Score FROM efficiency GROUP BY FuelType"
)


def design_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Design event entries per year and judging status."""
    d = Source(spark, root).table("design")
    return group_count(d, ["year", "Status"])


DESIGN_STATUS_COUNTS_SQL = "SELECT year, Status, COUNT(*) AS count FROM design GROUP BY year, Status"


def best_time_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Per competition and year, the fastest acceleration, skid pad and
    autocross best times: a partial aggregate over each table, then one join
    per season."""
    source = Source(spark, root)
    frames = []
    for table in ("accel", "skid", "autocross"):
        t = group_agg(source.table(table), ["competition", "year"], "min", ["BestTime"])
        frames.append(t.withColumnRenamed("BestTime", f"{table}_best"))
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, ["competition", "year"], "full")
    return out.select("competition", "year", "accel_best", "skid_best", "autocross_best")


BEST_TIME_LEADERS_SQL = f"""
SELECT COALESCE(a.competition, s.competition, x.competition) AS competition,
       COALESCE(a.year, s.year, x.year) AS year, a.b AS accel_best, s.b AS skid_best, x.b AS autocross_best
FROM (SELECT competition, year, MIN({number_sql('BestTime')}) AS b FROM accel GROUP BY competition, year) a
FULL JOIN (SELECT competition, year, MIN({number_sql('BestTime')}) AS b FROM skid GROUP BY competition, year) s
  ON a.competition = s.competition AND a.year = s.year
FULL JOIN (SELECT competition, year, MIN({number_sql('BestTime')}) AS b FROM autocross GROUP BY competition, year) x
  ON COALESCE(a.competition, s.competition) = x.competition AND COALESCE(a.year, s.year) = x.year
"""


def lap_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per car and season: how many of lap positions 1-11 hold a time, the
    fastest, the mean and the sample standard deviation of those times.

    Each row is summarised on its own with array functions, so the job has no
    shuffle at all.
    """
    laps = Source(spark, root).view("endurance_laps")
    # Staged so that each lambda sees plain columns: an expression used inside
    # a lambda is evaluated again for every element.
    times = laps.select(
        "Team", "CarNum", "year", "competition",
        F.filter(F.array(*[to_number(c) for c in LAPS]), lambda x: x.isNotNull()).alias("times"),
    ).withColumn("laps_timed", F.size("times").cast("bigint"))
    means = times.withColumn(
        "mean_lap",
        F.when(F.col("laps_timed") > 0, F.aggregate("times", F.lit(0.0), lambda acc, x: acc + x) / F.col("laps_timed")),
    )
    squares = F.aggregate(
        "times", F.lit(0.0), lambda acc, x: acc + (x - F.col("mean_lap")) * (x - F.col("mean_lap"))
    )
    return means.select(
        "Team", "CarNum", "year", "competition", "laps_timed",
        F.array_min("times").alias("fastest_lap"),
        "mean_lap",
        F.when(F.col("laps_timed") > 1, F.sqrt(squares / (F.col("laps_timed") - 1))).alias("lap_stddev"),
    )


_LAP_LIST_SQL = "list_filter([" + ", ".join(number_sql(c) for c in LAPS) + "], lambda x: x IS NOT NULL)"

LAP_CONSISTENCY_SQL = f"""
SELECT Team, CarNum, year, competition, CAST(len(t) AS BIGINT) AS laps_timed,
       CASE WHEN len(t) > 0 THEN list_min(t) END AS fastest_lap,
       CASE WHEN len(t) > 0 THEN list_avg(t) END AS mean_lap,
       CASE WHEN len(t) > 1 THEN list_stddev_samp(t) END AS lap_stddev
FROM (SELECT *, {_LAP_LIST_SQL} AS t FROM endurance_lap WHERE year BETWEEN 2011 AND 2025)
"""
