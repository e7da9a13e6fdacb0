"""Jobs that prepare and check season results across tables.

Each job takes a session and the root folder of the stored tables. Next to each is a
DuckDB statement over the same tables that states what it returns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.config import scratch_folder, shuffle_partitions
from paddock.functions import number_sql, to_number
from paddock.operators.common import split_by_group_size
from paddock.operators.typed import typed_rows
from paddock.schemas import TABLE_COLUMNS
from paddock.sinks.files import write_many
from paddock.sources import Source, union_layouts

SEASON = ["competition", "year"]

# --- typed standings ---------------------------------------------------------

WHOLE_COLUMNS = ["Place", "CarNum"]
NUMBER_COLUMNS = [c for c in TABLE_COLUMNS["overall"] if c not in (*WHOLE_COLUMNS, "Team", "TotalScore")]


def standings_typed_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the overall standings as typed rows and return them.

    Writes ``<out>/standings`` (numbers as numbers, the total's status word in a column of its own) and
    ``<out>/quarantine`` (unreadable rows, cells as stored), both partitioned by competition and year. By default ``out``
    is a new folder in the shared checkpoint folder.
    """
    out = (out or scratch_folder(spark, "typed-standings")).rstrip("/")
    rows = typed_rows(Source(spark, root).table("overall"), WHOLE_COLUMNS, NUMBER_COLUMNS, "TotalScore")
    write_many([(rows.typed, f"{out}/standings", "parquet"), (rows.quarantined, f"{out}/quarantine", "parquet")])
    return rows.typed


_READABLE = " AND ".join([
    *[f"({c} IS NULL OR regexp_full_match({c}, '[0-9]{{1,18}}'))" for c in WHOLE_COLUMNS],
    *[f"({c} IS NULL OR {number_sql(c)} IS NOT NULL)" for c in NUMBER_COLUMNS],
    f"(TotalScore IS NULL OR {number_sql('TotalScore')} IS NOT NULL OR lower(TotalScore) IN ('withdrawn', 'pres only', 'forfeit'))",
])
_SLIPPED = r"(Team IS NOT NULL AND regexp_full_match(CarNum, '[0-9]+\p{L}'))"
STANDINGS_TYPED_LOAD_SQL = f"""
WITH mended AS (
  SELECT DISTINCT * REPLACE (CASE WHEN {_SLIPPED} THEN left(CarNum, -1) ELSE CarNum END AS CarNum,
                             CASE WHEN {_SLIPPED} THEN right(CarNum, 1) || Team ELSE Team END AS Team)
  FROM overall)
SELECT {', '.join(f'CAST({c} AS BIGINT) AS {c}' for c in WHOLE_COLUMNS)}, Team,
       {', '.join(f'{number_sql(c)} AS {c}' for c in (*NUMBER_COLUMNS, 'TotalScore'))},
       CASE WHEN {number_sql('TotalScore')} IS NULL THEN lower(TotalScore) END AS status, year, competition
FROM mended WHERE {_READABLE}
"""

# --- standings against event tables ---------------------------------------------

# Standings are rounded to one decimal, so scores this far apart may still be the same.
SCORE_TOLERANCE = 0.051

# Where each event score of the standings comes from.
SCORE_SOURCES = {
    "CostScore": ("cost", "Score"), "PresentationScore": ("presentation", "Score"), "DesignScore": ("design", "Score"),
    "AccelerationScore": ("accel", "Score"), "SkidPadScore": ("skid", "Score"), "AutocrossScore": ("autocross", "Score"),
    "EnduranceScore": ("endurance", "EnduranceScore"), "EfficiencyScore": ("efficiency", "Score"),
}


def score_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per season and event, how many teams' scores in the standings agree with the event's own table.

    ``competition, year, event, agree, differ, only_overall, only_event``. A team may have several scores on either side;
    it agrees if any two are closer than :data:`SCORE_TOLERANCE`. The closest scores of two sides are neighbours once all are sorted, so
    one pass over a team's distinct scores finds them. Cells that aren't numbers and rows without a team don't count.
    """
    source, team = Source(spark, root), [*SEASON, "Team"]
    sides = [source.table("overall").select(*team, F.lit(True).alias("standings"), *[to_number(c).alias(c) for c in SCORE_SOURCES])]
    for event, (table, score) in SCORE_SOURCES.items():
        sides.append(source.table(table).select(*team, F.lit(False).alias("standings"), to_number(score).alias(event)))
    small, large = split_by_group_size(union_layouts(sides), SEASON)
    # A small season is brought together before the rows of the standings become a row for each score. The scores of a
    # large one stay spread out until repeated ones are gone.
    small = small.repartition(shuffle_partitions(spark), *SEASON)
    return _compared(_scores(small)).unionByName(_compared(_scores(large).distinct()))


def _scores(rows: DataFrame) -> DataFrame:
    """One row for each score of a team."""
    scores = F.array(*[F.struct(F.lit(c).alias("event"), F.col(c).alias("score")) for c in SCORE_SOURCES])
    return rows.select(*SEASON, "Team", "standings", F.inline(scores)).where("Team is not null and score is not null")


def _compared(scores: DataFrame) -> DataFrame:
    """The number of teams per season and event whose scores agree, differ or are missing on one side."""
    team = Window.partitionBy(*SEASON, "Team", "event")
    in_order = team.orderBy("score", "standings")
    scores = scores.withColumns({"previous": F.lag("standings").over(in_order), "apart": F.col("score") - F.lag("score").over(in_order)})
    close = (F.col("previous") != F.col("standings")) & (F.col("apart") < SCORE_TOLERANCE)
    scores = scores.withColumns({
        "agree": F.coalesce(F.bool_or(close).over(team), F.lit(False)),
        "overall": F.bool_or("standings").over(team), "own": F.bool_or(~F.col("standings")).over(team)})
    counts = {"agree": F.col("agree"), "differ": F.col("overall") & F.col("own") & ~F.col("agree"), "only_overall": ~F.col("own"), "only_event": ~F.col("overall")}
    # Each team counts with its first score.
    return scores.where("previous is null").groupBy(*SEASON, "event").agg(*[F.count_if(c).alias(name) for name, c in counts.items()])


_STANDINGS_SCORES = " UNION ALL ".join(f"SELECT competition, year, Team, '{e}' AS event, {number_sql(e)} AS x FROM overall" for e in SCORE_SOURCES)
_EVENT_SCORES = " UNION ALL ".join(f"SELECT competition, year, Team, '{e}' AS event, {number_sql(c)} AS x FROM {t}" for e, (t, c) in SCORE_SOURCES.items())
SCORE_RECONCILIATION_SQL = f"""
WITH o AS (SELECT competition, year, event, Team, list(x) AS xs FROM ({_STANDINGS_SCORES}) WHERE x IS NOT NULL AND Team IS NOT NULL GROUP BY ALL),
     e AS (SELECT competition, year, event, Team, list(x) AS ys FROM ({_EVENT_SCORES}) WHERE x IS NOT NULL AND Team IS NOT NULL GROUP BY ALL),
     teams AS (SELECT competition, year, event, xs, ys,
                      xs IS NOT NULL AND ys IS NOT NULL AND len(list_filter(xs, lambda x: len(list_filter(ys, lambda y: abs(x - y) < {SCORE_TOLERANCE})) > 0)) > 0 AS agree
               FROM o FULL JOIN e USING (competition, year, event, Team))
SELECT competition, year, event, COUNT(*) FILTER (agree) AS agree, COUNT(*) FILTER (xs IS NOT NULL AND ys IS NOT NULL AND NOT agree) AS differ,
       COUNT(*) FILTER (ys IS NULL) AS only_overall, COUNT(*) FILTER (xs IS NULL) AS only_event
FROM teams GROUP BY competition, year, event
"""

# --- facts per car -------------------------------------------------------------

# Column of the result: table, its column, and which of several numbers is taken.
CAR_FACTS = {
    "total_score": ("overall", "TotalScore", "max"),
    "accel_time": ("accel", "BestTime", "min"), "skid_time": ("skid", "BestTime", "min"), "autocross_time": ("autocross", "BestTime", "min"),
    "endurance_laps": ("endurance", "Laps", "max"), "co2_kg": ("efficiency", "CO2_kg", "max"),
    "cylinders": ("team_information", "EngineCylinders", "max"), "displacement_cc": ("team_information", "Displacement_cc", "max"),
    "weight_kg": ("team_information", "Weight_kg", "max"),
}


def season_car_facts(spark: SparkSession, root: str) -> DataFrame:
    """One row per car and season of the standings, with its total, best times, endurance laps, emissions and build.

    All tables are appended, each row carrying the facts its table knows, and grouped once by season and car number:
    one shuffle instead of a join per table. A fact without a number is null; rows without a car number are left out.
    """
    source, car = Source(spark, root), [*SEASON, "CarNum"]
    tables = {}
    for fact, (table, column, _) in CAR_FACTS.items():
        tables.setdefault(table, {})[fact] = to_number(column)
    frames = []
    for table, facts in tables.items():
        team = F.col("Team") if table == "overall" else F.lit(None).cast("string")
        known = [facts.get(fact, F.lit(None).cast("double")).alias(fact) for fact in CAR_FACTS]
        frames.append(source.table(table).where("CarNum is not null").select(*car, team.alias("Team"), *known, F.lit(table == "overall").alias("entered")))
    take = {"max": F.max, "min": F.min}
    facts = [take[how](fact).alias(fact) for fact, (_, _, how) in CAR_FACTS.items()]
    cars = reduce(DataFrame.unionByName, frames).groupBy(*car).agg(F.min("Team").alias("Team"), *facts, F.bool_or("entered").alias("entered"))
    return cars.where("entered").drop("entered")


_FACTS_BY_TABLE = {t: [f for f, x in CAR_FACTS.items() if x[0] == t] for t in dict.fromkeys(x[0] for x in CAR_FACTS.values())}
_FACT_JOINS = "\n".join(
    f"LEFT JOIN (SELECT competition, year, CarNum, {', '.join(f'{CAR_FACTS[f][2]}({number_sql(CAR_FACTS[f][1])}) AS {f}' for f in facts)} "
    f"FROM {t} GROUP BY ALL) {t}_facts USING (competition, year, CarNum)"
    for t, facts in _FACTS_BY_TABLE.items()
)
SEASON_CAR_FACTS_SQL = f"""
SELECT competition, year, CarNum, Team, {', '.join(CAR_FACTS)}
FROM (SELECT competition, year, CarNum, min(Team) AS Team FROM overall WHERE CarNum IS NOT NULL GROUP BY ALL)
{_FACT_JOINS}
"""
