"""Jobs over the overall standings.

Each job takes a session and the root folder of the stored tables and returns
a lazy DataFrame. Next to each job is a DuckDB statement over the same tables
(registered as views under their table names) that states what it returns;
the test suite runs both and compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import number_sql, to_number
from paddock.operators import (
    event_leaders,
    filter_rows,
    group_agg,
    group_count,
    join_view,
    normalize,
    normalize_columns,
    previous_row_delta,
    ranked,
    select_columns,
    sort_numeric,
    team_weakness,
    year_delta,
)
from paddock.schemas import DYNAMIC_SCORES, EVENT_SCORES, STATIC_SCORES, VIEWS
from paddock.sources import Source

STANDINGS_COLUMNS = VIEWS["overall_standings"][1]
STANDINGS_SQL = "SELECT " + ", ".join(STANDINGS_COLUMNS) + " FROM overall"


def standings(spark: SparkSession, root: str) -> DataFrame:
    """The overall standings view over every season."""
    return Source(spark, root).view("overall_standings")


# --- season-level standings ------------------------------------------------

def season_standings_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Who led each season, and by how many standard deviations.

    Team, total, season and the total's z-score within its year (all
    competitions pooled), highest total first.
    """
    v = normalize(standings(spark, root), "TotalScore", "zscore", "year")
    v = sort_numeric(v, "TotalScore", descending=True)
    return v.select("Team", "TotalScore", "year", "competition", "TotalScore_zscore")


SEASON_STANDINGS_ZSCORE_SQL = f"""
SELECT Team, TotalScore, year, competition,
       (x - AVG(x) OVER (PARTITION BY year)) / NULLIF(STDDEV_SAMP(x) OVER (PARTITION BY year), 0)
         AS TotalScore_zscore
FROM (SELECT *, {number_sql('TotalScore')} AS x FROM overall)
ORDER BY x DESC NULLS LAST
"""


def standings_for_seasons(
    spark: SparkSession, root: str, years=(2013, 2018, 2024), competitions=("lakeshore", "no_such_event")
) -> DataFrame:
    """Standings of the listed years and competitions, read with folder or
    row-group pruning on both."""
    return Source(spark, root, list(years), list(competitions)).view("overall_standings")


STANDINGS_FOR_SEASONS_SQL = (
    STANDINGS_SQL + " WHERE year IN (2013, 2018, 2024) AND competition IN ('lakeshore', 'no_such_event')"
)


def most_active_teams(df: DataFrame, n: int) -> list[str]:
    """The ``n`` teams with the most rows (ties by name); a tiny aggregate."""
    rows = (
        df.where(F.col("Team").isNotNull())
        .groupBy("Team")
        .count()
        .orderBy(F.col("count").desc(), F.col("Team"))
        .limit(n)
        .collect()
    )
    return [r["Team"] for r in rows]


def standings_of_teams(spark: SparkSession, root: str, teams: list[str] | None = None) -> DataFrame:
    """Standings rows of the listed teams; by default the three teams with the
    most rows."""
    v = standings(spark, root)
    if teams is None:
        teams = most_active_teams(v, 3)
    return filter_rows(v, teams=teams)


TOP_TEAMS_SQL = (
    "SELECT Team FROM overall WHERE Team IS NOT NULL GROUP BY Team ORDER BY COUNT(*) DESC, Team LIMIT {n}"
)
STANDINGS_OF_TEAMS_SQL = f"{STANDINGS_SQL} WHERE Team IN ({TOP_TEAMS_SQL.format(n=3)})"


def standings_of_years(spark: SparkSession, root: str, years=(2019, 2023)) -> DataFrame:
    """Standings rows of the listed years."""
    return filter_rows(standings(spark, root), years=list(years))


STANDINGS_OF_YEARS_SQL = STANDINGS_SQL + " WHERE year IN (2019, 2023)"


def standings_of_competitions(spark: SparkSession, root: str, competitions=("lakeshore",)) -> DataFrame:
    """Standings rows of the listed competitions."""
    return filter_rows(standings(spark, root), events=list(competitions))


STANDINGS_OF_COMPETITIONS_SQL = STANDINGS_SQL + " WHERE competition IN ('lakeshore')"


def standings_filtered(
    spark: SparkSession, root: str, teams=None, years=(2024, 2025), competitions=("lakeshore",)
) -> DataFrame:
    """Standings rows meeting every given team, year and competition list."""
    return filter_rows(
        standings(spark, root),
        teams=None if teams is None else list(teams),
        years=None if years is None else list(years),
        events=None if competitions is None else list(competitions),
    )


STANDINGS_FILTERED_SQL = STANDINGS_SQL + " WHERE year IN (2024, 2025) AND competition IN ('lakeshore')"


def standings_columns(spark: SparkSession, root: str, columns=("Team", "TotalScore", "year")) -> DataFrame:
    """The standings projected onto the named columns."""
    return select_columns(standings(spark, root), list(columns))


STANDINGS_COLUMNS_SQL = "SELECT Team, TotalScore, year FROM overall"


def standings_with_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Standings with every profile row of the same team name attached."""
    source = Source(spark, root)
    return join_view(source.view("overall_standings"), source, "team_profile", "Team")


STANDINGS_WITH_PROFILES_SQL = f"""
SELECT v.*, p.CarNum AS CarNum_right, p.Country, p.EngineCylinders, p.Displacement_cc, p.Weight_kg,
       p.Weight_lbs, p.year AS year_right, p.competition AS competition_right
FROM ({STANDINGS_SQL}) v LEFT JOIN team_information p ON v.Team = p.Team
"""


def standings_zscore_by_competition(spark: SparkSession, root: str) -> DataFrame:
    """Standings plus each total's z-score within its competition, years pooled."""
    return normalize(standings(spark, root), "TotalScore", "zscore", "competition")


STANDINGS_ZSCORE_BY_COMPETITION_SQL = f"""
SELECT * EXCLUDE (x),
       (x - AVG(x) OVER (PARTITION BY competition))
         / NULLIF(STDDEV_SAMP(x) OVER (PARTITION BY competition), 0) AS TotalScore_zscore
FROM (SELECT *, {number_sql('TotalScore')} AS x FROM ({STANDINGS_SQL}))
"""


def standings_gap_to_leader(spark: SparkSession, root: str) -> DataFrame:
    """Standings plus each total's fractional gap to the year's highest total."""
    return normalize(standings(spark, root), "TotalScore", "pct_gap", "year")


STANDINGS_GAP_TO_LEADER_SQL = f"""
SELECT * EXCLUDE (x),
       (MAX(x) OVER (PARTITION BY year) - x) / NULLIF(MAX(x) OVER (PARTITION BY year), 0) AS TotalScore_pct_gap
FROM (SELECT *, {number_sql('TotalScore')} AS x FROM ({STANDINGS_SQL}))
"""


def standings_rank_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Standings plus the dense rank of each total within its year, lowest 1."""
    return ranked(standings(spark, root), "TotalScore", "year")


STANDINGS_RANK_BY_YEAR_SQL = f"""
SELECT * EXCLUDE (x),
       CASE WHEN x IS NOT NULL THEN DENSE_RANK() OVER (PARTITION BY year ORDER BY x) END AS TotalScore_rank
FROM (SELECT *, {number_sql('TotalScore')} AS x FROM ({STANDINGS_SQL}))
"""


def team_season_changes(spark: SparkSession, root: str, team: str | None = None) -> DataFrame:
    """One team's seasons in order with the change in total from its previous
    row; by default the team with the most rows."""
    v = standings(spark, root)
    if team is None:
        top = most_active_teams(v, 1)
        if not top:
            return year_delta(v.limit(0), "TotalScore", "")
        team = top[0]
    return year_delta(v, "TotalScore", team)


TEAM_SEASON_CHANGES_SQL = f"""
SELECT * EXCLUDE (x),
       x - LAG(x) OVER (ORDER BY year, competition, x NULLS FIRST) AS TotalScore_delta
FROM (SELECT *, {number_sql('TotalScore')} AS x FROM ({STANDINGS_SQL})
      WHERE Team = ({TOP_TEAMS_SQL.format(n=1)}))
ORDER BY year, competition
"""


def standings_by_total(spark: SparkSession, root: str) -> DataFrame:
    """Standings sorted by total, highest first, non-numbers last."""
    return sort_numeric(standings(spark, root), "TotalScore", descending=True)


STANDINGS_BY_TOTAL_SQL = f"{STANDINGS_SQL} ORDER BY {number_sql('TotalScore')} DESC NULLS LAST"


# --- per-season aggregates -------------------------------------------------

def season_counts(spark: SparkSession, root: str) -> DataFrame:
    """Standings rows per competition and year."""
    return group_count(standings(spark, root), ["competition", "year"])


SEASON_COUNTS_SQL = "SELECT competition, year, COUNT(*) AS count FROM overall GROUP BY competition, year"

_AGG_VALUE_COLUMNS = [c for c in STANDINGS_COLUMNS if c not in ("competition", "year")]


def _season_agg_sql(fn: str, empty: str | None = None) -> str:
    parts = []
    for c in _AGG_VALUE_COLUMNS:
        e = f"{fn}({number_sql(c)})"
        if empty is not None:
            e = f"COALESCE({e}, {empty})"
        parts.append(f"{e} AS {c}")
    return f"SELECT competition, year, {', '.join(parts)} FROM overall GROUP BY competition, year"


def season_sums(spark: SparkSession, root: str) -> DataFrame:
    """Per competition and year, the sum of every other column read as a number."""
    return group_agg(standings(spark, root), ["competition", "year"], "sum")


def season_means(spark: SparkSession, root: str) -> DataFrame:
    """Per competition and year, the mean of every other column read as a number."""
    return group_agg(standings(spark, root), ["competition", "year"], "mean")


def season_maxima(spark: SparkSession, root: str) -> DataFrame:
    """Per competition and year, the maximum of every other column read as a number."""
    return group_agg(standings(spark, root), ["competition", "year"], "max")


def season_minima(spark: SparkSession, root: str) -> DataFrame:
    """Per competition and year, the minimum of every other column read as a number."""
    return group_agg(standings(spark, root), ["competition", "year"], "min")


SEASON_SUMS_SQL = _season_agg_sql("SUM", "0.0")
SEASON_MEANS_SQL = _season_agg_sql("AVG")
SEASON_MAXIMA_SQL = _season_agg_sql("MAX")
SEASON_MINIMA_SQL = _season_agg_sql("MIN")


# --- team histories and event analyses ---------------------------------------

def total_scores_as_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Each standings row's total read as a number; words and slipped cells are null."""
    o = Source(spark, root).table("overall")
    return o.select("Team", "year", "competition", "TotalScore", to_number("TotalScore").alias("total_number"))


TOTAL_SCORES_AS_NUMBERS_SQL = (
    f"SELECT Team, year, competition, TotalScore, {number_sql('TotalScore')} AS total_number FROM overall"
)


def team_score_history(spark: SparkSession, root: str) -> DataFrame:
    """Every team's seasons, in no fixed order, with the change in total from its
    previous season row. Rows without a team name are left out."""
    v = standings(spark, root).where(F.col("Team").isNotNull())
    v = v.select("Team", "year", "competition", "TotalScore")
    return previous_row_delta(v, "TotalScore", "Team", ("year", "competition"), sort_output=False)


TEAM_SCORE_HISTORY_SQL = f"""
SELECT Team, year, competition, TotalScore,
       x - LAG(x) OVER (PARTITION BY Team ORDER BY year, competition, x NULLS FIRST) AS TotalScore_delta
FROM (SELECT *, {number_sql('TotalScore')} AS x FROM overall WHERE Team IS NOT NULL)
"""


def event_zscores(spark: SparkSession, root: str) -> DataFrame:
    """Z-score of each of the eight event scores within its year, per row."""
    events = list(EVENT_SCORES)
    v = standings(spark, root).select("Team", "year", "competition", *events)
    z = normalize_columns(v, events, "zscore", "year")
    return z.select("Team", "year", "competition", *[f"{e}_zscore" for e in events])


def _zscore_sql(col: str, within: str) -> str:
    x = number_sql(col)
    return (
        f"({x} - AVG({x}) OVER (PARTITION BY {within})) / "
        f"NULLIF(STDDEV_SAMP({x}) OVER (PARTITION BY {within}), 0) AS {col}_zscore"
    )


EVENT_ZSCORES_SQL = (
    "SELECT Team, year, competition, "
    + ", ".join(_zscore_sql(e, "year") for e in EVENT_SCORES)
    + " FROM overall"
)


def country_score_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean total per country, after pairing standings with profiles by team.

    Equal to averaging over the joined rows, but the join is never built:
    standings are reduced to (sum, count) per team and profiles to a row count
    per (team, country), so the join and the shuffle are per team instead of
    per pair of rows - a popular team does not multiply rows.
    """
    source = Source(spark, root)
    v = source.view("overall_standings")
    p = source.view("team_profile")
    x = to_number("TotalScore")
    left = v.groupBy("Team").agg(
        F.sum(x).alias("sx"), F.count(x).alias("nx")
    )
    right = p.where(F.col("Team").isNotNull()).groupBy("Team", "Country").agg(F.count(F.lit(1)).alias("np"))
    paired = left.join(right, on="Team", how="left")
    weight = F.coalesce(F.col("np"), F.lit(1))
    out = paired.groupBy("Country").agg(
        F.sum(F.col("sx") * weight).alias("s"), F.sum(F.col("nx") * weight).alias("n")
    )
    return out.select("Country", F.try_divide(F.col("s"), F.col("n")).alias("TotalScore"))


COUNTRY_SCORE_MEANS_SQL = f"""
SELECT p.Country, AVG({number_sql('v.TotalScore')}) AS TotalScore
FROM overall v LEFT JOIN team_information p ON v.Team = p.Team
GROUP BY p.Country
"""


def dynamic_totals_by_team(spark: SparkSession, root: str) -> DataFrame:
    """Sum of each dynamic event score per team over all its seasons."""
    o = Source(spark, root).table("overall")
    return group_agg(o, ["Team"], "sum", DYNAMIC_SCORES)


DYNAMIC_TOTALS_BY_TEAM_SQL = (
    "SELECT Team, "
    + ", ".join(f"COALESCE(SUM({number_sql(c)}), 0.0) AS {c}" for c in DYNAMIC_SCORES)
    + " FROM overall GROUP BY Team"
)


def static_best_by_team(spark: SparkSession, root: str) -> DataFrame:
    """Best cost, presentation and design score per team over all its seasons."""
    o = Source(spark, root).table("overall")
    return group_agg(o, ["Team"], "max", STATIC_SCORES)


STATIC_BEST_BY_TEAM_SQL = (
    "SELECT Team, "
    + ", ".join(f"MAX({number_sql(c)}) AS {c}" for c in STATIC_SCORES)
    + " FROM overall GROUP BY Team"
)


def weakest_events(spark: SparkSession, root: str) -> DataFrame:
    """Every team's weakest event relative to the fields it competed in."""
    return team_weakness(standings(spark, root))


def _field_zscore_sql(col: str) -> str:
    x = number_sql(col)
    w = "PARTITION BY competition, year"
    return (
        f"SELECT Team, '{col}' AS event, ({x} - AVG({x}) OVER ({w})) / "
        f"NULLIF(STDDEV_SAMP({x}) OVER ({w}), 0) AS z FROM overall"
    )


WEAKEST_EVENTS_SQL = f"""
WITH z AS ({" UNION ALL ".join(_field_zscore_sql(e) for e in EVENT_SCORES)}),
per_event AS (
  SELECT Team, event, AVG(z) AS mean_zscore, COUNT(*) AS seasons
  FROM z WHERE Team IS NOT NULL AND z IS NOT NULL GROUP BY Team, event),
low AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY Team ORDER BY mean_zscore, event, seasons) AS rn
        FROM per_event) WHERE rn = 1),
high AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY Team ORDER BY mean_zscore DESC, event DESC) AS rn
         FROM per_event) WHERE rn = 1)
SELECT low.Team, low.event AS weakest_event, low.mean_zscore, low.seasons, high.event AS strongest_event
FROM low JOIN high ON low.Team = high.Team
"""


def season_event_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Per season and event score, the leading team, the runner-up (best
    other team) and the margin between them."""
    return event_leaders(standings(spark, root), list(EVENT_SCORES))


_LONG_SCORES_SQL = " UNION ALL ".join(
    f"SELECT competition, year, Team, '{e}' AS event, {number_sql(e)} AS x FROM overall" for e in EVENT_SCORES
)

SEASON_EVENT_LEADERS_SQL = f"""
WITH l AS (SELECT * FROM ({_LONG_SCORES_SQL}) WHERE x IS NOT NULL),
t1 AS (SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY competition, year, event ORDER BY x DESC, Team DESC NULLS LAST) AS rn
  FROM l) WHERE rn = 1),
rest AS (SELECT l.competition, l.year, l.event, l.Team, l.x FROM l JOIN t1
         ON l.competition = t1.competition AND l.year = t1.year AND l.event = t1.event
         WHERE l.Team IS DISTINCT FROM t1.Team),
t2 AS (SELECT * FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY competition, year, event ORDER BY x DESC, Team DESC NULLS LAST) AS rn
  FROM rest) WHERE rn = 1)
SELECT t1.competition, t1.year, t1.event, t1.Team AS leader, t1.x AS leader_score,
       t2.Team AS runner_up, t2.x AS runner_up_score, t1.x - t2.x AS margin
FROM t1 LEFT JOIN t2 ON t1.competition = t2.competition AND t1.year = t2.year AND t1.event = t2.event
"""


def team_podiums(spark: SparkSession, root: str) -> DataFrame:
    """Per team: seasons entered, podium finishes (overall place 1-3, ties
    included) and wins, from a partial aggregate over the standings."""
    place = to_number("Place")
    v = standings(spark, root).where(F.col("Team").isNotNull())
    return v.groupBy("Team").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(place <= 3, 1)).alias("podiums"),
        F.count(F.when(place == 1, 1)).alias("wins"),
    )


TEAM_PODIUMS_SQL = f"""
SELECT Team, COUNT(*) AS entries,
       COUNT(CASE WHEN {number_sql('Place')} <= 3 THEN 1 END) AS podiums,
       COUNT(CASE WHEN {number_sql('Place')} = 1 THEN 1 END) AS wins
FROM overall WHERE Team IS NOT NULL GROUP BY Team
"""
