"""The named views as jobs over every season 2011-2025 and every competition.

Each returns exactly the view's declared columns; a column a season's layout
lacks is null. The season filter reaches the scan, so a narrower source reads
fewer folders or row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.schemas import SEASON_YEARS, VIEWS
from paddock.sources import Source

ALL_YEARS = SEASON_YEARS


def season_view(spark: SparkSession, root: str, name: str, years=None, competitions=None) -> DataFrame:
    """View ``name`` over ``years`` (default 2011-2025) and ``competitions``
    (default all)."""
    years = ALL_YEARS if years is None else list(years)
    return Source(spark, root, years, None if competitions is None else list(competitions)).view(name)


def view_sql(name: str) -> str:
    """DuckDB statement of a view over 2011-2025 and every competition."""
    table, columns = VIEWS[name]
    return f"SELECT {', '.join(columns)} FROM {table} WHERE year BETWEEN 2011 AND 2025"


def overall_standings_view(spark: SparkSession, root: str) -> DataFrame:
    """Place, penalty, eight event scores and total per team and season."""
    return season_view(spark, root, "overall_standings")


def dynamic_events_view(spark: SparkSession, root: str) -> DataFrame:
    """Dynamic event scores per team and season, without season columns."""
    return season_view(spark, root, "dynamic_events")


def static_events_view(spark: SparkSession, root: str) -> DataFrame:
    """Static event scores per team and season, without season columns."""
    return season_view(spark, root, "static_events")


def endurance_laps_view(spark: SparkSession, root: str) -> DataFrame:
    """Endurance lap positions 1 to 11 per car and season."""
    return season_view(spark, root, "endurance_laps")


def team_profile_view(spark: SparkSession, root: str) -> DataFrame:
    """Country, engine and weight per team and season."""
    return season_view(spark, root, "team_profile")


def accel_detail_view(spark: SparkSession, root: str) -> DataFrame:
    """Acceleration runs, best time, penalty and score."""
    return season_view(spark, root, "accel_detail")


def skid_pad_detail_view(spark: SparkSession, root: str) -> DataFrame:
    """Skid pad runs of two drivers, best time, penalty and score."""
    return season_view(spark, root, "skid_pad_detail")


def autocross_detail_view(spark: SparkSession, root: str) -> DataFrame:
    """Autocross runs with cones and off-course counts, best time and score."""
    return season_view(spark, root, "autocross_detail")


def endurance_detail_view(spark: SparkSession, root: str) -> DataFrame:
    """Endurance time, laps, penalties and score parts."""
    return season_view(spark, root, "endurance_detail")


def efficiency_detail_view(spark: SparkSession, root: str) -> DataFrame:
    """Fuel used, CO2, efficiency factor and score."""
    return season_view(spark, root, "efficiency_detail")


def design_detail_view(spark: SparkSession, root: str) -> DataFrame:
    """Design raw score, penalties, status and score."""
    return season_view(spark, root, "design_detail")


def presentation_detail_view(spark: SparkSession, root: str) -> DataFrame:
    """Presentation status, raw score, penalty and score."""
    return season_view(spark, root, "presentation_detail")


def cost_detail_view(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted cost and cost score parts."""
    return season_view(spark, root, "cost_detail")


VIEW_SQL = {name: view_sql(name) for name in VIEWS}


def overall_table(spark: SparkSession, root: str) -> DataFrame:
    """Every stored column of the overall table, every season, with ``year``
    and ``competition`` - from either the flat or the partitioned layout."""
    return Source(spark, root).table("overall")


OVERALL_TABLE_SQL = "SELECT * FROM overall"
