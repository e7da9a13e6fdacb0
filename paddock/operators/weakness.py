"""A team's weakest event.

Raw points are not comparable across events (design is worth 150, skid pad
75) or across seasons (fields differ). So each event score is first turned
into a z-score within its own field - the rows of the same competition and
year - and a team's weakest event is the one with the lowest mean z-score over
its seasons. Everything is grouped aggregation: per-field statistics (one row
per competition-year, broadcast after a size check), then per (team, event)
means, then one row per team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import to_number
from paddock.operators.common import join_small, require_columns, temp_name
from paddock.schemas import EVENT_SCORES


def event_field_zscores(df: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    """``df`` plus ``<column>_zscore`` for each column, within groups of ``keys``."""
    require_columns(df, *keys, *columns)
    stats_exprs, outputs = [], []
    for c in columns:
        x = to_number(c)
        mean, sd = temp_name("mean"), temp_name("sd")
        stats_exprs += [F.avg(x).alias(mean), F.stddev_samp(x).alias(sd)]
        outputs.append(F.try_divide(x - F.col(mean), F.col(sd)).alias(f"{c}_zscore"))
    stats = df.groupBy(*keys).agg(*stats_exprs)
    joined = join_small(df, stats, keys)
    return joined.select(*[F.col(c) for c in df.columns], *outputs)


def team_weakness(df: DataFrame, teams: list[str] | None = None, events: list[str] | None = None) -> DataFrame:
    """One row per team: its weakest event and how far below its fields it is.

    Columns: ``Team``, ``weakest_event`` (a score column name),
    ``mean_zscore`` (mean z-score of that event over the team's seasons),
    ``seasons`` (seasons with a number for that event), and
    ``strongest_event`` for contrast. Rows without a team name, and teams
    without any comparable score, are left out. ``teams`` restricts the report.
    """
    events = list(events or EVENT_SCORES)
    require_columns(df, "Team", "year", "competition", *events)
    # The field is every entry of the season, named or not; teams are chosen
    # only after scoring against it.
    scored = event_field_zscores(df.select("Team", "year", "competition", *events), events, ["competition", "year"])
    scored = scored.where(F.col("Team").isNotNull())
    if teams is not None:
        scored = scored.where(F.col("Team").isin(list(teams)) if teams else F.lit(False))
    long = scored.select(
        "Team",
        F.explode(
            F.array(*[
                F.struct(F.lit(e).alias("event"), F.col(f"{e}_zscore").alias("z")) for e in events
            ])
        ).alias("e"),
    ).select("Team", "e.event", "e.z").where(F.col("z").isNotNull())
    per_event = long.groupBy("Team", "event").agg(
        F.avg("z").alias("mean_zscore"), F.count(F.lit(1)).alias("seasons")
    )
    per_team = per_event.groupBy("Team").agg(
        F.min(F.struct("mean_zscore", "event", "seasons")).alias("low"),
        F.max(F.struct("mean_zscore", "event")).alias("high"),
    )
    return per_team.select(
        "Team",
        F.col("low.event").alias("weakest_event"),
        F.col("low.mean_zscore").alias("mean_zscore"),
        F.col("low.seasons").alias("seasons"),
        F.col("high.event").alias("strongest_event"),
    )
