"""Leader and runner-up of each event in each season.

The best row of a group is a ``max`` over (score, team) structs - a partial
aggregate, so a season of any size costs one row per task in the shuffle.
The runner-up is the best row of another team, found by joining the leaders
back (one row per season and event, broadcast after a size check) and
aggregating again. No window over a season is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.config import materialize
from paddock.functions import to_number
from paddock.operators.common import join_small, require_columns


def event_leaders(df: DataFrame, events: list[str], keys: tuple[str, ...] = ("competition", "year")) -> DataFrame:
    """Per ``keys`` and event: ``leader``, ``leader_score``, ``runner_up``,
    ``runner_up_score`` and ``margin`` (leader minus runner-up).

    Scores are the event columns read as numbers; rows without a number are
    ignored. Equal scores are ordered by team name, the larger first. The
    runner-up is the best score of a different team (null when the leader had
    no rival), so copies of the leader's row never count as its rival.
    """
    keys = list(keys)
    require_columns(df, "Team", *keys, *events)
    long = (
        df.select(
            *keys, "Team",
            F.explode(F.array(*[F.struct(F.lit(e).alias("event"), to_number(e).alias("x")) for e in events])).alias("e"),
        )
        .select(*keys, "Team", "e.event", "e.x")
        .where(F.col("x").isNotNull())
    )
    group = keys + ["event"]
    top = materialize(long.groupBy(*group).agg(F.max(F.struct("x", "Team")).alias("top")))
    rivals = join_small(long, top, group).where(~F.col("Team").eqNullSafe(F.col("top.Team")))
    second = rivals.groupBy(*group).agg(F.max(F.struct("x", "Team")).alias("second"))
    return top.join(second, group, "left").select(
        *group,
        F.col("top.Team").alias("leader"),
        F.col("top.x").alias("leader_score"),
        F.col("second.Team").alias("runner_up"),
        F.col("second.x").alias("runner_up_score"),
        (F.col("top.x") - F.col("second.x")).alias("margin"),
    )
