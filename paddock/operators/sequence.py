"""Change from a team's previous row.

``lag`` over a window partitioned by team would hold a team's whole history in
one task, and one team (or one run of copied rows) may be a large share of the
data. Instead the rows are range-partitioned on (team, year, competition), so a
long history spans several ranges. Inside a range ``lag`` finds the previous
row; the first row of a range takes the last row of the range before it, which
comes from a small table with one row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.config import materialize, shuffle_partitions
from paddock.functions import to_number
from paddock.operators.common import require_columns, temp_name


def previous_row_delta(
    df: DataFrame,
    column: str,
    group: str = "Team",
    order: tuple[str, ...] = ("year", "competition"),
    out: str | None = None,
    sort_output: bool = True,
) -> DataFrame:
    """Append ``<column>_delta`` = x - x of the previous row of the same group.

    Rows of a group are ordered by ``order`` (ascending, nulls first); the
    order among rows equal in all of them is open. The first row of a group,
    and any row where either number is null, gets null. With ``sort_output``
    the result is ordered by group, then ``order``.
    """
    require_columns(df, column, group, *order)
    out = out or f"{column}_delta"
    original = df.columns
    x, seq, part, first, last, px, pgroup = (temp_name(t) for t in ("x", "seq", "part", "first", "last", "px", "pgroup"))
    # The input row id is the last sort key: copies of one row (equal in every
    # key) are then split across ranges like any other run of rows.
    by_order = [F.col(group).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order]
    sort_keys = by_order + [F.col(x).asc_nulls_first(), F.col(seq)]
    # Written once, so that the ranges and the rows agree on where each range ends.
    ranged = materialize(
        df.withColumn(x, to_number(column))
        .withColumn(seq, F.monotonically_increasing_id())
        .repartitionByRange(shuffle_partitions(df.sparkSession), *sort_keys)
        .withColumn(part, F.spark_partition_id())
    )
    place = F.struct(*[F.struct(F.col(c).isNotNull(), F.col(c)) for c in (group, *order, x)], F.col(seq))
    ends = ranged.groupBy(part).agg(F.max_by(F.struct(F.col(group).alias("g"), F.col(x).alias("x")), place).alias(last))
    # At most one row per shuffle partition, so one window and a broadcast hold them.
    ends = ends.select(part, F.lag(last).over(Window.orderBy(part)).alias(last))

    within = Window.partitionBy(part).orderBy(*sort_keys)
    located = ranged.withColumns({
        first: F.row_number().over(within) == 1, px: F.lag(x).over(within), pgroup: F.lag(group).over(within),
    }).join(F.broadcast(ends), on=part, how="left")
    previous = F.when(F.col(first), F.col(last)["x"]).otherwise(F.col(px))
    same = F.col(group).eqNullSafe(F.when(F.col(first), F.col(last)["g"]).otherwise(F.col(pgroup)))
    # The first row of all has no previous row, not one of an unnamed group.
    same = same & ~(F.col(first) & F.col(last).isNull())
    result = located.withColumn(out, F.when(same, F.col(x) - previous))
    if sort_output:
        result = result.orderBy(*sort_keys)
    return result.select(*original, out)


def year_delta(df: DataFrame, column: str, team: str) -> DataFrame:
    """One team's rows in year order with ``<column>_delta`` from its previous
    row. The previous row is the previous season present, not the previous
    calendar year; two competitions in one year are ordered by name.
    """
    require_columns(df, "Team", "year")
    order = ("year", "competition") if "competition" in df.columns else ("year",)
    return previous_row_delta(df.where(F.col("Team") == F.lit(team)), column, "Team", order)
