"""Data-quality report: text found in columns that hold numbers.

Scores, times, counts, penalties and weights are stored as text, and some
cells hold words (``withdrawn``, ``DNA``), currency (``$12,480``) or slipped
text (``57H``). Per table, season and column this counts the filled cells,
those that read as numbers and those that do not, with the smallest such text
as an example. Each table is unpivoted and aggregated with a partial
aggregate, so a season of any size sends one row per column and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import number_sql, to_number
from paddock.schemas import EVENT_TABLE_NAMES, TABLE_COLUMNS
from paddock.sources import Source

# Columns that hold names or categories rather than numbers.
TEXT_COLUMNS = {"Team", "Status", "FuelType", "Country"}


def number_columns(table: str) -> list[str]:
    """The stored columns of ``table`` that hold numbers."""
    return [c for c in TABLE_COLUMNS[table] if c not in TEXT_COLUMNS]


def text_in_number_columns(spark: SparkSession, root: str) -> DataFrame:
    """``table, competition, year, field, cells, numbers, other, sample`` for
    every number column of every stored table and season with filled cells."""
    source = Source(spark, root)
    parts = []
    for table in EVENT_TABLE_NAMES:
        cols = number_columns(table)
        long = source.table(table).select(
            "competition", "year",
            F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("cell")) for c in cols])).alias("e"),
        ).select("competition", "year", "e.field", "e.cell").where(F.col("cell").isNotNull())
        x = to_number("cell")
        parts.append(
            long.groupBy("competition", "year", "field").agg(
                F.count(F.lit(1)).alias("cells"),
                F.count(x).alias("numbers"),
                F.count(F.when(x.isNull(), 1)).alias("other"),
                F.min(F.when(x.isNull(), F.col("cell"))).alias("sample"),
            ).select(F.lit(table).alias("table"), "competition", "year", "field", "cells", "numbers", "other",
                     "sample")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _table_sql(table: str) -> str:
    cols = ", ".join(number_columns(table))
    x = number_sql("cell")
    return (
        f"SELECT '{table}' AS \"table\", competition, year, field, COUNT(*) AS cells, COUNT({x}) AS numbers, "
        f"COUNT(CASE WHEN {x} IS NULL THEN 1 END) AS other, MIN(CASE WHEN {x} IS NULL THEN cell END) AS sample "
        f"FROM (UNPIVOT (SELECT competition, year, {cols} FROM {table}) ON {cols} INTO NAME field VALUE cell) "
        f"GROUP BY competition, year, field"
    )


TEXT_IN_NUMBER_COLUMNS_SQL = " UNION ALL ".join(_table_sql(t) for t in EVENT_TABLE_NAMES)
