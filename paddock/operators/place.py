"""Places in a field, with gaps after ties, without sorting a field in one task.

A place is one more than the number of smaller values in the field. That number
comes from the field's distinct values and how often each occurs: they are sorted by
ranges, summed up within each range, and raised by what the field's earlier ranges hold.
So neither a large field nor a value that many rows share fills a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.config import materialize, shuffle_partitions
from paddock.operators.common import join_small, require_columns, temp_name


def values_below(points: DataFrame, within: list[str], value: str, counted: Column, below: str, least: str) -> DataFrame:
    """One row per field (``within``) and distinct ``value``: how many counted points of the field are smaller
    (``below``), and the field's smallest counted value (``least``).

    ``counted`` is false for points that are only looked up. Null values are left out; null fields are fields.
    """
    part, n, first = temp_name("part"), temp_name("n"), temp_name("first")
    known = points.where(F.col(value).isNotNull()).groupBy(*within, value).agg(F.count_if(counted).alias(n))
    ranges = materialize(known.repartitionByRange(shuffle_partitions(points.sparkSession), *within, value).withColumn(part, F.spark_partition_id()))
    runs = ranges.groupBy(part, *within).agg(F.sum(n).alias(first), F.min(F.when(F.col(n) > 0, F.col(value))).alias(least))
    field = Window.partitionBy(*within)
    earlier = lambda w, c: F.coalesce(F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(part, *within, earlier(field.orderBy(part), first).alias(first), F.min(least).over(field).alias(least))
    in_range = Window.partitionBy(part, *within).orderBy(value)
    counts = ranges.withColumn(below, earlier(in_range, n))
    return join_small(counts, runs, [part, *within]).select(*within, value, (F.col(first) + F.col(below)).alias(below), least)


def placed(df: DataFrame, value: str, within: list[str], place: str = "place", least: str | None = None, small_fields: bool = False) -> DataFrame:
    """Append ``place``: 1 plus the number of the field's rows with a smaller ``value``.

    Ties share a place and the places after them are skipped. ``least`` names a further column for the field's smallest value.
    A row without a value has no place and doesn't count; a null field is a field. With ``small_fields``, each field is sorted
    in one task, which needs no shuffle if ``df`` has its fields together already.
    """
    require_columns(df, value, *within)
    if small_fields:
        field, known = Window.partitionBy(*within).orderBy(F.col(value).asc_nulls_last()), F.col(value).isNotNull()
        found = {place: F.rank().over(field).cast("long")} | ({least: F.min(value).over(field)} if least else {})
        return df.select("*", *[F.when(known, c).alias(name) for name, c in found.items()])
    smallest = least or temp_name("least")
    below = values_below(df, within, value, F.lit(True), place, smallest).withColumn(place, F.col(place) + 1)
    # There may be as many values as rows, so they are never broadcast.
    out = join_small(df, below, [*within, value], row_limit=0)
    return out if least else out.drop(smallest)
