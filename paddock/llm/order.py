"""Numbering rows within ordered groups without holding a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.config import shuffle_partitions
from paddock.joining import join_small, temp_name
from paddock.llm.common import stored
from paddock.operators.rank import split_row_id


def numbered(rows: DataFrame, group: str | None, order: list[str], index: str, size: str) -> DataFrame:
    """``rows`` with each row's place in its group (``index``, from 0) and the group's number of rows (``size``).

    Rows are ordered by ``order``, nulls first, text by code point; the order of rows
    equal in all of them is open. Without ``group`` all rows are one group; a null group is one too.
    Rows are dealt out by ranges and written once, so a retried task cannot number them anew.
    """
    part, place, first, count, one = (temp_name(t) for t in ("part", "place", "first", "count", "one"))
    key = group or one
    keys = [c for c in (group, *order) if c]
    ranges = rows.repartitionByRange(shuffle_partitions(rows.sparkSession), *keys).sortWithinPartitions(*keys)
    ranges = stored(ranges.withColumn(place, F.monotonically_increasing_id()), "ordered-rows")
    of_range, in_range = split_row_id(place)
    ranges = ranges.withColumns({part: of_range, place: in_range, one: F.lit(0)})
    runs = ranges.groupBy(part, key).agg(F.min(place).alias(first), F.count("*").alias(count))
    whole = Window.partitionBy(key)
    earlier = whole.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(part, key, (F.coalesce(F.sum(count).over(earlier), F.lit(0)) - F.col(first)).alias(first),
                       F.sum(count).over(whole).alias(size))
    return join_small(ranges, runs, [part, key]).select(*rows.columns, (F.col(first) + F.col(place)).alias(index), size)
