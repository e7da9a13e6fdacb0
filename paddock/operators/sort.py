"""Numeric sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import to_number
from paddock.operators.common import require_columns, temp_name


def sort_numeric(df: DataFrame, by: str, descending: bool = False) -> DataFrame:
    """Sort on ``by`` read as a number; null and non-numbers last either way.

    Ties have no defined order. A row id is the last sort key so that range
    partitioning splits a run of equal values (for instance every withdrawn
    team's null) across tasks instead of sending it to one.
    """
    require_columns(df, by)
    x = to_number(by)
    key = x.desc_nulls_last() if descending else x.asc_nulls_last()
    tie = temp_name("tie")
    columns = df.columns
    return (
        df.withColumn(tie, F.monotonically_increasing_id())
        .orderBy(key, F.col(tie))
        .select(*columns)
    )
