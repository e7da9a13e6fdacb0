"""Grouped aggregation.

Every non-key column is read as a number and aggregated under its own name.
Spark runs these as a partial aggregate before the shuffle, so each task sends
at most one row per group it saw: a group holding a third of all rows costs no
more shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import to_number
from paddock.operators.common import require_columns

AGGREGATES = ("sum", "mean", "max", "min", "count")


def group_count(df: DataFrame, by: list[str]) -> DataFrame:
    """Rows per group: the keys and ``count``. A null key forms its own group."""
    if not by:
        raise ValueError("group needs at least one key")
    require_columns(df, *by)
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("count"))


def group_agg(df: DataFrame, by: list[str], agg: str, columns: list[str] | None = None) -> DataFrame:
    """Aggregate every non-key column (or ``columns``) read as a number.

    ``sum`` of a group without numbers is 0.0; ``mean``, ``max`` and ``min``
    are null there. With every column a key, the distinct keys are returned.
    """
    if agg == "count":
        return group_count(df, by)
    if agg not in AGGREGATES:
        raise ValueError(f"unknown aggregate {agg!r}; use one of {AGGREGATES}")
    if not by:
        raise ValueError("group needs at least one key")
    require_columns(df, *by)
    values = columns if columns is not None else [c for c in df.columns if c not in by]
    require_columns(df, *values)
    if not values:
        return df.select(*by).distinct()
    exprs = []
    for c in values:
        x = to_number(c)
        if agg == "sum":
            e = F.coalesce(F.sum(x), F.lit(0.0))
        elif agg == "mean":
            e = F.avg(x)
        elif agg == "max":
            e = F.max(x)
        else:
            e = F.min(x)
        exprs.append(e.alias(c))
    return df.groupBy(*by).agg(*exprs)


def group_sum(df: DataFrame, by: list[str]) -> DataFrame:
    return group_agg(df, by, "sum")


def group_mean(df: DataFrame, by: list[str]) -> DataFrame:
    return group_agg(df, by, "mean")


def group_max(df: DataFrame, by: list[str]) -> DataFrame:
    return group_agg(df, by, "max")


def group_min(df: DataFrame, by: list[str]) -> DataFrame:
    return group_agg(df, by, "min")
