"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.joining import join_small, temp_name

__all__ = ["join_small", "require_columns", "split_by_group_size", "temp_name"]

# A group of up to this many rows may be brought together in one task.
GROUP_ROWS = 20_000


def split_by_group_size(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of groups of up to :data:`GROUP_ROWS` rows, and the rows of larger groups.

    A small group can be brought together in one task, where all that is done within it needs no further shuffle. The larger
    ones need a method that leaves them spread out. Of these there are few: each takes up more than so many rows of the table.
    """
    large = temp_name("large")
    sizes = df.groupBy(*keys).agg((F.count("*") > GROUP_ROWS).alias(large)).where(large)
    rows = join_small(df, sizes, keys)
    return rows.where(F.col(large).isNull()).drop(large), rows.where(large).drop(large)


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ``ValueError`` unless every name is a column of ``df``.

    Spark quietly resolves a filter or sort on a column a projection dropped,
    so operators check their inputs themselves.
    """
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; available: {df.columns}")
