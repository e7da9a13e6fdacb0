"""Normalisation of a score within a year or a competition.

A window partitioned by ``year`` would send a whole season, however large, to
one task. Instead each statistic is computed by a grouped aggregate (partial
aggregation before the shuffle, one row per group) and joined back; the
summary has one row per season or competition, so it is broadcast after its
size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions import to_number
from paddock.operators.common import join_small, require_columns, temp_name

METHODS = ("zscore", "pct_gap")


def _within(within: str) -> str:
    if within == "event":
        return "competition"
    if within not in ("year", "competition"):
        raise ValueError(f"within must be 'year' or 'competition', not {within!r}")
    return within


def normalize_columns(df: DataFrame, columns: list[str], method: str, within: str) -> DataFrame:
    """Append ``<column>_zscore`` or ``<column>_pct_gap`` for each column.

    * ``zscore`` = (x - mean) / sample standard deviation of the numbers in the
      group; null when x is null, the group has fewer than two numbers, or the
      deviation is 0.
    * ``pct_gap`` = (max - x) / max, a fraction measured from the group's
      largest number (also for times); null when x is null or max is 0.

    All columns share one aggregation pass and one join.
    """
    if method not in METHODS:
        raise ValueError(f"unknown method {method!r}; use one of {METHODS}")
    key = _within(within)
    require_columns(df, key, *columns)
    original = df.columns
    stats_exprs = []
    outputs = []
    for c in columns:
        x = to_number(c)
        if method == "zscore":
            mean, sd = temp_name("mean"), temp_name("sd")
            stats_exprs += [F.avg(x).alias(mean), F.stddev_samp(x).alias(sd)]
            outputs.append(F.try_divide(x - F.col(mean), F.col(sd)).alias(f"{c}_zscore"))
        else:
            top = temp_name("max")
            stats_exprs.append(F.max(x).alias(top))
            outputs.append(F.try_divide(F.col(top) - x, F.col(top)).alias(f"{c}_pct_gap"))
    stats = df.groupBy(key).agg(*stats_exprs)
    joined = join_small(df, stats, [key])
    return joined.select(*[F.col(c) for c in original], *outputs)


def normalize(df: DataFrame, column: str, method: str, within: str) -> DataFrame:
    """Append one normalised column; see :func:`normalize_columns`."""
    return normalize_columns(df, [column], method, within)


def normalize_zscore(df: DataFrame, column: str, within: str = "year") -> DataFrame:
    return normalize(df, column, "zscore", within)


def normalize_pct_gap(df: DataFrame, column: str, within: str = "year") -> DataFrame:
    return normalize(df, column, "pct_gap", within)
