"""Joining a small keyed summary back onto a large frame."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.config import BROADCAST_ROW_LIMIT, broadcast_allowed, materialize


def temp_name(tag: str) -> str:
    """A column name that cannot clash with a user column."""
    return f"__{tag}_{uuid.uuid4().hex[:8]}"


def join_small(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    how: str = "left",
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join a keyed summary onto a large frame, null keys matching null keys.

    ``small`` is first materialised in the shared checkpoint folder and
    counted. Within ``row_limit`` rows and the size estimate of
    :func:`paddock.config.broadcast_allowed` it is broadcast, so the large
    side is not shuffled and a hot key costs nothing extra. Beyond that the
    join is shuffled and adaptive execution splits skewed partitions of the
    large side. The key columns of ``small`` are dropped from the result.
    """
    small = materialize(small)
    rows = small.count()
    # A checkpoint keeps its source's column ids, so the keys get fresh names
    # to keep the join condition unambiguous.
    renamed = {k: temp_name("key") for k in keys}
    right = small.select(*[F.col(c).alias(renamed.get(c, c)) for c in small.columns])
    if rows <= row_limit and broadcast_allowed(small, rows):
        right = F.broadcast(right)
    cond = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys]
    out = big.join(right, cond, how)
    return out.drop(*renamed.values())
