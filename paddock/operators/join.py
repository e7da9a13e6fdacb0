"""Left join to another view on one shared column."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from paddock.config import broadcast_allowed, materialize, shuffle_partitions
from paddock.operators.common import require_columns, temp_name
from paddock.sources.tables import Source

# Salts of rows without a key. They have no partners to repeat, so many salts cost nothing.
NULL_SALTS = 1 << 20


def hot_keys(df: DataFrame, on: list[str], share: float) -> tuple[list, int]:
    """Keys (tuples over ``on``, no nulls) holding more than ``share`` of
    ``df``'s rows, with their counts, largest first, and the row count. Fewer
    than ``1 / share`` keys can qualify."""
    total = df.count()
    present = F.lit(True)
    for c in on:
        present = present & F.col(c).isNotNull()
    counts, n = df.where(present).groupBy(*on), temp_name("n")
    hot = counts.agg(F.count(F.lit(1)).alias(n)).where(F.col(n) > share * total).collect()
    return sorted(((tuple(r[c] for c in on), r[n]) for r in hot), key=lambda x: -x[1]), total


def salted_left_join(
    left: DataFrame, right: DataFrame, on: str | list[str], share: float | None = None
) -> DataFrame:
    """``left.join(right, on, "left")`` with hot and null keys spread over many tasks.

    A key holding more than ``share`` of a side's rows (by default one shuffle
    partition's worth) would put all of them, and all their partners, in one
    task. The rows of the heavy side get a salt from their row id, and the
    other side's rows are repeated once per salt, so every pair still meets
    exactly once. Where both sides are heavy, each is salted against the other.
    Null keys match nothing and are dealt evenly. The hot keys and their salt
    counts form a small table (at most two rows per shuffle partition) that is
    broadcast to tag both sides.
    """
    keys = [on] if isinstance(on, str) else list(on)
    spark = left.sparkSession
    parts = shuffle_partitions(spark)
    share = share if share is not None else 1.0 / parts

    def salts(df: DataFrame) -> dict[tuple, int]:
        hot, total = hot_keys(df, keys, share)
        return {k: min(parts, math.ceil(n / max(1, total * share))) for k, n in hot}

    of_left, of_right = salts(left), salts(right)
    # Salts come from the rows' positions, which a retried task may find changed after a shuffle; written rows keep theirs.
    left, right = (materialize(df) if hot else df for df, hot in ((left, of_left), (right, of_right)))
    n_left, n_right, i, j = (temp_name(t) for t in ("nleft", "nright", "i", "j"))
    schema = left.select(*keys).schema.add(n_left, IntegerType()).add(n_right, IntegerType())
    tags = F.broadcast(spark.createDataFrame(
        [(*k, of_left.get(k, 1), of_right.get(k, 1)) for k in {**of_left, **of_right}], schema
    ))
    has_null = F.lit(False)
    for c in keys:
        has_null = has_null | F.col(c).isNull()
    dealt = lambda n: F.pmod(F.monotonically_increasing_id(), n).cast("int")
    repeated = lambda n: F.explode(F.sequence(F.lit(0), F.coalesce(F.col(n), F.lit(1)) - 1))
    tagged_left = left.join(tags, on=keys, how="left").withColumn(
        i, dealt(F.when(has_null, F.lit(NULL_SALTS)).otherwise(F.coalesce(n_left, F.lit(1))))
    )
    tagged_right = right.join(tags, on=keys, how="left").withColumn(i, repeated(n_left)).drop(n_left)
    heavy = F.coalesce(F.col(n_right), F.lit(1)) > 1
    joined = tagged_left.where(~heavy).drop(n_left, n_right).join(
        tagged_right.where(~heavy).drop(n_right), on=[*keys, i], how="left"
    ).drop(i)
    if not of_right:
        return joined
    # These keys have partners on the right, so no left row can be left over.
    pairs = tagged_left.where(heavy).withColumn(j, repeated(n_right)).drop(n_left, n_right).join(
        tagged_right.where(heavy).withColumn(j, dealt(F.col(n_right))).drop(n_right), on=[*keys, i, j]
    ).drop(i, j)
    return joined.unionByName(pairs)


def join_view(df: DataFrame, source: Source, view: str, on: str, suffix: str = "_right") -> DataFrame:
    """Left-join ``view`` (read with the source's seasons) on column ``on``.

    The key is matched by value only - joining on ``Team`` pairs a row with
    that team's profile rows of every season in the source, so rows multiply.
    A null key matches nothing. Right columns whose names clash get
    ``suffix``; the key appears once. The right side is counted and, if small
    enough, broadcast, which no hot key can slow down. Otherwise keys holding
    a large share of the rows are salted (see :func:`salted_left_join`).
    """
    right = source.view(view)
    require_columns(df, on)
    require_columns(right, on)
    taken = set(df.columns)
    renamed, right_names = [F.col(on)], []
    for c in right.columns:
        if c == on:
            continue
        new = c
        if c in taken:
            new = c + suffix
            if new in taken or new in right.columns:
                raise ValueError(f"cannot rename clashing column {c!r}: {new!r} is taken")
        renamed.append(F.col(c).alias(new))
        right_names.append(new)
    right = right.select(*renamed)
    if broadcast_allowed(right, right.count()):
        joined = df.join(F.broadcast(right), on, "left")
    else:
        joined = salted_left_join(df, right, [on])
    return joined.select(*df.columns, *right_names)
