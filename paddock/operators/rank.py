"""Dense rank of a score within a year or a competition.

``dense_rank()`` over a window partitioned by year would sort a whole season in
one task. The rank only depends on the distinct values of each group, so:

1. take the distinct (group, value) pairs - a shuffle on both columns, with
   map-side de-duplication, so a hot group is spread by its values;
2. range-partition the pairs on (group, value), sort each range, and number
   rows inside each range;
3. per (range, group) count the pairs; a group spanning several ranges adds
   the counts of its earlier ranges (at most one summary row per range);
4. join the ranks back on (group, value).

Nothing holds more than one range of pairs at a time, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.config import broadcast_allowed, materialize, shuffle_partitions
from paddock.functions import to_number
from paddock.operators.common import require_columns, temp_name

# monotonically_increasing_id puts the partition index in the upper 31 bits
# and the row's position in the partition in the lower 33.
_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def split_row_id(rid: str) -> tuple:
    """Partition index and position within the partition of a row id."""
    return (
        F.shiftright(F.col(rid), _POSITION_BITS),
        F.col(rid).bitwiseAND(F.lit(_POSITION_MASK)),
    )


def dense_ranks(pairs: DataFrame, key: str, value: str, out: str) -> tuple[DataFrame, int]:
    """Dense rank of ``value`` within ``key`` over distinct, non-null pairs.

    Returns ``key, value, out`` (computed from pairs materialised in the
    checkpoint folder) and the number of pairs.
    """
    spark = pairs.sparkSession
    rid, part, pos, first, count, before = (temp_name(t) for t in ("rid", "part", "pos", "first", "n", "before"))
    ordered = (
        pairs.repartitionByRange(shuffle_partitions(spark), F.col(key), F.col(value))
        .sortWithinPartitions(key, value)
        .withColumn(rid, F.monotonically_increasing_id())
    )
    ordered = materialize(ordered)
    pair_count = ordered.count()
    p, q = split_row_id(rid)
    ordered = ordered.select(key, value, p.alias(part), q.alias(pos))
    seg = ordered.groupBy(part, key).agg(F.min(pos).alias(first), F.count(F.lit(1)).alias(count))
    earlier = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.withColumn(before, F.coalesce(F.sum(count).over(earlier), F.lit(0)))
    seg_key = temp_name("segkey")
    seg = seg.withColumnRenamed(key, seg_key).withColumnRenamed(part, part + "_s")
    joined = ordered.join(
        seg,
        (ordered[part] == seg[part + "_s"]) & ordered[key].eqNullSafe(seg[seg_key]),
    )
    ranks = joined.select(
        key, value, (F.col(before) + F.col(pos) - F.col(first) + 1).cast("long").alias(out)
    )
    return ranks, pair_count


def ranked(df: DataFrame, column: str, within: str = "year", out: str | None = None) -> DataFrame:
    """Append ``<column>_rank``: 1 + the number of distinct smaller numbers in
    the row's group. Lowest first, ties share a rank, no gaps; a row whose
    value is not a number gets a null rank and does not shift the others.
    ``within`` is ``year``, ``competition`` or ``event`` (meaning competition).
    """
    key = "competition" if within == "event" else within
    if key not in ("year", "competition"):
        raise ValueError(f"within must be 'year', 'competition' or 'event', not {within!r}")
    require_columns(df, column, key)
    out = out or f"{column}_rank"
    k, v, r = temp_name("k"), temp_name("v"), temp_name("r")
    pairs = (
        df.select(F.col(key).alias(k), to_number(column).alias(v))
        .where(F.col(v).isNotNull())
        .distinct()
    )
    ranks, pair_count = dense_ranks(pairs, k, v, r)
    xv = temp_name("x")
    keyed = df.withColumn(xv, to_number(column))
    if broadcast_allowed(ranks, pair_count):
        joined = keyed.join(
            F.broadcast(ranks), keyed[key].eqNullSafe(ranks[k]) & (keyed[xv] == ranks[v]), "left"
        )
        return joined.select(*[keyed[c] for c in df.columns], F.col(r).alias(out))
    # Too many distinct values to broadcast: a shuffled join on (group, value),
    # with a value that holds a large share of the rows salted.
    from paddock.operators.join import salted_left_join

    # A null season is a group too, so groups are matched by a text that is never null.
    g = temp_name("g")
    named = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))
    joined = salted_left_join(keyed.withColumn(g, named(key)), ranks.select(named(k).alias(g), F.col(v).alias(xv), r), [g, xv])
    return joined.select(*df.columns, F.col(r).alias(out))
