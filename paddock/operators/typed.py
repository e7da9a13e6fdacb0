"""Standings as typed rows, with the rows that can't be read set aside.

Stored cells are text. Most hold what their column says; some hold a status word
instead of a total, some slipped (the team's first letter stands at the end of
the car number), and some are unreadable. Every stored row goes to one of two
tables: the typed one, or the quarantine, which keeps its cells as they were.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.config import materialize
from paddock.functions import to_number
from paddock.operators.common import require_columns, temp_name

# What stands in the total's cell of a team that has none.
STATUS_WORDS = ["withdrawn", "pres only", "forfeit"]
WHOLE_NUMBER = r"^[0-9]{1,18}\z"
# A car number that took the first letter of the team's name along.
SLIPPED_CAR = r"^([0-9]+)(\p{L})\z"


class TypedRows(NamedTuple):
    typed: DataFrame
    quarantined: DataFrame


def typed_rows(df: DataFrame, whole: list[str], numbers: list[str], total: str, car: str = "CarNum", team: str = "Team") -> TypedRows:
    """Split ``df`` into typed rows and rows that can't be read.

    ``whole`` columns must hold up to 18 digits, ``numbers`` a number, and ``total`` a number or one of the status words in
    any case, which goes to the column ``status``; each may be null. Slipped letters are put back first. Rows equal in
    every column after that count once; all others are in exactly one of the two tables. In ``quarantined`` the
    cells are as stored. An empty table gives two empty ones.
    """
    require_columns(df, car, team, total, *whole, *numbers)
    as_stored = temp_name("stored")
    slipped = F.col(car).rlike(SLIPPED_CAR) & F.col(team).isNotNull()
    mended = df.withColumns({
        car: F.when(slipped, F.regexp_extract(car, SLIPPED_CAR, 1)).otherwise(F.col(car)),
        team: F.when(slipped, F.concat(F.regexp_extract(car, SLIPPED_CAR, 2), team)).otherwise(F.col(team)),
        as_stored: F.struct(F.col(car).alias(car), F.col(team).alias(team)),
    })
    # Written once: both tables come from the same pass and the same choice among repeated rows.
    rows = materialize(mended.groupBy(*df.columns).agg(F.min(as_stored).alias(as_stored)))
    word = F.lower(total)
    readable = F.col(total).isNull() | to_number(total).isNotNull() | word.isin(STATUS_WORDS)
    for c in whole:
        readable = readable & (F.col(c).isNull() | F.col(c).rlike(WHOLE_NUMBER))
    for c in numbers:
        readable = readable & (F.col(c).isNull() | to_number(c).isNotNull())
    columns = []
    for c in df.columns:
        if c in whole:
            columns.append(F.col(c).try_cast("bigint").alias(c))
        elif c in numbers or c == total:
            columns.append(to_number(c).alias(c))
        else:
            columns.append(F.col(c))
        if c == total:
            columns.append(F.when(word.isin(STATUS_WORDS), word).alias("status"))
    stored = [F.col(as_stored)[c].alias(c) if c in (car, team) else F.col(c) for c in df.columns]
    return TypedRows(rows.where(readable).select(columns), rows.where(~readable).select(stored))
