"""Reading numbers out of text cells.

Scores, times and counts are stored as text. Some numeric cells hold words
(``withdrawn``, ``DNA``), currency (``$12,480``) or slipped text (``57H``); all
of those must read as null rather than fail or be half-parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole cell that is an optional sign, digits with an optional point and
# fraction (or a point and digits), and an optional exponent. ``\z`` is the
# absolute end, so a trailing line feed does not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The same rule for DuckDB, whose full-match function anchors both ends.
NUMBER_PATTERN_SQL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def to_number(c: Column | str) -> Column:
    """The cell read as a double, or null when it is not wholly a number.

    The pattern guard keeps Spark's lenient parser from reading ``102F`` or
    ``1d`` as numbers; ``try_cast`` keeps ANSI mode from raising.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def number_sql(expr: str) -> str:
    """DuckDB expression equal to :func:`to_number` on ``expr``."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '{NUMBER_PATTERN_SQL}') "
        f"THEN TRY_CAST({expr} AS DOUBLE) END)"
    )
