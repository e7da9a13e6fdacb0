"""Column expressions: number reading, cell cleaning, names and headers."""

from paddock.functions.numbers import NUMBER_PATTERN, number_sql, to_number
from paddock.functions.text import (
    PLACEHOLDERS,
    clean_cell,
    extract_year,
    file_name,
    is_reversed,
    is_rotated,
    strip_tie_marker,
)

__all__ = [
    "NUMBER_PATTERN",
    "PLACEHOLDERS",
    "clean_cell",
    "extract_year",
    "file_name",
    "is_reversed",
    "is_rotated",
    "number_sql",
    "strip_tie_marker",
    "to_number",
]
