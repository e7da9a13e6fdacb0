"""Cleaning of extracted cells and reading of document names and headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space in the Unicode sense (space, tab, line feed,
# no-break space, ...). Spark's ``trim`` removes only spaces.
EDGE_SPACE = r"(?U)^\s+|\s+$"

# Cell values that mean "no value" once stripped; matched case-sensitively.
PLACEHOLDERS = ["", "-", "DNF", "DNS", "DSQ", "pres only", "RFP", "N/A"]

# A tie marker at the end of a place cell: '106 T' and '106T' both mean 106.
TIE_MARKER = r"(?U)\s*T$"

# First four-digit year starting with 20 that has no digit on either side.
YEAR_IN_NAME = r"(?<!\d)(20\d{2})(?!\d)"

# Header text of older documents is mirrored: 'Place' is extracted as this.
REVERSED_PLACE = "ecalP"


def clean_cell(c: Column | str) -> Column:
    """Strip edge white space; placeholders become null. Null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    stripped = F.regexp_replace(c, EDGE_SPACE, "")
    return F.when(~stripped.isin(PLACEHOLDERS), stripped)


def strip_tie_marker(c: Column | str) -> Column:
    """Remove one final capital ``T`` and any white space before it."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, TIE_MARKER, "")


def file_name(path: Column | str) -> Column:
    """Text after the last ``/`` of a path."""
    path = F.col(path) if isinstance(path, str) else path
    return F.substring_index(path, "/", -1)


def extract_year(path: Column | str) -> Column:
    """The year in a document's file name as a bigint, or null."""
    name = file_name(path)
    return F.when(name.rlike(YEAR_IN_NAME), F.regexp_extract(name, YEAR_IN_NAME, 1).cast("bigint"))


def is_rotated(cell: Column) -> Column:
    """Header printed one character per line, extracted with line feeds."""
    return F.coalesce(cell, F.lit("")).contains("\n")


def is_reversed(cell: Column) -> Column:
    """Header printed mirrored, so 'Place' reads 'ecalP'."""
    return F.coalesce(cell == F.lit(REVERSED_PLACE), F.lit(False))
