"""Jobs over extracted results pages: the ingest steps one by one, the full
ingest, and cell-level views. Where the result is fully determined, a DuckDB
statement over the same pages table states it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.config import materialize, scratch_folder
from paddock.functions import PLACEHOLDERS
from paddock.ingest import (
    classify,
    clean_page_cells,
    document_years,
    even_rows,
    first_tables,
    header_style,
    ingest_pages,
    ingest_report,
    lap_tables,
    page_features,
    page_rows,
    page_section_flags,
    read_pages,
    resolve_pages,
    resolved_rows,
    select_documents,
    tie_marker_places,
)

# DuckDB forms of the cell rules: Unicode white space at either edge, the
# placeholder words, and a year in a file name (RE2 has no look-behind, so the
# neighbours are matched and the year taken from group 2).
_EDGE_SPACE_SQL = r"^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$"
_PLACEHOLDERS_SQL = ", ".join("'" + p.replace("'", "''") + "'" for p in PLACEHOLDERS)
_YEAR_SQL = r"(^|[^0-9])(20[0-9]{2})([^0-9]|$)"


def _clean_sql(expr: str) -> str:
    s = f"regexp_replace({expr}, '{_EDGE_SPACE_SQL}', '', 'g')"
    return f"(CASE WHEN {s} IN ({_PLACEHOLDERS_SQL}) THEN NULL ELSE {s} END)"


def _year_sql(expr: str) -> str:
    name = f"regexp_extract({expr}, '[^/]*$')"
    return f"(CASE WHEN regexp_matches({name}, '{_YEAR_SQL}') THEN CAST(regexp_extract({name}, '{_YEAR_SQL}', 2) AS BIGINT) END)"


def page_header_styles(spark: SparkSession, root: str) -> DataFrame:
    """Each page's first header cell, first-row width, rotated and reversed flags."""
    return header_style(read_pages(spark, root))


PAGE_HEADER_STYLES_SQL = """
SELECT path, page_no, t[1][1] AS first_cell, CAST(COALESCE(len(t[1]), 0) AS INTEGER) AS width,
       COALESCE(contains(t[1][1], chr(10)), false) AS rotated, COALESCE(t[1][1] = 'ecalP', false) AS reversed
FROM (SELECT path, page_no, tables[1] AS t FROM raw_pages WHERE len(tables) > 0)
"""


def cleaned_page_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every extracted cell with its position, raw text and cleaned value."""
    return clean_page_cells(read_pages(spark, root))


_CELLS_SQL = """
WITH t AS (SELECT path, page_no, tables, unnest(range(len(tables))) AS ti FROM raw_pages),
r AS (SELECT path, page_no, ti, tables[ti + 1] AS tb, unnest(range(len(tables[ti + 1]))) AS ri FROM t),
c AS (SELECT path, page_no, ti, ri, tb[ri + 1] AS rw, unnest(range(len(tb[ri + 1]))) AS ci FROM r)
"""

CLEANED_PAGE_CELLS_SQL = _CELLS_SQL + f"""
SELECT path, page_no, CAST(ti AS INTEGER) AS table_idx, CAST(ri AS INTEGER) AS row_idx,
       CAST(ci AS INTEGER) AS cell_idx, rw[ci + 1] AS raw, {_clean_sql('rw[ci + 1]')} AS cleaned
FROM c
"""


def place_cells(spark: SparkSession, root: str) -> DataFrame:
    """First cell of every row, cleaned, with tie markers removed as ``place``."""
    return tie_marker_places(read_pages(spark, root))


PLACE_CELLS_SQL = f"""
WITH t AS (SELECT path, page_no, tables, unnest(range(len(tables))) AS ti FROM raw_pages),
r AS (SELECT path, page_no, ti, tables[ti + 1] AS tb, unnest(range(len(tables[ti + 1]))) AS ri FROM t),
c AS (SELECT path, page_no, ti, ri, {_clean_sql('tb[ri + 1][1]')} AS cleaned FROM r)
SELECT path, page_no, CAST(ti AS INTEGER) AS table_idx, CAST(ri AS INTEGER) AS row_idx, cleaned,
       regexp_replace(cleaned, '[\\s\\p{{Z}}\\x{{85}}]*T$', '') AS place
FROM c WHERE cleaned IS NOT NULL
"""


def document_year_per_path(spark: SparkSession, root: str) -> DataFrame:
    """Each document's year from its file name, null when there is none."""
    return document_years(read_pages(spark, root))


DOCUMENT_YEAR_PER_PATH_SQL = f"SELECT DISTINCT path, {_year_sql('path')} AS year FROM raw_pages"


def documents_to_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Documents with a readable year in their file name."""
    return select_documents(read_pages(spark, root))


DOCUMENTS_TO_INGEST_SQL = f"""
SELECT * FROM (SELECT DISTINCT path, competition, {_year_sql('path')} AS year FROM raw_pages)
WHERE year IS NOT NULL AND year NOT IN (2008, 2010)
"""


def page_first_tables(spark: SparkSession, root: str) -> DataFrame:
    """Each page's first table, for pages with a table."""
    return first_tables(read_pages(spark, root))


PAGE_FIRST_TABLES_SQL = (
    "SELECT path, competition, page_no, tables[1] AS first_table FROM raw_pages WHERE len(tables) > 0"
)


def page_flags(spark: SparkSession, root: str) -> DataFrame:
    """Whether earlier pages of each page's document held dynamic events, an
    8-column design table, or efficiency."""
    return page_section_flags(read_pages(spark, root))


PAGE_FLAGS_SQL = """
WITH h AS (
  SELECT path, page_no, t[1][1] AS h0, COALESCE(len(t[1]), 0) AS n,
         COALESCE(t[1][1] = 'ecalP', false) AS rev, COALESCE(contains(t[1][1], chr(10)), false) AS rot,
         starts_with(COALESCE(t[1][1], ''), 'School') AS sch
  FROM (SELECT path, page_no, tables[1] AS t FROM raw_pages WHERE len(tables) > 0)),
f AS (
  SELECT *, COALESCE(MAX(CASE WHEN NOT rev AND NOT sch AND NOT rot AND n IN (17, 18, 21, 22) THEN 1 END)
                       OVER (PARTITION BY path ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 1 AS dyn,
            COALESCE(MAX(CASE WHEN rot AND NOT sch AND n = 8 THEN 1 END)
                       OVER (PARTITION BY path ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 1 AS des
  FROM h)
SELECT path, page_no, dyn, des,
       COALESCE(MAX(CASE WHEN (rev AND n = 11) OR (rev AND n = 7 AND dyn) OR (rot AND NOT sch AND n = 11 AND dyn) THEN 1 END)
                  OVER (PARTITION BY path ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 1 AS eff
FROM f
"""


def endurance_lap_rows(spark: SparkSession, root: str) -> DataFrame:
    """Endurance lap rows of every document, cleaned, laps by position."""
    return lap_tables(read_pages(spark, root))


def classified_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages with their event, header-row count, width and section flags."""
    c = classify(materialize(page_features(read_pages(spark, root))))
    return c.select(
        "path", "competition", "page_no", "event", "skip", F.col("n").alias("width"),
        F.col("h0").alias("first_cell"), "dyn", "des", "eff",
    )


def classified_page_rows(spark: SparkSession, root: str) -> DataFrame:
    """Data rows of classified pages, header and empty rows dropped."""
    return page_rows(read_pages(spark, root)).select("path", "competition", "page_no", "event", "row_idx", "cells")


def even_page_rows(spark: SparkSession, root: str) -> DataFrame:
    """Data rows as wide as the first data row of their document and event."""
    rows = even_rows(read_pages(spark, root))
    return rows.select("path", "competition", "page_no", "event", "row_idx", "cells", "width")


def named_page_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of selected documents with their layout's column names; pages of
    an unknown layout are marked ``unknown_layout``."""
    return resolved_rows(read_pages(spark, root)).select(
        "path", "competition", "year", "event", "page_no", "row_idx", "width", "names", "status", "cells"
    )


def resolved_pages(spark: SparkSession, root: str) -> DataFrame:
    """Per page: its event, data width and whether its document's rows are
    ``written`` or ``superseded`` by a later document for the same season."""
    return resolve_pages(read_pages(spark, root)).drop("rows")


def ingest_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Rows per document and event, by outcome, without writing anything."""
    return ingest_report(resolve_pages(read_pages(spark, root)))


def ingest_results_pages(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Ingest every page under ``root`` into event tables under ``out_root``
    (by default a new folder in the shared checkpoint folder) and report."""
    out_root = out_root or scratch_folder(spark, "ingested")
    return ingest_pages(spark, read_pages(spark, root), out_root)


def ingest_pages_incrementally(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Ingest the page files under ``root`` as a stream that stops when it has
    caught up, into ``out_root`` (by default a new folder in the shared
    checkpoint folder); returns the report as of each season's latest batch.
    Running it again over the same folders processes only new files."""
    from paddock.streaming import current_report, start_ingest_stream

    out_root = out_root or scratch_folder(spark, "ingested-stream")
    # Matches page files as well as folders of them, which a file name pattern would not look into.
    pages = f"{root.rstrip('/')}/raw_pages{{,*.parquet}}"
    query = start_ingest_stream(spark, pages, out_root, f"{out_root}/_stream_checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_report(spark, out_root)
