"""Cell-level views of extracted pages: every cell cleaned, place cells without
tie markers, document years, and endurance lap tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.config import materialize
from paddock.functions import clean_cell, extract_year, strip_tie_marker
from paddock.ingest.pages import classify, extract_rows, page_features, with_event_widths
from paddock.schemas import LAP_EVENT


def exploded_cells(pages: DataFrame) -> DataFrame:
    """One row per cell: ``path, page_no, table_idx, row_idx, cell_idx, raw``."""
    t = pages.select("path", "page_no", F.posexplode("tables").alias("table_idx", "table"))
    r = t.select("path", "page_no", "table_idx", F.posexplode("table").alias("row_idx", "row"))
    return r.select(
        "path", "page_no", "table_idx", "row_idx", F.posexplode("row").alias("cell_idx", "raw")
    )


def clean_page_cells(pages: DataFrame) -> DataFrame:
    """Every extracted cell with its cleaned value: edge white space stripped,
    placeholders null."""
    return exploded_cells(pages).withColumn("cleaned", clean_cell("raw"))


def tie_marker_places(pages: DataFrame) -> DataFrame:
    """The first cell of every row, cleaned, with its tie marker removed as
    ``place``; rows whose first cell cleans to null are left out."""
    t = pages.select("path", "page_no", F.posexplode("tables").alias("table_idx", "table"))
    r = t.select("path", "page_no", "table_idx", F.posexplode("table").alias("row_idx", "row"))
    c = r.select("path", "page_no", "table_idx", "row_idx", clean_cell(F.get(F.col("row"), 0)).alias("cleaned"))
    return c.where(F.col("cleaned").isNotNull()).withColumn("place", strip_tie_marker("cleaned"))


def document_years(pages: DataFrame) -> DataFrame:
    """``path, year`` per distinct document; null when the name has no year."""
    return pages.select("path").distinct().withColumn("year", extract_year("path"))


def lap_tables(pages: DataFrame) -> DataFrame:
    """Endurance lap rows of every document, cleaned: ``path, page_no,
    row_idx, Team, CarNum, laps`` with laps in position order. The first data
    row sets a document's width; rows of other widths, and documents whose
    width is 2 or less, give nothing. Pages are classified on the narrow
    per-page table; cells are read once, for the lap pages only."""
    classified = classify(materialize(page_features(pages))).where(F.col("event") == LAP_EVENT)
    laps = with_event_widths(classified).where(F.col("width") > 2).select("path", "page_no", "skip", "width")
    rows = extract_rows(pages, laps, [])
    return rows.select(
        "path", "page_no", "row_idx",
        clean_cell(F.get(F.col("cells"), 0)).alias("Team"),
        clean_cell(F.get(F.col("cells"), 1)).alias("CarNum"),
        F.transform(F.slice("cells", 3, F.col("width") - 2), lambda c: clean_cell(c)).alias("laps"),
    )
