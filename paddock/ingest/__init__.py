"""Ingest of extracted results pages into partitioned event tables."""

from paddock.ingest.cells import clean_page_cells, document_years, exploded_cells, lap_tables, tie_marker_places
from paddock.ingest.job import RAW_PAGES_SCHEMA, ingest_pages, read_pages

__all__ = [
    "RAW_PAGES_SCHEMA",
    "clean_page_cells",
    "document_years",
    "exploded_cells",
    "ingest_pages",
    "lap_tables",
    "read_pages",
    "tie_marker_places",
]
