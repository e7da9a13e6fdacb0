"""The ingest job: extracted pages in, cleaned event tables out.

1. choose documents by the year in their file name;
2. classify each page, keep its data rows, drop ragged rows;
3. name cells by the (event, width) layout registry;
4. per competition, year and event keep the document whose path sorts last;
5. stage the rows to be written once, partitioned by event, in the shared
   checkpoint folder; rows of other outcomes are only counted, per page;
6. write each event table from its staged partition: cells cleaned (edge
   white space stripped, placeholders null, tie markers removed from
   ``Place``), partitioned by competition and year, replacing only the
   seasons written.

Returns the per-document, per-event report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.config import materialize, scratch_folder
from paddock.functions import clean_cell, strip_tie_marker
from paddock.ingest.pages import cell, ingest_report, layout_names, resolve_pages, resolved_rows
from paddock.schemas import EVENT_TABLES, LAP_EVENT, MAX_STORED_LAPS, TABLE_COLUMNS, lap_columns
from paddock.sinks.files import write_many

RAW_PAGES_SCHEMA = "path string, competition string, page_no int, tables array<array<array<string>>>"


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    """The extracted pages table under ``root``."""
    root = root.rstrip("/")
    try:
        return spark.read.schema(RAW_PAGES_SCHEMA).parquet(f"{root}/raw_pages.parquet")
    except AnalysisException:
        return spark.read.schema(RAW_PAGES_SCHEMA).parquet(f"{root}/raw_pages")


def event_table_rows(staged: DataFrame, event: str, columns: list[str]) -> DataFrame:
    """Cleaned rows of one event in its stored column layout."""
    rows = staged.where(F.col("event") == event).withColumn("names", layout_names(F.lit(event), F.col("width")))
    out = []
    for c in columns:
        value = clean_cell(cell("names", "cells", c))
        if c == "Place":
            value = strip_tie_marker(value)
        out.append(value.alias(c))
    return rows.select(*out, "year", "competition")


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this job created."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def ingest_pages(
    spark: SparkSession, pages: DataFrame, out_root: str, fmt: str | Sequence[str] = "parquet"
) -> DataFrame:
    """Ingest extracted ``pages`` into event tables under ``out_root``.

    ``fmt`` is ``parquet``, ``csv`` or a list of both; with several formats
    each goes to ``<out_root>/<format>/<table>/`` from the same staged rows.

    Returns ``path, competition, year, event, width, status, rows`` where
    status is ``written``, ``superseded`` or ``unknown_layout``. A page is
    identified by (path, page_no); callers that may deliver a page twice pass
    the pages through :func:`paddock.ingest.unique_pages` first.
    """
    out_root = out_root.rstrip("/")
    resolution = materialize(resolve_pages(pages))
    report = materialize(ingest_report(resolution))
    written = resolution.where(F.col("status") == "written").drop("rows")
    stage = scratch_folder(spark, "ingest-stage")
    try:
        rows = resolved_rows(pages, written).select("competition", "year", "cells", "width", "event")
        rows.write.partitionBy("event").parquet(stage)
        staged = spark.read.schema(rows.schema).parquet(stage)
        # The widest layout of each event that has rows to write.
        present = {r["event"]: r["width"] for r in report.where(F.col("status") == "written")
                   .groupBy("event").agg(F.max("width").alias("width")).collect()}
        formats = [fmt] if isinstance(fmt, str) else list(fmt)
        writes = []
        for event, table in EVENT_TABLES.items():
            if event not in present:
                continue
            if event == LAP_EVENT:
                columns = lap_columns(max(MAX_STORED_LAPS, present[event] - 2))
            else:
                columns = TABLE_COLUMNS[table]
            rows = event_table_rows(staged, event, columns)
            for f in formats:
                base = out_root if len(formats) == 1 else f"{out_root}/{f}"
                writes.append((rows, f"{base}/{table}", f))
        write_many(writes)
    finally:
        _remove_own_folder(spark, stage)
    return report
