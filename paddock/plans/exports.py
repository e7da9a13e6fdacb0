"""Export jobs: stored tables to partitioned Parquet or CSV, and the overall
standings view to Arrow IPC files. Each writes when called, into a folder
given by the caller or, by default, a new folder in the shared checkpoint
folder, and returns what it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.config import scratch_folder
from paddock.sinks import export_arrow, write_event_tables
from paddock.sources import Source


def standings_to_arrow(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the overall standings view as Arrow IPC files; return the manifest."""
    out = out or scratch_folder(spark, "arrow-export")
    return export_arrow(Source(spark, root).view("overall_standings"), out)


def event_tables_to_parquet(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every stored event table as zstd Parquet partitioned by season."""
    out = out or scratch_folder(spark, "parquet-export")
    return write_event_tables(spark, root, out, "parquet")


def event_tables_to_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every stored event table as headed CSV partitioned by season."""
    out = out or scratch_folder(spark, "csv-export")
    return write_event_tables(spark, root, out, "csv")
