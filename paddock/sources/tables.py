"""Reading stored event tables.

A table is found under a root folder in one of two layouts:

* ``<root>/<table>.parquet`` - one Parquet dataset whose rows carry ``year``
  and ``competition`` as ordinary columns;
* ``<root>/<table>/competition=<c>/year=<y>/...`` - the partitioned layout the
  writers in :mod:`paddock.sinks` produce (Parquet or CSV);
* ``<root>/competition=<c>/year=<y>/<file>.parquet`` (or ``.csv``) - every
  table of a season in one folder, told apart by file name (the lap table's
  file is ``enduranceLap``); CSV headers may differ between seasons.

Filters on ``year`` and ``competition`` prune folders before any file is
opened.

Reads always use the table's declared all-text schema, so a file whose layout
lacks a column yields nulls there instead of dropping the column.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.schemas import MAX_STORED_LAPS, TABLE_COLUMNS, VIEWS, lap_columns, table_schema

# File names of tables stored side by side in one season folder.
SHARED_FOLDER_FILES = {"endurance_lap": "enduranceLap"}


def read_table(
    spark: SparkSession,
    root: str,
    table: str,
    fmt: str = "parquet",
    file_columns: list[str] | None = None,
    years: list[int] | None = None,
    competitions: list[str] | None = None,
) -> DataFrame:
    """Scan every file of one stored table, adding ``year`` and ``competition``.

    ``fmt`` is ``parquet`` or ``csv``; CSV is read with the header the writers
    produce. ``file_columns`` overrides the stored column list, for tables
    written with another layout. ``years`` and ``competitions`` restrict the
    seasons read (see :func:`prune`).
    """
    root = root.rstrip("/")
    if fmt == "csv":
        df = read_csv_table(spark, root, table, file_columns, years, competitions)
    elif fmt == "parquet":
        df = read_parquet_table(spark, root, table, file_columns)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return prune(df, years, competitions)


def read_parquet_table(spark: SparkSession, root: str, table: str, file_columns: list[str] | None = None) -> DataFrame:
    """The table's Parquet files, from the first layout that ``root`` has."""
    season_files = f"{SHARED_FOLDER_FILES.get(table, table)}.parquet"
    for path, names in ((f"{root}/{table}.parquet", None), (f"{root}/{table}", None), (root, season_files)):
        reader = lambda: spark.read.option("pathGlobFilter", names) if names else spark.read
        try:
            columns = file_columns
            if table == "endurance_lap" and columns is None:
                columns = lap_columns_of(reader().option("mergeSchema", True).parquet(path).columns)
            schema = table_schema(table, columns)
            df = reader().schema(schema).parquet(path)
        except AnalysisException:
            continue
        # With a declared schema, a root without any matching file would read as no rows.
        if names is None or df.inputFiles():
            # Partition columns come back in folder order; keep the declared order.
            return df.select(*schema.fieldNames())
    raise ValueError(f"no table {table!r} under {root}")


def read_csv_table(
    spark: SparkSession,
    root: str,
    table: str,
    file_columns: list[str] | None = None,
    years: list[int] | None = None,
    competitions: list[str] | None = None,
) -> DataFrame:
    """The table's CSV files, from its own folder or from the season folders.

    In its own folder all files have the declared columns. Lap tables, whose
    width differs from season to season, and files in season folders are read
    with their own headers.
    """
    own, season_files = f"{root}/{table}", f"{SHARED_FOLDER_FILES.get(table, table)}.csv"
    try:
        lines = spark.read.text(own)
        if table != "endurance_lap" or file_columns is not None or not lines.inputFiles():
            schema = table_schema(table, file_columns)
            return spark.read.schema(schema).options(**CSV_OPTIONS).csv(own).select(*schema.fieldNames())
        base = own
    except AnalysisException:
        try:
            lines, base = spark.read.option("pathGlobFilter", season_files).text(root), root
        except AnalysisException:
            lines = None
        if lines is None or not lines.inputFiles():
            raise ValueError(f"no table {table!r} under {root}") from None
    layouts = files_by_header(prune(lines, years, competitions))
    columns = file_columns
    if columns is None:
        columns = TABLE_COLUMNS[table]
        if table == "endurance_lap":
            columns = lap_columns_of([name for names in layouts for name in names])
    schema = table_schema(table, columns)
    frames = [spark.createDataFrame([], schema)]
    for names, files in layouts.items():
        cells = table_schema(table, [f"_c{i}" for i in range(len(names))])
        df = spark.read.schema(cells).options(**CSV_OPTIONS, basePath=base).csv(files)
        frames.append(df.select(*[F.col(f"_c{names.index(c)}").alias(c) for c in columns if c in names], "year", "competition"))
    return union_layouts(frames)


CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True}


def files_by_header(lines: DataFrame) -> dict[tuple[str, ...], list[str]]:
    """The files behind ``lines`` (a text scan) by the column names in their first line.

    A file's first line is the first one of the task that reads the file's
    start, however files are packed into tasks. One name per file comes to the
    driver, which lists the files anyway.
    """
    first = (
        lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                     F.monotonically_increasing_id().alias("row"))
        .where("start = 0")
        .groupBy("file")
        .agg(F.min_by("value", "row").alias("header"))
    )
    found: dict[tuple[str, ...], list[str]] = {}
    for row in first.orderBy("file").collect():
        names = next(csv.reader([row["header"].removeprefix("\ufeff")]), [])
        found.setdefault(tuple(names), []).append(unquote(row["file"]))
    return found


def lap_columns_of(names: Iterable[str]) -> list[str]:
    """Columns of the lap table up to the last lap among ``names``."""
    laps = [int(c[3:]) for c in names if c.startswith("Lap") and c[3:].isdigit()]
    return lap_columns(max([MAX_STORED_LAPS, *laps]))


def union_layouts(frames: Iterable[DataFrame]) -> DataFrame:
    """Append tables of different layouts, matching columns by name.

    A column missing from one input is null in its rows; duplicates are kept.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def in_list(c: Column, values: list | None) -> Column | None:
    """Membership test; ``None`` means no restriction, ``[]`` matches nothing."""
    if values is None:
        return None
    values = list(values)
    if not values:
        return F.lit(False)
    return c.isin(values)


@dataclass(frozen=True)
class Source:
    """A root of stored tables restricted to some seasons.

    ``years`` and ``competitions`` are the seasons to read; ``None`` reads all
    of them and an empty list reads none. ``tables`` may hold ready DataFrames
    by table name, used instead of reading ``root``.
    """

    spark: SparkSession
    root: str | None = None
    years: list[int] | None = None
    competitions: list[str] | None = None
    fmt: str = "parquet"
    tables: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        """The stored table ``name`` restricted to this source's seasons."""
        if name in self.tables:
            df = self.tables[name]
        elif self.root is not None:
            df = read_table(self.spark, self.root, name, self.fmt, years=self.years, competitions=self.competitions)
        else:
            raise ValueError(f"no table {name!r} and no root to read it from")
        return prune(df, self.years, self.competitions)

    def view(self, name: str) -> DataFrame:
        """The named view over this source."""
        return view(self, name)


def prune(df: DataFrame, years: list[int] | None, competitions: list[str] | None) -> DataFrame:
    """Keep the rows of the listed years and competitions."""
    conds = [
        c for c in (
            in_list(F.col("year"), None if years is None else [int(y) for y in years]),
            in_list(F.col("competition"), competitions),
        ) if c is not None
    ]
    for c in conds:
        df = df.where(c)
    return df


def view(source: Source, name: str) -> DataFrame:
    """Project a stored table onto a view's declared columns.

    A declared column the table lacks is null. ``dynamic_events`` and
    ``static_events`` have no ``year`` or ``competition`` column; their rows
    are still chosen by the source's seasons.
    """
    if name not in VIEWS:
        raise ValueError(f"unknown view {name!r}; known: {sorted(VIEWS)}")
    table, columns = VIEWS[name]
    df = source.table(table)
    present = set(df.columns)
    return df.select(
        *[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns]
    )
