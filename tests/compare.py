"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = [
    "overall", "team_information", "endurance_lap", "accel", "skid", "autocross",
    "endurance", "efficiency", "design", "presentation", "cost", "raw_pages",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def normal(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v + 0.0:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def same_multiset(a: list[tuple], b: list[tuple]) -> tuple[bool, str]:
    ca = Counter(tuple(normal(v) for v in r) for r in a)
    cb = Counter(tuple(normal(v) for v in r) for r in b)
    if ca == cb:
        return True, ""
    only_a = list((ca - cb).elements())[:5]
    only_b = list((cb - ca).elements())[:5]
    return False, f"{len(a)} vs {len(b)} rows; only spark: {only_a}; only duckdb: {only_b}"
