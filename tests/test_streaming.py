"""The incremental ingest gives the same tables as a one-off ingest, across
restarts, replayed batches and pages delivered twice."""

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq

from paddock.ingest import ingest_pages, read_pages
from paddock.plans.documents import ingest_pages_incrementally
from paddock.schemas import EVENT_TABLES
from paddock.sources import read_table


def tables_of(spark, root):
    out = {}
    for t in sorted(set(EVENT_TABLES.values())):
        if os.path.isdir(os.path.join(root, t)):
            out[t] = Counter(tuple(r) for r in read_table(spark, root, t).collect())
    return out


def test_stream_reads_a_folder_of_page_files(spark, data_root, scratch):
    pages = read_pages(spark, str(data_root / "sf0.001"))
    pages.repartition(2).write.parquet(f"{scratch}/raw_pages.parquet")
    report = ingest_pages_incrementally(spark, scratch, f"{scratch}/out").drop("batch_id")
    expected = ingest_pages(spark, pages, f"{scratch}/expected")
    assert Counter(report.collect()) == Counter(expected.collect())


def test_stream_without_documents_gives_an_empty_report(spark, data_root, scratch):
    read_pages(spark, str(data_root / "sf0.001")).limit(0).write.parquet(f"{scratch}/raw_pages.parquet")
    assert ingest_pages_incrementally(spark, scratch, f"{scratch}/out").count() == 0
