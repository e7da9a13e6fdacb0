"""Arrow IPC export.

Each partition of the frame is written by its own task as one Arrow IPC file
(file format). A task writes to a hidden temporary name and renames it to a
name fixed by the export run and the partition index, so a retried or
speculative attempt replaces the file instead of adding one, and a killed
attempt leaves only a temporary file, which the export removes when the job
ends. Empty partitions write nothing. The result is a manifest with one row
per file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

MANIFEST_SCHEMA = "path string, rows bigint"


def _filesystem(folder: str):
    """A pyarrow filesystem and the path within it for a folder or URI."""
    from urllib.parse import urlparse

    from pyarrow import fs

    scheme = urlparse(folder).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), urlparse(folder).path if scheme else folder
    return fs.FileSystem.from_uri(folder)


def export_arrow(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` as Arrow IPC files; return ``path, rows``.

    The export runs when this is called; the returned manifest is a small
    frame of the files written, one per non-empty partition.
    """
    run = uuid.uuid4().hex[:12]
    folder = folder.rstrip("/")
    filesystem, base = _filesystem(folder)
    filesystem.create_dir(base, recursive=True)

    def write_partition(batches):
        # Runs in the Python worker; it refers to nothing from this package so
        # that it ships by value and needs no install on the executors.
        from urllib.parse import urlparse

        import pyarrow as pa
        from pyarrow import fs
        from pyspark import TaskContext

        scheme = urlparse(folder).scheme
        if scheme in ("", "file"):
            task_fs, task_base = fs.LocalFileSystem(), urlparse(folder).path if scheme else folder
        else:
            task_fs, task_base = fs.FileSystem.from_uri(folder)
        ctx = TaskContext.get()
        part, attempt = ctx.partitionId(), ctx.attemptNumber()
        final = f"{task_base}/part-{run}-{part:05d}.arrow"
        temp = f"{task_base}/.part-{run}-{part:05d}.attempt{attempt}.tmp"
        sink = writer = None
        rows = 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if writer is None:
                sink = task_fs.open_output_stream(temp)
                writer = pa.ipc.new_file(sink, batch.schema)
            writer.write_batch(batch)
            rows += batch.num_rows
        if writer is None:
            return
        writer.close()
        sink.close()
        task_fs.move(temp, final)
        yield pa.RecordBatch.from_pydict(
            {"path": [f"{folder}/{final.rsplit('/', 1)[1]}"], "rows": [rows]},
            schema=pa.schema([("path", pa.string()), ("rows", pa.int64())]),
        )

    written = df.mapInArrow(write_partition, MANIFEST_SCHEMA).collect()
    _remove_own_temporaries(filesystem, base, run)
    spark = df.sparkSession
    return spark.createDataFrame([(r["path"], r["rows"]) for r in written], MANIFEST_SCHEMA)


def _remove_own_temporaries(filesystem, base: str, run: str) -> None:
    from pyarrow import fs

    for info in filesystem.get_file_info(fs.FileSelector(base)):
        name = info.path.rsplit("/", 1)[-1]
        if name.startswith(f".part-{run}-") and name.endswith(".tmp"):
            filesystem.delete_file(info.path)
