"""Session-level settings the jobs rely on: the shared checkpoint folder and
the size limit below which a side of a join may be broadcast."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around. Adaptive execution re-plans joins
# from measured sizes, merges small shuffle partitions and splits skewed ones;
# the partition sizes keep a task's input well inside executor memory.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# A side of a join is broadcast only when it has been materialised and counted
# at or below this many rows. Aggregates keyed by season or competition are far
# below it; anything larger goes through a shuffled join with skew splitting.
BROADCAST_ROW_LIMIT = 2_000_000
# ... and when its estimated size is at most this many bytes (or the session's
# spark.sql.autoBroadcastJoinThreshold, if larger).
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def estimated_row_bytes(df: DataFrame) -> int:
    """A generous per-row size estimate from the schema."""
    sizes = {"string": 48, "boolean": 1, "int": 4, "date": 4}
    total = 16
    for _, dtype in df.dtypes:
        total += sizes.get(dtype, 64 if dtype.startswith(("array", "map", "struct")) else 8)
    return total


def broadcast_allowed(df: DataFrame, rows: int) -> bool:
    """Whether a materialised frame of ``rows`` rows may be broadcast."""
    if rows > BROADCAST_ROW_LIMIT:
        return False
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        limit = max(BROADCAST_BYTE_LIMIT, int(str(threshold).rstrip("bB")))
    except ValueError:
        limit = BROADCAST_BYTE_LIMIT
    return rows * estimated_row_bytes(df) <= limit


def build_session(app_name: str = "paddock", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with :data:`CLUSTER_SETTINGS` applied where the cluster has
    not set them already. ``shuffle_partitions`` should be about the input
    size divided by 128 MB (at least the executor core count)."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    explicit = spark.sparkContext.getConf()
    for key, value in CLUSTER_SETTINGS.items():
        if not explicit.contains(key):
            spark.conf.set(key, value)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    This is the folder named by ``spark.checkpoint.dir``, which must be reachable
    from every executor. Without one, a folder in the warehouse is used, which
    executors share as well.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used for small intermediate results whose size decides the next step, and
    for frames carrying positions that must not change if a task is retried.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range partitioning."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200
