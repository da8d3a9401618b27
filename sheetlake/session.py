"""Session construction and shared storage locations.

Jobs that write (snapshots, manifests, reports, stream checkpoints) need a folder
every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; ``sheetlake.lake.dir`` overrides it, and the SQL
warehouse folder is the last resort. Nothing here ever picks a machine-local
temporary folder on its own.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

LAKE_DIR_CONF = "sheetlake.lake.dir"

# Settings every sheetlake session should carry. Time zone UTC makes date
# arithmetic on snapshot timestamps independent of where the Spark driver runs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def sizing_conf(input_bytes: int, partition_bytes: int = 256 << 20) -> dict:
    """Shuffle and scan settings for an input of ``input_bytes``.

    Adaptive execution can merge small shuffle partitions but not split large
    ones (skewed joins aside), so the initial shuffle partition count is set
    from the input size, leaving AQE to coalesce down to ``partition_bytes``.
    Scan splits use the same target size.
    """
    partitions = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def build_session(app_name: str = "sheetlake", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with sheetlake's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def shared_root(spark: SparkSession) -> str:
    """The shared folder this session may write to."""
    for key in (LAKE_DIR_CONF, "spark.checkpoint.dir"):
        value = _conf(spark, key)
        if value:
            return value.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/")
    return (_conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable; keep a directory that is already set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = shared_root(spark) + "/sheetlake-checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, under the shared root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/sheetlake/{purpose}/{stamp}-{uuid.uuid4().hex[:8]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs accept the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
