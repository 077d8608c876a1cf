"""Session construction and shared-storage helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC wall clock, adaptive execution (runtime
# broadcast conversion, partition coalescing and skew-join splitting).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Settings for large clusters (hundreds of executors, tens of terabytes):
# start with many shuffle partitions and let adaptive execution coalesce them
# to ~256 MB, split skewed join partitions, keep file splits near 256 MB, and
# keep streaming state in RocksDB so large state spills to local disk.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "shopflow",
                  conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied.

    ``cluster=True`` adds CLUSTER_CONF; ``conf`` overrides both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    base = {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {})}
    for key, value in {**base, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is the folder that ``spark.checkpoint.dir`` names, else the one the
    context already uses. Only where neither is set it is ``fallback`` (tests
    pass a scratch folder) or else a folder under the session's warehouse
    directory, which a cluster keeps on shared storage; the context then
    keeps that choice for later calls.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    in_use = context.getCheckpointDir()
    if not configured and in_use:
        return in_use.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = configured or fallback or f"{warehouse}/_shopflow_checkpoints"
    if not in_use:
        context.setCheckpointDir(root)
        if not configured:
            return context.getCheckpointDir().rstrip("/")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder under the shared checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root}/{name}/{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage: later steps reread the files, and a lost executor
    takes no intermediate result with it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` with a number for each row and read it back, as ``n`` and ``row``, a struct of all columns.

    The written number tells rows apart whose ids are null or repeated, and
    stays the same however often the rows are read.
    """
    return written(df.select(F.monotonically_increasing_id().alias("n"), F.struct("*").alias("row")), name)
