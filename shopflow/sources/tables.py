"""Batch table access: by path under a tables folder, or by catalog name."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shopflow.schemas import RAW_TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<tables_dir>/<name>.parquet``.

    Known tables are read with their declared schema, so a file whose
    physical types drift is caught at the scan rather than deep in a job.
    """
    reader = spark.read
    schema = RAW_TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def register_tables(spark: SparkSession, tables_dir: str, names: list[str]) -> None:
    """Expose raw tables as temporary views so jobs can read them by name."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def read_named(spark: SparkSession, name: str) -> DataFrame:
    """Read a table or view from the session catalog by its name."""
    return spark.table(name)


def replace_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
                  path: str | None = None) -> None:
    """Drop and rewrite a catalog table (overwrite, never append)."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def replace_live(df: DataFrame, name: str, folder: str, partition_by: list[str] | None = None) -> None:
    """Replace what readers of ``name`` see, in one step and never half written.

    The rows go to a new table in a folder of their own, and then the catalog's
    view ``name`` is turned to it. Readers that began before keep the old rows,
    and so does everyone if the write fails. Older tables stay until their owner
    drops them.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex
    replace_table(df, f"{name}_{version}", partition_by, f"{folder}/{version}")
    change = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(f"{change} VIEW {name} AS SELECT * FROM {name}_{version}")
