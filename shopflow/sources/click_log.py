"""The ad-click text log: one click per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_click_log(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Read log lines from a caller-given path as a single ``line`` column.

    ``fmt="text"`` reads plain text files (one line per row);
    ``fmt="parquet"`` reads an exported table that already has ``line``.
    """
    if fmt == "text":
        return spark.read.text(path).withColumnRenamed("value", "line")
    return spark.read.schema("line string").parquet(path)
