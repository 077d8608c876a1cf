"""Streaming sources: the ad-click topic and folders of exported files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.schemas import AD_CLICK_RECORDS, RAW_VISIT_ACTIONS


def read_click_stream(spark: SparkSession, source: str = "files", path: str | None = None,
                      pattern: str = "*.parquet", files_per_batch: int | None = None,
                      **options: str) -> DataFrame:
    """Ad-click records as a stream of (kafka_partition, kafka_offset, received_at, value).

    ``source="kafka"`` subscribes to a topic (pass ``subscribe`` and
    ``kafka.bootstrap.servers``); with no stored position it starts at the
    latest offset unless ``startingOffsets`` says otherwise. ``source="files"``
    reads parquet exports of the topic from a folder, oldest file first.
    """
    if source == "kafka":
        opts = {"startingOffsets": "latest", **options}
        raw = spark.readStream.format("kafka").options(**opts).load()
        return raw.select(F.col("partition").alias("kafka_partition"),
                          F.col("offset").alias("kafka_offset"),
                          F.col("timestamp").alias("received_at"),
                          F.col("value").cast("string").alias("value"))
    reader = spark.readStream.schema(AD_CLICK_RECORDS).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.options(**options).parquet(path)


def read_action_stream(spark: SparkSession, path: str, pattern: str = "*.parquet",
                       files_per_batch: int | None = None) -> DataFrame:
    """Raw visit actions as a stream of parquet files from a folder."""
    reader = spark.readStream.schema(RAW_VISIT_ACTIONS).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
