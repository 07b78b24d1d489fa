"""Batch readers for the four record tables.

Each table is a Parquet dataset named ``<name>.parquet`` inside a folder.
Only the columns a job selects are read (Parquet column pruning), and
filters on ``record_ts`` or ``offset`` reach the scan as pushed filters.

* ``playback_records``: the raw event topic - offset, partition, key, value
  (JSON text, possibly malformed), record_ts.
* ``catalog_records``: the compacted catalog changelog - same layout; a null
  value is a deletion of its key.
* ``dump_lines``: lines of topic-dump files of a replay folder.
* ``view_requests``: view-count lookup requests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.config import ensure_utc

RECORD_SCHEMA = "offset bigint, partition int, key string, value string, record_ts timestamp"
DUMP_LINE_SCHEMA = "file_name string, line_no bigint, line string"
VIEW_REQUEST_SCHEMA = "request_id bigint, requested_at timestamp, content_id string"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def spread_small_input(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan has fewer splits.

    A large table is read in thousands of splits and is left alone (no
    shuffle). A small table written as one row group arrives in one split,
    and the JSON decode after it would then run in a single task; spreading
    it costs one small shuffle and keeps every core busy.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def _records(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = read_table(spark, folder, name)
    return df.select(
        F.col("offset").cast("bigint").alias("offset"),
        F.col("partition").cast("int").alias("partition"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("record_ts").cast("timestamp").alias("record_ts"),
    )


def playback_records(spark: SparkSession, folder: str) -> DataFrame:
    """The raw playback-event topic as text records; no payload is parsed."""
    return spread_small_input(_records(spark, folder, "playback_records"))


def catalog_records(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog changelog as text records; null values are deletions."""
    return _records(spark, folder, "catalog_records")


def dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "dump_lines")
    return df.select(
        F.col("file_name").cast("string").alias("file_name"),
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("line").cast("string").alias("line"),
    )


def view_requests(spark: SparkSession, folder: str) -> DataFrame:
    df = read_table(spark, folder, "view_requests")
    return df.select(
        F.col("request_id").cast("bigint").alias("request_id"),
        F.col("requested_at").cast("timestamp").alias("requested_at"),
        F.col("content_id").cast("string").alias("content_id"),
    )
