"""Explicit schemas and readers for the raw input tables.

Every reader names its columns and types instead of inferring them, so a
changed upstream file fails loudly instead of shifting columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLAY_LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

SIMILARITY_LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

NEIGHBOUR_STORE_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("aid_type", T.StringType()),
    T.StructField("aids", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

SDK_REPORT_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("client_ip", T.StringType()),
    T.StructField("payload", T.StringType()),
])

SCHEMAS = {
    "play_log_records": PLAY_LOG_SCHEMA,
    "similarity_lines": SIMILARITY_LINE_SCHEMA,
    "neighbour_store": NEIGHBOUR_STORE_SCHEMA,
    "sdk_reports": SDK_REPORT_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the raw tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def play_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "play_log_records")


def similarity_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "similarity_lines")


def neighbour_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "neighbour_store")


def sdk_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sdk_reports")


def similarity_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless tab-separated similarity files as raw lines.

    Returns the columns of the ``similarity_lines`` table.  ``line_no`` is NULL:
    files are read in splits, and numbering their lines would take one task a file.
    """
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(None).cast("long").alias("line_no"), F.col("value").alias("line"))
