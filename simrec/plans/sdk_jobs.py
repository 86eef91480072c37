"""Jobs over the obfuscated SDK reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.operators import sdk
from simrec.session import run_dir
from simrec.sources import tables


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.sdk_reports(spark, tables_dir)


def decode_sdk_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sdk.decode_sdk_payloads(_reports(spark, tables_dir))


def decode_sdk_reports(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Decode every report; write the decoded table and the quarantine of failures.

    Returns the decoded table as written.
    """
    out = (output_dir or run_dir(spark, "decode_sdk_reports")).rstrip("/")
    decoded = sdk.decode_sdk_reports(_reports(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (decoded.select("report_id", "received_at", "decoded", "uid", "itime", "contentid",
                        "playtime", "error").write.mode("overwrite").parquet(f"{out}/reports"))
        (decoded.where(F.col("error").isNotNull())
         .select("report_id", "received_at", "client_ip", "payload", "error")
         .write.mode("overwrite").parquet(f"{out}/quarantine"))
    finally:
        decoded.unpersist()
    return spark.read.parquet(f"{out}/reports")


def parse_sdk_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sdk.parse_sdk_fields(_reports(spark, tables_dir))


def sdk_rejected_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sdk.sdk_rejected_reports(_reports(spark, tables_dir))


def dedup_sdk_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sdk.dedup_sdk_reports(_reports(spark, tables_dir))


def sdk_playtime_by_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sdk.sdk_playtime_by_content(_reports(spark, tables_dir))


def sdk_device_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sdk.sdk_device_mix(_reports(spark, tables_dir))


def encode_sdk_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sdk.encode_sdk_payloads(_reports(spark, tables_dir))
