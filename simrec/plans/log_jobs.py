"""Jobs over the raw play-log records: parsing, landing and log reports."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.functions.timeutil import local_day
from simrec.operators import logs, reports
from simrec.plans.common import events, plays
from simrec.session import run_dir
from simrec.sources import landing, tables
from simrec.sources.part_table import PartTable


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.play_log_records(spark, tables_dir)


def split_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client address and raw query of every distinct record (NULL for other shapes)."""
    return logs.distinct_records(logs.split_access_lines(_records(spark, tables_dir)))


def decode_query_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded request parameters of every distinct record."""
    return logs.distinct_records(logs.decode_query_params(_records(spark, tables_dir)))


def extract_play_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log type, play flag, item id and content type of every matching record."""
    return logs.extract_play_fields(_records(spark, tables_dir))


def parse_play_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One play event with its error cause per distinct record."""
    return logs.parse_play_events(_records(spark, tables_dir))


def parse_play_events_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original job's parse, sentinels and all, for migration comparison."""
    return logs.parse_play_events_legacy(_records(spark, tables_dir))


def rejected_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of records that failed to parse."""
    return logs.rejected_log_lines(_records(spark, tables_dir))


def filter_content_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed play events of the recommendable content types."""
    return logs.filter_content_types(parse_play_events(spark, tables_dir))


def build_item_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item key of every parsed record."""
    return logs.build_item_keys(parse_play_events(spark, tables_dir))


def dedup_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First arrival of every distinct line per topic, with its copy count."""
    return logs.dedup_log_records(_records(spark, tables_dir))


def land_play_events(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse every record once into the play-event table and the quarantine.

    Writes ``<output_dir>/events`` and ``<output_dir>/quarantine`` (replacing
    earlier contents) and returns the event table as written.  The parsed
    records feed both writes, so they are persisted in between instead of
    being parsed twice.
    """
    out = (output_dir or run_dir(spark, "land_play_events")).rstrip("/")
    landed = logs.land_play_events(_records(spark, tables_dir), keep_line=True)
    landed = landed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        landed.select(*logs.EVENT_COLUMNS).write.mode("overwrite").parquet(f"{out}/events")
        (landed.where(F.col("error").isNotNull())
         .select(*logs.RECORD_KEY, "kafka_ts", "line", "error")
         .write.mode("overwrite").parquet(f"{out}/quarantine"))
    finally:
        landed.unpersist()
    return spark.read.parquet(f"{out}/events")


def active_devices_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.active_devices_daily(events(spark, tables_dir))


def heavy_devices(spark: SparkSession, tables_dir: str, threshold: int = 60) -> DataFrame:
    return reports.heavy_devices(events(spark, tables_dir), threshold)


def content_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.content_type_mix(events(spark, tables_dir))


def play_totals_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.play_totals_by_level(events(spark, tables_dir))


def active_devices_by_period(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Store a summary of each day's devices under ``target`` and answer every range of days from the summaries.

    The days found in the log replace their summaries; other stored days stay.
    """
    root = target or run_dir(spark, "active_devices_by_period")
    stored = PartTable(spark, root, "topic string, day date, n_records long, devices binary", "day")
    stored.replace(reports.device_sketches(events(spark, tables_dir)))
    return reports.active_devices_by_period(stored.read())


def land_event_days(spark: SparkSession, tables_dir: str, target: str | None = None,
                    days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Land play events by day, so that reports read the days they need instead of parsing the log.

    Takes the records that arrived in ``days`` (first and last, both included; by
    default all) and replaces what these arrivals landed before.  With
    ``target=f"{tables_dir}/play_events"`` all reports on the folder read the
    landed events from then on.  Returns how many events each day got from each
    day of arrival.
    """
    landed = landing.LandedEvents(spark, target or run_dir(spark, "land_event_days"))
    landed.land(_records(spark, tables_dir), days)
    return landed.read().groupBy("day", local_day(F.col("kafka_ts")).alias("arrived")).agg(F.count(F.lit(1)).alias("n_events"))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_arrival_report(events(spark, tables_dir))


def parse_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.parse_error_rates(events(spark, tables_dir))


def parse_error_alerts(spark: SparkSession, tables_dir: str, threshold: float = 0.05) -> DataFrame:
    return reports.parse_error_alerts(events(spark, tables_dir), threshold)


def audit_log_offsets(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Records lost or copied per queue partition; ``<output_dir>/missing`` lists the lost offset ranges."""
    out = (output_dir or run_dir(spark, "audit_log_offsets")).rstrip("/")
    records = _records(spark, tables_dir)
    reports.missing_offsets(records).write.mode("overwrite").parquet(f"{out}/missing")
    return reports.audit_log_offsets(records, spark.read.parquet(f"{out}/missing"))


def plays_by_device_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.plays_by_device_model(events(spark, tables_dir, ("mtype",)))


def plays_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.plays_by_channel(events(spark, tables_dir, ("cid",)))


def device_item_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.device_item_interactions(plays(spark, tables_dir))


def plays_per_item_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.plays_per_item_daily(plays(spark, tables_dir))


def unique_devices_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unique_devices_per_item(plays(spark, tables_dir))


def approx_unique_devices_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_unique_devices_per_item(plays(spark, tables_dir))


def approx_load_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_load_time_quantiles(plays(spark, tables_dir, ("ltime",)))


def approx_top_items(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Items with at least ``min_share`` of all plays, from one pass of per-item counts.

    The counts are exact partial aggregates; only their total (one number)
    comes back to the driver to set the threshold.
    """
    counts = reports.item_play_counts(plays(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    total = counts.agg(F.sum("n_plays")).first()[0] or 0
    return reports.heavy_hitters(counts, int(total), min_share)


def top_items_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_items_hourly(plays(spark, tables_dir))


def sample_plays_per_item(spark: SparkSession, tables_dir: str, per_item: int = 100,
                          seed: int = 42) -> DataFrame:
    return reports.sample_plays_per_item(plays(spark, tables_dir), per_item, seed)


# Reference SQL (DuckDB dialect) for the jobs above that need no log parsing.

DEDUP_LOG_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, line FROM play_log_records),
r AS (SELECT *, row_number() OVER (PARTITION BY topic, line ORDER BY kafka_ts, kafka_partition, kafka_offset) AS rn,
             count(*) OVER (PARTITION BY topic, line) AS copies
      FROM d)
SELECT topic, kafka_partition, kafka_offset, kafka_ts, line, copies FROM r WHERE rn = 1
"""
