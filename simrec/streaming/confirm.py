"""Which logged plays are confirmed by a client report, from both streams as they come.

A report confirms a play of the same device and content if it is received
within two hours after the play.  Either stream may run ahead.  Plays wait until
the reports have passed their two hours, reports until the play log can hold no
timely play for them, and everything that can no longer match is forgotten.

The play log's time is that of its slowest queue partition.  Each source must
deliver a partition's records, and the reports, in order of arrival.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from simrec.config import LOG_TOPICS, MICROS
from simrec.operators import logs, sdk
from simrec.plans.common import last_batch, read_batches, write_batch
from simrec.session import run_dir
from simrec.sources import tables
from simrec.streaming import source
from simrec.streaming.seen import SeenOffsets

PLAYS = ("topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, log_ts timestamp, "
         "uid string, aid string, item_key string")
REPORTS = "uid string, contentid string, received_at timestamp, report_id long"
CLOCKS = "topic string, kafka_partition int, clock timestamp"
CONFIRMED = ("topic string, kafka_partition int, kafka_offset long, uid string, item_key string, "
             "log_ts timestamp, status string, report_id long")

#: Plays that reach the queue later than this are not matched.
LATE_SECONDS = 3600

#: How long after a play a report can confirm it.
CONFIRM_SECONDS = 7200


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _after(ts: str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(F.col(ts)) + F.lit(seconds * MICROS))


def match_plays(plays: DataFrame, reports: DataFrame, late_seconds: int = LATE_SECONDS,
                confirm_seconds: int = CONFIRM_SECONDS) -> DataFrame:
    """Each play with its ``status`` by the given reports and the ``report_id`` of the first one that confirms it.

    Plays and reports of a device and content are sorted by time together, so
    a play finds the next report without being paired with all of them.
    """
    events = plays.select(F.col("uid").alias("_uid"), F.col("aid").alias("_content"), F.col("log_ts").alias("_at"), F.struct("*").alias("play"))
    found = reports.select(F.col("uid").alias("_uid"), F.col("contentid").alias("_content"), F.col("received_at").alias("_at"),
                           F.struct("received_at", "report_id").alias("report"))
    able = F.col("_uid").isNotNull() & F.col("_content").isNotNull() & F.col("_at").isNotNull()
    latest_first = (Window.partitionBy("_uid", "_content").rowsBetween(Window.unboundedPreceding, 0)
                    .orderBy(F.col("_at").desc(), F.col("play").isNotNull(), F.col("report.report_id").desc()))
    following = F.last("report", ignorenulls=True).over(latest_first)
    matched = (events.where(able).unionByName(found.where(able), allowMissingColumns=True).withColumn("next", following)
               .where("play is not null").select("play", "next")
               .unionByName(events.where(~able).select("play"), allowMissingColumns=True))
    late = F.coalesce(F.col("play.kafka_ts") > _after("play.log_ts", late_seconds), F.lit(False))
    confirmed = F.coalesce(F.col("next.received_at") <= _after("play.log_ts", confirm_seconds), F.lit(False))
    status = F.when(late, "late").when(confirmed, "confirmed").otherwise("unconfirmed")
    return matched.withColumn("status", status).select(
        "play.*", "status", *[F.when(F.col("status") == "confirmed", F.col(f"next.{c}")).alias(c) for c in ("report_id", "received_at")])


def confirm_plays_stream(spark: SparkSession, log_path: str, report_path: str, out: str, checkpoint: str, partitions: int,
                         trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write each play once to ``out/plays``, as soon as its status is final.

    ``partitions`` is the number of queue partitions of all topics together.
    What still waits is stored with each batch; :func:`waiting_plays` gives its
    status as if the input had ended.
    """
    log = logs.parse_records(source.read_log_stream(spark, log_path, max_files_per_trigger=max_files_per_trigger), distinct=False)
    reports = sdk.decode_sdk_reports(source.read_report_stream(spark, report_path, max_files_per_trigger)).where(F.col("error").isNull())
    both = (log.select(F.struct(*log.columns).alias("record"))
            .unionByName(reports.select(F.struct(*_names(REPORTS)).alias("report")), allowMissingColumns=True))
    seen = SeenOffsets(spark, f"{checkpoint.rstrip('/')}/seen")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Whatever reads the batch parses all of both streams, so it is kept and parsed once.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        records = seen.fresh(batch.where("record is not null").select("record.*"), batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        new = batch.where("report is not null").select("report.*")
        held = [records, batch]
        try:
            clocks = (last_batch(spark, f"{out}/clocks", CLOCKS, batch_id)
                      .unionByName(records.select("topic", "kafka_partition", F.col("kafka_ts").alias("clock")))
                      .unionByName(new.select(F.lit("reports").alias("topic"), F.lit(0).alias("kafka_partition"), F.col("received_at").alias("clock")))
                      .groupBy("topic", "kafka_partition").agg(F.max("clock").alias("clock")))
            write_batch(clocks.coalesce(1), f"{out}/clocks", batch_id)
            is_report = F.col("topic") == "reports"
            read_to, log_to, known = last_batch(spark, f"{out}/clocks", CLOCKS, batch_id + 1).agg(
                F.max(F.when(is_report, F.col("clock"))), F.min(F.when(~is_report, F.col("clock"))), F.count(F.when(~is_report, 1))).first()
            plays = logs.plays(records).select(*_names(PLAYS)).unionByName(last_batch(spark, f"{out}/waiting", PLAYS, batch_id))
            reports = new.unionByName(last_batch(spark, f"{out}/reports", REPORTS, batch_id))
            matched = match_plays(plays, reports).persist(StorageLevel.MEMORY_AND_DISK)
            held.append(matched)
            can_match = F.col("log_ts").isNotNull() & F.col("uid").isNotNull() & (F.col("status") != "late")
            # Reports received at the very time may still follow.
            waits = can_match & F.coalesce(F.lit(read_to) <= _after("log_ts", CONFIRM_SECONDS), F.lit(True))
            write_batch(matched.where(~waits).select(*_names(CONFIRMED)), f"{out}/plays", batch_id)
            write_batch(matched.where(waits).select(*_names(PLAYS)), f"{out}/waiting", batch_id)
            if known >= partitions:
                # A play that still waits keeps the report it has found.
                found = matched.where(waits & F.col("report_id").isNotNull()).withColumnRenamed("aid", "contentid")
                reports = (reports.where(F.lit(log_to) <= _after("received_at", LATE_SECONDS))
                           .unionByName(found.select(*_names(REPORTS))).distinct())
            write_batch(reports, f"{out}/reports", batch_id)
            seen.add(records, batch_id)
        finally:
            for df in held:
                df.unpersist()

    return (both.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def waiting_plays(spark: SparkSession, out: str) -> DataFrame:
    """Plays whose time to be confirmed is not over, with their status so far."""
    plays = last_batch(spark, f"{out}/waiting", PLAYS)
    return match_plays(plays, last_batch(spark, f"{out}/reports", REPORTS)).select(*_names(CONFIRMED))


def confirm_plays(spark: SparkSession, tables_dir: str, files_a_batch: int = 100) -> DataFrame:
    """Match all logged plays of a folder's tables with its reports, reading both as streams."""
    out = run_dir(spark, "confirm_plays")
    places = tables.play_log_records(spark, tables_dir).where(F.col("topic").isin(*LOG_TOPICS)).select("topic", "kafka_partition")
    query = confirm_plays_stream(spark, f"{tables_dir.rstrip('/')}/play_log_records.parquet*", f"{tables_dir.rstrip('/')}/sdk_reports.parquet*",
                                 out, f"{out}/checkpoint", places.distinct().count(), max_files_per_trigger=files_a_batch)
    query.awaitTermination()
    return read_batches(spark, f"{out}/plays", CONFIRMED).select(*_names(CONFIRMED)).unionByName(waiting_plays(spark, out))
