"""Streaming jobs: landing, serving recommendations and stream aggregates.

Every job reads the log topics as one stream, takes each record once however
late copies of it come, parses records with the same expressions as the batch
jobs and writes through ``foreachBatch`` into per-batch folders, so a batch
replayed after a failure replaces its own output.  Progress lives in the
checkpoint folder: a stopped job resumes where it stopped.

Each job function takes the stream's source and returns the finished
``StreamingQuery`` after starting it; the ``*_once`` helpers run a job over
everything available (``availableNow``) and return its output table, which
is how backfills and tests drive them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from simrec.config import LOG_TOPICS, MICROS
from simrec.functions.timeutil import floor_to
from simrec.operators import logs, neighbours, recommend
from simrec.plans.common import read_batches, write_batch
from simrec.session import cut_lineage, run_dir
from simrec.sources import landing, serving_store, tables
from simrec.sources.part_table import PartTable
from simrec.sources.tables import PLAY_LOG_SCHEMA
from simrec.streaming import source
from simrec.streaming.refresh import RefreshingSnapshot
from simrec.streaming.seen import SeenOffsets

QUARANTINE_SCHEMA = ("topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
                     "line string, error string")
REC_SCHEMA = "topic string, kafka_partition int, kafka_offset long, uid string, item_key string, recs array<string>"
PREVIEW_SCHEMA = "kind string, topic string, kafka_partition int, kafka_offset long, text string, batch_id int"
REC_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "uid", "item_key", "recs"]


def _start(stream: DataFrame, checkpoint: str, handler, trigger: dict | None) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _once(spark: SparkSession, checkpoint: str, handler, prepare=lambda records: records):
    """Let ``handler`` see each record once, however late and in which order copies of it come.

    ``prepare`` is applied to a batch's records first, copies included.
    """
    seen = SeenOffsets(spark, f"{checkpoint.rstrip('/')}/seen")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = seen.fresh(prepare(batch), batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            handler(fresh, batch_id)
            seen.add(fresh, batch_id)
        finally:
            fresh.unpersist()

    return handle


def _parsed(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse a micro-batch; unlike a stream's own plan this spreads a batch that came as a single file."""
    return logs.parse_records(records, keep=keep, distinct=False)


def read_play_log_stream(spark: SparkSession, path: str, sink: str, checkpoint: str,
                         trigger: dict | None = None, **source_options) -> StreamingQuery:
    """Raw records of both topics, each distinct record once, into ``sink``."""
    records = source.read_log_stream(spark, path, **source_options)
    return _start(records, checkpoint, _once(spark, checkpoint, lambda df, bid: write_batch(df, sink, bid)), trigger)


def land_play_events_stream(spark: SparkSession, path: str, out: str, checkpoint: str,
                            trigger: dict | None = None, **source_options) -> StreamingQuery:
    """Continuously land parsed play events (``out/events``) and the quarantine (``out/quarantine``)."""
    records = source.read_log_stream(spark, path, **source_options)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*logs.EVENT_COLUMNS), f"{out}/events", batch_id)
        write_batch(batch.where(F.col("error").isNotNull())
                    .select(*logs.RECORD_KEY, "kafka_ts", "line", "error"),
                    f"{out}/quarantine", batch_id)

    return _start(records, checkpoint, _once(spark, checkpoint, handle, lambda df: _parsed(df, ("line",))), trigger)


def recommendations_stream(spark: SparkSession, path: str, snapshot: RefreshingSnapshot,
                           sink: str, checkpoint: str, miss_sink: str | None = None,
                           trigger: dict | None = None, **source_options) -> StreamingQuery:
    """The serving job: plays to recommendations in micro-batches.

    Each batch first lets the snapshot reload when due, then joins its plays
    (content types 1-4 with an item id) to the snapshot and writes the hits
    to ``sink``; with ``miss_sink`` the misses go there.  Production runs use
    ``trigger={"processingTime": "10 seconds"}``.
    """
    records = source.read_log_stream(spark, path, **source_options)

    def handle(batch: DataFrame, batch_id: int) -> None:
        snap = snapshot.current()
        plays = logs.filter_content_types(batch).where(F.col("aid").isNotNull())
        recs = recommend.recommend_similar_items(plays, snap.drop("loaded_at"))
        if miss_sink:
            recs = recs.persist(StorageLevel.MEMORY_AND_DISK)
            write_batch(recs.where(~F.col("hit")).select(*REC_COLUMNS), miss_sink, batch_id)
        write_batch(recommend.emit_hits(recs).select(*REC_COLUMNS), sink, batch_id)
        if miss_sink:
            recs.unpersist()

    return _start(records, checkpoint, _once(spark, checkpoint, handle, _parsed), trigger)


def refreshing_lookup_stream(spark: SparkSession, path: str, snapshot: RefreshingSnapshot,
                             sink: str, checkpoint: str, trigger: dict | None = None,
                             **source_options) -> StreamingQuery:
    """Every recommendable play with its list (or the miss marker) and when its snapshot loaded."""
    records = source.read_log_stream(spark, path, **source_options)

    def handle(batch: DataFrame, batch_id: int) -> None:
        snap = snapshot.current()
        recs = recommend.recommend_similar_items(logs.filter_content_types(batch), snap.drop("loaded_at"))
        loaded = F.timestamp_micros(F.lit(int(snapshot.loaded_at * 1_000_000)))
        write_batch(recs.select(*REC_COLUMNS, "hit", loaded.alias("snapshot_loaded_at")),
                    sink, batch_id)

    return _start(records, checkpoint, _once(spark, checkpoint, handle, _parsed), trigger)


#: Devices are dealt into so many parts of the table of latest recommendations.
DEVICE_PARTS = 64

LATEST_SCHEMA = ("uid string, item_key string, recs array<string>, log_ts timestamp, kafka_ts timestamp, "
                 "topic string, kafka_partition int, kafka_offset long, part int")


def latest_table(spark: SparkSession, root: str) -> PartTable:
    """The newest recommendation of each device, split by a hash of ``uid``."""
    return PartTable(spark, root, LATEST_SCHEMA, "part")


def latest_recommendations_stream(spark: SparkSession, path: str, snapshot: DataFrame,
                                  table_root: str, checkpoint: str, trigger: dict | None = None,
                                  parts: int = DEVICE_PARTS, **source_options) -> StreamingQuery:
    """Keep each device's newest hit (by log time, then queue time and position) in :func:`latest_table`.

    A batch rewrites only the parts that hold its devices, and readers see all
    of its changes at once.  The newest hit stays the newest when records are
    repeated, so neither copies nor a repeated batch change anything.
    ``parts`` must stay the same for a table.
    """
    records = source.read_log_stream(spark, path, **source_options)
    columns = [c.split()[0] for c in LATEST_SCHEMA.split(", ")]
    order = F.struct("log_ts", *recommend.PLAY_ORDER)
    table = latest_table(spark, table_root)

    def newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("uid").agg(F.max_by(F.struct(*columns), order).alias("b")).select("b.*")

    def handle(batch: DataFrame, batch_id: int) -> None:
        recs = recommend.recommend_similar_items(_parsed(batch), snapshot)
        hits = (recs.where(F.col("hit") & F.col("uid").isNotNull())
                .withColumn("part", F.pmod(F.xxhash64("uid"), F.lit(parts)).cast("int")).select(*columns))
        best = newest(hits).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = {str(r["part"]) for r in best.select("part").distinct().collect()}
            table.replace(newest(table.read(touched.__contains__).unionByName(best)))
        finally:
            best.unpersist()

    return _start(records, checkpoint, handle, trigger)


COUNT_SCHEMA = "window_start timestamp, window_end timestamp, topic string, n_plays long, n_devices long"
COUNT_COLUMNS = [c.split()[0] for c in COUNT_SCHEMA.split(", ")]
PLAY_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, uid string, window_start timestamp"


def _window_end(window_seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros("window_start") + F.lit(window_seconds * MICROS))


def _window_counts(spark: SparkSession, out: str, after: dt.datetime | None, until: dt.datetime | None,
                   window_seconds: int) -> DataFrame:
    """Counts of the windows that end after ``after`` and not later than ``until``."""
    rows = read_batches(spark, f"{out}/plays", PLAY_SCHEMA).withColumn("window_end", _window_end(window_seconds))
    if after is not None:
        rows = rows.where(F.col("window_end") > F.lit(after))
    if until is not None:
        rows = rows.where(F.col("window_end") <= F.lit(until))
    return (rows.dropDuplicates(logs.RECORD_KEY).groupBy("window_start", "window_end", "topic")
            .agg(F.count(F.lit(1)).alias("n_plays"), F.count_distinct("uid").alias("n_devices")))


def _closed_until(spark: SparkSession, out: str, batch_id: int, partitions: int | None,
                  lateness_seconds: int) -> dt.datetime | None:
    """Windows that end by this time were complete after batch ``batch_id``."""
    if partitions is None or batch_id < 0:
        return None
    clock = F.timestamp_micros(F.unix_micros(F.min("clock")) - F.lit(lateness_seconds * MICROS))
    seen, until = (spark.read.parquet(f"{out}/clocks/batch_id={batch_id}")
                   .agg(F.count(F.lit(1)), clock).first())
    return until if seen >= partitions else None


def windowed_play_counts_stream(spark: SparkSession, path: str, out: str, checkpoint: str,
                                partitions: int | None = None, lateness_seconds: int = 3600,
                                window_seconds: int = 600, trigger: dict | None = None,
                                **source_options) -> StreamingQuery:
    """Plays and distinct devices per topic in windows of log time, into ``out/counts``.

    Plays that reach the queue more than ``lateness_seconds`` after their log
    time are not counted.  A window is written once, when the queue time of the
    slowest of all ``partitions`` (topics' partitions together) has passed its
    end by that much: a partition's queue time never runs back, so nothing but
    copies can follow.  A partition that lags, for days even, therefore holds
    windows open instead of losing plays.  Without ``partitions`` no window
    closes while the stream runs; :func:`open_window_counts` gives those.

    Plays wait in ``out/plays``, a folder per batch, and ``out/clocks`` holds
    each partition's newest queue time, so a repeated batch does the same again.
    """
    parsed = logs.parse_records(source.read_log_stream(spark, path, **source_options), distinct=False)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            lag = F.unix_micros("kafka_ts") - F.unix_micros("log_ts")
            timely = logs.plays(batch).where(lag <= F.lit(lateness_seconds * MICROS))
            write_batch(timely.select(*logs.RECORD_KEY, "uid",
                                      floor_to(F.col("log_ts"), window_seconds).alias("window_start")),
                        f"{out}/plays", batch_id)
            clocks = batch.select("topic", "kafka_partition", F.col("kafka_ts").alias("clock"))
            if batch_id > 0:
                clocks = clocks.unionByName(spark.read.parquet(f"{out}/clocks/batch_id={batch_id - 1}"))
            write_batch(clocks.groupBy("topic", "kafka_partition").agg(F.max("clock").alias("clock")),
                        f"{out}/clocks", batch_id)
        finally:
            batch.unpersist()
        until = _closed_until(spark, out, batch_id, partitions, lateness_seconds)
        if until is not None:
            after = _closed_until(spark, out, batch_id - 1, partitions, lateness_seconds)
            write_batch(_window_counts(spark, out, after, until, window_seconds), f"{out}/counts", batch_id)

    return _start(parsed, checkpoint, handle, trigger)


def open_window_counts(spark: SparkSession, out: str, last_batch: int = -1, partitions: int | None = None,
                       lateness_seconds: int = 3600, window_seconds: int = 600) -> DataFrame:
    """Counts so far of the windows still open after batch ``last_batch`` (by default, of all windows)."""
    after = _closed_until(spark, out, last_batch, partitions, lateness_seconds)
    return _window_counts(spark, out, after, None, window_seconds).select(*COUNT_COLUMNS)


def preview_stream(spark: SparkSession, path: str, sink: str, checkpoint: str, n: int = 10,
                   trigger: dict | None = None, **source_options) -> StreamingQuery:
    """The first ``n`` raw and ``n`` parsed records of every micro-batch, for watching the job.

    It reads the records as delivered (no stateful deduplication), since it
    only looks at a few rows of each batch.
    """
    records = source.read_log_stream(spark, path, **source_options)

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = cut_lineage(batch.limit(n))
        raw = first.select(F.lit("raw").alias("kind"), *logs.RECORD_KEY, F.col("line").alias("text"))
        parsed = logs.parse_records(first, distinct=False).select(
            F.lit("parsed").alias("kind"), *logs.RECORD_KEY,
            F.to_json(F.struct("uid", "ltype", "aid", "atype", "error")).alias("text"))
        write_batch(raw.unionByName(parsed), sink, batch_id)

    return _start(records, checkpoint, handle, trigger)


# Bounded runs over a folder of input tables: process everything, return the output.

def _log_path(tables_dir: str) -> str:
    """The log table as a stream source, be it one file or a folder of part files."""
    return f"{tables_dir.rstrip('/')}/play_log_records.parquet*"


def _run(spark: SparkSession, job: str) -> str:
    return run_dir(spark, job)


def read_play_log_stream_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, "read_play_log_stream")
    _finish(read_play_log_stream(spark, _log_path(tables_dir), f"{out}/records", f"{out}/checkpoint"))
    return read_batches(spark, f"{out}/records", PLAY_LOG_SCHEMA).drop("batch_id")


def stream_land_play_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, "stream_land_play_events")
    _finish(land_play_events_stream(spark, _log_path(tables_dir), out, f"{out}/checkpoint"))
    return read_batches(spark, f"{out}/events", landing.SCHEMA).select(*logs.EVENT_COLUMNS)


def _snapshot_loader(spark: SparkSession, tables_dir: str) -> Callable[[], DataFrame]:
    return lambda: neighbours.load_neighbour_snapshot(tables.neighbour_store(spark, tables_dir))


def stream_recommendations(spark: SparkSession, tables_dir: str,
                           clock: Callable[[], float] | None = None) -> DataFrame:
    out = _run(spark, "stream_recommendations")
    kwargs = {"clock": clock} if clock else {}
    snap = RefreshingSnapshot(spark, _snapshot_loader(spark, tables_dir), f"{out}/snapshot", **kwargs)
    _finish(recommendations_stream(spark, _log_path(tables_dir), snap, f"{out}/hits",
                                   f"{out}/checkpoint", miss_sink=f"{out}/misses"))
    return read_batches(spark, f"{out}/hits", REC_SCHEMA).select(*REC_COLUMNS)


def refreshing_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, "refreshing_lookup")
    snap = RefreshingSnapshot(spark, _snapshot_loader(spark, tables_dir), f"{out}/snapshot")
    _finish(refreshing_lookup_stream(spark, _log_path(tables_dir), snap, f"{out}/rows",
                                     f"{out}/checkpoint"))
    return read_batches(spark, f"{out}/rows", f"{REC_SCHEMA}, hit boolean, snapshot_loaded_at timestamp").drop("batch_id")


def stream_latest_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, "stream_latest_recommendations")
    snapshot = _snapshot_loader(spark, tables_dir)().select("item_key", "neighbours")
    _finish(latest_recommendations_stream(spark, _log_path(tables_dir), snapshot, f"{out}/table",
                                          f"{out}/checkpoint"))
    return latest_table(spark, f"{out}/table").read().select("uid", "item_key", "recs", "log_ts")


def windowed_play_counts(spark: SparkSession, tables_dir: str, files_a_batch: int = 100) -> DataFrame:
    """Run the windowed counts over the whole table; windows still open at its end are counted then."""
    out = _run(spark, "windowed_play_counts")
    places = tables.play_log_records(spark, tables_dir).where(F.col("topic").isin(*LOG_TOPICS)).select("topic", "kafka_partition")
    partitions = places.distinct().count()
    query = windowed_play_counts_stream(spark, _log_path(tables_dir), out, f"{out}/checkpoint", partitions, max_files_per_trigger=files_a_batch)
    _finish(query)
    last = max((int(b.split("=")[1]) for b in serving_store.folder_names(spark, f"{out}/clocks", "batch_id=")), default=-1)
    closed = read_batches(spark, f"{out}/counts", COUNT_SCHEMA).select(*COUNT_COLUMNS)
    return closed.unionByName(open_window_counts(spark, out, last, partitions))


def stream_rejected_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine that the landing stream writes."""
    out = _run(spark, "stream_rejected_log_lines")
    _finish(land_play_events_stream(spark, _log_path(tables_dir), out, f"{out}/checkpoint"))
    return read_batches(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)


def preview_log_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run(spark, "preview_log_batches")
    _finish(preview_stream(spark, _log_path(tables_dir), f"{out}/preview", f"{out}/checkpoint"))
    return read_batches(spark, f"{out}/preview", PREVIEW_SCHEMA)

