"""Streaming jobs over folders of record files, with stops, restarts and redelivery."""

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import functions as F

from simrec.operators import logs, neighbours, recommend
from simrec.sources import serving_store, tables
from simrec.sources.tables import PLAY_LOG_SCHEMA
from simrec.streaming import jobs
from simrec.streaming.refresh import RefreshingSnapshot
from tests.helpers import spark_rows


def split_into_files(spark, sf001, folder, parts=4):
    """Write the log table as ``parts`` files in kafka_ts order, plus a file of redelivered copies."""
    recs = tables.play_log_records(spark, sf001)
    ranked = recs.withColumn("_p", F.ntile(parts).over(
        __import__("pyspark.sql").sql.Window.orderBy("kafka_ts", "topic", "kafka_partition", "kafka_offset")))
    for p in range(1, parts + 1):
        ranked.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(folder)
    # Copies of the last part's first records arrive again in a later file.
    ranked.where(F.col("_p") == parts).drop("_p").limit(20).coalesce(1).write.mode("append").parquet(folder)
    return recs


def run_in_two_sessions(start_query, folder):
    first = start_query({"availableNow": True}, {"max_files_per_trigger": 2})
    first.awaitTermination()
    second = start_query({"availableNow": True}, {"max_files_per_trigger": 2})
    second.awaitTermination()
    assert first.exception() is None and second.exception() is None


def test_land_stream_equals_batch(spark, sf001, scratch):
    folder = os.path.join(scratch, "in")
    recs = split_into_files(spark, sf001, folder)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))

    def start(trigger, opts):
        return jobs.land_play_events_stream(spark, folder, out, ckpt, trigger=trigger, **opts)

    run_in_two_sessions(start, folder)
    assert len(files) >= 5
    got = spark.read.option("basePath", f"{out}/events").parquet(f"{out}/events/batch_id=*").drop("batch_id")
    want = logs.land_play_events(recs)
    cols = logs.EVENT_COLUMNS
    assert spark_rows(got, cols) == spark_rows(want, cols)


def test_serving_stream_equals_batch_hits(spark, sf001, scratch):
    folder = os.path.join(scratch, "in")
    recs = split_into_files(spark, sf001, folder)
    load = lambda: neighbours.load_neighbour_snapshot(tables.neighbour_store(spark, sf001))
    snap = RefreshingSnapshot(spark, load, os.path.join(scratch, "snap"))
    sink, ckpt = os.path.join(scratch, "hits"), os.path.join(scratch, "ckpt")

    def start(trigger, opts):
        return jobs.recommendations_stream(spark, folder, snap, sink, ckpt, trigger=trigger, **opts)

    run_in_two_sessions(start, folder)
    got = spark.read.option("basePath", sink).parquet(f"{sink}/batch_id=*").select(*jobs.REC_COLUMNS)
    parsed = logs.parse_records(recs)
    want = (recommend.recommend_similar_items(parsed.where(F.col("aid").isNotNull()), load())
            .where("hit").select(*jobs.REC_COLUMNS))
    assert spark_rows(got, jobs.REC_COLUMNS) == spark_rows(want, jobs.REC_COLUMNS)


def test_snapshot_refresh_schedule(spark, scratch):
    store = {"v": [("A", ["x"]), ("B", ["z"])]}

    def load():
        return spark.createDataFrame([(k, v, dt.datetime(2026, 1, 1)) for k, v in store["v"]],
                                     "item_key string, neighbours array<string>, as_of timestamp")

    def clock_at(h, m, s):
        # UTC clock of a given UTC+08:00 time of day.
        return dt.datetime(2026, 1, 1, h, m, s, tzinfo=dt.timezone(dt.timedelta(hours=8))).timestamp()

    now = {"t": clock_at(7, 59, 49)}
    snap = RefreshingSnapshot(spark, load, os.path.join(scratch, "snap"), clock=lambda: now["t"])

    def served():
        return {r["item_key"]: r["neighbours"] for r in snap.current().collect()}

    assert served() == {"A": ["x"], "B": ["z"]}
    store["v"] = [("A", ["w"]), ("C", ["q"])]
    now["t"] = clock_at(7, 59, 59)
    assert served() == {"A": ["x"], "B": ["z"]}
    now["t"] = clock_at(8, 0, 0)
    assert served() == {"A": ["w"], "B": ["z"], "C": ["q"]}
    store["v"] = [("A", ["u"])]
    now["t"] = clock_at(10, 10, 0)
    assert served() == {"A": ["u"], "B": ["z"], "C": ["q"]}
    store["v"] = [("A", ["x"]), ("B", ["z"])]
    now["t"] = clock_at(10, 10, 1)
    assert served() == {"A": ["u"], "B": ["z"], "C": ["q"]}


def test_versioned_store_publish_and_append(spark, scratch):
    root = os.path.join(scratch, "store")
    a = spark.createDataFrame([("k1", "a,b")], "item_key string, neighbours string")
    b = spark.createDataFrame([("k2", "c")], "item_key string, neighbours string")
    serving_store.publish(a, root)
    serving_store.publish(b, root, "append")
    assert sorted(r[0] for r in serving_store.read_current(spark, root).collect()) == ["k1", "k2"]
    serving_store.publish(b, root)
    assert [r[0] for r in serving_store.read_current(spark, root).collect()] == ["k2"]


# Log lines made up for the test.
def play_line(when, uid, aid):
    return (f'10.0.0.1 - - [{when:%d/%b/%Y:%H:%M:%S} +0000] "GET /logger.php?ltype=iphonevv&uid={uid}'
            f'&msg=%7B%22aid%22%3A%22{aid}%22%2C%22atype%22%3A%221%22%7D HTTP/1.1" 200 0')


def test_windows_wait_for_the_slowest_partition(spark, scratch):
    start = dt.datetime(2026, 11, 2)
    rows, want = defaultdict(list), defaultdict(list)
    for part in (0, 1):
        for i in range(60):
            logged = start + dt.timedelta(minutes=7 * i)
            late = dt.timedelta(hours=1, seconds=1) if i % 9 == 0 else dt.timedelta(minutes=i % 3)
            uid = f"u{i % 4}"
            rows[part].append(("vv_iphone", part, i, logged + late, play_line(logged, uid, i)))
            if late <= dt.timedelta(hours=1):
                want[start + (logged - start) // dt.timedelta(minutes=10) * dt.timedelta(minutes=10)].append(uid)
    folder, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    # The second partition comes only after the first one has ended; copies follow.
    for piece in (rows[0][:30], rows[0][30:], rows[1][:40], rows[1][40:], rows[0][:5]):
        spark.createDataFrame(piece, PLAY_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        jobs._finish(jobs.windowed_play_counts_stream(spark, folder, out, os.path.join(scratch, "ckpt"), partitions=2,
                                                      max_files_per_trigger=1))
    closed = spark.read.parquet(f"{out}/counts/batch_id=*").collect()
    still_open = jobs.open_window_counts(spark, out, 4, partitions=2).collect()
    assert closed and still_open
    got = [(r["window_start"], r["n_plays"], r["n_devices"]) for r in closed + still_open]
    assert sorted(got) == sorted((w, len(u), len(set(u))) for w, u in want.items())


def test_streamed_quarantine_of_a_folder_table(spark, sf001, scratch):
    recs = split_into_files(spark, sf001, os.path.join(scratch, "play_log_records.parquet"))
    columns = [*logs.RECORD_KEY, "kafka_ts", "line", "error"]
    got = jobs.stream_rejected_log_lines(spark, scratch)
    assert spark_rows(got, columns) == spark_rows(logs.rejected_log_lines(recs), columns)
