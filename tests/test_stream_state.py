"""What streams remember between micro-batches: taken records, newest recommendations, landed days."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from simrec.operators import logs, neighbours, recommend, reports
from simrec.plans import log_jobs, serving_jobs
from simrec.sources import tables
from simrec.sources.landing import LandedEvents
from simrec.streaming import jobs, seen
from tests.helpers import spark_rows
from tests.test_streaming import run_in_two_sessions, split_into_files


def test_ranges_grow_with_gaps_not_with_records(spark, scratch, monkeypatch):
    monkeypatch.setattr(seen, "BLOCK", 40)
    rng = random.Random(1)
    offsets = [("t", p, o) for p in (0, 1) for o in range(100)]
    batches = [offsets[150:], offsets[100:170], offsets[:60] + offsets[20:30], rng.sample(offsets, 90), offsets]
    ranges, taken = seen.SeenOffsets(spark, scratch + "/seen"), set()
    for i, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long")
        for _ in range(2):  # a repeated batch finds the same records
            fresh = ranges.fresh(batch, i)
            found = [tuple(r) for r in fresh.collect()]
            assert sorted(found) == sorted(set(rows) - taken)
            ranges.add(fresh, i)
        taken |= set(rows)
        stored = [tuple(r) for r in ranges.ranges().collect()]
        assert {(t, p, o) for t, p, _, low, high in stored for o in range(low, high + 1)} == taken
    assert len(stored) == 6  # three blocks of each partition


def test_latest_recommendations_survive_restarts_and_any_order(spark, sf001, scratch):
    folder = os.path.join(scratch, "in")
    recs = tables.play_log_records(spark, sf001)
    middle = recs.agg(F.percentile_approx("kafka_ts", 0.5)).first()[0]
    for newest_first in (F.col("kafka_ts") > F.lit(middle), F.col("kafka_ts") <= F.lit(middle), F.col("kafka_offset") % 7 == 0):
        recs.where(newest_first).coalesce(1).write.mode("append").parquet(folder)
    snapshot = neighbours.load_neighbour_snapshot(tables.neighbour_store(spark, sf001))

    def start(trigger, opts):
        return jobs.latest_recommendations_stream(spark, folder, snapshot, f"{scratch}/table", f"{scratch}/ckpt", trigger, parts=4, **opts)

    run_in_two_sessions(start, folder)
    columns = ["uid", "item_key", "recs", "log_ts"]
    got = jobs.latest_table(spark, f"{scratch}/table").read()
    assert spark_rows(got, columns) == spark_rows(serving_jobs.latest_recommendations(spark, sf001), columns)


def test_a_batch_rewrites_only_the_parts_it_touches(spark, scratch):
    table = jobs.latest_table(spark, f"{scratch}/table")
    rows = [(f"u{i}", "k", ["n"], *[dt.datetime(2024, 1, 1)] * 2, "t", 0, i, i % 4) for i in range(8)]
    table.replace(spark.createDataFrame(rows, jobs.LATEST_SCHEMA))
    before = table.folders()
    table.replace(spark.createDataFrame(rows[:1], jobs.LATEST_SCHEMA))
    assert [p for p, folder in table.folders().items() if folder != before[p]] == ["0"]


def test_streams_without_input_give_empty_tables(spark, scratch):
    tables_dir = f"{scratch}/none"
    os.makedirs(f"{tables_dir}/play_log_records.parquet")
    tables.neighbour_store(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).limit(5).write.parquet(f"{tables_dir}/neighbour_store.parquet")
    for job in (jobs.stream_land_play_events, jobs.stream_recommendations, jobs.refreshing_lookup, jobs.stream_latest_recommendations,
                jobs.windowed_play_counts, jobs.preview_log_batches, jobs.read_play_log_stream_once):
        assert job(spark, tables_dir).count() == 0, job.__name__


def test_raw_stream_lookup_and_preview_equal_batch(spark, sf001, scratch):
    recs = split_into_files(spark, sf001, os.path.join(scratch, "play_log_records.parquet"))
    tables.neighbour_store(spark, sf001).write.parquet(f"{scratch}/neighbour_store.parquet")
    distinct = logs.distinct_records(recs)
    assert spark_rows(jobs.read_play_log_stream_once(spark, scratch), recs.columns) == spark_rows(distinct, recs.columns)
    snapshot = neighbours.load_neighbour_snapshot(tables.neighbour_store(spark, scratch))
    want = recommend.recommend_similar_items(logs.filter_content_types(logs.parse_records(recs)), snapshot)
    assert spark_rows(jobs.refreshing_lookup(spark, scratch), jobs.REC_COLUMNS) == spark_rows(want, jobs.REC_COLUMNS)
    shown = jobs.preview_log_batches(spark, scratch).groupBy("batch_id", "kind").count().collect()
    assert {r["kind"] for r in shown} == {"raw", "parsed"} and all(r["count"] == 10 for r in shown)
    counts = ["window_start", "window_end", "topic", "n_plays", "n_devices"]
    assert (spark_rows(jobs.windowed_play_counts(spark, scratch, files_a_batch=1), counts)
            == spark_rows(jobs.windowed_play_counts(spark, scratch), counts))


def test_reports_read_landed_days(spark, sf001, scratch):
    raw = tables.play_log_records(spark, sf001)
    raw.write.parquet(f"{scratch}/play_log_records.parquet")
    jobs_and_rows = [(job, spark_rows(job(spark, scratch), job(spark, scratch).columns)) for job in
                     (log_jobs.active_devices_daily, log_jobs.plays_by_device_model, log_jobs.parse_error_rates, log_jobs.play_totals_by_level)]
    log_jobs.land_event_days(spark, scratch, f"{scratch}/play_events")
    landed = LandedEvents(spark, f"{scratch}/play_events")
    day = dt.date(2026, 11, 4)
    landed.land(raw, (day, day))  # landing a day again changes nothing
    for job, rows in jobs_and_rows:
        assert spark_rows(job(spark, scratch), job(spark, scratch).columns) == rows, job.__name__
    one = landed.read(day, day)
    assert one.inputFiles() and all(f"part={day}_" in f for f in one.inputFiles())
    daily = reports.active_devices_daily(logs.parse_records(raw)).where(F.col("day") == F.lit(day))
    assert spark_rows(reports.active_devices_daily(one), daily.columns) == spark_rows(daily, daily.columns)


def test_device_estimates_and_totals_equal_plain_counts(spark, sf001):
    events = logs.parse_records(tables.play_log_records(spark, sf001)).persist()
    rows = [r.asDict() | {"day": (r["log_ts"] + dt.timedelta(hours=8)).date() if r["log_ts"] else None} for r in events.collect()]
    for r in reports.active_devices_by_period(reports.device_sketches(events)).collect():
        inside = [e for e in rows if e["topic"] == r["topic"] and e["day"] and r["first_day"] <= e["day"] <= r["last_day"] and e["error"] != "bad_line"]
        exact = len({e["uid"] for e in inside} - {None})
        assert r["n_records"] == len(inside) and abs(r["est_devices"] - exact) <= max(1, 0.05 * exact)
    totals, found = {}, {}
    for e in rows:
        for level in range(8 if e["is_play"] else 0):
            by = tuple(bool(level >> i & 1) for i in range(3))
            group = by + tuple(e[c] if on else None for c, on in zip(("topic", "day", "atype"), by, strict=True))
            totals.setdefault(group, []).append(e["uid"])
    for r in reports.play_totals_by_level(events).collect():
        found[tuple(r)[:6]] = tuple(r)[6:]
    assert found == {g: (len(u), len(set(u) - {None})) for g, u in totals.items()}
    events.unpersist()
