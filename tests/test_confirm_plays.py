"""Plays confirmed by client reports, whatever the batches and whichever stream runs ahead."""

import datetime as dt
import random

from pyspark.sql import functions as F

from simrec.functions.sdkcodec import encode_text
from simrec.sources.tables import PLAY_LOG_SCHEMA
from simrec.streaming import confirm
from tests.test_streaming import play_line

START = dt.datetime(2026, 11, 2)


def made_up_input(rng):
    """Log records and reports invented for the test, each in order of arrival."""
    log, reports = [], []
    for i in range(240):
        played = START + dt.timedelta(minutes=rng.randint(0, 900))
        late = dt.timedelta(seconds=rng.choice([0, 0, 60, 3600, 3601]))
        log.append((played + late, f"u{rng.randint(0, 3)}", rng.randint(0, 2), played))
        received = played + dt.timedelta(seconds=rng.choice([0, 1, 7200, 7201, -1]))
        reports.append((received, f"u{rng.randint(0, 3)}", rng.randint(0, 2)))
    log = [("vv_iphone", 0, i, at, play_line(played, uid, aid)) for i, (at, uid, aid, played) in enumerate(sorted(log))]
    return log, sorted(reports)


def expected(log, reports):
    rows = {}
    for topic, part, offset, at, line in log:
        played = dt.datetime.strptime(line.split("[")[1].split(" +")[0], "%d/%b/%Y:%H:%M:%S")
        uid, aid = line.split("uid=")[1].split("&")[0], line.split("aid%22%3A%22")[1].split("%22")[0]
        fits = [(r[0], i) for i, r in enumerate(reports) if (r[1], str(r[2])) == (uid, aid)
                and dt.timedelta(0) <= r[0] - played <= dt.timedelta(hours=2)]
        if at - played > dt.timedelta(hours=1):
            rows[offset] = ("late", None)
        else:
            rows[offset] = ("confirmed", min(fits)[1]) if fits else ("unconfirmed", None)
    return rows


def test_status_does_not_depend_on_batches(spark, scratch):
    rng = random.Random(5)
    log, reports = made_up_input(rng)
    want = expected(log, reports)
    texts = [(i, at, "", f'{{"uid":"{uid}","value":{{"contentid":"{aid}"}}}}') for i, (at, uid, aid) in enumerate(reports)]

    def add(name, rows, path):
        if name == "log":
            frame = spark.createDataFrame(rows, PLAY_LOG_SCHEMA)
        else:
            frame = spark.createDataFrame(rows, "report_id long, received_at timestamp, client_ip string, text string").select(
                "report_id", "received_at", "client_ip", encode_text(F.col("text")).alias("payload"))
        frame.coalesce(1).write.mode("append").parquet(f"{path}/{name}")

    orders = {
        "together": [("log", log), ("reports", texts)],
        "log ahead": [("log", log[:150]), ("reports", texts[:40]), ("log", log[140:]), ("reports", texts[40:])],
        "reports ahead": [("reports", texts[:200]), ("log", log[:90]), ("reports", texts[200:]), ("log", log[90:])],
    }
    for name, pieces in orders.items():
        path = f"{scratch}/{name.replace(' ', '_')}"
        for kind, _ in pieces[:2]:
            add(kind, (log if kind == "log" else texts)[:0], path)
        for kind, rows in pieces:  # each piece is a run of its own, going on from the checkpoint
            add(kind, rows, path)
            confirm.confirm_plays_stream(spark, f"{path}/log", f"{path}/reports", f"{path}/out", f"{path}/checkpoint", 1).awaitTermination()
        written = spark.read.parquet(f"{path}/out/plays/batch_id=*").collect()
        found = written + confirm.waiting_plays(spark, f"{path}/out").collect()
        assert len(found) == len(want) and written, name
        assert {r["kafka_offset"]: (r["status"], r["report_id"]) for r in found} == want, name
        kept = confirm.last_batch(spark, f"{path}/out/reports", confirm.REPORTS)
        assert kept.count() < len(reports) / 3, name


def test_each_batch_is_read_once(spark, scratch, monkeypatch):
    log, reports = made_up_input(random.Random(6))
    spark.createDataFrame(log, PLAY_LOG_SCHEMA).coalesce(1).write.parquet(f"{scratch}/log")
    texts = [(i, at, "", f'{{"uid":"{uid}","value":{{"contentid":"{aid}"}}}}') for i, (at, uid, aid) in enumerate(reports)]
    spark.createDataFrame(texts, "report_id long, received_at timestamp, client_ip string, text string").select(
        "report_id", "received_at", "client_ip", encode_text(F.col("text")).alias("payload")).coalesce(1).write.parquet(f"{scratch}/reports")
    read, counted = confirm.source.read_report_stream, spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            counted.add(batch.num_rows)
            yield batch

    def counting(*args):
        found = read(*args)
        return found.mapInArrow(count, found.schema)

    monkeypatch.setattr(confirm.source, "read_report_stream", counting)
    confirm.confirm_plays_stream(spark, f"{scratch}/log", f"{scratch}/reports", f"{scratch}/out", f"{scratch}/checkpoint", 1).awaitTermination()
    assert counted.value == len(reports)
