"""SDK payload decoding, parsing and the codec round trip."""

import datetime as dt
import random

from simrec.operators import sdk
from simrec.sources.tables import SDK_REPORT_SCHEMA

# Payloads made up for the test (no real device data).
CASES = [
    ("%7B_hvq_L_hI_%2C_inyhr_L%7B_pbagragvq_L_FD_%2C_hfre%22vq_L_-_%7D%7D",
     '{"uid":"u7","value":{"contentid":"42","user_id":"-"}}'),
    ("DBDF-BC-BG+CBLBBLBB", "2024-01-05 10:00:00"),
    ("QZ%E4%B8%AD", "QZ中"),
    ("a%zz", None),
    ("abc%", None),
    ("%FF", None),
    ("%EF%BF%BD", "\ufffd"),
    ("", ""),
    (None, None),
]


def reports(spark, payloads):
    t = dt.datetime(2026, 11, 2, 0, 0, 0)
    return spark.createDataFrame([(i, t, "10.0.0.1", p) for i, p in enumerate(payloads)],
                                 SDK_REPORT_SCHEMA)


def test_decode_cases(spark):
    out = {r["report_id"]: r["decoded"]
           for r in sdk.decode_sdk_payloads(reports(spark, [c[0] for c in CASES])).collect()}
    assert [out[i] for i in range(len(CASES))] == [c[1] for c in CASES]


def test_decode_reports_causes(spark):
    out = {r["report_id"]: r for r in sdk.decode_sdk_reports(reports(spark, [c[0] for c in CASES])).collect()}
    assert (out[0]["uid"], out[0]["contentid"], out[0]["error"]) == ("u7", "42", None)
    assert out[1]["error"] == "bad_json"
    assert out[3]["error"] == "bad_escape"
    assert out[7]["error"] == "bad_json"
    assert out[8]["error"] == "null_payload"


def test_round_trip(spark):
    texts = ['{"a":"b c","d":"e/f:_\\"g"}', "plain ~*'!() text + more", "中文 \ufffd ok", ""]
    df = spark.createDataFrame([(t,) for t in texts], "decoded string")
    from pyspark.sql import functions as F
    from simrec.functions.sdkcodec import decode_payload, encode_text
    back = df.select("decoded", decode_payload(encode_text(F.col("decoded"))).alias("back")).collect()
    assert all(r["decoded"] == r["back"] for r in back)


def test_parse_fields(spark):
    out = sdk.parse_sdk_fields(reports(spark, [CASES[0][0], CASES[1][0]])).collect()
    first = [r for r in out if r["report_id"] == 0][0]
    assert first["device"]["uid"] == "u7" and first["play"]["contentid"] == "42"
    second = [r for r in out if r["report_id"] == 1][0]
    assert second["device"] is None and second["play"] is None


def test_resend_window(spark):
    t0 = dt.datetime(2026, 11, 2, 0, 0, 0)
    rows = [(1, t0, "x", "P"), (2, t0 + dt.timedelta(seconds=100), "x", "P"),
            (3, t0 + dt.timedelta(seconds=200), "x", "P"), (4, t0 + dt.timedelta(seconds=250), "x", "P"),
            (5, t0, "x", "Q"), (6, t0, "x", ""), (7, t0, "x", None)]
    out = sdk.dedup_sdk_reports(spark.createDataFrame(rows, SDK_REPORT_SCHEMA)).collect()
    assert sorted((r["report_id"], r["resends"]) for r in out) == [(1, 1), (3, 1), (5, 0)]


def test_values_as_written_and_no_object_inside_a_string(spark):
    from pyspark.sql import functions as F
    from simrec.functions.sdkcodec import encode_text
    # Reports made up for the test.
    texts = ['{"uid":7.10,"value":{"contentid":1e3,"playtime":5,"uid":-0}}', '{"uid":"u","value":"{\\"contentid\\":\\"4\\"}"}', '{"uid":"u","value":[1]}']
    df = spark.createDataFrame(list(enumerate(texts)), "report_id long, t string").select(
        "report_id", F.lit(None).cast("timestamp").alias("received_at"), F.lit("").alias("client_ip"), encode_text(F.col("t")).alias("payload"))
    got = {r["report_id"]: (r["uid"], r["contentid"], r["playtime"], r["error"]) for r in sdk.decode_sdk_reports(df).collect()}
    assert got == {0: ("7.10", "1e3", "5", None), 1: ("u", None, None, None), 2: ("u", None, None, None)}
    play = {r["report_id"]: r["play"] for r in sdk.parse_sdk_fields(df).collect()}
    assert play[0]["contentid"] == "1e3" and play[1] is None and play[2] is None


def test_resends_follow_the_last_kept_report(spark):
    """Bursts of made-up payloads, one of them with most of the rows, against a walk in plain Python."""
    rnd = random.Random(4)
    rows, start = [], dt.datetime(2026, 11, 2)
    for payload, n in [("hot", 700), ("b", 40), ("c", 3), ("d", 1)]:
        t = start
        for _ in range(n):
            t += dt.timedelta(seconds=rnd.choice([0, 1, 7, 30, 60, 119, 120, 121]), microseconds=rnd.choice([0, 0, 1]))
            rows.append((len(rows), t, None, payload))
    rows += [(len(rows), start, None, None), (len(rows) + 1, start, None, "")]
    want = {}
    for payload in "hot", "b", "c", "d":
        last = None
        for at, report in sorted((r[1], r[0]) for r in rows if r[3] == payload):
            if last is None or at - want[last][0] > dt.timedelta(seconds=120):
                last = report
                want[last] = [at, payload, 0]
            else:
                want[last][2] += 1
    table = spark.createDataFrame(rows, "report_id long, received_at timestamp, client_ip string, payload string")
    got = {r["report_id"]: [r["received_at"], r["payload"], r["resends"]] for r in sdk.dedup_sdk_reports(table).collect()}
    assert got == want
