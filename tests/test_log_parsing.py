"""Play-log parsing on hand-made lines covering the dirty cases."""

import datetime as dt
from urllib.parse import quote

import pytest

from simrec.operators import logs
from simrec.sources.tables import PLAY_LOG_SCHEMA

# All lines below are made up for the test.
PREFIX = '10.0.0.1 - - [05/Jan/2024:10:00:00 +0800] "GET /logger.php?'
SUFFIX = ' HTTP/1.1" 200 0 "-" "test-agent"'


def msg(text):
    return quote(text, safe="")


QUOTE_INSIDE = msg('{"aid":[1.0,"2"],"atype":"x\\":5"}')
BASE_MSG = msg('{"aid":"7","atype":"1"}')

# (query, default (uid, aid, atype, error), legacy (uid, aid, atype))
CASES = [
    (f"ltype=iphonevv&uid=u1&msg={BASE_MSG}", ("u1", "7", "1", None), ("u1", "7", "1")),
    (f"ltype=iphonevv&uid=u1&msg={msg('{\"aid\":\"7\",\"atype\":\"11\"}')}", ("u1", "7", "11", None), ("u1", "7", "11")),
    (f"ltype=mvv&uid=u1&msg={BASE_MSG}", ("u1", "7", "1", None), ("u1", "-1", "1")),
    (f"ltype=other&uid=u1&msg={BASE_MSG}", ("u1", None, None, None), ("u1", "-1", "-1")),
    (f"ltype=IPHONEVV&uid=u1&msg={BASE_MSG}", ("u1", None, None, None), ("u1", "-1", "-1")),
    (f"ltype=iphonevv&msg={BASE_MSG}", (None, "7", "1", None), ("-", "7", "1")),
    (f"ltype=iphonevv&uid=u1&msg={BASE_MSG}&uid=u2", ("u2", "7", "1", None), ("u2", "7", "1")),
    (f"ltype=iphonevv&uid=a+b%zz&msg={BASE_MSG}", ("a b%zz", "7", "1", None), ("a b%zz", "7", "1")),
    (f"ltype=iphonevv;uid=u1;msg={BASE_MSG}", ("u1", "7", "1", None), ("u1", "7", "1")),
    ("ltype=iphonevv&uid=u1&msg=oops", ("u1", None, None, "bad_json"), ("u1", "-1", "-1")),
    ("ltype=iphonevv&uid=u1", ("u1", None, None, "bad_json"), ("u1", "-1", "-1")),
    ("ltype=iphonevv&uid=u1&msg=-", ("u1", None, None, "bad_json"), ("u1", "-1", "-1")),
    (f"ltype=iphonevv&uid=u1&msg={msg('{\"aid\":7,\"atype\":1}')}", ("u1", "7", "1", None), ("u1", "7", "1")),
    (f"ltype=iphonevv&uid=u1&msg={msg('{\"atype\":\"1\"}')}", ("u1", None, "1", None), ("u1", "None", "1")),
    (f"ltype=iphonevv&uid=u1&msg={msg('{\"aid\":null,\"atype\":\"1\"}')}", ("u1", None, None, "null_field"), ("u1", "-1", "-1")),
    (f"ltype=iphonevv&uid=u1&msg={msg('{\"aid\":\"7\",\"atype\":null}')}", ("u1", "7", None, "null_field"), ("u1", "7", "-1")),
    (f"ltype=iphonevv&uid=u1&msg={msg('{\"aid\":\"7\",\"aid\":\"8\",\"atype\":\"2\"}')}", ("u1", "8", "2", None), ("u1", "List(7, 8)", "2")),
    (f"ltype=iphonevv&uid=u1&msg={msg('{\"aid\":7.10,\"atype\":1e3}')}", ("u1", "7.10", "1e3", None), ("u1", "7.10", "1e3")),
    (f"ltype=iphonevv&uid=u1&msg={msg('{\"aid\":\"7.1\",\"atype\":1,\"y\":{\"aid\":7.10}}')}", ("u1", "7.1", "1", None), ("u1", "7.1", "1")),
    (f"ltype=iphonevv&uid=u1&msg={msg('{\"aid\":-0,\"atype\":1e400}')}", ("u1", "-0", "1e400", None), ("u1", "-0", "1e400")),
    (f"ltype=iphonevv&uid=u1&msg={msg('{\"aid\":01,\"atype\":1}')}", ("u1", None, None, "bad_json"), ("u1", "-1", "-1")),
    (f"ltype=iphonevv&uid=u1&msg={QUOTE_INSIDE}", ("u1", '[1.0,"2"]', 'x":5', None), ("u1", '[1.0,"2"]', 'x":5')),
    (f"ltype=iphonevv&uid=u1&msg={msg('{\"aid\":\"7.1\",\"atype\":\"1\"} x')}", ("u1", None, None, "bad_json"), ("u1", "-1", "-1")),
    (f"ltype=iphonevv&uid&msg={BASE_MSG}", (None, "7", "1", None), (None, "7", "1")),
]

BAD_LINES = [
    "proxy[5]: " + PREFIX + f"ltype=iphonevv&uid=u1&msg={BASE_MSG}" + SUFFIX,
    "2001:db8::1 - - [05/Jan/2024:10:00:00 +0800] \"GET /logger.php?ltype=mvv HTTP/1.1\" 200 0",
    '10.0.0.1 - - [05/Jan/2024:10:00:00 +0800] "GET /healthz HTTP/1.1" 200 2',
    PREFIX + f"ltype=iphonevv&uid=u1&msg={BASE_MSG}",
    PREFIX + "ltype=iphonevv\n" + SUFFIX,
    "",
    None,
]


def records(spark, lines):
    ts = dt.datetime(2024, 1, 5, 2, 0, 0)
    rows = [("vv_iphone", 0, i, ts, line) for i, line in enumerate(lines)]
    # A redelivered copy of the first record must count once.
    rows.append(rows[0])
    return spark.createDataFrame(rows, PLAY_LOG_SCHEMA)


@pytest.fixture(scope="module")
def parsed(spark):
    lines = [PREFIX + q + SUFFIX for q, _, _ in CASES] + BAD_LINES
    recs = records(spark, lines)
    default = {r["kafka_offset"]: r for r in logs.parse_play_events(recs).collect()}
    legacy = {r["kafka_offset"]: r for r in logs.parse_play_events_legacy(recs).collect()}
    landed = {r["kafka_offset"]: r for r in logs.land_play_events(recs).collect()}
    return default, legacy, landed


def test_one_row_per_record(parsed):
    default, legacy, landed = parsed
    n = len(CASES) + len(BAD_LINES)
    assert len(default) == len(legacy) == len(landed) == n


@pytest.mark.parametrize("i", range(len(CASES)))
def test_default_mode(parsed, i):
    row = parsed[0][i]
    assert (row["uid"], row["aid"], row["atype"], row["error"]) == CASES[i][1]


@pytest.mark.parametrize("i", range(len(CASES)))
def test_legacy_mode(parsed, i):
    row = parsed[1][i]
    assert (row["uid"], row["aid"], row["atype"]) == CASES[i][2]


@pytest.mark.parametrize("j", range(len(BAD_LINES)))
def test_bad_lines(parsed, j):
    i = len(CASES) + j
    row, leg, land = parsed[0][i], parsed[1][i], parsed[2][i]
    assert (row["uid"], row["aid"], row["atype"], row["error"]) == (None, None, None, "bad_line")
    assert (leg["uid"], leg["aid"], leg["atype"]) == ("-1", "-1", "-1")
    assert land["log_ts"] is None and land["ltype"] is None


def test_log_time_is_the_bracketed_instant(parsed):
    assert parsed[2][0]["log_ts"] == dt.datetime(2024, 1, 5, 2, 0, 0)
    assert parsed[2][0]["ltype"] == "iphonevv"


def test_query_params_last_wins_and_stray_percent(spark):
    line = PREFIX + "a=1&b&=x&a=2&c=%E4%B8%AD&d=50%&e=%2B+" + SUFFIX
    out = logs.decode_query_params(records(spark, [line])).collect()[0]
    assert out["params"] == {"a": "2", "b": None, "c": "中", "d": "50%", "e": "+ "}
    assert out["n_params"] == 5


def test_dedup_keeps_first_arrival_and_counts_copies(spark):
    t0 = dt.datetime(2024, 1, 5, 2, 0, 0)
    rows = [("vv_iphone", 1, 10, t0 + dt.timedelta(seconds=5), "same"),
            ("vv_iphone", 0, 7, t0, "same"),
            ("vv_iphone", 0, 7, t0, "same"),
            ("vv_android", 0, 7, t0, "same"),
            ("vv_iphone", 2, 1, t0, None)]
    out = logs.dedup_log_records(spark.createDataFrame(rows, PLAY_LOG_SCHEMA)).collect()
    got = sorted((r["topic"], r["kafka_partition"], r["kafka_offset"], r["copies"]) for r in out)
    assert got == [("vv_android", 0, 7, 1), ("vv_iphone", 0, 7, 2), ("vv_iphone", 2, 1, 1)]
