"""Play and serving jobs over made-up log lines, against counts in plain Python.

The lines are built from the values they stand for, so the expected rows need no parser.
"""

import collections
import datetime as dt
import itertools
import json
import random
from urllib.parse import quote

import pytest

from simrec.plans import log_jobs
from simrec.sources.tables import NEIGHBOUR_STORE_SCHEMA, PLAY_LOG_SCHEMA
from tests.helpers import rows

START = dt.datetime(2026, 11, 2, 10)
LOCAL = dt.timedelta(hours=8)
STORE = [(1, "1_1", "9_9", START), (2, "1_1", "2_1,3_2", START + LOCAL), (3, "2_1", "", START), (4, "3_2", None, START),
         (5, "4_3", "1_1,,2_1,7_1", START), (6, "5_1", "1_1,6_1", START)]
LISTS = {"1_1": ["2_1", "3_2"], "2_1": [], "4_3": ["1_1", "", "2_1", "7_1"], "5_1": ["1_1", "6_1"]}

Event = collections.namedtuple("Event", "topic part offset queued logged uid ltype aid atype error mtype cid")


def made_up_events() -> list[Event]:
    rnd = random.Random(8)
    clocks = {u: START for u in ["hot", "a", "b", "B", "a ", None]}
    events = []
    for n in range(700):
        uid = rnd.choice(["hot"] * 8 + list(clocks))
        clocks[uid] += dt.timedelta(seconds=rnd.choice([0, 5, 20, 40]) if uid == "hot" else rnd.choice([0, 60, 1800, 1801, 9000]))
        logged = clocks[uid]
        queued = logged + dt.timedelta(seconds=rnd.choice([-2, 1, 60, 61, 3700]), microseconds=n)
        place = (rnd.choice(["vv_android", "vv_iphone"]), rnd.randint(0, 2), n, queued)
        kind = rnd.random()
        ltype = rnd.choice(["mvv", "iphonevv"])
        if kind < 0.05:
            events.append(Event(*place, None, None, None, None, None, "bad_line", None, None))
        elif kind < 0.1:
            events.append(Event(*place, logged, uid, ltype, None, None, "bad_json", None, None))
        elif kind < 0.2:
            events.append(Event(*place, logged, uid, "mpv", None, None, None, None, None))
        else:
            aid, atype = rnd.choice(["1_1", "1_1", "2_1", "3_2", "4_3", "5_1", "8_4", "8_5", "_1"]).split("_")
            events.append(Event(*place, logged, uid, ltype, aid or None, atype, None, rnd.choice([None, "X 1", "x 1"]), rnd.choice([None, "", "综艺"])))
    return events


def line(e: Event) -> str:
    if e.error == "bad_line":
        return "no log line"
    fields = {"aid": e.aid, "atype": e.atype, "mtype": e.mtype, "cid": e.cid}
    msg = "oops" if e.error else json.dumps({k: v for k, v in fields.items() if v is not None})
    uid = "" if e.uid is None else f"&uid={quote(e.uid)}"
    return f'10.0.0.1 - - [{e.logged + LOCAL:%d/%b/%Y:%H:%M:%S} +0800] "GET /logger.php?ltype={e.ltype}{uid}&msg={quote(msg)} HTTP/1.1" 200 0'


EVENTS = made_up_events()
VIEWS = [e for e in EVENTS if e.ltype in ("mvv", "iphonevv")]
SERVED = [e for e in VIEWS if e.atype in ("1", "2", "3", "4")]
PLAYS = [e for e in SERVED if e.aid is not None]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("plays"))
    records = [(*e[:4], line(e)) for e in EVENTS]
    spark.createDataFrame(records + records[::50], PLAY_LOG_SCHEMA).write.parquet(f"{folder}/play_log_records.parquet")
    spark.createDataFrame(STORE, NEIGHBOUR_STORE_SCHEMA).write.parquet(f"{folder}/neighbour_store.parquet")
    return folder


def day(t):
    return None if t is None else (t + LOCAL).date()


def hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def key(e):
    return None if e.aid is None else f"{e.aid}_{e.atype}"


def hit(e):
    return key(e) in LISTS


def recs(e):
    return LISTS.get(key(e), ["-1"])


def order(e):
    return (e.logged, e.queued, *e[:3])


def groups(events, by):
    found = collections.defaultdict(list)
    for e in events:
        found[by(e)].append(e)
    return found.items()


def devices(events):
    return len({e.uid for e in events} - {None})


def ranked(counts, n):
    """The ``n`` largest counts, ties by key, numbered from 1."""
    return [(i + 1, k, c) for i, (k, c) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:n])]


def known(events):
    return [e for e in events if e.uid is not None]


def sessions():
    """The plays of each device session, in order."""
    for _, mine in groups(known(PLAYS), lambda e: e.uid):
        mine.sort(key=order)
        cuts = [i for i in range(1, len(mine)) if mine[i].logged - mine[i - 1].logged > dt.timedelta(minutes=30)]
        for a, b in itertools.pairwise([0, *cuts, len(mine)]):
            yield mine[a:b]


def lags(events):
    return [(e.queued - e.logged).total_seconds() for e in events]


def error_rates():
    totals = collections.Counter((e.topic, day(e.queued)) for e in EVENTS)
    return [(*k, len(g), len(g) / totals[k[:2]]) for k, g in groups(EVENTS, lambda e: (e.topic, day(e.queued), e.error or "ok"))]


def votes():
    for uid, mine in groups([e for e in known(SERVED) if hit(e)], lambda e: e.uid):
        played = {key(e) for e in mine}
        counts = collections.Counter(c for k in played for c in set(LISTS[k]) - played - {""})
        yield from ((uid, *r) for r in ranked(counts, 10))


def fallbacks():
    popular = {d: ranked(collections.Counter(map(key, g)), 99) for d, g in groups(PLAYS, lambda e: day(e.logged))}
    for e in SERVED:
        if not hit(e):
            others = [k for _, k, _ in popular[day(e.logged)] if k != key(e)]
            yield (*e[:3], e.uid, key(e), day(e.logged), others[:3])


def next_hits():
    pairs = [p for _, mine in groups(known(PLAYS), lambda e: e.uid) for p in itertools.pairwise(sorted(mine, key=order)) if key(p[0]) != key(p[1])]
    for d, g in groups(pairs, lambda p: day(p[0].logged)):
        hits = sum(key(b) in recs(a) for a, b in g)
        yield d, len(g), hits, hits / len(g)


def pairs_in_sessions():
    shared = collections.defaultdict(list)
    for s in sessions():
        for pair in itertools.combinations(sorted({key(e) for e in s}), 2):
            shared[pair].append(s[0].uid)
    return [(*pair, len(uids), len(set(uids))) for pair, uids in shared.items()]


def transitions():
    moves = [(key(a), key(b)) for s in sessions() for a, b in itertools.pairwise(s) if key(a) != key(b)]
    for item, g in groups(moves, lambda m: m[0]):
        for rank, successor, n in ranked(collections.Counter(b for _, b in g), 3):
            yield item, rank, successor, n, n / len(g)


def test_difference_of_parsed_tables(spark, tables):
    parsed = log_jobs.parse_play_events(spark, tables)
    assert parsed.exceptAll(log_jobs.parse_play_events(spark, tables)).count() == 0
    assert parsed.exceptAll(parsed.where("uid = 'b'")).count() == sum(e.uid != "b" for e in EVENTS)
