"""Similarity, sessions and graph jobs against brute-force versions on small inputs."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from simrec.operators import graph, neighbours
from simrec.operators.sequences import session_of, sessionize, with_next

T0 = dt.datetime(2026, 11, 2, 0, 0, 0)


@pytest.fixture(scope="module")
def members():
    rnd = random.Random(3)
    rows = set()
    for u in range(40):
        for _ in range(rnd.randint(1, 12)):
            rows.add((f"u{u}", f"{rnd.randint(1, 15)}_1"))
    # One heavy device that played every item, and a key with odd text.
    rows |= {("hot", f"{i}_1") for i in range(1, 16)}
    rows.add(("u1", " 9_1"))
    return sorted(rows)


def brute_co(members):
    by_item = {}
    for u, i in members:
        by_item.setdefault(i, set()).add(u)
    out = {}
    for a, b in itertools.combinations(sorted(by_item), 2):
        co = len(by_item[a] & by_item[b])
        if co:
            out[(a, b)] = (co, len(by_item[a]), len(by_item[b]))
    return out


def test_sessions_and_next_match_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for u in ["a", "b", "hot"]:
        t = T0
        for k in range(60 if u == "hot" else 15):
            t += dt.timedelta(minutes=rnd.choice([1, 5, 29, 30, 31, 90]), seconds=rnd.choice([0, 0, 1]))
            rows.append((u, t, f"{rnd.randint(1, 4)}_1", k))
    df = spark.createDataFrame(rows, "uid string, log_ts timestamp, item_key string, seq long")
    buckets, _ = sessionize(df, "uid", "log_ts", 1800)
    tagged = session_of(df, buckets, "uid", "log_ts", 1800).collect()
    got = {(r["uid"], r["seq"]): r["session_start"] for r in tagged}
    want = {}
    for u in {r[0] for r in rows}:
        mine = sorted(r for r in rows if r[0] == u)
        start = None
        for i, r in enumerate(mine):
            if i == 0 or (r[1] - mine[i - 1][1]).total_seconds() > 1800:
                start = r[1]
            want[(u, r[3])] = start
    assert got == want
    nxt = with_next(df, "uid", "log_ts", ["seq"], ["seq"], bucket_seconds=60).collect()
    got_next = {(r["uid"], r["seq"]): (r["next"]["seq"] if r["next"] else None) for r in nxt}
    want_next = {}
    for u in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == u), key=lambda r: (r[1], r[3]))
        for i, r in enumerate(mine):
            want_next[(u, r[3])] = mine[i + 1][3] if i + 1 < len(mine) else None
    assert got_next == want_next


def edges_df(spark, edges):
    return spark.createDataFrame(edges, "item_key string, neighbour_key string, score double")


def test_components(spark):
    edges = [("a", "b", 1.0), ("b", "c", 1.0), ("d", "e", 1.0), ("f", "f", 1.0),
             ("z", "y", 1.0), ("y", "x", 1.0), ("x", "a", 1.0), ("m", "n", 1.0), ("n", "m", 1.0)]
    out = {r["item_key"]: (r["component"], r["component_size"])
           for r in graph.connected_components(edges_df(spark, edges)).collect()}
    assert out["c"] == ("a", 6) and out["z"] == ("a", 6)
    assert out["e"] == ("d", 2) and out["f"] == ("f", 1) and out["n"] == ("m", 2)


def test_page_rank_against_dense_power_iteration(spark):
    edges = [("a", "b", 0.5), ("a", "c", 0.25), ("b", "c", 1.0), ("c", "a", 0.3),
             ("c", "a", 0.6), ("d", "c", 0.2), ("b", "b", 0.9), ("e", "a", 1.0)]
    got = {r["item_key"]: r["rank"] for r in graph.page_rank(edges_df(spark, edges)).collect()}
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    ix = {n: i for i, n in enumerate(nodes)}
    w = {}
    for a, b, s in edges:
        if a != b:
            w[(a, b)] = max(w.get((a, b), 0.0), s)
    n = len(nodes)
    out = np.zeros(n)
    for (a, _), s in w.items():
        out[ix[a]] += s
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        nxt = np.full(n, 0.15 / n)
        dangling = sum(r[i] for i in range(n) if out[i] == 0)
        nxt += 0.85 * dangling / n
        for (a, b), s in w.items():
            nxt[ix[b]] += 0.85 * r[ix[a]] * s / out[ix[a]]
        r = nxt
    for node in nodes:
        assert math.isclose(got[node], r[ix[node]], rel_tol=1e-8)


def test_top_k_cut_with_ties_and_duplicates(spark):
    edges = [("1_1", "2_1", 0.9), ("1_1", "3_1", 0.7), ("1_1", "5_1", 0.5), ("1_1", "4_1", 0.5),
             ("2_1", "1_1", 0.9), ("2_1", "1_1", 0.8), ("2_1", "3_1", 0.4), ("2_1", "4_1", 0.1),
             ("3_1", "3_1", 1.0)]
    lists = {r["item_key"]: (r["neighbours"], r["n_neighbours"])
             for r in neighbours.neighbour_lists(edges_df(spark, edges)).collect()}
    assert lists == {"1_1": ("2_1,3_1,4_1", 3), "2_1": ("1_1,3_1", 2), "3_1": ("3_1", 1)}


def test_malformed_similarity_line_fails(spark):
    lines = spark.createDataFrame([("f", 1, "a\tb\t0.5\textra"), ("f", 2, "a\tb")],
                                  "source_file string, line_no long, line string")
    with pytest.raises(Exception, match="malformed similarity line"):
        neighbours.parse_similarity_lines(lines).select("item_key").collect()
    bad_score = spark.createDataFrame([("f", 1, "a\tb\tx")], "source_file string, line_no long, line string")
    with pytest.raises(Exception, match="malformed similarity line"):
        neighbours.parse_similarity_lines(bad_score).count()
