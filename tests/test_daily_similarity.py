"""Similarity kept from day to day, the table of parts it is stored in, and the test of measures."""

import datetime as dt
import random
from itertools import combinations
from simrec.operators.evaluation import prediction_quality
from simrec.sources.part_table import PartTable


def plain_lists(members, k=3):
    """Top-k lists by cosine over sets of devices."""
    devices = {}
    for uid, item in members:
        devices.setdefault(item, set()).add(uid)
    scored = {}
    for a, b in combinations(sorted(devices), 2):
        common = len(devices[a] & devices[b])
        if common:
            score = common / (len(devices[a]) * len(devices[b])) ** 0.5
            scored.setdefault(a, []).append((-score, b))
            scored.setdefault(b, []).append((-score, a))
    return {item: ",".join(key for _, key in sorted(found)[:k]) for item, found in scored.items()}


def test_parts_are_replaced_and_read_alone(spark, scratch):
    table = PartTable(spark, f"{scratch}/parts", "day date, n int", "day")
    assert table.read().count() == 0

    def rows(*values):
        return spark.createDataFrame([(dt.date(2024, 1, d), n) for d, n in values], "day date, n int")

    table.replace(rows((1, 10), (1, 11), (2, 20), (3, 30)))
    old = table.read()
    table.replace(rows((2, 21)), ["2024-01-03"])
    assert sorted(r["n"] for r in table.read().collect()) == [10, 11, 21]
    assert sorted(r["n"] for r in old.collect()) == [10, 11, 20, 30]  # a reader keeps what it opened
    again = PartTable(spark, f"{scratch}/parts", "day date, n int", "day").read(lambda part: part == "2024-01-02")
    assert [tuple(r) for r in again.collect()] == [(dt.date(2024, 1, 2), 21)]
    assert all("day=2024-01-02" in f for f in again.inputFiles())


def test_prediction_quality_equals_plain_counts(spark):
    rng = random.Random(2)
    known = {(f"u{rng.randint(0, 9)}", f"i{rng.randint(0, 7)}") for _ in range(30)} | {("only known", "i1")}
    targets = {(f"u{rng.randint(0, 12)}", f"i{rng.randint(0, 9)}") for _ in range(30)} - known
    edges = {(m, f"i{rng.randint(0, 7)}", f"i{rng.randint(0, 9)}"): rng.randint(1, 4) for m in "xy" for _ in range(40)}
    frames = [spark.createDataFrame(sorted(rows), "uid string, item_key string") for rows in (known, targets)]
    scored = spark.createDataFrame([(*e, float(s)) for e, s in edges.items()], "measure string, item_key string, neighbour_key string, score double")
    found = {r["measure"]: tuple(r)[1:] for r in prediction_quality(*frames, scored, ["x", "y", "z"]).collect()}
    devices = {u for u, _ in known} & {u for u, _ in targets}
    wanted = {t for t in targets if t[0] in devices}
    for m in "xyz":
        lists = {}
        for _, a, b in sorted((e for e in edges if e[0] == m), key=lambda e: (-edges[e], e[2])):
            lists.setdefault(a, []).append(b)
        offered = {(u, b) for u, a in known if u in devices for b in lists.get(a, [])[:3]} - known
        hits = len(offered & wanted)
        assert found[m] == (len(devices), len(wanted), len(offered), hits,
                            hits / len(offered) if offered else None, hits / len(wanted))
