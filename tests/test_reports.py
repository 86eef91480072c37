"""Reports on small tables with results worked out by hand."""

import datetime as dt

import pytest

from simrec.operators import reports, store_reports
from simrec.plans import neighbour_jobs
from simrec.sources import serving_store
from tests.helpers import rows, spark_rows

T0 = dt.datetime(2026, 11, 2)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_alerts_need_more_than_the_threshold(spark):
    data = [("a", at(1), "bad_line")] + [("a", at(2), None)] * 19          # exactly 5 %
    data += [("a", at(61), "bad_json")] + [("a", at(62), "null_field")] * 9  # 10 %
    data += [("b", at(1), "bad_line")]
    events = spark.createDataFrame(data, "topic string, kafka_ts timestamp, error string")
    got = reports.parse_error_alerts(events)
    assert spark_rows(got, got.columns) == rows([("a", at(60), 10, 0, 1, 0.0, 0.1), ("b", at(0), 1, 1, 0, 1.0, 0.0)])


@pytest.mark.parametrize("span", [3, 100_000])
def test_missing_offsets(spark, span):
    stored = {("a", 0): [5, 6, 6, 9, 10, 11, 20], ("a", 1): [7], ("b", 0): [1, 2, 3]}
    records = spark.createDataFrame([(t, p, o) for (t, p), offsets in stored.items() for o in offsets],
                                    "topic string, kafka_partition int, kafka_offset long")
    missing = reports.missing_offsets(records, span)
    assert spark_rows(missing, missing.columns) == rows([("a", 0, 7, 8), ("a", 0, 12, 19)])
    got = reports.audit_log_offsets(records, missing)
    assert spark_rows(got, got.columns) == rows([("a", 0, 5, 20, 6, 1, 10, 2), ("a", 1, 7, 7, 1, 0, 0, 0),
                                                 ("b", 0, 1, 3, 3, 0, 0, 0)])


def test_history_of_lists(spark):
    store = [(1, "k", "x", at(0)), (2, "k", "x", at(1)), (3, "k", None, at(2)), (4, "k", "", at(3)), (5, "k", "lost", at(4)),
             (6, "k", "x", at(4)), (7, "n", None, at(0))]
    got = store_reports.neighbour_list_history(
        spark.createDataFrame(store, "row_id long, aid_type string, aids string, written_at timestamp"))
    assert spark_rows(got, got.columns) == rows([
        ("k", at(0), at(2), "x", 2), ("k", at(2), at(3), None, 1), ("k", at(3), at(4), "", 1), ("k", at(4), None, "x", 1),
        ("n", at(0), None, None, 1)])


def test_watch_time_from_either_source(spark):
    plays = spark.createDataFrame([("u", "1"), ("u", "1"), (None, "1"), ("v", "2")], "uid string, aid string")
    watched = spark.createDataFrame([(("u",), ("1",), 5), (("u",), ("1",), 6), (("w",), ("1",), 7), ((None,), ("1",), 8)],
                                    "device struct<uid:string>, play struct<contentid:string>, playtime_s long")
    got = reports.watch_time_interactions(plays, watched)
    assert spark_rows(got, got.columns) == rows([("u", "1", 2, 2, 11), ("v", "2", 1, 0, 0), ("w", "1", 0, 1, 7)])


def test_publishing_from_text_files(spark, scratch):
    good, bad, root = f"{scratch}/good", f"{scratch}/bad", f"{scratch}/table"
    lines = ["a\tb\t0.5", "a\tc\t0.9\textra", "a\td\t0.5", "a\te\t0.1", "b\ta\t1\rc\ta\t1e-1"]
    spark.createDataFrame([(x,) for x in lines], "line string").write.text(good)
    got = neighbour_jobs.publish_neighbours_from_text(spark, good, root)
    want = rows([("a", "c,b,d", 3), ("b", "a", 1), ("c", "a", 1)])
    assert spark_rows(got, got.columns) == want
    spark.createDataFrame([("a\tb\t0.5",), ("",)], "line string").write.text(bad)
    with pytest.raises(Exception, match="malformed similarity line"):
        neighbour_jobs.publish_neighbours_from_text(spark, bad, root)
    assert spark_rows(serving_store.read_current(spark, root), got.columns) == want
