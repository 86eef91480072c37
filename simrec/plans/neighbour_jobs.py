"""Jobs over similarity lines and the serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.config import TOP_K
from simrec.operators import graph, neighbours, store_reports
from simrec.session import run_dir
from simrec.sources import serving_store, tables

MERGE_CUT = "2026-11-05 00:00:00+08:00"


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighbours.parse_similarity_lines(tables.similarity_lines(spark, tables_dir))


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.neighbour_store(spark, tables_dir)


def parse_similarity_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed edges; the run fails on any malformed line."""
    return _edges(spark, tables_dir)


def top_k_neighbours(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    return neighbours.top_k_neighbours(_edges(spark, tables_dir), k)


def pack_neighbours(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    return neighbours.pack_neighbours(neighbours.top_k_neighbours(_edges(spark, tables_dir), k))


def publish_neighbours(spark: SparkSession, tables_dir: str, target: str | None = None,
                       mode: str = "overwrite", k: int = TOP_K) -> DataFrame:
    """Similarity lines to top-k lists, published as the serving table.

    ``overwrite`` (default) publishes a new complete version; ``append`` adds
    the lists to the current one.  A malformed line fails the job before
    anything becomes visible.  Returns the rows written.
    """
    root = target or run_dir(spark, "serving_table")
    lists = neighbours.neighbour_lists(_edges(spark, tables_dir), k)
    version = serving_store.publish(lists, root, mode)
    if mode == "overwrite":
        return spark.read.parquet(version)
    return lists


def publish_neighbours_from_text(spark: SparkSession, path: str, target: str | None = None,
                                 k: int = TOP_K) -> DataFrame:
    """Publish top-k lists from tab-separated similarity text files at ``path``.

    A malformed line fails the job and leaves the serving table as it was.
    Returns the rows written.
    """
    edges = neighbours.parse_similarity_lines(tables.similarity_text(spark, path))
    lists = neighbours.neighbour_lists(edges, k)
    return spark.read.parquet(serving_store.publish(lists, target or run_dir(spark, "serving_table")))


def unpack_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighbours.unpack_neighbours(_store(spark, tables_dir))


def load_neighbour_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighbours.load_neighbour_snapshot(_store(spark, tables_dir))


def merge_snapshots(spark: SparkSession, tables_dir: str, cut: str = MERGE_CUT,
                    keep_missing: bool = True) -> DataFrame:
    """Merge the snapshot of rows written before ``cut`` with one of rows after it."""
    store = _store(spark, tables_dir)
    cut_ts = F.to_timestamp(F.lit(cut))
    old = neighbours.load_neighbour_snapshot(store.where(F.col("written_at") < cut_ts))
    fresh = neighbours.load_neighbour_snapshot(store.where(F.col("written_at") >= cut_ts))
    return neighbours.merge_snapshots(old, fresh, keep_missing)


def upsert_neighbours(spark: SparkSession, tables_dir: str, target: str | None = None,
                      k: int = TOP_K) -> DataFrame:
    """Merge fresh top-k lists into the current serving lists as a new version.

    Readers switch to the new version only once it is completely written; a
    malformed similarity line fails the job first.  Returns the merged rows.
    """
    root = target or run_dir(spark, "serving_table")
    fresh = neighbours.neighbour_lists(_edges(spark, tables_dir), k)
    old = neighbours.latest_rows(_store(spark, tables_dir)).select(
        "item_key", F.col("aids").alias("neighbours"))
    merged = neighbours.upsert_lists(fresh, old)
    return spark.read.parquet(serving_store.publish(merged, root, "overwrite"))


def edge_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = tables.similarity_lines(spark, tables_dir).withColumn("n_fields", F.size(F.split("line", "\t", -1)))
    return graph.edge_quality_report(neighbours.parse_similarity_lines(lines, keep=("n_fields",)))


def asymmetric_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.asymmetric_edges(_edges(spark, tables_dir))


def two_hop_neighbours(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    return graph.two_hop_neighbours(neighbours.top_k_neighbours(_edges(spark, tables_dir), k))


def item_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.connected_components(_edges(spark, tables_dir))


def item_graph_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.page_rank(_edges(spark, tables_dir))


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_reports.snapshot_changes(_store(spark, tables_dir))


def stale_neighbour_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_reports.stale_neighbour_lists(_store(spark, tables_dir))


def neighbour_list_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_reports.neighbour_list_history(_store(spark, tables_dir))


def neighbour_list_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_reports.neighbour_list_stats(
        neighbours.load_neighbour_snapshot(_store(spark, tables_dir)))


# Reference SQL (DuckDB dialect, over views named after the tables) stating
# what several of the jobs above return; the test suite compares them.

_EDGES_SQL = """
SELECT source_file, line_no,
       split_part(line, chr(9), 1) AS item_key,
       split_part(line, chr(9), 2) AS neighbour_key,
       CAST(split_part(line, chr(9), 3) AS DOUBLE) AS score,
       line
FROM similarity_lines
"""

PARSE_SIMILARITY_LINES_SQL = f"""
SELECT source_file, line_no, item_key, neighbour_key, score FROM ({_EDGES_SQL})
"""

TOP_K_NEIGHBOURS_SQL = f"""
WITH e AS ({_EDGES_SQL}),
r AS (SELECT item_key, neighbour_key, score,
             row_number() OVER (PARTITION BY item_key ORDER BY score DESC, neighbour_key) AS rank
      FROM e)
SELECT item_key, CAST(rank AS INTEGER) AS rank, neighbour_key, score FROM r WHERE rank <= 3
"""

PUBLISH_NEIGHBOURS_SQL = f"""
WITH k AS ({TOP_K_NEIGHBOURS_SQL}),
f AS (SELECT item_key, neighbour_key, min(rank) AS rank FROM k GROUP BY item_key, neighbour_key)
SELECT item_key, string_agg(neighbour_key, ',' ORDER BY rank) AS neighbours,
       CAST(count(*) AS INTEGER) AS n_neighbours
FROM f GROUP BY item_key
"""

ASYMMETRIC_EDGES_SQL = f"""
WITH e AS ({_EDGES_SQL}),
p AS (SELECT item_key, neighbour_key, max(score) AS score, count(*) AS n_lines
      FROM e WHERE item_key <> neighbour_key GROUP BY item_key, neighbour_key)
SELECT * FROM p
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.item_key = p.neighbour_key AND e.neighbour_key = p.item_key)
"""

EDGE_QUALITY_REPORT_SQL = f"""
WITH e AS ({_EDGES_SQL}),
c AS (SELECT item_key, neighbour_key, count(*) AS n FROM e GROUP BY item_key, neighbour_key)
SELECT source_file, count(*) AS n_lines, count(DISTINCT e.item_key) AS n_items,
       count(*) FILTER (WHERE e.item_key = e.neighbour_key) AS n_self,
       count(*) FILTER (WHERE c.n > 1) AS n_repeated,
       count(*) FILTER (WHERE length(line) - length(replace(line, chr(9), '')) > 2) AS n_extra,
       min(score) AS min_score, max(score) AS max_score
FROM e JOIN c USING (item_key, neighbour_key)
GROUP BY source_file
"""

_UNPACKED_SQL = """
CASE WHEN aids IS NULL THEN NULL
     WHEN regexp_replace(aids, ',+$', '') = '' THEN []::VARCHAR[]
     ELSE string_split(regexp_replace(aids, ',+$', ''), ',') END
"""

UNPACK_NEIGHBOURS_SQL = f"""
SELECT row_id, aid_type AS item_key, {_UNPACKED_SQL} AS neighbours,
       CAST(len({_UNPACKED_SQL}) AS INTEGER) AS n, written_at
FROM neighbour_store
"""

LOAD_NEIGHBOUR_SNAPSHOT_SQL = f"""
WITH w AS (SELECT *, row_number() OVER (PARTITION BY aid_type ORDER BY written_at DESC, row_id DESC) AS r
           FROM neighbour_store)
SELECT aid_type AS item_key, {_UNPACKED_SQL} AS neighbours,
       CAST(len({_UNPACKED_SQL}) AS INTEGER) AS n, written_at AS as_of
FROM w WHERE r = 1
"""

NEIGHBOUR_LIST_STATS_SQL = f"""
WITH s AS ({LOAD_NEIGHBOUR_SNAPSHOT_SQL})
SELECT n, count(*) AS n_items,
       count(*) FILTER (WHERE list_bool_or(list_transform(neighbours, lambda x: x = '' OR x <> trim(x, ' ')))) AS n_with_blank
FROM s GROUP BY n
"""

# Publishes found with a plain window over all rows in written_at order.
_PUBLISH_ROWS_SQL = """
WITH o AS (SELECT *, lag(written_at) OVER (ORDER BY written_at, row_id) AS prev FROM neighbour_store),
f AS (SELECT *, CASE WHEN prev IS NULL OR written_at - prev > INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS s FROM o),
g AS (SELECT *, sum(s) OVER (ORDER BY written_at, row_id ROWS UNBOUNDED PRECEDING) AS p FROM f)
SELECT *, min(written_at) OVER (PARTITION BY p) AS published_at FROM g
"""

SNAPSHOT_CHANGES_SQL = f"""
WITH g AS ({_PUBLISH_ROWS_SQL}),
l AS (SELECT p, aid_type, arg_max(aids, row_id) AS aids FROM g GROUP BY p, aid_type),
t AS (SELECT DISTINCT p, published_at FROM g),
j AS (SELECT coalesce(c.p, q.p + 1) AS p, c.aid_type AS ck, q.aid_type AS pk, c.aids AS ca, q.aids AS pa
      FROM l c FULL OUTER JOIN l q ON c.p = q.p + 1 AND c.aid_type = q.aid_type)
SELECT t.published_at, t0.published_at AS previous_at,
       count(*) FILTER (WHERE ck IS NOT NULL AND pk IS NULL) AS n_added,
       count(*) FILTER (WHERE ck IS NULL AND pk IS NOT NULL) AS n_dropped,
       count(*) FILTER (WHERE ck IS NOT NULL AND pk IS NOT NULL AND ca IS DISTINCT FROM pa) AS n_changed,
       count(*) FILTER (WHERE ck IS NOT NULL AND pk IS NOT NULL AND ca IS NOT DISTINCT FROM pa) AS n_same
FROM j JOIN t ON t.p = j.p JOIN t t0 ON t0.p = j.p - 1
GROUP BY t.published_at, t0.published_at
"""

STALE_NEIGHBOUR_LISTS_SQL = f"""
WITH g AS ({_PUBLISH_ROWS_SQL}),
last AS (SELECT max(p) AS lp FROM g),
k AS (SELECT aid_type, max(written_at) AS as_of, max(p) AS kp FROM g GROUP BY aid_type),
t AS (SELECT DISTINCT p, published_at FROM g)
SELECT aid_type AS item_key, as_of,
       CAST((SELECT count(*) FROM t WHERE t.published_at > k.as_of) AS INTEGER) AS publishes_missed
FROM k, last WHERE kp < lp
"""

_BEFORE_CUT = f"FROM neighbour_store WHERE written_at < TIMESTAMPTZ '{MERGE_CUT}'"
_AFTER_CUT = f"FROM neighbour_store WHERE written_at >= TIMESTAMPTZ '{MERGE_CUT}'"

MERGE_SNAPSHOTS_SQL = f"""
WITH
old AS ({LOAD_NEIGHBOUR_SNAPSHOT_SQL.replace("FROM neighbour_store", _BEFORE_CUT)}),
fresh AS ({LOAD_NEIGHBOUR_SNAPSHOT_SQL.replace("FROM neighbour_store", _AFTER_CUT)})
SELECT item_key, neighbours, as_of, true AS from_fresh FROM fresh
UNION ALL
SELECT item_key, neighbours, as_of, false AS from_fresh FROM old
WHERE item_key NOT IN (SELECT item_key FROM fresh)
"""
