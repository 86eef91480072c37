"""Jobs compared row for row with reference SQL run by DuckDB on the same tables."""

import pytest

from simrec.plans import log_jobs, neighbour_jobs
from tests.helpers import duck, duck_rows, spark_rows

CASES = [
    (neighbour_jobs.parse_similarity_lines, neighbour_jobs.PARSE_SIMILARITY_LINES_SQL),
    (neighbour_jobs.top_k_neighbours, neighbour_jobs.TOP_K_NEIGHBOURS_SQL),
    (neighbour_jobs.publish_neighbours, neighbour_jobs.PUBLISH_NEIGHBOURS_SQL),
    (neighbour_jobs.asymmetric_edges, neighbour_jobs.ASYMMETRIC_EDGES_SQL),
    (neighbour_jobs.edge_quality_report, neighbour_jobs.EDGE_QUALITY_REPORT_SQL),
    (neighbour_jobs.unpack_neighbours, neighbour_jobs.UNPACK_NEIGHBOURS_SQL),
    (neighbour_jobs.load_neighbour_snapshot, neighbour_jobs.LOAD_NEIGHBOUR_SNAPSHOT_SQL),
    (neighbour_jobs.neighbour_list_stats, neighbour_jobs.NEIGHBOUR_LIST_STATS_SQL),
    (neighbour_jobs.snapshot_changes, neighbour_jobs.SNAPSHOT_CHANGES_SQL),
    (neighbour_jobs.stale_neighbour_lists, neighbour_jobs.STALE_NEIGHBOUR_LISTS_SQL),
    (neighbour_jobs.merge_snapshots, neighbour_jobs.MERGE_SNAPSHOTS_SQL),
    (log_jobs.dedup_log_records, log_jobs.DEDUP_LOG_RECORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    tables_dir = f"{data_root}/{folder}"
    df = job(spark, tables_dir)
    columns = df.columns
    assert spark_rows(df, columns) == duck_rows(duck(tables_dir), sql, columns)
