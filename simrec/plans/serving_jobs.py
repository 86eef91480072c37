"""Jobs that look played items up in the serving snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.functions.timeutil import floor_to
from simrec.operators import logs, neighbours, recommend, replay
from simrec.plans.common import events, read_batches, write_batch
from simrec.session import run_dir
from simrec.sources import tables

REC_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "uid", "item_key", "hit", "recs"]


def _recs(spark: SparkSession, tables_dir: str) -> DataFrame:
    snapshot = neighbours.load_neighbour_snapshot(tables.neighbour_store(spark, tables_dir))
    return recommend.recommend_similar_items(events(spark, tables_dir), snapshot)


def recommend_similar_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recommendable play with its item's neighbour list or the miss marker."""
    return _recs(spark, tables_dir).select(*REC_COLUMNS)


def emit_recommendations(spark: SparkSession, tables_dir: str, sink: str | None = None,
                         include_misses: bool = False, batch_id: int = 0) -> DataFrame:
    """Write the hits (optionally all rows) as one batch of the serving sink.

    The batch replaces whatever an earlier attempt of the same batch wrote.
    Returns the sink's contents.
    """
    out = sink or run_dir(spark, "recommendations")
    rows = recommend.emit_hits(_recs(spark, tables_dir), include_misses).select(
        "topic", "kafka_partition", "kafka_offset", "uid", "item_key", "recs")
    write_batch(rows, out, batch_id)
    return read_batches(spark, out, rows.schema).drop("batch_id")


def latest_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.latest_recommendations(_recs(spark, tables_dir))


def recommend_for_users(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return recommend.recommend_for_users(_recs(spark, tables_dir), n)


def popular_fallback_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.popular_fallback(_recs(spark, tables_dir)).select(
        "topic", "kafka_partition", "kafka_offset", "uid", "item_key", "day", "recs")


def recommendation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.recommendation_coverage(_recs(spark, tables_dir))


def next_play_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.next_play_hit_rate(_recs(spark, tables_dir))


def played_items_without_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.played_items_without_lists(_recs(spark, tables_dir),
                                                tables.neighbour_store(spark, tables_dir))


def replay_recommendations(spark: SparkSession, tables_dir: str, batch_seconds: int = 10) -> DataFrame:
    """Recommendations the stream served, with its daily reload schedule replayed in data time."""
    parsed = events(spark, tables_dir)
    first_batch = (tables.play_log_records(spark, tables_dir)
                   .agg(floor_to(F.min("kafka_ts"), batch_seconds)).first()[0])
    plays = logs.plays(parsed)
    served = replay.replay_recommendations(plays, first_batch,
                                           tables.neighbour_store(spark, tables_dir), batch_seconds)
    return served.select("topic", "kafka_partition", "kafka_offset", "uid", "item_key", "recs",
                         "loaded_at")
