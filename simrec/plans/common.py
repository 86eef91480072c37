"""Shared input plumbing for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from simrec.operators import logs
from simrec.sources import landing, tables
from simrec.sources.serving_store import file_system, folder_names


def events(spark: SparkSession, tables_dir: str, fields: tuple[str, ...] = ()) -> DataFrame:
    """Parsed distinct log records (the landed play-event columns and more).

    They come from the landed table ``play_events`` if the folder has one, else from the raw log.
    """
    landed = landing.LandedEvents(spark, f"{tables_dir.rstrip('/')}/play_events")
    if landed.exists():
        return landed.read().drop("day")
    return logs.parse_records(tables.play_log_records(spark, tables_dir), fields)


def plays(spark: SparkSession, tables_dir: str, fields: tuple[str, ...] = ()) -> DataFrame:
    """Recommendable plays with an item key."""
    return logs.plays(events(spark, tables_dir, fields))


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch's rows so that writing it again replaces them.

    Each batch owns the folder ``batch_id=<n>`` of the sink, which is
    overwritten as a whole, so a replayed batch never duplicates rows.
    """
    df.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, sink: str, schema) -> DataFrame:
    """All rows written by :func:`write_batch` to ``sink``; none if no batch has run."""
    fs, folders = file_system(spark, f"{sink.rstrip('/')}/batch_id=*")
    if not fs.globStatus(folders):
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", sink)
            .parquet(f"{sink.rstrip('/')}/batch_id=*"))


def last_batch(spark: SparkSession, sink: str, schema: str, before: int | None = None) -> DataFrame:
    """What the last micro-batch (``before`` a given one) wrote to ``sink``; nothing if there was none.

    State that each batch writes anew is read this way, so that repeating a batch starts from the same state.
    """
    past = [int(name.split("=")[1]) for name in folder_names(spark, sink, "batch_id=")]
    past = [b for b in past if before is None or b < before]
    if not past:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{sink.rstrip('/')}/batch_id={max(past)}")
