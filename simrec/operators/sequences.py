"""Per-device ordering without gathering a device's whole history in one task.

A window partitioned by device alone would put every play of a hot device
(bots, test rigs) into a single task.  These helpers first cut each device's
timeline into short time buckets, work inside the buckets, and then stitch
neighbouring buckets together with a window over one row per bucket, which is
bounded by the length of the time range rather than by the number of plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simrec.config import MICROS
from simrec.functions.timeutil import bucket_of


def with_next(df: DataFrame, key: str, ts: str, tiebreak: list[str], carry: list[str],
              bucket_seconds: int = 60) -> DataFrame:
    """Add ``next``: a struct of ``carry`` columns of the key's next row.

    Rows are ordered per ``key`` by ``ts`` and then ``tiebreak``; rows with a
    NULL ``ts`` are left out of the ordering and get a NULL ``next``.
    """
    order = [F.col(ts), *[F.col(c) for c in tiebreak]]
    payload = F.struct(*[F.col(c) for c in carry])
    timed = df.where(F.col(ts).isNotNull()).withColumn("_bucket", bucket_of(F.col(ts), bucket_seconds))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*order)
    staged = (timed.withColumn("_pos", F.row_number().over(in_bucket))
              .withColumn("_next_in", F.lead(payload).over(in_bucket)))
    firsts = staged.where(F.col("_pos") == 1).select(key, "_bucket", payload.alias("_first"))
    across = Window.partitionBy(key).orderBy("_bucket")
    links = firsts.select(key, "_bucket", F.lead("_first").over(across).alias("_next_bucket"))
    joined = staged.join(links, [key, "_bucket"], "left")
    out = joined.withColumn("next", F.coalesce("_next_in", "_next_bucket"))
    untimed = df.where(F.col(ts).isNull()).withColumn("next", F.lit(None).cast(out.schema["next"].dataType))
    return out.drop("_bucket", "_pos", "_next_in", "_next_bucket").unionByName(untimed)


def sessionize(plays: DataFrame, key: str, ts: str, gap_seconds: int) -> tuple[DataFrame, DataFrame]:
    """Split each key's plays into sessions separated by gaps over ``gap_seconds``.

    Plays are first counted per key and ``gap_seconds``-wide time bucket; any
    two plays in one bucket are closer than the gap, so a bucket never spans
    two sessions.  A window over the bucket rows (at most one per bucket of
    the time range per key) then numbers the sessions.

    Returns ``(buckets, sessions)``: bucket rows carrying ``session_start``,
    and one row per session with its start, end and play count.
    """
    gap = gap_seconds * MICROS
    timed = plays.where(F.col(ts).isNotNull()).withColumn("_bucket", bucket_of(F.col(ts), gap_seconds))
    buckets = timed.groupBy(key, "_bucket").agg(
        F.min(ts).alias("_lo"), F.max(ts).alias("_hi"), F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy(key).orderBy("_bucket")
    prev_hi = F.lag("_hi").over(order)
    starts = F.when(prev_hi.isNull() | ((F.unix_micros("_lo") - F.unix_micros(prev_hi)) > F.lit(gap)),
                    F.col("_lo"))
    running = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    labelled = (buckets.withColumn("_start", starts)
                .withColumn("session_start", F.last("_start", ignorenulls=True).over(running))
                .drop("_start"))
    sessions = labelled.groupBy(key, "session_start").agg(
        F.max("_hi").alias("session_end"), F.sum("_n").alias("n_plays"))
    return labelled.select(key, "_bucket", "session_start"), sessions


def session_of(plays: DataFrame, buckets: DataFrame, key: str, ts: str, gap_seconds: int) -> DataFrame:
    """Attach ``session_start`` to each play through its time bucket."""
    timed = plays.where(F.col(ts).isNotNull()).withColumn("_bucket", bucket_of(F.col(ts), gap_seconds))
    return timed.join(buckets, [key, "_bucket"]).drop("_bucket")
