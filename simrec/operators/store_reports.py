"""Reports over the serving table's publish history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simrec.functions.timeutil import bucket_of

PUBLISH_GAP_SECONDS = 600


def publishes(store: DataFrame, gap_seconds: int = PUBLISH_GAP_SECONDS) -> DataFrame:
    """Publish runs of the store: one row per ``gap_seconds``-wide time bucket.

    Rows closer than the gap to the previous row belong to the same publish.
    All rows of one bucket are closer than the gap, so rows are first reduced
    to one (min, max) per bucket with a grouped aggregate; the ordering window
    then runs over bucket rows only, one per ``gap_seconds`` of history.
    Returns ``_bucket, publish_index (1..), published_at, last_index``.
    """
    gap_us = gap_seconds * 1_000_000
    buckets = (store.groupBy(bucket_of(F.col("written_at"), gap_seconds).alias("_bucket"))
               .agg(F.min("written_at").alias("_lo"), F.max("written_at").alias("_hi")))
    order = Window.orderBy("_bucket")
    prev_hi = F.lag("_hi").over(order)
    starts = prev_hi.isNull() | ((F.unix_micros("_lo") - F.unix_micros(prev_hi)) > F.lit(gap_us))
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    flagged = buckets.withColumn("_start", starts)
    return (flagged
            .withColumn("publish_index", F.sum(F.col("_start").cast("int")).over(running))
            .withColumn("published_at",
                        F.last(F.when(F.col("_start"), F.col("_lo")), ignorenulls=True).over(running))
            .withColumn("last_index", F.max("publish_index").over(Window.partitionBy()))
            .select("_bucket", "publish_index", "published_at", "last_index"))


def _rows_with_publish(store: DataFrame, pubs: DataFrame, gap_seconds: int) -> DataFrame:
    # One bucket row per ten minutes of history: small and bounded by the time range.
    return (store.withColumn("_bucket", bucket_of(F.col("written_at"), gap_seconds))
            .join(F.broadcast(pubs), "_bucket"))


def snapshot_changes(store: DataFrame, gap_seconds: int = PUBLISH_GAP_SECONDS) -> DataFrame:
    """Keys added, dropped, changed and unchanged between consecutive publishes."""
    pubs = publishes(store, gap_seconds)
    rows = _rows_with_publish(store, pubs, gap_seconds)
    lists = (rows.groupBy("publish_index", "aid_type")
             .agg(F.max_by("aids", "row_id").alias("aids")))
    cur = lists.select("publish_index", "aid_type", F.col("aids").alias("cur"), F.lit(True).alias("_c"))
    prev = lists.select((F.col("publish_index") + 1).alias("publish_index"), "aid_type",
                        F.col("aids").alias("prev"), F.lit(True).alias("_p"))
    both = cur.join(prev, ["publish_index", "aid_type"], "full_outer")
    in_cur, in_prev = F.col("_c").isNotNull(), F.col("_p").isNotNull()
    counts = both.groupBy("publish_index").agg(
        F.count(F.when(in_cur & ~in_prev, 1)).alias("n_added"),
        F.count(F.when(in_prev & ~in_cur, 1)).alias("n_dropped"),
        F.count(F.when(in_cur & in_prev & ~F.col("cur").eqNullSafe(F.col("prev")), 1)).alias("n_changed"),
        F.count(F.when(in_cur & in_prev & F.col("cur").eqNullSafe(F.col("prev")), 1)).alias("n_same"))
    times = pubs.groupBy("publish_index").agg(F.min("published_at").alias("published_at"))
    prev_times = times.select((F.col("publish_index") + 1).alias("publish_index"),
                              F.col("published_at").alias("previous_at"))
    return (counts.join(times, "publish_index").join(prev_times, "publish_index")
            .select("published_at", "previous_at", "n_added", "n_dropped", "n_changed", "n_same"))


def stale_neighbour_lists(store: DataFrame, gap_seconds: int = PUBLISH_GAP_SECONDS) -> DataFrame:
    """Keys missing from the latest publish, and how many publishes they missed."""
    pubs = publishes(store, gap_seconds)
    latest = (store.groupBy("aid_type").agg(F.max("written_at").alias("as_of"))
              .withColumn("_bucket", bucket_of(F.col("as_of"), gap_seconds))
              .join(F.broadcast(pubs), "_bucket"))
    return (latest.where(F.col("publish_index") < F.col("last_index"))
            .select(F.col("aid_type").alias("item_key"), "as_of",
                    (F.col("last_index") - F.col("publish_index")).cast("int").alias("publishes_missed")))


def neighbour_list_history(store: DataFrame) -> DataFrame:
    """Each key's lists with the time from and until which they were current.

    The ordering window sees one row per key and write time.
    """
    writes = (store.groupBy("aid_type", "written_at")
              .agg(F.max_by(F.struct("aids"), "row_id").alias("_w"))
              .select("aid_type", "written_at", "_w.aids"))
    order = Window.partitionBy("aid_type").orderBy("written_at")
    # In a struct, a NULL list differs from no earlier row.
    before = F.lag(F.struct("aids")).over(order)
    begins = before.isNull() | ~before["aids"].eqNullSafe(F.col("aids"))
    numbered = (writes.withColumn("_begins", begins.cast("int"))
                .withColumn("_period", F.sum("_begins").over(order)))
    periods = numbered.groupBy("aid_type", "_period").agg(
        F.min("written_at").alias("valid_from"), F.first("aids").alias("neighbours"),
        F.count(F.lit(1)).alias("n_writes"))
    following = F.lead("valid_from").over(Window.partitionBy("aid_type").orderBy("valid_from"))
    return periods.select(F.col("aid_type").alias("item_key"), "valid_from",
                          following.alias("valid_to"), "neighbours", "n_writes")


def neighbour_list_stats(snapshot: DataFrame) -> DataFrame:
    """Keys per list length, and how many of them hold blank or padded items."""
    blank = F.exists("neighbours", lambda x: (x == F.lit("")) | (x != F.trim(x)))
    return snapshot.groupBy("n").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count(F.when(F.coalesce(blank, F.lit(False)), 1)).alias("n_with_blank"))
