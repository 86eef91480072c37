"""Serving recommendations: lookups of played items in the neighbour snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simrec.config import MISS_MARKER, RECOMMENDABLE_TYPES
from simrec.functions.timeutil import local_day
from simrec.operators.logs import filter_content_types, item_key
from simrec.operators.sequences import with_next

PLAY_ORDER = ["kafka_ts", "topic", "kafka_partition", "kafka_offset"]


def recommend_similar_items(events: DataFrame, snapshot: DataFrame,
                            types: tuple[str, ...] = RECOMMENDABLE_TYPES,
                            broadcast_snapshot: bool = False) -> DataFrame:
    """Attach to every recommendable play its item's list, or the miss marker.

    ``events`` are parsed play events (any extra columns pass through);
    ``snapshot`` has ``item_key, neighbours``.  A play hits when its key is in
    the snapshot with a non-NULL list.  The join is a left equi-join; pass
    ``broadcast_snapshot`` only for a snapshot whose size has been checked.
    Otherwise adaptive execution picks a broadcast once it has measured the
    snapshot, and splits the partition of a hot item on the play side.
    """
    recs_side = snapshot.select("item_key", F.col("neighbours").alias("_list"))
    if broadcast_snapshot:
        recs_side = F.broadcast(recs_side)
    played = (filter_content_types(events, types)
              .withColumn("item_key", item_key(F.col("aid"), F.col("atype"))))
    joined = played.join(recs_side, "item_key", "left")
    hit = F.col("item_key").isNotNull() & F.col("_list").isNotNull()
    return (joined.withColumn("hit", hit)
            .withColumn("recs", F.when(hit, F.col("_list"))
                        .otherwise(F.array(F.lit(MISS_MARKER))))
            .drop("_list"))


def emit_hits(recs: DataFrame, include_misses: bool = False) -> DataFrame:
    """The rows the serving job writes: hits only, unless misses are asked for."""
    return recs if include_misses else recs.where(F.col("hit"))


def latest_recommendations(recs: DataFrame) -> DataFrame:
    """Each device's newest hit by log time (then queue time and position).

    A grouped ``max_by`` keeps one running candidate per device and combines
    map-side, so a device with millions of plays costs one row per task.
    """
    order = F.struct("log_ts", *PLAY_ORDER)
    best = F.max_by(F.struct("item_key", "recs", "log_ts"), order)
    return (recs.where(F.col("hit") & F.col("uid").isNotNull())
            .groupBy("uid").agg(best.alias("b"))
            .select("uid", "b.item_key", "b.recs", "b.log_ts"))


def recommend_for_users(recs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` items most often listed as neighbours of what each device played.

    Candidates exclude empty strings and items the device already played;
    a candidate's votes are the distinct played items whose list names it.
    """
    hits = recs.where(F.col("hit") & F.col("uid").isNotNull())
    played = hits.select("uid", "item_key", "recs").dropDuplicates(["uid", "item_key"])
    listed = (played.select("uid", "item_key", F.explode("recs").alias("candidate"))
              .where(F.col("candidate") != F.lit("")).distinct())
    seen = played.select("uid", F.col("item_key").alias("candidate"))
    fresh = listed.join(seen, ["uid", "candidate"], "left_anti")
    votes = fresh.groupBy("uid", "candidate").agg(F.count(F.lit(1)).alias("votes"))
    order = Window.partitionBy("uid").orderBy(F.col("votes").desc(), F.col("candidate"))
    return (votes.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n)
            .select("uid", F.col("rank").cast("int").alias("rank"),
                    F.col("candidate").alias("item_key"), "votes"))


def popular_fallback(recs: DataFrame, n: int = 3) -> DataFrame:
    """For each missed play, the day's ``n`` most played items other than its own.

    The per-day top list has one row per calendar day, so it is broadcast:
    joining on the day alone would send all of a day's plays to one task.
    """
    dated = recs.withColumn("day", local_day(F.col("log_ts")))
    popularity = (dated.where(F.col("item_key").isNotNull())
                  .groupBy("day", "item_key").agg(F.count(F.lit(1)).alias("_plays")))
    order = Window.partitionBy("day").orderBy(F.col("_plays").desc(), F.col("item_key"))
    top = (popularity.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= n + 1)
           .groupBy("day").agg(F.array_sort(F.collect_list(F.struct("_r", "item_key"))).alias("_top")))
    misses = dated.where(~F.col("hit"))
    joined = misses.join(F.broadcast(top), "day", "left")
    others = F.filter(F.transform(F.coalesce("_top", F.array().cast(top.schema["_top"].dataType)),
                                  lambda e: e["item_key"]),
                      lambda k: ~F.coalesce(k == F.col("item_key"), F.lit(False)))
    return joined.withColumn("recs", F.slice(others, 1, n)).drop("_top")


def recommendation_coverage(recs: DataFrame) -> DataFrame:
    """Plays, hits and plays without an item key per topic and local day."""
    dated = recs.withColumn("day", local_day(F.col("log_ts")))
    out = dated.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.count(F.when(F.col("hit"), 1)).alias("n_hits"),
        F.count(F.when(F.col("item_key").isNull(), 1)).alias("n_no_key"))
    return out.withColumn("hit_rate", F.col("n_hits") / F.col("n_plays"))


def next_play_hit_rate(recs: DataFrame) -> DataFrame:
    """Share of consecutive play pairs whose next item was in the first play's list."""
    rows = recs.where(F.col("uid").isNotNull() & F.col("item_key").isNotNull())
    linked = with_next(rows, "uid", "log_ts", PLAY_ORDER, ["item_key"])
    pairs = linked.where(F.col("next").isNotNull()
                         & (F.col("next.item_key") != F.col("item_key")))
    scored = pairs.select(local_day(F.col("log_ts")).alias("day"),
                          F.array_contains("recs", F.col("next.item_key")).alias("hit"))
    out = scored.groupBy("day").agg(F.count(F.lit(1)).alias("n_pairs"),
                                    F.count(F.when(F.col("hit"), 1)).alias("n_hits"))
    return out.withColumn("hit_rate", F.col("n_hits") / F.col("n_pairs"))


def played_items_without_lists(recs: DataFrame, store: DataFrame) -> DataFrame:
    """Missed items, most played first, and whether the store has any row for them."""
    misses = recs.where(~F.col("hit") & F.col("item_key").isNotNull())
    counted = misses.groupBy("item_key").agg(
        F.count(F.lit(1)).alias("n_plays"), F.count_distinct("uid").alias("n_devices"))
    keys = store.select(F.col("aid_type").alias("item_key")).distinct().withColumn("in_store", F.lit(True))
    return (counted.join(keys, "item_key", "left")
            .select("item_key", "n_plays", "n_devices",
                    F.coalesce("in_store", F.lit(False)).alias("in_store")))
