"""Monitoring and popularity reports over landed play events.

Inputs are parsed records as produced by
:func:`simrec.operators.logs.parse_records`; every report is a grouped
aggregation (partial aggregation runs map-side, so hot items and devices are
combined before the shuffle) or a per-group top-n with a partial limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simrec.config import RECOMMENDABLE_TYPES
from simrec.functions.jsonmsg import is_decimal_text
from simrec.functions.timeutil import floor_to, local_day, seconds_between
from simrec.operators.logs import BAD_JSON, BAD_LINE, RECORD_KEY, item_key


def active_devices_daily(events: DataFrame) -> DataFrame:
    """Records, distinct devices and records without a device per topic and local day."""
    rows = events.where(F.coalesce(F.col("error") != F.lit(BAD_LINE), F.lit(True)))
    return (rows.groupBy("topic", local_day(F.col("log_ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_distinct("uid").alias("n_devices"),
                 F.count(F.when(F.col("uid").isNull(), 1)).alias("n_no_uid")))


def heavy_devices(events: DataFrame, threshold: int = 60) -> DataFrame:
    """Devices sending more than ``threshold`` records within one clock hour."""
    rows = events.where(F.col("uid").isNotNull() & F.col("log_ts").isNotNull())
    return (rows.groupBy("uid", floor_to(F.col("log_ts"), 3600).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_distinct(item_key(F.col("aid"), F.col("atype"))).alias("n_items"))
            .where(F.col("n_records") > threshold))


def content_type_mix(events: DataFrame, types: tuple[str, ...] = RECOMMENDABLE_TYPES) -> DataFrame:
    """Plays per topic, local day and content type, recommendable or not."""
    rows = events.where(F.coalesce(F.col("is_play"), F.lit(False)))
    return (rows.groupBy("topic", local_day(F.col("log_ts")).alias("day"), "atype")
            .agg(F.count(F.lit(1)).alias("n_plays"))
            .withColumn("recommendable", F.coalesce(F.col("atype").isin(*types), F.lit(False))))


def play_totals_by_level(events: DataFrame) -> DataFrame:
    """Plays and distinct devices by topic, local day and content type, with every subtotal and the grand total.

    ``by_topic, by_day, by_atype`` tell what a row is split by.  A device's
    plays are counted per finest group first, so the eight levels are made from
    one short row for each of these, not from every play.
    """
    levels = ["topic", "day", "atype"]
    finest = (events.where(F.coalesce(F.col("is_play"), F.lit(False)))
              .groupBy("topic", local_day(F.col("log_ts")).alias("day"), "atype", "uid").agg(F.count(F.lit(1)).alias("n")))
    return finest.cube(*levels).agg(
        *[(F.grouping(c) == 0).alias(f"by_{c}") for c in levels],
        F.sum("n").alias("n_plays"), F.count_distinct("uid").alias("n_devices")).select(
            *[f"by_{c}" for c in levels], *levels, "n_plays", "n_devices").where("n_plays > 0")


def device_sketches(events: DataFrame, bits: int = 14) -> DataFrame:
    """Per topic and local day: records and a sketch of the distinct devices.

    A sketch takes at most ``2 ** bits`` bytes however many devices there are;
    its standard error is about ``0.8 / sqrt(2 ** bits)``, 0.7 % by default.
    """
    rows = events.where(F.coalesce(F.col("error") != F.lit(BAD_LINE), F.lit(True)) & F.col("log_ts").isNotNull())
    return rows.groupBy("topic", local_day(F.col("log_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_records"), F.hll_sketch_agg("uid", bits).alias("devices"))


def active_devices_by_period(sketches: DataFrame) -> DataFrame:
    """Records and estimated distinct devices of every range of days, from :func:`device_sketches` alone."""
    first = sketches.select("topic", F.col("day").alias("first_day"))
    ranges = first.join(sketches, "topic").where(F.col("day") >= F.col("first_day"))
    upto = Window.partitionBy("topic", "first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return ranges.select(
        "topic", "first_day", F.col("day").alias("last_day"), F.sum("n_records").over(upto).alias("n_records"),
        F.hll_sketch_estimate(F.hll_union_agg("devices").over(upto)).alias("est_devices"))


def device_item_interactions(plays: DataFrame) -> DataFrame:
    """Plays, first and last play time per (device, item)."""
    return (plays.where(F.col("uid").isNotNull())
            .groupBy("uid", "item_key")
            .agg(F.count(F.lit(1)).alias("n_plays"), F.min("log_ts").alias("first_ts"),
                 F.max("log_ts").alias("last_ts")))


def plays_per_item_daily(plays: DataFrame) -> DataFrame:
    """Plays and distinct devices per local day and item."""
    return (plays.groupBy(local_day(F.col("log_ts")).alias("day"), "item_key")
            .agg(F.count(F.lit(1)).alias("n_plays"), F.count_distinct("uid").alias("n_devices")))


def unique_devices_per_item(plays: DataFrame) -> DataFrame:
    """Exact distinct devices per item over the whole period."""
    return plays.groupBy("item_key").agg(F.count(F.lit(1)).alias("n_plays"),
                                         F.count_distinct("uid").alias("n_devices"))


def approx_unique_devices_per_item(plays: DataFrame, rsd: float = 0.03) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per item (relative error ``rsd``).

    The sketches merge map-side and have a fixed size, so the cost does not
    depend on how many devices an item has.
    """
    return plays.groupBy("item_key").agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.approx_count_distinct("uid", rsd).alias("est_devices"))


def approx_load_time_quantiles(plays: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of the message's load time per item.

    ``percentile_approx`` keeps a mergeable quantile sketch per item whose
    rank error is at most ``n / accuracy``.
    """
    text = F.col("ltime")
    value = F.when(is_decimal_text(text), text.cast("double"))
    rows = plays.select("item_key", value.alias("v")).where(
        F.col("v").isNotNull() & ~F.isnan("v") & (F.abs("v") != F.lit(float("inf"))))
    q = F.percentile_approx("v", [0.5, 0.9], accuracy)
    return (rows.groupBy("item_key").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("item_key", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def item_play_counts(plays: DataFrame) -> DataFrame:
    return plays.groupBy("item_key").agg(F.count(F.lit(1)).alias("n_plays"))


def heavy_hitters(counts: DataFrame, total: int, min_share: float = 0.01) -> DataFrame:
    """Items holding at least ``min_share`` of ``total`` plays."""
    return (counts.where(F.col("n_plays") >= F.lit(min_share * total))
            .select("item_key", F.col("n_plays").alias("est_plays"),
                    (F.col("n_plays") / F.lit(float(total))).alias("share")))


def top_items_hourly(plays: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most played items of every clock hour."""
    counts = (plays.groupBy(floor_to(F.col("log_ts"), 3600).alias("hour_start"), "item_key")
              .agg(F.count(F.lit(1)).alias("n_plays")))
    order = Window.partitionBy("hour_start").orderBy(F.col("n_plays").desc(), F.col("item_key"))
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("hour_start", F.col("rank").cast("int").alias("rank"), "item_key", "n_plays"))


def late_arrival_report(events: DataFrame) -> DataFrame:
    """How late records reach the queue, per topic and queue hour."""
    lag = seconds_between(F.col("kafka_ts"), F.col("log_ts"))
    rows = events.where(F.col("log_ts").isNotNull()).select(
        "topic", floor_to(F.col("kafka_ts"), 3600).alias("hour_start"), lag.alias("lag"))
    return rows.groupBy("topic", "hour_start").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("lag") > 60, 1)).alias("n_late_1m"),
        F.count(F.when(F.col("lag") > 3600, 1)).alias("n_late_1h"),
        F.max("lag").alias("max_lag"))


def parse_error_rates(events: DataFrame) -> DataFrame:
    """Records per topic, queue day and parse outcome, with the outcome's share."""
    counts = (events.groupBy("topic", local_day(F.col("kafka_ts")).alias("day"),
                             F.coalesce(F.col("error"), F.lit("ok")).alias("outcome"))
              .agg(F.count(F.lit(1)).alias("n_records")))
    # One row per outcome: the window below sees a handful of rows per day.
    per_day = Window.partitionBy("topic", "day")
    return counts.withColumn("share", F.col("n_records") / F.sum("n_records").over(per_day))


def parse_error_alerts(events: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Topics and queue hours whose share of bad lines or of broken messages exceeds ``threshold``."""
    error = F.col("error")
    counts = events.groupBy("topic", floor_to(F.col("kafka_ts"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(error == F.lit(BAD_LINE), 1)).alias("n_bad_line"),
        F.count(F.when(error == F.lit(BAD_JSON), 1)).alias("n_bad_json"))
    shares = counts.withColumns({"bad_line_share": F.col("n_bad_line") / F.col("n_records"),
                                 "bad_json_share": F.col("n_bad_json") / F.col("n_records")})
    return shares.where((F.col("bad_line_share") > threshold) | (F.col("bad_json_share") > threshold))


def missing_offsets(records: DataFrame, span: int = 100_000) -> DataFrame:
    """Unbroken runs of offsets that no record has, between a partition's first and last.

    Offsets are compared within stretches of ``span``, and then the ends of
    neighbouring stretches, so that no task orders a whole partition.
    """
    part = ["topic", "kafka_partition"]
    offsets = (records.select(*RECORD_KEY).distinct()
               .withColumn("_stretch", F.floor(F.col("kafka_offset") / F.lit(span))))
    inside = Window.partitionBy(*part, "_stretch").orderBy("kafka_offset")
    steps = offsets.select(*part, F.col("kafka_offset").alias("_at"),
                           F.lead("kafka_offset").over(inside).alias("_next"))
    ends = offsets.groupBy(*part, "_stretch").agg(F.min("kafka_offset").alias("_lo"),
                                                  F.max("kafka_offset").alias("_hi"))
    across = Window.partitionBy(*part).orderBy("_stretch")
    joints = ends.select(*part, F.col("_hi").alias("_at"), F.lead("_lo").over(across).alias("_next"))
    return (steps.unionByName(joints).where(F.col("_next") - F.col("_at") > 1)
            .select(*part, (F.col("_at") + 1).alias("first_missing"), (F.col("_next") - 1).alias("last_missing")))


def audit_log_offsets(records: DataFrame, missing: DataFrame) -> DataFrame:
    """Stored, copied and missing records of every queue partition."""
    part = ["topic", "kafka_partition"]
    stored = records.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("_n")).groupBy(*part).agg(
        F.min("kafka_offset").alias("first_offset"), F.max("kafka_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("n_records"), (F.sum("_n") - F.count(F.lit(1))).alias("n_copies"))
    gaps = missing.groupBy(*part).agg(
        F.sum(F.col("last_missing") - F.col("first_missing") + 1).alias("n_missing"),
        F.count(F.lit(1)).alias("n_gaps"))
    return stored.join(gaps, part, "left").fillna(0, ["n_missing", "n_gaps"])


def watch_time_interactions(plays: DataFrame, watched: DataFrame) -> DataFrame:
    """Plays, reports and watched seconds per device and content id, from either source.

    Both sides are counted on their own and added up by key, so neither
    multiplies the other's rows.
    """
    none = F.lit(0).cast("long")
    played = (plays.where(F.col("uid").isNotNull()).groupBy("uid", "aid")
              .agg(F.count(F.lit(1)).alias("n_plays"))
              .select("uid", "aid", "n_plays", none.alias("n_reports"), none.alias("watched_s")))
    reported = (watched.where(F.col("device.uid").isNotNull())
                .groupBy(F.col("device.uid").alias("uid"), F.col("play.contentid").alias("aid"))
                .agg(F.count(F.lit(1)).alias("n_reports"), F.sum("playtime_s").alias("watched_s"))
                .select("uid", "aid", none.alias("n_plays"), "n_reports", "watched_s"))
    return played.unionByName(reported).groupBy("uid", "aid").agg(
        *[F.sum(c).alias(c) for c in ("n_plays", "n_reports", "watched_s")])


def plays_by_device_model(events: DataFrame) -> DataFrame:
    """Plays and devices per topic and device model from valid play messages."""
    rows = events.where(F.coalesce(F.col("is_play") & F.col("msg_ok"), F.lit(False)))
    return rows.groupBy("topic", "mtype").agg(F.count(F.lit(1)).alias("n_plays"),
                                              F.count_distinct("uid").alias("n_devices"))


def plays_by_channel(events: DataFrame) -> DataFrame:
    """Plays per channel name and local day from valid play messages."""
    rows = events.where(F.coalesce(F.col("is_play") & F.col("msg_ok"), F.lit(False)))
    return rows.groupBy("cid", local_day(F.col("log_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_plays"))


def sample_plays_per_item(plays: DataFrame, per_item: int = 100, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of at most ``per_item`` plays per item.

    Each play gets a pseudo-random key from a hash of its record coordinates
    and the seed; the ``per_item`` smallest keys of an item form a uniformly
    random subset.  The per-item limit is applied map-side before the shuffle,
    so a hot item ships at most ``per_item`` rows per task.
    """
    key = F.xxhash64(F.lit(seed), "topic", "kafka_partition", "kafka_offset")
    order = Window.partitionBy("item_key").orderBy(key, "topic", "kafka_partition", "kafka_offset")
    return (plays.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= per_item)
            .select("topic", "kafka_partition", "kafka_offset", "uid", "item_key", "log_ts"))
