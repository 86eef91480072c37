"""Decoding and reporting of obfuscated SDK play reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simrec.config import MICROS
from simrec.functions import jsonmsg as jm
from simrec.functions.sdkcodec import decode_payload, encode_text
from simrec.functions.timeutil import local_day
from simrec.operators.sequences import session_of, sessionize
from simrec.session import cut_lineage

# Top-level fields of a decoded report, and fields of its nested play record.
DEVICE_FIELDS = ["uuid", "imei", "uid", "userid", "androidid", "mac", "mtype", "mos",
                 "ver", "gid", "unet", "itime"]
PLAY_FIELDS = ["groupid", "contentid", "status", "mode", "site", "restype", "from",
               "playtime", "page", "channel", "type", "user_id"]

NULL_PAYLOAD = "null_payload"
BAD_ESCAPE = "bad_escape"
BAD_JSON = "bad_json"

RESEND_WINDOW_SECONDS = 120


def decode_sdk_payloads(reports: DataFrame) -> DataFrame:
    """Plain JSON text of every report (NULL when it cannot be decoded)."""
    return reports.select("report_id", decode_payload(F.col("payload")).alias("decoded"))


def _with_objects(df: DataFrame) -> DataFrame:
    """Parse ``decoded`` into ``_top`` (device fields) and ``_play`` (NULL unless ``value`` is an object)."""
    top_ok = jm.is_object(F.col("decoded"), F.col("_top"), F.col("_keys"))
    staged = (df.withColumn("_top", jm.parse_object(F.col("decoded"), DEVICE_FIELDS))
              .withColumn("_keys", jm.object_keys(F.col("decoded"))))
    # A nested struct stays NULL for a string, even one that holds JSON text.
    fields = ", ".join(f"`{f}`: string" for f in PLAY_FIELDS)
    spelt = jm.numbers_quoted(F.col("decoded"))

    def nested(text: Column) -> Column:
        return F.from_json(text, f"struct<value: struct<{fields}>>", jm.JSON_OPTIONS)["value"]

    return (staged.withColumn("_ok", top_ok)
            .withColumn("_play", F.when(F.col("_ok"), nested(F.col("decoded"))))
            .withColumn("_top_spelt", jm.parse_object(spelt, DEVICE_FIELDS)).withColumn("_play_spelt", nested(spelt))
            .withColumn("_play_ok", F.col("_play").isNotNull()))


def _text(record: str, name: str) -> Column:
    return jm.as_written(F.col(record)[name], F.col(f"{record}_spelt")[name])


def decode_sdk_reports(reports: DataFrame) -> DataFrame:
    """Decoded text, key fields and the failure cause of every report."""
    decoded = reports.withColumn("decoded", decode_payload(F.col("payload")))
    parsed = _with_objects(decoded)
    ok, play_ok = F.col("_ok"), F.col("_play_ok")
    error = (F.when(F.col("payload").isNull(), F.lit(NULL_PAYLOAD))
             .when(F.col("decoded").isNull(), F.lit(BAD_ESCAPE))
             .when(~ok, F.lit(BAD_JSON)))
    return parsed.select(
        "report_id", "received_at", "decoded",
        F.when(ok, _text("_top", "uid")).alias("uid"),
        F.when(ok, _text("_top", "itime")).alias("itime"),
        F.when(play_ok, _text("_play", "contentid")).alias("contentid"),
        F.when(play_ok, _text("_play", "playtime")).alias("playtime"),
        error.alias("error"), "client_ip", "payload")


def parse_fields(decoded: DataFrame) -> DataFrame:
    """Typed device and play structs of decoded reports (column ``decoded``)."""
    parsed = _with_objects(decoded)
    device = F.when(F.col("_ok"), F.struct(*[_text("_top", f).alias(f) for f in DEVICE_FIELDS]))
    play = F.when(F.col("_play_ok"), F.struct(*[_text("_play", f).alias(f) for f in PLAY_FIELDS]))
    out = parsed.withColumn("device", device).withColumn("play", play)
    playtime = F.col("play.playtime")
    itime = F.col("device.itime")
    itime_ok = itime.rlike(r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z")
    return (out.withColumn("playtime_s", F.when(playtime.rlike(r"\A[0-9]+\z"),
                                                F.expr("try_cast(play.playtime AS BIGINT)")))
            .withColumn("itime_ts", F.when(itime_ok, F.try_to_timestamp(
                F.concat(itime, F.lit(" +0800")), F.lit("yyyy-MM-dd HH:mm:ss Z"))))
            .drop("_top", "_keys", "_ok", "_play", "_play_ok", "_top_spelt", "_play_spelt"))


def parse_sdk_fields(reports: DataFrame) -> DataFrame:
    decoded = reports.withColumn("decoded", decode_payload(F.col("payload")))
    return parse_fields(decoded).select("report_id", "device", "play", "playtime_s", "itime_ts")


def sdk_rejected_reports(reports: DataFrame) -> DataFrame:
    return (decode_sdk_reports(reports).where(F.col("error").isNotNull())
            .select("report_id", "received_at", "client_ip", "payload", "error"))


def dedup_sdk_reports(reports: DataFrame, window_seconds: int = RESEND_WINDOW_SECONDS) -> DataFrame:
    """Keep the first receipt of a payload; drop resends within ``window_seconds``.

    A report is a resend when the last kept report of the same payload came at
    most ``window_seconds`` earlier.  Reports are counted per payload digest and
    time first.  They fall into bursts wherever two receipts lie further apart
    than the window, and a burst no longer than the window keeps its first
    report only.  Longer bursts are followed from one kept report to the next
    (:func:`_kept_times`).  Payload texts join the kept reports at the end.
    """
    limit = window_seconds * MICROS
    rows = (reports.where(F.col("payload").isNotNull() & (F.col("payload") != F.lit("")))
            .select("report_id", "received_at", "payload", F.sha2("payload", 256).alias("_digest")))
    times = (rows.groupBy("_digest", "received_at")
             .agg(F.min("report_id").alias("report_id"), F.count(F.lit(1)).alias("_n")))
    buckets, bursts = sessionize(times, "_digest", "received_at", window_seconds)
    lasts = F.unix_micros("session_end") - F.unix_micros("session_start")
    long = bursts.where(lasts > limit).select("_digest", "session_start")
    burst_times = session_of(times, buckets, "_digest", "received_at", window_seconds)
    walked = cut_lineage(burst_times.join(long, ["_digest", "session_start"], "left_semi")
                         .withColumn("_t", F.unix_micros("received_at")))
    short = (burst_times.join(long, ["_digest", "session_start"], "left_anti")
             .groupBy("_digest", "session_start")
             .agg(F.min_by("report_id", "received_at").alias("report_id"), (F.sum("_n") - 1).alias("resends"))
             .withColumnRenamed("session_start", "received_at"))
    kept = short.unionByName(_count_resends(walked, _kept_times(walked, limit), limit))
    # The join's keys tell repeated rows apart from one another, so that a report stays a single row.
    keys = ["_digest", "received_at", "report_id"]
    return (kept.join(rows.dropDuplicates(keys), keys)
            .select("report_id", "received_at", "payload", "resends"))


def _bucket(limit: int) -> Column:
    """Number of the time slice of width ``limit``; a slice holds at most one kept report of a payload."""
    return F.floor(F.col("_t") / F.lit(limit)).cast("long")


def _kept_times(times: DataFrame, limit: int) -> DataFrame:
    """Which receipts (``_digest, _t``) of long bursts are kept.

    Every receipt points to the first one more than ``limit`` microseconds
    later, and the kept ones are those reached from a burst's first.  Pointers
    double their reach in each step, so a burst of n kept reports takes
    log2(n) joins on (payload, time), which no single payload can overload.
    """
    first = times.where(F.col("received_at") == F.col("session_start")).select("_digest", "_t")
    kept = cut_lineage(first)
    found = kept.count()
    if not found:
        return kept
    jumps = cut_lineage(_next_times(times, limit))
    while True:
        reached = kept.join(jumps, ["_digest", "_t"]).select("_digest", F.col("_next").alias("_t"))
        kept = cut_lineage(kept.unionByName(reached).distinct())
        before, found = found, kept.count()
        if found == before:
            return kept
        onward = jumps.select("_digest", F.col("_t").alias("_next"), F.col("_next").alias("_after"))
        jumps = cut_lineage(jumps.join(onward, ["_digest", "_next"]).select("_digest", "_t", F.col("_after").alias("_next")))


def _next_times(times: DataFrame, limit: int) -> DataFrame:
    """For each receipt the first of its burst more than ``limit`` later, where there is one.

    It lies in the next time slice or is the first of a later slice, so a
    window over one slice and one over a row per slice find it.
    """
    own = times.select("_digest", "session_start", _bucket(limit).alias("_b"), "_t", F.col("_t").alias("_value"))
    asked = own.select("_digest", "session_start", (F.col("_b") + 1).alias("_b"), (F.col("_t") + limit).alias("_t"),
                       F.lit(None).cast("long").alias("_value"))
    later = (Window.partitionBy("_digest", "session_start", "_b").orderBy("_t")
             .rangeBetween(1, Window.unboundedFollowing))
    near = own.unionByName(asked).withColumn("_next", F.min("_value").over(later)).where(F.col("_value").isNull())
    slices = own.groupBy("_digest", "session_start", "_b").agg(F.min("_t").alias("_lo"))
    in_order = Window.partitionBy("_digest", "session_start").orderBy("_b")
    after = slices.select("_digest", "session_start", "_b", F.lead("_b").over(in_order).alias("_nb"), F.lead("_lo").over(in_order).alias("_lo"))
    # A receipt asks in the slice after its own; if that has no answer, the first slice beyond it has.
    beyond = after.withColumn("_skip", F.when(F.col("_nb") == F.col("_b") + 1, F.lead("_lo").over(in_order)).otherwise(F.col("_lo")))
    return (near.withColumn("_b", F.col("_b") - 1).join(beyond, ["_digest", "session_start", "_b"])
            .select("_digest", (F.col("_t") - limit).alias("_t"), F.coalesce("_next", "_skip").alias("_next"))
            .where(F.col("_next").isNotNull()))


def _count_resends(times: DataFrame, kept: DataFrame, limit: int) -> DataFrame:
    """The kept receipts with the number of reports up to the next kept one."""
    slices = kept.select("_digest", _bucket(limit).alias("_b"), F.col("_t").alias("_kept"))
    parts = (times.withColumn("_b", _bucket(limit)).join(slices, ["_digest", "_b"], "left")
             .withColumn("_own", F.coalesce(F.col("_t") >= F.col("_kept"), F.lit(False)))
             .groupBy("_digest", "_b", "_own")
             .agg(F.sum("_n").alias("_n"), F.min(F.when(F.col("_own"), F.struct("_t", "received_at", "report_id"))).alias("_first")))
    # Reports before a slice's kept one belong to the kept one of an earlier slice.
    so_far = Window.partitionBy("_digest").orderBy("_b", "_own").rowsBetween(Window.unboundedPreceding, 0)
    return (parts.withColumn("_first", F.last("_first", ignorenulls=True).over(so_far))
            .groupBy("_digest", "_first").agg((F.sum("_n") - 1).alias("resends"))
            .select("_digest", "_first.received_at", "_first.report_id", "resends"))


def watched_reports(reports: DataFrame) -> DataFrame:
    """Parsed reports with a content id and a play time, resends dropped."""
    kept = dedup_sdk_reports(reports)
    parsed = parse_fields(kept.withColumn("decoded", decode_payload(F.col("payload"))))
    return parsed.where(F.col("play.contentid").isNotNull() & F.col("playtime_s").isNotNull())


def sdk_playtime_by_content(reports: DataFrame) -> DataFrame:
    """Play time and devices per content id and local day from deduplicated reports."""
    rows = watched_reports(reports)
    return rows.groupBy(F.col("play.contentid").alias("contentid"),
                        local_day(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.sum("playtime_s").alias("total_playtime_s"),
        F.count_distinct(F.col("device.uid")).alias("n_devices"))


def sdk_device_mix(reports: DataFrame) -> DataFrame:
    """Reports and distinct devices per OS version and app version."""
    rows = parse_sdk_fields(reports).where(F.col("device").isNotNull())
    return rows.groupBy(F.col("device.mos").alias("mos"), F.col("device.ver").alias("ver")).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_distinct(F.col("device.uuid")).alias("n_devices"))


def encode_sdk_payloads(reports: DataFrame) -> DataFrame:
    """Re-encode decoded report texts into payload form (for the codec round trip)."""
    decoded = decode_sdk_payloads(reports).where(F.col("decoded").isNotNull())
    return decoded.select("report_id", "decoded", encode_text(F.col("decoded")).alias("encoded"))
