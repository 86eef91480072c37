"""Play-log parsing: from raw queue records to typed play events.

All operators are stateless column expressions over a DataFrame of raw
records (``topic, kafka_partition, kafka_offset, kafka_ts, line``), so they run
unchanged on a batch table or a streaming DataFrame and never fail on bad input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simrec.config import PLAY_LTYPES, RECOMMENDABLE_TYPES
from simrec.functions import accesslog as al
from simrec.functions import jsonmsg as jm

RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]

BAD_LINE = "bad_line"
BAD_JSON = "bad_json"
NULL_FIELD = "null_field"

EVENT_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "log_ts",
                 "uid", "ltype", "aid", "atype", "error"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record: redelivered copies share (topic, partition, offset).

    Written as a grouping, since ``exceptAll`` fails on what ``dropDuplicates`` returns.
    """
    rest = [F.first(c).alias(c) for c in records.columns if c not in RECORD_KEY]
    return records.groupBy(*RECORD_KEY).agg(*rest).select(*records.columns)


def split_access_lines(records: DataFrame) -> DataFrame:
    """Client address and undecoded request query of lines of the play-log shape."""
    line = F.col("line")
    return records.select(*RECORD_KEY, al.client_ip(line).alias("ip"),
                          al.request_query(line).alias("query"))


def decode_query_params(records: DataFrame) -> DataFrame:
    """Request parameters of each record as a map (NULL when the line does not match)."""
    params = al.decode_query(al.request_query(F.col("line")))
    return records.select(*RECORD_KEY, params.alias("params")).select(
        *RECORD_KEY, "params",
        F.when(F.col("params").isNotNull(), F.size("params")).cast("int").alias("n_params"))


def _message_fields(params: Column, fields) -> tuple[Column, Column, Column]:
    msg = al.param(params, "msg")
    parsed = jm.parse_object(msg, ["aid", "atype", *fields])
    keys = jm.object_keys(msg)
    return msg, parsed, keys


def with_parse(records: DataFrame, fields: tuple[str, ...] = ()) -> DataFrame:
    """Add the parsed columns of each record.

    ``uid, aid, atype, error`` follow the default (NULL-based) rules; ``ltype``
    is the raw parameter, ``matched`` tells whether the line has the log shape,
    ``is_play`` whether ``ltype`` names a play, ``msg_ok`` whether a play's
    message is a JSON object, and each name in ``fields`` is that top-level
    message field as text.  The work is staged in separate projections so the
    optimizer keeps each expensive step (regex, URL decoding, JSON parsing)
    evaluated once per row.
    """
    line = F.col("line")
    staged = (records
              .withColumn("_matched", al.line_matches(line))
              .withColumn("_params", F.when(F.col("_matched"),
                                            al.decode_query(al.request_query(line)))))
    params = F.col("_params")
    staged = (staged
              .withColumn("_ltype", al.param(params, "ltype"))
              .withColumn("_uid", al.param(params, "uid"))
              .withColumn("_msg", al.param(params, "msg")))
    staged = (staged
              .withColumn("_is_play", F.coalesce(F.col("_ltype").isin(*PLAY_LTYPES), F.lit(False)))
              .withColumn("_json", F.when(F.col("_is_play") | F.lit(bool(fields)),
                                          jm.parse_object(F.col("_msg"), ["aid", "atype", *fields])))
              .withColumn("_spelt", F.when(F.col("_is_play") | F.lit(bool(fields)),
                                           jm.parse_object(jm.numbers_quoted(F.col("_msg")), ["aid", "atype", *fields])))
              .withColumn("_keys", F.when(F.col("_is_play") | F.lit(bool(fields)),
                                          jm.object_keys(F.col("_msg")))))
    matched, is_play = F.col("_matched"), F.col("_is_play")
    parsed, keys = F.col("_json"), F.col("_keys")
    msg_ok = jm.is_object(F.col("_msg"), parsed, keys)
    aid_null = F.array_contains(keys, "aid") & parsed["aid"].isNull()
    atype_null = F.array_contains(keys, "atype") & parsed["atype"].isNull()
    readable = matched & is_play & msg_ok

    def text(name: str) -> Column:
        return jm.as_written(parsed[name], F.col("_spelt")[name])

    cols = {
        "matched": matched,
        "uid": F.col("_uid"),
        "ltype": F.col("_ltype"),
        "is_play": F.when(matched, is_play),
        "msg_ok": F.when(matched, msg_ok),
        "aid": F.when(readable & ~aid_null, text("aid")),
        "atype": F.when(readable & ~aid_null & ~atype_null, text("atype")),
        "error": (F.when(~matched, F.lit(BAD_LINE))
                  .when(is_play & ~msg_ok, F.lit(BAD_JSON))
                  .when(is_play & (aid_null | atype_null), F.lit(NULL_FIELD))),
    }
    for f in fields:
        cols[f] = F.when(matched & msg_ok, text(f))
    keep = [c for c in records.columns]
    parsed = staged.select(*keep, *[c.alias(n) for n, c in cols.items()])
    return observe_records(parsed)


def observe_records(parsed: DataFrame) -> DataFrame:
    """Count parsed records as an observed metric of the query.

    The metrics node also keeps later filters from being pushed into the
    parse: without it the optimizer would copy the whole parse expression into
    every filter and projection that uses its outputs.  It refers to no parsed
    column, so columns that a query does not use are never computed.
    """
    return parsed.observe(f"parsed_{uuid.uuid4().hex[:12]}", F.count(F.lit(1)).alias("records"))


def parse_records(records: DataFrame, fields: tuple[str, ...] = (),
                  keep: tuple[str, ...] = (), distinct: bool = True) -> DataFrame:
    """Distinct records with the landed play-event columns.

    ``fields`` adds top-level message fields as text columns, ``keep`` passes
    raw columns through (``line`` only for rejected records).  Records are parsed where they are
    read and deduplicated afterwards: copies of a record parse identically,
    and the shuffle that finds them then moves the short parsed columns
    instead of whole log lines.  Streams deduplicate records themselves (with
    a watermark) and pass ``distinct=False``.
    """
    records = spread_small_scan(records)
    # The raw line is only ever needed for the quarantine of rejected records.
    kept = [F.when(F.col("error").isNotNull(), F.col(c)).alias(c) if c == "line" else F.col(c)
            for c in keep]
    parsed = with_parse(records, fields).select(
        *RECORD_KEY, "kafka_ts", al.log_time(F.col("line")).alias("log_ts"),
        "matched", "uid", "ltype", "is_play", "msg_ok", "aid", "atype",
        "error", *fields, *kept)
    return distinct_records(parsed) if distinct else parsed


def spread_small_scan(records: DataFrame) -> DataFrame:
    """Spread a batch scan that arrived in fewer splits than the cluster has cores.

    Parsing is CPU-bound, so a large unsplittable file would otherwise be
    parsed by one task.  Large inputs already come in many splits and are
    left alone; streams are never touched.
    """
    if records.isStreaming:
        return records
    cores = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() * 2 <= cores:
        return records.repartition(cores)
    return records


def parse_play_events(records: DataFrame) -> DataFrame:
    """One play event per distinct record: uid, aid, atype and the error cause."""
    return parse_records(records).select(*RECORD_KEY, "uid", "aid", "atype", "error")


def extract_play_fields(records: DataFrame) -> DataFrame:
    """Log type, play flag and the played item's id and content type per matching record."""
    return (parse_records(records).where(F.col("matched"))
            .select(*RECORD_KEY, "ltype", "is_play", "aid", "atype", "error"))


def land_play_events(records: DataFrame, keep_line: bool = False) -> DataFrame:
    """The typed play-event table: one row per distinct record, never failing."""
    extra = ("line",) if keep_line else ()
    return parse_records(records, keep=extra).select(*EVENT_COLUMNS, *extra)


def rejected_log_lines(records: DataFrame) -> DataFrame:
    """The quarantine: records whose parse failed, with the raw line and the cause."""
    return (land_play_events(records, keep_line=True).where(F.col("error").isNotNull())
            .select(*RECORD_KEY, "kafka_ts", "line", "error"))


def filter_content_types(events: DataFrame,
                         types: tuple[str, ...] = RECOMMENDABLE_TYPES) -> DataFrame:
    """Keep events whose content type is exactly one of ``types``."""
    return events.where(F.col("atype").isin(*types))


def item_key(aid: Column, atype: Column) -> Column:
    """The neighbour table's key: ``<aid>_<atype>``, NULL when either is NULL."""
    return F.concat(aid, F.lit("_"), atype)


def build_item_keys(events: DataFrame) -> DataFrame:
    return events.select(*RECORD_KEY, "uid",
                         item_key(F.col("aid"), F.col("atype")).alias("item_key"))


def plays(events: DataFrame, types: tuple[str, ...] = RECOMMENDABLE_TYPES) -> DataFrame:
    """Recommendable plays with an item key, from landed or parsed events."""
    return (filter_content_types(events, types)
            .withColumn("item_key", item_key(F.col("aid"), F.col("atype")))
            .where(F.col("item_key").isNotNull()))


def dedup_log_records(records: DataFrame) -> DataFrame:
    """First arrival of each distinct line per topic, with its number of copies.

    Redelivered copies (same partition and offset) count once; producer
    retries (same line at a later offset) are dropped.  The first arrival is
    the smallest (kafka_ts, partition, offset); it is found with a grouped
    ``min`` over a struct, which combines map-side and stays bounded for a
    line repeated any number of times.
    """
    first = F.min(F.struct("kafka_ts", "kafka_partition", "kafka_offset"))
    copies = F.count_distinct(F.col("kafka_partition"), F.col("kafka_offset"))
    grouped = (records.groupBy("topic", "line")
               .agg(first.alias("first"), copies.alias("copies")))
    return grouped.select("topic", F.col("first.kafka_partition").alias("kafka_partition"),
                          F.col("first.kafka_offset").alias("kafka_offset"),
                          F.col("first.kafka_ts").alias("kafka_ts"), "line", "copies")


def parse_play_events_legacy(records: DataFrame) -> DataFrame:
    """Parse records with the original job's sentinels, for migration comparison.

    Every field starts as '-1'.  A matching line takes uid from its parameter
    ('-' when absent).  For 'iphonevv' the message's aid then atype are read as
    text ('None' when absent, 'List(a, b)' when repeated); for 'mvv' only atype
    is read and aid stays '-1'.  Reading stops at the first failure: a message
    that is not a JSON object fails before aid, a JSON null aid fails before
    atype, a null atype leaves atype at '-1'.
    """
    sentinel = F.lit("-1")
    line = F.col("line")
    matched = al.line_matches(line)
    params = al.decode_query(al.request_query(line))
    ltype = al.param(params, "ltype")
    msg, parsed, keys = _message_fields(params, ())
    msg_ok = jm.is_object(msg, parsed, keys)
    spelt = jm.parse_object(jm.numbers_quoted(msg), ["aid", "atype"])

    def legacy_text(name: str) -> tuple[Column, Column]:
        n = jm.count_key(keys, name)
        text = (F.when(n == 0, F.lit("None"))
                .when(n == 1, jm.as_written(parsed[name], spelt[name]))
                .otherwise(F.concat(F.lit("List("),
                                    F.array_join(jm.all_values_text(msg, name), ", "),
                                    F.lit(")"))))
        failed = (n == 1) & parsed[name].isNull()
        return text, failed

    aid_text, aid_failed = legacy_text("aid")
    atype_text, atype_failed = legacy_text("atype")
    is_iphone = F.coalesce(ltype == F.lit("iphonevv"), F.lit(False))
    is_android = F.coalesce(ltype == F.lit("mvv"), F.lit(False))
    reads = matched & (is_iphone | is_android) & msg_ok
    aid = F.when(reads & is_iphone & ~aid_failed, aid_text).otherwise(sentinel)
    atype = F.when(reads & ~aid_failed & ~atype_failed, atype_text).otherwise(sentinel)
    uid = (F.when(~matched, sentinel)
           .when(al.has_param(params, "uid"), al.param(params, "uid"))
           .otherwise(F.lit("-")))
    return distinct_records(records.select(*RECORD_KEY, uid.alias("uid"), aid.alias("aid"), atype.alias("atype")))
