"""URL rules by a sorted sweep over reversed hosts.

A rule names a host and the start of a path; it fits that host and all its
subdomains.  Written backwards, label by label, ``www.example.net`` becomes
``net.example.www.``, and everything below ``example.net`` lies in the interval
of keys that begin with ``net.example.``.  Such intervals are nested or apart.

URLs and rules are therefore sorted by this key and swept once.  Where a rule
begins, the stack of rules in force changes; a URL takes the stack of the last
rule before it, leaves out what has ended by then, and the longest rule whose
path fits wins.  The sweep runs in ranges of about equal numbers of URLs, so a
host of any size is spread over many tasks; each range starts with the rules in
force at its first key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simrec.session import cut_lineage

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_AFTER_SCHEME = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, A-Z lowered; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """The host's labels from last to first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _in_force(marks: DataFrame, rules: DataFrame, most_labels: int) -> DataFrame:
    """The rules whose interval holds each mark's key, as array ``_stack``; marks outside all rules are left out."""
    labels = F.split(F.col("_key"), r"\.", -1)  # the last one is empty
    depths = F.sequence(F.lit(1), F.least(F.size(labels) - 1, F.lit(most_labels)))
    around = F.transform(depths, lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))
    return (marks.select("_range", "_key", F.explode(around).alias("_rule_key")).join(rules, "_rule_key")
            .groupBy("_range", "_key").agg(F.collect_list(F.struct("_rule_key", "path", "verdict", "rule")).alias("_stack")))


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """The columns of ``urls`` but for the URL, with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  Of the rules that fit a
    URL the longest wins, host and path counted together, then the one with the
    longer host, then the greater verdict (so ``block`` beats ``allow``).  ``rule`` is its
    host and path; where none fits it is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path and fits no
    rule.  Rules with a null or empty host are left out, a null path fits every
    path.  Repeated rows and ids stay as they are.  Columns of ``urls`` named
    like the new ones are replaced.
    """
    new = ("host", "path", "rule", "verdict")
    kept = [c for c in urls.columns if c != url and c not in new]
    asked = urls.select(F.struct(F.lit(True).alias("_"), *[F.col(f"`{c}`") for c in kept]).alias("_row"), url_host(F.col(url)).alias("host"),
                        url_path(F.col(url)).alias("path")).withColumn("_key", host_key(F.col("host")))
    named = F.translate("host", _UPPER, _LOWER)
    rules = (rules.where("host <> ''").select(host_key(named).alias("_rule_key"), F.coalesce("path", F.lit("")).alias("path"),
                                              "verdict", F.concat(named, F.coalesce("path", F.lit(""))).alias("rule")).distinct())
    most_labels = rules.agg(F.max(F.size(F.split("_rule_key", r"\.", -1)) - 1)).first()[0] or 1
    starts = rules.select("_rule_key").distinct().select(
        F.lit(None).cast(asked.schema["_row"].dataType).alias("_row"), F.lit(None).cast("string").alias("host"),
        F.lit(None).cast("string").alias("path"), F.col("_rule_key").alias("_key"))
    # The row's hash spreads a URL that very many rows share.
    events = asked.unionByName(starts).withColumn("_spread", F.xxhash64(F.to_json("_row")))
    ranges = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    events = cut_lineage(events.repartitionByRange(ranges, "_key", "path", "_spread").drop("_spread")
                         .withColumn("_range", F.spark_partition_id()))
    marks = (events.where("host is null").select("_range", "_key")
             .unionByName(events.groupBy("_range").agg(F.min("_key").alias("_key"))).distinct())
    stacks = _in_force(marks, rules, most_labels)
    swept = events.where("host is not null").unionByName(stacks, allowMissingColumns=True)
    # A stack comes before the URLs with the same key: nulls are sorted first.
    sweep = Window.partitionBy("_range").orderBy("_key", F.col("host").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = swept.withColumn("_stack", F.last("_stack", ignorenulls=True).over(sweep)).where("host is not null")
    fits = F.filter("_stack", lambda r: F.startswith(F.col("_key"), r["_rule_key"]) & F.startswith(F.col("path"), r["path"]))
    ranked = F.transform(fits, lambda r: F.struct(F.length(r["rule"]).alias("n"), F.length(r["_rule_key"]).alias("host"),
                                                  r["verdict"].alias("verdict"), r["rule"].alias("rule")))
    best = F.array_max(ranked)
    return found.withColumn("_best", best).select(
        *[F.col("_row").getField(c).alias(c) for c in kept], "host", "path", F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))
