"""Corpus jobs over a folder of Parquet tables: ``job(spark, tables_dir)`` returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.llm import (decontamination, licences, periodic, personal, secrets, sharding, simhash, spelling, tokens, topk, toxicity,
                        urlrules, warc)
from simrec.llm.texts import filled, table
from simrec.session import run_dir


#: Which pages a crawl leaves out: host, start of the path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digests of every document's token ids and of the text decoded from them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return tokens.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                               ids=False, digests=True)


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in 24 shards whose row counts differ by one at most."""
    text = filled("text")
    docs = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(docs, "doc_id", 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its near-duplicates."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, licence phrases and licence labels of every document."""
    found = licences.find_licences(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal.find_personal_data(table(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = F.concat_ws(",", "base.kind")
    counts = [F.regexp_count(kinds, F.lit(kind)).cast("long").alias(f"n_{kind}") for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal.span_list("base"), 256).alias("base_sha256"),
                        personal.span_list("spans").alias("spans"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that a document is toxic; a fifth of the labels is held out to test the score."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, table(spark, tables_dir, "labels").where(~held_out))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector the 20 others with the highest inner product, components in 64ths."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = table(spark, tables_dir, "embeddings").where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return topk.top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its place and similarity."""
    found = decontamination.find_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), ["doc_id"])
    return found.withColumnRenamed("item", "item_id")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = secrets.find_secrets(table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] != "tagged")
    listed = [F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
              for spans in (base, F.col("secrets"))]
    kinds = F.concat_ws(",", "secrets.kind")
    return found.select(
        "doc_id", *[F.regexp_count(kinds, F.lit(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(listed[0], 256).alias("base_sha256"), listed[1].alias("spans"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and report each page's record."""
    warc.register(spark)
    folder = run_dir(spark, "warc")
    warc.as_records(table(spark, tables_dir, "pages"), "page_id", "url", "html").write.format("warc").mode("append").save(folder)
    full = F.col("record_type") == "response"
    return spark.read.format("warc").load(folder).select(
        F.col("record_id").cast("long").alias("page_id"),
        F.when(full, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(full, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the rules for the crawl allow each page's URL, and which rule decides."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urlrules.judge_urls(table(spark, tables_dir, "pages").select("page_id", "url"), rules)
