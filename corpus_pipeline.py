"""Prepare a folder's documents for training a language model.

The stages run one after the other; each works on all documents its predecessor
kept, which are written as Parquet in between:

1. documents that read as toxic go;
2. of near-duplicates one document stays, the one with the smallest id;
3. documents that hold a benchmark item go;
4. secrets are masked in the text;
5. texts become token ids.

A row with a null id or text is a document like any other.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.llm.decontamination import find_items
from simrec.llm.secrets import find_secrets
from simrec.llm.simhash import near_duplicates
from simrec.llm.texts import table
from simrec.llm.tokens import encode_texts
from simrec.llm.toxicity import score_toxicity
from simrec.session import run_dir


def _row() -> Column:
    """Tells documents apart even if ids are null or repeated."""
    return F.xxhash64("doc_id", "text")


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others in one, where their names can't clash with an operator's."""
    return docs.select(*used, F.struct(*[f"`{c}`" for c in docs.columns if c not in used]).alias("_rest"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half; a fifth of the labels stays unused, to test on."""
    labels = table(spark, tables_dir, "labels").where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    scored = score_toxicity(_packed(docs, "doc_id", "text"), labels).where(F.col("toxicity") < 0.5)
    return scored.select("_rest.*", "doc_id", "text").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    key = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), _row().alias("row"))
    groups = near_duplicates(docs.select(key.alias("_key"), "text"), "_key", shingle=3)
    first = groups.where(F.col("_key.row") == F.col("component_id.row")).select(F.col("_key.row").alias("_row")).distinct()
    # Rows that are equal in id and text share a key, so the last step keeps one of them.
    return docs.withColumn("_row", _row()).join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = docs.withColumn("_row", _row())
    leaks = find_items(keyed, table(spark, tables_dir, "benchmark"), ["_row"]).select("_row").distinct()
    return keyed.join(leaks, "_row", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    safe = find_secrets(_packed(docs, "text"), mask=True).select("_rest.*", "text").select(*docs.columns)
    return safe.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else safe


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's token ids, and the text they stand for."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, tables_dir, "documents")
    folder = run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
