"""Benchmark items found in documents, by SimHash windows and an exact check.

A window of a document is as long as a benchmark item.  Windows worth a
fingerprint are those that line up with an item at some shared run of five
words: a window without one cannot be similar.  Fingerprints are cut into
``radius + 1`` blocks.  Two that differ in at most ``radius`` bits agree on at
least one whole block, so comparing blocks first loses nothing within the
radius.  What is left is compared exactly, by the similarity of the two
multisets of word shingles.

Everything is column expressions.  Texts are not shuffled: only windows that
share a run of words with an item leave the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simrec.llm.texts import filled, words
from simrec.session import cut_lineage

SHINGLE = 5

#: Windows at 0.8 similarity differ in about 9 of 64 bits; 23 is some five standard deviations further.
RADIUS = 23

#: So many of the benchmark's shingles are sent to every task at once (about 40 bytes each); more take several passes.
MOST_SENT = 1_000_000


def shingles(text_words: str, size: int = SHINGLE) -> Column:
    """Hashes of all runs of ``size`` words, in order; fewer words make one shingle, none make none."""
    last = F.greatest(F.size(text_words) - size + 1, F.lit(1))
    runs = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(text_words, i, size)))
    return F.when(F.size(text_words) > 0, runs).otherwise(F.array().cast("array<bigint>"))


def simhash(hashes: str) -> Column:
    """The 64 majority bits of an array of hashes."""
    def with_bit(found: Column, i: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, i).cast("int"))
        return F.shiftleft(found, 1).bitwiseOR(F.when(ones * 2 > F.size(hashes), 1).otherwise(0).cast("long"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), with_bit)


def blocks(fingerprint: Column, radius: int) -> Column:
    """The ``radius + 1`` blocks of a fingerprint, each told apart by its number."""
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[
        F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << b - a) - 1)) + F.lit(i << 32)
        for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))])


def similarity(a: str, b: str) -> Column:
    """Shared over all shingles of two arrays, each as often as it occurs."""
    def times(hashes: str, h: Column) -> Column:
        return F.size(F.filter(hashes, lambda x: x == h))

    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, h: n + F.least(times(a, h), times(b, h)))
    return shared / (F.size(a) + F.size(b) - shared)


def find_items(docs: DataFrame, items: DataFrame, keys: list[str], text: str = "text", item_id: str = "item_id",
               item_text: str = "text", threshold: float = 0.8, radius: int = RADIUS) -> DataFrame:
    """Documents that hold a benchmark item, or nearly, with the best window for each item.

    Returns ``keys`` (columns of ``docs`` that tell its rows apart), ``item``,
    ``first_word``, ``n_words`` and ``similarity``.  Clean documents have no
    row.  Null and empty texts hold nothing and are held nowhere.  Items under
    five words are found where all their words follow one another.  Rows with
    equal keys count as one document.
    """
    items = cut_lineage(items.select(F.col(item_id).alias("item"), words(filled(item_text)).alias("_words"))
                        .select("item", F.size("_words").alias("n_words"), shingles("_words").alias("_own")).where("n_words > 0"))
    marks = cut_lineage(
        items.select("item", "n_words", F.size("_own").alias("_n"), F.least("n_words", F.lit(SHINGLE)).alias("_size"),
                     F.posexplode_outer("_own").alias("_offset", "_hash"))
        .groupBy("_hash", "_size", "item").agg(F.min("_offset").alias("_offset"), F.first("_n").alias("_n"), F.first("n_words").alias("n_words")))
    passes = max(1, -(-marks.count() // MOST_SENT))
    sizes = sorted({SHINGLE, *(r["_size"] for r in marks.select("_size").distinct().collect())})  # 1 to 5

    own_words = docs.select(*keys, words(filled(text)).alias("_words"))
    found = []
    for size in sizes:
        hashed = own_words.select(*keys, shingles("_words", size).alias("_all"))
        # In one generated loop: the array of a text is only copied for the places that match.
        # The outer form keeps the optimizer from testing the array beforehand, which would build it anew for each word.
        each = hashed.select(*keys, "_all", F.posexplode_outer("_all").alias("_at", "_hash"))
        for part in range(passes):
            sent = marks.where((F.col("_size") == size) & (F.pmod("_hash", F.lit(passes)) == part)).drop("_size")
            found.append(each.join(F.broadcast(sent), "_hash"))
    start = F.greatest(F.least(F.col("_at") - F.col("_offset"), F.size("_all") - F.col("_n")), F.lit(0))
    windows = (reduce(DataFrame.unionByName, found)
               .select(*keys, "item", "n_words", start.alias("first_word"), F.slice("_all", start + 1, F.col("_n")).alias("_window"))
               # The hash keeps windows of different rows apart whose keys are equal or null.
               .groupBy(*keys, "item", "n_words", "first_word", F.hash("_window").alias("_told")).agg(F.first("_window").alias("_window"))
               .drop("_told").withColumn("_print", simhash("_window")))
    # Written out, so that each fingerprint is computed once and not again for every comparison.
    windows = cut_lineage(windows)
    known = cut_lineage(items.select("item", "_own").withColumn("_known", simhash("_own")))
    near = (windows.join(known, "item")
            .where(F.arrays_overlap(blocks(F.col("_print"), radius), blocks(F.col("_known"), radius)))
            .where(F.bit_count(F.col("_print").bitwiseXOR(F.col("_known"))) <= radius)
            .withColumn("similarity", similarity("_window", "_own")).where(F.col("similarity") >= threshold))
    best = F.max_by(F.struct("first_word", "n_words", "similarity"), F.struct("similarity", -F.col("first_word")))
    return near.groupBy(*keys, "item").agg(best.alias("_best")).select(*keys, "item", "_best.*")
