"""Offline tests of neighbour lists: how well lists from earlier plays predict later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.config import TOP_K
from simrec.operators.neighbours import top_k_neighbours


def prediction_quality(known: DataFrame, targets: DataFrame, edges: DataFrame, measures: list[str],
                       k: int = TOP_K) -> DataFrame:
    """Precision and recall of each measure's top-``k`` lists; one row per measure.

    ``known`` and ``targets`` hold distinct ``uid, item_key``: what a device
    played before, and the new items it played afterwards.  ``edges`` holds
    ``measure, item_key, neighbour_key, score``.  A device is recommended the
    items in the lists of all items it knows, except those; only devices with
    known items and targets count.  A ratio is NULL where it would divide by 0.
    """
    device = ["uid"]
    targets = targets.join(known.select(*device).distinct(), device, "left_semi")
    asked = known.join(targets.select(*device).distinct(), device, "left_semi")
    # Ranking within (measure, item) in one go: the key of a list is both of them.
    keyed = edges.select(F.struct("measure", "item_key").alias("item_key"), "neighbour_key", "score")
    lists = top_k_neighbours(keyed, k).select("item_key.measure", "item_key.item_key", "neighbour_key")
    offered = (asked.join(lists, "item_key").select("measure", "uid", F.col("neighbour_key").alias("item_key")).distinct()
               .join(asked, ["uid", "item_key"], "left_anti"))
    hit = offered.join(targets.withColumn("_hit", F.lit(1)), ["uid", "item_key"], "left")
    counts = hit.groupBy("measure").agg(F.count(F.lit(1)).alias("n_recommended"), F.count("_hit").alias("n_hits"))
    totals = targets.agg(F.count_distinct("uid").alias("n_devices"), F.count(F.lit(1)).alias("n_targets"))
    every = totals.select(F.explode(F.array(*map(F.lit, measures))).alias("measure"), "*")
    return every.join(counts, "measure", "left").fillna(0).select(
        "measure", "n_devices", "n_targets", "n_recommended", "n_hits",
        F.try_divide("n_hits", "n_recommended").alias("precision"), F.try_divide("n_hits", "n_targets").alias("recall"))
