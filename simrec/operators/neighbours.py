"""Similarity edges, top-k neighbour lists and serving-table snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simrec.config import TOP_K
from simrec.functions.jsonmsg import is_decimal_text

EDGE_COLUMNS = ["item_key", "neighbour_key", "score"]


def parse_similarity_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed edges from raw ``item<TAB>neighbour<TAB>score[<TAB>...]`` lines.

    Fields after the third are ignored; ``keep`` names columns to pass through.  A line with fewer than three fields
    or a score that is not decimal notation fails the whole run: the check is
    a filter that raises, so it runs even when the score column is pruned.
    """
    fields = F.split(F.col("line"), "\t", -1)
    score_text = F.try_element_at(fields, F.lit(3))
    valid = (F.size(fields) >= 3) & F.coalesce(is_decimal_text(score_text), F.lit(False))
    failure = F.raise_error(F.concat(
        F.lit("malformed similarity line "), F.coalesce(F.col("source_file"), F.lit("?")),
        F.lit(":"), F.coalesce(F.col("line_no").cast("string"), F.lit("?"))))
    checked = lines.where(F.when(valid, F.lit(True)).otherwise(failure))
    return checked.select(
        "source_file", "line_no",
        F.element_at(fields, 1).alias("item_key"),
        F.element_at(fields, 2).alias("neighbour_key"),
        F.element_at(fields, 3).cast("double").alias("score"), *keep)


def top_k_neighbours(edges: DataFrame, k: int = TOP_K) -> DataFrame:
    """Number each item's edges by score (desc), then neighbour key, and keep 1..k.

    Repeated pairs each take a rank and self-edges count.  Spark plans a
    partial per-group limit before the shuffle, so an item with a huge number
    of edges still sends at most k rows per map task.
    """
    order = Window.partitionBy("item_key").orderBy(F.col("score").desc(), F.col("neighbour_key"))
    return (edges.select("item_key", "neighbour_key", "score",
                         F.row_number().over(order).alias("rank"))
            .where(F.col("rank") <= k)
            .select("item_key", F.col("rank").cast("int").alias("rank"),
                    "neighbour_key", "score"))


def pack_neighbours(ranked: DataFrame) -> DataFrame:
    """Collapse ranked edges into one list per item, best first, repeats dropped."""
    ordered = F.array_sort(F.collect_list(F.struct("rank", "neighbour_key")))
    keys = F.array_distinct(F.transform(ordered, lambda e: e["neighbour_key"]))
    return (ranked.groupBy("item_key").agg(keys.alias("neighbour_list"))
            .select("item_key", F.array_join("neighbour_list", ",").alias("neighbours"),
                    "neighbour_list"))


def neighbour_lists(edges: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top-k list per item as the serving table stores it."""
    packed = pack_neighbours(top_k_neighbours(edges, k))
    return packed.select("item_key", "neighbours",
                         F.size("neighbour_list").cast("int").alias("n_neighbours"))


def unpack(aids) -> F.Column:
    """A stored comma-joined list as an array, without trimming.

    Trailing commas are removed first; empty pieces inside stay as empty
    strings; an empty list is an empty array and NULL stays NULL.
    """
    trimmed = F.regexp_replace(aids, r",+\z", "")
    return (F.when(aids.isNull(), F.lit(None))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, ",", -1)))


def unpack_neighbours(store: DataFrame) -> DataFrame:
    """Every row of the serving table with its list as an array."""
    return (store.select("row_id", F.col("aid_type").alias("item_key"),
                         unpack(F.col("aids")).alias("neighbours"), "written_at")
            .select("row_id", "item_key", "neighbours",
                    F.when(F.col("neighbours").isNotNull(), F.size("neighbours"))
                    .cast("int").alias("n"), "written_at"))


def latest_rows(store: DataFrame) -> DataFrame:
    """The winning row per key: latest ``written_at``, then the larger ``row_id``.

    A grouped ``max_by`` combines map-side, so a key with many rows never
    gathers them in one place.
    """
    order = F.struct("written_at", "row_id")
    return (store.groupBy("aid_type")
            .agg(F.max_by(F.struct("aids", "written_at", "row_id"), order).alias("w"))
            .select(F.col("aid_type").alias("item_key"), F.col("w.aids").alias("aids"),
                    F.col("w.written_at").alias("as_of"), F.col("w.row_id").alias("row_id")))


def load_neighbour_snapshot(store: DataFrame) -> DataFrame:
    """The lookup snapshot: one neighbour array per key, newest row winning."""
    winners = latest_rows(store)
    return (winners.select("item_key", unpack(F.col("aids")).alias("neighbours"), "as_of")
            .select("item_key", "neighbours",
                    F.when(F.col("neighbours").isNotNull(), F.size("neighbours"))
                    .cast("int").alias("n"), "as_of"))


def merge_snapshots(old: DataFrame, fresh: DataFrame, keep_missing: bool = True) -> DataFrame:
    """Keyed union of a held snapshot and a fresh read: fresh entries win.

    With ``keep_missing`` keys absent from the fresh read keep their old entry;
    otherwise the result holds only fresh keys.
    """
    cols = ["item_key", "neighbours", "as_of"]
    fresh_side = fresh.select(*cols, F.lit(True).alias("from_fresh"))
    if not keep_missing:
        return fresh_side
    old_only = old.select(*cols).join(fresh.select("item_key"), "item_key", "left_anti")
    return fresh_side.unionByName(old_only.withColumn("from_fresh", F.lit(False)))


def upsert_lists(new_lists: DataFrame, old_lists: DataFrame) -> DataFrame:
    """Replace lists by key: new lists win, keys without one keep the old text."""
    new_side = new_lists.select("item_key", "neighbours", F.lit("new").alias("source"))
    old_only = (old_lists.select("item_key", "neighbours")
                .join(new_lists.select("item_key"), "item_key", "left_anti")
                .withColumn("source", F.lit("old")))
    return new_side.unionByName(old_only)
