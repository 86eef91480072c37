"""Analyses of the item-similarity graph: quality, symmetry, components, rank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simrec.session import cut_lineage


def edge_quality_report(edges: DataFrame) -> DataFrame:
    """Per source file: lines, items, self-edges, repeated pairs, extra fields, score range.

    ``edges`` are parsed lines that kept ``n_fields``, the number of fields of the line.
    """
    pair_lines = edges.groupBy("item_key", "neighbour_key").agg(F.count(F.lit(1)).alias("_n"))
    rows = edges.join(pair_lines, ["item_key", "neighbour_key"])
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("item_key").alias("n_items"),
        F.count(F.when(F.col("item_key") == F.col("neighbour_key"), 1)).alias("n_self"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("n_repeated"),
        F.count(F.when(F.col("n_fields") > 3, 1)).alias("n_extra"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"))


def asymmetric_edges(edges: DataFrame) -> DataFrame:
    """Distinct non-self pairs whose reverse pair never occurs."""
    pairs = (edges.where(F.col("item_key") != F.col("neighbour_key"))
             .groupBy("item_key", "neighbour_key")
             .agg(F.max("score").alias("score"), F.count(F.lit(1)).alias("n_lines")))
    reverse = edges.select(F.col("neighbour_key").alias("item_key"),
                           F.col("item_key").alias("neighbour_key")).distinct()
    return pairs.join(reverse, ["item_key", "neighbour_key"], "left_anti")


def two_hop_neighbours(ranked: DataFrame) -> DataFrame:
    """Items two steps away in the top-k graph, scored by the best path."""
    w = ranked.groupBy("item_key", "neighbour_key").agg(F.max("score").alias("w"))
    first = w.select(F.col("item_key").alias("a"), F.col("neighbour_key").alias("b"),
                     F.col("w").alias("w1"))
    second = w.select(F.col("item_key").alias("b"), F.col("neighbour_key").alias("c"),
                      F.col("w").alias("w2"))
    own = w.select(F.col("item_key").alias("a"), F.col("neighbour_key").alias("c"))
    paths = (first.where(F.col("a") != F.col("b")).join(second, "b")
             .where(F.col("c") != F.col("a"))
             .join(own, ["a", "c"], "left_anti"))
    return paths.groupBy(F.col("a").alias("item_key"), F.col("c").alias("two_hop_key")).agg(
        F.count_distinct("b").alias("n_paths"), F.max(F.col("w1") * F.col("w2")).alias("best_score"))


def _undirected(edges: DataFrame) -> DataFrame:
    """Each link once as (hi, lo) with hi > lo, self-links removed."""
    a, b = F.col("item_key"), F.col("neighbour_key")
    return (edges.where(a != b)
            .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node's connected component and the number of nodes in it."""
    labelled = component_labels(edges)
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select("item_key", "component", "component_size")


def component_labels(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node with the smallest key of its connected component.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): each step is a
    grouped minimum and a join, every round shrinks the graph towards stars
    centred on each component's minimum, and it ends after O(log^2 n) rounds.
    Each round's edges are checkpointed, so plans stay small and a lost
    executor only repeats the last round.  Nodes are joined by sorting: a
    broadcast would gather them in the driver's memory, round after round.
    """
    nodes = (edges.select(F.col("item_key").alias("node"))
             .union(edges.select(F.col("neighbour_key").alias("node"))).distinct())
    links = cut_lineage(_undirected(edges))
    for _ in range(max_rounds):
        nxt = cut_lineage(_small_star(_large_star(links)))
        changed = nxt.exceptAll(links).limit(1).count() + links.exceptAll(nxt).limit(1).count()
        links = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    labels = links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return nodes.join(labels.hint("merge"), "node", "left").select(
        F.col("node").alias("item_key"), F.coalesce("component", "node").alias("component"))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
        links.select(F.col("lo").alias("u"), F.col("hi").alias("v")))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the minimum of u's neighbourhood."""
    adj = _both_ways(links)
    mins = adj.groupBy("u").agg(F.min("v").alias("_mv"))
    star = adj.join(mins.hint("merge"), "u").where(F.col("v") > F.col("u")).select(
        F.col("v").alias("hi"), F.least(F.col("u"), F.col("_mv")).alias("lo"))
    return star.distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    mins = links.groupBy("hi").agg(F.min("lo").alias("_m"))
    moved = links.join(mins.hint("merge"), "hi").select(F.col("lo").alias("hi"), F.col("_m").alias("lo"))
    own = mins.select("hi", F.col("_m").alias("lo"))
    return moved.union(own).where(F.col("hi") != F.col("lo")).distinct()


def page_rank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
              max_iter: int = 400, check_every: int = 20) -> DataFrame:
    """Weighted PageRank with dangling nodes spreading their rank evenly.

    Iterates x <- (1 - damping)/N + damping * P x without the dangling term
    and normalises x at the end: the dangling mass adds the same amount to
    every node, so the normalised vector is the PageRank vector, and no
    iteration needs a global sum.  Converged when the largest relative change
    over ``check_every`` iterations is below ``tol``.
    """
    a, b = F.col("item_key"), F.col("neighbour_key")
    w = (edges.where(a != b).groupBy("item_key", "neighbour_key")
         .agg(F.max("score").alias("w")))
    out = w.groupBy("item_key").agg(F.sum("w").alias("_out"))
    trans = cut_lineage(w.join(out, "item_key").select(
        F.col("item_key").alias("src"), F.col("neighbour_key").alias("dst"),
        (F.col("w") / F.col("_out")).alias("p")))
    nodes = (edges.select(a.alias("node")).union(edges.select(b.alias("node"))).distinct())
    nodes = cut_lineage(nodes)
    n = nodes.count()
    base = nodes.select("node", F.lit((1.0 - damping) / n).alias("x"))
    x = cut_lineage(nodes.withColumn("x", F.lit(1.0 / n)))
    done = 0
    while done < max_iter:
        prev = x
        for _ in range(check_every):
            flow = (trans.join(x.withColumnRenamed("node", "src"), "src")
                    .select(F.col("dst").alias("node"), (F.lit(damping) * F.col("x") * F.col("p")).alias("x")))
            x = base.unionByName(flow).groupBy("node").agg(F.sum("x").alias("x"))
        x = cut_lineage(x)
        done += check_every
        delta = (x.join(prev.withColumnRenamed("x", "_p"), "node")
                 .agg(F.max(F.abs(F.col("x") - F.col("_p")) / F.col("x")).alias("d"))
                 .first()["d"])
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iter} steps")
    total = x.agg(F.sum("x")).first()[0]
    return x.select(F.col("node").alias("item_key"), (F.col("x") / F.lit(total)).alias("rank"))
