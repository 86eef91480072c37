"""Even shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points (virtual nodes) on a ring of 64-bit positions; a
row belongs to the first point clockwise of its key's hash.  A shard that is
full takes no more rows: what overflows walks on clockwise to the next shard
with room.  Capacities differ by at most one row, so balance is exact, and a
row leaves its own shard only when that shard overflows.

Spark counts the rows of each arc between two points; the number of arcs is
``shards * points`` whatever the data's size.  From these counts alone follows
which ranks of an arc go to which shard and slot, so the rows themselves are
shuffled once, as short records without their texts.
"""

from __future__ import annotations

import bisect
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Ring:
    """Points in clockwise order: ``bounds[i]`` is where arc ``i`` ends, ``owners[i]`` its shard."""

    bounds: list[int]
    owners: list[int]


def build_ring(df: DataFrame, shards: int, points: int) -> Ring:
    """Hash ``points`` virtual nodes for each shard onto the ring."""
    nodes = (df.sparkSession.range(shards * points)
             .select((F.col("id") / points).cast("int").alias("shard"),
                     F.xxhash64(F.lit("node"), F.col("id")).alias("at"))
             .orderBy("at", "shard").collect())
    return Ring([n["at"] for n in nodes], [n["shard"] for n in nodes])


def spread(counts: dict[int, int], ring: Ring, shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where the ranks of each arc go: ``(arc, first rank, end rank, shard, first slot)``.

    Own rows come first, in clockwise order, until a shard is full.  The rest
    then walks clockwise to the next point whose shard has room.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    pieces, over = [], []

    def put(arc: int, start: int, end: int, shard: int) -> int:
        n = min(end - start, room[shard] - filled[shard])
        if n:
            pieces.append((arc, start, start + n, shard, filled[shard]))
            filled[shard] += n
        return start + n

    for arc, shard in enumerate(ring.owners):
        n = counts.get(arc, 0)
        rest = put(arc, 0, n, shard)
        if rest < n:
            over.append((arc, rest, n))
    for arc, start, end in over:
        step = arc
        while start < end:
            step = (step + 1) % len(ring.owners)
            start = put(arc, start, end, ring.owners[step])
    return pieces


def assign_shards(rows: DataFrame, key: str, shards: int, points: int = 64) -> DataFrame:
    """Give every row a ``shard`` (0 to ``shards`` - 1) and a gapless ``slot`` in it.

    Returns ``rows`` with the two columns; shard sizes differ by one at most.
    Rows with a null key share one place on the ring and repeated keys theirs;
    they are spread like any other rows once their shard is full.  An empty
    table stays empty.  Columns named like the new ones are replaced.  ``rows`` should be narrow: all its columns are shuffled.
    """
    rows = rows.drop("shard", "slot")
    ring = build_ring(rows, shards, points)
    # Cutting the ring's positions at equal steps finds an arc with few comparisons.
    at = F.xxhash64(F.lit("key"), F.col(key))
    placed = rows.withColumn("_at", at).withColumn("_arc", _arc_of(F.col("_at"), ring.bounds))
    counts = {r["_arc"]: r["n"] for r in placed.groupBy("_arc").agg(F.count(F.lit(1)).alias("n")).collect()}
    pieces = rows.sparkSession.createDataFrame(
        spread(counts, ring, shards),
        T.StructType([T.StructField("_arc", T.IntegerType()), T.StructField("_from", T.LongType()),
                      T.StructField("_to", T.LongType()), T.StructField("shard", T.IntegerType()),
                      T.StructField("_slot", T.LongType())]))
    by_arc = pieces.groupBy("_arc").agg(F.collect_list(F.struct("_from", "_to", "shard", "_slot")).alias("_pieces"))
    order = Window.partitionBy("_arc").orderBy("_at", *[c for c in rows.columns])
    ranked = placed.withColumn("_rank", F.row_number().over(order).cast("long") - 1)
    # One row per arc, so the small side is bounded by shards * points.
    own = F.filter("_pieces", lambda p: (p["_from"] <= F.col("_rank")) & (F.col("_rank") < p["_to"]))[0]
    return (ranked.join(F.broadcast(by_arc), "_arc").withColumn("_own", own)
            .select(*rows.columns, F.col("_own.shard").alias("shard"),
                    (F.col("_own._slot") + F.col("_rank") - F.col("_own._from")).alias("slot")))


def _arc_of(at, bounds: list[int]):
    """The first point at or after position ``at``, the ring closing after the last one.

    A table lists, for each of 4096 equal steps of the ring, the first point
    that can be meant; the few points inside the step are compared one by one.
    """
    steps, width, low = 4096, 1 << 52, -(1 << 63)
    first = [bisect.bisect_left(bounds, low + i * width) for i in range(steps + 1)]
    most = max(first[i + 1] - first[i] for i in range(steps))
    table, ends = F.lit(np.array(first)), F.lit(np.array(bounds, dtype=np.int64))
    step = F.get(table, (F.shiftright(at, 52) + steps // 2).cast("int")).cast("int")
    passed = sum((F.coalesce(F.get(ends, step + i) < at, F.lit(False)).cast("int") for i in range(most)), F.lit(0))
    return F.pmod(step + passed, F.lit(len(bounds)))
