"""Offline replay of what the serving stream recommended for past plays.

The stream reloads its snapshot on every 10-second micro-batch between
08:00:00 and 10:10:00 local time and keeps it frozen otherwise.  Replaying in
data time, a play in batch b saw the store as of L(b): b itself inside the
refresh window, otherwise the last 10:10:00 before b (never earlier than the
first batch).  The lookup "newest row per key written at or before L" is an
as-of join: each store row is valid from its ``written_at`` until the next
row of the same key, and a play joins the one row whose interval holds L.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from simrec.config import LOCAL_OFFSET_SECONDS, MICROS, MISS_MARKER
from simrec.functions.timeutil import floor_to
from simrec.operators.neighbours import unpack


def _seconds_of_day(text: str) -> int:
    h, m, s = (int(p) for p in text.split(":"))
    return h * 3600 + m * 60 + s


def load_time(batch: Column, first_batch: Column, start: str = "08:00:00",
              end: str = "10:10:00", offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """When the snapshot serving ``batch`` was loaded (all instants)."""
    day_us = 86_400 * MICROS
    local_us = F.unix_micros(batch) + F.lit(offset_seconds * MICROS)
    tod = F.pmod(local_us, F.lit(day_us))
    start_us, end_us = _seconds_of_day(start) * MICROS, _seconds_of_day(end) * MICROS
    midnight = local_us - tod
    last_end_local = F.when(tod > F.lit(end_us), midnight + F.lit(end_us)).otherwise(
        midnight - F.lit(day_us) + F.lit(end_us))
    last_end = F.timestamp_micros(last_end_local - F.lit(offset_seconds * MICROS))
    inside = (tod >= F.lit(start_us)) & (tod <= F.lit(end_us))
    return F.when(inside, batch).otherwise(F.greatest(last_end, first_batch))


def store_intervals(store: DataFrame) -> DataFrame:
    """Each store row with the instant the next row of its key replaced it."""
    order = Window.partitionBy("aid_type").orderBy("written_at", "row_id")
    return store.select(F.col("aid_type").alias("item_key"), "aids", "written_at",
                        F.lead("written_at").over(order).alias("valid_to"))


def replay_recommendations(plays: DataFrame, first_batch, store: DataFrame,
                           batch_seconds: int = 10) -> DataFrame:
    """Recommendations as served, for plays carrying ``kafka_ts`` and ``item_key``."""
    batched = plays.withColumn(
        "loaded_at", load_time(floor_to(F.col("kafka_ts"), batch_seconds), F.lit(first_batch)))
    rows = store_intervals(store)
    joined = batched.join(rows.withColumnRenamed("item_key", "_k")
                          .withColumnRenamed("written_at", "_w"),
                          (batched["item_key"] == F.col("_k"))
                          & (F.col("_w") <= batched["loaded_at"])
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > batched["loaded_at"])),
                          "left")
    lst = unpack(F.col("aids"))
    recs = F.when(F.col("_k").isNotNull() & F.col("aids").isNotNull(), lst).otherwise(
        F.array(F.lit(MISS_MARKER)))
    return joined.withColumn("recs", recs).drop("_k", "_w", "valid_to", "aids")
