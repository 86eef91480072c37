"""Which queue records a stream has taken, as ranges of offsets.

A partition's records are numbered without end, so what was taken is a few long
ranges and, for a while, the gaps between them.  Keeping ranges instead of one
key per record lets a stream recognise copies however late they come, and take
records in any order, while its memory of them hardly grows.

Ranges are cut at multiples of ``BLOCK`` offsets, so that a record is compared
with the ranges around it and not with all of its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simrec.operators.logs import RECORD_KEY
from simrec.plans.common import last_batch, write_batch

BLOCK = 1 << 20

_PLACE = ["topic", "kafka_partition", "block"]
_SCHEMA = "topic string, kafka_partition int, block long, low long, high long"


def _block(offset: str) -> Column:
    return F.floor(F.col(offset) / F.lit(BLOCK)).cast("long").alias("block")


class SeenOffsets:
    """The ranges after each micro-batch, kept under ``root``.

    A batch is compared with the ranges before it, so that repeating it gives the same again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def ranges(self, before: int | None = None) -> DataFrame:
        """The ranges after the last batch, or the last one ``before`` a batch."""
        return last_batch(self.spark, self.root, _SCHEMA, before)

    def fresh(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's records that no earlier batch held, each once."""
        old = self.ranges(batch_id).toDF("_topic", "_partition", "_block", "_low", "_high")
        known = ((F.col("topic") == F.col("_topic")) & (F.col("kafka_partition") == F.col("_partition"))
                 & (_block("kafka_offset") == F.col("_block")) & F.col("kafka_offset").between(F.col("_low"), F.col("_high")))
        return batch.join(old, known, "left_anti").dropDuplicates(RECORD_KEY)

    def add(self, fresh: DataFrame, batch_id: int) -> None:
        """Join the offsets of new records to the ranges."""
        offset = F.col("kafka_offset")
        single = fresh.select("topic", "kafka_partition", _block("kafka_offset"), offset.alias("low"), offset.alias("high"))
        order = Window.partitionBy(*_PLACE).orderBy("low")
        reached = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
        starts = F.when(reached + 1 >= F.col("low"), 0).otherwise(1)
        merged = (self.ranges(batch_id).unionByName(single).withColumn("_starts", starts)
                  .withColumn("_range", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
                  .groupBy(*_PLACE, "_range").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("_range"))
        write_batch(merged.coalesce(1), self.root, batch_id)
