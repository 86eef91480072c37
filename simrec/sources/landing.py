"""Parsed play events, kept by day.

A part holds the events of one local day of log time that arrived on one day.
Late records thus get small parts of their own: landing a day of arrivals again
replaces just what it brought, and a report on some days opens only their parts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.functions.timeutil import day_start, local_day
from simrec.operators import logs
from simrec.sources.part_table import PartTable

#: Message fields that reports use besides the item.
FIELDS = ("mtype", "cid", "ltime")

SCHEMA = ("topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, log_ts timestamp, matched boolean, "
          "uid string, ltype string, is_play boolean, msg_ok boolean, aid string, atype string, error string, "
          "mtype string, cid string, ltime string, part string")


class LandedEvents:
    """The landed events under ``root``; parts are named ``<day>_<day of arrival>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = PartTable(spark, root, SCHEMA, "part")

    def exists(self) -> bool:
        return bool(self.table.folders())

    def land(self, records: DataFrame, days: tuple[dt.date, dt.date] | None = None) -> None:
        """Parse the records that arrived in ``days`` (first and last; by default all) in place of their earlier events."""
        if days:
            records = records.where((F.col("kafka_ts") >= day_start(days[0])) & (F.col("kafka_ts") < day_start(days[1] + dt.timedelta(days=1))))
        part = F.concat_ws("_", F.coalesce(local_day(F.col("log_ts")).cast("string"), F.lit("none")), local_day(F.col("kafka_ts")).cast("string"))
        replaced = [p for p in self.table.folders() if not days or str(days[0]) <= p.split("_")[1] <= str(days[1])]
        self.table.replace(logs.parse_records(records, FIELDS).withColumn("part", part), replaced)

    def read(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """Events of the local days from ``first`` to ``last``; without limits also those without a log time."""
        def wanted(part: str) -> bool:
            day = part.split("_")[0]
            return (first is None or day >= str(first)) and (last is None or day <= str(last)) and (day != "none" or first == last is None)

        return self.table.read(wanted).withColumn("day", local_day(F.col("log_ts"))).drop("part")
