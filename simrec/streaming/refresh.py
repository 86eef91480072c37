"""A neighbour snapshot that a streaming job reloads on a time-of-day schedule."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.config import LOCAL_OFFSET_SECONDS, REFRESH_END, REFRESH_START
from simrec.operators.neighbours import merge_snapshots
from simrec.sources import serving_store


def _seconds(text: str) -> int:
    h, m, s = (int(p) for p in text.split(":"))
    return h * 3600 + m * 60 + s


class RefreshingSnapshot:
    """The lookup snapshot of a serving stream.

    The first micro-batch loads it; every batch whose clock time (at a fixed
    UTC offset) lies in ``[start, end]`` reloads it first, at most once per
    ``min_gap_seconds``; outside that window it stays frozen.  A reload is
    merged with the held snapshot (``keep_missing``: keys missing from the
    fresh read keep their lists) and written as a new Parquet version under
    ``root``, so each batch joins a fixed copy whose lineage is one file scan.
    Adaptive execution decides from its measured size whether it is broadcast.
    """

    def __init__(self, spark: SparkSession, load: Callable[[], DataFrame], root: str,
                 start: str = REFRESH_START, end: str = REFRESH_END,
                 offset_seconds: int = LOCAL_OFFSET_SECONDS,
                 clock: Callable[[], float] = time.time, min_gap_seconds: float = 0.0,
                 keep_missing: bool = True):
        self.spark = spark
        self.load = load
        self.root = root.rstrip("/")
        self.window = (_seconds(start), _seconds(end))
        self.offset = offset_seconds
        self.clock = clock
        self.min_gap = min_gap_seconds
        self.keep_missing = keep_missing
        self.version: str | None = None
        self.loaded_at: float | None = None

    def in_window(self, now: float) -> bool:
        tod = int(now + self.offset) % 86_400
        return self.window[0] <= tod <= self.window[1]

    def due(self, now: float) -> bool:
        if self.version is None:
            return True
        return self.in_window(now) and now - (self.loaded_at or 0.0) >= self.min_gap

    def current(self) -> DataFrame:
        """The snapshot for the batch about to run, reloading first when due."""
        now = self.clock()
        if self.due(now):
            fresh = self.load().select("item_key", "neighbours", "as_of")
            if self.version is not None:
                held = self.spark.read.parquet(self.version)
                fresh = merge_snapshots(held, fresh, self.keep_missing).drop("from_fresh")
            path = serving_store.new_version_path(self.root)
            fresh.write.parquet(path)
            self.version, self.loaded_at = path, now
        return self.spark.read.parquet(self.version).withColumn(
            "loaded_at", F.timestamp_micros(F.lit(int(self.loaded_at * 1_000_000))))
