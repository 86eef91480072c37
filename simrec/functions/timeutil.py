"""Time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from simrec.config import DAY_MICROS, LOCAL_OFFSET_SECONDS, MICROS


def local_day(ts: Column, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Calendar date of instant ``ts`` at a fixed UTC offset (default UTC+08:00)."""
    micros = F.unix_micros(ts) + F.lit(offset_seconds * MICROS)
    return F.date_from_unix_date(F.floor(micros / F.lit(DAY_MICROS)).cast("int"))


def day_start(day: dt.date, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """The instant at which calendar date ``day`` begins at a fixed UTC offset."""
    seconds = (day - dt.date(1970, 1, 1)).days * 86_400 - offset_seconds
    return F.timestamp_seconds(F.lit(seconds))


def floor_to(ts: Column, seconds: int, offset_seconds: int = 0) -> Column:
    """Round instant ``ts`` down to a multiple of ``seconds`` of local time."""
    step = seconds * MICROS
    shift = offset_seconds * MICROS
    micros = F.unix_micros(ts) + F.lit(shift)
    return F.timestamp_micros(F.floor(micros / F.lit(step)) * F.lit(step) - F.lit(shift))


def bucket_of(ts: Column, seconds: int) -> Column:
    """Index of the ``seconds``-wide time bucket that holds ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * MICROS))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS))
