"""Time buckets in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_SECONDS = {"minute": 60, "hour": 3600, "day": 86400}


def floor_time(ts: Column | str, seconds: int) -> Column:
    """The timestamp floored to a multiple of ``seconds`` from the Unix epoch (UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    width = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(width)) * F.lit(width))


def truncate(ts: Column | str, unit: str) -> Column:
    """The timestamp truncated to the UTC minute, hour or day."""
    return floor_time(ts, UNIT_SECONDS[unit])


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of the timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
