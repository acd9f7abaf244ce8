"""Time helpers: local wall-clock times at a fixed UTC offset, epoch
seconds, and text formats, as Column expressions or plain bounds."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_day_bounds(day: str, utc_offset_hours: float) -> tuple[datetime, datetime]:
    """The UTC instants where local ``day`` (``yyyy-MM-dd``) at the given
    offset starts and where the next day starts."""
    d = date.fromisoformat(day)
    tz = timezone(timedelta(hours=utc_offset_hours))
    start = datetime(d.year, d.month, d.day, tzinfo=tz)
    return start.astimezone(timezone.utc), (start + timedelta(days=1)).astimezone(timezone.utc)


def local_to_utc(local_ts: Column, utc_offset: str) -> Column:
    """A wall-clock timestamp at ``utc_offset`` (such as ``+08:00``) as the
    UTC instant."""
    return F.to_utc_timestamp(local_ts, utc_offset)


def utc_to_local(ts: Column, utc_offset: str) -> Column:
    """A UTC instant as wall-clock time at ``utc_offset``."""
    return F.from_utc_timestamp(ts, utc_offset)
