"""Event times and time-based ids.

The log stores event time as text. A value is usable only when it is exactly
``yyyy-MM-dd HH:mm:ss`` and names a real UTC time; anything else (empty text,
``N/A``, ISO form with ``T``/``Z``, epoch seconds, impossible dates or hours)
is unusable. Dates and hours are cut from the text and instants are built for
UTC, so no expression here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
# The only accepted shape of the log's event time text.
TS_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# A version-1 (time-based) UUID in its canonical text form.
UUID_V1_SHAPE = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
# 100 ns ticks between the UUID epoch (1582-10-15 UTC) and the Unix epoch.
UUID_EPOCH_OFFSET_TICKS = 122192928000000000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _utc_cast(ts: Column) -> Column:
    """Spark's built-in text-to-timestamp cast with an explicit UTC zone; NULL for impossible
    dates and times. The cast is a hand-written parser, much cheaper than a pattern formatter."""
    return F.concat(ts, F.lit("Z")).try_cast("timestamp")


def is_valid_ts(ts: str | Column) -> Column:
    """True when ``ts`` is exactly ``yyyy-MM-dd HH:mm:ss`` and a real time; never NULL."""
    ts = _col(ts)
    return F.coalesce(ts.rlike(TS_SHAPE) & _utc_cast(ts).isNotNull(), F.lit(False))


def _part(ts: Column, start: int, length: int) -> Column:
    return F.substring(ts, start, length).cast("int")


def valid_event_time(ts: str | Column) -> Column:
    """The UTC instant of ``ts`` text already known to be valid (no shape re-check)."""
    return _utc_cast(_col(ts))


def event_time(ts: str | Column) -> Column:
    """The UTC instant of a valid ``ts`` text, else NULL."""
    ts = _col(ts)
    return F.when(ts.rlike(TS_SHAPE), _utc_cast(ts))


def event_date(ts: str | Column) -> Column:
    """Calendar date (UTC) of a valid ``ts`` text, else NULL."""
    return utc_date(event_time(ts))


def event_hour(ts: str | Column) -> Column:
    """Hour of day (0-23, UTC) of a valid ``ts`` text, else NULL."""
    return utc_hour(event_time(ts))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a TIMESTAMP column."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """UTC hour of day (0-23) of a TIMESTAMP column."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / 3600), F.lit(24)).cast("int")


def uuid_v1_arrival(uuid_text: str | Column) -> Column:
    """The time inside a version-1 UUID, truncated to microseconds; NULL for other text.

    The 60-bit count of 100 ns ticks since 1582-10-15 is time_hi (12 bits after
    the version digit), then time_mid, then time_low.
    """
    u = _col(uuid_text)
    hex_ticks = F.concat(F.substring(u, 16, 3), F.substring(u, 10, 4), F.substring(u, 1, 8))
    ticks = F.conv(hex_ticks, 16, 10).cast("long")
    since_epoch = (ticks - F.lit(UUID_EPOCH_OFFSET_TICKS)).cast("decimal(20,0)")
    micros = F.floor(since_epoch / F.lit(10)).cast("long")
    return F.when(u.rlike(UUID_V1_SHAPE), F.timestamp_micros(micros))


def utc_text(ts: str | Column, pattern: str, session_tz: str) -> Column:
    """Format a TIMESTAMP as UTC wall-clock text whatever the session time zone.

    ``date_format`` renders in the session zone; shifting by that zone first
    makes the rendering show UTC.
    """
    c = _col(ts)
    if session_tz.upper() not in ("UTC", "Z", "GMT", "ETC/UTC", "+00:00"):
        c = F.to_utc_timestamp(c, session_tz)
    return F.date_format(c, pattern)


def utc_midnight(date: str | Column) -> Column:
    """The TIMESTAMP of a DATE's 00:00:00 UTC."""
    return F.timestamp_seconds(F.unix_date(_col(date)).cast("long") * 86400)
