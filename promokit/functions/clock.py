"""Calendar days in a time zone and order creation times.

Days are half-open: a day starts at local midnight and ends at the next
local midnight, so a day can last 23 or 25 hours across a daylight-saving
change. The session time zone is UTC (see :mod:`promokit.session`), which
makes ``to_date`` and the timestamp casts below zone-neutral.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# created_at written as YYYY-MM-DDTHH:MM:SS[.fraction] followed by Z or +HH:MM / -HH:MM.
CREATED_AT = r"\A(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|([+-])(\d{2}):(\d{2}))\z"


def _zone(tz: str | Column) -> Column:
    return tz if isinstance(tz, Column) else F.lit(tz)


def local_day(ts: Column, tz: str | Column = "UTC") -> Column:
    """Calendar date of instant ``ts`` in zone ``tz``."""
    if isinstance(tz, str) and tz == "UTC":
        return F.to_date(ts)
    return F.to_date(F.from_utc_timestamp(ts, _zone(tz)))


def day_start(day: Column, tz: str | Column = "UTC") -> Column:
    """Instant of the local midnight that starts ``day``."""
    midnight = day.cast("timestamp")
    if isinstance(tz, str) and tz == "UTC":
        return midnight
    return F.to_utc_timestamp(midnight, _zone(tz))


def day_end(day: Column, tz: str | Column = "UTC") -> Column:
    """Instant of the next local midnight; a row exactly here belongs to the next day."""
    return day_start(F.date_add(day, 1), tz)


def _created_local(text: Column) -> Column:
    """The written wall-clock time of a created_at text (fraction cut to microseconds)."""
    base = F.regexp_extract(text, CREATED_AT, 1)
    frac = F.rpad(F.substring(F.regexp_extract(text, CREATED_AT, 2), 1, 6), 6, "0")
    return F.try_to_timestamp(F.concat(base, F.lit("."), frac), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


def created_offset_minutes(text: Column) -> Column:
    """Written UTC offset of a created_at text in minutes (east positive); null if unreadable."""
    z = F.regexp_extract(text, CREATED_AT, 3)
    sign = F.when(F.regexp_extract(text, CREATED_AT, 4) == "-", F.lit(-1)).otherwise(F.lit(1))
    hh = F.regexp_extract(text, CREATED_AT, 5)
    mm = F.regexp_extract(text, CREATED_AT, 6)
    minutes = F.when(z == "Z", F.lit(0)).otherwise(sign * (hh.cast("int") * 60 + mm.cast("int")))
    return F.when(text.rlike(CREATED_AT) & _created_local(text).isNotNull(), minutes)


def created_instant(text: Column) -> Column:
    """Instant written by a created_at text of the strict form above; null otherwise.

    Fractions beyond microseconds are truncated.
    """
    local = _created_local(text)
    offset = created_offset_minutes(text)
    shifted = F.timestamp_micros(F.unix_micros(local) - offset.cast("long") * F.lit(60_000_000))
    return F.when(text.rlike(CREATED_AT) & local.isNotNull(), shifted)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
