"""Date and time expressions, all independent of the session time zone.

Timestamps are instants; the warehouse's calendar is UTC. Working on epoch
microseconds keeps every expression inside whole-stage codegen and gives the
same answer whatever time zone a reader's session uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Text shape of a strict ISO calendar date, as order extracts deliver it.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Text form of a stored watermark: UTC wall-clock time with microseconds.
WATERMARK_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant (NULL stays NULL)."""
    micros = F.unix_micros(ts)
    # Whole days are taken off first: a quotient of large numbers rounds up at the last microsecond.
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(F.round(days).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def month_start(d: Column) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(d, "month")


def epoch_micros(value: dt.datetime | str) -> int:
    """Microseconds since the epoch of a UTC wall-clock time."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def utc_instant(value: dt.datetime | str) -> Column:
    """A literal instant given as UTC wall-clock time ('yyyy-MM-dd HH:mm:ss[.ffffff]')."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def parse_utc_text(text: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss[.ffffff]' text written in UTC into an instant.

    The text is read as a zone-less timestamp and placed on the UTC timeline by
    arithmetic on its calendar fields, so the session zone plays no part.
    """
    ntz = F.to_timestamp_ntz(text)
    micros_of_day = (F.hour(ntz).cast("long") * F.lit(MICROS_PER_HOUR)
                     + F.minute(ntz).cast("long") * F.lit(60 * MICROS_PER_SECOND)
                     + F.second(ntz).cast("long") * F.lit(MICROS_PER_SECOND)
                     + F.date_format(ntz, "SSSSSS").cast("long"))
    days = F.unix_date(F.to_date(ntz)).cast("long")
    return F.timestamp_micros(days * F.lit(MICROS_PER_DAY) + micros_of_day)


def format_utc_text(ts: Column) -> Column:
    """Render an instant as UTC 'yyyy-MM-dd HH:mm:ss.ffffff' text."""
    micros = F.unix_micros(ts)
    day = F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    hours = F.floor(of_day / F.lit(MICROS_PER_HOUR))
    minutes = F.floor(F.pmod(of_day, F.lit(MICROS_PER_HOUR)) / F.lit(60 * MICROS_PER_SECOND))
    seconds = F.floor(F.pmod(of_day, F.lit(60 * MICROS_PER_SECOND)) / F.lit(MICROS_PER_SECOND))
    fraction = F.pmod(of_day, F.lit(MICROS_PER_SECOND))
    return F.format_string("%s %02d:%02d:%02d.%06d", F.date_format(day, "yyyy-MM-dd"),
                           hours, minutes, seconds, fraction)


def strict_iso_date(text: Column) -> Column:
    """The date named by text of exactly 'yyyy-MM-dd' that is a real calendar date, else NULL."""
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(text.rlike(ISO_DATE_PATTERN)
                  & (F.date_format(parsed, "yyyy-MM-dd") == text), parsed)


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from one month start to another."""
    return ((F.year(later) - F.year(earlier)) * 12
            + (F.month(later) - F.month(earlier))).cast("int")
