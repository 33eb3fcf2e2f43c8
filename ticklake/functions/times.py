"""Event-time text parsing and formatting, always in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO date-time without offset: date, 'T' or a space, time, and an
# optional fraction of up to six digits.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def parse_event_time(text: Column) -> Column:
    """Timestamp of an ISO date-time text read as UTC; NULL when it is not one.

    The shape is checked first, because Spark's cast also takes dates,
    years and zone offsets. The 'Z' suffix makes the cast read the text as
    UTC whatever the session zone is; impossible dates (month 13) give NULL.
    """
    return F.when(text.rlike(ISO_DATETIME), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def iso_text(ts: Column, *, always_fraction: bool = True) -> Column:
    """UTC text 'YYYY-MM-DDTHH:MM:SS.ffffff' of a timestamp.

    With ``always_fraction=False`` the fraction is left out when it is zero,
    as a producer's ISO formatter does. Needs the session zone pinned to UTC.
    """
    full = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if always_fraction:
        return full
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(F.unix_micros(ts) % 1_000_000 == 0, whole).otherwise(full)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1e6
