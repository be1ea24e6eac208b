"""Date helpers. All are time-zone independent unless stated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An exact ISO calendar day: four-digit year, two-digit month and day.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c) -> Column:
    """Text to date when it is an exact ``yyyy-MM-dd`` calendar day, else NULL.

    ``try_cast`` alone accepts loose forms (``2024-1-5``, outer spaces,
    ``2024``); the pattern guard rejects them, and ``try_cast`` rejects
    impossible days such as ``2024-02-30``.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DAY_PATTERN), c.try_cast("date"))


def days_between(later, earlier) -> Column:
    """Signed whole days from ``earlier`` to ``later``; NULL if either is NULL."""
    return F.datediff(_col(later), _col(earlier))


def month_start(d) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_start(ts) -> Column:
    """The timestamp of 00:00 UTC on the UTC day of ``ts``."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY))


def months_between_starts(later, earlier) -> Column:
    """Whole months between two month-start dates."""
    return F.months_between(_col(later), _col(earlier)).cast("int")
