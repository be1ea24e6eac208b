"""Cleaning landed booking rows into the curated reservations table.

Rules, in order:

1. ``booking_date`` and ``travel_date`` become dates when they are exact ISO
   calendar days, else NULL (``n/a``, ``2024-02-30``, ``dd/MM/yyyy``).
2. A row is valid when it has a destination and a strictly positive
   ``total_price`` (not NaN), ``duration_nights`` and ``n_travelers``.
   Validation runs before deduplication, so an invalid copy never displaces a
   valid one.
3. One row per ``reservation_id``: the first of its valid rows when ordered by
   the other raw columns in table order, ascending, NULLs last.
4. ``lead_time_days`` = travel minus booking date (negative allowed), and
   ``ingested_at`` = the load time.

Text columns are kept exactly as stored; prices, dates and ages are not
otherwise validated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.dates import days_between, parse_iso_date
from wayfarer.functions.numeric import is_positive
from wayfarer.operators.dedup import first_per_key, latest_first

RAW_COLUMNS = [
    "reservation_id",
    "client_id",
    "destination",
    "booking_date",
    "travel_date",
    "duration_nights",
    "n_travelers",
    "price_per_night",
    "total_price",
    "nationality",
    "client_age",
    "received_at",
]

# Validity rules in the order they are checked, with the reason reported for
# a row that breaks them.
REJECTION_REASONS = ["missing_destination", "bad_total_price", "bad_duration", "bad_travelers"]


def validity_checks() -> list[tuple[str, Column]]:
    """(reason, passes) for each booking validity rule, in checking order."""
    return [
        ("missing_destination", F.col("destination").isNotNull()),
        ("bad_total_price", is_positive("total_price")),
        ("bad_duration", is_positive("duration_nights")),
        ("bad_travelers", is_positive("n_travelers")),
    ]


def is_valid_booking() -> Column:
    """True when a raw booking row passes every validity rule."""
    passes = [check for _, check in validity_checks()]
    out = passes[0]
    for check in passes[1:]:
        out = out & check
    return out


def rejection_reason() -> Column:
    """The first validity rule a raw row breaks, or NULL when it passes."""
    expr = None
    for reason, check in reversed(validity_checks()):
        expr = F.when(~check, F.lit(reason)) if expr is None else F.when(~check, F.lit(reason)).otherwise(expr)
    return expr


def valid_bookings(raw: DataFrame) -> DataFrame:
    """Valid raw rows, still text-dated and not deduplicated."""
    return raw.select(*RAW_COLUMNS).filter(is_valid_booking())


def type_dates(df: DataFrame) -> DataFrame:
    """Parse the two date columns and add ``lead_time_days``."""
    return df.withColumns(
        {
            "booking_date": parse_iso_date("booking_date"),
            "travel_date": parse_iso_date("travel_date"),
        }
    ).withColumn("lead_time_days", days_between("travel_date", "booking_date"))


def load_time(at: dt.datetime | str | None) -> Column:
    """``at`` as a timestamp literal, or the current time when None."""
    if at is None:
        return F.current_timestamp()
    return F.lit(at).cast("timestamp")


def clean_reservations(raw: DataFrame, at: dt.datetime | str | None = None) -> DataFrame:
    """The curated reservations table, one row per booking id."""
    valid = valid_bookings(raw)
    others = [c for c in RAW_COLUMNS if c != "reservation_id"]
    unique = first_per_key(valid, ["reservation_id"], others)
    return type_dates(unique).withColumn("ingested_at", load_time(at))


def quarantine_reservations(raw: DataFrame) -> DataFrame:
    """Raw rows that cleaning rejects, as stored, with the first broken rule."""
    return raw.select(*RAW_COLUMNS).withColumn("reason", rejection_reason()).filter(F.col("reason").isNotNull())


def latest_valid_versions(rows: DataFrame) -> DataFrame:
    """One row per booking id: the valid row with the latest ``received_at``,
    ties broken by the other columns in table order, ascending, NULLs last.

    Invalid rows never take part. Taking the latest is associative, so the
    result does not depend on how rows are split into batches or on applying
    a batch twice.
    """
    valid = rows.select(*RAW_COLUMNS).filter(is_valid_booking())
    others = [c for c in RAW_COLUMNS if c not in ("reservation_id", "received_at")]
    return first_per_key(valid, ["reservation_id"], [latest_first("received_at"), *others])


def earliest_valid_versions(rows: DataFrame) -> DataFrame:
    """One row per booking id: the valid row with the earliest ``received_at``,
    ties broken by the other columns in table order, ascending, NULLs last."""
    valid = rows.select(*RAW_COLUMNS).filter(is_valid_booking())
    others = [c for c in RAW_COLUMNS if c not in ("reservation_id", "received_at")]
    return first_per_key(valid, ["reservation_id"], ["received_at", *others])
