"""Column rules of the synthetic bookings generator."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayfarer.functions import draws

PEAK_WEIGHT = 3.0
OFF_PEAK_WEIGHT = 1.0
PEAK_PRICE_FACTOR = 1.5
OFF_PEAK_PRICE_FACTOR = 0.5
EXTRA_TRAVELLER_SURCHARGE = 0.15


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_id(prefix: str, n, width: int) -> Column:
    """Zero-padded identifier such as ``RES000000000001``. Unlike ``lpad``,
    a number wider than ``width`` is kept whole."""
    return F.format_string(f"{prefix}%0{width}d", _col(n))


def days_before(date, n) -> Column:
    """``date`` minus ``n`` days, rendered as ``yyyy-MM-dd``."""
    return F.date_format(F.date_sub(_col(date), _col(n) if not isinstance(n, int) else F.lit(n)), "yyyy-MM-dd")


def seasonal_weight(date, peak_months) -> Column:
    """3.0 when the date falls in one of ``peak_months`` (an array column or
    a list), otherwise 1.0."""
    peaks = F.array(*[F.lit(int(m)) for m in peak_months]) if isinstance(peak_months, (list, tuple)) else peak_months
    return F.when(F.array_contains(peaks, F.month(_col(date))), F.lit(PEAK_WEIGHT)).otherwise(F.lit(OFF_PEAK_WEIGHT))


def stay_price(base, weight, noise, nights, travellers) -> tuple[Column, Column]:
    """(nightly price, total price), each rounded to cents.

    Nightly = base x (1.5 in a peak month, else 0.5) x noise; total =
    rounded nightly x nights x (1 + 0.15 x (travellers - 1)).
    """
    season = F.when(_col(weight) >= F.lit(PEAK_WEIGHT), F.lit(PEAK_PRICE_FACTOR)).otherwise(
        F.lit(OFF_PEAK_PRICE_FACTOR)
    )
    nightly = F.round(_col(base) * season * _col(noise), 2)
    total = F.round(
        nightly * _col(nights) * (F.lit(1.0) + F.lit(EXTRA_TRAVELLER_SURCHARGE) * (_col(travellers) - 1)), 2
    )
    return nightly, total


def seasonal_date(row_id, seed: int, start: dt.date, end: dt.date, peak_months, tries: int = 5) -> Column:
    """A travel date drawn uniformly over [start, end], accepted with
    probability weight / 3 (so peak days always), for up to ``tries`` draws;
    the last draw is kept even if rejected."""
    days = (end - start).days + 1
    chosen = None
    for attempt in reversed(range(tries)):
        offset = draws.uniform_int(row_id, seed, f"date{attempt}", 0, days - 1)
        candidate = F.date_add(F.lit(start), offset.cast("int"))
        if chosen is None:
            chosen = candidate
            continue
        accept = draws.uniform(row_id, seed, f"accept{attempt}") < seasonal_weight(candidate, peak_months) / F.lit(
            PEAK_WEIGHT
        )
        chosen = F.when(accept, candidate).otherwise(chosen)
    return chosen
