"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_positive(c) -> Column:
    """Strictly above zero. NULL fails, and NaN fails although Spark orders
    NaN above every number."""
    c = _col(c)
    return F.coalesce((c > 0) & ~F.isnan(c.cast("double")), F.lit(False))


def is_number(c) -> Column:
    """Neither NULL nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c.cast("double"))


def clip_to_int(c, lo, hi) -> Column:
    """Clamp to [lo, hi] and truncate towards zero; NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)).cast("int"))


def round_half_up(c, digits: int) -> Column:
    """Round half away from zero, as printed reports do."""
    return F.round(_col(c), digits)


def safe_ratio(num, den) -> Column:
    """num / den as a double; NULL when either is NULL or den is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
