"""Text helpers."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex for any run of Unicode white space, including U+00A0 and U+202F.
UNICODE_SPACE_RUN = r"(?U)\s+"

# A plain decimal whose fractional part, if any, is all zeros.
WHOLE_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 only; tabs, newlines and no-break
    spaces are kept."""
    return F.trim(_col(c))


def text_length(c) -> Column:
    """Number of Unicode code points."""
    return F.length(_col(c))


def strip_unicode_space(c) -> Column:
    """Remove every Unicode white-space character."""
    return F.regexp_replace(_col(c), UNICODE_SPACE_RUN, "")


def is_blank(c) -> Column:
    """True when NULL or empty after removing all white space."""
    c = _col(c)
    return c.isNull() | (F.length(strip_unicode_space(c)) == 0)


def parse_grouped_int(c) -> Column:
    """French-formatted whole number to bigint.

    Digits may be grouped by any Unicode space (``4 558 091``). A fractional
    part of zeros is accepted (``482075.0``); anything else (``n.d.``,
    ``12,5``, ``12.5``, ``1.234.567``, empty) gives NULL.
    """
    s = strip_unicode_space(c)
    whole = F.regexp_extract(s, r"^([+-]?[0-9]+)", 1)
    return F.when(s.rlike(WHOLE_DECIMAL_PATTERN), whole.try_cast("bigint"))


def fold_name(c) -> Column:
    """Comparable form of a place name: outer white space removed, lower case,
    accents removed (canonical decomposition with combining marks dropped)."""
    c = _col(c)
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    accented, bases = _accent_table()
    # Text may carry its accents as combining marks already.
    return F.regexp_replace(F.translate(F.lower(trimmed), accented, bases), r"\p{M}+", "")


def _accent_table() -> tuple[str, str]:
    """Latin letters whose canonical decomposition is one base letter plus
    combining marks, paired with that base letter.

    Spark has no Unicode normalisation function, so the mapping is derived
    here from Python's Unicode database and applied with ``translate``.
    """
    accented, bases = [], []
    for block_start, block_end in ((0x00C0, 0x024F), (0x1E00, 0x1EFF)):
        for code in range(block_start, block_end + 1):
            ch = chr(code)
            decomposed = unicodedata.normalize("NFD", ch)
            base = "".join(x for x in decomposed if not unicodedata.combining(x))
            if base != ch and len(base) == 1:
                accented.append(ch)
                bases.append(base)
    return "".join(accented), "".join(bases)
