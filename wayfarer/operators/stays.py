"""Official overnight stays: a French-formatted cross-tab of text cells.

Year columns are those named by four digits, with or without a ``y`` before them. A cell becomes a whole
number after removing all Unicode white space, when it is a plain decimal
with no fractional part other than zeros; anything else becomes NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.text import is_blank, parse_grouped_int

YEAR_COLUMN = re.compile(r"^y?[0-9]{4}\Z")


def year_columns(df: DataFrame) -> list[str]:
    """Year columns in table order; a table without any is an error."""
    found = [c for c in df.columns if YEAR_COLUMN.match(c)]
    if not found:
        raise ValueError(f"no year column among {df.columns}")
    return found


def normalize_stays(raw: DataFrame, id_col: str = "provinces") -> DataFrame:
    """Drop rows whose cells are all missing, then rows without a province;
    convert every year cell to bigint. The province text is kept as stored,
    failed cells are NULL, and repeated rows stay repeated."""
    years = year_columns(raw)
    all_missing = is_blank(id_col)
    for c in years:
        all_missing = all_missing & is_blank(c)
    kept = raw.filter(~all_missing).filter(~is_blank(id_col))
    return kept.select(id_col, *[parse_grouped_int(c).alias(c) for c in years])


def unparsed_rows(normalized: DataFrame) -> DataFrame:
    """Normalised rows with at least one NULL year cell."""
    years = year_columns(normalized)
    any_null = F.lit(False)
    for c in years:
        any_null = any_null | F.col(c).isNull()
    return normalized.filter(any_null)


def stays_long(normalized: DataFrame, id_col: str = "provinces") -> DataFrame:
    """One row per province and year column: destination, year (the four
    digits as text) and nuitees. NULL cells stay as NULL rows."""
    years = year_columns(normalized)
    long = normalized.unpivot([id_col], years, "year_col", "nuitees")
    return long.select(
        F.col(id_col).alias("destination"),
        F.right("year_col", F.lit(4)).alias("year"),
        F.col("nuitees").cast("bigint"),
    )
