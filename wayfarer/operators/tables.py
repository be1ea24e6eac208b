"""Generic table operators the jobs are composed of.

Each takes and returns a DataFrame; column names and thresholds are
parameters. They are plain DataFrame expressions, so Catalyst merges
consecutive filters and projections and pushes them to the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.numeric import is_positive
from wayfarer.functions.text import text_length
from wayfarer.operators.dedup import first_per_key


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select the columns named in ``mapping`` (old -> new), in its order."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def filter_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Rows where every named column has a value."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def filter_positive(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Rows where every named measure is strictly above 0 (NULL and NaN fail)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_positive(c)
    return df.filter(cond)


def filter_range(df: DataFrame, col: str, lo=1, hi=5) -> DataFrame:
    """Rows whose value lies in [lo, hi] (NULL and NaN fail)."""
    c = F.col(col)
    return df.filter(c.between(lo, hi) & ~F.isnan(c.cast("double")))


def filter_text_length(df: DataFrame, col: str, longer_than: int = 10) -> DataFrame:
    """Rows whose text has more than ``longer_than`` code points."""
    return df.filter(text_length(col) > longer_than)


def drop_blank_rows(df: DataFrame) -> DataFrame:
    """Drop rows where every column is NULL."""
    return df.na.drop(how="all")


def unparsed_rows(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Rows with a NULL in any of the named columns."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.filter(cond)


def stamp_ingested(df: DataFrame, at: dt.datetime | str | None = None) -> DataFrame:
    """Add the load time as ``ingested_at`` (the current time when ``at`` is None)."""
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn("ingested_at", stamp)


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """One row per key: the first by ``order_by`` (default: all other columns
    in table order), ascending, NULLs last."""
    if order_by is None:
        order_by = [c for c in df.columns if c not in keys]
    return first_per_key(df, keys, order_by)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of one column."""
    return df.select(col).distinct()


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name, keeping duplicates; missing columns are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def sort_rows(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Global sort; pass ``F.desc(name)`` for descending keys and end with a
    unique key when a stable order matters."""
    return df.orderBy(*keys)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str | Column] | None = None,
            truncate: Mapping[str, int] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a top-n, computed per partition
    before one small merge), with named text columns cut to a width."""
    rows = df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
    if truncate:
        rows = rows.withColumns({c: F.substring(c, 1, w) for c, w in truncate.items()})
    return rows
