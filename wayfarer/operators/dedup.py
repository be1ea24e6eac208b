"""Keeping one row per key by an explicit order.

Both helpers aggregate ``min`` of a struct whose leading fields encode the
order, so Spark combines copies map-side (partial aggregation) before the
shuffle. A key with a huge number of copies therefore never lands whole in
one task, unlike a window with ``row_number``. ``min`` is also associative and
commutative, so merging batches in any split or order gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_fields(order_by: Sequence[str | Column]) -> list[Column]:
    """Struct fields that sort rows ascending by ``order_by``, NULLs last.

    Each item is a column name or a Column expression. A NULL flag precedes
    every value so that NULLs sort after all values; NaN sorts after all
    numbers, as Spark orders doubles. For a descending key pass a negated
    expression, e.g. :func:`latest_first`.
    """
    fields: list[Column] = []
    for i, item in enumerate(order_by):
        c = F.col(item) if isinstance(item, str) else item
        fields.append(c.isNull().alias(f"_n{i}"))
        fields.append(c.alias(f"_v{i}"))
    return fields


def latest_first(ts_col: str) -> Column:
    """An order key that puts later timestamps first."""
    return -F.unix_micros(F.col(ts_col))


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: the first by ``order_by``, NULLs last.

    NULL key values form one group. Output columns keep the input order.
    Columns that are plain order keys are read back from the order fields,
    so the aggregated struct carries each value once.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    as_order_key = {item: i for i, item in enumerate(order_by) if isinstance(item, str)}
    rest = [c for c in others if c not in as_order_key]
    fields = order_fields(order_by)
    if rest:
        fields.append(F.struct(*rest).alias("_row"))
    best = F.min(F.struct(*fields)).alias("_best")
    picked = [
        F.col(f"_best._v{as_order_key[c]}").alias(c) if c in as_order_key else F.col(f"_best._row.{c}").alias(c)
        for c in others
    ]
    return df.groupBy(*keys).agg(best).select(*keys, *picked).select(*df.columns)


def first_per_key_by_other_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the first when ordered by all other columns in table
    order, ascending, NULLs last."""
    others = [c for c in df.columns if c not in keys]
    return first_per_key(df, keys, others)
