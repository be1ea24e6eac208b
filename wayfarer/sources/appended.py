"""Tables that grow by appended batches and are merged when read.

Each batch adds its rows as further Parquet files; nothing stored is read or rewritten for it. Readers choose
one row per key by a rule that doesn't depend on order or repeats, such as the latest one. So batches may
come in any order, at the same time, or again after a stop. Now and then :func:`compact` writes the chosen
rows as a new table, which then takes the following batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wayfarer.sources.files import is_missing


def append_batch(rows: DataFrame, path: str) -> None:
    """Add the rows of one batch to the table at ``path``, which need not exist yet."""
    rows.write.mode("append").parquet(path)


def read_merged(spark: SparkSession, path: str, choose: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """The rows that ``choose`` picks from all batches; None where no batch was written."""
    try:
        return choose(spark.read.parquet(path))
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None


def compact(spark: SparkSession, path: str, new_path: str, choose: Callable[[DataFrame], DataFrame]) -> None:
    """Write the chosen rows of the table at ``path`` as a table at ``new_path``, which must not exist yet.

    The old table stays as it is. Batches that reach it while this runs can simply be applied again to the
    new one.
    """
    choose(spark.read.parquet(path)).write.mode("error").parquet(new_path)
