"""Exactly-once micro-batch sinks.

A stream's sink writes each micro-batch to its own folder
``<target>/batch_id=<n>``, replacing that folder. Spark records a batch as
done in the checkpoint only after the sink returns, so a batch replayed after
a stop rewrites the same folder instead of adding rows twice. Readers see the
union of all batch folders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wayfarer.sources.files import is_missing


def batch_folder(target: str, batch_id: int) -> str:
    return f"{target.rstrip('/')}/batch_id={batch_id:012d}"


def write_batch(df: DataFrame, target: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(batch_folder(target, batch_id))


def read_batches(spark: SparkSession, target: str) -> DataFrame | None:
    """Rows of all written batches, without the batch column; None when
    nothing was written."""
    try:
        df = spark.read.parquet(target)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None
    return df.drop("batch_id")
