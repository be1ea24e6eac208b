"""Shared rules on texts, and tables kept between the steps of a job."""

from __future__ import annotations

import pyspark
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.sources.files import new_work_path

#: A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
#: Spark's setting that removes a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def keep(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then read a table that outlives lost executors instead of
    computing ``df`` again. Once the table is written, nobody reads the
    shuffle files of ``df`` again, so Spark is told to remove them. ``by``,
    the last column, gets a folder for each of its values.
    """
    spark: SparkSession = df.sparkSession
    path = new_work_path(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").partitionBy(*[by] * bool(by)).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def worker_memory() -> dict:
    """A dictionary that lives as long as the Python worker, across its tasks."""
    return vars(pyspark).setdefault("_wayfarer_memory", {})
