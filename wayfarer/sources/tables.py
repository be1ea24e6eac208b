"""Reading raw tables from a landing folder.

A landing folder holds one table per raw input: ``<table>.parquet`` or, where
that is missing, ``<table>.csv`` (each a file or a directory of part files).
A folder with curated tables holds each under its own name, such as
``reservations``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.sources.files import cast_declared, is_missing, scan_csv
from wayfarer.sources.schemas import RAW_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Path of raw table ``name`` under the landing folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """A path the file stream source accepts for ``name``.

    The streaming file source lists a directory or a glob; a glob also
    matches a table stored as one file.
    """
    return table_path(root, name) + "*"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` with its declared schema, if it has one.

    Of a CSV export, a declared column that the header lacks is NULL, and so
    is a value that does not convert; without a schema, all columns are text.
    """
    schema = RAW_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(table_path(root, name))
    except AnalysisException as error:
        csv = f"{root.rstrip('/')}/{name}.csv"
        if not is_missing(error):
            raise
        try:
            rows = scan_csv(spark, csv)
        except AnalysisException:
            raise error from None
    if schema is None:
        return rows
    typed = cast_declared(rows, schema)
    return typed.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_curated(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The curated table ``name`` written under ``root``, or None where there is none."""
    try:
        return spark.read.parquet(f"{root.rstrip('/')}/{name}")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None
