"""File sources and sinks: CSV, Parquet, and the shared work folder.

Curated tables are written whole (replacing the previous version). Jobs
that must write intermediate tables put them under the folder the cluster
names in ``spark.checkpoint.dir``, which is shared by all executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# CSV options that keep text intact on a round trip: quote fields holding
# separators, quotes or newlines, escape quotes by doubling them, keep outer
# spaces, and tell an empty string apart from NULL.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "lineSep": "\n",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    # An unquoted empty field is read as this mark and so becomes NULL, while a quoted one stays empty text.
    "nullValue": "\u0000",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables must live on storage every executor can reach,
    never on one machine's local disk, so a cluster session without the
    setting is an error. A local-mode session runs every executor in one
    process, so when it names no folder a fresh scratch folder is made and
    becomes its checkpoint folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="wayfarer-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_folder(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has the shared folder to write to."""
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one job run."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is stored at its path yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet file or folder of part files as one table."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = True,
    infer_schema: bool = False,
) -> DataFrame:
    """Read comma-separated UTF-8 files with a header.

    With a schema, the header must name its columns in order. Without one,
    every column is read as text, or typed by an extra inference pass when
    ``infer_schema`` is set (for exploration). ``multiline`` keeps quoted
    newlines inside one record; such files are not split across tasks.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multiline).lower())
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def cast_declared(df: DataFrame, schema: StructType) -> DataFrame:
    """Type the declared columns by name (a value that does not convert
    becomes NULL; arrays are read as JSON lists); columns the schema does not
    name pass through unchanged, in their original order."""
    declared = {f.name: f.dataType for f in schema.fields}

    def typed(name: str) -> Column:
        kind = declared[name]
        return F.from_json(name, kind) if isinstance(kind, ArrayType) else F.col(name).try_cast(kind)

    return df.select(*[typed(c).alias(c) if c in declared else F.col(c) for c in df.columns])


def scan_delimited(spark: SparkSession, path: str, sep: str = ";", multiline: bool = False) -> DataFrame:
    """Read a delimited export with a header, every column as text."""
    return spark.read.options(**CSV_READ_OPTIONS).option("sep", sep).option("multiLine", str(multiline).lower()).csv(path)


def sink_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a whole table as Parquet, replacing what is there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def sink_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write comma-separated UTF-8 with a header, replacing what is there.

    ``single_file`` writes one part file; use it only for small reports,
    since all rows then pass through one task.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def inspect_table(df: DataFrame) -> DataFrame:
    """One row per column: position (from 1), column_name, data_type (Spark
    SQL simple type name) and the table's row_count on every row."""
    columns = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
            )
            for i, field in enumerate(df.schema.fields)
        ]
    )
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(columns), "row_count").select(
        F.col("position").cast("int"), "column_name", "data_type", "row_count"
    )
