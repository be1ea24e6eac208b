"""Overnight-stays jobs: normalising the cross-tab, the long table, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.text import fold_name
from wayfarer.operators import stays as ops
from wayfarer.plans.bookings import curated_reservations
from wayfarer.sources.files import scan_delimited, sink_csv, sink_parquet
from wayfarer.sources.tables import read_table


def normalize_stays(spark: SparkSession, root: str) -> DataFrame:
    """The cross-tab with whole numbers per province and year column."""
    return ops.normalize_stays(read_table(spark, root, "stays_raw"))


def unparsed_stays_rows(spark: SparkSession, root: str) -> DataFrame:
    """Normalised rows with a year cell that did not convert."""
    return ops.unparsed_rows(normalize_stays(spark, root))


def run_normalize_stays(spark: SparkSession, export_path: str, out_path: str, sep: str = ";") -> DataFrame:
    """Read a delimited export as text, write the numeric cross-tab as UTF-8
    CSV, and return the rows with unconverted cells."""
    normalized = ops.normalize_stays(scan_delimited(spark, export_path, sep))
    sink_csv(normalized, out_path)
    return ops.unparsed_rows(normalized)


def stays_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The long table: one row per province and year."""
    return ops.stays_long(normalize_stays(spark, root))


def run_stays_by_year(spark: SparkSession, root: str, out_path: str) -> int:
    """Write the long stays table (replacing it); return its row count."""
    sink_parquet(stays_by_year(spark, root), out_path)
    return spark.read.parquet(out_path).count()


def _distinct_long(spark: SparkSession, root: str) -> DataFrame:
    # Exact repeated source rows count once.
    return ops.stays_long(ops.normalize_stays(read_table(spark, root, "stays_raw").distinct()))


def stays_totals_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Total stays per year and how many provinces reported."""
    long = _distinct_long(spark, root)
    return long.groupBy("year").agg(
        F.sum("nuitees").alias("total_nuitees"),
        F.count("nuitees").alias("n_reported"),
        F.count_if(F.col("nuitees").isNull()).alias("n_missing"),
    )


def stays_growth(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of stays per province."""
    per_year = _distinct_long(spark, root).groupBy("destination", "year").agg(F.sum("nuitees").alias("nuitees"))
    prev = per_year.select(
        "destination",
        (F.col("year").cast("int") + 1).cast("string").alias("year"),
        F.col("nuitees").alias("prev_nuitees"),
    )
    joined = per_year.join(prev, ["destination", "year"], "left")
    growth = F.when(
        F.col("prev_nuitees") != 0, (F.col("nuitees") - F.col("prev_nuitees")) / F.col("prev_nuitees")
    )
    return joined.select("destination", "year", "nuitees", "prev_nuitees", growth.alias("growth"))


def stays_vs_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Official stays per province and year beside platform bookings and
    travellers per listed destination and travel year.

    A province matches a listed destination when their names are equal once
    folded (outer space, case, accents). Official names often carry a suffix
    such as ``-Nord``, so a name that is not listed is tried again without
    its last ``-`` part. Bookings are aggregated per destination and year before the
    join; unmatched provinces keep NULL booking figures.
    """
    long = _distinct_long(spark, root).groupBy("destination", "year").agg(F.sum("nuitees").alias("nuitees"))
    dest = read_table(spark, root, "destinations").select("destination_id", "name", fold_name("name").alias("_key"))
    listed = dest.select(F.col("_key").alias("_listed")).distinct()
    short = fold_name(F.regexp_replace(F.col("destination"), r"-[^-]*$", ""))
    stays = long.join(listed, fold_name("destination") == F.col("_listed"), "left").select(
        F.col("destination").alias("province"), "year", "nuitees", F.coalesce("_listed", short).alias("_key")
    )
    bookings = (
        curated_reservations(spark, root)
        .filter(F.col("travel_date").isNotNull())
        .groupBy("destination", F.year("travel_date").cast("string").alias("year"))
        .agg(F.count(F.lit(1)).alias("bookings"), F.sum("n_travelers").cast("bigint").alias("travellers"))
    )
    matched = stays.join(dest, "_key", "left")
    out = matched.join(
        bookings, (matched["name"] == bookings["destination"]) & (matched["year"] == bookings["year"]), "left"
    )
    return out.select(
        "province",
        matched["year"].alias("year"),
        "nuitees",
        "destination_id",
        "name",
        F.when(F.col("destination_id").isNotNull(), F.coalesce("bookings", F.lit(0))).alias("bookings"),
        "travellers",
        F.try_divide(F.col("bookings") * F.lit(1000.0), F.col("nuitees")).alias("bookings_per_1000_nights"),
    )


# -- reference SQL (DuckDB) used by the tests ---------------------------------

# Cell conversion: drop every white-space character, then accept a plain
# decimal whose fractional part is all zeros.
_CELL = (
    "CASE WHEN regexp_matches(regexp_replace({c}, '[\\s\\p{{Z}}]+', '', 'g'), '^[+-]?[0-9]+(\\.0*)?$') "
    "THEN TRY_CAST(regexp_extract(regexp_replace({c}, '[\\s\\p{{Z}}]+', '', 'g'), '^([+-]?[0-9]+)', 1) AS BIGINT) "
    "END AS {c}"
)
_BLANK = "({c} IS NULL OR length(regexp_replace({c}, '[\\s\\p{{Z}}]+', '', 'g')) = 0)"
_YEARS = [f"y{y}" for y in range(2012, 2025)]

NORMALIZE_STAYS_SQL = (
    "SELECT provinces, "
    + ", ".join(_CELL.format(c=c) for c in _YEARS)
    + " FROM stays_raw WHERE NOT ("
    + " AND ".join(_BLANK.format(c=c) for c in ["provinces", *_YEARS])
    + ") AND NOT "
    + _BLANK.format(c="provinces")
)

UNPARSED_STAYS_ROWS_SQL = (
    "SELECT * FROM (" + NORMALIZE_STAYS_SQL + ") WHERE " + " OR ".join(f"{c} IS NULL" for c in _YEARS)
)

STAYS_BY_YEAR_SQL = (
    "SELECT provinces AS destination, substr(year_col, 2, 4) AS year, nuitees FROM ("
    + NORMALIZE_STAYS_SQL
    + ") UNPIVOT INCLUDE NULLS (nuitees FOR year_col IN ("
    + ", ".join(_YEARS)
    + "))"
)

STAYS_TOTALS_BY_YEAR_SQL = (
    "SELECT year, sum(nuitees) AS total_nuitees, count(nuitees) AS n_reported, "
    "count(*) FILTER (WHERE nuitees IS NULL) AS n_missing FROM ("
    + STAYS_BY_YEAR_SQL.replace("FROM (" + NORMALIZE_STAYS_SQL + ")", "FROM (SELECT DISTINCT * FROM (" + NORMALIZE_STAYS_SQL + "))")
    + ") GROUP BY year"
)

STAYS_GROWTH_SQL = (
    "WITH per_year AS (SELECT destination, year, sum(nuitees) AS nuitees FROM ("
    + STAYS_BY_YEAR_SQL.replace("FROM (" + NORMALIZE_STAYS_SQL + ")", "FROM (SELECT DISTINCT * FROM (" + NORMALIZE_STAYS_SQL + "))")
    + ") GROUP BY destination, year) "
    "SELECT c.destination, c.year, c.nuitees, p.nuitees AS prev_nuitees, "
    "CASE WHEN p.nuitees <> 0 THEN (c.nuitees - p.nuitees) / p.nuitees END AS growth "
    "FROM per_year c LEFT JOIN per_year p ON p.destination = c.destination "
    "AND CAST(p.year AS INTEGER) = CAST(c.year AS INTEGER) - 1"
)
