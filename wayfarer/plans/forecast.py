"""Demand forecasting jobs over clean bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators import additive
from wayfarer.operators import forecast as ops
from wayfarer.plans.bookings import CLEAN_RESERVATIONS_CTE, curated_reservations
from wayfarer.sources.files import ensure_checkpoint_folder, sink_csv

HORIZON = 6
MIN_MONTHS = 6
AS_OF = "2026-02-01"


def monthly_demand(spark: SparkSession, root: str, cutoff=None) -> DataFrame:
    """Bookings per destination and travel month, interior gaps as 0; with
    ``cutoff``, months from the cutoff's month on are left out."""
    return ops.monthly_demand(curated_reservations(spark, root), cutoff=cutoff)


def eligible_series(spark: SparkSession, root: str, min_months: int = MIN_MONTHS) -> DataFrame:
    """Monthly series with at least ``min_months`` months."""
    return ops.eligible_series(monthly_demand(spark, root), min_months)


def future_months(spark: SparkSession, root: str, horizon: int = HORIZON) -> DataFrame:
    """The forecast months of each eligible series."""
    return ops.future_months(eligible_series(spark, root), horizon)


def demand_forecast(spark: SparkSession, root: str, horizon: int = HORIZON, level: float = 0.8) -> DataFrame:
    """Six future months per destination from the closed-form seasonal trend,
    with an 80% interval. No qualifying series gives an empty table."""
    return ops.forecast_seasonal_trend(eligible_series(spark, root), horizon, level)


def demand_forecast_additive(
    spark: SparkSession, root: str, horizon: int = HORIZON, level: float = 0.8
) -> DataFrame:
    """Six future months per destination from the changepoint-trend model,
    one model per destination fitted in parallel."""
    return additive.forecast_additive(eligible_series(spark, root), horizon, level)


def forecast_backtest(spark: SparkSession, root: str, horizon: int = HORIZON) -> DataFrame:
    """Accuracy of the seasonal-trend forecast on each series' last months."""
    return ops.backtest_seasonal_trend(monthly_demand(spark, root), horizon)


def run_demand_forecast(spark: SparkSession, root: str, out_path: str, additive_model: bool = False) -> int:
    """Write the six-month forecast (seasonal trend, or the changepoint model)
    as one UTF-8 CSV file with a header; return its row count."""
    fc = demand_forecast_additive(spark, root) if additive_model else demand_forecast(spark, root)
    write_forecast_csv(fc, out_path)
    return spark.read.option("header", "true").csv(out_path).count()


def forecast_backtest_additive(spark: SparkSession, root: str, horizon: int = HORIZON) -> DataFrame:
    """Accuracy of the changepoint model on each series' last months, to
    compare with :func:`forecast_backtest`."""
    return additive.backtest_additive(monthly_demand(spark, root), horizon)


def better_forecast(monthly: DataFrame, horizon: int = HORIZON, level: float = 0.8) -> DataFrame:
    """Each series' forecast by the model that erred less on its last ``horizon`` months, with both mean errors.

    Series too short for that comparison, and ties, take the seasonal trend.
    """
    models = {"seasonal": (ops.forecast_seasonal_trend, ops.backtest_seasonal_trend), "additive": (additive.forecast_additive, additive.backtest_additive)}
    choice = monthly.select("destination").distinct()
    for name, (_, backtest) in models.items():
        choice = choice.join(backtest(monthly, horizon).groupBy("destination").agg(F.avg(F.abs("error")).alias(f"mae_{name}")), "destination", "left")
    choice = choice.withColumn("model", F.when(F.col("mae_additive") < F.col("mae_seasonal"), "additive").otherwise("seasonal"))
    made = [forecast(monthly, horizon, level).withColumn("model", F.lit(name)) for name, (forecast, _) in models.items()]
    return made[0].unionByName(made[1]).join(choice, ["destination", "model"]).select(
        "destination", "ds", "model", "yhat", "yhat_lower", "yhat_upper", "mae_seasonal", "mae_additive"
    )


def best_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Six future months per destination from whichever model predicted its last six months better."""
    ensure_checkpoint_folder(spark)
    # Four fits and the choice read the monthly counts; the bookings are cleaned and counted once.
    return better_forecast(eligible_series(spark, root).checkpoint())


def run_best_demand_forecast(spark: SparkSession, root: str, out_path: str) -> None:
    """Write the better forecast of each destination as one UTF-8 CSV file with a header."""
    write_forecast_csv(best_demand_forecast(spark, root), out_path)


def pickup_forecast(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Final bookings of the next six months: those on hand and what earlier years still gained."""
    return ops.pickup(curated_reservations(spark, root), as_of)


def write_forecast_csv(forecast: DataFrame, path: str) -> None:
    """Write a forecast as one UTF-8 CSV file with a header. A forecast has
    six rows per destination, so one writer task is enough."""
    sink_csv(forecast.orderBy("destination", "ds"), path, single_file=True)


# -- reference SQL (DuckDB) used by the tests ---------------------------------

MONTHLY_DEMAND_CTE = """
, counts AS (
  SELECT destination, date_trunc('month', travel_date)::DATE AS ds, count(*) AS y
  FROM clean WHERE travel_date IS NOT NULL GROUP BY ALL
), spans AS (
  SELECT destination, min(ds) AS first_ds, max(ds) AS last_ds FROM counts GROUP BY destination
), monthly AS (
  SELECT s.destination, m.ds::DATE AS ds, coalesce(c.y, 0)::BIGINT AS y
  FROM spans s, LATERAL (SELECT unnest(generate_series(s.first_ds, s.last_ds, INTERVAL 1 MONTH)) AS ds) m
  LEFT JOIN counts c ON c.destination = s.destination AND c.ds = m.ds
), eligible AS (
  SELECT * FROM monthly WHERE destination IN
    (SELECT destination FROM monthly GROUP BY destination HAVING count(*) >= 6)
)
"""

MONTHLY_DEMAND_SQL = "WITH " + CLEAN_RESERVATIONS_CTE + MONTHLY_DEMAND_CTE + "SELECT * FROM monthly"

ELIGIBLE_SERIES_SQL = "WITH " + CLEAN_RESERVATIONS_CTE + MONTHLY_DEMAND_CTE + "SELECT * FROM eligible"

FUTURE_MONTHS_SQL = "WITH " + CLEAN_RESERVATIONS_CTE + MONTHLY_DEMAND_CTE + """
, last AS (SELECT destination, max(ds) AS last_ds FROM eligible GROUP BY destination)
SELECT destination, (last_ds + to_months(h))::DATE AS ds, CAST(h AS INTEGER) AS h
FROM last, (SELECT unnest(range(1, 7)) AS h)
"""

DEMAND_FORECAST_SQL = "WITH " + CLEAN_RESERVATIONS_CTE + MONTHLY_DEMAND_CTE + """
, series AS (
  SELECT destination, min(ds) AS start_ds, count(*) AS n, count(*) >= 24 AS seasonal
  FROM eligible GROUP BY destination
), pts AS (
  SELECT e.destination, CAST(date_diff('month', s.start_ds, e.ds) AS DOUBLE) AS t, CAST(e.y AS DOUBLE) AS y,
         CASE WHEN s.seasonal THEN month(e.ds) ELSE 0 END AS m
  FROM eligible e JOIN series s USING (destination)
), grp AS (
  SELECT destination, m, count(*) AS nm, avg(t) AS tm, avg(y) AS ym FROM pts GROUP BY destination, m
), dev AS (
  SELECT p.destination, sum((p.t - g.tm) * (p.t - g.tm)) AS sxx, sum((p.t - g.tm) * (p.y - g.ym)) AS sxy,
         sum((p.y - g.ym) * (p.y - g.ym)) AS syy
  FROM pts p JOIN grp g ON p.destination = g.destination AND p.m = g.m GROUP BY p.destination
), fit AS (
  SELECT s.*, d.sxx, d.sxy / d.sxx AS slope,
         sqrt(greatest(d.syy - (d.sxy / d.sxx) * d.sxy, 0) / (s.n - CASE WHEN s.seasonal THEN 13 ELSE 2 END)) AS s
  FROM series s JOIN dev d USING (destination)
), fut AS (
  SELECT f.*, (l.last_ds + to_months(h))::DATE AS ds
  FROM fit f JOIN (SELECT destination, max(ds) AS last_ds FROM eligible GROUP BY destination) l USING (destination),
       (SELECT unnest(range(1, 7)) AS h)
), pred AS (
  SELECT u.ds, u.destination, g.ym + u.slope * (date_diff('month', u.start_ds, u.ds) - g.tm) AS yhat,
         1.281552 * u.s * sqrt(1 + 1.0 / g.nm + power(date_diff('month', u.start_ds, u.ds) - g.tm, 2) / u.sxx) AS half
  FROM fut u JOIN grp g ON g.destination = u.destination
   AND g.m = CASE WHEN u.seasonal THEN month(u.ds) ELSE 0 END
)
SELECT ds, yhat, yhat - half AS yhat_lower, yhat + half AS yhat_upper, destination FROM pred
"""

FORECAST_BACKTEST_SQL = "WITH " + CLEAN_RESERVATIONS_CTE + MONTHLY_DEMAND_CTE + """
, long_series AS (
  SELECT destination, max(ds) AS last_ds FROM monthly GROUP BY destination HAVING count(*) >= 12
), marked AS (
  SELECT m.*, m.ds > (s.last_ds - INTERVAL 6 MONTH) AS held FROM monthly m JOIN long_series s USING (destination)
), train AS (SELECT destination, ds, y FROM marked WHERE NOT held),
held_out AS (SELECT destination, ds, y FROM marked WHERE held),
series AS (
  SELECT destination, min(ds) AS start_ds, count(*) AS n, count(*) >= 24 AS seasonal FROM train GROUP BY destination
), pts AS (
  SELECT e.destination, CAST(date_diff('month', s.start_ds, e.ds) AS DOUBLE) AS t, CAST(e.y AS DOUBLE) AS y,
         CASE WHEN s.seasonal THEN month(e.ds) ELSE 0 END AS m
  FROM train e JOIN series s USING (destination)
), grp AS (
  SELECT destination, m, count(*) AS nm, avg(t) AS tm, avg(y) AS ym FROM pts GROUP BY destination, m
), dev AS (
  SELECT p.destination, sum((p.t - g.tm) * (p.t - g.tm)) AS sxx, sum((p.t - g.tm) * (p.y - g.ym)) AS sxy
  FROM pts p JOIN grp g ON p.destination = g.destination AND p.m = g.m GROUP BY p.destination
), fit AS (
  SELECT s.*, d.sxy / d.sxx AS slope FROM series s JOIN dev d USING (destination)
)
SELECT h.destination, h.ds, h.y,
       g.ym + f.slope * (date_diff('month', f.start_ds, h.ds) - g.tm) AS yhat,
       g.ym + f.slope * (date_diff('month', f.start_ds, h.ds) - g.tm) - h.y AS error,
       CASE WHEN h.y <> 0 THEN abs(g.ym + f.slope * (date_diff('month', f.start_ds, h.ds) - g.tm) - h.y) / h.y END
         AS abs_pct_error
FROM held_out h JOIN fit f USING (destination)
JOIN grp g ON g.destination = h.destination AND g.m = CASE WHEN f.seasonal THEN month(h.ds) ELSE 0 END
"""

PICKUP_FORECAST_SQL = "WITH " + CLEAN_RESERVATIONS_CTE + """
, made AS (SELECT * FROM clean WHERE travel_date IS NOT NULL AND booking_date < DATE '2026-02-01'),
wanted AS (
  SELECT destination, (DATE '2026-02-01' + to_months(h))::DATE AS ds
  FROM (SELECT DISTINCT destination FROM made), (SELECT unnest(range(0, 6))::INTEGER AS h)
), counted AS (
  SELECT w.destination, w.ds,
    (SELECT count(*) FROM made m WHERE m.destination = w.destination AND date_trunc('month', m.travel_date) = w.ds) AS on_hand,
    (SELECT count(*) FROM made m, (SELECT unnest([1, 2, 3]) AS y)
     WHERE m.destination = w.destination AND date_trunc('month', m.travel_date) = w.ds - to_years(y)
       AND m.booking_date >= DATE '2026-02-01' - to_years(y)) AS gained
  FROM wanted w
)
SELECT destination, ds, on_hand, gained / 3.0 AS pickup, on_hand + gained / 3.0 AS yhat FROM counted
"""
