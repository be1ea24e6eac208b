"""Monthly demand series and the closed-form seasonal-trend forecast.

Demand is the number of bookings by travel month per destination. Series are
gap-filled between each destination's first and last booked month, so empty
interior months count as 0.

The forecast fits, per series, least squares of ``y`` on the month index
``t`` with one intercept per calendar month (series of 24 months or more) or
one intercept (shorter series), sharing one slope:

    slope = Sxy / Sxx, with Sxx, Sxy summed over calendar months of the
            within-month centred sums
    yhat  = ym + slope * (t - tm)
    s^2   = (Syy - slope * Sxy) / (n - 13)   or / (n - 2) with one intercept
    bound = yhat +- z * s * sqrt(1 + 1/nm + (t - tm)^2 / Sxx)

All sums come from Spark aggregates (``var_pop``/``covar_pop`` are merged
stably across partitions); only per-series coefficients are ever joined.
"""

from __future__ import annotations

import datetime as dt
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from wayfarer.functions.dates import month_start, months_between_starts

SEASONAL_MIN_MONTHS = 24

FORECAST_SCHEMA = StructType(
    [
        StructField("ds", DateType(), True),
        StructField("yhat", DoubleType(), True),
        StructField("yhat_lower", DoubleType(), True),
        StructField("yhat_upper", DoubleType(), True),
        StructField("destination", StringType(), True),
    ]
)


def monthly_demand(
    clean: DataFrame, key: str = "destination", date: str = "travel_date", cutoff=None
) -> DataFrame:
    """(key, ds, y): bookings per key and month, gaps filled with 0.

    Bookings are counted per (key, month) first; only the per-key month
    range is expanded, so the work after the first aggregation is bounded by
    keys x months. With ``cutoff`` (a date), only months that end before the
    cutoff's month count, which drops a partly covered last month.
    """
    dated = clean.filter(F.col(date).isNotNull())
    if cutoff is not None:
        dated = dated.filter(F.col(date) < F.trunc(F.lit(cutoff).cast("date"), "month"))
    counts = (
        dated
        .groupBy(key, month_start(date).alias("ds"))
        .agg(F.count(F.lit(1)).alias("y"))
    )
    spans = counts.groupBy(key).agg(F.min("ds").alias("_first"), F.max("ds").alias("_last"))
    months = spans.select(
        key, F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("ds")
    )
    return months.join(counts, [key, "ds"], "left").select(
        key, "ds", F.coalesce("y", F.lit(0)).cast("bigint").alias("y")
    )


def eligible_series(monthly: DataFrame, min_months: int = 6, key: str = "destination") -> DataFrame:
    """Rows of series with at least ``min_months`` gap-filled months."""
    lengths = monthly.groupBy(key).agg(F.count(F.lit(1)).alias("_len"))
    long_enough = lengths.filter(F.col("_len") >= min_months).select(key)
    return monthly.join(long_enough, key, "left_semi")


def future_months(monthly: DataFrame, horizon: int = 6, key: str = "destination") -> DataFrame:
    """(key, ds, h): the ``horizon`` months after each series' own last month."""
    last = monthly.groupBy(key).agg(F.max("ds").alias("_last"))
    return last.select(key, "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")).select(
        key, F.add_months("_last", F.col("h")).alias("ds"), F.col("h").cast("int")
    )


def pickup(clean: DataFrame, as_of: dt.date | str, horizon: int = 6, years: int = 3, key: str = "destination") -> DataFrame:
    """Final bookings of the ``horizon`` months from that of ``as_of`` on: those made before ``as_of`` (``on_hand``)
    and the mean of what the same months of the last ``years`` years still gained from that day of their year on.

    Bookings are counted per key and month first. Those without either date, or made later, don't count.
    """
    day = F.lit(as_of).cast("date")
    made = clean.where(F.col("travel_date").isNotNull() & (F.col("booking_date") < day))
    gains = {y: F.count_if(F.col("booking_date") >= F.add_months(day, -12 * y)).alias(f"gain_{y}") for y in range(1, years + 1)}
    counts = made.groupBy(key, month_start("travel_date").alias("month")).agg(F.count("*").alias("n"), *gains.values())
    # A month counts as it is for itself, and by its gain for the same month of later years.
    uses = F.array(F.struct(F.col("month").alias("ds"), F.col("n").alias("on_hand"), F.lit(0).cast("bigint").alias("gained")),
                   *[F.struct(F.add_months("month", 12 * y).alias("ds"), F.lit(0).cast("bigint").alias("on_hand"), F.col(f"gain_{y}").alias("gained")) for y in gains])
    sums = counts.select(key, F.inline(uses)).groupBy(key, "ds").agg(F.sum("on_hand").alias("on_hand"), F.sum("gained").alias("gained"))
    ahead = F.explode(F.transform(F.sequence(F.lit(0), F.lit(horizon - 1)), lambda h: F.add_months(month_start(day), h)))
    months = counts.select(key).distinct().select(key, ahead.alias("ds"))
    on_hand, more = F.coalesce("on_hand", F.lit(0)), F.coalesce("gained", F.lit(0)) / F.lit(years)
    return months.join(sums, [key, "ds"], "left").select(key, "ds", on_hand.alias("on_hand"), more.alias("pickup"), (on_hand + more).alias("yhat"))


def z_value(level: float) -> float:
    """Two-sided standard normal quantile for an interval of ``level``, to six
    decimals (1.281552 for 80%)."""
    return round(NormalDist().inv_cdf(0.5 + level / 2.0), 6)


def _month_group(ds: Column, seasonal: Column) -> Column:
    return F.when(seasonal, F.month(ds)).otherwise(F.lit(0))


def fit_seasonal_trend(monthly: DataFrame, key: str = "destination") -> tuple[DataFrame, DataFrame]:
    """Per-series fit. Returns ``(series, groups)``:

    * series: key, start (first month), n, seasonal flag, slope, s, sxx
    * groups: key, m (calendar month or 0), nm, tm, ym
    """
    spans = monthly.groupBy(key).agg(F.min("ds").alias("_start"), F.count(F.lit(1)).alias("n"))
    spans = spans.withColumn("seasonal", F.col("n") >= SEASONAL_MIN_MONTHS)
    rows = monthly.join(spans, key).select(
        key,
        months_between_starts("ds", "_start").cast("double").alias("t"),
        F.col("y").cast("double").alias("y"),
        _month_group(F.col("ds"), F.col("seasonal")).alias("m"),
    )
    groups = rows.groupBy(key, "m").agg(
        F.count(F.lit(1)).alias("nm"),
        F.avg("t").alias("tm"),
        F.avg("y").alias("ym"),
        (F.var_pop("t") * F.count(F.lit(1))).alias("_sxx"),
        (F.covar_pop("t", "y") * F.count(F.lit(1))).alias("_sxy"),
        (F.var_pop("y") * F.count(F.lit(1))).alias("_syy"),
    )
    sums = groups.groupBy(key).agg(
        F.sum("_sxx").alias("sxx"), F.sum("_sxy").alias("sxy"), F.sum("_syy").alias("syy")
    )
    series = spans.join(sums, key).withColumn("slope", F.try_divide(F.col("sxy"), F.col("sxx")))
    dof = F.col("n") - F.when(F.col("seasonal"), F.lit(13)).otherwise(F.lit(2))
    sse = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))
    series = series.withColumn("s", F.sqrt(F.try_divide(sse, F.when(dof > 0, dof).cast("double"))))
    return (
        series.select(key, F.col("_start").alias("start"), "n", "seasonal", "slope", "s", "sxx"),
        groups.select(key, "m", "nm", "tm", "ym"),
    )


def predict_seasonal_trend(
    fit: tuple[DataFrame, DataFrame], months: DataFrame, level: float = 0.8, key: str = "destination"
) -> DataFrame:
    """Predictions at ``months`` (key, ds, ...) from a fit: adds yhat and the
    interval bounds."""
    series, groups = fit
    z = z_value(level)
    with_t = months.join(series, key).withColumns(
        {
            "_t": months_between_starts("ds", "start").cast("double"),
            "m": _month_group(F.col("ds"), F.col("seasonal")),
        }
    )
    joined = with_t.join(groups, [key, "m"], "left")
    dt = F.col("_t") - F.col("tm")
    yhat = F.col("ym") + F.col("slope") * dt
    half = F.lit(z) * F.col("s") * F.sqrt(F.lit(1.0) + F.lit(1.0) / F.col("nm") + dt * dt / F.col("sxx"))
    extra = [c for c in months.columns if c not in (key, "ds")]
    return joined.select(
        key,
        "ds",
        *extra,
        yhat.alias("yhat"),
        (yhat - half).alias("yhat_lower"),
        (yhat + half).alias("yhat_upper"),
    )


def forecast_seasonal_trend(
    monthly: DataFrame, horizon: int = 6, level: float = 0.8, key: str = "destination"
) -> DataFrame:
    """The ``horizon`` months after each series' last month, with yhat and an
    interval of ``level``; columns ds, yhat, yhat_lower, yhat_upper, key."""
    fit = fit_seasonal_trend(monthly, key)
    future = future_months(monthly, horizon, key).select(key, "ds")
    pred = predict_seasonal_trend(fit, future, level, key)
    return pred.select("ds", "yhat", "yhat_lower", "yhat_upper", key)


def backtest_seasonal_trend(
    monthly: DataFrame, horizon: int = 6, min_train: int = 6, key: str = "destination"
) -> DataFrame:
    """Hide each series' last ``horizon`` months, fit the rest, and compare
    the forecast of the hidden months with the actual bookings."""
    spans = monthly.groupBy(key).agg(F.max("ds").alias("_last"), F.count(F.lit(1)).alias("_len"))
    spans = spans.filter(F.col("_len") >= horizon + min_train)
    cut = F.add_months("_last", -horizon)
    marked = monthly.join(spans, key).withColumn("_held", F.col("ds") > cut)
    train = marked.filter(~F.col("_held")).select(key, "ds", "y")
    held = marked.filter(F.col("_held")).select(key, "ds", "y")
    pred = predict_seasonal_trend(fit_seasonal_trend(train, key), held, 0.8, key)
    error = F.col("yhat") - F.col("y")
    return pred.select(
        key,
        "ds",
        "y",
        "yhat",
        error.alias("error"),
        F.when(F.col("y") != 0, F.abs(error) / F.col("y")).alias("abs_pct_error"),
    )
