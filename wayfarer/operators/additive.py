"""Changepoint-trend plus yearly-seasonality forecast, fitted per series.

The model follows Taylor and Letham, "Forecasting at Scale" (The American
Statistician, 2018): a piecewise-linear trend whose slope may change at
changepoints spread over the first 80% of the history, plus yearly Fourier
terms. Each series is fitted by ridge regression on scaled data: the base
level and slope are free, changepoint deltas get a strong penalty and Fourier
terms a light one, so even a six-month series is solvable. Intervals use the
residual scale and how much of the months' noise each forecast point takes up.
A short series leaves the seasonal terms free to follow its noise exactly, so
its scale is taken from a straight line instead.

Series are small (one row per month), so each is fitted in a pandas batch by
``groupBy(key).applyInPandas``: Spark shuffles the monthly rows by key and
fits all series in parallel.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wayfarer.operators.forecast import FORECAST_SCHEMA, z_value

MAX_FOURIER_ORDER = 6
CHANGEPOINT_RANGE = 0.8
MAX_CHANGEPOINTS = 25
CHANGEPOINT_PENALTY = 10.0
FOURIER_PENALTY = 1e-6
#: The model's own residuals tell the noise only if it leaves so many degrees free.
LEAST_FREE = 3.0


def _design(t: np.ndarray, month: np.ndarray, changepoints: np.ndarray, order: int, t_scale: float):
    """Columns: level, slope, changepoint hinges, Fourier pairs over months."""
    ts = t / t_scale
    cols = [np.ones_like(ts), ts]
    for c in changepoints:
        cols.append(np.maximum(ts - c / t_scale, 0.0))
    phase = 2.0 * np.pi * (month - 1) / 12.0
    for k in range(1, order + 1):
        cols.append(np.cos(k * phase))
        if k < 6:
            # sin(6 * phase) is zero at every monthly phase.
            cols.append(np.sin(k * phase))
    return np.column_stack(cols)


def _penalties(n_changepoints: int, order: int) -> np.ndarray:
    n_fourier = 2 * order - (1 if order >= 6 else 0)
    return np.concatenate(
        [np.zeros(2), np.full(n_changepoints, CHANGEPOINT_PENALTY), np.full(n_fourier, FOURIER_PENALTY)]
    )


def _noise(t: np.ndarray, y: np.ndarray, fitted: np.ndarray, free: float, z: float) -> float:
    """Half an interval's width for one month's noise, widened as Student's distribution is for few free degrees."""
    resid = y - fitted
    if free < LEAST_FREE and len(t) > 2:
        line = np.column_stack([np.ones_like(t), t])
        resid, free = y - line @ np.linalg.lstsq(line, y, rcond=None)[0], len(t) - 2.0
    free = max(free, 1.0)
    return z * (1 + (z**2 + 1) / (4 * free)) * float(np.sqrt(np.sum(resid**2) / free))


def fit_predict_series(
    ds: pd.Series, y: pd.Series, horizon: int, z: float, max_changepoints: int = MAX_CHANGEPOINTS
) -> pd.DataFrame:
    """Fit one monthly series and forecast ``horizon`` months after its end."""
    stamps = pd.to_datetime(ds)
    index = (stamps.dt.year * 12 + stamps.dt.month - 1).to_numpy(dtype=np.int64)
    order_idx = np.argsort(index)
    index = index[order_idx]
    yv = y.to_numpy(dtype=float)[order_idx]
    t = (index - index[0]).astype(float)
    month = (index % 12 + 1).astype(float)
    n = len(t)
    y_scale = max(float(np.max(np.abs(yv))), 1.0)
    ys = yv / y_scale
    t_scale = max(float(t[-1]), 1.0)

    n_cp = min(max_changepoints, max(int(np.floor(CHANGEPOINT_RANGE * n)) - 1, 0))
    changepoints = np.linspace(0, CHANGEPOINT_RANGE * t[-1], n_cp + 2)[1:-1] if n_cp > 0 else np.array([])
    order = MAX_FOURIER_ORDER

    X = _design(t, month, changepoints, order, t_scale)
    lam = _penalties(len(changepoints), order)
    A = X.T @ X + np.diag(lam)
    A_inv = np.linalg.pinv(A)
    beta = A_inv @ X.T @ ys
    taken = X @ A_inv @ X.T
    noise = _noise(t, ys, X @ beta, n - float(np.trace(taken)), z)

    fut = index[-1] + np.arange(1, horizon + 1)
    tf = (fut - index[0]).astype(float)
    mf = (fut % 12 + 1).astype(float)
    Xf = _design(tf, mf, changepoints, order, t_scale)
    yhat = Xf @ beta
    # Each forecast is a weighted sum of the months, and so takes up their noise.
    half = noise * np.sqrt(1.0 + np.sum((Xf @ A_inv @ X.T) ** 2, axis=1))
    return pd.DataFrame(
        {
            "ds": [dt.date(int(i // 12), int(i % 12) + 1, 1) for i in fut],
            "yhat": yhat * y_scale,
            "yhat_lower": (yhat - half) * y_scale,
            "yhat_upper": (yhat + half) * y_scale,
        }
    )


def forecast_additive(
    monthly: DataFrame, horizon: int = 6, level: float = 0.8, key: str = "destination", max_changepoints: int = MAX_CHANGEPOINTS
) -> DataFrame:
    """Forecast every series of ``monthly`` (key, ds, y) in parallel; columns
    ds, yhat, yhat_lower, yhat_upper, key. The trend may bend at up to
    ``max_changepoints`` places; more suit very long histories."""

    z = z_value(level)

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        out = fit_predict_series(pdf["ds"], pdf["y"], horizon, z, max_changepoints)
        out[key] = pdf[key].iloc[0]
        return out[["ds", "yhat", "yhat_lower", "yhat_upper", key]]

    schema = FORECAST_SCHEMA if key == "destination" else _schema_for(key)
    return monthly.select(key, "ds", "y").groupBy(key).applyInPandas(fit_group, schema)


# The fitting functions travel to Python workers by value, so executors do
# not need this package installed; they use only NumPy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _schema_for(key: str):
    fields = [f for f in FORECAST_SCHEMA.fields if f.name != "destination"]
    return StructType([*fields, StructField(key, FORECAST_SCHEMA["destination"].dataType, True)])


def empty_forecast(spark) -> DataFrame:
    return spark.createDataFrame([], FORECAST_SCHEMA).select(*[F.col(f.name) for f in FORECAST_SCHEMA.fields])


BACKTEST_SCHEMA = "destination string, ds date, y bigint, yhat double, error double, abs_pct_error double"


def backtest_additive(monthly: DataFrame, horizon: int = 6, min_train: int = 6, key: str = "destination") -> DataFrame:
    """Hide each series' last ``horizon`` months, fit the changepoint model on
    the rest and compare its forecast with the actual bookings. Series
    shorter than ``horizon + min_train`` months give no rows."""
    z = z_value(0.8)

    def backtest_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        if len(pdf) < horizon + min_train:
            return pd.DataFrame(columns=[key, "ds", "y", "yhat", "error", "abs_pct_error"])
        train, held = pdf.iloc[:-horizon], pdf.iloc[-horizon:]
        fc = fit_predict_series(train["ds"], train["y"], horizon, z)
        y = held["y"].to_numpy(dtype=float)
        err = fc["yhat"].to_numpy() - y
        with np.errstate(divide="ignore", invalid="ignore"):
            ape = np.where(y != 0, np.abs(err) / np.where(y != 0, y, 1.0), np.nan)
        return pd.DataFrame(
            {
                key: pdf[key].iloc[0],
                "ds": list(held["ds"]),
                "y": held["y"].astype("int64").to_numpy(),
                "yhat": fc["yhat"].to_numpy(),
                "error": err,
                "abs_pct_error": [None if np.isnan(v) else float(v) for v in ape],
            }
        )

    schema = BACKTEST_SCHEMA if key == "destination" else BACKTEST_SCHEMA.replace("destination", key, 1)
    return monthly.select(key, "ds", "y").groupBy(key).applyInPandas(backtest_group, schema)
