"""Physical plans stay native and prune what they read."""

import re

import pytest

from tests.conftest import data_root
from wayfarer.plans import bookings, enrichment, forecast, reports, reviews, segments, stays, weather

JOBS = {
    "clean_reservations": bookings.clean_reservations,
    "quarantine_reservations": bookings.quarantine_reservations,
    "reservation_duplicates": bookings.reservation_duplicates,
    "late_reservations": bookings.late_reservations,
    "bookings_by_destination": reports.bookings_by_destination,
    "top_clients_by_spend": reports.top_clients_by_spend,
    "repeat_clients": reports.repeat_clients,
    "client_attribute_conflicts": reports.client_attribute_conflicts,
    "peak_season_share": reports.peak_season_share,
    "seasonal_price_index": reports.seasonal_price_index,
    "booking_curve": reports.booking_curve,
    "unknown_destinations": reports.unknown_destinations,
    "approx_price_quantiles": reports.approx_price_quantiles,
    "clean_reviews": reviews.clean_reviews,
    "reviews_sentiment": reviews.reviews_sentiment,
    "review_duplicates": reviews.review_duplicates,
    "clean_weather": weather.clean_weather,
    "flatten_weather_responses": weather.flatten_weather_responses,
    "upsert_weather_responses": weather.upsert_weather_responses,
    "combined_weather": weather.combined_weather,
    "weather_date_gaps": weather.weather_date_gaps,
    "weather_extremes": weather.weather_extremes,
    "reservations_weather": enrichment.reservations_weather,
    "stay_weather_summary": enrichment.stay_weather_summary,
    "demand_with_weather": enrichment.demand_with_weather,
    "normalize_stays": stays.normalize_stays,
    "stays_growth": stays.stays_growth,
    "stays_vs_bookings": stays.stays_vs_bookings,
    "monthly_demand": forecast.monthly_demand,
    "demand_forecast": forecast.demand_forecast,
    "forecast_backtest": forecast.forecast_backtest,
    "client_profile": segments.client_profile,
    "standardize_client_features": segments.standardize_client_features,
    "assign_segments": segments.assign_segments,
}

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_python_rows_or_cross_joins(spark, name):
    plan = _plan(JOBS[name](spark, data_root("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plan contains {node}"


def test_additive_forecast_is_the_one_grouped_pandas_step(spark):
    plan = _plan(forecast.demand_forecast_additive(spark, data_root("sf0.001")))
    assert "FlatMapGroupsInPandas" in plan
    assert "BatchEvalPython" not in plan


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


def test_narrow_report_reads_only_its_columns(spark):
    df = bookings.late_reservations(spark, data_root("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().toString()
    schemas = _read_schemas(text)
    assert schemas and all(s == "struct<reservation_id:string,booking_date:string,received_at:timestamp>" for s in schemas)


def test_weather_projection_prunes_the_scan(spark):
    df = weather.clean_weather(spark, data_root("sf0.001")).select("destination")
    schemas = _read_schemas(df._jdf.queryExecution().toString())
    assert schemas and "payload" not in schemas[0]
