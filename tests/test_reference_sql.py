"""Each job against its reference SQL on DuckDB, over the sf0.01 tables and
the small tables with nulls, repeated rows and repeated keys."""

import pytest

from tests.compare import duck, rows_equal
from tests.conftest import data_root
from wayfarer.plans import (
    bookings, enrichment, forecast, guests, history, lexicon, parameters, partners, repairs, reports, reviews, segments, stays, weather,
)
from wayfarer.streaming import reservations as stream
from wayfarer.streaming import weather as stream_weather

CASES = {
    "quarantine_reservations": (bookings.quarantine_reservations, bookings.QUARANTINE_RESERVATIONS_SQL),
    "reservation_duplicates": (bookings.reservation_duplicates, bookings.RESERVATION_DUPLICATES_SQL),
    "late_reservations": (bookings.late_reservations, bookings.LATE_RESERVATIONS_SQL),
    "upsert_reservations": (bookings.upsert_reservations, bookings.LATEST_VALID_RESERVATIONS_SQL),
    "bookings_by_destination": (reports.bookings_by_destination, reports.BOOKINGS_BY_DESTINATION_SQL),
    "distinct_destinations": (reports.distinct_destinations, reports.DISTINCT_DESTINATIONS_SQL),
    "table_row_counts": (reports.table_row_counts, reports.TABLE_ROW_COUNTS_SQL),
    "lead_time_by_destination": (reports.lead_time_by_destination, reports.LEAD_TIME_BY_DESTINATION_SQL),
    "nationality_mix": (reports.nationality_mix, reports.NATIONALITY_MIX_SQL),
    "party_size_mix": (reports.party_size_mix, reports.PARTY_SIZE_MIX_SQL),
    "top_clients_by_spend": (reports.top_clients_by_spend, reports.TOP_CLIENTS_BY_SPEND_SQL),
    "repeat_clients": (reports.repeat_clients, reports.REPEAT_CLIENTS_SQL),
    "client_lifetime_value": (reports.client_lifetime_value, reports.CLIENT_LIFETIME_VALUE_SQL),
    "client_attribute_conflicts": (reports.client_attribute_conflicts, reports.CLIENT_ATTRIBUTE_CONFLICTS_SQL),
    "peak_season_share": (reports.peak_season_share, reports.PEAK_SEASON_SHARE_SQL),
    "seasonal_price_index": (reports.seasonal_price_index, reports.SEASONAL_PRICE_INDEX_SQL),
    "booking_curve": (reports.booking_curve, reports.BOOKING_CURVE_SQL),
    "booking_pace_by_month": (reports.booking_pace_by_month, reports.BOOKING_PACE_BY_MONTH_SQL),
    "monthly_revenue_by_destination": (
        reports.monthly_revenue_by_destination, reports.MONTHLY_REVENUE_BY_DESTINATION_SQL,
    ),
    "price_rule_violations": (reports.price_rule_violations, reports.PRICE_RULE_VIOLATIONS_SQL),
    "unknown_destinations": (reports.unknown_destinations, reports.UNKNOWN_DESTINATIONS_SQL),
    "clean_weather": (weather.clean_weather, weather.CLEAN_WEATHER_SQL),
    "monthly_weather_by_destination": (weather.monthly_weather_by_destination, weather.MONTHLY_WEATHER_SQL),
    "weather_date_gaps": (weather.weather_date_gaps, weather.WEATHER_DATE_GAPS_SQL),
    "weather_extremes": (weather.weather_extremes, weather.WEATHER_EXTREMES_SQL),
    "join_match_rate": (enrichment.join_match_rate, enrichment.JOIN_MATCH_RATE_SQL),
    "avg_temp_by_destination": (enrichment.avg_temp_by_destination, enrichment.AVG_TEMP_BY_DESTINATION_SQL),
    "rainy_day_bookings": (enrichment.rainy_day_bookings, enrichment.RAINY_DAY_BOOKINGS_SQL),
    "stay_weather_summary": (enrichment.stay_weather_summary, enrichment.STAY_WEATHER_SUMMARY_SQL),
    "monthly_demand": (forecast.monthly_demand, forecast.MONTHLY_DEMAND_SQL),
    "eligible_series": (forecast.eligible_series, forecast.ELIGIBLE_SERIES_SQL),
    "future_months": (forecast.future_months, forecast.FUTURE_MONTHS_SQL),
    "demand_forecast": (forecast.demand_forecast, forecast.DEMAND_FORECAST_SQL),
    "normalize_stays": (stays.normalize_stays, stays.NORMALIZE_STAYS_SQL),
    "unparsed_stays_rows": (stays.unparsed_stays_rows, stays.UNPARSED_STAYS_ROWS_SQL),
    "stays_by_year": (stays.stays_by_year, stays.STAYS_BY_YEAR_SQL),
    "stays_totals_by_year": (stays.stays_totals_by_year, stays.STAYS_TOTALS_BY_YEAR_SQL),
    "review_length_by_rating": (reviews.review_length_by_rating, reviews.REVIEW_LENGTH_BY_RATING_SQL),
    "preview_reviews": (reviews.preview_reviews, reviews.PREVIEW_REVIEWS_SQL),
    "review_duplicates": (reviews.review_duplicates, reviews.REVIEW_DUPLICATES_SQL),
    "inspect_reviews": (reviews.inspect_reviews, reviews.INSPECT_REVIEWS_SQL),
    "reviews_csv_export": (reviews.reviews_csv_export, reviews.REVIEWS_CSV_EXPORT_SQL),
    "client_profile": (segments.client_profile, segments.CLIENT_PROFILE_SQL),
    "flatten_weather_responses": (weather.flatten_weather_responses, weather.FLATTEN_WEATHER_RESPONSES_SQL),
    "quarantine_weather_payloads": (weather.quarantine_weather_payloads, weather.QUARANTINE_WEATHER_PAYLOADS_SQL),
    "upsert_weather_responses": (weather.upsert_weather_responses, weather.UPSERT_WEATHER_RESPONSES_SQL),
    "combined_weather": (weather.combined_weather, weather.COMBINED_WEATHER_SQL),
    "demand_with_weather": (enrichment.demand_with_weather, enrichment.DEMAND_WITH_WEATHER_SQL),
    "stays_growth": (stays.stays_growth, stays.STAYS_GROWTH_SQL),
    "standardize_client_features": (segments.standardize_client_features, segments.STANDARDIZE_CLIENT_FEATURES_SQL),
    "assign_segments": (segments.assign_segments, segments.ASSIGN_SEGMENTS_SQL),
    "forecast_backtest": (forecast.forecast_backtest, forecast.FORECAST_BACKTEST_SQL),
    "stream_weather_latest": (stream_weather.stream_weather_latest, weather.UPSERT_WEATHER_RESPONSES_SQL),
    "weather_coverage_by_destination": (weather.weather_coverage_by_destination, weather.WEATHER_COVERAGE_SQL),
    "stream_clean_reservations": (stream.stream_clean_reservations, stream.STREAM_CLEAN_RESERVATIONS_SQL),
    "stream_monthly_demand": (stream.stream_monthly_demand, stream.STREAM_MONTHLY_DEMAND_SQL),
    "stream_daily_arrivals": (stream.stream_daily_arrivals, stream.STREAM_DAILY_ARRIVALS_SQL),
    "reservation_history": (history.reservation_history, history.RESERVATION_HISTORY_SQL),
    "nightly_occupancy": (guests.nightly_occupancy, guests.NIGHTLY_OCCUPANCY_SQL),
    "destination_return_intervals": (guests.destination_return_intervals, guests.RETURN_INTERVALS_SQL),
    "recommend_destinations": (guests.recommend_destinations, guests.RECOMMEND_DESTINATIONS_SQL),
    "learn_opinion_lexicon": (lexicon.learn_opinion_lexicon, lexicon.LEARN_OPINION_LEXICON_SQL),
    "anonymous_bookings_export": (partners.anonymous_bookings_export, partners.ANONYMOUS_BOOKINGS_SQL),
    "fit_generator_parameters": (parameters.fit_generator_parameters, parameters.GENERATOR_PARAMETERS_SQL),
    "repair_reservations": (repairs.repair_reservations, repairs.REPAIR_RESERVATIONS_SQL),
    "revenue_restatements": (history.revenue_restatements, history.REVENUE_RESTATEMENTS_SQL),
    "complete_daily_weather": (weather.complete_daily_weather, weather.COMPLETE_DAILY_WEATHER_SQL),
    "pickup_forecast": (forecast.pickup_forecast, forecast.PICKUP_FORECAST_SQL),
    "weather_demand_correlation": (
        enrichment.weather_demand_correlation, enrichment.WEATHER_DEMAND_CORRELATION_SQL,
    ),
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, sf):
    job, sql = CASES[name]
    root = data_root(sf)
    got = job(spark, root).collect()
    expected = duck(root).execute(sql).fetchall()
    rows_equal(got, expected)
