"""Declared schemas of the raw tables as they land.

Jobs read raw tables with these schemas instead of inferring types, so a file
with a changed type fails loudly and only the declared columns are scanned.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RESERVATIONS_RAW = _struct(
    ("reservation_id", StringType()),
    ("client_id", StringType()),
    ("destination", StringType()),
    ("booking_date", StringType()),
    ("travel_date", StringType()),
    ("duration_nights", IntegerType()),
    ("n_travelers", IntegerType()),
    ("price_per_night", DoubleType()),
    ("total_price", DoubleType()),
    ("nationality", StringType()),
    ("client_age", IntegerType()),
    ("received_at", TimestampType()),
)

REVIEWS_RAW = _struct(("Review", StringType()), ("Rating", DoubleType()))

WEATHER_RAW = _struct(
    ("date", StringType()),
    ("temp_max", DoubleType()),
    ("temp_min", DoubleType()),
    ("precipitation", DoubleType()),
    ("destination", StringType()),
)

WEATHER_RESPONSES = _struct(
    ("response_id", LongType()),
    ("destination", StringType()),
    ("fetched_at", TimestampType()),
    ("payload", StringType()),
)

DESTINATIONS = _struct(
    ("destination_id", LongType()),
    ("name", StringType()),
    ("region", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("base_price", DoubleType()),
    ("popularity_weight", IntegerType()),
    ("peak_months", ArrayType(IntegerType())),
)

# The stays cross-tab has one text column per year; its year columns are not
# fixed, so it is read with the file's own schema (all strings).
STAYS_RAW = None

# The JSON document of one weather API capture, restricted to what is used.
WEATHER_PAYLOAD = StructType(
    [
        StructField(
            "daily",
            _struct(
                ("time", ArrayType(StringType())),
                ("temperature_2m_max", ArrayType(StringType())),
                ("temperature_2m_min", ArrayType(StringType())),
                ("precipitation_sum", ArrayType(StringType())),
            ),
            True,
        )
    ]
)

RAW_SCHEMAS = {
    "reservations_raw": RESERVATIONS_RAW,
    "reviews_raw": REVIEWS_RAW,
    "weather_raw": WEATHER_RAW,
    "weather_responses": WEATHER_RESPONSES,
    "destinations": DESTINATIONS,
    "stays_raw": STAYS_RAW,
}

RAW_TABLES = tuple(RAW_SCHEMAS)
