"""wayfarer: travel and hospitality analytics as Spark DataFrame jobs.

The package cleans landed bookings, guest reviews, daily weather, weather API
captures and official overnight-stay statistics, and derives curated tables
and reports from them: weather-enriched bookings, client segments, review
sentiment, monthly demand forecasts and many booking reports.

Layout:

* ``sources``   - declared schemas, table readers, file sinks, JSON captures
* ``functions`` - Column -> Column helpers (dates, text, numbers, draws)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - end-to-end jobs; each takes ``(spark, root)`` where ``root``
                  is the folder holding the raw tables as ``<name>.parquet``
* ``streaming`` - Structured Streaming versions of the landing jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
