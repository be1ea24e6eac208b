"""End-to-end jobs. Each public job takes ``(spark, root)``; ``root`` is the
folder that holds the raw tables as ``<name>.parquet``."""
