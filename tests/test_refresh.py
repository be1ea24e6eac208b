"""The daily refresh rebuilds the same tables after a stop."""

import datetime as dt
import os
import tempfile

from tests.conftest import data_root
from wayfarer.plans.bookings import run_clean_reservations
from wayfarer.plans.refresh import TABLES, run_daily_refresh

RUN_DATE = dt.date(2024, 5, 1)


def _tables(spark, warehouse):
    return {name: spark.read.parquet(os.path.join(warehouse, name)) for name in TABLES}


def test_rerun_after_a_stop_matches_one_run(spark):
    root = data_root("sf0.001")
    whole = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = run_daily_refresh(spark, root, whole, RUN_DATE)

    stopped = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A run that stopped after its first step, then ran again from the start.
    run_clean_reservations(spark, root, os.path.join(stopped, "reservations"),
                           dt.datetime(RUN_DATE.year, RUN_DATE.month, RUN_DATE.day))
    again = run_daily_refresh(spark, root, stopped, RUN_DATE)

    assert counts == again
    assert counts["reviews"] == counts["reviews_sentiment"]
    first, second = _tables(spark, whole), _tables(spark, stopped)
    for name in TABLES:
        a, b = first[name], second[name].select(*first[name].columns)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
