"""Independent steps run at the same time, and none of them stops another."""

from threading import Barrier

import pytest

from wayfarer.plans import refresh
from wayfarer.plans.steps import run_together


def test_both_refresh_chains_run_at_the_same_time(spark, monkeypatch):
    class Met(Exception):
        pass

    both = Barrier(2)

    def meet(*_):
        both.wait(timeout=20)  # breaks unless the other chain has started too
        raise Met

    monkeypatch.setattr(refresh, "run_clean_reservations", meet)
    monkeypatch.setattr(refresh, "run_clean_reviews", meet)
    with pytest.raises(ExceptionGroup) as failed:
        refresh.run_daily_refresh(spark, "landed", "warehouse")
    assert [type(e) for e in failed.value.exceptions] == [Met, Met]


def test_a_failed_step_stops_no_other(spark):
    counts = []

    def fail():
        raise ValueError("no such table")

    with pytest.raises(ExceptionGroup, match="some steps failed") as failed:
        run_together(spark, "some steps failed", fail, lambda: counts.append(spark.range(3).count()))
    assert counts == [3]
    assert [str(e) for e in failed.value.exceptions] == ["no such table"]
