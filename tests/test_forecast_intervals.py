"""How often the additive forecast's 80% interval holds the true value."""

import numpy as np
import pandas as pd
import pytest

from wayfarer.operators.additive import fit_predict_series
from wayfarer.operators.forecast import z_value


@pytest.mark.parametrize("months", [6, 10, 13, 15, 18, 24])
def test_intervals_hold_about_four_of_five_values(months):
    rng, inside = np.random.default_rng(months), []
    ds = pd.Series(pd.date_range("2022-03-01", periods=months + 6, freq="MS"))
    for _ in range(300):
        y = 50 + 3 * np.arange(months + 6) + rng.normal(0, 10, months + 6)
        made = fit_predict_series(ds[:months], pd.Series(y[:months]), 6, z_value(0.8))
        inside += list((made.yhat_lower <= y[months:]) & (y[months:] <= made.yhat_upper))
    assert 0.72 < np.mean(inside) < 0.88


@pytest.mark.parametrize("months", [6, 13, 24])
def test_straight_lines_are_exact(months):
    ds, y = pd.Series(pd.date_range("2022-03-01", periods=months, freq="MS")), pd.Series(7.0 + 2 * np.arange(months))
    made = fit_predict_series(ds, y, 6, z_value(0.8))
    assert np.allclose(made.yhat, 7.0 + 2 * np.arange(months, months + 6), atol=0.01)
    assert np.allclose(made.yhat_upper - made.yhat_lower, 0, atol=0.01)
