"""Queries without reference SQL, checked against brute force or invariants
on the sf0.01 tables."""

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from tests.compare import duck
from tests.conftest import data_root
from wayfarer.operators import segments as seg_ops
from wayfarer.operators.bookings import RAW_COLUMNS
from wayfarer.operators.sentiment import DEFAULT_LEXICON, TOKEN_PATTERN
from wayfarer.plans import bookings, forecast, reports, reviews, segments
from wayfarer.plans.bookings import CLEAN_RESERVATIONS_CTE

ROOT = "sf0.01"


def _python_polarity(text, lexicon=DEFAULT_LEXICON):
    """The scoring rules written out token by token."""
    if text is None:
        return 0.0
    tokens = regex.findall(TOKEN_PATTERN, text.lower())
    contributions = []
    for i, tok in enumerate(tokens):
        if tok not in lexicon.words:
            continue
        prev = tokens[i - 1] if i >= 1 else None
        prev2 = tokens[i - 2] if i >= 2 else None
        factor = lexicon.intensifiers.get(prev)
        value = max(-1.0, min(1.0, lexicon.words[tok] * (factor if factor is not None else 1.0)))
        negated = prev in lexicon.negators or (factor is not None and prev2 in lexicon.negators)
        contributions.append(value * -0.5 if negated else value)
    return sum(contributions) / len(contributions) if contributions else 0.0


@pytest.mark.parametrize("sf", [ROOT, "odd"])
def test_sentiment_matches_token_by_token_scoring(spark, sf):
    scored = reviews.reviews_sentiment(spark, data_root(sf)).collect()
    assert scored
    for r in scored:
        expected = _python_polarity(r.review_text)
        assert abs(r.polarity - expected) < 1e-9, r.review_text
        label = "positive" if expected > 0.1 + 1e-12 else "negative" if expected < -0.1 - 1e-12 else "neutral"
        assert r.sentiment == label


def test_sentiment_reports_are_consistent(spark):
    root = data_root(ROOT)
    n = reviews.clean_reviews(spark, root).count()
    dist = {r.sentiment: r["count"] for r in reviews.sentiment_distribution(spark, root).collect()}
    assert sum(dist.values()) == n and set(dist) <= {"positive", "neutral", "negative"}
    by_rating = reviews.polarity_by_rating(spark, root).collect()
    assert [r.rating for r in by_rating] == sorted(r.rating for r in by_rating)
    assert all(-1.0 <= r.avg_polarity <= 1.0 for r in by_rating)
    # Scores follow ratings: the best-rated reviews read more positive than the worst.
    assert by_rating[-1].avg_polarity > by_rating[0].avg_polarity


@pytest.fixture(scope="module")
def segmented(spark):
    return segments.client_segments(spark, data_root(ROOT)).toPandas()


def test_segments_are_a_fixed_point(segmented):
    feats = seg_ops.FEATURES
    full = segmented.dropna(subset=feats)
    mean, sd = full[feats].mean(), full[feats].std(ddof=1)
    z = ((full[feats] - mean) / sd.replace(0, np.nan)).fillna(0.0).to_numpy()
    labels = full["segment"].astype(int).to_numpy()
    k = 4
    assert sorted(set(labels)) == list(range(k))
    centres = np.array([z[labels == j].mean(axis=0) for j in range(k)])
    d = ((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    nearest = d.argmin(axis=1)
    own = d[np.arange(len(z)), labels]
    best = d.min(axis=1)
    assert np.all((nearest == labels) | (own - best < 1e-9))
    spend = [full.loc[labels == j, "avg_spend"].mean() for j in range(k)]
    assert spend == sorted(spend)
    assert segmented.loc[segmented["avg_lead_time"].isna(), "segment"].isna().all()


def test_segment_reports_are_consistent(spark, segmented):
    root = data_root(ROOT)
    clean_count = reports.bookings_by_destination(spark, root).agg(F.sum("count")).first()[0]
    sizes = segments.sizes(spark.createDataFrame(segmented)).collect()
    assert sum(r["count"] for r in sizes) == len(segmented)
    mix = segments.segment_destination_mix(spark, root).toPandas()
    assert mix["count"].sum() == clean_count
    assert np.allclose(mix.groupby("segment", dropna=False)["share"].sum(), 1.0)


def test_additive_forecast_rows_and_bounds(spark):
    root = data_root(ROOT)
    fc = forecast.demand_forecast_additive(spark, root).toPandas()
    months = forecast.future_months(spark, root).toPandas()
    assert sorted(zip(fc.destination, fc.ds)) == sorted(zip(months.destination, months.ds))
    assert (fc.yhat_lower <= fc.yhat).all() and (fc.yhat <= fc.yhat_upper).all()


def test_approximate_reports_are_close_to_exact(spark):
    root = data_root(ROOT)
    con = duck(root)
    exact = dict(con.execute(
        "WITH " + CLEAN_RESERVATIONS_CTE + "SELECT destination, count(DISTINCT client_id) FROM clean GROUP BY 1"
    ).fetchall())
    approx = {r.destination: r.approx_clients for r in reports.approx_distinct_clients_by_destination(spark, root).collect()}
    assert set(approx) == set(exact)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.15 * n
        if n == 1:
            assert approx[d] == 1
    prices = con.execute(
        "WITH " + CLEAN_RESERVATIONS_CTE + "SELECT destination, list(price_per_night ORDER BY price_per_night) "
        "FROM clean WHERE price_per_night IS NOT NULL AND NOT isnan(price_per_night) GROUP BY 1"
    ).fetchall()
    got = {r.destination: r for r in reports.approx_price_quantiles(spark, root).collect()}
    for dest, values in prices:
        n = len(values)
        r = got[dest]
        assert r.n == n and r.p50_price <= r.p90_price
        for q, v in ((0.5, r.p50_price), (0.9, r.p90_price)):
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            target = q * n
            assert v in values
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_table_lexicon_scores_like_literal_lexicon(spark):
    from wayfarer.operators.sentiment import lexicon_table, score_reviews, score_reviews_with_table

    clean = reviews.clean_reviews(spark, data_root(ROOT), at="2024-01-01 00:00:00")
    by_map = score_reviews(clean)
    by_table = score_reviews_with_table(clean, lexicon_table(spark))
    assert by_map.exceptAll(by_table).count() == 0 and by_table.exceptAll(by_map).count() == 0


def test_segments_do_not_depend_on_partitioning(spark):
    root = data_root("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            rows = segments.client_segments(spark, root).select("client_id", "segment").collect()
            results.append(sorted((r.client_id, r.segment) for r in rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_destination_mix_cleans_bookings_once(spark, tmp_path, monkeypatch):
    dates = ("2024-01-01", "2024-02-01")
    rows = [(f"r{i}", f"c{i % 6}", "abc"[i % 3], *dates, 1 + i % 6, 2, 10.0 * (i % 6 + 1), 5.0 + i % 6, "FR", 30, None) for i in range(12)]
    types = ["string"] * 5 + ["int", "int", "double", "double", "string", "int", "timestamp"]
    schema = ", ".join(f"{c} {kind}" for c, kind in zip(RAW_COLUMNS, types))
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/reservations_raw.parquet")
    cleaned, clean = [], bookings.clean_reservations
    monkeypatch.setattr(bookings, "clean_reservations", lambda *given: cleaned.append(given) or clean(*given))
    mix = segments.segment_destination_mix(spark, str(tmp_path)).collect()
    assert len(cleaned) == 1 and sum(r["count"] for r in mix) == 12
