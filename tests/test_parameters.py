"""Parameters learned from bookings."""

import pytest

from tests.conftest import data_root
from wayfarer.plans import generator, parameters
from wayfarer.sources.files import new_work_path
from wayfarer.sources.tables import read_table


def test_generated_bookings_give_their_parameters_back(spark):
    path = new_work_path(spark, "parameters")
    places = read_table(spark, data_root("sf0.001"), "destinations").orderBy("destination_id").limit(3)
    made = generator.generate_reservations(places, 40000).selectExpr("destination", "cast(travel_date as date) travel_date", "price_per_night")
    parameters.learn_parameters(made, places).write.parquet(path)
    learned = {r.name: r for r in spark.read.parquet(path).collect()}
    given = places.collect()
    for p in given:
        found = learned[p.name]
        assert found.peak_months == sorted(p.peak_months) and found.base_price == pytest.approx(p.base_price, rel=0.02)
        assert found.popularity_weight == pytest.approx(100 * p.popularity_weight / sum(g.popularity_weight for g in given), abs=1.5)
    assert generator.generate_reservations(spark.read.parquet(path), 50).count() == 50
    assert parameters.learn_parameters(made.limit(0), places).collect() == []
