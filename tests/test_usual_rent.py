"""The distributed fit against a plain one with a column for every neighborhood."""

import numpy as np
import pytest

from rentgrid.operators.usual_rent import comparable_listings, usual_rents

COLUMNS = "propertyCode string, neighborhood_id string, price double, size double, rooms long, bathrooms long"


def market(traits):
    """A made-up market: rents rise with size and rooms, by another level in each neighborhood."""
    rng = np.random.default_rng(6)
    rows = []
    for k in range(400):
        size, rooms, baths = traits(rng)
        place = int(rng.integers(0, 6))
        rows.append((str(k), f"Q{place}", float(300 * (1 + place) * size ** 0.5 * 1.1 ** rooms * np.exp(rng.normal(0, 0.2))), size, rooms, baths))
    return [*rows, ("alone", "Q99", 777.0, 31.0, 2, 1)]


def plain_fit(rows):
    places = sorted({r[1] for r in rows})
    x = np.array([[np.log(r[3]), r[4], r[5], *(r[1] == p for p in places)] for r in rows], float)
    y = np.log([r[2] for r in rows])
    return dict(zip((r[0] for r in rows), np.exp(x @ np.linalg.lstsq(x, y, rcond=None)[0])))


@pytest.mark.parametrize("traits", [
    lambda rng: (float(rng.uniform(20, 200)), int(rng.integers(0, 6)), int(rng.integers(1, 4))),
    # Bathrooms follow from rooms, and all homes have one size.
    lambda rng: (51.7, rooms := int(rng.integers(0, 6)), 2 * rooms + 1)], ids=["different homes", "dependent traits"])
def test_same_rents_as_a_fit_with_all_constants(spark, traits):
    rows = market(traits)
    got = usual_rents(spark.createDataFrame(rows, COLUMNS)).collect()
    want = plain_fit(rows)
    assert {r.propertyCode: r.usual_price for r in got} == pytest.approx(want, rel=1e-9)
    assert all(r.price_ratio == pytest.approx(r.price / r.usual_price) for r in got)
    for place in {r.neighborhood_id for r in got}:
        assert np.mean([np.log(r.price_ratio) for r in got if r.neighborhood_id == place]) == pytest.approx(0, abs=1e-9)
    dearer = usual_rents(spark.createDataFrame([(*r[:2], r[2] * 3, *r[3:]) for r in rows], COLUMNS)).collect()
    assert {r.propertyCode: r.price_ratio for r in dearer} == pytest.approx({r.propertyCode: r.price_ratio for r in got}, rel=1e-9)


def test_only_listings_with_all_figures_take_part(spark):
    good = ("a", "Q1", 500.0, 40.0, 0, 0)
    odd = [(None, 40.0, 1, 1), (float("nan"), 40.0, 1, 1), (float("inf"), 40.0, 1, 1), (0.0, 40.0, 1, 1), (-5.0, 40.0, 1, 1),
           (500.0, 0.0, 1, 1), (500.0, float("nan"), 1, 1), (500.0, None, 1, 1), (500.0, 40.0, None, 1), (500.0, 40.0, 1, None)]
    rows = spark.createDataFrame([good, *[(str(k), "Q1", *r) for k, r in enumerate(odd)]], COLUMNS)
    row, = usual_rents(comparable_listings(rows)).collect()
    assert row.propertyCode == "a" and row.price_ratio == pytest.approx(1)
    assert usual_rents(comparable_listings(rows).limit(0)).collect() == []
