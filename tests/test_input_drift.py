"""Distances between offers and training examples with known answers."""

import datetime

import pytest

from rentgrid.operators.drift import input_drift

NOON = datetime.datetime(2021, 6, 1, 12, tzinfo=datetime.timezone.utc)
OFFERS = "timestamp timestamp, neighborhood_id string, price int"
ZONE = "neighborhood_id string, price double, rooms long"


def test_known_distances(spark):
    # Ids Q1 and Q2 half each; Q3 is listed, but only without a number of rooms.
    zone = spark.createDataFrame([("Q1", 100.0, 1), ("Q1", 200.0, 2), ("Q2", 300.0, 1), ("Q2", 400.0, 3), ("Q3", 9.0, None)], ZONE)
    alike = [(NOON, "Q1", 100), (NOON, "Q1", 200), (NOON, "Q2", 300), (NOON, "Q2", 400)]
    late = NOON + datetime.timedelta(hours=11, minutes=59)
    moved = [(late + datetime.timedelta(minutes=1), q, 350) for q in ("Q1", "Q3", "Q9", "Q9")]
    got = {r.day: tuple(r)[1:] for r in input_drift(spark.createDataFrame([*alike, *moved], OFFERS), zone).collect()}
    assert got == {datetime.date(2021, 6, 1): (4, 0.0, 0.0, 0.0), datetime.date(2021, 6, 2): (4, 0.5, 0.75, 0.75)}


@pytest.mark.parametrize("zone", [[], [("Q1", None, 1), ("Q1", 5.0, 99)]])
def test_gaps_are_null_without_examples(spark, zone):
    offers = spark.createDataFrame([(NOON, "Q1", 100)], OFFERS)
    assert [tuple(r)[1:] for r in input_drift(offers, spark.createDataFrame(zone, ZONE)).collect()] == [
        (1, 0.0 if zone else 1.0, None, None)]
    assert input_drift(offers.limit(0), spark.createDataFrame(zone, ZONE)).count() == 0
