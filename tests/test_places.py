"""Nearest known places against every distance computed, on made-up coordinates."""

import math
import random

from rentgrid import schemas
from rentgrid.operators import places
from rentgrid.operators.places import EARTH_RADIUS_M, located_listings, nearest_known

PLACE = "latitude double, longitude double"


def metres(a, b):
    (p, q), (r, s) = [map(math.radians, x[:2]) for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(h, 1.0)))


def test_equals_all_distances_near_and_far(spark):
    r = random.Random(5)
    crowd = [(39.47 + r.gauss(0, 1e-5), -0.37 + r.gauss(0, 1e-5), f"c{r.randrange(9)}") for _ in range(600)]
    town = [(39.47 + r.gauss(0, 0.02), -0.37 + r.gauss(0, 0.02), f"t{r.randrange(9)}") for _ in range(300)]
    world = [(math.degrees(math.asin(r.uniform(-1, 1))), r.uniform(-180, 180), "w") for _ in range(40)]
    known = [*crowd, *town, *world, (90.0, 5.0, "pole"), (0.0, 180.0, "east"), (crowd[0][0], crowd[0][1], "a")]
    spots = [(39.47 + r.gauss(0, s), -0.37 + r.gauss(0, s)) for s in (1e-5, 1e-3, 0.05, 1.0) for _ in range(25)]
    spots += [(math.degrees(math.asin(r.uniform(-1, 1))), r.uniform(-180, 180)) for _ in range(25)]
    spots += [(89.999, -170.0), (0.0, -180.0), (0.1, -179.9), crowd[0][:2], crowd[0][:2]]
    got = {(x.latitude, x.longitude): x for x in nearest_known(
        spark.createDataFrame(spots, PLACE), spark.createDataFrame(known, PLACE + ", neighborhood_id string")).collect()}
    assert len(got) == len(set(spots))
    for spot, row in got.items():
        least = min(metres(spot, k) for k in known)
        assert abs(row.distance_m - least) < 1e-5
        assert row.neighborhood_id == min(k[2] for k in known if metres(spot, k) <= least + 0.001)
    assert got[crowd[0][:2]].distance_m == 0 and got[crowd[0][:2]].neighborhood_id == "a"


def test_lost_rows_and_invalid_coordinates(spark):
    blank = dict.fromkeys(schemas.LISTINGS.fieldNames())

    def table(rows):
        names = ("propertyCode", "neighborhood", "latitude", "longitude")
        return spark.createDataFrame([tuple((blank | dict(zip(names, r, strict=True))).values()) for r in rows], schemas.LISTINGS)

    names = spark.createDataFrame([("Centre", "Q2"), ("Centre", "Q1"), (None, "Q0")], "name string, neighborhood_id string")
    lost = [("1", None, 1.0, 1.0), ("1", None, 1.0, 1.0), ("1", "centre", 1.0, 1.0)]
    invalid = [("2", None, None, 1.0), ("3", None, math.nan, 1.0), ("4", None, 91.0, 1.0), ("5", "Centre", 1.0, 181.0)]
    assert {tuple(r) for r in located_listings(table(lost + invalid), names).collect()} == {(*r, None, None) for r in lost}
    got = located_listings(table([*lost, *invalid, ("6", "Centre", 1.0, 1.0)]), names).collect()
    assert len(got) == 2 and {tuple(r) for r in got} == {(*r, "Q1", 0.0) for r in lost}
    assert located_listings(table([]), names).count() == 0


def test_all_large_cubes_come_from_one_reading_of_the_known_places(spark, monkeypatch):
    r = random.Random(6)
    town = [(41.4 + r.gauss(0, 0.03), 2.2 + r.gauss(0, 0.03), "t") for _ in range(800)]
    files, stored = [], places.stored
    monkeypatch.setattr(places, "stored", lambda df, purpose: files.append(df.inputFiles()) or stored(df, purpose))
    found = nearest_known(spark.createDataFrame([(41.4, 2.2)], PLACE), spark.createDataFrame(town, PLACE + ", neighborhood_id string"))
    assert [row.neighborhood_id for row in found.collect()] == ["t"]
    assert sum(any("known-places" in f for f in read) for read in files) == 1
