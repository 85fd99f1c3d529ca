"""The nearest listing with a known neighborhood, for listings whose neighborhood is unknown.

Known places are sorted into cubes around the globe, each cut into smaller ones. A search starts
with the last level at which all known places are in a few cubes, and goes down from there for all
places at once, one join a level. It follows only cubes that can hold something nearer than the
nearest place found so far, so no place is compared with all of a crowded area, and none is too
remote to find its neighbor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.operators.joins import join_small
from rentgrid.sources.sinks import stored

EARTH_RADIUS_M = 6_371_000.0
SAME_DISTANCE_M = 0.001

# A cube that holds the globe with some room. It is halved so many times at most, down to
# 10 cm; each level does three of them.
_EDGE = 13_000_000.0
_HALVINGS = 27
_STEP = 3
_SMALLEST = _EDGE / 2 ** _HALVINGS
# Known places are counted in cubes of 50 m, of which the larger ones are put together. Smaller
# cubes are counted only when the search gets there, since they can be as many as the places.
_COUNTED = 18
# Cubes with so few places aren't cut further, and a search starts with so few cubes.
_FEW = 64
# Leaves room for rounding in the comparison of straight distances.
_SLACK_M = 2 * SAME_DISTANCE_M
_AXES = ("x", "y", "z")


def distance_m(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance in metres between two places in degrees."""
    up, across = F.radians(other_lat - lat) / 2, F.radians(other_lon - lon) / 2
    half = F.pow(F.sin(up), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(across), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _in_space(places: DataFrame) -> DataFrame:
    """Adds x, y and z in metres from the lowest corner of the globe's cube."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    parts = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return places.withColumns({axis: part * EARTH_RADIUS_M + _EDGE / 2 for axis, part in zip(_AXES, parts, strict=True)})


def _cube(halvings: int) -> Column:
    """The cube that holds x, y and z after so many halvings."""
    return F.struct(*[F.shiftright(F.floor(F.col(a) / _SMALLEST), _HALVINGS - halvings).alias(a) for a in _AXES])


def _outer(levels: int) -> Column:
    """The cube that holds the cube ``inner``, so many halvings above it."""
    return F.struct(*[F.shiftright(F.col(f"inner.{a}"), levels).alias(a) for a in _AXES])


def _straight(parts: list[Column]) -> Column:
    return F.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0]))


def _counted(known: DataFrame, halvings: int) -> DataFrame:
    """(inner, places, one): each cube that holds known places, their number and one of them."""
    return stored(known.groupBy(_cube(halvings).alias("inner")).agg(
        F.count(F.lit(1)).alias("places"), F.min(F.struct(*_AXES)).alias("one")), "cubes")


def _candidates(spots: DataFrame, known: DataFrame) -> tuple[DataFrame, int]:
    """(latitude, longitude, cube): the cubes that can hold a spot's nearest known place, and their halvings."""
    counted = _counted(known, _COUNTED)
    levels = range(_STEP, _COUNTED + 1, _STEP)
    sizes = counted.agg(*[F.approx_count_distinct(_outer(_COUNTED - halvings)) for halvings in levels]).first()
    first = max((halvings for halvings, size in zip(levels, sizes, strict=True) if size <= _FEW), default=_STEP)

    open_cubes = spots.withColumns({"cube": F.struct(*[F.lit(0).cast("long").alias(a) for a in _AXES]), "best": F.lit(_EDGE)})
    spot = Window.partitionBy("latitude", "longitude")
    above = 0
    for halvings in range(first, _HALVINGS + 1, _STEP):
        side = _SMALLEST * 2 ** (_HALVINGS - halvings)
        if halvings < _COUNTED:
            cubes = counted.groupBy(_outer(_COUNTED - halvings).alias("inner")).agg(F.sum("places").alias("places"), F.min("one").alias("one"))
        else:
            cubes = counted if halvings == _COUNTED else _counted(known, halvings)
        # A single salt: beyond the broadcast bound it is a plain join, whose crowded cubes adaptive execution splits.
        # Places in space are worked out before it, once for each open cube and not for all cubes inside.
        inner = join_small(_in_space(open_cubes), cubes.withColumn("outer", _outer(halvings - above)), "cube", "outer", null_safe=False, salts=1)
        outside = _straight([F.greatest(F.col(f"inner.{a}") * side - F.col(a), F.col(a) - (F.col(f"inner.{a}") + 1) * side, F.lit(0.0))
                             for a in _AXES])
        to_one = _straight([F.col(f"one.{a}") - F.col(a) for a in _AXES])
        near = inner.withColumn("outside", outside).where(F.col("outside") <= F.col("best") + _SLACK_M).select(
            "latitude", "longitude", F.col("inner").alias("cube"), "places", "outside", F.least("best", to_one).alias("nearest"))
        open_cubes = stored(near.withColumn("best", F.min("nearest").over(spot)).where(F.col("outside") <= F.col("best") + _SLACK_M)
                            .select("latitude", "longitude", "cube", "best", "places"), "nearby-cubes")
        if (open_cubes.agg(F.max("places")).first()[0] or 0) <= _FEW:
            break
        open_cubes = open_cubes.drop("places")
        above = halvings
    return open_cubes.select("latitude", "longitude", "cube"), halvings


def nearest_known(spots: DataFrame, known: DataFrame) -> DataFrame:
    """(latitude, longitude, neighborhood_id, distance_m) for each distinct place in ``spots``.

    ``known`` has latitude, longitude and neighborhood_id. Of ids whose places are at most a
    millimetre farther away than the nearest, the smallest counts. Without known places the result is empty.
    """
    known = stored(_in_space(known.groupBy("latitude", "longitude").agg(F.min("neighborhood_id").alias("neighborhood_id"))), "known-places")
    cubes, halvings = _candidates(spots.select("latitude", "longitude").distinct(), known)
    places = known.select(_cube(halvings).alias("__cube"), F.col("latitude").alias("__lat"), F.col("longitude").alias("__lon"), "neighborhood_id")
    found = join_small(cubes, places, "cube", "__cube", null_safe=False, salts=1).withColumn(
        "metres", distance_m(F.col("latitude"), F.col("longitude"), F.col("__lat"), F.col("__lon")))
    spot = Window.partitionBy("latitude", "longitude")
    return (found.withColumn("distance_m", F.min("metres").over(spot)).where(F.col("metres") <= F.col("distance_m") + SAME_DISTANCE_M)
            .groupBy("latitude", "longitude", "distance_m").agg(F.min("neighborhood_id").alias("neighborhood_id")))


def located_listings(listings: DataFrame, names: DataFrame) -> DataFrame:
    """Each distinct (propertyCode, neighborhood, latitude, longitude) whose neighborhood is not in
    ``names`` (name, neighborhood_id), with the id and distance of the nearest listing that has one.

    Listings without valid coordinates play no part. Id and distance are NULL if no neighborhood is known.
    """
    ids = names.where(F.col("name").isNotNull()).groupBy(F.col("name").alias("__name")).agg(F.min("neighborhood_id").alias("neighborhood_id"))
    placed = (listings.select("propertyCode", "neighborhood", "latitude", "longitude")
              .where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)))
    with_id = join_small(placed, ids, "neighborhood", "__name", "left", null_safe=False).drop("__name")
    lost = stored(with_id.where(F.col("neighborhood_id").isNull()).drop("neighborhood_id").distinct(), "lost-listings")
    found = nearest_known(lost, with_id.where(F.col("neighborhood_id").isNotNull()))
    return lost.join(found, ["latitude", "longitude"], "left").select(
        "propertyCode", "neighborhood", "latitude", "longitude", "neighborhood_id", "distance_m")
