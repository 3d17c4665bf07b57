"""Distance joins on the earth's surface: all pairs within a distance, and each place's nearest other one.

Both deal places out to cubes of a grid through the earth's centre, so that longitude 180 and the poles need no
special care, and compare only what lies in neighbouring cubes.  No join compares all places with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocover.functions.geo import EARTH_RADIUS_M, great_circle_m, on_earth, sphere_xyz
from geocover.session import stored

AXES = ("x", "y", "z")
# Rounding of coordinates in space stays far below this many metres.
SLACK_M = 1e-3
# The search for the nearest place halves the cube round the earth this many times, in these steps.  The last
# cubes have edges of 12 m.
DEPTHS = (4, 7, 10, 12, 14, 16, 18, 20)


def _cube(*axes: Column) -> Column:
    return F.struct(*[a.cast("int").alias(name) for a, name in zip(axes, AXES)])


def pairs_within(places: DataFrame, metres: float, columns: list[str]) -> DataFrame:
    """Unordered pairs of places at most ``metres`` apart: ``a_`` and ``b_`` columns and ``distance_m``.

    ``places`` has one row per exact (latitude, longitude); rows off the range of latitudes and longitudes take
    no part.  ``a`` has the smaller latitude, or on a tie the smaller longitude.  ``columns`` are carried along.
    Each place is compared in its own cube only with places that reach into it.  The join reads the places twice,
    so they are stored in the checkpoint folder first.
    """
    edge, reach = 4 * metres, metres + SLACK_M
    kept = ["latitude", "longitude", *columns]
    known = stored(places.where(on_earth(F.col("latitude"), F.col("longitude"))).select(*kept))
    xyz = sphere_xyz(F.col("latitude"), F.col("longitude"))
    home = known.select(*[F.col(c).alias(f"a_{c}") for c in kept], _cube(*[F.floor(v / edge) for v in xyz]).alias("cube"))
    near = known.select(*[F.col(c).alias(f"b_{c}") for c in kept],
                        *[F.sequence(F.floor((v - reach) / edge), F.floor((v + reach) / edge)).alias(f"_{a}") for v, a in zip(xyz, AXES)])
    for axis in AXES:
        near = near.withColumn(f"_{axis}", F.explode(f"_{axis}"))
    near = near.withColumn("cube", _cube(*[F.col(f"_{a}") for a in AXES])).drop(*[f"_{a}" for a in AXES])
    distance = great_circle_m(F.col("a_latitude"), F.col("a_longitude"), F.col("b_latitude"), F.col("b_longitude"))
    first = F.struct("a_latitude", "a_longitude") < F.struct("b_latitude", "b_longitude")
    return home.join(near, "cube").where(first).withColumn("distance_m", distance).where(F.col("distance_m") <= metres).drop("cube")


# A cube of the search as one whole number: so many bits for its position along each axis.
_AXIS_BITS = DEPTHS[-1]


def _packed(axes: list[Column]) -> Column:
    x, y, z = (a.cast("bigint") for a in axes)
    return F.shiftleft(x, 2 * _AXIS_BITS) + F.shiftleft(y, _AXIS_BITS) + z


def _unpacked(cube: Column) -> list[Column]:
    return [F.shiftright(cube, k * _AXIS_BITS).bitwiseAND(F.lit((1 << _AXIS_BITS) - 1)) for k in (2, 1, 0)]


def _at_depth(cube: Column, depth: int) -> Column:
    """The larger cube, ``depth`` halvings deep, that a cube of the last depth lies in."""
    return _packed([F.shiftright(a, DEPTHS[-1] - depth) for a in _unpacked(cube)])


def _cube_pairs(askers: DataFrame, targets: DataFrame) -> DataFrame:
    """(asker, target): for each cube of askers, the cubes of targets that may hold the nearest of any of its places.

    The search goes down from the whole earth.  Between two cubes i cubes apart along an axis, places are at least
    i - 1 and at most i + 1 edges apart there.  So a target cube goes when its least distance exceeds the greatest
    distance to another one.  What stays is a few dozen cubes, however many places they hold.

    Most pairs of a step go again at once.  So the task that has a larger cube of askers makes its pairs twice, first
    for each asker's least greatest distance, then for what stays within it, and neither sorts them nor sends them on.
    """
    apart = [F.abs(a - b) for a, b in zip(_unpacked(F.col("asker")), _unpacked(F.col("target")))]
    inner, outer = ([F.greatest(d - 1, F.lit(0)) for d in apart], [d + 1 for d in apart])
    least, most = (sum((d * d for d in side), F.lit(0)) for side in (inner, outer))
    pairs = None
    for last, depth in zip((0, *DEPTHS), DEPTHS):
        inside, found = [side.select(_at_depth(F.col("cube"), last).alias(f"{name}_in"), _at_depth(F.col("cube"), depth).alias(name)).distinct()
                         for side, name in ((askers, "asker"), (targets, "target"))]
        # The first step starts from one pair, the whole earth and itself.
        found = found.withColumnRenamed("target_in", "asker_in") if pairs is None else pairs.join(found, "target_in").select("asker_in", "target")
        nearest = found.join(inside, "asker_in").groupBy("asker_in", "asker").agg(F.min(most).alias("nearest"))
        kept = found.join(nearest, "asker_in").where(least <= F.col("nearest"))
        pairs = kept.select(F.col("asker").alias("asker_in"), F.col("target").alias("target_in")).checkpoint()
    return pairs.select(F.col("asker_in").alias("asker"), F.col("target_in").alias("target"))


def nearest_places(askers: DataFrame, targets: DataFrame) -> DataFrame:
    """Each asker's latitude and longitude, with ``distance_m``, ``near_latitude`` and ``near_longitude``.

    The nearest target counts however far away it is.  Of equally near ones, the smallest latitude, then the
    smallest longitude wins.  Askers and targets off the range of latitudes and longitudes take no part; repeated
    places count once.  Without any target, the three columns are null.  Steps are stored in the checkpoint folder.
    """
    edge = 2 * EARTH_RADIUS_M * (1 + 1e-9) / (1 << DEPTHS[-1])

    def placed(places: DataFrame) -> DataFrame:
        known = places.select("latitude", "longitude").where(on_earth(F.col("latitude"), F.col("longitude"))).distinct()
        xyz = sphere_xyz(F.col("latitude"), F.col("longitude"))
        return stored(known.withColumn("cube", _packed([F.floor((v + EARTH_RADIUS_M) / edge) for v in xyz])))

    askers, targets = placed(askers), placed(targets)
    others = targets.select(F.col("latitude").alias("near_latitude"), F.col("longitude").alias("near_longitude"), F.col("cube").alias("target"))
    distance = great_circle_m(F.col("latitude"), F.col("longitude"), F.col("near_latitude"), F.col("near_longitude"))
    found = (_cube_pairs(askers, targets).join(askers, F.col("asker") == F.col("cube")).join(others, "target")
             .groupBy("latitude", "longitude")
             .agg(F.min(F.struct(distance.alias("distance_m"), "near_latitude", "near_longitude")).alias("found")))
    return askers.drop("cube").join(found, ["latitude", "longitude"], "left").select("latitude", "longitude", "found.*")
