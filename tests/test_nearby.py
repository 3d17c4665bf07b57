"""Distance joins against brute force over all pairs, with places at the poles and across longitude 180."""

import contextlib
import io

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from geocover.operators.nearby import nearest_places, pairs_within
from geocover.operators.sites import merge_nearby_sites

RADIUS = 6_371_000


def distances(a, b):
    a, b = np.radians(a)[:, None], np.radians(b)[None]
    half = np.sin((a[..., 0] - b[..., 0]) / 2) ** 2 + np.cos(a[..., 0]) * np.cos(b[..., 0]) * np.sin((a[..., 1] - b[..., 1]) / 2) ** 2
    return 2 * RADIUS * np.arcsin(np.minimum(1, np.sqrt(half)))


def places(rng, n):
    """A fifth each: anywhere, in one town, round the north pole, across longitude 180, and far south."""
    town = rng.normal((43.2, 76.9), 0.01, (n, 2))
    pole = np.c_[90 - np.abs(rng.normal(0, 0.001, n)), rng.uniform(-180, 180, n)]
    seam = np.c_[rng.normal(0, 1e-4, n), (rng.normal(180, 1e-4, n) + 180) % 360 - 180]
    anywhere, south = np.c_[rng.uniform(-90, 90, n), rng.uniform(-180, 180, n)], np.c_[rng.uniform(-90, -60, n), rng.uniform(-180, 180, n)]
    return np.choose(rng.integers(0, 5, n)[:, None], [anywhere, town, pole, seam, south])


def table(spark, rows):
    return spark.createDataFrame([tuple(map(float, r)) for r in rows], "latitude double, longitude double")


@pytest.mark.parametrize("seed, metres", [(1, 1.0), (2, 40.0), (3, 5000.0)])
def test_pairs_within(spark, seed, metres):
    rng = np.random.default_rng(seed)
    some = places(rng, 300)
    some = np.concatenate([some, some[:150] + rng.normal(0, metres / 150_000, (150, 2))])
    some = some[(np.abs(some[:, 0]) <= 90) & (np.abs(some[:, 1]) <= 180)]
    off = [(91.0, 0.0), (91.0, 1e-9), (0.0, 181.0), (float("nan"), 0.0)]
    named = table(spark, [*some, *off]).withColumn("name", F.concat_ws("/", "latitude", "longitude"))
    got = pairs_within(named, metres, ["name"]).collect()
    apart = distances(some, some)
    want = {tuple(sorted((tuple(some[i]), tuple(some[j])))) for i, j in zip(*np.nonzero(apart <= metres)) if i < j}
    assert {((r.a_latitude, r.a_longitude), (r.b_latitude, r.b_longitude)) for r in got} == want
    assert len(got) == len(want) > 20 and all(r.distance_m <= metres and r.a_name != r.b_name for r in got)


@pytest.mark.parametrize("seed, targets", [(1, 200), (2, 3), (3, 1)])
def test_nearest_places(spark, seed, targets):
    rng = np.random.default_rng(seed)
    asking, serving = places(rng, 250), places(rng, targets)
    got = nearest_places(table(spark, [*asking, asking[0], (95.0, 0.0)]), table(spark, [*serving, (-95.0, 0.0)])).collect()
    found = {(r.latitude, r.longitude): r for r in got}
    assert len(got) == len(found) == 250
    for place, row in zip(asking, distances(asking, serving)):
        r = found[tuple(place)]
        assert r.distance_m == pytest.approx(row.min(), rel=1e-6, abs=1e-6)
        assert distances(np.array([place]), np.array([(r.near_latitude, r.near_longitude)]))[0, 0] == pytest.approx(row.min(), rel=1e-6, abs=1e-6)


def test_nearest_places_without_targets(spark):
    got = nearest_places(table(spark, [(1, 2), (3, 4)]), table(spark, []))
    assert sorted(map(tuple, got.collect())) == [(1, 2, None, None, None), (3, 4, None, None, None)]
    assert nearest_places(table(spark, []), table(spark, [(1, 2)])).count() == 0


def test_pairs_of_cubes_are_not_shuffled(spark, monkeypatch):
    """Missing, odd and repeated places on both sides; no step of the search sends its pairs on to be gathered by asker."""
    plans, store = [], DataFrame.checkpoint

    def watched(df, *args, **options):
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            df.explain()
        plans.append(plan.getvalue())
        return store(df, *args, **options)

    monkeypatch.setattr(DataFrame, "checkpoint", watched)
    odd = [(None, 77.0), (43.0, None), (float("nan"), 77.0), (43.0, 181.0)]
    schema = "latitude double, longitude double"
    asking = spark.createDataFrame([*odd, (43.0, 77.0), (43.0, 77.0), (-43.0, -103.0)], schema)
    serving = spark.createDataFrame([*odd, (43.0, 78.0), (43.0, 78.0), (43.0, 76.0), (43.0, 77.0)], schema)
    got = {(r.latitude, r.longitude): (r.distance_m, r.near_latitude, r.near_longitude) for r in nearest_places(asking, serving).collect()}
    far = distances(np.array([(-43.0, -103.0)]), np.array([(43.0, 76.0)]))[0, 0]
    assert got == {(43.0, 77.0): (0.0, 43.0, 77.0), (-43.0, -103.0): (pytest.approx(far), 43.0, 76.0)}
    assert plans and not [plan for plan in plans if "hashpartitioning(asker#" in plan]


def test_many_places_in_one_spot(spark):
    """A town's crowded corner is searched through its cubes, not by comparing all its places."""
    crowd = spark.range(60_000).select((43 + F.col("id") % 250 * 1e-6).alias("latitude"), (77 + F.floor(F.col("id") / 250) * 1e-6).alias("longitude"))
    far = [(43.0, 77.5), (43.5, 77.0)]
    got = {(r.latitude, r.longitude): r.distance_m for r in nearest_places(table(spark, far), crowd).collect()}
    least = distances(np.array(far), np.array(crowd.collect(), float)).min(axis=1)
    assert [got[p] for p in far] == pytest.approx(least.tolist(), rel=1e-9)


def test_merge_nearby_sites(spark):
    """Long chains, lone sites and places off the earth; the groups are found again by flood fill."""
    rng = np.random.default_rng(5)
    step = 0.9 / 111_195
    chains = [np.c_[43 + k / 100 + np.arange(n) * step, np.full(n, 77.0)] for k, n in enumerate([150, 40, 2, 1])]
    spots = np.concatenate([*chains, rng.normal((10.0, 179.9), 2e-5, (80, 2))])
    order = rng.permutation(len(spots))
    rows = [(float(a), float(b), int(k), int(k % 2), f"address {k}", [f"p{k % 5}", "" if k % 7 else "p0"]) for (a, b), k in zip(spots, order)]
    schema = "latitude double, longitude double, seq bigint, isAvailable int, fullAddress string, providers array<string>"
    got = merge_nearby_sites(spark.createDataFrame([*rows, (91.0, 0.0, -1, 1, "off", ["x"])], schema)).collect()
    near, left, want = distances(spots, spots) <= 1, set(range(len(spots))), []
    while left:
        group, edge = set(), {min(left)}
        while edge:
            group |= edge
            edge = {int(j) for i in edge for j in np.nonzero(near[i])[0]} - group
        left -= group
        head = min((rows[i] for i in group), key=lambda r: r[2])
        want.append((*head[:2], *head[3:5], sorted({p for i in group for p in rows[i][5]}), len(group)))
    assert sorted(map(tuple, got)) == sorted(want)
    assert {150, 40, 2, 1} <= {r.sites for r in got}
