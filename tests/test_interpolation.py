"""Places estimated between located neighbours, and streets matched by shared places. All rows are made up for the tests."""

import pytest

from geocover.operators.coverage import CITY_CENTRE, match_streets
from geocover.operators.interpolation import estimate_missing_points


def test_estimate_missing_points(spark):
    rows = [  # key, street, house, latitude, longitude, expected latitude, source
        (1, 1, "10", 10.0, 20.0, 10.0, "geocoder"), (2, 1, "10А", 12.0, 20.0, 12.0, "geocoder"), (3, 1, "10/2", 12.0, 20.0, 12.0, "geocoder"),
        (4, 1, " 10", None, None, 11.0, "estimated"), (5, 1, "15", None, None, 13.5, "estimated"), (6, 1, "20", 16.0, 30.0, 16.0, "geocoder"),
        (7, 1, "12", *CITY_CENTRE, 12.0, "estimated"), (8, 1, "21", 0.0, 30.0, None, "none"), (9, 1, "9", 5.0, None, None, "none"),
        (10, 1, "А15", None, None, None, "none"), (11, 1, "0000000015", None, None, None, "none"), (12, 1, None, 1.0, 2.0, 1.0, "geocoder"),
        (13, 2, "15", None, None, None, "none"), (14, None, "15", None, None, None, "none"), (15, 1, "000015", None, None, 13.5, "estimated")]
    coverage = spark.createDataFrame([r[:5] for r in rows], "key int, street_id bigint, house string, latitude double, longitude double")
    got = {r.key: (r.latitude, r.point_source) for r in estimate_missing_points(coverage).collect()}
    assert got == {r[0]: (pytest.approx(r[5]) if r[5] is not None else None, r[6]) for r in rows}
    assert estimate_missing_points(coverage.limit(0)).count() == 0


def test_match_streets(spark):
    places = [  # provider streets and partner streets at one place
        (["7"], ["70"]), (["7", "7"], ["70.0", "70"]), (["8"], ["70"]), (["8"], ["70", "71"]), (["7", "8"], ["72"]), (["9"], ["73"]),
        (["8"], ["73"]), (["8"], ["junk", None]), ([], ["74"]), (["9"], [])]
    rows = [(rank, street, 40.0 + k, 70.0) for k, sides in enumerate(places) for rank, ids in enumerate(sides, 1) for street in ids]
    rows += [(1, "7", 0.0, 70.0), (2, "75", 0.0, 70.0), (1, "7", None, 70.0), (2, "75", None, 70.0)]
    coverage = spark.createDataFrame(rows, "source_rank int, street_id string, latitude double, longitude double")
    assert sorted(map(tuple, match_streets(coverage).collect())) == [(70, 7, 2), (73, 8, 1)]
