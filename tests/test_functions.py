"""Column functions on small hand-made rows, including odd values, against plain Python."""

# Addresses, responses, bodies and files built here are made up for the tests, malformed ones on purpose.

from urllib.parse import quote

import numpy as np
import pytest
from pyspark.sql import functions as F

from geocover.functions import geo, json_bodies, numbers, text


def _one_column(spark, values, kind="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")


def _apply(spark, values, fn, kind="string"):
    df = _one_column(spark, values, kind)
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_normalize_house(spark):
    values = ["12", "12.7", "007", "1e3", "12А", "12/1", "12d", "inf", " 12 ", "", None, "-0.5", "1e400",
              "12.", ".5", "+3", "12 А", " 12 ", "99999999999999999999"]
    want = ["12", "12", "7", "1000", "12А", "12/1", "12d", "inf", "12", "", "", "0", "1e400",
            "12", "0", "3", "12 А", "12", "99999999999999999999"]
    assert _apply(spark, values, numbers.normalize_house) == want


def test_plain_number_rejects_spark_only_forms(spark):
    values = ["1.5", "1,5", "12d", "12F", "Infinity", "NaN", "0x10", "1_0", " -2e2 ", "None", ""]
    want = [1.5, None, None, None, None, None, None, None, -200.0, None, None]
    assert _apply(spark, values, numbers.plain_number) == want


def test_clean_sub_house_keeps_untrimmed_text(spark):
    values = [None, "", " ", "\t", " ", " А", "корпус 3", "2 "]
    assert _apply(spark, values, text.clean_sub_house) == [None, None, None, None, None, " А", "корпус 3", "2 "]


def test_full_street_name(spark):
    df = spark.createDataFrame([("улица", "Абая"), (None, "Абая"), ("улица", None), ("улица", ""), (None, None)],
                               "t string, n string")
    got = [r[0] for r in df.select(text.full_street_name(F.col("t"), F.col("n"))).collect()]
    assert got == ["улица Абая", "Абая", None, "улица ", None]


def test_strip_city_prefix_removes_one_leading_spelling(spark):
    values = ["Алматы г., улица Абая", "Алматы г, улица Абая", "г.Алматы, улица Абая",
              "улица Алматы г., Абая", "алматы г., улица", "Алматы г., Алматы г., x", None]
    want = ["улица Абая", "улица Абая", "улица Абая", "улица Алматы г., Абая", "алматы г., улица",
            "Алматы г., x", None]
    assert _apply(spark, values, text.strip_city_prefix) == want


def test_format_address_puts_sub_house_right_after_house(spark):
    df = spark.createDataFrame([("улица Абая", "10", "2"), ("улица Абая", "102", None), (None, "1", None),
                                ("г.Алматы, улица Абая", "5", " А")], "s string, h string, b string")
    got = [r[0] for r in df.select(text.format_address(F.col("s"), F.col("h"), F.col("b"))).collect()]
    assert got == ["Алматы г., улица Абая, 102", "Алматы г., улица Абая, 102", None, "Алматы г., улица Абая, 5 А"]


def test_percent_encode_matches_path_quoting(spark):
    # Path quoting keeps letters, digits, '-._~' and '/'.
    values = ["Алматы г., улица Абая, 10/2", "a b+c*d~e_f.g-h", "100% ок?&=#", "ǅ😀", ""]
    assert _apply(spark, values, text.percent_encode) == [quote(v, safe="/") for v in values]


def test_coordinate_cell_rounds_half_to_even(spark):
    values = [40.000705, 43.238012, 76.945533, -0.000005, 0.000015, 0.000025, 76.000005, 12.345675]
    want = [int(np.rint(v * 1e5)) for v in values]
    assert _apply(spark, values, geo.coordinate_cell, "double") == want


def test_strict_json_validity(spark):
    values = ['{"a":1}', ' [1] ', '{"a":1} xyz', '', '   ', 'not json', '[1,2', '"s"', '12', 'null', '1,2']
    want = [True, True, False, False, False, False, False, True, True, True, False]
    assert _apply(spark, values, json_bodies.is_json) == want


def test_first_nested_item_shapes(spark):
    bodies = [
        '{"result":{"items":[{"full_name":"A","point":{"lat":1.5,"lon":2.5}},{"full_name":"B"}]}}',
        '{"result":{"items":[{"full_name":"A"}]}}',
        '{"result":{"items":[]}}',
        '{"items":[{"full_name":"A","point":{"lat":1,"lon":2}}]}',
        '{"meta":{"code":400,"error":{"message":"x"}}}',
        '{"result":{"items":[{"point":{"lat":1,"lon":2}}]}}',
        '{"result":{"items":[{"full_name":"\\u0410","point":{"lat":1,"lon":2}}]}}',
        '{"result":{"items":[{"full_name":"A"',
    ]
    df = _one_column(spark, bodies)
    from geocover.operators.geocoding import with_geocode
    got = [tuple(r.g) for r in with_geocode(df, "v").orderBy("i").collect()]
    assert got == [(True, "A", 1.5, 2.5), (True, "A", None, None), (False, None, None, None),
                   (False, None, None, None), (False, None, None, None), (True, "", 1.0, 2.0),
                   (True, "А", 1.0, 2.0), (False, None, None, None)]


def test_join_path_is_null_when_a_name_is_null(spark):
    df = spark.createDataFrame([(["a", "b"],), (["a", None],), (["a", ""],)], "p array<string>")
    got = [r[0] for r in df.select(text.join_path(F.col("p"), " > ")).collect()]
    assert got == ["a > b", None, "a > "]


@pytest.mark.parametrize("lat,lon", [(43.238012, 76.945533), (0.0, 0.0), (-33.9, 151.2)])
def test_mercator_matches_formula(spark, lat, lon):
    import math
    df = spark.createDataFrame([(lat, lon)], "lat double, lon double")
    x, y = df.select(geo.mercator_x(F.col("lon"), F.lit(10)), geo.mercator_y(F.col("lat"), F.lit(10))).first()
    size = 256 * 2 ** 10
    r = math.radians(lat)
    assert x == pytest.approx((lon + 180) / 360 * size)
    assert y == pytest.approx((1 - math.log(math.tan(r) + 1 / math.cos(r)) / math.pi) / 2 * size)
