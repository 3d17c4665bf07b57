"""Sinks and readers: text survives a round trip; missing inputs are reported."""

# Addresses, responses, bodies and files built here are made up for the tests, malformed ones on purpose.

import glob
import json
import os

import pytest

from geocover.sources.files import read_points_json, read_table_csv, write_table_csv, write_table_json
from geocover.sources.tables import MissingInputError


def test_csv_round_trip_keeps_quotes_spaces_and_cyrillic(spark, outdir):
    rows = [(1, '  улица "Абая"', "a,b"), (2, "Тест ", None), (3, "", "NA")]
    df = spark.createDataFrame(rows, "id int, name string, note string")
    path = write_table_csv(df, os.path.join(outdir, "t.csv"), order_by="id")
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(os.path.join(path, "part-*"))))
    assert '"  улица ""Абая"""' in text
    back = read_table_csv(spark, path, ["id", "name", "note"])
    got = sorted(back.collect(), key=lambda r: int(r.id))
    assert [(r.name, r.note) for r in got] == [('  улица "Абая"', "a,b"), ("Тест ", None), (None, None)]


def test_csv_reader_missing_inputs(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_table_csv(spark, str(tmp_path / "absent.csv"), ["a"])
    assert read_table_csv(spark, str(tmp_path / "absent.csv"), ["a"], required=False).count() == 0
    (tmp_path / "t.csv").write_text("a,b\n1,2\n", encoding="utf-8")
    with pytest.raises(MissingInputError):
        read_table_csv(spark, str(tmp_path / "t.csv"), ["a", "c"])


def test_json_records_keep_nulls_and_unicode(spark, outdir):
    df = spark.createDataFrame([(1, None, "Алматы")], "streetId long, house string, streetName string")
    path = write_table_json(df, os.path.join(outdir, "p.json"))
    raw = "".join(open(p, encoding="utf-8").read() for p in glob.glob(os.path.join(path, "part-*")))
    assert "Алматы" in raw
    assert json.loads(raw.strip()) == {"streetId": 1, "house": None, "streetName": "Алматы"}
    back = read_points_json(spark, path, "streetId BIGINT, house STRING, streetName STRING")
    assert tuple(back.first()) == (1, None, "Алматы")


def test_points_from_an_array_file(spark, tmp_path):
    (tmp_path / "pts.json").write_text('[{"streetId": 1, "latitude": 43.2}, {"streetId": null, "latitude": 0}]',
                                       encoding="utf-8")
    (tmp_path / "empty.json").write_text("[]", encoding="utf-8")
    got = read_points_json(spark, str(tmp_path / "pts.json"), "streetId BIGINT, latitude DOUBLE", array_file=True)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, 43.2), (None, 0.0)], key=str)
    assert read_points_json(spark, str(tmp_path / "empty.json"), "streetId BIGINT", array_file=True).count() == 0
