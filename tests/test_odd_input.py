"""Odd but valid input: line breaks, large numbers, unusual JSON and sessions without a checkpoint folder."""

import pytest
from pyspark.sql import functions as F

from geocover.functions.json_bodies import is_json
from geocover.functions.numbers import normalize_house
from geocover.operators import geocoding, ordering
from geocover.operators.hierarchy import ingest_catalog_level
from geocover.sources.files import read_table_csv, write_table_csv


def test_numbering_many_rows(spark):
    rows = spark.range(300_000).repartition(7).select(F.hash("id").cast("bigint").alias("h"), "id")
    numbered = ordering.number_in_order(rows, F.struct("h", "id"), "pos")
    assert numbered.agg(F.count("*"), F.min("pos"), F.max("pos"), F.countDistinct("pos")).first()[:] == (300_000, 1, 300_000, 300_000)
    assert dict(numbered.dtypes)["pos"] == "bigint"


def test_numbering_without_a_folder_fails(spark, monkeypatch):
    monkeypatch.setattr("geocover.session.checkpoint_root", lambda session: None)
    with pytest.raises(RuntimeError, match="checkpoint"):
        ordering.number_in_order(spark.range(10), "id")


def test_one_odd_array_element_keeps_the_others(spark):
    page = spark.createDataFrame([("regions?page=1", "region", None, 200, '[{"id":3,"name":"C"},7,null]')],
                                 "request_key string, level string, parent_id bigint, status int, body string")
    assert sorted((r.pos, r.original_id, r.name) for r in ingest_catalog_level(page).collect()) == [(0, 3, "C"), (1, None, None), (2, None, None)]
    body = '{"result":{"items":[{"full_name":"A","point":{"lat":1.5,"lon":2.5}},7]}}'
    found = geocoding.with_geocode(spark.createDataFrame([(body,)], "body string"), "body").select("g.*").first()
    assert found[:] == (True, "A", 1.5, 2.5)


def test_trailing_garbage_is_not_json(spark):
    bodies = ['{"a":1}', '{"a":1}]', '{"a":1}] xyz', "[1,2]", "", '{"a":1},{"b":2}] junk', "1,2],[3", "1,2", "[]", " 7 ", "]", "1,", None]
    rows = spark.createDataFrame([(b,) for b in bodies], "b string").select(is_json(F.col("b"))).collect()
    assert [r[0] for r in rows] == [True, False, False, True, False, False, False, False, True, True, False, False, False]


def test_request_with_late_attempts_only_stays(spark):
    log = spark.createDataFrame([("k", 5, 200, "{}")], "request_key string, attempt int, status int, body string").withColumn(
        "requested_at", F.current_timestamp())
    assert [(r.request_key, r.outcome, r.delay_s) for r in geocoding.resolve_attempts(log).collect()] == [("k", "retry", 0.5)]


def test_large_integers_stay_exact(spark):
    cases = {"9007199254740993": "9007199254740993", "9223372036854775807": "9223372036854775807",
             "9223372036854775808": "9223372036854775808", "12.7": "12", "1e3": "1000", "007": "7"}
    rows = spark.createDataFrame([(k,) for k in cases], "h string").select("h", normalize_house(F.col("h"))).collect()
    assert {r[0]: r[1] for r in rows} == cases


def test_line_break_survives_csv(spark, outdir):
    write_table_csv(spark.createDataFrame([("a\nb", "1")], "name string, n string"), outdir)
    assert [r[:] for r in read_table_csv(spark, outdir, ["name", "n"]).collect()] == [("a\nb", "1")]
