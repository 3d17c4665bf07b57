"""From coverage files to the map. All rows are made up for the tests."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from geocover.plans import publish
from geocover.plans.publish import CoverageSource, publish_sources
from geocover.sources.files import open_table, write_counted, write_table_csv
from geocover.sources.tables import MissingInputError
from tests.conftest import tables_dir
from tests.oracle import assert_rows_equal, assert_same, duck_rows

ODD_TEXT = ["plain", " spaces ", '"quoted", with comma', "line\nbreak", "line\r\nbreak", "carriage\rreturn", "back\\slash", '\\"', "NA", "null", "None",
            "\ttab", " ", "Қазақ", "'", "#x", '"', ",", "\\"]


def lines(folder):
    return [json.loads(line) for path in glob.glob(f"{folder}/part-*") for line in open(path, encoding="utf-8")]


def test_csv_keeps_every_value(spark, workdir):
    rows = [(k, text, 43.238012 + k / 3e7) for k, text in enumerate(ODD_TEXT)]
    write_table_csv(spark.createDataFrame(rows, "seq int, name string, latitude double"), f"{workdir}/t.csv")
    table = open_table(spark, f"{workdir}/t.csv").withColumn("latitude", F.col("latitude").cast("double"))
    assert sorted((int(r.seq), r.name, r.latitude) for r in table.collect()) == rows


def test_publish_sources(spark, workdir, scans):
    columns = "seq int, street_id string, street_name string, house string, is_available string, latitude string, longitude string"
    first = [(2, "7", "NA", "1", "1", "43.25", "76.9"), (1, "7", " A", "2", "0", "43.25", "76.9"), (3, "x", "B", "3", "1", "43.3", "76.9"),
             (4, "7", "B", "4", "1", "43,2", None), (5, "7", "B", "4", "1", "43,2", "76"), (6, "7", "Z", "5", "1", "0", "76")]
    write_table_csv(spark.createDataFrame(first, columns), f"{workdir}/first.csv")
    second = spark.createDataFrame([(1, 43.25, 76.9, "b"), (2, 43.25, 76.9, None), (3, 50.0, 70.0, "b")],
                                   "seq bigint, latitude double, longitude double, provider string")
    assert write_counted(second, f"{workdir}/second.parquet") == 3
    os.mkdir(f"{workdir}/broken.parquet")
    with open(f"{workdir}/broken.parquet/part-0.parquet", "w") as file:
        file.write("not a table")
    sources = [CoverageSource(f"{workdir}/{name}", provider) for name, provider in
               [("gone.csv", "x"), ("first.csv", "a"), ("broken.parquet", "x"), ("second.parquet", "c"), ("notes.txt", "x")]]
    scans.clear()
    got = publish_sources(spark, sources, f"{workdir}/out")
    # Sources are read for the points and for the rejected rows, points only for the sites.
    assert sorted(scans) == ["first.csv", "first.csv", "points.json", "second.parquet", "second.parquet", "sites.parquet"]
    assert sorted((r.latitude, r.source_rank, r.seq, r.streetName, r.isAvailable, r.providers) for r in got.collect()) == [
        (43.25, 2, 1, " A", 0, ["a", "b", ""]), (50.0, 4, 3, "", 0, ["b"])]
    report = f"{workdir}/out/report"
    assert {r["source_rank"] for r in lines(f"{report}/unread_sources.json")} == {1, 3, 5}
    assert {(r["source_rank"], r["seq"], r["reason"]) for r in lines(f"{report}/rejected_points.json")} == {(2, 3, "street_id"), (2, 5, "coordinate")}
    assert {r["stage"]: r["row_count"] for r in lines(f"{report}/stage_counts.json")} == {"coverage": 9, "points": 6, "sites": 2}
    assert lines(f"{report}/coverage_stats.json") == [{"total": 2, "available": 0, "unavailable": 2, "multi": 1, "single": 1}]
    assert all(set(r) >= {"street_seq", "streetId", "house"} for r in lines(f"{workdir}/out/points.json"))


def test_publish_empty_sources(spark, workdir):
    empty = spark.createDataFrame([], "seq bigint, latitude string, longitude string")
    write_table_csv(empty, f"{workdir}/first.csv")
    assert write_counted(empty, f"{workdir}/second.parquet") == 0
    got = publish_sources(spark, [CoverageSource(f"{workdir}/{name}") for name in ("first.csv", "second.parquet")], f"{workdir}/out")
    assert got.collect() == lines(f"{workdir}/out/points.json") == lines(f"{workdir}/out/report/rejected_points.json") == []
    assert {r["stage"]: r["row_count"] for r in lines(f"{workdir}/out/report/stage_counts.json")} == {"coverage": 0, "points": 0, "sites": 0}


def test_no_readable_source(spark, workdir):
    with pytest.raises(MissingInputError, match="gone"):
        publish_sources(spark, [CoverageSource(f"{workdir}/gone.csv")], f"{workdir}/out")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_sites(spark, folder):
    assert_same(publish.publish_coverage_map(spark, tables_dir(folder)), tables_dir(folder), publish.PUBLISHED_SITES_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refreshed_map(spark, folder, outdir):
    got = publish.refresh_coverage_map(spark, tables_dir(folder), outdir)
    assert_same(got, tables_dir(folder), publish.REFRESHED_SITES_SQL)
    houses = spark.read.parquet(f"{outdir}/catalog/houses.parquet").count()
    written = spark.read.parquet(f"{outdir}/provider.parquet")
    assert written.count() == houses > written.where("latitude is not null").count() > 0
    wanted = [(r["request_key"],) for r in lines(f"{outdir}/requests.json")]
    assert len(wanted) > 0
    assert_rows_equal(wanted, duck_rows(tables_dir(folder), publish.REFRESH_REQUESTS_SQL))


def test_refresh_asks_for_unanswered_addresses(spark, workdir, outdir, scans):
    """Repeated and missing houses, a street without a name, and every outcome of a request; the collected houses are read once."""
    houses = ["1", "2", "3", "4", "5", "6", "6", "1", None]
    pages = [("streets?cityId=1", '[{"street_id": 1, "name": "A"}, {"street_id": 2, "name": null}]'),
             ("houses?cityId=1&streetId=1", json.dumps([{"house": h} for h in houses])), ("houses?cityId=1&streetId=2", '[{"house": "1"}]')]
    spark.createDataFrame([(key, 200, body, 1) for key, body in pages], "request_key string, status int, body string, fetched_at int").write.parquet(
        f"{workdir}/provider_pages.parquet")
    point = '{"result": {"items": [{"full_name": "a", "point": {"lat": 43.25, "lon": 76.9}}]}}'
    answers = [("1", 200, point), ("2", 200, "{}"), ("3", 429, None), ("4", 500, None), ("5", 200, '{"result": {"items": [{"full_name": "b"}]}}')]
    spark.createDataFrame([(f"Алматы г., A, {house}", 1, status, body, 1) for house, status, body in answers],
                          "request_key string, attempt int, status int, body string, requested_at int").write.parquet(f"{workdir}/geocode_responses.parquet")
    spark.createDataFrame([(1, "7", "B", "1", "1", 43.25, 76.9), (1, None, None, None, None, None, 76.9)],
                          "seq int, street_id string, street_name string, house string, is_available string, latitude double, longitude double").write.parquet(
        f"{workdir}/partner_coverage.parquet")
    scans.clear()
    got = publish.refresh_coverage_map(spark, workdir, outdir)
    assert scans.count("houses.parquet") == 1
    assert [(r.latitude, r.longitude, r.streetName, r.house, r.providers) for r in got.collect()] == [(43.25, 76.9, "A", "1", ["linkora", "telecom"])]
    assert sorted(r["request_key"] for r in lines(f"{outdir}/requests.json")) == ["Алматы г., A, 3", "Алматы г., A, 6"]
    written = spark.read.parquet(f"{outdir}/provider.parquet")
    assert sorted((r.seq, r.house, r.latitude) for r in written.where("street_id = 1").collect()) == [
        (k, h, 43.25 if h == "1" else None) for k, h in enumerate(houses, 1)]
    assert written.count() == len(houses) + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nearby_sites(spark, folder):
    assert_same(publish.merge_nearby_sites(spark, tables_dir(folder)), tables_dir(folder), publish.NEARBY_SITES_SQL)
