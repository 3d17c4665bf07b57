"""Catalog collection and snapshot reading on small hand-made responses and files."""

# Addresses, responses, bodies and files built here are made up for the tests, malformed ones on purpose.

import os

import pytest

from geocover.operators.catalog import catalog_changes
from geocover.sources import ingest
from geocover.sources.snapshots import latest_snapshot, newest_rows

RESPONSES = "request_key string, status int, body string"


def test_streets_then_houses_in_listing_order(spark):
    rows = [
        ("streets?cityId=7&page=1", 200, '[{"street_id": 3, "name": "C", "street_type_full": null}]'),
        ("streets?cityId=7&page=0", 200, '[{"street_id": 1, "name": "A", "street_type_full": "улица"}, null,'
                                         ' {"street_id": 2, "name": "B"}, {"street_id": 1, "name": "A2"}]'),
        ("streets?cityId=8", 200, '[{"street_id": 99, "name": "other city"}, {"street_id": 5, "name": "E"}]'),
        # The payload's street id is replaced by the requesting street's.
        ("houses?cityId=7&streetId=1", 200, '[{"street_id": 555, "house": "1", "building": " "}, null, {"house": "2"}]'),
        ("houses?streetId=2&page=1&cityId=7", 200, '[{"house": "20"}]'),
        ("houses?streetId=2&page=0", 200, '[{"house": "10", "avail_status": 1}]'),
        ("houses?cityId=7&streetId=3", 500, "<html>"),
        ("houses?cityId=7&streetId=4", 200, '[{"house": "orphan"}]'),
        ("houses?cityId=7&streetId=5", 200, '[{"house": "of another city"}]'),
        ("houses?cityId=8&streetId=99", 200, "[]"),
    ]
    responses = spark.createDataFrame(rows + rows[:1], RESPONSES)
    streets = ingest.ingest_streets(responses)
    assert [(r.seq, r.city_id, r.street_id, r.name) for r in streets.orderBy("seq").collect()] == [
        (1, 7, 1, "A"), (2, 7, 2, "B"), (3, 7, 1, "A2"), (4, 7, 3, "C"), (5, 8, 99, "other city"), (6, 8, 5, "E")]
    assert [r.street_id for r in ingest.ingest_streets(responses, 8).orderBy("seq").collect()] == [99, 5]
    houses = ingest.ingest_houses(streets, responses)
    assert [(r.seq, r.street_seq, r.street_id, r.house, r.building) for r in houses.orderBy("seq").collect()] == [
        (1, 1, 1, "1", " "), (2, 1, 1, "2", None), (3, 2, 2, "10", None), (4, 2, 2, "20", None), (5, 3, 1, "1", " "),
        (6, 3, 1, "2", None)]
    pending = {r.request_key for r in ingest.pending_house_requests(streets, responses).collect()}
    assert pending == {"houses?cityId=7&streetId=3", "houses?cityId=8&streetId=5"}


def test_newest_usable_response_counts(spark):
    rows = [("streets?cityId=1", 200, '[{"street_id": 1, "name": "old"}]', 1), ("streets?cityId=1", 200, '[{"street_id": 1, "name": "new"}]', 2),
            ("streets?cityId=1", 500, None, 3), ("streets?cityId=1", 200, '[{"street_id": 1,', 4)]
    responses = spark.createDataFrame(rows, RESPONSES + ", fetched_at int")
    assert [r.name for r in ingest.ingest_streets(responses).collect()] == ["new"]


def test_catalog_changes(spark):
    listing = "street_id bigint, house string, building string, avail_status int"
    old = spark.createDataFrame([(1, "1", None, 0), (1, "2", "А", 1), (1, "3", " ", 1), (1, "4", None, None), (1, "5", None, 2),
                                 (2, "1", None, 1), (3, "1", None, 1), (None, "1", None, 1)], listing)
    new = spark.createDataFrame([(1, "1", None, 0), (1, "1", "\t", 1), (1, "2", "А", 0), (1, "3", None, 1), (1, "3", None, 0),
                                 (1, "6", "Б", 1), (1, "6", "Б", 1), (1, None, None, None)], listing)
    # Street 2 has an empty list of houses now; the request for street 3 failed.
    fetched = spark.createDataFrame([(1,), (2,), (1,)], "street_id bigint")
    assert {tuple(r) for r in catalog_changes(old, new, fetched).collect()} == {
        (1, "1", None, "opened", 0, 1), (1, "2", "А", "closed", 1, 0), (1, "4", None, "removed", 0, None), (1, "5", None, "removed", 0, None),
        (1, "6", "Б", "added", None, 1), (1, None, None, "added", None, 0), (2, "1", None, "removed", 1, None)}


def test_latest_snapshot_compares_numbers(spark, tmp_path):
    for size in (9, 10, 900, 1000):
        lines = ["seq,name"] + [f"{i},n{i}" for i in range(min(size, 3))]
        (tmp_path / f"partial_results_{size}.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    (tmp_path / "notes.txt").write_text("not a snapshot", encoding="utf-8")
    got = latest_snapshot(spark, str(tmp_path), pattern="partial_results_*.csv")
    assert {r.snapshot for r in got.collect()} == {1000}
    assert got.count() == 3
    assert os.path.exists(tmp_path / "partial_results_900.csv")


def test_newest_rows_of_each_city(spark):
    rows = [(1, "part_900.csv"), (1, "part_1000.csv"), (1, "part_5000.csv.bak"), (1, "part_old.csv"), (1, "part_1000.csv"),
            (2, "part_9.csv"), (2, "part_10.csv"), (3, "part.csv"), (4, "part_99999999999999999999.csv"), (4, "part_1.csv"), (None, "part_1.csv"), (5, None)]
    got = newest_rows(spark.createDataFrame(rows, "city_id int, file_name string")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        (1, "part_1000.csv"), (1, "part_1000.csv"), (2, "part_10.csv"), (4, "part_99999999999999999999.csv"), (None, "part_1.csv")]))


def test_latest_snapshot_reads_only_the_newest_folder(spark, tmp_path):
    # An older snapshot carries a column the newest lacks; it must not be read at all.
    (tmp_path / "partial_results_99.csv").write_text("seq,name,old_only\n1,a,x\n", encoding="utf-8")
    spark.createDataFrame([(i, f"n{i}") for i in range(5)], "seq int, name string").repartition(3) \
        .write.option("header", "true").csv(str(tmp_path / "partial_results_100.csv"))
    got = latest_snapshot(spark, str(tmp_path), pattern="partial_results_*.csv")
    assert got.columns == ["snapshot", "seq", "name"]
    assert sorted((r.snapshot, int(r.seq)) for r in got.collect()) == [(100, i) for i in range(5)]
    (tmp_path / "empty").mkdir()
    (tmp_path / "empty" / "notes_x.txt").write_text("no snapshot here", encoding="utf-8")
    with pytest.raises(Exception):
        latest_snapshot(spark, str(tmp_path / "empty"), pattern="partial_results_*.csv")
