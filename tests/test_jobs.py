"""Whole jobs: results equal the reports they are built from, and written files read back intact."""

import csv
import glob
import json
import os

import pytest

from geocover.plans import coverage, geocoding, hierarchy, jobs
from geocover.sources.files import read_table_csv
from geocover.sources.tables import MissingInputError
from tests.conftest import tables_dir
from tests.oracle import assert_rows_equal, assert_same, spark_rows


def _json_lines(folder):
    rows = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as fh:
            rows += [json.loads(line) for line in fh if line.strip()]
    return rows


def test_provider_coverage_job(spark, outdir):
    folder = tables_dir("sf0.01")
    got = jobs.geocode_provider_coverage(spark, folder, outdir)
    assert_rows_equal(spark_rows(got), spark_rows(geocoding.provider_coverage(spark, folder)))
    counts = {r["stage"]: r["row_count"] for r in _json_lines(os.path.join(outdir, "report", "stage_counts.json"))}
    assert counts["prepared"] == counts["written"] == got.count()
    yield_row = _json_lines(os.path.join(outdir, "report", "geocode_yield.json"))[0]
    assert yield_row["rows"] == got.count()
    exported = read_table_csv(spark, os.path.join(outdir, "coverage.csv"), ["seq", "full_address"])
    assert exported.count() == got.count()


def test_provider_coverage_job_fails_without_catalog(spark, outdir, tmp_path):
    with pytest.raises(MissingInputError):
        jobs.geocode_provider_coverage(spark, str(tmp_path), outdir)


def test_collected_catalog_is_written_in_order(spark, outdir):
    jobs.collect_provider_catalog(spark, tables_dir("sf0.01"), outdir)
    for name in ("streets", "houses"):
        seqs = []
        for path in sorted(glob.glob(os.path.join(outdir, f"{name}.csv", "part-*"))):
            with open(path, encoding="utf-8", newline="") as fh:
                seqs += [int(row["seq"]) for row in csv.DictReader(fh)]
        assert seqs == list(range(1, spark.read.parquet(os.path.join(outdir, f"{name}.parquet")).count() + 1))
        assert len(seqs) > 0


def test_combine_job(spark, outdir):
    folder = tables_dir("sf0.01")
    got = jobs.combine_coverage_export(spark, folder, outdir)
    assert_rows_equal(spark_rows(got), spark_rows(coverage.to_points(spark, folder)))
    points = _json_lines(os.path.join(outdir, "points.json"))
    assert len(points) == got.count()
    # Every field is written, nulls included, and Cyrillic text is not escaped.
    assert all(set(p) == {"streetId", "streetName", "subHouse", "isAvailable", "fullAddress", "gisFullName",
                          "provider", "house", "latitude", "longitude"} for p in points)
    raw = open(glob.glob(os.path.join(outdir, "points.json", "part-*"))[0], encoding="utf-8").read()
    assert "\\u04" not in raw
    counts = {r["stage"]: r["row_count"] for r in _json_lines(os.path.join(outdir, "report", "stage_counts.json"))}
    assert counts["provider"] == geocoding.provider_coverage(spark, folder).count()
    assert counts["exported"] == got.count()
    assert counts == {r.stage: r.row_count for r in coverage.stage_counts(spark, folder).collect()}


def test_tree_job_keeps_indentation(spark, outdir):
    folder = tables_dir("sf0.01")
    got = jobs.export_location_tree(spark, folder, outdir)
    assert_rows_equal(spark_rows(got), spark_rows(hierarchy.tree_listing(spark, folder)))
    lines = []
    for path in sorted(glob.glob(os.path.join(outdir, "tree.csv", "part-*"))):
        with open(path, encoding="utf-8") as fh:
            lines += fh.read().splitlines()[1:]
    assert any(",  " in line for line in lines)


def test_hierarchy_job(spark, outdir):
    folder = tables_dir("sf0.01")
    got = jobs.build_location_hierarchy(spark, folder, outdir)
    assert_rows_equal(spark_rows(got), spark_rows(hierarchy.located_hierarchy(spark, folder)))
    assert len(_json_lines(os.path.join(outdir, "locations.json"))) == got.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_completed_coverage(spark, folder, outdir):
    got = jobs.estimate_missing_points(spark, tables_dir(folder), outdir)
    assert_same(got, tables_dir(folder), geocoding.ESTIMATED_POINTS_SQL)
    counts = {r["point_source"]: r["row_count"] for r in _json_lines(os.path.join(outdir, "report", "point_sources.json"))}
    assert set(counts) == {"geocoder", "estimated", "none"} and sum(counts.values()) == got.count()
