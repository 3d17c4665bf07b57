"""Properties that hold on the test tables whatever the exact answer: results do not depend on how the
input is partitioned, ids are dense and parents come first, counts add up, and two ways of computing
hierarchy paths agree."""

import pytest
from pyspark.sql import functions as F

from geocover.operators import coverage as cov_ops
from geocover.operators import geocoding as geo_ops
from geocover.operators import hierarchy as hier_ops
from geocover.operators import sites as site_ops
from geocover.plans import addresses, coverage, geocoding, hierarchy, sites
from geocover.sources.tables import read_table
from tests.conftest import tables_dir
from tests.oracle import assert_rows_equal, spark_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_results_do_not_depend_on_input_partitioning(spark, folder):
    path = tables_dir(folder)
    cases = [(site_ops.merge_sites, read_table(spark, path, "map_points")),
             (geo_ops.resolve_attempts, read_table(spark, path, "geocode_responses")),
             (cov_ops.dedup_by_cell, coverage.union_providers(spark, path))]
    for build, source in cases:
        want = spark_rows(build(source))
        assert_rows_equal(spark_rows(build(source.repartition(13))), want)
        assert_rows_equal(spark_rows(build(source.coalesce(1))), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_location_ids_are_dense_and_parents_come_first(spark, folder):
    locations = hierarchy.build_locations(spark, tables_dir(folder))
    n, low, high, distinct, late_parents = locations.agg(
        F.count(F.lit(1)), F.min("id"), F.max("id"), F.count_distinct("id"),
        F.count_if(F.col("parent_id") >= F.col("id"))).first()
    assert n > 0
    assert (low, high, distinct, late_parents) == (1, n, n, 0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_site_statistics_add_up(spark, folder):
    stats = sites.coverage_stats(spark, tables_dir(folder)).first()
    assert stats.multi + stats.single == stats.total
    assert stats.available + stats.unavailable <= stats.total
    counts = {(r.available, r.unavailable, r.multi, r.single): r.visible
              for r in sites.visible_count(spark, tables_dir(folder)).collect()}
    assert counts[(True, True, True, True)] == stats.total
    assert counts[(True, True, True, False)] == stats.multi


@pytest.mark.parametrize("folder", FOLDERS)
def test_coverage_keeps_one_row_per_address(spark, folder):
    path = tables_dir(folder)
    assert geocoding.provider_coverage(spark, path).count() == addresses.formatted_addresses(spark, path).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_resolved_paths_agree_with_the_level_walk(spark, folder):
    path = tables_dir(folder)
    walked = hierarchy.locations(spark, path).select(
        "id", (F.size("name_path") - 1).alias("depth"), hier_ops.ancestor_path(F.col("name_path"), " > ").alias("path"))
    resolved = hierarchy.resolve_paths(spark, path).select("id", "depth", "path")
    assert_rows_equal(spark_rows(resolved), spark_rows(walked))
