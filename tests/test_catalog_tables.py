"""The collected provider catalog and its changes, checked against DuckDB."""

import os

import pytest

from geocover.plans import catalog, jobs
from tests.conftest import tables_dir
from tests.oracle import assert_rows_equal, assert_same, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collected_catalog(spark, folder, outdir):
    houses = jobs.collect_provider_catalog(spark, tables_dir(folder), outdir)
    assert houses.count() > 0
    assert_same(houses, tables_dir(folder), catalog.PROVIDER_HOUSES_SQL)
    streets = spark.read.parquet(os.path.join(outdir, "streets.parquet"))
    assert_rows_equal(spark_rows(streets), duck_rows(tables_dir(folder), catalog.PROVIDER_STREETS_SQL))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_changes(spark, folder):
    assert_same(catalog.catalog_changes(spark, tables_dir(folder)), tables_dir(folder), catalog.CATALOG_CHANGES_SQL)
