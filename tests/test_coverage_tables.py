"""Coverage combination reports, checked against DuckDB."""

import pytest

from geocover.plans import coverage
from tests.conftest import tables_dir
from tests.oracle import assert_same

CASES = [
    (coverage.fallback_hits, coverage.FALLBACK_HITS_SQL),
    (coverage.union_providers, coverage.UNION_PROVIDERS_SQL),
    (coverage.tag_provider, coverage.TAG_PROVIDER_SQL),
    (coverage.with_coordinates, coverage.WITH_COORDINATES_SQL),
    (coverage.coordinate_cell, coverage.COORDINATE_CELL_SQL),
    (coverage.dedup_by_cell, coverage.DEDUP_BY_CELL_SQL),
    (coverage.combine_providers, coverage.COMBINE_PROVIDERS_SQL),
    (coverage.missed_duplicates, coverage.MISSED_DUPLICATES_SQL),
    (coverage.match_streets, coverage.MATCH_STREETS_SQL),
    (coverage.to_points, coverage.TO_POINTS_SQL),
    (coverage.rejected_points, coverage.REJECTED_POINTS_SQL),
    (coverage.provider_overlap, coverage.PROVIDER_OVERLAP_SQL),
    (coverage.stage_counts, coverage.STAGE_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, plan, sql):
    assert_same(plan(spark, tables_dir(folder)), tables_dir(folder), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cheap_emptiness_flags_agree_with_the_sources(spark, folder):
    path = tables_dir(folder)
    assert coverage.sources_have_rows(spark, path) == [not s.isEmpty() for s in coverage.sources(spark, path)]


def test_provider_coverage_is_empty_with_an_empty_house_catalog(spark, tmp_path):
    # A copy of the tables whose house catalog has no rows: the provider's coverage must be empty too.
    src = tables_dir("odd")
    for name in ("street_catalog", "geocode_responses", "partner_coverage"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.read.parquet(f"{src}/house_catalog.parquet").limit(0).write.parquet(str(tmp_path / "house_catalog.parquet"))
    folder = str(tmp_path)
    assert coverage.sources_have_rows(spark, folder) == [False, True]
    assert [not s.isEmpty() for s in coverage.sources(spark, folder)] == [False, True]
    partner_only = coverage.combine_providers(spark, folder)
    assert partner_only.count() == spark.read.parquet(f"{src}/partner_coverage.parquet").count()
