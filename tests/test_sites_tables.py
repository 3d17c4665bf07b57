"""Map reports over the points table, checked against DuckDB at two scales and on odd data."""

import pytest

from geocover.plans import sites
from tests.conftest import tables_dir
from tests.oracle import assert_same

CASES = [
    (sites.mappable_points, sites.MAPPABLE_POINTS_SQL),
    (sites.merge_sites, sites.MERGE_SITES_SQL),
    (sites.coverage_stats, sites.COVERAGE_STATS_SQL),
    (sites.filter_availability, sites.FILTER_AVAILABILITY_SQL),
    (sites.filter_provider_count, sites.FILTER_PROVIDER_COUNT_SQL),
    (sites.filter_provider, sites.FILTER_PROVIDER_SQL),
    (sites.filter_street, sites.FILTER_STREET_SQL),
    (sites.visible_sites, sites.VISIBLE_SITES_SQL),
    (sites.visible_count, sites.VISIBLE_COUNT_SQL),
    (sites.street_facet, sites.STREET_FACET_SQL),
    (sites.provider_facet, sites.PROVIDER_FACET_SQL),
    (sites.search_streets, sites.SEARCH_STREETS_SQL),
    (sites.classify_sites, sites.CLASSIFY_SITES_SQL),
    (sites.site_label, sites.SITE_LABEL_SQL),
    (sites.site_bounds, sites.SITE_BOUNDS_SQL),
    (sites.cluster_sites, sites.CLUSTER_SITES_SQL),
    (sites.street_coverage, sites.STREET_COVERAGE_SQL),
    (sites.provider_reach, sites.PROVIDER_REACH_SQL),
    (sites.map_load_summary, sites.MAP_LOAD_SUMMARY_SQL),
    (sites.nearest_available_site, sites.NEAREST_AVAILABLE_SITE_SQL),
    (sites.availability_conflicts, sites.AVAILABILITY_CONFLICTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, plan, sql):
    assert_same(plan(spark, tables_dir(folder)), tables_dir(folder), sql)
