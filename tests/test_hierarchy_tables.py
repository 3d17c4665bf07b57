"""Location hierarchy reports over catalog pages, checked against DuckDB."""

import pytest

from geocover.plans import hierarchy
from tests.conftest import tables_dir
from tests.oracle import assert_same

CASES = [
    (hierarchy.ingest_catalog_level, hierarchy.INGEST_CATALOG_LEVEL_SQL),
    (hierarchy.named_streets, hierarchy.NAMED_STREETS_SQL),
    (hierarchy.expand_hierarchy, hierarchy.EXPAND_HIERARCHY_SQL),
    (hierarchy.assign_location_ids, hierarchy.ASSIGN_LOCATION_IDS_SQL),
    (hierarchy.build_locations, hierarchy.BUILD_LOCATIONS_SQL),
    (hierarchy.ancestor_path, hierarchy.ANCESTOR_PATH_SQL),
    (hierarchy.geocode_locations, hierarchy.GEOCODE_LOCATIONS_SQL),
    (hierarchy.located_hierarchy, hierarchy.LOCATED_HIERARCHY_SQL),
    (hierarchy.resolve_paths, hierarchy.RESOLVE_PATHS_SQL),
    (hierarchy.hierarchy_listing, hierarchy.HIERARCHY_LISTING_SQL),
    (hierarchy.tree_listing, hierarchy.TREE_LISTING_SQL),
    (hierarchy.children_by_parent, hierarchy.CHILDREN_BY_PARENT_SQL),
    (hierarchy.pending_children, hierarchy.PENDING_CHILDREN_SQL),
    (hierarchy.hierarchy_completeness, hierarchy.HIERARCHY_COMPLETENESS_SQL),
    (hierarchy.unreachable_pages, hierarchy.UNREACHABLE_PAGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, plan, sql):
    assert_same(plan(spark, tables_dir(folder)), tables_dir(folder), sql)
