"""Physical plans: no Python evaluation, no cartesian products, filters and columns pushed to the scan."""

import contextlib
import io

import pytest

from geocover.plans import addresses, coverage, geocoding, hierarchy, sites
from tests.conftest import tables_dir

PLANS = [addresses.prepare_addresses, addresses.address_collisions, addresses.orphan_houses,
         geocoding.resolve_attempts, geocoding.provider_coverage, geocoding.resume_geocoding,
         coverage.dedup_by_cell, coverage.to_points, coverage.provider_overlap, coverage.stage_counts,
         sites.merge_sites, sites.visible_count, sites.cluster_sites, sites.map_load_summary, sites.provider_reach,
         hierarchy.ingest_catalog_level, hierarchy.pending_children, hierarchy.unreachable_pages]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("plan", PLANS, ids=[p.__name__ for p in PLANS])
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, plan):
    text = _plan(plan(spark, tables_dir("sf0.01")))
    assert not [word for word in FORBIDDEN if word in text]


def test_scan_reads_only_needed_columns_and_pushes_filters(spark):
    # A request whose only attempt is beyond the retry limit still needs its row, so attempts are not filtered in the scan.
    assert "LessThanOrEqual(attempt" not in _plan(geocoding.resolve_attempts(spark, tables_dir("sf0.01")))
    stats = _plan(sites.coverage_stats(spark, tables_dir("sf0.01")))
    assert "IsNotNull(latitude)" in stats and "IsNotNull(longitude)" in stats.split("PushedFilters: ")[1].split("\n")[0]
    read = stats.split("ReadSchema: ")[1].split("\n")[0]
    assert "fullAddress" not in read and "isAvailable" in read


def test_merge_sites_reduces_before_the_shuffle(spark):
    text = _plan(sites.merge_sites(spark, tables_dir("sf0.01")))
    assert "partial_min" in text


def test_attempts_are_decided_in_one_shuffle_after_partial_aggregation(spark):
    text = _plan(geocoding.resolve_attempts(spark, tables_dir("sf0.01")))
    assert text.count("Exchange hashpartitioning") == 1
    assert "partial_min" in text


def test_global_numbering_sorts_by_range_and_broadcasts_offsets(spark):
    text = _plan(sites.street_facet(spark, tables_dir("sf0.01")))
    assert "BroadcastHashJoin" in text
    assert "row_number" not in text


@pytest.mark.parametrize("plan,partial", [(coverage.provider_overlap, "partial_collect_set"),
                                          (coverage.dedup_by_cell, "partial_min"),
                                          (addresses.address_collisions, "partial_count")])
def test_hot_keys_are_reduced_before_the_shuffle(spark, plan, partial):
    assert partial in _plan(plan(spark, tables_dir("sf0.01")))


def test_resume_reads_the_response_log_once(spark):
    text = _plan(geocoding.resume_geocoding(spark, tables_dir("sf0.01")))
    assert sum("geocode_responses.parquet" in line for line in text.splitlines() if "FileScan" in line) == 1


@pytest.mark.parametrize("plan", [sites.site_bounds, sites.provider_facet, sites.cluster_sites], ids=lambda p: p.__name__)
def test_points_are_not_merged_where_coordinates_or_providers_are_enough(spark, plan):
    assert "collect_list" not in _plan(plan(spark, tables_dir("sf0.01")))
