"""Geocoding reports over stored responses, checked against DuckDB."""

import pytest

from geocover.plans import geocoding, jobs
from tests.conftest import tables_dir
from tests.oracle import assert_same

CASES = [
    (geocoding.street_geocode_yield, geocoding.STREET_GEOCODE_YIELD_SQL),
    (geocoding.resolve_attempts, geocoding.RESOLVE_ATTEMPTS_SQL),
    (geocoding.extract_geocode, geocoding.EXTRACT_GEOCODE_SQL),
    (geocoding.extract_point, geocoding.EXTRACT_POINT_SQL),
    (geocoding.geocode_lookup, geocoding.GEOCODE_LOOKUP_SQL),
    (geocoding.provider_coverage, geocoding.PROVIDER_COVERAGE_SQL),
    (geocoding.geocode_addresses, geocoding.GEOCODE_ADDRESSES_SQL),
    (geocoding.pending_addresses, geocoding.PENDING_ADDRESSES_SQL),
    (geocoding.geocode_request, geocoding.GEOCODE_REQUEST_SQL),
    (geocoding.resume_geocoding, geocoding.RESUME_GEOCODING_SQL),
    (geocoding.geocode_yield, geocoding.GEOCODE_YIELD_SQL),
    (geocoding.geocode_outcomes, geocoding.GEOCODE_OUTCOMES_SQL),
    (geocoding.latest_snapshot, geocoding.LATEST_SNAPSHOT_SQL),
    (jobs.finish_from_snapshot, geocoding.FINISH_FROM_SNAPSHOT_SQL),
    (geocoding.throttle_by_hour, geocoding.THROTTLE_BY_HOUR_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, plan, sql):
    assert_same(plan(spark, tables_dir(folder)), tables_dir(folder), sql)
