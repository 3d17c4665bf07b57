"""Address reports over the house and street catalogs, checked against DuckDB."""

import pytest

from geocover.plans import addresses
from tests.conftest import tables_dir
from tests.oracle import assert_same

CASES = [
    (addresses.join_houses_streets, addresses.JOIN_HOUSES_STREETS_SQL),
    (addresses.prepare_addresses, addresses.PREPARE_ADDRESSES_SQL),
    (addresses.format_address, addresses.FORMAT_ADDRESS_SQL),
    (addresses.availability_flag, addresses.AVAILABILITY_FLAG_SQL),
    (addresses.full_street_name, addresses.FULL_STREET_NAME_SQL),
    (addresses.clean_sub_house, addresses.CLEAN_SUB_HOUSE_SQL),
    (addresses.strip_city_prefix, addresses.STRIP_CITY_PREFIX_SQL),
    (addresses.normalize_house, addresses.NORMALIZE_HOUSE_SQL),
    (addresses.address_collisions, addresses.ADDRESS_COLLISIONS_SQL),
    (addresses.orphan_houses, addresses.ORPHAN_HOUSES_SQL),
    (addresses.repeated_listings, addresses.REPEATED_LISTINGS_SQL),
    (addresses.relisted_streets, addresses.RELISTED_STREETS_SQL),
    (addresses.rewritten_houses, addresses.REWRITTEN_HOUSES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, plan, sql):
    assert_same(plan(spark, tables_dir(folder)), tables_dir(folder), sql)
