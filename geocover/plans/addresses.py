"""Reports over the provider's house and street catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocover.functions import numbers, text
from geocover.operators import addresses as ops
from geocover.sources.tables import read_table


def _houses(spark, tables):
    return read_table(spark, tables, "house_catalog")


def _streets(spark, tables):
    return read_table(spark, tables, "street_catalog")


def join_houses_streets(spark: SparkSession, tables: str) -> DataFrame:
    return ops.join_houses_streets(_houses(spark, tables), _streets(spark, tables))


def prepare_addresses(spark: SparkSession, tables: str) -> DataFrame:
    return ops.prepare_addresses(join_houses_streets(spark, tables)).select(*ops.ADDRESS_COLUMNS)


def formatted_addresses(spark: SparkSession, tables: str) -> DataFrame:
    return ops.with_full_address(prepare_addresses(spark, tables))


def format_address(spark: SparkSession, tables: str) -> DataFrame:
    return formatted_addresses(spark, tables).select("seq", "street_seq", "full_address")


def availability_flag(spark: SparkSession, tables: str) -> DataFrame:
    return _houses(spark, tables).select("seq", text.availability_flag(F.col("avail_status")).alias("is_available"))


def full_street_name(spark: SparkSession, tables: str) -> DataFrame:
    return _streets(spark, tables).select(
        "seq", text.full_street_name(F.col("street_type_full"), F.col("name")).alias("street_name"))


def clean_sub_house(spark: SparkSession, tables: str) -> DataFrame:
    return _houses(spark, tables).select("seq", text.clean_sub_house(F.col("building")).alias("sub_house"))


def strip_city_prefix(spark: SparkSession, tables: str) -> DataFrame:
    name = text.full_street_name(F.col("street_type_full"), F.col("name"))
    return _streets(spark, tables).select("seq", text.strip_city_prefix(name).alias("stripped"))


def normalize_house(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "partner_coverage").select(
        "seq", numbers.normalize_house(F.col("house")).alias("house_norm"))


def address_collisions(spark: SparkSession, tables: str) -> DataFrame:
    return ops.address_collisions(formatted_addresses(spark, tables))


def orphan_houses(spark: SparkSession, tables: str) -> DataFrame:
    return ops.orphan_houses(_houses(spark, tables), _streets(spark, tables))


def repeated_listings(spark: SparkSession, tables: str) -> DataFrame:
    return ops.repeated_listings(_houses(spark, tables))


def relisted_streets(spark: SparkSession, tables: str) -> DataFrame:
    return ops.relisted_streets(_houses(spark, tables), _streets(spark, tables))


def rewritten_houses(spark: SparkSession, tables: str) -> DataFrame:
    """House texts the export rewrites, in the provider's catalog and the partner's coverage file."""
    return ops.rewritten_houses([("provider", _houses(spark, tables)),
                                 ("partner", read_table(spark, tables, "partner_coverage"))])


# ---------------------------------------------------------------------------
# The same reports in DuckDB SQL.  RE2 has no Unicode \s, so white space is
# spelled out as ASCII space classes plus the Unicode separators.

WHITE = r"\s\pZ\x0B\x85"

JOIN_HOUSES_STREETS_SQL = """
SELECT h.seq, s.seq AS street_seq, h.street_id, h.house, h.building, h.avail_status, s.name, s.street_type_full
FROM house_catalog h LEFT JOIN street_catalog s ON h.street_id = s.street_id
"""

FULL_STREET_NAME_EXPR = "CASE WHEN s.street_type_full IS NULL THEN s.name ELSE s.street_type_full || ' ' || s.name END"
CLEAN_SUB_HOUSE_EXPR = f"CASE WHEN regexp_matches(h.building, '[^{WHITE}]') THEN h.building END"


def _strip_expr(value: str) -> str:
    cases = " ".join(f"WHEN starts_with({value}, '{p}') THEN substr({value}, {len(p) + 1})"
                     for p in text.CITY_SPELLINGS)
    return f"CASE {cases} ELSE {value} END"


PREPARE_ADDRESSES_SQL = f"""
SELECT h.seq, s.seq AS street_seq, h.street_id, {FULL_STREET_NAME_EXPR} AS street_name, h.house,
       {CLEAN_SUB_HOUSE_EXPR} AS sub_house, CAST(CASE WHEN h.avail_status = 1 THEN 1 ELSE 0 END AS INTEGER) AS is_available
FROM house_catalog h LEFT JOIN street_catalog s ON h.street_id = s.street_id
"""


def formatted_sql(prepared: str) -> str:
    """The prepared addresses (a table name or a query in brackets) with ``full_address``."""
    return f"""
SELECT *, '{text.CITY_PREFIX}' || {_strip_expr('street_name')} || ', ' || house || coalesce(sub_house, '') AS full_address
FROM {prepared}
"""


FORMATTED_SQL = formatted_sql(f"({PREPARE_ADDRESSES_SQL})")

FORMAT_ADDRESS_SQL = f"SELECT seq, street_seq, full_address FROM ({FORMATTED_SQL})"

AVAILABILITY_FLAG_SQL = """
SELECT seq, CAST(CASE WHEN avail_status = 1 THEN 1 ELSE 0 END AS INTEGER) AS is_available FROM house_catalog
"""

FULL_STREET_NAME_SQL = f"SELECT s.seq, {FULL_STREET_NAME_EXPR} AS street_name FROM street_catalog s"

CLEAN_SUB_HOUSE_SQL = f"SELECT h.seq, {CLEAN_SUB_HOUSE_EXPR} AS sub_house FROM house_catalog h"

STRIP_CITY_PREFIX_SQL = f"""
SELECT seq, {_strip_expr('street_name')} AS stripped FROM ({FULL_STREET_NAME_SQL})
"""

NORMALIZE_HOUSE_SQL = f"""
WITH t AS (SELECT seq, house,
  regexp_extract(house, '^[{WHITE}]*({numbers.PLAIN_NUMBER})[{WHITE}]*$', 1) AS num FROM partner_coverage),
v AS (SELECT seq, house, CASE WHEN num <> '' THEN TRY_CAST(trunc(CAST(num AS DOUBLE)) AS BIGINT) END AS n FROM t)
SELECT seq, CASE WHEN house IS NULL OR house = '' THEN '' WHEN n IS NOT NULL THEN CAST(n AS VARCHAR) ELSE house END
  AS house_norm
FROM v
"""

REWRITTEN_HOUSES_SQL = f"""
WITH h AS (SELECT 'provider' AS source, house FROM house_catalog
           UNION ALL SELECT 'partner', house FROM partner_coverage),
c AS (SELECT source, house, count(*) AS listings FROM h WHERE house IS NOT NULL AND house <> ''
      GROUP BY source, house),
t AS (SELECT *, regexp_extract(house, '^[{WHITE}]*({numbers.PLAIN_NUMBER})[{WHITE}]*$', 1) AS num FROM c),
v AS (SELECT *, CAST(CASE WHEN num <> '' THEN TRY_CAST(trunc(CAST(num AS DOUBLE)) AS BIGINT) END AS VARCHAR)
        AS exported_house FROM t)
SELECT source, house, exported_house, listings FROM v WHERE exported_house IS NOT NULL AND exported_house <> house
"""

ADDRESS_COLLISIONS_SQL = f"""
WITH f AS (SELECT * FROM ({FORMATTED_SQL}) WHERE full_address IS NOT NULL),
c AS (SELECT full_address, street_id, house, sub_house, count(*) AS n FROM f
      GROUP BY full_address, street_id, house, sub_house)
SELECT full_address, count(*) AS variants, CAST(sum(n) AS BIGINT) AS listings FROM c
GROUP BY full_address HAVING count(*) >= 2
"""

ORPHAN_HOUSES_SQL = """
SELECT street_id, count(*) AS houses FROM house_catalog
WHERE street_id NOT IN (SELECT street_id FROM street_catalog) GROUP BY street_id
"""

REPEATED_LISTINGS_SQL = """
SELECT street_id, house, building, avail_status, count(*) AS listings, min(seq) AS first_seq FROM house_catalog
GROUP BY street_id, house, building, avail_status HAVING count(*) >= 2
"""

RELISTED_STREETS_SQL = """
WITH listed AS (SELECT street_id, count(*) AS listings, count(DISTINCT name) AS spellings FROM street_catalog
                GROUP BY street_id HAVING count(*) >= 2),
per_street AS (SELECT street_id, count(*) AS houses FROM house_catalog GROUP BY street_id)
SELECT l.street_id, l.listings, l.spellings, coalesce(p.houses, 0) AS houses,
       coalesce(p.houses, 0) * (l.listings - 1) AS extra_rows
FROM listed l LEFT JOIN per_street p ON l.street_id IS NOT DISTINCT FROM p.street_id
"""
