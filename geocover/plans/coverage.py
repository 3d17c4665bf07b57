"""Combining the provider's geocoded coverage with the partner's coverage file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocover.functions import numbers
from geocover.functions.geo import EARTH_RADIUS_M, coordinate_cell as cell
from geocover.operators import coverage as ops
from geocover.operators.nearby import pairs_within
from geocover.plans import addresses, geocoding
from geocover.session import stored
from geocover.sources.tables import read_table


def sources(spark: SparkSession, tables: str) -> list[DataFrame]:
    """The coverage sources in rank order: the geocoded provider table, then the partner's file."""
    return [geocoding.provider_coverage(spark, tables), read_table(spark, tables, "partner_coverage")]


def sources_have_rows(spark: SparkSession, tables: str) -> list[bool]:
    """Whether each source has rows, from one-row scans of stored tables.

    The provider's coverage keeps every house listing (both of its joins are
    left joins), so it has rows exactly when the house catalog has; testing
    the coverage plan itself would run the whole response resolution first.
    """
    return [not read_table(spark, tables, "house_catalog").isEmpty(),
            not read_table(spark, tables, "partner_coverage").isEmpty()]


def union_providers(spark: SparkSession, tables: str) -> DataFrame:
    return ops.union_providers([ops.tag_provider(s) for s in sources(spark, tables)])


def tag_provider(spark: SparkSession, tables: str) -> DataFrame:
    return ops.tag_provider(read_table(spark, tables, "partner_coverage")).select("seq", "provider")


def with_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    return ops.with_coordinates(union_providers(spark, tables)).select(
        "source_rank", "seq", "latitude", "longitude", "provider")


def coordinate_cell(spark: SparkSession, tables: str) -> DataFrame:
    return ops.with_coordinates(union_providers(spark, tables)).select(
        "source_rank", "seq", cell(F.col("latitude")).alias("cell_lat"), cell(F.col("longitude")).alias("cell_lon"))


def dedup_by_cell(spark: SparkSession, tables: str) -> DataFrame:
    return ops.dedup_by_cell(union_providers(spark, tables))


def combine_providers(spark: SparkSession, tables: str) -> DataFrame:
    return ops.combine_providers(sources(spark, tables), has_rows=sources_have_rows(spark, tables))


def to_points(spark: SparkSession, tables: str) -> DataFrame:
    return ops.to_points(combine_providers(spark, tables))


def rejected_points(spark: SparkSession, tables: str) -> DataFrame:
    return ops.rejected_points(read_table(spark, tables, "partner_coverage"))


def missed_duplicates(spark: SparkSession, tables: str, metres: float = 1.0) -> DataFrame:
    """Pairs of coverage rows at most ``metres`` apart that de-duplication kept, since a cell edge lies between them."""
    kept = dedup_by_cell(spark, tables).where((F.col("latitude") != 0) & (F.col("longitude") != 0))
    pairs = pairs_within(kept, metres, ["source_rank", "seq", "provider"])
    return pairs.select("a_latitude", "a_longitude", "b_latitude", "b_longitude", "a_source_rank", "a_seq", "a_provider",
                        "b_source_rank", "b_seq", "b_provider", "distance_m")


def provider_overlap(spark: SparkSession, tables: str) -> DataFrame:
    return ops.provider_overlap(union_providers(spark, tables))


def stage_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per stage of the combine job, as one small table.

    The sources are joined and parsed once, into a stored table that all counts read.
    """
    union = stored(ops.union_providers([ops.tag_provider(s) for s in sources(spark, tables)]))
    combined = ops.combine_union(union, sources_have_rows(spark, tables))
    rejected = ops.rejected_points(read_table(spark, tables, "partner_coverage"))
    counts = [union.agg(F.count_if(F.col("source_rank") == 1).alias("provider"), F.count_if(F.col("source_rank") == 2).alias("partner")),
              combined.agg(F.count(F.lit(1)).alias("combined"), F.count_if(ops.is_exportable()).alias("exported")),
              rejected.agg(F.count(F.lit(1)).alias("rejected"))]
    parts = [c.select(F.explode(F.create_map(*[x for name in c.columns for x in (F.lit(name), F.col(name))])).alias("stage", "row_count"))
             for c in counts]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------------------
# The same reports in DuckDB SQL.

WHITE = addresses.WHITE


def _num(x: str) -> str:
    """A plain decimal number in text ``x`` as DOUBLE, else null."""
    return (f"TRY_CAST(nullif(regexp_extract({x}, '^[{WHITE}]*({numbers.PLAIN_NUMBER})[{WHITE}]*$', 1), '') "
            f"AS DOUBLE)")


def _trunc(x: str, kind: str) -> str:
    return f"TRY_CAST(trunc({_num(x)}) AS {kind})"


def _missing(x: str) -> str:
    return f"({x} IS NULL OR {x} IN ('', 'None'))"


def _house(x: str) -> str:
    n = _trunc(x, "BIGINT")
    return f"CASE WHEN {x} IS NULL OR {x} = '' THEN '' WHEN {n} IS NOT NULL THEN CAST({n} AS VARCHAR) ELSE {x} END"


UNION_PROVIDERS_SQL = f"""
SELECT 1 AS source_rank, seq, CAST(street_id AS VARCHAR) AS street_id, street_name, house, sub_house,
       CAST(is_available AS VARCHAR) AS is_available, full_address, latitude, longitude, gis_full_name, provider
FROM ({geocoding.PROVIDER_COVERAGE_SQL})
UNION ALL
SELECT 2, seq, street_id, street_name, house, sub_house, is_available, full_address,
       {_num('latitude')}, {_num('longitude')}, gis_full_name, provider
FROM partner_coverage
"""

TAG_PROVIDER_SQL = "SELECT seq, provider FROM partner_coverage"

WITH_COORDINATES_SQL = f"""
SELECT source_rank, seq, latitude, longitude, provider FROM ({UNION_PROVIDERS_SQL})
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

COORDINATE_CELL_SQL = f"""
SELECT source_rank, seq, CAST(round_even(latitude * 100000, 0) AS BIGINT) AS cell_lat,
       CAST(round_even(longitude * 100000, 0) AS BIGINT) AS cell_lon
FROM ({UNION_PROVIDERS_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

DEDUP_BY_CELL_SQL = f"""
SELECT source_rank, seq, street_id, street_name, house, sub_house, is_available, full_address, latitude, longitude,
       gis_full_name, provider
FROM ({UNION_PROVIDERS_SQL})
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY CAST(round_even(latitude * 100000, 0) AS BIGINT), CAST(round_even(longitude * 100000, 0) AS BIGINT)
  ORDER BY provider NULLS LAST, source_rank, seq, street_id NULLS FIRST, street_name NULLS FIRST, house NULLS FIRST,
           sub_house NULLS FIRST, is_available NULLS FIRST, full_address NULLS FIRST, latitude, longitude,
           gis_full_name NULLS FIRST) = 1
"""

def great_circle_sql(a: str, b: str) -> str:
    """Metres between the points of table aliases ``a`` and ``b``."""
    half = (f"pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2) + cos(radians({a}.latitude)) * cos(radians({b}.latitude))"
            f" * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2)")
    return f"{2 * EARTH_RADIUS_M} * asin(least(1.0, sqrt({half})))"


ON_EARTH_SQL = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"

# One metre is less than 0.00001 degrees of latitude.
MISSED_DUPLICATES_SQL = f"""
WITH p AS (SELECT * FROM ({DEDUP_BY_CELL_SQL}) WHERE {ON_EARTH_SQL} AND latitude <> 0 AND longitude <> 0)
SELECT a.latitude AS a_latitude, a.longitude AS a_longitude, b.latitude AS b_latitude, b.longitude AS b_longitude,
       a.source_rank AS a_source_rank, a.seq AS a_seq, a.provider AS a_provider,
       b.source_rank AS b_source_rank, b.seq AS b_seq, b.provider AS b_provider, {great_circle_sql('a', 'b')} AS distance_m
FROM p a JOIN p b ON b.latitude BETWEEN a.latitude AND a.latitude + 0.00001 AND (a.latitude, a.longitude) < (b.latitude, b.longitude)
WHERE distance_m <= 1
"""

COMBINE_PROVIDERS_SQL = f"""
WITH u AS ({UNION_PROVIDERS_SQL}), k AS (SELECT count(DISTINCT source_rank) AS n FROM u)
SELECT * FROM ({DEDUP_BY_CELL_SQL}) WHERE (SELECT n FROM k) >= 2
UNION ALL
SELECT * FROM u WHERE (SELECT n FROM k) = 1
"""

POINT_FIELDS_SQL = f"""source_rank, seq, {_trunc('street_id', 'BIGINT')} AS streetId, coalesce(street_name, '') AS streetName,
       coalesce(sub_house, '') AS subHouse,
       CAST(CASE WHEN {_missing('is_available')} THEN 0 ELSE {_trunc('is_available', 'INTEGER')} END AS INTEGER)
         AS isAvailable,
       coalesce(full_address, '') AS fullAddress,
       CASE WHEN gis_full_name IS NULL OR gis_full_name = 'None' THEN '' ELSE gis_full_name END AS gisFullName,
       coalesce(provider, '') AS provider, {_house('house')} AS house, latitude, longitude"""

EXPORTABLE_SQL = f"""latitude IS NOT NULL AND longitude IS NOT NULL
  AND ({_missing('street_id')} OR {_trunc('street_id', 'BIGINT')} IS NOT NULL)
  AND ({_missing('is_available')} OR {_trunc('is_available', 'INTEGER')} IS NOT NULL)"""

TO_POINTS_SQL = f"SELECT {POINT_FIELDS_SQL} FROM ({COMBINE_PROVIDERS_SQL}) WHERE {EXPORTABLE_SQL}"

REJECTED_POINTS_SQL = f"""
SELECT seq, reason FROM (
  SELECT seq, CASE
    WHEN NOT {_missing('street_id')} AND {_trunc('street_id', 'BIGINT')} IS NULL THEN 'street_id'
    WHEN NOT {_missing('is_available')} AND {_trunc('is_available', 'INTEGER')} IS NULL THEN 'is_available'
    WHEN NOT {_missing('latitude')} AND NOT {_missing('longitude')}
      AND ({_num('latitude')} IS NULL OR {_num('longitude')} IS NULL) THEN 'coordinate' END AS reason
  FROM partner_coverage)
WHERE reason IS NOT NULL
"""

PROVIDER_OVERLAP_SQL = f"""
WITH l AS (SELECT * FROM ({UNION_PROVIDERS_SQL})
           WHERE latitude IS NOT NULL AND latitude <> 0 AND NOT isnan(latitude)
             AND longitude IS NOT NULL AND longitude <> 0 AND NOT isnan(longitude)),
s AS (SELECT latitude, longitude, array_to_string(list_sort(list_distinct(list(provider))), ',') AS provider_set,
             count(*) AS n FROM l GROUP BY latitude, longitude)
SELECT coalesce(provider_set, '') AS provider_set, count(*) AS sites, CAST(sum(n) AS BIGINT) AS rows
FROM s GROUP BY 1
"""

STAGE_COUNTS_SQL = f"""
SELECT 'provider' AS stage, count(*) AS row_count FROM ({geocoding.PROVIDER_COVERAGE_SQL})
UNION ALL SELECT 'partner', count(*) FROM partner_coverage
UNION ALL SELECT 'combined', count(*) FROM ({COMBINE_PROVIDERS_SQL})
UNION ALL SELECT 'exported', count(*) FROM ({TO_POINTS_SQL})
UNION ALL SELECT 'rejected', count(*) FROM ({REJECTED_POINTS_SQL})
"""


def fallback_hits(spark: SparkSession, tables: str) -> DataFrame:
    return ops.fallback_hits(union_providers(spark, tables))


FALLBACK_HITS_SQL = f"""
SELECT source_rank, provider, count(*) AS located,
       count(*) FILTER (WHERE latitude = {ops.CITY_CENTRE[0]} AND longitude = {ops.CITY_CENTRE[1]}) AS at_fallback,
       count(*) FILTER (WHERE latitude = {ops.CITY_CENTRE[0]} AND longitude = {ops.CITY_CENTRE[1]}) / count(*) AS share
FROM ({UNION_PROVIDERS_SQL}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY source_rank, provider
"""


def match_streets(spark: SparkSession, tables: str) -> DataFrame:
    """The partner's street ids with the provider's street that shares most building locations with each."""
    return ops.match_streets(union_providers(spark, tables))


MATCH_STREETS_SQL = f"""
WITH l AS (SELECT source_rank, latitude, longitude, {_trunc('street_id', 'BIGINT')} AS street FROM ({UNION_PROVIDERS_SQL})
           WHERE latitude <> 0 AND longitude <> 0),
single AS (SELECT source_rank, latitude, longitude, any_value(street) AS street FROM l WHERE street IS NOT NULL
           GROUP BY ALL HAVING count(DISTINCT street) = 1)
SELECT b.street AS partner_street_id, a.street AS street_id, count(*) AS locations
FROM single a JOIN single b USING (latitude, longitude) WHERE a.source_rank = 1 AND b.source_rank = 2
GROUP BY b.street, a.street QUALIFY row_number() OVER (PARTITION BY b.street ORDER BY count(*) DESC, a.street) = 1
"""
