"""Map reports over the points file the map loads (``map_points``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocover.operators import sites as ops
from geocover.operators.nearby import nearest_places
from geocover.plans.coverage import ON_EARTH_SQL, great_circle_sql
from geocover.session import stored
from geocover.sources.tables import read_table

# Parameters of the shown reports.
SHOWN_PROVIDER = "altynet"
SHOWN_STREET = "микрорайон Жулдызтау"
SEARCH_TEXT = "ская"
VISIBLE_FILTERS = ops.MapFilters(available=True, unavailable=False, multi=True, single=True,
                                 provider="telecom", street=None)


def load_sites(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """Merged sites; with ``columns``, only those point columns (and ``seq``) are carried and read."""
    return ops.merge_sites(read_table(spark, tables, "map_points"), columns or None)


def mappable_points(spark: SparkSession, tables: str) -> DataFrame:
    return ops.mappable_points(read_table(spark, tables, "map_points")).select(
        "seq", "latitude", "longitude", "provider")


def merge_sites(spark: SparkSession, tables: str) -> DataFrame:
    return load_sites(spark, tables).select(*ops.SITE_COLUMNS)


def coverage_stats(spark: SparkSession, tables: str) -> DataFrame:
    return ops.coverage_stats(load_sites(spark, tables, "isAvailable"))


def filter_availability(spark: SparkSession, tables: str, available: bool = False,
                        unavailable: bool = True) -> DataFrame:
    return ops.filter_availability(load_sites(spark, tables, "isAvailable"), available, unavailable).select(
        "latitude", "longitude", "isAvailable")


def filter_provider_count(spark: SparkSession, tables: str, multi: bool = True, single: bool = False) -> DataFrame:
    return ops.filter_provider_count(load_sites(spark, tables, "isAvailable"), multi, single).select(
        "latitude", "longitude", F.size("providers").cast("int").alias("provider_count"))


def filter_provider(spark: SparkSession, tables: str, provider: str | None = SHOWN_PROVIDER) -> DataFrame:
    return ops.filter_provider(load_sites(spark, tables, "isAvailable"), provider).select("latitude", "longitude", "providers")


def filter_street(spark: SparkSession, tables: str, street: str | None = SHOWN_STREET) -> DataFrame:
    return ops.filter_street(load_sites(spark, tables, "streetName"), street).select("latitude", "longitude", "streetName")


def visible_sites(spark: SparkSession, tables: str, filters: ops.MapFilters = VISIBLE_FILTERS) -> DataFrame:
    return ops.visible_sites(load_sites(spark, tables, "streetName", "isAvailable"), filters).select(
        "latitude", "longitude", "seq", "streetName", "isAvailable", "providers")


def availability_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    return ops.availability_conflicts(
        read_table(spark, tables, "map_points").select("seq", "isAvailable", "latitude", "longitude"))


def visible_count(spark: SparkSession, tables: str) -> DataFrame:
    return ops.visible_count(load_sites(spark, tables, "isAvailable"))


def street_facet(spark: SparkSession, tables: str) -> DataFrame:
    return ops.street_facet(load_sites(spark, tables, "streetName")).select("streetName", "pos")


def provider_facet(spark: SparkSession, tables: str) -> DataFrame:
    return ops.provider_facet(ops.mappable_points(read_table(spark, tables, "map_points"))).select("provider", "pos")


def search_streets(spark: SparkSession, tables: str, text: str | None = SEARCH_TEXT) -> DataFrame:
    return ops.search_streets(ops.street_facet(load_sites(spark, tables, "streetName")), text).select("streetName", "pos")


def classify_sites(spark: SparkSession, tables: str) -> DataFrame:
    return ops.classify_sites(load_sites(spark, tables, "isAvailable"))


def site_label(spark: SparkSession, tables: str) -> DataFrame:
    return ops.site_label(load_sites(spark, tables))


def site_bounds(spark: SparkSession, tables: str) -> DataFrame:
    return ops.site_bounds(ops.mappable_points(read_table(spark, tables, "map_points")))


def cluster_sites(spark: SparkSession, tables: str) -> DataFrame:
    return ops.cluster_sites(
        ops.mappable_points(read_table(spark, tables, "map_points")).select("latitude", "longitude").distinct())


def street_coverage(spark: SparkSession, tables: str) -> DataFrame:
    return ops.street_coverage(load_sites(spark, tables, "streetName", "isAvailable"))


def provider_reach(spark: SparkSession, tables: str) -> DataFrame:
    return ops.provider_reach(load_sites(spark, tables, "isAvailable"))


def map_load_summary(spark: SparkSession, tables: str) -> DataFrame:
    return ops.map_load_summary(load_sites(spark, tables, "streetName", "isAvailable"),
                                ops.mappable_points(read_table(spark, tables, "map_points")))


def nearest_available_site(spark: SparkSession, tables: str) -> DataFrame:
    """For each site without service, the nearest one that has it: where the network could be extended."""
    merged = stored(load_sites(spark, tables, "isAvailable"))
    has_service = F.col("isAvailable").eqNullSafe(1)
    return nearest_places(merged.where(~has_service), merged.where(has_service))


# ---------------------------------------------------------------------------
# The same reports in DuckDB SQL over the table ``map_points``.

MAPPABLE_POINTS_SQL = """
SELECT seq, latitude, longitude, provider FROM map_points
WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND latitude <> 0
  AND longitude IS NOT NULL AND NOT isnan(longitude) AND longitude <> 0
"""

MERGE_SITES_SQL = f"""
WITH pts AS (SELECT * FROM map_points
  WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND latitude <> 0
    AND longitude IS NOT NULL AND NOT isnan(longitude) AND longitude <> 0),
firsts AS (SELECT latitude, longitude, provider, min(seq) AS first_seq FROM pts GROUP BY latitude, longitude, provider),
provs AS (SELECT latitude, longitude, list(provider ORDER BY first_seq) AS providers
          FROM firsts GROUP BY latitude, longitude),
heads AS (SELECT * FROM pts QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY seq) = 1)
SELECT h.latitude, h.longitude, h.seq, h.streetId, h.streetName, h.subHouse, h.isAvailable, h.fullAddress,
       h.gisFullName, h.provider, h.house, p.providers
FROM heads h JOIN provs p ON h.latitude = p.latitude AND h.longitude = p.longitude
"""

COVERAGE_STATS_SQL = f"""
WITH sites AS ({MERGE_SITES_SQL})
SELECT count(*) AS total,
       count(*) FILTER (WHERE isAvailable = 1) AS available,
       count(*) FILTER (WHERE isAvailable = 0) AS unavailable,
       count(*) FILTER (WHERE len(providers) > 1) AS multi,
       count(*) FILTER (WHERE len(providers) = 1) AS single
FROM sites
"""

FILTER_AVAILABILITY_SQL = f"""
WITH sites AS ({MERGE_SITES_SQL})
SELECT latitude, longitude, isAvailable FROM sites WHERE isAvailable IS DISTINCT FROM 1
"""

FILTER_PROVIDER_COUNT_SQL = f"""
WITH sites AS ({MERGE_SITES_SQL})
SELECT latitude, longitude, CAST(len(providers) AS INTEGER) AS provider_count FROM sites WHERE len(providers) > 1
"""

FILTER_PROVIDER_SQL = f"""
WITH sites AS ({MERGE_SITES_SQL})
SELECT latitude, longitude, providers FROM sites WHERE list_contains(providers, '{SHOWN_PROVIDER}')
"""

FILTER_STREET_SQL = f"""
WITH sites AS ({MERGE_SITES_SQL})
SELECT latitude, longitude, streetName FROM sites WHERE streetName = '{SHOWN_STREET}'
"""

VISIBLE_SITES_SQL = f"""
WITH sites AS ({MERGE_SITES_SQL})
SELECT latitude, longitude, seq, streetName, isAvailable, providers FROM sites
WHERE isAvailable = 1 AND len(providers) >= 1 AND list_contains(providers, 'telecom')
"""

VISIBLE_COUNT_SQL = f"""
WITH sites AS ({MERGE_SITES_SQL}),
toggles AS (SELECT a.v AS available, u.v AS unavailable, m.v AS multi, s.v AS single
  FROM (VALUES (true), (false)) a(v), (VALUES (true), (false)) u(v),
       (VALUES (true), (false)) m(v), (VALUES (true), (false)) s(v))
SELECT t.available, t.unavailable, t.multi, t.single,
  (SELECT count(*) FROM sites x
   WHERE ((t.available AND x.isAvailable IS NOT DISTINCT FROM 1)
          OR (t.unavailable AND x.isAvailable IS DISTINCT FROM 1))
     AND ((t.multi AND len(x.providers) > 1) OR (t.single AND len(x.providers) = 1))) AS visible
FROM toggles t
"""

STREET_FACET_SQL = f"""
WITH sites AS ({MERGE_SITES_SQL})
SELECT streetName, CAST(row_number() OVER (ORDER BY streetName COLLATE "binary" NULLS FIRST) AS INTEGER) AS pos
FROM (SELECT DISTINCT streetName FROM sites)
"""

PROVIDER_FACET_SQL = f"""
WITH sites AS ({MERGE_SITES_SQL})
SELECT provider, CAST(row_number() OVER (ORDER BY provider COLLATE "binary" NULLS FIRST) AS INTEGER) AS pos
FROM (SELECT DISTINCT unnest(providers) AS provider FROM sites)
"""

SEARCH_STREETS_SQL = f"""
WITH facet AS ({STREET_FACET_SQL})
SELECT streetName, pos FROM facet WHERE contains(lower(streetName), lower('{SEARCH_TEXT}'))
"""

CLASSIFY_SITES_SQL = f"""
WITH sites AS ({MERGE_SITES_SQL}),
k AS (SELECT latitude, longitude, len(providers) > 1 AS multi, isAvailable IS NOT DISTINCT FROM 1 AS avail FROM sites)
SELECT latitude, longitude,
  CASE WHEN multi AND avail THEN 'multi_available' WHEN multi THEN 'multi_unavailable'
       WHEN avail THEN 'single_available' ELSE 'single_unavailable' END AS class,
  CASE WHEN multi AND avail THEN '#8e24aa' WHEN multi THEN '#6a1b9a'
       WHEN avail THEN '#43a047' ELSE '#e53935' END AS colour,
  CAST(CASE WHEN multi THEN 10 ELSE 8 END AS INTEGER) AS radius,
  CASE WHEN avail THEN 'Available' ELSE 'Unavailable' END AS availability,
  CASE WHEN multi THEN 'Both Providers' ELSE 'Single Provider' END AS provider_count
FROM k
"""

SITE_LABEL_SQL = f"""
WITH sites AS ({MERGE_SITES_SQL})
SELECT latitude, longitude,
  streetName || ', ' || house || CASE WHEN regexp_matches(subHouse, '\\S') THEN ' ' || subHouse ELSE '' END AS title,
  array_to_string(providers, ', ') AS providers_text,
  printf('%.6f, %.6f', latitude, longitude) AS coords,
  fullAddress AS address,
  nullif(gisFullName, '') AS gis_name
FROM sites
"""

SITE_BOUNDS_SQL = f"""
WITH sites AS ({MERGE_SITES_SQL})
SELECT min(latitude) AS min_lat, max(latitude) AS max_lat, min(longitude) AS min_lon, max(longitude) AS max_lon
FROM sites HAVING count(*) > 0
"""

CLUSTER_SITES_SQL = f"""
WITH sites AS ({MERGE_SITES_SQL}),
z AS (SELECT CAST(range AS INTEGER) AS zoom FROM range(0, 16)),
px AS (SELECT z.zoom, s.latitude, s.longitude,
         CAST(floor((s.longitude + 180) / 360 * (256 * pow(2, z.zoom)) / 50) AS BIGINT) AS cell_x,
         CAST(floor((1 - ln(tan(radians(s.latitude)) + 1 / cos(radians(s.latitude))) / pi()) / 2
                    * (256 * pow(2, z.zoom)) / 50) AS BIGINT) AS cell_y
       FROM sites s, z)
SELECT zoom, cell_x, cell_y, count(*) AS sites, avg(latitude) AS centre_lat, avg(longitude) AS centre_lon,
       min(latitude) AS min_lat, max(latitude) AS max_lat, min(longitude) AS min_lon, max(longitude) AS max_lon
FROM px GROUP BY zoom, cell_x, cell_y
"""

STREET_COVERAGE_SQL = f"""
WITH sites AS ({MERGE_SITES_SQL})
SELECT streetName, count(*) AS sites, count(*) FILTER (WHERE isAvailable = 1) AS available,
       count(*) FILTER (WHERE len(providers) > 1) AS multi
FROM sites GROUP BY streetName
"""

PROVIDER_REACH_SQL = f"""
WITH sites AS ({MERGE_SITES_SQL}),
e AS (SELECT unnest(providers) AS provider, isAvailable, len(providers) > 1 AS shared FROM sites)
SELECT provider, count(*) AS sites, count(*) FILTER (WHERE isAvailable = 1) AS available,
       count(*) FILTER (WHERE shared) AS shared
FROM e GROUP BY provider
"""

MAP_LOAD_SUMMARY_SQL = f"""
WITH sites AS ({MERGE_SITES_SQL})
SELECT count(*) AS total,
       count(*) FILTER (WHERE isAvailable = 1) AS available,
       count(*) FILTER (WHERE isAvailable = 0) AS unavailable,
       count(*) FILTER (WHERE len(providers) > 1) AS multi,
       count(*) FILTER (WHERE len(providers) = 1) AS single,
       count(*) FILTER (WHERE len(providers) >= 1) AS visible,
       (SELECT count(*) FROM (SELECT DISTINCT streetName FROM sites)) AS streets,
       (SELECT count(*) FROM (SELECT DISTINCT unnest(providers) FROM sites)) AS providers,
       min(latitude) AS min_lat, max(latitude) AS max_lat, min(longitude) AS min_lon, max(longitude) AS max_lon
FROM sites
"""

AVAILABILITY_CONFLICTS_SQL = """
WITH pts AS (SELECT * FROM map_points
  WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND latitude <> 0
    AND longitude IS NOT NULL AND NOT isnan(longitude) AND longitude <> 0),
g AS (SELECT latitude, longitude, count(*) AS points,
             count(*) FILTER (WHERE isAvailable IS NOT DISTINCT FROM 1) AS available_points,
             list(isAvailable ORDER BY seq)[1] AS shown_available
      FROM pts GROUP BY latitude, longitude)
SELECT latitude, longitude, points, available_points, points - available_points AS unavailable_points,
       shown_available
FROM g WHERE available_points > 0 AND available_points < points
"""


# Every pair is compared here, so this suits small tables only.
NEAREST_AVAILABLE_SITE_SQL = f"""
WITH sites AS (SELECT latitude, longitude, isAvailable FROM ({MERGE_SITES_SQL}) WHERE {ON_EARTH_SQL}),
asking AS (SELECT * FROM sites WHERE isAvailable IS DISTINCT FROM 1),
serving AS (SELECT * FROM sites WHERE isAvailable = 1)
SELECT a.latitude, a.longitude, min({great_circle_sql('a', 'b')}) AS distance_m,
       arg_min(b.latitude, ({great_circle_sql('a', 'b')}, b.latitude, b.longitude)) AS near_latitude,
       arg_min(b.longitude, ({great_circle_sql('a', 'b')}, b.latitude, b.longitude)) AS near_longitude
FROM asking a LEFT JOIN serving b ON true GROUP BY a.latitude, a.longitude
"""
