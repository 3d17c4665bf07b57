"""From the providers' coverage files to the map: points, sites and a report on what was left out."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocover.operators import addresses as address_ops
from geocover.operators import coverage as ops
from geocover.operators import geocoding as geo_ops
from geocover.operators import sites as site_ops
from geocover.plans import addresses, catalog, coverage, geocoding, jobs
from geocover.plans.coverage import EXPORTABLE_SQL, ON_EARTH_SQL, POINT_FIELDS_SQL, UNION_PROVIDERS_SQL, great_circle_sql
from geocover.session import scratch_path, stored
from geocover.sources.files import POINT_SCHEMA, counted, open_table, read_points_json, write_counted, write_table_csv, write_table_json
from geocover.sources.tables import MissingInputError, read_table, table_path

log = logging.getLogger(__name__)

# What tells the order of a source's rows: the listing, then the street row it was joined with.
ROW_ORDER = ("seq", "street_seq")
POINT_ORDER = ("source_rank", *ROW_ORDER)
ORDERED_POINT_SCHEMA = f"source_rank INT, seq BIGINT, street_seq BIGINT, {POINT_SCHEMA}"
SITE_COLUMNS = ("latitude", "longitude", "source_rank", "seq", "streetId", "streetName", "house", "subHouse", "isAvailable",
                "fullAddress", "gisFullName", "providers")


@dataclass(frozen=True)
class CoverageSource:
    """One provider's coverage table (``*.csv`` or ``*.parquet``).

    ``provider`` is the name for all its rows if the table has no ``provider`` column.
    """

    path: str
    provider: str = ops.DEFAULT_PROVIDER


def open_sources(spark: SparkSession, sources: list[CoverageSource]) -> tuple[list[tuple[int, DataFrame]], list[tuple]]:
    """(rank, table) of each source that can be opened, and (rank, path, problem) of the others."""
    opened, unread = [], []
    for rank, source in enumerate(sources, 1):
        try:
            table = open_table(spark, source.path, ("seq", "latitude", "longitude"))
            opened.append((rank, ops.tag_provider(table, source.provider)))
        except MissingInputError as problem:
            log.warning("coverage source %d is left out: %s", rank, problem)
            unread.append((rank, source.path, str(problem)))
    return opened, unread


def _rejected(opened: list[tuple[int, DataFrame]]) -> DataFrame:
    """(source_rank, seq, reason) of the rows that make no point, for all sources."""
    out = None
    for rank, table in opened:
        text = [(F.col(c) if c in table.columns else F.lit(None)).cast("string").alias(c)
                for c in ("street_id", "is_available", "latitude", "longitude")]
        rows = ops.rejected_points(table.select(F.col("seq").cast("bigint"), *text)).select(F.lit(rank).alias("source_rank"), "*")
        out = rows if out is None else out.unionByName(rows)
    return out


def publish_sources(spark: SparkSession, sources: list[CoverageSource], out_dir: str) -> DataFrame:
    """Turn coverage tables into map points, export them, and merge the exported points into sites.

    A source's rank is its place in the list.  Points are not de-duplicated by cell, so a site lists every provider
    that covers it, and the point first in rank and row order heads it.  A source that cannot be opened is left
    out and reported; one that breaks later stops the job, since half a source would look like a change.

    Writes ``points.json`` (one record per line, nulls included), ``sites.parquet``, and under ``report``
    ``unread_sources``, ``rejected_points``, ``stage_counts`` and ``coverage_stats``.  Returns the sites.
    """
    opened, unread = open_sources(spark, sources)
    write_table_json(spark.createDataFrame(unread, "source_rank int, path string, problem string"), f"{out_dir}/report/unread_sources.json")
    if not opened:
        raise MissingInputError("none of the coverage sources can be read: " + "; ".join(problem for *_, problem in unread))
    typed = [ops.typed_coverage(table, rank, ROW_ORDER) for rank, table in opened]
    coverage = typed[0]
    for other in typed[1:]:
        coverage = coverage.unionByName(other)
    coverage, rows_read = counted(coverage)
    exported, rows_exported = counted(ops.to_points(coverage, ROW_ORDER))
    write_table_json(exported, f"{out_dir}/points.json")
    write_table_json(_rejected(opened), f"{out_dir}/report/rejected_points.json")

    points = read_points_json(spark, f"{out_dir}/points.json", ORDERED_POINT_SCHEMA)
    n_sites = write_counted(site_ops.merge_sites(points, order_by=POINT_ORDER).select(*SITE_COLUMNS), f"{out_dir}/sites.parquet")
    found = spark.read.parquet(f"{out_dir}/sites.parquet")
    write_table_json(site_ops.coverage_stats(found), f"{out_dir}/report/coverage_stats.json")
    counts = spark.createDataFrame([("coverage", rows_read.get["rows"]), ("points", rows_exported.get["rows"]), ("sites", n_sites)],
                                   "stage string, row_count bigint")
    write_table_json(counts, f"{out_dir}/report/stage_counts.json")
    return found


def publish_coverage_map(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Publish the geocoded provider coverage, as a CSV file, together with the partner's coverage table."""
    out = (out_dir or scratch_path(spark, "coverage-map")).rstrip("/")
    write_table_csv(geocoding.provider_coverage(spark, tables), f"{out}/provider.csv")
    return publish_sources(spark, [CoverageSource(f"{out}/provider.csv", geocoding.PROVIDER),
                                   CoverageSource(table_path(tables, "partner_coverage"))], out)


def refresh_coverage_map(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Publish a new crawl of the provider's catalog with the geocodes at hand, together with the partner's coverage.

    Houses that the crawl no longer lists leave the map.  Besides the files of ``publish_sources``, writes the crawl's
    ``catalog``, its coverage with misses (``provider.parquet``) and ``requests.json``, what is still to be geocoded.
    """
    out = (out_dir or scratch_path(spark, "refreshed-map")).rstrip("/")
    houses = jobs.collect_provider_catalog(spark, tables, f"{out}/catalog")
    streets = spark.read.parquet(f"{out}/catalog/streets.parquet").select(F.col("seq").alias("street_seq"), "name", "street_type_full")
    listed = address_ops.with_full_address(address_ops.prepare_addresses(houses.join(streets, "street_seq")))
    decided = stored(geo_ops.decide_requests(read_table(spark, tables, "geocode_responses")))
    known = geo_ops.geocode_lookup(decided, only_found=False)
    geo_ops.geocode_addresses(listed, known, geocoding.PROVIDER).write.parquet(f"{out}/provider.parquet")
    missed = spark.read.parquet(f"{out}/provider.parquet").where("latitude is null")  # an address with a point has its answer
    pending = geo_ops.pending_addresses(missed, decided).select(F.col("full_address").alias("request_key"))
    write_table_json(geo_ops.geocode_requests(pending), f"{out}/requests.json")
    found = publish_sources(spark, [CoverageSource(f"{out}/provider.parquet", geocoding.PROVIDER),
                                    CoverageSource(table_path(tables, "partner_coverage"))], out)
    return found.drop("source_rank", "seq")


def merge_nearby_sites(spark: SparkSession, tables: str, metres: float = 1.0) -> DataFrame:
    """The published sites, those within a metre of each other merged, since rounding parts providers of one building."""
    ranked = [ops.typed_coverage(ops.tag_provider(source), rank, ROW_ORDER) for rank, source in enumerate(coverage.sources(spark, tables), 1)]
    points = ops.to_points(ranked[0].unionByName(ranked[1]), ROW_ORDER)
    found = site_ops.merge_sites(points, ("isAvailable", "fullAddress"), POINT_ORDER)
    return site_ops.merge_nearby_sites(found, metres, POINT_ORDER)


# ---------------------------------------------------------------------------
# The published sites in DuckDB SQL.


def _points_sql(provider_coverage: str) -> str:
    return f"""
SELECT street_seq, {POINT_FIELDS_SQL}
FROM (SELECT 1 AS source_rank, seq, street_seq, CAST(street_id AS VARCHAR) AS street_id, street_name, house, sub_house,
             CAST(is_available AS VARCHAR) AS is_available, full_address, latitude, longitude, gis_full_name, provider
      FROM ({provider_coverage})
      UNION ALL SELECT 2, seq, NULL, street_id, street_name, house, sub_house, is_available, full_address, latitude, longitude,
             gis_full_name, provider FROM ({UNION_PROVIDERS_SQL}) WHERE source_rank = 2)
WHERE {EXPORTABLE_SQL}
"""


def _sites_sql(points: str, columns: tuple[str, ...]) -> str:
    return f"""
WITH p AS (SELECT * FROM ({points}) WHERE latitude <> 0 AND longitude <> 0 AND NOT isnan(latitude) AND NOT isnan(longitude)),
firsts AS (SELECT latitude, longitude, provider, min((source_rank, seq, street_seq)) AS place FROM p GROUP BY ALL),
named AS (SELECT latitude, longitude, list(provider ORDER BY place) AS providers FROM firsts GROUP BY ALL)
SELECT {', '.join(columns)} FROM p JOIN named USING (latitude, longitude)
QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY source_rank, seq, street_seq) = 1
"""


PUBLISHED_POINTS_SQL = _points_sql(geocoding.PROVIDER_COVERAGE_SQL)
PUBLISHED_SITES_SQL = _sites_sql(PUBLISHED_POINTS_SQL, SITE_COLUMNS)

CRAWLED_COVERAGE_SQL = f"""
WITH h AS (SELECT h.seq, h.street_seq, h.street_id, {addresses.FULL_STREET_NAME_EXPR} AS street_name, h.house,
                  {addresses.CLEAN_SUB_HOUSE_EXPR} AS sub_house, CASE WHEN h.avail_status = 1 THEN 1 ELSE 0 END AS is_available
           FROM ({catalog.PROVIDER_HOUSES_SQL}) h JOIN ({catalog.PROVIDER_STREETS_SQL}) s ON s.seq = h.street_seq),
f AS ({addresses.formatted_sql('h')}), g AS ({geocoding.GEOCODE_LOOKUP_SQL})
SELECT f.*, g.latitude, g.longitude, g.gis_full_name, '{geocoding.PROVIDER}' AS provider FROM f LEFT JOIN g ON f.full_address = g.request_key
"""

REFRESHED_SITES_SQL = _sites_sql(_points_sql(CRAWLED_COVERAGE_SQL), tuple(c for c in SITE_COLUMNS if c not in ("source_rank", "seq")))

REFRESH_REQUESTS_SQL = f"""
SELECT DISTINCT full_address AS request_key FROM ({CRAWLED_COVERAGE_SQL})
WHERE full_address IS NOT NULL AND full_address NOT IN (SELECT request_key FROM ({geocoding.DECISIONS_SQL}) WHERE outcome <> 'retry')
"""

# One metre is less than 0.00001 degrees of latitude.
NEARBY_SITES_SQL = f"""
WITH RECURSIVE s AS MATERIALIZED (
  SELECT *, row_number() OVER (ORDER BY source_rank, seq, street_seq NULLS FIRST, latitude, longitude) AS place
  FROM ({_sites_sql(PUBLISHED_POINTS_SQL, (*SITE_COLUMNS, 'street_seq'))}) WHERE {ON_EARTH_SQL}),
near AS MATERIALIZED (SELECT a.place AS a, b.place AS b FROM s a JOIN s b ON b.latitude BETWEEN a.latitude - 0.00001 AND a.latitude + 0.00001
         WHERE {great_circle_sql('a', 'b')} <= 1),
reach(a, b) AS (SELECT place, place FROM s UNION SELECT r.a, n.b FROM reach r JOIN near n ON n.a = r.b),
groups AS (SELECT a AS place, min(b) AS head FROM reach GROUP BY a),
merged AS (SELECT head, list_sort(list_distinct(flatten(list(providers)))) AS providers, count(*) AS sites FROM s JOIN groups USING (place) GROUP BY head)
SELECT latitude, longitude, isAvailable, fullAddress, merged.providers, merged.sites FROM merged JOIN s ON s.place = merged.head
"""
