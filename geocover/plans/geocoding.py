"""Geocoding reports and the provider coverage job over stored geocoder responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocover.operators import geocoding as ops
from geocover.operators.coverage import CITY_CENTRE
from geocover.plans import addresses
from geocover.sources.snapshots import newest_rows
from geocover.sources.tables import read_table

# Name given to the provider whose catalog is geocoded.
PROVIDER = "linkora"
COVERAGE_COLUMNS = ("seq", "street_seq", "street_id", "street_name", "house", "sub_house", "is_available",
                    "full_address", "latitude", "longitude", "gis_full_name", "provider")


def _responses(spark, tables):
    return read_table(spark, tables, "geocode_responses")


def decisions(spark: SparkSession, tables: str) -> DataFrame:
    return ops.decide_requests(_responses(spark, tables))


def resolve_attempts(spark: SparkSession, tables: str) -> DataFrame:
    return ops.resolve_attempts(_responses(spark, tables))


def extract_geocode(spark: SparkSession, tables: str) -> DataFrame:
    return ops.extracted_responses(_responses(spark, tables))


def extract_point(spark: SparkSession, tables: str) -> DataFrame:
    return ops.first_place_point(read_table(spark, tables, "node_geocodes"))


def geocode_lookup(spark: SparkSession, tables: str) -> DataFrame:
    return ops.geocode_lookup(decisions(spark, tables))


def provider_coverage(spark: SparkSession, tables: str, provider: str = PROVIDER) -> DataFrame:
    """The provider's coverage table: every prepared address with its stored geocode."""
    lookup = ops.geocode_lookup(decisions(spark, tables), only_found=False)
    return ops.geocode_addresses(addresses.formatted_addresses(spark, tables), lookup, provider).select(
        *COVERAGE_COLUMNS)


def latest_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """The rows that each city's stopped geocoding run had finished, from its newest snapshot file."""
    return newest_rows(read_table(spark, tables, "coverage_snapshots"))


def finished_coverage(spark: SparkSession, tables: str, provider: str = PROVIDER) -> DataFrame:
    """The coverage that a stopped run would have reached: its stored rows, and the addresses they lack.

    Stored rows stay as they are, misses included (``origin`` is ``stored``).  Only addresses that equal none of
    theirs are joined with the geocodes (``new``), so what was done once is not done again.
    """
    stored = latest_snapshot(spark, tables).select(F.lit("stored").alias("origin"), F.lit(None).cast("bigint").alias("street_seq"), "*")
    done = stored.select("full_address").where("full_address is not null").distinct()
    missing = addresses.formatted_addresses(spark, tables).join(done, "full_address", "left_anti")
    lookup = ops.geocode_lookup(decisions(spark, tables), only_found=False)
    new = ops.geocode_addresses(missing, lookup, provider).select(F.lit("new").alias("origin"), "*")
    return stored.select("origin", *COVERAGE_COLUMNS).unionByName(new.select("origin", *COVERAGE_COLUMNS))


def geocode_addresses(spark: SparkSession, tables: str) -> DataFrame:
    return provider_coverage(spark, tables).select(
        "seq", "street_seq", "full_address", "latitude", "longitude", "gis_full_name", "provider")


def pending_addresses(spark: SparkSession, tables: str) -> DataFrame:
    return ops.pending_addresses(addresses.formatted_addresses(spark, tables), decisions(spark, tables)).select(
        "seq", "street_seq", "full_address")


def geocode_request(spark: SparkSession, tables: str) -> DataFrame:
    keys = pending_addresses(spark, tables).select(F.col("full_address").alias("request_key"))
    return ops.geocode_requests(keys)


def resume_geocoding(spark: SparkSession, tables: str) -> DataFrame:
    return ops.resume_requests(addresses.formatted_addresses(spark, tables), decisions(spark, tables))


def geocode_yield(spark: SparkSession, tables: str) -> DataFrame:
    return ops.geocode_yield(provider_coverage(spark, tables))


def geocode_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    return ops.geocode_outcomes(decisions(spark, tables))


# ---------------------------------------------------------------------------
# The same reports in DuckDB SQL.

WHITE = addresses.WHITE

COUNTED_SQL = """
SELECT request_key, attempt, status, body, requested_at FROM (
  SELECT DISTINCT request_key, attempt, status, body, requested_at FROM geocode_responses WHERE attempt BETWEEN 1 AND 4)
QUALIFY row_number() OVER (PARTITION BY request_key, attempt
                           ORDER BY requested_at, body NULLS FIRST, status NULLS FIRST) = 1
"""

DECISIONS_SQL = f"""
WITH counted AS ({COUNTED_SQL}),
k AS (SELECT request_key, min(attempt) FILTER (WHERE status IS DISTINCT FROM 429) AS d,
             count(*) FILTER (WHERE status = 429) AS n429, count(*) AS counted
      FROM counted GROUP BY request_key),
r AS (SELECT k.request_key, k.d, k.n429, k.counted, any_value(c.status) AS dstatus, any_value(c.body) AS dbody,
             count(*) FILTER (WHERE t.status = 429 AND (k.d IS NULL OR t.attempt < k.d)) AS throttled
      FROM k JOIN counted t ON t.request_key = k.request_key
      LEFT JOIN counted c ON c.request_key = k.request_key AND c.attempt = k.d
      GROUP BY k.request_key, k.d, k.n429, k.counted)
SELECT request_key,
  CASE WHEN d IS NOT NULL THEN
    CASE WHEN dstatus = 200 AND NOT coalesce(regexp_matches(dbody, '[^{WHITE}]'), false) THEN 'empty'
         WHEN dstatus = 200 AND NOT coalesce(json_valid(dbody), false) THEN 'malformed'
         WHEN dstatus = 200 THEN 'ok' ELSE 'failed' END
    WHEN n429 >= 4 THEN 'exhausted' ELSE 'retry' END AS outcome,
  CAST(d AS INTEGER) AS deciding_attempt, CAST(throttled AS INTEGER) AS throttled, dbody, counted
FROM r
"""

RESOLVE_ATTEMPTS_SQL = f"""
SELECT request_key, outcome, deciding_attempt, throttled,
       CASE WHEN outcome = 'retry' THEN pow(2.0, throttled - 1) END AS delay_s
FROM ({DECISIONS_SQL})
"""


def _nested(body: str) -> str:
    return f"""(SELECT *, coalesce(json_type(j->'$.result.items') = 'ARRAY'
                          AND json_array_length(j->'$.result.items') > 0, false) AS found
   FROM (SELECT *, CASE WHEN json_valid({body}) AND json_type({body}::JSON) = 'OBJECT' THEN {body}::JSON END AS j
         FROM src))"""


_NESTED_FIELDS = """
  CASE WHEN found THEN coalesce(j->>'$.result.items[0].full_name', '') END AS gis_full_name,
  CASE WHEN found THEN TRY_CAST(j->>'$.result.items[0].point.lat' AS DOUBLE) END AS latitude,
  CASE WHEN found THEN TRY_CAST(j->>'$.result.items[0].point.lon' AS DOUBLE) END AS longitude
"""

EXTRACT_GEOCODE_SQL = f"""
WITH src AS (SELECT DISTINCT request_key, attempt, status, body, requested_at FROM geocode_responses WHERE status = 200)
SELECT request_key, attempt, requested_at, found, {_NESTED_FIELDS} FROM {_nested('body')}
"""

GEOCODE_LOOKUP_SQL = f"""
WITH src AS (SELECT request_key, dbody FROM ({DECISIONS_SQL}) WHERE outcome = 'ok')
SELECT request_key, {_NESTED_FIELDS} FROM {_nested('dbody')} WHERE found
"""

EXTRACT_POINT_SQL = """
WITH p AS (SELECT request_key, body FROM node_geocodes WHERE status = 200
           QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at, body NULLS FIRST) = 1),
j AS (SELECT request_key, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j FROM p)
SELECT request_key, TRY_CAST(j->>'$.items[0].point.lat' AS DOUBLE) AS lat,
       TRY_CAST(j->>'$.items[0].point.lon' AS DOUBLE) AS lon
FROM j
"""

PROVIDER_COVERAGE_SQL = f"""
WITH f AS ({addresses.FORMATTED_SQL}), g AS ({GEOCODE_LOOKUP_SQL})
SELECT f.seq, f.street_seq, f.street_id, f.street_name, f.house, coalesce(f.sub_house, '') AS sub_house,
       f.is_available, f.full_address, g.latitude, g.longitude, g.gis_full_name, '{PROVIDER}' AS provider
FROM f LEFT JOIN g ON f.full_address = g.request_key
"""

GEOCODE_ADDRESSES_SQL = f"""
SELECT seq, street_seq, full_address, latitude, longitude, gis_full_name, provider FROM ({PROVIDER_COVERAGE_SQL})
"""

PENDING_ADDRESSES_SQL = f"""
WITH f AS ({addresses.FORMATTED_SQL}), d AS ({DECISIONS_SQL})
SELECT seq, street_seq, full_address FROM f
WHERE full_address IS NOT NULL
  AND full_address NOT IN (SELECT request_key FROM d WHERE outcome <> 'retry')
"""

_ENCODE = "replace(url_encode({0}), '%2F', '/')"

GEOCODE_REQUEST_SQL = f"""
SELECT request_key, {_ENCODE.format('request_key')} AS encoded, 'items.point,items.subtype,items.full_name' AS fields
FROM (SELECT DISTINCT full_address AS request_key FROM ({PENDING_ADDRESSES_SQL}))
"""

RESUME_GEOCODING_SQL = f"""
WITH d AS ({RESOLVE_ATTEMPTS_SQL}),
keys AS (SELECT full_address AS request_key FROM ({PENDING_ADDRESSES_SQL})
         UNION SELECT request_key FROM d WHERE outcome = 'retry'),
seen AS (SELECT request_key, max(attempt) AS last_attempt FROM geocode_responses GROUP BY request_key)
SELECT k.request_key, CASE WHEN s.last_attempt IS NULL THEN 'new' ELSE 'retry' END AS kind,
       CAST(coalesce(s.last_attempt, 0) + 1 AS INTEGER) AS next_attempt,
       CASE WHEN s.last_attempt IS NULL THEN 0.0 ELSE d.delay_s END AS delay_s,
       {_ENCODE.format('k.request_key')} AS encoded
FROM keys k LEFT JOIN seen s ON s.request_key = k.request_key LEFT JOIN d ON d.request_key = k.request_key
"""

GEOCODE_YIELD_SQL = f"""
SELECT count(*) AS rows, count(latitude) AS geocoded,
       CASE WHEN count(*) > 0 THEN count(latitude) / count(*) END AS share
FROM ({PROVIDER_COVERAGE_SQL})
"""

GEOCODE_OUTCOMES_SQL = f"""
SELECT outcome, count(*) AS requests, CAST(sum(counted) AS BIGINT) AS attempts, CAST(sum(throttled) AS BIGINT) AS throttled
FROM ({DECISIONS_SQL}) GROUP BY outcome
"""


def street_geocode_yield(spark: SparkSession, tables: str) -> DataFrame:
    return ops.street_geocode_yield(provider_coverage(spark, tables))


STREET_GEOCODE_YIELD_SQL = f"""
SELECT street_id, count(*) AS listings, count(latitude) AS geocoded,
       count(*) FILTER (WHERE latitude = {CITY_CENTRE[0]} AND longitude = {CITY_CENTRE[1]}) AS at_fallback,
       count(latitude) / count(*) AS share
FROM ({PROVIDER_COVERAGE_SQL}) GROUP BY street_id
"""


def throttle_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    return ops.throttle_by_hour(_responses(spark, tables))


THROTTLE_BY_HOUR_SQL = """
WITH s AS (SELECT DISTINCT request_key, attempt, requested_at, status FROM geocode_responses)
SELECT date_trunc('hour', requested_at) AS hour, count(*) AS attempts,
       count(*) FILTER (WHERE status = 429) AS throttled,
       count(*) FILTER (WHERE status IS NULL) AS transport_failures,
       count(*) FILTER (WHERE status = 429) / count(*) AS share
FROM s GROUP BY 1
"""


LATEST_SNAPSHOT_SQL = r"""
WITH numbered AS (SELECT *, TRY_CAST(nullif(regexp_extract(file_name, '_([0-9]+)\.[A-Za-z]+$', 1), '') AS HUGEINT) AS n FROM coverage_snapshots)
SELECT * EXCLUDE (n) FROM numbered WHERE n IS NOT NULL
QUALIFY (n, file_name) = max((n, file_name)) OVER (PARTITION BY city_id)
"""

FINISH_FROM_SNAPSHOT_SQL = f"""
WITH stored AS ({LATEST_SNAPSHOT_SQL})
SELECT 'stored' AS origin, seq, CAST(NULL AS BIGINT) AS street_seq, {', '.join(COVERAGE_COLUMNS[2:])} FROM stored
UNION ALL
SELECT 'new', {', '.join(COVERAGE_COLUMNS)} FROM ({PROVIDER_COVERAGE_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.full_address = c.full_address)
"""

ESTIMATED_POINTS_SQL = f"""
WITH c AS (SELECT *, coalesce(latitude <> 0 AND longitude <> 0 AND NOT (latitude = {CITY_CENTRE[0]} AND longitude = {CITY_CENTRE[1]}), false) AS usable,
                  regexp_extract(house, '^[{WHITE}]*([0-9]+)', 1) AS digits FROM ({PROVIDER_COVERAGE_SQL})),
r AS (SELECT *, CASE WHEN len(digits) BETWEEN 1 AND 9 THEN CAST(digits AS BIGINT) END AS number FROM c),
n AS (SELECT street_id, number, avg(latitude) AS lat, avg(longitude) AS lon
      FROM (SELECT DISTINCT street_id, number, latitude, longitude FROM r WHERE usable AND number IS NOT NULL) GROUP BY ALL),
e AS (SELECT r.*, lo.number AS n0, hi.number AS n1, lo.lat AS lat0, hi.lat AS lat1, lo.lon AS lon0, hi.lon AS lon1
      FROM r ASOF LEFT JOIN n lo ON r.street_id = lo.street_id AND r.number >= lo.number
      ASOF LEFT JOIN n hi ON r.street_id = hi.street_id AND r.number <= hi.number),
w AS (SELECT *, CASE WHEN n0 = n1 THEN 0 ELSE (number - n0) / (n1 - n0) END AS part FROM e)
SELECT seq, street_seq, street_id, full_address, is_available,
       CASE WHEN usable THEN latitude ELSE lat0 + (lat1 - lat0) * part END AS latitude,
       CASE WHEN usable THEN longitude ELSE lon0 + (lon1 - lon0) * part END AS longitude,
       CASE WHEN usable THEN 'geocoder' WHEN lat0 + lat1 IS NOT NULL THEN 'estimated' ELSE 'none' END AS point_source
FROM w
"""
