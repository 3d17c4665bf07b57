"""The provider's catalog as a new crawl finds it, and what that changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geocover.operators import catalog as ops
from geocover.plans.addresses import CLEAN_SUB_HOUSE_EXPR
from geocover.session import stored
from geocover.sources.ingest import house_pages, ingest_houses, ingest_streets
from geocover.sources.tables import read_table


def catalog_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Houses added, removed, opened or closed since the stored catalog, on the streets that the crawl got houses for."""
    responses = read_table(spark, tables, "provider_pages")
    streets = stored(ingest_streets(responses))
    return ops.catalog_changes(read_table(spark, tables, "house_catalog"), ingest_houses(streets, responses),
                               house_pages(streets, responses).select("street_id"))


# ---------------------------------------------------------------------------
# The same reports in DuckDB SQL.


def _pages(listing: str) -> str:
    number = "TRY_CAST(nullif(regexp_extract(request_key, '[?&]{}=([0-9]+)', 1), '') AS BIGINT)"
    return f"""(SELECT {number.format('cityId')} AS city_id, {number.format('streetId')} AS street_id, body,
               unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos
        FROM (SELECT DISTINCT request_key, CASE WHEN json_valid(body) THEN body::JSON END AS body
              FROM provider_pages WHERE status = 200 AND starts_with(request_key, '{listing}?'))
        WHERE json_type(body) = 'ARRAY')"""


PROVIDER_STREETS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY city_id, pos) AS BIGINT) AS seq, city_id, CAST(e->>'street_id' AS BIGINT) AS street_id,
       e->>'name' AS name, e->>'street_type_full' AS street_type_full
FROM (SELECT city_id, pos, json_extract(body, '$[' || pos || ']') AS e FROM {_pages('streets')})
WHERE json_type(e) = 'OBJECT'
"""

PROVIDER_HOUSES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY s.seq, h.pos) AS BIGINT) AS seq, s.city_id, s.seq AS street_seq, s.street_id, h.e->>'house' AS house,
       h.e->>'building' AS building, CAST(h.e->>'avail_status' AS INTEGER) AS avail_status
FROM (SELECT city_id, street_id, pos, json_extract(body, '$[' || pos || ']') AS e FROM {_pages('houses')}) h
JOIN ({PROVIDER_STREETS_SQL}) s ON s.street_id = h.street_id AND s.city_id = h.city_id
WHERE json_type(h.e) = 'OBJECT'
"""

CATALOG_CHANGES_SQL = f"""
WITH fetched AS (
  SELECT DISTINCT s.street_id FROM ({PROVIDER_STREETS_SQL}) s
  JOIN provider_pages p ON p.request_key = 'houses?cityId=' || s.city_id || '&streetId=' || s.street_id
  WHERE p.status = 200 AND CASE WHEN json_valid(p.body) THEN json_type(p.body::JSON) = 'ARRAY' END),
old AS (SELECT h.street_id, h.house, {CLEAN_SUB_HOUSE_EXPR} AS sub_house,
               CAST(max(CASE WHEN h.avail_status = 1 THEN 1 ELSE 0 END) AS INTEGER) AS was_available
        FROM house_catalog h JOIN fetched USING (street_id) GROUP BY ALL),
new AS (SELECT h.street_id, h.house, {CLEAN_SUB_HOUSE_EXPR} AS sub_house,
               CAST(max(CASE WHEN h.avail_status = 1 THEN 1 ELSE 0 END) AS INTEGER) AS is_available
        FROM ({PROVIDER_HOUSES_SQL}) h GROUP BY ALL)
SELECT coalesce(o.street_id, n.street_id) AS street_id, coalesce(o.house, n.house) AS house, coalesce(o.sub_house, n.sub_house) AS sub_house,
       CASE WHEN was_available IS NULL THEN 'added' WHEN is_available IS NULL THEN 'removed'
            WHEN is_available = 1 THEN 'opened' ELSE 'closed' END AS change, was_available, is_available
FROM old o FULL JOIN new n ON o.street_id = n.street_id AND o.house IS NOT DISTINCT FROM n.house AND o.sub_house IS NOT DISTINCT FROM n.sub_house
WHERE was_available IS DISTINCT FROM is_available
"""
