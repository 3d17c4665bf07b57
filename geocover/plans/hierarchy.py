"""The location hierarchy built from stored administrative catalog pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocover.operators import hierarchy as ops
from geocover.session import stored
from geocover.sources.tables import read_table

MAX_DEPTH = 16


def _pages(spark, tables):
    return read_table(spark, tables, "catalog_pages")


def ingest_catalog_level(spark: SparkSession, tables: str) -> DataFrame:
    return ops.ingest_catalog_level(_pages(spark, tables))


def named_streets(spark: SparkSession, tables: str) -> DataFrame:
    return ops.named_streets(ingest_catalog_level(spark, tables)).select("request_key", "pos", "level", "name")


def placed_nodes(spark: SparkSession, tables: str) -> DataFrame:
    return ops.expand_hierarchy(ops.named_streets(ingest_catalog_level(spark, tables)))


def expand_hierarchy(spark: SparkSession, tables: str) -> DataFrame:
    return placed_nodes(spark, tables).select("type", "original_id", "name", "name_path", "pos_path")


def numbered_nodes(spark: SparkSession, tables: str) -> DataFrame:
    return ops.assign_location_ids(placed_nodes(spark, tables))


def assign_location_ids(spark: SparkSession, tables: str) -> DataFrame:
    return numbered_nodes(spark, tables).select("id", "parent_id", "original_id", "pos_path")


def locations(spark: SparkSession, tables: str) -> DataFrame:
    """Every placed node with id, parent id, type, name, service id, address and its name and position paths."""
    return ops.build_locations(numbered_nodes(spark, tables))


def build_locations(spark: SparkSession, tables: str) -> DataFrame:
    return locations(spark, tables).select("id", "parent_id", "type", "name", "original_id", "full_address")


def ancestor_path(spark: SparkSession, tables: str) -> DataFrame:
    return locations(spark, tables).select(
        "id", ops.ancestor_path(F.col("name_path"), ", ").alias("full_address"),
        ops.ancestor_path(F.col("name_path"), " > ").alias("path"))


def geocode_locations(spark: SparkSession, tables: str) -> DataFrame:
    points = ops.place_points(read_table(spark, tables, "node_geocodes"))
    return ops.geocode_locations(locations(spark, tables), points).select("id", "full_address", "coordX", "coordY")


def located_hierarchy(spark: SparkSession, tables: str, places: DataFrame | None = None) -> DataFrame:
    """The location table with coordinates: the whole hierarchy job's result.

    ``places`` are the result of ``locations`` where it is stored already.
    """
    points = ops.place_points(read_table(spark, tables, "node_geocodes"))
    return ops.geocode_locations(build_locations(spark, tables) if places is None else places, points).select(
        "id", "parent_id", "type", "name", "original_id", "full_address", "coordX", "coordY")


def resolve_paths(spark: SparkSession, tables: str) -> DataFrame:
    return ops.resolve_paths(build_locations(spark, tables).select("id", "parent_id", "name"), MAX_DEPTH)


def hierarchy_listing(spark: SparkSession, tables: str) -> DataFrame:
    return path_listing(locations(spark, tables))


def path_listing(places: DataFrame) -> DataFrame:
    """Every location with its breadcrumb path."""
    return places.select(
        "id", "original_id", "name", ops.ancestor_path(F.col("name_path"), " > ").alias("path"), "type",
        "parent_id")


def tree_listing(spark: SparkSession, tables: str) -> DataFrame:
    return ops.tree_listing(locations(spark, tables))


def children_by_parent(spark: SparkSession, tables: str) -> DataFrame:
    return ops.children_by_parent(build_locations(spark, tables))


def pending_children(spark: SparkSession, tables: str) -> DataFrame:
    return ops.pending_children(placed_nodes(spark, tables), _pages(spark, tables))


def hierarchy_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Per region, district and town: places beneath it, those with coordinates, and requests for children still open."""
    places = stored(locations(spark, tables))
    located = ops.geocode_locations(places, ops.place_points(read_table(spark, tables, "node_geocodes")))
    return ops.hierarchy_completeness(located, ops.pending_children(places, _pages(spark, tables)))


def unreachable_pages(spark: SparkSession, tables: str) -> DataFrame:
    return ops.unreachable_pages(ingest_catalog_level(spark, tables), placed_nodes(spark, tables))


# ---------------------------------------------------------------------------
# The same reports in DuckDB SQL.

_ARRAY_BODY = "CASE WHEN json_valid(body) THEN json_type(body::JSON) END = 'ARRAY'"

INGEST_CATALOG_LEVEL_SQL = f"""
WITH p AS (SELECT DISTINCT request_key, level, parent_id, status, body FROM catalog_pages
           WHERE status = 200 AND {_ARRAY_BODY}),
e AS (SELECT request_key, level, parent_id, body, unnest(range(CAST(json_array_length(body::JSON) AS BIGINT))) AS pos FROM p)
SELECT request_key, level, parent_id,
       CAST(nullif(regexp_extract(request_key, '{ops.ROOT_PAGE}', 1), '') AS INTEGER) AS page,
       CAST(pos AS INTEGER) AS pos,
       TRY_CAST(json_extract(body::JSON, '$[' || pos || '].id') AS BIGINT) AS original_id,
       json_extract_string(body::JSON, '$[' || pos || '].name') AS name
FROM e
"""

_NAMED = f"""SELECT * FROM ({INGEST_CATALOG_LEVEL_SQL})
WHERE NOT (level = 'street' AND (name IS NULL OR name = ''))"""

NAMED_STREETS_SQL = f"SELECT request_key, pos, level, name FROM ({_NAMED})"

EXPAND_HIERARCHY_SQL = f"""
WITH e AS ({_NAMED}),
r AS (SELECT 'region' AS type, original_id, name, [name] AS name_path,
             [CAST(row_number() OVER (ORDER BY page NULLS FIRST, pos, request_key) - 1 AS INTEGER)] AS pos_path
      FROM e WHERE level = 'region'),
d AS (SELECT 'district' AS type, c.original_id, c.name, list_append(p.name_path, c.name) AS name_path,
             list_append(p.pos_path, c.pos) AS pos_path
      FROM e c JOIN r p ON c.level = 'district' AND c.parent_id = p.original_id),
t AS (SELECT 'town' AS type, c.original_id, c.name, list_append(p.name_path, c.name) AS name_path,
             list_append(p.pos_path, c.pos) AS pos_path
      FROM e c JOIN d p ON c.level = 'town' AND c.parent_id = p.original_id),
s AS (SELECT 'street' AS type, c.original_id, c.name, list_append(p.name_path, c.name) AS name_path,
             list_append(p.pos_path, c.pos) AS pos_path
      FROM e c JOIN t p ON c.level = 'street' AND c.parent_id = p.original_id)
SELECT * FROM r UNION ALL SELECT * FROM d UNION ALL SELECT * FROM t UNION ALL SELECT * FROM s
"""

_NUMBERED = f"""
WITH x AS (SELECT *, row_number() OVER (ORDER BY pos_path) AS id FROM ({EXPAND_HIERARCHY_SQL}))
SELECT c.*, p.id AS parent_id FROM x c LEFT JOIN x p
  ON len(c.pos_path) > 1 AND p.pos_path = c.pos_path[1:len(c.pos_path) - 1]
"""

ASSIGN_LOCATION_IDS_SQL = f"SELECT id, parent_id, original_id, pos_path FROM ({_NUMBERED})"


def _join(sep: str) -> str:
    return f"CASE WHEN len(list_filter(name_path, lambda x: x IS NULL)) = 0 THEN array_to_string(name_path, '{sep}') END"


BUILD_LOCATIONS_SQL = f"""
SELECT id, parent_id, type, name, original_id, {_join(', ')} AS full_address FROM ({_NUMBERED})
"""

ANCESTOR_PATH_SQL = f"SELECT id, {_join(', ')} AS full_address, {_join(' > ')} AS path FROM ({_NUMBERED})"

_PLACE_POINTS = """
WITH g AS (SELECT request_key, body FROM node_geocodes WHERE status = 200
           QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at, body NULLS FIRST) = 1),
j AS (SELECT request_key, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j
      FROM g),
v AS (SELECT request_key,
        TRY_CAST(j->>'$.items[0].point.lat' AS DOUBLE) AS flat_lat, TRY_CAST(j->>'$.items[0].point.lon' AS DOUBLE) AS flat_lon,
        TRY_CAST(j->>'$.result.items[0].point.lat' AS DOUBLE) AS n_lat,
        TRY_CAST(j->>'$.result.items[0].point.lon' AS DOUBLE) AS n_lon FROM j)
SELECT request_key,
       CASE WHEN flat_lat IS NOT NULL OR flat_lon IS NOT NULL THEN flat_lon ELSE n_lon END AS coordX,
       CASE WHEN flat_lat IS NOT NULL OR flat_lon IS NOT NULL THEN flat_lat ELSE n_lat END AS coordY
FROM v
"""

GEOCODE_LOCATIONS_SQL = f"""
WITH l AS ({BUILD_LOCATIONS_SQL}), pts AS ({_PLACE_POINTS})
SELECT l.id, l.full_address, pts.coordX, pts.coordY FROM l LEFT JOIN pts ON l.full_address = pts.request_key
"""

LOCATED_HIERARCHY_SQL = f"""
WITH l AS ({BUILD_LOCATIONS_SQL}), pts AS ({_PLACE_POINTS})
SELECT l.id, l.parent_id, l.type, l.name, l.original_id, l.full_address, pts.coordX, pts.coordY
FROM l LEFT JOIN pts ON l.full_address = pts.request_key
"""

RESOLVE_PATHS_SQL = f"""
WITH RECURSIVE n AS (SELECT id, parent_id, name FROM ({BUILD_LOCATIONS_SQL})),
walk(id, depth, root_id, path) AS (
  SELECT id, 0, id, name FROM n WHERE parent_id IS NULL
  UNION ALL
  SELECT n.id, w.depth + 1, w.root_id, w.path || ' > ' || n.name FROM n JOIN walk w ON n.parent_id = w.id
  WHERE w.depth < {MAX_DEPTH + 1})
SELECT CAST(id AS BIGINT) AS id, CAST(depth AS INTEGER) AS depth, CAST(root_id AS BIGINT) AS root_id, path FROM walk
"""

HIERARCHY_LISTING_SQL = f"""
SELECT id, original_id, name, {_join(' > ')} AS path, type, parent_id FROM ({_NUMBERED})
"""

TREE_LISTING_SQL = f"""
SELECT id, parent_id, type, name, repeat('  ', len(pos_path) - 1) || name AS tree, {_join(' > ')} AS path
FROM ({_NUMBERED})
"""

CHILDREN_BY_PARENT_SQL = f"""
SELECT parent_id, list_sort(list(id)) AS child_ids, count(*) AS child_count FROM ({BUILD_LOCATIONS_SQL})
GROUP BY parent_id
"""

_GOOD_PAGES = f"SELECT DISTINCT request_key FROM catalog_pages WHERE status = 200 AND {_ARRAY_BODY}"

PENDING_CHILDREN_SQL = f"""
WITH p AS (SELECT DISTINCT type, original_id FROM ({EXPAND_HIERARCHY_SQL}) WHERE type IN ('region', 'district', 'town')),
w AS (SELECT CASE type WHEN 'region' THEN 'districts?regionId=' WHEN 'district' THEN 'towns?districtId='
                       ELSE 'streets?townId=' END || CAST(original_id AS VARCHAR) AS request_key,
             CASE type WHEN 'region' THEN 'district' WHEN 'district' THEN 'town' ELSE 'street' END AS level,
             original_id AS parent_id FROM p)
SELECT * FROM w WHERE request_key NOT IN ({_GOOD_PAGES})
"""

UNREACHABLE_PAGES_SQL = f"""
WITH e AS ({INGEST_CATALOG_LEVEL_SQL}),
pg AS (SELECT request_key, level, parent_id, count(*) AS entries,
              CASE level WHEN 'district' THEN 'region' WHEN 'town' THEN 'district' WHEN 'street' THEN 'town' END AS plevel
       FROM e WHERE parent_id IS NOT NULL GROUP BY request_key, level, parent_id),
k AS (SELECT DISTINCT type, original_id FROM ({EXPAND_HIERARCHY_SQL}))
SELECT request_key, level, parent_id, entries FROM pg
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.type = pg.plevel AND k.original_id = pg.parent_id)
"""

HIERARCHY_COMPLETENESS_SQL = f"""
WITH RECURSIVE l AS MATERIALIZED ({LOCATED_HIERARCHY_SQL}),
w AS (SELECT CASE level WHEN 'district' THEN 'region' WHEN 'town' THEN 'district' ELSE 'town' END AS type, parent_id AS original_id
      FROM ({PENDING_CHILDREN_SQL})),
n AS MATERIALIZED (SELECT l.*, w.type IS NOT NULL AS waiting FROM l LEFT JOIN w USING (type, original_id)),
up(node, above) AS (SELECT id, id FROM n UNION ALL SELECT u.node, n.parent_id FROM up u JOIN n ON n.id = u.above WHERE n.parent_id IS NOT NULL)
SELECT a.id, a.type, a.name, count(*) - 1 AS places, count(*) FILTER (WHERE d.type = 'street') AS streets,
       count(*) FILTER (WHERE d.id <> a.id AND d.coordX IS NOT NULL AND d.coordY IS NOT NULL) AS located,
       count(*) FILTER (WHERE d.waiting) AS open_requests
FROM up JOIN n a ON a.id = up.above JOIN n d ON d.id = up.node WHERE a.type <> 'street' GROUP BY ALL
"""
