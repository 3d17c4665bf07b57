"""The administrative catalog as a location forest: region > district > town > street.

Stored catalog pages (one per parent request) are exploded into entries,
attached level by level to their placed parents with equi-joins, numbered in
depth-first pre-order and flattened to a node table with breadcrumb paths.
A node occurrence is identified by ``pos_path`` (the root's rank, then the
listing position at each level), because service ids repeat across levels and
a child listed under two parents appears once under each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocover.functions.json_bodies import catalog_entries, flat_items, is_json_array, nested_items
from geocover.functions.text import join_path
from geocover.operators.ordering import number_in_order
from geocover.session import cut_lineage

# Levels from the roots down, and the request key listing each level's children.
LEVELS = ("region", "district", "town", "street")
CHILD_REQUEST = {
    "region": "districts?regionId={}",
    "district": "towns?districtId={}",
    "town": "streets?townId={}",
}
ROOT_PAGE = r"^regions\?page=([0-9]+)$"


class HierarchyTooDeep(RuntimeError):
    """A parent chain is longer than the allowed depth."""


def ingest_catalog_level(pages: DataFrame) -> DataFrame:
    """One row per entry of each successful page whose body is a JSON array, with its 0-based position."""
    ok = pages.select("request_key", "level", "parent_id", "status", "body").distinct().filter(
        (F.col("status") == 200) & is_json_array(F.col("body")))
    exploded = ok.select("request_key", "level", "parent_id",
                         F.posexplode(catalog_entries(F.col("body"))).alias("pos", "entry"))
    page = F.regexp_extract("request_key", ROOT_PAGE, 1)
    return exploded.select(
        "request_key", "level", "parent_id",
        F.when(page != "", page.cast("int")).alias("page"),
        F.col("pos").cast("int").alias("pos"),
        F.col("entry.id").alias("original_id"),
        F.col("entry.name").alias("name"))


def named_streets(entries: DataFrame, leaf: str = "street") -> DataFrame:
    """Drop leaf-level entries with a null or empty name; other levels stay as they are."""
    unnamed = (F.col("level") == leaf) & (F.col("name").isNull() | (F.col("name") == ""))
    return entries.filter(~unnamed)


def expand_hierarchy(entries: DataFrame, levels=LEVELS) -> DataFrame:
    """Placed node occurrences with ``type``, ``original_id``, ``name``, ``name_path`` and ``pos_path``.

    Roots are the entries of the first level, ranked from 0 by (page, pos).
    Each further level joins its entries to the placed nodes of the level
    above on (parent level, parent id); one join per level, so the work is
    linear in the entries and no parent's children meet in a single task
    beyond what the join's shuffle puts there.
    """
    entries = cut_lineage(entries)
    roots = number_in_order(entries.filter(F.col("level") == levels[0]),
                            F.struct(F.col("page"), F.col("pos"), F.col("request_key")), "rank")
    placed = roots.select(
        F.lit(levels[0]).alias("type"), "original_id", "name",
        F.array(F.col("name")).alias("name_path"),
        F.array((F.col("rank") - 1).cast("int")).alias("pos_path"))
    frames = [placed]
    for parent_level, level in zip(levels, levels[1:]):
        parents = placed.select(F.col("original_id").alias("_pid"), F.col("name_path").alias("_names"),
                                F.col("pos_path").alias("_poss"))
        children = entries.filter(F.col("level") == level)
        placed = children.join(parents, children["parent_id"] == parents["_pid"]).select(
            F.lit(level).alias("type"), "original_id", "name",
            F.array_append("_names", F.col("name")).alias("name_path"),
            F.array_append("_poss", F.col("pos")).alias("pos_path"))
        frames.append(placed)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def assign_location_ids(placed: DataFrame) -> DataFrame:
    """Dense ids 1..N in depth-first pre-order and the parent's new id.

    Pre-order is the lexicographic order of ``pos_path`` (a prefix first), so
    ``id`` is a node's position in that order, computed by a range-partitioned
    sort and per-partition offsets instead of a global single-task window; ``parent_id`` is found by joining
    each path without its last element to the numbered paths.
    """
    numbered = number_in_order(placed, "pos_path", "id").withColumn("id", F.col("id").cast("bigint"))
    parents = numbered.select(F.col("pos_path").alias("_ppath"), F.col("id").alias("parent_id"))
    parent_path = F.when(F.size("pos_path") > 1, F.slice("pos_path", 1, F.size("pos_path") - 1))
    keyed = numbered.withColumn("_parent_path", parent_path)
    return keyed.join(parents, keyed["_parent_path"] == parents["_ppath"], "left").drop("_parent_path", "_ppath")


def build_locations(numbered: DataFrame) -> DataFrame:
    """The flat node table: ids, type, name, service id and the ', '-joined address from the root down."""
    return numbered.select("id", "parent_id", "type", "name", "original_id",
                           join_path(F.col("name_path"), ", ").alias("full_address"),
                           "name_path", "pos_path")


def ancestor_path(name_path, separator: str):
    return join_path(name_path, separator)


def place_points(geocodes: DataFrame) -> DataFrame:
    """Per place request with a status-200 row, its point: the first top-level item's, else the first
    ``result.items`` entry's.  One row per key: earliest ``fetched_at``, then the smaller body."""
    picked = (geocodes.filter(F.col("status") == 200)
              .groupBy("request_key").agg(F.min(F.struct("fetched_at", "body")).alias("r")))
    staged = picked.select("request_key", flat_items(F.col("r.body")).alias("_flat"),
                           nested_items(F.col("r.body")).alias("_nested"))
    flat = F.get(F.col("_flat"), 0)["point"]
    nested = F.get(F.col("_nested"), 0)["point"]
    use_flat = flat["lat"].isNotNull() | flat["lon"].isNotNull()
    return staged.select("request_key",
                         F.when(use_flat, flat["lon"]).otherwise(nested["lon"]).alias("coordX"),
                         F.when(use_flat, flat["lat"]).otherwise(nested["lat"]).alias("coordY"))


def geocode_locations(locations: DataFrame, points: DataFrame) -> DataFrame:
    """Add ``coordX`` (longitude) and ``coordY`` (latitude) by address; null on a miss."""
    p = points.withColumnRenamed("request_key", "_key")
    return locations.join(p, locations["full_address"] == p["_key"], "left").drop("_key")


def resolve_paths(nodes: DataFrame, max_depth: int = 16, separator: str = " > ") -> DataFrame:
    """Depth, root and breadcrumb path of every node reachable from a null-parent root.

    Works from ``(id, parent_id, name)`` alone, for any depth: one join per
    level between the current frontier and the nodes.  A chain deeper than
    ``max_depth`` raises ``HierarchyTooDeep`` instead of being cut.  Each
    frontier is checkpointed when a checkpoint folder is configured, so the
    plan does not grow with the depth.
    """
    base = cut_lineage(nodes.select("id", "parent_id", "name"))
    frontier = cut_lineage(base.filter(F.col("parent_id").isNull()).select(
        "id", F.lit(0).alias("depth"), F.col("id").alias("root_id"), F.col("name").alias("path")))
    found = [frontier]
    depth = 0
    while True:
        children = base.filter(F.col("parent_id").isNotNull()).alias("c").join(
            frontier.alias("f"), F.col("c.parent_id") == F.col("f.id")).select(
            F.col("c.id").alias("id"), (F.col("f.depth") + 1).alias("depth"), F.col("f.root_id").alias("root_id"),
            F.concat(F.col("f.path"), F.lit(separator), F.col("c.name")).alias("path"))
        children = cut_lineage(children)
        if children.isEmpty():
            break
        depth += 1
        if depth > max_depth:
            raise HierarchyTooDeep(f"a parent chain is deeper than {max_depth} levels")
        found.append(children)
        frontier = children
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out.select(F.col("id").cast("bigint"), F.col("depth").cast("int"), F.col("root_id").cast("bigint"), "path")


def tree_listing(locations: DataFrame) -> DataFrame:
    """Pre-order listing with the name indented two spaces per level of depth."""
    depth = F.size("pos_path") - 1
    return locations.select(
        "id", "parent_id", "type", "name",
        F.concat(F.repeat(F.lit("  "), depth), F.col("name")).alias("tree"),
        join_path(F.col("name_path"), " > ").alias("path"))


def children_by_parent(locations: DataFrame) -> DataFrame:
    """Per parent (null for roots), its children's ids ascending and their number."""
    return locations.groupBy("parent_id").agg(
        F.array_sort(F.collect_list("id")).alias("child_ids"),
        F.count(F.lit(1)).alias("child_count"))


def _is_good_page(pages: DataFrame) -> DataFrame:
    return pages.filter((F.col("status") == 200) & is_json_array(F.col("body")))


def pending_children(placed: DataFrame, pages: DataFrame, levels=LEVELS) -> DataFrame:
    """One request per placed non-leaf node whose children have no successful page yet."""
    parents = placed.filter(F.col("type").isin(*levels[:-1])).select("type", "original_id").distinct()
    child_level = F.create_map(*[x for p, c in zip(levels, levels[1:]) for x in (F.lit(p), F.lit(c))])
    key = None
    for level, template in CHILD_REQUEST.items():
        prefix, suffix = template.split("{}")
        k = F.concat(F.lit(prefix), F.col("original_id").cast("string"), F.lit(suffix))
        key = F.when(F.col("type") == level, k) if key is None else key.when(F.col("type") == level, k)
    wanted = parents.select(key.alias("request_key"), child_level[F.col("type")].alias("level"),
                            F.col("original_id").alias("parent_id"))
    done = _is_good_page(pages).select("request_key").distinct()
    return wanted.join(done, "request_key", "left_anti")


def unreachable_pages(entries: DataFrame, placed: DataFrame, levels=LEVELS) -> DataFrame:
    """Pages with a parent that is never placed, and how many entries they lose."""
    parent_level = F.create_map(*[x for p, c in zip(levels, levels[1:]) for x in (F.lit(c), F.lit(p))])
    per_page = (entries.filter(F.col("parent_id").isNotNull())
                .groupBy("request_key", "level", "parent_id").agg(F.count(F.lit(1)).alias("entries"))
                .withColumn("_plevel", parent_level[F.col("level")]))
    known = placed.select(F.col("type").alias("_plevel"), F.col("original_id").alias("parent_id")).distinct()
    return per_page.join(known, ["_plevel", "parent_id"], "left_anti").select(
        "request_key", "level", "parent_id", F.col("entries").cast("bigint"))


def hierarchy_completeness(located: DataFrame, pending: DataFrame, levels=LEVELS) -> DataFrame:
    """Per node above the last level: how many places, streets and located places lie beneath it at any depth.

    ``located`` are the locations with their position paths and coordinates, ``pending`` the requests for children
    still open (see ``pending_children``).  ``open_requests`` counts those of the node itself and of all beneath it,
    since a failed request looks like a place without children.  Every node is counted at each of its ancestors, whose
    positions its own path begins with: one grouping that adds up in each task first, whatever a region's size.
    """
    parent_level = F.create_map(*[F.lit(x) for pair in zip(levels[1:], levels) for x in pair])
    waiting = pending.select(parent_level[F.col("level")].alias("type"), F.col("parent_id").alias("original_id"), F.lit(1).alias("waiting")).distinct()
    depth = F.size("pos_path")
    is_leaf = F.col("type") == levels[-1]
    above = F.transform(F.sequence(F.lit(1), F.when(is_leaf, depth - 1).otherwise(depth)), lambda n: F.slice("pos_path", 1, n))
    steps = located.join(waiting, ["type", "original_id"], "left").select(
        "id", is_leaf.alias("leaf"), (F.col("coordX").isNotNull() & F.col("coordY").isNotNull()).alias("found"), "waiting", depth.alias("depth"),
        F.explode(above).alias("above"))
    own = F.size("above") == F.col("depth")
    counts = steps.groupBy("above").agg(
        F.max(F.when(own, F.col("id"))).alias("id"), F.count_if(~own).alias("places"), F.count_if(F.col("leaf")).alias("streets"),
        F.count_if(~own & F.col("found")).alias("located"), F.count("waiting").alias("open_requests"))
    return located.select("id", "type", "name").join(counts, "id").select("id", "type", "name", "places", "streets", "located", "open_requests")
