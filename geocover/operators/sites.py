"""Map sites: points merged by exact coordinates, with the map's filters, facets and statistics.

A *point* is one provider's listing of a building (``map_points`` schema).  A
*site* is every point at exactly the same latitude and longitude: the point
seen first (smallest ``seq``) supplies its fields and availability, and
``providers`` lists the distinct providers in first-seen order.  Filters act
on sites, never on points before merging, because filtering first would change
which point heads a site and which providers it lists.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocover.functions.geo import is_drawable, mercator_x, mercator_y, on_earth
from geocover.functions.text import has_non_blank
from geocover.operators.components import connected_components
from geocover.operators.nearby import pairs_within
from geocover.operators.ordering import number_in_order

POINT_COLUMNS = ("seq", "streetId", "streetName", "subHouse", "isAvailable", "fullAddress", "gisFullName",
                 "provider", "house", "latitude", "longitude")
SITE_COLUMNS = ("latitude", "longitude", "seq", "streetId", "streetName", "subHouse", "isAvailable",
                "fullAddress", "gisFullName", "provider", "house", "providers")

# Marker classes: (class, colour, radius, availability label, provider-count label).
MARKER_CLASSES = {
    ("multi", True): ("multi_available", "#8e24aa", 10, "Available", "Both Providers"),
    ("multi", False): ("multi_unavailable", "#6a1b9a", 10, "Unavailable", "Both Providers"),
    ("single", True): ("single_available", "#43a047", 8, "Available", "Single Provider"),
    ("single", False): ("single_unavailable", "#e53935", 8, "Unavailable", "Single Provider"),
}


def mappable_points(points: DataFrame) -> DataFrame:
    """Points whose latitude and longitude are present, numeric and non-zero."""
    return points.filter(is_drawable(F.col("latitude")) & is_drawable(F.col("longitude")))


def merge_sites(points: DataFrame, head_columns=None, order_by: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per exact (latitude, longitude) of the mappable points.

    Two aggregations, both with map-side partial aggregation: first per
    (location, provider) to the provider's earliest point, then per location.
    A location shared by a large share of all points (a geocoder fallback
    point, say) is thus reduced before any shuffle, and the provider list
    that reaches the final step is bounded by the number of providers.

    ``head_columns`` limits the point columns carried from the heading point
    (those of ``order_by`` are always carried); reports that need few columns
    pass them so the scan reads only those.  ``order_by`` names the columns
    that tell which point was seen first.
    """
    wanted = POINT_COLUMNS if head_columns is None else head_columns
    head_fields = [*order_by, *[c for c in POINT_COLUMNS if c in wanted and c not in ("latitude", "longitude", *order_by)]]
    per_provider = (mappable_points(points)
                    .groupBy("latitude", "longitude", "provider")
                    .agg(F.min(F.struct(*head_fields)).alias("head")))
    per_site = (per_provider.groupBy("latitude", "longitude")
                .agg(F.min("head").alias("head"),
                     F.collect_list(F.struct(*[F.col("head")[c].alias(c) for c in order_by],
                                             F.col("provider"))).alias("firsts")))
    return per_site.select(
        "latitude", "longitude",
        *[F.col("head")[c].alias(c) for c in head_fields],
        F.transform(F.array_sort("firsts"), lambda x: x["provider"]).alias("providers"))


def _available(sites_available: Column = None) -> Column:
    return F.col("isAvailable").eqNullSafe(1) if sites_available is None else sites_available


def _multi() -> Column:
    return F.size("providers") > 1


def _single() -> Column:
    return F.size("providers") == 1


def availability_predicate(available: bool, unavailable: bool) -> Column:
    """Toggle pair: ``available`` keeps isAvailable = 1, ``unavailable`` keeps anything else."""
    terms = []
    if available:
        terms.append(_available())
    if unavailable:
        terms.append(~_available())
    if not terms:
        return F.lit(False)
    return terms[0] if len(terms) == 1 else F.lit(True)


def provider_count_predicate(multi: bool, single: bool) -> Column:
    """Toggle pair: ``multi`` keeps sites with more than one provider, ``single`` those with exactly one."""
    terms = []
    if multi:
        terms.append(_multi())
    if single:
        terms.append(_single())
    if not terms:
        return F.lit(False)
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def provider_predicate(provider: str | None) -> Column:
    """Sites listing ``provider`` exactly; no choice keeps all."""
    if provider is None or provider == "":
        return F.lit(True)
    return F.array_contains("providers", provider)


def street_predicate(street: str | None) -> Column:
    """Sites whose street name equals ``street`` exactly; no choice keeps all."""
    if street is None or street == "":
        return F.lit(True)
    return F.col("streetName") == F.lit(street)


@dataclass(frozen=True)
class MapFilters:
    """The map's filter state: four toggles (all on by default), an optional street and provider."""

    available: bool = True
    unavailable: bool = True
    multi: bool = True
    single: bool = True
    street: str | None = None
    provider: str | None = None

    def predicate(self) -> Column:
        return (availability_predicate(self.available, self.unavailable)
                & provider_count_predicate(self.multi, self.single)
                & provider_predicate(self.provider)
                & street_predicate(self.street))


def filter_availability(sites: DataFrame, available: bool, unavailable: bool) -> DataFrame:
    return sites.filter(availability_predicate(available, unavailable))


def filter_provider_count(sites: DataFrame, multi: bool, single: bool) -> DataFrame:
    return sites.filter(provider_count_predicate(multi, single))


def filter_provider(sites: DataFrame, provider: str | None) -> DataFrame:
    return sites.filter(provider_predicate(provider))


def filter_street(sites: DataFrame, street: str | None) -> DataFrame:
    return sites.filter(street_predicate(street))


def visible_sites(sites: DataFrame, filters: MapFilters) -> DataFrame:
    """Sites passing every filter at once."""
    return sites.filter(filters.predicate())


def coverage_stats(sites: DataFrame) -> DataFrame:
    """One row: total, available (= 1), unavailable (= 0), multi-provider and single-provider site counts."""
    return sites.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("isAvailable") == 1).alias("available"),
        F.count_if(F.col("isAvailable") == 0).alias("unavailable"),
        F.count_if(_multi()).alias("multi"),
        F.count_if(_single()).alias("single"))


def availability_conflicts(points: DataFrame) -> DataFrame:
    """Locations whose points disagree on availability, with the flag the merged site shows.

    A site shows its first point's flag only, so a building one listing marks
    available and another unavailable looks settled on the map.  Counted from
    the mappable points in one aggregation with map-side partial counts, so a
    crowded location sends one row per task through the shuffle.
    """
    available = F.col("isAvailable").eqNullSafe(1)
    per_site = mappable_points(points).groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_if(available).alias("available_points"),
        F.min(F.struct("seq", "isAvailable")).alias("head"))
    return per_site.filter((F.col("available_points") > 0) & (F.col("available_points") < F.col("points"))).select(
        "latitude", "longitude", F.col("points").cast("bigint"), F.col("available_points").cast("bigint"),
        (F.col("points") - F.col("available_points")).cast("bigint").alias("unavailable_points"),
        F.col("head.isAvailable").alias("shown_available"))


def visible_count(sites: DataFrame) -> DataFrame:
    """Visible sites for each of the 16 toggle combinations, from one pass over the sites."""
    combos = list(product((True, False), repeat=4))
    counts = sites.agg(*[
        F.count_if(MapFilters(*combo).predicate()).alias(f"c{i}") for i, combo in enumerate(combos)])
    rows = F.array(*[
        F.struct(F.lit(a).alias("available"), F.lit(u).alias("unavailable"), F.lit(m).alias("multi"),
                 F.lit(s).alias("single"), F.col(f"c{i}").alias("visible"))
        for i, (a, u, m, s) in enumerate(combos)])
    return counts.select(F.inline(rows))


def street_facet(sites: DataFrame) -> DataFrame:
    """Distinct street names of all sites, numbered from 1 in binary order."""
    names = sites.select("streetName").distinct()
    return number_in_order(names, "streetName", "pos").withColumn("pos", F.col("pos").cast("int"))


def provider_facet(points: DataFrame) -> DataFrame:
    """Distinct providers of mappable points, numbered from 1 in binary order; merged sites list the same ones."""
    providers = points.select("provider").where("provider is not null").distinct()
    return number_in_order(providers, "provider", "pos").withColumn("pos", F.col("pos").cast("int"))


def search_streets(facet: DataFrame, text: str | None) -> DataFrame:
    """Facet rows whose name contains ``text`` as a literal substring, ignoring case; empty text keeps all."""
    if not text:
        return facet
    return facet.filter(F.lower(F.col("streetName")).contains(F.lit(text.lower())))


def classify_sites(sites: DataFrame) -> DataFrame:
    """Marker class, colour, radius and labels from provider count and availability."""
    multi, avail = _multi(), F.col("isAvailable").eqNullSafe(1)

    def pick(index):
        expr = None
        for (kind, is_avail), values in MARKER_CLASSES.items():
            cond = (multi if kind == "multi" else ~multi) & (avail if is_avail else ~avail)
            expr = F.when(cond, F.lit(values[index])) if expr is None else expr.when(cond, F.lit(values[index]))
        return expr

    return sites.select("latitude", "longitude", pick(0).alias("class"), pick(1).alias("colour"),
                        pick(2).cast("int").alias("radius"), pick(3).alias("availability"),
                        pick(4).alias("provider_count"))


def site_label(sites: DataFrame) -> DataFrame:
    """Popup text: title, providers, coordinates to six decimals, address and geocoder name."""
    sub = F.when(has_non_blank(F.col("subHouse")), F.concat(F.lit(" "), F.col("subHouse"))).otherwise(F.lit(""))
    return sites.select(
        "latitude", "longitude",
        F.concat(F.col("streetName"), F.lit(", "), F.col("house"), sub).alias("title"),
        F.array_join("providers", ", ", "").alias("providers_text"),
        F.format_string("%.6f, %.6f", F.col("latitude"), F.col("longitude")).alias("coords"),
        F.col("fullAddress").alias("address"),
        F.nullif(F.col("gisFullName"), F.lit("")).alias("gis_name"))


def site_bounds(points: DataFrame) -> DataFrame:
    """Bounding box of mappable points, which is that of their merged sites; no row when there are none."""
    return (points.agg(F.count(F.lit(1)).alias("_n"),
                      F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
                      F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon"))
            .filter(F.col("_n") > 0).drop("_n"))


def cluster_sites(sites: DataFrame, zooms=range(0, 16), cell_px: int = 50) -> DataFrame:
    """Per zoom, sites sharing a ``cell_px`` grid cell of Web Mercator pixels: count, centre and bounds.

    Cells of the deepest zoom are aggregated from the sites once; every
    coarser zoom is a roll-up of those cells, because halving the zoom halves
    pixel coordinates exactly and ``floor(floor(a) / 2^k) = floor(a / 2^k)``.
    Sites are scanned and shuffled once however many zooms are asked for.
    """
    zooms = sorted(set(int(z) for z in zooms))
    if not zooms:
        return sites.sparkSession.createDataFrame([], (
            "zoom int, cell_x bigint, cell_y bigint, sites bigint, centre_lat double, centre_lon double, "
            "min_lat double, max_lat double, min_lon double, max_lon double"))
    deepest = zooms[-1]
    z = F.lit(deepest)
    fine = (sites.select(
        F.floor(mercator_x(F.col("longitude"), z) / cell_px).alias("fx"),
        F.floor(mercator_y(F.col("latitude"), z) / cell_px).alias("fy"),
        "latitude", "longitude")
        .groupBy("fx", "fy")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("latitude").alias("sum_lat"), F.sum("longitude").alias("sum_lon"),
             F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
             F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon")))
    shift = F.pow(F.lit(2), F.lit(deepest) - F.col("zoom")).cast("bigint")
    return (fine.withColumn("zoom", F.explode(F.array(*[F.lit(v) for v in zooms])))
            .withColumn("cell_x", F.floor(F.col("fx") / shift))
            .withColumn("cell_y", F.floor(F.col("fy") / shift))
            .groupBy("zoom", "cell_x", "cell_y")
            .agg(F.sum("n").alias("sites"), F.sum("sum_lat").alias("sum_lat"), F.sum("sum_lon").alias("sum_lon"),
                 F.min("min_lat").alias("min_lat"), F.max("max_lat").alias("max_lat"),
                 F.min("min_lon").alias("min_lon"), F.max("max_lon").alias("max_lon"))
            .select(F.col("zoom").cast("int").alias("zoom"), F.col("cell_x").cast("bigint").alias("cell_x"),
                    F.col("cell_y").cast("bigint").alias("cell_y"), F.col("sites").cast("bigint").alias("sites"),
                    (F.col("sum_lat") / F.col("sites")).alias("centre_lat"),
                    (F.col("sum_lon") / F.col("sites")).alias("centre_lon"),
                    "min_lat", "max_lat", "min_lon", "max_lon"))


def street_coverage(sites: DataFrame) -> DataFrame:
    """Per street name: sites, available sites and multi-provider sites."""
    return sites.groupBy("streetName").agg(
        F.count(F.lit(1)).alias("sites"),
        F.count_if(F.col("isAvailable") == 1).alias("available"),
        F.count_if(_multi()).alias("multi"))


def provider_reach(sites: DataFrame) -> DataFrame:
    """Per provider: sites listing it, how many of them are available, how many are shared."""
    return (sites.select(F.explode("providers").alias("provider"), "isAvailable",
                         _multi().alias("shared"))
            .groupBy("provider").agg(
                F.count(F.lit(1)).alias("sites"),
                F.count_if(F.col("isAvailable") == 1).alias("available"),
                F.count_if("shared").alias("shared")))


def map_load_summary(sites: DataFrame, points: DataFrame) -> DataFrame:
    """What the map shows on load: panel statistics, facet sizes and the extent, in one row.

    ``points`` are the mappable points that ``sites`` were merged from; they
    list the same providers.  Two one-row aggregates are stacked and folded
    with ``max``, which avoids a join between them.
    """
    main = sites.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("isAvailable") == 1).alias("available"),
        F.count_if(F.col("isAvailable") == 0).alias("unavailable"),
        F.count_if(_multi()).alias("multi"),
        F.count_if(_single()).alias("single"),
        F.count_if(MapFilters().predicate()).alias("visible"),
        (F.count_distinct("streetName") + F.max(F.col("streetName").isNull().cast("int"))).alias("streets"),
        F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon"))
    providers = points.agg(
        (F.count_distinct("provider") + F.coalesce(F.max(F.col("provider").isNull().cast("int")), F.lit(0))).alias("providers"))
    stacked = main.unionByName(providers, allowMissingColumns=True)
    counts = ("total", "available", "unavailable", "multi", "single", "visible", "streets", "providers")
    return stacked.agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        *[F.max(c).alias(c) for c in ("min_lat", "max_lat", "min_lon", "max_lon")])


def merge_nearby_sites(sites: DataFrame, metres: float = 1.0, order_by: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per group of sites that steps of at most ``metres`` connect, however long the chain.

    The site first in ``order_by`` (ties by latitude, then longitude) gives the group its place, availability and
    address.  ``providers`` lists those of all its sites in binary order and ``sites`` counts them.  A site without
    neighbours is its own group; sites off the range of latitudes and longitudes are left out.

    Sites are numbered in that order first, so the search for groups handles whole numbers only, and only those of
    sites with a neighbour.
    """
    known = sites.where(on_earth(F.col("latitude"), F.col("longitude")))
    numbered = number_in_order(known, F.struct(*order_by, "latitude", "longitude"), "place")
    links = pairs_within(numbered, metres, ["place"]).select(F.col("a_place").alias("a"), F.col("b_place").alias("b"))
    groups = connected_components(links).withColumnRenamed("id", "place")
    head = F.min(F.struct("place", "latitude", "longitude", "isAvailable", "fullAddress")).alias("head")
    return (numbered.join(groups, "place", "left")
            .groupBy(F.coalesce("component", "place").alias("first"))
            .agg(head, F.array_sort(F.array_distinct(F.flatten(F.collect_set("providers")))).alias("providers"), F.count(F.lit(1)).alias("sites"))
            .select("head.latitude", "head.longitude", "head.isAvailable", "head.fullAddress", "providers", "sites"))
