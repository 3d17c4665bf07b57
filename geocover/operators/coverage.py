"""Combining coverage sources and exporting map points.

Coverage sources (the geocoded provider table, a partner's file of text
cells) are stacked by column name into one typed table, optionally reduced to
one row per five-decimal coordinate cell, and converted to the points the map
loads.  De-duplication is an aggregation keyed by the cell: each map task
keeps only the best row per cell before the shuffle, so a cell holding a large
share of all rows (a geocoder's city-centre fallback point) costs one row per
task on the wire.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocover.functions.geo import coordinate_cell
from geocover.functions.numbers import is_missing_text, normalize_house, plain_number, truncated_int, \
    truncated_long

COVERAGE_TEXT = ("street_name", "house", "sub_house", "full_address", "gis_full_name", "provider")
UNION_COLUMNS = ("source_rank", "seq", "street_id", "street_name", "house", "sub_house", "is_available",
                 "full_address", "latitude", "longitude", "gis_full_name", "provider")
POINT_COLUMNS = ("source_rank", "seq", "streetId", "streetName", "subHouse", "isAvailable", "fullAddress",
                 "gisFullName", "provider", "house", "latitude", "longitude")
# The provider name a source without a provider column is given.
DEFAULT_PROVIDER = "telecom"


def tag_provider(source: DataFrame, default: str = DEFAULT_PROVIDER) -> DataFrame:
    """Add a constant ``provider`` column only when the source has none; null cells stay null."""
    if "provider" in source.columns:
        return source
    return source.withColumn("provider", F.lit(default))


def _text(df: DataFrame, name: str) -> Column:
    return F.col(name).cast("string") if name in df.columns else F.lit(None).cast("string")


def _coordinate(df: DataFrame, name: str) -> Column:
    if name not in df.columns:
        return F.lit(None).cast("double")
    kind = dict(df.dtypes)[name]
    if kind == "string":
        return plain_number(F.col(name))
    return F.col(name).cast("double")


def _row_number(df: DataFrame, name: str) -> Column:
    return (F.col(name) if name in df.columns else F.lit(None)).cast("bigint").alias(name)


def typed_coverage(source: DataFrame, rank: int, order_by: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One source in the common coverage schema, with the row numbers ``order_by`` (null where it has none).

    Ids and flags become text (integers as plain decimal text); text
    coordinates are parsed only when they are plain decimal numbers, so
    ``None``, empty cells and decimal commas give null.
    """
    return source.select(
        F.lit(rank).cast("int").alias("source_rank"),
        *[_row_number(source, c) for c in order_by],
        _text(source, "street_id").alias("street_id"),
        _text(source, "street_name").alias("street_name"),
        _text(source, "house").alias("house"),
        _text(source, "sub_house").alias("sub_house"),
        _text(source, "is_available").alias("is_available"),
        _text(source, "full_address").alias("full_address"),
        _coordinate(source, "latitude").alias("latitude"),
        _coordinate(source, "longitude").alias("longitude"),
        _text(source, "gis_full_name").alias("gis_full_name"),
        _text(source, "provider").alias("provider"))


def union_providers(sources: list[DataFrame]) -> DataFrame:
    """Stack sources by column name; the i-th source gets ``source_rank`` i + 1."""
    typed = [typed_coverage(s, i + 1) for i, s in enumerate(sources)]
    out = typed[0]
    for t in typed[1:]:
        out = out.unionByName(t)
    return out


def with_coordinates(coverage: DataFrame) -> DataFrame:
    """Rows carrying both coordinates; zero counts as present."""
    return coverage.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def with_cells(coverage: DataFrame, decimals: int = 5) -> DataFrame:
    return coverage.withColumns({"cell_lat": coordinate_cell(F.col("latitude"), decimals),
                                 "cell_lon": coordinate_cell(F.col("longitude"), decimals)})


def dedup_by_cell(coverage: DataFrame, decimals: int = 5, priority: list[str] | None = None) -> DataFrame:
    """One row per coordinate cell among rows with both coordinates.

    The survivor has the smallest provider in binary order (nulls last), then
    the smallest ``source_rank``, then the smallest ``seq``.  ``priority``
    (a list of provider names, best first) overrides the alphabetical rule.
    It keeps its own unrounded coordinates.
    """
    columns = [c for c in coverage.columns if c not in ("source_rank", "seq", "provider")]
    if priority:
        rank = F.array_position(F.array(*[F.lit(p) for p in priority]), F.col("provider"))
        provider_key = F.when(rank > 0, rank).otherwise(F.lit(len(priority) + 1))
    else:
        provider_key = F.lit(0)
    order = F.struct(
        provider_key.alias("_pk"),
        F.col("provider").isNull().alias("_pn"),
        F.col("provider").alias("_p"),
        F.col("source_rank").alias("_r"),
        F.col("seq").alias("_s"),
        *[F.col(c).alias(c) for c in columns])
    best = (with_cells(with_coordinates(coverage), decimals)
            .groupBy("cell_lat", "cell_lon")
            .agg(F.min(order).alias("b")))
    return best.select(*[F.col("b._r").alias("source_rank") if c == "source_rank" else
                         F.col("b._s").alias("seq") if c == "seq" else
                         F.col("b._p").alias("provider") if c == "provider" else
                         F.col(f"b.{c}").alias(c) for c in coverage.columns])


def combine_providers(sources: list[DataFrame], dedup: str | bool = "auto",
                      default_provider: str = DEFAULT_PROVIDER, has_rows: list[bool] | None = None) -> DataFrame:
    """Tag, stack and (when more than one source has rows) de-duplicate coverage sources.

    ``dedup='auto'`` de-duplicates only when at least two sources are
    non-empty; a lone non-empty source passes through unchanged, rows without
    coordinates included.  ``True`` and ``False`` force the choice.  The
    emptiness test reads at most one row per source; a caller that knows more
    cheaply which sources have rows (a source built row for row from a stored
    table has rows when that table has) passes ``has_rows``, one flag per
    source, so a source behind joins and shuffles is not run just to find a row.
    """
    tagged = [tag_provider(s, default_provider) for s in sources]
    union = union_providers(tagged)
    if dedup != "auto":
        return dedup_by_cell(union) if dedup else union
    if has_rows is None:
        has_rows = [not s.isEmpty() for s in tagged]
    if len(has_rows) != len(tagged):
        raise ValueError("has_rows needs one flag per source")
    return combine_union(union, has_rows)


def combine_union(union: DataFrame, has_rows: list[bool]) -> DataFrame:
    """Stacked sources, de-duplicated when more than one of them has rows; ``has_rows`` has one flag per source."""
    non_empty = [rank for rank, flag in enumerate(has_rows, 1) if flag]
    if len(non_empty) >= 2:
        return dedup_by_cell(union)
    return union.filter(F.col("source_rank") == non_empty[0]) if non_empty else union.limit(0)


def is_exportable() -> Column:
    """A coverage row that makes a map point: both coordinates, and an id and a flag that are numbers or missing."""
    return (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
            & _number_ok(F.col("street_id"), truncated_long(F.col("street_id")))
            & _number_ok(F.col("is_available"), truncated_int(F.col("is_available"))))


def _number_ok(text: Column, parsed: Column) -> Column:
    """The text is missing (null, empty, ``None``) or parses as a number."""
    return is_missing_text(text) | parsed.isNotNull()


def to_points(coverage: DataFrame, order_by: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Map points: rows with both coordinates, camelCase names and coerced types.

    Rows whose street id or flag is text that is not a number are dropped;
    ``rejected_points`` reports them.  The row numbers ``order_by`` are kept.
    """
    street_id = truncated_long(F.col("street_id"))
    available = truncated_int(F.col("is_available"))
    return (coverage.filter(is_exportable()).select(
        "source_rank", *order_by,
        street_id.alias("streetId"),
        F.coalesce(F.col("street_name"), F.lit("")).alias("streetName"),
        F.coalesce(F.col("sub_house"), F.lit("")).alias("subHouse"),
        F.when(is_missing_text(F.col("is_available")), F.lit(0)).otherwise(available).cast("int").alias("isAvailable"),
        F.coalesce(F.col("full_address"), F.lit("")).alias("fullAddress"),
        F.when(F.col("gis_full_name").isNull() | (F.col("gis_full_name") == "None"), F.lit(""))
        .otherwise(F.col("gis_full_name")).alias("gisFullName"),
        F.coalesce(F.col("provider"), F.lit("")).alias("provider"),
        normalize_house(F.col("house")).alias("house"),
        "latitude", "longitude"))


def rejected_points(source: DataFrame) -> DataFrame:
    """Rows of a coverage source that the point export skips, with the first failing check.

    Checks in order: street id, availability flag, coordinates.  A missing
    coordinate (null, empty or ``None``) keeps a row off the map without a report,
    whatever the other one holds.
    """
    def bad(name: str, parsed: Column) -> Column:
        return ~_number_ok(F.col(name), parsed)

    reason = (F.when(bad("street_id", truncated_long(F.col("street_id"))), F.lit("street_id"))
              .when(bad("is_available", truncated_int(F.col("is_available"))), F.lit("is_available"))
              .when(~is_missing_text(F.col("latitude")) & ~is_missing_text(F.col("longitude")) &
                    (plain_number(F.col("latitude")).isNull() | plain_number(F.col("longitude")).isNull()),
                    F.lit("coordinate")))
    return source.select("seq", reason.alias("reason")).filter(F.col("reason").isNotNull())


def provider_overlap(coverage: DataFrame) -> DataFrame:
    """Per set of providers, the exact locations listed by exactly that set and their rows.

    The per-location provider set is collected with map-side partial
    aggregation, which keeps each provider once per task, so a crowded
    location sends one row holding at most the provider count through the
    shuffle.  Null providers are not listed.
    """
    located = coverage.filter(
        F.col("latitude").isNotNull() & (F.col("latitude") != 0) & ~F.isnan("latitude") &
        F.col("longitude").isNotNull() & (F.col("longitude") != 0) & ~F.isnan("longitude"))
    per_site = located.groupBy("latitude", "longitude").agg(
        F.array_join(F.array_sort(F.collect_set("provider")), ",").alias("provider_set"),
        F.count(F.lit(1)).alias("n"))
    return per_site.groupBy("provider_set").agg(
        F.count(F.lit(1)).alias("sites"), F.sum("n").cast("bigint").alias("rows"))


# The geocoder's fallback answer for an address it cannot place: the city centre.
CITY_CENTRE = (43.238012, 76.945533)


def at_point(point=CITY_CENTRE) -> Column:
    return (F.col("latitude") == point[0]) & (F.col("longitude") == point[1])


def fallback_hits(coverage: DataFrame, point=CITY_CENTRE) -> DataFrame:
    """Per source and provider: rows with coordinates, how many sit exactly at the fallback point, and the share.

    Such rows are not real locations; a high share means the addresses need
    fixing before the map shows them.
    """
    located = with_coordinates(coverage)
    return (located.groupBy("source_rank", "provider")
            .agg(F.count(F.lit(1)).alias("located"), F.count_if(at_point(point)).alias("at_fallback"))
            .select("source_rank", "provider", F.col("located").cast("bigint"), F.col("at_fallback").cast("bigint"),
                    (F.col("at_fallback") / F.col("located")).alias("share")))


def match_streets(coverage: DataFrame) -> DataFrame:
    """Each street id of the second source with the first source's street that shares most building locations with it.

    A location is an exact coordinate pair that both sources list, each for a single street; the geocoder's fallback
    point, which many streets share, so links nothing.  On a tie the smallest street id wins.  Names play no part, and
    repeated rows change nothing.  Rows are reduced to the smallest and largest id per location before the shuffle.
    """
    street = truncated_long(F.col("street_id"))
    located = coverage.where((F.col("latitude") != 0) & (F.col("longitude") != 0)).select("source_rank", "latitude", "longitude", street.alias("street"))

    def ids(rank: int, name: str) -> list[Column]:
        own = F.when(F.col("source_rank") == rank, F.col("street"))
        return [F.min(own).alias(name), F.max(own).alias(f"last_{name}")]

    places = located.where("street is not null").groupBy("latitude", "longitude").agg(*ids(1, "street_id"), *ids(2, "partner_street_id"))
    shared = places.where("street_id = last_street_id and partner_street_id = last_partner_street_id")
    counted = shared.groupBy("partner_street_id", "street_id").agg(F.count(F.lit(1)).alias("locations"))
    best = counted.groupBy("partner_street_id").agg(F.min(F.struct((-F.col("locations")).alias("fewer"), "street_id")).alias("best"))
    return best.select("partner_street_id", "best.street_id", (-F.col("best.fewer")).alias("locations"))
