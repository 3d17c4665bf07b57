"""Provider addresses: house listings joined to their streets and formatted for the geocoder.

The house catalog is the largest input and is skewed (one street can hold a
tenth of all listings).  The street join is a plain equi-join: Spark
broadcasts the street side when its measured size is under the broadcast
threshold and otherwise sort-merge joins with adaptive skew splitting of the
hot street's partition.  Aggregating reports reduce before they shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocover.functions.numbers import normalize_house
from geocover.functions.text import (CITY_PREFIX, CITY_SPELLINGS, availability_flag, clean_sub_house,
                                     format_address, full_street_name)

JOINED_COLUMNS = ("seq", "street_seq", "street_id", "house", "building", "avail_status", "name",
                  "street_type_full")
ADDRESS_COLUMNS = ("seq", "street_seq", "street_id", "street_name", "house", "sub_house", "is_available")


def join_houses_streets(houses: DataFrame, streets: DataFrame) -> DataFrame:
    """Left join of houses to streets on ``street_id``.

    Houses of unknown streets keep one row with null street columns; a street
    id listed twice repeats its houses once per listing.
    """
    s = streets.select(F.col("seq").alias("street_seq"), F.col("street_id").alias("_sid"), "name",
                       "street_type_full")
    h = houses.select("seq", "street_id", "house", "building", "avail_status")
    return h.join(s, h["street_id"] == s["_sid"], "left").select(*JOINED_COLUMNS)


def prepare_addresses(joined: DataFrame) -> DataFrame:
    """The five geocoder address columns, plus the house and street row ids."""
    return joined.select(
        "seq", "street_seq", "street_id",
        full_street_name(F.col("street_type_full"), F.col("name")).alias("street_name"),
        "house",
        clean_sub_house(F.col("building")).alias("sub_house"),
        availability_flag(F.col("avail_status")).alias("is_available"))


def with_full_address(addresses: DataFrame, city_prefix: str = CITY_PREFIX,
                      spellings=CITY_SPELLINGS) -> DataFrame:
    """Add ``full_address``, the text sent to the geocoder."""
    return addresses.withColumn("full_address", format_address(
        F.col("street_name"), F.col("house"), F.col("sub_house"), city_prefix, spellings))


def address_collisions(formatted: DataFrame) -> DataFrame:
    """Geocoder texts produced by two or more distinct (street, house, sub-house) combinations.

    Grouped twice: first to distinct combinations (partial aggregation keeps
    repeats of the hot street local), then per address text.
    """
    combos = (formatted.filter(F.col("full_address").isNotNull())
              .groupBy("full_address", "street_id", "house", "sub_house")
              .agg(F.count(F.lit(1)).alias("n")))
    return (combos.groupBy("full_address")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("listings"))
            .filter(F.col("variants") >= 2)
            .select("full_address", F.col("variants").cast("bigint"), F.col("listings").cast("bigint")))


def orphan_houses(houses: DataFrame, streets: DataFrame) -> DataFrame:
    """Per street id missing from the street catalog, the number of its house rows.

    Houses are counted per street id first, so the anti-join sees one row per
    id instead of every listing.
    """
    per_street = houses.groupBy("street_id").agg(F.count(F.lit(1)).alias("houses"))
    known = streets.select("street_id").distinct()
    return per_street.join(known, "street_id", "left_anti").select("street_id", "houses")


def repeated_listings(houses: DataFrame) -> DataFrame:
    """Listings that appear more than once: same street, house, sub-house and status under several ``seq``.

    Each repeat becomes one more coverage row and map point; ``first_seq`` is
    the listing to keep.  Null cells compare equal, as in a grouping.  One
    aggregation with map-side partial counts, so the hot street's repeats
    are reduced before the shuffle.
    """
    keys = ("street_id", "house", "building", "avail_status")
    return (houses.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("listings"), F.min("seq").alias("first_seq"))
            .filter(F.col("listings") >= 2)
            .select(*keys, F.col("listings").cast("bigint"), F.col("first_seq").cast("bigint")))


def relisted_streets(houses: DataFrame, streets: DataFrame) -> DataFrame:
    """Street ids the catalog lists more than once, and the house rows the street join adds for them.

    The house-street join repeats a street's houses once per listing of its
    id, so an id listed twice under two spellings doubles its coverage rows.
    Per such id: listings, distinct spellings (null names not counted), house
    rows, and extra rows (houses times listings beyond the first).  Both sides
    are counted per id before they meet, so the join sees one row per id.
    """
    listed = (streets.groupBy("street_id")
              .agg(F.count(F.lit(1)).alias("listings"), F.count_distinct("name").alias("spellings"))
              .filter(F.col("listings") >= 2))
    per_street = houses.groupBy("street_id").agg(F.count(F.lit(1)).alias("houses"))
    joined = listed.join(per_street, listed["street_id"].eqNullSafe(per_street["street_id"]), "left")
    house_rows = F.coalesce(per_street["houses"], F.lit(0))
    return joined.select(listed["street_id"], F.col("listings").cast("bigint"), F.col("spellings").cast("bigint"),
                         house_rows.cast("bigint").alias("houses"),
                         (house_rows * (F.col("listings") - 1)).cast("bigint").alias("extra_rows"))


def rewritten_houses(sources: list[tuple[str, DataFrame]]) -> DataFrame:
    """House texts that the point export rewrites, per coverage source.

    The export turns plain-number house text into an integer (``12.0`` and
    ``0012`` both become ``12``, ``12.7`` becomes ``12``), which can merge
    distinct house numbers on the map.  For each ``(name, df)`` source with a
    ``house`` column: every distinct non-empty house text whose exported form
    differs, that form, and its listing count.  The rewrite test depends on
    the text alone, so Spark applies it before the map-side partial count;
    only rewritten texts, one row per text and task, reach the shuffle.
    """
    counted = None
    for name, df in sources:
        part = (df.filter(F.col("house").isNotNull() & (F.col("house") != ""))
                .groupBy("house").agg(F.count(F.lit(1)).cast("bigint").alias("listings"))
                .select(F.lit(name).alias("source"), "house", "listings"))
        counted = part if counted is None else counted.unionByName(part)
    return (counted.withColumn("exported_house", normalize_house(F.col("house")))
            .filter(F.col("exported_house") != F.col("house"))
            .select("source", "house", "exported_house", "listings"))
