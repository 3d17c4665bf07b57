"""Comparing two crawls of the provider's house catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocover.functions.text import clean_sub_house

HOUSE_KEY = ("street_id", "house", "sub_house")


def catalog_changes(old: DataFrame, new: DataFrame, fetched: DataFrame) -> DataFrame:
    """Houses that a new crawl adds, removes, opens (service starts) or closes (service ends).

    ``old`` and ``new`` have street_id, house, building and avail_status; ``fetched`` has the street ids whose
    houses the new crawl really got.  Houses of other streets are left out, since a failed request would make all
    of them look removed.  A house is a distinct (street, house, cleaned sub-house), null being a value like any
    other, and is available when any of its listings is.  Both crawls go through one grouping, which counts
    repeated listings of a hot street in each task first.
    """
    def side(houses: DataFrame, name: str, other: str) -> DataFrame:
        available = (F.col("avail_status").eqNullSafe(1)).cast("int")
        return houses.select("street_id", "house", clean_sub_house(F.col("building")).alias("sub_house"),
                             available.alias(name), F.lit(None).cast("int").alias(other))

    known = fetched.select("street_id").distinct()
    both = side(old, "was_available", "is_available").unionByName(side(new, "is_available", "was_available"))
    houses = both.join(known, "street_id", "left_semi").groupBy(*HOUSE_KEY).agg(
        F.max("was_available").alias("was_available"), F.max("is_available").alias("is_available"))
    return houses.withColumn("change", _change(F.col("was_available"), F.col("is_available"))).where("change is not null").select(
        *HOUSE_KEY, "change", "was_available", "is_available")


def _change(was: Column, now: Column) -> Column:
    return (F.when(was.isNull(), "added").when(now.isNull(), "removed")
            .when(was < now, "opened").when(was > now, "closed"))
