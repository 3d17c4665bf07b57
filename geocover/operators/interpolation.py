"""Places for houses that the geocoder missed, from their located neighbours on the same street."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocover.operators.coverage import CITY_CENTRE, at_point

# Longer numbers are no house numbers.
LONGEST_NUMBER = 9


def leading_number(house: Column) -> Column:
    """The digits that a house's text starts with, after any white space; null with none or more than nine."""
    digits = F.regexp_extract(house, r"(?U)^\s*+([0-9]++)", 1)
    return F.when(F.length(digits).between(1, LONGEST_NUMBER), digits.cast("bigint"))


def estimate_missing_points(coverage: DataFrame, fallback=CITY_CENTRE) -> DataFrame:
    """The coverage with every point that is given or can be estimated, and ``point_source``.

    ``geocoder``: the row's own point, unless it is missing, zero or the geocoder's fallback point.  ``estimated``: the
    mean of the distinct points of its house number on its street, or else the place between the nearest lower and the
    nearest higher located number, in proportion to the numbers.  ``none``: no number, no street or not both neighbours;
    the coordinates are null.

    Rows are reduced to one per street and house number before numbers are put in order, so a street that holds a large
    share of all rows is ordered by its distinct numbers only.  The coverage is read twice; pass a stored one.
    """
    usable = F.coalesce((F.col("latitude") != 0) & (F.col("longitude") != 0) & ~at_point(fallback), F.lit(False))
    rows = coverage.withColumns({"_number": leading_number(F.col("house")), "_usable": usable})
    points = rows.where("_number is not null and street_id is not null").select(
        "street_id", "_number", *[F.when(F.col("_usable"), F.col(c)).alias(c) for c in ("latitude", "longitude")]).distinct()
    numbers = points.groupBy("street_id", "_number").agg(F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"))

    here = F.when(F.col("lat").isNotNull(), F.struct("_number", "lat", "lon"))
    street = Window.partitionBy("street_id")
    numbers = numbers.withColumn("_low", F.last(here, ignorenulls=True).over(street.orderBy("_number"))).withColumn(
        "_high", F.last(here, ignorenulls=True).over(street.orderBy(F.desc("_number"))))
    low, high = F.col("_low"), F.col("_high")
    part = (F.col("_number") - low["_number"]) / F.greatest(high["_number"] - low["_number"], F.lit(1))
    places = numbers.where("_low is not null and _high is not null").select(
        "street_id", "_number", *[(low[c] + (high[c] - low[c]) * part).alias(f"_{c}") for c in ("lat", "lon")])

    # Only rows without a usable point are joined, so those of a hot street that have one are not shuffled again.
    lacking = rows.where(~F.col("_usable")).join(places, ["street_id", "_number"], "left").withColumns({
        "latitude": F.col("_lat"), "longitude": F.col("_lon"),
        "point_source": F.when(F.col("_lat").isNotNull(), "estimated").otherwise("none")})
    given = rows.where("_usable").withColumn("point_source", F.lit("geocoder"))
    columns = [*coverage.columns, "point_source"]
    return given.select(columns).unionByName(lacking.select(columns))
