"""Provider catalogs from stored service responses: street lists, then the houses of every street.

Responses are ``(request_key, status, body)`` rows, with ``fetched_at`` where a
request may have been answered more than once.  Requests are told apart by
their parameters, not by their text: ``cityId``, ``streetId`` and, where a list
comes in pages, ``page``.  Failed responses, empty bodies and bodies that are
not JSON arrays give no rows, the same as a parent without children.  Array
elements that are not objects are no entries.  Row order (``seq``) follows the
listing: cities, their street pages and positions for streets; street order,
then page and position for houses.  Positions come from a range-partitioned
sort with per-partition offsets, not a single-task window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocover.functions.json_bodies import array_entries, is_json_array
from geocover.functions.requests import asks_for, parameter
from geocover.operators.ordering import number_in_order

STREET_ENTRY = "struct<street_id:bigint,name:string,street_type_full:string>"
HOUSE_ENTRY = "struct<street_id:bigint,house:string,building:string,avail_status:int>"
HOUSES_REQUEST = "houses?cityId=%d&streetId=%d"


def usable_pages(responses: DataFrame, listing: str) -> DataFrame:
    """``request_key`` and ``body`` of the newest usable response to each request for a kind of listing."""
    good = responses.where(asks_for(F.col("request_key"), listing) & (F.col("status") == 200) & is_json_array(F.col("body")))
    order = ["fetched_at", "body"] if "fetched_at" in responses.columns else ["body"]
    return good.groupBy("request_key").agg(F.max(F.struct(*order)).alias("newest")).select("request_key", "newest.body")


def _page() -> Column:
    return F.coalesce(parameter(F.col("request_key"), "page"), F.lit(0)).alias("_page")


def ingest_streets(responses: DataFrame, city_id: int | None = None) -> DataFrame:
    """One row per street that a city's list names, numbered by city, page and position; one city or all of them."""
    pages = usable_pages(responses, "streets").select(parameter(F.col("request_key"), "cityId").alias("city_id"), _page(), "body")
    if city_id is not None:
        pages = pages.where(F.col("city_id") == city_id)
    entries = pages.select("city_id", "_page", F.posexplode(array_entries(F.col("body"), STREET_ENTRY)).alias("_pos", "e")).where("e is not null")
    numbered = number_in_order(entries, F.struct("city_id", "_page", "_pos"), "seq")
    return numbered.select(F.col("seq").cast("bigint"), "city_id", "e.street_id", "e.name", "e.street_type_full")


def house_pages(streets: DataFrame, responses: DataFrame) -> DataFrame:
    """The usable house pages of every listed street; a street listed twice has them twice.

    A request that names no city counts for every city that lists the street.
    """
    pages = usable_pages(responses, "houses").select(
        parameter(F.col("request_key"), "streetId").alias("_street"), parameter(F.col("request_key"), "cityId").alias("_city"), _page(), "body")
    listed = streets.select(F.col("seq").alias("street_seq"), "city_id", "street_id")
    same_city = F.col("_city").isNull() | F.col("_city").eqNullSafe(F.col("city_id"))
    return listed.join(pages, (F.col("street_id") == F.col("_street")) & same_city).drop("_street", "_city")


def ingest_houses(streets: DataFrame, responses: DataFrame) -> DataFrame:
    """All houses of all listed streets, in street order; the requesting street id overwrites the payload's."""
    entries = house_pages(streets, responses).select(
        "street_seq", "city_id", "street_id", "_page", F.posexplode(array_entries(F.col("body"), HOUSE_ENTRY)).alias("_pos", "e")).where("e is not null")
    numbered = number_in_order(entries, F.struct("street_seq", "_page", "_pos"), "seq")
    return numbered.select(F.col("seq").cast("bigint"), "city_id", "street_seq", "street_id", "e.house", "e.building", "e.avail_status")


def pending_house_requests(streets: DataFrame, responses: DataFrame) -> DataFrame:
    """Listed streets whose house list has no usable response yet: the crawl's remaining work."""
    wanted = streets.where("street_id is not null").select("city_id", "street_id").distinct()
    missing = wanted.join(house_pages(streets, responses).select("city_id", "street_id"), ["city_id", "street_id"], "left_anti")
    return missing.select(F.format_string(HOUSES_REQUEST, "city_id", "street_id").alias("request_key"), "city_id", "street_id")
