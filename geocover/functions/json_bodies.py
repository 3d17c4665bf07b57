"""Reading stored service response bodies.

Bodies are JSON text of several shapes.  Validity is checked strictly: Spark's
lenient parsers accept trailing garbage (``try_parse_json``) or read a single
object as a one-element array (``from_json`` with an array schema), so a body
counts as JSON only when it makes an array of exactly one value by itself, and
of exactly two together with a second one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geocover.functions.text import has_non_blank

POINT = "struct<lat:double,lon:double>"
# Geocoder body with the result envelope: result.items[].{full_name, point}.
NESTED_GEOCODE = "struct<result:struct<items:array<string>>>"
NESTED_ITEM = f"struct<full_name:string,point:{POINT}>"
# Place geocoder body with top-level items[].point.
FLAT_GEOCODE = "struct<items:array<string>>"
FLAT_ITEM = f"struct<point:{POINT},full_name:string>"
# A catalog page: an array of {id, name} entries (extra fields ignored).
CATALOG_ENTRY = "struct<id:bigint,name:string>"


def is_json(body: Column) -> Column:
    """True when ``body`` is exactly one valid JSON value (white space around it allowed)."""
    # A body that closes the array early leaves the rest unread: "1,2],[3" passes for two values, but not for one.
    alone, followed = (F.json_array_length(F.concat(F.lit("["), body, F.lit(end))) for end in ("]", ",0]"))
    return F.coalesce((alone == 1) & (followed == 2), F.lit(False))


# JSON white space, then the opening bracket of an object or an array.
_OBJECT_START = r"^[ \t\r\n]*\{"
_ARRAY_START = r"^[ \t\r\n]*\["


def is_json_object(body: Column) -> Column:
    """A valid JSON object: one value (checked by one parse) that opens with a brace."""
    return is_json(body) & body.rlike(_OBJECT_START)


def is_json_array(body: Column) -> Column:
    """A valid JSON array: one value (checked by one parse) that opens with a bracket."""
    return is_json(body) & body.rlike(_ARRAY_START)


def is_blank_body(body: Column) -> Column:
    """Null, empty or white space only."""
    return ~has_non_blank(body)


def parsed_elements(elements: Column, schema: str) -> Column:
    """Each element text of a JSON array read by ``schema`` on its own; one that is not an object gives null.

    Reading the whole array by an array schema would lose every element for one odd one.
    """
    return F.transform(elements, lambda e: F.when(e.rlike(_OBJECT_START), F.from_json(e, schema)))


def array_entries(body: Column, schema: str) -> Column:
    """The elements of a JSON array body, read like ``parsed_elements``."""
    return parsed_elements(F.from_json(body, "array<string>"), schema)


def nested_items(body: Column) -> Column:
    """The first of ``result.items`` of an object body, as an array of at most one, else null.

    Each call parses the body.  Code that reads several fields stages this
    in a column of its own first, so a body is parsed once per row.
    """
    return F.when(is_json_object(body), parsed_elements(F.slice(F.from_json(body, NESTED_GEOCODE)["result"]["items"], 1, 1), NESTED_ITEM))


def flat_items(body: Column) -> Column:
    """The first of the top-level ``items``, like ``nested_items``."""
    return F.when(is_json_object(body), parsed_elements(F.slice(F.from_json(body, FLAT_GEOCODE)["items"], 1, 1), FLAT_ITEM))


def catalog_entries(body: Column) -> Column:
    """The entries of a catalog page that is a valid JSON array, else null."""
    return F.when(is_json_array(body), array_entries(body, CATALOG_ENTRY))
