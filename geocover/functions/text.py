"""Address text: street names, sub-houses, city prefixes and the geocoder query."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The city written in front of every geocoder query.
CITY_PREFIX = "Алматы г., "
# Leading spellings of the city that may already be part of a street name, tried in this order.
CITY_SPELLINGS = ("Алматы г., ", "Алматы г, ", "г.Алматы, ")

# Any character that is not (Unicode) white space.
_NON_BLANK = r"(?U)\S"


def has_non_blank(text: Column) -> Column:
    """True when ``text`` holds a character other than white space (tabs and no-break spaces are white space)."""
    return F.coalesce(text.rlike(_NON_BLANK), F.lit(False))


def full_street_name(street_type: Column, name: Column) -> Column:
    """``"<type> <name>"``, or the name alone when the type is missing; null when the name is."""
    return F.when(street_type.isNull(), name).otherwise(F.concat(street_type, F.lit(" "), name))


def clean_sub_house(building: Column) -> Column:
    """Null when missing or blank, otherwise the untrimmed value."""
    return F.when(has_non_blank(building), building)


def availability_flag(status: Column) -> Column:
    """1 when the service status is 1, otherwise 0 (null included)."""
    return F.when(status == 1, F.lit(1)).otherwise(F.lit(0)).cast("int")


def strip_city_prefix(street: Column, spellings=CITY_SPELLINGS) -> Column:
    """Remove at most one leading spelling of the city, trying ``spellings`` in order; case-sensitive."""
    out = None
    for spelling in spellings:
        stripped = F.substring(street, len(spelling) + 1, 1 << 30)
        out = F.when(street.startswith(spelling), stripped) if out is None else out.when(
            street.startswith(spelling), stripped)
    return street if out is None else out.otherwise(street)


def format_address(street_name: Column, house: Column, sub_house: Column,
                   city_prefix: str = CITY_PREFIX, spellings=CITY_SPELLINGS) -> Column:
    """The text sent to the geocoder: city prefix, street without its own city prefix, house and sub-house.

    The sub-house follows the house directly, without a separator, so house
    ``10`` with sub-house ``2`` reads ``10 2`` on the map but ``102`` here.
    Null when the street name or house is null.
    """
    return F.concat(F.lit(city_prefix), strip_city_prefix(street_name, spellings), F.lit(", "), house,
                    F.coalesce(sub_house, F.lit("")))


def percent_encode(text: Column) -> Column:
    """Percent-encode UTF-8 text for a query string, leaving ``A-Z a-z 0-9 - . _ ~ /`` as they are.

    Spark's ``url_encode`` is form encoding (space as ``+``, ``*`` kept, ``~``
    and ``/`` encoded); four replacements turn it into path-safe quoting.
    """
    encoded = F.url_encode(text)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    encoded = F.replace(encoded, F.lit("%7E"), F.lit("~"))
    return F.replace(encoded, F.lit("%2F"), F.lit("/"))


def join_path(names: Column, separator: str) -> Column:
    """Join an array of names with ``separator``; null when any name is null (``array_join`` would skip it)."""
    return F.when(F.exists(names, lambda n: n.isNull()), F.lit(None).cast("string")).otherwise(
        F.array_join(names, separator))
