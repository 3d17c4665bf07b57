"""Parsing numbers held as text, the way the coverage export reads them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with at most one decimal point, optional exponent.
PLAIN_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# The same, with surrounding (Unicode) white space allowed; group 1 is the number.
_PADDED_NUMBER = r"(?U)^\s*(" + PLAIN_NUMBER + r")\s*$"

# Text the export treats as "no value" in a number column.
MISSING_TEXT = ("", "None")


def plain_number(text: Column) -> Column:
    """The double value of plain decimal text, else null.

    Spark's own cast also accepts forms such as ``12d`` or ``Infinity``; the
    regular expression keeps only plain decimals.  One extraction serves as
    the test too: it gives ``''`` when the text does not match, and a match
    always holds a digit.
    """
    return _number_text(text).try_cast("double")


def _number_text(text: Column) -> Column:
    return F.nullif(F.regexp_extract(text, _PADDED_NUMBER, 1), F.lit(""))


def truncated_long(text: Column) -> Column:
    """Plain decimal text truncated toward zero to a 64-bit integer; null when it is not one or overflows.

    It goes through a decimal, since a double changes integers above 2^53.
    """
    return _number_text(text).try_cast("decimal(38,18)").try_cast("bigint")


def truncated_int(text: Column) -> Column:
    return plain_number(text).try_cast("int")


def is_missing_text(text: Column) -> Column:
    """Null, empty or the text ``None``: how a missing value appears in exported text files."""
    return text.isNull() | text.isin(*MISSING_TEXT)


def normalize_house(house: Column) -> Column:
    """House number for export: plain numbers become integers without leading zeros, other text stays.

    ``12.7`` gives ``12``, ``007`` gives ``7``, ``1e3`` gives ``1000``; ``12А``,
    ``12/1``, ``12d`` and ``inf`` are kept as they are; null or empty gives ``''``.
    """
    as_long = truncated_long(house)
    return (F.when(house.isNull() | (house == ""), F.lit(""))
            .when(as_long.isNotNull(), as_long.cast("string"))
            .otherwise(house))
