"""Request keys of stored service responses, such as ``houses?cityId=1&streetId=7&page=2``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def asks_for(key: Column, listing: str) -> Column:
    """The request asks for this kind of listing."""
    return F.split_part(key, F.lit("?"), F.lit(1)) == listing


def parameter(key: Column, name: str) -> Column:
    """The whole number that a request gives for a parameter, wherever it stands; null without one."""
    return F.regexp_extract(key, rf"[?&]{name}=([0-9]+)(?:&|$)", 1).try_cast("bigint")
