"""Small tables of ids, marked for broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def small_side(keys: DataFrame) -> DataFrame:
    """Mark a table of a few number columns for broadcasting if it has at most a million rows, else leave it."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys
