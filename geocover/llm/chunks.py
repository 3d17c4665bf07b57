"""Deal documents out to groups of bounded size, each a contiguous stretch of the document order."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def position_among(cuts: list[int], value: Column) -> Column:
    """How many of the sorted ``cuts`` are at most ``value``, by binary search in built-in functions."""
    if not cuts:
        return F.lit(0)
    table = F.lit(cuts)
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(cuts).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(table, at + step - 1) <= value, at + step)
                       .otherwise(at))


def in_chunks(docs: DataFrame, id_col: str, text_col: str, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int, int]:
    """Columns chunk, id, text and rest (every input column), the number of chunks, and the bytes of text.

    Chunk numbers rise with the id, and rows with a null id come first.  There are as many chunks as the
    session has shuffle partitions, or more where a chunk would exceed ``chunk_bytes`` on average.
    """
    text = F.col(f"`{text_col}`")
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = max(shuffle_partitions(docs), math.ceil(total / chunk_bytes))
    points = [k / n for k in range(1, n)]
    key = F.col(f"`{id_col}`")
    cuts = docs.agg(F.percentile_approx(key, points, 20 * n)).first()[0] if points else []
    chunk = F.coalesce(position_among(sorted(set(cuts or [])), key), F.lit(0))
    return docs.select(chunk.alias("chunk"), key.alias("id"), text.alias("text"), F.struct("*").alias("rest")), n, total
