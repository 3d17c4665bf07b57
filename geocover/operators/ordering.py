"""Dense 1..N positions in a global order without sending every row to one task.

``row_number()`` over an unpartitioned window is exact but moves the whole
table into a single partition.  ``number_in_order`` gets the same numbers in
a partitioned way:

1. sort by the key: Spark samples the key, range-partitions the rows and
   sorts each range, so partition ``p`` holds a contiguous stretch of the
   global order and partitions have similar sizes (the key is unique, so no
   single value can crowd one range);
2. ``monotonically_increasing_id`` then carries the partition number in its
   high bits and the row's index inside its sorted partition in its low 33
   bits;
3. count rows per partition, turn the counts into offsets with a running sum
   over that small table, and add each row's local index to its partition's
   offset.

The offset table has one row per sort partition, so its broadcast is bounded
by the shuffle partition setting, never by the data.  The sorted, tagged rows
are stored in the checkpoint folder, which the session must name, because the
counts and the numbering both read them and must see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocover.session import stored

# monotonically_increasing_id puts the partition index above the lowest 33 bits.
_LOCAL_BITS = 33


def number_in_order(df: DataFrame, key: Column | str, out: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1..N in ascending order of the unique ``key`` (nulls first).

    ``partitions`` fixes the number of sort ranges; by default the sort uses
    the session's shuffle partitions, which adaptive execution may coalesce.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    order = F.col("_key").asc_nulls_first()
    keyed = df.withColumn("_key", key_col)
    if partitions is None:
        ordered = keyed.orderBy(order)
    else:
        ordered = keyed.repartitionByRange(partitions, order).sortWithinPartitions(order)
    tagged = stored(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumns({"_part": F.shiftright(F.col("_mid"), _LOCAL_BITS),
                                 "_local": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))})
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
            .drop("_part", "_local", "_offset", "_mid", "_key"))
