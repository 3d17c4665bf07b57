"""Cumulative partial-result snapshots: keep the one with the highest numeric suffix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The number in a snapshot's name, e.g. ``partial_results_1000.csv``; the snapshot is a file or a folder of
# part files carrying that name.
SNAPSHOT_NUMBER = r"_([0-9]+)\.[A-Za-z]+$"


def snapshot_files(spark: SparkSession, folder: str, pattern: str = "*_*.csv",
                   number: str = SNAPSHOT_NUMBER) -> DataFrame:
    """One row per file of every snapshot: ``path``, the snapshot's ``root`` and its ``snapshot`` number.

    The listing goes through Spark's ``binaryFile`` source with only the path
    selected, so no file content is read.  A file whose own name carries no
    number belongs to the snapshot named by its folder.
    """
    listed = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/{pattern}").select("path")
    parent = F.regexp_replace("path", "/[^/]*$", "")
    own = F.regexp_extract(F.regexp_extract("path", "[^/]*$", 0), number, 1)
    inherited = F.regexp_extract(F.regexp_extract(parent, "[^/]*$", 0), number, 1)
    return listed.select(
        "path",
        F.when(own != "", F.col("path")).otherwise(parent).alias("root"),
        F.when(own != "", own).otherwise(inherited).try_cast("bigint").alias("snapshot"),
    ).filter(F.col("snapshot").isNotNull())


def latest_snapshot(spark: SparkSession, folder: str, pattern: str = "*_*.csv",
                    number: str = SNAPSHOT_NUMBER) -> DataFrame:
    """Rows of the snapshot whose name carries the highest number, compared as numbers (1000 beats 900).

    Snapshots are header CSV files (or folders of part files) under
    ``folder`` matching ``pattern``.  Each snapshot repeats all rows of the
    ones before it, so only the newest is read: the highest number comes from
    a listing of the files, and then only that snapshot's files are scanned.
    Fails when no file matches.
    """
    files = snapshot_files(spark, folder, pattern, number)
    newest = files.agg(F.max("snapshot")).first()[0]
    if newest is None:
        raise FileNotFoundError(f"no snapshot named like {pattern} with a number under {folder}")
    roots = [r.root for r in files.filter(F.col("snapshot") == newest).select("root").distinct().collect()]
    rows = spark.read.option("header", "true").option("escape", '"').option("multiLine", "true").csv(roots)
    return rows.select(F.lit(newest).cast("bigint").alias("snapshot"), *rows.columns)


def newest_rows(snapshots: DataFrame, per: str = "city_id", file_name: str = "file_name", number: str = SNAPSHOT_NUMBER) -> DataFrame:
    """Rows of each city's newest snapshot, from a table that holds the rows of all snapshot files.

    The newest file is the one with the highest number in its name, compared as a number; of several with the
    same number, the last name counts.  Files without a number, such as copies and backups, are no snapshots.
    The table is read twice, first only for its file names.
    """
    place = F.struct(F.regexp_extract(file_name, number, 1).try_cast("decimal(38,0)").alias("number"), F.col(file_name).alias("name"))
    named = snapshots.select(F.col(per).alias("_per"), place.alias("_place")).where("_place.number is not null")
    newest = named.groupBy("_per").agg(F.max("_place").alias("_newest"))
    same = F.col(per).eqNullSafe(F.col("_per")) & (F.col(file_name) == F.col("_newest.name"))
    return snapshots.join(newest, same, "left_semi")
