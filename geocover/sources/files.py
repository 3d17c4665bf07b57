"""Text file sources and sinks: header CSV tables and JSON records.

Sinks never replace existing output: they write to a path that must not
exist yet, so a job cannot remove data it did not create.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geocover.sources.tables import MissingInputError, require_columns

# Cell texts read as missing from CSV files (the markers common CSV writers and readers use).
MISSING_MARKERS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                   "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

CSV_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _ordered(df: DataFrame, order_by) -> DataFrame:
    if not order_by:
        return df
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*cols)


def write_table_csv(df: DataFrame, path: str, order_by=None) -> str:
    """UTF-8 CSV with a header; quotes are doubled and leading or trailing spaces kept.

    Array columns are written as JSON text.  Rows are range-sorted by
    ``order_by`` when given, so part files follow one another in order.
    """
    out = df.select(*[F.to_json(F.col(c)).alias(c) if t.startswith("array") or t.startswith("struct") else F.col(c)
                      for c, t in df.dtypes])
    _ordered(out, order_by).write.options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def write_table_json(df: DataFrame, path: str, order_by=None) -> str:
    """JSON Lines records with every field present (nulls explicit) and Unicode unescaped."""
    _ordered(df, order_by).write.option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path)
    return path


def counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df``, and where ``get["rows"]`` tells its number of rows once the result has been written.

    No shuffle may follow before the write, since a task that runs again after a lost executor then counts once.
    """
    seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("rows")), seen


def write_counted(df: DataFrame, path: str) -> int:
    """Write a Parquet table and return its number of rows, counted while writing."""
    df, seen = counted(df)
    df.write.parquet(path)
    return seen.get["rows"]


def open_table(spark: SparkSession, path: str, columns=()) -> DataFrame:
    """A table file or folder named ``*.csv`` or ``*.parquet``, with every value as it stands there.

    CSV files need a header; their columns are text, and empty cells are null.  A table that cannot be opened
    or lacks one of ``columns`` raises ``MissingInputError``.
    """
    kind = path.rstrip("/").rsplit(".", 1)[-1].lower()
    if kind not in ("csv", "parquet"):
        raise MissingInputError(f"{path} is neither a CSV nor a Parquet table")
    reader = spark.read.options(header="true", escape='"', multiLine="true") if kind == "csv" else spark.read
    try:
        table = reader.format(kind).load(path)
    except (PySparkException, Py4JJavaError) as problem:  # a broken file footer comes as the latter
        raise MissingInputError(f"cannot read {path}: {str(problem).splitlines()[0]}") from problem
    return require_columns(table, columns, path)


def read_table_csv(spark: SparkSession, path: str, columns, required: bool = True,
                   multi_line: bool = True) -> DataFrame:
    """Read a header CSV as text columns, selected by header name.

    Missing markers become null.  A required input that cannot be read, or
    lacks a column, raises ``MissingInputError``; an optional one gives an
    empty table with the requested columns.  Quoted line breaks are read back
    as written; files are then not split, so large tables should come as many
    files.  ``multi_line=False`` splits files that hold no such breaks.
    """
    empty_schema = StructType.fromDDL(", ".join(f"`{c}` string" for c in columns))
    try:
        df = (spark.read.option("header", "true").option("inferSchema", "false").option("escape", '"')
              .option("multiLine", str(multi_line).lower()).csv(path))
    except Exception as exc:
        if required:
            raise MissingInputError(f"cannot read required input {path}") from exc
        return spark.createDataFrame([], empty_schema)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        if required:
            raise MissingInputError(f"{path} lacks required columns: {', '.join(missing)}")
        df = df.select(*[F.col(c) for c in df.columns],
                       *[F.lit(None).cast("string").alias(c) for c in missing])
    return df.select(*[F.when(~F.col(c).isin(*MISSING_MARKERS), F.col(c)).alias(c) for c in columns])


POINT_SCHEMA = ("streetId BIGINT, streetName STRING, subHouse STRING, isAvailable INT, fullAddress STRING, "
                "gisFullName STRING, provider STRING, house STRING, latitude DOUBLE, longitude DOUBLE")


def read_points_json(spark: SparkSession, path: str, schema: str = POINT_SCHEMA, array_file: bool = False) -> DataFrame:
    """Read map points with an explicit schema.

    JSON Lines files split across tasks.  ``array_file=True`` reads files that
    hold one JSON array each (the form a browser map loads); Spark then reads
    each file whole in one task, so such inputs should come as many files.
    An empty array gives no rows.
    """
    return spark.read.schema(schema).option("multiLine", str(array_file).lower()).json(path)
