"""Reading the input tables of a data set folder.

A data set folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Readers check that the columns a job needs are present and fail early otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns each input table must provide for the jobs of this package.
REQUIRED_COLUMNS = {
    "street_catalog": ("street_id", "name", "street_type_full", "seq"),
    "house_catalog": ("seq", "street_id", "house", "building", "avail_status"),
    "geocode_responses": ("request_key", "attempt", "status", "body", "requested_at"),
    "partner_coverage": ("seq", "street_id", "street_name", "house", "is_available", "latitude", "longitude"),
    "map_points": ("seq", "streetId", "streetName", "subHouse", "isAvailable", "fullAddress", "gisFullName",
                   "provider", "house", "latitude", "longitude"),
    "catalog_pages": ("request_key", "level", "parent_id", "status", "body", "fetched_at"),
    "node_geocodes": ("request_key", "status", "body", "fetched_at"),
    "provider_pages": ("request_key", "status", "body", "fetched_at"),
    "coverage_snapshots": ("seq", "city_id", "file_name", "street_id", "street_name", "house", "sub_house", "is_available",
                           "full_address", "latitude", "longitude", "gis_full_name", "provider"),
}


class MissingInputError(ValueError):
    """A required table or column is absent."""


def require_columns(df: DataFrame, columns, what: str) -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingInputError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table and check its required columns."""
    try:
        df = spark.read.parquet(table_path(folder, name))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingInputError(f"input table {name} not found in {folder}") from exc
        raise
    return require_columns(df, REQUIRED_COLUMNS.get(name, ()), name)
