"""Whole jobs: read the input tables, write the outputs and reports, return the main table.

Each job writes into a new folder (``out_dir``, or a fresh folder under the
session's checkpoint folder) and returns its main table read back
from the Parquet copy it wrote, so later steps start from stored data rather
than from the whole plan.

Folder layout of a run:

* ``<out>/<table>.parquet`` -- typed main table;
* ``<out>/<table>.csv`` / ``<out>/<table>.json`` -- text exports;
* ``<out>/report/<name>.json`` -- small report tables (counts, yield, rejected rows).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocover.operators import coverage as cov_ops
from geocover.operators import geocoding as geo_ops
from geocover.operators import hierarchy as hier_ops
from geocover.operators import interpolation
from geocover.plans import addresses, geocoding, hierarchy
from geocover.session import scratch_path, stored
from geocover.sources import ingest
from geocover.sources.files import write_counted, write_table_csv, write_table_json
from geocover.sources.tables import read_table

log = logging.getLogger(__name__)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return (out_dir or scratch_path(spark, name)).rstrip("/")


def _store(spark: SparkSession, df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write a table and read it back, with its number of rows as counted while writing."""
    rows = write_counted(df, path)
    return spark.read.parquet(path), rows


def _counts(spark: SparkSession, stages: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(stages.items()), "stage string, row_count bigint")


def geocode_provider_coverage(spark: SparkSession, tables: str, out_dir: str | None = None,
                              provider: str = geocoding.PROVIDER) -> DataFrame:
    """Prepare the provider's addresses, attach stored geocodes and write the coverage table.

    Fails early when a catalog table or a required column is missing.
    Writes ``coverage.parquet`` and ``coverage.csv``, and reports rows
    loaded and prepared and the geocode yield.
    """
    out = _out(spark, out_dir, "provider-coverage")
    houses = read_table(spark, tables, "house_catalog")
    streets = read_table(spark, tables, "street_catalog")
    responses = read_table(spark, tables, "geocode_responses")
    formatted = addresses.formatted_addresses(spark, tables)
    lookup = geo_ops.geocode_lookup(geo_ops.decide_requests(responses), only_found=False)
    coverage = geo_ops.geocode_addresses(formatted, lookup, provider).select(*geocoding.COVERAGE_COLUMNS)
    written, rows = _store(spark, coverage, f"{out}/coverage.parquet")
    write_table_csv(written, f"{out}/coverage.csv", order_by=["seq", "street_seq"])
    # Each prepared address is written once, since a request has one geocode at most.
    write_table_json(_counts(spark, {"houses": houses.count(), "streets": streets.count(), "prepared": rows, "written": rows}),
                     f"{out}/report/stage_counts.json")
    write_table_json(geo_ops.geocode_yield(written), f"{out}/report/geocode_yield.json")
    log.info("provider coverage written to %s", out)
    return written


def finish_from_snapshot(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Finish a stopped geocoding run from its newest snapshots and write the full coverage.

    Writes ``coverage.parquet`` and ``coverage.csv`` and reports how many of all rows have a latitude.
    """
    out = _out(spark, out_dir, "finished-coverage")
    geocoding.finished_coverage(spark, tables).write.parquet(f"{out}/coverage.parquet")
    written = spark.read.parquet(f"{out}/coverage.parquet")
    write_table_csv(written, f"{out}/coverage.csv")
    write_table_json(geo_ops.geocode_yield(written), f"{out}/report/geocode_yield.json")
    return written


def estimate_missing_points(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Complete the provider's coverage with places between located neighbours and write it.

    Writes ``geocoded.parquet`` (the coverage as the geocoder left it) and ``coverage.parquet`` (completed), and reports
    the rows of each ``point_source``.
    """
    out = _out(spark, out_dir, "completed-coverage")
    geocoded, _ = _store(spark, geocoding.provider_coverage(spark, tables), f"{out}/geocoded.parquet")
    completed, _ = _store(spark, interpolation.estimate_missing_points(geocoded), f"{out}/coverage.parquet")
    write_table_json(completed.groupBy("point_source").agg(F.count(F.lit(1)).alias("row_count")), f"{out}/report/point_sources.json")
    return completed.select("seq", "street_seq", "street_id", "full_address", "is_available", "latitude", "longitude", "point_source")


def combine_coverage_export(spark: SparkSession, tables: str, out_dir: str | None = None,
                            in_order: bool = False) -> DataFrame:
    """Merge the provider's and the partner's coverage, de-duplicate by cell and export map points.

    Writes the combined coverage as Parquet and CSV, the points as JSON
    records, and reports rejected partner rows and stage counts.  The
    provider's coverage (joins and response parsing) is stored once first, so
    the emptiness test, the merge and the counts all read the stored copy.
    ``in_order`` sorts the text exports by source and listing order, at the cost
    of a global sort each.
    """
    out = _out(spark, out_dir, "combined-coverage")
    order = ["source_rank", "seq"] if in_order else None
    provider, n_provider = _store(spark, geocoding.provider_coverage(spark, tables), f"{out}/provider.parquet")
    partner = read_table(spark, tables, "partner_coverage")
    combined, n_combined = _store(spark, cov_ops.combine_providers([provider, partner]), f"{out}/combined.parquet")
    write_table_csv(combined, f"{out}/combined.csv", order_by=order)
    points, n_points = _store(spark, cov_ops.to_points(combined), f"{out}/points.parquet")
    write_table_json(points.drop("source_rank", "seq"), f"{out}/points.json", order_by=order)
    rejected = cov_ops.rejected_points(partner)
    write_table_json(rejected, f"{out}/report/rejected_points.json", order_by="seq")
    write_table_json(_counts(spark, {"provider": n_provider, "partner": partner.count(), "combined": n_combined,
                                     "exported": n_points, "rejected": rejected.count()}), f"{out}/report/stage_counts.json")
    log.info("combined coverage and points written to %s", out)
    return points


def build_location_hierarchy(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Walk the catalog pages into the numbered location table with addresses and coordinates.

    Writes the locations as Parquet, JSON records and CSV, and the path
    listing as CSV.
    """
    out = _out(spark, out_dir, "location-hierarchy")
    places = stored(hierarchy.locations(spark, tables))
    located = hierarchy.located_hierarchy(spark, tables, places)
    located.write.parquet(f"{out}/locations.parquet")
    located = spark.read.parquet(f"{out}/locations.parquet")
    write_table_json(located, f"{out}/locations.json", order_by="id")
    write_table_csv(located, f"{out}/locations.csv", order_by="id")
    write_table_csv(hierarchy.path_listing(places), f"{out}/paths.csv", order_by="id")
    return located


def export_location_tree(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """The same hierarchy without geocoding, exported as a flat table and an indented tree listing."""
    out = _out(spark, out_dir, "location-tree")
    locations = hierarchy.locations(spark, tables)
    locations.write.parquet(f"{out}/locations.parquet")
    locations = spark.read.parquet(f"{out}/locations.parquet")
    write_table_csv(locations.select("id", "parent_id", "type", "name", "original_id", "full_address"),
                    f"{out}/locations.csv", order_by="id")
    tree = hier_ops.tree_listing(locations)
    write_table_csv(tree, f"{out}/tree.csv", order_by="id")
    return tree


def collect_provider_catalog(spark: SparkSession, tables: str, out_dir: str | None = None, city_id: int | None = None) -> DataFrame:
    """Collect the streets of one city or of all, then every listed street's houses, from stored service responses.

    Writes ``streets`` and ``houses`` as Parquet and CSV (all rows, even when
    the last street has no houses) and the house requests still missing to
    ``report/pending_house_requests.json``.  Returns the houses table.  The
    collected rows are numbered in order, so the CSV files need no sort.
    """
    out = _out(spark, out_dir, "provider-catalog")
    responses = read_table(spark, tables, "provider_pages")
    streets = ingest.ingest_streets(responses, city_id)
    streets.write.parquet(f"{out}/streets.parquet")
    write_table_csv(streets, f"{out}/streets.csv")
    streets = spark.read.parquet(f"{out}/streets.parquet")
    houses = ingest.ingest_houses(streets, responses)
    houses.write.parquet(f"{out}/houses.parquet")
    write_table_csv(houses, f"{out}/houses.csv")
    houses = spark.read.parquet(f"{out}/houses.parquet")
    write_table_json(ingest.pending_house_requests(streets, responses), f"{out}/report/pending_house_requests.json")
    return houses
