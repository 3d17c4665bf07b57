"""Geocoding house listings as they arrive, surviving stops and restarts.

House listings are read as a file stream.  Each micro-batch is joined to the
street catalog and to the stored geocode lookup (both static) and appended
to a Parquet table.  Progress lives in the checkpoint folder: a restart with
the same output and checkpoint folders continues after the last committed
batch, and the file sink's commit log makes every row appear exactly once.
The lookup is materialised once per run, so micro-batches do not recompute
the attempt resolution; geocodes stored later do not change rows already
written (a batch run of the coverage job repairs those).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geocover.operators import addresses as addr_ops
from geocover.operators import geocoding as geo_ops
from geocover.plans.geocoding import COVERAGE_COLUMNS, PROVIDER
from geocover.session import scratch_path
from geocover.sources.tables import REQUIRED_COLUMNS, read_table, require_columns, table_path


def table_stream(spark: SparkSession, path: str, columns, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table, one file or a folder of part files, as a stream of its files."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # The table is named by a one-alternative glob, so the stream lists it within its parent folder either way.
    folder, name = path.rstrip("/").rsplit("/", 1)
    return require_columns(reader.parquet(f"{folder}/{{{name}}}"), columns, f"stream of {name}")


def start_incremental_geocoding(spark: SparkSession, houses_path: str, streets: DataFrame, responses: DataFrame,
                                out_dir: str, checkpoint: str | None = None, provider: str = PROVIDER,
                                max_files_per_trigger: int | None = None, available_now: bool = True,
                                processing_time: str | None = None):
    """Start the stream; returns the ``StreamingQuery``.

    ``available_now`` processes everything present and stops; otherwise the
    query runs on ``processing_time`` until stopped.  Output goes to
    ``<out_dir>/coverage``; the lookup snapshot of this run to
    ``<out_dir>/lookup-<query id>`` is written before the stream starts.
    """
    out_dir = out_dir.rstrip("/")
    checkpoint = checkpoint or f"{out_dir}/_checkpoint"
    houses = table_stream(spark, houses_path, REQUIRED_COLUMNS["house_catalog"], max_files_per_trigger)
    lookup_path = f"{out_dir}/lookup-{uuid.uuid4().hex[:12]}"
    geo_ops.geocode_lookup(geo_ops.decide_requests(responses), only_found=False).write.parquet(lookup_path)
    lookup = spark.read.parquet(lookup_path)
    joined = addr_ops.join_houses_streets(houses, streets)
    formatted = addr_ops.with_full_address(addr_ops.prepare_addresses(joined))
    coverage = geo_ops.geocode_addresses(formatted, lookup, provider).select(*COVERAGE_COLUMNS)
    writer = (coverage.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", f"{out_dir}/coverage"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def geocode_incrementally(spark: SparkSession, tables: str, out_dir: str | None = None,
                          checkpoint: str | None = None, provider: str = PROVIDER,
                          max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Run the incremental geocoding over the tables folder until all listings are written.

    With the same ``out_dir`` a second call resumes: only listings not yet
    committed are processed.  Each micro-batch takes up to
    ``max_files_per_trigger`` listing files, so a stop loses at most one
    batch of work while a large table still runs in few batches.  Returns
    the coverage table as written.
    """
    out = (out_dir or scratch_path(spark, "incremental-coverage")).rstrip("/")
    query = start_incremental_geocoding(
        spark, table_path(tables, "house_catalog"), read_table(spark, tables, "street_catalog"),
        read_table(spark, tables, "geocode_responses"), out, checkpoint, provider, max_files_per_trigger)
    query.awaitTermination()
    return spark.read.parquet(f"{out}/coverage")
