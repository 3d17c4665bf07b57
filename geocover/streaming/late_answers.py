"""Coverage that stays right when geocoder answers arrive after their addresses were written.

Two streams run side by side.  One writes every house listing with its address as soon as it arrives.  The other
keeps the counted attempts of each request as state, and appends the request's geocode whenever an attempt
changes it, whether the address is already written or not.  ``current_coverage`` reads both: a written row has
the newest geocode of its address.  So no written row waits for an answer, and none has to be rewritten.

Progress lives in checkpoint folders below the output folder.  A batch that runs again after a stop appends the
same geocodes again, which changes nothing, since only the newest counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geocover.operators import addresses as addr_ops
from geocover.operators import geocoding as geo_ops
from geocover.plans.geocoding import COVERAGE_COLUMNS, PROVIDER
from geocover.session import scratch_path
from geocover.sources.tables import REQUIRED_COLUMNS, read_table, table_path
from geocover.streaming.incremental import table_stream

GEOCODE_SCHEMA = "request_key string, gis_full_name string, latitude double, longitude double, batch bigint"


def _start(writer, out_dir: str, name: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")).start()


def start_addresses(houses: DataFrame, streets: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append every arriving house listing, with its street and address, to ``<out_dir>/addresses``."""
    formatted = addr_ops.with_full_address(addr_ops.prepare_addresses(addr_ops.join_houses_streets(houses, streets)))
    writer = formatted.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/addresses")
    return _start(writer, out_dir, "addresses", available_now)


def start_geocodes(responses: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append each request's geocode to ``<out_dir>/geocodes`` when arriving attempts touch the request.

    The state holds one attempt for each number that counts, so it is bounded for each request.  A request whose
    outcome is not a geocode, or no longer one, is appended without a point.
    """
    decided = geo_ops.decide_requests(responses)
    body = F.when(F.col("outcome") == "ok", F.col("deciding_body")).alias("body")
    geocodes = geo_ops.with_geocode(decided.select("request_key", body), "body").select("request_key", "g.gis_full_name", "g.latitude", "g.longitude")

    def append(rows: DataFrame, batch: int) -> None:
        rows.withColumn("batch", F.lit(batch).cast("bigint")).write.mode("append").parquet(f"{out_dir}/geocodes")

    return _start(geocodes.writeStream.outputMode("update").foreachBatch(append), out_dir, "geocodes", available_now)


def current_coverage(spark: SparkSession, out_dir: str, provider: str = PROVIDER) -> DataFrame:
    """The coverage table as of now: every written address with the newest geocode of its request."""
    log = spark.read.schema(GEOCODE_SCHEMA).parquet(f"{out_dir}/geocodes")
    newest = log.groupBy("request_key").agg(F.max(F.struct("batch", "gis_full_name", "latitude", "longitude")).alias("g"))
    lookup = newest.select("request_key", "g.gis_full_name", "g.latitude", "g.longitude")
    return geo_ops.geocode_addresses(spark.read.parquet(f"{out_dir}/addresses"), lookup, provider).select(*COVERAGE_COLUMNS)


def geocode_late_answers(spark: SparkSession, tables: str, out_dir: str | None = None, provider: str = PROVIDER,
                         max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Process all listings and answers that are there, in any order, and return the coverage.

    A second call with the same ``out_dir`` continues with what has arrived since.
    """
    out = (out_dir or scratch_path(spark, "late-answers")).rstrip("/")
    houses, responses = (table_stream(spark, table_path(tables, name), REQUIRED_COLUMNS[name], max_files_per_trigger)
                         for name in ("house_catalog", "geocode_responses"))
    for query in [start_addresses(houses, read_table(spark, tables, "street_catalog"), out), start_geocodes(responses, out)]:
        query.awaitTermination()
    return current_coverage(spark, out, provider)
