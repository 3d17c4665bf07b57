"""Incremental geocoding: equals the batch job, and a stop and restart neither loses nor repeats rows."""

# Addresses, responses, bodies and files built here are made up for the tests, malformed ones on purpose.

import os
import time
from datetime import datetime

from pyspark.sql import functions as F

from geocover.plans import geocoding
from geocover.sources.tables import read_table
from geocover.streaming.incremental import geocode_incrementally, start_incremental_geocoding
from geocover.streaming.late_answers import geocode_late_answers
from tests.conftest import tables_dir
from tests.oracle import assert_rows_equal, spark_rows


def test_incremental_equals_batch(spark, outdir):
    folder = tables_dir("sf0.01")
    got = geocode_incrementally(spark, folder, outdir)
    assert_rows_equal(spark_rows(got), spark_rows(geocoding.provider_coverage(spark, folder)))


def test_restart_continues_without_repeats(spark, outdir):
    folder = tables_dir("odd")
    houses_dir = os.path.join(os.path.dirname(outdir), "houses")
    # The listings arrive as four files, one per micro-batch.
    read_table(spark, folder, "house_catalog").repartitionByRange(4, "seq").write.parquet(houses_dir)
    streets = read_table(spark, folder, "street_catalog")
    responses = read_table(spark, folder, "geocode_responses")

    first = start_incremental_geocoding(spark, houses_dir, streets, responses, outdir, max_files_per_trigger=1,
                                        available_now=False, processing_time="1 second")
    deadline = time.time() + 120
    while (first.lastProgress is None or first.lastProgress["batchId"] < 0) and time.time() < deadline:
        time.sleep(0.5)
    first.stop()
    partial = spark.read.parquet(os.path.join(outdir, "coverage")).count()

    second = start_incremental_geocoding(spark, houses_dir, streets, responses, outdir, max_files_per_trigger=1)
    second.awaitTermination()
    got = spark.read.parquet(os.path.join(outdir, "coverage"))
    want = geocoding.provider_coverage(spark, folder)
    assert 0 < partial <= got.count()
    assert_rows_equal(spark_rows(got), spark_rows(want))


def test_answers_may_arrive_late_and_in_any_order(spark, workdir):
    """Listings and attempts arrive in parts; after each run the table has what all attempts so far decide."""
    folder, out = tables_dir("odd"), f"{workdir}/out"
    os.mkdir(f"{workdir}/in")
    tables = {name: read_table(spark, folder, name).withColumn("part", F.pmod(F.hash("*"), F.lit(3))).cache()
              for name in ("house_catalog", "geocode_responses")}
    streets = read_table(spark, folder, "street_catalog")
    streets.write.parquet(f"{workdir}/in/street_catalog.parquet")
    located = []
    # All answers of the first run come before or without their address, those of the last one after it.
    for houses, responses in [([0], [0]), ([1, 2], []), ([], [1]), ([], [2])]:
        for name, parts in (("house_catalog", houses), ("geocode_responses", responses)):
            for part in parts:
                tables[name].where(F.col("part") == part).drop("part").coalesce(2).write.mode("append").parquet(f"{workdir}/in/{name}.parquet")
        got = geocode_late_answers(spark, f"{workdir}/in", out, max_files_per_trigger=1)
        assert_rows_equal(spark_rows(got), spark_rows(geocoding.provider_coverage(spark, f"{workdir}/in")))
        located.append(got.where("latitude is not null").count())
    assert located == sorted(located) and located[-1] > located[1] > 0
    assert_rows_equal(spark_rows(got), spark_rows(geocoding.provider_coverage(spark, folder)))


def test_a_later_attempt_changes_a_written_row(spark, workdir):
    answer = '{"result":{"items":[{"full_name":"A","point":{"lat":1.5,"lon":2.5}}]}}'
    when = datetime(2026, 2, 1)
    os.mkdir(f"{workdir}/in")
    spark.createDataFrame([(1, 7, "5", None, 1)], "seq bigint, street_id bigint, house string, building string, avail_status int").write.parquet(f"{workdir}/in/house_catalog.parquet")
    spark.createDataFrame([(7, "X", None, 1)], "street_id bigint, name string, street_type_full string, seq bigint").write.parquet(f"{workdir}/in/street_catalog.parquet")
    seen = []
    # The first attempt's failure is logged after the second one's answer, and then decides.
    for attempt, status, body in [(3, 429, None), (2, 200, answer), (1, 500, None)]:
        row = spark.createDataFrame([("Алматы г., X, 5", attempt, status, body, when)],
                                    "request_key string, attempt int, status int, body string, requested_at timestamp")
        row.write.mode("append").parquet(f"{workdir}/in/geocode_responses.parquet")
        seen += [r.latitude for r in geocode_late_answers(spark, f"{workdir}/in", f"{workdir}/out").collect()]
    assert seen == [None, 1.5, None]
