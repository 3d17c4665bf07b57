"""Stored geocoder responses: attempt resolution, result extraction and the address join.

Responses are a log of HTTP attempts ``(request_key, attempt, status, body,
requested_at)``.  Only throttled attempts (status 429) are retried, at most
``max_retries`` times, so a request is decided by its first counted attempt
that is not a 429.  Every step groups by request key; the per-key attempt
list is bounded by ``max_retries + 1`` entries, so no group can grow with
the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocover.functions.json_bodies import flat_items, is_blank_body, is_json, nested_items
from geocover.functions.text import percent_encode
from geocover.operators.coverage import CITY_CENTRE, at_point

THROTTLED = 429
# Fields asked of the geocoder for every address.
REQUEST_FIELDS = "items.point,items.subtype,items.full_name"
# Outcomes after which a request is never sent again.
FINAL_OUTCOMES = ("ok", "empty", "malformed", "failed", "exhausted")


def body_outcome(status: Column, body: Column) -> Column:
    """Outcome of a deciding (non-429) attempt."""
    return (F.when(status.eqNullSafe(200) & is_blank_body(body), F.lit("empty"))
            .when(status.eqNullSafe(200) & ~is_json(body), F.lit("malformed"))
            .when(status.eqNullSafe(200), F.lit("ok"))
            .otherwise(F.lit("failed")))


def decide_requests(responses: DataFrame, max_retries: int = 3) -> DataFrame:
    """Per request key: outcome, deciding attempt and body, throttled count, counted attempts, last attempt sent.

    Attempts 1 .. max_retries + 1 count; a key with none of them is still to retry.  Identical log rows count once; of
    distinct rows sharing a key and attempt number, the earliest
    ``requested_at`` counts, then the smaller body.  One aggregation by key
    keeps the counted row of each attempt number in its own slot, so the
    buffer per key is bounded by the retry limit and map-side partial
    aggregation sends at most one row per key and task through the single
    shuffle, however many runs logged the same request.
    """
    tries = range(1, max_retries + 2)
    slots = [F.min(F.when(F.col("attempt") == k, F.struct("requested_at", "body", "status"))).alias(f"a{k}")
             for k in tries]
    per_key = responses.groupBy("request_key").agg(*slots, F.max("attempt").alias("last_attempt"))

    def seen(k):
        return F.col(f"a{k}").isNotNull()

    def throttled(k):
        return seen(k) & F.col(f"a{k}.status").eqNullSafe(THROTTLED)

    decision = F.coalesce(*[F.when(seen(k) & ~throttled(k),
                                   F.struct(F.lit(k).alias("attempt"), F.col(f"a{k}.status").alias("status"),
                                            F.col(f"a{k}.body").alias("body")))
                            for k in tries])
    decided = per_key.select("request_key", "last_attempt", decision.alias("decision"),
                             *[throttled(k).alias(f"t{k}") for k in tries],
                             sum(seen(k).cast("int") for k in tries).alias("counted"))
    is_decided = F.col("decision").isNotNull()
    before = sum((F.col(f"t{k}") & (~is_decided | (F.lit(k) < F.col("decision.attempt")))).cast("int")
                 for k in tries)
    all_throttled = sum(F.col(f"t{k}").cast("int") for k in tries)
    outcome = (F.when(is_decided, body_outcome(F.col("decision.status"), F.col("decision.body")))
               .when(all_throttled >= max_retries + 1, F.lit("exhausted"))
               .otherwise(F.lit("retry")))
    return decided.select(
        "request_key",
        outcome.alias("outcome"),
        F.col("decision.attempt").cast("int").alias("deciding_attempt"),
        before.cast("int").alias("throttled"),
        F.col("decision.body").alias("deciding_body"),
        F.col("counted").cast("bigint").alias("counted"),
        "last_attempt")


def with_retry_delay(decisions: DataFrame) -> DataFrame:
    """Add ``delay_s``: the base back-off ``2^(throttled - 1)`` seconds for requests still to retry."""
    return decisions.withColumn(
        "delay_s", F.when(F.col("outcome") == "retry", F.pow(F.lit(2.0), F.col("throttled") - 1)))


def resolve_attempts(responses: DataFrame, max_retries: int = 3) -> DataFrame:
    return with_retry_delay(decide_requests(responses, max_retries)).select(
        "request_key", "outcome", "deciding_attempt", "throttled", "delay_s")


def geocode_fields(items: Column) -> Column:
    """Struct ``(found, gis_full_name, latitude, longitude)`` from the first of the parsed ``result.items``.

    ``items`` is a column holding ``nested_items(body)``; a missing name is
    ``''``, a missing point gives null coordinates, no item gives all nulls.
    """
    item = F.get(items, 0)
    found = F.coalesce(F.size(items) > 0, F.lit(False))
    return F.struct(
        found.alias("found"),
        F.when(found, F.coalesce(item["full_name"], F.lit(""))).alias("gis_full_name"),
        F.when(found, item["point"]["lat"]).alias("latitude"),
        F.when(found, item["point"]["lon"]).alias("longitude"))


def with_geocode(df: DataFrame, body: str, out: str = "g") -> DataFrame:
    """Add struct column ``out`` (see ``geocode_fields``) read from the geocoder body in column ``body``.

    The body is parsed once into a staging column; Spark keeps that
    projection separate because the parse is used several times, so each body
    is parsed once, not once per field.
    """
    staged = df.withColumn("_items", nested_items(F.col(body)))
    return staged.withColumn(out, geocode_fields(F.col("_items"))).drop("_items")


def extracted_responses(responses: DataFrame) -> DataFrame:
    """Each distinct status-200 response row with what its body yields."""
    rows = responses.filter(F.col("status") == 200).select(
        "request_key", "attempt", "status", "body", "requested_at").distinct()
    return with_geocode(rows, "body").select(
        "request_key", "attempt", "requested_at", "g.found", "g.gis_full_name", "g.latitude", "g.longitude")


def geocode_lookup(decisions: DataFrame, only_found: bool = True) -> DataFrame:
    """One stored geocode per request decided ``ok`` whose deciding body holds a result item.

    ``only_found=False`` keeps every ``ok`` request, with null fields when its
    body has no item; joining that to addresses gives the same coverage rows
    and saves a second parse of each body in the filter.
    """
    ok = with_geocode(decisions.filter(F.col("outcome") == "ok").select("request_key", "deciding_body"),
                      "deciding_body")
    if only_found:
        ok = ok.filter(F.col("g.found"))
    return ok.select("request_key", "g.gis_full_name", "g.latitude", "g.longitude")


def geocode_addresses(formatted: DataFrame, lookup: DataFrame, provider: str) -> DataFrame:
    """Coverage rows: every formatted address with its stored geocode, misses kept with null fields.

    The join key is the address text.  A hot street repeats one address many
    times on the address side; adaptive execution splits such a skewed
    partition, and the lookup side is unique per key.  Rows without an address
    match nothing; a key made of their listing position, which no address
    starts like, spreads them over all tasks.
    """
    lk = lookup.withColumnRenamed("request_key", "_key")
    key = F.coalesce("full_address", F.concat(F.lit("\0"), F.col("seq").cast("string")))
    joined = formatted.withColumn("_address", key).join(lk, F.col("_address") == F.col("_key"), "left")
    return joined.select(
        "seq", "street_seq", "street_id", "street_name", "house",
        F.coalesce(F.col("sub_house"), F.lit("")).alias("sub_house"),
        "is_available", "full_address", "latitude", "longitude", "gis_full_name",
        F.lit(provider).alias("provider"))


def pending_addresses(formatted: DataFrame, decisions: DataFrame) -> DataFrame:
    """Addresses whose request has no final outcome: never sent, or throttled with retries left."""
    done = decisions.filter(F.col("outcome").isin(*FINAL_OUTCOMES)).select(F.col("request_key").alias("_key"))
    addresses = formatted.filter(F.col("full_address").isNotNull())
    return addresses.join(done, addresses["full_address"] == done["_key"], "left_anti")


def geocode_requests(keys: DataFrame) -> DataFrame:
    """Distinct request keys with their percent-encoded query and the field list."""
    return keys.select("request_key").distinct().select(
        "request_key", percent_encode(F.col("request_key")).alias("encoded"), F.lit(REQUEST_FIELDS).alias("fields"))


def resume_requests(formatted: DataFrame, decisions: DataFrame) -> DataFrame:
    """What to send after a restart: new requests and throttled ones to retry, with next attempt and delay."""
    addresses = formatted.filter(F.col("full_address").isNotNull()).select(F.col("full_address").alias("_key")).distinct()
    known = with_retry_delay(decisions).select("request_key", "outcome", "delay_s", "last_attempt")
    out = (addresses.join(known, addresses["_key"] == known["request_key"], "full_outer")
           .filter(F.col("outcome").isNull() | (F.col("outcome") == "retry")))
    is_new = F.col("request_key").isNull() | F.col("last_attempt").isNull()
    key = F.coalesce("request_key", "_key")
    return out.select(
        key.alias("request_key"),
        F.when(is_new, F.lit("new")).otherwise(F.lit("retry")).alias("kind"),
        F.when(is_new, F.lit(1)).otherwise(F.col("last_attempt") + 1).cast("int").alias("next_attempt"),
        F.when(is_new, F.lit(0.0)).otherwise(F.col("delay_s")).alias("delay_s"),
        percent_encode(key).alias("encoded"))


def geocode_outcomes(decisions: DataFrame) -> DataFrame:
    return decisions.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("counted").cast("bigint").alias("attempts"),
        F.sum("throttled").cast("bigint").alias("throttled"))


def geocode_yield(coverage: DataFrame) -> DataFrame:
    """Rows, rows with a latitude, and their share (null on empty input)."""
    counts = coverage.agg(F.count(F.lit(1)).alias("rows"), F.count("latitude").alias("geocoded"))
    return counts.select(
        F.col("rows").cast("bigint"), F.col("geocoded").cast("bigint"),
        F.when(F.col("rows") > 0, F.col("geocoded") / F.col("rows")).alias("share"))


def first_place_point(geocodes: DataFrame) -> DataFrame:
    """Per place request with a status-200 row: the point of its first top-level item.

    Of several such rows, the earliest ``fetched_at`` counts, then the smaller body.
    """
    picked = (geocodes.filter(F.col("status") == 200)
              .groupBy("request_key").agg(F.min(F.struct("fetched_at", "body")).alias("r")))
    staged = picked.select("request_key", flat_items(F.col("r.body")).alias("_items"))
    point = F.get(F.col("_items"), 0)["point"]
    return staged.select("request_key", point["lat"].alias("lat"), point["lon"].alias("lon"))


def street_geocode_yield(coverage: DataFrame, fallback=None) -> DataFrame:
    """Per provider street id: listings, listings with a latitude, listings at the fallback point, share geocoded.

    Streets whose listings rarely geocode, or mostly land on the fallback
    point, are the ones whose names need cleaning.
    """
    at_fallback = at_point(fallback or CITY_CENTRE)
    return (coverage.groupBy("street_id")
            .agg(F.count(F.lit(1)).alias("listings"), F.count("latitude").alias("geocoded"),
                 F.count_if(at_fallback).alias("at_fallback"))
            .select("street_id", F.col("listings").cast("bigint"), F.col("geocoded").cast("bigint"),
                    F.col("at_fallback").cast("bigint"), (F.col("geocoded") / F.col("listings")).alias("share")))


def throttle_by_hour(responses: DataFrame) -> DataFrame:
    """Per hour of sending: attempts sent, throttled (429) ones, transport failures and the throttled share.

    A rising throttled share means the request rate is above what the
    geocoder accepts.  A send is one distinct (request, attempt, time, status)
    log row, so repeated log lines count once.  Hours follow the session time
    zone.  Both groupings reduce on the map side; the hour grouping has one
    row per hour.
    """
    sends = responses.select("request_key", "attempt", "requested_at", "status").distinct()
    per_hour = sends.groupBy(F.date_trunc("hour", F.col("requested_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == THROTTLED).alias("throttled"),
        F.count_if(F.col("status").isNull()).alias("transport_failures"))
    return per_hour.select("hour", F.col("attempts").cast("bigint"), F.col("throttled").cast("bigint"),
                           F.col("transport_failures").cast("bigint"),
                           (F.col("throttled") / F.col("attempts")).alias("share"))
