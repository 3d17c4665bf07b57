"""Operators on small hand-made tables with odd rows, checked by brute force or known answers."""

# Addresses, responses, bodies and files built here are made up for the tests, malformed ones on purpose.

import datetime as dt

import pytest
from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from geocover.operators import addresses, coverage, geocoding, hierarchy, sites
from geocover.operators.ordering import number_in_order

T0 = dt.datetime(2026, 2, 1)
RESPONSES = "request_key string, attempt int, status int, body string, requested_at timestamp"
OK = '{"result":{"items":[{"full_name":"X","point":{"lat":1.0,"lon":2.0}}]}}'


def _t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_resolve_attempts_sequences(spark):
    rows = [
        ("ok_after_two", 1, 429, "{}", _t(0)), ("ok_after_two", 2, 429, "{}", _t(1)), ("ok_after_two", 3, 200, OK, _t(2)),
        ("exhausted", 1, 429, "{}", _t(0)), ("exhausted", 2, 429, "{}", _t(1)), ("exhausted", 3, 429, "{}", _t(2)),
        ("exhausted", 4, 429, "{}", _t(3)), ("exhausted", 5, 200, OK, _t(4)),
        ("retry", 1, 429, "{}", _t(0)), ("retry", 2, 429, "{}", _t(1)),
        ("failed", 1, 500, "<html>", _t(0)),
        ("transport", 1, None, None, _t(0)),
        ("empty", 1, 200, " \t", _t(0)),
        ("malformed", 1, 200, '{"result":', _t(0)),
        ("error_envelope", 1, 200, '{"meta":{"code":403}}', _t(0)),
        # Two runs logged the same attempt number: the earlier one counts.
        ("two_runs", 1, 200, OK, _t(5)), ("two_runs", 1, 429, "{}", _t(1)), ("two_runs", 2, 500, "", _t(2)),
        # An exact repeat counts once.
        ("repeat", 1, 429, "{}", _t(0)), ("repeat", 1, 429, "{}", _t(0)), ("repeat", 2, 200, OK, _t(1)),
    ]
    got = {r.request_key: (r.outcome, r.deciding_attempt, r.throttled, r.delay_s)
           for r in geocoding.resolve_attempts(spark.createDataFrame(rows, RESPONSES)).collect()}
    assert got == {
        "ok_after_two": ("ok", 3, 2, None), "exhausted": ("exhausted", None, 4, None),
        "retry": ("retry", None, 2, 2.0), "failed": ("failed", 1, 0, None), "transport": ("failed", 1, 0, None),
        "empty": ("empty", 1, 0, None), "malformed": ("malformed", 1, 0, None),
        "error_envelope": ("ok", 1, 0, None), "two_runs": ("failed", 2, 1, None), "repeat": ("ok", 2, 1, None),
    }


def test_lookup_takes_only_ok_requests_with_an_item(spark):
    rows = [("a", 1, 200, OK, _t(0)), ("b", 1, 200, '{"result":{"items":[]}}', _t(0)),
            ("c", 1, 429, "{}", _t(0)), ("d", 1, 200, "", _t(0))]
    got = geocoding.geocode_lookup(geocoding.decide_requests(spark.createDataFrame(rows, RESPONSES))).collect()
    assert [tuple(r) for r in got] == [("a", "X", 1.0, 2.0)]


def _coverage(spark, rows):
    return spark.createDataFrame(rows, "seq long, street_id string, street_name string, house string, "
                                       "sub_house string, is_available string, full_address string, latitude string, "
                                       "longitude string, gis_full_name string, provider string")


def test_dedup_by_cell_prefers_alphabetical_provider_and_is_idempotent(spark):
    a = _coverage(spark, [(1, "1", "s", "1", "", "1", "x", "43.000001", "76.000001", "g", "telecom"),
                          (2, "2", "s", "2", "", "0", "y", "43.0000012", "76.0000008", "g", None),
                          (3, "3", "s", "3", "", "1", "z", "43.5", "76.5", "g", None)])
    b = _coverage(spark, [(1, "9", "s", "9", "", "1", "w", "43.0000009", "76.000001", "g", "linkora")])
    union = coverage.union_providers([a, b])
    once = coverage.dedup_by_cell(union)
    got = {(r.source_rank, r.seq, r.provider, r.latitude) for r in once.collect()}
    assert got == {(2, 1, "linkora", 43.0000009), (1, 3, None, 43.5)}
    twice = coverage.dedup_by_cell(once)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    prio = coverage.dedup_by_cell(union, priority=["telecom"])
    assert {(r.seq, r.provider) for r in prio.collect()} == {(1, "telecom"), (3, None)}


def test_combine_passes_a_lone_source_through(spark):
    a = _coverage(spark, [(1, "1", "s", "1", "", "1", "x", "", "None", "g", None)])
    empty = a.limit(0)
    lone = coverage.combine_providers([a, empty])
    assert lone.count() == 1
    assert coverage.combine_providers([empty, empty]).count() == 0
    assert coverage.combine_providers([a.drop("provider"), empty]).first().provider == "telecom"
    # Flags given by the caller decide instead of a scan; one flag per source is required.
    assert coverage.combine_providers([a, a], has_rows=[True, False]).count() == 1
    assert coverage.combine_providers([a, a]).count() == 0
    with pytest.raises(ValueError):
        coverage.combine_providers([a, a], has_rows=[True])


def test_points_and_rejections(spark):
    partner = _coverage(spark, [
        (1, "12.0", "s", "12.7", None, "1.0", "a", "43.1", "76.1", "None", None),
        (2, "junk", "s", "1", None, "1", "a", "43.2", "76.2", "", "telecom"),
        (3, "5", "s", "1", None, "yes", "a", "43.3", "76.3", "", "telecom"),
        (4, "5", "s", "1", None, "1", "a", "43,3", "76.3", "", "telecom"),
        (5, "5", "s", "1", None, "1", "a", "", "None", "", "telecom"),
        (6, "None", "s", "1А", None, "", "a", "0", "0.0", "g", "telecom"),
        (7, "junk", "s", "1", None, "1", "a", "", "", "", "telecom"),
    ])
    union = coverage.union_providers([partner])
    pts = {r.seq: r for r in coverage.to_points(union).collect()}
    assert set(pts) == {1, 6}
    assert (pts[1].streetId, pts[1].isAvailable, pts[1].house, pts[1].gisFullName, pts[1].provider) == \
        (12, 1, "12", "", "")
    assert (pts[6].streetId, pts[6].isAvailable, pts[6].latitude) == (None, 0, 0.0)
    rejected = {r.seq: r.reason for r in coverage.rejected_points(partner).collect()}
    assert rejected == {2: "street_id", 3: "is_available", 4: "coordinate", 7: "street_id"}


POINTS = ("seq long, streetId long, streetName string, subHouse string, isAvailable int, fullAddress string, "
          "gisFullName string, provider string, house string, latitude double, longitude double")


def test_merge_sites_orders_providers_by_first_seen(spark):
    rows = [(5, 1, "s", "", 0, "a", "", "telecom", "1", 43.1, 76.1),
            (2, 1, "s", "", 1, "a", "", "linkora", "1", 43.1, 76.1),
            (9, 1, "s", "", 1, "a", "", "linkora", "1", 43.1, 76.1),
            (7, 1, "s", "", 1, "a", "", "altynet", "1", 43.1, 76.1),
            (1, 1, "t", "", 2, "b", "", "telecom", "2", 43.1000001, 76.1),
            (3, 1, "t", "", 1, "b", "", "telecom", "2", 0.0, 76.1),
            (4, 1, "t", "", 1, "b", "", "telecom", "2", float("nan"), 76.1),
            (6, 1, "t", "", 1, "b", "", "telecom", "2", None, 76.1)]
    points = spark.createDataFrame(rows, POINTS)
    merged = {(r.latitude, r.longitude): r for r in sites.merge_sites(points.repartition(3)).collect()}
    assert set(merged) == {(43.1, 76.1), (43.1000001, 76.1)}
    head = merged[(43.1, 76.1)]
    assert (head.seq, head.isAvailable, head.providers) == (2, 1, ["linkora", "telecom", "altynet"])
    stats = sites.coverage_stats(sites.merge_sites(points)).first()
    assert tuple(stats) == (2, 1, 0, 1, 1)


def test_visible_count_agrees_with_filters(spark):
    rows = [(i, 1, "s", "", i % 3, "a", "", ["telecom", "linkora", "altynet"][i % 3], "1", 43.0 + (i // 2) / 100,
             76.0) for i in range(12)]
    s = sites.merge_sites(spark.createDataFrame(rows, POINTS))
    counts = {(r.available, r.unavailable, r.multi, r.single): r.visible for r in sites.visible_count(s).collect()}
    for key, value in counts.items():
        assert value == sites.visible_sites(s, sites.MapFilters(*key)).count()
    assert counts[(True, True, True, True)] == s.count()


def test_number_in_order_equals_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id"))
    want = df.withColumn("pos", F.row_number().over(Window.orderBy("k")))
    for partitions in (7, 1, None):
        got = number_in_order(df, "k", "pos", partitions=partitions)
        assert sorted(map(tuple, got.select("k", "pos").collect())) == \
            sorted(map(tuple, want.select("k", "pos").collect()))


def test_number_in_order_struct_and_array_keys(spark):
    # Pre-order of paths: a prefix sorts before its extensions; a null key comes first.
    rows = [(1, [0]), (2, [0, 0]), (3, [0, 0, 5]), (4, [0, 1]), (5, [1]), (6, [1, 0, 0]), (7, None), (8, [0, 10])]
    df = spark.createDataFrame(rows, "id int, path array<int>").repartition(5)
    got = dict(number_in_order(df, "path", "pos", partitions=3).select("id", "pos").collect())
    assert got == {7: 1, 1: 2, 2: 3, 3: 4, 4: 5, 8: 6, 5: 7, 6: 8}
    pairs = spark.createDataFrame([(s, p, i) for i, (s, p) in enumerate([(2, 0), (1, 3), (1, 0), (2, 1), (1, 1)])],
                                  "s int, p int, i int")
    got = dict(number_in_order(pairs, F.struct("s", "p"), "pos").select("i", "pos").collect())
    assert got == {2: 1, 4: 2, 1: 3, 0: 4, 3: 5}


def test_number_in_order_empty(spark):
    df = spark.createDataFrame([], "k int")
    assert number_in_order(df, "k").count() == 0


PAGES = "request_key string, level string, parent_id long, status int, body string, fetched_at timestamp"


def _pages(spark):
    rows = [
        ("regions?page=1", "region", None, 200, '[{"id":1,"name":"R1"},{"id":2,"name":"R2"}]', T0),
        ("districts?regionId=1", "district", 1, 200, '[{"id":10,"name":"D1"},{"id":11,"name":"D2"}]', T0),
        ("districts?regionId=9", "district", 9, 200, '[{"id":90,"name":"lost"}]', T0),
        ("towns?districtId=10", "town", 10, 200, '[{"id":100,"name":"T"}]', T0),
        ("towns?districtId=11", "town", 11, 200, '[{"id":100,"name":"T"},{"id":101,"name":"U"}]', T0),
        ("streets?townId=100", "street", 100, 200, '[{"id":5,"name":"S1"},{"id":6,"name":""},{"id":7,"name":" "}]',
         T0),
        ("streets?townId=101", "street", 101, 500, "<html>", T0),
        ("streets?townId=101", "street", 101, 500, "<html>", T0),
    ]
    return spark.createDataFrame(rows, PAGES)


def test_hierarchy_preorder_ids_and_repeated_subtrees(spark):
    entries = hierarchy.named_streets(hierarchy.ingest_catalog_level(_pages(spark)))
    placed = hierarchy.expand_hierarchy(entries)
    locs = hierarchy.build_locations(hierarchy.assign_location_ids(placed))
    rows = sorted(locs.select("id", "parent_id", "type", "name", "full_address").collect(), key=lambda r: r.id)
    assert [(r.id, r.parent_id, r.name) for r in rows] == [
        (1, None, "R1"), (2, 1, "D1"), (3, 2, "T"), (4, 3, "S1"), (5, 3, " "),
        (6, 1, "D2"), (7, 6, "T"), (8, 7, "S1"), (9, 7, " "), (10, 6, "U"), (11, None, "R2")]
    assert rows[3].full_address == "R1, D1, T, S1"
    paths = {r.id: (r.depth, r.root_id, r.path) for r in
             hierarchy.resolve_paths(locs.select("id", "parent_id", "name"), max_depth=16).collect()}
    assert paths[9] == (3, 1, "R1 > D2 > T >  ")
    assert len(paths) == 11
    unreachable = [tuple(r) for r in hierarchy.unreachable_pages(hierarchy.ingest_catalog_level(_pages(spark)),
                                                                 placed).collect()]
    assert unreachable == [("districts?regionId=9", "district", 9, 1)]
    pending = {r.request_key for r in hierarchy.pending_children(placed, _pages(spark)).collect()}
    assert pending == {"districts?regionId=2", "streets?townId=101"}


def test_resolve_paths_refuses_too_deep_chains_and_skips_cycles(spark):
    chain = [(1, None, "a")] + [(i, i - 1, f"n{i}") for i in range(2, 7)] + [(20, 21, "x"), (21, 20, "y")]
    nodes = spark.createDataFrame(chain, "id long, parent_id long, name string")
    got = hierarchy.resolve_paths(nodes, max_depth=5)
    assert sorted(r.id for r in got.collect()) == [1, 2, 3, 4, 5, 6]
    with pytest.raises(hierarchy.HierarchyTooDeep):
        hierarchy.resolve_paths(nodes, max_depth=4)


def test_children_by_parent_groups_roots_under_null(spark):
    locs = spark.createDataFrame([Row(id=1, parent_id=None), Row(id=3, parent_id=1), Row(id=2, parent_id=1),
                                  Row(id=4, parent_id=None)], "id long, parent_id long")
    got = {r.parent_id: (r.child_ids, r.child_count) for r in hierarchy.children_by_parent(locs).collect()}
    assert got == {None: ([1, 4], 2), 1: ([2, 3], 2)}


def test_availability_conflicts_brute_force(spark):
    # Four locations: mixed flags (first point unavailable), all available, a null flag beside an available
    # point, and a zero latitude the map never draws.
    rows = [(5, 1, "s", "", 0, "a", "", "telecom", "1", 43.1, 76.1), (2, 1, "s", "", 1, "a", "", "linkora", "1", 43.1, 76.1),
            (9, 1, "s", "", 2, "a", "", "telecom", "1", 43.1, 76.1),
            (1, 1, "s", "", 1, "a", "", "telecom", "2", 43.2, 76.2), (3, 1, "s", "", 1, "a", "", "linkora", "2", 43.2, 76.2),
            (4, 1, "s", "", None, "a", "", "telecom", "3", 43.3, 76.3), (6, 1, "s", "", 1, "a", "", "telecom", "3", 43.3, 76.3),
            (7, 1, "s", "", 1, "a", "", "telecom", "4", 0.0, 76.4), (8, 1, "s", "", 0, "a", "", "telecom", "4", 0.0, 76.4)]
    points = spark.createDataFrame(rows, POINTS)
    got = {(r.latitude, r.longitude): tuple(r)[2:] for r in sites.availability_conflicts(points).collect()}
    want = {}
    for lat, lon in {(r[9], r[10]) for r in rows if r[9] and r[10]}:
        here = sorted(r for r in rows if (r[9], r[10]) == (lat, lon))
        available = sum(r[4] == 1 for r in here)
        if 0 < available < len(here):
            want[(lat, lon)] = (len(here), available, len(here) - available, here[0][4])
    assert got == want == {(43.1, 76.1): (3, 1, 2, 1), (43.3, 76.3): (2, 1, 1, None)}


def test_repeated_listings_brute_force(spark):
    rows = [(1, 10, "12", None, 1), (2, 10, "12", None, 1), (3, 10, "12", None, 1), (4, 10, "12", "А", 1),
            (5, 10, "12", None, 0), (6, 11, "", " ", None), (7, 11, "", " ", None), (8, 12, "3", "2", 2)]
    houses = spark.createDataFrame(rows, "seq long, street_id long, house string, building string, avail_status int")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in addresses.repeated_listings(houses).collect()}
    groups = {}
    for seq, *key in rows:
        groups.setdefault(tuple(key), []).append(seq)
    want = {k: (len(v), min(v)) for k, v in groups.items() if len(v) >= 2}
    assert got == want == {(10, "12", None, 1): (3, 1), (11, "", " ", None): (2, 6)}


def test_relisted_streets_counts_the_rows_the_join_adds(spark):
    streets = spark.createDataFrame(
        [(1, 10, "Абая"), (2, 10, "Абая "), (3, 11, "Сатпаева"), (4, 12, None), (5, 12, None), (6, 12, "X"),
         (7, 13, "Y"), (8, 13, "Y")], "seq long, street_id long, name string")
    houses = spark.createDataFrame([(i, sid) for i, sid in enumerate([10, 10, 10, 11, 12, 99])],
                                   "seq long, street_id long")
    got = {r.street_id: tuple(r)[1:] for r in addresses.relisted_streets(houses, streets).collect()}
    assert got == {10: (2, 2, 3, 3), 12: (3, 1, 1, 2), 13: (2, 1, 0, 0)}
    joined = addresses.join_houses_streets(
        houses.withColumns({"house": F.lit("1"), "building": F.lit(None).cast("string"), "avail_status": F.lit(1)}),
        streets.withColumn("street_type_full", F.lit(None).cast("string")))
    assert joined.count() == houses.count() + sum(v[3] for v in got.values())



def _exported_house(text):
    """Brute-force export form: a whole-string plain number, truncated toward zero, else the text."""
    import re
    m = re.fullmatch(r"\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*", text)
    if not m:
        return text
    value = float(m.group(1))
    return str(int(value)) if abs(value) < 2 ** 63 else text


def test_rewritten_houses_lists_each_changed_text_with_its_count(spark):
    provider = ["12", "12", "12.0", "0012", " 7 ", "12А", "12/1", "", None, "12.7", "12.0", "1e3", "-0"]
    partner = ["12.0", "5", None, "None", "abc", "007"]
    got = {(r.source, r.house): (r.exported_house, r.listings) for r in addresses.rewritten_houses(
        [("provider", spark.createDataFrame([(h,) for h in provider], "house string")),
         ("partner", spark.createDataFrame([(h,) for h in partner], "house string"))]).collect()}
    want = {}
    for source, values in (("provider", provider), ("partner", partner)):
        for h in values:
            if h and _exported_house(h) != h:
                out, n = want.get((source, h), (_exported_house(h), 0))
                want[(source, h)] = (out, n + 1)
    assert got == want
    assert got[("provider", "12.0")] == ("12", 2) and got[("provider", "-0")] == ("0", 1)
    assert ("provider", "12") not in got and ("partner", "None") not in got

def test_throttle_by_hour_counts_each_send_once(spark):
    rows = [("a", 1, 429, "{}", _t(0)), ("a", 1, 429, "{}", _t(0)), ("a", 2, 200, OK, _t(5)),
            ("b", 1, None, None, _t(59)), ("b", 2, 429, "{}", _t(61)), ("c", 1, 500, "<html>", _t(180))]
    got = {r.hour: tuple(r)[1:] for r in geocoding.throttle_by_hour(spark.createDataFrame(rows, RESPONSES)).collect()}
    assert got == {_t(0): (3, 1, 1, 1 / 3), _t(60): (1, 1, 0, 1.0), _t(180): (1, 0, 0, 0.0)}


def test_addresses_that_are_null_stay_without_a_geocode(spark):
    formatted = spark.createDataFrame(
        [(1, 1, 5, "s", "1", None, 1, "a"), (2, 1, 5, "s", "2", None, 1, None), (3, 1, 5, None, "3", None, 1, None)],
        "seq bigint, street_seq bigint, street_id bigint, street_name string, house string, sub_house string, "
        "is_available int, full_address string")
    lookup = spark.createDataFrame([("a", "found", 1.0, 2.0), (None, "no key", 3.0, 4.0)],
                                   "request_key string, gis_full_name string, latitude double, longitude double")
    got = {r.seq: (r.full_address, r.latitude) for r in geocoding.geocode_addresses(formatted, lookup, "p").collect()}
    assert got == {1: ("a", 1.0), 2: (None, None), 3: (None, None)}
