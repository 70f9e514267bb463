"""Operators against brute-force versions on small made-up rows built here, odd rows included."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from starforge.operators.entities import duplicate_summary, select_master
from starforge.functions.text import title_case
from starforge.operators.fuzzy import connected_components, near_duplicate_pairs
from starforge.operators.geo import consolidate_points, repair_coordinates
from starforge.operators.keys import positions_within_groups, surrogate_key
from starforge.operators.relational import missing_keys
from starforge.operators.stats import group_quantiles


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_surrogate_key_is_dense_and_ordered(spark):
    rnd = random.Random(3)
    ids = [rnd.choice("aaaaaaaabc") + str(rnd.randint(0, 40)) if rnd.random() > 0.1 else None
           for _ in range(500)]
    ids += ["hot"] * 300  # one key holding a large share of rows
    df = spark.createDataFrame([(i, k) for i, k in enumerate(ids)], "rid int, k string")
    rows = surrogate_key(df, ["k", "rid"], "sk").collect()
    assert sorted(r.sk for r in rows) == list(range(1, len(ids) + 1))
    ordered = sorted(rows, key=lambda r: r.sk)
    keys = [("" if r.k is None else "\x01" + r.k, r.rid) for r in ordered]
    assert keys == sorted(keys)


def test_positions_within_groups_with_hot_and_null_groups(spark):
    rnd = random.Random(5)
    data = [(rnd.choice(["g1", "g2", None]), rnd.random()) for _ in range(400)]
    data += [("hot", rnd.random()) for _ in range(600)]
    df = spark.createDataFrame(data, "g string, v double")
    got = positions_within_groups(df, ["g"], ["v"], name="p", size_name="n").collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append((r.v, r.p, r.n))
    for g, rows in by_group.items():
        rows.sort()
        assert [p for _, p, _ in rows] == list(range(1, len(rows) + 1))
        assert {n for _, _, n in rows} == {len(rows)}


def test_exact_quantiles_match_brute_force(spark):
    rnd = random.Random(7)
    data = [(rnd.choice("aaaaaaaabc"), float(rnd.randint(0, 30))) for _ in range(700)]
    data += [("a", None), (None, 4.0), (None, 8.0)]
    df = spark.createDataFrame(data, "g string, v double")
    probs = {"q1": 0.25, "med": 0.5, "q3": 0.75}
    found = {r.g: r for r in group_quantiles(df, ["g"], "v", probs, count_name="n").collect()}
    for g in {d[0] for d in data}:
        vals = sorted(v for k, v in data if k == g and v is not None)
        for name, p in probs.items():
            h = (len(vals) - 1) * p
            lo, hi = int(h), min(int(h) + 1, len(vals) - 1)
            want = vals[lo] + (h - lo) * (vals[hi] - vals[lo])
            assert abs(found[g][name] - want) < 1e-9
        assert found[g].n == len(vals)


def test_consolidate_points(spark):
    pts = [("01001", "alfa", -23.0, -46.0), ("01001", "alfa", -22.0, -49.0), ("01001", "alfa", -20.0, -47.0),
           ("01001", "alfa", -10.0, -48.0), ("01002", "alfa", -22.0, -46.5), ("01003", "alfa", -23.0, -47.0),
           ("01003", "álfa", -26.0, -51.0), ("01001", "alfa", -22.0, -49.0)]
    df = spark.createDataFrame(pts, "zip string, city string, lat double, lng double")
    out = {(r.zip, r.city): r for r in consolidate_points(df, ["zip", "city"], "lat", "lng", "city",
                                                          label_name="label").collect()}
    r = out[("01001", "alfa")]
    assert (r.consolidated_lat, r.consolidated_lng, r.original_coordinate_count) == (-22.0, -48.0, 5)
    assert len(out) == 4


def test_places_with_many_points_are_ranked_alike(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice(["hot", "hot", "hot", "a", None]), "SP", rnd.randint(0, 40) / 8, rnd.choice([None, rnd.randint(0, 40) / 8]))
            for _ in range(200)]
    df = spark.createDataFrame([(*r, f"{r[0]}-{k}") for k, r in enumerate(rows)], "zip string, state string, lat double, lng double, city string")
    gathered, both_ways = (consolidate_points(df, ["zip", "state"], "lat", "lng", "city", large_group=n) for n in (1000, 60))
    assert sorted(map(str, gathered.collect())) == sorted(map(str, both_ways.collect()))
    for r in gathered.collect():
        place = [x for x in rows if x[0] == r.zip]
        assert r.original_coordinate_count == len(place)
        assert r.consolidated_lat == statistics.median(x[2] for x in place)
        assert r.consolidated_lng == statistics.median(x[3] for x in place if x[3] is not None)


def test_repair_coordinates(spark):
    df = spark.createDataFrame([(-23.5, -46.6), (23.5, -46.6), (-23.5, 46.6), (23.5, 46.6), (-2350.0, -4660.0),
                                (40.0, -8.0), (None, -46.0)], "lat double, lng double")
    got = [(r.lat_repaired, r.lng_repaired, r.repair_status)
           for r in repair_coordinates(df, "lat", "lng").collect()]
    assert got == [(-23.5, -46.6, "valid"), (-23.5, -46.6, "sign_fixed"), (-23.5, -46.6, "sign_fixed"),
                   (-23.5, -46.6, "sign_fixed"), (-23.5, -46.6, "decimal_fixed"), (40.0, -8.0, "unrepairable"),
                   (None, -46.0, "unrepairable")]


def test_select_master_cases(spark):
    import datetime as dt
    d1, d2 = dt.datetime(2018, 1, 1), dt.datetime(2018, 2, 1)
    rows = [
        ("p1", "a1", d1, 3, 900.0), ("p1", "b1", d2, 3, 10.0),       # recency wins
        ("p2", "a2", None, 3, 0.0), ("p2", "b2", d1, 3, 5.0),         # NULL date last
        ("p3", "a3", d1, 2, 900.0), ("p3", "b3", d1, 3, 10.0),       # completeness
        ("p4", "a4", d1, 3, 10.0), ("p4", "b4", d1, 3, 20.0),        # value
        ("p5", "a5", None, 3, 0.0), ("p5", "b5", None, 3, 0.0),       # id
        (None, "a6", None, 3, 0.0), (None, "b6", d1, 3, 0.0),         # NULL persons form one group
    ]
    df = spark.createDataFrame(rows, "person string, id string, last timestamp, complete long, value double")
    out = select_master(df, "person", [("last", "desc"), ("complete", "desc"), ("value", "desc"), ("id", "asc")],
                        id_col="id", flag_name="m", count_name="dup").collect()
    masters = {r.id for r in out if r.m}
    assert masters == {"b1", "b2", "b3", "b4", "a5", "b6"}
    assert {r.dup for r in out} == {2}


def test_duplicate_summary(spark):
    df = spark.createDataFrame([("p",), ("p",), ("q",), (None,), (None,), ("r",), ("r",), ("r",)], "person string")
    [r] = duplicate_summary(df, "person").collect()
    assert tuple(r) == (8, 5, 3, 2, 5)


def test_near_duplicate_pairs_match_brute_force(spark):
    rnd = random.Random(11)
    base = ["sao paulo", "campinas", "santos", "osasco", "guarulhos", "sp", "s", "ab", "abc"]
    keys = set(base)
    for w in base:
        for _ in range(3):
            chars = list(w)
            op = rnd.choice(["del", "ins", "sub"])
            i = rnd.randrange(len(chars))
            if op == "del" and len(chars) > 1:
                del chars[i]
            elif op == "ins":
                chars.insert(i, rnd.choice("aeiou"))
            else:
                chars[i] = rnd.choice("xyz")
            keys.add("".join(chars))
    rows = [(st, k) for k in keys for st in ("SP", "RJ") if rnd.random() < 0.8]
    df = spark.createDataFrame(rows, "state string, k string")
    got = {(r.state, r.key_a, r.key_b, r.distance) for r in near_duplicate_pairs(df, ["state"], "k").collect()}
    want = set()
    for st in ("SP", "RJ"):
        ks = sorted({k for s, k in rows if s == st})
        for i, a in enumerate(ks):
            for b in ks[i + 1:]:
                d = _levenshtein(a, b)
                if 1 <= d <= 2:
                    want.add((st, a, b, d))
    assert got == want


def test_connected_components_match_union_find(spark):
    nodes = [("X", k) for k in "abcdefgh"] + [("Y", "a"), ("Y", "b")]
    edges = [("X", "b", "c"), ("X", "c", "d"), ("X", "f", "g"), ("Y", "a", "b"), ("X", "a", "d")]
    n = spark.createDataFrame(nodes, "s string, k string")
    e = spark.createDataFrame(edges, "s string, x string, y string")
    got = {(r.s, r.k): r.component for r in connected_components(n, e, ["s"], "k", "x", "y").collect()}
    assert got == {("X", "a"): "a", ("X", "b"): "a", ("X", "c"): "a", ("X", "d"): "a", ("X", "e"): "e",
                   ("X", "f"): "f", ("X", "g"): "f", ("X", "h"): "h", ("Y", "a"): "a", ("Y", "b"): "a"}


def test_missing_keys(spark):
    df = spark.createDataFrame([("a", 2), ("b", 3), (None, 4)], "k string, o int")
    lookup = spark.createDataFrame([("a",)], "k string")
    assert sorted((tuple(r) for r in missing_keys(df, lookup, "k").collect()), key=str) == [("b", 3), (None, 4)]


def test_long_chain_is_one_component(spark):
    nodes = spark.range(400).select(F.lit("x").alias("s"), F.format_string("%03d", "id").alias("k"))
    edges = spark.range(399).select(F.lit("x").alias("s"), F.format_string("%03d", "id").alias("a"),
                                    F.format_string("%03d", F.col("id") + 1).alias("b"))
    found = connected_components(nodes, edges, ["s"], "k", "a", "b")
    assert found.count() == 400
    assert [r.component for r in found.select("component").distinct().collect()] == ["000"]


def test_title_case_after_no_break_space(spark):
    row = spark.createDataFrame([("são paulo",)], "c string").select(title_case("c")).first()
    assert row[0] == "São Paulo"
