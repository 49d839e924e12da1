"""Grid-cell distance join against brute-force haversine (made-up points)."""

from __future__ import annotations

import math
import random

from staylake.operators.spatial import count_within, nearest_candidates, nearest_places, pairs_within

R_M = 6371008.8


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * R_M * math.asin(min(1.0, math.sqrt(h)))


def test_pairs_within_matches_brute_force(spark):
    rng = random.Random(11)
    for centre in ((52.5, 13.4), (69.6, 18.9), (-33.9, 151.2)):
        left = [(i, centre[0] + rng.uniform(-0.02, 0.02), centre[1] + rng.uniform(-0.03, 0.03)) for i in range(120)]
        right = [(f"p{j}", centre[0] + rng.uniform(-0.02, 0.02), centre[1] + rng.uniform(-0.03, 0.03)) for j in range(80)]
        for radius in (30.0, 500.0):
            want = {(i, x) for i, la, lo in left for x, pa, po in right if _hav((la, lo), (pa, po)) <= radius}
            ldf = spark.createDataFrame(left, "listing_id bigint, latitude double, longitude double")
            rdf = spark.createDataFrame(right, "xid string, lat double, lon double")
            got = {(r["listing_id"], r["xid"]) for r in pairs_within(ldf, rdf, radius).collect()}
            assert got == want


def test_duplicate_groups_match_all_pairs_with_few_edges(spark):
    from staylake.operators.graph import duplicate_groups
    from staylake.operators.spatial import duplicate_candidate_edges

    # Made-up units: a building with 1,000 of one host, and others strewn around it.
    rng = random.Random(5)
    rows = [(i, 1, 2, "Entire unit", 52.5 + rng.uniform(0, 1.5e-4), 13.4 + rng.uniform(0, 2e-4)) for i in range(1000)]
    rows += [(i, i % 2, 2, " entire unit", 52.5 + rng.uniform(-2e-3, 2e-3), 13.4 + rng.uniform(-3e-3, 3e-3)) for i in range(1000, 1400)]
    rows += [(2000, None, 2, "Entire unit", 52.5, 13.4), (2001, 1, 2, "Entire unit", None, 13.4)]
    listings = spark.createDataFrame(rows, "listing_id long, host_id long, accommodates int, property_type string, latitude double, longitude double")
    root = {r[0]: r[0] for r in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    usable = [r for r in rows if None not in r]
    for n, a in enumerate(usable):
        for b in usable[n + 1 :]:
            if a[1] == b[1] and abs(a[4] - b[4]) < 3e-4 and find(a[0]) != find(b[0]) and _hav(a[4:], b[4:]) <= 30.0:
                low, high = sorted((find(a[0]), find(b[0])))
                root[high] = low
    want = {i: find(i) for i in root}
    sizes = {g: list(want.values()).count(g) for g in set(want.values())}
    edges = duplicate_candidate_edges(listings)
    got = {r.listing_id: r.group_id for r in duplicate_groups(listings, edges).collect()}
    assert got == {i: g for i, g in want.items() if sizes[g] > 1}
    assert edges.filter("src < 1000 AND dst < 1000").count() < 1000 * 999 / 4


def _strewn(spark, listings, places, seed=2):
    rng = random.Random(seed)
    left = [(i, 52.5 + rng.gauss(0, 0.01), 13.4 + rng.gauss(0, 0.02)) for i in range(listings)]
    right = [(f"p{j}", 52.5 + rng.gauss(0, 0.004), 13.4 + rng.gauss(0, 0.006)) for j in range(places)] + [("far", 52.53, 13.47)]
    return left, right, spark.createDataFrame(left, "listing_id long, latitude double, longitude double"), spark.createDataFrame(right, "xid string, lat double, lon double")


def test_nearest_places_and_counts_match_brute_force(spark):
    left, right, listings, places = _strewn(spark, 150, 400)
    near = {i: sorted((_hav((la, lo), (pa, po)), x) for x, pa, po in right) for i, la, lo in left}
    got: dict[int, list] = {}
    for r in nearest_places(listings, places).orderBy("listing_id", "rank").collect():
        got.setdefault(r["listing_id"], []).append(r["xid"])
    assert got == {i: [x for d, x in found[:5] if d <= 2000] for i, found in near.items() if found[0][0] <= 2000}
    counts = {r["listing_id"]: r["places"] for r in count_within(listings, places, 500.0).collect()}
    assert counts == {i: n for i, found in near.items() if (n := sum(d <= 500 for d, _ in found))}


def test_compared_pairs_do_not_grow_with_density(spark):
    rng = random.Random(6)
    points = [(i, 52.5 + rng.uniform(-0.01, 0.01), 13.4 + rng.uniform(-0.02, 0.02)) for i in range(20_000)]
    listings = spark.createDataFrame(points[:200], "listing_id long, latitude double, longitude double")
    places = spark.createDataFrame(points, "xid long, lat double, lon double").selectExpr("string(xid) AS xid", "lat", "lon")
    few, many = (nearest_candidates(listings, places.filter(f"xid < {n}"), 2000.0, 5).count() for n in (1000, 20_000))
    assert many < 2 * few
    assert pairs_within(listings, places, 2000.0).count() > 50 * many
