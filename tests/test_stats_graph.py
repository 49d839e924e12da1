"""Distributed quantiles, sampling, sketches and components against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from staylake.operators.graph import components_with_min_member
from staylake.operators.reviews import approx_distinct_reviewers, approx_top_reviewed_listings
from staylake.operators.stats import exact_fraction_sample, lower_quantiles, top_k


def test_lower_quantiles_match_nearest_rank(spark):
    rng = random.Random(3)
    rows = [(g, float(rng.randint(1, 50))) for g in ("a", "b", None) for _ in range(rng.randint(1, 40))]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["q1"], r["q3"]) for r in lower_quantiles(df, ["g"], "v", {"q1": 0.25, "q3": 0.75}).collect()}
    for g in ("a", "b", None):
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        want = (vals[math.ceil(0.25 * n) - 1], vals[math.ceil(0.75 * n) - 1])
        assert got[g] == want


def test_exact_fraction_sample_sizes_and_repeatability(spark):
    rows = [(i, "big" if i % 3 else None) for i in range(1, 1001)] + [(5000, "tiny")]
    df = spark.createDataFrame(rows, "id bigint, g string")
    s1 = exact_fraction_sample(df, ["g"], "id", 0.1, seed=7)
    s2 = exact_fraction_sample(df, ["g"], "id", 0.1, seed=7)
    counts = Counter(r["g"] for r in s1.collect())
    sizes = Counter(g for _, g in rows)
    for g, n in sizes.items():
        assert math.floor(0.1 * n) <= counts[g] <= max(1, math.ceil(0.1 * n))
    assert sorted(r["id"] for r in s1.collect()) == sorted(r["id"] for r in s2.collect())


def test_top_k_per_group(spark):
    df = spark.createDataFrame([(g, i) for g in ("x", "y") for i in range(30)], "g string, v int")
    got = top_k(df, ["g"], [F.col("v").desc()], 3).collect()
    assert {(r["g"], r["v"], r["rank"]) for r in got} == {("x", 29, 1), ("x", 28, 2), ("x", 27, 3), ("y", 29, 1), ("y", 28, 2), ("y", 27, 3)}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    nodes = list(range(1, 61))
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(45)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    want = {n: min(members[find(n)]) for n in nodes}
    nd = spark.createDataFrame([(n,) for n in nodes], "node bigint")
    ed = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["node"]: r["component"] for r in components_with_min_member(nd, ed).collect()}
    assert got == want


def test_distinct_reviewers_exact_below_sketch_size(spark, sf001):
    reviews = spark.read.parquet(f"{sf001}/guest_reviews.parquet")
    exact = {r["listing_id"]: r["n"] for r in reviews.groupBy("listing_id").agg(F.count_distinct("reviewer_id").alias("n")).collect()}
    approx = {r["listing_id"]: r["reviewers"] for r in approx_distinct_reviewers(reviews).collect()}
    assert set(approx) == set(exact)
    within = sum(1 for k, n in exact.items() if abs(approx[k] - n) <= 0.05 * max(n, 1))
    assert within >= 0.95 * len(exact)
    assert all(approx[k] == n for k, n in exact.items() if n < 100)


def test_top_reviewed_listings_bounds(spark, sf001):
    reviews = spark.read.parquet(f"{sf001}/guest_reviews.parquet")
    total = reviews.count()
    truth = {r["listing_id"]: r["count"] for r in reviews.groupBy("listing_id").count().collect()}
    got = approx_top_reviewed_listings(reviews).collect()
    est = {r["listing_id"]: r["estimated_rows"] for r in got}
    assert len(got) == min(20, len(truth))
    twentieth = sorted(truth.values(), reverse=True)[:20][-1]
    assert {lid for lid, n in truth.items() if n > twentieth + 0.001 * total} <= set(est)
    for lid, e in est.items():
        assert truth[lid] <= e <= truth[lid] + 0.001 * total
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))


def test_reviewer_communities_match_union_find(spark, sf001):
    from staylake.operators.graph import reviewer_listing_communities

    reviews = spark.read.parquet(f"{sf001}/guest_reviews.parquet")
    pairs = [(r["listing_id"], r["reviewer_id"]) for r in reviews.select("listing_id", "reviewer_id").distinct().collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for lid, rid in pairs:
        find(("l", lid))
        if rid is not None:
            a, b = find(("l", lid)), find(("r", rid))
            if a != b:
                parent[b] = a
    comp = defaultdict(lambda: {"l": set(), "r": set()})
    for node in list(parent):
        kind, key = node
        comp[find(node)][kind].add(key)
    want = {}
    for c in comp.values():
        for lid in c["l"]:
            want[lid] = (min(c["l"]), len(c["l"]), len(c["r"]))
    got = {r["listing_id"]: (r["community"], r["listings"], r["reviewers"]) for r in reviewer_listing_communities(reviews).collect()}
    assert got == want


def test_reviewer_communities_link_listings_without_reviewer_nodes(spark, monkeypatch):
    from staylake.operators import graph

    graphs = []
    roots = graph.star_roots
    monkeypatch.setattr(graph, "star_roots", lambda edges: graphs.append(edges) or roots(edges))
    chain = [(i + j, 1000 + i) for i in range(20) for j in (0, 1)]  # reviewer 1000 + i was at listings i and i + 1
    many = [(50, 2000 + i) for i in range(30)]
    rows = chain + chain[:7] + many + [(60, None), (None, 1000), (None, 3000), (None, None)]
    got = {tuple(r) for r in graph.reviewer_listing_communities(spark.createDataFrame(rows, "listing_id long, reviewer_id long")).collect()}
    assert got == {(i, 0, 21, 20) for i in range(21)} | {(50, 50, 1, 30), (60, 60, 1, 0)}
    (edges,) = graphs
    assert {v for r in edges.collect() for v in r} <= {*range(21), 50}


def test_superhost_model_scores_every_flagged_host(spark):
    from conftest import data_dir
    from staylake.operators.listings import latest_file
    from staylake.operators.models import area_under_curve, holdout, superhost_prediction

    raw = latest_file(spark.read.parquet(f"{data_dir('sf0.1')}/snapshot_listings.parquet"))
    flags: dict[int, set] = {}
    for r in raw.select(F.trim("host_id").cast("long").alias("host"), "host_is_superhost").collect():
        flags.setdefault(r["host"], set()).add(r["host_is_superhost"])
    scored = superhost_prediction(raw)
    rows = scored.collect()
    assert {r["host_id"]: r["label"] for r in rows} == {h: int("t" in f) for h, f in flags.items() if f <= {"t", "f"}}
    assert any(len(f) == 2 for f in flags.values())
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    held = scored.filter(holdout("host_id"))
    # With fewer held-out hosts chance decides the figure.
    assert held.count() < 200 or area_under_curve(held) >= 0.6


def test_long_chain_resolves(spark):
    from staylake.operators.graph import components_with_min_member

    order = [(i * 7919) % 1000 for i in range(1000)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    nodes = spark.range(1001).withColumnRenamed("id", "node")
    got = {r.node: r.component for r in components_with_min_member(nodes, edges).collect()}
    assert got == dict.fromkeys(range(1000), 0) | {1000: 1000}
