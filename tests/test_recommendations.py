"""Recommendations and price effects on small rows made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np

from staylake.operators import recommendations as R


def test_similar_guests_by_hand(spark):
    stays = [(1, 10), (1, 11), (1, 12), (2, 10), (2, 11), (3, 12), (4, 10), (None, 10), (2, None), (5, 99), (1, 10)]
    rows = [(listing, guest, None) for listing, guest in stays] + [(3, 11, "The host canceled this reservation.")]
    reviews = spark.createDataFrame(rows, "listing_id bigint, reviewer_id bigint, comments string")
    current = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "listing_id bigint")
    got = sorted(tuple(r) for r in R.guests_also_stayed(reviews, current).collect())
    # Listing 4 is gone: it gets recommendations but is none.
    assert got == [(1, 1, 2, 2, 2 / 3), (1, 2, 3, 1, 1 / 3), (2, 1, 1, 2, 2 / 3), (3, 1, 1, 1, 1 / 3), (4, 1, 2, 1, 1 / 2), (4, 2, 1, 1, 1 / 3)]
    assert [r.other_listing_id for r in R.guests_also_stayed(reviews, current, top=1).filter("listing_id = 1").collect()] == [2]
    assert R.guests_also_stayed(reviews.limit(0), current).count() == 0


def test_best_stays_by_rating_then_cents(spark):
    day = dt.date(2025, 6, 20)
    prices = {1: 300.004, 2: 300.001, 3: 90.0, 4: None, 5: float("nan"), 6: 10.0, 7: 20.0, 8: 299.0}
    stays = spark.createDataFrame([(i, day, p) for i, p in prices.items()], "listing_id bigint, check_in date, total_price double")
    # 6 is too small, 7 has no rating, 8 suits others.
    listings = spark.createDataFrame([(i, 1 if i == 6 else 2, None if i == 7 else 4.5 if i == 3 else 5.0) for i in prices], "listing_id bigint, accommodates int, rating_score float")
    personas = spark.createDataFrame([(i, "quiet" if i == 8 else "culture") for i in prices], "listing_id bigint, persona string")
    got = sorted((r.persona, r.rank, r.listing_id) for r in R.stay_recommendations(stays, listings, personas).collect())
    assert got == [("culture", 1, 1), ("culture", 2, 2), ("culture", 3, 3), ("quiet", 1, 8)]


def _effects(spark, x, y):
    names = tuple(f"x{i}" for i in range(x.shape[1]))
    rows = spark.createDataFrame([tuple(map(float, (*a, b))) for a, b in zip(x, y)], ", ".join(f"{c} double" for c in (*names, "y")))
    return [(r.coefficient, r.std_error, r.listings) for r in R.linear_effects(rows, "y", names).collect()]


def test_effects_equal_least_squares(spark):
    random = np.random.default_rng(5)
    x = random.normal(size=(60, 3)) * [1, 30, 0.01] + [5, -400, 2]
    y = 1.5 + x @ [0.3, -0.02, 4] + random.normal(size=60)
    design = np.column_stack([np.ones(60), x])
    solution, squares, _, _ = np.linalg.lstsq(design, y, rcond=None)
    errors = np.sqrt(squares[0] / 56 * np.diag(np.linalg.inv(design.T @ design)))
    got = np.array(_effects(spark, x, y))
    assert np.allclose(got[:, 0], solution, rtol=1e-6) and np.allclose(got[:, 1], errors, rtol=1e-6) and set(got[:, 2]) == {60}


def test_effects_left_open_are_null(spark):
    random = np.random.default_rng(6)
    x, y = random.normal(size=(9, 2)), random.normal(size=9)
    assert _effects(spark, np.column_stack([x, x.sum(axis=1)]), y) == [(None, None, 9)] * 4
    assert _effects(spark, np.column_stack([x, np.full(9, 0.1)]), y) == [(None, None, 9)] * 4
    assert _effects(spark, x[:2], y[:2]) == [(None, None, 2)] * 3
    exact = _effects(spark, x[:3], y[:3])
    assert all(c is not None and e is None for c, e, _ in exact)
