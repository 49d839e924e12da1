"""Files and places still to fetch, column drift, host changes and review words on made-up rows."""

from __future__ import annotations

from datetime import datetime

import pytest

from staylake.operators.drift import column_drift
from staylake.operators.listings import host_behaviour_changes
from staylake.operators.pois import search_gaps
from staylake.operators.reviews import words_of_top_rated


def test_drift_counts_copies_once_and_looks_one_file_back(spark):
    long = "x" * 50
    rows = [("1", "f1", "a", " "), ("1", "f1", "a", " "), ("2", "f1", long, None), ("1", "f2", long, "n"), ("3", "f2", "b", "\t"), ("1", "f3", "a", None), ("2", "f3", "b", None)]
    got = {(r["snapshot_file"], r["column_name"]): tuple(r)[2:] for r in column_drift(spark.createDataFrame(rows, "id string, snapshot_file string, name string, note string")).collect()}
    assert len(got) == 9
    assert [got[f, "name"] for f in ("f1", "f2", "f3")] == [(1.0, 2, None, None), (1.0, 2, 0.0, 0.5), (1.0, 2, 0.0, 0.5)]
    assert [got[f, "note"] for f in ("f1", "f2", "f3")] == [(0.0, 0, None, None), (0.5, 1, 0.5, 1.0), (0.0, 0, -0.5, None)]


def test_searches_without_a_complete_answer(spark):
    day = [datetime(2025, 7, i) for i in range(1, 10)]
    rows = [
        ("museums", day[0], 2, 200, '[{"xid": "a"}, {"xid": "b"}]'), ("museums", day[1], 3, 200, '[{"xid": "a"}, {"xid": "b"}]'), ("museums", day[2], 3, 500, None),
        ("parks", day[3], 1, 200, '[{"xid": "a"}]'), ("parks", day[1], 1, 200, '[{"xid": '),
        ("bars", day[4], 5, 200, '{"error": "x"}'), ("bars", day[5], 5, None, "[]"),
        ("zoos", day[6], 5, 200, "[]"),
    ]
    responses = spark.createDataFrame(rows, "kinds string, requested_at timestamp, max_results int, status int, body string").selectExpr("1D lon_min", "2D lat_min", "3D lon_max", "4D lat_max", "*")
    got = {r["kinds"]: tuple(r)[5:] for r in search_gaps(responses).collect()}
    assert got == {"museums": ("complete", 3, 2, day[2]), "parks": ("cut_off", 2, 1, day[3]), "bars": ("failed", 2, None, day[5]), "zoos": ("complete", 1, 0, day[6])}


def test_host_changes_skip_scrapes_without_the_host(spark):
    rows = [
        ("1", "f1", "7", "f", "90%", "N/A"), ("1", "f1", "7", "f", "90%", "N/A"), ("2", "f1", "7", None, " 80% ", None),
        ("1", "f3", "7", "t", "x", "50%"), ("2", "f3", "7", "f", None, "100%"),
        ("1", "f4", "7", "", "100%", ""), ("3", "f2", "8", "t", None, None), ("4", "f2", "8.5", "t", None, None),
    ]
    raw = spark.createDataFrame(rows, "id string, snapshot_file string, host_id string, host_is_superhost string, host_response_rate string, host_acceptance_rate string")
    got = {(r["host_id"], r["snapshot_file"]): tuple(r)[2:] for r in host_behaviour_changes(raw).collect()}
    assert set(got) == {(7, "f1"), (7, "f3"), (7, "f4"), (8, "f2")}
    assert got[7, "f1"] == (False, pytest.approx(0.85), None, None, None, None, None, None)
    assert got[7, "f3"] == (True, None, 0.75, "f1", False, pytest.approx(0.85), None, "gained")
    assert got[7, "f4"] == (False, 1.0, None, "f3", True, None, 0.75, "lost")
    assert got[8, "f2"] == (True, None, None, None, None, None, None, None)


REVIEWS = [
    (1, 10, "Très calme!<br/>CALME, l'été"),
    (1, 10, "Très calme!<br/>CALME, l'été"),
    (2, 10, "calme < 3 rooms > nice"),
    (3, 11, "Nice<b class='x'>room</b>2"),
    (4, 11, "The host canceled this reservation 3 days before arrival."),
    (5, 11, "  \n"),
    (6, 11, None),
    (7, 99, "calme"),
]


@pytest.mark.parametrize("best", [4.9, 4.8])
def test_words_of_top_rated_reviews(spark, best):
    reviews = spark.createDataFrame([(i, listing, text, "f1") for i, listing, text in REVIEWS], "id long, listing_id long, comments string, snapshot_file string")
    listings = spark.createDataFrame([(10, best), (11, None)], "listing_id long, rating_score float")
    got = {r["word"]: tuple(r)[1:] for r in words_of_top_rated(reviews, listings).collect()}
    counts = {"très": (1, 1), "calme": (2, 2), "l": (1, 1), "été": (1, 1), "rooms": (1, 1), "nice": (2, 1), "room": (1, 0)}
    assert set(got) == set(counts)
    for word, (every, top) in counts.items():
        shares = (top / 2, top / 2 / (every / 3)) if best == 4.9 else (None, None)
        expected = (every, top if best == 4.9 else 0, every / 3, *shares)
        assert got[word] == pytest.approx(expected), word
    assert words_of_top_rated(reviews.limit(0), listings).collect() == []
