"""Shape and range checks of the learned-model and forecast jobs."""

from __future__ import annotations

import math

from staylake.plans import activity, places
from staylake.plans.listings import clean_latest


def test_price_predictions_cover_latest_listings(spark, sf001):
    pred = places.price_prediction_model(spark, sf001).collect()
    latest = {r["listing_id"] for r in clean_latest(spark, sf001).select("listing_id").distinct().collect()}
    assert {r["listing_id"] for r in pred} == latest
    assert len(pred) == len(latest)
    assert all(r["predicted_price"] > 0 and math.isfinite(r["predicted_price"]) for r in pred)


def test_location_clusters_are_within_k(spark, sf001):
    rows = places.listing_location_clusters(spark, sf001, k=5).collect()
    assert rows and all(0 <= r["cluster"] < 5 for r in rows)
    assert len({r["listing_id"] for r in rows}) == len(rows)


def test_demand_forecast_is_non_negative_and_ahead(spark, sf001):
    rows = activity.review_demand_forecast(spark, sf001).collect()
    assert rows and all(r["forecast_reviews"] >= 0 for r in rows)
    assert min(r["month"] for r in rows) > "2025-06"
