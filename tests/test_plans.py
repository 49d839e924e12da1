"""Physical-plan checks: pushdown, no all-pairs joins, Python only where needed."""

from __future__ import annotations

import pytest

from staylake.plans import activity, listings, payloads, places, portal


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_scrape_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(listings.clean_latest(spark, sf001))
    assert "PushedFilters: [IsNotNull(snapshot_file), EqualTo(snapshot_file," in plan


BATCH_JOBS = [
    listings.validate_listings, listings.host_portfolio_summary, listings.price_anomalies, listings.listing_value_score,
    listings.new_and_removed_listings, listings.stratified_listing_sample, activity.reviews_join_listings,
    activity.seasonal_demand_index, activity.inactive_listings, activity.calendar_weekend_premium,
    payloads.weather_daily_summary, payloads.poi_catalog, places.nearest_pois_per_listing,
    places.price_vs_attraction_diversity, places.listing_traveller_persona, portal.link_inventory_by_city,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_all_pairs_join_and_no_python(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_landed_records_are_parsed_by_the_csv_source(spark, sf001):
    plan = plan_of(portal.read_landed_listing_files(spark, sf001))
    assert "FileScan csv" in plan and "Python" not in plan and "MapIn" not in plan


def test_top_k_limits_rows_before_the_exchange(spark, sf001):
    for job in (listings.listing_value_score, places.nearest_pois_per_listing):
        assert "WindowGroupLimit" in plan_of(job(spark, sf001))


def test_review_joins_leave_the_comments_unread(spark, sf001):
    from staylake.plans import activity

    for job in (activity.reviews_join_listings, activity.late_review_arrivals, activity.review_count_reconciliation):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "comments" not in plan
