"""Each query against its DuckDB reference SQL over the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck
from conftest import data_dir
from staylake.plans import activity, ingest, listings, payloads, places, portal, recommendations

CASES = [
    (ingest.ingest_clean_listings, ingest.CLEAN_LISTINGS_SQL),
    (listings.classify_property_types, listings.CLASSIFY_PROPERTY_TYPES_SQL),
    (listings.dedupe_listing_snapshots, listings.DEDUPE_LISTING_SNAPSHOTS_SQL),
    (listings.district_reference_check, listings.DISTRICT_REFERENCE_CHECK_SQL),
    (listings.new_and_removed_listings, listings.NEW_AND_REMOVED_LISTINGS_SQL),
    (listings.district_price_summary, listings.DISTRICT_PRICE_SUMMARY_SQL),
    (listings.listing_density_grid, listings.LISTING_DENSITY_GRID_SQL),
    (activity.dedupe_reviews, activity.DEDUPE_REVIEWS_SQL),
    (activity.review_counts_monthly, activity.REVIEW_COUNTS_MONTHLY_SQL),
    (activity.hot_listing_review_profile, activity.HOT_LISTING_REVIEW_PROFILE_SQL),
    (activity.calendar_latest_view, activity.CALENDAR_LATEST_VIEW_SQL),
    (activity.calendar_occupancy, activity.CALENDAR_OCCUPANCY_SQL),
    (activity.late_review_arrivals, activity.LATE_REVIEW_ARRIVALS_SQL),
    (portal.landed_file_manifest, portal.LANDED_FILE_MANIFEST_SQL),
    (payloads.weather_dedup_latest, payloads.WEATHER_DEDUP_LATEST_SQL),
    (payloads.weather_coverage_gaps, payloads.WEATHER_COVERAGE_GAPS_SQL),
    (listings.host_churn_by_scrape, listings.HOST_CHURN_BY_SCRAPE_SQL),
    (portal.plan_snapshot_downloads, portal.PLAN_SNAPSHOT_DOWNLOADS_SQL),
    (portal.pick_listings_file, portal.PICK_LISTINGS_FILE_SQL),
    (activity.approx_distinct_reviewers, activity.APPROX_DISTINCT_REVIEWERS_SQL),
    (activity.review_demand_forecast, activity.REVIEW_DEMAND_FORECAST_SQL),
    (listings.approx_price_quantiles, listings.APPROX_PRICE_QUANTILES_SQL),
    (listings.listing_changes_between_snapshots, listings.LISTING_CHANGES_BETWEEN_SNAPSHOTS_SQL),
    (listings.snapshot_market_trends, listings.SNAPSHOT_MARKET_TRENDS_SQL),
    (listings.listing_value_score, listings.LISTING_VALUE_SCORE_SQL),
    (listings.amenities_of_top_rated, listings.AMENITIES_OF_TOP_RATED_SQL),
    (listings.validate_listings, listings.VALIDATE_LISTINGS_SQL),
    (places.nearest_pois_per_listing, places.NEAREST_POIS_PER_LISTING_SQL),
    (places.price_vs_attraction_diversity, places.PRICE_VS_ATTRACTION_DIVERSITY_SQL),
    (places.walkable_well_rated_districts, places.WALKABLE_WELL_RATED_DISTRICTS_SQL),
    (places.listing_traveller_persona, places.LISTING_TRAVELLER_PERSONA_SQL),
    (activity.weather_demand_correlation, activity.WEATHER_DEMAND_CORRELATION_SQL),
    (portal.profile_source_tables, portal.PROFILE_SOURCE_TABLES_SQL),
    (payloads.parse_weather_records, payloads.PARSE_WEATHER_RECORDS_SQL),
    (activity.listing_price_by_weather, activity.LISTING_PRICE_BY_WEATHER_SQL),
    (activity.calendar_price_seasonality, activity.CALENDAR_PRICE_SEASONALITY_SQL),
    (activity.bookable_short_stays, activity.BOOKABLE_SHORT_STAYS_SQL),
    (activity.host_cancellation_record, activity.HOST_CANCELLATION_RECORD_SQL),
    (activity.orphan_listing_check, activity.ORPHAN_LISTING_CHECK_SQL),
    (payloads.weather_daily_summary, payloads.WEATHER_DAILY_SUMMARY_SQL),
    (payloads.poi_catalog, payloads.POI_CATALOG_SQL),
    (payloads.pois_in_box_by_kind, payloads.POIS_IN_BOX_BY_KIND_SQL),
    (payloads.museum_lookup, payloads.MUSEUM_LOOKUP_SQL),
    (payloads.parse_poi_responses, payloads.PARSE_POI_RESPONSES_SQL),
    (payloads.first_weather_records, payloads.FIRST_WEATHER_RECORDS_SQL),
    (payloads.previous_day_weather_report, payloads.PREVIOUS_DAY_WEATHER_REPORT_SQL),
    (activity.reviews_join_listings, activity.REVIEWS_JOIN_LISTINGS_SQL),
    (activity.inactive_listings, activity.INACTIVE_LISTINGS_SQL),
    (activity.review_count_reconciliation, activity.REVIEW_COUNT_RECONCILIATION_SQL),
    (activity.seasonal_demand_index, activity.SEASONAL_DEMAND_INDEX_SQL),
    (activity.calendar_blocked_streaks, activity.CALENDAR_BLOCKED_STREAKS_SQL),
    (activity.calendar_weekend_premium, activity.CALENDAR_WEEKEND_PREMIUM_SQL),
    (listings.listing_history_scd2, listings.LISTING_HISTORY_SCD2_SQL),
    (listings.short_stay_suitability, listings.SHORT_STAY_SUITABILITY_SQL),
    (listings.price_anomalies, listings.PRICE_ANOMALIES_SQL),
    (listings.property_type_preferences, listings.PROPERTY_TYPE_PREFERENCES_SQL),
    (listings.reliable_hosts, listings.RELIABLE_HOSTS_SQL),
    (listings.listing_row_funnel, listings.LISTING_ROW_FUNNEL_SQL),
    (listings.quarantine_malformed_listings, listings.QUARANTINE_MALFORMED_LISTINGS_SQL),
    (listings.upsert_current_listings, listings.UPSERT_CURRENT_LISTINGS_SQL),
    (listings.host_portfolio_summary, listings.HOST_PORTFOLIO_SUMMARY_SQL),
    (portal.discover_snapshot_links, portal.DISCOVER_SNAPSHOT_LINKS_SQL),
    (portal.link_inventory_by_city, portal.LINK_INVENTORY_BY_CITY_SQL),
    (listings.listing_column_drift, listings.LISTING_COLUMN_DRIFT_SQL),
    (places.listing_dashboard_table, places.LISTING_DASHBOARD_TABLE_SQL),
    (payloads.place_search_gaps, payloads.PLACE_SEARCH_GAPS_SQL),
    (listings.host_behaviour_changes, listings.HOST_BEHAVIOUR_CHANGES_SQL),
    (portal.latest_complete_snapshot, portal.LATEST_COMPLETE_SNAPSHOT_SQL),
    (recommendations.guests_also_stayed, recommendations.GUESTS_ALSO_STAYED_SQL),
    (recommendations.stay_recommendations, recommendations.STAY_RECOMMENDATIONS_SQL),
]


# These return no rows at sf0.01, so they are compared where they have rows.
LARGER = {"previous_day_weather_report", "price_anomalies"}


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, sf001, query, sql):
    folder = data_dir("sf0.1") if query.__name__ in LARGER else sf001
    n = assert_same(query(spark, folder), duck(folder), sql)
    assert n > 0


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql_on_odd_rows(spark, query, sql):
    # The odd tables carry NULLs, repeated rows and repeated keys.
    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    assert_same(query(spark, folder), duck(folder), sql)
