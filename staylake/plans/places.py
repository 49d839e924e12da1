"""Jobs joining listings with places, graph components and learned models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.operators import graph as G
from staylake.operators import models as M
from staylake.operators import spatial as S
from staylake.operators.calendar import calendar_latest_view
from staylake.operators.listings import latest_file, one_value
from staylake.operators.pois import parse_pois, poi_catalog
from staylake.operators.reviews import genuine_reviews
from staylake.plans.activity import CALENDAR_LATEST_VIEW_SQL
from staylake.plans.ingest import CLEAN_DISTINCT_LISTINGS_SQL as _CLEAN_DISTINCT
from staylake.plans.listings import UPSERT_CURRENT_LISTINGS_SQL, clean_distinct, clean_latest, current_listing_points
from staylake.plans.payloads import POI_CATALOG_SQL
from staylake.sources.sinks import write_parquet
from staylake.sources.tables import fresh_output_dir, read_table


def _catalog(spark: SparkSession, table_dir: str) -> DataFrame:
    return poi_catalog(parse_pois(read_table(spark, table_dir, "poi_responses")))


def _latest_one_per_listing(spark: SparkSession, table_dir: str) -> DataFrame:
    return clean_latest(spark, table_dir).dropDuplicates(["listing_id"])


def nearest_pois_per_listing(spark: SparkSession, table_dir: str) -> DataFrame:
    """Five nearest catalogue places within 2 km of each active listing."""
    return S.nearest_places(current_listing_points(spark, table_dir), _catalog(spark, table_dir))


def listing_dashboard_table(spark: SparkSession, table_dir: str, output_root: str | None = None) -> DataFrame:
    """Write and return the dashboard table: one row per current listing with price, rating, demand, open nights and attractions.

    Demand is the number of reviews in the year up to the scrape date; nights
    are those of the current calendar's first 30 days from that date. The
    table replaces the one of the last run under ``output_root``; without
    one, it goes to a new folder.
    """
    listings = _latest_one_per_listing(spark, table_dir)
    day = one_value(read_table(spark, table_dir, "snapshot_listings"), F.max("snapshot_file")).split("_")[0]
    date = F.to_date(F.lit(day))
    dated = read_table(spark, table_dir, "guest_reviews").filter((F.col("date") > F.date_sub(date, 365)) & (F.col("date") <= date))
    recent = genuine_reviews(dated).select("listing_id", "id").distinct().groupBy("listing_id").agg(F.count(F.lit(1)).alias("reviews_last_year"))
    days = read_table(spark, table_dir, "listing_calendar").filter(F.col("date").between(date, F.date_add(date, 29)))
    nights = calendar_latest_view(days).groupBy("listing_id").agg(
        F.count(F.lit(1)).cast("int").alias("listed_nights"), F.count_if("available").cast("int").alias("open_nights"), F.avg("price").alias("mean_asking_price")
    )
    near = S.count_within(listings, _catalog(spark, table_dir), 500.0).withColumnRenamed("places", "attractions")
    table = listings.select("listing_id", "neighbourhood_group_cleansed", "property_category", "price", "rating_score")
    for facts in (recent, nights, near):
        table = table.join(facts, "listing_id", "left")
    table = table.fillna(0, ["reviews_last_year", "listed_nights", "open_nights", "attractions"])
    return spark.read.parquet(write_parquet(table, output_root or fresh_output_dir(spark, "listing_dashboard_table"), files=None))


def price_vs_attraction_diversity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Prices by number of distinct attraction kinds within 500 m."""
    listings = clean_latest(spark, table_dir).filter(F.col("price").isNotNull() & ~F.isnan("price"))
    return S.price_vs_attraction_diversity(listings, _catalog(spark, table_dir))


def walkable_well_rated_districts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per district group: well-rated listings and those within 800 m of a top place."""
    return S.walkable_well_rated(clean_latest(spark, table_dir), _catalog(spark, table_dir))


def listing_traveller_persona(spark: SparkSession, table_dir: str) -> DataFrame:
    """Traveller persona of each current listing from the places around it."""
    return S.traveller_persona(clean_latest(spark, table_dir), _catalog(spark, table_dir))


def duplicate_listing_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Connected components of near-identical current listings."""
    listings = _latest_one_per_listing(spark, table_dir)
    edges = S.duplicate_candidate_edges(listings)
    return G.duplicate_groups(listings.select("listing_id"), edges)


def reviewer_listing_communities(spark: SparkSession, table_dir: str) -> DataFrame:
    """Communities of listings connected through shared reviewers."""
    return G.reviewer_listing_communities(read_table(spark, table_dir, "guest_reviews"))


def listing_location_clusters(spark: SparkSession, table_dir: str, k: int = 8) -> DataFrame:
    """k location areas over the current listings."""
    return M.location_clusters(_latest_one_per_listing(spark, table_dir), k)


def price_prediction_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predicted fair nightly price for every listing of the latest scrape."""
    pred, _held = M.price_prediction(clean_distinct(spark, table_dir), clean_latest(spark, table_dir))
    return pred


def price_model_holdout(spark: SparkSession, table_dir: str) -> DataFrame:
    """Held-out rows with the model's and the group-median baseline's log price."""
    _pred, held = M.price_prediction(clean_distinct(spark, table_dir), clean_latest(spark, table_dir))
    return held


def superhost_prediction(spark: SparkSession, table_dir: str) -> DataFrame:
    """Superhost probability for each host of the latest scrape."""
    return M.superhost_prediction(latest_file(read_table(spark, table_dir, "snapshot_listings")))


# Reference SQL (DuckDB) over the stored tables, used by the tests. Distances
# are brute force here (every listing against every place), as a check of
# the grid join.

_HAV = (
    "2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(p.lat - l.latitude) / 2), 2) + cos(radians(l.latitude)) * "
    "cos(radians(p.lat)) * pow(sin(radians(p.lon - l.longitude) / 2), 2))))"
)
_LATEST = (
    "WITH c0 AS (" + _CLEAN_DISTINCT + "), latest AS (SELECT * FROM c0 WHERE snapshot_file = (SELECT max(snapshot_file) FROM snapshot_listings)), "
    "places AS (SELECT * FROM (" + POI_CATALOG_SQL + ") WHERE lon IS NOT NULL AND lat IS NOT NULL)"
)

NEAREST_POIS_PER_LISTING_SQL = (
    "WITH c0 AS (" + _CLEAN_DISTINCT + "), cur AS (" + UPSERT_CURRENT_LISTINGS_SQL + "), "
    "places AS (SELECT * FROM (" + POI_CATALOG_SQL + ") WHERE lon IS NOT NULL AND lat IS NOT NULL), "
    """pts AS (
  SELECT listing_id, arg_max_null(latitude, split_part(snapshot_file, '_', 1)) AS latitude,
    arg_max_null(longitude, split_part(snapshot_file, '_', 1)) AS longitude FROM c0 GROUP BY listing_id
), l AS (SELECT pts.* FROM pts JOIN cur USING (listing_id) WHERE cur.active),
d AS (SELECT l.listing_id, p.xid, """
    + _HAV
    + """ AS distance_m FROM l, places p)
SELECT listing_id, CAST(rank AS INTEGER) AS rank, xid, distance_m FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY distance_m, xid) AS rank FROM d WHERE distance_m <= 2000)
WHERE rank <= 5
"""
)

PRICE_VS_ATTRACTION_DIVERSITY_SQL = (
    _LATEST
    + """, l AS (SELECT * FROM latest WHERE NOT isnan(price)),
k AS (
  SELECT l.listing_id, count(DISTINCT kind) AS diversity FROM l, places p, unnest(string_split(p.kinds, ',')) u(kind)
  WHERE """
    + _HAV
    + """ <= 500 AND kind <> 'interesting_places' AND kind <> '' GROUP BY l.listing_id
), j AS (SELECT l.*, coalesce(k.diversity, 0) AS diversity FROM l LEFT JOIN k USING (listing_id))
SELECT CASE WHEN diversity = 0 THEN '0' WHEN diversity <= 2 THEN '1-2' WHEN diversity <= 5 THEN '3-5' ELSE '6+' END AS band,
  count(*) AS listings, avg(price) AS mean_price, avg(CASE WHEN accommodates > 0 THEN price / accommodates END) AS mean_price_per_guest
FROM j GROUP BY band
"""
)

WALKABLE_WELL_RATED_DISTRICTS_SQL = (
    _LATEST
    + """, g AS (SELECT * FROM latest WHERE rating_score >= CAST(4.8 AS FLOAT) AND location_score >= CAST(4.8 AS FLOAT)),
q AS (SELECT DISTINCT l.listing_id FROM g l, places p WHERE p.rate >= 6 AND """
    + _HAV
    + """ <= 800)
SELECT neighbourhood_group_cleansed, count(q.listing_id) AS qualifying, count(*) AS well_rated, count(q.listing_id) / count(*) AS share
FROM g LEFT JOIN q USING (listing_id) GROUP BY neighbourhood_group_cleansed
"""
)

LISTING_TRAVELLER_PERSONA_SQL = (
    _LATEST
    + """, l AS (SELECT DISTINCT ON (listing_id) listing_id, latitude, longitude FROM latest),
pr AS (
  SELECT l.listing_id, string_split(p.kinds, ',') AS k FROM l, places p WHERE """
    + _HAV
    + """ <= 500
), c AS (
  SELECT l.listing_id,
    CAST(count(*) FILTER (WHERE list_has_any(k, ['museums', 'cultural', 'historic', 'architecture', 'theatres_and_entertainments'])) AS INTEGER) AS culture,
    CAST(count(*) FILTER (WHERE list_has_any(k, ['nightlife'])) AS INTEGER) AS nightlife,
    CAST(count(*) FILTER (WHERE list_has_any(k, ['foods'])) AS INTEGER) AS food,
    CAST(count(*) FILTER (WHERE list_has_any(k, ['natural', 'sport'])) AS INTEGER) AS nature
  FROM l LEFT JOIN pr USING (listing_id) GROUP BY l.listing_id
)
SELECT listing_id,
  CASE WHEN greatest(culture, nightlife, food, nature) = 0 THEN 'quiet' WHEN culture = greatest(culture, nightlife, food, nature) THEN 'culture'
       WHEN nightlife = greatest(culture, nightlife, food, nature) THEN 'nightlife' WHEN food = greatest(culture, nightlife, food, nature) THEN 'food'
       ELSE 'nature' END AS persona, culture, nightlife, food, nature
FROM c
"""
)

LISTING_DASHBOARD_TABLE_SQL = (
    _LATEST
    + """, d AS (SELECT CAST(left(max(snapshot_file), 10) AS DATE) AS d FROM snapshot_listings),
r AS (
  SELECT listing_id, count(DISTINCT id) AS reviews_last_year FROM guest_reviews, d
  WHERE date > d - 365 AND date <= d AND coalesce(comments, '') NOT LIKE 'The host canceled%' GROUP BY listing_id
), c AS (
  SELECT listing_id, CAST(count(*) AS INTEGER) AS listed_nights, CAST(count(*) FILTER (WHERE available) AS INTEGER) AS open_nights, avg(price) AS mean_asking_price
  FROM ("""
    + CALENDAR_LATEST_VIEW_SQL
    + """), d WHERE date BETWEEN d AND d + 29 GROUP BY listing_id
), a AS (SELECT l.listing_id, count(*) AS attractions FROM latest l, places p WHERE """
    + _HAV
    + """ <= 500 GROUP BY l.listing_id)
SELECT l.listing_id, neighbourhood_group_cleansed, property_category, price, rating_score, coalesce(reviews_last_year, 0) AS reviews_last_year,
  coalesce(listed_nights, 0) AS listed_nights, coalesce(open_nights, 0) AS open_nights, mean_asking_price, coalesce(attractions, 0) AS attractions
FROM latest l LEFT JOIN r USING (listing_id) LEFT JOIN c USING (listing_id) LEFT JOIN a USING (listing_id)
"""
)
