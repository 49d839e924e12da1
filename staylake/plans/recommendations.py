"""Jobs that recommend listings and stays, and explain prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.text import read_long
from staylake.operators import recommendations as R
from staylake.operators.listings import latest_file
from staylake.operators.pois import parse_pois, poi_catalog
from staylake.operators.spatial import attraction_diversity
from staylake.plans.activity import BOOKABLE_SHORT_STAYS_SQL, bookable_short_stays
from staylake.plans.ingest import CLEAN_DISTINCT_LISTINGS_SQL
from staylake.plans.listings import clean_latest
from staylake.plans.places import LISTING_TRAVELLER_PERSONA_SQL, listing_traveller_persona
from staylake.sources.tables import read_table


def guests_also_stayed(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ten current listings for each listing that its guests also stayed at."""
    current = latest_file(read_table(spark, table_dir, "snapshot_listings")).select(read_long("id").alias("listing_id"))
    return R.guests_also_stayed(read_table(spark, table_dir, "guest_reviews"), current)


def stay_recommendations(spark: SparkSession, table_dir: str, guests: int = 2, top: int = 10) -> DataFrame:
    """The best stays of three nights that each kind of traveller can still book, by check-in date."""
    return R.stay_recommendations(
        bookable_short_stays(spark, table_dir), clean_latest(spark, table_dir), listing_traveller_persona(spark, table_dir), guests, top
    )


def price_effects(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much attractions, distance to the centre, size, rating and exclusive use each move the logarithm of a price."""
    listings = clean_latest(spark, table_dir)
    catalog = poi_catalog(parse_pois(read_table(spark, table_dir, "poi_responses")))
    return R.linear_effects(R.price_traits(listings, attraction_diversity(listings, catalog)), "log_price", R.PRICE_TRAITS)


# Reference SQL (DuckDB) over the stored tables, used by the tests.

GUESTS_ALSO_STAYED_SQL = """
WITH g AS (
  SELECT DISTINCT listing_id, reviewer_id FROM guest_reviews
  WHERE listing_id IS NOT NULL AND reviewer_id IS NOT NULL AND NOT starts_with(coalesce(comments, ''), 'The host canceled')
), cur AS (
  SELECT DISTINCT TRY_CAST(trim(id) AS BIGINT) AS id FROM snapshot_listings WHERE snapshot_file = (SELECT max(snapshot_file) FROM snapshot_listings)
), n AS (SELECT listing_id, count(*) AS guests FROM g GROUP BY 1
), p AS (
  SELECT a.listing_id, b.listing_id AS other_listing_id, count(*) AS shared_guests
  FROM g a JOIN g b ON a.reviewer_id = b.reviewer_id AND a.listing_id <> b.listing_id
  WHERE b.listing_id IN (SELECT id FROM cur WHERE id IS NOT NULL) GROUP BY 1, 2
), s AS (
  SELECT p.*, shared_guests / (n.guests + o.guests - shared_guests) AS similarity
  FROM p JOIN n ON n.listing_id = p.listing_id JOIN n o ON o.listing_id = p.other_listing_id
)
SELECT listing_id, CAST(row_number() OVER (PARTITION BY listing_id ORDER BY similarity DESC, other_listing_id) AS INTEGER) AS rank,
  other_listing_id, shared_guests, similarity
FROM s QUALIFY rank <= 10
"""

STAY_RECOMMENDATIONS_SQL = (
    "WITH stays AS (" + BOOKABLE_SHORT_STAYS_SQL + "), personas AS (" + LISTING_TRAVELLER_PERSONA_SQL + "), clean AS (" + CLEAN_DISTINCT_LISTINGS_SQL
    + """), rated AS (
  SELECT listing_id, max(rating_score) AS rating_score FROM clean
  WHERE snapshot_file = (SELECT max(snapshot_file) FROM snapshot_listings) AND accommodates >= 2 AND rating_score IS NOT NULL GROUP BY 1
)
SELECT persona, check_in,
  CAST(row_number() OVER (PARTITION BY persona, check_in ORDER BY rating_score DESC, round(total_price * 100), listing_id) AS INTEGER) AS rank,
  listing_id, rating_score, total_price
FROM stays JOIN rated USING (listing_id) JOIN personas USING (listing_id)
WHERE isfinite(total_price) QUALIFY rank <= 10
"""
)
