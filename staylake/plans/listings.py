"""Jobs over the listing snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.dates import file_date
from staylake.operators import cleaning as C
from staylake.operators import listings as LS
from staylake.operators.drift import column_drift
from staylake.operators.stats import exact_fraction_sample
from staylake.plans.ingest import CLEAN_DISTINCT_LISTINGS_SQL as _CLEAN_DISTINCT
from staylake.plans.ingest import CLEAN_DISTINCT_WITH_AVAILABILITY_SQL as _CLEAN_AVAIL
from staylake.plans.ingest import LISTING_FLAGS_SQL, NUMERIC_TEXT_CHECKS
from staylake.sources.tables import read_table


def _raw(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "snapshot_listings")


def clean_distinct(spark: SparkSession, table_dir: str, extra=()) -> DataFrame:
    """Clean listings with repeated deliveries once (optionally raw extras)."""
    return C.clean_distinct_listings(_raw(spark, table_dir), extra=extra)


def clean_latest(spark: SparkSession, table_dir: str, extra=()) -> DataFrame:
    """Clean listings of the newest scrape file, repeats once."""
    raw = LS.latest_file(_raw(spark, table_dir))
    return C.clean_distinct_listings(raw, extra=extra)


def classify_property_types(spark: SparkSession, table_dir: str) -> DataFrame:
    """Taxonomy labels of every distinct property type text with its rows."""
    return LS.classify_property_types(_raw(spark, table_dir))


def quarantine_malformed_listings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every numeric value that does not read as a number, by row and column."""
    return C.quarantine_rows(_raw(spark, table_dir))


def listing_row_funnel(spark: SparkSession, table_dir: str) -> DataFrame:
    """Row counts per scrape file at each cleaning stage."""
    return C.row_funnel(_raw(spark, table_dir))


def listing_column_drift(spark: SparkSession, table_dir: str) -> DataFrame:
    """Filling and new values of every listing column, scrape by scrape."""
    return column_drift(_raw(spark, table_dir))


def validate_listings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rule violations per scrape file."""
    return LS.validate_listings(_raw(spark, table_dir))


def district_reference_check(spark: SparkSession, table_dir: str) -> DataFrame:
    """Listing districts that disagree with the neighbourhood list."""
    return LS.district_reference_check(_raw(spark, table_dir), read_table(spark, table_dir, "districts"))


def dedupe_listing_snapshots(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each listing once per scrape file, all columns unchanged."""
    return C.distinct_listing_rows(_raw(spark, table_dir))


def host_portfolio_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per host and scrape: listings, districts, entire share, mean price, market share."""
    return LS.host_portfolio_summary(clean_distinct(spark, table_dir))


def district_price_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Price and rating profile per scrape, district group and property category."""
    return LS.district_price_summary(clean_distinct(spark, table_dir))


def listing_density_grid(spark: SparkSession, table_dir: str) -> DataFrame:
    """Listings, hosts and mean price per 0.01-degree cell and scrape."""
    return LS.listing_density_grid(clean_distinct(spark, table_dir))


def approx_price_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Price quartiles and 90th percentile per scrape and district group."""
    return LS.approx_price_quantiles(clean_distinct(spark, table_dir))


def short_stay_suitability(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per minimum-night band: listings, 3-night share, long-stay share, median price."""
    return LS.short_stay_suitability(clean_latest(spark, table_dir))


def price_anomalies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Listings outside the interquartile price fences of their peer group."""
    return LS.price_anomalies(clean_distinct(spark, table_dir))


def listing_value_score(spark: SparkSession, table_dir: str) -> DataFrame:
    """Top ten listings per district group by cheapness, availability and rating."""
    return LS.listing_value_score(clean_latest(spark, table_dir, extra=("availability_365",)))


def reliable_hosts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Top hosts by superhost status and response and acceptance rates."""
    return LS.reliable_hosts(LS.latest_file(_raw(spark, table_dir)))


def host_behaviour_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """How superhost status, responsiveness and acceptance of each host change between scrapes."""
    return LS.host_behaviour_changes(_raw(spark, table_dir))


def amenities_of_top_rated(spark: SparkSession, table_dir: str) -> DataFrame:
    """Support and lift of each amenity among top-rated listings."""
    return LS.amenities_of_top_rated(clean_latest(spark, table_dir))


def property_type_preferences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Listings and review volume over a (room type, category) rollup."""
    return LS.property_type_preferences(LS.latest_file(_raw(spark, table_dir)))


def snapshot_market_trends(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per scrape date and district group: listings, hosts, prices, availability, multi-listing share."""
    return LS.snapshot_market_trends(clean_distinct(spark, table_dir, extra=("availability_365",)))


def new_and_removed_listings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per scrape: listings new, returned, kept and removed against the previous scrape."""
    return LS.new_and_removed_listings(_raw(spark, table_dir))


def host_churn_by_scrape(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hosts entering, staying, returning and leaving the market per scrape."""
    return LS.host_churn_by_scrape(_raw(spark, table_dir))


def listing_changes_between_snapshots(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per listing and scrape: change in price, availability and reviews since its previous scrape."""
    return LS.listing_changes_between_snapshots(clean_distinct(spark, table_dir, extra=("availability_365",)))


def listing_history_scd2(spark: SparkSession, table_dir: str) -> DataFrame:
    """Versioned history of each listing's price, host, type and group with validity ranges.

    Full rebuild in one pass (windows per listing); the incremental step that
    merges one new scrape into a stored history, closing changed versions, is
    ``staylake.operators.listings.merge_scd2`` (tested to give the same table).
    """
    return LS.listing_history_scd2(clean_distinct(spark, table_dir))


def upsert_current_listings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current state per listing after merging every scrape in order.

    Full rebuild in one aggregation; the idempotent per-scrape upsert is
    ``staylake.operators.listings.merge_current`` (tested to agree).
    """
    return LS.upsert_current_listings(clean_distinct(spark, table_dir))


def stratified_listing_sample(spark: SparkSession, table_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the current listings of every district group."""
    current = clean_latest(spark, table_dir).dropDuplicates(["listing_id"]).select("listing_id", LS.GROUP, "price", "property_category")
    return exact_fraction_sample(current, [LS.GROUP], "listing_id", fraction, seed)


def current_listing_points(spark: SparkSession, table_dir: str) -> DataFrame:
    """Listings present in the newest scrape (active in the current-state
    table) with the coordinates of their latest clean row, in one
    aggregation keyed by listing."""
    clean = clean_distinct(spark, table_dir).withColumn("_d", file_date())
    newest = LS.one_value(clean, F.max("_d"))
    latest = clean.groupBy("listing_id").agg(F.max("_d").alias("_last"), F.max_by(F.struct("latitude", "longitude"), "_d").alias("p"))
    return latest.filter(F.col("_last") == F.lit(newest)).select(
        "listing_id", F.col("p.latitude").alias("latitude"), F.col("p.longitude").alias("longitude")
    )


# Reference SQL (DuckDB) over the stored tables, used by the tests.

CLASSIFY_PROPERTY_TYPES_SQL = """
SELECT property_type, count(*) AS rows,
  CASE WHEN lower(property_type) LIKE '%entire%' THEN 'Entire Property' WHEN lower(property_type) LIKE '%private room%' THEN 'Private Room'
    WHEN lower(property_type) LIKE '%shared room%' THEN 'Shared Room' WHEN lower(property_type) LIKE '%room in%' THEN 'Hotel/Hostel Room'
    ELSE 'Other' END AS property_category,
  CASE WHEN regexp_matches(lower(property_type), 'hotel|hostel|aparthotel') THEN 'Commercial'
    WHEN regexp_matches(lower(property_type), 'home|house|apartment|condo|villa|cabin|cottage|loft') THEN 'Residential'
    WHEN regexp_matches(lower(property_type), 'boat|treehouse|cave|dome|tiny|camper|rv') THEN 'Unique/Alternative'
    ELSE 'Other' END AS accommodation_type,
  CASE WHEN lower(property_type) LIKE '%condo%' THEN 'Condo/Apartment' WHEN regexp_matches(lower(property_type), 'house|home') THEN 'House'
    WHEN regexp_matches(lower(property_type), 'villa|mansion') THEN 'Luxury' WHEN lower(property_type) LIKE '%hotel%' THEN 'Hotel'
    WHEN lower(property_type) LIKE '%hostel%' THEN 'Hostel' WHEN regexp_matches(lower(property_type), 'boat|houseboat') THEN 'Watercraft'
    WHEN regexp_matches(lower(property_type), 'treehouse|cave|dome|tiny') THEN 'Unique' ELSE 'Standard' END AS property_subtype
FROM snapshot_listings GROUP BY property_type
"""

DEDUPE_LISTING_SNAPSHOTS_SQL = """
SELECT * FROM snapshot_listings QUALIFY row_number() OVER (PARTITION BY id, snapshot_file) = 1
"""

DISTRICT_REFERENCE_CHECK_SQL = """
WITH combos AS (
  SELECT snapshot_file, neighbourhood_cleansed, neighbourhood_group_cleansed, count(*) AS rows
  FROM snapshot_listings GROUP BY ALL
)
SELECT c.snapshot_file, c.neighbourhood_cleansed, c.neighbourhood_group_cleansed,
  CASE WHEN d.neighbourhood IS NULL THEN 'unknown_neighbourhood'
       WHEN c.neighbourhood_group_cleansed IS NULL AND d.neighbourhood_group IS NOT NULL THEN 'group_missing'
       WHEN c.neighbourhood_group_cleansed IS DISTINCT FROM d.neighbourhood_group THEN 'group_mismatch' END AS problem,
  c.rows
FROM combos c LEFT JOIN districts d ON c.neighbourhood_cleansed = d.neighbourhood
WHERE d.neighbourhood IS NULL OR c.neighbourhood_group_cleansed IS DISTINCT FROM d.neighbourhood_group
"""

NEW_AND_REMOVED_LISTINGS_SQL = """
WITH pairs AS (SELECT DISTINCT id, snapshot_file FROM snapshot_listings),
files AS (SELECT snapshot_file, row_number() OVER (ORDER BY snapshot_file) AS seq FROM (SELECT DISTINCT snapshot_file FROM pairs)),
n AS (SELECT p.id, f.seq FROM pairs p JOIN files f USING (snapshot_file)),
m AS (SELECT id, seq, lag(seq) OVER (PARTITION BY id ORDER BY seq) AS prev FROM n)
SELECT f.snapshot_file,
  (SELECT count(*) FROM m WHERE m.seq = f.seq) AS listings,
  (SELECT count(*) FROM m WHERE m.seq = f.seq AND m.prev IS NULL) AS new,
  CASE WHEN f.seq = 1 THEN 0 ELSE (SELECT count(*) FROM m WHERE m.seq = f.seq AND m.prev < f.seq - 1) END AS returned,
  CASE WHEN f.seq = 1 THEN 0 ELSE (SELECT count(*) FROM m WHERE m.seq = f.seq AND m.prev = f.seq - 1) END AS kept,
  CASE WHEN f.seq = 1 THEN 0 ELSE (SELECT count(*) FROM n a WHERE a.seq = f.seq - 1
       AND NOT EXISTS (SELECT 1 FROM n b WHERE b.id = a.id AND b.seq = f.seq)) END AS removed
FROM files f
"""

DISTRICT_PRICE_SUMMARY_SQL = (
    "WITH clean AS ("
    + _CLEAN_DISTINCT
    + """)
SELECT snapshot_file, neighbourhood_group_cleansed, property_category, count(*) AS listings,
  avg(CASE WHEN NOT isnan(price) THEN price END) AS mean_price,
  min(CASE WHEN NOT isnan(price) THEN price END) AS min_price,
  max(CASE WHEN NOT isnan(price) THEN price END) AS max_price,
  avg(rating_score) AS mean_rating
FROM clean GROUP BY ALL
"""
)

LISTING_DENSITY_GRID_SQL = (
    "WITH clean AS ("
    + _CLEAN_DISTINCT
    + """)
SELECT snapshot_file, CAST(floor(latitude / 0.01) AS INTEGER) AS cell_lat, CAST(floor(longitude / 0.01) AS INTEGER) AS cell_lon,
  count(*) AS listings, count(DISTINCT host_id) AS hosts, avg(CASE WHEN NOT isnan(price) THEN price END) AS mean_price
FROM clean GROUP BY ALL
"""
)

HOST_PORTFOLIO_SUMMARY_SQL = (
    "WITH clean AS ("
    + _CLEAN_DISTINCT
    + """)
SELECT snapshot_file, host_id, count(DISTINCT listing_id) AS listings, count(DISTINCT neighbourhood_group_cleansed) AS districts,
  count(*) FILTER (WHERE property_category = 'Entire Property') / count(*) AS entire_share,
  avg(CASE WHEN NOT isnan(price) THEN price END) AS mean_price,
  count(DISTINCT listing_id) / sum(count(DISTINCT listing_id)) OVER (PARTITION BY snapshot_file) AS market_share
FROM clean GROUP BY snapshot_file, host_id
"""
)

UPSERT_CURRENT_LISTINGS_SQL = (
    "WITH clean AS ("
    + _CLEAN_DISTINCT
    + """), d AS (SELECT *, CAST(split_part(snapshot_file, '_', 1) AS DATE) AS sd FROM clean)
SELECT listing_id, arg_max_null(host_id, sd) AS host_id, arg_max_null(price, sd) AS price,
  arg_max_null(property_category, sd) AS property_category,
  arg_max_null(neighbourhood_group_cleansed, sd) AS neighbourhood_group_cleansed, min(sd) AS first_seen, max(sd) AS last_seen,
  max(sd) = (SELECT max(sd) FROM d) AS active
FROM d GROUP BY listing_id
"""
)

LISTING_ROW_FUNNEL_SQL = (
    LISTING_FLAGS_SQL
    + """
SELECT snapshot_file, count(*) AS raw_rows, count(*) FILTER (WHERE present) AS after_presence,
  count(*) FILTER (WHERE present AND NOT readable) AS quarantined,
  count(*) FILTER (WHERE present AND readable AND CAST(TRY_CAST(trim(t_price) AS DOUBLE) AS FLOAT) > CAST(10 AS FLOAT)
    AND TRY_CAST(trim(t_latitude) AS DOUBLE) BETWEEN 52.3 AND 52.7 AND TRY_CAST(trim(t_longitude) AS DOUBLE) BETWEEN 13.0 AND 13.8) AS final_rows
FROM flagged GROUP BY snapshot_file
"""
)

QUARANTINE_MALFORMED_LISTINGS_SQL = (
    LISTING_FLAGS_SQL
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT id AS listing_id_text, snapshot_file, '{c}' AS column_name, {c} AS value FROM flagged "
        f"WHERE present AND {t} IS NOT NULL AND NOT {num}"
        for c, t, num in NUMERIC_TEXT_CHECKS
    )
)

LISTING_HISTORY_SCD2_SQL = (
    "WITH clean AS ("
    + _CLEAN_DISTINCT
    + """), s AS (
  SELECT listing_id, CAST(split_part(snapshot_file, '_', 1) AS DATE) AS sd, host_id, price, property_type, neighbourhood_group_cleansed
  FROM clean QUALIFY row_number() OVER (PARTITION BY listing_id, split_part(snapshot_file, '_', 1) ORDER BY snapshot_file) = 1
), m AS (
  SELECT *, lead(sd) OVER w AS nxt,
    CASE WHEN lag(sd) OVER w IS NULL OR (host_id, price, property_type, neighbourhood_group_cleansed) IS DISTINCT FROM
      (lag(host_id) OVER w, lag(price) OVER w, lag(property_type) OVER w, lag(neighbourhood_group_cleansed) OVER w) THEN 1 ELSE 0 END AS chg
  FROM s WINDOW w AS (PARTITION BY listing_id ORDER BY sd)
), runs AS (SELECT *, sum(chg) OVER (PARTITION BY listing_id ORDER BY sd ROWS UNBOUNDED PRECEDING) AS run FROM m)
SELECT listing_id, min(sd) AS valid_from, arg_max_null(nxt, sd) AS valid_to, arg_max_null(nxt, sd) IS NULL AS current,
  arg_min_null(host_id, sd) AS host_id, arg_min_null(price, sd) AS price, arg_min_null(property_type, sd) AS property_type,
  arg_min_null(neighbourhood_group_cleansed, sd) AS neighbourhood_group_cleansed
FROM runs GROUP BY listing_id, run
"""
)

_LATEST_CLEAN = (
    "WITH c0 AS ("
    + _CLEAN_DISTINCT
    + "), clean AS (SELECT * FROM c0 WHERE snapshot_file = (SELECT max(snapshot_file) FROM snapshot_listings))"
)

SHORT_STAY_SUITABILITY_SQL = (
    _LATEST_CLEAN
    + """, b AS (
  SELECT *, CASE WHEN minimum_nights = 1 THEN '1' WHEN minimum_nights BETWEEN 2 AND 3 THEN '2-3' WHEN minimum_nights BETWEEN 4 AND 7 THEN '4-7'
    WHEN minimum_nights BETWEEN 8 AND 30 THEN '8-30' WHEN minimum_nights >= 31 THEN '31+' ELSE 'unknown' END AS band FROM clean
), med AS (
  SELECT band, min(price) FILTER (WHERE cum >= 0.5 * tot) AS median_price FROM (
    SELECT band, price, sum(n) OVER (PARTITION BY band ORDER BY price) AS cum, sum(n) OVER (PARTITION BY band) AS tot
    FROM (SELECT band, price, count(*) AS n FROM b WHERE price IS NOT NULL GROUP BY ALL)) GROUP BY band
)
SELECT band, count(*) AS listings,
  avg(CASE WHEN coalesce(minimum_nights <= 3 AND maximum_nights >= 3, false) THEN 1.0 ELSE 0.0 END) AS admits_3_nights,
  avg(CASE WHEN coalesce(minimum_nights >= 28, false) THEN 1.0 ELSE 0.0 END) AS long_stay_only,
  any_value(med.median_price) AS median_price
FROM b LEFT JOIN med USING (band) GROUP BY band
"""
)

PRICE_ANOMALIES_SQL = (
    "WITH clean AS ("
    + _CLEAN_DISTINCT
    + """), p AS (SELECT * FROM clean WHERE NOT isnan(price)),
v AS (SELECT snapshot_file, neighbourhood_group_cleansed AS g, property_category, accommodates, price, count(*) AS n FROM p GROUP BY ALL),
c AS (SELECT *, sum(n) OVER (PARTITION BY snapshot_file, g, property_category, accommodates ORDER BY price) AS cum,
        sum(n) OVER (PARTITION BY snapshot_file, g, property_category, accommodates) AS tot FROM v),
q AS (SELECT snapshot_file, g, property_category, accommodates, max(tot) AS tot,
        min(price) FILTER (WHERE cum >= 0.25 * tot) AS q1, min(price) FILTER (WHERE cum >= 0.75 * tot) AS q3 FROM c GROUP BY ALL)
SELECT p.snapshot_file, p.listing_id, p.price, q.q1, q.q3,
  CASE WHEN p.price < q.q1 - 1.5 * (q.q3 - q.q1) THEN 'low' ELSE 'high' END AS direction
FROM p JOIN q ON p.snapshot_file = q.snapshot_file AND p.neighbourhood_group_cleansed IS NOT DISTINCT FROM q.g
  AND p.property_category = q.property_category AND p.accommodates IS NOT DISTINCT FROM q.accommodates
WHERE q.tot >= 8 AND (p.price < q.q1 - 1.5 * (q.q3 - q.q1) OR p.price > q.q3 + 1.5 * (q.q3 - q.q1))
"""
)

PROPERTY_TYPE_PREFERENCES_SQL = """
WITH one AS (
  SELECT room_type,
    CASE WHEN lower(property_type) LIKE '%entire%' THEN 'Entire Property' WHEN lower(property_type) LIKE '%private room%' THEN 'Private Room'
      WHEN lower(property_type) LIKE '%shared room%' THEN 'Shared Room' WHEN lower(property_type) LIKE '%room in%' THEN 'Hotel/Hostel Room'
      ELSE 'Other' END AS property_category,
    coalesce(CAST(trunc(TRY_CAST(trim(number_of_reviews) AS DECIMAL(38,10))) AS INTEGER), 0) AS r
  FROM snapshot_listings WHERE snapshot_file = (SELECT max(snapshot_file) FROM snapshot_listings)
  QUALIFY row_number() OVER (PARTITION BY id, snapshot_file) = 1
)
SELECT room_type, property_category, count(*) AS listings, sum(r) AS reviews, sum(r) / (SELECT sum(r) FROM one) AS review_share
FROM one GROUP BY ROLLUP (room_type, property_category)
"""

HOST_BEHAVIOUR_CHANGES_SQL = """
WITH one AS (
  SELECT * FROM snapshot_listings WHERE regexp_matches(trim(host_id), '^[+-]?[0-9]+(\\.0*)?$')
  QUALIFY row_number() OVER (PARTITION BY id, snapshot_file) = 1
), h AS (
  SELECT snapshot_file, CAST(CAST(trim(host_id) AS DECIMAL(38,10)) AS BIGINT) AS host_id,
    coalesce(bool_or(host_is_superhost = 't'), false) AS superhost,
    avg(TRY_CAST(regexp_extract(trim(host_response_rate), '^([0-9]+(\\.[0-9]*)?)\\s*%$', 1) AS DOUBLE) / 100) AS response_rate,
    avg(TRY_CAST(regexp_extract(trim(host_acceptance_rate), '^([0-9]+(\\.[0-9]*)?)\\s*%$', 1) AS DOUBLE) / 100) AS acceptance_rate
  FROM one GROUP BY ALL
), p AS (
  SELECT *, lag(snapshot_file) OVER w AS previous_file, lag(superhost) OVER w AS previous_superhost,
    lag(response_rate) OVER w AS previous_response_rate, lag(acceptance_rate) OVER w AS previous_acceptance_rate
  FROM h WINDOW w AS (PARTITION BY host_id ORDER BY snapshot_file)
)
SELECT *, CASE WHEN previous_file IS NULL THEN NULL WHEN superhost = previous_superhost THEN 'none' WHEN superhost THEN 'gained' ELSE 'lost' END AS superhost_change
FROM p
"""

RELIABLE_HOSTS_SQL = """
WITH one AS (
  SELECT * FROM snapshot_listings WHERE snapshot_file = (SELECT max(snapshot_file) FROM snapshot_listings)
  QUALIFY row_number() OVER (PARTITION BY id) = 1
), h AS (
  SELECT CAST(trunc(CAST(trim(host_id) AS DECIMAL(38,10))) AS BIGINT) AS host_id, count(DISTINCT id) AS listings,
    coalesce(bool_or(host_is_superhost = 't'), false) AS superhost,
    avg(TRY_CAST(regexp_extract(trim(host_response_rate), '^([0-9]+(\\.[0-9]*)?)\\s*%$', 1) AS DOUBLE) / 100) AS response_rate,
    avg(TRY_CAST(regexp_extract(trim(host_acceptance_rate), '^([0-9]+(\\.[0-9]*)?)\\s*%$', 1) AS DOUBLE) / 100) AS acceptance_rate
  FROM one GROUP BY 1
), s AS (
  SELECT *, (CAST(superhost AS INTEGER) + coalesce(response_rate, 0) + coalesce(acceptance_rate, 0))
    / (1 + CAST(response_rate IS NOT NULL AS INTEGER) + CAST(acceptance_rate IS NOT NULL AS INTEGER)) AS reliability FROM h
)
SELECT CAST(row_number() OVER (ORDER BY reliability DESC NULLS LAST, listings DESC, host_id) AS INTEGER) AS rank,
  host_id, listings, superhost, response_rate, acceptance_rate, reliability
FROM s ORDER BY reliability DESC NULLS LAST, listings DESC, host_id LIMIT 100
"""

HOST_CHURN_BY_SCRAPE_SQL = """
WITH pairs AS (
  SELECT DISTINCT CAST(trunc(CAST(trim(host_id) AS DECIMAL(38,10))) AS BIGINT) AS host_id, snapshot_file FROM snapshot_listings
  WHERE regexp_matches(trim(host_id), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
),
files AS (SELECT snapshot_file, row_number() OVER (ORDER BY snapshot_file) AS seq FROM (SELECT DISTINCT snapshot_file FROM pairs)),
n AS (SELECT p.host_id, f.seq FROM pairs p JOIN files f USING (snapshot_file)),
m AS (SELECT host_id, seq, lag(seq) OVER (PARTITION BY host_id ORDER BY seq) AS prev FROM n)
SELECT f.snapshot_file,
  (SELECT count(*) FROM m WHERE m.seq = f.seq) AS hosts,
  (SELECT count(*) FROM m WHERE m.seq = f.seq AND m.prev IS NULL) AS new,
  CASE WHEN f.seq = 1 THEN 0 ELSE (SELECT count(*) FROM m WHERE m.seq = f.seq AND m.prev < f.seq - 1) END AS returned,
  CASE WHEN f.seq = 1 THEN 0 ELSE (SELECT count(*) FROM m WHERE m.seq = f.seq AND m.prev = f.seq - 1) END AS kept,
  CASE WHEN f.seq = 1 THEN 0 ELSE (SELECT count(*) FROM n a WHERE a.seq = f.seq - 1
       AND NOT EXISTS (SELECT 1 FROM n b WHERE b.host_id = a.host_id AND b.seq = f.seq)) END AS gone
FROM files f
"""


LISTING_CHANGES_BETWEEN_SNAPSHOTS_SQL = (
    "WITH clean AS ("
    + _CLEAN_AVAIL
    + """), s AS (
  SELECT listing_id, CAST(split_part(snapshot_file, '_', 1) AS DATE) AS snapshot_date, price, number_of_reviews,
    CAST(trunc(TRY_CAST(trim(availability_365_raw) AS DECIMAL(38,10))) AS INTEGER) AS a
  FROM clean QUALIFY row_number() OVER (PARTITION BY listing_id, split_part(snapshot_file, '_', 1) ORDER BY snapshot_file) = 1
)
SELECT listing_id, snapshot_date, lag(snapshot_date) OVER w AS prev_date, price,
  CAST(price - lag(price) OVER w AS FLOAT) AS price_change,
  CAST(a - lag(a) OVER w AS INTEGER) AS availability_change,
  CAST(number_of_reviews - lag(number_of_reviews) OVER w AS INTEGER) AS new_reviews
FROM s WINDOW w AS (PARTITION BY listing_id ORDER BY snapshot_date)
"""
)

SNAPSHOT_MARKET_TRENDS_SQL = (
    "WITH clean AS ("
    + _CLEAN_AVAIL
    + """), h AS (SELECT snapshot_file, host_id, count(DISTINCT listing_id) AS hl FROM clean GROUP BY ALL)
SELECT CAST(split_part(c.snapshot_file, '_', 1) AS DATE) AS snapshot_date, c.neighbourhood_group_cleansed,
  count(*) AS listings, count(DISTINCT c.host_id) AS hosts, avg(CASE WHEN NOT isnan(c.price) THEN c.price END) AS mean_price,
  avg(CAST(trunc(TRY_CAST(trim(c.availability_365_raw) AS DECIMAL(38,10))) AS INTEGER)) AS mean_availability_365,
  avg(CASE WHEN coalesce(h.hl, 0) >= 2 THEN 1.0 ELSE 0.0 END) AS multi_listing_share
FROM clean c LEFT JOIN h ON h.snapshot_file = c.snapshot_file AND h.host_id IS NOT DISTINCT FROM c.host_id
GROUP BY ALL
"""
)

LISTING_VALUE_SCORE_SQL = (
    "WITH c0 AS ("
    + _CLEAN_AVAIL
    + """), base AS (
  SELECT listing_id, neighbourhood_group_cleansed, price, rating_score,
    CAST(trunc(TRY_CAST(trim(availability_365_raw) AS DECIMAL(38,10))) AS INTEGER) AS availability_365
  FROM c0 WHERE snapshot_file = (SELECT max(snapshot_file) FROM snapshot_listings)
    AND price IS NOT NULL AND NOT isnan(price) AND rating_score IS NOT NULL AND neighbourhood_group_cleansed IS NOT NULL
), b AS (SELECT min(price) AS p0, max(price) AS p1, min(availability_365) AS a0, max(availability_365) AS a1,
           min(rating_score) AS r0, max(rating_score) AS r1 FROM base),
s AS (
  SELECT base.*, ((1 - CASE WHEN p1 = p0 THEN 0 ELSE (price - p0) / (p1 - p0) END)
    + coalesce(CASE WHEN a1 = a0 THEN 0 ELSE (availability_365 - a0) / (a1 - a0) END, 0)
    + CASE WHEN r1 = r0 THEN 0 ELSE (rating_score - r0) / (r1 - r0) END) / 3 AS score
  FROM base, b
)
SELECT neighbourhood_group_cleansed, CAST(rank AS INTEGER) AS rank, listing_id, price, availability_365, rating_score, score FROM (
  SELECT *, row_number() OVER (PARTITION BY neighbourhood_group_cleansed ORDER BY score DESC, listing_id) AS rank FROM s)
WHERE rank <= 10
"""
)

AMENITIES_OF_TOP_RATED_SQL = (
    "WITH c0 AS ("
    + _CLEAN_DISTINCT
    + """), l AS (
  SELECT row_number() OVER () AS rid, coalesce(rating_score >= CAST(4.9 AS FLOAT), false) AS top, amenities
  FROM c0 WHERE snapshot_file = (SELECT max(snapshot_file) FROM snapshot_listings)
), t AS (SELECT count(*) AS n_all, count(*) FILTER (WHERE top) AS n_top FROM l),
a AS (
  SELECT DISTINCT rid, top, trim(unnest(from_json(TRY_CAST(amenities AS JSON), '["VARCHAR"]'))) AS amenity FROM l
  WHERE TRY_CAST(amenities AS JSON) IS NOT NULL AND json_type(TRY_CAST(amenities AS JSON)) = 'ARRAY'
)
SELECT amenity, count(*) AS listings_with, count(*) FILTER (WHERE top) AS top_with,
  count(*) / any_value(n_all) AS support_all, count(*) FILTER (WHERE top) / any_value(n_top) AS support_top,
  (count(*) FILTER (WHERE top) / any_value(n_top)) / (count(*) / any_value(n_all)) AS lift
FROM a, t WHERE amenity IS NOT NULL GROUP BY amenity
"""
)

_DEC = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$'"


def _num(col: str) -> str:
    t = f"CASE WHEN trim({col}) <> '' THEN trim({col}) END"
    return f"CASE WHEN regexp_matches({t}, {_DEC}) OR lower({t}) = 'nan' THEN CAST({t} AS DOUBLE) END"


_PRICE_T = "CASE WHEN trim(price) <> '' THEN trim(replace(replace(price, '$', ''), ',', '')) END"
_SCORES = [
    "review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness", "review_scores_checkin",
    "review_scores_communication", "review_scores_location", "review_scores_value",
]

VALIDATE_LISTINGS_SQL = f"""
WITH r AS (
  SELECT snapshot_file, id,
    {_PRICE_T} AS pt,
    CASE WHEN regexp_matches({_PRICE_T}, {_DEC}) OR lower({_PRICE_T}) = 'nan' THEN CAST({_PRICE_T} AS DOUBLE) END AS p,
    {_num('latitude')} AS lat, {_num('longitude')} AS lon,
    CASE WHEN trim(latitude) <> '' THEN latitude END AS lat_t, CASE WHEN trim(longitude) <> '' THEN longitude END AS lon_t,
    CASE WHEN trim(neighbourhood_group_cleansed) <> '' THEN neighbourhood_group_cleansed END AS g,
    CASE WHEN trim(property_type) <> '' THEN property_type END AS ptype,
    {_num('minimum_nights')} AS mn, {_num('maximum_nights')} AS mx,
    {" OR ".join(f"coalesce(isnan({_num(c)}) OR NOT ({_num(c)} BETWEEN 0 AND 5), false)" for c in _SCORES)} AS bad_score
  FROM snapshot_listings
), per AS (
  SELECT snapshot_file, count(*) AS rows,
    count(*) FILTER (WHERE pt IS NULL) AS price_missing,
    count(*) FILTER (WHERE pt IS NOT NULL AND NOT coalesce(regexp_matches(pt, {_DEC}) OR lower(pt) = 'nan', false)) AS price_unreadable,
    count(*) FILTER (WHERE p <= 10) AS price_at_most_10,
    count(*) FILTER (WHERE lat_t IS NULL OR lon_t IS NULL) AS coords_missing,
    count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat BETWEEN 52.3 AND 52.7 AND lon BETWEEN 13.0 AND 13.8)) AS coords_outside_box,
    count(*) FILTER (WHERE g IS NULL) AS district_group_missing,
    count(*) FILTER (WHERE bad_score) AS score_out_of_range,
    count(*) FILTER (WHERE mx < mn) AS max_below_min_nights,
    count(*) FILTER (WHERE ptype IS NULL) AS property_type_missing,
    count(*) - count(DISTINCT id) AS repeated_row
  FROM r GROUP BY snapshot_file
)
SELECT snapshot_file, rule, violations, rows FROM per
UNPIVOT (violations FOR rule IN (price_missing, price_unreadable, price_at_most_10, coords_missing, coords_outside_box,
  district_group_missing, score_out_of_range, max_below_min_nights, property_type_missing, repeated_row))
"""

# Nearest-rank quantiles; the sketch's rank error (n / 10,000) is below one
# row for the test tables, so it returns these exact values.
APPROX_PRICE_QUANTILES_SQL = (
    "WITH clean AS ("
    + _CLEAN_DISTINCT
    + """), v AS (
  SELECT snapshot_file, neighbourhood_group_cleansed AS g, price, count(*) AS n FROM clean WHERE NOT isnan(price) GROUP BY ALL
), c AS (SELECT *, sum(n) OVER (PARTITION BY snapshot_file, g ORDER BY price) AS cum, sum(n) OVER (PARTITION BY snapshot_file, g) AS tot FROM v)
SELECT snapshot_file, g AS neighbourhood_group_cleansed, CAST(max(tot) AS BIGINT) AS n,
  min(price) FILTER (WHERE cum >= 0.25 * tot) AS p25, min(price) FILTER (WHERE cum >= 0.5 * tot) AS p50,
  min(price) FILTER (WHERE cum >= 0.75 * tot) AS p75, min(price) FILTER (WHERE cum >= 0.9 * tot) AS p90
FROM c GROUP BY snapshot_file, g
"""
)


LISTING_COLUMN_DRIFT_SQL = r"""
WITH listed AS (SELECT * FROM snapshot_listings QUALIFY row_number() OVER (PARTITION BY id, snapshot_file) = 1),
cells AS (
  SELECT snapshot_file, column_name, CASE WHEN trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)) <> '' THEN value END AS value
  FROM listed UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE snapshot_file)))
), files AS (
  SELECT snapshot_file, lag(snapshot_file) OVER (ORDER BY snapshot_file) AS previous FROM (SELECT DISTINCT snapshot_file FROM cells)
), known AS (SELECT DISTINCT snapshot_file AS previous, column_name, value, true AS seen FROM cells WHERE value IS NOT NULL),
shares AS (
  SELECT snapshot_file, column_name, previous, count(value) / count(*) AS filled_share, count(DISTINCT value) AS distinct_values,
    count(value) AS filled, count(value) FILTER (WHERE seen IS NULL) AS unseen
  FROM cells JOIN files USING (snapshot_file) LEFT JOIN known USING (previous, column_name, value)
  GROUP BY ALL
)
SELECT snapshot_file, column_name, filled_share, distinct_values,
  filled_share - lag(filled_share) OVER (PARTITION BY column_name ORDER BY snapshot_file) AS filled_change,
  CASE WHEN previous IS NOT NULL AND filled > 0 THEN unseen / filled END AS unseen_share
FROM shares
"""
