"""Jobs over guest reviews, listing calendars and their links to weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.operators import calendar as CAL
from staylake.operators import reviews as R
from staylake.operators import weather as W
from staylake.operators.cleaning import clean_distinct_listings
from staylake.operators.listings import latest_file
from staylake.plans.ingest import CLEAN_DISTINCT_LISTINGS_SQL as _CLEAN_DISTINCT
from staylake.plans.payloads import WEATHER_DAILY_SUMMARY_SQL
from staylake.sources.tables import read_table


def _reviews(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "guest_reviews")


def _listings(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "snapshot_listings")


def dedupe_reviews(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every review once, with its first delivery file and delivery count.

    Full rebuild in one aggregation by id; the per-delivery upsert is
    ``staylake.operators.reviews.merge_review_delivery`` and the streaming
    upsert is ``stream_review_ingest`` (both tested to agree).
    """
    return R.dedupe_reviews(_reviews(spark, table_dir))


def late_review_arrivals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Reviews first delivered in a later file than their date implies, with days late."""
    return R.late_review_arrivals(R.dedupe_reviews(_reviews(spark, table_dir), ["listing_id", "date"]))


def review_counts_monthly(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct reviews and reviewers per listing and month (the demand fact table)."""
    return R.review_counts_monthly(_reviews(spark, table_dir))


def hot_listing_review_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Review rows and distinct reviews per listing and delivery file, with file share."""
    return R.hot_listing_review_profile(_reviews(spark, table_dir))


def review_count_reconciliation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Reported review count per listing scrape against reviews delivered by then."""
    return R.review_count_reconciliation(_listings(spark, table_dir), R.dedupe_reviews(_reviews(spark, table_dir), ["listing_id"]))


def inactive_listings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Listing scrapes with no review in the year up to the scrape date."""
    return R.inactive_listings(_listings(spark, table_dir), _reviews(spark, table_dir))


def seasonal_demand_index(spark: SparkSession, table_dir: str) -> DataFrame:
    """Monthly distinct reviews per district group relative to its mean month."""
    return R.seasonal_demand_index(_reviews(spark, table_dir), _listings(spark, table_dir))


def review_words_of_top_rated(spark: SparkSession, table_dir: str) -> DataFrame:
    """Words that reviews of top-rated current listings use more than those of all."""
    current = clean_distinct_listings(latest_file(read_table(spark, table_dir, "snapshot_listings")))
    return R.words_of_top_rated(read_table(spark, table_dir, "guest_reviews"), current.select("listing_id", "rating_score").dropDuplicates(["listing_id"]))


def reviews_join_listings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each review with the listing as scraped nearest after it (else before)."""
    reviews = R.dedupe_reviews(_reviews(spark, table_dir), ["listing_id", "date"])
    return R.reviews_join_listings(reviews, clean_distinct_listings(_listings(spark, table_dir)))


def approx_distinct_reviewers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct reviewers per listing from a bounded-memory theta sketch."""
    return R.approx_distinct_reviewers(_reviews(spark, table_dir))


def approx_top_reviewed_listings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Listings with the most review rows, from a count-min sketch."""
    return R.approx_top_reviewed_listings(_reviews(spark, table_dir))


def city_centre_daily(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily weather summary at the city centre."""
    return W.city_centre_days(read_table(spark, table_dir, "weather_responses"))


def weather_demand_correlation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Correlation of daily city-centre weather with daily new reviews."""
    days = city_centre_daily(spark, table_dir).withColumnRenamed("request_date", "date")
    return R.weather_demand_correlation(days, _reviews(spark, table_dir))


def calendar_latest_view(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current calendar: per listing and day, the newest scrape's row.

    Full rebuild in one aggregation; the per-scrape upsert (order-independent)
    is ``staylake.operators.calendar.merge_calendar_scrape`` and the streaming
    upsert is ``stream_calendar_updates`` (both tested to agree).
    """
    return CAL.calendar_latest_view(read_table(spark, table_dir, "listing_calendar"))


def calendar_occupancy(spark: SparkSession, table_dir: str) -> DataFrame:
    """Booked share of the next 30 days per listing and calendar scrape."""
    return CAL.calendar_occupancy(read_table(spark, table_dir, "listing_calendar"))


def calendar_blocked_streaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Longest run of consecutive unavailable days per listing."""
    return CAL.calendar_blocked_streaks(calendar_latest_view(spark, table_dir))


def calendar_weekend_premium(spark: SparkSession, table_dir: str) -> DataFrame:
    """Friday/Saturday asking price against other nights per district group."""
    groups = R.latest_listing_group(_listings(spark, table_dir))
    return CAL.calendar_weekend_premium(calendar_latest_view(spark, table_dir), groups)


def calendar_price_seasonality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Asking price and open share per district group and stay month."""
    groups = R.latest_listing_group(_listings(spark, table_dir))
    return CAL.calendar_price_seasonality(calendar_latest_view(spark, table_dir), groups)


def bookable_short_stays(spark: SparkSession, table_dir: str, nights: int = 3) -> DataFrame:
    """Short stays that guests can still book, with their total price."""
    return CAL.bookable_stays(calendar_latest_view(spark, table_dir), nights)


def host_cancellation_record(spark: SparkSession, table_dir: str) -> DataFrame:
    """How often each host cancels on guests."""
    return R.host_cancellations(_reviews(spark, table_dir), _listings(spark, table_dir))


def orphan_listing_check(spark: SparkSession, table_dir: str) -> DataFrame:
    """Calendar days and reviews of listings that the scrapes do not know, per delivered file."""
    tables = {name: read_table(spark, table_dir, name) for name in ("listing_calendar", "guest_reviews")}
    return R.orphan_listings(tables, _listings(spark, table_dir))


def listing_price_by_weather(spark: SparkSession, table_dir: str) -> DataFrame:
    """Asking price and open share of calendar days by the day's main weather."""
    return CAL.price_by_weather(calendar_latest_view(spark, table_dir), city_centre_daily(spark, table_dir))


def review_demand_forecast(spark: SparkSession, table_dir: str, horizon: int = 3) -> DataFrame:
    """The ``horizon`` months after the last one with reviews, per district group.

    A linear trend is fitted to each group's monthly reviews from 2024-01 to
    the last month of any group. Months without reviews count as 0: they add
    nothing to the sums below but are among the ``n`` months.
    """
    monthly = R.seasonal_demand_index(_reviews(spark, table_dir), _listings(spark, table_dir))
    t = F.months_between(F.to_date(F.concat("month", F.lit("-01"))), F.lit("2024-01-01").cast("date")).cast("int")
    sums = monthly.withColumn("_t", t).groupBy(R.GROUP).agg(
        F.sum("reviews").cast("double").alias("_y"), F.sum(F.col("reviews") * F.col("_t")).cast("double").alias("_ty"), F.max("_t").alias("_last")
    )
    # One row per district group, so a window over all of them is small.
    n = (F.max("_last").over(Window.partitionBy()) + 1).cast("double")
    months = sums.withColumn("_n", n).withColumn("_mid", (F.col("_n") - 1) / 2)
    slope = F.when(F.col("_n") > 1, (F.col("_ty") - F.col("_mid") * F.col("_y")) * 12 / (F.col("_n") * (F.col("_n") * F.col("_n") - 1))).otherwise(0.0)
    fit = months.withColumn("_slope", slope)
    ahead = fit.select("*", F.explode(F.sequence(F.col("_n").cast("int"), F.col("_n").cast("int") + horizon - 1)).alias("_t"))
    return ahead.select(
        R.GROUP,
        F.date_format(F.add_months(F.lit("2024-01-01").cast("date"), F.col("_t")), "yyyy-MM").alias("month"),
        F.greatest(F.lit(0.0), F.col("_y") / F.col("_n") + F.col("_slope") * (F.col("_t") - F.col("_mid"))).alias("forecast_reviews"),
    )


# Reference SQL (DuckDB) over the stored tables, used by the tests.
DEDUPE_REVIEWS_SQL = """
WITH r AS (
  SELECT *, (snapshot_file, CAST(listing_id IS NULL AS INTEGER) + CAST(date IS NULL AS INTEGER) + CAST(reviewer_id IS NULL AS INTEGER)
    + CAST(reviewer_name IS NULL AS INTEGER) + CAST(comments IS NULL AS INTEGER)) AS k
  FROM guest_reviews
)
SELECT id, arg_min_null(listing_id, k) AS listing_id, arg_min_null(date, k) AS date,
  arg_min_null(reviewer_id, k) AS reviewer_id, arg_min_null(reviewer_name, k) AS reviewer_name,
  arg_min_null(comments, k) AS comments, min(snapshot_file) AS first_file,
  CAST(count(DISTINCT snapshot_file) AS INTEGER) AS deliveries
FROM r GROUP BY id
"""

REVIEW_COUNTS_MONTHLY_SQL = """
SELECT listing_id, strftime(date, '%Y-%m') AS month, count(DISTINCT id) AS reviews, count(DISTINCT reviewer_id) AS reviewers
FROM guest_reviews GROUP BY ALL
"""

HOT_LISTING_REVIEW_PROFILE_SQL = """
SELECT snapshot_file, listing_id, count(*) AS rows, count(DISTINCT id) AS distinct_reviews,
  count(*) / sum(count(*)) OVER (PARTITION BY snapshot_file) AS file_share
FROM guest_reviews GROUP BY snapshot_file, listing_id
"""

CALENDAR_LATEST_VIEW_SQL = """
WITH t AS (
  SELECT listing_id, date,
    CASE available WHEN 't' THEN true WHEN 'f' THEN false END AS available,
    CASE WHEN regexp_matches(trim(replace(replace(price, '$', ''), ',', '')), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
      THEN CAST(trim(replace(replace(price, '$', ''), ',', '')) AS DOUBLE) END AS price,
    minimum_nights, maximum_nights, snapshot_file
  FROM listing_calendar
)
SELECT listing_id, date, available, price, minimum_nights, maximum_nights, snapshot_file FROM t
QUALIFY row_number() OVER (PARTITION BY listing_id, date ORDER BY snapshot_file DESC,
  coalesce(NOT available, false) DESC, price DESC NULLS LAST, minimum_nights DESC NULLS LAST, maximum_nights DESC NULLS LAST) = 1
"""

CALENDAR_OCCUPANCY_SQL = """
WITH d AS (
  SELECT listing_id, snapshot_file, date, bool_or(coalesce(available = 't', false)) AS open
  FROM listing_calendar
  WHERE date BETWEEN CAST(split_part(snapshot_file, '_', 1) AS DATE) AND CAST(split_part(snapshot_file, '_', 1) AS DATE) + 29
  GROUP BY ALL
)
SELECT listing_id, snapshot_file, CAST(count(*) AS INTEGER) AS days, CAST(count(*) FILTER (WHERE NOT open) AS INTEGER) AS blocked,
  count(*) FILTER (WHERE NOT open) / count(*) AS occupancy
FROM d GROUP BY ALL
"""

LATE_REVIEW_ARRIVALS_SQL = """
WITH r AS (SELECT id, any_value(listing_id) AS listing_id, any_value(date) AS date, min(snapshot_file) AS first_file FROM guest_reviews GROUP BY id),
e AS (
  SELECT *, CAST(split_part(first_file, '_', 1) AS DATE) AS got,
    CASE WHEN date <= DATE '2024-03-23' THEN DATE '2024-03-23' WHEN date <= DATE '2024-06-21' THEN DATE '2024-06-21'
         WHEN date <= DATE '2024-09-20' THEN DATE '2024-09-20' WHEN date <= DATE '2024-12-18' THEN DATE '2024-12-18'
         WHEN date <= DATE '2025-03-17' THEN DATE '2025-03-17' WHEN date <= DATE '2025-06-19' THEN DATE '2025-06-19' END AS exp
  FROM r
)
SELECT id, listing_id, date, first_file, strftime(exp, '%Y-%m-%d') || '_' || split_part(first_file, '_', 2) AS expected_file,
  CAST(got - exp AS INTEGER) AS days_late
FROM e WHERE exp IS NOT NULL AND got > exp
"""

_LISTING_SCRAPES = """
SELECT DISTINCT CAST(trim(id) AS BIGINT) AS listing_id, snapshot_file, CAST(split_part(snapshot_file, '_', 1) AS DATE) AS scrape_date
FROM snapshot_listings WHERE regexp_matches(trim(id), '^[0-9]+$')
"""

INACTIVE_LISTINGS_SQL = f"""
WITH s AS ({_LISTING_SCRAPES}), r AS (SELECT DISTINCT listing_id, date FROM guest_reviews),
last AS (
  SELECT s.listing_id, s.snapshot_file, s.scrape_date, max(r.date) AS last_review_date
  FROM s LEFT JOIN r ON r.listing_id = s.listing_id AND r.date <= s.scrape_date GROUP BY ALL
)
SELECT listing_id, snapshot_file, last_review_date FROM last
WHERE last_review_date IS NULL OR last_review_date < scrape_date - INTERVAL 364 DAY
"""

REVIEW_COUNT_RECONCILIATION_SQL = """
WITH rows AS (
  SELECT CAST(trim(id) AS BIGINT) AS listing_id, snapshot_file, CAST(split_part(snapshot_file, '_', 1) AS DATE) AS scrape_date,
    any_value(TRY_CAST(trim(number_of_reviews) AS INTEGER)) AS reported
  FROM snapshot_listings
  WHERE regexp_matches(trim(id), '^[0-9]+$') AND TRY_CAST(trim(number_of_reviews) AS INTEGER) IS NOT NULL
  GROUP BY id, snapshot_file
), firsts AS (
  SELECT id, any_value(listing_id) AS listing_id, CAST(split_part(min(snapshot_file), '_', 1) AS DATE) AS fd FROM guest_reviews GROUP BY id
)
SELECT r.listing_id, r.snapshot_file, r.reported, count(f.id) AS delivered, r.reported - count(f.id) AS gap
FROM rows r LEFT JOIN firsts f ON f.listing_id = r.listing_id AND f.fd <= r.scrape_date
GROUP BY r.listing_id, r.snapshot_file, r.reported
"""

_LATEST_GROUP = """
SELECT CAST(trunc(CAST(trim(id) AS DECIMAL(38,10))) AS BIGINT) AS listing_id,
  arg_max_null(CASE WHEN trim(neighbourhood_group_cleansed) <> '' THEN neighbourhood_group_cleansed END, snapshot_file) AS grp
FROM snapshot_listings WHERE regexp_matches(trim(id), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') GROUP BY 1
"""

SEASONAL_DEMAND_INDEX_SQL = f"""
WITH r AS (
  SELECT id, any_value(listing_id) AS listing_id, strftime(any_value(date), '%Y-%m') AS month FROM guest_reviews
  WHERE NOT starts_with(coalesce(comments, ''), 'The host canceled') GROUP BY id
), g AS ({_LATEST_GROUP}),
c AS (
  SELECT g.grp AS neighbourhood_group_cleansed, r.month, count(*) AS reviews
  FROM r LEFT JOIN g ON g.listing_id = r.listing_id WHERE r.month BETWEEN '2024-01' AND '2025-06' GROUP BY ALL
)
SELECT neighbourhood_group_cleansed, month, reviews,
  reviews / (sum(reviews) OVER (PARTITION BY neighbourhood_group_cleansed) / 18.0) AS index
FROM c
"""

CALENDAR_BLOCKED_STREAKS_SQL = (
    "WITH v AS ("
    + CALENDAR_LATEST_VIEW_SQL
    + """), b AS (
  SELECT listing_id, date, date - CAST(row_number() OVER (PARTITION BY listing_id ORDER BY date) AS INTEGER) AS grp
  FROM v WHERE available = false
), runs AS (SELECT listing_id, grp, count(*) AS n, min(date) AS start FROM b GROUP BY ALL),
best AS (SELECT listing_id, max(n) AS n, min(start) FILTER (WHERE n = mx) AS start
         FROM (SELECT *, max(n) OVER (PARTITION BY listing_id) AS mx FROM runs) GROUP BY listing_id)
SELECT l.listing_id, CAST(coalesce(best.n, 0) AS INTEGER) AS longest_blocked, best.start AS streak_start
FROM (SELECT DISTINCT listing_id FROM v) l LEFT JOIN best USING (listing_id)
"""
)

CALENDAR_WEEKEND_PREMIUM_SQL = (
    "WITH v AS ("
    + CALENDAR_LATEST_VIEW_SQL
    + f"""), g AS ({_LATEST_GROUP}),
j AS (SELECT v.*, g.grp FROM v LEFT JOIN g USING (listing_id) WHERE v.price IS NOT NULL)
SELECT grp AS neighbourhood_group_cleansed,
  avg(price) FILTER (WHERE dayofweek(date) IN (5, 6)) AS weekend_price,
  avg(price) FILTER (WHERE dayofweek(date) NOT IN (5, 6)) AS weekday_price,
  avg(price) FILTER (WHERE dayofweek(date) IN (5, 6)) / avg(price) FILTER (WHERE dayofweek(date) NOT IN (5, 6)) - 1 AS premium
FROM j GROUP BY grp
"""
)

REVIEWS_JOIN_LISTINGS_SQL = (
    "WITH clean AS ("
    + _CLEAN_DISTINCT
    + """), s AS (
  SELECT listing_id, snapshot_file, CAST(split_part(snapshot_file, '_', 1) AS DATE) AS sd, price, property_category, neighbourhood_group_cleansed
  FROM clean QUALIFY row_number() OVER (PARTITION BY listing_id, snapshot_file) = 1
), r AS (SELECT id, any_value(listing_id) AS listing_id, any_value(date) AS date FROM guest_reviews GROUP BY id)
SELECT r.id, r.listing_id, r.date, s.snapshot_file, s.price, s.property_category, s.neighbourhood_group_cleansed
FROM r LEFT JOIN s ON s.listing_id = r.listing_id
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY CASE WHEN s.sd >= r.date THEN 0 ELSE 1 END,
  abs(date_diff('day', r.date, s.sd))) = 1
"""
)

BOOKABLE_SHORT_STAYS_SQL = (
    "WITH v AS ("
    + CALENDAR_LATEST_VIEW_SQL
    + """)
SELECT a.listing_id, a.date AS check_in, CASE WHEN count(n.price) = 3 THEN sum(n.price) END AS total_price
FROM v a JOIN v n ON n.listing_id = a.listing_id AND n.date BETWEEN a.date AND a.date + 2 AND n.available
WHERE coalesce(a.minimum_nights, 3) <= 3 AND coalesce(a.maximum_nights, 3) >= 3
  AND a.date >= (SELECT CAST(left(max(snapshot_file), 10) AS DATE) FROM listing_calendar)
GROUP BY 1, 2 HAVING count(*) = 3
"""
)

ORPHAN_LISTING_CHECK_SQL = """
WITH f AS (
  SELECT 'listing_calendar' AS table_name, snapshot_file, listing_id FROM listing_calendar
  UNION ALL SELECT 'guest_reviews', snapshot_file, listing_id FROM guest_reviews
), k AS (SELECT DISTINCT TRY_CAST(trim(id) AS BIGINT) AS listing_id, left(snapshot_file, 10) AS day FROM snapshot_listings)
SELECT table_name, snapshot_file, count(*) AS rows, count(DISTINCT listing_id) AS listings,
  count(DISTINCT listing_id) FILTER (WHERE NOT known) AS unknown_listings, count(listing_id) FILTER (WHERE NOT known) AS unknown_rows,
  count(DISTINCT listing_id) FILTER (WHERE known AND NOT present) AS absent_listings
FROM (
  SELECT f.*, EXISTS (SELECT 1 FROM k WHERE k.listing_id = f.listing_id) AS known,
    EXISTS (SELECT 1 FROM k WHERE k.listing_id = f.listing_id AND k.day = left(f.snapshot_file, 10)) AS present
  FROM f
) GROUP BY 1, 2
"""

HOST_CANCELLATION_RECORD_SQL = """
WITH r AS (SELECT id, any_value(listing_id) AS listing_id, any_value(comments) AS comments FROM guest_reviews GROUP BY id),
h AS (
  SELECT TRY_CAST(trim(id) AS BIGINT) AS listing_id, TRY_CAST(trim(host_id) AS BIGINT) AS host_id FROM snapshot_listings
  WHERE TRY_CAST(trim(id) AS BIGINT) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(id) AS BIGINT) ORDER BY snapshot_file DESC, TRY_CAST(trim(host_id) AS BIGINT) DESC NULLS LAST) = 1
), c AS (
  SELECT host_id, coalesce(starts_with(comments, 'The host canceled'), false) AS cancelled,
    TRY_CAST(regexp_extract(comments, '([0-9]+) days? before arrival', 1) AS INTEGER) AS days
  FROM r LEFT JOIN h USING (listing_id)
)
SELECT host_id, count(*) AS reviews, count_if(cancelled)::BIGINT AS cancellations, count_if(cancelled) / count(*) AS cancellation_rate,
  avg(days) FILTER (WHERE cancelled) AS mean_notice_days
FROM c GROUP BY 1
"""

CALENDAR_PRICE_SEASONALITY_SQL = (
    "WITH v AS ("
    + CALENDAR_LATEST_VIEW_SQL
    + f"""), g AS ({_LATEST_GROUP})
SELECT g.grp AS neighbourhood_group_cleansed, strftime(v.date, '%Y-%m') AS month, count(*) AS days, avg(v.price) AS mean_price,
  avg(CAST(v.available AS DOUBLE)) AS open_share
FROM v LEFT JOIN g USING (listing_id) WHERE v.price IS NOT NULL GROUP BY ALL
"""
)

LISTING_PRICE_BY_WEATHER_SQL = (
    "WITH v AS ("
    + CALENDAR_LATEST_VIEW_SQL
    + "), d AS (SELECT * FROM ("
    + WEATHER_DAILY_SUMMARY_SQL
    + """) WHERE lat = 52.52 AND lon = 13.405)
SELECT d.main_condition, count(*) AS calendar_rows, avg(v.price) AS mean_price, avg(CAST(v.available AS DOUBLE)) AS open_share
FROM v JOIN d ON d.request_date = v.date WHERE v.price IS NOT NULL GROUP BY d.main_condition
"""
)

WEATHER_DEMAND_CORRELATION_SQL = (
    "WITH d AS (SELECT * FROM ("
    + WEATHER_DAILY_SUMMARY_SQL
    + """) WHERE lat = 52.52 AND lon = 13.405 AND mean_temp IS NOT NULL AND request_date BETWEEN DATE '2024-01-01' AND DATE '2025-06-30'),
r AS (
  SELECT date, count(DISTINCT id) AS n FROM guest_reviews
  WHERE NOT starts_with(coalesce(comments, ''), 'The host canceled') GROUP BY date
), j AS (SELECT d.*, CAST(coalesce(r.n, 0) AS DOUBLE) AS reviews FROM d LEFT JOIN r ON r.date = d.request_date)
SELECT 'mean_temp' AS measure, corr(mean_temp, reviews) AS pearson, count(mean_temp) AS days FROM j
UNION ALL SELECT 'precipitation', corr(precipitation, reviews), count(precipitation) FROM j
UNION ALL SELECT 'rainy_hours', corr(CAST(rainy_hours AS DOUBLE), reviews), count(rainy_hours) FROM j
"""
)

# Exact while a listing has fewer than 4,096 distinct reviewers, which holds
# for the test tables; the sketch is approximate only above that.
APPROX_DISTINCT_REVIEWERS_SQL = """
SELECT listing_id, count(DISTINCT reviewer_id) AS reviewers FROM guest_reviews GROUP BY listing_id
"""

REVIEW_DEMAND_FORECAST_SQL = (
    "WITH m AS ("
    + SEASONAL_DEMAND_INDEX_SQL
    + """), t AS (
  SELECT neighbourhood_group_cleansed, reviews,
    CAST(date_diff('month', DATE '2024-01-01', CAST(month || '-01' AS DATE)) AS INTEGER) AS t FROM m
), months AS (SELECT s AS t FROM range(0, (SELECT max(t) + 1 FROM t)) r(s)
), filled AS (
  SELECT g.neighbourhood_group_cleansed, months.t, coalesce(t.reviews, 0) AS reviews
  FROM (SELECT DISTINCT neighbourhood_group_cleansed FROM t) g CROSS JOIN months
  LEFT JOIN t ON t.t = months.t AND t.neighbourhood_group_cleansed IS NOT DISTINCT FROM g.neighbourhood_group_cleansed
), fit AS (
  SELECT neighbourhood_group_cleansed, regr_slope(reviews, t) AS b, regr_intercept(reviews, t) AS a, max(t) AS last, avg(reviews) AS mean
  FROM filled GROUP BY ALL
)
SELECT neighbourhood_group_cleansed, strftime(DATE '2024-01-01' + to_months(CAST(s AS INTEGER)), '%Y-%m') AS month,
  greatest(0.0, coalesce(a + b * s, mean)) AS forecast_reviews
FROM fit, range(last + 1, last + 4) r(s)
"""
)
