"""Incremental merges folded scrape by scrape equal the batch rebuilds."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import rows_of
from staylake.operators import calendar as CAL
from staylake.operators import listings as LS
from staylake.operators import reviews as R
from staylake.operators.cleaning import clean_distinct_listings
from staylake.sources.tables import ensure_checkpoint_dir


def _same(a, b):
    cols = a.columns
    assert rows_of(a.toPandas(), cols) == rows_of(b.select(*cols).toPandas(), cols)


def _files(df):
    ensure_checkpoint_dir(df.sparkSession)
    return sorted(r[0] for r in df.select("snapshot_file").distinct().collect())


def test_scd2_merge_matches_batch(spark, sf001):
    clean = clean_distinct_listings(spark.read.parquet(f"{sf001}/snapshot_listings.parquet"))
    per_scrape = LS.one_row_per_scrape(clean).select("listing_id", "snapshot_date", *LS.TRACKED, "snapshot_file")
    history = LS.listing_history_scd2(clean.limit(0))
    for f in _files(clean):
        history = LS.merge_scd2(history, per_scrape.filter(F.col("snapshot_file") == f)).checkpoint()
    _same(history, LS.listing_history_scd2(clean))


def test_current_listings_merge_is_idempotent(spark, sf001):
    clean = clean_distinct_listings(spark.read.parquet(f"{sf001}/snapshot_listings.parquet"))
    current = LS.upsert_current_listings(clean.limit(0))
    files = _files(clean)
    for f in files:
        current = LS.merge_current(current, clean.filter(F.col("snapshot_file") == f)).checkpoint()
    again = LS.merge_current(current, clean.filter(F.col("snapshot_file") == files[-1]))
    want = LS.upsert_current_listings(clean)
    _same(current, want)
    _same(again, want)


def test_review_delivery_merge_matches_batch(spark, sf001):
    reviews = spark.read.parquet(f"{sf001}/guest_reviews.parquet")
    table = spark.createDataFrame([], "id bigint, listing_id bigint, date date, reviewer_id bigint, reviewer_name string, comments string, files array<string>")
    files = _files(reviews)
    for f in reversed(files):
        table = R.merge_review_delivery(table, reviews.filter(F.col("snapshot_file") == f)).checkpoint()
    table = R.merge_review_delivery(table, reviews.filter(F.col("snapshot_file") == files[0]))
    _same(table.drop("files"), R.dedupe_reviews(reviews))


def test_calendar_merge_any_order(spark, sf001):
    cal = spark.read.parquet(f"{sf001}/listing_calendar.parquet")
    current = CAL.calendar_latest_view(cal.limit(0))
    for f in reversed(_files(cal)):
        current = CAL.merge_calendar_scrape(current, cal.filter(F.col("snapshot_file") == f)).checkpoint()
    _same(current, CAL.calendar_latest_view(cal))
