"""Bronze, silver and gold layers written as versioned Parquet tables.

bronze: the landed listings files parsed to text rows (with lineage) and the
integrity report of every landed file; silver: the clean listings, the
deduplicated reviews and the current calendar; gold: analysis tables built
from silver. Each table is written once per refresh as a new version, and the
job returns one row per table with its layer, row count and location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.operators import calendar as CAL
from staylake.operators import listings as LS
from staylake.operators import reviews as R
from staylake.operators.cleaning import clean_distinct_listings, clean_listings
from staylake.sources.landed import LISTINGS_HEADER, inflate_landed, inspect_landed_files
from staylake.sources.sinks import write_parquet
from staylake.sources.tables import fresh_output_dir, read_table


def refresh_layers(spark: SparkSession, table_dir: str, root: str) -> DataFrame:
    """Write every layer under ``root``; return (layer, table_name, rows, path)."""
    landed = read_table(spark, table_dir, "landed_files")
    listings = read_table(spark, table_dir, "snapshot_listings")
    reviews = read_table(spark, table_dir, "guest_reviews")
    calendar = read_table(spark, table_dir, "listing_calendar")

    written: list[tuple[str, str, str]] = []

    def put(layer: str, name: str, df: DataFrame) -> str:
        path = write_parquet(df, f"{root}/{layer}/{name}", files=None)
        written.append((layer, name, path))
        return path

    inflated = inflate_landed(landed)
    listing_files = landed.filter(F.col("landed_name").contains("listings")).select("file_id")
    put("bronze", "landed_listing_rows", inflated.records(LISTINGS_HEADER).join(listing_files, "file_id", "left_semi"))
    put("bronze", "landed_file_integrity", inspect_landed_files(landed, inflated))

    silver_listings = spark.read.parquet(put("silver", "clean_listings", clean_listings(listings)))
    silver_reviews = spark.read.parquet(put("silver", "reviews", R.dedupe_reviews(reviews)))
    silver_calendar = spark.read.parquet(put("silver", "calendar", CAL.calendar_latest_view(calendar)))

    distinct_clean = clean_distinct_listings(listings)
    put("gold", "district_price_summary", LS.district_price_summary(distinct_clean))
    put("gold", "host_portfolio_summary", LS.host_portfolio_summary(distinct_clean))
    put("gold", "review_counts_monthly", R.review_counts_monthly(silver_reviews))
    put("gold", "calendar_blocked_streaks", CAL.calendar_blocked_streaks(silver_calendar))
    put("gold", "listing_density_grid", LS.listing_density_grid(silver_listings.dropDuplicates(["listing_id", "snapshot_file"])))

    # Row counts come from the written Parquet footers, not a recomputation.
    counts = [(layer, name, spark.read.parquet(path).count(), path) for layer, name, path in written]
    return spark.createDataFrame(counts, "layer string, table_name string, rows bigint, path string")


def medallion_refresh(spark: SparkSession, table_dir: str, root: str | None = None) -> DataFrame:
    """One refresh of all layers: new versions of the tables under ``root``, or a new folder."""
    return refresh_layers(spark, table_dir, root or fresh_output_dir(spark, "medallion_refresh")).orderBy(
        F.when(F.col("layer") == "bronze", 0).when(F.col("layer") == "silver", 1).otherwise(2), "table_name"
    )
