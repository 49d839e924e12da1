"""The flagship job: scraped listing rows -> the clean listings table.

``run_listing_ingest`` cleans, types, validates and labels every row, writes
the clean table as Parquet (six evenly filled files by default, as a new
version that replaces earlier output for readers), writes the quarantined
values next to it, and reports the row funnel and export statistics. The
funnel counts are gathered with ``DataFrame.observe`` during the write, so the
input is scanned once for the clean table and once, column-pruned, for the
quarantine.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from staylake.operators.cleaning import CLEAN_COLUMNS, OUTPUT_FILES, flag_listing_rows, quarantine_rows, select_columns
from staylake.sources.sinks import export_stats, write_parquet
from staylake.sources.tables import fresh_output_dir, read_table


LOG = logging.getLogger(__name__)


@dataclass
class IngestReport:
    clean_path: str
    quarantine_path: str
    report_path: str
    raw_rows: int
    after_presence: int
    quarantined_rows: int
    final_rows: int
    stats: dict = field(default_factory=dict)


def run_listing_ingest(raw: DataFrame, output_root: str, files: int | None = OUTPUT_FILES) -> IngestReport:
    """Clean ``raw`` (text listing rows with snapshot_file) and write the results.

    Writes ``<output_root>/clean/v=...``, ``<output_root>/quarantine/v=...``
    and a one-row ``<output_root>/report/v=...`` with the row funnel and the
    export statistics (total rows, files, rows per file).
    """
    if "snapshot_file" not in raw.columns:
        raw = raw.withColumn("snapshot_file", F.lit(None).cast("string"))
    funnel = Observation("listing_funnel")
    flagged = flag_listing_rows(select_columns(raw)).observe(
        funnel,
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("_present")).alias("after_presence"),
        F.count_if(F.col("_present") & ~F.col("_readable")).alias("quarantined"),
        F.count_if(F.col("_clean")).alias("final_rows"),
    )
    clean = flagged.filter("_clean").select(*CLEAN_COLUMNS)
    clean_path = write_parquet(clean, f"{output_root}/clean", files=files)
    quarantine_path = write_parquet(quarantine_rows(raw), f"{output_root}/quarantine", files=None)
    got = funnel.get
    stats = export_stats(int(got["final_rows"]), files or 1)
    counts = (int(got["raw_rows"]), int(got["after_presence"]), int(got["quarantined"]), int(got["final_rows"]))
    report = raw.sparkSession.createDataFrame(
        [(*counts, stats["files"], stats["rows_per_file"], clean_path)],
        "raw_rows bigint, after_presence bigint, quarantined bigint, final_rows bigint, files int, rows_per_file bigint, clean_path string",
    )
    report_path = write_parquet(report, f"{output_root}/report", files=1)
    LOG.info("listing ingest: raw %d, after presence %d, quarantined %d, final %d, %d files of %d rows", *counts, stats["files"], stats["rows_per_file"])
    return IngestReport(
        clean_path=clean_path,
        quarantine_path=quarantine_path,
        report_path=report_path,
        raw_rows=counts[0],
        after_presence=counts[1],
        quarantined_rows=counts[2],
        final_rows=counts[3],
        stats=stats,
    )


def ingest_clean_listings(spark: SparkSession, table_dir: str, output_root: str | None = None) -> DataFrame:
    """Run the ingest over the stored listing rows; return the written table.

    The result replaces the one of the last run under ``output_root``;
    without one, it goes to a new folder.
    """
    raw = read_table(spark, table_dir, "snapshot_listings")
    report = run_listing_ingest(raw, output_root or fresh_output_dir(spark, "ingest_clean_listings"))
    return spark.read.parquet(report.clean_path)


# Reference SQL (DuckDB) for the clean listings table, over a source relation
# of raw text rows; used by the tests to check the Spark job row for row.
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
WHOLE_RE = r"^[+-]?[0-9]+(\.0*)?$"
_NUM = "(regexp_matches(trim({t}), '" + DECIMAL_RE + "') OR lower(trim({t})) = 'nan')"
_TXT = "CASE WHEN trim({c}) <> '' THEN {c} END"
_PRICE_TXT = "CASE WHEN trim(price) <> '' THEN replace(replace(price, '$', ''), ',', '') END"
_NUMERIC = [
    "id", "host_id", "latitude", "longitude", "review_scores_rating", "review_scores_accuracy",
    "review_scores_cleanliness", "review_scores_checkin", "review_scores_communication", "review_scores_location",
    "review_scores_value", "reviews_per_month", "number_of_reviews", "price", "minimum_nights", "maximum_nights",
    "accommodates", "beds",
]


_INTS = ["number_of_reviews", "minimum_nights", "maximum_nights", "accommodates", "beds"]


def _t(c: str) -> str:
    return "t_" + c


def _fits(c: str) -> str:
    """Whether a column's trimmed text gives a value of the column's type."""
    text = f"trim({_t(c)})"
    if c in ("id", "host_id"):
        return f"(regexp_matches({text}, '{WHOLE_RE}') AND TRY_CAST(TRY_CAST({text} AS DECIMAL(38,10)) AS BIGINT) IS NOT NULL)"
    if c in _INTS:
        return f"(regexp_matches({text}, '{DECIMAL_RE}') AND TRY_CAST(trunc(TRY_CAST({text} AS DECIMAL(38,10))) AS INTEGER) IS NOT NULL)"
    return _NUM.format(t=_t(c))


_TEXTS = ",\n    ".join((_PRICE_TXT if c == "price" else _TXT.format(c=c)) + f" AS {_t(c)}" for c in _NUMERIC)
_READABLE = " AND ".join(f"({_t(c)} IS NULL OR {_fits(c)})" for c in _NUMERIC)
_SCORE = "CASE WHEN CAST(CAST(trim({t}) AS DOUBLE) AS FLOAT) BETWEEN 0 AND 5 THEN CAST(CAST(trim({t}) AS DOUBLE) AS FLOAT) END"
_LONG = "CAST(trunc(CAST(trim({t}) AS DECIMAL(38,10))) AS BIGINT)"
_INT = "CAST(trunc(CAST(trim({t}) AS DECIMAL(38,10))) AS INTEGER)"
_PT = "lower(property_type_v)"
CLEAN_LISTINGS_TEMPLATE = (
    """
WITH raw AS (
  SELECT *,
    """
    + _TEXTS
    + """,
    CASE WHEN trim(neighbourhood_group_cleansed) <> '' THEN neighbourhood_group_cleansed END AS group_v,
    CASE WHEN trim(property_type) <> '' THEN property_type END AS property_type_v,
    CASE WHEN trim(amenities) <> '' THEN amenities END AS amenities_v
  FROM {source}
), flagged AS (
  SELECT *,
    t_price IS NOT NULL AND ((t_latitude IS NOT NULL AND t_longitude IS NOT NULL) OR group_v IS NOT NULL) AS present,
    """
    + _READABLE
    + """ AS readable
  FROM raw
), typed AS (
  SELECT
    """
    + _LONG.format(t="t_id") + " AS listing_id,\n    "
    + _LONG.format(t="t_host_id") + " AS host_id,\n    "
    + "CAST(trim(t_latitude) AS DOUBLE) AS latitude,\n    "
    + "CAST(trim(t_longitude) AS DOUBLE) AS longitude,\n    "
    + "group_v AS neighbourhood_group_cleansed,\n    "
    + ",\n    ".join(
        _SCORE.format(t=_t("review_scores_" + s)) + f" AS {s}_score"
        for s in ("rating", "accuracy", "cleanliness", "checkin", "communication", "location", "value")
    )
    + ",\n    CAST(CAST(trim(t_reviews_per_month) AS DOUBLE) AS FLOAT) AS reviews_per_month,\n    "
    + _INT.format(t="t_number_of_reviews") + " AS number_of_reviews,\n    "
    + "CAST(CAST(trim(t_price) AS DOUBLE) AS FLOAT) AS price,\n    "
    + _INT.format(t="t_minimum_nights") + " AS minimum_nights,\n    "
    + _INT.format(t="t_maximum_nights") + " AS maximum_nights,\n    "
    + "property_type_v AS property_type,\n    amenities_v AS amenities,\n    "
    + _INT.format(t="t_accommodates") + " AS accommodates,\n    "
    + _INT.format(t="t_beds") + " AS beds,\n    "
    + f"""CASE WHEN {_PT} LIKE '%entire%' THEN 'Entire Property' WHEN {_PT} LIKE '%private room%' THEN 'Private Room'
      WHEN {_PT} LIKE '%shared room%' THEN 'Shared Room' WHEN {_PT} LIKE '%room in%' THEN 'Hotel/Hostel Room' ELSE 'Other' END AS property_category,
    CASE WHEN {_PT} LIKE '%hotel%' OR {_PT} LIKE '%hostel%' OR {_PT} LIKE '%aparthotel%' THEN 'Commercial'
      WHEN {_PT} LIKE '%home%' OR {_PT} LIKE '%house%' OR {_PT} LIKE '%apartment%' OR {_PT} LIKE '%condo%' OR {_PT} LIKE '%villa%'
        OR {_PT} LIKE '%cabin%' OR {_PT} LIKE '%cottage%' OR {_PT} LIKE '%loft%' THEN 'Residential'
      WHEN {_PT} LIKE '%boat%' OR {_PT} LIKE '%treehouse%' OR {_PT} LIKE '%cave%' OR {_PT} LIKE '%dome%' OR {_PT} LIKE '%tiny%'
        OR {_PT} LIKE '%camper%' OR {_PT} LIKE '%rv%' THEN 'Unique/Alternative' ELSE 'Other' END AS accommodation_type,
    CASE WHEN {_PT} LIKE '%condo%' THEN 'Condo/Apartment' WHEN {_PT} LIKE '%house%' OR {_PT} LIKE '%home%' THEN 'House'
      WHEN {_PT} LIKE '%villa%' OR {_PT} LIKE '%mansion%' THEN 'Luxury' WHEN {_PT} LIKE '%hotel%' THEN 'Hotel'
      WHEN {_PT} LIKE '%hostel%' THEN 'Hostel' WHEN {_PT} LIKE '%boat%' OR {_PT} LIKE '%houseboat%' THEN 'Watercraft'
      WHEN {_PT} LIKE '%treehouse%' OR {_PT} LIKE '%cave%' OR {_PT} LIKE '%dome%' OR {_PT} LIKE '%tiny%' THEN 'Unique'
      ELSE 'Standard' END AS property_subtype,
    snapshot_file
  FROM flagged
  WHERE present AND readable
)
SELECT * FROM typed
WHERE price > CAST(10 AS FLOAT) AND latitude BETWEEN 52.3 AND 52.7 AND longitude BETWEEN 13.0 AND 13.8
"""
)
CLEAN_LISTINGS_SQL = CLEAN_LISTINGS_TEMPLATE.replace("{source}", "snapshot_listings")
CLEAN_DISTINCT_LISTINGS_SQL = CLEAN_LISTINGS_TEMPLATE.replace(
    "{source}", "(SELECT * FROM snapshot_listings QUALIFY row_number() OVER (PARTITION BY id, snapshot_file) = 1)"
)

LISTING_FLAGS_SQL = (
    """
WITH raw AS (
  SELECT *,
    """
    + _TEXTS
    + """,
    CASE WHEN trim(neighbourhood_group_cleansed) <> '' THEN neighbourhood_group_cleansed END AS group_v
  FROM snapshot_listings
), flagged AS (
  SELECT *,
    t_price IS NOT NULL AND ((t_latitude IS NOT NULL AND t_longitude IS NOT NULL) OR group_v IS NOT NULL) AS present,
    """
    + _READABLE
    + """ AS readable
  FROM raw
)"""
)

# (column, trimmed-text column, "reads as a number" test) for each numeric column.
NUMERIC_TEXT_CHECKS = [(c, _t(c), _fits(c)) for c in _NUMERIC]

# The clean listings (repeats once) carrying the raw availability_365 text.
CLEAN_DISTINCT_WITH_AVAILABILITY_SQL = CLEAN_DISTINCT_LISTINGS_SQL.replace(
    "    snapshot_file\n  FROM flagged", "    snapshot_file,\n    availability_365 AS availability_365_raw\n  FROM flagged"
)
