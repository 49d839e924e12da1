"""Jobs over stored portal pages and landed files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from staylake.operators import links as L
from staylake.operators.profiling import profile_types
from staylake.sources.csv import gzip_states
from staylake.sources.landed import inspect_landed_files, profile_landed_csv
from staylake.sources.landed import read_landed_listing_files as _read_listing_files
from staylake.sources.tables import read_table


LOG = logging.getLogger(__name__)


def discover_snapshot_links(spark: SparkSession, table_dir: str, prefix: str = L.CITY_PREFIX) -> DataFrame:
    """Distinct snapshot file links of the city on the stored portal pages."""
    return L.discover_snapshot_links(read_table(spark, table_dir, "portal_pages"), prefix)


def plan_snapshot_downloads(spark: SparkSession, table_dir: str, n: int = 2) -> DataFrame:
    """The first n discovered links in page order, to fetch."""
    return L.first_links(discover_snapshot_links(spark, table_dir), n)


def landed_file_manifest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Files that arrived, one entry per landed name."""
    return L.landed_file_manifest(read_table(spark, table_dir, "landed_files")).drop("fetched_at")


def pick_listings_file(spark: SparkSession, table_dir: str, keyword: str = "listings") -> DataFrame:
    """The landed file the listings loader reads; raises when none has landed."""
    manifest = L.landed_file_manifest(read_table(spark, table_dir, "landed_files"))
    return L.pick_dataset_file(manifest, keyword)


def read_landed_listing_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows of every intact landed listings file, with file_id lineage.

    Each arrived listings file that gives no rows is reported (logged) with
    its reason; the list has one row per file.
    """
    rows, skipped = _read_listing_files(read_table(spark, table_dir, "landed_files"))
    for r in skipped.collect():
        LOG.warning("skipped landed file %s (%s): %s", r["file_id"], r["landed_name"], r["reason"])
    return rows


def skipped_landed_listing_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Arrived listings files that gave no rows, with the reason."""
    _rows, skipped = _read_listing_files(read_table(spark, table_dir, "landed_files"))
    return skipped


def profile_landed_csv_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows, columns and column types of each intact landed file in the default CSV reading."""
    return profile_landed_csv(read_table(spark, table_dir, "landed_files"))


def files_to_fetch(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each published snapshot file of the city, and whether an attempt to fetch it landed intact."""
    landed = read_table(spark, table_dir, "landed_files")
    intact = gzip_states(landed.filter("status = 200 AND content IS NOT NULL"), "file_id")
    attempts = landed.select("file_id", "landed_name", "fetched_at").join(intact, "file_id", "left")
    return L.reconcile_attempts(discover_snapshot_links(spark, table_dir), attempts)


def landed_file_integrity(spark: SparkSession, table_dir: str) -> DataFrame:
    """State, record count and header check of every landed file."""
    return inspect_landed_files(read_table(spark, table_dir, "landed_files"))


def link_inventory_by_city(spark: SparkSession, table_dir: str) -> DataFrame:
    """Files each city publishes per snapshot date, with first sighting."""
    return L.link_inventory_by_city(read_table(spark, table_dir, "portal_pages"))


def latest_complete_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per city, the newest date with listings, calendar and reviews files."""
    return L.latest_complete_snapshot(link_inventory_by_city(spark, table_dir))



PROFILED_TABLES = ("snapshot_listings", "listing_calendar", "guest_reviews", "districts")


def profile_source_tables(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows, columns and columns per type of the four source tables."""
    return profile_types(spark, {name: read_table(spark, table_dir, name) for name in PROFILED_TABLES})


# Reference SQL (DuckDB) over the stored tables, used by the tests.
LANDED_FILE_MANIFEST_SQL = """
SELECT landed_name, arg_min(file_id, (fetched_at, file_id)) AS file_id, arg_min(url, (fetched_at, file_id)) AS url,
  split_part(landed_name, '_', 1) AS snapshot_date,
  split_part(regexp_extract(landed_name, '^[^_]*_(.*)$', 1), '.', 1) AS kind,
  count(*) AS copies
FROM landed_files WHERE status = 200 AND content IS NOT NULL GROUP BY landed_name
"""

DISCOVER_SNAPSHOT_LINKS_SQL = """
WITH m AS (
  SELECT page_id, regexp_extract_all(html, '(?i)https?://data\\.open-rentals\\.example/xland/hv/havenport/[^\\s<>"'']*') AS l
  FROM portal_pages WHERE html IS NOT NULL
), links AS (
  SELECT m.page_id, m.l[r.i] AS url, CAST(r.i - 1 AS INTEGER) AS pos FROM m, range(1, len(m.l) + 1) r(i)
), firsts AS (
  SELECT url, arg_min(page_id, (page_id, pos)) AS page_id, arg_min(pos, (page_id, pos)) AS pos
  FROM links WHERE suffix(url, '.csv.gz') GROUP BY url
)
SELECT url, page_id, pos, string_split(url, '/')[-3] AS snapshot_date, string_split(url, '/')[-1] AS file_name,
  string_split(url, '/')[-3] || '_' || string_split(url, '/')[-1] AS landed_name,
  replace(string_split(url, '/')[-3] || '_' || string_split(url, '/')[-1], '.gz', '') AS csv_name
FROM firsts
"""

LINK_INVENTORY_BY_CITY_SQL = """
WITH m AS (
  SELECT fetched_at, regexp_extract_all(html, '(?i)https?://data\\.open-rentals\\.example/[^\\s<>"'']*') AS l
  FROM portal_pages WHERE html IS NOT NULL
), urls AS (
  SELECT u AS url, min(fetched_at) AS first_seen FROM (SELECT fetched_at, unnest(l) AS u FROM m) GROUP BY u
), parts AS (
  SELECT url, first_seen, string_split(regexp_extract(url, '^(?i)https?://[^/]*/(.*)$', 1), '/') AS s FROM urls
)
SELECT array_to_string(s[1:3], '/') AS city, s[4] AS snapshot_date, array_to_string(s[5:], '/') AS file,
  count(*) AS links, min(first_seen) AS first_seen
FROM parts WHERE len(s) >= 6 GROUP BY ALL
"""

LATEST_COMPLETE_SNAPSHOT_SQL = (
    "WITH inv AS ("
    + LINK_INVENTORY_BY_CITY_SQL
    + """), d AS (
  SELECT city, snapshot_date, max(first_seen) AS published_at FROM inv
  WHERE file IN ('data/listings.csv.gz', 'data/calendar.csv.gz', 'data/reviews.csv.gz')
  GROUP BY ALL HAVING count(DISTINCT file) = 3
)
SELECT city, max(snapshot_date) AS snapshot_date, arg_max(published_at, snapshot_date) AS published_at FROM d GROUP BY city
"""
)

PROFILE_SOURCE_TABLES_SQL = """
WITH cols AS (
  SELECT table_name, CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
    WHEN 'DATE' THEN 'date' WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS column_type
  FROM information_schema.columns
  WHERE table_name IN ('snapshot_listings', 'listing_calendar', 'guest_reviews', 'districts')
), n AS (
  SELECT 'snapshot_listings' AS table_name, count(*) AS rows FROM snapshot_listings
  UNION ALL SELECT 'listing_calendar', count(*) FROM listing_calendar
  UNION ALL SELECT 'guest_reviews', count(*) FROM guest_reviews
  UNION ALL SELECT 'districts', count(*) FROM districts
)
SELECT c.table_name, c.column_type, n.rows, CAST(sum(count(*)) OVER (PARTITION BY c.table_name) AS INTEGER) AS columns,
  CAST(count(*) AS INTEGER) AS type_columns
FROM cols c JOIN n USING (table_name) GROUP BY c.table_name, c.column_type, n.rows
"""

PLAN_SNAPSHOT_DOWNLOADS_SQL = (
    "WITH d AS ("
    + DISCOVER_SNAPSHOT_LINKS_SQL
    + """)
SELECT CAST(row_number() OVER (ORDER BY page_id, pos) AS INTEGER) AS rank, url, landed_name FROM d ORDER BY page_id, pos LIMIT 2
"""
)

PICK_LISTINGS_FILE_SQL = """
SELECT landed_name, arg_min(file_id, (fetched_at, file_id)) AS file_id, arg_min(url, (fetched_at, file_id)) AS url
FROM landed_files WHERE status = 200 AND content IS NOT NULL AND contains(landed_name, 'listings')
GROUP BY landed_name ORDER BY min((fetched_at, file_id)) LIMIT 1
"""
