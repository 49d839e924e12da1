"""Jobs over stored point-of-interest and weather responses."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from staylake.operators import pois as P
from staylake.operators import weather as W
from staylake.sources.tables import read_table

DEFAULT_AS_OF = "2025-01-15"


def parse_poi_responses(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per place returned by each successful POI response."""
    return P.parse_pois(read_table(spark, table_dir, "poi_responses")).select(*P.PARSED_POI_COLUMNS)


def poi_catalog(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each place once, with its best known values.

    Full rebuild in one aggregation by xid; the incremental upsert from new
    responses is ``stream_poi_catalog`` (tested to agree).
    """
    return P.poi_catalog(P.parse_pois(read_table(spark, table_dir, "poi_responses")))


def pois_in_box_by_kind(spark: SparkSession, table_dir: str, box=P.MUSEUM_BOX, kind: str = "museums", limit: int = 10) -> DataFrame:
    """Catalogue search for one kind inside a box, best rated first."""
    return P.search_pois(poi_catalog(spark, table_dir), box, kind, limit)


def place_search_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which place searches were never answered in full, so that places may be missing there."""
    return P.search_gaps(read_table(spark, table_dir, "poi_responses"))


def museum_lookup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Answers of the stored museum box searches: count and first five names."""
    return P.museum_lookup(read_table(spark, table_dir, "poi_responses"))


def parse_weather_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed hourly records of every successful weather response."""
    return W.parse_weather(read_table(spark, table_dir, "weather_responses")).select(*W.PARSED_WEATHER_COLUMNS)


def first_weather_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """First record of every successful weather response."""
    return W.first_weather_record(read_table(spark, table_dir, "weather_responses"))


def previous_day_weather_report(spark: SparkSession, table_dir: str, as_of: str | _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """First city-centre record for the day before ``as_of``."""
    return W.previous_day_weather(read_table(spark, table_dir, "weather_responses"), as_of)


def weather_dedup_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """One weather answer per point and date: the latest successful one."""
    return W.weather_dedup_latest(read_table(spark, table_dir, "weather_responses"))


def weather_daily_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily temperature, rain and main condition per point."""
    return W.weather_daily_summary(read_table(spark, table_dir, "weather_responses"))


def weather_coverage_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Dates of the study span without a successful answer, per point."""
    return W.weather_coverage_gaps(read_table(spark, table_dir, "weather_responses"))


# Reference SQL (DuckDB) over the stored tables, used by the tests.
_WEATHER_OK = """(status = 200 AND coalesce(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN
  CASE WHEN json_type(body, '$.weather') = 'ARRAY' THEN json_array_length(body, '$.weather') > 0 END END, false))"""

WEATHER_DEDUP_LATEST_SQL = f"""
SELECT lat, lon, request_date,
  arg_max(response_id, (requested_at, response_id)) FILTER (WHERE {_WEATHER_OK}) AS response_id,
  arg_max(requested_at, (requested_at, response_id)) FILTER (WHERE {_WEATHER_OK}) AS requested_at,
  count(*) AS attempts
FROM weather_responses GROUP BY ALL
HAVING count(*) FILTER (WHERE {_WEATHER_OK}) > 0
"""

WEATHER_COVERAGE_GAPS_SQL = f"""
WITH points AS (SELECT DISTINCT lat, lon FROM weather_responses),
days AS (SELECT p.lat, p.lon, CAST(d AS DATE) AS missing_date
         FROM points p, generate_series(DATE '2024-01-01', DATE '2025-06-30', INTERVAL 1 DAY) g(d)),
per AS (SELECT lat, lon, request_date, count(*) FILTER (WHERE {_WEATHER_OK}) AS ok_n, count(*) AS n
        FROM weather_responses GROUP BY ALL)
SELECT d.lat, d.lon, d.missing_date, coalesce(per.n - per.ok_n, 0) AS failed_attempts
FROM days d LEFT JOIN per ON d.lat = per.lat AND d.lon = per.lon AND d.missing_date = per.request_date
WHERE coalesce(per.ok_n, 0) = 0
"""

PLACE_SEARCH_GAPS_SQL = """
WITH answers AS (
  SELECT *, CASE WHEN status = 200 THEN CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY'
    THEN CAST(json_array_length(body) AS BIGINT) END END END AS found
  FROM poi_responses
)
SELECT lon_min, lat_min, lon_max, lat_max, kinds,
  CASE WHEN bool_or(found < max_results) THEN 'complete' WHEN count(found) > 0 THEN 'cut_off' ELSE 'failed' END AS state,
  count(*) AS requests, max(found) AS most_found, max(requested_at) AS last_request
FROM answers GROUP BY lon_min, lat_min, lon_max, lat_max, kinds
"""

PARSE_POI_RESPONSES_SQL = """
WITH ok AS (
  SELECT response_id, body FROM poi_responses
  WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false)
), el AS (
  SELECT response_id, CAST(g.i AS INTEGER) AS pos, json_extract(body, '$[' || g.i || ']') AS e
  FROM ok, generate_series(0, CAST(json_array_length(body) AS BIGINT) - 1) g(i)
)
SELECT response_id, pos,
  json_extract_string(e, '$.xid') AS xid,
  CASE WHEN json_type(e, '$.name') IS NULL THEN 'Unnamed' WHEN json_type(e, '$.name') = 'NULL' THEN NULL
       ELSE json_extract_string(e, '$.name') END AS name,
  json_extract_string(e, '$.kinds') AS kinds,
  TRY_CAST(json_extract_string(e, '$.rate') AS INTEGER) AS rate,
  TRY_CAST(json_extract_string(e, '$.point.lon') AS DOUBLE) AS lon,
  TRY_CAST(json_extract_string(e, '$.point.lat') AS DOUBLE) AS lat
FROM el
"""

MUSEUM_LOOKUP_SQL = """
WITH ok AS (
  SELECT response_id, body FROM poi_responses
  WHERE kinds = 'museums' AND round(lon_min, 2) = 13.35 AND round(lat_min, 2) = 52.48 AND round(lon_max, 2) = 13.45
    AND round(lat_max, 2) = 52.54 AND status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false)
)
SELECT response_id, CAST(json_array_length(body) AS INTEGER) AS found,
  list_transform(range(0, least(5, CAST(json_array_length(body) AS BIGINT))), lambda i:
    CASE WHEN json_type(body, '$[' || i || '].name') IS NULL THEN 'Unnamed'
         WHEN json_type(body, '$[' || i || '].name') = 'NULL' THEN NULL
         ELSE json_extract_string(body, '$[' || i || '].name') END) AS first_names
FROM ok
"""

FIRST_WEATHER_RECORDS_SQL = f"""
SELECT response_id, lat, lon, request_date,
  CASE WHEN json_type(body, '$.weather[0].temperature') IS NULL THEN 'N/A'
       WHEN json_type(body, '$.weather[0].temperature') = 'NULL' THEN NULL
       ELSE json_extract_string(body, '$.weather[0].temperature') END AS temperature,
  CASE WHEN json_type(body, '$.weather[0].condition') IS NULL THEN 'Unknown'
       WHEN json_type(body, '$.weather[0].condition') = 'NULL' THEN NULL
       ELSE json_extract_string(body, '$.weather[0].condition') END AS condition
FROM weather_responses WHERE {_WEATHER_OK}
"""

PREVIOUS_DAY_WEATHER_REPORT_SQL = f"""
SELECT response_id, request_date, temperature, condition
FROM ({FIRST_WEATHER_RECORDS_SQL})
WHERE lat = 52.52 AND lon = 13.405 AND request_date = DATE '2025-01-15' - INTERVAL 1 DAY
"""

WEATHER_DAILY_SUMMARY_SQL = f"""
WITH chosen AS (
  SELECT lat, lon, request_date, arg_max(response_id, (requested_at, response_id)) AS response_id
  FROM weather_responses WHERE {_WEATHER_OK} GROUP BY ALL
), recs AS (
  SELECT c.lat, c.lon, c.request_date, c.response_id, json_extract(w.body, '$.weather[' || g.i || ']') AS e
  FROM chosen c JOIN weather_responses w USING (response_id),
    range(0, CAST(json_array_length(w.body, '$.weather') AS BIGINT)) g(i)
), v AS (
  SELECT lat, lon, request_date, TRY_CAST(json_extract_string(e, '$.temperature') AS DOUBLE) AS t,
    TRY_CAST(json_extract_string(e, '$.precipitation') AS DOUBLE) AS p, json_extract_string(e, '$.condition') AS c
  FROM recs
), modes AS (
  SELECT lat, lon, request_date, c, count(*) AS n FROM v WHERE c IS NOT NULL GROUP BY ALL
)
SELECT lat, lon, request_date, CAST(count(*) AS INTEGER) AS hours, min(t) AS min_temp, max(t) AS max_temp, avg(t) AS mean_temp,
  sum(p) AS precipitation, CAST(count(*) FILTER (WHERE c IS NOT NULL AND c <> 'dry') AS INTEGER) AS rainy_hours,
  (SELECT m.c FROM modes m WHERE m.lat = v.lat AND m.lon = v.lon AND m.request_date = v.request_date ORDER BY m.n DESC, m.c LIMIT 1) AS main_condition
FROM v GROUP BY lat, lon, request_date
"""

POI_CATALOG_SQL = (
    "WITH p AS ("
    + PARSE_POI_RESPONSES_SQL
    + """), r AS (SELECT p.*, q.requested_at FROM p JOIN poi_responses q USING (response_id) WHERE xid IS NOT NULL),
names AS (SELECT xid, name, count(*) AS n FROM r WHERE name IS NOT NULL AND name <> '' GROUP BY ALL),
best AS (SELECT xid, arg_min(name, (-n, name)) AS name FROM names GROUP BY xid)
SELECT r.xid, best.name,
  arg_max_null(kinds, (requested_at, response_id, -pos)) AS kinds, arg_max_null(rate, (requested_at, response_id, -pos)) AS rate,
  arg_max_null(lon, (requested_at, response_id, -pos)) FILTER (WHERE lon IS NOT NULL OR lat IS NOT NULL) AS lon,
  arg_max_null(lat, (requested_at, response_id, -pos)) FILTER (WHERE lon IS NOT NULL OR lat IS NOT NULL) AS lat,
  count(*) AS sightings
FROM r LEFT JOIN best USING (xid) GROUP BY r.xid, best.name
"""
)

POIS_IN_BOX_BY_KIND_SQL = (
    "WITH c AS ("
    + POI_CATALOG_SQL
    + """)
SELECT CAST(row_number() OVER (ORDER BY rate DESC NULLS LAST, xid) AS INTEGER) AS rank, xid, name, rate, lon, lat
FROM c WHERE lon BETWEEN 13.35 AND 13.45 AND lat BETWEEN 52.48 AND 52.54 AND list_contains(string_split(kinds, ','), 'museums')
ORDER BY rate DESC NULLS LAST, xid LIMIT 10
"""
)

PARSE_WEATHER_RECORDS_SQL = """
WITH ok AS (
  SELECT * FROM weather_responses
  WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
), el AS (
  SELECT response_id, lat, lon, request_date, CAST(g.i AS INTEGER) AS pos, json_extract(body, '$.weather[' || g.i || ']') AS e
  FROM ok, range(0, coalesce(CAST(CASE WHEN json_type(body, '$.weather') = 'ARRAY' THEN json_array_length(body, '$.weather') END AS BIGINT), 0)) g(i)
)
SELECT response_id, pos, lat, lon, request_date,
  TRY_CAST(json_extract_string(e, '$.timestamp') AS TIMESTAMPTZ) AS ts,
  TRY_CAST(json_extract_string(e, '$.temperature') AS DOUBLE) AS temperature,
  TRY_CAST(json_extract_string(e, '$.precipitation') AS DOUBLE) AS precipitation,
  TRY_CAST(json_extract_string(e, '$.wind_speed') AS DOUBLE) AS wind_speed,
  CAST(trunc(TRY_CAST(json_extract_string(e, '$.relative_humidity') AS DOUBLE)) AS INTEGER) AS relative_humidity,
  json_extract_string(e, '$.condition') AS condition
FROM el
"""
