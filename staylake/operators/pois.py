"""Stored point-of-interest responses: flatten, catalogue and search places.

Bodies are parsed with ``from_json`` into ``array<map<string,string>>`` rather
than a struct, because a map tells an absent key (default applies) from an
explicit JSON null (stays NULL). Validity is decided by
``json_array_length``, which is NULL for malformed text and for objects, so
error objects and truncated bodies give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAP_ARRAY = "array<map<string,string>>"
POINT_SCHEMA = "lon double, lat double"
MUSEUM_BOX = (13.35, 52.48, 13.45, 52.54)  # lon_min, lat_min, lon_max, lat_max
UNNAMED = "Unnamed"
SEARCH = ["lon_min", "lat_min", "lon_max", "lat_max", "kinds"]


def name_with_default(m: Column) -> Column:
    """The element's name: absent -> 'Unnamed', JSON null -> NULL, else as sent."""
    return F.when(F.map_contains_key(m, "name"), m["name"]).otherwise(F.lit(UNNAMED))


def ok_array_body(status: str = "status", body: str = "body") -> Column:
    return (F.col(status) == 200) & F.json_array_length(F.col(body)).isNotNull()


def search_gaps(responses: DataFrame) -> DataFrame:
    """One row per search (box and kind), saying whether any answer to it was complete.

    An answer with fewer places than its limit holds all there are. One that
    reaches the limit may hide further places (``cut_off``), and a search
    without any answer is ``failed``. Both kinds have to be asked again.
    """
    found = F.when(ok_array_body(), F.json_array_length("body"))
    searches = responses.select(*SEARCH, "requested_at", "max_results", found.alias("found"))
    complete = F.max(F.col("found") < F.col("max_results"))
    state = F.when(complete, "complete").when(F.count("found") > 0, "cut_off").otherwise("failed")
    return searches.groupBy(*SEARCH).agg(
        state.alias("state"),
        F.count(F.lit(1)).alias("requests"),
        F.max("found").cast("long").alias("most_found"),
        F.max("requested_at").alias("last_request"),
    )


def parse_pois(responses: DataFrame) -> DataFrame:
    """One row per element of each successful response, pos from 0."""
    ok = responses.filter(ok_array_body())
    exploded = ok.select(
        "response_id",
        "requested_at",
        F.posexplode(F.from_json(F.col("body"), MAP_ARRAY)).alias("pos", "m"),
    )
    point = F.from_json(F.col("m")["point"], POINT_SCHEMA)
    return exploded.select(
        "response_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("m")["xid"].alias("xid"),
        name_with_default(F.col("m")).alias("name"),
        F.col("m")["kinds"].alias("kinds"),
        F.col("m")["rate"].try_cast("int").alias("rate"),
        point["lon"].alias("lon"),
        point["lat"].alias("lat"),
        "requested_at",
    )


PARSED_POI_COLUMNS = ["response_id", "pos", "xid", "name", "kinds", "rate", "lon", "lat"]


def poi_catalog(pois: DataFrame) -> DataFrame:
    """One row per place (xid) with its best known values.

    name: most frequent non-empty name (ties: smallest text); kinds and rate
    from the latest response (requested_at, response_id); lon/lat from the
    latest response that carried a point; sightings: rows seen. One
    aggregation keyed by xid, partially aggregated before the shuffle.
    """
    rows = pois.filter(F.col("xid").isNotNull())
    order = F.struct("requested_at", "response_id", (-F.col("pos")).alias("npos"))
    has_point = F.col("lon").isNotNull() | F.col("lat").isNotNull()
    agg = rows.groupBy("xid").agg(
        F.mode(F.when(F.col("name") != "", F.col("name")), True).alias("name"),
        F.max_by(F.struct("kinds", "rate"), order).alias("latest"),
        F.max_by(F.struct("lon", "lat"), F.when(has_point, order)).alias("point"),
        F.count(F.lit(1)).alias("sightings"),
    )
    return agg.select(
        "xid",
        "name",
        F.col("latest.kinds").alias("kinds"),
        F.col("latest.rate").alias("rate"),
        F.col("point.lon").alias("lon"),
        F.col("point.lat").alias("lat"),
        "sightings",
    )


def has_kind(kinds: Column, kind: str) -> Column:
    """Whole-item, case-sensitive membership in a comma-separated list."""
    return F.array_contains(F.split(kinds, ","), F.lit(kind))


def search_pois(catalog: DataFrame, box=MUSEUM_BOX, kind: str = "museums", limit: int = 10) -> DataFrame:
    """Places of a kind inside a box (edges in): highest rate first, then xid."""
    lon_min, lat_min, lon_max, lat_max = box
    hits = catalog.filter(
        F.col("lon").between(lon_min, lon_max) & F.col("lat").between(lat_min, lat_max) & has_kind(F.col("kinds"), kind)
    )
    order = [F.col("rate").desc_nulls_last(), F.col("xid").asc()]
    top = hits.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "xid", "name", "rate", "lon", "lat"
    )


def summarize_pois(pois: DataFrame, n: int = 5) -> DataFrame:
    """Per response: places found and the first n names in array order.

    A response's places are bounded by its request's result limit, so the
    names of one response are gathered with ``collect_list`` and sorted by
    position.
    """
    per = pois.groupBy("response_id").agg(
        F.count(F.lit(1)).cast("int").alias("found"),
        F.array_sort(F.collect_list(F.struct("pos", "name"))).alias("_p"),
    )
    return per.select("response_id", "found", F.transform(F.slice("_p", 1, n), lambda x: x["name"]).alias("first_names"))


def museum_lookup(responses: DataFrame, box=MUSEUM_BOX, kind: str = "museums", n: int = 5) -> DataFrame:
    """Per stored box search of the kind: places found and the first n names."""
    lon_min, lat_min, lon_max, lat_max = box
    same_box = (
        (F.round("lon_min", 2) == lon_min)
        & (F.round("lat_min", 2) == lat_min)
        & (F.round("lon_max", 2) == lon_max)
        & (F.round("lat_max", 2) == lat_max)
    )
    asked = responses.filter((F.col("kinds") == kind) & same_box & ok_array_body())
    arr = F.from_json(F.col("body"), MAP_ARRAY)
    return asked.select(
        "response_id",
        F.json_array_length("body").cast("int").alias("found"),
        F.slice(F.transform(arr, name_with_default), 1, n).alias("first_names"),
    )
