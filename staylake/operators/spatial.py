"""Distance joins between listings and places, and analyses built on them.

A distance join never compares all pairs. Both sides are put on a grid of
square cells whose edge equals the search radius (in degrees of latitude);
each place is copied into every cell its search circle can touch (more cells
in longitude away from the equator), each listing stays in its own cell, and
the sides meet in an equi-join on the cell before the exact haversine filter.
Pairs examined are therefore bounded by local density, not by table sizes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.geo import EARTH_RADIUS_KM, cell_size_deg, haversine_m
from staylake.operators.stats import top_k

GROUP = "neighbourhood_group_cleansed"


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


def cover_cells(lat: Column, lon: Column, radius_m: float, size: float) -> Column:
    """Array of (cell_lat, cell_lon) cells a circle of radius_m can touch."""
    ang = radius_m / (EARTH_RADIUS_KM * 1000.0)
    dlat = math.degrees(ang) * 1.0001
    cos_lat = F.cos(F.radians(lat))
    ratio = F.lit(math.sin(ang)) / cos_lat
    dlon = F.when((cos_lat <= 0) | (ratio >= 1), F.lit(180.0)).otherwise(F.degrees(F.asin(ratio)) * 1.0001)
    lat_cells = F.sequence(_cell(lat - dlat, size), _cell(lat + dlat, size))
    lon_cells = F.sequence(_cell(lon - dlon, size), _cell(lon + dlon, size))
    return F.flatten(F.transform(lat_cells, lambda a: F.transform(lon_cells, lambda o: F.struct(a.alias("cell_lat"), o.alias("cell_lon")))))


def pairs_within(
    left: DataFrame,
    right: DataFrame,
    radius_m: float,
    left_point: tuple[str, str] = ("latitude", "longitude"),
    right_point: tuple[str, str] = ("lat", "lon"),
    block: Sequence[str] = (),
) -> DataFrame:
    """All (left, right) pairs within radius_m metres, with ``distance_m``.

    ``block`` names extra equality keys present on both sides (for example a
    host id), joined together with the cell. Rows without a point drop out.
    """
    size = cell_size_deg(radius_m)
    la, lo = left_point
    ra, ro = right_point
    lft = left.filter(F.col(la).isNotNull() & F.col(lo).isNotNull()).withColumns(
        {"_cell_lat": _cell(F.col(la), size), "_cell_lon": _cell(F.col(lo), size)}
    )
    rgt = right.filter(F.col(ra).isNotNull() & F.col(ro).isNotNull())
    rgt = rgt.withColumn("_c", F.explode(cover_cells(F.col(ra), F.col(ro), radius_m, size))).withColumns(
        {"_cell_lat": F.col("_c.cell_lat"), "_cell_lon": F.col("_c.cell_lon")}
    ).drop("_c")
    keys = ["_cell_lat", "_cell_lon", *block]
    j = lft.join(rgt, keys)
    j = j.withColumn("distance_m", haversine_m(F.col(la), F.col(lo), F.col(ra), F.col(ro)))
    return j.filter(F.col("distance_m") <= radius_m).drop("_cell_lat", "_cell_lon")


def places_with_point(catalog: DataFrame) -> DataFrame:
    return catalog.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())


LEVELS = 7  # search circles, each half as wide as the one before


def _level_cells(lat: Column, lon: Column, radius_m: float) -> Column:
    """The cell that holds a point on each level; no cell is wider than the level's radius corner to corner."""
    def cell(level: int) -> Column:
        size = cell_size_deg(radius_m / 2**level / math.sqrt(2)) * 0.999
        return F.struct(F.lit(level).alias("level"), _cell(lat, size).alias("cell_lat"), _cell(lon, size).alias("cell_lon"))

    return F.array(*map(cell, range(LEVELS)))


def nearest_candidates(listings: DataFrame, places: DataFrame, radius_m: float, k: int) -> DataFrame:
    """Pairs of a listing and a place, among them the k nearest places within radius_m.

    Each listing searches the smallest circle that is sure to hold k places:
    its own grid cell on that level has as many. In dense areas circles are
    small, so the pairs grow with the listings and hardly with the density;
    a listing just outside a dense area still sees part of it.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    placed = places.select("xid", "lat", "lon", F.inline(_level_cells(F.col("lat"), F.col("lon"), radius_m)))
    keys = ["level", "cell_lat", "cell_lon"]
    full = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= k).drop("n")
    own = listings.select("listing_id", F.inline(_level_cells(lat, lon, radius_m))).join(full, keys)
    level = own.groupBy("listing_id").agg(F.max("level").alias("level"))
    searched = listings.join(level, "listing_id", "left").withColumn("level", F.coalesce("level", F.lit(0)))
    cells, reach = F.lit(None), F.lit(radius_m)
    for i in range(LEVELS):
        size = cell_size_deg(radius_m / 2**i / math.sqrt(2)) * 0.999
        cells = F.when(F.col("level") == i, cover_cells(lat, lon, radius_m / 2**i, size)).otherwise(cells)
        reach = F.when(F.col("level") == i, F.lit(radius_m / 2**i)).otherwise(reach)
    covered = searched.select("listing_id", "latitude", "longitude", "level", reach.alias("reach"), F.inline(cells))
    pairs = covered.join(placed, keys).withColumn("distance_m", haversine_m("latitude", "longitude", "lat", "lon"))
    return pairs.filter("distance_m <= reach").select("listing_id", "xid", "distance_m")


def nearest_places(listings: DataFrame, catalog: DataFrame, radius_m: float = 2000.0, k: int = 5) -> DataFrame:
    """The k nearest places (ties by xid) within radius_m of each listing."""
    points = listings.select("listing_id", "latitude", "longitude").dropna()
    pairs = nearest_candidates(points, places_with_point(catalog).select("xid", "lat", "lon"), radius_m, k)
    ranked = top_k(pairs, ["listing_id"], [F.col("distance_m").asc(), F.col("xid").asc()], k)
    return ranked.select("listing_id", "rank", "xid", "distance_m")


def count_within(listings: DataFrame, catalog: DataFrame, radius_m: float, parts: int = 4) -> DataFrame:
    """(listing_id, places): how many places lie within radius_m of each listing that has any.

    Places are counted per grid cell first. A cell whose corners all lie in
    the circle gives its count; only places of cells on the edge are measured.
    """
    size = cell_size_deg(radius_m) / parts
    places = places_with_point(catalog).select(_cell(F.col("lat"), size).alias("cell_lat"), _cell(F.col("lon"), size).alias("cell_lon"), "lat", "lon")
    counts = places.groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("n"))
    points = listings.select("listing_id", "latitude", "longitude").dropna()
    near = points.select("*", F.inline(cover_cells(F.col("latitude"), F.col("longitude"), radius_m, size))).join(counts, ["cell_lat", "cell_lon"])
    corners = [haversine_m("latitude", "longitude", (F.col("cell_lat") + i) * size, (F.col("cell_lon") + j) * size) for i in (0, 1) for j in (0, 1)]
    known = near.withColumn("inside", F.greatest(*corners) < radius_m * 0.9999)
    whole = known.filter("inside").select("listing_id", "n")
    edge = known.filter("NOT inside").drop("n").join(places, ["cell_lat", "cell_lon"])
    edge = edge.filter(haversine_m("latitude", "longitude", "lat", "lon") <= radius_m).select("listing_id", F.lit(1).cast("long").alias("n"))
    return whole.unionByName(edge).groupBy("listing_id").agg(F.sum("n").alias("places"))


DIVERSITY_BANDS = [(0, 0, "0"), (1, 2, "1-2"), (3, 5, "3-5"), (6, None, "6+")]


def _band(c: Column) -> Column:
    expr = None
    for lo, hi, label in DIVERSITY_BANDS:
        cond = (c >= lo) if hi is None else c.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def attraction_diversity(listings: DataFrame, catalog: DataFrame, radius_m: float = 500.0, ignore_kind: str = "interesting_places") -> DataFrame:
    """(listing_id, diversity): distinct place kinds within walking distance; no row for none."""
    kinds = places_with_point(catalog).select("xid", "lat", "lon", F.split("kinds", ",").alias("_kinds"))
    pairs = pairs_within(listings.select("listing_id", "latitude", "longitude"), kinds, radius_m)
    per = pairs.select("listing_id", F.explode("_kinds").alias("kind")).filter((F.col("kind") != ignore_kind) & (F.col("kind") != ""))
    return per.groupBy("listing_id").agg(F.count_distinct("kind").alias("diversity"))


def price_vs_attraction_diversity(listings: DataFrame, catalog: DataFrame, radius_m: float = 500.0, ignore_kind: str = "interesting_places") -> DataFrame:
    """Prices by the number of distinct place kinds within walking distance."""
    base = listings.select("listing_id", "latitude", "longitude", "price", "accommodates")
    div = attraction_diversity(base, catalog, radius_m, ignore_kind)
    j = base.join(div, "listing_id", "left").withColumn("diversity", F.coalesce("diversity", F.lit(0)))
    per_guest = F.when(F.col("accommodates") > 0, F.col("price") / F.col("accommodates"))
    return j.groupBy(_band(F.col("diversity")).alias("band")).agg(
        F.count(F.lit(1)).alias("listings"), F.avg("price").alias("mean_price"), F.avg(per_guest).alias("mean_price_per_guest")
    )


def walkable_well_rated(listings: DataFrame, catalog: DataFrame, radius_m: float = 800.0, min_score: float = 4.8, min_rate: int = 6) -> DataFrame:
    """Per district group: well-rated listings, and those near a top place."""
    good = listings.filter(
        (F.col("rating_score") >= F.lit(min_score).cast("float")) & (F.col("location_score") >= F.lit(min_score).cast("float"))
    ).select("listing_id", GROUP, "latitude", "longitude")
    top = places_with_point(catalog).filter(F.col("rate") >= min_rate).select("xid", "lat", "lon")
    near = pairs_within(good.select("listing_id", "latitude", "longitude"), top, radius_m).select("listing_id").distinct()
    flagged = good.join(near.withColumn("_q", F.lit(True)), "listing_id", "left")
    per = flagged.groupBy(GROUP).agg(
        F.count_if(F.coalesce("_q", F.lit(False))).alias("qualifying"), F.count(F.lit(1)).alias("well_rated")
    )
    return per.select(GROUP, "qualifying", "well_rated", (F.col("qualifying") / F.col("well_rated")).alias("share"))


# Persona -> place kinds counted for it; ties go to the earlier persona.
PERSONA_KINDS = [
    ("culture", ["museums", "cultural", "historic", "architecture", "theatres_and_entertainments"]),
    ("nightlife", ["nightlife"]),
    ("food", ["foods"]),
    ("nature", ["natural", "sport"]),
]
QUIET = "quiet"


def traveller_persona(listings: DataFrame, catalog: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Persona per listing from the kinds of places within radius_m."""
    base = listings.select("listing_id", "latitude", "longitude").dropDuplicates(["listing_id"])
    kinds = places_with_point(catalog).select("xid", "lat", "lon", F.split("kinds", ",").alias("_kinds"))
    pairs = pairs_within(base, kinds, radius_m)
    flags = {name: F.arrays_overlap("_kinds", F.array(*[F.lit(k) for k in ks])).cast("int") for name, ks in PERSONA_KINDS}
    counts = pairs.select("listing_id", "xid", *[v.alias(n) for n, v in flags.items()]).groupBy("listing_id").agg(
        *[F.sum(n).cast("int").alias(n) for n, _ in PERSONA_KINDS]
    )
    j = base.select("listing_id").join(counts, "listing_id", "left")
    j = j.withColumns({n: F.coalesce(F.col(n), F.lit(0)) for n, _ in PERSONA_KINDS})
    best = F.greatest(*[F.col(n) for n, _ in PERSONA_KINDS])
    persona = None
    for n, _ in PERSONA_KINDS:
        cond = F.col(n) == best
        persona = F.when(cond, F.lit(n)) if persona is None else persona.when(cond, F.lit(n))
    persona = F.when(best == 0, F.lit(QUIET)).otherwise(persona)
    return j.select("listing_id", persona.alias("persona"), *[n for n, _ in PERSONA_KINDS])


def duplicate_candidate_edges(listings: DataFrame, radius_m: float = 30.0) -> DataFrame:
    """Edges that connect listings of the same host, property type (trimmed,
    lower case) and capacity within radius_m of each other.

    The edges give the same connected groups as all such pairs would, but
    many units in one building do not make a pair each: the listings of a
    grid cell whose diagonal is at most radius_m are linked to its smallest
    id, and only distinct points of different cells are compared.
    """
    size = math.degrees(radius_m / math.sqrt(2) / (EARTH_RADIUS_KM * 1000.0)) * 0.999
    block = ["host_id", "accommodates", "_ptype"]
    cell = F.struct(_cell(F.col("latitude"), size).alias("cell_lat"), _cell(F.col("longitude"), size).alias("cell_lon"))
    base = listings.select("listing_id", "host_id", "accommodates", F.lower(F.trim("property_type")).alias("_ptype"), "latitude", "longitude")
    base = base.dropna().withColumn("_cell", cell)

    roots = base.groupBy(*block, "_cell").agg(F.min("listing_id").alias("dst"))
    inside = base.join(roots, [*block, "_cell"]).filter("listing_id <> dst").select(F.col("listing_id").alias("src"), "dst")

    points = base.groupBy(*block, "_cell", "latitude", "longitude").agg(F.min("listing_id").alias("src"))
    near = cover_cells(F.col("latitude"), F.col("longitude"), radius_m, size)
    further = points.withColumn("_near", F.explode(F.filter(near, lambda c: c > F.col("_cell")))).drop("_cell").withColumnRenamed("_near", "_cell")
    others = points.select(*block, "_cell", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.col("src").alias("dst"))
    across = further.join(others, [*block, "_cell"])
    across = across.filter(haversine_m(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")) <= radius_m)
    return inside.unionByName(across.select("src", "dst")).distinct()
