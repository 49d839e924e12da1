"""Analyses of the listing snapshots: validation, profiles, rankings, history.

Inputs are the raw text rows of ``snapshot_listings`` (one row per listing
per scrape file, with repeated deliveries) or the clean listings derived from
them. Scrape order is the order of ``snapshot_file`` names, whose date prefix
sorts as the date does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.dates import file_date
from staylake.functions.taxonomy import accommodation_type, property_category, property_subtype
from staylake.functions.text import percent_fraction, read_int_truncated, read_long
from staylake.operators.cleaning import (
    DECIMAL_RE,
    LAT_RANGE,
    LON_RANGE,
    NAN_RE,
    SCORE_RANGE,
    clean_distinct_listings,
    distinct_listing_rows,
    trimmed_text_sql,
)
from staylake.operators.stats import global_top_k, lower_quantiles, null_safe_join, top_k

GROUP = "neighbourhood_group_cleansed"
RAW_SCORE_COLUMNS = [
    "review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness", "review_scores_checkin",
    "review_scores_communication", "review_scores_location", "review_scores_value",
]


def one_value(df: DataFrame, expr: Column):
    """A single aggregate value, fetched as a literal (one row, bounded)."""
    return df.agg(expr.alias("v")).first()["v"]


def latest_file(df: DataFrame, column: str = "snapshot_file") -> DataFrame:
    """Rows of the newest scrape file; the name becomes a literal filter, so
    it reaches the Parquet scan as a pushed-down predicate."""
    newest = one_value(df, F.max(column))
    return df.filter(F.col(column) == F.lit(newest))


def finite_price() -> Column:
    return F.col("price").isNotNull() & ~F.isnan("price")


# --- profiling of the raw text ----------------------------------------------

def classify_property_types(raw: DataFrame) -> DataFrame:
    """Distinct property_type text (as stored) with row count and labels."""
    return raw.groupBy("property_type").agg(F.count(F.lit(1)).alias("rows")).select(
        "property_type", "rows",
        property_category().alias("property_category"),
        accommodation_type().alias("accommodation_type"),
        property_subtype().alias("property_subtype"),
    )


VALIDATION_RULES = [
    "price_missing", "price_unreadable", "price_at_most_10", "coords_missing", "coords_outside_box",
    "district_group_missing", "score_out_of_range", "max_below_min_nights", "property_type_missing", "repeated_row",
]


def validate_listings(raw: DataFrame) -> DataFrame:
    """Violations per (snapshot_file, rule), every rule listed even at 0.

    The rule checks are written as SQL text over trimmed values (one
    projection), rows are summed per (file, id) so repeated rows are counted
    in the same pass, a second, small aggregation totals per file, and the
    rule columns are unpivoted.
    """
    def num(t: str) -> str:
        return f"CASE WHEN {t} RLIKE '{DECIMAL_RE}' OR {t} RLIKE '{NAN_RE}' THEN try_cast({t} AS DOUBLE) END"

    texts = ["price", "latitude", "longitude", "minimum_nights", "maximum_nights", *RAW_SCORE_COLUMNS]
    staged = raw.selectExpr(
        "snapshot_file", "id", *[f"{trimmed_text_sql(c)} AS `_t_{c}`" for c in texts],
        f"{trimmed_text_sql(GROUP)} AS _group", f"{trimmed_text_sql('property_type')} AS _ptype",
    )
    lo, hi = SCORE_RANGE
    scores_bad = " OR ".join(
        f"coalesce(isnan({num(f'`_t_{c}`')}) OR NOT ({num(f'`_t_{c}`')} BETWEEN {lo} AND {hi}), false)" for c in RAW_SCORE_COLUMNS
    )
    lat, lon, price = num("`_t_latitude`"), num("`_t_longitude`"), num("`_t_price`")
    flags = {
        "price_missing": "`_t_price` IS NULL",
        "price_unreadable": f"`_t_price` IS NOT NULL AND NOT coalesce(`_t_price` RLIKE '{DECIMAL_RE}' OR `_t_price` RLIKE '{NAN_RE}', false)",
        "price_at_most_10": f"coalesce({price} <= 10, false)",
        "coords_missing": "`_t_latitude` IS NULL OR `_t_longitude` IS NULL",
        "coords_outside_box": f"coalesce({lat} IS NOT NULL AND {lon} IS NOT NULL AND NOT ({lat} BETWEEN {LAT_RANGE[0]} AND {LAT_RANGE[1]} "
        f"AND {lon} BETWEEN {LON_RANGE[0]} AND {LON_RANGE[1]}), false)",
        "district_group_missing": "_group IS NULL",
        "score_out_of_range": scores_bad,
        "max_below_min_nights": f"coalesce({num('`_t_maximum_nights`')} < {num('`_t_minimum_nights`')}, false)",
        "property_type_missing": "_ptype IS NULL",
    }
    flagged = staged.selectExpr("snapshot_file", "id", *[f"({cond}) AS {name}" for name, cond in flags.items()])
    per_id = flagged.groupBy("snapshot_file", "id").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(name).alias(name) for name in flags]
    )
    per_file = per_id.groupBy("snapshot_file").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.col("_n") - 1).alias("repeated_row"),
        *[F.sum(name).alias(name) for name in flags],
    )
    long = per_file.unpivot(["snapshot_file", "rows"], VALIDATION_RULES, "rule", "violations")
    return long.select("snapshot_file", "rule", F.col("violations").cast("bigint"), F.col("rows").cast("bigint"))


def district_reference_check(raw: DataFrame, districts: DataFrame) -> DataFrame:
    """Listing (neighbourhood, group) combinations that disagree with the list."""
    combos = raw.groupBy("snapshot_file", "neighbourhood_cleansed", GROUP).agg(F.count(F.lit(1)).alias("rows"))
    ref = districts.select(F.col("neighbourhood").alias("_nb"), F.col("neighbourhood_group").alias("_ref_group"))
    joined = combos.join(ref, combos["neighbourhood_cleansed"] == ref["_nb"], "left")
    problem = (
        F.when(F.col("_nb").isNull(), F.lit("unknown_neighbourhood"))
        .when(F.col(GROUP).isNull() & F.col("_ref_group").isNotNull(), F.lit("group_missing"))
        .when(~F.col(GROUP).eqNullSafe(F.col("_ref_group")), F.lit("group_mismatch"))
    )
    return joined.select("snapshot_file", "neighbourhood_cleansed", GROUP, problem.alias("problem"), "rows").filter(F.col("problem").isNotNull())


# --- summaries over clean listings ------------------------------------------

def host_portfolio_summary(clean: DataFrame) -> DataFrame:
    """Per (snapshot_file, host): listings, districts, entire share, mean
    price and share of the file's distinct listings."""
    # District groups per host are few, so they are gathered as a set; that
    # leaves one distinct aggregate, which Spark plans without expanding rows.
    per_host = clean.groupBy("snapshot_file", "host_id").agg(
        F.count_distinct("listing_id").alias("listings"),
        F.size(F.collect_set(GROUP)).cast("bigint").alias("districts"),
        (F.count_if(F.col("property_category") == "Entire Property") / F.count(F.lit(1))).alias("entire_share"),
        F.avg(F.when(finite_price(), F.col("price"))).alias("mean_price"),
    )
    # Within one scrape file a listing has one row (repeats were removed) and
    # so one host, so the file's distinct listings are the sum over its hosts;
    # deriving the totals from per_host lets both branches share one shuffle.
    totals = per_host.groupBy("snapshot_file").agg(F.sum("listings").alias("_all"))
    return per_host.join(totals, "snapshot_file").select(
        "snapshot_file", "host_id", "listings", "districts", "entire_share", "mean_price",
        (F.col("listings") / F.col("_all")).alias("market_share"),
    )


def district_price_summary(clean: DataFrame) -> DataFrame:
    price = F.when(finite_price(), F.col("price"))
    return clean.groupBy("snapshot_file", GROUP, "property_category").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(price).alias("mean_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.avg("rating_score").alias("mean_rating"),
    )


def listing_density_grid(clean: DataFrame, cell: float = 0.01) -> DataFrame:
    return clean.groupBy(
        "snapshot_file",
        F.floor(F.col("latitude") / cell).cast("int").alias("cell_lat"),
        F.floor(F.col("longitude") / cell).cast("int").alias("cell_lon"),
    ).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("host_id").alias("hosts"),
        F.avg(F.when(finite_price(), F.col("price"))).alias("mean_price"),
    )


def approx_price_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 90th percentile per (file, group) from a bounded sketch;
    the rank error is at most n / accuracy."""
    prices = clean.filter(finite_price())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = prices.groupBy("snapshot_file", GROUP).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "snapshot_file", GROUP, "n",
        *[F.col("q")[i].cast("float").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
    )


MIN_NIGHT_BANDS = [(1, 1, "1"), (2, 3, "2-3"), (4, 7, "4-7"), (8, 30, "8-30"), (31, None, "31+")]


def min_night_band(c: str = "minimum_nights") -> Column:
    expr = None
    for lo, hi, label in MIN_NIGHT_BANDS:
        cond = (F.col(c) >= lo) if hi is None else F.col(c).between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit("unknown"))


def short_stay_suitability(clean_latest: DataFrame, stay: int = 3, long_stay: int = 28) -> DataFrame:
    banded = clean_latest.withColumn("band", min_night_band())
    shares = banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg(F.coalesce((F.col("minimum_nights") <= stay) & (F.col("maximum_nights") >= stay), F.lit(False)).cast("double")).alias("admits_3_nights"),
        F.avg(F.coalesce(F.col("minimum_nights") >= long_stay, F.lit(False)).cast("double")).alias("long_stay_only"),
    )
    median = lower_quantiles(banded, ["band"], "price", {"median_price": 0.5}).select("band", "median_price")
    return shares.join(median, "band", "left").select("band", "listings", "admits_3_nights", "long_stay_only", F.col("median_price").cast("float"))


def price_anomalies(clean: DataFrame, min_group: int = 8) -> DataFrame:
    """Listings outside the 1.5 x IQR fences of their peer group."""
    peer = ["snapshot_file", GROUP, "property_category", "accommodates"]
    priced = clean.filter(finite_price())
    qs = lower_quantiles(priced, peer, "price", {"q1": 0.25, "q3": 0.75}).filter(F.col("_rows") >= min_group)
    joined = null_safe_join(priced, qs, peer)
    iqr = F.col("q3") - F.col("q1")
    direction = F.when(F.col("price") < F.col("q1") - 1.5 * iqr, "low").when(F.col("price") > F.col("q3") + 1.5 * iqr, "high")
    return joined.select("snapshot_file", "listing_id", "price", F.col("q1").cast("float"), F.col("q3").cast("float"), direction.alias("direction")).filter(
        F.col("direction").isNotNull()
    )


def listing_value_score(clean_latest_with_avail: DataFrame, k: int = 10) -> DataFrame:
    """Top k listings per district group by the mean of three min-max scaled
    measures: cheapness, availability_365 and rating."""
    base = clean_latest_with_avail.filter(finite_price() & F.col("rating_score").isNotNull() & F.col(GROUP).isNotNull())
    base = base.withColumn("availability_365", read_int_truncated("availability_365"))
    # One aggregate row (bounded size) fixes the scaling bounds as literals.
    bounds = base.agg(
        *[f(c).alias(f"{n}_{c}") for c in ("price", "availability_365", "rating_score") for n, f in (("min", F.min), ("max", F.max))]
    ).first()

    def scaled(c: str) -> Column:
        lo, hi = bounds[f"min_{c}"], bounds[f"max_{c}"]
        if lo is None or hi is None or hi == lo:
            return F.lit(0.0)
        return (F.col(c) - F.lit(lo)) / F.lit(float(hi - lo))

    score = ((1 - scaled("price")) + F.coalesce(scaled("availability_365"), F.lit(0.0)) + scaled("rating_score")) / 3
    scored = base.withColumn("score", score.cast("double"))
    ranked = top_k(scored, [GROUP], [F.col("score").desc(), F.col("listing_id").asc()], k)
    return ranked.select(GROUP, "rank", "listing_id", "price", "availability_365", "rating_score", "score")


def reliable_hosts(raw_latest: DataFrame, k: int = 100) -> DataFrame:
    """Top k hosts by the mean of superhost flag, response and acceptance rate."""
    one = raw_latest.dropDuplicates(["id"])
    per_host = one.groupBy(read_long("host_id").alias("host_id")).agg(
        F.count_distinct("id").alias("listings"),
        F.coalesce(F.max(F.col("host_is_superhost") == "t"), F.lit(False)).alias("superhost"),
        F.avg(percent_fraction("host_response_rate")).alias("response_rate"),
        F.avg(percent_fraction("host_acceptance_rate")).alias("acceptance_rate"),
    )
    parts = [F.col("superhost").cast("double"), F.col("response_rate"), F.col("acceptance_rate")]
    total = sum((F.coalesce(p, F.lit(0.0)) for p in parts), F.lit(0.0))
    count = sum((p.isNotNull().cast("int") for p in parts), F.lit(0))
    scored = per_host.withColumn("reliability", total / count)
    order = [F.col("reliability").desc_nulls_last(), F.col("listings").desc(), F.col("host_id").asc()]
    top = global_top_k(scored, order, k)
    return top.select("rank", "host_id", "listings", "superhost", "response_rate", "acceptance_rate", "reliability")


def host_behaviour_changes(raw: DataFrame) -> DataFrame:
    """Superhost status and answering rates of each host in each scrape, beside those of its previous one.

    The previous scrape is the latest earlier one that holds the host. Copies
    of a listing row count once, and rates that are not a percentage are left
    out of the means. Rows whose host id is no whole number are left out.
    """
    columns = ("id", "snapshot_file", "host_is_superhost", "host_response_rate", "host_acceptance_rate")
    rows = raw.select(read_long("host_id").alias("host_id"), *columns).filter("host_id IS NOT NULL").dropDuplicates(["id", "snapshot_file"])
    hosts = rows.groupBy("host_id", "snapshot_file").agg(
        F.coalesce(F.max(F.col("host_is_superhost") == "t"), F.lit(False)).alias("superhost"),
        F.avg(percent_fraction("host_response_rate")).alias("response_rate"),
        F.avg(percent_fraction("host_acceptance_rate")).alias("acceptance_rate"),
    )
    figures = ("superhost", "response_rate", "acceptance_rate")
    scrapes = Window.partitionBy("host_id").orderBy("snapshot_file")
    before = hosts.withColumn("before", F.lag(F.struct("snapshot_file", *figures)).over(scrapes))
    was = F.col("before.superhost")
    change = F.when(F.col("superhost") & ~was, "gained").when(~F.col("superhost") & was, "lost").when(was.isNotNull(), "none")
    return before.select(
        "snapshot_file", "host_id", *figures,
        F.col("before.snapshot_file").alias("previous_file"),
        *[F.col(f"before.{c}").alias(f"previous_{c}") for c in figures],
        change.alias("superhost_change"),
    )


def amenities_of_top_rated(clean_latest: DataFrame, top_rating: float = 4.9) -> DataFrame:
    """Support of each amenity among all and top-rated listings, and its lift."""
    listings = clean_latest.withColumn("_top", F.coalesce(F.col("rating_score") >= F.lit(top_rating).cast("float"), F.lit(False)))
    totals = listings.agg(F.count(F.lit(1)).alias("all_n"), F.count_if("_top").alias("top_n")).first()
    all_n, top_n = F.lit(totals["all_n"]), F.lit(totals["top_n"])
    items = F.array_distinct(F.transform(F.from_json("amenities", "array<string>"), lambda x: F.trim(x)))
    exploded = listings.select("_top", F.explode(items).alias("amenity")).filter(F.col("amenity").isNotNull())
    per = exploded.groupBy("amenity").agg(F.count(F.lit(1)).alias("listings_with"), F.count_if("_top").alias("top_with"))
    support_all = F.col("listings_with") / all_n
    support_top = F.col("top_with") / top_n
    return per.select(
        "amenity", "listings_with", "top_with",
        support_all.alias("support_all"), support_top.alias("support_top"), (support_top / support_all).alias("lift"),
    )


def property_type_preferences(raw_latest: DataFrame) -> DataFrame:
    """Rollup of listings and review volume over (room_type, category)."""
    one = distinct_listing_rows(raw_latest).select(
        "room_type", property_category().alias("property_category"),
        F.coalesce(read_int_truncated("number_of_reviews"), F.lit(0)).alias("_reviews"),
    )
    grand = F.lit(one_value(one, F.sum("_reviews")))
    roll = one.rollup("room_type", "property_category").agg(
        F.count(F.lit(1)).alias("listings"), F.sum("_reviews").cast("bigint").alias("reviews")
    )
    return roll.select("room_type", "property_category", "listings", "reviews", (F.col("reviews") / grand).alias("review_share"))


def snapshot_market_trends(clean_with_avail: DataFrame) -> DataFrame:
    """Per (scrape date, group): listings, hosts, mean price and availability,
    and the share of listings whose host has 2+ listings in that scrape."""
    df = clean_with_avail.withColumn("availability_365", read_int_truncated("availability_365"))
    host_n = df.groupBy("snapshot_file", "host_id").agg(F.count_distinct("listing_id").alias("_host_listings"))
    joined = df.join(host_n, ["snapshot_file", "host_id"], "left")
    return joined.groupBy(file_date().alias("snapshot_date"), GROUP).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("host_id").alias("hosts"),
        F.avg(F.when(finite_price(), F.col("price"))).alias("mean_price"),
        F.avg("availability_365").alias("mean_availability_365"),
        F.avg((F.coalesce(F.col("_host_listings"), F.lit(0)) >= 2).cast("double")).alias("multi_listing_share"),
    )


# --- listing lifecycle -------------------------------------------------------

def scrape_sequence(pairs: DataFrame) -> DataFrame:
    """Distinct scrape files numbered 1.. in date order (a tiny table)."""
    files = pairs.select("snapshot_file").distinct()
    return files.withColumn("_seq", F.row_number().over(Window.orderBy("snapshot_file")))


def presence_changes(pairs: DataFrame, key: str) -> DataFrame:
    """Per scrape file, compared with the previous one: keys present, new
    (never seen before), returned (seen before, not in the previous scrape),
    kept (in both) and removed (in the previous scrape, not in this one).

    ``pairs`` holds distinct (key, snapshot_file). Each key's scrapes are
    numbered with ``lag``/``lead`` in a window partitioned by the key.
    """
    seq = scrape_sequence(pairs)
    numbered = pairs.join(seq, "snapshot_file")
    w = Window.partitionBy(key).orderBy("_seq")
    marked = numbered.withColumns({"_prev": F.lag("_seq").over(w), "_next": F.lead("_seq").over(w)})
    per = marked.groupBy("_seq").agg(
        F.count(F.lit(1)).alias("present"),
        F.count_if(F.col("_prev").isNull()).alias("new"),
        F.count_if(F.col("_prev") < F.col("_seq") - 1).alias("returned"),
        F.count_if(F.col("_prev") == F.col("_seq") - 1).alias("kept"),
    )
    gone = marked.filter(F.col("_next").isNull() | (F.col("_next") > F.col("_seq") + 1)).groupBy((F.col("_seq") + 1).alias("_seq")).agg(
        F.count(F.lit(1)).alias("removed")
    )
    out = seq.join(per, "_seq", "left").join(gone, "_seq", "left")
    first = F.col("_seq") == 1
    return out.select(
        "snapshot_file",
        F.coalesce("present", F.lit(0)).alias("present"),
        F.coalesce("new", F.lit(0)).alias("new"),
        F.when(first, 0).otherwise(F.coalesce("returned", F.lit(0))).cast("bigint").alias("returned"),
        F.when(first, 0).otherwise(F.coalesce("kept", F.lit(0))).cast("bigint").alias("kept"),
        F.when(first, 0).otherwise(F.coalesce("removed", F.lit(0))).cast("bigint").alias("removed"),
    )


def new_and_removed_listings(raw: DataFrame) -> DataFrame:
    """Per scrape: listings, and how many are new, returned, kept or removed
    compared with the previous scrape."""
    changes = presence_changes(raw.select("id", "snapshot_file").distinct(), "id")
    return changes.select("snapshot_file", F.col("present").alias("listings"), "new", "returned", "kept", "removed")


def host_churn_by_scrape(raw: DataFrame) -> DataFrame:
    """Per scrape: hosts with listings, and how many hosts are new, returned,
    kept or gone compared with the previous scrape."""
    pairs = raw.select(read_long("host_id").alias("host_id"), "snapshot_file").filter(F.col("host_id").isNotNull()).distinct()
    changes = presence_changes(pairs, "host_id")
    return changes.select("snapshot_file", F.col("present").alias("hosts"), "new", "returned", "kept", F.col("removed").alias("gone"))


def one_row_per_scrape(clean: DataFrame) -> DataFrame:
    """Clean listings reduced to one row per (listing_id, scrape date)."""
    return clean.withColumn("snapshot_date", file_date()).dropDuplicates(["listing_id", "snapshot_date"])


def listing_changes_between_snapshots(clean_with_avail: DataFrame) -> DataFrame:
    df = one_row_per_scrape(clean_with_avail).withColumn("availability_365", read_int_truncated("availability_365"))
    w = Window.partitionBy("listing_id").orderBy("snapshot_date")
    return df.select(
        "listing_id", "snapshot_date",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        "price",
        (F.col("price") - F.lag("price").over(w)).cast("float").alias("price_change"),
        (F.col("availability_365") - F.lag("availability_365").over(w)).cast("int").alias("availability_change"),
        (F.col("number_of_reviews") - F.lag("number_of_reviews").over(w)).cast("int").alias("new_reviews"),
    )


TRACKED = ["host_id", "price", "property_type", GROUP]


def listing_history_scd2(clean: DataFrame, tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Versions of each listing: maximal runs of scrapes with equal tracked
    values (NULL equals NULL), valid until the listing's next scrape after
    the run."""
    df = one_row_per_scrape(clean).select("listing_id", "snapshot_date", *tracked)
    w = Window.partitionBy("listing_id").orderBy("snapshot_date")
    vals = F.struct(*tracked)
    prev = F.lag(vals).over(w)
    df = df.withColumns({"_chg": F.when(prev.isNull() | ~vals.eqNullSafe(prev), 1).otherwise(0), "_next": F.lead("snapshot_date").over(w)})
    df = df.withColumn("_run", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = df.groupBy("listing_id", "_run").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max_by("_next", "snapshot_date").alias("valid_to"),
        F.min_by(vals, "snapshot_date").alias("v"),
    )
    return runs.select(
        "listing_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("current"),
        *[F.col(f"v.{c}").alias(c) for c in tracked],
    )


def merge_scd2(history: DataFrame, scrape: DataFrame, tracked: Sequence[str] = TRACKED) -> DataFrame:
    """Merge one newer scrape (listing_id, snapshot_date, tracked...) into a
    history: an open version whose values changed is closed at the scrape
    date and a new one opens; new listings open a version; unchanged or
    absent listings keep their open version."""
    s = scrape.select("listing_id", F.col("snapshot_date").alias("_d"), F.struct(*tracked).alias("_sv"))
    open_v = history.filter("current")
    closed = history.filter(~F.col("current"))
    j = open_v.join(s, "listing_id", "full")
    same = F.struct(*[F.col(c) for c in tracked]).eqNullSafe(F.col("_sv"))
    keep = j.filter(F.col("_d").isNull() | (F.col("valid_from").isNotNull() & same)).select(*history.columns)
    changed = j.filter(F.col("_d").isNotNull() & F.col("valid_from").isNotNull() & ~same)
    closing = changed.select("listing_id", "valid_from", F.col("_d").alias("valid_to"), F.lit(False).alias("current"), *tracked)
    opening = j.filter(F.col("_d").isNotNull() & (F.col("valid_from").isNull() | ~same)).select(
        "listing_id", F.col("_d").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("current"),
        *[F.col(f"_sv.{c}").alias(c) for c in tracked],
    )
    return closed.unionByName(keep).unionByName(closing).unionByName(opening)


CURRENT_COLUMNS = ["host_id", "price", "property_category", GROUP]


def upsert_current_listings(clean: DataFrame) -> DataFrame:
    """Current state per listing: values from its latest scrape, first and
    last scrape dates, active when in the newest scrape overall."""
    df = clean.withColumn("_d", file_date())
    newest = F.lit(one_value(df, F.max("_d")))
    cur = df.groupBy("listing_id").agg(
        F.max_by(F.struct(*CURRENT_COLUMNS), "_d").alias("v"),
        F.min("_d").alias("first_seen"),
        F.max("_d").alias("last_seen"),
    )
    return cur.select(
        "listing_id", *[F.col(f"v.{c}").alias(c) for c in CURRENT_COLUMNS], "first_seen", "last_seen",
        (F.col("last_seen") == newest).alias("active"),
    )


def merge_current(current: DataFrame, scrape: DataFrame, newest_date: Column | None = None) -> DataFrame:
    """Upsert one scrape's clean rows into the current-state table.

    Idempotent: re-merging a scrape already merged leaves the table as it
    was, because values are taken from the latest scrape date seen and the
    first/last dates are a min/max.
    """
    s = scrape.withColumn("_d", file_date()).groupBy("listing_id").agg(
        F.max_by(F.struct(*CURRENT_COLUMNS), "_d").alias("v"), F.min("_d").alias("first_seen"), F.max("_d").alias("last_seen")
    ).select("listing_id", *[F.col(f"v.{c}").alias(c) for c in CURRENT_COLUMNS], "first_seen", "last_seen")
    both = current.drop("active").unionByName(s)
    merged = both.groupBy("listing_id").agg(
        F.max_by(F.struct(*CURRENT_COLUMNS), "last_seen").alias("v"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
    newest = newest_date if newest_date is not None else F.lit(one_value(merged, F.max("last_seen")))
    return merged.select(
        "listing_id", *[F.col(f"v.{c}").alias(c) for c in CURRENT_COLUMNS], "first_seen", "last_seen",
        (F.col("last_seen") == newest).alias("active"),
    )


def clean_with_raw(raw: DataFrame, extra: Sequence[str] = ("availability_365",)) -> DataFrame:
    return clean_distinct_listings(raw, extra=extra)
