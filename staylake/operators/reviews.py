"""Guest reviews: merging deliveries, lateness, demand facts and joins.

The review table is the largest and most skewed input (one listing holds
about a tenth of the rows). Aggregations here key on the review id, or
pre-aggregate per (listing, day/month) before any join keyed by listing, so
the hot listing is reduced to a handful of rows before it meets a shuffle
join; the remaining joins are left to adaptive execution, which splits skewed
partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.dates import SCRAPE_DATES, file_date
from staylake.functions.text import BLANKS, blank_as_null, read_long
from staylake.sources.tables import ensure_checkpoint_dir
from staylake.operators.stats import null_safe_join

REVIEW_COLUMNS = ["listing_id", "date", "reviewer_id", "reviewer_name", "comments"]
CANCELLATION_PREFIX = "The host canceled"
GROUP = "neighbourhood_group_cleansed"


def first_copy_order(columns: Sequence[str] = REVIEW_COLUMNS) -> Column:
    """Order of a review's copies: earliest file first, then the copy with
    the fewest NULL fields, so the kept copy does not depend on row order."""
    nulls = sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))
    return F.struct(F.col("snapshot_file"), nulls.alias("_nulls"))


def dedupe_reviews(reviews: DataFrame, columns: Sequence[str] = REVIEW_COLUMNS) -> DataFrame:
    """One row per review id with its first delivery file and delivery count.

    Only ``columns`` are read and shuffled: name just the needed ones where
    the long comments are not among them.

    The set of delivering files per id is bounded by the number of scrapes,
    so it is collected per id instead of a distinct count, which would make
    Spark expand (copy) every review row before the shuffle.
    """
    agg = reviews.groupBy("id").agg(
        F.min_by(F.struct(*columns), first_copy_order(columns)).alias("r"),
        F.min("snapshot_file").alias("first_file"),
        F.size(F.collect_set("snapshot_file")).cast("int").alias("deliveries"),
    )
    return agg.select("id", *[F.col(f"r.{c}").alias(c) for c in columns], "first_file", "deliveries")


def merge_review_delivery(table: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert one delivery into the deduplicated review table by id.

    ``table`` carries a helper column ``files`` (array of delivering file
    names) so re-delivery counts stay exact and re-applying a delivery
    changes nothing.
    """
    d = delivery.groupBy("id").agg(
        F.min_by(F.struct(*REVIEW_COLUMNS), first_copy_order()).alias("r"),
        F.collect_set("snapshot_file").alias("files"),
    ).select("id", *[F.col(f"r.{c}").alias(c) for c in REVIEW_COLUMNS], "files")
    both = table.select("id", *REVIEW_COLUMNS, "files").unionByName(d)
    # A row's copy came from the earliest file in its set; keep the copy that
    # the full rebuild keeps (earliest file, then fewest NULL fields).
    nulls = sum((F.col(c).isNull().cast("int") for c in REVIEW_COLUMNS), F.lit(0))
    both = both.withColumn("_k", F.struct(F.array_min("files").alias("f"), nulls.alias("n")))
    merged = both.groupBy("id").agg(
        F.min_by(F.struct(*REVIEW_COLUMNS), "_k").alias("r"),
        F.array_distinct(F.flatten(F.collect_list("files"))).alias("files"),
    )
    return merged.select(
        "id", *[F.col(f"r.{c}").alias(c) for c in REVIEW_COLUMNS], "files",
        F.array_min("files").alias("first_file"), F.size("files").cast("int").alias("deliveries"),
    )


def expected_scrape_date(date: Column, scrape_dates: Sequence[str] = SCRAPE_DATES) -> Column:
    """First scrape date on or after a review date (NULL after the last)."""
    expr = None
    for d in scrape_dates:
        lit = F.lit(d).cast("date")
        expr = F.when(date <= lit, lit) if expr is None else expr.when(date <= lit, lit)
    return expr


def late_review_arrivals(deduped: DataFrame, scrape_dates: Sequence[str] = SCRAPE_DATES) -> DataFrame:
    """Reviews first delivered after the file their date falls into."""
    exp = expected_scrape_date(F.col("date"), scrape_dates)
    suffix = F.regexp_extract(F.col("first_file"), r"^[^_]*(_.*)$", 1)
    df = deduped.withColumns({"_exp": exp, "_got": file_date("first_file")})
    late = df.filter(F.col("_exp").isNotNull() & (F.col("_got") > F.col("_exp")))
    return late.select(
        "id", "listing_id", "date", "first_file",
        F.concat(F.date_format("_exp", "yyyy-MM-dd"), suffix).alias("expected_file"),
        F.datediff("_got", "_exp").cast("int").alias("days_late"),
    )


def review_counts_monthly(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("listing_id", F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.count_distinct("id").alias("reviews"), F.count_distinct("reviewer_id").alias("reviewers")
    )


def hot_listing_review_profile(reviews: DataFrame) -> DataFrame:
    per = reviews.groupBy("snapshot_file", "listing_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_reviews")
    )
    totals = reviews.groupBy("snapshot_file").agg(F.count(F.lit(1)).alias("_file_rows"))
    return per.join(totals, "snapshot_file").select(
        "snapshot_file", "listing_id", "rows", "distinct_reviews", (F.col("rows") / F.col("_file_rows")).alias("file_share")
    )


def listing_scrapes(raw_listings: DataFrame) -> DataFrame:
    """Distinct (listing_id, snapshot_file, scrape date) with a readable id."""
    return (
        raw_listings.select(read_long("id").alias("listing_id"), "snapshot_file", "id")
        .filter(F.col("listing_id").isNotNull() & F.trim("id").rlike(r"^[0-9]+$"))
        .select("listing_id", "snapshot_file", file_date().alias("scrape_date"))
        .distinct()
    )


def review_count_reconciliation(raw_listings: DataFrame, deduped: DataFrame) -> DataFrame:
    """Reported review count per listing scrape against reviews delivered so far."""
    rows = raw_listings.select(
        read_long("id").alias("listing_id"), "id", "snapshot_file",
        F.trim("number_of_reviews").try_cast("int").alias("reported"),
    ).filter(F.col("listing_id").isNotNull() & F.trim("id").rlike(r"^[0-9]+$") & F.col("reported").isNotNull())
    rows = rows.dropDuplicates(["id", "snapshot_file"]).withColumn("scrape_date", file_date())
    per_day = deduped.groupBy("listing_id", file_date("first_file").alias("_fd")).agg(F.count(F.lit(1)).alias("_n"))
    j = rows.join(per_day, "listing_id", "left")
    j = j.withColumn("_n", F.when(F.col("_fd") <= F.col("scrape_date"), F.col("_n")).otherwise(0))
    out = j.groupBy("listing_id", "id", "snapshot_file", "reported").agg(F.sum("_n").alias("delivered"))
    return out.select(
        "listing_id", "snapshot_file", "reported", F.col("delivered").cast("bigint"),
        (F.col("reported") - F.col("delivered")).cast("bigint").alias("gap"),
    )


def inactive_listings(raw_listings: DataFrame, reviews: DataFrame, days: int = 365) -> DataFrame:
    """Listing scrapes with no review in the ``days`` days up to the scrape."""
    scrapes = listing_scrapes(raw_listings)
    review_days = reviews.select("listing_id", "date").distinct()
    j = scrapes.join(review_days, "listing_id", "left").withColumn(
        "date", F.when(F.col("date") <= F.col("scrape_date"), F.col("date"))
    )
    last = j.groupBy("listing_id", "snapshot_file", "scrape_date").agg(F.max("date").alias("last_review_date"))
    cutoff = F.date_sub(F.col("scrape_date"), days - 1)
    return last.filter(F.col("last_review_date").isNull() | (F.col("last_review_date") < cutoff)).select(
        "listing_id", "snapshot_file", "last_review_date"
    )


def latest_listing_group(raw_listings: DataFrame) -> DataFrame:
    """District group of each listing from its latest scrape row (blank NULL)."""
    return raw_listings.groupBy(read_long("id").alias("listing_id")).agg(
        F.max_by(blank_as_null(GROUP), "snapshot_file").alias(GROUP)
    ).filter(F.col("listing_id").isNotNull())


def genuine_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews that are not automated cancellation notices."""
    c = F.coalesce(F.col("comments"), F.lit(""))
    return reviews.filter(~c.startswith(CANCELLATION_PREFIX))


def seasonal_demand_index(reviews: DataFrame, raw_listings: DataFrame, start: str = "2024-01", end: str = "2025-06") -> DataFrame:
    """Monthly distinct reviews per district group relative to the group's
    mean month over the span (months without reviews count as zero)."""
    months = F.date_format("date", "yyyy-MM")
    first, last = F.lit(f"{start}-01").cast("date"), F.last_day(F.lit(f"{end}-01").cast("date"))
    per_listing = (
        genuine_reviews(reviews)
        .filter(F.col("date").between(first, last))
        .groupBy("listing_id", months.alias("month"))
        .agg(F.count_distinct("id").alias("_n"))
    )
    groups = latest_listing_group(raw_listings)
    joined = per_listing.join(groups, "listing_id", "left")
    per_group = joined.groupBy(GROUP, "month").agg(F.sum("_n").cast("bigint").alias("reviews"))
    y0, m0 = int(start[:4]), int(start[5:])
    y1, m1 = int(end[:4]), int(end[5:])
    n_months = (y1 - y0) * 12 + (m1 - m0) + 1
    totals = per_group.groupBy(GROUP).agg((F.sum("reviews") / n_months).alias("_mean"))
    return null_safe_join(per_group, totals, [GROUP]).select(GROUP, "month", "reviews", (F.col("reviews") / F.col("_mean")).alias("index"))


def daily_genuine_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct non-cancellation reviews per review date."""
    return genuine_reviews(reviews).groupBy("date").agg(F.count_distinct("id").alias("reviews"))


def weather_demand_correlation(days: DataFrame, reviews: DataFrame, span: tuple[str, str] = ("2024-01-01", "2025-06-30")) -> DataFrame:
    """Pearson correlation of daily weather measures with daily new reviews.

    ``days``: one row per date with mean_temp, precipitation, rainy_hours.
    """
    d = days.filter(F.col("mean_temp").isNotNull() & F.col("date").between(F.lit(span[0]).cast("date"), F.lit(span[1]).cast("date")))
    per_day = daily_genuine_reviews(reviews)
    j = d.join(per_day, "date", "left").withColumn("reviews", F.coalesce("reviews", F.lit(0)).cast("double"))
    measures = ["mean_temp", "precipitation", "rainy_hours"]
    agg = j.agg(
        *[F.corr(F.col(m).cast("double"), "reviews").alias(f"p_{m}") for m in measures],
        *[F.count(F.col(m)).alias(f"n_{m}") for m in measures],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"p_{m}").alias("pearson"), F.col(f"n_{m}").alias("days")) for m in measures])
    )
    return agg.select(stacked.alias("s")).select("s.measure", "s.pearson", F.col("s.days").cast("bigint").alias("days"))


def reviews_join_listings(deduped: DataFrame, clean: DataFrame) -> DataFrame:
    """Each review with the listing as scraped nearest after it (else the
    latest scrape before it); reviews of unknown listings keep NULLs.

    The scrapes of a listing travel as one array (a few entries), so a review
    meets one row and nothing is grouped after the join: adaptive execution
    is then free to split the partition of a listing with very many reviews.
    """
    values = ["snapshot_file", "price", "property_category", GROUP]
    scrape = F.struct(file_date().alias("day"), *values)
    scrapes = clean.dropDuplicates(["listing_id", "snapshot_file"]).groupBy("listing_id").agg(F.collect_list(scrape).alias("_scrapes"))
    joined = deduped.select("id", "listing_id", "date").join(scrapes, "listing_id", "left")
    # Scrapes on or after the review come first, then the smaller distance.
    ranked = F.transform(
        F.filter("_scrapes", lambda s: s["day"].isNotNull()),
        lambda s: F.struct(
            (F.coalesce(s["day"] < F.col("date"), F.lit(True))).alias("before"),
            F.abs(F.datediff(s["day"], F.col("date"))).alias("gap"),
            *[s[c].alias(c) for c in values],
        ),
    )
    return joined.withColumn("_best", F.array_min(ranked)).select("id", "listing_id", "date", *[F.col(f"_best.{c}").alias(c) for c in values])


def host_cancellations(reviews: DataFrame, raw_listings: DataFrame) -> DataFrame:
    """How often each host cancelled on guests, by the automated notices among its reviews.

    Each review id counts once, for the host of its listing's latest scrape;
    reviews of listings never scraped go to host NULL. Reviews are counted
    per listing before they meet the hosts.
    """
    notice = F.regexp_extract("comments", r"([0-9]+) days? before arrival", 1).try_cast("int")
    cancelled = F.coalesce(F.col("comments").startswith(CANCELLATION_PREFIX), F.lit(False))
    marked = reviews.select("id", "listing_id", "snapshot_file", cancelled.alias("cancelled"), F.when(cancelled, notice).alias("notice"))
    per_listing = dedupe_reviews(marked, ["listing_id", "cancelled", "notice"]).groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("cancelled").alias("_cancelled"), F.sum("notice").alias("_days"), F.count("notice").alias("_stated")
    )
    host = read_long("host_id")
    hosts = raw_listings.groupBy(read_long("id").alias("listing_id")).agg(F.max_by(host, F.struct(F.col("snapshot_file"), host)).alias("host_id"))
    per_host = per_listing.join(hosts, "listing_id", "left").groupBy("host_id").agg(
        F.sum("_n").alias("reviews"), F.sum("_cancelled").alias("cancellations"), (F.sum("_days") / F.nullif(F.sum("_stated"), F.lit(0))).alias("mean_notice_days")
    )
    return per_host.select("host_id", "reviews", "cancellations", (F.col("cancellations") / F.col("reviews")).alias("cancellation_rate"), "mean_notice_days")


def orphan_listings(tables: dict[str, DataFrame], raw_listings: DataFrame) -> DataFrame:
    """Per table and delivered file: rows and listings that no scrape knows, and
    known listings that the listings file of the same date lacks.

    Rows are counted per file and listing before the join. A NULL listing_id
    is a row of the file, but no listing.
    """
    counts = None
    for name, table in tables.items():
        part = table.groupBy(F.lit(name).alias("table_name"), "snapshot_file", "listing_id").agg(F.count(F.lit(1)).alias("_n"))
        counts = part if counts is None else counts.unionByName(part)
    known = raw_listings.groupBy(read_long("id").alias("listing_id")).agg(F.collect_set(F.substring("snapshot_file", 1, 10)).alias("_dates"))
    joined = counts.join(known.filter("listing_id IS NOT NULL"), "listing_id", "left")
    unknown = F.col("listing_id").isNotNull() & F.col("_dates").isNull()
    absent = ~F.array_contains("_dates", F.substring("snapshot_file", 1, 10))
    return joined.groupBy("table_name", "snapshot_file").agg(
        F.sum("_n").alias("rows"),
        F.count("listing_id").alias("listings"),
        F.count_if(unknown).alias("unknown_listings"),
        F.sum(F.when(unknown, F.col("_n")).otherwise(0)).alias("unknown_rows"),
        F.count_if(absent).alias("absent_listings"),
    )


def approx_distinct_reviewers(reviews: DataFrame, lg_nominal_entries: int = 12) -> DataFrame:
    """Distinct reviewers per listing from a theta sketch: exact while a
    listing has fewer than 2^lg distinct reviewers, about 1/sqrt(2^lg)
    relative error above, in bounded memory per listing. One partial
    aggregation; NULL reviewer ids are ignored by the sketch, so a listing
    with none still gets a row (0)."""
    agg = reviews.groupBy("listing_id").agg(F.theta_sketch_agg("reviewer_id", lg_nominal_entries).alias("_s"))
    return agg.select("listing_id", F.round(F.theta_sketch_estimate("_s")).cast("bigint").alias("reviewers"))


def approx_top_reviewed_listings(reviews: DataFrame, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """The k listings with the most review rows, from one frequent-items sketch.

    The sketch follows at most ``tracked`` listings, so its size is fixed.
    An estimate is never below the true count and above it by less than
    0.1% of all rows at the default size.
    """
    top = reviews.filter("listing_id IS NOT NULL").agg(F.expr(f"approx_top_k(listing_id, {k}, {tracked})").alias("_top"))
    items = top.select(F.posexplode("_top").alias("_at", "_item"))
    return items.select((F.col("_at") + 1).alias("rank"), F.col("_item.item").alias("listing_id"), F.col("_item.count").alias("estimated_rows"))


MARKUP = r"<[\p{L}/][^>]*>"


def words_of_top_rated(reviews: DataFrame, listings: DataFrame, least_rating: float = 4.9) -> DataFrame:
    """How much more often each word is in reviews of top-rated ``listings`` than in those of all.

    ``listings`` has (listing_id, rating_score), each listing once. Reviews
    count once per id, without blank comments and cancellation notices. A
    word is a run of letters, lower-cased with its accents, and counts once
    per review. Returns (word, reviews_with, top_with, support_all,
    support_top, lift); without reviews of top-rated listings the last two
    are null. The totals come with the words, as the count of an empty word
    that every review holds.
    """
    rated = listings.select("listing_id", F.coalesce(F.col("rating_score") >= F.lit(least_rating).cast("float"), F.lit(False)).alias("top"))
    once = dedupe_reviews(reviews.join(rated.select("listing_id"), "listing_id", "left_semi"), ["listing_id", "comments"])
    written = once.filter((F.btrim("comments", F.lit(BLANKS)) != "") & ~F.col("comments").startswith(CANCELLATION_PREFIX))
    letters = F.regexp_extract_all(F.regexp_replace("comments", MARKUP, " "), F.lit(r"\p{L}+"), 0)
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.transform(letters, F.lower)))
    ensure_checkpoint_dir(reviews.sparkSession)
    held = written.join(rated, "listing_id").select("top", F.explode(words).alias("word"))
    counts = held.groupBy("word").agg(F.count(F.lit(1)).alias("reviews_with"), F.count_if("top").alias("top_with")).checkpoint()
    total = counts.filter("word = ''").first()
    every, top = (total["reviews_with"], total["top_with"]) if total else (0, 0)
    shares = {"support_all": F.col("reviews_with") / F.lit(every), "support_top": F.col("top_with") / F.lit(top) if top else F.lit(None).cast("double")}
    return counts.filter("word <> ''").withColumns(shares).withColumn("lift", F.col("support_top") / F.col("support_all"))
