"""Listing calendars: the current calendar, occupancy, streaks, weekend prices.

Calendar rows are keyed by (listing_id, date) and arrive once per scrape
file; several files may hold the same key. The current calendar keeps, per
key, the row of the newest file, which is a single ``max_by`` aggregation
(partially aggregated before the shuffle) rather than a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.dates import file_date
from staylake.functions.text import read_double, strip_currency

GROUP = "neighbourhood_group_cleansed"
VIEW_COLUMNS = ["available", "price", "minimum_nights", "maximum_nights", "snapshot_file"]


def typed_calendar(calendar: DataFrame) -> DataFrame:
    """available as boolean (t/f), price read after removing $ and commas."""
    return calendar.select(
        "listing_id", "date",
        F.when(F.col("available") == "t", True).when(F.col("available") == "f", False).alias("available"),
        read_double(strip_currency(F.col("price"))).alias("price"),
        F.col("minimum_nights").cast("int").alias("minimum_nights"),
        F.col("maximum_nights").cast("int").alias("maximum_nights"),
        "snapshot_file",
    )


def _preference() -> Column:
    """Newest file first; within a file, f over t, higher price, higher
    minimum_nights, then higher maximum_nights (NULL lowest), so the choice
    is the same on every run."""
    lowest = -1.7976931348623157e308
    return F.struct(
        F.col("snapshot_file"),
        F.coalesce(~F.col("available"), F.lit(False)).alias("_blocked"),
        F.coalesce(F.col("price"), F.lit(lowest)).alias("_price"),
        F.coalesce(F.col("minimum_nights"), F.lit(-2147483648)).alias("_min"),
        F.coalesce(F.col("maximum_nights"), F.lit(-2147483648)).alias("_max"),
    )


def calendar_latest_view(calendar: DataFrame) -> DataFrame:
    """One row per (listing_id, date) from the newest scrape file holding it."""
    typed = typed_calendar(calendar)
    best = typed.groupBy("listing_id", "date").agg(F.max_by(F.struct(*VIEW_COLUMNS), _preference()).alias("v"))
    return best.select("listing_id", "date", *[F.col(f"v.{c}").alias(c) for c in VIEW_COLUMNS])


def merge_calendar_scrape(current: DataFrame, scrape: DataFrame) -> DataFrame:
    """Upsert one calendar scrape (raw rows) into the current calendar.

    Order-independent and idempotent: the same preference decides between
    the stored row and the incoming rows, so an older scrape arriving late
    never overwrites a newer one.
    """
    both = current.select("listing_id", "date", *VIEW_COLUMNS).unionByName(typed_calendar(scrape))
    best = both.groupBy("listing_id", "date").agg(F.max_by(F.struct(*VIEW_COLUMNS), _preference()).alias("v"))
    return best.select("listing_id", "date", *[F.col(f"v.{c}").alias(c) for c in VIEW_COLUMNS])


def calendar_occupancy(calendar: DataFrame, horizon: int = 30) -> DataFrame:
    """Booked share of the next ``horizon`` days per listing and scrape file."""
    typed = typed_calendar(calendar).withColumn("_sd", file_date())
    window = typed.filter((F.col("date") >= F.col("_sd")) & (F.col("date") <= F.date_add(F.col("_sd"), horizon - 1)))
    # One hash partitioning on (listing, file) serves both aggregations below
    # (per day, then per listing and file), so the rows shuffle once.
    window = window.repartition("listing_id", "snapshot_file")
    per_day = window.groupBy("listing_id", "snapshot_file", "date").agg(F.max(F.coalesce("available", F.lit(False))).alias("_open"))
    per = per_day.groupBy("listing_id", "snapshot_file").agg(
        F.count(F.lit(1)).cast("int").alias("days"), F.count_if(~F.col("_open")).cast("int").alias("blocked")
    )
    return per.filter(F.col("days") > 0).select("listing_id", "snapshot_file", "days", "blocked", (F.col("blocked") / F.col("days")).alias("occupancy"))


def calendar_blocked_streaks(view: DataFrame) -> DataFrame:
    """Longest run of consecutive unavailable dates per listing (gaps break)."""
    blocked = view.filter(F.col("available") == F.lit(False)).select("listing_id", "date")
    w = Window.partitionBy("listing_id").orderBy("date")
    runs = blocked.withColumn("_grp", F.date_sub(F.col("date"), F.row_number().over(w).cast("int")))
    per_run = runs.groupBy("listing_id", "_grp").agg(F.count(F.lit(1)).cast("int").alias("n"), F.min("date").alias("start"))
    best = per_run.groupBy("listing_id").agg(F.max(F.struct("n", F.negative(F.datediff("start", F.lit("1970-01-01").cast("date"))).alias("neg"), "start")).alias("b"))
    listings = view.select("listing_id").distinct()
    j = listings.join(best, "listing_id", "left")
    return j.select(
        "listing_id",
        F.coalesce(F.col("b.n"), F.lit(0)).cast("int").alias("longest_blocked"),
        F.col("b.start").alias("streak_start"),
    )


def calendar_weekend_premium(view: DataFrame, groups: DataFrame) -> DataFrame:
    """Mean asking price on Friday/Saturday dates against other dates, per
    district group (``groups``: listing_id -> group)."""
    priced = view.filter(F.col("price").isNotNull()).select("listing_id", "date", "price")
    j = priced.join(groups, "listing_id", "left")
    weekend = F.dayofweek("date").isin(6, 7)
    per = j.groupBy(GROUP).agg(
        F.avg(F.when(weekend, F.col("price"))).alias("weekend_price"),
        F.avg(F.when(~weekend, F.col("price"))).alias("weekday_price"),
    )
    return per.select(GROUP, "weekend_price", "weekday_price", (F.col("weekend_price") / F.col("weekday_price") - 1).alias("premium"))


def price_by_weather(view: DataFrame, daily: DataFrame) -> DataFrame:
    """Average asking price and open share of calendar days by the day's
    main weather condition (``daily``: date -> main_condition)."""
    priced = view.filter(F.col("price").isNotNull())
    j = priced.join(daily.select(F.col("request_date").alias("date"), "main_condition"), "date")
    return j.groupBy("main_condition").agg(
        F.count(F.lit(1)).alias("calendar_rows"),
        F.avg("price").alias("mean_price"),
        F.avg(F.col("available").cast("double")).alias("open_share"),
    )


def calendar_price_seasonality(view: DataFrame, groups: DataFrame) -> DataFrame:
    """Per district group and calendar month of the stay date: priced days,
    mean asking price and open share, from the current calendar."""
    priced = view.filter(F.col("price").isNotNull()).select("listing_id", "date", "price", "available")
    j = priced.join(groups, "listing_id", "left")
    return j.groupBy(GROUP, F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("price").alias("mean_price"),
        F.avg(F.col("available").cast("double")).alias("open_share"),
    )


def bookable_stays(view: DataFrame, nights: int = 3) -> DataFrame:
    """Every stay of ``nights`` nights that the current calendar still offers, with its total price.

    All nights must be available, the limits of the check-in date must allow
    the length (NULL allows any), and the check-in is not before the newest
    scrape. The total is NULL if a night has no price.
    """
    newest = view.agg(F.max("snapshot_file").alias("file")).select(file_date("file")).first()[0]
    days = view.filter(F.col("date") >= F.lit(newest).cast("date")).withColumn("_day", F.unix_date("date"))
    stay = Window.partitionBy("listing_id").orderBy("_day").rangeBetween(0, nights - 1)
    counted = days.select(
        "listing_id", F.col("date").alias("check_in"), "minimum_nights", "maximum_nights",
        F.count_if("available").over(stay).alias("_open"), F.count("price").over(stay).alias("_priced"), F.sum("price").over(stay).alias("_sum"),
    )
    allowed = (F.coalesce("minimum_nights", F.lit(nights)) <= nights) & (F.coalesce("maximum_nights", F.lit(nights)) >= nights)
    return counted.filter((F.col("_open") == nights) & allowed).select("listing_id", "check_in", F.when(F.col("_priced") == nights, F.col("_sum")).alias("total_price"))
