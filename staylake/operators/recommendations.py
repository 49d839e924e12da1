"""Similar listings by shared guests, best bookable stays, and what moves prices."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.geo import haversine_m
from staylake.operators.reviews import genuine_reviews
from staylake.operators.weather import CITY_CENTRE

PRICE_TRAITS = ("attraction_kinds", "centre_km", "accommodates", "rating_score", "entire_property")


def _best(rows: DataFrame, group: list[str], order: list[Column], top: int) -> DataFrame:
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.filter(F.col("rank") <= top)


def guests_also_stayed(reviews: DataFrame, current: DataFrame, top: int = 10) -> DataFrame:
    """For each listing the ``top`` current listings with the most similar guests.

    Two listings are as similar as the share of their guests who stayed at
    both. Guests meet their listings in a join by guest, so a listing with a
    third of all reviews is spread over as many tasks as its guests; only
    pairs that share a guest are ever formed. ``current`` holds the
    ``listing_id`` of listings that may be recommended. Reviews without a
    listing or reviewer are left out, repeats count once.
    """
    stays = genuine_reviews(reviews).select("listing_id", "reviewer_id").dropna().distinct()
    guests = stays.groupBy("listing_id").agg(F.count(F.lit(1)).alias("guests"))
    other = stays.withColumnRenamed("listing_id", "other_listing_id")
    met = stays.join(other, "reviewer_id").filter("listing_id < other_listing_id")
    shared = met.groupBy("listing_id", "other_listing_id").agg(F.count(F.lit(1)).alias("shared_guests"))
    pairs = shared.join(guests, "listing_id").join(guests.toDF("other_listing_id", "other_guests"), "other_listing_id")
    either = F.col("guests") + F.col("other_guests") - F.col("shared_guests")
    pairs = pairs.select("listing_id", "other_listing_id", "shared_guests", (F.col("shared_guests") / either).alias("similarity"))
    ends = F.array(F.struct("listing_id", "other_listing_id"), F.struct(F.col("other_listing_id").alias("listing_id"), F.col("listing_id").alias("other_listing_id")))
    both = pairs.select(F.inline(ends), "shared_guests", "similarity")
    open_now = current.select(F.col("listing_id").alias("other_listing_id")).distinct()
    best = _best(both.join(open_now, "other_listing_id", "left_semi"), ["listing_id"], [F.desc("similarity"), F.asc("other_listing_id")], top)
    return best.select("listing_id", "rank", "other_listing_id", "shared_guests", "similarity")


def stay_recommendations(stays: DataFrame, listings: DataFrame, personas: DataFrame, guests: int = 2, top: int = 10) -> DataFrame:
    """The ``top`` bookable stays for each kind of traveller and check-in date.

    The best rated come first, then the cheapest in whole cents. Stays without
    a total price, and listings without a rating or with room for fewer than
    ``guests``, are not recommended. A listing with several rows counts with
    its best rating.
    """
    rated = listings.filter((F.col("accommodates") >= guests) & F.col("rating_score").isNotNull())
    rated = rated.groupBy("listing_id").agg(F.max("rating_score").alias("rating_score"))
    finite = F.abs("total_price") < float("inf")  # not true for null and NaN either
    offers = stays.filter(finite).join(rated, "listing_id").join(personas.select("listing_id", "persona"), "listing_id")
    order = [F.desc("rating_score"), F.round(F.col("total_price") * 100).asc(), F.asc("listing_id")]
    return _best(offers, ["persona", "check_in"], order, top).select("persona", "check_in", "rank", "listing_id", "rating_score", "total_price")


def price_traits(listings: DataFrame, diversity: DataFrame) -> DataFrame:
    """The logarithm of each finite price, and the traits that may explain it.

    ``diversity`` has the number of attraction kinds near a listing, with no
    row for none. Listings without a rating or a number of guests are left out.
    """
    priced = listings.filter((F.col("price") > 0) & (F.col("price") < float("inf"))).dropna(subset=["accommodates", "rating_score"])
    centre = haversine_m("latitude", "longitude", F.lit(CITY_CENTRE[0]), F.lit(CITY_CENTRE[1])) / 1000
    return priced.join(diversity, "listing_id", "left").select(
        F.log(F.col("price").cast("double")).alias("log_price"),
        F.coalesce("diversity", F.lit(0)).cast("double").alias("attraction_kinds"),
        centre.alias("centre_km"),
        F.col("accommodates").cast("double").alias("accommodates"),
        F.col("rating_score").cast("double").alias("rating_score"),
        F.coalesce(F.col("property_category") == "Entire Property", F.lit(False)).cast("double").alias("entire_property"),
    )


def linear_effects(rows: DataFrame, target: str, traits: tuple[str, ...]) -> DataFrame:
    """Least-squares coefficient of each trait, with its standard error.

    One aggregation gives the means and covariances, a matrix as small as the
    number of traits. All coefficients are null if the rows leave one open
    (a constant trait, or one that follows from others); the errors also if
    there are no more rows than terms.
    """
    columns = (*traits, target)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    found = rows.agg(F.count(F.lit(1)), *[F.avg(c) for c in columns], *[F.covar_pop(a, b) for a, b in pairs]).first()
    n, k = found[0], len(traits)
    coefficients, errors = [None] * (k + 1), [None] * (k + 1)
    if n > k:
        means, covariance = np.array(found[1 : k + 2], float), np.zeros((k + 1, k + 1))
        for (a, b), value in zip(pairs, found[k + 2 :]):
            i, j = columns.index(a), columns.index(b)
            covariance[i, j] = covariance[j, i] = value
        spread = np.sqrt(np.diag(covariance)[:k])
        varied = bool((spread > 1e-9 * np.maximum(1, np.abs(means[:k]))).all())
        scaled = covariance[:k, :k] / np.outer(spread, spread) if varied else np.zeros((k, k))
        if np.linalg.matrix_rank(scaled, tol=1e-9, hermitian=True) == k:
            inverse = np.linalg.inv(scaled) / np.outer(spread, spread)
            slopes = inverse @ covariance[:k, k]
            coefficients = [float(means[k] - slopes @ means[:k]), *map(float, slopes)]
            if n > k + 1:
                left = max(covariance[k, k] - slopes @ covariance[:k, k], 0.0) / (n - k - 1)
                errors = [float(np.sqrt(left * (1 + means[:k] @ inverse @ means[:k]))), *map(float, np.sqrt(left * np.diag(inverse)))]
    terms = zip(("intercept", *traits), coefficients, errors)
    return rows.sparkSession.createDataFrame([(*t, n) for t in terms], "term string, coefficient double, std_error double, listings bigint")
