"""Learned models with Spark ML: fair price, superhost odds, location areas.

Features are assembled with built-in expressions and Spark ML transformers,
and training and scoring run as distributed Spark ML jobs (gradient-boosted
trees, logistic regression, k-means); nothing is collected to the driver.
"""

from __future__ import annotations

import logging
import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.text import percent_fraction, read_double, read_long

LOG = logging.getLogger(__name__)
GROUP = "neighbourhood_group_cleansed"
PRICE_NUMERIC = [
    "latitude", "longitude", "accommodates", "beds", "minimum_nights", "maximum_nights", "number_of_reviews",
    "rating_score", "accuracy_score", "cleanliness_score", "checkin_score", "communication_score",
    "location_score", "value_score", "reviews_per_month", "amenity_count",
]
PRICE_CATEGORICAL = [GROUP, "property_category", "accommodation_type", "property_subtype"]
MISSING = -1.0


def holdout(key: str, modulus: int = 5) -> F.Column:
    """Rows held out of training: key mod 5 = 0."""
    return F.pmod(F.col(key), F.lit(modulus)) == 0


def price_features(clean: DataFrame) -> DataFrame:
    """Numeric features (missing as -1) plus categorical labels as text."""
    df = clean.withColumn("amenity_count", F.size(F.from_json("amenities", "array<string>")).cast("double"))
    nums = {c: F.coalesce(F.col(c).cast("double"), F.lit(MISSING)) for c in PRICE_NUMERIC}
    nums = {c: F.when(F.isnan(v), F.lit(MISSING)).otherwise(v) for c, v in nums.items()}
    cats = {c: F.coalesce(F.col(c), F.lit("unknown")) for c in PRICE_CATEGORICAL}
    return df.withColumns({**{f"f_{c}": v for c, v in nums.items()}, **{f"c_{c}": v for c, v in cats.items()}})


def price_pipeline(seed: int = 7) -> Pipeline:
    idx = StringIndexer(inputCols=[f"c_{c}" for c in PRICE_CATEGORICAL], outputCols=[f"i_{c}" for c in PRICE_CATEGORICAL], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"i_{c}" for c in PRICE_CATEGORICAL], outputCols=[f"o_{c}" for c in PRICE_CATEGORICAL], handleInvalid="keep")
    asm = VectorAssembler(inputCols=[f"f_{c}" for c in PRICE_NUMERIC] + [f"o_{c}" for c in PRICE_CATEGORICAL], outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="residual", maxIter=20, maxDepth=2, stepSize=0.05, minInstancesPerNode=20, subsamplingRate=0.8, seed=seed)
    return Pipeline(stages=[idx, enc, asm, gbt])


def price_prediction(clean_all: DataFrame, clean_latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train on clean listings (non-NaN price, held-out ids excluded) with
    label log(price); return (predictions for the latest scrape, held-out
    rows with the model's and the baseline's log price for evaluation).

    The trees learn the residual from the district group's median log price
    (from training rows), so the model starts from that baseline and only
    moves away from it where the features carry signal.
    """
    priced = clean_all.filter(F.col("price").isNotNull() & ~F.isnan("price") & (F.col("price") > 0))
    data = price_features(priced).withColumn("label", F.log(F.col("price").cast("double")))
    train = data.filter(~holdout("listing_id"))
    medians = train.groupBy(f"c_{GROUP}").agg(F.percentile("label", 0.5).alias("_median"))
    overall = train.select(F.percentile("label", 0.5)).first()[0]

    def with_base(df: DataFrame) -> DataFrame:
        j = df.join(medians, f"c_{GROUP}", "left")
        return j.withColumn("_median", F.coalesce(F.col("_median"), F.lit(overall)))

    model = price_pipeline().fit(with_base(train).withColumn("residual", F.col("label") - F.col("_median")))
    latest = with_base(price_features(clean_latest.dropDuplicates(["listing_id"])))
    pred = model.transform(latest).select("listing_id", "price", F.exp(F.col("_median") + F.col("prediction")).alias("predicted_price"))
    held = model.transform(with_base(data.filter(holdout("listing_id"))))
    return pred, held.select("label", (F.col("_median") + F.col("prediction")).alias("prediction"), "_median")


def superhost_features(raw_latest: DataFrame) -> DataFrame:
    """One row per host whose superhost flag is t or f on every row; the label is 1 if any is t."""
    one = raw_latest.dropDuplicates(["id"])
    scores = [
        "review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness", "review_scores_checkin",
        "review_scores_communication", "review_scores_location", "review_scores_value",
    ]
    per = one.groupBy(read_long("host_id").alias("host_id")).agg(
        F.count_if(F.col("host_is_superhost") == "t").alias("_t"),
        F.count_if(F.col("host_is_superhost") == "f").alias("_f"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("id").cast("double").alias("f_listings"),
        F.avg(percent_fraction("host_response_rate")).alias("f_response"),
        F.avg(percent_fraction("host_acceptance_rate")).alias("f_acceptance"),
        F.avg(read_double("number_of_reviews")).alias("f_reviews"),
        F.avg(read_double("reviews_per_month")).alias("f_rpm"),
        F.avg(read_double("host_listings_count")).alias("f_host_listings"),
        *[F.avg(F.when(read_double(c).between(0, 5), read_double(c))).alias(f"f_{c}") for c in scores],
    )
    labelled = per.filter(F.col("_t") + F.col("_f") == F.col("_rows"))
    feats = [c for c in labelled.columns if c.startswith("f_")]
    labelled = labelled.withColumn("label", (F.col("_t") > 0).cast("int"))
    labelled = labelled.withColumns({f"m_{c}": F.col(c).isNull().cast("double") for c in feats})
    return labelled.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in feats})


PENALTIES = (0.01, 0.1, 1.0)


def _superhost_odds(data: DataFrame, penalty: float) -> F.Column:
    """Probability by a logistic regression fitted on ``data``, as one built-in expression."""
    inputs = [c for c in data.columns if c.startswith(("f_", "m_f_"))]
    asm = VectorAssembler(inputCols=inputs, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=penalty, maxIter=100)
    fitted = Pipeline(stages=[asm, scaler, lr]).fit(data)
    mean, std = fitted.stages[1].mean.toArray(), fitted.stages[1].std.toArray()
    weights, margin = fitted.stages[2].coefficients.toArray(), F.lit(float(fitted.stages[2].intercept))
    for c, mu, sd, w in zip(inputs, mean, std, weights):
        if sd > 0 and w != 0:
            margin = margin + F.lit(float(w)) * (F.col(c) - F.lit(float(mu))) / F.lit(float(sd))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def area_under_curve(scored: DataFrame) -> float:
    """Area under the ROC curve of ``probability`` for ``label``."""
    rows = scored.select(F.col("label").cast("double").alias("label"), "probability")
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(rows)


def superhost_prediction(raw_latest: DataFrame) -> DataFrame:
    """Superhost odds of each host by logistic regression on all per-host features.

    Held-out hosts take no part in fitting or tuning: the penalty is the one
    of ``PENALTIES`` that does best on a quarter of the training hosts after
    fitting on the others. The log reports the area under the curve on the
    held-out hosts, with their number.
    """
    data = superhost_features(raw_latest)
    train = data.filter(~holdout("host_id")).cache()
    tuning = F.pmod(F.xxhash64("host_id"), F.lit(4)) == 0
    fitting, trial = train.filter(~tuning), train.filter(tuning)
    best = max(PENALTIES, key=lambda penalty: area_under_curve(trial.withColumn("probability", _superhost_odds(fitting, penalty))))
    scored = data.select("host_id", "label", _superhost_odds(train, best).alias("probability"))
    held = scored.filter(holdout("host_id"))
    LOG.info("superhost model: area under the curve %.3f on %d held-out hosts", area_under_curve(held), held.count())
    train.unpersist()
    return scored


def location_clusters(points: DataFrame, k: int = 8, seed: int = 11) -> DataFrame:
    """k-means areas over listing coordinates (longitude scaled by the cosine
    of the mean latitude so distances are roughly isotropic)."""
    mean_lat = points.select(F.avg("latitude")).first()[0] or 0.0
    scale = math.cos(math.radians(mean_lat))
    df = points.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).withColumns(
        {"_y": F.col("latitude"), "_x": F.col("longitude") * scale}
    )
    asm = VectorAssembler(inputCols=["_y", "_x"], outputCol="features")
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[asm, km]).fit(df)
    centers = model.stages[-1].clusterCenters()
    out = model.transform(df)
    lat_c = F.element_at(F.array(*[F.lit(float(c[0])) for c in centers]), F.col("cluster") + 1)
    lon_c = F.element_at(F.array(*[F.lit(float(c[1] / scale)) for c in centers]), F.col("cluster") + 1)
    return out.select("listing_id", F.col("cluster").cast("int"), lat_c.alias("center_lat"), lon_c.alias("center_lon"))
