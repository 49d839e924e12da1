"""Stored weather responses: flatten, pick the latest answer, summarise days.

A response body is ``{"weather": [hourly records], ...}``. It is parsed
with ``from_json`` into ``struct<weather: array<map<string,string>>>`` so
absent keys and JSON nulls stay distinguishable. Daily figures are computed on
the parsed array of each response with higher-order functions (no explode),
and the latest-answer choice carries them through one ``max_by`` aggregation,
so the daily summary needs a single shuffle keyed by point and date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEATHER_SCHEMA = "weather array<map<string,string>>"
CITY_CENTRE = (52.52, 13.405)
STUDY_SPAN = ("2024-01-01", "2025-06-30")


def weather_array(body: str = "body") -> Column:
    """The weather array of a body that is a JSON object; NULL otherwise."""
    is_object = F.ltrim(F.col(body)).startswith("{")
    return F.when(is_object, F.from_json(F.col(body), WEATHER_SCHEMA)["weather"])


def parsed_object(body: str = "body") -> Column:
    is_object = F.ltrim(F.col(body)).startswith("{")
    return F.when(is_object, F.from_json(F.col(body), WEATHER_SCHEMA))


def is_successful(status: str = "status", body: str = "body") -> Column:
    """Status 200 and a JSON object body with a non-empty weather array."""
    return F.coalesce((F.col(status) == 200) & (F.size(weather_array(body)) > 0), F.lit(False))


def parse_weather(responses: DataFrame) -> DataFrame:
    """One typed row per hourly record of each status-200 JSON-object response."""
    parsed = responses.filter(F.col("status") == 200).withColumn("_o", parsed_object())
    ex = parsed.filter(F.col("_o").isNotNull()).select(
        "response_id", "lat", "lon", "request_date", "requested_at",
        F.posexplode(F.col("_o.weather")).alias("pos", "m"),
    )
    m = F.col("m")
    return ex.select(
        "response_id",
        F.col("pos").cast("int").alias("pos"),
        "lat",
        "lon",
        "request_date",
        F.try_to_timestamp(m["timestamp"]).alias("ts"),
        m["temperature"].try_cast("double").alias("temperature"),
        m["precipitation"].try_cast("double").alias("precipitation"),
        m["wind_speed"].try_cast("double").alias("wind_speed"),
        m["relative_humidity"].try_cast("double").try_cast("int").alias("relative_humidity"),
        m["condition"].alias("condition"),
        "requested_at",
    )


PARSED_WEATHER_COLUMNS = [
    "response_id", "pos", "lat", "lon", "request_date", "ts", "temperature", "precipitation",
    "wind_speed", "relative_humidity", "condition",
]


def first_weather_record(responses: DataFrame) -> DataFrame:
    """Date, temperature (as text) and condition of each successful response's
    first record: an absent key gives 'N/A' / 'Unknown', a JSON null stays NULL."""
    parsed = responses.withColumn("_w", weather_array())
    ok = parsed.filter(F.coalesce((F.col("status") == 200) & (F.size("_w") > 0), F.lit(False)))
    first = F.element_at(F.col("_w"), 1)
    return ok.select(
        "response_id", "lat", "lon", "request_date",
        F.when(F.map_contains_key(first, "temperature"), first["temperature"]).otherwise(F.lit("N/A")).alias("temperature"),
        F.when(F.map_contains_key(first, "condition"), first["condition"]).otherwise(F.lit("Unknown")).alias("condition"),
    )


def previous_day_weather(responses: DataFrame, as_of: str | _dt.date, lat: float = CITY_CENTRE[0], lon: float = CITY_CENTRE[1]) -> DataFrame:
    """First record of the day before ``as_of`` at one point."""
    day = F.date_sub(F.lit(str(as_of)).cast("date"), 1)
    at_point = responses.filter((F.col("lat") == lat) & (F.col("lon") == lon) & (F.col("request_date") == day))
    return first_weather_record(at_point).select("response_id", "request_date", "temperature", "condition")


def _day_figures(arr: Column) -> Column:
    """Per-response daily figures computed on the record array."""
    temps = F.filter(F.transform(arr, lambda m: m["temperature"].try_cast("double")), lambda x: x.isNotNull())
    rain = F.filter(F.transform(arr, lambda m: m["precipitation"].try_cast("double")), lambda x: x.isNotNull())
    conds = F.filter(F.transform(arr, lambda m: m["condition"]), lambda x: x.isNotNull())
    n_t = F.size(temps)
    ranked = F.transform(
        F.array_distinct(conds),
        lambda c: F.struct((-F.size(F.filter(conds, lambda x: x == c))).alias("neg"), c.alias("cond")),
    )
    return F.struct(
        F.size(arr).cast("int").alias("hours"),
        F.array_min(temps).alias("min_temp"),
        F.array_max(temps).alias("max_temp"),
        F.when(n_t > 0, F.aggregate(temps, F.lit(0.0), lambda a, x: a + x) / n_t).alias("mean_temp"),
        F.when(F.size(rain) > 0, F.aggregate(rain, F.lit(0.0), lambda a, x: a + x)).alias("precipitation"),
        F.size(F.filter(conds, lambda c: c != "dry")).cast("int").alias("rainy_hours"),
        F.array_min(ranked)["cond"].alias("main_condition"),
    )


def weather_dedup_latest(responses: DataFrame, with_figures: bool = False) -> DataFrame:
    """One row per (lat, lon, request_date) with a successful answer: the
    latest by requested_at (ties: higher response_id), and all attempts.

    Each body is parsed once into a column; the success flag and the daily
    figures read that column.
    """
    parsed = responses.select("lat", "lon", "request_date", "requested_at", "response_id", "status", weather_array().alias("_w"))
    ok = F.coalesce((F.col("status") == 200) & (F.size("_w") > 0), F.lit(False))
    parsed = parsed.withColumn("_ok", ok)
    order = F.when(F.col("_ok"), F.struct("requested_at", "response_id"))
    payload = [F.col("response_id"), F.col("requested_at")]
    if with_figures:
        payload.append(F.when(F.col("_ok"), _day_figures(F.col("_w"))).alias("fig"))
    agg = parsed.groupBy("lat", "lon", "request_date").agg(
        F.max_by(F.struct(*payload), order).alias("best"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("_ok").alias("ok_n"),
    )
    agg = agg.filter(F.col("ok_n") > 0)
    cols = [
        "lat", "lon", "request_date",
        F.col("best.response_id").alias("response_id"),
        F.col("best.requested_at").alias("requested_at"),
        "attempts",
    ]
    if with_figures:
        cols.append(F.col("best.fig").alias("fig"))
    return agg.select(*cols)


def weather_daily_summary(responses: DataFrame) -> DataFrame:
    """Daily figures per point from the chosen response of each day."""
    chosen = weather_dedup_latest(responses, with_figures=True)
    return chosen.select(
        "lat", "lon", "request_date",
        "fig.hours", "fig.min_temp", "fig.max_temp", "fig.mean_temp", "fig.precipitation",
        "fig.rainy_hours", "fig.main_condition",
    )


def weather_coverage_gaps(responses: DataFrame, span: tuple[str, str] = STUDY_SPAN) -> DataFrame:
    """Per point, every date of the span without a successful answer, with the
    number of other attempts for it (0 if never asked)."""
    per_day = responses.groupBy("lat", "lon", "request_date").agg(
        F.count_if(is_successful()).alias("ok_n"),
        F.count(F.lit(1)).alias("n"),
    )
    points = responses.select("lat", "lon").distinct()
    days = points.select(
        "lat", "lon", F.explode(F.sequence(F.lit(span[0]).cast("date"), F.lit(span[1]).cast("date"))).alias("missing_date")
    )
    joined = days.join(
        per_day.withColumnRenamed("request_date", "missing_date"), ["lat", "lon", "missing_date"], "left"
    )
    return joined.filter(F.coalesce(F.col("ok_n"), F.lit(0)) == 0).select(
        "lat", "lon", "missing_date", F.coalesce(F.col("n") - F.col("ok_n"), F.lit(0)).cast("bigint").alias("failed_attempts")
    )


def city_centre_days(responses: DataFrame, lat: float = CITY_CENTRE[0], lon: float = CITY_CENTRE[1]) -> DataFrame:
    """Daily summary rows of one point (filter pushed below the aggregation)."""
    at = responses.filter((F.col("lat") == lat) & (F.col("lon") == lon))
    return weather_daily_summary(at)
