"""Portal links and stored API responses (pages and bodies are made up)."""

from __future__ import annotations
from staylake.operators import pois as P
from staylake.operators import weather as W

PAGE = (
    '<a href="https://data.open-rentals.example/xland/hv/havenport/2025-06-19/data/listings.csv.gz">x</a> '
    "HTTPS://DATA.OPEN-RENTALS.EXAMPLE/XLAND/HV/HAVENPORT/2025-06-19/DATA/REVIEWS.CSV.GZ "
    "<a href='https://data.open-rentals.example/xland/hv/havenport/2025-06-19/data/listings.csv.gz'>again</a> "
    '<a href="https://data.open-rentals.example/xland/hv/havenport/2025-06-19/data/calendar.csv.gz?dl=1">q</a> '
    '<a href="/relative/listings.csv.gz">r</a>'
)


def test_poi_names_and_bad_bodies(spark):
    body = '[{"xid":"A","kinds":"museums"},{"xid":"B","name":null},{"xid":"C","name":""},{"xid":"D","name":"Caf\\u00e9","rate":3,"point":{"lon":13.4,"lat":52.5}}]'
    resp = spark.createDataFrame(
        [(1, 200, body), (2, 500, body), (3, 200, '{"error":"x"}'), (4, 200, '[{"xid":"E"'), (5, None, body)],
        "response_id bigint, status int, body string",
    ).selectExpr("*", "timestamp'2024-01-01 00:00:00' AS requested_at")
    rows = {r["xid"]: r for r in P.parse_pois(resp).collect()}
    assert set(rows) == {"A", "B", "C", "D"}
    assert rows["A"]["name"] == "Unnamed" and rows["B"]["name"] is None and rows["C"]["name"] == ""
    assert rows["D"]["name"] == "Café" and rows["D"]["rate"] == 3 and rows["D"]["lat"] == 52.5


def test_first_weather_record_defaults(spark):
    resp = spark.createDataFrame(
        [
            (1, 200, '{"weather":[{}]}'),
            (2, 200, '{"weather":[{"temperature":null,"condition":null}]}'),
            (3, 200, '{"weather":[{"temperature":3.4,"condition":"dry"},{"temperature":1}]}'),
            (4, 200, '{"weather":[]}'),
            (5, 200, "{}"),
            (6, 404, '{"weather":[{"temperature":1}]}'),
            (7, 200, "Internal Server Error"),
        ],
        "response_id bigint, status int, body string",
    ).selectExpr("*", "52.52 AS lat", "13.405 AS lon", "date'2025-01-14' AS request_date")
    got = {r["response_id"]: (r["temperature"], r["condition"]) for r in W.first_weather_record(resp).collect()}
    assert got == {1: ("N/A", "Unknown"), 2: (None, None), 3: ("3.4", "dry")}
