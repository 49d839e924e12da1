"""Cleaning rules on small hand-built listing rows (all values made up)."""

from __future__ import annotations

from pyspark.sql import functions as F

from staylake.functions.taxonomy import accommodation_type, property_category, property_subtype
from staylake.operators.listings import validate_listings
from staylake.operators.cleaning import LISTING_COLUMNS, clean_listings, quarantine_rows, row_funnel

RAW = [raw for raw, _, _ in LISTING_COLUMNS] + ["snapshot_file"]
BASE = {
    "id": "1", "host_id": "7", "latitude": "52.5", "longitude": "13.4", "neighbourhood_group_cleansed": "Mitte",
    "review_scores_rating": "4.5", "review_scores_accuracy": "4.5", "review_scores_cleanliness": "4.5",
    "review_scores_checkin": "4.5", "review_scores_communication": "4.5", "review_scores_location": "4.5",
    "review_scores_value": "4.5", "reviews_per_month": "1.0", "number_of_reviews": "3", "price": "$50.00",
    "minimum_nights": "2", "maximum_nights": "30", "property_type": "Entire home", "amenities": '["Wifi"]',
    "accommodates": "2", "beds": "1", "snapshot_file": "2025-06-19_listings.csv",
}


def frame(spark, *changes):
    rows = []
    for i, ch in enumerate(changes):
        r = dict(BASE, id=str(i + 1))
        r.update(ch)
        rows.append(tuple(r[c] for c in RAW))
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in RAW))


def by_id(df):
    return {r["listing_id"]: r for r in df.collect()}


def test_price_text_and_floor(spark):
    df = frame(spark, {"price": "$1,234.50"}, {"price": "$10.00"}, {"price": "10.01"}, {"price": "NaN"}, {"price": " $74.86 "})
    out = by_id(clean_listings(df))
    assert out[1]["price"] == 1234.5
    assert 2 not in out
    assert abs(out[3]["price"] - 10.01) < 1e-5
    assert out[4]["price"] != out[4]["price"]  # NaN passes the floor
    assert abs(out[5]["price"] - 74.86) < 1e-4


def test_unreadable_numbers_are_quarantined_not_failed(spark):
    df = frame(spark, {"price": "€80"}, {"price": "$"}, {"beds": "two"}, {})
    out = by_id(clean_listings(df))
    assert set(out) == {4}
    q = sorted((r["listing_id_text"], r["column_name"], r["value"]) for r in quarantine_rows(df).collect())
    assert q == [("1", "price", "€80"), ("2", "price", "$"), ("3", "beds", "two")]


def test_int_columns_truncate_and_ids_keep_digits(spark):
    df = frame(spark, {"beds": "2.0"}, {"beds": "2.7", "id": "700000000093418909"}, {"beds": "", "host_id": "123456789012345678"})
    out = by_id(clean_listings(df))
    assert out[1]["beds"] == 2
    assert out[700000000093418909]["beds"] == 2
    assert out[3]["beds"] is None and out[3]["host_id"] == 123456789012345678


def test_presence_rule_and_box(spark):
    df = frame(
        spark,
        {"price": None},
        {"neighbourhood_group_cleansed": "  "},
        {"latitude": None, "neighbourhood_group_cleansed": "Mitte"},
        {"latitude": "52.3", "longitude": "13.0"},
        {"latitude": "52.7", "longitude": "13.8"},
        {"latitude": "52.299", "longitude": "13.4"},
    )
    out = by_id(clean_listings(df))
    assert set(out) == {2, 4, 5}
    assert out[2]["neighbourhood_group_cleansed"] is None
    funnel = row_funnel(df).collect()[0]
    assert (funnel["raw_rows"], funnel["after_presence"], funnel["quarantined"], funnel["final_rows"]) == (6, 5, 0, 3)


def test_scores_out_of_range_become_null(spark):
    vals = ["0", "5", "5.01", "-1", "NaN"]
    df = frame(spark, *[{"review_scores_rating": v} for v in vals])
    out = by_id(clean_listings(df))
    assert [out[i + 1]["rating_score"] for i in range(5)] == [0.0, 5.0, None, None, None]


def test_repeated_rows_are_kept(spark):
    df = frame(spark, {"id": "9"}, {"id": "9"})
    assert clean_listings(df).count() == 2


TRUTH = [
    ("Entire rental unit", "Entire Property", "Other", "Standard"),
    ("Entire condo", "Entire Property", "Residential", "Condo/Apartment"),
    ("Entire home", "Entire Property", "Residential", "House"),
    ("Entire serviced apartment", "Entire Property", "Residential", "Standard"),
    ("Entire villa", "Entire Property", "Residential", "Luxury"),
    ("Private room in hostel", "Private Room", "Commercial", "Hostel"),
    ("Private room in guesthouse", "Private Room", "Residential", "House"),
    ("Shared room in hostel", "Shared Room", "Commercial", "Hostel"),
    ("Room in boutique hotel", "Hotel/Hostel Room", "Commercial", "Hotel"),
    ("Houseboat", "Other", "Residential", "House"),
    ("Boat", "Other", "Unique/Alternative", "Watercraft"),
    ("Camper/RV", "Other", "Unique/Alternative", "Standard"),
    ("Cave", "Other", "Unique/Alternative", "Unique"),
    ("Mansion", "Other", "Other", "Luxury"),
    ("Serviced studio", "Other", "Unique/Alternative", "Standard"),
    ("ENTIRE CABIN", "Entire Property", "Residential", "Standard"),
    (None, "Other", "Other", "Standard"),
]


def test_taxonomy_truth_table(spark):
    df = spark.createDataFrame([(t[0],) for t in TRUTH], "property_type string")
    got = df.select("property_type", property_category(), accommodation_type(), property_subtype()).collect()
    assert [tuple(r) for r in got] == TRUTH


def test_labels_ignore_case(spark):
    df = spark.createDataFrame([(t,) for t in ["Room in Hotel", "ROOM IN HOTEL", "room in hotel"]], "property_type string")
    labels = {tuple(r) for r in df.select(property_category(), accommodation_type(), property_subtype()).collect()}
    assert len(labels) == 1


def test_cleaning_plan_has_no_shuffle(spark):
    df = frame(spark, {})
    plan = clean_listings(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan
    assert F is not None


def test_strict_cast_fails_on_unreadable_numbers(spark):
    import pytest

    from staylake.operators.cleaning import cast_columns, rename_columns, select_columns

    bad = select_columns(frame(spark, {"price": "€80"}))
    with pytest.raises(ValueError):
        cast_columns(bad, on_error="fail")
    assert cast_columns(bad).collect()[0]["price"] is None
    renamed = rename_columns(bad)
    assert "listing_id" in renamed.columns and "rating_score" in renamed.columns


def test_ingest_reports_funnel_and_file_stats(spark, sf001):
    import tempfile

    from staylake.plans.ingest import run_listing_ingest

    raw = spark.read.parquet(f"{sf001}/snapshot_listings.parquet")
    rep = run_listing_ingest(raw, tempfile.mkdtemp(prefix="ingest-"))
    row = spark.read.parquet(rep.report_path).collect()[0]
    assert (row["raw_rows"], row["final_rows"]) == (raw.count(), spark.read.parquet(rep.clean_path).count())
    assert row["raw_rows"] >= row["after_presence"] >= row["final_rows"] + row["quarantined"]
    assert row["files"] == 6 and row["rows_per_file"] == row["final_rows"] // 6
    assert len([f for f in spark.read.parquet(rep.clean_path).inputFiles() if f.endswith(".parquet")]) == 6


def test_numbers_beyond_their_type_and_odd_blanks(spark):
    df = frame(spark, {"id": "12345678901234567890"}, {"maximum_nights": "99999999999"}, {"price": "\t$50.00"}, {"price": "\n"}, {"beds": " "})
    assert set(by_id(clean_listings(df))) == {3, 5}
    found = sorted((r["column_name"], r["value"]) for r in quarantine_rows(df).collect())
    assert found == [("id", "12345678901234567890"), ("maximum_nights", "99999999999")]
    funnel = row_funnel(df).first()
    assert (funnel["raw_rows"], funnel["after_presence"], funnel["quarantined"], funnel["final_rows"]) == (5, 4, 2, 2)


def test_whole_number_columns_take_no_nan_and_ids_no_fraction(spark):
    df = frame(spark, {"beds": "NaN"}, {"minimum_nights": "nan"}, {"host_id": "NaN"}, {"id": "12.7"}, {"beds": "2.7", "latitude": "52.50"}, {"reviews_per_month": "NaN"})
    clean = by_id(clean_listings(df))
    assert set(clean) == {5, 6} and clean[5]["beds"] == 2
    found = {(r["column_name"], r["value"]) for r in quarantine_rows(df).collect()}
    assert found == {("beds", "NaN"), ("minimum_nights", "nan"), ("host_id", "NaN"), ("id", "12.7")}


def test_any_white_space_counts_as_missing(spark):
    df = frame(spark, {"neighbourhood_group_cleansed": "\t", "property_type": "  "}, {})
    found = {r["rule"]: r["violations"] for r in validate_listings(df).collect()}
    assert found["district_group_missing"] == found["property_type_missing"] == 1
