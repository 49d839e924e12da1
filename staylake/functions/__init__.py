"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-in
functions, so the expressions stay inside whole-stage code generation.
"""

from staylake.functions.text import blank_as_null, is_decimal_text, read_double, read_float, read_long, read_int_truncated, strip_currency, percent_fraction
from staylake.functions.taxonomy import (
    PROPERTY_CATEGORY_RULES,
    ACCOMMODATION_TYPE_RULES,
    PROPERTY_SUBTYPE_RULES,
    label_by_rules,
    property_category,
    accommodation_type,
    property_subtype,
)
from staylake.functions.geo import haversine_m, EARTH_RADIUS_KM
from staylake.functions.dates import file_date, file_date_text, SCRAPE_DATES

__all__ = [
    "blank_as_null",
    "is_decimal_text",
    "read_double",
    "read_float",
    "read_long",
    "read_int_truncated",
    "strip_currency",
    "percent_fraction",
    "PROPERTY_CATEGORY_RULES",
    "ACCOMMODATION_TYPE_RULES",
    "PROPERTY_SUBTYPE_RULES",
    "label_by_rules",
    "property_category",
    "accommodation_type",
    "property_subtype",
    "haversine_m",
    "EARTH_RADIUS_KM",
    "file_date",
    "file_date_text",
    "SCRAPE_DATES",
]
