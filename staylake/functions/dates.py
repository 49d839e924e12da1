"""Dates carried in snapshot file names such as ``2025-06-19_listings.csv``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The city's published scrape dates, in order (one listings/calendar/reviews
# file each). Used to find the file a review should first have arrived in.
SCRAPE_DATES = ["2024-03-23", "2024-06-21", "2024-09-20", "2024-12-18", "2025-03-17", "2025-06-19"]


def file_date_text(c: str | Column = "snapshot_file") -> Column:
    """Text before the first underscore of a file name."""
    c = F.col(c) if isinstance(c, str) else c
    return F.substring_index(c, "_", 1)


def file_date(c: str | Column = "snapshot_file") -> Column:
    """The file name's date prefix as a DATE; NULL when it is not a date."""
    return F.try_to_date(file_date_text(c), "yyyy-MM-dd")
