"""Reading numbers out of scraped text without per-row Python.

Listing exports carry every value as text. These helpers decide whether a
value reads as a number and convert it with ``try_cast`` so a malformed value
becomes NULL instead of failing the job; callers that must quarantine such
values test ``is_decimal_text`` first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number after trimming: optional sign, digits with an
# optional fraction, or a bare fraction. "NaN" (any case) also reads, as NaN.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
WHOLE_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"
NAN_PATTERN = r"^(?i)nan$"


# Every kind of white space that scraped text is padded with.
BLANKS = " \t\n\r\f\u000b\u00a0"


def _trim(c: Column) -> Column:
    return F.btrim(c, F.lit(BLANKS))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_as_null(c: str | Column) -> Column:
    """NULL for NULL, empty or white-space-only text; the text otherwise."""
    c = _col(c)
    return F.when(_trim(c) != "", c)


def is_decimal_text(c: str | Column) -> Column:
    """True when the trimmed text is a decimal number or NaN; NULL for blank."""
    t = _trim(blank_as_null(c))
    return t.rlike(DECIMAL_PATTERN) | t.rlike(NAN_PATTERN)


def read_double(c: str | Column) -> Column:
    """Trimmed text as a double; NULL when blank or unreadable; NaN stays NaN."""
    t = _trim(blank_as_null(c))
    return F.when(is_decimal_text(t), t.try_cast("double"))


def read_float(c: str | Column) -> Column:
    return read_double(c).try_cast("float")


def read_long(c: str | Column) -> Column:
    """Whole-number text as a 64-bit integer without passing through double.

    Ids reach 18 digits, beyond the 53 bits a double holds exactly, so the
    text goes through a wide decimal. Text with a fraction gives NULL.
    """
    t = _trim(blank_as_null(c))
    return F.when(t.rlike(WHOLE_PATTERN), t.try_cast("decimal(38,10)").try_cast("bigint"))


def read_int_truncated(c: str | Column) -> Column:
    """Numeric text as a 32-bit integer, truncating toward zero (2.7 -> 2)."""
    t = _trim(blank_as_null(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(38,10)").try_cast("int"))


def strip_currency(c: str | Column) -> Column:
    """Delete every dollar sign and comma, nothing else."""
    return F.translate(_col(c), "$,", "")


def percent_fraction(c: str | Column) -> Column:
    """'97%' -> 0.97; 'N/A', blank, NULL or other text -> NULL."""
    t = _trim(blank_as_null(c))
    num = F.regexp_extract(t, r"^([0-9]+(\.[0-9]*)?)\s*%$", 1)
    return F.when(num != "", num.try_cast("double") / 100.0)
