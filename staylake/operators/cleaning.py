"""Cleaning scraped listing rows into the typed, labelled listings table.

The chain is: keep the 21 columns the project uses, require a price and a
location, read numbers strictly (quarantining rows whose numeric text does not
read as a number), drop cheap and out-of-area rows, null impossible scores and
add the three taxonomy labels. Every step is a narrow transformation, so the
whole chain compiles into one stage with no shuffle and stays in generated
code; only ``distinct_listing_rows`` (one row per listing and scrape file)
shuffles, hashing on the listing key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.text import blank_as_null, read_double, read_int_truncated, read_long, strip_currency

# Raw column, output column, output type. Order is the output order of the
# clean listings table (before the three labels and the lineage column).
LISTING_COLUMNS: list[tuple[str, str, str]] = [
    ("id", "listing_id", "bigint"),
    ("host_id", "host_id", "bigint"),
    ("latitude", "latitude", "double"),
    ("longitude", "longitude", "double"),
    ("neighbourhood_group_cleansed", "neighbourhood_group_cleansed", "string"),
    ("review_scores_rating", "rating_score", "float"),
    ("review_scores_accuracy", "accuracy_score", "float"),
    ("review_scores_cleanliness", "cleanliness_score", "float"),
    ("review_scores_checkin", "checkin_score", "float"),
    ("review_scores_communication", "communication_score", "float"),
    ("review_scores_location", "location_score", "float"),
    ("review_scores_value", "value_score", "float"),
    ("reviews_per_month", "reviews_per_month", "float"),
    ("number_of_reviews", "number_of_reviews", "int"),
    ("price", "price", "float"),
    ("minimum_nights", "minimum_nights", "int"),
    ("maximum_nights", "maximum_nights", "int"),
    ("property_type", "property_type", "string"),
    ("amenities", "amenities", "string"),
    ("accommodates", "accommodates", "int"),
    ("beds", "beds", "int"),
]
SCORE_COLUMNS = [out for raw, out, _ in LISTING_COLUMNS if out.endswith("_score")]
NUMERIC_COLUMNS = [raw for raw, _, kind in LISTING_COLUMNS if kind != "string"]
LABEL_COLUMNS = ["property_category", "accommodation_type", "property_subtype"]
CLEAN_COLUMNS = [out for _, out, _ in LISTING_COLUMNS] + LABEL_COLUMNS + ["snapshot_file"]
CLEAN_SCHEMA_DDL = ", ".join([f"{out} {kind}" for _, out, kind in LISTING_COLUMNS] + [f"{c} string" for c in LABEL_COLUMNS] + ["snapshot_file string"])

# Defaults of the published cleaning rules.
MIN_PRICE = 10.0
LAT_RANGE = (52.3, 52.7)
LON_RANGE = (13.0, 13.8)
SCORE_RANGE = (0.0, 5.0)
OUTPUT_FILES = 6


def select_columns(df: DataFrame, columns: Sequence[str] | None = None, keep: Sequence[str] = ("snapshot_file",)) -> DataFrame:
    """Keep the listing columns in a fixed order; a missing one is an error."""
    columns = list(columns or [raw for raw, _, _ in LISTING_COLUMNS])
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"listing input lacks columns: {missing}")
    return df.select(*columns, *[k for k in keep if k in df.columns and k not in columns])


def numeric_text(raw: str) -> Column:
    """The text a numeric column is read from (price loses $ and commas)."""
    c = blank_as_null(raw)
    return strip_currency(c) if raw == "price" else c


_READERS = {"bigint": read_long, "int": read_int_truncated, "double": read_double, "float": read_double}


def unreadable_condition(raw: str) -> Column:
    """True when the column holds text that does not fit its type."""
    t, kind = numeric_text(raw), next(kind for name, _, kind in LISTING_COLUMNS if name == raw)
    return t.isNotNull() & _READERS[kind](t).isNull()


def readable_row_condition(columns: Sequence[str] = NUMERIC_COLUMNS) -> Column:
    cond = F.lit(True)
    for raw in columns:
        cond = cond & ~unreadable_condition(raw)
    return cond


RENAMES = {raw: out for raw, out, _ in LISTING_COLUMNS if raw != out}


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """id -> listing_id and review_scores_<x> -> <x>_score (or a given map)."""
    mapping = {k: v for k, v in (mapping or RENAMES).items() if k in df.columns}
    return df.withColumnsRenamed(mapping)


def cast_columns(df: DataFrame, on_error: str = "null") -> DataFrame:
    """Read every listing column into its output type and name.

    Ids are read through a wide decimal so 18-digit ids keep every digit; the
    int columns truncate toward zero; floats and doubles keep NaN. With
    ``on_error="null"`` text that does not read gives NULL (callers
    quarantine it first); with ``on_error="fail"`` the job stops on it.
    """
    if on_error == "fail":
        bad = df.filter(~readable_row_condition()).limit(1).collect()
        if bad:
            raise ValueError(f"unreadable number in listing row {bad[0].asDict()}")
    elif on_error != "null":
        raise ValueError("on_error must be 'null' or 'fail'")
    exprs = []
    for raw, out, kind in LISTING_COLUMNS:
        t = numeric_text(raw)
        e = _READERS[kind](t).cast(kind) if kind in _READERS else blank_as_null(raw)
        exprs.append(e.alias(out))
    rest = [c for c in df.columns if c not in {raw for raw, _, _ in LISTING_COLUMNS}]
    return df.select(*exprs, *rest)


DECIMAL_RE = r"^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$"
WHOLE_RE = r"^[+-]?[0-9]+(\\.0*)?$"
NAN_RE = r"^(?i)nan$"
BLANKS_SQL = r"' \t\n\r\u000c\u000b\u00a0'"


def _q(name: str) -> str:
    return f"`{name}`"


def trimmed_text_sql(raw: str) -> str:
    """Trimmed text a column is read from; NULL when blank (price loses $ and ,)."""
    c = _q(raw)
    src = f"translate({c}, '$,', '')" if raw == "price" else c
    return f"CASE WHEN btrim({c}, {BLANKS_SQL}) <> '' THEN btrim({src}, {BLANKS_SQL}) END"


def _value_sql(t: str, kind: str) -> str:
    """The value of trimmed text in a column's type; NULL where it does not fit.

    Ids must be whole, the int columns drop a fraction, and only the float
    and double columns know NaN.
    """
    if kind == "bigint":
        return f"CASE WHEN {t} RLIKE '{WHOLE_RE}' THEN try_cast(try_cast({t} AS DECIMAL(38,10)) AS BIGINT) END"
    if kind == "int":
        return f"CASE WHEN {t} RLIKE '{DECIMAL_RE}' THEN try_cast(try_cast({t} AS DECIMAL(38,10)) AS INT) END"
    number = f"CASE WHEN {t} RLIKE '{DECIMAL_RE}' OR {t} RLIKE '{NAN_RE}' THEN try_cast({t} AS DOUBLE) END"
    return number if kind == "double" else f"CAST({number} AS FLOAT)"


def _label_sql(rules, default: str, column: str = "property_type") -> str:
    import re as _re

    parts = []
    for keywords, label in rules:
        pattern = "|".join(_re.escape(k.lower()) for k in keywords).replace("\\", "\\\\")
        parts.append(f"WHEN lower({column}) RLIKE '{pattern}' THEN '{label}'")
    return "CASE " + " ".join(parts) + f" ELSE '{default}' END"


def flag_listing_rows(raw: DataFrame) -> DataFrame:
    """Raw rows typed, with the funnel flags ``_present``, ``_readable``, ``_clean``.

    Projections written as SQL text: (1) trimmed, blank-as-NULL text per
    column, (2) typed values, (3) whether every text gave a value, (4) score
    ranges and the final keep flag. Each value is computed once per row, and the plan stays
    small, so it analyses and compiles quickly.
    """
    from staylake.functions import taxonomy as T

    listing_raw = {r for r, _, _ in LISTING_COLUMNS}
    rest = [c for c in raw.columns if c not in listing_raw]
    texts = [f"{trimmed_text_sql(r)} AS {_q('_t_' + r)}" for r, _, kind in LISTING_COLUMNS if kind != "string"]
    strings = [f"CASE WHEN btrim({_q(r)}, {BLANKS_SQL}) <> '' THEN {_q(r)} END AS {_q(out)}" for r, out, kind in LISTING_COLUMNS if kind == "string"]
    stage1 = raw.selectExpr(*texts, *strings, *[_q(c) for c in rest])
    numeric = [(f"`_t_{r}`", _q(out)) for r, out, kind in LISTING_COLUMNS if kind != "string"]
    readable = " AND ".join(f"({text} IS NULL OR {value} IS NOT NULL)" for text, value in numeric)
    present = "(`_t_price` IS NOT NULL AND ((`_t_latitude` IS NOT NULL AND `_t_longitude` IS NOT NULL) OR `neighbourhood_group_cleansed` IS NOT NULL))"
    values = [
        (_value_sql(f"`_t_{r}`", kind) if kind != "string" else _q(out)) + f" AS {_q(out)}" for r, out, kind in LISTING_COLUMNS
    ]
    typed = stage1.selectExpr(*values, f"{present} AS _present", *[text for text, _ in numeric], *[_q(c) for c in rest])
    stage2 = typed.withColumn("_readable", F.expr(readable))
    lo, hi = SCORE_RANGE
    scores = {out: f"CASE WHEN {_q(out)} BETWEEN CAST({lo} AS FLOAT) AND CAST({hi} AS FLOAT) THEN {_q(out)} END" for out in SCORE_COLUMNS}
    keep = (
        f"_present AND _readable AND coalesce(price > CAST({MIN_PRICE} AS FLOAT)"
        f" AND latitude BETWEEN {LAT_RANGE[0]} AND {LAT_RANGE[1]} AND longitude BETWEEN {LON_RANGE[0]} AND {LON_RANGE[1]}, false)"
    )
    cols = [f"{scores[out]} AS {_q(out)}" if out in scores else _q(out) for _, out, _ in LISTING_COLUMNS]
    labels = [
        f"{_label_sql(T.PROPERTY_CATEGORY_RULES, T.PROPERTY_CATEGORY_DEFAULT)} AS property_category",
        f"{_label_sql(T.ACCOMMODATION_TYPE_RULES, T.ACCOMMODATION_TYPE_DEFAULT)} AS accommodation_type",
        f"{_label_sql(T.PROPERTY_SUBTYPE_RULES, T.PROPERTY_SUBTYPE_DEFAULT)} AS property_subtype",
    ]
    return stage2.selectExpr(*cols, *labels, "_present", "_readable", f"{keep} AS _clean", *[_q(c) for c in rest])


def clean_listings(raw: DataFrame) -> DataFrame:
    """Scraped text rows -> the clean listings table (24 columns + lineage).

    One row per surviving input row; repeated rows are kept. The input must
    carry ``snapshot_file`` for lineage (a constant NULL column is used when
    it does not).
    """
    if "snapshot_file" not in raw.columns:
        raw = raw.withColumn("snapshot_file", F.lit(None).cast("string"))
    flagged = flag_listing_rows(select_columns(raw))
    return flagged.filter("_clean").select(*CLEAN_COLUMNS)


def quarantine_rows(raw: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """One row per (row, column) whose numeric text is no number or does not fit its type.

    Only rows that pass the presence rule are considered, as those are the
    rows the strict cast would otherwise stop on. Written as SQL text over
    the trimmed values, so the check of each column is built once.
    """
    if "snapshot_file" not in raw.columns:
        raw = raw.withColumn("snapshot_file", F.lit(None).cast("string"))
    texts = [f"{trimmed_text_sql(c)} AS {_q('_t_' + c)}" for c in dict.fromkeys([*columns, "price", "latitude", "longitude"])]
    staged = raw.selectExpr(
        "id AS listing_id_text", "snapshot_file", *texts, *[f"{_q(c)} AS {_q('_v_' + c)}" for c in columns],
        f"CASE WHEN btrim(neighbourhood_group_cleansed, {BLANKS_SQL}) <> '' THEN neighbourhood_group_cleansed END AS _group",
    )
    present = "(`_t_price` IS NOT NULL AND ((`_t_latitude` IS NOT NULL AND `_t_longitude` IS NOT NULL) OR _group IS NOT NULL))"
    kinds = {r: kind for r, _, kind in LISTING_COLUMNS}
    checks = ", ".join(
        f"CASE WHEN `_t_{c}` IS NOT NULL AND ({_value_sql(f'`_t_{c}`', kinds[c])}) IS NULL "
        f"THEN named_struct('column_name', '{c}', 'value', `_v_{c}`) END"
        for c in columns
    )
    bad = staged.filter(present).selectExpr("listing_id_text", "snapshot_file", f"filter(array({checks}), x -> x IS NOT NULL) AS _bad")
    return bad.selectExpr("listing_id_text", "snapshot_file", "inline(_bad)")


def row_funnel(raw: DataFrame, by: Sequence[str] = ("snapshot_file",)) -> DataFrame:
    """Row counts per group: raw, after presence, quarantined, final."""
    flagged = flag_listing_rows(select_columns(raw))
    return (
        flagged.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(F.col("_present")).alias("after_presence"),
            F.count_if(F.col("_present") & ~F.col("_readable")).alias("quarantined"),
            F.count_if(F.col("_clean")).alias("final_rows"),
        )
        .select(*by, "raw_rows", "after_presence", "quarantined", "final_rows")
    )


def distinct_listing_rows(raw: DataFrame) -> DataFrame:
    """One raw row per (id, snapshot_file); copies agree in every column."""
    return raw.dropDuplicates(["id", "snapshot_file"])


def clean_distinct_listings(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Clean listings with repeated deliveries counted once.

    ``extra`` names raw columns to carry along (read as text), for analyses
    that need columns the clean table drops, e.g. availability_365.
    """
    base = distinct_listing_rows(raw)
    if extra:
        base = base.withColumns({f"_x_{c}": F.col(c) for c in extra})
    if "snapshot_file" not in base.columns:
        base = base.withColumn("snapshot_file", F.lit(None).cast("string"))
    keep_cols = [raw_c for raw_c, _, _ in LISTING_COLUMNS] + ["snapshot_file"] + [f"_x_{c}" for c in extra]
    flagged = flag_listing_rows(base.select(*keep_cols))
    out = flagged.filter("_clean").select(*CLEAN_COLUMNS, *[F.col(f"_x_{c}").alias(c) for c in extra])
    return out
