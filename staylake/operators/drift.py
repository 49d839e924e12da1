"""How the columns of a table shift from one delivered file to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.text import BLANKS

LONG_TEXT = 32  # bytes; longer values are compared by their SHA-256 digest


def _mark(column: str) -> Column:
    """A filled value, or the digest of a long one; null where there is none."""
    text = F.col(column).cast("string")
    filled = F.when(F.btrim(text, F.lit(BLANKS)) != "", text)
    return F.when(F.octet_length(filled) > LONG_TEXT, F.sha2(filled, 256)).otherwise(filled)


def column_drift(rows: DataFrame, file: str = "snapshot_file", key: str = "id") -> DataFrame:
    """Filling and values of every column per file, against the file before it by name.

    Returns (snapshot_file, column_name, filled_share, distinct_values,
    filled_change, unseen_share). Rows equal in ``key`` and ``file`` count
    once. A value is filled if it is neither null nor white space.
    ``unseen_share`` is the share of the filled values that the same column
    of the file before does not have. The table is read once: all columns
    become (column, value) rows, and a value is looked up in its
    neighbouring file by one window over the few files that hold it.
    """
    columns = [c for c in rows.columns if c != file]
    marked = rows.select(F.col(file).alias("file"), F.col(key).alias("_key"), *[_mark(c).alias(c) for c in columns]).dropDuplicates(["file", "_key"])
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in columns]))
    values = marked.select("file", cells.alias("cell")).groupBy("file", "cell.name", "cell.value").agg(F.count(F.lit(1)).alias("n"))

    files = rows.select(F.col(file).alias("file")).distinct()
    order = Window.orderBy("file")  # one row per file
    before = files.select("file", F.lag("file").over(order).alias("before"))
    known = values.join(before, "file")
    last = F.lag("file").over(Window.partitionBy("name", "value").orderBy("file"))
    seen = known.withColumns({"filled": F.col("value").isNotNull(), "seen": last.eqNullSafe(F.col("before"))})
    per_column = seen.groupBy("file", "before", "name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("filled"), F.col("n"))), F.lit(0)).alias("filled"),
        F.count_if("filled").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("filled") & ~F.col("seen"), F.col("n"))), F.lit(0)).alias("unseen"),
    )
    share = F.col("filled") / F.col("rows")
    change = share - F.lag(share).over(Window.partitionBy("name").orderBy("file"))
    unseen = F.when(F.col("before").isNotNull() & (F.col("filled") > 0), F.col("unseen") / F.col("filled"))
    return per_column.select(
        F.col("file").alias("snapshot_file"), F.col("name").alias("column_name"), share.alias("filled_share"), "distinct_values",
        change.alias("filled_change"), unseen.alias("unseen_share"),
    )
