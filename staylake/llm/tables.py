"""Stored intermediate tables and the word definition the operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.sources.tables import fresh_output_dir

# A word is a run of characters other than space, tab, newline, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"
MARKS = 2**24  # bits that say which keys may occur; 2 MB, however many keys there are


def stored(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder of the shared folder and read it back.

    This cuts the lineage: an executor lost later costs a read of these
    files, not a repeat of the work. Spark also learns the table's size, so
    it can plan a broadcast where the table is small and a shuffle where not.
    """
    path = fresh_output_dir(df.sparkSession, job)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def maybe_among(rows: DataFrame, key: Column, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose ``key`` may be in the one column of ``keys``, or with ``left_anti`` those where it surely is not.

    A join that follows then shuffles few rows besides those it needs. The
    keys travel as a bit map of bounded size, so some rows pass that a join
    would drop, but none is missed. Null keys are in no table.
    """

    def mark(of: Column) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(MARKS))

    marks = keys.select(mark(F.col(keys.columns[0])).alias("mark"))
    words = marks.groupBy(F.shiftright("mark", 6).alias("_word")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(mark & 63 AS INT))")).alias("_bits"))
    at = mark(key)
    bit = F.getbit(F.col("_bits"), at.bitwiseAND(F.lit(63)).cast("int"))
    return rows.join(F.broadcast(words), key.isNotNull() & (F.shiftright(at, 6) == F.col("_word")) & (bit == 1), how)
