"""Distributed building blocks for exact quantiles, top-k and sampling.

None of these gathers a whole group into one task: quantiles rank distinct
values (one row per group and value), top-k relies on Spark's window group
limit (a partial top-k runs before the shuffle), and exact-size sampling
counts rows per hash bucket before ranking inside a single bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps one copy of each key."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def lower_quantile(df: DataFrame, by: Sequence[str], value: str, q: float, name: str) -> DataFrame:
    """Per group, the smallest value v with at least q of the rows <= v.

    Counts rows per (group, value) first, so the ranking window sees one row
    per distinct value rather than every row.
    """
    per_value = df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_value.withColumns({"_cum": F.sum("_n").over(w), "_tot": F.sum("_n").over(Window.partitionBy(*by))})
    hit = cum.filter(F.col("_cum") >= F.lit(q) * F.col("_tot"))
    return hit.groupBy(*by).agg(F.min(value).alias(name))


def lower_quantiles(df: DataFrame, by: Sequence[str], value: str, qs: dict[str, float]) -> DataFrame:
    """Several lower quantiles at once (one ranking over distinct values)."""
    per_value = df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_value.withColumns({"_cum": F.sum("_n").over(w), "_tot": F.sum("_n").over(Window.partitionBy(*by))})
    aggs = [F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("_tot"), F.col(value))).alias(name) for name, q in qs.items()]
    return cum.groupBy(*by).agg(F.max("_tot").alias("_rows"), *aggs)


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first k rows per group in ``order``, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a partial WindowGroupLimit before
    the exchange, so each map task forwards at most k rows per group.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).filter(F.col(rank_name) <= k)


def global_top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first k rows overall, numbered: a top-k sort, then numbering k rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def exact_fraction_sample(
    df: DataFrame, by: Sequence[str], key: str, fraction: float, seed: int, buckets: int = 4096
) -> DataFrame:
    """Per group, exactly max(1, ceil(fraction * n)) rows chosen uniformly.

    Each row gets a seeded hash; a row is chosen when its hash is among the
    group's k smallest. Rows are counted per (group, hash bucket), the
    cumulative counts over buckets give the cut bucket, and only that one
    bucket is ranked row by row. The choice depends on the seed and the keys
    only, so the same input gives the same sample.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    scored = df.withColumns({"_h": h, "_b": F.pmod(h, F.lit(buckets))})
    # Rows are ordered by (bucket, hash, key), a seeded random order.
    counts = scored.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumns({"_cum": F.sum("_n").over(wb), "_tot": F.sum("_n").over(Window.partitionBy(*by))})
    counts = counts.withColumn("_k", F.greatest(F.lit(1), F.ceil(F.lit(fraction) * F.col("_tot"))))
    counts = counts.withColumn("_before", F.col("_cum") - F.col("_n"))
    plan = counts.filter(F.col("_before") < F.col("_k")).select(*by, "_b", "_before", "_k", "_n")
    joined = null_safe_join(scored, plan, [*by, "_b"], "inner")
    full = joined.filter(F.col("_before") + F.col("_n") <= F.col("_k"))
    partial = joined.filter(F.col("_before") + F.col("_n") > F.col("_k"))
    wr = Window.partitionBy(*by, "_b").orderBy("_h", key)
    partial = partial.withColumn("_r", F.row_number().over(wr)).filter(F.col("_before") + F.col("_r") <= F.col("_k")).drop("_r")
    return full.unionByName(partial).drop("_h", "_b", "_before", "_k", "_n")
