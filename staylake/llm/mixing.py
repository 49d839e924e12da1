"""Mixing sources to target weights without sorting the documents.

Every document has a mark, a hash spread evenly over 48 bits. A source whose
target is ``k`` times its size plus a rest takes all its documents ``k``
times, and once more those whose mark lies under a threshold. The threshold
comes from nested histograms: word totals by source and leading bits of the
mark show in which bucket the budget ends, and only that bucket is divided
further, until a bucket is a single mark. Totals are aggregated before
the shuffle, so a source holding most rows costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.llm.tables import WORD, stored

MARK_BITS = 48
LEVEL_BITS = 16
PASSES = 4


def _mark(doc_id: str, text: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.col(text)), 64 - MARK_BITS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Target words per source from (source, source_size), one row each.

    Sources in code point order (null last) take ``weights`` in turn and
    share the total in that proportion. A target stops at ``max_repeats``
    times the source's size and the excess goes to the others by weight. The
    level at which all targets are ``least(level * weight, cap)`` and add up
    to the total is the largest of the levels reached by capping the first
    0, 1, 2, ... sources in the order of cap by weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    levels = (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
        .withColumn("cap", F.col("source_size") * max_repeats)
        .withColumn("rest", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("level", F.max(F.col("rest") / F.col("open")).over(everything))
    )
    target = F.least(F.col("level") * F.col("weight"), F.col("cap").cast("double"))
    return levels.select("source", "source_size", target.alias("target"))


def mix_thresholds(sized: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """What each source contributes, from (source, size, mark) per document.

    Returns (source, source_size, target, repeats, threshold, skipped):
    documents are taken ``repeats`` times, those with a mark up to
    ``threshold`` that is not in ``skipped`` once more. The document at which
    a budget ends is mostly too long for what is left, so it is skipped and
    the search goes on behind it; the last one goes in if that ends nearer.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, max_repeats), "mix-targets")
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("repeats", repeats.cast("int"))
    open_ended = F.lit(2**MARK_BITS)
    # Marks over ``past`` are still open; those in ``skipped`` did not fit the budget.
    state = targets.select(
        F.col("source").alias("of"),
        F.lit(-1).cast("long").alias("past"),
        (F.col("target") - F.col("repeats") * F.col("source_size")).alias("budget"),
        F.array().cast("array<bigint>").alias("skipped"),
    )
    for left in range(PASSES - 1, -1, -1):
        ended = _where_budget_ends(sized, state).withColumnRenamed("of", "found")
        joined = state.join(ended, F.col("of").eqNullSafe(F.col("found")), "left")
        skip = F.col("bucket").isNotNull() if left else F.col("rest") * 2 < F.col("words")
        state = stored(
            joined.select(
                "of",
                F.coalesce("bucket", open_ended).alias("past"),
                F.coalesce("rest", F.lit(0.0)).alias("budget"),
                F.when(skip, F.array_append("skipped", F.col("bucket"))).otherwise(F.col("skipped")).alias("skipped"),
            ),
            "mix-search",
        )
    joined = targets.join(state, F.col("source").eqNullSafe(F.col("of")))
    return stored(joined.select("source", "source_size", "target", "repeats", F.col("past").alias("threshold"), "skipped"), "mix-thresholds")


def _where_budget_ends(sized: DataFrame, state: DataFrame) -> DataFrame:
    """Per source the mark at which its budget runs out: (of, bucket, rest, words).

    ``rest`` is what the budget still holds before that mark, ``words`` the
    size of the mark's documents. Sources whose open documents all fit in
    the budget have no row.
    """
    search = state.select("of", "past", "budget", F.lit(0).cast("long").alias("bucket"))
    for shift in range(MARK_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        same = F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("mark", shift + LEVEL_BITS) == F.col("bucket"))
        inside = sized.join(search, same & (F.col("mark") > F.col("past")))
        totals = inside.groupBy("of", "past", "budget", F.shiftright("mark", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        up_to = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        found = totals.withColumn("up_to", up_to).filter((F.col("up_to") > F.col("budget")) & (F.col("up_to") - F.col("words") <= F.col("budget")))
        search = stored(found.select("of", "past", (F.col("budget") - F.col("up_to") + F.col("words")).alias("budget"), "bucket", "words"), "mix-buckets")
    return search.select("of", "bucket", F.col("budget").alias("rest"), "words")


def _measured(docs: DataFrame, doc_id: str, text: str, source: str) -> DataFrame:
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), size.alias("size"), _mark(doc_id, text).alias("mark"))


def _apply(marked: DataFrame, thresholds: DataFrame) -> DataFrame:
    limits = thresholds.withColumnRenamed("source", "of")
    joined = marked.join(limits, F.col("source").eqNullSafe(F.col("of")))
    once_more = (F.col("mark") <= F.col("threshold")) & ~F.array_contains("skipped", F.col("mark"))
    return joined.withColumn("times", F.col("repeats") + F.when(once_more, 1).otherwise(0))


def mix_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """One row per document: (doc_id, size, source_size, target, taken).

    ``size`` is the document's number of words, ``taken`` the words the mix
    takes from it, repeats counted: a whole multiple of ``size`` and at most
    ``max_repeats`` times it. The choice depends on the content alone, so a
    rerun agrees. A null text has size 0; a null source is a source of its
    own; repeated rows share one mark and are taken alike; an empty table
    gives no rows; other columns are ignored.
    """
    sized = stored(_measured(docs, doc_id, text, source), "mix-sizes")
    chosen = _apply(sized, mix_thresholds(sized, weights, max_repeats))
    return chosen.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """The documents the mix takes, all columns kept, with ``mix_repeats``.

    ``mix_repeats`` says how often a document is to be read in training; a
    column of that name in the input is replaced. Documents not taken go.
    """
    thresholds = mix_thresholds(stored(_measured(docs, doc_id, text, source), "mix-sizes"), weights, max_repeats)
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "mix_repeats"]).alias("row"), F.col(source).alias("source"), _mark(doc_id, text).alias("mark"))
    return _apply(rows, thresholds).filter("times > 0").select("row.*", F.col("times").alias("mix_repeats"))
