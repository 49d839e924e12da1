"""Spelling variants of words: pairs one edit apart, and the form each word stands for.

Asymmetric q-chunks find the pairs. One word contributes two disjoint chunks,
its halves; one edit leaves at least one of them whole. The other word
contributes the grams of that length at the places where a whole half can
lie: at the same place, or shifted by the difference in length, which is one
at most. Chunks and grams meet in an equi-join, and the survivors are checked
by their edit distance. Each word needs two chunks and six grams, however
long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.tables import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(docs: DataFrame, text: str = "text", least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n): runs of Latin letters, A to Z lower-cased, with their occurrences in all texts.

    Null, empty and letterless texts have no words. Words are counted as
    written first, so capitals are changed once per spelling.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(text, F.lit(LETTERS), 0)).alias("run")).filter(F.length("run") >= least_letters)
    spelt = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    words = spelt.groupBy(F.translate("run", CAPITALS, CAPITALS.lower()).alias("word")).agg(F.sum("n").alias("n"))
    return words.filter(F.col("n") >= least_count)


def _half(length: Column, second: bool) -> tuple[Column, Column]:
    """Where a half of a word begins (from 1), and its length."""
    first = F.floor(length / 2).cast("int")
    return (first + 1, length - first) if second else (F.lit(1), first)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all ordered pairs exactly one edit apart.

    An edit inserts, deletes or replaces one character. ``words`` holds each
    word once, with its count ``n``.
    """
    own = F.length("word")
    chunks, grams = [], []
    for second in (False, True):
        start, size = _half(own, second)
        chunks.append(F.struct(F.lit(second).alias("second"), own.alias("length"), F.substring("word", start, size).alias("piece")))
        for shift in (-1, 0, 1):
            start, size = _half(own - shift, second)
            place = start + shift if second else start
            grams.append(F.struct(F.lit(second).alias("second"), (own - shift).alias("length"), F.substring("word", place, size).alias("piece")))
    left = words.select("word", "n", F.inline(F.array(*chunks)))
    right = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.inline(F.array(*grams)))
    met = left.join(right, ["second", "length", "piece"]).filter("word <> near")
    head = F.floor(F.length("word") / 2).cast("int")
    repeated = F.col("second") & (F.substring("word", F.lit(1), head) == F.substring("near", F.lit(1), head))
    return met.filter(~repeated & (F.levenshtein("word", "near", 1) == 1)).select("word", "n", "near", "near_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from each word ends.

    ``forms`` (word, form) must not run in circles. Each round doubles the
    steps taken, so the rounds grow with the logarithm of the longest way.
    """
    ways = stored(forms.select("word", F.col("form").alias("root")), "spelling-ways")
    while True:
        onward = ways.toDF("at", "next")
        joined = ways.join(onward, F.col("root") == F.col("at"), "left")
        further = stored(joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-ways")
        ways = further.drop("moved")
        if further.filter("moved").isEmpty():
            return ways


def spelling_variants(docs: DataFrame, text: str = "text", ratio: int = 2) -> DataFrame:
    """The form that each word of the texts is a variant of.

    Returns one row per word of five letters or more that occurs three times
    or more: (word, form, root, n, n_near, form_n). ``form`` is the near word
    with most occurrences, the first in character order among equals, if it
    has ``ratio`` times the word's own or more; otherwise it is null.
    ``root`` is where the forms lead. A table without words gives no rows.
    """
    words = stored(count_words(docs, text), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy(F.col("word").alias("of")).agg(F.count(F.lit(1)).alias("n_near"), best)
    ranked = words.join(near, F.col("word") == F.col("of"), "left").withColumn("known", -F.col("best.less") >= ratio * F.col("n"))
    picked = [F.when(F.col("known"), value).alias(name) for name, value in (("form", F.col("best.form")), ("form_n", -F.col("best.less")))]
    formed = stored(ranked.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *picked), "spelling-forms")
    roots = last_forms(formed.filter("form IS NOT NULL")).withColumnRenamed("word", "of")
    joined = formed.join(roots, F.col("word") == F.col("of"), "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
