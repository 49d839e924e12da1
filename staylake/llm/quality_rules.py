"""Quality rules as a ledger of failure bits, judged by versioned policies.

The texts are measured once. Each rule turns the measurements into one bit,
set where a document fails it, and the ledger keeps the bits beside the
measurements. A policy is a mask of rules: changing it, or asking what each
of its rules costs, reads the ledger and never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.tables import WORD

# Rule name -> SQL condition under which a document fails; the position is the bit.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "2 * word_chars < 5 * n_words",
    "long_words": "word_chars > 15 * n_words",
}
BASE_RULES = ("few_words", "repeated_phrases")
POLICIES = {
    "base": BASE_RULES,
    "2025-1": (*BASE_RULES, "symbols", "repeated_lines"),
    "2025-2": tuple(RULES),
}


def rule_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << i for i, name in enumerate(RULES) if name in rules)


def measure(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words).

    A word inside a three-word phrase that the text has twice or more counts
    as repeated. The phrases' hashes are compared as a set first; only where
    one occurs twice are they sorted with their positions, so the work stays
    near linear in the text. Arrays read inside a lambda are columns of an
    earlier projection: they are computed once per row, not per element.
    """
    words, grams, placed, spots = F.col("_words"), F.col("_grams"), F.col("_placed"), F.col("_spots")

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["gram"] == b["gram"], F.lit(False))

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    rows = rows.select(
        "doc_id",
        F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)).alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORD)).alias("_lines"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    gram = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    rows = rows.select(
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        gram.alias("_grams"),
    )
    kept = ["doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    sorted_grams = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("at"))))
    rows = rows.select(*kept, F.when(F.size(F.array_distinct(grams)) < F.size(grams), sorted_grams).alias("_placed"))
    twice = F.filter(placed, lambda x, i: same(x, F.get(placed, i - 1)) | same(x, F.get(placed, i + 1)))
    rows = rows.select(*kept, F.sort_array(F.transform(twice, lambda x: x["at"])).alias("_spots"))
    # Each phrase covers three words, less where the next one starts sooner.
    covered = F.aggregate(F.transform(spots, lambda at, i: F.least(F.lit(3), F.get(spots, i + 1) - at)), F.lit(0), lambda a, b: a + b)
    return rows.select(*kept, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def rule_ledger(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The measurements with ``failures``, a bit for each rule a document fails.

    A null text counts as empty and fails ``few_words``; rows are judged one
    by one, so repeated rows agree; other columns are ignored.
    """
    bits = [F.when(F.expr(condition), 1 << i).otherwise(0) for i, condition in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measure(docs, doc_id, text).withColumn("failures", total.cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row passes the named policy."""
    return F.col("failures").bitwiseAND(rule_mask(POLICIES[policy])) == 0


def policy_ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy costs: (rule, failing, failing_alone).

    ``failing_alone`` documents would be kept if the rule were dropped. The
    ledger is first counted by failure bits, at most one row for each
    combination of rules.
    """
    mask = rule_mask(POLICIES[policy])
    counts = ledger.groupBy(F.col("failures").bitwiseAND(mask).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_mask((r,))).cast("long").alias("bit")) for r in POLICIES[policy]]))
    each = counts.select("bits", "n", rules.alias("r")).select("bits", "n", "r.*")
    failing = F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0))
    return each.groupBy("rule").agg(failing.alias("failing"), F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("failing_alone"))
