"""Corpus jobs over stored tables: each takes (spark, table_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm import (
    decontamination, language_id, line_dedup, mixing, near_dedup, phrases, pii, quality_rules, secrets, simhash, suffix_dedup, token_counts,
)
from staylake.sources.tables import read_table


def _counts_by_kind(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    """A column ``n_<kind>`` with the number of spans of each kind."""
    names = F.transform(spans, lambda s: s["kind"])
    return [(F.size(names) - F.size(F.array_remove(names, kind))).cast("long").alias(f"n_{kind}") for kind in kinds]


def mix_sources(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    return mixing.mix_report(read_table(spark, table_dir, "documents"))


def judge_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality measurements of each document, and whether the current policy keeps it."""
    ledger = quality_rules.rule_ledger(read_table(spark, table_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("2025-2").alias("kept"), "failures",
    )


def cut_repeated_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """The documents' texts without multi-line chunks that an earlier document has."""
    cut = line_dedup.dedupe_lines(read_table(spark, table_dir, "documents"))
    return cut.select("doc_id", "text", "removed_chunks", (F.col("removed_chunks") > 0).alias("changed"))


def group_near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Near-duplicate group of each document, at a shingle similarity of 0.85."""
    return near_dedup.near_duplicates(read_table(spark, table_dir, "documents"), percent=85)


def scan_secrets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Secrets in each document: counts of the base kinds, their digest and all spans."""
    found = secrets.find_secrets(read_table(spark, table_dir, "documents"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.BASE_KINDS))
    counts = _counts_by_kind(F.col("secrets"), secrets.BASE_KINDS)
    return found.select("doc_id", *counts, F.sha2(secrets.span_text(base), 256).alias("base_sha256"), secrets.span_text(F.col("secrets")).alias("spans"))


def count_document_tokens(spark: SparkSession, table_dir: str, tokenizer: str | None = None, cache: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds ``limit`` tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(read_table(spark, table_dir, "documents"), tokenizer, cache)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def predict_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Language of each document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, table_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.fit(docs.filter(~held_out))
    return language_id.identify(docs, model, [F.col("doc_id"), held_out.alias("held_out")]).drop("familiar")


def find_benchmark_leaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its edit distance."""
    return decontamination.find_leaks(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "benchmark"))


def find_personal_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """Personal data in each document: counts of the patterns' finds, their digest and all spans."""
    found = pii.find_personal_data(read_table(spark, table_dir, "documents"))
    named = F.transform("base", lambda s: F.struct(F.get(F.array(*map(F.lit, pii.KINDS)), s["kind"]).alias("kind")))
    every = pii.span_text(F.concat("base", "added"))
    return found.select("doc_id", *_counts_by_kind(named, pii.KINDS), F.sha2(pii.span_text(F.col("base")), 256).alias("base_sha256"), every.alias("spans"))


def cut_repeated_strings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bytes of each document that repeat an earlier one, and a digest of the rest."""
    cut = suffix_dedup.remove_repeats(read_table(spark, table_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mine_collocations(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, table_dir, "documents"))


def group_similar_fingerprints(spark: SparkSession, table_dir: str) -> DataFrame:
    """SimHash fingerprint of each document, and its group of close ones."""
    return simhash.similar_fingerprints(read_table(spark, table_dir, "documents"))
