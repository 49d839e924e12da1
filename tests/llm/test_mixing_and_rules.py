"""The mix's targets and totals, the quality ledger, and the whole pipeline."""

from __future__ import annotations

import re
from collections import Counter

import pytest

import corpus_pipeline
from conftest import data_dir
from samples import documents, odd_texts, prose
from staylake.llm import mixing, quality_rules


def _plain_targets(sizes: dict, weights=(5, 2, 1), cap=3) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: set = set()
    while True:
        rest = sum(sizes.values()) - sum(cap * sizes[s] for s in full)
        open_weight = sum(w for s, w in weight.items() if s not in full)
        target = {s: cap * sizes[s] if s in full else rest * weight[s] / open_weight for s in names}
        over = {s for s in names if target[s] > cap * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_meets_its_targets(spark):
    texts = {i: prose(i, 5 + i % 40) for i in range(600)} | {700: None, 701: ""}
    sources = {i: ("small" if i < 12 else "hot" if i < 400 else f"s{i % 3}") for i in range(580)}
    docs = documents(spark, texts, sources=sources)
    rows = mixing.mix_report(docs).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        source = sources.get(r.doc_id)
        assert r.size == len((texts[r.doc_id] or "").split()) and r.taken <= 3 * r.size
        size[source] += r.size
        taken[source] += r.taken
        target[source] = r.target
    assert target == pytest.approx(_plain_targets(size))
    assert all(abs(taken[s] - target[s]) <= 25 for s in target)
    assert sorted(rows) == sorted(mixing.mix_report(docs.repartition(7)).collect())
    mixed = {r.doc_id: r.mix_repeats for r in mixing.mix_documents(docs).collect()}
    assert mixed == {r.doc_id: r.taken // r.size for r in rows if r.taken} | {i: n for i, n in mixed.items() if i >= 700}
    assert mixing.mix_report(documents(spark, {})).count() == 0


def _plain_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = list(zip(words, words[1:], words[2:]))
    count = Counter(grams)
    spots = {i + k for i, g in enumerate(grams) if count[g] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(spots)


def test_measures_match_a_plain_version(spark):
    texts = {1: prose(1, 80) + "\n" + prose(1, 30), 2: "a b c a b c a b", 3: "a a a a", 4: "# x\n# x\n\n \n# x", 5: "a b"} | odd_texts()
    docs = documents(spark, texts)
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality_rules.measure(docs).collect()}
    assert got == {i: _plain_measures(t) for i, t in texts.items()}


def test_ablations_count_what_a_rule_alone_rejects(spark):
    texts = {1: "short", 2: prose(1, 60) + " #" * 10, 3: prose(2, 60), 4: "a b c " * 30, 5: "# " * 5}
    ledger = quality_rules.rule_ledger(documents(spark, texts))
    assert {r.doc_id for r in ledger.filter(quality_rules.passes("2025-1")).collect()} == {3}
    assert {r.doc_id for r in ledger.filter(quality_rules.passes("base")).collect()} == {2, 3}
    costs = {r.rule: (r.failing, r.failing_alone) for r in quality_rules.policy_ablations(ledger, "2025-1").collect()}
    assert costs["symbols"] == (2, 1) and costs["few_words"] == (2, 1) and costs["repeated_phrases"][1] == 1


def test_pipeline_keeps_clean_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    table_dir = data_dir("sf0.001")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, table_dir)
        assert kept.columns == docs.columns, name
        before, after = docs.count(), kept.count()
        assert 0.8 * before <= after <= before, name
        docs = spark.createDataFrame(kept.toPandas(), docs.schema)
    assert "mix_repeats" in corpus_pipeline.mix_to_weights(spark, docs, table_dir).columns
    empty = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, table_dir).count() == 0, name
