"""Collocations, spelling variants and SimHash groups against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from samples import documents, odd_texts, prose
from staylake.llm import phrases, simhash, spelling


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _collocations(rows, least, top):
    found = []
    for lang in {lang for lang, _ in rows}:
        counts, total = Counter(), 0
        for piece in (p for own, text in rows if own == lang for p in re.split("[.,;:!?\n-\r]", _lower(text))):
            words = re.findall("[^ \t]+", piece)
            total += len(words)
            counts.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in candidates.items():
            inside = any(100 * b >= 80 * a for q, b in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if not inside:
                score, _, left, right = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, i, p.decode(), -a, left, right, total, -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("block_bytes", [phrases.BLOCK_BYTES, 300])
def test_collocations_match_plain_counts(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(phrases, "BUCKET_WORDS", block_bytes)
    rng = random.Random(4)
    texts = {i: " ".join(rng.choice(["New", "york", "city", "hall", "the", "red,", "é", "tea\t", "cup.", "a;b"]) for _ in range(80)) for i in range(40)}
    texts |= odd_texts() | {97: "one\x00two one\x00two", 98: ".,;:!?\r\n"}
    langs = {i: ("en", "fr", None)[i % 3] for i in texts}
    got = phrases.collocations(documents(spark, texts, langs), least=5, top=25).collect()
    assert sorted(map(tuple, got)) == _collocations([(langs[i] or "und", t) for i, t in texts.items()], 5, 25)


def test_phrases_are_not_stored_once_for_each_block(spark, monkeypatch):
    stored, rows = phrases.stored, []

    def noted(df, *options):
        table = stored(df, *options)
        rows.append(table.count())
        return table

    monkeypatch.setattr(phrases, "stored", noted)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 300)
    text = " ".join(f"word{i}" for i in range(60))
    found, _ = phrases.frequent_phrases(documents(spark, dict.fromkeys(range(50), text)))
    assert found.count() == 60 + 59 + 58 + 57
    assert sum(rows) < 2_000  # 50 blocks with 234 phrases each


def test_collocations_of_nothing(spark):
    assert phrases.collocations(documents(spark, {})).collect() == []
    assert phrases.collocations(documents(spark, {1: None, 2: "one"})).collect() == []


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def _variants(texts):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", _lower(t)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, result = {}, {}
    for w, n in counts.items():
        near = [(-m, v) for v, m in counts.items() if _one_edit(w, v)]
        best = min(near, default=(0, None))
        if best[1] and -best[0] >= 2 * n:
            forms[w] = best[1]
        result[w] = (forms.get(w), n, len(near), -best[0] if w in forms else None)
    roots = {}
    for w in counts:
        root = w
        while root in forms:
            root = forms[root]
        roots[w] = root
    return {w: (form, roots[w], n, near, form_n) for w, (form, n, near, form_n) in result.items()}


def test_spelling_variants_match_all_pairs(spark):
    rng = random.Random(7)
    stems = ["harbour", "Éclairs", "lantern", "aaaaa", "abababab", "window"]
    words = []
    for stem in stems:
        for edits in range(5):
            for _ in range(12):
                word, rounds = stem, edits
                while rounds:
                    at = rng.randrange(len(word))
                    word = word[:at] + rng.choice(["", "a", "b", "é", word[at] + "a"]) + word[at + 1 :]
                    rounds -= 1
                words += [word] * rng.choice([1, 3, 3, 7, 20])
    texts = {i: " ".join(words[i::9]) for i in range(9)} | odd_texts() | {97: ("x" * 5000 + " ") * 3 + ("x" * 4999 + " ") * 7}
    got = spelling.spelling_variants(documents(spark, texts)).collect()
    expected = _variants(texts.values())
    assert {r.word: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)
    assert any(form and root != form for form, root, *_ in expected.values())


def test_spelling_variants_of_nothing(spark):
    assert spelling.spelling_variants(documents(spark, {})).collect() == []
    assert spelling.spelling_variants(documents(spark, {1: None, 2: "12 34"})).collect() == []


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
    runs = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_similar_fingerprints_match_all_pairs(spark):
    texts = odd_texts()
    for base in range(6):
        words = prose(base, 400).split(" ")
        for copy in range(12):
            texts[20 * (base + 10) + copy] = " ".join(words[copy * base :]).upper()
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            group[i] = min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 4)
    got = simhash.similar_fingerprints(documents(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", group[i]) for i in texts}
    assert 1 < len(set(group.values())) < len(set(prints.values()))
    assert simhash.similar_fingerprints(documents(spark, {})).collect() == []


@pytest.mark.parametrize("expected_rows", [1, 10**9, 10**12])
def test_close_fingerprints_agree_under_a_mask(expected_rows):
    masks = simhash.piece_masks(expected_rows, 4)
    rng = random.Random(expected_rows)
    for _ in range(300):
        changed = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(changed & m == 0 for m in masks)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**44, 12)
    prints = {int(c) ^ (1 << int(b)) ^ (1 << int(d)) for c in centres for b, d in rng.integers(0, 44, (30, 2))} | {int(c) for c in centres}
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()
    near = {p: {q for q in prints if (p ^ q).bit_count() <= 4} for p in prints}

    def groups(neighbours):
        label = {p: p for p in prints}
        for _ in range(20):
            for p in prints:
                label[p] = min([label[p], *(label[q] for q in neighbours.get(p, ()))])
        return label

    linked: dict[int, set[int]] = {}
    for r in links:
        linked.setdefault(r.src, set()).add(r.dst)
        linked.setdefault(r.dst, set()).add(r.src)
    assert groups(linked) == groups(near)
