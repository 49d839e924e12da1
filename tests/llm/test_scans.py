"""Secrets, personal data, benchmark leaks, tokens and languages on small rows.

All credentials, addresses and numbers below are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from samples import documents, odd_texts, prose
from staylake.llm import decontamination, language_id, pii, secrets, token_counts
from staylake.llm.kernels import texts_of

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def _plain_secrets(text: str) -> list[tuple[int, int, int]]:
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), 1) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), 2) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda x: (x[0], x[2]))


def test_secret_spans_match_regular_expressions():
    rng = random.Random(1)
    parts = ["token", "Secret", "api_key", "APIKEY", "=", ":", " ", '"', "'", "abc", "deadbeef", "0123456789", "AKIA", "ABCDEFGH12345678", "é", "\n", ".", "-"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(3000)]
    raw, ends = texts_of(pa.array(texts))
    for text, fired in zip(texts, secrets.fired_rules(raw, ends)):
        assert [s for s in secrets.find_secrets_in(text.encode(), int(fired)) if s[2] < 3] == _plain_secrets(text)


def test_secrets_of_odd_rows(spark):
    key = "-----BEGIN RSA PRIVATE KEY-----"
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(documents(spark, odd_texts() | {1: "é " + key})).collect()}
    assert got == dict.fromkeys(odd_texts(), []) | {1: [("private_key", 2, 2 + len(key))]}


def _plain_personal(text: str) -> list[tuple[int, int, int]]:
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    found = []
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            n = len(re.sub("[^0-9]", "", m[0]))
            fits = (True, kind == 1 and all(int(x) < 256 for x in m[0].split(".")), 13 <= n <= 19 and pii.passes_luhn(re.sub("[^0-9]", "", m[0])), 9 <= n <= 15)[kind]
            if fits:
                found.append((kind, *m.span()))
    return found


def test_personal_patterns_match_regular_expressions():
    rng = random.Random(2)
    parts = ["a", "b@", "@", "c.d", ".", "1", "23", "256", "007", " ", "-", "+1", "(4)", "é", "4111111111111111", "x_y", "\n", "10.0.0.1", "+49 30 1234567"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert pii.pattern_spans(text) == _plain_personal(text)
    assert pii.passes_luhn("4111111111111111") and not pii.passes_luhn("4111111111111112")


def test_a_number_run_together_with_another_is_found_by_its_twin(spark):
    card = "4111111111111111"
    texts = {i: f"{prose(i, 8)} {card} {prose(i + 50, 8)}" for i in range(30)} | {40: f"pay {card} now, again {card} 7000000000000007 ok"} | odd_texts()
    got = {r.doc_id: r for r in pii.find_personal_data(documents(spark, texts)).collect()}
    second = texts[40].rindex(card)
    assert [tuple(s) for s in got[40].base] == [(2, 4, 20)]
    assert any(s.kind == 2 and s.start <= second < s.end for s in got[40].added)
    assert all(not got[i].base and not got[i].added for i in odd_texts())
    assert pii.find_personal_data(documents(spark, {})).count() == 0


def test_a_find_reaches_all_repeats_however_far_away():
    shape = np.zeros((pii.N_FEATURES + 1, 5))
    shape[0, 0] = 0.5
    field = pii.Field(shape, np.zeros((5, 5)), 3 * np.eye(5))
    for text in ("4111111111111111" + " x 99111111" * 60, "99111111 x " * 60 + "4111111111111111"):
        rows = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([text])], ["doc_id", "text"])
        (labelled,) = pii._labeller(field)(pii._prepare(iter([rows])))
        assert [(s["kind"], s["start"]) for s in labelled.column("added")[0].as_py()] == [(2, m.start()) for m in re.finditer("99111111", text)]


def _plain_closest(item: str, text: str) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row), row.index(min(row))


def test_bit_parallel_distance():
    rng = random.Random(3)
    for _ in range(500):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randrange(low, 25))) for low in (1, 0))
        assert decontamination.closest(item, text) == _plain_closest(item, text)


def test_leaks_within_the_budget_are_found(spark):
    items = {1: prose(200, 30), 2: prose(201, 40), 3: "short", 4: None}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    near = items[2].replace("a", "o", len(items[2]) // 20)
    far = items[2].replace("a", "oo")
    texts = {1: f"{prose(5, 20)} {items[1].upper()} {prose(6, 20)}", 2: f"x {near} y", 3: far, 4: prose(7, 200), 5: "short"} | odd_texts()
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 2), (5, 3)}
    assert {r.doc_id: r.distance for r in found}[1] == 0
    kept = decontamination.remove_leaks(documents(spark, texts), benchmark)
    assert {r.doc_id for r in kept.collect()} == set(texts) - {1, 2}


def test_short_items_are_found_as_whole_words_only(spark):
    benchmark = spark.createDataFrame([(1, "Seven  times six"), (2, "42"), (3, "two and twenty small birds"), (4, " ")], "item_id long, text string")
    texts = {1: "What is seven\ntimes SIX?", 2: "seven times sixty", 3: "142 or 421, not (42)", 4: "1423", 5: "two and twenty small birds", 6: "two and twenty small bards"}
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.distance, r.start, r.end) for r in found) == [(1, 1, 0, 8, 23), (3, 2, 0, 17, 19), (5, 3, 0, 0, 26)]
    assert decontamination.remove_leaks(documents(spark, texts), benchmark).count() == len(texts)
    assert decontamination.remove_leaks(documents(spark, texts), benchmark, min_chars=1).count() < len(texts)


def test_token_counts_equal_the_library_and_use_the_cache(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(4)
    texts = {i: "".join(rng.choice("abe thin \n\t'sll0123.,!?éßñ漢😀<|endoftext|>") for _ in range(80)) for i in range(50)} | {60: "a<|endoftext|>b"} | odd_texts()
    docs, cache = documents(spark, texts), str(tmp_path / "cache")
    for _ in range(2):
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path, cache).collect()}
        assert got == {i: (len((t or "").encode()), len(own.encode(t or "", add_special_tokens=False).ids)) for i, t in texts.items()}
        assert spark.read.parquet(cache).count() == len({t or "" for t in texts.values()})


def test_languages_of_held_out_texts(spark):
    def speak(lang: str, seed: int) -> str:
        rng = random.Random(seed)
        return " ".join(rng.choice({"aa": ["the", "and", "thing", "with"], "bb": ["über", "und", "schön", "ein"]}[lang]) for _ in range(20))

    langs = {i: ("aa", "bb")[i % 2] for i in range(60)}
    docs = documents(spark, {i: speak(lang, i) for i, lang in langs.items()} | odd_texts(), langs)
    model = language_id.fit(docs.filter("doc_id < 40"))
    got = {r.doc_id: r for r in language_id.identify(docs, model, [docs.doc_id]).collect()}
    assert all(got[i].lang_pred == langs[i] for i in range(40, 60))
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (90, 91, 92))
    assert all(got[i].familiar == (i < 90) for i in got if i not in (93, 94, 95))
    nothing = language_id.fit(docs.filter("doc_id > 1000"))
    assert {r.lang_pred for r in language_id.identify(docs, nothing, [docs.doc_id]).collect()} == {"und"}
    assert np.isfinite(model.weights).all()


def test_texts_in_unlearnt_languages_are_dropped(spark):
    words = {
        "en": "the and thing with house water under every morning people",
        "de": "über und schön ein haus wasser unter jeden morgen leute",
        "fi": "talo vesi joka aamu ihmiset kaunis metsä järvi yhdessä kanssa",
        "el": "το σπίτι και νερό κάθε πρωί άνθρωποι όμορφο δάσος λίμνη",
    }
    speakers = [("en", "de", "fi", "el")[i % 4] for i in range(160)]
    texts = {i: " ".join(random.Random(i).choices(words[lang].split(), k=30)) for i, lang in enumerate(speakers)}
    docs = documents(spark, texts, {i: lang for i, lang in enumerate(speakers) if lang in ("en", "de")})
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {i for i, lang in enumerate(speakers) if lang in ("en", "de")}
