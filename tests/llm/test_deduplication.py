"""Near duplicates, repeated strings and repeated lines against plain versions."""

from __future__ import annotations

import re
import uuid

import numpy as np
from pyspark.sql import functions as F

from samples import documents, odd_texts, prose
from staylake.llm import line_dedup, near_dedup, suffix_dedup
from staylake.llm.tables import maybe_among


def _edited(text: str, *at: int) -> str:
    words = text.split(" ")
    for i in at:
        words[i] = "changed"
    return " ".join(words)


def _near_groups(texts, percent):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                linked = sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
                if linked and group[a] < group[b]:
                    group[b], changed = group[a], True
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_match_all_pairs(spark):
    base, other = prose(1, 300), prose(2, 300)
    texts = {5: base, 3: _edited(base, 5), 9: _edited(base, 5, 60, 110), 12: _edited(base, 5, 60, 110, 160, 200, 230), 7: base.upper(), 20: other, 21: _edited(other, 40, 90)}
    texts |= {100 + i: _edited(other, *range(7 * i % 31, 250, 31)) for i in range(12)} | odd_texts()
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(documents(spark, texts), percent=85).collect()}
    assert got == _near_groups(texts, 85)


def test_near_duplicates_of_nothing_and_of_repeated_rows(spark):
    assert near_dedup.near_duplicates(documents(spark, {})).count() == 0
    docs = documents(spark, {1: prose(1, 50), 2: prose(1, 50)})
    kept = near_dedup.drop_near_duplicates(docs.unionAll(docs))
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [1, 1]


def test_near_duplicates_move_full_sets_only_where_sketches_are_close(spark, monkeypatch, tmp_path):
    across = near_dedup._across

    def noted(percent):
        def links(batches):
            for batch in batches:
                for rows in batch.column("rows"):
                    (tmp_path / uuid.uuid4().hex).write_text(" ".join(str(n) for n in rows.values.field("node").to_pylist()))
                yield from across(percent)(iter([batch]))

        return links

    monkeypatch.setattr(near_dedup, "_across", noted)
    shared = " ".join(f"common{i}" for i in range(100))  # about half of each text, so many share a band and none is similar
    rows = [(n, f"{shared} " + " ".join(f"own{n}x{i}" for i in range(50))) for n in range(60)]
    rows += [(100, rows[40][1] + " end"), (101, rows[50][1] + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {n: n for n in range(60)} | {100: 40, 101: 50}
    assert {int(n) for f in tmp_path.iterdir() for n in f.read_text().split()} <= {40, 50, 100, 101}


def test_near_duplicates_shuffle_only_texts_that_may_have_a_copy(spark, monkeypatch):
    stored, moved = near_dedup.stored, {}

    def noted(df, job, *options):
        moved[job] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, job, *options)

    monkeypatch.setattr(near_dedup, "stored", noted)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = documents(spark, {n: prose(n // 2 if n < 4 else n, 50) for n in range(40)})
        kept = near_dedup.drop_near_duplicates(docs)
        moved["kept"] = kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id for r in kept.collect()) == [0, 2, *range(4, 40)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in moved["near-sets"] and "LeftSemi" in moved["near-sets"]
    assert "BroadcastHashJoin" in moved["kept"] and "LeftSemi" in moved["kept"]


def test_rows_that_may_be_among_keys_are_all_found(spark):
    rows = spark.range(20_000).selectExpr("IF(id % 10 = 0, NULL, id) AS n")
    keys = spark.range(0, 20_000, 7).toDF("of").unionAll(spark.createDataFrame([(None,)], "of long"))
    wanted = {n for n in range(0, 20_000, 7) if n % 10}
    found = {r.n for r in maybe_among(rows, F.col("n"), keys).collect()}
    others = [r.n for r in maybe_among(rows, F.col("n"), keys, "left_anti").collect()]
    assert wanted <= found and len(found) < len(wanted) + 50
    assert len(others) + len(found) == 20_000 and others.count(None) == 2_000 and not wanted & set(others)


def test_estimate_is_near_the_similarity():
    rng = np.random.default_rng(0)
    shingles = rng.integers(0, 2**63, 3000).astype(np.uint64)
    for common in (300, 1000, 1800):
        a, b = shingles[:2000], shingles[2000 - common : 4000 - common][:2000]
        truth = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        rows = [near_dedup.registers(x)[None] for x in (a, b)]
        assert abs(near_dedup.estimated_similarity(*rows, np.array([len(a)]), np.array([len(b)]))[0] - truth) < 0.15


def _plain_cut(texts):
    seen, result = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        starts = range(len(data) - 49)
        gone = [False] * len(data)
        for s in starts:
            if data[s : s + 50] in seen:
                gone[s : s + 50] = [True] * 50
        seen |= {data[s : s + 50] for s in starts}
        runs = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        result[i] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return result


def test_repeated_strings_match_a_plain_scan(spark):
    passage = prose(50, 40)
    texts = {i: prose(i, 60) + passage[i : 200 + i] + prose(i + 500, 30) for i in range(1, 25)}
    texts |= {30: texts[3], 31: texts[3] + "\0" * 120, 32: "\0" * 70, 33: "ab" * 100, 34: "b" + "ab" * 60} | {k: v for k, v in odd_texts().items() if k != 95}
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.remove_repeats(documents(spark, texts)).collect()}
    assert got == _plain_cut(texts)
    assert suffix_dedup.remove_repeats(documents(spark, {})).count() == 0


def test_merged_shards_equal_one_shard():
    contexts = [prose(i % 7, 14).encode()[:73] for i in range(40)]
    ids = np.arange(40)[::-1].copy()
    whole = suffix_dedup._shard(contexts, ids)[3]
    parts = [suffix_dedup._shard(contexts[a : a + 10], ids[a : a + 10]) for a in range(0, 40, 10)]
    strings = [np.ndarray(len(d) - 49, "S50", d.tobytes(), strides=(1,))[s] for d, s, _, _ in parts]
    merged = suffix_dedup._merge_shards(list(zip(strings, [p[3] for p in parts])))
    assert np.concatenate(merged).tolist() == whole.tolist()


def test_suffix_ranks_order_suffixes():
    data = np.frombuffer(b"abracadabra" * 5 + b"xyz", np.uint8)
    rank = suffix_dedup.suffix_ranks(data, 64)
    suffixes = [data[i:].tobytes() for i in range(len(data))]
    assert sorted(range(len(data)), key=rank.__getitem__) == sorted(range(len(data)), key=suffixes.__getitem__)


def test_repeated_chunks_go_and_the_rest_stays(spark):
    passage = prose(70, 240)
    texts = {1: prose(71, 36) + "\n" + passage, 2: prose(72, 60) + "\n" + passage + "\nend", 3: passage, 4: prose(73, 60), 5: "a\n\nb\nbb\na\n\nb\nbb"} | odd_texts()
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in line_dedup.dedupe_lines(docs.unionAll(docs.filter("doc_id = 4"))).collect()}
    assert set(got) == set(texts)
    for i in (1, 4, 90, 91, 92, 93, 94, 95, 96):
        assert (got[i].text, got[i].removed_chunks) == (texts[i], 0)
    assert got[2].text.startswith(prose(72, 60)[:300]) and got[2].text.endswith("end")
    assert (got[2].text, got[3].text) == (prose(72, 60) + "\nend", "")
    assert (got[5].text, got[5].removed_chunks) == ("a\n\nb\nbb", 1)
    for i in (2, 3):
        assert len(got[i].text) < len(texts[i]) - len(passage) / 2 and got[i].removed_chunks > 0
    assert line_dedup.dedupe_lines(documents(spark, {})).count() == 0


def test_a_moved_passage_keeps_its_chunks(spark):
    passage = prose(80, 1200)
    docs = documents(spark, {1: passage, 2: f"{prose(81, 36)}\n\n{passage}\n{prose(82, 24)}", 3: "one line", 4: "\n \n", 5: None})
    rows = docs.select("doc_id", F.inline(line_dedup._chunks(F.col("text")))).collect()
    chunks = {i: [r.chunk for r in rows if r.doc_id == i] for i in range(1, 6)}
    assert len(chunks[1]) > 5 and set(chunks[1][1:-1]) <= set(chunks[2]) and not chunks[3] + chunks[4] + chunks[5]
    # Neighbouring chunks share one line, so no pair of lines is lost.
    lines = [line for i, chunk in enumerate(chunks[2]) for line in chunk.split("\n")[min(i, 1) :]]
    assert lines == [line for line in docs.filter("doc_id = 2").first().text.split("\n") if line]


def _plain_lines(texts):
    seen, result = set(), {}
    for i in sorted(texts):
        lines = (texts[i] or "").split("\n")
        filled, gone = [at for at, line in enumerate(lines) if line.strip()], set()
        for at, to in zip(filled, filled[1:]):
            pair = (lines[at], lines[to])
            gone |= set(range(at, to + 1)) if pair in seen else set()
            seen.add(pair)
        runs = sum(at - 1 not in gone for at in gone)
        result[i] = ("\n".join(line for at, line in enumerate(lines) if at not in gone) if gone else texts[i], runs)
    return result


def test_short_repeated_passages_go_whatever_surrounds_them(spark):
    texts, rest = {}, {}
    for lines in (2, 3, 4, 5):
        for i in range(8):
            key = 10 * lines + i
            passage, before, after = (prose(1000 * n + 10 * lines + i, 12 * size) for n, size in ((1, lines), (2, 1 + i % 3), (3, 2)))
            texts[key] = f"{prose(4000 + key, 24)}\n{passage}"
            texts[100 + key], rest[100 + key] = f"{before}\n{passage}\n{after}", f"{before}\n{after}"
    got = {r.doc_id: (r.text, r.removed_chunks) for r in line_dedup.dedupe_lines(documents(spark, texts)).collect()}
    assert got == {i: (rest.get(i, text), int(i in rest)) for i, text in texts.items()}


def test_shared_headings_and_paragraph_breaks_stay(spark):
    texts = {
        1: "Alpha tool\n\n## Usage\n\nrun alpha first\n\n\nsee the manual\nfor more",
        2: "Beta tool\n\n## Usage\n\nrun beta later\n\n\nthe end",
        3: "Delta\n\n\nintro of delta\n\nsee the manual\n \nfor more\n\nbye",
    }
    got = {r.doc_id: r.text for r in line_dedup.dedupe_lines(documents(spark, texts)).collect()}
    assert got == texts | {3: "Delta\n\n\nintro of delta\n\n\nbye"}


def test_remaining_lines_keep_all_their_letters(spark):
    lines = ["banana", "b", "bb", "apple", "", "ab", "1:b", "bar", "ar"]
    texts = {i: "\n".join(lines[(i * k + k * k) % len(lines)] for k in range(3 + i % 9)) for i in range(60)}
    texts |= {100: "bar one\nbar two", 101: "ar one\nbar two", 102: "x\nx\nx\nx", 103: "a\n\nb\nbb\na\n\nb\nbb\nbanana"} | odd_texts()
    got = {r.doc_id: (r.text, r.removed_chunks) for r in line_dedup.dedupe_lines(documents(spark, texts)).collect()}
    assert got == _plain_lines(texts)
    assert got[101] == (texts[101], 0)


def test_texts_with_one_id_are_cut_apart(spark):
    one, two = documents(spark, {1: "a b\nc d\ne f"}), documents(spark, {1: "new\na b\nc d"})
    got = sorted(r.text for r in line_dedup.dedupe_lines(one.unionAll(two).unionAll(one)).collect())
    assert got in (["a b\nc d\ne f", "a b\nc d\ne f", "new"], ["e f", "e f", "new\na b\nc d"])
