"""Removal of byte strings that an earlier document holds, by suffix arrays.

A string of ``LENGTH`` bytes goes where its anchor goes: the smallest hash
among the ``GRAM``-byte pieces in it. Equal strings have equal anchors, so

1. anchors that only one document has rule out most of the corpus,
2. around the others, the text in which an anchor holds (a context) is cut
   out, and equal contexts are collapsed to the earliest document,
3. each shard of contexts gets a suffix array, refined by doubling as
   Larsson and Sadakane do, whose ranks tell which strings are equal; an
   anchor too common for one shard has its shards merged by binary search,
4. every document drops what an earlier one has.

Anchors travel as packed arrays, one entry for each batch of texts, so text
that a third of all documents share costs little more than rare text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.kernels import mix, texts_of
from staylake.llm.tables import stored

LENGTH = 50
GRAM = 16
PART = 1 << 20
SHARD = 1 << 21
_C = mix(np.arange(1, GRAM // 8 + 1, dtype=np.uint64)) | np.uint64(1)


def _anchors(raw: np.ndarray) -> np.ndarray:
    """The anchor of the string that starts at each byte."""
    eight = np.ndarray(len(raw) - 7, "<u8", raw.tobytes(), strides=(1,))
    count = len(raw) - GRAM + 1
    grams = eight[:count] * _C[0]
    for i in range(1, len(_C)):
        grams += eight[8 * i : 8 * i + count] * _C[i]
    grams ^= grams >> np.uint64(32)
    grams *= _C[1]
    grams ^= grams >> np.uint64(29)
    span, wanted = 1, LENGTH - GRAM + 1
    while 2 * span <= wanted:
        grams = np.minimum(grams[:-span], grams[span:])
        span *= 2
    return np.minimum(grams[: len(grams) - wanted + span], grams[wanted - span :]) if wanted > span else grams


def _runs(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first, last): runs of string starts with one anchor, part by part of a long text."""
    anchors, firsts, lasts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(raw) - LENGTH + 1, PART):
        found = _anchors(raw[at : at + PART + LENGTH - 1])
        first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
        anchors.append(found[first])
        firsts.append(first + at)
        lasts.append(np.concatenate([first[1:], [len(found)]]) - 1 + at)
    return np.concatenate(anchors), np.concatenate(firsts), np.concatenate(lasts)


def _short(anchors: np.ndarray, buckets: int) -> np.ndarray:
    """Anchors as 32 bits and their bucket; what this confuses is told apart later."""
    return anchors >> np.uint64(32) << np.uint64(32) | (anchors & np.uint64(2**32 - 1)) % np.uint64(buckets)


def _asker(buckets: int):
    """Per batch and bucket the anchors, one document for each; those already seen in two documents are known."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            raw, ends = texts_of(batch.column("text"))
            ids, digests = batch.column("doc_id").to_numpy(), batch.column("digest").to_numpy()
            each = [np.unique(_short(_runs(raw[a:b])[0], buckets)) for a, b in zip(ends[:-1], ends[1:])]
            keys, owner = np.concatenate(each), np.repeat(np.arange(len(each)), [len(k) for k in each])
            order = np.argsort(keys, kind="stable")
            new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])[: len(order)]
            group = np.cumsum(new) - 1
            # Copies of one row do not make an anchor common.
            many = np.zeros(len(keys), bool)
            differs = np.concatenate([ids[owner[order]][1:] != ids[owner[order]][:-1], [False]])[: len(order)] & ~np.concatenate([new[1:], [True]])[: len(order)]
            many[order] = (np.bincount(group, differs, minlength=1) > 0)[group] if len(group) else False
            first = np.zeros(len(keys), bool)
            first[order] = new
            rows = []
            for known, chosen, bucket in ((True, many, owner % buckets), (False, first, (keys & np.uint64(2**32 - 1)).astype(np.int64))):
                picked = np.flatnonzero(chosen)
                picked = picked[np.argsort(bucket[picked], kind="stable")]
                for part in np.split(picked, np.flatnonzero(np.diff(bucket[picked])) + 1):
                    if len(part):
                        high = keys[part] if known else (keys[part] >> np.uint64(32)).astype(np.uint32)
                        doubt = b"" if known else np.packbits(many[part]).tobytes()
                        rows.append((int(bucket[part[0]]), known, high.tobytes(), doubt, ids[owner[part]].tobytes(), digests[owner[part]].tobytes()))
            columns = list(zip(*rows)) if rows else [[]] * 6
            types = (pa.int32(), pa.bool_(), *[pa.binary()] * 4)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["bucket", "known", "keys", "common", "ids", "digests"])

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """The anchors of one bucket that two documents have, in one row for each bucket of documents that asked."""
    known = table.column("known").to_numpy()

    def joined(name: str, kind: type, which: bool) -> np.ndarray:
        return np.frombuffer(b"".join(v for v, k in zip(table.column(name).to_pylist(), known) if k == which), kind)

    keys, ids = joined("keys", np.uint32, False), joined("ids", np.int64, False)
    sizes = [len(v) // 4 for v, k in zip(table.column("keys").to_pylist(), known) if not k]
    flags = [np.unpackbits(np.frombuffer(v, np.uint8), count=n) for v, n in zip((v for v, k in zip(table.column("common").to_pylist(), known) if not k), sizes)]
    common = np.concatenate([np.zeros(0, np.uint8), *flags]) > 0
    order = np.argsort(keys, kind="stable")
    new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])[: len(order)]
    group = np.cumsum(new) - 1
    other = np.concatenate([[False], ids[order][1:] != ids[order][:-1]])[: len(order)] & ~new
    shared = np.zeros(len(keys), bool)
    shared[order] = (np.bincount(group, common[order] | other, minlength=1) > 0)[group] if len(group) else False
    picked = np.flatnonzero(shared & ~common)
    bucket = np.uint64(table.column("bucket")[0].as_py())
    out_keys = np.concatenate([keys[picked].astype(np.uint64) << np.uint64(32) | bucket, joined("keys", np.uint64, True)])
    out_ids = np.concatenate([ids[picked], joined("ids", np.int64, True)])
    out_digests = np.concatenate([joined("digests", np.int64, False)[picked], joined("digests", np.int64, True)])
    # Documents have as many buckets as anchors.
    buckets = np.uint64(table.column("buckets")[0].as_py())
    home = (mix(out_ids.view(np.uint64)) % buckets).astype(np.int32)
    order = np.lexsort((out_digests, out_ids, home))
    rows = [(int(home[part[0]]), *_by_document(out_ids[part], out_digests[part], out_keys[part])) for part in _parts(order, home[order])]
    columns = list(zip(*rows)) if rows else [[]] * 5
    types = (pa.int32(), *[pa.binary()] * 4)
    return pa.table([pa.array([v if t == pa.int32() else v.tobytes() for v in c], t) for c, t in zip(columns, types)], ["home", "ids", "digests", "sizes", "keys"])


def _parts(order: np.ndarray, *sorted_by: np.ndarray) -> list[np.ndarray]:
    """``order`` cut where one of the columns it sorts changes."""
    if not len(order):
        return []
    return np.split(order, np.flatnonzero(np.any([c[1:] != c[:-1] for c in sorted_by], axis=0)) + 1)


def _by_document(ids: np.ndarray, digests: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """Ids, digests and numbers of keys of the documents, and all keys, from columns sorted by id and digest."""
    first = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (digests[1:] != digests[:-1])]))
    return ids[first], digests[first], np.diff(np.concatenate([first, [len(ids)]])).astype(np.int32), keys


def _gather(table: pa.Table) -> pa.Table:
    """All answered anchors of each document of one bucket."""
    ids, digests, sizes, keys = (
        np.frombuffer(b"".join(table.column(name).to_pylist()), kind) for name, kind in (("ids", np.int64), ("digests", np.int64), ("sizes", np.int32), ("keys", np.uint64))
    )
    ids, digests = np.repeat(ids, sizes), np.repeat(digests, sizes)
    order = np.lexsort((digests, ids))
    ids, digests, sizes, keys = _by_document(ids[order], digests[order], keys[order])
    ends = np.cumsum(sizes)
    packed = [keys[end - size : end].tobytes() for end, size in zip(ends.tolist(), sizes.tolist())]
    return pa.table({"doc_id": pa.array(ids), "digest": pa.array(digests), "keys": pa.array(packed, pa.binary())})


def _runs_of(cuts: list[tuple[int, int]]) -> list[int]:
    """Ranges (from, to) as sorted separate runs, flat."""
    runs: list[int] = []
    for a, b in sorted(cuts):
        if runs and a <= runs[-1]:
            runs[-1] = max(b, runs[-1])
        else:
            runs += [a, b]
    return runs


def _cutter(buckets: int):
    """The contexts of the anchors that a document shares with others.

    Of equal contexts in a batch only the one of the smallest id travels on.
    The other documents lose theirs whatever the rest of the corpus holds, so
    for them one row a document lists the ranges to cut, without a context.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, ends = texts_of(batch.column("text"))
            ids, digests = batch.column("doc_id").to_numpy(), batch.column("digest").to_pylist()
            rows: list[tuple] = []
            claimed: dict[tuple[int, int], int] = {}
            keys = batch.column("keys").to_pylist()
            for i in np.argsort(ids, kind="stable").tolist():
                text = raw[ends[i] : ends[i + 1]]
                anchors, first, last = _runs(text)
                shared = np.flatnonzero(np.isin(_short(anchors, buckets), np.frombuffer(keys[i], np.uint64)))
                data, own, whole = text.tobytes(), int(ids[i]), []
                for key, a, b in zip((anchors[shared] >> np.uint64(32)).astype(np.uint32).view(np.int32).tolist(), first[shared].tolist(), last[shared].tolist()):
                    piece = data[a : b + LENGTH]
                    code = xxhash.xxh64_intdigest(piece)
                    if claimed.setdefault((key, code), own) < own:
                        whole.append((a, b + LENGTH))
                    else:
                        rows.append((own, digests[i], key, a, piece, None))
                if whole:
                    rows.append((own, digests[i], digests[i] >> 32, 0, None, _runs_of(whole)))
            columns = list(zip(*rows)) if rows else [[]] * 6
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "digest", "anchor", "start", "context", "cuts"])

    return cut


def suffix_ranks(data: np.ndarray, depth: int) -> np.ndarray:
    """Rank of each suffix by its first ``depth`` bytes (a power of two, 8 or more); equal ranks mean equal bytes.

    The suffixes are sorted by eight bytes; then, as long as suffixes share
    a rank, only those are sorted again by the rank of what follows, which
    doubles the bytes compared.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).tobytes()
    keys = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    order = np.argsort(keys)
    new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])[: len(order)]
    place = np.arange(len(data))
    rank = np.empty(len(data), np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, place, 0))
    seen = 8
    while seen < depth:
        alone = new & np.concatenate([new[1:], [True]])[: len(new)]
        open_places = np.flatnonzero(~alone)
        if not len(open_places):
            break
        suffixes = order[open_places]
        after = suffixes + seen
        follow = np.where(after < len(data), rank[np.minimum(after, len(data) - 1)] + 1, 0)
        pair = rank[suffixes] * (len(data) + 1) + follow
        by = np.argsort(pair)
        suffixes, pair = suffixes[by], pair[by]
        order[open_places] = suffixes
        new[open_places] = np.concatenate([[True], pair[1:] != pair[:-1]])
        rank[order] = np.maximum.accumulate(np.where(new, place, 0))
        seen *= 2
    return rank


def earliest_owners(data: np.ndarray, starts: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For the string at each of ``starts`` the smallest owner of an equal one."""
    rank = suffix_ranks(data, 32)
    pair = rank[starts] * len(data) + rank[starts + LENGTH - 32]
    order = np.argsort(pair)
    first = np.flatnonzero(np.concatenate([[True], pair[order][1:] != pair[order][:-1]]))
    least = np.minimum.reduceat(owners[order], first)
    result = np.empty_like(owners)
    result[order] = np.repeat(least, np.diff(np.concatenate([first, [len(order)]])))
    return result


def _merge_shards(shards: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """Owners over all shards, from the (strings, owners) of each: sorted strings are looked up by binary search."""
    tables = []
    for strings, owners in shards:
        order = np.argsort(strings, kind="stable")
        distinct = np.flatnonzero(np.concatenate([[True], strings[order][1:] != strings[order][:-1]]))
        tables.append((strings[order][distinct], np.minimum.reduceat(owners[order], distinct)))
    merged = []
    for strings, owners in shards:
        best = owners.copy()
        for table, least in tables:
            at = np.minimum(np.searchsorted(table, strings), len(table) - 1)
            best = np.where(table[at] == strings, np.minimum(best, least[at]), best)
        merged.append(best)
    return merged


def _shard(contexts: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(data, string starts, their context, owners) of one shard."""
    sizes = np.array([len(c) for c in contexts])
    counts = sizes - LENGTH + 1
    context = np.repeat(np.arange(len(contexts)), counts)
    starts = np.arange(counts.sum()) + (np.cumsum(sizes) - sizes - np.cumsum(counts) + counts)[context]
    data = np.frombuffer(b"".join(contexts), np.uint8)
    return data, starts, context, earliest_owners(data, starts, ids[context])


def _solve(held: list[tuple]) -> Iterator[tuple[int, int, list[int]]]:
    """(doc_id, digest, cuts) for different contexts, from rows (anchor, hash, doc_id, context, places).

    Contexts that exceed one shard fill several, which are then merged.
    """
    parts, at = [], 0
    while at < len(held):
        end, size = at, 0
        while end < len(held) and size < 2 * SHARD:
            size += len(held[end][3])
            end += 1
        ids = np.array([r[2] for r in held[at:end]])
        parts.append((held[at:end], ids, *_shard([r[3] for r in held[at:end]], ids)))
        at = end
    if len(parts) > 1:
        strings = [np.ndarray(len(d) - LENGTH + 1, f"S{LENGTH}", d.tobytes(), strides=(1,))[s] for _, _, d, s, _, _ in parts]
        owners = _merge_shards(list(zip(strings, [p[5] for p in parts])))
    else:
        owners = [p[5] for p in parts]
    for (part, ids, _, _, context, _), owner in zip(parts, owners):
        earlier = owner < ids[context]
        offset = np.arange(len(context)) - np.searchsorted(context, context)
        starts = np.flatnonzero(earlier & ~(np.concatenate([[False], earlier[:-1]]) & (offset > 0)))
        stops = np.flatnonzero(earlier & ~(np.concatenate([earlier[1:], [False]]) & (np.concatenate([offset[1:], [0]]) > 0)))
        for c, a, b in zip(context[starts].tolist(), offset[starts].tolist(), offset[stops].tolist()):
            for digest, start in part[c][4]:
                yield part[c][2], digest, [start + a, start + b + LENGTH]


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ranges (from, to) of each document that hold a string of an earlier one.

    The rows come sorted by anchor, hash and id, so the first of equal
    contexts is the earliest: later documents lose theirs whole, and only the
    first one is compared with the other contexts of its anchor. Shards end
    between two anchors.
    """

    def packed(rows: list[tuple[int, int, list[int]]]) -> pa.RecordBatch:
        columns = list(zip(*rows)) if rows else [[]] * 3
        types = (pa.int64(), pa.int64(), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "digest", "cuts"])

    held: list[tuple] = []
    size = 0
    for batch in batches:
        found = []
        for own, digest, anchor, start, context, cuts, code in zip(*(c.to_pylist() for c in batch.columns)):
            if context is None:
                found.append((own, digest, cuts))
            elif held and (anchor, code) == held[-1][:2]:
                if own > held[-1][2]:
                    found.append((own, digest, [start, start + len(context)]))
                else:
                    held[-1][4].append((digest, start))
            else:
                if size >= SHARD and anchor != held[-1][0]:
                    found += _solve(held)
                    held, size = [], 0
                held.append((anchor, code, own, context, [(digest, start)]))
                size += len(context)
        yield packed(found)
    yield packed(list(_solve(held)))


def _drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        raw, ends = texts_of(batch.column("text"))
        removed, spans, kept = [], [], []
        for i, cuts in enumerate(batch.column("cuts").to_pylist()):
            text = raw[ends[i] : ends[i + 1]].tobytes()
            flat = [v for some in cuts or [] for v in some]
            runs = _runs_of(list(zip(flat[::2], flat[1::2])))
            borders = [0, *runs, len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2])))
            removed.append(len(text) - len(kept[-1]))
            spans.append(len(runs) // 2)
        sizes = pa.array(np.diff(ends), pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each text without repeated strings.

    A byte goes if a string of LENGTH bytes over it also starts in a document
    with a smaller id; strings are judged on the input. ``kept`` is binary,
    as a cut may fall inside a character. A null text is empty. Rows that
    share an id are one document and never cut each other; a null id comes
    before all others. Other columns are ignored.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63)))
    texts = docs.select(order.alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("digest", F.xxhash64("text"))
    asked = texts.mapInArrow(_asker(buckets), "bucket int, known boolean, keys binary, common binary, ids binary, digests binary")
    answers = asked.withColumn("buckets", F.lit(buckets)).groupBy("bucket").applyInArrow(_answer, "home int, ids binary, digests binary, sizes binary, keys binary")
    shared = stored(answers.groupBy("home").applyInArrow(_gather, "doc_id long, digest long, keys binary"), "repeat-anchors")

    # Both joins read one shuffle of the texts.
    schema = "doc_id long, digest long, anchor int, start long, context binary, cuts array<long>"
    claims = texts.join(shared, ["doc_id", "digest"]).mapInArrow(_cutter(buckets), schema)
    # The hash is taken after the shuffle, which then carries eight bytes less a context.
    claims = claims.repartition("anchor").withColumn("hash", F.xxhash64("context")).sortWithinPartitions("anchor", "hash", "doc_id")
    owned = claims.mapInArrow(_own, "doc_id long, digest long, cuts array<long>")
    cuts = owned.groupBy("doc_id", "digest").agg(F.collect_list("cuts").alias("cuts"))
    result = texts.join(cuts, ["doc_id", "digest"], "left").select("doc_id", "text", "cuts")
    result = result.mapInArrow(_drop, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(-(2**63))))
