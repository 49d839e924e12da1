"""Collocations from set-oriented mining of an occurrence relation.

The occurrence relation of length k says at which positions of a piece of
text a frequent phrase of k words begins. It is stored sorted by piece and
position, in blocks: a block is one language's part of a batch of documents.
Occurrences of length k that begin at neighbouring positions are merge-joined
into occurrences of length k + 1 and counted, and only those of groups that
are frequent over all blocks stay to be extended next.

What is shuffled are counts by block, never single occurrences. The groups are
dealt into buckets by a hash, and all that a block has in one bucket travels
as a single packed row: sorted, so that a pair of words takes two or three
bytes. The task that adds up a bucket numbers its frequent groups and answers
each block in the same order. No list of phrases has to fit in one place.

A phrase is known by the pair of its first and its last k - 1 words, whose
numbers the step before has given, so no two phrases can be mixed up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.llm.kernels import mix, word_hashes
from staylake.llm.tables import stored

LONGEST = 4
BLOCK_BYTES = 1 << 22  # text held by one block, except where one text is longer
BUCKET_WORDS = 1 << 23  # occurrences whose groups one task counts
BREAKS = bytes.maketrans(b".,;:!?\n\v\f\r\t", b"\n" * 10 + b" ")
BREAK = "\n"
NONE = -1
BLOCKS = "lang string, places binary, order binary, words binary, counts binary, n long"
COUNTS = "lang string, bucket long, block long, keys array<binary>, counts binary"
SUMS = "lang string, bucket long, block long, size long, kept binary, steps binary, id long, word string, first long, last long, a long"
SUM_TYPES = pa.schema({"lang": pa.string()} | dict.fromkeys(["bucket", "block", "size"], pa.int64()) | dict.fromkeys(["kept", "steps"], pa.binary())
                      | {"id": pa.int64(), "word": pa.string()} | dict.fromkeys(["first", "last", "a"], pa.int64()))


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers compressed byte by byte place, as most are small."""
    return zstandard.compress(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def _ranked(codes: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, bytes]:
    """(order, counts, places) with the groups renumbered by falling count, so that most places hold a small number.

    ``order`` lists the old numbers. Places are packed with ``NONE`` as zero.
    """
    counts = np.bincount(codes[codes >= 0], minlength=groups).astype(np.int64)
    order = np.argsort(-counts, kind="stable")
    rank = np.zeros(groups + 1, np.int32)  # the last one stands for NONE
    rank[order] = np.arange(1, groups + 1)
    return order, counts[order], _packed(rank[codes])


def _cut(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of some texts, and the number of the word at each position; a negative one between pieces."""
    plain = [t.encode().lower().translate(BREAKS).replace(b"\n", b" \n ").decode() for t in texts]
    words = pc.list_flatten(pc.split_pattern(pa.array([f"{t} {BREAK}" for t in plain], pa.large_string()), " "))
    coded = pc.dictionary_encode(words.filter(pc.not_equal(words, "")))
    codes, names = coded.indices.to_numpy(zero_copy_only=False).astype(np.int32), coded.dictionary
    place = pc.index(names, BREAK).as_py()
    codes = np.where(codes == place, NONE, codes - (codes > place)).astype(np.int32)
    return pa.concat_arrays([names[:place], names[place + 1 :]]), codes


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held: dict[str, list[str]] = {}
        size: dict[str, int] = {}
        langs = batch.column("lang").to_pylist()
        for lang, text in zip(langs, batch.column("text")):
            words = text.as_py()
            if words:
                if held.get(lang) and size[lang] + len(words) > BLOCK_BYTES:
                    yield _block(lang, held.pop(lang))
                size[lang] = (size[lang] if held.get(lang) else 0) + len(words)
                held.setdefault(lang, []).append(words)
        for lang, texts in held.items():
            yield _block(lang, texts)


def _block(lang: str, texts: list[str]) -> pa.RecordBatch:
    """The words at all places of some texts, and the distinct words in the order of their hashes with their counts."""
    names, codes = _cut(texts)
    order, counts, places = _ranked(codes, len(names))
    words = names.take(pa.array(order)).to_pylist()
    by_hash = np.argsort(word_hashes(np.frombuffer(BREAK.join(words).encode(), np.uint8)), kind="stable")
    listed = zstandard.compress(BREAK.join([words[i] for i in by_hash.tolist()]).encode())
    columns = [[lang], [places], [_packed(by_hash)], [listed], [_packed(counts[by_hash])], [int(counts.sum())]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["lang", "places", "order", "words", "counts", "n"])


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets that ascend with the hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _runs(bucket: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal values."""
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(bucket)])) if len(bucket) else []


def _counts_of(batch: pa.RecordBatch, i: int, bucket: np.ndarray, keys: list[list[bytes]], counts: np.ndarray) -> pa.RecordBatch:
    """A row for each bucket with the packed keys and counts of a block's groups."""
    runs = _runs(bucket)
    columns = [
        pa.array([batch.column("lang")[i].as_py()] * len(runs), pa.string()),
        pa.array([bucket[a] for a, _ in runs], pa.int64()),
        pa.array([batch.column("block")[i].as_py()] * len(runs), pa.int64()),
        pa.array(keys, pa.list_(pa.binary())),
        pa.array([_packed(counts[a:b]) for a, b in runs], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["lang", "bucket", "block", "keys", "counts"])


def _word_counts(buckets: int):
    """How often each word occurs in a block, packed by bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                listed = zstandard.decompress(batch.column("words")[i].as_py())
                bucket, words = _bucket(word_hashes(np.frombuffer(listed, np.uint8)), buckets), listed.split(b"\n")
                keys = [[zstandard.compress(b"\n".join(words[a:b]))] for a, b in _runs(bucket)]
                yield _counts_of(batch, i, bucket, keys, _unpacked(batch.column("counts")[i].as_py()))

    return count


def _neighbours(batch: pa.RecordBatch, i: int) -> tuple[int, np.ndarray, np.ndarray]:
    """(size, at, pairs): where frequent groups of a block begin at neighbouring positions, and both numbers in one."""
    ids = np.append(_unpacked(batch.column("ids")[i].as_py()), NONE).astype(np.int64)
    groups = ids[_unpacked(batch.column("places")[i].as_py()) - 1]
    at = np.flatnonzero((groups[:-1] >= 0) & (groups[1:] >= 0))
    return len(groups), at, (groups[at] << 32 | groups[at + 1]).astype(np.uint64)


def _dealt(pairs: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of ascending distinct pairs by bucket, and their buckets in that order."""
    bucket = _bucket(mix(pairs), buckets)
    order = np.argsort(bucket, kind="stable")
    return order, bucket[order]


def _pair_counts(buckets: int):
    """How often each longer phrase occurs in a block, packed by bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                pairs, counts = np.unique(_neighbours(batch, i)[-1], return_counts=True)
                order, bucket = _dealt(pairs, buckets)
                first, last = (pairs[order] >> np.uint64(32)).astype(np.int64), pairs[order].astype(np.uint32)
                keys = [[_packed(np.diff(first[a:b], prepend=0)), _packed(last[a:b])] for a, b in _runs(bucket)]
                yield _counts_of(batch, i, bucket, keys, counts[order])

    return count


def _numbered_words(keys: list[list[bytes]]) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """The number of each listed word, ascending with the hash, and the distinct words."""
    joined = pa.array([b"\n".join(zstandard.decompress(k[0]) for k in keys)], pa.large_binary()).cast(pa.large_string())
    coded = pc.dictionary_encode(pc.list_flatten(pc.split_pattern(joined, BREAK)))
    order = np.argsort(word_hashes(np.frombuffer(BREAK.join(coded.dictionary.to_pylist()).encode(), np.uint8)), kind="stable")
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    return number[coded.indices.to_numpy()], {"word": coded.dictionary.take(pa.array(order)).cast(pa.string())}


def _numbered_pairs(keys: list[list[bytes]]) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """The number of each listed pair, ascending with the pair, and the distinct pairs."""
    each = [np.cumsum(_unpacked(first), dtype=np.int64) << 32 | _unpacked(last) for first, last in keys]
    pairs, number = np.unique(np.concatenate(each), return_inverse=True)
    return number, {"first": pa.array(pairs >> 32), "last": pa.array(pairs & (2**32 - 1))}


def _frequent(least: int, buckets: int, numbered: Callable[[list[list[bytes]]], tuple[np.ndarray, dict[str, pa.Array]]]):
    """Sums one bucket: a row for each frequent group, and one for each block that says which of its groups these are."""

    def keep(table: pa.Table) -> pa.Table:
        lang, bucket = table.column("lang")[0], table.column("bucket")[0].as_py()
        number, names = numbered(table.column("keys").to_pylist())
        counts = [_unpacked(c) for c in table.column("counts").to_pylist()]
        sums = np.bincount(number, np.concatenate(counts)).astype(np.int64)
        frequent = np.flatnonzero(sums >= least)
        if len(frequent) * buckets >= 2**31:
            raise OverflowError("too many frequent phrases of one length")
        rank = np.zeros(len(sums), np.int32)
        rank[frequent] = np.arange(1, len(frequent) + 1)
        held = np.split(rank[number], np.cumsum([len(c) for c in counts])[:-1])
        replies = {
            "block": table.column("block").combine_chunks(),
            "size": pa.array([len(h) for h in held], pa.int64()),
            "kept": pa.array([zstandard.compress(np.packbits(h > 0).tobytes()) for h in held], pa.binary()),
            "steps": pa.array([_packed(np.diff(h[h > 0], prepend=0)) for h in held], pa.binary()),
        }
        groups = {"id": pa.array(np.arange(len(frequent)) * buckets + bucket), "a": pa.array(sums[frequent])}
        groups |= {c: v.take(pa.array(frequent)) for c, v in names.items()}
        parts = []
        for rows, size in ((replies, len(held)), (groups, len(frequent))):
            rows |= {"lang": pa.repeat(lang, size), "bucket": pa.repeat(pa.scalar(bucket, pa.int64()), size)}
            parts.append(pa.table({c: rows[c].cast(t) if c in rows else pa.nulls(size, t) for c, t in zip(SUM_TYPES.names, SUM_TYPES.types)}))
        return pa.concat_tables(parts)

    return keep


def _answers(batch: pa.RecordBatch, i: int, buckets: int) -> np.ndarray:
    """The number of each group of a block in the order it was counted, ``NONE`` for rare ones."""
    ids = [np.zeros(0, np.int64)]
    for reply in sorted(batch.column("replies")[i].as_py(), key=lambda r: r["bucket"]):
        kept = np.unpackbits(np.frombuffer(zstandard.decompress(reply["kept"]), np.uint8), count=reply["size"]).astype(bool)
        found = np.full(reply["size"], NONE, np.int64)
        found[kept] = (np.cumsum(_unpacked(reply["steps"]), dtype=np.int64) - 1) * buckets + reply["bucket"]
        ids.append(found)
    return np.concatenate(ids)


def _placed(buckets: int, words: bool):
    """The frequent groups at all places of a block: words, or phrases one word longer than before."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                answers = _answers(batch, i, buckets)
                ids = np.full(len(answers) + 1, NONE, np.int64)
                if words:
                    ids[_unpacked(batch.column("order")[i].as_py())] = answers
                    groups = ids[_unpacked(batch.column("places")[i].as_py()) - 1]
                else:
                    size, at, pairs = _neighbours(batch, i)
                    pairs, inverse = np.unique(pairs, return_inverse=True)
                    ids[_dealt(pairs, buckets)[0]] = answers
                    groups = np.full(size, NONE, np.int64)
                    groups[at] = ids[inverse]
                here = groups >= 0
                used, codes = np.unique(groups[here], return_inverse=True)
                local = np.full(len(groups), NONE, np.int32)
                local[here] = codes
                order, _, places = _ranked(local, len(used))
                columns = [batch.column("block").slice(i, 1), batch.column("lang").slice(i, 1), pa.array([places]), pa.array([_packed(used[order])])]
                yield pa.RecordBatch.from_arrays(columns, ["block", "lang", "places", "ids"])

    return place


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """(phrases, totals): phrases of up to ``longest`` words that occur ``least`` times or more in a language.

    ``phrases`` has (lang, phrase, words, a) with the words joined by one
    space, ``totals`` (lang, n) with all word occurrences. Counts are exact
    and include overlaps; a phrase never crosses a punctuation mark or line end.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    blocks = stored(texts.mapInArrow(_blocks, BLOCKS).withColumn("block", F.monotonically_increasing_id()), "phrases-0")
    totals = stored(blocks.groupBy("lang").agg(F.sum("n").alias("n")).filter("n > 0"), "phrases-totals")
    buckets = (totals.agg(F.sum("n")).first()[0] or 0) // BUCKET_WORDS + 1
    found = []
    for length in range(1, longest + 1):
        words = length == 1
        counted = blocks.select("lang", "block", "words", "counts").mapInArrow(_word_counts(buckets), COUNTS) if words else blocks.mapInArrow(_pair_counts(buckets), COUNTS)
        summing = _frequent(least, buckets, _numbered_words if words else _numbered_pairs)
        sums = stored(counted.groupBy("lang", "bucket").applyInArrow(summing, SUMS), f"phrases-sums-{length}")
        groups = sums.filter("id IS NOT NULL")
        if words:
            named = groups.select("lang", "id", F.col("word").alias("phrase"), "a")
        else:
            start = named.select("lang", F.col("id").alias("first"), F.col("phrase").alias("start"))
            end = named.select("lang", F.col("id").alias("last"), F.substring_index("phrase", " ", -1).alias("end"))
            joined = groups.select("lang", "id", "first", "last", "a").join(start, ["lang", "first"]).join(end, ["lang", "last"])
            named = stored(joined.select("lang", "id", F.concat_ws(" ", "start", "end").alias("phrase"), "a"), f"phrases-named-{length}")
        found.append(named.select("lang", "phrase", F.lit(length).alias("words"), "a"))
        if length < longest:
            replies = sums.filter("block IS NOT NULL").groupBy("block").agg(F.collect_list(F.struct("bucket", "size", "kept", "steps")).alias("replies"))
            placed = blocks.drop("words", "counts", "n").join(replies, "block").mapInArrow(_placed(buckets, words), "block long, lang string, places binary, ids binary")
            blocks = stored(placed, f"phrases-{length}")
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    return phrases, totals


def _part(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, longest: int = LONGEST, share: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A phrase that occurs ``a`` times is cut into two parts that occur ``l``
    and ``r`` times; its score is ``2,000,000 a / (l + r)``, rounded down, at
    the cut where that is lowest (the earliest among equals). A phrase goes
    if a longer frequent one that contains it has ``share`` percent of its
    occurrences or more. Returns (lang, rank, phrase, a, l, r, n, score).
    Null languages count as ``und``; null and empty texts have no words.
    """
    phrases, totals = frequent_phrases(docs, text, lang, least, longest)
    phrases = stored(phrases, "phrases-found")
    candidates = phrases.filter("words > 1")
    cuts = candidates.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumns({"head": _part(1, F.col("cut")), "tail": _part(F.col("cut") + 1, F.col("words"))})
    for side, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    cuts = cuts.withColumn("score", F.expr("CAST(2000000 * CAST(a AS DECIMAL(20, 0)) DIV (l + r) AS LONG)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest")).select("lang", "phrase", "a", "lowest.*")

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.col("words") - n + 1), lambda i: _part(i, n)))))
    held = candidates.filter("words > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = F.expr(f"100 * CAST(longer AS DECIMAL(20, 0)) >= {share} * CAST(a AS DECIMAL(20, 0))")
    free = scored.join(held, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | ~covered)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
