"""Near-duplicate groups from SimHash fingerprints and pivot distance tables.

A fingerprint bit is set where over half of a text's four-word shingles have
it set in their XXH64 hash. Two fingerprints that differ in a few bits differ
by no more than that in their Hamming distance to any third one. So a table
of the distances to a fixed list of reference fingerprints, the pivots,
discards most pairs by their largest coordinate difference, and only the rest
are compared bit by bit.

The pairs that are looked at share some pieces of their fingerprints, which
every pair within the allowed distance does: cut into a few more pieces than
bits may differ, some pieces stay whole. The number of pieces follows the
number of distinct fingerprints, so that groups stay small. A group that is
large all the same is compared in blocks of bounded size, each in its own
task, and gives at most one link for each row of a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.kernels import mix
from staylake.llm.tables import stored
from staylake.operators.graph import min_label_components

WIDTH = 4
SEED = 42
BITS = 64
DISTANCE = 4
PIVOTS = mix(np.arange(1, 25, dtype=np.uint64))
GROUP = 2000  # distinct fingerprints aimed at in a group
BLOCK = 1 << 16  # most fingerprints on one side of a comparison
TILE = 1 << 20  # pairs held in memory at a time


def fingerprint(text: str | None) -> int:
    """The SimHash of a text, A to Z lower-cased; zero where it has no words.

    A text of fewer than four words is one shingle. Words are joined by one
    space, and a shingle that occurs twice counts twice.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(WIDTH, len(words))
    counts, total = np.zeros(BITS, np.int64), len(words) - width + 1
    for at in range(0, total, TILE):
        spans = zip(starts[at : min(at + TILE, total)].tolist(), ends[at + width - 1 : at + width - 1 + TILE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t.as_py()) for t in batch.column("text")], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])


def _join(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Group numbers after the rows ``a`` have been linked with the rows ``b``."""
    while len(a):
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        root = np.arange(len(group))
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
        group = root[group]
        apart = group[a] != group[b]
        a, b = a[apart], b[apart]
    return group


def near_groups(left: np.ndarray, right: np.ndarray, distance: int) -> np.ndarray:
    """Groups over ``left`` and then ``right`` that links between the two sides make.

    Each row gets the number of the first row of its group. Rows already in
    one group are not compared again.
    """
    prints = np.concatenate([left, right])
    table = np.bitwise_count(prints ^ PIVOTS[:, None]).astype(np.int8)
    group = np.arange(len(prints))
    step = max(1, TILE // max(len(right), 1))
    for at in range(0, len(left), step):
        rows = slice(at, min(at + step, len(left)))
        near = np.abs(table[0, rows, None] - table[0, None, len(left) :]) <= distance
        a, b = np.nonzero(near & (group[rows, None] != group[None, len(left) :]))
        a, b = a + at, b + len(left)
        for coordinate in table[1:]:
            close = np.abs(coordinate[a] - coordinate[b]) <= distance
            a, b = a[close], b[close]
        close = np.bitwise_count(prints[a] ^ prints[b]) <= distance
        group = _join(group, a[close], b[close])
    return group


def _links(distance: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column("left"), batch.column("right")):
                one, other = (side.values.to_numpy().view(np.uint64) for side in (left, right))
                prints = np.concatenate([one, other if len(other) else one])
                group = near_groups(one, prints[len(one) :], distance)
                src, dst = prints.view(np.int64), prints[group].view(np.int64)
                new = src != dst
                yield pa.RecordBatch.from_arrays([pa.array(src[new]), pa.array(dst[new])], ["src", "dst"])

    return links


def piece_masks(prints: int, distance: int) -> list[int]:
    """Masks of which any two fingerprints within ``distance`` agree under one.

    With more fingerprints to come, each mask covers more bits.
    """
    pieces = distance + 1
    while pieces < distance + 4 and prints > GROUP * 2 ** (BITS * (pieces - distance) // pieces):
        pieces += 1
    edges = [BITS * i // pieces for i in range(pieces + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, pieces - distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (src, dst) that join all ``fingerprint`` values within ``distance`` bits.

    ``prints`` holds each fingerprint once. Not every close pair gets a row,
    but any two close fingerprints are connected.
    """
    masks = piece_masks(prints.count(), distance)
    keys = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "piece")
    keyed = prints.select("fingerprint", keys)
    large = keyed.groupBy("mask", "piece").count().filter(F.col("count") > BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
    dealt = keyed.join(large, ["mask", "piece"], "left").withColumns({"own": F.pmod(F.xxhash64("fingerprint"), blocks).cast("int"), "blocks": blocks})
    met = dealt.select("mask", "piece", "fingerprint", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    sides = [F.collect_list(F.when(side, F.col("fingerprint"))).alias(name) for side, name in ((F.col("own") <= F.col("other"), "left"), (F.col("own") > F.col("other"), "right"))]
    pairs = met.groupBy("mask", "piece", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(*sides)
    return pairs.filter(F.size("left") + F.size("right") > 1).select("left", "right").mapInArrow(_links(distance), "src long, dst long")


def similar_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", distance: int = DISTANCE) -> DataFrame:
    """Group documents whose fingerprints differ in ``distance`` bits or fewer.

    Returns one row per input row: (doc_id, fingerprint, component_id), the
    fingerprint as 16 hexadecimal digits and ``component_id`` as the smallest
    id reachable over links. Texts that are null, empty or blank have the
    fingerprint zero and link like any other. A null id never represents a
    group unless all its ids are null. Rows that share an id keep their own
    fingerprints.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = stored(texts.mapInArrow(_fingerprints, "doc_id long, fingerprint long"), "simhash-prints")
    nodes = stored(rows.groupBy(F.col("fingerprint").alias("node")).agg(F.min("doc_id").alias("label")), "simhash-nodes")
    links = stored(near_links(nodes.select(F.col("node").alias("fingerprint"))), "simhash-links")
    groups = stored(min_label_components(nodes, links), "simhash-groups")
    joined = rows.join(groups, F.col("fingerprint") == F.col("node"))
    return joined.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("label").alias("component_id"))
