"""Near-duplicate groups from SetSketch registers.

A text is the set of its five-word shingles. Its sketch keeps, for each of
``REGISTERS`` hash functions, the smallest hash of the set on an exponential
scale cut to 16 bits: the registers of a union are the larger of both, and
the share of equal registers follows the similarity. Texts that agree in a
whole band of registers become candidates, the sketches' joint likelihood
sorts out most false ones, and the rest are confirmed on the full sets.

Texts with one and the same set are collapsed before anything else. Inside a
band every text is first compared with one leader only, which joins a group
of near copies in linear work. Only bands that still hold texts of different
groups are then compared across those groups, in blocks of bounded size, so
that no link between groups is lost. Only sketches go to all these blocks; the
full sets follow for texts that a sketch of another group leaves in doubt.

Few texts share a band with another. A bit map of the shared bands, and one of
the texts in them, keeps the rest out of the shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.kernels import mix, shingle_sets
from staylake.llm.tables import maybe_among, stored
from staylake.operators.graph import components_with_min_member

WIDTH = 5
REGISTERS = 160
ROWS = 5  # registers in a band; 32 bands miss a pair of similarity 0.85 once in 10^8
SPACING = 1.001  # ratio of neighbouring register values
RATE = 20.0  # rate of the exponential hashes
TOP = 2**16 - 1
SLACK = 0.15  # five standard errors of the estimate
BLOCK = 500

_FACTORS = (mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1))[:, None]
_SHIFTS = mix(np.arange(1001, REGISTERS + 1001, dtype=np.uint64)).astype(np.uint32)[:, None]


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch of a set of 64-bit hashes, none for an empty set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    for at in range(0, len(values), 1024):
        np.minimum(least, (values[at : at + 1024] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(SPACING)), 0, TOP).astype(np.uint16)


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely similarity of sets given their registers (rows) and sizes.

    The likelihood of how many registers are larger in a, larger in b or
    equal is concave in the similarity; its maximum is found by halving.
    """
    more, less = (a > b).sum(axis=1), (a < b).sum(axis=1)
    same = a.shape[1] - more - less
    u = size_a / (size_a + size_b)
    v = 1 - u
    scale = (SPACING - 1) / SPACING

    def chance(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-x * scale) / np.log(SPACING), 1e-12)

    def slope(j: np.ndarray) -> np.ndarray:
        p, q = chance(u - v * j), chance(v - u * j)
        dp, dq = -v * scale / np.log(SPACING) / (1 - (u - v * j) * scale), -u * scale / np.log(SPACING) / (1 - (v - u * j) * scale)
        return more * dp / p + less * dq / q - same * (dp + dq) / np.maximum(1 - p - q, 1e-12)

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(12):
        middle = (low + high) / 2
        up = slope(middle) > 0
        low, high = np.where(up, middle, low), np.where(up, high, middle)
    return (low + high) / 2


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, sketches = [], [], []
        for shingles in shingle_sets(batch.column("text"), WIDTH):
            sizes.append(len(shingles))
            digests.append(np.array([shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)]).tobytes())
            sketches.append(registers(shingles).tobytes() if len(shingles) else b"")
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())],
            ["doc_id", "n_shingles", "digest", "sketch"],
        )


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.tobytes() for s in shingle_sets(batch.column("text"), WIDTH)]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.binary())], ["node", "shingles"])


def _registers_of(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _plausible(threshold: float):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sizes = [batch.column(c).to_numpy() for c in ("n_a", "n_b")]
                likely = estimated_similarity(_registers_of(batch.column("sketch_a")), _registers_of(batch.column("sketch_b")), *sizes)
                yield batch.select(["a", "b"]).filter(pa.array(likely >= threshold - SLACK))

    return keep


def _confirmed(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("shingles_a").to_pylist(), batch.column("shingles_b").to_pylist()):
                linked.append(_similar(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), percent))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return keep


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets share ``percent`` of their union or more."""
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= percent * (len(x) + len(y) - common)


def _block_rows(rows: pa.StructArray) -> tuple[np.ndarray, ...]:
    """(side, node, group, size, sketches) of the rows of a block."""
    side, node, group, size = (rows.field(c).to_numpy(zero_copy_only=False) for c in ("side", "node", "component", "n_shingles"))
    return side, node, group.copy(), size, _registers_of(rows.field("sketch"))


def _rivals(i: int, number: int, percent: int, side: np.ndarray, group: np.ndarray, size: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """Rows of other groups that row ``i`` is compared with in this band, as no earlier one has both, and that may be similar enough."""
    bands = sketches.reshape(len(sketches), -1, ROWS)
    others = np.flatnonzero((side == 1) & (group != group[i]))
    others = others[(bands[others] == bands[i]).all(axis=2).argmax(axis=1) == number]
    if not len(others):
        return others
    mine = np.broadcast_to(sketches[i], (len(others), REGISTERS))
    likely = estimated_similarity(mine, sketches[others], np.full(len(others), size[i]), size[others])
    return others[likely >= percent / 100 - SLACK]


def _promising(percent: int):
    """The rows of each block that, by their sketches, may link with a row of another group."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, (number, block) in enumerate(zip(batch.column("number").to_pylist(), batch.column("rows"))):
                side, _, group, size, sketches = _block_rows(block.values)
                needed = np.zeros(len(side), bool)
                for i in np.flatnonzero(side == 0).tolist():
                    rivals = _rivals(i, number, percent, side, group, size, sketches)
                    needed[rivals] = True
                    needed[i] = len(rivals) > 0
                if needed.any():
                    rows = block.values.filter(pa.array(needed))
                    keys = [pa.repeat(batch.column(c)[at], len(rows)) for c in ("band", "number", "i", "j")]
                    yield pa.RecordBatch.from_arrays([*keys, rows], ["band", "number", "i", "j", "row"])

    return keep


def _across(percent: int):
    """Links between the groups that meet in a block of a band, at most one for each join of two groups.

    A pair that meets in several bands is compared in the first one only,
    and not at all once earlier links have joined its groups.
    """

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, block in zip(batch.column("number").to_pylist(), batch.column("rows")):
                side, node, group, size, sketches = _block_rows(block.values)
                sets = block.values.field("shingles")
                found = []
                for i in np.flatnonzero(side == 0).tolist():
                    own = np.frombuffer(sets[i].as_py(), np.uint64)
                    for j in _rivals(i, number, percent, side, group, size, sketches).tolist():
                        if group[j] != group[i] and _similar(own, np.frombuffer(sets[j].as_py(), np.uint64), percent):
                            found.append((int(node[i]), int(node[j])))
                            group[group == group[j]] = group[i]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["src", "dst"])

    return links


def _links(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough, as edges."""

    def with_both(table: DataFrame, to: DataFrame) -> DataFrame:
        for end in "ab":
            names = {"node": end, "n_shingles": f"n_{end}"} | {c: f"{c}_{end}" for c in ("sketch", "shingles")}
            to = to.join(table.withColumnsRenamed(names), end)
        return to

    pairs = with_both(nodes, pairs).mapInArrow(_plausible(percent / 100), "a long, b long")
    edges = with_both(sets, pairs).mapInArrow(_confirmed(percent), "a long, b long")
    return stored(edges.select(F.col("a").alias("src"), F.col("b").alias("dst")), "near-links")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """Group texts whose shingle sets share ``percent`` of their union or more.

    Returns one row per input row: (doc_id, n_shingles, component_id, kept).
    ``component_id`` is the smallest id reachable over links, ``kept`` marks
    the row of that id. A text of fewer than five words is one shingle; an
    empty, blank or null text has none and links with nothing. Rows that
    share an id count as one document, so repeats of it are all ``kept``. A
    null id never represents a group unless all its ids are null; then the
    group's id is null and its rows are kept.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    schema = "doc_id long, n_shingles long, digest binary, sketch binary"
    sketched = stored(texts.mapInArrow(_sketches, schema), "near-sketches")
    filled = sketched.filter("n_shingles > 0")
    classes = stored(filled.groupBy("digest").agg(F.min("doc_id").alias("node")).filter("node IS NOT NULL"), "near-classes")
    chosen = filled.join(classes.withColumnRenamed("digest", "of"), (F.col("digest") == F.col("of")) & (F.col("doc_id") == F.col("node")))
    nodes = stored(chosen.select("node", "n_shingles", "sketch").dropDuplicates(["node"]), "near-nodes")

    keys = [F.xxhash64(F.lit(i), F.substring("sketch", 2 * ROWS * i + 1, 2 * ROWS)) for i in range(REGISTERS // ROWS)]
    bands = nodes.select("node", F.posexplode(F.array(*keys)).alias("number", "band"))
    leaders = bands.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last")).filter("leader < last").select("band", "leader")
    leaders = stored(leaders, "near-leaders")
    shared = stored(maybe_among(bands, F.col("band"), leaders.select("band")).join(leaders, "band"), "near-bands")
    met = stored(shared.select(F.col("node").alias("met")).distinct(), "near-met")
    sets = stored(maybe_among(texts, F.col("doc_id"), met).join(met, F.col("doc_id") == F.col("met")).select(F.col("met").alias("node"), "text").mapInArrow(_set_rows, "node long, shingles binary"), "near-sets")

    pairs = shared.filter("node > leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    groups = components_with_min_member(met.withColumnRenamed("met", "node"), _links(pairs, nodes, sets, percent))

    grouped = stored(shared.join(groups, "node"), "near-grouped")
    main = F.min(F.when(F.col("node") == F.col("leader"), F.col("component")))
    seen = grouped.groupBy("band").agg(main.alias("main"), F.max("component").alias("top"), F.min("component").alias("low")).filter("low < top")
    mixed = stored(grouped.join(seen.select("band", "main"), "band"), "near-mixed")
    sizes = mixed.groupBy("band").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"), F.ceil(F.count_if(F.col("component") != F.col("main")) / BLOCK).alias("outer_parts"))
    rows = mixed.join(sizes, "band").join(nodes, "node")

    def own(parts: str) -> Column:
        return F.pmod(F.xxhash64("node"), parts)

    def each(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))

    row, block = ("node", "component", "n_shingles", "sketch"), ("band", "number", "i", "j")
    outside = rows.filter("component <> main").select("band", "number", own("outer_parts").alias("i"), each("parts").alias("j"), F.struct(F.lit(0).alias("side"), *row).alias("row"))
    everyone = rows.select("band", "number", each("outer_parts").alias("i"), own("parts").alias("j"), F.struct(F.lit(1).alias("side"), *row).alias("row"))
    sketches = outside.unionByName(everyone).groupBy(*block).agg(F.collect_list("row").alias("rows"))
    fields = "side int, node long, component long, n_shingles long, sketch binary"
    promising = sketches.mapInArrow(_promising(percent), f"band long, number int, i long, j long, row struct<{fields}>").select(*block, "row.*")
    across = promising.join(sets, "node").groupBy(*block).agg(F.collect_list(F.struct("side", *row, "shingles")).alias("rows"))
    more = stored(across.select("number", "rows").mapInArrow(_across(percent), "src long, dst long"), "near-links")
    joined = more.join(groups.toDF("src", "from"), "src").join(groups.toDF("dst", "to"), "dst").select(F.col("from").alias("src"), F.col("to").alias("dst"))
    roots = components_with_min_member(groups.select(F.col("component").alias("node")).distinct(), joined)
    final = groups.join(roots.toDF("component", "root"), "component").select("node", "root")

    named = stored(classes.join(final, "node", "left").select(F.col("digest").alias("of"), F.coalesce("root", "node").alias("root")), "near-groups")
    result = sketched.drop("sketch").join(named, (F.col("digest") == F.col("of")) & (F.col("n_shingles") > 0), "left")
    component = F.coalesce("root", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """The documents without those that a group's first one stands for; all columns stay.

    Rows that share an id, or have none, stay or go together.
    """
    groups = near_duplicates(docs, doc_id, text, percent)
    dropped = stored(groups.filter("NOT kept").select(F.col("doc_id").alias("dropped_id")).distinct(), "near-dropped")
    rows = docs.select(F.struct("*").alias("row"))
    own_id = F.col(f"row.{doc_id}").cast("long")
    doubtful = maybe_among(rows, own_id, dropped).join(dropped, own_id == F.col("dropped_id"), "left_anti")
    return maybe_among(rows, own_id, dropped, "left_anti").unionByName(doubtful).select("row.*")
