"""Benchmark passages in documents, found within an edit budget.

An item may appear with up to ``length // ERROR_EVERY`` characters changed,
added or lost. Cut into one piece more than that, at least one piece must
appear unchanged. One automaton finds all pieces of all items in a single
pass over a text, and only the places around a hit are measured, with Myers'
bit-parallel edit distance. Items of fewer than MIN_CHARS characters must
appear unchanged and as whole words. Items are taken in blocks of bounded
size, so the benchmark may be of any size too.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.tables import stored

ERROR_EVERY = 20
MIN_CHARS = 30
BLOCK_CHARS = 4_000_000


def normalise(text: str) -> str:
    """Lower case with white space as single spaces, so that layout is no edit."""
    return " ".join(text.lower().split())


def edit_budget(item: str) -> int:
    return len(item) // ERROR_EVERY if len(item) >= MIN_CHARS else 0


def pieces(item: str) -> Iterator[tuple[int, str]]:
    """(offset, piece) of the error budget plus one pieces of an item, of nearly equal length."""
    n = edit_budget(item) + 1
    for i in range(n):
        start, end = len(item) * i // n, len(item) * (i + 1) // n
        yield start, item[start:end]


def piece_automaton(items: tuple[str, ...]) -> ahocorasick.Automaton:
    places: dict[str, list[tuple[int, int]]] = {}
    for number, item in enumerate(items):
        for offset, piece in pieces(item):
            places.setdefault(piece, []).append((number, offset + len(piece)))
    auto = ahocorasick.Automaton()
    for piece, where in places.items():
        auto.add_word(piece, where)
    auto.make_automaton()
    return auto


def closest(item: str, text: str) -> tuple[int, int]:
    """(distance, end) of the part of ``text`` nearest to ``item``, the first of equals."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, distance = full, 0, len(item)
    best = distance, 0
    for at, c in enumerate(text, 1):
        match = masks.get(c, 0)
        diagonal = (((match & plus) + plus) ^ plus) | match | minus
        up = minus | ~(diagonal | plus) & full
        down = plus & diagonal
        distance += bool(up & top) - bool(down & top)
        if distance < best[0]:
            best = distance, at
        up = up << 1
        plus = (down << 1 | ~(diagonal | up)) & full
        minus = up & diagonal & full
    return best


def _at_word_borders(text: str, start: int, end: int) -> bool:
    def inside_word(at: int) -> bool:
        return 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()

    return not inside_word(start) and not inside_word(end)


def leaks_in(text: str, items: tuple[str, ...], automaton: ahocorasick.Automaton) -> list[tuple[int, int, int, int]]:
    """(item number, distance, start, end) for each item within its budget, its nearest place in ``text``.

    ``start`` is where the item would begin without edits. Places that
    overlap are measured as one, so a text full of hits costs no more than
    its length for each item.
    """
    hits: dict[int, set[int]] = {}
    for end, where in automaton.iter(text):
        for number, offset in where:
            hits.setdefault(number, set()).add(end + 1 - offset)
    found = []
    for number, starts in hits.items():
        item = items[number]
        budget = edit_budget(item)
        if len(item) < MIN_CHARS:
            starts = {s for s in starts if _at_word_borders(text, s, s + len(item))}
        exact = next((s for s in sorted(starts) if s >= 0 and text.startswith(item, s)), None)
        if exact is not None:
            found.append((number, 0, exact, exact + len(item)))
            continue
        if not budget:
            continue
        best, low, high = (budget + 1, 0), None, 0
        for start in [*sorted(starts), None]:
            if low is not None and (start is None or start - budget > high):
                distance, end = closest(item, text[low:high])
                best = min(best, (distance, low + end))
                low = None
            if start is not None:
                low = max(start - budget, 0) if low is None else low
                high = start + len(item) + budget
        if best[0] <= budget:
            found.append((number, best[0], max(best[1] - len(item), 0), best[1]))
    return found


def _blocks(benchmark: DataFrame, min_chars: int) -> Iterator[tuple[list[int], tuple[str, ...]]]:
    """The items in blocks of at most BLOCK_CHARS characters, or one longer item."""
    ids, items, size = [], [], 0
    for row in benchmark.toLocalIterator():
        item = normalise(row.text)
        if len(item) < min_chars:
            continue
        if items and size + len(item) > BLOCK_CHARS:
            yield ids, tuple(items)
            ids, items, size = [], [], 0
        ids.append(row.item_id)
        items.append(item)
        size += len(item)
    if items:
        yield ids, tuple(items)


def _finder(shared):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, items = shared.value
        automaton = piece_automaton(items)
        for batch in batches:
            rows = [(doc, ids[n], *rest) for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()) for n, *rest in leaks_in(normalise(text), items, automaton)]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "distance", "start", "end"])

    return find


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item: str = "text", min_chars: int = 1) -> DataFrame:
    """(doc_id, item_id, distance, start, end) for each document and item in it.

    ``start`` and ``end`` count characters of the normalised text. Null texts
    hold nothing. Items that are null, blank or have fewer than ``min_chars``
    characters are not reported. Repeated rows of either table give
    repeated results; other columns are ignored. No leak gives no row.
    """
    schema = "doc_id long, item_id long, distance long, start long, end long"
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).filter("text IS NOT NULL")
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(item).alias("text")).filter("text IS NOT NULL")
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(items, max(min_chars, 1)):
        found = found.unionByName(rows.mapInArrow(_finder(docs.sparkSession.sparkContext.broadcast(block)), schema))
    return found


def remove_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept.

    Rows that share an id go together. Items of fewer than ``min_chars``
    characters also occur by chance, so they remove nothing. The ids found are
    stored first: Spark then knows how few they are, and need not shuffle the
    documents to drop them.
    """
    found = find_leaks(docs, benchmark, doc_id, text, min_chars=min_chars)
    leaked = stored(found.select(F.col("doc_id").alias("leaked_id")).distinct(), "leaked-documents")
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(leaked, F.col(f"row.{doc_id}").eqNullSafe(F.col("leaked_id")), "left_anti").select("row.*")
