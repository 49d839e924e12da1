"""Removal of passages of two lines or more that occur before.

Lines with words are cut into chunks where a rolling hash over the hashes of
two neighbouring lines says so. Borders thus depend on the text alone: a
passage that moves, or stands between other lines, has the same borders
inside. A chunk with the bytes of an earlier one, as told by half a SHA-256
digest, is removed. Texts thus need not travel to be compared. Only the
chunks that are left are looked at in pairs of neighbouring lines, which finds
passages too short to hold a whole chunk and the ends of longer ones. The
border line belongs to both chunks, so each pair lies in exactly one.

Blank lines between the lines of a passage belong to it, so a heading that
many documents share stays where different text follows. Repeated passages
that touch or overlap go as one run, whatever surrounds them. The first place
of a passage is the one with the lowest document id and position. A line only
goes if an equal one comes earlier, so the first of all equal lines always
stays. Blank lines next to a passage stay and keep paragraphs apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.tables import stored


SPACING = 4  # lines between two borders, on average


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for all lambdas inside."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _chunks(text: Column) -> Column:
    """(places, chunk) for each chunk of a text: the positions of its lines, and these lines."""

    def borders(lines: Column) -> Column:
        last = F.size(lines) - 1

        def border(i: Column) -> Column:
            rolling = F.get(lines, i - 1)["hash"] * 31 + F.get(lines, i)["hash"]
            return (i == 0) | (i == last) | (rolling % SPACING == 0)

        return F.when(last > 0, F.filter(F.sequence(F.lit(0), last), border)).otherwise(F.array().cast("array<int>"))

    def between(lines: Column, cuts: Column) -> Column:
        def chunk(start: Column, i: Column) -> Column:
            part = F.slice(lines, start + 1, F.get(cuts, i + 1) - start + 1)
            return F.struct(part["at"].alias("places"), F.array_join(part["line"], "\n").alias("chunk"))

        return F.transform(F.slice(cuts, F.lit(1), F.greatest(F.size(cuts) - 1, F.lit(0))), chunk)

    placed = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("at"), line.alias("line"), F.crc32(line.cast("binary")).alias("hash")))
    return _bound(F.filter(placed, lambda p: p["line"].rlike(r"\S")), lambda lines: _bound(borders(lines), lambda cuts: between(lines, cuts)))


def _digest(text: Column) -> Column:
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def _pairs(places: Column, chunk: Column) -> Column:
    """(at, to, pair) for each two neighbouring lines of a chunk: their positions and digest."""

    def digests(lines: Column) -> Column:
        def pair(line: Column, i: Column) -> Column:
            both = F.concat(line, F.lit("\n"), F.get(lines, i + 1))
            return F.struct(F.get(places, i).alias("at"), F.get(places, i + 1).alias("to"), _digest(both).alias("pair"))

        return F.transform(F.slice(lines, F.lit(1), F.size(lines) - 1), pair)

    return _bound(F.split(chunk, "\n"), digests)


def _without(text: Column, gone: Column) -> Column:
    """The text without the lines at the positions ``gone``."""

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    return _bound(F.split(text, "\n"), rest)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, version, at, to): first and last line of each chunk, or pair of lines, of (doc_id, version, text) that occurs before.

    Firsts are aggregated before they are shuffled, and only digests and places
    are. The joins hold nothing together per key, so Spark can split a chunk
    that a third of all documents share.
    """
    place = F.struct("doc_id", "version", "at")
    cut = docs.select("doc_id", "version", F.inline(_chunks(F.col("text"))))
    chunks = cut.select("doc_id", "version", F.get("places", F.lit(0)).alias("at"), _digest(F.col("chunk")).alias("digest"), _pairs(F.col("places"), F.col("chunk")).alias("pairs"))
    firsts = chunks.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    copied = F.col("first").isNotNull() & ~place.eqNullSafe(F.col("first"))
    whole = F.array(F.struct("at", F.element_at("pairs", -1)["to"].alias("to"), F.lit(None).cast("binary").alias("pair")))
    marked = chunks.join(stored(firsts, "line-chunks"), "digest", "left")
    passages = stored(marked.select("doc_id", "version", F.inline(F.when(copied, whole).otherwise(F.col("pairs")))), "line-passages")

    pairs = passages.filter("pair IS NOT NULL")
    first_pairs = pairs.groupBy("pair").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    again = pairs.join(stored(first_pairs, "line-pairs"), "pair").filter(~place.eqNullSafe(F.col("first")))
    span = ["doc_id", "version", "at", "to"]
    return passages.filter("pair IS NULL").select(span).unionByName(again.select(span))


def dedupe_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with repeated passages cut out of ``text``; all columns stay.

    Adds ``removed_chunks``, how many runs of lines were cut (an input column
    of that name is replaced). A text cut whole becomes empty, not null; a
    null text stays null. Exact repeats of a row count as one document and
    keep the same lines; different texts with one id are compared like those
    of different documents. A null id orders before all others.
    """
    version = F.xxhash64(F.col(text))
    texts = docs.select(F.col(doc_id).alias("doc_id"), version.alias("version"), F.col(text).alias("text")).filter("text IS NOT NULL")
    cuts = repeated_passages(texts).groupBy("doc_id", "version").agg(F.collect_set(F.struct("at", "to")).alias("found"))
    gone = F.array_distinct(F.flatten(F.transform("found", lambda p: F.sequence(p["at"], p["to"]))))
    cuts = cuts.select(F.col("doc_id").alias("cut_id"), F.col("version").alias("cut_version"), gone.alias("gone"))
    columns = [c for c in docs.columns if c != "removed_chunks"]
    rows = docs.select(F.struct(*columns).alias("row"), version.alias("version"))
    same = F.col(f"row.{doc_id}").eqNullSafe(F.col("cut_id")) & (F.col("version") == F.col("cut_version"))
    joined = rows.join(cuts, same, "left")
    old_text = F.col(f"row.{text}")
    new_text = F.when(F.col("gone").isNull(), old_text).otherwise(_without(old_text, F.col("gone")))
    # A run starts at each removed line that does not follow another.
    runs = F.size(F.array_except("gone", F.transform("gone", lambda i: i + 1)))
    out = [new_text.alias(text) if c == text else F.col(f"row.{c}") for c in columns]
    return joined.select(*out, F.when(F.col("gone").isNull(), 0).otherwise(runs).alias("removed_chunks"))
