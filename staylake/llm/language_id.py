"""Language identification with string kernels.

Two texts are as similar as the byte n-grams they both contain, whatever
their counts: the blended-spectrum presence kernel, the mean over n = 1, 2, 3
of common n-grams by the geometric mean of both numbers. The kernel between
learning texts and a set of landmark texts (Nyström's method) feeds one ridge
regression per language. As the kernel is linear in the presence of n-grams,
landmarks and weights fold into one matrix per n, and texts are scored in
blocks by matrix products.

The regressions only say which learnt language is nearest. Whether a text is
in that language at all shows in the share of its trigrams that the language
knows, against a bound from texts held out while learning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
# Columns of the presence matrix for n = 1, 2, 3; longer n-grams are hashed.
WIDTHS = (256, 1 << 14, 1 << 15)
EDGES = np.cumsum((0, *WIDTHS))
BLOCK = 64
PART = 1 << 22
# A language knows the trigrams that more than this share of its learnt texts hold.
COMMON = 0.01
# So many more trigrams count as known in each text, as a few characters prove little.
BENEFIT = 10


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row per n-gram column and a column per language.

    ``trigrams`` marks the trigram columns known in each language, and
    ``bounds`` has the least share of them in a text of the language.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    trigrams: np.ndarray
    bounds: np.ndarray


def mark_ngrams(text: str, row: np.ndarray) -> None:
    """Set the columns of the n-grams of the lower-cased text to 1."""
    for at in range(0, len(text), PART):
        codes = np.frombuffer(text[max(at - 2, 0) : at + PART].lower().encode(), np.uint8).astype(np.uint32)
        row[codes] = 1
        pairs = codes[:-1] << 8 | codes[1:]
        row[EDGES[1] + (pairs * np.uint32(0x9E3779B1) >> np.uint32(18))] = 1
        triples = pairs[:-1] << 8 | codes[2:]
        row[EDGES[2] + (triples * np.uint32(0x85EBCA6B) >> np.uint32(17))] = 1


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _unit_rows(presence: np.ndarray) -> np.ndarray:
    """Presence scaled so that a dot product of two rows is their kernel."""
    out = presence.astype(np.float32)
    for a, b in zip(EDGES[:-1], EDGES[1:]):
        out[:, a:b] /= np.sqrt(np.maximum(out[:, a:b].sum(axis=1, keepdims=True), 1) * len(WIDTHS))
    return out


def _known_share(presence: np.ndarray, trigrams: np.ndarray) -> np.ndarray:
    """The share of each text's trigrams (rows) that each language knows (columns)."""
    return (presence @ trigrams + BENEFIT) / (presence.sum(axis=1, keepdims=True) + BENEFIT)


def _familiarity(presence: np.ndarray, spoken: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The known trigrams and the bound of each language.

    Each half of the texts is measured by what the other half knows. The
    bound is halfway between what nearly all texts of the language reach and
    what nearly no text of another one does.
    """

    def known(part: np.ndarray) -> np.ndarray:
        return np.stack([presence[part & own].sum(axis=0) > COMMON * (part & own).sum() for own in spoken.T], axis=1).astype(np.float32)

    half = np.arange(len(spoken)) % 2 == 0
    shares = np.zeros(spoken.shape)
    for part in (half, ~half):
        trigrams = known(~part)
        for at in np.array_split(np.flatnonzero(part), part.sum() // BLOCK + 1):
            shares[at] = _known_share(presence[at].astype(np.float32), trigrams)
    reached = np.array([np.quantile(share[own], 0.01) for share, own in zip(shares.T, spoken.T)])
    foreign = np.array([np.quantile(share[~own], 0.99) if not own.all() else 0.0 for share, own in zip(shares.T, spoken.T)])
    return known(half | ~half), (reached + foreign) / 2


def _presence_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for text in batch.column("text").to_pylist():
            row = np.zeros(EDGES[-1], np.uint8)
            mark_ngrams(text, row)
            packed.append(np.packbits(row).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(packed, pa.binary())], ["lang", "bits"])


def fit(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 400, landmarks: int = 256, ridge: float = 0.1) -> LanguageModel:
    """Learn from at most ``per_language`` texts of each language.

    They are the ones with the smallest hash of their id, so every language
    is heard and a rerun agrees. The driver receives one bit per n-gram
    column of each, six kilobytes a text however long it is. Rows without a
    language or without a letter are not used; with none left, the model
    knows no language.
    """
    rows = labelled.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    rows = rows.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    nearest = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = rows.select("doc_id", "lang").withColumn("turn", F.row_number().over(nearest)).filter(F.col("turn") <= per_language)
    ids = [r.doc_id for r in chosen.select("doc_id").collect()]
    sample = rows.filter(F.col("doc_id").isin(ids)).select("lang", "text").mapInArrow(_presence_rows, "lang string, bits binary").collect()
    sample.sort(key=lambda r: (bytes(r.bits), r.lang))
    languages = tuple(sorted({r.lang for r in sample}))
    if not sample:
        return LanguageModel((), np.zeros((EDGES[-1], 0), np.float32), np.zeros((WIDTHS[-1], 0), np.float32), np.zeros(0))
    bits = np.frombuffer(b"".join(r.bits for r in sample), np.uint8).reshape(len(sample), -1)
    order = np.random.default_rng(0).permutation(len(sample))
    base = _unit_rows(np.unpackbits(bits[order[:landmarks]], axis=1, count=int(EDGES[-1])))
    blocks = [_unit_rows(np.unpackbits(bits[i : i + BLOCK], axis=1, count=int(EDGES[-1]))) @ base.T for i in range(0, len(bits), BLOCK)]
    values, vectors = np.linalg.eigh((base @ base.T).astype(np.float64))
    usable = values > 1e-6 * values[-1]
    root = vectors[:, usable] / np.sqrt(values[usable])
    features = np.vstack(blocks).astype(np.float64) @ root
    truth = np.array([[1.0 if r.lang == language else -1.0 for language in languages] for r in sample])
    # Languages weigh the same, however many texts each has.
    share = (1 / (truth == 1).sum(axis=0))[(truth == 1).argmax(axis=1)][:, None] * len(sample) / len(languages)
    solved = np.linalg.solve(features.T @ (share * features) + ridge * np.eye(features.shape[1]), features.T @ (share * truth))
    trigrams = np.unpackbits(bits[order], axis=1, count=int(EDGES[-1]))[:, EDGES[-2] :]
    return LanguageModel(languages, (base.T @ (root @ solved)).astype(np.float32), *_familiarity(trigrams, truth[order] == 1))


def _predictor(model: LanguageModel):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, familiar = [], [], []
            for at in range(0, batch.num_rows, BLOCK):
                texts = [t or "" for t in batch.column("text").slice(at, BLOCK).to_pylist()]
                presence = np.zeros((len(texts), EDGES[-1]), np.float32)
                for text, row in zip(texts, presence):
                    mark_ngrams(text, row)
                values = np.zeros((len(texts), len(model.languages)))
                for a, b in zip(EDGES[:-1], EDGES[1:]):
                    part = presence[:, a:b]
                    values += (part @ model.weights[a:b]) / np.sqrt(np.maximum(part.sum(axis=1, keepdims=True), 1) * len(WIDTHS))
                enough = _known_share(presence[:, EDGES[-2] :], model.trigrams) >= model.bounds
                for text, value, near in zip(texts, values, enough):
                    known = len(value) > 0 and has_letter(text)
                    names.append(model.languages[value.argmax()] if known else UNKNOWN)
                    scores.append(float(np.clip((value.max() + 1) / 2, 0, 1)) if known else 0.0)
                    familiar.append(known and bool(near[value.argmax()]))
            columns = [batch.column("row"), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(familiar, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "lang_pred", "score", "familiar"])

    return predict


def identify(docs: DataFrame, model: LanguageModel, keep: list[Column], text: str = "text") -> DataFrame:
    """The columns ``keep`` of each row with ``lang_pred``, ``score`` and ``familiar``.

    A null text or one without a letter is ``und`` with score 0. The score
    is the winning regression's value moved from -1..1 to 0..1. Of a text in
    a language that was not learnt, ``lang_pred`` is the nearest one and
    ``familiar`` is false.
    """
    rows = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))
    inner = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_predictor(model), f"row {inner}, lang_pred string, score double, familiar boolean").select("row.*", "lang_pred", "score", "familiar")
