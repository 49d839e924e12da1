"""Personal data in texts: exact patterns, completed by a skip-chain CRF.

Patterns find e-mail addresses, IP addresses, card and phone numbers. They
miss what is run together, cut or mistyped. A conditional random field over
the tokens that hold a digit or an ``@`` adds those: each token has features
of its shape, neighbouring tokens influence each other, and so do distant
tokens with the same or similar content. Each repeat is also linked to a
pattern's find of it, so that a number is judged alike wherever a document
repeats it. Its weights are learnt from the patterns'
own finds: counts over all documents, reduced to one row for each feature
set, are all that the driver sees. Loopy message passing then labels the
tokens of many documents at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A number starts at a digit with no digit before it; trying later digits of a run would find nothing new.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?<![0-9][0-9])(?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
SIGNS = re.compile(r"[0-9@]")
ROUNDS = 15
SHORTEST = 7  # characters of an added span


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers: every second digit from the right counts double."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        domain, start = DOMAIN.match(text, at + 1), at
        while domain and start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of the patterns' matches, by kind, then start."""
    found = [(0, *span) for span in _emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        if 13 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def _shape(token: str, digits: str) -> int:
    """The features of a token as bits."""
    n = len(digits)
    tests = (
        "@" in token, token.count(".") == 3 and n >= 4, "." in token, "-" in token, token[0] == "+", token[0] == "(" or token[-1] == ")",
        n == len(token), 2 * n < len(token), n == 0, n <= 3, n <= 4, n <= 8, n <= 12, n <= 15, n <= 19, 13 <= n <= 19 and passes_luhn(digits),
    )
    return sum(1 << i for i, test in enumerate(tests) if test)


N_FEATURES = 16


def nodes_of(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """The tokens with a digit or ``@``, in order, as nodes of the field.

    ``label`` is 1 + the kind of a pattern's match over the token, else 0.
    ``previous`` tells whether the token before it is a node too; ``twin`` is
    the last node with the same digits, or the same last six, or -1.
    ``found`` is the first such node anywhere in the text that a pattern
    matched, if this one has no match and no other link to it, or -1.
    """
    nodes: list[dict] = []
    contents: list[list[str]] = []
    matched: dict[str, int] = {}
    last_seen: dict[str, int] = {}
    covered = sorted((a, b, k) for k, a, b in spans)
    at, before = 0, -1
    for number, m in enumerate(TOKEN.finditer(text)):
        if not SIGNS.search(m[0]):
            continue
        token = m[0].strip(",;:!?\"'").rstrip(".") or m[0]
        start = m.start() + m[0].index(token)
        end = start + len(token)
        while at < len(covered) and covered[at][1] <= start:
            at += 1
        label = 1 + covered[at][2] if at < len(covered) and covered[at][0] < end else 0
        digits = _digits(token)
        keys = [token.lower()] if "@" in token else [digits, digits[-6:]] if len(digits) > 5 else []
        twin = next((last_seen[k] for k in keys if k in last_seen), -1)
        nodes.append({
            "start": start, "end": end, "shape": _shape(token, digits), "label": label,
            "previous": before == number - 1 and bool(nodes), "twin": twin, "previous_label": nodes[-1]["label"] if nodes else 0, "twin_label": nodes[twin]["label"] if twin >= 0 else 0,
        })
        before = number
        last_seen.update(dict.fromkeys(keys, len(nodes) - 1))
        contents.append(keys)
        for key in keys if label else ():
            matched.setdefault(key, len(nodes) - 1)
    for i, (node, keys) in enumerate(zip(nodes, contents)):
        found = -1 if node["label"] else next((matched[k] for k in keys if k in matched), -1)
        node["found"] = -1 if found == node["twin"] or nodes[found]["twin"] == i else found
    return nodes


_SPAN = "array<struct<kind: int, start: long, end: long>>"
_NODE = "struct<start: long, end: long, shape: int, label: int, previous: boolean, twin: int, previous_label: int, twin_label: int, found: int>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))
_NODE_TYPE = pa.list_(pa.struct([
    ("start", pa.int64()), ("end", pa.int64()), ("shape", pa.int32()), ("label", pa.int32()), ("previous", pa.bool_()), ("twin", pa.int32()), ("previous_label", pa.int32()), ("twin_label", pa.int32()), ("found", pa.int32()),
]))


def _spans_array(spans: list[list[tuple[int, int, int]]]) -> pa.Array:
    return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in row] for row in spans], _SPAN_TYPE)


def _prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, nodes = [], []
        for text in batch.column("text").to_pylist():
            wanted = text is not None and SIGNS.search(text)
            spans.append(pattern_spans(text) if wanted else [])
            nodes.append(nodes_of(text, spans[-1]) if wanted else [])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _spans_array(spans), pa.array(nodes, _NODE_TYPE)], ["doc_id", "base", "nodes"])


@dataclass(frozen=True)
class Field:
    """Log potentials: ``shape`` per feature and label, ``chain`` and ``skip`` per pair of labels."""

    shape: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _features(shapes: np.ndarray) -> np.ndarray:
    bits = shapes[:, None] >> np.arange(N_FEATURES) & 1
    return np.column_stack([np.ones(len(shapes)), bits]).astype(float)


def _association(counts: np.ndarray) -> np.ndarray:
    """How much likelier two labels meet than by chance, as a symmetric log ratio."""
    joint = (counts + counts.T) / 2 + 0.5
    joint /= joint.sum()
    return np.log(joint / np.outer(joint.sum(axis=0), joint.sum(axis=1)))


def fit_field(prepared: DataFrame) -> Field:
    """Learn the potentials piece by piece from label counts over all documents."""
    nodes = prepared.select(F.explode("nodes").alias("n")).select("n.*")
    n = F.count(F.lit(1)).alias("n")
    kinds = len(KINDS) + 1
    pairs = []
    for met, other in (("previous", "previous_label"), (F.col("twin") >= 0, "twin_label")):
        counts = np.zeros((kinds, kinds))
        for a, b, count in nodes.filter(met).groupBy("label", other).agg(n).collect():
            counts[a, b] = count
        pairs.append(_association(counts))
    rows = nodes.groupBy("shape", "label").agg(n).orderBy("shape", "label").collect()
    weights = np.zeros((N_FEATURES + 1, kinds))
    if rows:
        shapes, labels, count = np.array(rows).T
        x, y, share = _features(shapes), np.eye(kinds)[labels], (count / count.sum())[:, None]
        for _ in range(3000):  # logistic regression on distinct shapes
            score = x @ weights
            chance = np.exp(score - score.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            weights += 1.0 * (x.T @ (share * (y - chance)) - 1e-5 * weights)
    return Field(weights, *pairs)


def marginals(field: Field, shapes: np.ndarray, labels: np.ndarray, edges: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Label chances of nodes after ROUNDS of messages along ``edges``: (from, to, potential) each.

    Nodes that a pattern has found keep that label and pass it on, whatever
    their neighbours say.
    """
    local = _features(shapes) @ field.shape
    local -= np.logaddexp.reduce(local, axis=1, keepdims=True)
    sure = labels > 0
    local[sure] = np.where(np.eye(local.shape[1])[labels[sure]] > 0, 0.0, -30.0)
    a = np.concatenate([e[0] for e in edges] + [e[1] for e in edges])
    b = np.concatenate([e[1] for e in edges] + [e[0] for e in edges])
    potential = np.concatenate([np.broadcast_to(e[2], (len(e[0]), *e[2].shape)) for e in edges] * 2)
    back = np.roll(np.arange(len(a)), len(a) // 2)
    messages = np.zeros((len(a), local.shape[1]))
    belief = local
    for _ in range(ROUNDS if len(a) else 0):
        fresh = np.logaddexp.reduce((belief[a] - messages[back])[:, :, None] + potential, axis=1)
        messages = (messages + fresh - np.logaddexp.reduce(fresh, axis=1, keepdims=True)) / 2
        messages[sure[b]] = 0
        belief = local.copy()
        np.add.at(belief, b, messages)
    return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))


def _labeller(field: Field):
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("nodes")
            flat, sizes = lists.flatten(), lists.value_lengths().to_numpy()
            start, end, shape, known, previous, twin, found = (flat.field(c).to_numpy(zero_copy_only=False) for c in ("start", "end", "shape", "label", "previous", "twin", "found"))
            first = np.repeat(np.cumsum(sizes) - sizes, sizes)
            follows, repeats, distant = np.flatnonzero(previous), np.flatnonzero(twin >= 0), np.flatnonzero(found >= 0)
            edges = [(follows - 1, follows, field.chain), (first[repeats] + twin[repeats], repeats, field.skip), (first[distant] + found[distant], distant, field.skip)]
            chances = marginals(field, shape, known, edges)
            best = chances.argmax(axis=1)
            best[known > 0] = 0
            added: list[list[tuple[int, int, int]]] = [[] for _ in sizes]
            row = np.repeat(np.arange(len(sizes)), sizes)
            for i in np.flatnonzero(best).tolist():
                spans, kind = added[row[i]], int(best[i]) - 1
                if spans and previous[i] and best[i - 1] == best[i]:
                    spans[-1] = (kind, spans[-1][1], int(end[i]))
                else:
                    spans.append((kind, int(start[i]), int(end[i])))
            added = [[s for s in spans if s[2] - s[1] >= SHORTEST] for spans in added]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("base"), _spans_array(added)], ["doc_id", "base", "added"])

    return label


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, base, added): the patterns' spans and those the field adds.

    Both are arrays of (kind, start, end) in code points, end exclusive,
    ``kind`` an index into KINDS; ``base`` is ordered by kind and start.
    Added spans never touch a pattern's. A null or empty text has none;
    repeated rows give repeated results; other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    prepared = stored(rows.mapInArrow(_prepare, f"doc_id long, base {_SPAN}, nodes array<{_NODE}>"), "pii-nodes")
    return prepared.mapInArrow(_labeller(fit_field(prepared)), f"doc_id long, base {_SPAN}, added {_SPAN}")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined by kind, then start."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
