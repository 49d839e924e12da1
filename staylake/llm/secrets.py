"""Secret scan: all rules in one deterministic automaton, one pass per byte.

The rules are regular expressions over ASCII. They are compiled together, by
subset construction and minimisation, into one transition array whose final
states name the rules that end there. The scan steps many texts at a time
through that array. For the few texts in which a rule fires, the rule's own
automaton then gives the spans: from each start the longest match, leftmost
first, without overlaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.kernels import texts_of


@dataclass(frozen=True)
class Rule:
    """``pattern`` knows literals, ``\\xNN``, classes, groups, ``(?i:...)``, ``|``, ``?``, ``*``, ``+``, ``{n,}``.

    A match counts when it has ``least`` characters behind the part that
    ``prefix`` matches.
    """

    kind: str
    pattern: str
    least: int = 0
    prefix: str = ""


_ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
# Public formats of keys; the first three kinds are the base set.
RULES = (
    Rule("assign", _ASSIGNED + r"[A-Za-z0-9+/_.=-]+", 6, _ASSIGNED),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository", r"gh[opsur]_[A-Za-z0-9]+", 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]+", 24),
)
BASE_KINDS = ("assign", "access", "hex")
SCALAR_LANES = 128


class _Graph:
    """A nondeterministic automaton built from a pattern by recursive descent."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.moves: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.moves.append(None)
        return len(self.free) - 1

    def add(self, pattern: str) -> tuple[int, int]:
        self.text, self.at, self.fold = pattern, 0, False
        ends = self.either()
        if self.at < len(pattern):
            raise ValueError(f"unexpected {pattern[self.at]!r} at {self.at} in {pattern!r}")
        return ends

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def either(self) -> tuple[int, int]:
        start, end = self.state(), self.state()
        while True:
            a, b = self.sequence()
            self.free[start].append(a)
            self.free[b].append(end)
            if self.peek() != "|":
                return start, end
            self.at += 1

    def sequence(self) -> tuple[int, int]:
        start = end = self.state()
        while self.peek() and self.peek() not in "|)":
            begin = self.at
            a, b = self.atom()
            after, repeat = self.at, self.peek()
            if repeat == "{":
                self.at = self.text.index(",}", self.at) + 2
                for _ in range(int(self.text[after + 1 : self.at - 2]) - 1):
                    resume, self.at = self.at, begin
                    c, d = self.atom()
                    self.free[b].append(c)
                    a, b, self.at, last = a, d, resume, c
                self.free[b].append(last)
            elif repeat and repeat in "?*+":
                self.at += 1
                if repeat in "*+":
                    self.free[b].append(a)
                if repeat in "?*":
                    skip = self.state()
                    self.free[skip].append(a)
                    a, tail = skip, self.state()
                    self.free[b].append(tail)
                    self.free[a].append(tail)
                    b = tail
            self.free[end].append(a)
            end = b
        return start, end

    def atom(self) -> tuple[int, int]:
        if self.peek() == "(":
            fold, self.at = self.fold, self.at + 1
            if self.text.startswith("?i:", self.at):
                self.fold, self.at = True, self.at + 3
            ends = self.either()
            self.fold, self.at = fold, self.at + 1
            return ends
        if self.peek() == "[":
            self.at += 1
            chars: set[int] = set()
            while self.peek() != "]":
                low = high = self.char()
                if self.peek() == "-" and self.text[self.at + 1] != "]":
                    self.at += 1
                    high = self.char()
                chars.update(range(low, high + 1))
            self.at += 1
        else:
            chars = {self.char()}
        if self.fold:
            chars |= {ord(x) for c in chars for x in (chr(c).lower(), chr(c).upper())}
        a, b = self.state(), self.state()
        self.moves[a] = (frozenset(chars), b)
        return a, b

    def char(self) -> int:
        c = self.text[self.at]
        self.at += 1
        if c != "\\":
            return ord(c)
        c = self.text[self.at]
        width = 3 if c == "x" else 1
        self.at += width
        return int(self.text[self.at - 2 : self.at], 16) if c == "x" else ord(c)


@dataclass(frozen=True)
class Automaton:
    """``step[state * classes + classes_of[byte]]`` is the next state; state 0 starts, ``final`` has a bit per rule."""

    step: np.ndarray
    classes_of: np.ndarray
    classes: int
    final: np.ndarray
    dead: int

    @cached_property
    def lists(self) -> tuple[list[int], list[int], int]:
        return self.step.tolist(), self.final.tolist(), self.classes


def compile_rules(patterns: tuple[str, ...], anywhere: bool) -> Automaton:
    """One minimal automaton for all patterns, matching from the start or, with ``anywhere``, from every byte."""
    graph = _Graph()
    ends = [graph.add(p) for p in patterns]

    def closure(states: frozenset[int]) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in graph.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)

    sets = sorted({m[0] for m in graph.moves if m}, key=sorted)
    member = np.array([[b in s for s in sets] for b in range(256)])
    _, sample, classes_of = np.unique(member, axis=0, return_index=True, return_inverse=True)
    start = closure(frozenset(a for a, _ in ends))
    known, rows = {start: 0}, []
    todo = [start]
    for current in todo:
        row = []
        for byte in sample:
            moved = {graph.moves[s][1] for s in current if graph.moves[s] and int(byte) in graph.moves[s][0]}
            reached = closure(frozenset(moved)) | (start if anywhere else frozenset())
            if reached not in known:
                known[reached] = len(known)
                todo.append(reached)
            row.append(known[reached])
        rows.append(row)
    step = np.array(rows)
    final = np.array([sum(1 << i for i, (_, end) in enumerate(ends) if end in s) for s in todo])

    # States stay together while they accept the same rules and step into the same groups.
    group = np.unique(final, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([group, group[step]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    order = np.argsort(np.unique(group, return_index=True)[1])  # the start's group first
    rank = np.argsort(order)
    group = rank[group]
    chosen = np.unique(group, return_index=True)[1]
    step, final = group[step[chosen]], final[chosen]
    dead = [s for s in range(len(step)) if not final[s] and (step[s] == s).all()]
    return Automaton(step.ravel().astype(np.int32), classes_of.ravel().astype(np.uint8), len(sample), final, dead[0] if dead else -1)


@lru_cache
def _combined() -> Automaton:
    return compile_rules(tuple(r.pattern for r in RULES), anywhere=True)


@lru_cache
def _single(pattern: str) -> Automaton:
    return compile_rules((pattern,), anywhere=False)


def fired_rules(raw: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A bit per rule for each text, set where the rule matches somewhere in it.

    Texts are stepped side by side, longest first; when few are left, the
    rest of each is scanned alone.
    """
    auto = _combined()
    starts, lengths = ends[:-1], np.diff(ends)
    order = np.argsort(-lengths, kind="stable")
    begin, length = starts[order], lengths[order]
    base = np.zeros(len(order), np.int32)
    fired = np.zeros(len(order), auto.final.dtype)
    step = auto.step * auto.classes
    final = np.repeat(auto.final, auto.classes)[:: auto.classes]
    depth = int(length[SCALAR_LANES]) if len(order) > SCALAR_LANES else 0
    active = np.searchsorted(-length, -np.arange(depth), side="left")
    for t in range(depth):
        n = active[t]
        state = step[base[:n] + auto.classes_of[raw[begin[:n] + t]]]
        fired[:n] |= final[state // auto.classes]
        base[:n] = state
    table, bits = step.tolist(), {s * auto.classes: int(f) for s, f in enumerate(final) if f}
    for i in range(min(SCALAR_LANES, len(order))):
        state, found = int(base[i]), 0
        for at in range(int(begin[i]) + depth, int(begin[i] + length[i]), 1 << 20):
            for c in auto.classes_of[raw[at : min(at + (1 << 20), int(begin[i] + length[i]))]].tobytes():
                state = table[state + c]
                if state in bits:
                    found |= bits[state]
        fired[i] |= found
    result = np.empty_like(fired)
    result[order] = fired
    return result


def _longest(auto: Automaton, classes: bytes, at: int) -> int:
    """End of the longest match from ``at``, or -1."""
    state, end = 0, -1
    table, final, width = auto.lists
    for i in range(at, len(classes)):
        state = table[state * width + classes[i]]
        if state == auto.dead:
            break
        if final[state]:
            end = i + 1
    return end


def rule_spans(rule: Rule, text: bytes) -> list[tuple[int, int]]:
    """Byte spans of a rule's matches, leftmost first; a match that is too short is passed over whole."""
    auto = _single(rule.pattern)
    classes = auto.classes_of[np.frombuffer(text, np.uint8)].tobytes()
    alive = np.flatnonzero(auto.step[: auto.classes] != auto.dead)
    spans, at = [], 0
    for start in np.flatnonzero(np.isin(np.frombuffer(classes, np.uint8), alive)).tolist():
        if start < at:
            continue
        end = _longest(auto, classes, start)
        if end > 0:
            at = end
            value = start
            if rule.prefix:
                lead = _single(rule.prefix)
                value = _longest(lead, lead.classes_of[np.frombuffer(text[start:end], np.uint8)].tobytes(), 0) + start
            if end - value >= rule.least:
                spans.append((start, end))
    return spans


def find_secrets_in(text: bytes, fired: int) -> list[tuple[int, int, int]]:
    """(start, end, rule number) in code points, by start, then rule."""
    found = [(a, b, i) for i, rule in enumerate(RULES) if fired >> i & 1 for a, b in rule_spans(rule, text)]
    if found and not text.isascii():
        points = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
        found = [(int(points[a]), int(points[b]), i) for a, b, i in found]
    return sorted(found, key=lambda x: (x[0], x[2]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        raw, ends = texts_of(batch.column("text"))
        found = [[] for _ in range(batch.num_rows)]
        fired = fired_rules(raw, ends)
        for i in np.flatnonzero(fired).tolist():
            spans = find_secrets_in(raw[ends[i] : ends[i + 1]].tobytes(), int(fired[i]))
            found[i] = [{"kind": RULES[r].kind, "start": a, "end": b} for a, b, r in spans]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(kind))], ["doc_id", "secrets"])


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, secrets): the spans of secrets in each text, one row per input row.

    ``secrets`` is an array of (kind, start, end) in code points, end
    exclusive, by start. Kinds may overlap. A null or empty text has none;
    repeated rows give repeated results; other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(_scan, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
