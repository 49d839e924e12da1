"""Vectorised text kernels over Arrow columns: word hashes and shingle sets.

All work on UTF-8 bytes. The separators of words and the letters A to Z are
single bytes that never occur inside a longer character, so cutting and
lower-casing bytes equals cutting and lower-casing text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
BLOCK = 1 << 20


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offsets of its rows; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, ends


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(step: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(BLOCK, step, np.uint64)]))


_UP = _powers(int(_BASE))
_DOWN = _powers(pow(int(_BASE), -1, 1 << 64))


def _block_hashes(raw: np.ndarray) -> np.ndarray:
    """Hashes of the words of one block; a word is a polynomial in its lower-cased bytes."""
    space = _SPACE[raw]
    edges = np.flatnonzero(np.diff(space.astype(np.int8), prepend=1, append=1))
    if not len(edges):
        return np.zeros(0, np.uint64)
    up, down = (_UP, _DOWN) if len(raw) < BLOCK else (None, None)
    if up is None:  # one word longer than a block
        return np.array([_long_hash(_LOWER[raw[a:b]]) for a, b in edges.reshape(-1, 2)], np.uint64)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((_LOWER[raw].astype(np.uint64) + np.uint64(1)) * up[: len(raw)], out=total[1:])
    return mix((total[edges[1::2]] - total[edges[::2]]) * down[edges[::2]])


def _long_hash(word: np.ndarray) -> int:
    value, factor = 0, 1
    for at in range(0, len(word), BLOCK):
        part = word[at : at + BLOCK].astype(np.uint64) + np.uint64(1)
        value += factor * int((part * _UP[: len(part)]).sum(dtype=np.uint64))
        factor = factor * pow(int(_BASE), BLOCK, 1 << 64) % (1 << 64)
    return int(mix(np.array([value % (1 << 64)], np.uint64))[0])


def word_hashes(raw: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each word of one text, A to Z lower-cased, in order.

    The text is hashed in blocks cut at white space, so memory stays bounded.
    """
    parts, at = [], 0
    while at < len(raw):
        end = min(at + BLOCK - 1, len(raw))
        if end < len(raw):
            gaps = np.flatnonzero(_SPACE[raw[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:
                while end < len(raw) and not _SPACE[raw[end]]:
                    step = np.flatnonzero(_SPACE[raw[end : end + BLOCK]])
                    end = end + int(step[0]) if len(step) else min(end + BLOCK, len(raw))
        parts.append(_block_hashes(raw[at:end]))
        at = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


_PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; all words as one run where there are fewer."""
    if not len(words):
        return words
    width_here = min(width, len(words))
    total = np.full(len(words) - width_here + 1, width_here, np.uint64)
    for i in range(width_here):
        total += words[i : len(words) - width_here + 1 + i] * _PLACES[i]
    return np.unique(mix(total))


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The shingle set of each row's text."""
    raw, ends = texts_of(column)
    for start, end in zip(ends[:-1], ends[1:]):
        yield shingle_set(word_hashes(raw[start:end]), width)
