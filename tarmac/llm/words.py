"""Vectorised words and word hashes of Arrow text columns.

A batch of texts is cut into slices of whole documents. In a slice every byte, word and
substring hash is a numpy array, so no Python code runs per word. Substring hashes are
64-bit polynomial hashes modulo 2**64 over a table of random byte values; since the base is
odd it has an inverse, and the hash of any substring is a difference of two prefix sums.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tarmac.llm.tables import ship

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.RandomState(7).randint(1, 1 << 62, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Space and the five control characters from tab to carriage return part words.
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of whole documents: (row of the first document, bytes, document offsets).

    Nulls count as empty texts. A document larger than ``slice_bytes`` is a slice alone.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any substring follows."""
    up, _ = powers(len(data) + 1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], out=prefix[1:])
    return prefix


class Words:
    """The words of one slice, lower-cased from A to Z: where they lie, whose they are, their hashes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = LOWER[data], offsets
        inside = ~SEPARATOR[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside
        before[offsets] = False
        after = np.zeros(len(data) + 1, bool)
        after[:-1] = inside
        after[offsets] = False
        self.starts = np.flatnonzero(inside & ~before[:-1])
        self.ends = np.flatnonzero(inside & ~after[1:]) + 1
        bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(bounds)
        self.bounds = bounds
        self.prefix, self.down = prefix_sums(self.data), powers(len(data) + 1)[1]

    def docs(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the substrings from ``starts`` to ``ends``."""
        return mix((self.prefix[ends] - self.prefix[starts]) * self.down[starts])

    def hashes(self) -> np.ndarray:
        return self.hash(self.starts, self.ends)


def hash_of(text: str) -> int:
    """The hash that ``Words.hash`` gives this text."""
    data = np.frombuffer(text.encode(), np.uint8)
    return int(Words(data, np.array([0, len(data)])).hash(np.array([0]), np.array([len(data)]))[0])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) of each distinct run of ``size`` words, sorted.

    A document with fewer words gives its whole sequence; one without words gives nothing.
    """
    hashes, docs = words.hashes(), words.docs()
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += hashes[k:k + n] * weights[k]
    whole = docs[:n] == docs[size - 1:size - 1 + n] if n else np.zeros(0, bool)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    few = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        has = words.counts[short] > k
        few[has] += hashes[words.bounds[short[has]] + k] * weights[k]
    doc, value = np.concatenate([docs[:n][whole], short]), mix(np.concatenate([total[whole], few]))
    order = np.lexsort((value, doc))
    doc, value = doc[order], value[order]
    fresh = np.ones(len(doc), bool)
    fresh[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
    return doc[fresh], value[fresh]


ship(sys.modules[__name__])
