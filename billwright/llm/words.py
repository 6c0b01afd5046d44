"""Words of many texts at once, as byte spans with 64-bit hashes.

A word is a run of characters other than the ASCII blanks (space and 0x09 to
0x0D), so a word's edges can be found on UTF-8 bytes. The functions work on the
bytes of a whole Arrow column with array operations instead of a Python loop
over words. Columns are cut between texts into runs of half a megabyte, which
bounds the memory of the temporary arrays; a longer text is a run of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 19
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_CODES = np.random.default_rng(20_230_517).integers(0, 2**64, 256, np.uint64)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)
_STEP_BACK = np.uint64(pow(int(_STEP), -1, 2**64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_FORTH, _BACK = _powers(_STEP, RUN_BYTES + 1), _powers(_STEP_BACK, RUN_BYTES + 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits of the input."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Run:
    """Neighbouring texts: their bytes, and where each text begins and ends in them."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds, self.n = data, bounds, len(bounds) - 1

    @cached_property
    def _spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.spans(_BLANK[self.data])

    def spans(self, outside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of each stretch of bytes not ``outside``."""
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        opens, closes = edge[:-1].copy(), edge[1:].copy()
        opens[1:] |= outside[:-1]
        closes[:-1] |= outside[1:]
        starts = np.flatnonzero(opens & ~outside)
        return starts, np.flatnonzero(closes & ~outside) + 1, self.text_of(starts)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that holds each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    @property
    def starts(self) -> np.ndarray:
        return self._spans[0]

    @property
    def ends(self) -> np.ndarray:
        return self._spans[1]

    @property
    def text(self) -> np.ndarray:
        return self._spans[2]

    def count(self, texts: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """How many entries, or what weight, fall to each text."""
        return np.bincount(texts, weights, self.n).astype(np.int64)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each byte span; ``lower`` folds A-Z into a-z."""
        n = len(self.data)
        forth, back = ((_FORTH, _BACK) if n < len(_FORTH)
                       else (_powers(_STEP, n + 1), _powers(_STEP_BACK, n + 1)))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((_LOWER_CODES if lower else _CODES)[self.data] * forth[:n], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every window of ``size`` words within one text, and its first word's number."""
        n = len(hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        total = hashes[:n].copy()
        for k in range(1, size):
            total = total * _STEP + hashes[k:n + k]
        first = np.flatnonzero(self.text[:n] == self.text[size - 1:])
        return mix(total[first]), first


def runs(texts: pa.Array) -> Iterator[Run]:
    """The texts of an Arrow string column, in order; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + RUN_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Run(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last
    # Arrow would keep the memory of earlier columns in each of the workers that Spark leaves idle.
    pa.default_memory_pool().release_unused()
