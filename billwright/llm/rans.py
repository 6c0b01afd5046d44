"""Range asymmetric numeral coding of integer arrays with a static frequency table.

A block is coded by many interleaved lanes: lane k holds symbols k, k + lanes,
k + 2 * lanes and so on, so one array operation advances all lanes by a symbol.
The lanes' final states are the decoder's first, and a block needs nothing but
these, its words and the table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PRECISION = 20
LANES = 2048
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_BITS = np.uint64(PRECISION)


@dataclass
class FrequencyTable:
    """Symbols that occur and their shares, in parts of 2 ** PRECISION."""

    symbols: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> FrequencyTable:
        """The table of all ``values``; every symbol among them gets a share."""
        symbols, counts = np.unique(values, return_counts=True)
        spare = (1 << PRECISION) - len(symbols)
        if spare < 0:
            raise ValueError("more distinct symbols than the table's precision allows")
        shares = 1 + counts * spare // max(len(values), 1)
        if len(shares):
            shares[np.argmax(counts)] += (1 << PRECISION) - shares.sum()
        return cls(symbols.astype("<u4"), shares.astype("<u4"))

    def __post_init__(self):
        self.wide = self.shares.astype(np.uint64)
        self.begins = np.cumsum(self.wide, dtype=np.uint64) - self.wide


def encode(values: np.ndarray, table: FrequencyTable) -> tuple[np.ndarray, np.ndarray]:
    """The lanes' states and the block's 32-bit words."""
    codes = np.searchsorted(table.symbols, values)
    lanes = max(1, min(LANES, len(values)))
    states, words = np.full(lanes, _LOW, np.uint64), []
    for first in reversed(range(0, len(values), lanes)):
        step = codes[first:first + lanes]
        share, x = table.wide[step], states[:len(step)]
        full = x >= share << (np.uint64(63) - _BITS)
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> _WORD, x)
        quotient = x // share
        states[:len(step)] = (quotient << _BITS) + (x - quotient * share) + table.begins[step]
    return states.astype("<u8"), np.concatenate(words[::-1]) if words else np.empty(0, "<u4")


class Decoder:
    """Decodes the blocks that share one table."""

    def __init__(self, table: FrequencyTable):
        self.table = table
        self.code_of = np.repeat(np.arange(len(table.symbols), dtype=np.uint32), table.shares)

    def decode(self, states: np.ndarray, words: np.ndarray, n: int) -> np.ndarray:
        """The block's ``n`` values."""
        table, states = self.table, states.astype(np.uint64)
        codes, at = np.empty(n, np.uint32), 0
        for first in range(0, n, len(states)):
            x = states[:n - first]
            slot = x & np.uint64((1 << PRECISION) - 1)
            step = self.code_of[slot]
            codes[first:first + len(x)] = step
            x = table.wide[step] * (x >> _BITS) + slot - table.begins[step]
            low = np.flatnonzero(x < _LOW)
            x[low] = (x[low] << _WORD) | words[at:at + len(low)]
            at += len(low)
            states[:len(x)] = x
        return table.symbols[codes]
