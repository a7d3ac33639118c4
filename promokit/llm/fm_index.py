"""A full-text index over word numbers: count and locate phrases without scanning the text.

The index is the Burrows-Wheeler transform of the text in a wavelet matrix.
Searching a phrase reads its words backwards and narrows a range of suffixes by
one rank query per word; a sample of suffix positions turns that range into
places in the text. All steps work on many phrases at once.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order, by prefix doubling.

    Only suffixes that still tie with another are sorted again, so long
    repeated passages cost little more than unique text.
    """
    count = len(text)
    order = np.argsort(text, kind="stable")
    rank = np.empty(count, np.int64)
    active, keys, done = np.arange(count), text[order], 1
    while len(active):
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[order[active]] = active[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        single = new & np.concatenate([new[1:], [True]])
        active = active[~single]
        place = order[active]
        after = place + done
        follow = np.where(after < count, rank[np.minimum(after, count - 1)] + 1, 0)
        keys = rank[place] * (count + 1) + follow
        sorting = np.argsort(keys, kind="stable")
        order[active], keys = place[sorting], keys[sorting]
        done *= 2
    return order


class Bits:
    """A bit sequence that tells how many of its first ``i`` bits are set."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, bool)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def rank(self, i: np.ndarray) -> np.ndarray:
        word = i >> 6
        mask = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        return (self.words[i >> 6] >> (i & 63).astype(np.uint64)) & np.uint64(1) == 1


class FMIndex:
    """Index of a text of numbers from 1 to ``symbols - 1``; one suffix position in ``sample`` is kept."""

    def __init__(self, text: np.ndarray, symbols: int, sample: int = 16):
        text = np.append(text, 0).astype(np.int64)
        order = suffix_array(text)
        last = text[order - 1]
        self.length = len(text)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(last, minlength=symbols))])
        self.sampled = Bits(order % sample == 0)
        self.positions = order[order % sample == 0]
        self.levels: list[tuple[int, int, Bits]] = []
        for shift in reversed(range(max(1, (symbols - 1).bit_length()))):
            high = (last >> shift) & 1 == 1
            self.levels.append((shift, int(len(last) - high.sum()), Bits(high)))
            last = np.concatenate([last[~high], last[high]])
        self.first = self._descend(np.arange(symbols), np.zeros(symbols, np.int64))

    def _descend(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        for shift, zeros, bits in self.levels:
            ones = bits.rank(i)
            i = np.where((symbol >> shift) & 1 == 1, zeros + ones, i - ones)
        return i

    def _rank(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the first ``i`` places of the transform."""
        return self._descend(symbol, i) - self.first[symbol]

    def _back(self, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that begins one place earlier in the text."""
        symbol, i = np.zeros_like(row), row
        for shift, zeros, bits in self.levels:
            high, ones = bits[i], bits.rank(i)
            symbol = symbol | (high.astype(np.int64) << shift)
            i = np.where(high, zeros + ones, i - ones)
        return self.smaller[symbol] + i - self.first[symbol]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix range of each phrase; ``phrases`` has one row each, filled up at the front."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.length)
        for step in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= step) & (low < high))
            symbol = phrases[live, -step]
            low[live] = self.smaller[symbol] + self._rank(symbol, low[live])
            high[live] = self.smaller[symbol] + self._rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows, stepping back to the nearest kept position."""
        found, rows = np.full(len(rows), -1, np.int64), rows.copy()
        open_rows, steps = np.arange(len(rows)), 0
        while len(open_rows):
            kept = self.sampled[rows[open_rows]]
            done = open_rows[kept]
            found[done] = self.positions[self.sampled.rank(rows[done])] + steps
            open_rows = open_rows[~kept]
            rows[open_rows] = self._back(rows[open_rows])
            steps += 1
        return found
