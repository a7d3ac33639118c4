"""One level of an n-gram trie in compact flat arrays that can be memory-mapped.

A level maps contexts (the n-1 words before, hashed) to their successors. The
successors of all contexts lie in one array, sorted within each context; where
a context's successors begin is a monotone sequence in Elias-Fano code.
Probabilities are discounted relative frequencies, quantised on a logarithmic
scale of 16 bits, and so are the weights that contexts leave to shorter ones.
"""

from __future__ import annotations

import os

import numpy as np

# Taken off every count, in favour of words not seen after the context.
DISCOUNT = 0.75
_STEPS = 2048.0
_ZERO = np.uint16(65535)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Probabilities as 16-bit steps of their negative binary logarithm; only zero itself gets the last code."""
    with np.errstate(divide="ignore"):
        steps = np.minimum(np.rint(-np.log2(probabilities) * _STEPS), 65534)
    return np.where(probabilities == 0, _ZERO, steps.astype(np.uint16))


def restored(codes: np.ndarray) -> np.ndarray:
    return np.where(codes == _ZERO, 0.0, np.exp2(codes / -_STEPS))


def elias_fano(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A non-decreasing sequence as (low bits, high bits in unary, ones before each 64-bit word)."""
    values = values.astype(np.int64)
    width = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
    low = (values & ((1 << width) - 1)).astype(np.min_scalar_type((1 << width) - 1))
    places = (values >> width) + np.arange(len(values))
    bits = np.zeros(int(places[-1]) // 64 * 64 + 64, bool)
    bits[places] = True
    high = np.packbits(bits, bitorder="little").view("<u8")
    before = np.concatenate([[width], np.cumsum(np.bitwise_count(high), dtype=np.int64)])
    return low, high, before


def elias_fano_get(code: tuple[np.ndarray, np.ndarray, np.ndarray], i: np.ndarray) -> np.ndarray:
    """The values at places ``i``: the place of the i-th one in the unary part, and the low bits."""
    low, high, before = code
    word = np.searchsorted(before[1:], i, side="right")
    left = i - np.where(word > 0, before[word], 0)
    bits, place = high[word], np.zeros(len(i), np.int64)
    for size in (32, 16, 8, 4, 2, 1):
        ones = np.bitwise_count((bits >> place.astype(np.uint64)) & np.uint64((1 << size) - 1)).astype(np.int64)
        further = left >= ones
        place += size * further
        left -= ones * further
    return ((word * 64 + place - i) << int(before[0])) | low[i]


class TrieLevel:
    """Contexts, Elias-Fano pointers, successors, probabilities and backoff weights of one n-gram order."""

    ARRAYS = ("contexts", "low", "high", "before", "words", "successors", "probabilities", "backoffs")

    def __init__(self, **arrays: np.ndarray):
        self.__dict__.update(arrays)

    @classmethod
    def build(cls, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray) -> TrieLevel:
        """A level from n-gram counts; rows of the same n-gram are added up, and those without count left out."""
        seen = counts > 0
        heads, context = np.unique(contexts[seen], return_inverse=True)
        vocabulary, word = np.unique(words[seen], return_inverse=True)
        grams, gram = np.unique(context * max(1, len(vocabulary)) + word, return_inverse=True)
        times = np.bincount(gram, counts[seen], len(grams))
        context, word = np.divmod(grams, max(1, len(vocabulary)))
        totals = np.bincount(context, times, len(heads))
        first = np.searchsorted(context, np.arange(len(heads) + 1))
        low, high, before = elias_fano(first)
        return cls(contexts=heads, low=low, high=high, before=before, words=vocabulary,
                   successors=word.astype(np.min_scalar_type(len(vocabulary))),
                   probabilities=quantise((times - DISCOUNT) / totals[context]),
                   backoffs=quantise(DISCOUNT * np.diff(first) / totals))

    def save(self, folder: str) -> None:
        """Write the arrays as files of ``folder``."""
        os.makedirs(folder, exist_ok=True)
        for name in self.ARRAYS:
            np.save(os.path.join(folder, f"{name}.npy"), getattr(self, name))

    @classmethod
    def open(cls, folder: str) -> TrieLevel:
        """Memory-map a saved level; a query reads only the pages that it touches."""
        return cls(**{name: np.load(os.path.join(folder, f"{name}.npy"), mmap_mode="r") for name in cls.ARRAYS})

    def query(self, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of each word's probability after its context (zero if not seen) and of the context's backoff."""
        probability, backoff = np.full(len(words), _ZERO), np.zeros(len(words), np.uint16)
        if not len(self.contexts):
            return probability, backoff
        context = np.minimum(np.searchsorted(self.contexts, contexts), len(self.contexts) - 1)
        known = np.flatnonzero(self.contexts[context] == contexts)
        context = context[known]
        backoff[known] = self.backoffs[context]
        word = np.minimum(np.searchsorted(self.words, words[known]), len(self.words) - 1)
        both = self.words[word] == words[known]
        known, context, word = known[both], context[both], word[both]
        pointers = self.low, self.high, self.before
        low, high = elias_fano_get(pointers, context), elias_fano_get(pointers, context + 1)
        end, wide = high.copy(), np.arange(len(low))
        while len(wide):
            middle = (low[wide] + high[wide]) // 2
            right = self.successors[middle] < word[wide]
            low[wide[right]] = middle[right] + 1
            high[wide[~right]] = middle[~right]
            wide = wide[low[wide] < high[wide]]
        inside = low < end
        found = np.flatnonzero(inside)[self.successors[low[inside]] == word[inside]]
        probability[known[found]] = self.probabilities[low[found]]
        return probability, backoff
