"""An FM-index over numbered words: finds every place of many phrases at once.

The index holds the Burrows-Wheeler transform of a text as a wavelet matrix,
which counts a word in any prefix in as many steps as word numbers have bits,
and the position of every few suffixes. All calls take whole arrays, so
thousands of phrases are searched together.
"""

from __future__ import annotations

import numpy as np

SAMPLED = 8  # the positions of one suffix in so many are kept


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Where each suffix of ``text`` starts, in the order of the suffixes.

    Sorts by 1, 2, 4, ... leading words, each time only the suffixes that are
    still tied. The text must end in a word found nowhere else in it; so should
    each document, which bounds how long suffixes stay tied.
    """
    order = np.argsort(text, kind="stable")
    ranked = text[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    rank = np.empty(len(text), np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(text)), 0))
    tied = np.flatnonzero(~(new & np.append(new[1:], True)))
    length = 1
    while len(tied):
        at = order[tied]
        key = rank[at] * len(text) + rank[at + length]
        by = np.argsort(key)
        at, key = at[by], key[by]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        order[tied] = at
        rank[at] = tied[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        tied = tied[~(new & np.append(new[1:], True))]
        length *= 2
    return order


class Bits:
    """A row of bits that tells how many are set before any place."""

    def __init__(self, bits: np.ndarray):
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        packed = np.packbits(bits, bitorder="little")
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.zeros(len(self.words) + 1, np.int64)
        np.cumsum(np.bitwise_count(self.words), out=self.before[1:])

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1

    def count(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)


class WaveletMatrix:
    """Numbers below ``limit``, kept bit by bit, highest first; each level lists those with a 0 before those with a 1."""

    def __init__(self, numbers: np.ndarray, limit: int):
        self.levels = []
        for shift in reversed(range(max(1, int(limit - 1).bit_length()))):
            bit = (numbers >> shift) & 1 == 1
            self.levels.append((shift, Bits(bit), len(numbers) - int(bit.sum())))
            numbers = np.concatenate([numbers[~bit], numbers[bit]])
        every = np.arange(limit)
        self.first = self._down(every, np.zeros(limit, np.int64))

    def _down(self, number: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.count(at)
            at = np.where((number >> shift) & 1 == 1, zeros + ones, at - ones)
        return at

    def rank(self, number: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each number occurs before its place ``at``."""
        return self._down(number, at) - self.first[number]

    def read(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number at each place, and how often it occurs before."""
        number = np.zeros(len(at), np.int64)
        for shift, bits, zeros in self.levels:
            one, ones = bits[at], bits.count(at)
            number |= one.astype(np.int64) << shift
            at = np.where(one, zeros + ones, at - ones)
        return number, at - self.first[number]


class WordIndex:
    """The FM-index of ``text``, an array of numbers below ``limit`` (see :func:`suffix_order` for its end)."""

    def __init__(self, text: np.ndarray, limit: int):
        order = suffix_order(text)
        self.ranks = WaveletMatrix(text[order - 1], limit)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=limit))])
        sampled = order % SAMPLED == 0
        self.sampled, self.positions = Bits(sampled), order[sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each phrase (a row, filled up behind its length) the range of suffixes that start with it."""
        rows = np.arange(len(phrases))
        last = phrases[rows, lengths - 1]
        low, high = self.starts[last], self.starts[last + 1]
        for step in range(2, phrases.shape[1] + 1):
            rows = rows[(lengths[rows] >= step) & (low[rows] < high[rows])]
            word = phrases[rows, lengths[rows] - step]
            low[rows] = self.starts[word] + self.ranks.rank(word, low[rows])
            high[rows] = self.starts[word] + self.ranks.rank(word, high[rows])
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Where suffixes, given by rank, start: steps back word by word to one whose position is kept."""
        place, steps = suffixes.copy(), np.zeros(len(suffixes), np.int64)
        open_ = np.flatnonzero(~self.sampled[place])
        while len(open_):
            word, before = self.ranks.read(place[open_])
            place[open_] = self.starts[word] + before
            steps[open_] += 1
            open_ = open_[~self.sampled[place[open_]]]
        return self.positions[self.sampled.count(place)] + steps
