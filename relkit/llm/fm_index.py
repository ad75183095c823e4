"""A full-text index over a sequence of small integers.

The text's suffixes are sorted once. The symbols before them (the
Burrows-Wheeler transform) go into a wavelet matrix that answers "how often does
symbol c stand before row i" with one lookup per bit. A phrase is found by
extending it backwards one symbol at a time, for all phrases at once; positions
are kept for every eighth place of the text only, and an occurrence walks back to
the nearest one.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` in sorted order, by prefix doubling.

    Each step compares twice as many symbols, among suffixes that are still alike only.
    """
    order = np.argsort(text, kind="stable")
    alike, rank, step = np.arange(len(text)), np.zeros(len(text), np.int64), 0
    key = text[order]
    while len(alike):
        begins = np.concatenate(([True], key[1:] != key[:-1]))
        rank[order[alike]] = np.maximum.accumulate(np.where(begins, alike, 0))
        alone = begins & np.append(begins[1:], True)
        alike, step = alike[~alone], max(1, 2 * step)
        suffix = order[alike]
        later = np.where(suffix + step < len(text), rank[np.minimum(suffix + step, len(text) - 1)] + 1, 0)
        key = rank[suffix] * (len(text) + 1) + later
        by_key = np.argsort(key)
        key, order[alike] = key[by_key], suffix[by_key]
    return order


class WaveletMatrix:
    """Symbol counts before any position, with one table of ones for each bit."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            one = (symbols >> bit) & 1
            ones = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(one, out=ones[1:])
            self.levels.append((bit, ones, len(symbols) - int(ones[-1])))
            symbols = np.concatenate((symbols[one == 0], symbols[one == 1]))

    def before(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before its ``position``."""
        start = np.zeros_like(position)
        for bit, ones, zeros in self.levels:
            one = ((symbol >> bit) & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            position = np.where(one, zeros + ones[position], position - ones[position])
        return position - start


class FmIndex:
    """Index over ``text``, whose last symbol must be 0 and stand nowhere else."""

    def __init__(self, text: np.ndarray, symbols: int):
        order = suffix_order(text)
        self.last = text[order - 1]
        self.ranks = WaveletMatrix(self.last, max(1, int(symbols - 1).bit_length()))
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=symbols))))
        sampled = order % SAMPLE_EVERY == 0
        self.sample_row = np.cumsum(sampled) - 1
        self.sampled, self.samples = sampled, order[sampled]
        self.size = len(text)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows ``low`` to ``high`` of the phrases that occur, and which phrases those are.

        ``phrases`` has one phrase a row, aligned right.
        """
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for back in range(1, phrases.shape[1] + 1):
            active = lengths[which] >= back
            symbol = phrases[which, -back]
            low = np.where(active, self.first[symbol] + self.ranks.before(symbol, low), low)
            high = np.where(active, self.first[symbol] + self.ranks.before(symbol, high), high)
            there = high > low
            which, low, high = which[there], low[there], high[there]
        return which, low, high

    def positions(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each of the sorted suffixes ``rows``."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(open_ := np.flatnonzero(~self.sampled[rows])):
            symbol = self.last[rows[open_]]
            rows[open_] = self.first[symbol] + self.ranks.before(symbol, rows[open_])
            steps[open_] += 1
        return self.samples[self.sample_row[rows]] + steps

    def occurrences(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of every phrase: the phrase's number and the position in the text."""
        which, low, high = self.search(phrases, lengths)
        count = high - low
        rows = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        return np.repeat(which, count), self.positions(rows)
