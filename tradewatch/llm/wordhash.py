"""Words, lines and shingles of many texts as 64-bit hashes, computed with numpy.

A word is a run of bytes other than space and U+0009 to U+000D. Texts are UTF-8 bytes, so
nothing is decoded. Hashes are polynomial sums over the bytes, taken from one running total per
text; equal byte strings get equal hashes, and different ones collide with a chance of about
2**-64 per pair.
"""

from __future__ import annotations

from functools import cache

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SYMBOLS = b"#*$%&|<>"


@cache
def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(20_011).integers(0, 1 << 64, 256, dtype=np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
    return values


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i up to at least ``n``; kept and grown by doubling."""
    if len(_powers["up"]) <= n:
        size = 1 << max(16, int(n).bit_length())
        for name, factor in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class HashedText:
    """One text's bytes with running hash totals; slices are hashed in constant time."""

    def __init__(self, data: bytes, fold_case: bool = False):
        self.bytes = np.frombuffer(data, np.uint8)
        up, self._down = _power_tables(len(data) + 1)
        self._totals = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values(fold_case)[self.bytes] * up[: len(data)], dtype=np.uint64, out=self._totals[1:])
        space = (self.bytes == 32) | ((self.bytes >= 9) & (self.bytes <= 13))
        edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).view(np.int8)))
        self.is_space, self.word_starts, self.word_ends = space, edges[::2], edges[1::2]

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each byte slice."""
        return mix((self._totals[ends] - self._totals[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))

    def words(self) -> np.ndarray:
        return self.slices(self.word_starts, self.word_ends)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each window of ``size`` consecutive words; empty when there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * _BASE + words[i : i + n]
    return mix(total)


def shingle_set(data: bytes | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a text's ``size``-word shingles, A-Z lower-cased.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    if not data:
        return np.empty(0, np.uint64)
    words = HashedText(data, fold_case=True).words()
    return np.unique(windows(words, min(size, len(words)))) if len(words) else np.empty(0, np.uint64)


def text_statistics(data: bytes | None, window: int = 5) -> tuple[int, int, int, int, int, int]:
    """(words, code points in words, code points, symbols, repeated lines, words in repeated windows).

    A repeated line holds a word and equals an earlier line of the text. A word counts as
    repeated when it lies in a ``window``-word run that occurs twice or more, first run included.
    """
    if not data:
        return 0, 0, 0, 0, 0, 0
    text = HashedText(data)
    begins = (text.bytes & 0xC0) != 0x80
    n_chars, n_spaces = int(begins.sum()), int(text.is_space.sum())
    n_symbols = sum(data.count(c) for c in _SYMBOLS)
    breaks = np.flatnonzero(text.bytes == 10)
    starts, ends = np.concatenate(([0], breaks + 1)), np.concatenate((breaks, [len(data)]))
    has_word = np.searchsorted(text.word_starts, ends) > np.searchsorted(text.word_starts, starts)
    n_lines = int(has_word.sum())
    n_dup_lines = n_lines - len(np.unique(text.slices(starts[has_word], ends[has_word])))
    n_words, n_repeat = len(text.word_starts), 0
    runs = windows(text.words(), window)
    if len(runs):
        _, inverse, counts = np.unique(runs, return_inverse=True, return_counts=True)
        repeated = counts[inverse] > 1
        if repeated.any():
            change = np.zeros(n_words + 1, np.int64)
            at = np.flatnonzero(repeated)
            np.add.at(change, at, 1)
            np.add.at(change, at + window, -1)
            n_repeat = int((np.cumsum(change[:-1]) > 0).sum())
    return n_words, n_chars - n_spaces, n_chars, n_symbols, n_dup_lines, n_repeat
