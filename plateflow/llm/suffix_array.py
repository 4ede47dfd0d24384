"""Suffix arrays of byte strings by induced sorting, in numpy.

Suffixes are of type S (smaller than their right neighbour) or L (larger).
The leftmost S suffixes of each run are sorted first; from them the order of
all others follows by one scan to the right and one to the left.  The scans
go bucket by bucket, all suffixes of a bucket at a time.
"""

from __future__ import annotations

import numpy as np


def words_at(text: np.ndarray) -> np.ndarray:
    """The 8 bytes from every position on as one little-endian number, zeros past the end."""
    padded = np.zeros((len(text) + 15) // 8 * 8 + 8, np.uint8)
    padded[:len(text)] = text
    words = np.empty(len(padded) - 8, np.uint64)
    for r in range(8):
        words[r::8] = padded[r:len(padded) - 8 + r].view("<u8")
    return words[:len(text)]


class Induction:
    """One text, ending in its smallest symbol 0, with its suffix types."""

    def __init__(self, text: np.ndarray):
        self.text, n = text, len(text)
        # A suffix has the type of the next differing symbol's comparison.
        rises = np.empty(n, np.int8)
        rises[:-1] = np.sign(text[1:].astype(np.int16) - text[:-1])
        rises[-1] = 1
        known = np.where(rises != 0, np.arange(n), n)
        known = np.minimum.accumulate(known[::-1])[::-1]
        self.is_s = rises[known] > 0
        self.leftmost = np.flatnonzero(self.is_s[1:] & ~self.is_s[:-1]) + 1
        self.ends = np.cumsum(np.bincount(text, minlength=256))
        self.starts = self.ends - np.bincount(text, minlength=256)
        self.symbols = np.flatnonzero(self.ends > self.starts).tolist()

    def _before(self, suffixes: np.ndarray, s_type: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Left neighbours of one type, stably sorted by symbol, with the rank
        of each among those of its symbol, and the count by symbol."""
        before = suffixes[suffixes > 0] - 1
        before = before[self.is_s[before] == s_type]
        symbols = self.text[before]
        order = np.argsort(symbols, kind="stable")
        counts = np.bincount(symbols, minlength=256)
        rank = np.arange(len(before)) - np.repeat(np.cumsum(counts) - counts, counts)
        return before[order], rank, counts

    def sort(self, leftmost: np.ndarray) -> np.ndarray:
        """All suffixes in order, given the leftmost S suffixes in order."""
        array = np.empty(len(self.text), np.int64)
        by_symbol = self.text[leftmost]
        leftmost = leftmost[np.argsort(by_symbol, kind="stable")]
        seeds = np.concatenate([[0], np.cumsum(np.bincount(by_symbol, minlength=256))])
        heads = self.starts.copy()
        for c in self.symbols:  # L suffixes, left to right
            at = self.starts[c]
            while at < heads[c]:
                at, done = heads[c], at
                self._append(array, heads, array[done:at])
            self._append(array, heads, leftmost[seeds[c]:seeds[c + 1]])
        tails = self.ends.copy()
        if self.is_s[-1]:
            tails[0] -= 1
            array[tails[0]] = len(self.text) - 1
        for c in reversed(self.symbols):  # S suffixes, right to left
            at = self.ends[c]
            while at > tails[c]:
                at, done = tails[c], at
                self._prepend(array, tails, array[at:done][::-1])
            self._prepend(array, tails, array[self.starts[c]:heads[c]][::-1])
        return array

    def _append(self, array: np.ndarray, heads: np.ndarray, suffixes: np.ndarray) -> None:
        before, rank, counts = self._before(suffixes, False)
        array[heads[self.text[before]] + rank] = before
        heads += counts

    def _prepend(self, array: np.ndarray, tails: np.ndarray, suffixes: np.ndarray) -> None:
        before, rank, counts = self._before(suffixes, True)
        array[tails[self.text[before]] - 1 - rank] = before
        tails -= counts


def _names(text: np.ndarray, words: np.ndarray, leftmost: np.ndarray, in_order: np.ndarray) -> np.ndarray:
    """Rank of every leftmost-S substring (up to the next one's first symbol),
    in text order; equal substrings share the rank of the first."""
    length = np.zeros(len(text), np.int64)
    length[leftmost] = np.diff(leftmost, append=len(text) - 1) + 1
    a, b = in_order[:-1], in_order[1:]
    same = length[a] == length[b]
    open_, offset = np.flatnonzero(same), 0
    while len(open_):
        left = length[a[open_]] - offset
        mask = np.where(left >= 8, np.uint64(2 ** 64 - 1),
                        (np.uint64(1) << (8 * np.minimum(left, 7)).astype(np.uint64)) - np.uint64(1))
        last = len(text) - 1
        differs = ((words[np.minimum(a[open_] + offset, last)] ^ words[np.minimum(b[open_] + offset, last)]) & mask) != 0
        same[open_[differs]] = False
        open_ = open_[~differs & (left > 8)]
        offset += 8
    first = np.concatenate([[True], ~same])
    rank = np.empty(len(text), np.int64)
    rank[in_order] = np.maximum.accumulate(np.where(first, np.arange(len(in_order)), 0))
    return rank[leftmost]


def _sort_named(rank: np.ndarray, depth: int | None) -> np.ndarray:
    """Order of the suffixes of the string of ranks.  Suffixes that tie are told
    apart by the rank of the suffix that follows what is compared so far, which
    doubles that length each time, up to ``depth`` ranks."""
    rank, reach, n = rank.copy(), 1, len(rank)
    tied = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
    while len(tied) and (depth is None or reach < depth):
        after = np.where(tied + reach < n, rank[np.minimum(tied + reach, n - 1)], -1)
        order = np.lexsort((after, rank[tied]))
        tied, after = tied[order], after[order]
        own = rank[tied]
        new_group = np.concatenate([[True], own[1:] != own[:-1]])
        new_part = new_group | np.concatenate([[True], after[1:] != after[:-1]])
        at = np.arange(len(tied))
        group, part = (np.maximum.accumulate(np.where(x, at, 0)) for x in (new_group, new_part))
        rank[tied] = own + part - group
        size = np.bincount(part, minlength=len(tied))[part]
        tied = np.sort(tied[size > 1])
        reach *= 2
    return np.argsort(rank, kind="stable")


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of the suffixes of ``text`` (uint8, last symbol 0) in
    order.  With ``depth``, suffixes equal in that many bytes may be in any
    order among themselves."""
    induction = Induction(text)
    leftmost = induction.leftmost
    if len(leftmost) > 1:
        by_substring = induction.sort(leftmost)
        wanted = np.zeros(len(text), bool)
        wanted[leftmost] = True
        rank = _names(text, words_at(text), leftmost, by_substring[wanted[by_substring]])
        # A leftmost S suffix is at least two bytes from the next.
        leftmost = leftmost[_sort_named(rank, depth and depth // 2 + 1)]
    return induction.sort(leftmost)


def common_prefixes(text: np.ndarray, array: np.ndarray, most: int) -> np.ndarray:
    """Permuted common prefixes: for each suffix in ``array``, the length (up to
    ``most``) it shares with the one before it there; 0 for the first.  Values
    are in the order of ``array``."""
    words, last = words_at(text), len(text) - 1
    shared = np.zeros(len(array), np.int64)
    open_ = np.arange(1, len(array))
    for offset in range(0, most, 8):
        a, b = array[open_] + offset, array[open_ - 1] + offset
        differ = words[np.minimum(a, last)] ^ words[np.minimum(b, last)]
        equal = np.full(len(open_), 8)
        for k in range(7, -1, -1):
            equal[(differ >> np.uint64(8 * k)) & np.uint64(255) != 0] = k
        shared[open_] += equal
        open_ = open_[equal == 8]
    return np.minimum(shared, most)
