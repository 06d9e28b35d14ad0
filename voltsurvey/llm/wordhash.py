"""Hashes of words and word windows over whole batches of texts, in numpy.

Words are runs of ASCII letters and digits or of any other non-ASCII
characters; A-Z count as a-z.  A batch is hashed as one byte array, without a
Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # of text whose A-Z are lower-cased
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # in the same text
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse modulo 2**64
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
MIX = np.uint64(0xD6E8FEB86659FD93)
SLICE_BYTES = 1 << 20


def lower_or_zero() -> np.ndarray:
    """For each byte: itself in lower case if it is part of a word, else 0."""
    table = np.zeros(256, np.uint8)
    for b in [*range(48, 58), *range(97, 123), *range(128, 256)]:
        table[b] = b
    table[65:91] = table[97:123]
    return table


CLASSES = lower_or_zero()


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


@dataclass
class Words:
    """The words of some texts: where they stand, their hashes and their text's number."""

    data: np.ndarray  # the texts' bytes
    bounds: np.ndarray  # where each text begins in them, and where the last ends
    letters: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    text: np.ndarray
    first: np.ndarray  # number of each text's first word, and of the word after the last

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all runs of ``size`` words within one text."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        total = np.full(n, size, np.uint64)
        for k in range(size):
            total = total * BASE + self.hash[k:n + k]
        first = np.flatnonzero(self.text[:n] == self.text[size - 1:])
        return first, mixed(total[first])

    def whole(self) -> np.ndarray:
        """One hash for each text: that of the window of all its words, or 0."""
        counts = np.diff(self.first)
        hashes = np.zeros(len(counts), np.uint64)
        for size in np.unique(counts[counts > 0]):
            first, found = self.windows(int(size))
            hashes[counts == size] = found[np.searchsorted(first, self.first[:-1][counts == size])]
        return hashes

    def joined(self, first: int, size: int) -> str:
        """The words of one window, joined by single spaces."""
        run = self.letters[self.start[first]:self.end[first + size - 1]].tobytes()
        return b" ".join(w for w in run.split(b"\0") if w).decode()


def words_of(data: np.ndarray, bounds: np.ndarray) -> Words:
    """``bounds``: where each text begins in ``data``, and where the last ends."""
    letters = CLASSES[data]
    inside = letters != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    powers = np.full(len(data) + 1, BASE)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters * powers[:-1], out=sums[1:])
    back = np.full(len(data) + 1, INVERSE)
    back[0] = 1
    np.cumprod(back, out=back)
    first = np.searchsorted(start, bounds)
    return Words(data, bounds, letters, start, end, mixed((sums[end] - sums[start]) * back[start]),
                 np.repeat(np.arange(len(bounds) - 1), np.diff(first)), first)


def in_slices(texts: pa.Array) -> Iterator[tuple[int, Words]]:
    """The number of the first text, and the words, of slices of about a megabyte.

    A longer text makes a slice of its own.  Null texts have no words.
    """
    texts = pc.fill_null(texts, "")
    wide = texts.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield at, words_of(data[offsets[at]:offsets[to]], offsets[at:to + 1].astype(np.int64) - offsets[at])
        at = to
