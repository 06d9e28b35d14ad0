"""A bit table of 64-bit hashes: a small set that may answer yes too often.

It has at least 13 bits for each hash, which lets under 2 % of strangers
through, up to the 20 million hashes that fit into 32 MB.  Beyond that it stays
small enough to send to all tasks and lets more through.  What it passes must
be checked in any case.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_BITS, MOST_BITS = 20, 28  # as powers of two: 128 KB to 32 MB
BITS_PER_HASH = 13


class BitTable:
    """Each hash sets two bits: one by its low half, one by its high half."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self.last = np.uint64(8 * len(bits) - 1)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether both bits of each hash (uint64) are set."""
        found = self._set(hashes & self.last)
        at = np.flatnonzero(found)
        found[at] = self._set((hashes[at] >> np.uint64(32)) & self.last)
        return found

    def _set(self, bit: np.ndarray) -> np.ndarray:
        return (self.bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def bit_table(hashes: DataFrame) -> BitTable:
    """The table of a DataFrame's only column of long hashes.

    Spark gathers the bits as 64-bit words, so the driver gets 2**28 / 64 of
    them at most.  ``hashes`` is read twice: to count it, then for the bits.
    """
    (name,) = hashes.columns
    size = min(max((BITS_PER_HASH * hashes.count()).bit_length(), LEAST_BITS), MOST_BITS)
    last = (1 << size) - 1
    bits = F.explode(F.array(F.col(name).bitwiseAND(last), F.shiftrightunsigned(name, 32).bitwiseAND(last)))
    words = (hashes.select(bits.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).toArrow())
    table = np.zeros(1 << (size - 6), np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return BitTable(table.view(np.uint8))
