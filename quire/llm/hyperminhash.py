"""HyperMinHash sketches: min-wise hashing with compressed registers.

Each element of a set falls into one of ``m`` buckets. A bucket keeps its
least hash, stored as the count of leading zeros plus the ``MANTISSA_BITS``
bits after the first one, 16 bits in all. A bucket without elements borrows
the register of the first filled bucket in an order of its own (the same for
every set), so that two sets agree on any register with a probability equal to
their Jaccard similarity, however small they are.
"""

from __future__ import annotations

import numpy as np

from quire.llm.shingles import mix

MANTISSA_BITS = 10
_VALUE_BITS = 44


class Sketcher:
    """Makes and compares sketches of ``m`` registers."""

    def __init__(self, m: int):
        self.m = m
        self._order = np.random.default_rng(20240229).random((m, m), dtype=np.float32)

    def registers(self, hashes: np.ndarray) -> np.ndarray:
        """``m`` registers (uint16) of a set of 64-bit hashes, not empty."""
        low = hashes & np.uint64(0xFFFFFFFF)
        bucket = ((low * np.uint64(self.m)) >> np.uint64(32)).astype(np.intp)
        value = (mix(hashes) >> np.uint64(64 - _VALUE_BITS)).astype(np.float64) + 1.0
        least = np.full(self.m, np.inf)
        np.minimum.at(least, bucket, value)
        filled = np.flatnonzero(np.isfinite(least))
        if len(filled) < self.m:
            empty = np.flatnonzero(~np.isfinite(least))
            nearest = self._order[np.ix_(empty, filled)].argmin(axis=1)
            least[empty] = least[filled[nearest]]
        fraction, exponent = np.frexp(least)
        zeros = (_VALUE_BITS + 1 - exponent).astype(np.uint16)
        mantissa = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
        return (zeros << np.uint16(MANTISSA_BITS)) | mantissa

    def similarity(self, one: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimated Jaccard similarity of a sketch to each row of ``others``.

        Registers of unrelated buckets agree by chance: with the same number
        of leading zeros (a third of the time for least values of like sets)
        and the same mantissa. That share is taken off before scaling.
        """
        chance = 1.0 / (3 << MANTISSA_BITS)
        same = (others == one).mean(axis=1)
        return np.clip((same - chance) / (1 - chance), 0, 1)
