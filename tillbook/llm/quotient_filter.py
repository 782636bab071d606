"""A counting quotient filter, based on Pandey et al., "A General-Purpose Counting Filter" (2017).

The high bits of a 64-bit fingerprint (the quotient) select its home slot, and only the remainder
is stored. Remainders with the same quotient form a sorted run, which starts at the home slot or
immediately after the previous run. Two bitmaps mark the occupied home slots and the run ends.
A sequential scan of the slots recovers every fingerprint in sorted order, so filters of any size
can be merged losslessly.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

FILTER_COLUMNS = "quotient_bits int, occupied binary, run_ends binary, remainders binary, counts binary"

_MAX_LOAD = 0.95


class QuotientFilter(NamedTuple):
    """A multiset of fingerprints. Arrays are stored as bytes so it can be used as a Spark row."""

    quotient_bits: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    counts: bytes

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> "QuotientFilter":
        """Build a filter from unsigned ``fingerprints``, counting duplicates."""
        return cls._from_sorted(*np.unique(fingerprints, return_counts=True))

    @classmethod
    def merged(cls, filters: Iterable["QuotientFilter"]) -> "QuotientFilter":
        """Merge one or more filters, summing counts. The stable sort merges their presorted runs."""
        contents = [qf.items() for qf in filters]
        fingerprints, counts = map(np.concatenate, zip(*contents, strict=True))
        order = np.argsort(fingerprints, kind="stable")
        distinct, starts = np.unique(fingerprints[order], return_index=True)
        return cls._from_sorted(distinct, np.add.reduceat(counts[order], starts))

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        remainders = np.frombuffer(self.remainders, "<u8")
        counts = np.frombuffer(self.counts, f"<u{len(self.counts) // len(remainders)}")
        used_slots = np.flatnonzero(counts)
        quotients = _set_bit_positions(self.occupied)[
            np.searchsorted(_set_bit_positions(self.run_ends), used_slots)
        ]
        fingerprints = (
            quotients.astype(np.uint64) << (64 - self.quotient_bits)
            | remainders[used_slots]
        )
        return fingerprints, counts[used_slots].astype(np.int64)

    @classmethod
    def _from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray
    ) -> "QuotientFilter":
        quotient_bits = max(1, int(len(fingerprints) / _MAX_LOAD).bit_length())
        quotients = (fingerprints >> (64 - quotient_bits)).astype(np.int64)
        ranks = np.arange(len(quotients))
        slots = np.maximum.accumulate(quotients - ranks) + ranks
        size = slots.max(initial=0) + 1
        remainders = np.zeros(size, "<u8")
        remainders[slots] = fingerprints << quotient_bits >> quotient_bits
        counters = np.zeros(
            size, np.min_scalar_type(counts.max(initial=1)).newbyteorder("<")
        )
        counters[slots] = counts
        return cls(
            quotient_bits,
            _pack_bitmap(quotients, size),
            _pack_bitmap(slots[np.diff(quotients, append=-1) != 0], size),
            remainders.tobytes(),
            counters.tobytes(),
        )


def _pack_bitmap(positions: np.ndarray, size: int) -> bytes:
    bits = np.zeros(size, bool)
    bits[positions] = True
    return np.packbits(bits).tobytes()


def _set_bit_positions(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
