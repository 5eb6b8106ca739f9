"""A counting quotient filter in a compact serialised format for transfer between tasks.

A fingerprint is split into a quotient (its high bits) and a remainder. Only the remainders are
stored, sorted, in one run per quotient. Two bitmaps record which quotients have a run and where
each run ends: the n-th occupied quotient maps to the n-th run (Pandey et al., SIGMOD 2017). Full
fingerprints can be decoded in sorted order, so filters of any size merge losslessly.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

FILTER_SCHEMA = (
    "quotient_bits bigint, remainder_bits bigint, n_entries bigint, occupied binary, "
    "run_ends binary, remainders binary, repeated binary, counters binary"
)


class QuotientFilter(NamedTuple):
    """Fingerprints with their counts. Only entries marked as ``repeated`` have a counter."""

    quotient_bits: int
    remainder_bits: int
    n_entries: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    repeated: bytes
    counters: bytes

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, counts: np.ndarray, n_bits: int
    ) -> QuotientFilter:
        """Build a filter from one or more distinct, ascending fingerprints of ``n_bits`` bits."""
        quotient_bits = min(len(fingerprints).bit_length(), n_bits)
        remainder_bits = n_bits - quotient_bits
        quotients = fingerprints >> np.uint64(remainder_bits)
        remainders = (fingerprints & np.uint64((1 << remainder_bits) - 1)).astype("<u8")
        occupied = np.zeros(1 << quotient_bits, bool)
        occupied[quotients] = True
        return cls(
            quotient_bits,
            remainder_bits,
            len(fingerprints),
            np.packbits(occupied).tobytes(),
            np.packbits(np.append(quotients[1:] != quotients[:-1], True)).tobytes(),
            remainders.view(np.uint8)
            .reshape(-1, 8)[:, : (remainder_bits + 7) // 8]
            .tobytes(),
            np.packbits(counts > 1).tobytes(),
            counts[counts > 1].astype("<i8").tobytes(),
        )

    @classmethod
    def merge(cls, filters: Sequence[QuotientFilter]) -> QuotientFilter:
        """Merge filters, summing counts. As the filter grows, remainder bits move to the quotient."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        # Each filter is already sorted, so the stable sort only has to merge those runs.
        order = np.argsort(fingerprints, kind="stable")
        fingerprints = fingerprints[order]
        group_starts = np.flatnonzero(
            np.append(True, fingerprints[1:] != fingerprints[:-1])
        )
        n_bits = filters[0].quotient_bits + filters[0].remainder_bits
        return cls.of(
            fingerprints[group_starts],
            np.add.reduceat(counts[order], group_starts),
            n_bits,
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, along with their counts."""
        run_ends = _unpack_bits(self.run_ends, self.n_entries)
        run_quotients = np.flatnonzero(
            _unpack_bits(self.occupied, 1 << self.quotient_bits)
        ).astype(np.uint64)
        quotients = run_quotients[np.cumsum(run_ends) - run_ends]
        packed = np.frombuffer(self.remainders, np.uint8).reshape(self.n_entries, -1)
        remainders = np.zeros((self.n_entries, 8), np.uint8)
        remainders[:, : packed.shape[1]] = packed
        counts = np.ones(self.n_entries, np.int64)
        counts[_unpack_bits(self.repeated, self.n_entries)] = np.frombuffer(
            self.counters, "<i8"
        )
        return (
            quotients << np.uint64(self.remainder_bits) | remainders.view("<u8")[:, 0],
            counts,
        )


def _unpack_bits(packed: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=count).view(bool)
