"""A counting quotient filter (Pandey, Bender, Johnson and Patro, 2017) over 64-bit fingerprints."""

import struct
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from txrisk.llm.arrays import concat_ranges

_HEADER_FORMAT = "<BBI"


@dataclass(frozen=True)
class QuotientFilter:
    """A lossless multiset of fingerprints, each split into a quotient (its home slot) and a remainder.

    Remainders with the same quotient are stored in a sorted run of slots, starting at the home slot or shifted right
    past earlier runs. ``occupied`` flags the home slots that have a run and ``run_ends`` flags the last slot of each
    run, so their n-th set bits refer to the same run. A remainder that occurs more than once is followed by a slot
    holding its count, which is flagged in ``counters``.
    """

    quotient_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    run_ends: np.ndarray
    counters: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> "QuotientFilter":
        return cls._from_sorted(
            *np.unique(fingerprints.view(np.uint64), return_counts=True)
        )

    @classmethod
    def merge(cls, filters: Iterable["QuotientFilter"]) -> "QuotientFilter":
        """Merge filters of any size into one, summing the counts of equal fingerprints.

        Each filter's entries are already sorted, and NumPy's stable sort merges sorted runs without re-sorting them.
        """
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        order = np.argsort(fingerprints, kind="stable")
        fingerprints = fingerprints[order]
        counts = counts[order]
        group_starts = np.flatnonzero(np.diff(fingerprints, prepend=~fingerprints[:1]))
        return cls._from_sorted(
            fingerprints[group_starts], np.add.reduceat(counts, group_starts)
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        home_slots = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_ends) + 1
        starts = np.maximum(home_slots, np.append(0, ends)[:-1])
        used_slots = concat_ranges(starts, ends - starts)
        is_counter = self.counters[used_slots]
        quotients = np.repeat(home_slots.astype(np.uint64), ends - starts)
        fingerprints = (quotients << np.uint64(64 - self.quotient_bits)) | self.slots[
            used_slots
        ]
        counts = np.ones(len(used_slots), np.int64)
        counts[np.flatnonzero(is_counter) - 1] = self.slots[used_slots[is_counter]]
        return fingerprints[~is_counter], counts[~is_counter]

    def to_bytes(self) -> bytes:
        """Serialize the filter with three flag bits per slot and the smallest byte width that fits all slot values."""
        width = (int(self.slots.max()).bit_length() + 7) // 8
        flags = np.packbits([self.occupied, self.run_ends, self.counters])
        slots = self.slots.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
        return (
            struct.pack(_HEADER_FORMAT, self.quotient_bits, width, len(self.slots))
            + slots.tobytes()
            + flags.tobytes()
        )

    @classmethod
    def from_bytes(cls, raw: bytes) -> "QuotientFilter":
        quotient_bits, width, size = struct.unpack_from(_HEADER_FORMAT, raw)
        body = np.frombuffer(raw, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        slots = np.zeros((size, 8), np.uint8)
        slots[:, :width] = body[: size * width].reshape(size, width)
        flags = (
            np.unpackbits(body[size * width :], count=3 * size)
            .view(bool)
            .reshape(3, size)
        )
        return cls(quotient_bits, slots.view("<u8").ravel(), *flags)

    @classmethod
    def _from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray
    ) -> "QuotientFilter":
        entry_indices = np.repeat(np.arange(len(counts)), 1 + (counts > 1))
        is_counter = np.diff(entry_indices, prepend=-1) == 0
        quotient_bits = max(len(entry_indices).bit_length(), 1)
        home_slots, remainders = np.divmod(
            fingerprints[entry_indices], np.uint64(1 << (64 - quotient_bits))
        )
        home_slots = home_slots.astype(np.int64)
        offsets = np.arange(len(entry_indices))
        slot_indices = np.maximum.accumulate(home_slots - offsets) + offsets

        size = slot_indices.max(initial=0) + 1
        slots = np.zeros(size, np.uint64)
        occupied, run_ends, counters = np.zeros((3, size), bool)
        slots[slot_indices] = np.where(
            is_counter, counts[entry_indices].astype(np.uint64), remainders
        )
        occupied[home_slots] = True
        run_ends[slot_indices] = np.diff(home_slots, append=-1) != 0
        counters[slot_indices] = is_counter
        return cls(quotient_bits, slots, occupied, run_ends, counters)
