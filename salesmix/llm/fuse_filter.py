"""A static membership filter for 64-bit keys: about 9.5 bits per key, 1/256 false positive rate.

Implements the 3-wise filter from Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor
Filters" (2022). Each key maps to one slot in each of three consecutive segments, and the XOR of
the bytes in these slots equals the key's fingerprint.
"""

from __future__ import annotations

import itertools
import math
import struct
from dataclasses import dataclass

import numpy as np

from salesmix.llm.arrays import mix_hash64

# Header of a serialized filter: seed and segment length.
_HEADER = "<QQ"


@dataclass(frozen=True)
class FuseFilter:
    """An immutable binary fuse filter over a set of keys."""

    seed: int
    segment_length: int
    slots: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from a non-empty key array, which may be unsorted or have duplicates."""
        keys = np.unique(keys)
        segment_length, slot_count = _compute_dimensions(len(keys))
        for seed in itertools.count():
            candidate = cls(seed, segment_length, np.zeros(slot_count, np.uint8))
            if candidate._fill(keys):
                return candidate

    @classmethod
    def from_bytes(cls, serialized: bytes) -> FuseFilter:
        """Deserialize a filter produced by `to_bytes`."""
        slots = np.frombuffer(serialized, np.uint8, offset=struct.calcsize(_HEADER))
        return cls(*struct.unpack_from(_HEADER, serialized), slots)

    def to_bytes(self) -> bytes:
        """Serialize the filter."""
        return (
            struct.pack(_HEADER, self.seed, self.segment_length) + self.slots.tobytes()
        )

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Test keys for membership. False positives are possible, but false negatives are not."""
        slot_indices, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.slots[slot_indices], axis=1) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix_hash64(mix_hash64(keys.astype(np.uint64)) + np.uint64(self.seed))
        start_segment_count = len(self.slots) // self.segment_length - 2
        start_segments = ((hashes >> 32) * np.uint64(start_segment_count)) >> 32
        steps = np.arange(3, dtype=np.uint64)
        length = np.uint64(self.segment_length)
        offsets = (mix_hash64(hashes)[:, None] >> (steps * 21)) % length
        return ((start_segments[:, None] + steps) * length + offsets).astype(
            np.intp
        ), hashes.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots in rounds, then assign slot values in reverse order.

        Return False if some keys cannot be peeled with this seed.
        """
        slot_indices, fingerprints = self._locate(keys)
        key_counts = np.bincount(slot_indices.ravel(), minlength=len(self.slots))
        key_index_sums = np.zeros(len(self.slots), np.intp)
        np.add.at(
            key_index_sums, slot_indices.ravel(), np.repeat(np.arange(len(keys)), 3)
        )

        rounds = []
        singleton_slots = np.flatnonzero(key_counts == 1)
        while len(singleton_slots):
            peeled, first_indices = np.unique(
                key_index_sums[singleton_slots], return_index=True
            )
            rounds.append((peeled, singleton_slots[first_indices]))
            affected_slots = slot_indices[peeled].ravel()
            np.subtract.at(key_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, np.repeat(peeled, 3))
            singleton_slots = affected_slots[key_counts[affected_slots] == 1]
        if key_counts.any():
            return False

        for peeled, assigned_slots in reversed(rounds):
            current_xor = np.bitwise_xor.reduce(
                self.slots[slot_indices[peeled]], axis=1
            )
            self.slots[assigned_slots] = fingerprints[peeled] ^ current_xor
        return True


def _compute_dimensions(key_count: int) -> tuple[int, int]:
    """Return the segment length and slot count, using the formulas from the paper."""
    size = max(key_count, 2)
    segment_length = 2 ** min(18, math.floor(math.log(size, 3.33) + 2.25))
    slots_per_key = max(1.125, 0.875 + 0.25 * math.log(1e6, size))
    segment_count = max(3, math.ceil(size * slots_per_key / segment_length))
    return segment_length, segment_count * segment_length
