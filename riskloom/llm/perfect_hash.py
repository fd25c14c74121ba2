"""Minimal perfect hashing of a static key set, using multi-level bit arrays (Limasset et al., 2017)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.arrays import lengths_to_offsets, mix_hashes

_BITS_PER_KEY = 2
_MAX_LEVELS = 24


def _bit_positions(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix_hashes(hashes + np.uint64(level)) % np.uint64(size)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Maps each of n distinct keys to a unique slot in ``[0, n)``.

    At each level, keys with no collision set their bit and colliding keys move on to the next, smaller level. A key's
    slot is the rank of its bit (the number of set bits before it). ``keys`` is stored in slot order, so lookups can
    reject unknown keys that hash to a set bit. Keys that collide at every level, because their full hashes are equal,
    take the last slots.
    """

    levels: np.ndarray
    bits: np.ndarray
    keys: pa.LargeBinaryArray

    @classmethod
    def build(cls, keys: pa.LargeBinaryArray, hashes: np.ndarray) -> "PerfectHash":
        """Build a perfect hash from distinct keys and their unsigned 64-bit hashes."""
        remaining = np.arange(len(keys))
        levels = []
        assigned = []
        while len(remaining) and len(levels) < _MAX_LEVELS:
            size = 64 * -(-_BITS_PER_KEY * len(remaining) // 64)
            positions = _bit_positions(hashes[remaining], len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            is_unique = levels[-1][positions]
            assigned.append(remaining[is_unique][np.argsort(positions[is_unique])])
            remaining = remaining[~is_unique]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        ).view("<u8")
        return cls(
            np.array([*map(len, levels)], np.int64),
            bits,
            keys.take(np.concatenate([*assigned, remaining])),
        )

    @cached_property
    def _set_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.bits))

    def slots(self, keys: pa.LargeBinaryArray, hashes: np.ndarray) -> np.ndarray:
        """Return each key's slot, or -1 if it is not one of the stored keys."""
        slots = np.full(len(keys), -1)
        remaining = np.arange(len(keys))
        for level, (start, size) in enumerate(
            zip(lengths_to_offsets(self.levels), self.levels)
        ):
            positions = start + _bit_positions(hashes[remaining], level, size)
            word = self.bits[positions >> 6]
            bit_mask = np.uint64(1) << (positions & 63).astype(np.uint64)
            is_set = (word & bit_mask) != 0
            slots[remaining[is_set]] = (
                self._set_before[positions >> 6]
                + np.bitwise_count(word & (bit_mask - 1))
            )[is_set]
            remaining = remaining[~is_set]
        if (num_assigned := int(self._set_before[-1])) < len(self.keys):
            overflow_indices = pc.index_in(
                keys.take(remaining), self.keys[num_assigned:]
            )
            slots[remaining] = (
                pc.add(overflow_indices, num_assigned).fill_null(-1).to_numpy()
            )
        is_stored = pc.equal(
            self.keys.take(pa.array(slots, mask=slots < 0)), keys
        ).fill_null(False)
        return np.where(is_stored.to_numpy(zero_copy_only=False), slots, -1)
