"""A minimal perfect hash function using about five bits per key.

Based on Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017). Each level
hashes keys into a bit array. Colliding keys move to the next level, and a key's slot is the rank of its bit.
Keys are passed as an unsigned matrix with one row per key, holding two independent 64-bit hashes.
"""

from dataclasses import dataclass
from typing import BinaryIO, Self

import numpy as np

from peerlift.llm.batches import lengths_to_offsets

BITS_PER_KEY = 2
MAX_LEVELS = 64

# The shifts and multipliers of the SplitMix64 finalizer.
MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


@dataclass
class PerfectHash:
    """Maps the n keys it was built from onto the slots 0 to n - 1."""

    level_bits: np.ndarray
    words: np.ndarray

    def __post_init__(self) -> None:
        self.ranks = lengths_to_offsets(np.bitwise_count(self.words))

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        levels = []
        while len(keys):
            if len(levels) == MAX_LEVELS:
                raise ValueError("A perfect hash needs distinct keys")
            size = 64 * -(-BITS_PER_KEY * len(keys) // 64)
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(
            np.concatenate([np.empty(0, bool), *levels]), bitorder="little"
        )
        return cls(np.array([len(level) for level in levels], "<i8"), bits.view("<u8"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (size, offset) in enumerate(
            zip(self.level_bits, lengths_to_offsets(self.level_bits))
        ):
            word, bit = np.divmod(
                offset + _hash_positions(keys[pending], level, size), 64
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            is_set = self.words[word] & mask != 0
            slots[pending[is_set]] = (
                self.ranks[word] + np.bitwise_count(self.words[word] & (mask - 1))
            )[is_set]
            pending = pending[~is_set]
        return slots

    def write(self, file: BinaryIO) -> None:
        """Serialize as little-endian 64-bit words: the level count, each level's size in bits, then the bit arrays."""
        file.write(
            len(self.level_bits).to_bytes(8, "little")
            + self.level_bits.tobytes()
            + self.words.tobytes()
        )

    @classmethod
    def read(cls, file: BinaryIO) -> Self:
        level_bits = np.frombuffer(
            file.read(8 * int.from_bytes(file.read(8), "little")), "<i8"
        )
        return cls(
            level_bits, np.frombuffer(file.read(int(level_bits.sum()) // 8), "<u8")
        )


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = keys[:, 0] + np.uint64(level) * keys[:, 1]
    for shift, multiplier in MIX_STEPS:
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(multiplier)
    return (hashes % np.uint64(size)).astype(np.int64)
