"""A size-bounded blocked Bloom filter that lets tasks rule out 64-bit hashes that are not in a large set."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each slot is eight bytes, so this caps the table at 32 MB.
MAX_SLOT_BITS = 22

# The high bits of a hash select its slot. The six bits at each of these offsets select a flag within that slot.
_FLAG_BIT_OFFSETS = (30, 36)


@dataclass(frozen=True)
class HashFilter:
    """Stores up to 64 bit flags per hash. Hashes can collide on a slot, so lookups may return false positives."""

    slots: np.ndarray

    @classmethod
    def of(
        cls, df: DataFrame, hash_col: Column, n_slots: int, flags: Column | None = None
    ) -> Self:
        """Build a filter that sets ``flags`` for each hash, defaulting to the bits that :meth:`may_hold` checks.

        Flags are aggregated on the executors, so only the slots are collected to the driver.
        """
        slot_bits = min(MAX_SLOT_BITS, (n_slots + 1).bit_length())
        if flags is None:
            bit_positions = (
                F.shiftright(hash_col, offset).bitwiseAND(63).cast("int")
                for offset in _FLAG_BIT_OFFSETS
            )
            first_flag, second_flag = (
                F.call_function("shiftleft", F.lit(1).cast("long"), position)
                for position in bit_positions
            )
            flags = first_flag.bitwiseOR(second_flag)
        occupied_slots = (
            df.groupBy(F.shiftrightunsigned(hash_col, 64 - slot_bits))
            .agg(F.bit_or(flags))
            .toArrow()
        )
        table = np.zeros(2**slot_bits, np.uint64)
        table[occupied_slots[0].to_numpy()] = occupied_slots[1].to_numpy()
        return cls(table)

    def flags(self, hashes: np.ndarray) -> np.ndarray:
        """Return the flags for each hash, including any set by other hashes in the same slot."""
        return self.slots.take(
            (hashes >> (65 - len(self.slots).bit_length())).view(np.int64)
        )

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership, with occasional false positives but no false negatives."""
        flags = self.flags(hashes)
        first_flag, second_flag = (
            flags >> (hashes >> offset & 63) for offset in _FLAG_BIT_OFFSETS
        )
        return (first_flag & second_flag & 1).astype(bool)
