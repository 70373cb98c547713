"""A bounded-size Bloom filter over a column of hashes, used to drop most non-matching rows before a join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the filter at 2**21 64-bit words (16 MB). With more hashes than words, the false positive rate rises.
MAX_WORD_BITS = 21
# Offsets of the six-bit hash fields that select which bits to set, all in the word indexed by the hash's high bits.
_HASH_BIT_OFFSETS = (0, 6, 12, 18, 24, 30)


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    @classmethod
    def of(
        cls, hashes_df: DataFrame, max_word_bits: int = MAX_WORD_BITS
    ) -> BloomFilter:
        """Build a filter from one column of well-mixed longs. Only the filter words are collected to the driver."""
        word_bits = min(max_word_bits, hashes_df.count().bit_length() + 1)
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {offset}) & 63))"
            for offset in _HASH_BIT_OFFSETS
        )
        grouped_by_word = hashes_df.toDF("hash").groupBy(
            F.shiftrightunsigned("hash", 64 - word_bits)
        )
        word_indices, masks = (
            grouped_by_word.agg(F.expr(f"bit_or({mask_expr})")).toArrow().columns
        )
        words = np.zeros(1 << word_bits, np.int64)
        words[word_indices.to_numpy()] = masks.to_numpy()
        return cls(words.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that pass the filter: all members, plus any false positives."""
        words = self.words.take(
            (hashes >> np.uint64(65 - len(self.words).bit_length())).view(np.int64)
        )
        candidates = np.flatnonzero(words)
        for offset in _HASH_BIT_OFFSETS:
            bits = words[candidates] >> (
                hashes[candidates] >> np.uint64(offset) & np.uint64(63)
            )
            candidates = candidates[(bits & np.uint64(1)).astype(bool)]
        return candidates
