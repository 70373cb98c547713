"""Vectorized tokenization and shingling into 64-bit hashes, without allocating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from postloom.llm.arrays import lengths_to_offsets, concat_ranges, mark_run_starts

SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Words longer than this are rare, so they are hashed individually.
_LONG_WORD_BYTES = 32


def build_normalization_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases ASCII letters and maps the separators to spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


# Word delimiters: either ASCII whitespace, or any non-alphanumeric ASCII character.
WHITESPACE_TABLE = build_normalization_table(string.whitespace)
PUNCTUATION_TABLE = build_normalization_table(
    "".join(character for character in map(chr, range(128)) if not character.isalnum())
)


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts as newline-terminated UTF-8 in one buffer, with their offsets. Nulls are treated as empty."""
    encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    return b"\n".join([*encoded, b""]), lengths_to_offsets(byte_lengths(texts) + 1)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place, so that every input bit affects every output bit."""
    hashes ^= hashes >> np.uint64(30)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(27)
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def combine_hashes(*columns: np.ndarray) -> np.ndarray:
    """Combine equal-length hash columns into one hash per row. The result depends on column order."""
    combined = columns[0] + np.uint64(len(columns))
    for column in columns[1:]:
        combined *= _HASH_MULTIPLIER
        combined += column
    return mix_hashes(combined)


def hash_sliding_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the window of ``size`` hashes starting at each position. Trailing windows are zero-padded."""
    padded = np.concatenate((hashes, np.zeros(size - 1, np.uint64)))
    return combine_hashes(
        *(padded[shift : shift + len(hashes)] for shift in range(size))
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. Text ``i`` holds the words in the range ``offsets[i]:offsets[i + 1]``."""

    folded: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, normalization_table: bytes = WHITESPACE_TABLE
    ) -> TokenizedTexts:
        return cls.of_bytes(*concat_utf8(texts), normalization_table)

    @classmethod
    def of_bytes(
        cls,
        data: bytes,
        text_starts: np.ndarray,
        normalization_table: bytes = WHITESPACE_TABLE,
    ) -> TokenizedTexts:
        # Pad the buffer so that an 8-byte read from the start of any word stays in bounds.
        normalized = data.translate(normalization_table) + b" " * 8
        in_word = np.frombuffer(normalized, np.uint8) != SPACE
        is_boundary = mark_run_starts(in_word)
        is_boundary[0] = in_word[0]
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[0::2].copy()
        return cls(
            normalized,
            starts,
            boundaries[1::2].copy(),
            np.searchsorted(starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.folded) - 7, "<u8", self.folded, strides=1)
        prefixes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix_hashes(prefixes + lengths.view(np.uint64) * _HASH_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            block = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = mix_hashes(hashes[pending] ^ block)
            pending = pending[lengths[pending] > offset + 8]
        for word_idx in pending.tolist():
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.folded[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and offsets of all ``size``-word shingles. A shorter, non-empty text is one shingle."""
        counts = self.counts
        n_shingles = np.maximum(counts - size + 1, counts > 0)
        shingles = hash_sliding_windows(self.hashes, size)
        for n_words in np.unique(counts[(counts > 0) & (counts < size)]).tolist():
            first_indices = self.offsets[:-1][counts == n_words]
            shingles[first_indices] = combine_hashes(
                *(self.hashes[first_indices + shift] for shift in range(n_words))
            )
        return shingles[
            concat_ranges(self.offsets[:-1], n_shingles)
        ], lengths_to_offsets(n_shingles)
