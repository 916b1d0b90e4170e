"""Vectorized word hashing for batches of texts, several times faster than one call per word."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import splitmix64

_LONG_WORD_BYTES = 64
_LOW_32_MASK = 2**32 - 1
_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_MIXED_LENGTHS = splitmix64(np.arange(_LONG_WORD_BYTES + 1, dtype=np.uint64))


class WordOffsets(NamedTuple):
    """Byte offsets and lengths of the words in the ``joined`` text buffer."""

    joined: bytes
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> WordOffsets:
        """Concatenate the texts, each preceded by a space, and tokenize on ASCII whitespace."""
        joined = b" ".join([b"", *texts, b" " * 8])
        codes = np.frombuffer(joined, np.uint8)
        is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
        bounds = np.flatnonzero(is_space[1:] != is_space[:-1])
        return cls(joined, bounds[::2] + 1, bounds[1::2] - bounds[::2])

    def take(self, indices: np.ndarray) -> WordOffsets:
        return WordOffsets(self.joined, self.starts[indices], self.lengths[indices])

    def eight_bytes(self, offsets: np.ndarray | int = 0) -> np.ndarray:
        """Read a little-endian uint64 at the offset in each word, possibly past the word's end."""
        return np.ndarray(len(self.joined) - 7, "<u8", self.joined, 0, 1)[
            self.starts + offsets
        ]


def quick_hashes(words: WordOffsets) -> np.ndarray:
    """Hash each word in 8-byte blocks with SplitMix64, falling back to XXH3 for long words."""
    hashes = _MIXED_LENGTHS.take(words.lengths, mode="clip")
    hashes = splitmix64(
        hashes + (words.eight_bytes() & _PREFIX_MASKS.take(words.lengths, mode="clip"))
    )
    indices = np.flatnonzero(words.lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        pending = words.take(indices)
        remaining_bytes = pending.lengths - offset
        block = pending.eight_bytes(offset) & _PREFIX_MASKS.take(
            remaining_bytes, mode="clip"
        )
        hashes[indices] = splitmix64(hashes[indices] + block)
        indices = indices[remaining_bytes > 8]
    hashes[indices] = _xxh3_per_word(words.take(indices))
    return hashes


def xxh3_hashes(words: WordOffsets) -> np.ndarray:
    """Compute each word's 64-bit XXH3 hash. The algorithm and constants depend on word length."""
    hashes = np.empty(len(words.starts), np.uint64)
    for min_length, max_length, hash_fn in (
        (1, 3, _xxh3_up_to_3),
        (4, 8, _xxh3_up_to_8),
        (9, 16, _xxh3_up_to_16),
        (17, len(words.joined), _xxh3_per_word),
    ):
        indices = np.flatnonzero(
            (words.lengths >= min_length) & (words.lengths <= max_length)
        )
        hashes[indices] = hash_fn(words.take(indices))
    return hashes


def _xxh3_per_word(words: WordOffsets) -> np.ndarray:
    bounds = zip(words.starts.tolist(), (words.starts + words.lengths).tolist())
    return np.array(
        [xxh3_64_intdigest(words.joined[start:end]) for start, end in bounds], np.uint64
    )


def _xxh3_up_to_3(words: WordOffsets) -> np.ndarray:
    head = words.eight_bytes()
    lengths = words.lengths.view(np.uint64)
    middle, last = (
        head >> (offset << 3) & 0xFF for offset in (lengths >> 1, lengths - 1)
    )
    acc = (middle << 24 | (head & 0xFF) << 16 | lengths << 8 | last) ^ 0x87275A9B
    acc *= 0xC2B2AE3D27D4EB4F
    acc ^= acc >> 29
    acc *= 0x165667B19E3779F9
    return acc ^ acc >> 32


def _xxh3_up_to_8(words: WordOffsets) -> np.ndarray:
    head = words.eight_bytes()
    lengths = words.lengths.view(np.uint64)
    acc = (
        head << 32 | head >> ((lengths - 4) << 3) & _LOW_32_MASK
    ) ^ 0xC73AB174C5ECD5A2
    acc ^= (acc << 49 | acc >> 15) ^ (acc << 24 | acc >> 40)
    acc *= 0x9FB21C651E98DF25
    acc ^= (acc >> 35) + lengths
    acc *= 0x9FB21C651E98DF25
    return acc ^ acc >> 28


def _xxh3_up_to_16(words: WordOffsets) -> np.ndarray:
    head = words.eight_bytes() ^ 0x6782737BEA4239B9
    tail = words.eight_bytes(words.lengths - 8) ^ 0xAF56BC3B0996523A
    acc = (
        words.lengths.view(np.uint64)
        + head.byteswap()
        + tail
        + _mul128_fold64(head, tail)
    )
    acc ^= acc >> 37
    acc *= 0x165667919E3779F9
    return acc ^ acc >> 32


def _mul128_fold64(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the XOR of the high and low 64 bits of each 128-bit product."""
    (a, b), (c, d) = (
        (operand >> 32, operand & _LOW_32_MASK) for operand in (left, right)
    )
    middle = a * d + (b * d >> 32)
    upper = a * c + (middle >> 32) + ((b * c + (middle & _LOW_32_MASK)) >> 32)
    return upper ^ left * right
