"""Per-document steps of near-duplicate passage detection.

A text is a sequence of tokens, one per word shingle, and a *passage* is a fixed number of
consecutive tokens. For each hash function, build the Cartesian tree of the token hashes. A node's
token is the min-hash of every passage that contains it and lies within the node's range, so one
*compact window* represents all of them. Only nodes at least as wide as a passage matter: about
2n / t of them, for n tokens and passage length t. The probability that two passages share a
min-hash equals their Jaccard similarity.

See Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (2023).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import concat_ranges
from tillhouse.llm.word_hashes import WordOffsets, quick_hashes, xxh3_hashes

# A packed window stores its hash function index in the lowest bits.
MAX_HASHES = 16
_MAX_TOKENS = 1024

# Sized so that a batch's arrays fit in the CPU cache.
_BYTES_PER_BATCH = 2**18

_PASSAGES_PER_BATCH = 1024
_HASH_MULTIPLIER_64 = 0x9E3779B97F4A7C15
_LOW_32_MASK = 2**32 - 1

# Fibonacci hashing constant (about 2^32 / golden ratio), whose multiples are evenly distributed.
_HASH_MULTIPLIER_32 = 0x9E3779B1


@dataclass(frozen=True)
class PassageRule:
    """Match criteria and min-hash settings for near-duplicate passage detection.

    Two passages are a candidate pair if at least ``least_hits`` of their ``hashes`` min-hashes
    match. Requiring 2 of 5 gives 99.3% recall at a similarity of 0.8.
    """

    words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 5
    least_hits: int = 2

    def __post_init__(self):
        if not 0 < self.tokens <= _MAX_TOKENS:
            raise ValueError(f"a passage must have 1 to {_MAX_TOKENS} shingles")
        if not 0 < self.least_hits <= self.hashes <= MAX_HASHES:
            raise ValueError(f"the hits must be among at most {MAX_HASHES} hashes")

    @property
    def tokens(self) -> int:
        return self.words - self.shingle_words + 1


class Windows(NamedTuple):
    """Compact windows: passages starting in ``[first, last]`` have their min-hash at ``centre``."""

    function: np.ndarray
    first: np.ndarray
    last: np.ndarray
    centre: np.ndarray

    def pack(self) -> np.ndarray:
        """Pack each window into one integer to reduce the size of the largest shuffle."""
        offsets = (self.centre - self.first) * _MAX_TOKENS + self.centre - self.last
        return (self.centre * _MAX_TOKENS**2 + offsets) * MAX_HASHES + self.function

    @classmethod
    def unpack(cls, packed: np.ndarray) -> Windows:
        position_bits = packed // MAX_HASHES
        centre = position_bits // _MAX_TOKENS**2
        first_bits = position_bits // _MAX_TOKENS
        first, last = (
            centre - (bits & _MAX_TOKENS - 1) for bits in (first_bits, position_bits)
        )
        return cls(packed & MAX_HASHES - 1, first, last, centre)

    def passages(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the window index and start offset of every passage in every window."""
        counts = self.last - self.first + 1
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.first, counts
        )


class Segments(NamedTuple):
    """Half-open ranges ``[first, end)`` of passage starts, each with a window index."""

    first: np.ndarray
    end: np.ndarray
    window: np.ndarray

    def joined(self, *keys: np.ndarray) -> Segments:
        """Merge adjacent segments whose windows have the same keys."""
        is_break = np.ones(len(self.first) + 1, bool)
        is_break[1:-1] = self.first[1:] != self.end[:-1]
        for key in keys:
            is_break[1:-1] |= np.diff(key[self.window]) != 0
        return Segments(
            self.first[is_break[:-1]],
            self.end[is_break[1:]],
            self.window[is_break[:-1]],
        )


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """Hash every shingle of ``size`` consecutive words."""
    return _combine_word_hashes(
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64), size
    )


def batch_shingle_hashes(texts: Sequence[bytes], size: int) -> list[np.ndarray]:
    """Compute ``shingle_hashes`` for each text using vectorized word hashing."""
    return list(_iter_shingle_hashes(texts, size, xxh3_hashes))


def fast_shingle_hashes(texts: Sequence[bytes], size: int) -> list[np.ndarray]:
    """Compute cheaper shingle hashes for comparing texts. Values differ from ``shingle_hashes``."""
    return list(_iter_shingle_hashes(texts, size, quick_hashes))


def compact_windows(
    texts: Sequence[np.ndarray], rule: PassageRule
) -> Iterator[tuple[np.ndarray, np.ndarray, Windows]]:
    """Yield batches of (text indices, min-hashes, windows) for the tokenized texts.

    The Cartesian trees of all texts are built together, level by level. Ties are broken by a hash
    of the token position, which keeps the tree shallow even for highly repetitive text.
    """
    sizes = np.array([len(tokens) for tokens in texts])
    starts = np.cumsum(sizes) - sizes
    tokens = np.concatenate([*texts, np.zeros(1, np.uint64)])
    tiebreakers = np.arange(sizes.max(), dtype=np.uint32) * _HASH_MULTIPLIER_32
    tiebreakers = np.concatenate(
        [*(tiebreakers[:size] for size in sizes), np.zeros(1, np.uint32)]
    )
    keys = np.empty_like(tokens)
    for hash_id in range(rule.hashes):
        multiplier = xxh3_64_intdigest(bytes([hash_id])) | 1
        np.multiply(tokens, multiplier, out=keys)
        keys &= _LOW_32_MASK << 32
        keys |= tiebreakers
        text_ids = np.arange(len(texts))
        bounds = np.column_stack([starts, starts + sizes])
        while (fits_passage := bounds[:, 1] - bounds[:, 0] >= rule.tokens).any():
            text_ids = text_ids[fits_passage]
            bounds = bounds[fits_passage]
            min_keys = np.minimum.reduceat(keys[: bounds[-1, 1] + 1], bounds.ravel())[
                ::2
            ]
            centres = (
                min_keys * pow(_HASH_MULTIPLIER_32, -1, 2**32) & _LOW_32_MASK
            ).view(np.int64)
            left, right = bounds.T - starts[text_ids]
            first = np.maximum(left, centres - rule.tokens + 1)
            last = np.minimum(centres, right - rule.tokens)
            roots = starts[text_ids] + centres
            min_hashes = (tokens[roots] * multiplier).view(np.int64)
            yield text_ids, min_hashes, Windows(hash_id, first, last, centres)
            bounds = np.column_stack(
                [bounds[:, 0], roots, roots + 1, bounds[:, 1]]
            ).reshape(-1, 2)
            text_ids = np.repeat(text_ids, 2)


def join_intervals(
    groups: np.ndarray, own: Windows, other: Windows, rule: PassageRule
) -> Segments:
    """Find the passages in ``own`` that share enough min-hashes with a single passage in ``other``.

    Windows are paired by min-hash and grouped by text pair. Each window pair defines a rectangle
    of passage starts in the two texts. Among rectangles that overlap on the ``own`` axis, the
    maximum overlap on the ``other`` axis occurs where one of them starts. Each returned segment
    references one of its matching windows.
    """
    first, end, covering = _split_at_window_bounds(groups, own, rule)
    lows = np.append(other.first, -1)[covering]
    highs = np.append(other.last, -2)[covering]
    hits = sum((low <= lows) & (lows <= high) for low, high in zip(lows, highs))
    matched = np.flatnonzero(hits.max(axis=0) >= rule.least_hits)
    return Segments(
        first[matched], end[matched], covering[hits.argmax(axis=0)[matched], matched]
    )


def fully_matched(groups: np.ndarray, own: Windows, rule: PassageRule) -> Segments:
    """Return the segments covered under every hash function, with the first function's window."""
    first, end, covering = _split_at_window_bounds(groups, own, rule)
    is_full_match = (covering >= 0).all(axis=0)
    return Segments(
        first[is_full_match], end[is_full_match], covering[0, is_full_match]
    )


def partly_matched(groups: np.ndarray, own: Windows, rule: PassageRule) -> Segments:
    """Return the segments covered by at least ``rule.least_hits`` windows.

    A segment appears once for each window that could be the first of the required hits.
    """
    first, end, covering = _split_at_window_bounds(groups, own, rule)
    is_hit = covering >= 0
    remaining_hits = is_hit[::-1].cumsum(axis=0, dtype=np.int8)[::-1]
    hash_ids, segment_ids = np.nonzero(is_hit & (remaining_hits >= rule.least_hits))
    return Segments(
        first[segment_ids], end[segment_ids], covering[hash_ids, segment_ids]
    )


def find_similar_spans(
    own: np.ndarray,
    other: np.ndarray,
    starts: np.ndarray,
    other_starts: np.ndarray,
    rule: PassageRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare candidate passage pairs, returning a match mask and the (start, end) word spans.

    Each span is trimmed to shared shingles at both ends to preserve the words around a duplicate.
    """
    is_similar = passage_hashes(own, starts, rule) == passage_hashes(
        other, other_starts, rule
    )
    spans = np.column_stack([starts, starts + rule.words])
    unequal = np.flatnonzero(~is_similar)
    own, other = (sliding_window_view(tokens, rule.tokens) for tokens in (own, other))
    for offset in range(0, len(unequal), _PASSAGES_PER_BATCH):
        batch = unequal[offset : offset + _PASSAGES_PER_BATCH]
        left = own[starts[batch]]
        right = other[other_starts[batch]]
        is_similar[batch] = is_match = _jaccard(left, right) >= rule.similarity
        batch = batch[is_match]
        left = left[is_match]
        right = right[is_match]
        spans[batch, 0] += _unshared_prefix_lengths(left, right)
        spans[batch, 1] -= _unshared_prefix_lengths(left[:, ::-1], right[:, ::-1])
    return is_similar, spans.compress(is_similar, axis=0)


def merge_intervals(intervals: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent (start, end) intervals."""
    starts, ends = np.sort(intervals, axis=0, kind="stable").T
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return np.column_stack([starts[is_gap[:-1]], ends[is_gap[1:]]])


def passage_hashes(
    tokens: np.ndarray, starts: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Return an order-independent hash of each passage's tokens."""
    first = starts.min()
    prefix_sums = np.append(
        np.uint64(0), tokens[first : starts.max() + rule.tokens]
    ).cumsum()
    return prefix_sums[starts - first + rule.tokens] - prefix_sums[starts - first]


def _iter_shingle_hashes(
    texts: Sequence[bytes], size: int, hash_words: Callable[[WordOffsets], np.ndarray]
) -> Iterator[np.ndarray]:
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    _, batch_starts = np.unique(offsets[:-1] // _BYTES_PER_BATCH, return_index=True)
    for low, high in pairwise([*batch_starts.tolist(), len(texts)]):
        words = WordOffsets.of(texts[low:high])
        hashes = _combine_word_hashes(hash_words(words), size)
        bounds = words.starts.searchsorted(
            offsets[low : high + 1] - offsets[low]
        ).tolist()
        yield from (
            hashes[first : max(end - size + 1, first)]
            for first, end in pairwise(bounds)
        )


def _combine_word_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    hashes = word_hashes[: max(len(word_hashes) - size + 1, 0)].copy()
    for offset in range(1, size):
        hashes *= _HASH_MULTIPLIER_64
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes


def _split_at_window_bounds(
    groups: np.ndarray, windows: Windows, rule: PassageRule
) -> tuple[np.ndarray, ...]:
    """Split each group's passage starts into segments at the window boundaries.

    Return each segment's start, end and covering window per hash function (-1 if there is none).
    """
    bounds = (groups << 32) + np.stack([windows.first, windows.last + 1])
    split_points, (starts, ends) = np.unique(bounds, return_inverse=True)
    window_ids = np.repeat(np.arange(len(groups)), ends - starts)
    covering = np.full((rule.hashes, len(split_points) - 1), -1, np.int32)
    covering[windows.function[window_ids], concat_ranges(starts, ends - starts)] = (
        window_ids
    )
    return split_points[:-1] & _LOW_32_MASK, split_points[1:] & _LOW_32_MASK, covering


def _jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise Jaccard similarity.

    Each token is tagged with its side in the lowest bit, so after sorting, a token present on both
    sides shows up as a difference of 1 between adjacent values.
    """
    merged = np.hstack([left, right])
    merged <<= 2
    merged[:, left.shape[1] :] |= 1
    merged.sort(axis=1)
    diffs = np.diff(merged, axis=1)
    return (diffs == 1).sum(axis=1, dtype=np.int32) / (
        1 + (diffs > 1).sum(axis=1, dtype=np.int32)
    )


def _unshared_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the leading tokens of each left row that are absent from the matching right row."""
    counts = np.zeros(len(left), np.int64)
    rows = np.flatnonzero(left[:, 0] != right[:, 0])
    for column in left.T:
        rows = rows[(right[rows] != column[rows, None]).all(axis=1)]
        if not len(rows):
            break
        counts[rows] += 1
    return counts
