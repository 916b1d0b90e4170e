"""Per-document steps for finding near-duplicates of a passage in all earlier documents.

Each passage selects *probes*: tokens of which a document must contain at least one to cause more of
the passage's words to be removed. Probes are as rare as possible, so documents that share only
boilerplate are not compared. Words that would be kept even if a single document contained all the
known tokens need no probes. The *size* of a passage is its distinct token count.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import lookup_sorted_indices, concat_ranges
from tillhouse.llm.compact_windows import PassageRule, Windows, merge_intervals

_PASSAGES_PER_BATCH = 256
_EPSILON = 1e-9

# Each passage is compared with the whole batch's candidates, so cost is quadratic in batch size.
_COMPARISON_BATCH_SIZE = 64

# Powers of this value are tried as the document frequency threshold between rare and common tokens.
_RARITY_STEP = 8


class TokenStats(NamedTuple):
    """Per-token statistics over the documents that contain the token.

    ``holders`` is the document frequency (0 if none of them is earlier), ``smallest`` is their
    minimum passage size, and ``company`` is a hash of the document set.
    """

    holders: np.ndarray
    smallest: np.ndarray
    company: np.ndarray


class SourceIndex(NamedTuple):
    """An index of an earlier document, built once and reused for every comparison against it.

    ``numbers`` maps each position to its token's index in the sorted ``values``, and ``sizes``
    holds the size of each passage.
    """

    values: np.ndarray
    numbers: np.ndarray
    opens: np.ndarray
    sizes: np.ndarray
    smallest: int

    @classmethod
    def of(cls, tokens: np.ndarray, rule: PassageRule) -> SourceIndex:
        first_passages = _openings(tokens, rule)
        sizes = _count_distinct_tokens(first_passages, True, rule)
        return cls(
            *np.unique_inverse(tokens),
            first_passages,
            sizes,
            sizes.min(initial=rule.tokens),
        )


def interval_mask(starts: np.ndarray, ends: np.ndarray, count: int) -> np.ndarray:
    """Return a boolean mask of length ``count`` marking positions in any [start, end) interval."""
    deltas = np.bincount(starts, minlength=count + 1) - np.bincount(
        ends, minlength=count + 1
    )
    return deltas.cumsum()[:count] > 0


def get_window_tokens(
    tokens: np.ndarray, windows: Windows, rule: PassageRule
) -> tuple[np.ndarray, ...]:
    """Return the distinct tokens in the windows' passages and each token's minimum passage size."""
    in_window = interval_mask(windows.first, windows.last + rule.tokens, len(tokens))
    window_tokens = np.sort(tokens[in_window])
    if (window_tokens[1:] != window_tokens[:-1]).all():
        return window_tokens, np.full(len(window_tokens), rule.tokens)
    sizes = _count_distinct_tokens(_openings(tokens, rule), True, rule)
    sizes[~interval_mask(windows.first, windows.last + 1, len(sizes))] = rule.tokens
    window_tokens, token_ids = np.unique_inverse(tokens[in_window])
    min_sizes = np.full(len(window_tokens), rule.tokens)
    if sizes.min() < rule.tokens:
        padded = np.pad(sizes, rule.tokens - 1, constant_values=rule.tokens)
        min_size_by_position = sliding_window_view(padded, rule.tokens).min(axis=1)
        np.minimum.at(min_sizes, token_ids, min_size_by_position[in_window])
    return window_tokens, min_sizes


def choose_probes(
    tokens: np.ndarray, known: TokenStats, is_cut: np.ndarray, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (start, end) token spans to compare and the maximum size to probe for per token.

    ``is_cut`` flags words already marked for removal. When there are many near-duplicates, common
    tokens alone often cannot cause further removals. In that case all rare tokens are probed, which
    avoids comparisons with the many documents that share only common ones.
    """
    first_passages = _openings(tokens, rule)
    sizes = _count_distinct_tokens(first_passages, True, rule)

    def find_candidates(holders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _find_candidate_passages(
            first_passages,
            sizes,
            np.where(holders > 0, known.smallest, 0),
            is_cut,
            rule,
        )

    def get_posting_list_sizes(probes: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(probes >= np.maximum(known.smallest, 1))
        return known.holders[
            positions[np.unique(known.company[positions], return_index=True)[1]]
        ]

    starts, kept = find_candidates(known.holders)
    if not len(starts):
        return np.empty((0, 2), np.int64), np.zeros(len(tokens), np.int64)
    context_spans = merge_intervals(
        np.column_stack(_context_bounds(starts, len(tokens), rule))
    )
    is_nearby = interval_mask(*context_spans.T, len(tokens)) & (known.holders > 0)
    best_probes = _compute_probe_size_limits(
        tokens, known.holders, sizes, starts, kept, rule
    )
    freq_threshold = _RARITY_STEP
    while freq_threshold < get_posting_list_sizes(best_probes).max(initial=0):
        common_freqs = np.where(known.holders > freq_threshold, known.holders, 0)
        probes = _compute_probe_size_limits(
            tokens, common_freqs, sizes, *find_candidates(common_freqs), rule
        )
        probes[is_nearby & (common_freqs == 0)] = rule.tokens
        best_probes = min(
            best_probes, probes, key=lambda choice: get_posting_list_sizes(choice).sum()
        )
        freq_threshold *= _RARITY_STEP
    return context_spans, best_probes


def find_new_spans(
    tokens: np.ndarray, is_cut: np.ndarray, source: SourceIndex, rule: PassageRule
) -> list[tuple[int, int]]:
    """Return the (start, end) spans that nearly duplicate the source and contain a kept word."""
    first_passages = _openings(tokens, rule)
    token_ids = lookup_sorted_indices(source.values, tokens)
    is_shared = token_ids < len(source.values)
    sizes = _count_distinct_tokens(first_passages, True, rule)
    overlap = _count_distinct_tokens(first_passages, is_shared, rule)
    # Jaccard upper bound: assume the source's smallest passage contains all the shared tokens.
    is_viable = (
        overlap / (sizes + np.maximum(source.smallest - overlap, 0)) >= rule.similarity
    )
    viable_starts = np.flatnonzero(is_viable)
    if not len(
        _filter_passages_containing(viable_starts, np.flatnonzero(~is_cut), rule)
    ):
        return []
    # Check passages with kept words first, since they rule out most documents early.
    starts, _ = _find_candidate_passages(
        first_passages, sizes, is_shared.astype(np.int64), is_cut, rule
    )
    matched_spans = _find_repeated_spans(
        token_ids, starts[is_viable[starts]], sizes, source, rule
    )
    kept_prefix_sums = np.append(0, (~is_cut).cumsum())
    if (
        kept_prefix_sums[matched_spans[:, 0]] == kept_prefix_sums[matched_spans[:, 1]]
    ).all():
        return []
    is_viable[starts] = False
    remaining_spans = _find_repeated_spans(
        token_ids, np.flatnonzero(is_viable), sizes, source, rule
    )
    spans = merge_intervals(np.concatenate([matched_spans, remaining_spans]))
    return [(a, b) for a, b in spans if b - a >= rule.words and not is_cut[a:b].all()]


def _find_repeated_spans(
    token_ids: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    source: SourceIndex,
    rule: PassageRule,
) -> np.ndarray:
    """Like ``find_similar_spans``, but compare each given passage with every source passage.

    ``token_ids`` holds the document's tokens as indices into ``source.values``, as returned by
    ``lookup_sorted_indices``.
    """
    spans = [np.empty((0, 2), np.int64)]
    offsets = np.arange(rule.tokens)
    for batch_starts in _iter_batches(starts, _COMPARISON_BATCH_SIZE):
        left = token_ids[batch_starts[:, None] + offsets]
        columns, count = _dense_rank(left, len(source.values))
        left = columns[left]
        right = columns[source.numbers]
        left_encoded = _multi_hot_encode(left, count)
        is_shared = np.zeros((len(batch_starts), count + 1), bool)
        for source_starts in _iter_batches(
            _filter_by_token_overlap(source, right < count, rule)
        ):
            right_encoded = _multi_hot_encode(
                right[source_starts[:, None] + offsets], count
            )
            overlap = (left_encoded @ right_encoded.T).astype(np.float64)
            jaccard = overlap / (
                sizes[batch_starts, None] + source.sizes[source_starts] - overlap
            )
            is_shared[:, :count] |= (jaccard >= rule.similarity).astype(
                np.float32
            ) @ right_encoded > 0
        is_shared = is_shared[np.arange(len(batch_starts))[:, None], left]
        leading_trim = is_shared.argmax(axis=1)
        trailing_trim = is_shared[:, ::-1].argmax(axis=1)
        trimmed = np.column_stack(
            [batch_starts + leading_trim, batch_starts + rule.words - trailing_trim]
        )
        spans.append(trimmed[is_shared.any(axis=1)])
    return np.concatenate(spans)


def _dense_rank(values: np.ndarray, limit: int) -> tuple[np.ndarray, int]:
    """Return a dense rank lookup table for the values below ``limit``, and their distinct count.

    All other values map to that count.
    """
    is_present = np.zeros(limit + 1, bool)
    is_present[values] = True
    distinct_values = np.flatnonzero(is_present[:limit])
    ranks = np.full(limit + 1, len(distinct_values))
    ranks[distinct_values] = np.arange(len(distinct_values))
    return ranks, len(distinct_values)


def _find_candidate_passages(
    first_passages: np.ndarray,
    sizes: np.ndarray,
    smallest: np.ndarray,
    is_cut: np.ndarray,
    rule: PassageRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passages, and their kept words, that a best-case matching document would remove.

    That document has each token in passages no smaller than ``smallest``; 0 means it is absent.
    """
    shared_positions = np.flatnonzero(smallest)
    kept = np.flatnonzero(~is_cut)
    overlap = _count_distinct_tokens(first_passages, smallest > 0, rule)
    starts = _filter_passages_containing(
        np.flatnonzero((overlap > 0) & (overlap / sizes >= rule.similarity)), kept, rule
    )
    if not len(starts):
        return starts, kept[:0]
    is_viable = np.zeros(len(starts), bool)
    for size in np.flatnonzero(np.bincount(smallest[shared_positions])):
        overlap = _count_distinct_tokens(
            first_passages, (smallest > 0) & (smallest <= size), rule
        )[starts]
        is_viable |= (
            overlap / (sizes[starts] + np.maximum(size - overlap, 0)) >= rule.similarity
        )
    starts = starts[is_viable]
    span_starts = shared_positions[shared_positions.searchsorted(starts)]
    span_ends = (
        shared_positions[shared_positions.searchsorted(starts + rule.tokens) - 1]
        + rule.shingle_words
    )
    is_covered = interval_mask(span_starts, span_ends, len(is_cut))
    run_ids = (~is_covered).cumsum()
    kept = kept[is_covered[kept]]
    kept = kept[np.bincount(run_ids[is_covered])[run_ids[kept]] >= rule.words]
    return _filter_passages_containing(starts, kept, rule), kept


def _filter_passages_containing(
    starts: np.ndarray, words: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Return the starts of passages that contain any of the given word positions."""
    return starts[words.searchsorted(starts) < words.searchsorted(starts + rule.words)]


def _context_bounds(
    starts: np.ndarray, count: int, rule: PassageRule
) -> tuple[np.ndarray, ...]:
    """Return bounds enclosing the passages that can extend a trimmed match to the minimum length."""
    margin = 2 * rule.words
    return np.maximum(starts - margin, 0), np.minimum(
        starts + rule.tokens + margin, count
    )


def _compute_probe_size_limits(
    tokens: np.ndarray,
    holders: np.ndarray,
    sizes: np.ndarray,
    starts: np.ndarray,
    kept: np.ndarray,
    rule: PassageRule,
) -> np.ndarray:
    """Return the maximum size to probe for per token, so no match of these passages is missed.

    Every match must intersect each of four token sets, so each passage probes the one with the
    lowest total document frequency: its prefix up to the last kept word, its suffix from the first
    kept word, its rarest tokens, or its context excluding a run too short to be removed on its own.
    """
    freq_prefix_sums = np.append(0, holders.cumsum())
    size_limits = np.zeros(len(tokens), np.int64)
    for batch_starts in _iter_batches(starts):
        batch_ends = batch_starts + rule.tokens
        run_length = rule.tokens - 1
        prefix_ends = np.minimum(
            kept[kept.searchsorted(batch_starts + rule.words) - 1] + 1, batch_ends
        )
        suffix_starts = np.maximum(
            kept[kept.searchsorted(batch_starts)] - rule.shingle_words + 1, batch_starts
        )
        low, high = _context_bounds(batch_starts, len(tokens), rule)
        runs = (batch_starts[:, None] + np.arange(-run_length, run_length + 1)).clip(
            0, len(tokens) - run_length
        )
        skipped_runs = runs[
            np.arange(len(batch_starts)),
            (freq_prefix_sums[runs + run_length] - freq_prefix_sums[runs]).argmax(
                axis=1
            ),
        ]
        probe_sets = [
            [(batch_starts, prefix_ends)],
            [(suffix_starts, batch_ends)],
            [(low, skipped_runs), (skipped_runs + run_length, high)],
        ]
        costs = [
            sum(freq_prefix_sums[b] - freq_prefix_sums[a] for a, b in spans)
            for spans in probe_sets
        ]
        positions, max_sizes = _sort_by_rarity(tokens, holders, batch_starts, rule)
        costs.append(
            (holders[positions] * (max_sizes >= sizes[batch_starts, None])).sum(axis=1)
        )

        best_set = np.argmin(costs, axis=0)
        np.maximum.at(
            size_limits,
            positions[best_set == len(probe_sets)],
            max_sizes[best_set == len(probe_sets)],
        )
        for set_idx, spans in enumerate(probe_sets):
            if (is_best := best_set == set_idx).any():
                for a, b in spans:
                    for start, stop in merge_intervals(
                        np.column_stack([a[is_best], b[is_best]])
                    ):
                        size_limits[start:stop] = rule.tokens
    return np.where(holders > 0, size_limits, 0)


def _sort_by_rarity(
    tokens: np.ndarray, holders: np.ndarray, starts: np.ndarray, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each passage's token positions by ascending document frequency.

    Also return, for each position, the maximum size of a match that lacks all rarer tokens.
    """
    # Passages overlap, so rank their positions once and sort only the ranks within each passage.
    added_lengths = np.minimum(np.diff(starts, prepend=-rule.tokens), rule.tokens)
    all_positions = concat_ranges(starts + rule.tokens - added_lengths, added_lengths)
    order = np.lexsort((tokens[all_positions], holders[all_positions]))
    ranks = order.argsort()[
        added_lengths.cumsum()[:, None] + np.arange(-rule.tokens, 0)
    ]
    positions = all_positions[order][np.sort(ranks, axis=1)]
    is_new = np.ones(positions.shape, bool)
    is_new[:, 1:] = np.diff(tokens[positions]) != 0
    sizes = is_new.sum(axis=1, keepdims=True)
    num_missing = is_new.cumsum(axis=1) - 1
    max_sizes = np.minimum(
        (sizes - num_missing) / rule.similarity - num_missing + _EPSILON, rule.tokens
    )
    return positions, np.where(
        is_new & (max_sizes >= sizes - num_missing), max_sizes, 0
    ).astype(np.int64)


def _filter_by_token_overlap(
    source: SourceIndex, is_shared: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Return the starts of source passages that share enough tokens to be potential matches.

    Skip passages with the same token set as the previous passage, as occurs in repetitive text.
    """
    first_passages, sizes = source.opens, source.sizes
    starts = np.flatnonzero(
        _count_distinct_tokens(first_passages, is_shared, rule) / sizes
        >= rule.similarity
    )
    differs = (first_passages[starts + rule.tokens - 1] == starts) | (
        sizes[starts] != sizes[starts - 1]
    )
    return starts[differs | (starts == 0)]


def _openings(tokens: np.ndarray, rule: PassageRule) -> np.ndarray:
    """For each position, return the first passage in which it is its token's first occurrence."""
    first_passages = np.arange(1 - rule.tokens, len(tokens) + 1 - rule.tokens)
    first_passages[: rule.tokens] = 0
    sorted_tokens = np.sort(tokens)
    duplicates = sorted_tokens[1:][sorted_tokens[1:] == sorted_tokens[:-1]]
    if len(duplicates):
        positions = np.flatnonzero(
            lookup_sorted_indices(duplicates, tokens) < len(duplicates)
        )
        positions = positions[tokens[positions].argsort(kind="stable")]
        prev_idx = np.flatnonzero(np.diff(tokens[positions]) == 0)
        first_passages[positions[prev_idx + 1]] = np.maximum(
            first_passages[positions[prev_idx + 1]], positions[prev_idx] + 1
        )
    return first_passages


def _count_distinct_tokens(
    first_passages: np.ndarray, mask: np.ndarray | bool, rule: PassageRule
) -> np.ndarray:
    """Count the distinct tokens selected by ``mask`` in each passage. ``True`` selects all."""
    deltas = np.bincount(
        first_passages if mask is True else first_passages[mask],
        minlength=len(first_passages) + 1,
    )
    deltas[1:] -= mask
    return deltas.cumsum()[: len(deltas) - rule.tokens]


def _multi_hot_encode(token_ids: np.ndarray, count: int) -> np.ndarray:
    """Multi-hot encode each row, including only the ids below ``count``."""
    encoded = np.zeros((len(token_ids), count + 1), np.float32)
    encoded.ravel()[token_ids + np.arange(0, encoded.size, count + 1)[:, None]] = 1
    return encoded[:, :count]


def _iter_batches(
    starts: np.ndarray, size: int = _PASSAGES_PER_BATCH
) -> Iterator[np.ndarray]:
    return (starts[offset : offset + size] for offset in range(0, len(starts), size))
