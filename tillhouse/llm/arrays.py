"""Small NumPy routines that several operators use inside their tasks."""

import numpy as np


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``arange(start, start + count)`` for each start and count, one after another."""
    return np.arange(counts.sum()) + np.repeat(
        starts - np.cumsum(counts) + counts, counts
    )


def lookup_sorted_indices(values: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Each token's index in the sorted values, or the index after the last if it is not there."""
    places = values.searchsorted(tokens)
    return np.where(values.take(places, mode="clip") == tokens, places, len(values))


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """The SplitMix64 hash of each 64-bit number, signed if the numbers are."""
    bits = numbers.view(np.uint64) + 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> shift
        bits *= factor
    bits ^= bits >> 31
    return bits.view(numbers.dtype)


def spanning_forest_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per node, to the lowest that it can reach, in place of the given links."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    ends = ends.reshape(2, -1)
    lowest = np.arange(len(nodes))
    while ends.size:
        np.minimum.at(lowest, ends.max(axis=0), ends.min(axis=0))
        while not np.array_equal(lowest, further := lowest[lowest]):
            lowest = further
        ends = lowest[ends]
        ends = ends[:, ends[0] != ends[1]]
    moved = lowest != np.arange(len(nodes))
    return nodes[moved], nodes[lowest[moved]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def sum_rows_by_group(groups: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """For each group number below ``count``, the sum of its rows."""
    return np.column_stack([np.bincount(groups, column, count) for column in rows.T])
