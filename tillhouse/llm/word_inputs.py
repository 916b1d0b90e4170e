"""Text featurization for neural models: word tokenization, character n-grams and embeddings."""

from __future__ import annotations

from dataclasses import dataclass
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import concat_ranges, sum_rows_by_group

# N-gram lengths in UTF-8 bytes. Up to eight bytes pack into a uint64, so there are no collisions.
_NGRAM_BYTES = (4, 6, 8)


class Subwords(NamedTuple):
    """Subwords of the distinct words, each paired with the index of its source word."""

    values: pa.Array
    owners: np.ndarray


class TokenizedTexts:
    """Dictionary-encoded texts, where ``numbers`` holds indices into the ``distinct`` words.

    Words are lowercased and trimmed of punctuation. A blank text yields a single empty word.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(texts.cast(pa.string()))
        )
        encoded = tokens.flatten().dictionary_encode()
        self.numbers = encoded.indices.to_numpy()
        self.counts = tokens.value_lengths().to_numpy().astype(np.int64)
        self.firsts = np.cumsum(self.counts) - self.counts
        self.distinct = pc.ascii_trim(pc.utf8_lower(encoded.dictionary), punctuation)

    def parts(self) -> tuple[Subwords, Subwords]:
        """Return the whole words and the n-grams of each word padded with a space on both sides."""
        padded = pc.binary_join_element_wise(" ", self.distinct, " ", "")
        sizes = pc.binary_length(padded).to_numpy()
        word_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        data = padded.buffers()[2].to_pybytes()[: len(word_ids)] + bytes(8)
        byte_windows = np.ndarray(len(word_ids), "<u8", data, strides=1)
        bytes_left = np.cumsum(sizes, dtype=np.int32)[word_ids] - np.arange(
            len(word_ids), dtype=np.int32
        )
        in_bounds = bytes_left[:, None] >= _NGRAM_BYTES
        counts = in_bounds.sum(axis=1, dtype=np.int8)
        masks = np.array([256**size - 1 for size in _NGRAM_BYTES], np.uint64)
        ngrams = np.repeat(byte_windows, counts)
        ngrams &= np.broadcast_to(masks, in_bounds.shape)[in_bounds]
        whole_words = Subwords(self.distinct, np.arange(len(sizes)))
        return whole_words, Subwords(pa.array(ngrams), np.repeat(word_ids, counts))


class SubwordBags:
    """The subword IDs of each distinct word, excluding out-of-vocabulary subwords."""

    def __init__(
        self, words: TokenizedTexts, word_ids: np.ndarray, subword_ids: pa.Array
    ):
        subword_ids = subword_ids.fill_null(-1).to_numpy()
        self.numbers = subword_ids[subword_ids >= 0]
        self.counts = np.bincount(
            word_ids[subword_ids >= 0], minlength=len(words.distinct)
        )
        self.firsts = np.cumsum(self.counts) - self.counts

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays (index into ``words``, subword ID) for the words' subwords."""
        counts = self.counts[words]
        positions = np.repeat(np.arange(len(words)), counts)
        return positions, self.numbers[concat_ranges(self.firsts[words], counts)]


@dataclass(frozen=True)
class Embedding:
    """Embedding table for the ``known`` subwords. A word's vector sums its subword vectors."""

    known: pa.Array
    vectors: np.ndarray

    def bags(self, words: TokenizedTexts, subwords: Subwords) -> SubwordBags:
        return SubwordBags(
            words, subwords.owners, pc.index_in(subwords.values, self.known)
        )

    def of(self, bags: SubwordBags, words: np.ndarray) -> np.ndarray:
        positions, subword_ids = bags.of(words)
        return sum_rows_by_group(positions, self.vectors[subword_ids], len(words))

    def learn(
        self,
        bags: SubwordBags,
        words: np.ndarray,
        gradients: np.ndarray,
        learning_rate: float,
        shrinkage: float,
    ) -> None:
        """Take a clipped gradient step, then shrink so that rarely used subwords decay to zero."""
        positions, subword_ids = bags.of(words)
        subword_grads = sum_rows_by_group(
            subword_ids, gradients[positions], len(self.vectors)
        )
        updated = self.vectors - learning_rate * subword_grads / max(
            1, np.linalg.norm(subword_grads)
        )
        norms = np.linalg.norm(updated, axis=1, keepdims=True)
        self.vectors[:] = updated * (
            1 - shrinkage / np.maximum(norms, max(shrinkage, 1e-12))
        )


def score_subwords(
    words: TokenizedTexts, subwords: Subwords, labels: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the subwords found in at least two texts, their document frequencies and scores.

    The score measures association with the label: the signed G statistic for a text containing the
    subword, plus that for a text containing it more than once.
    """
    encoded = subwords.values.dictionary_encode()
    bags = SubwordBags(words, subwords.owners, encoded.indices)
    doc_freq, repeat_freq = np.zeros((2, 2, len(encoded.dictionary)), np.int32)
    for label, word_ids in zip(
        labels.astype(int), np.split(words.numbers, words.firsts[1:])
    ):
        subword_ids, counts = np.unique(bags.of(word_ids)[1], return_counts=True)
        doc_freq[label, subword_ids] += 1
        repeat_freq[label, subword_ids[counts > 1]] += 1
    selected = np.flatnonzero(doc_freq.sum(axis=0) > 1)
    scores = _signed_g_statistic(doc_freq[:, selected], labels) + _signed_g_statistic(
        repeat_freq[:, selected], labels
    )
    return encoded.dictionary.take(selected), doc_freq[:, selected].sum(axis=0), scores


def _signed_g_statistic(doc_freq: np.ndarray, labels: np.ndarray) -> np.ndarray:
    class_counts = np.bincount(labels)[:, None]
    observed = np.stack([doc_freq, class_counts - doc_freq]) + 1e-9
    expected = observed.sum(axis=1, keepdims=True) * class_counts / class_counts.sum()
    g_statistic = 2 * (observed * np.log(observed / expected)).sum(axis=(0, 1))
    return g_statistic * np.sign(observed[0, 1] - expected[0, 1])
