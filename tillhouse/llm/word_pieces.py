"""Single-pass WordPiece token counting that does not materialize the tokens.

WordPiece splits a word by repeatedly taking the longest prefix found in the vocabulary. This module
matches each word against a trie. On a mismatch, the node's *failure link* gives the node to resume
from once the greedily matched pieces are removed, and its *pop count* gives the number of those
pieces. Matching never backtracks.

See Song et al., "Fast WordPiece Tokenization" (2021).
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.characters import Characters, build_character_class_table
from tillhouse.llm.workers import WordCache, map_texts

# The WordPiece continuation marker and the SentencePiece word-start marker.
CONTINUATION_PREFIX = "##"
_WORD_START_PREFIX = "\N{LOWER ONE EIGHTH BLOCK}"

# Whitespace separates words; each punctuation mark or ASCII symbol counts as its own word.
_SPACE, _MARK = 1, 2

_WORD_ROOT = 0
_CONTINUATION_ROOT = 1
_NOWHERE = -1
_UNKNOWN = 0

_COUNT_COLUMNS = ("n_tokens", "n_words", "n_unknown")


class PieceAutomaton:
    """Tries of word-initial and continuation pieces, connected by failure links."""

    def __init__(self, vocabulary: Iterable[str]):
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self.failure = [_NOWHERE] * len(self.children)
        self.pops = [0] * len(self.children)

        queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self.children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.failure[node], self.pops[node] = _CONTINUATION_ROOT, 1
                elif self.failure[parent] != _NOWHERE:
                    self.failure[node], pop_count = self._walk(
                        self.failure[parent], character
                    )
                    self.pops[node] = self.pops[parent] + pop_count

    def count_pieces(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching fails."""
        node, count = self._walk(_WORD_ROOT, word.decode())
        while node not in (_CONTINUATION_ROOT, _NOWHERE):
            node, count = self.failure[node], count + self.pops[node]
        return _UNKNOWN if node == _NOWHERE else count

    def _walk(self, node: int, characters: str) -> tuple[int, int]:
        """Traverse the trie from ``node``; return the end node and the number of pieces popped."""
        children = self.children
        failure = self.failure
        pops = self.pops
        count = 0
        for character in characters:
            while character not in children[node]:
                node, count = failure[node], count + pops[node]
                if node == _NOWHERE:
                    return node, count
            node = children[node][character]
        return node, count

    def _insert(self, piece: str) -> int:
        node = (
            _CONTINUATION_ROOT if piece.startswith(CONTINUATION_PREFIX) else _WORD_ROOT
        )
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            node = self.children[node].setdefault(character, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node


class _TokenCounter:
    def __init__(self, vocabulary: Iterable[str]):
        self._kinds = build_character_class_table(r"\s", r"[!-/:-@\[-`{-~\p{P}]")
        self._pieces = WordCache(PieceAutomaton(vocabulary).count_pieces)

    def __call__(self, texts: pa.Array) -> pa.Array:
        characters = Characters(texts)
        char_classes = self._kinds[characters.codes]
        is_start = characters.run_starts(char_classes)
        is_start[:-1] |= char_classes == _MARK
        distinct_spans, span_ids, text_offsets = characters.cut(is_start)
        piece_counts = np.fromiter(
            map(self._pieces.__getitem__, distinct_spans), np.int64
        )[span_ids.to_numpy()]
        is_word = char_classes[is_start[:-1]] != _SPACE
        per_word = (
            np.maximum(piece_counts, 1) * is_word,
            is_word,
            is_word & (piece_counts == _UNKNOWN),
        )
        per_text = [
            np.diff(np.append(0, np.cumsum(counts))[text_offsets])
            for counts in per_word
        ]
        return pa.StructArray.from_arrays(per_text, _COUNT_COLUMNS)


def read_vocabulary(path: str) -> list[str]:
    """Read a vocabulary from a text file (one piece per line) or a SentencePiece ``.model``.

    SentencePiece marks word-initial pieces rather than continuations, so its pieces are converted.
    Its single characters can also follow a standalone marker, so they are added in both forms.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(model.get_piece_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]
    initial_pieces = {
        piece.lstrip(_WORD_START_PREFIX)
        for piece in pieces
        if piece[0] == _WORD_START_PREFIX or len(piece) == 1
    }
    continuation_pieces = {
        CONTINUATION_PREFIX + piece
        for piece in pieces
        if piece[0] != _WORD_START_PREFIX
    }
    return sorted((initial_pieces | continuation_pieces) - {""})


def count_tokens(
    docs: DataFrame, vocabulary: Iterable[str], text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, ``n_words`` and ``n_unknown`` for each full text, without a shuffle.

    Words are split as in BERT, on Unicode whitespace and around punctuation, with no length limit.
    A word that cannot be tokenized is unknown and counts as one token. Null or empty texts count 0.
    All rows are preserved, including duplicates. Existing columns with these names are overwritten.
    """
    sql_type = f"struct<{', '.join(f'{name}: bigint' for name in _COUNT_COLUMNS)}>"
    counts = map_texts(docs.sparkSession, _TokenCounter(vocabulary), sql_type, text_col)
    return docs.withColumn("n_tokens", counts).withColumns(
        {name: F.col("n_tokens")[name] for name in _COUNT_COLUMNS}
    )
