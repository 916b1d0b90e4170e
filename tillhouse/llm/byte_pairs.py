"""Byte-level BPE encoding and decoding, in one pass over each word instead of repeated merging.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*:
encoding the pair's bytes yields the same two tokens. Each prefix of a word therefore has exactly
one possible last token: the suffix that is compatible with the last token of the preceding prefix.
An Aho-Corasick automaton lists the tokens that are suffixes of each prefix. Backtracking by the
lengths of the last tokens then recovers the encoding.

See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import ConfigurationError
from tillhouse.llm.characters import Characters, build_character_class_table
from tillhouse.llm.workers import WordCache, map_texts, prepare_workers

# Contraction suffixes (after the apostrophe) that the pre-tokenizer splits into separate words.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_SPACE = 1
_NONE = -1
_NEVER = 2**29
_MAX_CACHE_ENTRIES = 300_000


class Merges:
    """BPE merge tables and an Aho-Corasick automaton that matches their tokens in a word."""

    def __init__(self, ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]):
        self.size = max(ids.values()) + 1
        self.lengths = [1] * self.size
        self.made_at = [_NONE] * self.size
        self.halves = [(_NONE, _NONE)] * self.size
        self.ranks: dict[int, int] = {}
        self.verdicts: dict[int, bool] = {}
        tokens = [bytes([byte]) for byte in range(256)]
        for rank, (first, second) in enumerate(merges):
            left, right, token = ids[first], ids[second], ids[first + second]
            inputs_exist = self.lengths[left] + self.lengths[right] == len(
                first + second
            )
            # A merge is unreachable if an earlier merge always consumes part of its inputs.
            if inputs_exist and self.are_compatible(left, right):
                tokens.append(first + second)
                self.lengths[token] = len(first + second)
                self.made_at[token], self.halves[token] = rank, (left, right)
                self.ranks[left * self.size + right] = rank
        self._build_automaton({token: ids[token] for token in tokens})

    def are_compatible(self, left: int, right: int) -> bool:
        """Return whether two tokens can be adjacent in a BPE encoding.

        Undo their merges, latest first, and check whether a merge across the token boundary would
        have applied earlier. On equal ranks, the leftmost merge applies first.
        """
        ranks = self.ranks
        token_ranks = self.made_at
        children = self.halves
        size = self.size
        rank_limit = _NEVER
        while ranks.get(left * size + right, _NEVER) >= rank_limit:
            if token_ranks[left] > token_ranks[right]:
                rank_limit = token_ranks[left]
                left = children[left][1]
            elif token_ranks[right] == _NONE:
                return True
            else:
                rank_limit = token_ranks[right] + 1
                right = children[right][0]
        return False

    def encode_word(self, word: bytes) -> bytes:
        """Return the word's token ids as packed 32-bit integers."""
        transitions = self.edges
        failure_links = self.fallback
        suffixes = self.suffixes
        lengths = self.lengths
        size = self.size
        compatibility_cache = self.verdicts
        last_tokens, state = [_NONE], 0
        for byte in word:
            while (next_state := transitions.get(state << 8 | byte)) is None:
                state = failure_links[state]
            state = next_state
            for token, length in suffixes[state]:
                if length == 1 or (previous := last_tokens[-length]) == _NONE:
                    break
                is_compatible = compatibility_cache.get(previous * size + token)
                if (
                    is_compatible
                    or is_compatible is None
                    and self._judge(previous, token)
                ):
                    break
            last_tokens.append(token)

        ids, end = array("i"), len(last_tokens) - 1
        while end:
            ids.append(last_tokens[end])
            end -= lengths[last_tokens[end]]
        ids.reverse()
        return ids.tobytes()

    def _judge(self, left: int, right: int) -> bool:
        """Compute and cache ``are_compatible``, since new words mostly reuse known token pairs."""
        if len(self.verdicts) >= _MAX_CACHE_ENTRIES:
            self.verdicts.clear()
        is_compatible = self.verdicts[left * self.size + right] = self.are_compatible(
            left, right
        )
        return is_compatible

    def _build_automaton(self, ids: Mapping[bytes, int]) -> None:
        """Build one Aho-Corasick state per token prefix, with its suffix tokens longest first."""
        prefixes = {token[:end] for token in ids for end in range(len(token) + 1)}
        states = {
            prefix: state for state, prefix in enumerate(sorted(prefixes, key=len))
        }
        self.edges: dict[int, int] = {}
        self.fallback, self.suffixes = [0], [()]
        for prefix, state in list(states.items())[1:]:
            self.edges[states[prefix[:-1]] << 8 | prefix[-1]] = state
            suffix = prefix[1:]
            while suffix not in states:
                suffix = suffix[1:]
            suffix_matches = self.suffixes[states[suffix]]
            self.fallback.append(states[suffix])
            exact_match = ((ids[prefix], len(prefix)),) if prefix in ids else ()
            self.suffixes.append(exact_match + suffix_matches)


class BytePairTokenizer:
    """A byte-level BPE tokenizer. Text matching a special token is encoded as that token."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_ids: Mapping[str, int],
    ):
        self._kinds = build_character_class_table(r"\s", r"\p{L}", r"\p{N}")
        self._ids, self._merges = ids, merges
        self._special = {
            text: array("i", [id_]).tobytes() for text, id_ in special_ids.items()
        }
        longest_first = map(re.escape, sorted(special_ids, key=len, reverse=True))
        self._special_texts = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        id_to_bytes = {id_: token for token, id_ in ids.items()}
        id_to_bytes |= {id_: text.encode() for text, id_ in special_ids.items()}
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    @classmethod
    def from_file(cls, path: str) -> BytePairTokenizer:
        """Load a byte-level BPE tokenizer from a JSON file in the ``tokenizers`` format."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ConfigurationError(f"{path} is not a plain byte-level BPE tokenizer")
        byte_decoder = _unicode_to_bytes()

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        model = config["model"]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        ids = {
            to_bytes(text): n
            for text, n in model["vocab"].items()
            if text not in special_ids
        }
        return cls(
            ids,
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            special_ids,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        split_texts = [self._special_texts.split(text) for text in texts.to_pylist()]
        ordinary = self._encode_ordinary(
            [part for parts in split_texts for part in parts[::2]]
        )
        packed = [
            b"".join(
                self._special[p] if i % 2 else next(ordinary)
                for i, p in enumerate(parts)
            )
            for parts in split_texts
        ]
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        ids = np.frombuffer(b"".join(packed), np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        ids = sequences.values.fill_null(_NONE).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        tokens = self._spellings.take(valid_ids).fill_null(b"")
        joined = pc.binary_join(
            pa.ListArray.from_arrays(sequences.offsets, tokens), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    @cached_property
    def _encoded(self) -> WordCache:
        """The caching word encoder, built lazily because it is much larger than the vocabulary."""
        return WordCache(Merges(self._ids, self._merges).encode_word)

    def _encode_ordinary(self, texts: list[str]) -> Iterator[bytes]:
        characters = Characters(pa.array(texts, pa.large_string()))
        is_start = _find_word_starts(characters, self._kinds[characters.codes])
        distinct, indices, text_offsets = characters.cut(is_start)
        packed = pa.array(
            list(map(self._encoded.__getitem__, distinct)), pa.binary()
        ).take(indices)
        by_text = pa.LargeListArray.from_arrays(text_offsets, packed)
        return iter(pc.binary_join(by_text, b"").to_pylist())


def encode(
    docs: DataFrame, tokenizer: BytePairTokenizer, text: str = "text"
) -> DataFrame:
    """Tokenize each full text into an ``ids`` column, in linear time and without a shuffle.

    All rows are preserved, including duplicates. An existing ``ids`` column is replaced and other
    columns are unchanged. Null or empty text produces no ids.
    """
    ids = map_texts(docs.sparkSession, tokenizer.encode, "array<int>", text)
    return docs.withColumn("ids", ids)


def decode(df: DataFrame, tokenizer: BytePairTokenizer, ids: str = "ids") -> DataFrame:
    """Decode each row's token ids into a ``decoded`` column, replacing any existing one.

    Null and unknown ids are skipped, and a null array decodes to an empty string. Invalid UTF-8
    is replaced with U+FFFD.
    """
    prepare_workers(df.sparkSession)
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("string")
    def decode_ids(sequences: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.decode(sequences)

    return df.withColumn("decoded", decode_ids(F.coalesce(ids, F.array())))


def encode_and_decode(
    docs: DataFrame, tokenizer: BytePairTokenizer, text: str = "text"
) -> DataFrame:
    """Compute ``decode(encode(docs))`` in one UDF, avoiding a JVM round trip for the ids."""
    sql_type = "struct<ids: array<int>, decoded: string>"
    result_struct = map_texts(docs.sparkSession, tokenizer.round_trip, sql_type, text)
    fields = {"ids": F.col("ids.ids"), "decoded": F.col("ids.decoded")}
    return docs.withColumn("ids", result_struct).withColumns(fields)


def _find_word_starts(characters: Characters, char_classes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of word starts under the byte-level pre-tokenization rules.

    A word is a run of letters, digits, whitespace or other characters. The last whitespace
    character before a word is split from its run, and is prepended to the word if it is a space.
    A contraction at the start of a word becomes a separate word.
    """
    codes = characters.codes
    is_start = characters.run_starts(char_classes)
    continues_text = np.ones(len(is_start), bool)
    continues_text[characters.text_starts] = False
    is_last_space = (char_classes == _SPACE) & is_start[1:] & continues_text[1:]
    is_start[:-1] |= is_last_space
    is_start[1:] &= ~(is_last_space & (codes == ord(" ")))

    apostrophes = np.flatnonzero(is_start[:-1] & (codes == ord("'")))
    for suffix in _CONTRACTIONS:
        ends = apostrophes + 1
        for letter in suffix:
            ends = ends[continues_text[ends]]
            ends = ends[codes[ends] == ord(letter)] + 1
        is_start[ends - len(suffix)], is_start[ends] = False, True
    return is_start


def _is_plain_byte_level(config: Mapping) -> bool:
    """Return whether the config uses only standard byte-level pre-tokenization and BPE merges."""
    model = config["model"]
    splitter = config["pre_tokenizer"] or {}
    extras = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], splitter.get("type")) == ("BPE", "ByteLevel")
        and splitter.get("use_regex", True)
        and not (
            config["normalizer"]
            or splitter["add_prefix_space"]
            or any(map(model.get, extras))
        )
        and not any(token[flag] for token in config["added_tokens"] for flag in flags)
    )


def _unicode_to_bytes() -> dict[int, int]:
    """Map vocabulary placeholders (U+0100 onwards) back to the space and non-printable bytes."""
    escaped_bytes = (
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    )
    return dict(enumerate(escaped_bytes, start=0x100))
