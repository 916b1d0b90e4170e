"""Vectorized splitting of texts into words by character class.

Regex engines follow different Unicode versions and disagree on thousands of letters, so character
classes are taken from the engine used by the ``tokenizers`` library.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tillhouse.llm.workers import as_bytes

_SURROGATES = range(0xD800, 0xE000)
_BLOCK_SIZE = len(_SURROGATES)


def build_character_class_table(*patterns: str) -> np.ndarray:
    """Map each code point to the 1-based index of the pattern it matches, or 0 if none match."""
    char_classes = np.zeros(sys.maxunicode + 1, np.uint8)
    matchers = [
        Split(Regex(f"{pattern}+"), "removed", invert=True) for pattern in patterns
    ]
    for offset in set(range(0, len(char_classes), _BLOCK_SIZE)) - {_SURROGATES.start}:
        block = (
            np.arange(offset, offset + _BLOCK_SIZE, dtype="<u4")
            .tobytes()
            .decode("utf-32-le")
        )
        for class_id, matcher in enumerate(matchers, start=1):
            for _, (start, end) in matcher.pre_tokenize_str(block):
                char_classes[offset + start : offset + end] = class_id
    return char_classes


class Characters:
    """A batch of texts stored as a flat array of code points, ``codes``.

    ``text_starts`` holds each text's start offset, followed by the end offset of the last text.
    """

    def __init__(self, texts: pa.Array):
        self._bytes = b"".join(as_bytes(texts))
        self.codes = np.frombuffer(self._bytes.decode().encode("utf-32-le"), "<u4")
        self.text_starts = np.append(0, np.cumsum(pc.utf8_length(texts).to_numpy()))

    def run_starts(self, char_classes: np.ndarray) -> np.ndarray:
        """Return a mask marking the start of each text or character-class run, plus the end."""
        is_start = np.zeros(len(char_classes) + 1, bool)
        is_start[1:-1] = char_classes[1:] != char_classes[:-1]
        is_start[self.text_starts] = True
        return is_start

    def cut(self, is_start: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Split the texts into words at the marked positions and dictionary-encode them.

        Return the distinct UTF-8 words, each word's dictionary index, and the offset of each
        text's first word.
        """
        boundaries = np.flatnonzero(is_start)
        byte_offsets = np.flatnonzero(
            np.frombuffer(self._bytes + b"\0", np.uint8) & 0xC0 != 0x80
        )
        buffers = [
            None,
            pa.py_buffer(byte_offsets[boundaries]),
            pa.py_buffer(self._bytes),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        return distinct, encoded.indices, np.searchsorted(boundaries, self.text_starts)
