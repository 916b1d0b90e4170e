import random

from xxhash import xxh3_64_intdigest

from tests.llm.support import EDGE_CASE_TEXTS, generate_random_words
from tillhouse.llm.compact_windows import batch_shingle_hashes, shingle_hashes
from tillhouse.llm.word_hashes import WordOffsets, xxh3_hashes


def test_hashes_match_xxh3_and_only_long_words_fall_back_to_library(monkeypatch):
    # Generate synthetic words from random non-whitespace bytes.
    rng, calls = random.Random(0), []
    alphabet = [code for code in range(256) if not bytes([code]).isspace()]
    words = [
        bytes(rng.choices(alphabet, k=length)) for length in [*range(1, 40), 300] * 200
    ]

    def hash_spy(word: bytes) -> int:
        calls.append(word)
        return xxh3_64_intdigest(word)

    monkeypatch.setattr("tillhouse.llm.word_hashes.xxh3_64_intdigest", hash_spy)
    hashes = xxh3_hashes(
        WordOffsets.of([b" \t".join(words[:50]), b"", b"\n".join(words[50:])])
    )
    assert hashes.tolist() == list(map(xxh3_64_intdigest, words))
    assert calls == [word for word in words if len(word) > 16]


def test_batch_shingle_hashes_match_per_text_hashes():
    rng = random.Random(1)
    texts = [
        " ".join(generate_random_words(rng, count))
        for count in (30_000, 4, 100_000, 5, 20_000)
    ]
    texts = [
        (text or "").encode() for text in (*EDGE_CASE_TEXTS, *texts, *EDGE_CASE_TEXTS)
    ]
    for size in (1, 5):
        batched = [hashes.tolist() for hashes in batch_shingle_hashes(texts, size)]
        assert batched == [shingle_hashes(text, size).tolist() for text in texts]
    assert batch_shingle_hashes([], 5) == []
