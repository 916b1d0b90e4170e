"""Test the BPE and WordPiece tokenizers against the ``tokenizers`` library."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.support import EDGE_CASE_TEXTS, assert_no_shuffle, column, documents
from tillhouse.errors import ConfigurationError
from tillhouse.llm import byte_pairs, word_pieces
from tillhouse.llm.queries import BYTE_PAIR_FILE, WORD_PIECE_FILE, vocabulary_path
from tillhouse.llm.workers import WordCache

FRAGMENTS = (
    *(
        "'",
        "'",
        "s",
        "t",
        "re",
        "ll",
        "d",
        " ",
        " ",
        "  ",
        "\n",
        "\xa0",
        "　",
        "\x85",
        "\x1c",
    ),
    *("1", "é", "!", "==", "中", "🛒", "\0", "a", "aaaa", "##", "<|endoftext|>"),
)


@pytest.fixture(scope="module")
def texts(sample_data) -> list[str | None]:
    """Return edge cases, fuzzed strings, very long words and texts, and sample prose."""
    rng = random.Random(0)
    fuzz_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 9))) for _ in range(3000)
    ]
    prose = pq.read_table(f"{sample_data}/documents.parquet")["text"].to_pylist()[:100]
    return [*EDGE_CASE_TEXTS, *fuzz_texts, "a" * 1001, "the cat, " * 250_000, *prose]


@pytest.fixture(scope="module")
def tokenizer() -> byte_pairs.BytePairTokenizer:
    return byte_pairs.BytePairTokenizer.from_file(vocabulary_path(BYTE_PAIR_FILE))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(BYTE_PAIR_FILE))


def test_token_ids_match_reference_and_round_trip(spark, texts, tokenizer, library):
    texts = [*texts, "ab" * 60_000, "a՘b \U000323b0"]
    docs_df = documents(spark, texts)
    coalesced_texts = [text or "" for text in texts]
    result_df = byte_pairs.encode_and_decode(docs_df, tokenizer)
    assert_no_shuffle(result_df, python_steps=1)
    assert result_df.columns == [*docs_df.columns, "ids", "decoded"]

    table = result_df.toArrow().sort_by("doc_id")
    expected = library.encode_batch(coalesced_texts, add_special_tokens=False)
    assert table["ids"].to_pylist() == [encoding.ids for encoding in expected]
    assert table["decoded"].to_pylist() == coalesced_texts


def test_encode_and_decode_round_trip_as_separate_steps(spark, tokenizer):
    docs_df = documents(spark, EDGE_CASE_TEXTS).withColumnsRenamed(
        {"id": "ids", "row": "decoded"}
    )
    result_df = byte_pairs.decode(byte_pairs.encode(docs_df, tokenizer), tokenizer)
    assert column(result_df, "decoded") == [text or "" for text in EDGE_CASE_TEXTS]


def test_decoding_invalid_ids_matches_reference(spark, tokenizer, library):
    rng = random.Random(0)
    sequences = [rng.choices([*range(94, 256), 50256, 70_000], k=6) for _ in range(300)]
    edge_cases = [None, [], [None, -1, 64]]
    table = pa.table(
        {
            "doc_id": range(303),
            "ids": pa.array(sequences + edge_cases, pa.list_(pa.int32())),
        }
    )
    expected = library.decode_batch(sequences, skip_special_tokens=False)
    decoded_df = byte_pairs.decode(spark.createDataFrame(table), tokenizer)
    assert column(decoded_df, "decoded") == [*expected, "", "", "a"]


@pytest.mark.parametrize("seed", range(8))
def test_random_merge_lists_match_rank_based_bpe(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 14:
        pair = tuple(rng.choices(tokens, k=2))
        if len(b"".join(pair)) <= 6 and b"".join(pair) not in tokens:
            merges.append(pair)
            tokens.append(b"".join(pair))
    ids = {
        token: n
        for n, token in enumerate([*(bytes([b]) for b in range(256)), *tokens[2:]])
    }
    reference = models.BPE(
        {token.decode(): ids[token] for token in tokens},
        [(left.decode(), right.decode()) for left, right in merges],
    )
    encoder = byte_pairs.Merges(ids, merges)
    for word in map("".join, product("ab", repeat=10)):
        actual = np.frombuffer(encoder.encode_word(word.encode()), np.int32).tolist()
        assert actual == [token.id for token in reference.tokenize(word)]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ConfigurationError):
        byte_pairs.BytePairTokenizer.from_file(vocabulary_path("word_bpe_49k.json"))


def test_word_piece_counts_match_reference(spark, texts):
    vocabulary = word_pieces.read_vocabulary(vocabulary_path(WORD_PIECE_FILE))
    ids = {piece: token_id for token_id, piece in enumerate(["[UNK]", *vocabulary])}
    reference = Tokenizer(
        models.WordPiece(ids, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    reference.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    expected = [
        {
            "n_tokens": len(e),
            "n_words": len(set(e.word_ids)),
            "n_unknown": e.ids.count(0),
        }
        for e in reference.encode_batch([text or "" for text in texts])
    ]
    counts_df = word_pieces.count_tokens(documents(spark, texts), vocabulary)
    assert_no_shuffle(counts_df, python_steps=1)
    assert (
        counts_df.toArrow().sort_by("doc_id").select(list(expected[0])).to_pylist()
        == expected
    )


@pytest.mark.parametrize("seed", range(8))
def test_failure_link_automaton_matches_greedy_piece_counts(seed):
    rng = random.Random(seed)
    words = [
        "".join(letters)
        for size in range(1, 7)
        for letters in product("abc", repeat=size)
    ]
    pieces = [
        *rng.sample(words[:39], 14),
        *(f"##{word}" for word in rng.sample(words[:39], 14)),
    ]
    reference = models.WordPiece(
        {p: n for n, p in enumerate(["?", *pieces])}, unk_token="?"
    )
    automaton = word_pieces.PieceAutomaton(pieces)
    for word in words:
        known_tokens = [token for token in reference.tokenize(word) if token.id]
        assert automaton.count_pieces(word.encode()) == len(known_tokens)


def test_supports_plain_text_vocabulary_and_very_long_words(tmp_path):
    (tmp_path / "vocab.txt").write_text("a\n##a\n##aaa\n##aaaaab\n")
    automaton = word_pieces.PieceAutomaton(
        word_pieces.read_vocabulary(str(tmp_path / "vocab.txt"))
    )
    assert automaton.count_pieces(b"a" * 300_002) == 100_002


def test_word_cache_respects_size_limit():
    cache = WordCache(len, most_bytes=2000)
    assert [cache[b"x" * size] for size in range(200)] == list(range(200))
    assert len(cache) < 20
