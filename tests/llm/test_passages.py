import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    split_on_ascii_whitespace,
    documents,
    generate_random_words,
)
from tests.support import FORCE_SHUFFLE_CONF, collect_sorted_rows, settings
from tillhouse.llm import near_passages
from tillhouse.llm.compact_windows import (
    PassageRule,
    Windows,
    compact_windows,
    fast_shingle_hashes,
    shingle_hashes,
)
from tillhouse.llm.passages import (
    _compare_batch,
    _list_windows,
    find_repeated_passages,
    remove_repeated_passages,
)
from tillhouse.operators.joins import join_alike


def word_ngrams(words: list[str], size: int) -> list[tuple]:
    return list(zip(*(words[offset:] for offset in range(size))))


def brute_force_exact_duplicate_words(
    texts: dict[int, str | None], size: int = 50
) -> set[tuple[int, int]]:
    """Return (doc id, word position) pairs for passages that also occur in a lower-id document."""
    first_seen, duplicates = {}, set()
    for doc_id in sorted(texts):
        for start, passage in enumerate(
            word_ngrams(split_on_ascii_whitespace(texts[doc_id]), size)
        ):
            if first_seen.setdefault(hash(passage), doc_id) < doc_id:
                duplicates |= {(doc_id, pos) for pos in range(start, start + size)}
    return duplicates


def brute_force_near_duplicate_words(
    texts: list[str], min_hits: int = 0
) -> set[tuple[int, int]]:
    """Return the (doc id, word position) pairs to remove as near duplicates.

    Compares all cross-document passage pairs that share at least ``min_hits`` MinHash values.
    """
    rule = PassageRule()
    min_hashes = {}
    duplicates = set()
    tokens = [shingle_hashes(text.encode(), 5) for text in texts]
    for doc_ids, hashes, windows in compact_windows(tokens, rule):
        for window, start in zip(*windows.passages()):
            min_hashes.setdefault((doc_ids[window], start), set()).add(hashes[window])
    shingles = [doc_tokens.tolist() for doc_tokens in tokens]
    shingle_sets = [
        list(map(set, word_ngrams(doc_shingles, rule.tokens)))
        for doc_shingles in shingles
    ]
    for source_id, doc_id in combinations(range(len(texts)), 2):
        if set(shingles[doc_id]).isdisjoint(shingles[source_id]):
            continue
        positions = set()
        for (start, doc_set), (source_start, source_set) in product(
            enumerate(shingle_sets[doc_id]), enumerate(shingle_sets[source_id])
        ):
            hits = len(min_hashes[doc_id, start] & min_hashes[source_id, source_start])
            overlap = len(doc_set & source_set)
            if (
                hits >= min_hits
                and overlap / (len(doc_set) + len(source_set) - overlap) >= 0.8
            ):
                shared = [
                    pos
                    for pos in range(start, start + 46)
                    if shingles[doc_id][pos] in source_set
                ]
                positions.update(range(shared[0], shared[-1] + 5))
        for run in word_ngrams(sorted(positions), 50):
            if run[-1] - run[0] == 49:
                duplicates |= {(doc_id, pos) for pos in run}
    return duplicates


def find_duplicate_word_positions(spark, texts: list[str]) -> set[tuple[int, int]]:
    with settings(spark, FORCE_SHUFFLE_CONF):
        spans = collect_sorted_rows(find_repeated_passages(documents(spark, texts)))
    return {
        (doc_id, pos) for doc_id, _, start, end in spans for pos in range(start, end)
    }


def test_each_passage_has_one_window_per_hash_and_window_count_is_bounded():
    rng, rule = random.Random(0), PassageRule()
    texts = [
        " ".join(generate_random_words(rng, 3000)),
        "",
        "a " * 3000,
        "too short",
        "a b c " * 17,
    ]
    tokens = [shingle_hashes(text.encode(), 5) for text in [*texts, texts[0][900:]]]
    min_hashes, window_count = {}, 0
    for doc_ids, hashes, windows in compact_windows(tokens, rule):
        windows = Windows.unpack(windows.pack())
        window_count += len(doc_ids)
        for window, start in zip(*windows.passages()):
            assert start <= windows.centre[window] < start + rule.tokens
            min_hashes.setdefault((doc_ids[window], start), []).append(hashes[window])

    signature_by_content = {}
    for doc_id, doc_tokens in enumerate(tokens):
        for start in range(len(doc_tokens) - rule.tokens + 1):
            signature = min_hashes.pop((doc_id, start))
            assert len(signature) == rule.hashes
            content = frozenset(doc_tokens[start : start + rule.tokens])
            assert signature_by_content.setdefault(content, signature) == signature
    assert not min_hashes
    assert window_count < 2.3 * rule.hashes * sum(map(len, tokens)) / rule.tokens


def test_fast_and_reference_shingle_hashes_map_one_to_one():
    words = [
        f"{'a' * length}{suffix}"
        for length in range(80)
        for suffix in ("a", "b", "\0", "é")
    ]
    texts = [
        (text or "").encode()
        for text in (" ".join(words), *EDGE_CASE_TEXTS, "\n\t".join(words))
    ]
    for size in (1, 5):
        pairs = set()
        for text, fast_hashes in zip(
            texts, fast_shingle_hashes(texts, size), strict=True
        ):
            pairs.update(zip(shingle_hashes(text, size), fast_hashes, strict=True))
        assert (
            len(pairs) == len(dict(pairs)) == len({fast_hash for _, fast_hash in pairs})
        )
    assert [len(tokens) for tokens in fast_shingle_hashes([b"", b" "], 5)] == [0, 0]


def test_removes_only_exact_and_near_duplicate_passages(spark):
    rng = random.Random(1)

    def make_text(word_count: int) -> str:
        return "".join(f"{word} " for word in generate_random_words(rng, word_count))

    passage = make_text(50)
    short = make_text(49)
    long = make_text(700)
    very_long = make_text(60_000)
    edited = long.split()
    edited[100], edited[300:301], edited[500:500] = "changed", [], ["added"]
    head = f"\n🛒 {make_text(20)}\n"
    tail = make_text(9)
    cases = [
        (1, f"{make_text(30)}{passage}{make_text(5)}{short}{make_text(5)}{long}", None),
        (2, f"{head}{passage}{tail}", f"{head}{tail}"),
        (3, f"{make_text(20)}{short}{make_text(20)}", None),
        (4, f"{head}{' '.join(edited)}", head),
        (5, make_text(60) * 3, None),
        (6, very_long, None),
        *[(7, very_long, "")] * 2,
        *((8, passage, None), (8, long, None), (None, passage, None)),
        *((20 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)),
        *((100 + i, f"w{i} {passage}", f"w{i} ") for i in range(300)),
    ]
    ids, texts, _ = zip(*cases)
    docs = documents(spark, texts, ids=ids)
    result = remove_repeated_passages(docs).toArrow()
    assert result.column_names == [*docs.columns, "passages", "removed_words"]

    expected_texts = [
        text if expected is None else expected for _, text, expected in cases
    ]
    removed_counts = [
        len(split_on_ascii_whitespace(a)) - len(split_on_ascii_whitespace(b))
        for a, b in zip(texts, expected_texts)
    ]
    actual = collect_sorted_rows(result, "doc_id", "text", "removed_words")
    assert sorted(actual, key=str) == sorted(
        zip(ids, expected_texts, removed_counts), key=str
    )
    passages = dict(zip(result["doc_id"].to_pylist(), result["passages"].to_pylist()))
    assert (
        passages[2] == [{"start": 21, "end": 71, "source_id": 1}] and passages[3] == []
    )


def test_finds_exact_duplicates_despite_earlier_partial_matches(spark):
    rng, texts = random.Random(2), []
    for _ in range(12):
        words = generate_random_words(rng, 130)
        # The first documents cover every shingle, but none contains a full passage.
        excerpts = [(start, 35) for start in range(0, 101, 25)]
        excerpts += [(rng.randrange(70), rng.randint(40, 70)) for _ in range(8)]
        for start, size in excerpts:
            padding = generate_random_words(rng, 80)
            texts.append(
                " ".join([*padding[:40], *words[start : start + size], *padding[40:]])
            )

    with settings(spark, FORCE_SHUFFLE_CONF):
        spans = collect_sorted_rows(find_repeated_passages(documents(spark, texts)))
    covered = {
        (doc_id, pos) for doc_id, _, start, end in spans for pos in range(start, end)
    }
    assert (
        covered == brute_force_exact_duplicate_words(dict(enumerate(texts)))
        and len(spans) > 10
    )
    for doc_id, source_id, start, end in spans:
        assert (
            source_id < doc_id
            and " ".join(texts[doc_id].split()[start:end]) in texts[source_id]
        )


def test_finds_near_duplicates_regardless_of_partial_match_count(spark):
    # The passages, excerpts and edits are synthetic.
    rng, texts = random.Random(3), []
    for excerpt_repeats in (1, 1, 1, 1, 100):
        words = generate_random_words(rng, 80)
        for start in (0, 12, 23, 34, 45) * excerpt_repeats:
            texts.append(
                " ".join([*generate_random_words(rng, 15), *words[start : start + 35]])
            )
        texts += [" ".join(words), " ".join([*words[:40], "changed", *words[41:]])]

    expected = brute_force_near_duplicate_words(texts)
    assert (
        find_duplicate_word_positions(spark, texts) == expected
        and len(expected) == 5 * 80
    )


def test_passage_variant_matches_are_within_brute_force_bounds(spark):
    # The passages and their corrupted variants are synthetic.
    rng, texts = random.Random(4), []
    for i in range(6):
        words = generate_random_words(rng, 120)
        if i % 2:
            words[50:68] = words[50:53] * 6
        for _ in range(14):
            variant = words[rng.randrange(30) : rng.randint(70, 120)]
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(variant))
                variant[pos : pos + rng.randrange(3)] = generate_random_words(
                    rng, rng.randrange(2)
                )
            texts.append(
                " ".join(
                    [
                        *generate_random_words(rng, 8),
                        *variant,
                        *generate_random_words(rng, 8),
                    ]
                )
            )

    lower_bound = brute_force_near_duplicate_words(texts, PassageRule().least_hits)
    assert (
        lower_bound
        <= find_duplicate_word_positions(spark, texts)
        <= brute_force_near_duplicate_words(texts)
    )
    assert lower_bound > brute_force_exact_duplicate_words(dict(enumerate(texts)))


def test_partially_removed_near_duplicates_avoid_all_pairs_join(spark, monkeypatch):
    # The text and its corrupted copies are synthetic. Their 49-word prefix is one word too short
    # to be removed, unless a copy shares an edit with the previous copy.
    words = generate_random_words(random.Random(5), 150)
    texts = []
    join_row_counts = []
    for i in range(200):
        variant = [*words[:49], f"own{i}", f"shared{i // 2}", *words[51:]]
        if i % 2 == 0:
            variant[9] = f"early{i}"
        texts.append(" ".join(variant))

    def join_spy(left, right, keys, *args, **kwargs):
        joined_df = join_alike(left, right, keys, *args, **kwargs)
        if "size" in keys:
            join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr("tillhouse.llm.passages.join_alike", join_spy)
    expected = {
        (doc_id, pos)
        for doc_id in range(1, 200)
        for pos in range(10 if doc_id % 2 else 51, 150)
    }
    assert {
        (doc_id, pos) for doc_id, pos in expected if doc_id < 4
    } == brute_force_near_duplicate_words(texts[:4])
    assert find_duplicate_word_positions(spark, texts) == expected
    assert 0 < sum(join_row_counts) <= len(texts)


def test_hashes_short_words_without_per_word_calls(monkeypatch):
    rng = random.Random(6)
    rule = PassageRule()
    calls = []
    texts = [" ".join(generate_random_words(rng, 500)) for _ in range(4)]
    expected = [set() for _ in texts]
    tokens = [shingle_hashes(text.encode(), 5) for text in texts]
    for doc_ids, hashes, windows in compact_windows(tokens, rule):
        for doc_id, *entry in zip(doc_ids, hashes, windows.pack()):
            expected[doc_id].add(tuple(entry))

    def hash_spy(word: bytes) -> int:
        calls.append(word)
        return xxh3_64_intdigest(word)

    monkeypatch.setattr("tillhouse.llm.compact_windows.xxh3_64_intdigest", hash_spy)
    actual = _list_windows(pa.record_batch({"text": texts}), rule)
    assert [set(map(tuple, entries)) for entries in actual] == expected
    assert len(calls) <= rule.hashes


def test_indexes_source_once_for_all_candidate_pairs(monkeypatch):
    # The text and its corrupted variants are synthetic. It starts with a repeated phrase, so its
    # first passage contains duplicate shingles.
    rng = random.Random(7)
    rule = PassageRule()
    index_calls = []
    words = [*generate_random_words(rng, 3) * 17, *generate_random_words(rng, 90)]
    source_text = " ".join(words)
    variants = [" ".join(words[:51])]
    for _ in range(30):
        variant = words[rng.randrange(40) :]
        for _ in range(rng.randrange(6)):
            edit_pos = rng.randrange(len(variant))
            variant[edit_pos : edit_pos + rng.randrange(3)] = generate_random_words(
                rng, rng.randrange(3)
            )
        variants.append(" ".join(variant))
    tokens = fast_shingle_hashes([variant.encode() for variant in variants], 5)
    candidate_pairs = [
        {
            "doc": doc_id,
            "first": 0,
            "tokens": doc_tokens.tobytes(),
            "is_cut": bytes(len(doc_tokens) + 4),
        }
        | {"source": -1, "text": source_text}
        for doc_id, doc_tokens in enumerate(tokens)
    ]

    def openings_spy(
        tokens, rule, original_openings=near_passages._openings
    ) -> np.ndarray:
        index_calls.append(len(tokens))
        return original_openings(tokens, rule)

    monkeypatch.setattr(near_passages, "_openings", openings_spy)
    spans = _compare_batch(pa.RecordBatch.from_pylist(candidate_pairs), rule)
    covered = {
        (doc_id, pos)
        for doc_id, _, [start], [end] in spans
        for pos in range(start, end)
    }
    assert covered and covered == {
        (doc_id, pos)
        for doc_id, variant in enumerate(variants)
        for _, pos in brute_force_near_duplicate_words([source_text, variant])
    }
    assert len(index_calls) <= len(variants) + 1


def test_rejects_invalid_passage_rules():
    for options in ({"words": 4}, {"words": 2000}, {"hashes": 17}, {"least_hits": 6}):
        with pytest.raises(ValueError):
            PassageRule(**options)
