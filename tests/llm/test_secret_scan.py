"""Tests for secret detection and redaction. All credentials are fake."""

import math
import random
import re
from collections import Counter
from string import ascii_letters, digits

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, assert_no_shuffle, column, documents
from tillhouse.llm.secret_scan import (
    ALLOW_LIST,
    find_secrets,
    highest_entropy,
    redact_secrets,
)

FAKE_API_KEY = "q7Vx2LmZ9pRt4WbN8cYh3KdF6sJg"
FRAGMENTS = (
    *(
        "password",
        "PassWD",
        "api_key",
        "APIKEY",
        "token",
        "ſecret",
        "'",
        '"',
        " ",
        "=",
        ":",
        " = ",
    ),
    *(
        "AKIA",
        "ABCDEFGH",
        "0f3a9c1d",
        "deadbeef77",
        "x",
        "s3.t",
        "🛒",
        "\n",
        "token=ab",
    ),
)


def known_forms(text: str) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            m for m in re.finditer(assign_pattern, text, re.I | re.A) if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def find_high_entropy_secrets(spark, texts, **options) -> list[list[str]]:
    spans_per_doc = column(find_secrets(documents(spark, texts), **options), "secrets")
    return [
        [
            text[span["start"] : span["end"]]
            for span in spans
            if span["kind"] == "entropy"
        ]
        for text, spans in zip(texts, spans_per_doc)
    ]


def test_known_patterns_match_reference_regex_search(spark):
    rng = random.Random(0)
    fuzz_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(600)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        "🛒 token=abcdefg " * 20_000,
        "AKIA" + "X" * 100_000,
    ]
    result_df = find_secrets(documents(spark, texts))
    assert_no_shuffle(result_df)
    actual = [
        [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["kind"] != "entropy"
        ]
        for spans in column(result_df, "secrets")
    ]
    assert actual == [known_forms(text or "") for text in texts]
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_incremental_entropy_matches_per_window_recomputation(spark):
    def entropy(window: str) -> float:
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(0)
    alphabet = ascii_letters + digits
    texts = [
        "".join(rng.choices(alphabet[:n], k=rng.randint(12, 90))) for n in range(1, 63)
    ]
    entropy_df = documents(spark, texts).withColumn(
        "bits", highest_entropy(F.col("text"), alphabet, 12)
    )
    expected = [
        max(entropy(text[i : i + 12]) for i in range(len(text) - 11)) for text in texts
    ]
    assert column(entropy_df, "bits") == pytest.approx(expected, abs=1e-9)


def test_per_charset_entropy_thresholds_flag_secrets_but_not_benign_strings(spark):
    secrets = [
        FAKE_API_KEY,
        "A" * 80 + FAKE_API_KEY,
        "7F3A9C1D5E8B2046D1C3A5F7",
        "K7QZ2M9XW4PB8R3TN6VJ5HDY",
    ]
    benign = [
        "550e8400-e29b-41d4-a716-446655440000",
        "JudgeMyVowSphinxOfBlackQuartz",
        "docs/v2/quickly-jumping_brown-FOX",
        "31415926535897932384626433832795",
        f"sha384-{FAKE_API_KEY}",
        "x1" * 30,
        FAKE_API_KEY[:23],
    ]
    actual = find_high_entropy_secrets(
        spark, [f"🛒 see ({value})." for value in secrets + benign]
    )
    assert actual == [[secret] for secret in secrets] + [[]] * len(benign)


def test_allow_list_can_be_extended(spark):
    actual = find_high_entropy_secrets(
        spark,
        [f"pk_{FAKE_API_KEY}", f"sk_{FAKE_API_KEY}"],
        allow_list=[*ALLOW_LIST, "pk_.*"],
    )
    assert actual == [[], [f"sk_{FAKE_API_KEY}"]]


def test_overlapping_spans_are_redacted_once(spark):
    filler = "é🛒 " * 900
    texts = [
        None,
        "",
        "plain",
        f"{filler}token={'0f3a9c1d' * 4} {filler}{FAKE_API_KEY}!",
    ]
    docs_df = documents(spark, texts)
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert column(redacted_df, "text") == [
        *texts[:3],
        f"{filler}[ASSIGN] {filler}[ENTROPY]!",
    ]
