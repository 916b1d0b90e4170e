"""Test PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, assert_no_shuffle, column, documents
from tillhouse.errors import InputError
from tillhouse.llm.annotated_examples import generate_synthetic_examples
from tillhouse.llm.boosting import BoostedTrees, find_min_cost_threshold
from tillhouse.llm.personal_data import (
    PiiDetector,
    find_personal_data,
    redact_personal_data,
)

FRAGMENTS = (
    *(
        "a.b",
        "x_y",
        "@",
        "@",
        "host",
        ".com",
        ".",
        "-",
        " ",
        " ",
        "+",
        "+1",
        "(",
        ")",
        "\n",
        "🛒",
    ),
    *(
        "1.2.3.4",
        "256",
        "0255",
        "7",
        "555-0100",
        "4111111111111111",
        "4111 1111 1111 1111",
    ),
)


def standard_forms(text: str) -> list[tuple[str, int, int]]:
    def reversed_digits(value: str) -> list[int]:
        return [int(char) for char in reversed(value) if char.isdigit()]

    def is_valid_card(value: str) -> bool:
        luhn_sum = sum(reversed_digits(value)[::2]) + sum(
            sum(divmod(2 * n, 10)) for n in reversed_digits(value)[1::2]
        )
        return 16 <= len(reversed_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(reversed_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark) -> PiiDetector:
    return PiiDetector.default(spark)


def test_rule_based_spans_match_reference_regex_search(spark, detector):
    rng = random.Random(0)
    fuzzed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(800)
    ]
    texts = [*EDGE_CASE_TEXTS, *fuzzed_texts, "🛒 a@b.co, " * 3000, "a@b.cd_e@f.gh"]
    docs = documents(spark, texts)
    result_df = find_personal_data(docs, detector)
    assert_no_shuffle(result_df)
    assert result_df.columns == [*docs.columns, "personal_data"]
    actual = [
        [
            (span["kind"], span["start"], span["end"])
            for span in spans
            if span["is_certain"]
        ]
        for spans in column(result_df, "personal_data")
    ]
    assert actual == [standard_forms(text or "") for text in texts]
    assert len({span[0] for spans in actual for span in spans}) == 4


def test_model_detects_most_pii_missed_by_rules(spark, detector):
    texts, annotations = zip(*generate_synthetic_examples(800, seed=1))
    detections = column(
        find_personal_data(documents(spark, texts), detector), "personal_data"
    )

    def select_spans(spans_by_doc, **filters) -> set:
        spans = (
            (doc_id, span)
            for doc_id, spans in enumerate(spans_by_doc)
            for span in spans
        )
        matching = (
            (doc_id, span) for doc_id, span in spans if filters.items() <= span.items()
        )
        return {
            (doc_id, span["kind"], span["start"], span["end"])
            for doc_id, span in matching
        }

    model_spans = select_spans(detections, is_certain=False)
    missed_by_rules = select_spans(annotations) - select_spans(
        detections, is_certain=True
    )
    assert len(missed_by_rules) > 300
    assert len(model_spans & missed_by_rules) > 0.9 * max(
        len(missed_by_rules), len(model_spans)
    )


def test_redacts_based_on_format_and_context(spark, detector):
    expected_redactions = {
        "🛒 jo@example.org, 10.0.0.7": "🛒 [EMAIL], [IP]",
        "write to jo [at] example [dot] org now": "write to [EMAIL] now",
        "so +1 (269) 555-0196 4111111111111111 then": "so [PHONE] [CARD] then",
        "paid with 3782 822463 10005.": "paid with [CARD].",
        "call 212-555-0142": "call [PHONE]",
    }
    unchanged = [
        *(
            "order 212-555-0142",
            "on 2019-01-05 at 13:08:11",
            "ISBN 9780306406157",
            "CC BY-NC 4.0.",
        ),
        *(*EDGE_CASE_TEXTS, "7 " * 50_000, "a" * 200_000 + "@", "1." * 3 + "x" * 9),
    ]
    docs = documents(spark, [*expected_redactions, *unchanged, "a@" + "b." * 50_000])
    redacted_df = redact_personal_data(docs, detector)
    assert redacted_df.columns == docs.columns
    assert column(redacted_df, "text") == [
        *expected_redactions.values(),
        *unchanged,
        "[EMAIL].",
    ]


def test_training_requires_positive_and_negative_examples(spark):
    with pytest.raises(InputError):
        PiiDetector.default(spark, examples=0)


def test_boosted_tree_probabilities_are_calibrated_and_match_sql(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 4, (9000, 2))
    true_probs = np.where((features[:, 0] > 1) != (features[:, 1] > 2), 0.9, 0.2)
    labels = rng.random(9000) < true_probs
    model = BoostedTrees.fit(features[:6000], labels[:6000], count=3, depth=2)
    assert np.abs(model.chances(features) - true_probs).max() > 0.1
    model = model.calibrated(features[6000:], labels[6000:])
    assert np.abs(model.chances(features) - true_probs).max() < 0.04
    assert (
        find_min_cost_threshold(true_probs, labels, 1)
        == 0.5
        > 0.2
        >= find_min_cost_threshold(true_probs, labels, 9)
    )

    df = spark.createDataFrame(
        pa.table([np.arange(50), *features[:50].T], ["doc_id", "a", "b"])
    )
    sql_probs = column(
        df.selectExpr("doc_id", f"{model.sql('ab')} AS chance"), "chance"
    )
    assert sql_probs == pytest.approx(model.chances(features[:50]))
