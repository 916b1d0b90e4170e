"""Tests for the toxicity classifier. All insults are made-up words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_no_shuffle,
    column,
    documents,
    generate_random_words,
    with_conflicting_columns,
)
from tillhouse.llm.recurrent import ForwardPass, initial_weights
from tillhouse.llm.toxicity import (
    TrainingConfig,
    ToxicityModel,
    drop_toxic,
    score_texts,
    train,
)

VOCABULARY = generate_random_words(random.Random(0), 80)
FAST_SETTINGS = TrainingConfig(steps=80)


def generate_text(rng: random.Random, num_words: int, *injected_phrases: str) -> str:
    words = rng.choices(VOCABULARY, k=num_words)
    for phrase in injected_phrases:
        words.insert(rng.randrange(num_words), phrase)
    return " ".join(words)


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(list(zip(*rows)), schema=LABEL_SCHEMA))
    )


@pytest.fixture(scope="module")
def examples() -> list[str]:
    """Return training texts; every fourth one contains insults with a common stem."""
    rng = random.Random(1)
    insults = [f"Grolxy{suffix}!" for suffix in generate_random_words(rng, 60)]
    return [
        generate_text(rng, 70, *rng.sample(insults, 0 if n % 4 else 2))
        for n in range(240)
    ]


@pytest.fixture(scope="module")
def model(spark, examples) -> ToxicityModel:
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(240)]
    edge_cases = [(None, 1), (1, None), (0, 1), (2, 1), (999, 1), (240, 1), (241, 0)]
    docs_df = documents(
        spark,
        [*examples, "long " * (FAST_SETTINGS.sample_bytes // 4), *EDGE_CASE_TEXTS],
    )
    return train(docs_df, make_labels_df(spark, label_rows + edge_cases), FAST_SETTINGS)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: weight.astype(float)
        for name, weight in initial_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    logit_grads = rng.normal(size=4)
    sequence_mask = np.arange(5)[:, None] < [1, 3, 5, 5]
    weight_grads, input_grads = ForwardPass(weights, inputs, sequence_mask).gradients(
        logit_grads
    )

    for values, gradient in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(
                    ForwardPass(weights, inputs, sequence_mask).logits @ logit_grads
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_detects_unseen_insult_variant_anywhere_in_long_text(spark, model):
    clean = generate_text(random.Random(2), 400_000)
    middle = clean.index(" ", len(clean) // 2)
    toxic = [
        f"{clean[:offset]} Grolxyzz. {clean[offset:]}"
        for offset in (0, middle, len(clean))
    ]
    docs_df = documents(spark, [*toxic, clean, *EDGE_CASE_TEXTS])
    scores = column(score_texts(docs_df, model), "toxicity")
    assert all(0.5 < score <= 1 for score in scores[:3])
    assert all(0 <= score < 0.5 for score in scores[3:])

    filtered_df = drop_toxic(docs_df, model)
    assert_no_shuffle(filtered_df, python_steps=1)
    assert filtered_df.columns == docs_df.columns and column(filtered_df, "text") == [
        clean,
        *EDGE_CASE_TEXTS,
    ]


def test_model_is_sensitive_to_word_order():
    rng = random.Random(3)
    texts = [
        generate_text(rng, 10, ("you zonk", "zonk you")[i % 2]) for i in range(500)
    ]
    labels = np.arange(500) % 2 == 0
    model = ToxicityModel(
        pa.array(texts[:400]), labels[:400], TrainingConfig(steps=300, window=12)
    )
    assert (
        np.mean((model.score(pa.array(texts[400:])).to_numpy() > 0.5) == labels[400:])
        > 0.9
    )


def test_word_seen_in_clean_texts_is_flagged_only_when_repeated():
    rng = random.Random(4)

    def generate_texts(
        num_texts: int, num_words: int, *injected_phrases: str
    ) -> list[str]:
        return [
            generate_text(rng, num_words, *injected_phrases) for _ in range(num_texts)
        ]

    toxic = generate_texts(60, 300, *["zonk"] * 6) + generate_texts(
        60, 300, *["grolxy"] * 6
    )
    clean = generate_texts(30, 300, "zonk") + generate_texts(270, 300)
    model = ToxicityModel(pa.array(toxic + clean), np.arange(420) < len(toxic))

    def flagged_fraction(texts: list[str]) -> float:
        return np.mean(model.score(pa.array(texts)).to_numpy() >= 0.5)

    assert flagged_fraction(generate_texts(50, 900, "zonk")) < 0.1
    assert flagged_fraction(generate_texts(50, 900, *["zonk"] * 18)) == 1
    toxic_passage = generate_text(rng, 20, *["grolxy"] * 3)
    assert (
        flagged_fraction(
            [f"{text} {toxic_passage}" for text in generate_texts(5, 20_000)]
        )
        == 1
    )


def test_training_on_bounded_sample_is_independent_of_partitioning(spark, examples):
    docs_df = documents(spark, examples)
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(240)]
    )
    config = TrainingConfig(steps=5, sample_rows=30, sample_bytes=10_000)
    first_model, second_model = (
        train(df, labels_df, config) for df in (docs_df, docs_df.repartition(5))
    )
    assert first_model.score(pa.array(examples)) == second_model.score(
        pa.array(examples)
    )


def test_drops_no_rows_when_trained_without_toxic_examples(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    assert (
        drop_toxic(
            docs_df, train(docs_df, make_labels_df(spark, [(0, 0), (3, 0)]))
        ).count()
        == docs_df.count()
    )
