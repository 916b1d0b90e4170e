"""Toxicity scoring with a recurrent network over word and character n-gram embeddings.

Each word's embedding is concatenated with the sum of its character n-gram embeddings, so unseen
variants of a known insult are still detected. The network processes overlapping windows of words.
Labels are per text, so training backpropagates through each text's highest-scoring window.

A text is classified as toxic if many of its windows score high, or if one scores higher than nearly
all clean texts do. An ambiguous word in a long text is therefore tolerated, while a single highly
toxic passage is flagged. The model is fitted on a bounded sample, and inference runs in the scan.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import concat_ranges, sigmoid
from tillhouse.llm.recurrent import Adam, ForwardPass, initial_weights
from tillhouse.llm.word_inputs import (
    SubwordBags,
    Embedding,
    Subwords,
    TokenizedTexts,
    score_subwords,
)
from tillhouse.llm.workers import map_texts, prepare_workers
from tillhouse.operators.frames import union_all
from tillhouse.operators.ranking import first_per_group

THRESHOLD = 0.5

_PADDING = -1
_WINDOW_BATCH_SIZE = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits, network dimensions and training hyperparameters.

    The sample holds at most ``sample_rows`` full texts and ``sample_bytes`` bytes per label. Texts
    larger than a tenth of the byte limit are excluded so that they do not dominate the sample.

    The vocabulary holds up to ``known`` words and as many n-grams, selected by their association
    with the label, plus the ``common`` most frequent words for context. During training, a fraction
    ``swapped`` of the words is randomly replaced so that the model does not rely on any one word.

    The top ``pooled`` fraction of a text's window logits is mean-pooled. A single window flags a
    text only above a threshold: ``headroom`` times the logit exceeded by a fraction
    ``false_alarms`` of the clean examples. The margin is needed because training lowers the logits
    of those same examples, so unseen texts score higher.
    """

    sample_rows: int = 2000
    sample_bytes: int = 6 * 2**20
    known: int = 2000
    least_evidence: float = 10.0
    common: int = 100
    embedding_size: int = 8
    state_size: int = 8
    window: int = 32
    stride: int = 24
    steps: int = 200
    batch_texts: int = 32
    rate: float = 0.02
    embedding_rate: float = 1.0
    shrinkage: float = 0.002
    swapped: float = 0.05
    pooled: float = 0.2
    false_alarms: float = 0.005
    headroom: float = 1.25
    seed: int = 0


@dataclass(frozen=True)
class _WindowRanking:
    """Window ``logits`` in ascending order per text, and each text's top window as a column."""

    logits: np.ndarray
    counts: np.ndarray
    worst_windows: np.ndarray

    @property
    def worst_logits(self) -> np.ndarray:
        return self.logits[np.cumsum(self.counts) - 1]

    def mean_of_worst(self, fraction: float) -> np.ndarray:
        """Return each text's mean logit over the top ``fraction`` of its windows (at least one)."""
        top_k = np.ceil(self.counts * fraction).astype(np.int64).clip(1, self.counts)
        logits = self.logits[concat_ranges(np.cumsum(self.counts) - top_k, top_k)]
        return (
            np.add.reduceat(logits.astype(np.float64), np.cumsum(top_k) - top_k) / top_k
        )


class ToxicityModel:
    """Word and n-gram embeddings, network weights, and the single-window threshold (``bar``)."""

    def __init__(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        settings: TrainingConfig = TrainingConfig(),
    ):
        """Fit the model to texts and boolean toxicity labels, weighting both classes equally."""
        self.settings = settings
        self.toxic_share = (labels.sum() + 0.5) / (len(labels) + 1.5)
        rng = np.random.default_rng(settings.seed)
        self.weights = initial_weights(
            2 * settings.embedding_size, settings.state_size, rng
        )
        self.embeddings: list[Embedding] = []
        self.bar = 0.0
        if labels.any() and not labels.all():
            self._train(TokenizedTexts(texts), labels, rng)

    def score(self, texts: pa.Array) -> pa.Array:
        if not self.embeddings:
            return pa.array(np.full(len(texts), self.toxic_share))
        tokens = TokenizedTexts(texts)
        ranking = self._rank_windows(tokens, self._bags(tokens), np.arange(len(texts)))
        pooled_logits = ranking.mean_of_worst(self.settings.pooled)
        return pa.array(
            sigmoid(np.maximum(pooled_logits, ranking.worst_logits - self.bar))
        )

    def _bags(self, tokens: TokenizedTexts) -> list[SubwordBags]:
        return [
            emb.bags(tokens, subwords)
            for emb, subwords in zip(self.embeddings, tokens.parts())
        ]

    def _rank_windows(
        self, tokens: TokenizedTexts, bags: list[SubwordBags], text_ids: np.ndarray
    ) -> _WindowRanking:
        """Score all windows of the selected texts and sort them by logit within each text."""
        size = self.settings.window
        stride = self.settings.stride
        counts = 1 - np.minimum(size - tokens.counts[text_ids], 0) // stride
        window_text_ids = np.repeat(text_ids, counts)
        positions = (
            concat_ranges(np.zeros_like(counts), counts) * stride
            + np.arange(size)[:, None]
        )
        token_ids = tokens.numbers.take(
            tokens.firsts[window_text_ids] + positions, mode="clip"
        )
        windows = np.where(
            positions < tokens.counts[window_text_ids], token_ids, _PADDING
        )

        inputs = self._inputs(bags, windows)
        batches = np.array_split(
            windows, math.ceil(len(window_text_ids) / _WINDOW_BATCH_SIZE), axis=1
        )
        logits = np.concatenate([self._run(inputs, batch).logits for batch in batches])
        order = np.lexsort((logits, np.repeat(np.arange(len(text_ids)), counts)))
        return _WindowRanking(
            logits[order], counts, windows[:, order[np.cumsum(counts) - 1]]
        )

    def _inputs(self, bags: list[SubwordBags], windows: np.ndarray) -> np.ndarray:
        """Build the windows' input vectors, indexed by token id. The last row is for padding."""
        is_used = np.zeros(len(bags[0].counts) + 1, bool)
        is_used[windows] = True
        used_ids = np.flatnonzero(is_used[:-1])
        inputs = np.zeros((len(is_used), 2 * self.settings.embedding_size), np.float32)
        inputs[used_ids] = np.hstack(
            [emb.of(bag, used_ids) for emb, bag in zip(self.embeddings, bags)]
        )
        return inputs

    def _run(self, inputs: np.ndarray, windows: np.ndarray) -> ForwardPass:
        return ForwardPass(self.weights, inputs[windows].mT, windows != _PADDING)

    def _train(
        self, tokens: TokenizedTexts, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        settings = self.settings
        zero_input = np.zeros((1, 2 * settings.embedding_size), np.float32)
        _, logit_grad = self._run(zero_input, np.zeros((1, 1), int)).gradients(
            np.ones(1)
        )
        for subwords, num_frequent, grad in zip(
            tokens.parts(), (settings.common, 0), logit_grad.reshape(2, -1)
        ):
            self.embeddings.append(
                self._first_embedding(tokens, subwords, labels, num_frequent, grad)
            )

        bags = self._bags(tokens)
        optimizer = Adam(self.weights)
        ids_by_label = np.flatnonzero(labels), np.flatnonzero(~labels)
        for lr_scale in np.linspace(1, 0.1, settings.steps):
            text_ids = np.hstack(
                [rng.choice(ids, settings.batch_texts // 2) for ids in ids_by_label]
            )
            windows = self._rank_windows(tokens, bags, text_ids).worst_windows
            is_token = windows != _PADDING
            is_replaced = is_token & (rng.random(windows.shape) < settings.swapped)
            windows[is_replaced] = rng.choice(tokens.numbers, is_replaced.sum())

            forward = self._run(self._inputs(bags, windows), windows)
            weight_grads, input_grads = forward.gradients(
                (sigmoid(forward.logits) - labels[text_ids]) / len(text_ids)
            )
            optimizer.step(weight_grads, lr_scale * settings.rate)
            rates = lr_scale * settings.embedding_rate, lr_scale * settings.shrinkage
            embedding_grads = np.hsplit(input_grads.mT[is_token], 2)
            for embedding, bag, grad in zip(self.embeddings, bags, embedding_grads):
                embedding.learn(bag, windows[is_token], grad, *rates)

        clean_max_logits = self._rank_windows(
            tokens, bags, np.flatnonzero(~labels)
        ).worst_logits
        cutoff = np.quantile(
            clean_max_logits, 1 - settings.false_alarms, method="weibull"
        )
        self.bar = settings.headroom * max(float(cutoff), 0.0)

    def _first_embedding(
        self,
        tokens: TokenizedTexts,
        subwords: Subwords,
        labels: np.ndarray,
        num_frequent: int,
        logit_grad: np.ndarray,
    ) -> Embedding:
        """Select the vocabulary and initialize vectors along ``logit_grad``, scaled by evidence."""
        values, frequencies, evidence = score_subwords(tokens, subwords, labels)
        informative = np.argsort(-np.abs(evidence), kind="stable")[
            : self.settings.known
        ]
        informative = informative[
            np.abs(evidence[informative]) >= self.settings.least_evidence
        ]
        vocab_ids = np.union1d(
            informative, np.argsort(-frequencies, kind="stable")[:num_frequent]
        )
        norms = (
            np.sqrt(np.maximum(evidence[vocab_ids], 0) / evidence.max(initial=1)) / 2
        )
        return Embedding(
            values.take(vocab_ids),
            np.outer(norms, logit_grad / np.linalg.norm(logit_grad)),
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    settings: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model to the documents labelled 1 or 0. Training is deterministic.

    Null ids, null labels and ids with conflicting labels are ignored. Identical texts are
    deduplicated. If either class is missing, the model returns a constant score, which is below the
    threshold unless all examples are toxic.
    """
    ids = F.col(id_column).alias("id")
    texts = docs.select(ids, F.coalesce(text_column, F.lit("")).alias("text"))
    mean_labels = labels.groupBy(ids).agg(
        F.avg(F.col(label_column).cast("int")).alias("verdict")
    )
    labelled = (
        mean_labels.filter("verdict IN (0, 1)")
        .selectExpr("id", "verdict = 1 AS is_toxic")
        .join(texts.select("id").distinct(), "id")
    )
    randomized = labelled.withColumn("place", F.xxhash64(F.lit(settings.seed), "id"))
    sampled_ids = union_all(
        randomized.filter(F.col("is_toxic") == value)
        .orderBy("place")
        .limit(settings.sample_rows)
        for value in (True, False)
    )
    cumulative_window = Window.partitionBy("is_toxic").orderBy("place", "text")
    # Broadcast the sampled ids (at most 2 * ``sample_rows``) to avoid shuffling unsampled texts.
    sample = (
        texts.join(F.broadcast(sampled_ids), "id")
        .filter(F.octet_length("text") <= settings.sample_bytes // 10)
        .groupBy("is_toxic", "text")
        .agg(F.min("place").alias("place"))
        .transform(
            first_per_group, ["is_toxic"], ["place", "text"], settings.sample_rows
        )
        .withColumn("bytes", F.sum(F.octet_length("text")).over(cumulative_window))
        .filter(F.col("bytes") <= settings.sample_bytes)
    )

    # Fit on an executor so that the bounded sample is never collected to the driver.
    def fit(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by(
            [(name, "ascending") for name in ("is_toxic", "place", "text")]
        )
        texts = examples["text"].combine_chunks()
        is_toxic = examples["is_toxic"].to_numpy()
        return pa.table(
            {"model": [pickle.dumps(ToxicityModel(texts, is_toxic, settings))]}
        )

    prepare_workers(docs.sparkSession)
    if model_rows := sample.groupBy().applyInArrow(fit, "model binary").collect():
        return pickle.loads(model_rows[0].model)
    return ToxicityModel(pa.array([], pa.string()), np.zeros(0, bool), settings)


def score_texts(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 for each full text, without a shuffle.

    The score depends only on the text; null or blank text is scored as a single unknown word. All
    rows are preserved, including duplicates, and an existing ``toxicity`` column is overwritten.
    """
    return docs.withColumn(
        "toxicity", map_texts(docs.sparkSession, model.score, "double", text_column)
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, unchanged."""
    return docs.filter(
        map_texts(docs.sparkSession, model.score, "double", text_column) < threshold
    )
