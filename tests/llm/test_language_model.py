"""Tests for the language model, using reference formulas, token counts and held-out texts."""

from __future__ import annotations

import random
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from siltworks.llm import language_model, log_bilinear
from siltworks.llm.language_model import score_texts, train_language_model
from siltworks.llm.log_bilinear import LogBilinear, ModelShape, contrastive_gradient
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lowercase_ascii,
    generate_text,
    words_of,
)
from tests.support import create_df, values

MODEL_SHAPE = ModelShape(tokens=7, dimensions=3)


@pytest.fixture
def parameters() -> np.ndarray:
    return np.random.default_rng(1).normal(0, 0.7, MODEL_SHAPE.initial().shape)


def compute_next_token_scores(
    parameters: np.ndarray, first_token: int, second_token: int
) -> list[np.ndarray]:
    """Return scores for the seven tokens and for their classes of up to three tokens each."""
    inputs, positions, outputs = MODEL_SHAPE.split(parameters)
    *context_vector, _ = (
        inputs[first_token] @ positions[0] + inputs[second_token] @ positions[1]
    )
    return np.split(outputs @ [*context_vector, 1], [7])


def test_contrastive_gradient_matches_finite_differences(parameters):
    batch = np.array([[0, 1, 1, 3], [2, 2, 0, 6], [6, 5, 5, 0]])
    noise = np.array([[1, 5, 5], [2, 0, 6]])

    def compute_loss(weights: np.ndarray) -> float:
        total = 0.0
        for index, (first_token, second_token, target) in enumerate(batch.T):
            for size, scores in zip(
                (1, 3),
                compute_next_token_scores(weights, first_token, second_token),
                strict=True,
            ):
                logits = scores - np.log(3)
                total += np.logaddexp(0, -logits[target // size])
                total += np.logaddexp(0, logits[noise[index // 2] // size]).sum()
        return total

    deltas = 1e-5 * np.eye(parameters.size).reshape(-1, *parameters.shape)
    numerical_gradient = [
        (compute_loss(parameters + delta) - compute_loss(parameters - delta)) / 2e-5
        for delta in deltas
    ]
    rows, gradient = contrastive_gradient(MODEL_SHAPE, parameters, batch, noise)
    dense_gradient = np.zeros_like(parameters)
    dense_gradient[rows] = gradient
    assert dense_gradient.ravel() == pytest.approx(numerical_gradient, abs=1e-5)


def test_probabilities_match_class_factored_softmax(parameters, monkeypatch):
    monkeypatch.setattr(log_bilinear, "SORTED_TOKENS", 5)
    monkeypatch.setattr(log_bilinear, "PRODUCT_TOKENS", 2)
    frequencies = np.arange(1, 8)
    classes = np.arange(7) // 3
    targets = [4, 0, 6, 2, 1, 5, 3]
    network = LogBilinear(parameters.astype(np.float32), frequencies)
    for first_token, second_token in np.ndindex(7, 7):
        exp_token_scores, exp_class_scores = map(
            np.exp, compute_next_token_scores(parameters, first_token, second_token)
        )
        token_weights = exp_token_scores * frequencies
        class_weights = exp_class_scores * np.bincount(classes, frequencies)
        expected = (
            token_weights
            * (
                class_weights
                / class_weights.sum()
                / np.bincount(classes, token_weights)
            )[classes]
        )
        actual = np.exp(
            network.log_probabilities(
                np.array([[first_token] * 7, [second_token] * 7, targets])
            )
        )
        assert (*actual, actual.sum()) == pytest.approx(
            (*expected[targets], 1), rel=1e-4
        )


def tokenise(text: str | None) -> list[str | None]:
    return [*words_of(lowercase_ascii(text)), None]


def map_tokens_to_rows(model, tokens) -> dict[str | None, int]:
    words = [token for token in tokens if token is not None]
    encoded = pa.array(words, pa.binary())
    rows = model.lexicon.rows(encoded, model.lexicon.ranks(encoded))
    return {None: 0} | dict(zip(words, rows.tolist(), strict=True))


def reference_network_score(
    model, counts: Counter, text: str | None, head: int
) -> float:
    token_to_row = map_tokens_to_rows(model, [*counts, *tokenise(text)])
    row_weights = Counter()
    for token, count in counts.items():
        row_weights[token_to_row[token]] += count + 1
    context, total = [0, 0], 0.0
    for token in tokenise(text):
        context.append(row := token_to_row[token])
        total += float(
            model.network.log_probabilities(np.array([context[-3:]]).T)[0]
        ) / np.log(10)
        total += log10((counts[token] + 1) / (row_weights[row] + (row > head)))
    return total


@pytest.mark.parametrize("broadcast_words", [1, 1_000])
def test_scores_match_reference_regardless_of_broadcast_size(
    spark, monkeypatch, broadcast_words
):
    monkeypatch.setattr(language_model, "SLICE_BYTES", 500)
    monkeypatch.setattr(language_model, "PENDING_WORDS", 50)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 30, "aB") for seed in range(40))]
    docs = documents(spark, texts)
    model = train_language_model(docs.where("doc_id % 3 > 0"), 5, 3, 4, broadcast_words)
    counts = Counter(
        token for n, text in enumerate(texts) if n % 3 for token in tokenise(text)
    )
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    for row, text in zip(values(score_texts(docs, model)), texts, strict=True):
        tokens = tokenise(text)
        unigram_score = sum(
            log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        assert row[1:4] == (
            len(tokens),
            sum(token in counts for token in tokens),
            pytest.approx(unigram_score),
        )
        assert row[4] == pytest.approx(
            reference_network_score(model, counts, text, head=5), rel=1e-5
        )


def test_held_out_texts_score_above_baseline_and_shuffled_texts(spark):
    rng = random.Random(1)

    def generate_random_walk() -> list[str]:
        steps = np.cumsum(rng.choices([1, 2], k=100)) + rng.randrange(40)
        return [f"w{step % 40}" for step in steps]

    model = train_language_model(
        documents(spark, [" ".join(generate_random_walk()) for _ in range(2_000)])
    )
    held_out = [generate_random_walk() for _ in range(10)]
    texts = [
        " ".join(words)
        for words in (*held_out, *(rng.sample(w, 100) for w in held_out))
    ]
    rows = values(
        score_texts(documents(spark, texts), model), "doc_id", "score", "base_score"
    )
    for (_, score, baseline), (_, shuffled_score, shuffled_baseline) in zip(
        rows[:10], rows[10:], strict=True
    ):
        assert shuffled_score < baseline == pytest.approx(shuffled_baseline)
        assert score > baseline / 2


def test_words_with_shared_embeddings_are_learned_as_context_and_targets(spark):
    rng = random.Random(1)

    def make_text(suffixes: list[str]) -> str:
        return " ".join(f"{rng.randrange(9_000)}{suffix}" for suffix in suffixes * 30)

    docs = documents(spark, [make_text(["ing", "ous", "est"]) for _ in range(1_500)])
    model = train_language_model(docs, own_rows=5, shared_rows=64)
    held_out_df = documents(
        spark, [make_text(["ing", "ous", "est"]), make_text(["est", "ous", "ing"])]
    )
    gains = values(
        score_texts(held_out_df, model), "doc_id", "(score - base_score) / n_tokens"
    )
    assert gains[0][1] > 0.75 * log10(3) and gains[1][1] < 0


def test_handles_duplicate_rows_null_ids_long_texts_and_column_collisions(spark):
    rows = [(1, "a rare b", 0)] * 2 + [
        (1, "b", 0),
        (None, "a rare b", 0),
        (2, "a " * 300_000, 0),
    ]
    docs = create_df(spark, "doc_id bigint, text string, score int", rows)
    scored_df = score_texts(
        docs, train_language_model(docs, 1, 1, 2, broadcast_words=1)
    )
    null_id_row, short_row, original_row, duplicate_row, long_row = values(scored_df)
    assert (
        null_id_row[1:] == pytest.approx(original_row[1:])
        and original_row == duplicate_row
    )
    assert [null_id_row[:3], short_row[:3], long_row[:3]] == [
        (None, 4, 4),
        (1, 2, 2),
        (2, 300_001, 300_001),
    ]


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    docs = documents(spark, ["a b"])
    [row] = values(score_texts(docs, train_language_model(docs.limit(0))))
    assert row[:4] == (0, 3, 0, 0) and row[4] < 0
