"""Tests for the language identifier and quality classifier on held-out and edge-case texts."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from math import copysign, exp, sqrt

import numpy as np
import pyarrow as pa
import pytest

from siltworks.llm import language, quality
from siltworks.llm.language import identify_languages, train_language_identifier
from siltworks.llm.quality import score_quality, train_quality_classifier
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import create_df, values

LABELLED_DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int"
ALPHABETS = {"aa": "abcdefgh", "bb": "cdefghij", "cc": "абвгдеж"}


def generate_multilingual_documents(seeds: range, words: int) -> list[tuple]:
    langs = list(ALPHABETS)
    return [
        (n, generate_text(n, words, ALPHABETS[langs[n % 3]]), langs[n % 3])
        for n in seeds
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        *generate_multilingual_documents(range(60), 40),
        (None, None, "dd"),
        (61, "unlabelled", None),
    ]
    return train_language_identifier(
        create_df(spark, LABELLED_DOCUMENTS_SCHEMA, rows).repartition(3)
    )


def test_identifies_language_of_held_out_texts_case_insensitively(spark, identifier):
    rows = [
        (n, text.upper(), lang)
        for n, text, lang in generate_multilingual_documents(range(100, 190), 8)
    ]
    predictions_df = identify_languages(
        create_df(spark, LABELLED_DOCUMENTS_SCHEMA, rows), identifier
    )
    assert identifier.languages == list(ALPHABETS)
    assert values(
        predictions_df, "bool_and(lang = lang_pred AND lang_score > 0.9)"
    ) == [(True,)]


def test_posteriors_match_naive_bayes_without_hashing(spark):
    def extract_ngrams(text: str) -> list[str]:
        padded = f" {text} "
        return [
            padded[end - n : end] for end in range(2, len(padded) + 1) for n in (1, 2)
        ]

    training_texts = {"aa": ["abab a", "ba"], "bb": ["bcb c"]}
    rows = [(0, text, lang) for lang, texts in training_texts.items() for text in texts]
    model = train_language_identifier(
        create_df(spark, LABELLED_DOCUMENTS_SCHEMA, rows), 2, 16, smoothing=0.5
    )
    class_scores = []
    for texts in training_texts.values():
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
        likelihoods = [
            (counts[ngram] + 0.5) / (counts.total() + 2**15)
            for ngram in extract_ngrams("abc")
        ]
        class_scores.append(len(texts) * np.prod(likelihoods) ** 0.5)
    unknown_score = len(rows) * 0.01 * (2.0**-16) ** (len(extract_ngrams("abc")) / 2)
    posteriors = np.exp(model.log_posteriors(pa.array(["other", "abc"]))[1])
    assert posteriors == pytest.approx(
        np.array(class_scores) / (sum(class_scores) + unknown_score), rel=1e-5
    )


def test_chunking_does_not_change_posteriors(identifier, monkeypatch):
    texts = pa.array(["cdefg hgf", "", "defgh cd e"])
    unchunked = identifier.log_posteriors(texts)
    monkeypatch.setattr(language, "STRETCH_CHARS", 3)
    assert identifier.log_posteriors(texts) == pytest.approx(unchunked)


def test_assigns_language_only_to_texts_with_letters(spark, identifier):
    long_text = f"{generate_text(1, 50, ALPHABETS['aa'])} {generate_text(2, 100_000, ALPHABETS['cc'])}"
    texts = [*EDGE_CASE_TEXTS, long_text]
    docs = documents(spark, texts).selectExpr("*", "1 AS lang_pred")
    predictions_df = identify_languages(docs.union(docs), identifier)
    rows = values(predictions_df, "doc_id", "lang_pred", "lang_score")
    assert rows[::2] == rows[1::2] and rows[-1][1] == "cc"
    for (_, lang, score), text in zip(rows[::2], texts, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert lang in ALPHABETS if has_letter else (lang, score) == ("und", 0)
        assert 0 <= score <= 1


def test_unseen_script_scores_near_zero(spark, identifier):
    docs = documents(
        spark, [generate_text(1, 10, "αβγδεζη"), generate_text(2, 10, "qrstuvw")]
    )
    assert (
        values(identify_languages(docs, identifier), "lang_score < 0.001")
        == [(True,)] * 2
    )


def test_handles_tied_languages_and_empty_model(spark):
    docs = create_df(
        spark, LABELLED_DOCUMENTS_SCHEMA, [(1, "same", "zz"), (2, "same", "yy")]
    )
    tied_model, empty_model = (
        train_language_identifier(df) for df in (docs, docs.limit(0))
    )
    expected_tie = [("yy", pytest.approx(0.5))] * 2
    assert (
        values(identify_languages(docs, tied_model), "lang_pred", "lang_score")
        == expected_tie
    )
    assert (
        values(identify_languages(docs, empty_model), "lang_pred", "lang_score")
        == [("und", 0)] * 2
    )


def test_grouping_languages_does_not_change_scores(spark, identifier, monkeypatch):
    monkeypatch.setattr(language, "LANGUAGES_PER_GROUP", 1)
    grouped_model = train_language_identifier(
        create_df(
            spark,
            LABELLED_DOCUMENTS_SCHEMA,
            generate_multilingual_documents(range(60), 40),
        )
    )
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(text for _, text, _ in generate_multilingual_documents(range(100, 130), 1)),
    ]
    columns = ("doc_id", "lang_pred", "round(lang_score, 9)", "lang_fits")
    grouped_rows, ungrouped_rows = (
        values(identify_languages(documents(spark, texts), model), *columns)
        for model in (grouped_model, identifier)
    )
    assert grouped_model.languages == ["aa"] and grouped_rows == ungrouped_rows


def test_learns_hundreds_of_labels(spark):
    docs = create_df(
        spark,
        LABELLED_DOCUMENTS_SCHEMA,
        [(n, generate_text(n, 6), f"label {n}") for n in range(513)],
    )
    model = train_language_identifier(docs)
    assert len(model.languages) == language.LANGUAGES_PER_GROUP
    assert values(identify_languages(docs, model), "count_if(lang = lang_pred)") == [
        (513,)
    ]


def good_or_junk(number: int) -> str:
    """Generate synthetic text; odd numbers give all-caps, symbol-heavy or repeated-word junk."""
    text = generate_text(number, 30 + number % 50)
    junk_texts = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", "### "),
        f"word{number} " * 40,
    ]
    return junk_texts[number % 3] if number % 2 else text


def test_sharded_quality_model_classifies_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(quality, "EXAMPLES_PER_SHARD", 70)
    docs = documents(spark, [good_or_junk(doc_id) for doc_id in range(300)])
    labels = create_df(spark, LABELS_SCHEMA, [(n, 1 - n % 2) for n in range(200)])
    model = train_quality_classifier(docs, labels)
    held_out_df = score_quality(docs.where("doc_id >= 200"), model)
    assert values(
        held_out_df, "bool_and((quality_score > 0.5) = (doc_id % 2 = 0))"
    ) == [(True,)]
    assert 0 < np.count_nonzero(model.weights) < 500


def test_unregularised_ftrl_matches_adagrad():
    optimizer = quality.FtrlOptimizer(rate=0.3, l1=0, l2=0)
    rng = np.random.default_rng(1)
    state = np.zeros((2, 4))
    weights = np.zeros(4)
    squared_grad_sums = np.zeros(4)
    for features, label in zip(
        rng.normal(size=(30, 4)), rng.integers(0, 2, 30), strict=True
    ):
        optimizer.learn(state, np.arange(4), features, label)
        gradient = (1 / (1 + np.exp(-weights @ features)) - label) * features
        squared_grad_sums += gradient**2
        weights -= 0.3 * gradient / (1 + np.sqrt(squared_grad_sums))
    assert optimizer.weights(state) == pytest.approx(weights)


def reference_features(text: str | None) -> dict[tuple, float]:
    """Return feature values keyed by name, without feature hashing."""

    def get_char_class(byte: int) -> str:
        char = chr(byte) if byte < 128 else "a"
        return (
            "a"
            if char.islower()
            else "A" if char.isupper() else "0" if char.isdigit() else char
        )

    words = (text or "").encode().split()
    shapes = [
        (get_char_class(w[0]), get_char_class(w[-1]), w == prev)
        for prev, w in zip([None, *words], words)
    ]
    ngram_counts = Counter(
        ngram for seq in (words, shapes) for ngram in (*zip(seq), *pairwise(seq))
    )
    features = {
        ngram: sqrt(count / len(words)) for ngram, count in ngram_counts.items()
    }
    return features | {("constant",): 1, ("length", (len(words) + 1).bit_length()): 1}


def test_training_and_scores_match_reference_regularised_ftrl(spark):
    learning_rate, beta, l1, l2 = 0.4, 1.0, 0.3, 0.7
    linear_terms = Counter()
    squared_grad_sums = Counter()

    def compute_weight(feature: tuple) -> float:
        thresholded = copysign(
            max(abs(linear_terms[feature]) - l1, 0), linear_terms[feature]
        )
        return -thresholded / (
            (beta + sqrt(squared_grad_sums[feature])) / learning_rate + l2
        )

    def score(text: str | None) -> float:
        return 1 / (
            1
            + exp(
                -sum(
                    compute_weight(feature) * x
                    for feature, x in reference_features(text).items()
                )
            )
        )

    texts = [*(good_or_junk(doc_id)[:40] for doc_id in range(24)), *EDGE_CASE_TEXTS]
    docs = documents(spark, texts)
    labels = [(n, 1 - n % 2) for n in range(18)]
    ordered_examples = values(
        docs.where("doc_id < 18"), "xxhash64(doc_id)", "text", "1 - doc_id % 2"
    )
    for _, text, label in ordered_examples * 2:
        error = score(text) - label
        for feature, value in reference_features(text).items():
            updated_sum = squared_grad_sums[feature] + (error * value) ** 2
            sigma = (
                sqrt(updated_sum) - sqrt(squared_grad_sums[feature])
            ) / learning_rate
            linear_terms[feature] += error * value - sigma * compute_weight(feature)
            squared_grad_sums[feature] = updated_sum

    options = dict(
        features=quality.FeatureHasher(bits=21),
        learner=quality.FtrlOptimizer(learning_rate, beta, l1, l2),
    )
    model = train_quality_classifier(
        docs, create_df(spark, LABELS_SCHEMA, labels), passes=2, **options
    )
    actual = [
        doc_score
        for _, doc_score in values(
            score_quality(docs, model), "doc_id", "quality_score"
        )
    ]
    assert actual == pytest.approx([score(text) for text in texts], rel=1e-5)
    active_features = [feature for feature in linear_terms if compute_weight(feature)]
    assert (
        0 < np.count_nonzero(model.weights) == len(active_features) < len(linear_terms)
    )


@pytest.mark.parametrize("size", [1, 9, 200])
def test_chunking_does_not_change_features(monkeypatch, size):
    texts = pa.array(
        [*map(good_or_junk, range(8)), *EDGE_CASE_TEXTS, "a  a" + " " * 300 + "a b b"]
    )[1:]
    unchunked = quality.FeatureHasher(longest_gram=3).of(texts)
    monkeypatch.setattr(quality, "STRETCH_BYTES", size)
    assert all(
        map(np.array_equal, quality.FeatureHasher(longest_gram=3).of(texts), unchunked)
    )


def test_edge_case_texts_and_labels_produce_valid_scores(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000)]
    docs = documents(spark, texts).selectExpr("*", "'x' AS quality_score", "0 AS label")
    labels = [(0, 0), (1, 0), (1, 0), (2, None), (None, 1), (13, 1), (99, 1)]
    model, model_with_duplicates = (
        train_quality_classifier(df, create_df(spark, LABELS_SCHEMA, labels))
        for df in (docs, docs.union(docs))
    )
    assert np.array_equal(model.weights, model_with_duplicates.weights)
    scores = [
        score
        for _, score in values(score_quality(docs, model), "doc_id", "quality_score")
    ]
    assert 0 < scores[0] == scores[1] < 0.5 < scores[-1] < 1
    assert scores == pytest.approx(
        [model.scores(pa.array([text], "string"))[0] for text in texts]
    )


def test_respects_max_examples_and_untrained_model_scores_one_half(spark):
    docs = documents(spark, ["a", "b", "c"])
    labels = create_df(spark, LABELS_SCHEMA, [(0, 1), (1, 1), (2, 1)])
    options = {"passes": 1, "learner": quality.FtrlOptimizer(l1=0)}
    nonzero_counts = [
        np.count_nonzero(
            train_quality_classifier(docs, labels, max_examples=n, **options).weights
        )
        for n in (1, 3)
    ]
    assert nonzero_counts == [4, 6]
    untrained_model = train_quality_classifier(docs, labels.limit(0))
    assert values(score_quality(docs, untrained_model), "quality_score") == [(0.5,)] * 3
