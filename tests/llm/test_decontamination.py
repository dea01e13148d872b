"""Tests for the suffix automaton and benchmark decontamination, checked against brute force."""

from __future__ import annotations

import random
import re
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siltworks.llm import decontamination
from siltworks.llm.automaton import SuffixAutomaton
from siltworks.llm.decontamination import remove_benchmark_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    documents,
    lowercase_ascii,
    generate_text,
)
from tests.support import create_df, get_query_plan, values

BENCHMARK_SCHEMA = SCHEMAS["benchmark"]


def normalise_and_tokenise(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


@given(
    st.lists(st.text("012", max_size=12), max_size=4), st.text("0123-", max_size=150)
)
@settings(deadline=None)
def test_streaming_tracks_the_longest_match(items, text):
    automaton = SuffixAutomaton.of([list(map(int, item)) for item in items])
    tokens = np.array([-1 if token == "-" else int(token) for token in text], int)
    expected_lengths = [
        max(
            n
            for n in range(end + 1)
            if not n or any(text[end - n : end] in i for i in items)
        )
        for end in range(1, len(text) + 1)
    ]
    assert automaton.stream(tokens, enough=12)[1].tolist() == expected_lengths
    assert np.array_equal(
        automaton.stream(tokens, enough=3)[1].clip(max=3),
        np.minimum(expected_lengths, 3),
    )


def reference_decontaminate(
    text: str | None, items: list[tuple], min_words: int, coverage: float
) -> tuple:
    words = normalise_and_tokenise(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = normalise_and_tokenise(item)
        window_size = min(min_words, ceil(coverage * len(item)))
        windows = [
            item[n : n + window_size]
            for n in range(len(item) - window_size + 1)
            if item
        ]
        for start in range(len(words)):
            if words[start : start + window_size] in windows:
                matched_positions.update(range(start, start + window_size))
                matched_ids.update([] if item_id is None else [str(item_id)])
    return (
        [word for n, word in enumerate(words) if n not in matched_positions],
        len(words),
        len(matched_positions),
        sorted(matched_ids),
    )


@pytest.mark.parametrize(
    ("min_words", "coverage", "automaton_bytes"),
    [(10, 1, 2**20), (10, 1, 600), (7, 0.75, 2**20)],
)
def test_removal_matches_brute_force(
    spark, monkeypatch, min_words, coverage, automaton_bytes
):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", automaton_bytes)
    rng = random.Random(min_words)

    def make_random_text(num_words: int) -> str:
        return "".join(
            rng.choice("aAbé") + rng.choice([" ", ", ", "\n"]) for _ in range(num_words)
        )

    items = [
        (n, make_random_text(size))
        for n, size in enumerate([5, 6, 9, 10, 11, 30, 30, 60, 4, 8, 12])
    ]
    items += [
        (20, None),
        (21, "?!"),
        (22, "ONE"),
        (None, "東京"),
        items[3],
        (3, items[5][1]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(rng.randint(1, 200)) for _ in range(40)),
    ]
    texts += [f"x {item[1][4:]}y {make_random_text(3)}" for item in items[:11]]
    texts += [item[1] for item in items] + ["a a a a"] * 5
    cleaned_df = remove_benchmark_passages(
        documents(spark, texts),
        create_df(spark, BENCHMARK_SCHEMA, items),
        min_words,
        coverage,
    )
    rows = values(cleaned_df, "doc_id", "text", "n_words", "n_hit", "item_ids")
    assert [(normalise_and_tokenise(row[1]), *row[2:]) for row in rows] == [
        reference_decontaminate(text, items, min_words, coverage) for text in texts
    ]


def test_handles_long_texts_duplicate_rows_and_column_collisions(spark):
    item = generate_text(1, 12)
    long_text = generate_text(2, 200_000)
    rows = [
        (None, f"{long_text} ({item.upper()}).", "a", 1),
        (2, item, None, 2),
        (2, item, None, 2),
    ]
    docs = create_df(
        spark, "doc_id bigint, text string, item_id string, item_ids int", rows
    )
    cleaned_df = remove_benchmark_passages(
        docs, create_df(spark, BENCHMARK_SCHEMA, [(7, item)])
    )
    assert "Exchange" not in get_query_plan(cleaned_df)
    assert values(cleaned_df, "doc_id", "text", "item_id", "item_ids", "hit_spans") == [
        (None, f"{long_text} ().", "a", ["7"], [(200_000, 200_012)]),
        (2, "", None, ["7"], [(0, 12)]),
        (2, "", None, ["7"], [(0, 12)]),
    ]


def test_empty_benchmark_leaves_texts_unchanged(spark):
    cleaned_df = remove_benchmark_passages(
        documents(spark, EDGE_CASE_TEXTS), create_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert values(cleaned_df, "doc_id", "text", "n_hit") == [
        (*row, 0) for row in enumerate(EDGE_CASE_TEXTS)
    ]
