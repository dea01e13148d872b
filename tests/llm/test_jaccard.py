"""Tests for the Jaccard similarity join, checked against an all-pairs comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siltworks.llm import jaccard
from siltworks.llm.components import find_connected_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    lowercase_ascii,
    generate_text,
    words_of,
)
from tests.support import create_df, get_query_plan, values


def shingles(text: str | None, length: int) -> frozenset:
    words = words_of(lowercase_ascii(text))
    starts = range(max(len(words) - length + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + length]) for start in starts)


def reference_similar_pairs(
    shingle_sets: list[frozenset], threshold_percent: int
) -> list[tuple]:
    pairs = (
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
    )
    return [
        pair
        for pair in pairs
        if pair[2] and 100 * pair[2] >= threshold_percent * pair[3]
    ]


def reference_connected_components(num_nodes: int, edges: list[tuple]) -> list[int]:
    labels = list(range(num_nodes))
    for a, b, *_ in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate near-duplicates around the threshold and band edges, a chain and shared boilerplate."""
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for seed, size in enumerate([20, 66, 131, 260]):
        base = generate_text(seed, size)
        texts += [
            base,
            base.upper(),
            *(mutate_text(base, n, 1 + n % 5) for n in range(14)),
        ]
        texts += [
            " ".join(base.split()[: size - num_removed])
            for num_removed in (1, 3, 5, size // 5, size // 4)
        ]
    chain_words = generate_text(10, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        f"{generate_text(11, 60)} {generate_text(100 + n, 2 + n)}" for n in range(20)
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.fixture(params=["whole cells", "crowded cells"])
def any_tile_size(request, monkeypatch, tiny_blocks):
    if request.param == "crowded cells":
        monkeypatch.setattr(jaccard, "TILE_SETS", 3)
        monkeypatch.setattr(jaccard, "WIDE_TILE_SETS", 5)


@pytest.mark.usefixtures("any_tile_size")
@pytest.mark.parametrize(("words", "percent"), [(5, 80), (2, 45)])
def test_groups_match_connected_components_of_similar_pairs(spark, words, percent):
    texts = generate_near_duplicate_texts()
    shingle_sets = [shingles(text, words) for text in texts]
    labels = reference_connected_components(
        len(texts), reference_similar_pairs(shingle_sets, percent)
    )
    groups_df = jaccard.similarity_groups(documents(spark, texts), words, percent)
    assert values(groups_df) == [
        (n, len(shingle_sets[n]), labels[n]) for n in range(len(texts))
    ]


@pytest.mark.usefixtures("any_tile_size")
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_near_duplicate_texts()
    shingle_sets = [shingles(text, 5) for text in texts]
    representatives = [
        shingle_sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(shingle_sets)
    ]
    pairs_df, members_df = jaccard.find_similar_pairs(documents(spark, texts))
    assert values(members_df, "doc_id", "representative") == list(
        enumerate(representatives)
    )
    assert values(pairs_df) == [
        pair
        for pair in reference_similar_pairs(shingle_sets, 80)
        if {*pair[:2]} <= {*representatives}
    ]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = generate_text(1, 104).split()
    long_text = generate_text(2, 60_000)
    texts = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    texts += [
        long_text,
        mutate_text(long_text, 1, 500),
        f"{long_text} {generate_text(3, 20_000)}",
    ]
    assert values(jaccard.similarity_groups(documents(spark, texts))) == [
        (0, 100, 0),
        (1, 80, 0),
        (2, 79, 2),
        (3, 59_996, 3),
        (4, 59_996, 3),
        (5, 79_996, 5),
    ]


def test_large_near_duplicate_group_is_split_and_needs_few_edges(spark, monkeypatch):
    stars_spy = Mock(wraps=jaccard._stars)
    monkeypatch.setattr(jaccard, "_stars", stars_spy)
    base = generate_text(1, 150)
    docs = documents(spark, [mutate_text(base, n, 1) for n in range(1_500)])
    assert values(jaccard.similarity_groups(docs), "max(component_id)", "count(*)") == [
        (0, 1_500)
    ]
    intra_tile_edges, cross_tile_edges = (
        call.args[0].count() for call in stars_spy.call_args_list
    )
    assert intra_tile_edges < 1_800 and cross_tile_edges == 0


def test_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(1, 50)
    rows = [
        (2, text, 1, "a"),
        (2, text, 1, "a"),
        (3, text, 2, "b"),
        (None, text, 3, "c"),
    ]
    rows += [(4, None, None, None), (5, None, 5, "e")]
    docs = create_df(
        spark, "doc_id bigint, text string, component_id int, row string", rows
    )
    deduped_df = jaccard.drop_near_duplicates(docs)
    assert (deduped_df.columns, values(deduped_df)) == (
        docs.columns,
        [rows[0], rows[4], rows[5]],
    )


@pytest.mark.usefixtures("tiny_blocks")
def test_keeps_unique_text_that_shares_id_with_a_duplicate(spark):
    originals = [(n, generate_text(n, 30)) for n in range(6)]
    duplicates = [(10 + n, text) for n, text in originals]
    id_collisions = [(10 + n % 6, generate_text(50 + n, 30)) for n in range(9)]
    docs = create_df(
        spark, "doc_id bigint, text string", originals + duplicates + id_collisions
    )
    deduped_df = jaccard.drop_near_duplicates(docs)
    assert values(deduped_df) == sorted(originals + id_collisions)


def test_deduplication_does_not_shuffle_text_column(spark):
    deduped_df = jaccard.drop_near_duplicates(documents(spark, ["a", "a", "b"]))
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(deduped_df)
    )
    assert shuffle_inputs and not any("text" in columns for columns in shuffle_inputs)
    assert values(deduped_df) == [(0, "a"), (2, "b")]


SET_STRATEGY = st.sets(st.integers(0, 300) | st.integers(0, 2**64 - 1), max_size=80)


@given(SET_STRATEGY, SET_STRATEGY)
@settings(deadline=None)
def test_bitmaps_never_underestimate_overlap(left, right):
    left_bitmap, right_bitmap = (
        jaccard.bitmap_signature(np.array([*hashes], np.uint64), 64)
        for hashes in (left, right)
    )
    total_size = np.array([len(left) + len(right)])
    assert jaccard.overlap_upper_bound(left_bitmap, right_bitmap[None], total_size)[
        0
    ] >= len(left & right)


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(70, 80)),
        (100, 100),
    ]
    components_df = find_connected_components(
        create_df(spark, "a bigint, b bigint", edges)
    )
    assert values(components_df) == [
        (n, 0 if n < 60 else 70) for n in (*range(60), *range(70, 80), 99)
    ]
