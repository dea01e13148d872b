"""Test bin completion against exhaustive search and verify that packed sequences round-trip."""

from __future__ import annotations

import random
from collections import defaultdict
from dataclasses import replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from siltworks.llm import bins, packing, tokens
from siltworks.llm.queries import tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import create_df, values

TRICKY_TEXTS = [
    "it's <|endoftext|> x<|startoftext|>y",
    "e \u0301 ΟΔΟΣ Σ",
    "a'll 'll, b.\u200b",
]
TRICKY_TEXTS += ["a J\u030c <|ENDOFTEXT|> It's., x!. A.b,'s é. 1.5", ". Z"]


def compute_min_bins(
    sizes: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not sizes:
        return len(loads)
    size, *rest = sizes
    next_loads = (
        (*loads[:i], load + size, *loads[i + 1 :]) for i, load in enumerate((*loads, 0))
    )
    feasible_loads = {
        tuple(sorted(choice)) for choice in next_loads if max(choice) <= capacity
    }
    return min(compute_min_bins(rest, capacity, choice) for choice in feasible_loads)


@given(st.lists(st.integers(1, 20) | st.integers(4, 10), max_size=9))
@settings(deadline=None, max_examples=400)
def test_unbounded_search_is_optimal(sizes):
    packed = bins.pack_by_bin_completion(sizes, 20, max_fillings=10**9)
    assert sorted(chain(*packed)) == sorted(sizes) and all(
        sum(items) <= 20 for items in packed
    )
    assert (
        bins.bin_count_lower_bound(sizes, 20)
        <= len(packed)
        == compute_min_bins(sizes, 20)
    )


def test_search_improves_on_initial_packing_or_falls_back_to_it():
    sizes = [5, 4, 4, 3, 2, 2]
    assert bins.pack_by_bin_completion(sizes, 10, max_fillings=100) == [
        [5, 3, 2],
        [4, 4, 2],
    ]
    assert bins.pack_by_bin_completion(sizes, 10, max_fillings=0) == [
        [5, 4],
        [4, 3, 2],
        [2],
    ]


def test_backtracking_finds_perfect_packings():
    for seed in range(30):
        rng = random.Random(seed)
        size_pairs = [(rng.randint(26, 37), rng.randint(26, 37)) for _ in range(7)]
        sizes = [size for a, b in size_pairs for size in (a, b, 100 - a - b)]
        assert len(bins.pack_by_bin_completion(sizes, 100, max_fillings=10**9)) == 7


def test_generates_completions_and_detects_dominated_ones():
    sizes = [1, 2, 3, 4, 8]
    completions = list(bins.generate_completions(sizes, 7, max_waste=1))
    assert completions == [[4, 3], [4, 2, 1], [4, 2], [3, 2, 1]]
    assert [
        items for items in completions if not bins.is_dominated(items, sizes, 7)
    ] == [[4, 3]]


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_caching_encoder_matches_reference_tokenizer(monkeypatch, name, by_word):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 50)
    path = tokenizer_file().with_stem(name)
    encoder = tokens.CachingEncoder.load(path)
    texts = [*EDGE_CASE_TEXTS, *TRICKY_TEXTS, generate_text(1, 600)]
    tokenizer = Tokenizer.from_file(str(path))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected
    assert (encoder.by_word, sum(map(len, encoder.cache))) == (by_word, 50 * by_word)


def test_full_cache_evicts_entries_for_new_words(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 50)
    encoder = tokens.CachingEncoder.load(tokenizer_file())
    encoder.encode(pa.array([generate_text(1, 600)]))
    greek_texts = pa.array([generate_text(2, 40, "αβγδεζη")])
    expected, _ = encoder.encode(greek_texts)

    cache_only_encoder = replace(encoder, tokenizer=None)
    assert np.array_equal(cache_only_encoder.encode(greek_texts)[0], expected)
    assert sum(map(len, encoder.cache)) <= 50


def test_documents_round_trip_through_packed_sequences(spark):
    pack = partial(
        packing.pack_documents,
        capacity=64,
        effort=packing.PackingConfig(pool_pieces=600),
    )
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text(1, 5_000)]
    texts += [generate_text(seed, seed % 30) for seed in range(200)]
    packed_df = pack(documents(spark, texts), tokenizer_file()).cache()
    sequences = dict(
        values(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    restored = defaultdict(list)
    used_slots = defaultdict(list)
    columns = ("doc_id", "piece", "start", "length", "sequence_id", "offset")
    for doc_id, piece, start, length, sequence_id, offset in values(
        packed_df, *columns
    ):
        assert start == 64 * piece == len(restored[doc_id])
        restored[doc_id] += np.frombuffer(sequences[sequence_id], "<u4")[offset:][
            :length
        ].tolist()
        used_slots[sequence_id] += range(offset, offset + length)
    tokenizer = Tokenizer.from_file(str(tokenizer_file()))
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert list(restored.values()) == expected
    assert all(
        sorted(slots) == list(range(len(slots))) and len(slots) <= 64
        for slots in used_slots.values()
    )
    assert len(sequences) <= 1.02 * sum(map(len, expected)) / 64

    repacked_df = pack(documents(spark, texts).coalesce(1), tokenizer_file())
    assert values(repacked_df, *columns) == values(packed_df.unpersist(), *columns)


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [(1, 0, 3, "a", "b"), (1, 0, 3, "a", "b"), (None, 0, 2, None, None)]
    pieces_df = create_df(
        spark, "doc_id bigint, piece int, length long, pool string, offset string", rows
    )
    assert values(packing.pack_pieces(pieces_df, capacity=8)) == [
        (None, 0, 2, None, 0, 6),
        (1, 0, 3, "a", 0, 0),
        (1, 0, 3, "a", 0, 3),
    ]


def test_exact_search_finds_packing_missed_by_bounded_search(spark):
    def generate_exact_fit_sizes(seed: int) -> list[int]:
        rng = random.Random(seed)
        size_pairs = [(rng.randint(26, 37), rng.randint(26, 37)) for _ in range(8)]
        return [size for a, b in size_pairs for size in (a, b, 100 - a - b)]

    hard_cases = (
        sizes
        for sizes in map(generate_exact_fit_sizes, range(99))
        if len(bins.pack_by_bin_completion(sizes, 100, 24)) > 8
    )
    rows = [(doc_id, 0, size) for doc_id, size in enumerate(next(hard_cases))]
    pieces_df = create_df(spark, "doc_id bigint, piece int, length bigint", rows)
    for config, expected_sequences in (
        (packing.PackingConfig(spare_fillings=0), 9),
        (packing.EXACT_PACKING, 8),
    ):
        packed_df = packing.pack_pieces(pieces_df, 100, effort=config)
        assert values(packed_df, "count(DISTINCT sequence_id)", "count(*)") == [
            (expected_sequences, 24)
        ]


@pytest.mark.parametrize("stretch", [1, 50])
def test_token_ids_are_independent_of_chunk_size(monkeypatch, stretch):
    monkeypatch.setattr(tokens, "STRETCH_BYTES", stretch)
    encoder = tokens.CachingEncoder.load(tokenizer_file())
    assert encoder.by_word and encoder.simplified
    for texts in (
        [*EDGE_CASE_TEXTS, generate_text(1, 200), None, *TRICKY_TEXTS, ""],
        [None, ""],
    ):
        expected = (
            encoder.tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts
        )
        ids, offsets = encoder.encode(pa.array(texts))
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            encoding.ids for encoding in expected
        ]
