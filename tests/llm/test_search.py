"""Test top-k search against brute-force pairwise scoring."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import PySparkException

from siltworks.llm import search
from tests.support import create_df, values

VECTORS_SCHEMA = "vec_id bigint, vector map<bigint,bigint>"


def reference_top_k(
    queries: list[tuple], corpus: list[tuple], k: int, exclude_self: bool
) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        scored = sorted(
            (
                -sum(weight * vector.get(term, 0) for term, weight in query.items()),
                vec_id,
            )
            for vec_id, vector in corpus
            if vec_id != query_id or not exclude_self
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return rows


@pytest.mark.parametrize(
    ("terms", "k", "skip_own"), [(6, 5, True), (300, 3, False), (9, 500, True)]
)
def test_results_match_brute_force_across_tiles(spark, monkeypatch, terms, k, skip_own):
    monkeypatch.setattr(search, "TILE_ENTRIES", 100)
    monkeypatch.setattr(search, "SCORE_CELLS", 100)
    rng = random.Random(terms)
    corpus = [
        (
            n,
            {
                term: rng.randint(-2, 2)
                for term in rng.sample(range(terms), rng.randint(0, 6))
            },
        )
        for n in range(-20, 100)
    ]
    queries = corpus[::3]
    matches_df = search.find_top_k_matches(
        create_df(spark, VECTORS_SCHEMA, queries),
        create_df(spark, VECTORS_SCHEMA, corpus),
        k,
        skip_own,
    )
    assert values(matches_df) == reference_top_k(queries, corpus, k, skip_own)


def test_quantization_floors_components_and_drops_invalid_vectors(spark):
    rows = [
        (1, [0.5, -0.001, 0.001]),
        (2, None),
        (3, [None]),
        (4, [float("nan")]),
        (6, []),
    ]
    rows.append((5, [1.0, float("-inf")]))
    embeddings_df = create_df(spark, "vec_id bigint, embedding array<float>", rows)
    vectors_df = search.quantize_sparse_vectors(
        embeddings_df.selectExpr("*", "1 AS vector", "2 AS x")
    )
    assert values(vectors_df) == [(1, {0: 128, 1: -1}), (6, {})]


def test_handles_nulls_duplicates_long_vectors_and_scores_beyond_double_precision(
    spark,
):
    large_weight = 2**31 + 1
    long_vector = dict.fromkeys(range(1, 50_000), 1)
    rows = [
        (1, {0: large_weight}),
        (1, {0: large_weight}),
        (2, {0: large_weight}),
        (2, {0: large_weight}),
        (3, {0: None}),
    ]
    rows += [(None, {0: 5}), (4, None), (5, long_vector), (6, long_vector)]
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows).selectExpr(
        "*", "'x' AS score", "0 AS shard"
    )
    assert values(
        search.find_top_k_matches(vectors_df.where("vec_id IN (1, 5)"), vectors_df, k=2)
    ) == [
        (1, 1, 2, large_weight**2),
        (1, 2, 3, 0),
        (5, 1, 6, 49_999),
        (5, 2, 1, 0),
    ]


def test_empty_input_returns_no_matches_and_overflow_raises(spark):
    vectors_df = create_df(spark, VECTORS_SCHEMA, [(1, {0: 2**40}), (2, {0: 2**40})])
    assert search.find_top_k_matches(vectors_df, vectors_df.limit(0)).isEmpty()
    assert search.find_top_k_matches(vectors_df.limit(0), vectors_df).isEmpty()
    with pytest.raises(PySparkException, match="too large"):
        search.find_top_k_matches(vectors_df, vectors_df).collect()


def test_supports_large_weights_when_returned_scores_do_not_overflow(spark):
    large_weight = 256 * 20_000_000
    rows = [
        (1, {0: large_weight}),
        (2, {1: large_weight}),
        (3, {0: 256, 1: 256}),
        (4, {0: -large_weight, 1: 1}),
    ]
    rows += [(5, {2: 2**62, 3: 2**62}), (6, {2: 2**62, 3: 1 - 2**62})]
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows)
    assert values(
        search.find_top_k_matches(vectors_df, vectors_df, k=3)
    ) == reference_top_k(rows, rows, 3, True)
