"""Tests for k-means clustering, checked against Lloyd's algorithm in integer arithmetic."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from siltworks.llm import clustering, queries
from siltworks.llm.clustering import cluster_vectors, quantize_dense_vectors
from tests.llm.corpus import SCHEMAS, write_corpus_tables
from tests.support import create_df, values

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def find_nearest_centroid(
    vector: list[int], centroids: list[list[int]]
) -> tuple[int, int]:
    sq_distances = [
        sum((x - y) ** 2 for x, y in zip(vector, centroid, strict=True))
        for centroid in centroids
    ]
    return sq_distances.index(min(sq_distances)), min(sq_distances)


def reference_kmeans(
    rows: list[tuple], k: int, rounds: int, seed: int
) -> tuple[list[tuple], list[list]]:
    shuffled_rows = sorted(rows, key=lambda row: (sha256(f"{seed}:{row[0]}"), row[1]))
    centroids = [vector for _, vector in shuffled_rows[:k]]
    for _ in range(rounds):
        clusters = [[] for _ in centroids]
        for _, vector in rows:
            clusters[find_nearest_centroid(vector, centroids)[0]].append(vector)
        means = (
            [sum(coords) // len(members) for coords in zip(*members)]
            for members in clusters
        )
        centroids = [
            mean or previous for mean, previous in zip(means, centroids, strict=True)
        ]
    return (
        sorted(
            (vec_id, *find_nearest_centroid(vector, centroids))
            for vec_id, vector in rows
        ),
        centroids,
    )


def assert_matches_reference_kmeans(spark, rows: list[tuple], k: int, rounds: int = 4):
    vectors_df = (
        create_df(spark, VECTORS_SCHEMA, rows)
        .repartition(3)
        .selectExpr("*", "1 AS cluster")
    )
    result = cluster_vectors(vectors_df, k, rounds, seed=5)
    assignments, centroids = reference_kmeans(rows, k, rounds, seed=5)
    assert values(result.assignments, "vec_id", "cluster", "distance") == assignments
    assert result.centroids == centroids
    return result


@given(st.data(), st.sampled_from([1, 2**20 + 1, 2**40 + 1, 2**61]))
def test_bounds_never_prune_nearest_centroid(data, scale):
    component = st.builds(
        lambda multiple, offset: multiple * scale + offset, *[st.integers(-2, 2)] * 2
    )
    points = st.lists(
        st.lists(component, min_size=2, max_size=2), min_size=1, max_size=8
    )
    vectors, centroids, pivots = (np.array(data.draw(points)) for _ in range(3))
    vector_pivot_dists, centroid_pivot_dists = (
        clustering.compute_pivot_distances(matrix, pivots)
        for matrix in (vectors, centroids)
    )
    clusters, sq_distances, _ = clustering.find_nearest_centroids(
        vectors, vector_pivot_dists, centroids, centroid_pivot_dists
    )
    expected = [
        find_nearest_centroid(vector, centroids.tolist()) for vector in vectors.tolist()
    ]
    assert list(zip(clusters, sq_distances, strict=True)) == expected


def test_bounds_prune_most_distance_computations_for_separated_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(clustering, "SLICE_CELLS", 1_000)
    rng = random.Random(1)
    centres = [[rng.randint(-5_000, 5_000) for _ in range(12)] for _ in range(20)]
    rows = [
        (n, [x + rng.randint(-40, 40) for x in centres[n % 20]]) for n in range(600)
    ]
    result = assert_matches_reference_kmeans(spark, rows, k=30)
    assert values(result.assignments, "avg(n_measured) < 6") == [(True,)]


def test_handles_ties_duplicates_and_empty_clusters(spark):
    rows = [(n % 40, [n % 3 - 1, -(n % 2)]) for n in range(60)] + [(7, [0, -1])] * 30
    result = assert_matches_reference_kmeans(spark, rows, k=9)
    assert values(result.sizes(), "count(*) <= 6", "sum(n_vectors)") == [(True, 90)]


def test_distances_beyond_64_bits_are_compared_exactly(spark):
    rows = [
        (1, [2**62, 0]),
        (2, [-(2**62), 5]),
        (3, [0, 2**40]),
        *[(4, [2**62, 3])] * 4,
    ]
    assert_matches_reference_kmeans(spark, rows, k=8)


def test_extreme_floats_form_singleton_clusters(spark):
    float32_max = float(np.finfo(np.float32).max)
    rows = [(n, [n % 7 / 8, n % 5 - 2.0], None) for n in range(40)]
    rows += [(40, [float32_max, 0.0], None), (41, [-(2.0**90), 0.5], None)]
    vectors_df = quantize_dense_vectors(
        create_df(spark, SCHEMAS["embeddings"], rows), dimensions=2
    )
    result = cluster_vectors(vectors_df, k=6, rounds=5, seed=5)
    quantized = [
        (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector, _ in rows
    ]
    assert (
        values(result.assignments.drop("n_measured")),
        result.centroids,
    ) == reference_kmeans(quantized, 6, 5, 5)
    assert quantized[-1][1] in result.centroids and quantized[-2][1] in result.centroids


def test_drops_invalid_embeddings_and_keeps_null_ids(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan, 0.0],
        [0.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    rows = [(n, vector, None) for n, vector in enumerate(invalid_vectors)]
    rows += [(None, [-0.001, 0.5], None), (9, [0.26, -1.0], None)]
    vectors_df = quantize_dense_vectors(
        create_df(spark, SCHEMAS["embeddings"], rows), dimensions=2, scale=4
    )
    assert values(vectors_df) == [(None, [-1, 2]), (9, [1, -4])]
    assignments_df = cluster_vectors(vectors_df).assignments
    assert values(assignments_df, "vec_id", "cluster", "distance") == [
        (None, 1, 0),
        (9, 0, 0),
    ]


def test_rejects_vectors_of_different_lengths(spark):
    with pytest.raises(ValueError, match="same length"):
        cluster_vectors(create_df(spark, VECTORS_SCHEMA, [(1, [1]), (2, [1, 2])]))


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert (
        queries.embedding_clusters(spark, write_corpus_tables(tmp_path)).collect() == []
    )


def test_sample_data_matches_reference_kmeans(spark, sample_dir):
    embeddings = values(
        queries.read(spark, sample_dir, "embeddings"), "vec_id", "embedding"
    )
    rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in embeddings
    ]
    assignments, centroids = reference_kmeans(rows, k=8, rounds=10, seed=3)
    inertias = [
        sum(d for _, assigned, d in assignments if assigned == cluster)
        for cluster in range(8)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    assert values(queries.embedding_clusters(spark, sample_dir)) == [
        (vec_id, cluster, distance, inertias[cluster], sum(inertias), digests[cluster])
        for vec_id, cluster, distance in assignments
    ]
