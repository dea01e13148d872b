"""Exact k-means on integer vectors, using precomputed pivot distances to prune centroids.

As in LAESA (Micó, Oncina and Vidal, 1994), each vector's distances to a few fixed pivots are stored
once. By the triangle inequality, the difference between a vector's and a centroid's distances to
any pivot is a lower bound on the distance between them. Centroids are visited in order of that
bound, and exact distances are computed only for those it does not prune. Vectors are never
shuffled: each iteration shuffles one partial sum per task and cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, sha2, size

from siltworks.llm.arrays import run_start_mask, pack_binary, unpack_binary
from siltworks.llm.scratch import ScratchTable, stored
from siltworks.llm.tasks import Batches, to_pyarrow_schema
from siltworks.session import create_local_df

# Number of vectors sampled per pivot for farthest-first pivot selection.
CANDIDATES_PER_PIVOT = 4
# Batches are sliced so that vector components plus lower bounds total about this many elements.
SLICE_CELLS = 1 << 17

# Pivot distances are stored as float32, so lower bounds are relaxed by this relative tolerance to
# remain valid. They also remain valid when distances are clipped to the maximum.
_ROUNDING, _FARTHEST = 2.0**-20, 1e37
# Sums are split into high and low digits in this base, since the largest floats overflow a decimal.
_SUM_SPLIT_BASE = 10**25
_PIVOT_TABLE_SCHEMA = "vec_id bigint, vector binary, to_pivots binary"
_CLUSTER_SUMS_SCHEMA = (
    "cluster int, component int, members bigint, high decimal(38), low decimal(38)"
)
_ASSIGNMENT_SCHEMA = "vec_id bigint, cluster int, distance bigint, n_measured int"


@dataclass(frozen=True)
class ClusteringResult:
    """`assignments` holds each `vec_id`, its `cluster`, its squared `distance` to the centroid,
    and `n_measured`, the number of centroids not pruned by the lower bounds.
    """

    assignments: DataFrame
    centroids: list[list[int]]

    def sizes(self) -> DataFrame:
        """Return the vector count and `inertia` (sum of squared distances) per non-empty `cluster`."""
        return self.assignments.groupBy("cluster").agg(
            F.count("*").alias("n_vectors"), F.sum("distance").alias("inertia")
        )


def quantize_dense_vectors(
    embeddings: DataFrame, dimensions: int, scale: int = 1024
) -> DataFrame:
    """Return `vec_id` and `vector`, quantizing each `embedding` component x to floor(`scale` * x).

    Components are doubles, which represent these values exactly at any magnitude. Embeddings that
    are null, have the wrong length, or contain a null or non-finite component are dropped.
    """
    is_finite_expr = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    scaled_expr = f"{scale} * double(x)"
    quantized_expr = f"transform(embedding, x -> IF(abs({scaled_expr}) < 1e18D, floor({scaled_expr}), {scaled_expr}))"
    filtered_df = embeddings.select("vec_id", "embedding").where(
        size("embedding") == dimensions
    )
    return filtered_df.where(is_finite_expr).selectExpr(
        "vec_id", f"{quantized_expr} AS vector"
    )


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 0, pivots: int = 8
) -> ClusteringResult:
    """Run k-means on `vector`, a column of equal-length, integer-valued arrays without null elements.

    Centroids 0, 1, ... are initialised to the `k` vectors (or all, if there are fewer) with the
    smallest SHA-256 of `<seed>:<vec_id>`. Each iteration assigns every vector to its nearest
    centroid, breaking ties by lowest index, and updates each non-empty cluster's centroid to the
    floor of its mean. A final assignment follows the `rounds` iterations. `pivots` affects only
    performance.

    Arithmetic is exact at any magnitude; an error is raised only if a returned distance or sum
    overflows 64 bits. Null vectors, empty vectors and extra columns are ignored. All other rows are
    included, even with a duplicate or null `vec_id`; null IDs sort last during initialisation.
    Empty input produces empty results.
    """
    if k < 1 or pivots < 1 or rounds < 0:
        raise ValueError("k and pivots are at least 1, and rounds at least 0")
    spark = vectors.sparkSession
    vectors = vectors.selectExpr("bigint(vec_id) AS vec_id", "vector").where(
        "size(vector) > 0"
    )
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sample = vectors.orderBy(sample_key.asc_nulls_last(), "vector")
    sample = sample.limit(max(k, CANDIDATES_PER_PIVOT * pivots)).toArrow()
    if not len(sample):
        return ClusteringResult(create_local_df(spark, _ASSIGNMENT_SCHEMA, []), [])

    candidates = _to_matrix(sample["vector"])
    centroids = _to_python_ints(candidates[:k])
    pivot_vectors = _select_farthest_first(candidates, pivots)
    scratch = ScratchTable(spark, "pivot-table")
    table = scratch.write(_build_pivot_table(vectors, pivot_vectors))
    for _ in range(rounds):
        centroids, previous_centroids = (
            _update_centroids(table, centroids, pivot_vectors),
            centroids,
        )
        if np.array_equal(centroids, previous_centroids):
            break
    assignments, _ = stored(
        _assign_clusters(table, centroids, pivot_vectors), "clusters"
    )
    scratch.remove()
    return ClusteringResult(assignments, centroids.tolist())


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int | None = None
) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    components = pc.list_flatten(vectors)
    if components.null_count or np.any(lengths != (dimensions or lengths[0])):
        raise ValueError("all vectors have the same length, and no null components")
    matrix = components.to_numpy().reshape(len(vectors), -1)
    return matrix.astype(np.promote_types(matrix.dtype, np.int64), copy=False)


def _to_python_ints(matrix: np.ndarray) -> np.ndarray:
    return np.frompyfunc(int, 1, 1)(matrix)


def _promote_to_safe_dtype(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast the matrices to int64, or to Python ints if squared distances could overflow."""
    max_diff = 2 * max(
        max(int(matrix.max()), -int(matrix.min())) for matrix in matrices
    )
    fits_int64 = max_diff**2 * matrices[0].shape[1] < 2**63
    return [
        matrix.astype(np.int64, copy=False) if fits_int64 else _to_python_ints(matrix)
        for matrix in matrices
    ]


def _squared_norms(gaps: np.ndarray) -> np.ndarray:
    return np.einsum("nd,nd->n", gaps, gaps)


def compute_pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each vector to each pivot."""
    vectors, pivots = _promote_to_safe_dtype(vectors, pivots)
    sq_distances = np.column_stack(
        [_squared_norms(vectors - pivot) for pivot in pivots]
    )
    return np.sqrt(sq_distances.astype(float)).clip(max=_FARTHEST).astype(np.float32)


def _select_farthest_first(candidates: np.ndarray, count: int) -> np.ndarray:
    """Select up to `count` candidates by farthest-first traversal, starting from the first."""
    selected, min_distances = [0], np.inf
    while len(selected) < min(count, len(candidates)):
        min_distances = np.minimum(
            min_distances,
            compute_pivot_distances(candidates, candidates[selected[-1:]]),
        )
        selected.append(min_distances.argmax())
    return candidates[selected]


def _build_pivot_table(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    schema = to_pyarrow_schema(_PIVOT_TABLE_SCHEMA)

    def pack_rows(matrix: np.ndarray) -> pa.Array:
        return pack_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    def add_pivot_distances(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            matrix = _to_matrix(batch["vector"], pivots.shape[1])
            columns = [
                batch["vec_id"],
                pack_rows(matrix),
                pack_rows(compute_pivot_distances(matrix, pivots)),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return vectors.mapInArrow(add_pivot_distances, _PIVOT_TABLE_SCHEMA)


def find_nearest_centroids(
    vectors: np.ndarray,
    vector_pivot_dists: np.ndarray,
    centroids: np.ndarray,
    centroid_pivot_dists: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid, squared distance and number of distance computations.

    `vector_pivot_dists` and `centroid_pivot_dists` hold the precomputed distances to each pivot.
    """
    lower_bounds = np.zeros((len(vectors), len(centroids)), np.float32)
    for vector_dist, centroid_dist in zip(
        vector_pivot_dists.T[:, :, None], centroid_pivot_dists.T, strict=True
    ):
        np.maximum(
            lower_bounds,
            np.abs(vector_dist - centroid_dist)
            - _ROUNDING * (vector_dist + centroid_dist),
            out=lower_bounds,
        )
    vectors, centroids = _promote_to_safe_dtype(vectors, centroids)
    nearest, *ranked_candidates = np.argsort(lower_bounds, axis=1).T
    min_sq_distances = _squared_norms(vectors - centroids[nearest])
    n_measured = np.ones(len(vectors), np.int32)
    active = np.arange(len(vectors))
    for candidates in ranked_candidates:
        active = active[
            lower_bounds[active, candidates[active]]
            <= np.sqrt(min_sq_distances[active].astype(float))
        ]
        if not len(active):
            break
        candidates = candidates[active]
        sq_distances = _squared_norms(vectors[active] - centroids[candidates])
        is_better = (sq_distances < min_sq_distances[active]) | (
            sq_distances == min_sq_distances[active]
        ) & (candidates < nearest[active])
        nearest[active[is_better]], min_sq_distances[active[is_better]] = (
            candidates[is_better],
            sq_distances[is_better],
        )
        n_measured[active] += 1
    return nearest, min_sq_distances, n_measured


def _search_batches(
    batches: Batches, centroids: np.ndarray, pivots: np.ndarray
) -> Iterator[tuple]:
    """Yield the IDs, vectors and `find_nearest_centroids` results for each pivot table slice."""
    centroid_pivot_dists = compute_pivot_distances(centroids, pivots)
    chunk_size = SLICE_CELLS // sum(centroids.shape) + 1
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            vectors = unpack_binary(chunk["vector"], pivots.dtype)[0].reshape(
                len(chunk), -1
            )
            vector_pivot_dists = unpack_binary(chunk["to_pivots"], np.float32)[
                0
            ].reshape(len(chunk), -1)
            yield chunk["vec_id"], vectors, *find_nearest_centroids(
                vectors, vector_pivot_dists, centroids, centroid_pivot_dists
            )


def _update_centroids(
    table: DataFrame, centroids: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    schema = to_pyarrow_schema(_CLUSTER_SUMS_SCHEMA)

    def compute_partial_sums(batches: Batches) -> Batches:
        totals = np.zeros(centroids.shape, object)
        cluster_sizes = np.zeros(len(centroids), np.int64)
        for _, vectors, nearest, *_ in _search_batches(batches, centroids, pivots):
            order = np.argsort(nearest)
            cluster_starts = np.flatnonzero(run_start_mask(nearest[order]))
            sums = np.add.reduceat(
                _promote_to_safe_dtype(vectors)[0][order], cluster_starts
            )
            totals[nearest[order[cluster_starts]]] += sums.astype(object)
            cluster_sizes += np.bincount(nearest, minlength=len(cluster_sizes))
        indices = np.nonzero(np.broadcast_to(cluster_sizes[:, None], totals.shape))
        digits = (totals[indices] // _SUM_SPLIT_BASE).tolist(), (
            totals[indices] % _SUM_SPLIT_BASE
        ).tolist()
        yield pa.RecordBatch.from_arrays(
            [*indices, cluster_sizes[indices[0]], *digits], schema=schema
        )

    partial_sums = table.mapInArrow(compute_partial_sums, _CLUSTER_SUMS_SCHEMA).groupBy(
        "cluster", "component"
    )
    new_centroids = centroids.copy()
    for cluster, component, cluster_size, high, low in partial_sums.sum(
        "members", "high", "low"
    ).collect():
        new_centroids[cluster, component] = (
            int(high) * _SUM_SPLIT_BASE + int(low)
        ) // cluster_size
    return new_centroids


def _assign_clusters(
    table: DataFrame, centroids: np.ndarray, pivots: np.ndarray
) -> DataFrame:
    schema = to_pyarrow_schema(_ASSIGNMENT_SCHEMA)

    def assign(batches: Batches) -> Batches:
        for ids, _, nearest, sq_distances, n_measured in _search_batches(
            batches, centroids, pivots
        ):
            columns = [
                ids,
                nearest.astype(np.int32),
                sq_distances.astype(np.int64),
                n_measured,
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return table.mapInArrow(assign, _ASSIGNMENT_SCHEMA)
