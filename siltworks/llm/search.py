"""Exact top-k inner product search with term-at-a-time scoring.

Queries are broadcast one bounded-size block at a time, so the search does not shuffle the corpus.
Each task builds an inverted index per shard, scatters each term's weighted postings into dense
score arrays, and selects the top k with `np.partition`. Only each task's top hits are shuffled and
merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lit, pmod, row_number, xxhash64

from siltworks.llm.arrays import run_start_mask, whole
from siltworks.llm.identity import is_unique_key
from siltworks.llm.passes import compute_in_passes
from siltworks.llm.tasks import Batches, to_pyarrow_schema
from siltworks.session import measured_checkpoint

# Target size of a query block or corpus shard, counted as vector components plus one per vector.
TILE_ENTRIES = 1 << 19
# Approximate number of scores accumulated at a time.
SCORE_CELLS = 1 << 16

_HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_EXCLUDED_SCORE = np.iinfo(np.int64).min
# Scores are clipped to plus or minus this value.
_INT64_MAX = np.iinfo(np.int64).max


def quantize_sparse_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and a sparse integer `vector`, quantizing each x to floor(`scale` * x).

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    entries_expr = f"transform(embedding, (x, term) -> (term, floor({scale} * double(x)) AS weight))"
    vector_expr = (
        f"map_from_entries(filter({entries_expr}, entry -> entry.weight <> 0))"
    )
    return (
        embeddings.select("vec_id", "embedding")
        .where(is_finite)
        .selectExpr("vec_id", f"{vector_expr} AS vector")
    )


def find_top_k_matches(
    queries: DataFrame, corpus: DataFrame, k: int = 5, exclude_self: bool = True
) -> DataFrame:
    """Return `query_id`, `rank` (1-based), `vec_id` and `score` for each query's top `k` matches.

    Both tables have `vec_id` and `vector`, a map from integer terms to integer weights; other
    columns are ignored. The score is the inner product, so `corpus` rows that share no term with a
    query, including empty vectors, are ranked with a score of 0. Ties are broken by the smaller
    `vec_id`. With `exclude_self`, a query never matches the row with the same id.

    Rows with a null id or vector are dropped, and null weights are treated as 0. Rows are
    deduplicated by id deterministically. If either table is empty, so is the result. Scores are
    exact, and 64-bit overflow raises an error only for a score that would be returned.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    queries, num_blocks = _prepare_vectors(queries)
    corpus, _ = _prepare_vectors(corpus)
    schema = to_pyarrow_schema(_HIT_SCHEMA)

    def search_block(block: Broadcast) -> DataFrame:
        def search_partition(batches: Batches) -> Batches:
            top_hits = np.empty((3, 0), np.int64)
            for shard in _iter_shards(batches):
                top_hits = _merge_top_k(
                    np.hstack(
                        (top_hits, _search_shard(block.value, shard, k, exclude_self))
                    ),
                    k,
                )
            yield pa.RecordBatch.from_arrays(list(top_hits), schema=schema)

        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        hits = corpus.mapInArrow(search_partition, _HIT_SCHEMA).withColumn(
            "rank", row_number().over(rank_window)
        )
        overflow_error = "raise_error('these weights are too large for 64-bit scores')"
        score_expr = f"IF(abs(score) < {_INT64_MAX}, score, {overflow_error}) AS score"
        return hits.where(col("rank") <= k).selectExpr(
            "query_id", "rank", "vec_id", score_expr
        )

    block_id = pmod(xxhash64("vec_id"), lit(num_blocks))
    query_blocks = (queries.where(block_id == i).toArrow() for i in range(num_blocks))
    return compute_in_passes(corpus.sparkSession, query_blocks, search_block)


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Return vectors deduplicated by id as term and weight arrays, and the number of blocks needed."""
    arrays_df = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL").selectExpr(
        "bigint(vec_id) AS vec_id",
        "CAST(map_keys(vector) AS array<bigint>) AS terms",
        "CAST(map_values(vector) AS array<bigint>) AS weights",
    )
    entry_count_expr = "coalesce(sum(size(terms) + 1), 1)"
    arrays_df, metrics = measured_checkpoint(arrays_df, entries=entry_count_expr)
    if not is_unique_key(arrays_df, "vec_id"):
        deduped_df = arrays_df.groupBy("vec_id").agg(
            expr("min(struct(terms, weights)) AS vector")
        )
        arrays_df, metrics = measured_checkpoint(
            deduped_df.select("vec_id", "vector.*"), entries=entry_count_expr
        )
    return arrays_df, ceil(metrics["entries"] / TILE_ENTRIES)


def _iter_shards(batches: Batches) -> Iterator[pa.Table]:
    """Yield a partition's vectors in bounded-size shards, each sorted by id."""
    for batch in batches:
        entry_counts = (
            pc.list_value_length(batch["terms"]).to_numpy().astype(np.int64) + 1
        )
        shard_starts = np.flatnonzero(
            run_start_mask((np.cumsum(entry_counts) - entry_counts) // TILE_ENTRIES)
        )
        for start, end in pairwise([*shard_starts, len(batch)]):
            yield pa.table(batch[start:end]).sort_by("vec_id")


def _merge_top_k(hits: np.ndarray, k: int) -> np.ndarray:
    """Keep the top `k` hits per query. The rows of `hits` are query id, vector id and score."""
    hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    return hits[:, np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) < k]


@dataclass(frozen=True)
class _InvertedIndex:
    """Maps each term to its postings: the rows that contain it and their weights."""

    ids: np.ndarray
    norms: np.ndarray
    terms: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Table) -> _InvertedIndex:
        term_lists = whole(vectors["terms"])
        terms = term_lists.flatten().to_numpy()
        rows = term_lists.value_parent_indices().to_numpy()
        weights = pc.list_flatten(vectors["weights"]).fill_null(0).to_numpy()
        norms = np.sqrt(np.bincount(rows, weights.astype(float) ** 2, len(vectors)))
        order = np.argsort(terms, kind="stable")
        term_starts = np.flatnonzero(run_start_mask(terms[order]))
        bounds = np.append(term_starts, len(order))
        ids = vectors["vec_id"].to_numpy()
        return cls(
            ids, norms, terms[order[term_starts]], bounds, rows[order], weights[order]
        )

    def __getitem__(self, term_index: int) -> tuple[np.ndarray, np.ndarray]:
        postings = slice(self.bounds[term_index], self.bounds[term_index + 1])
        return self.rows[postings], self.weights[postings]


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> np.ndarray:
    hits = [np.empty((3, 0), np.int64)]
    index = _InvertedIndex.of(shard)
    batch_size = SCORE_CELLS // len(shard) + 1
    for start in range(0, len(block), batch_size):
        queries = _InvertedIndex.of(block.slice(start, batch_size))
        is_self_match = (queries.ids[:, None] == index.ids) & exclude_self
        if queries.norms.max() * index.norms.max() < _INT64_MAX / 2:
            scores = _accumulate_scores(queries, index)
        else:
            exact_indexes = (
                replace(side, weights=side.weights.astype(object))
                for side in (queries, index)
            )
            scores = (
                _accumulate_scores(*exact_indexes)
                .clip(-_INT64_MAX, _INT64_MAX)
                .astype(np.int64)
            )
        scores[is_self_match] = _EXCLUDED_SCORE
        rows, columns = np.nonzero(_top_k_mask(scores, k) & ~is_self_match)
        hits.append(
            np.stack((queries.ids[rows], index.ids[columns], scores[rows, columns]))
        )
    return np.concatenate(hits, axis=1)


def _accumulate_scores(queries: _InvertedIndex, index: _InvertedIndex) -> np.ndarray:
    scores = np.zeros((len(queries.ids), len(index.ids)), index.weights.dtype)
    positions = np.searchsorted(index.terms, queries.terms)
    is_indexed = np.searchsorted(index.terms, queries.terms, "right") > positions
    for term in np.flatnonzero(is_indexed):
        (query_rows, query_weights), (corpus_rows, corpus_weights) = (
            queries[term],
            index[positions[term]],
        )
        if 4 * len(query_rows) * len(corpus_rows) < scores.size:
            scores[np.ix_(query_rows, corpus_rows)] += np.outer(
                query_weights, corpus_weights
            )
        else:
            # Scatter a very common term into dense vectors once, then add without fancy indexing.
            query_dense, corpus_dense = (
                np.zeros(size, scores.dtype) for size in scores.shape
            )
            query_dense[query_rows], corpus_dense[corpus_rows] = (
                query_weights,
                corpus_weights,
            )
            scores += np.outer(query_dense, corpus_dense)
    return scores


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the `k` highest scores in each row, breaking ties by lowest column index."""
    kth = max(scores.shape[1] - k, 0)
    thresholds = np.partition(scores, kth, axis=1)[:, kth, None]
    above = scores > thresholds
    tied = scores == thresholds
    return above | tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
