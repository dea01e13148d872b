"""Pack tokenized documents into fixed-length training sequences, minimizing the sequence count.

Only documents longer than a sequence are split. Pieces are hash-partitioned into pools of a few
thousand, so every pool has the corpus's length distribution, and each pool is packed by bin
completion (see `bins`). Rounding up to whole sequences wastes less than one sequence per pool, out
of a thousand or so.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, collect_list, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from siltworks.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    pack_binary,
    concat_ranges,
)
from siltworks.llm.bins import pack_by_bin_completion
from siltworks.llm.identity import with_row_ids
from siltworks.llm.tasks import Batches, map_texts, shared
from siltworks.llm.tokens import CachingEncoder

# Larger slices contain more repeated words, which saves lookups.
SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class PackingConfig:
    """Search budget for bin packing. Every piece is placed regardless of the budget.

    `pool_pieces` is the approximate maximum pool size; None packs all pieces in a single task.
    The search in each pool evaluates one bin completion per piece plus `spare_fillings` more;
    None searches until the result is proven optimal, which can take exponential time.
    """

    pool_pieces: int | None = 8_192
    spare_fillings: int | None = 500


EXACT_PACKING = PackingConfig(pool_pieces=None, spare_fillings=None)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = 2048,
    end_id: int = 0,
    effort: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Split documents with `tokenize_and_chunk` and assign them to sequences with `pack_pieces`."""
    pieces = tokenize_and_chunk(docs, tokenizer_file, capacity, end_id)
    return pack_pieces(
        pieces, capacity, piece_count_upper_bound(docs, capacity), effort
    )


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str | Path, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split it into pieces of up to `capacity` tokens.

    Returns `doc_id`, `piece` (0-based), `start` (token offset in the document), `length`, `ids`
    (little-endian unsigned 32-bit integers) and `row_id`. A null or empty text yields only the end
    token, and other columns are ignored. Every row is treated as a document, even if its integer
    `doc_id` is null or duplicated. A document's pieces share a `row_id`, which also spreads
    duplicate rows across pools. Texts are never truncated.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    get_encoder = shared(docs.sparkSession, CachingEncoder.load(tokenizer_file))

    def chunk_batches(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            ids, bounds = get_encoder().encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            doc_lengths = np.diff(bounds) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = parent_indices(piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            starts = piece_indices * capacity
            lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
            doc_ids = batch["doc_id"].take(doc_indices)
            row_ids = batch["row_id"].take(doc_indices)
            yield doc_ids, piece_indices, starts, lengths, pack_binary(
                ids, counts_to_offsets(lengths)
            ), row_ids

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary, row_id bigint"
    return map_texts(with_row_ids(docs), schema, chunk_batches, SLICE_BYTES)


def piece_count_upper_bound(docs: DataFrame, capacity: int) -> int:
    """Return an upper bound on the piece count without tokenizing, assuming one token per byte."""
    count_expr = f"count(*) + coalesce(sum(octet_length(text) DIV {capacity}), 0)"
    return docs.selectExpr(count_expr).first()[0]


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    estimated_count: int | None = None,
    effort: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Add `sequence_id` and `offset` to `pieces`, replacing existing columns with those names.

    A sequence's pieces are contiguous from offset 0 and total at most `capacity` tokens.
    `estimated_count` is a rough upper bound on the number of pieces; passing it avoids a count.
    The result is independent of input partitioning: pieces of equal length are ordered by `doc_id`
    and `piece`. Duplicate rows are each placed, and empty input produces empty output.
    """
    num_pools, extra_budget = 1, (
        inf if effort.spare_fillings is None else effort.spare_fillings
    )
    if effort.pool_pieces is not None:
        num_pools += (
            pieces.count() if estimated_count is None else estimated_count
        ) // effort.pool_pieces
    pieces = pieces.drop("sequence_id", "offset")
    sort_keys = ["length", "doc_id", "piece"]
    pooled_df = pieces.select(
        struct("*").alias("row"), *sort_keys, xxhash64("*").alias("digest")
    )
    pooled_df = pooled_df.withColumn("pool", pmod("digest", lit(num_pools)))
    schema = (
        StructType([pooled_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([(key, "ascending") for key in (*sort_keys, "digest")])
        bin_indices, offsets = _compute_placements(
            pool["length"].to_pylist(), capacity, extra_budget
        )
        sequence_ids = bin_indices * num_pools + pool["pool"][0].as_py()
        packed = pool.select(["row"]).append_column("sequence_id", [sequence_ids])
        return packed.append_column("offset", [offsets])

    return (
        pooled_df.groupBy("pool")
        .applyInArrow(pack_pool, schema)
        .select("row.*", "sequence_id", "offset")
    )


def _compute_placements(
    sorted_lengths: list[int], capacity: int, extra_budget: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and offset for each length. Lengths must be sorted ascending."""
    if not 0 < sorted_lengths[0] <= sorted_lengths[-1] <= capacity:
        raise ValueError(f"every piece has from 1 to {capacity} tokens")
    bins = pack_by_bin_completion(
        sorted_lengths, capacity, len(sorted_lengths) + extra_budget
    )
    counts = np.array([len(sizes) for sizes in bins])
    lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_indices = parent_indices(counts)
    starts = counts_to_offsets(lengths)[:-1]
    offsets = starts - starts[counts_to_offsets(counts)[bin_indices]]
    order = np.argsort(lengths, kind="stable")
    return bin_indices[order], offsets[order]


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with `length`, `ids`, and per-piece `doc_ids` and `offsets`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    return sequences.selectExpr(
        "sequence_id",
        "length",
        "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
