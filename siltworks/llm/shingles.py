"""Compute each document's word shingle set and its rare-shingle prefix for prefix filtering."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from siltworks.llm.arrays import (
    counts_to_offsets,
    run_start_mask,
    factorize,
    pack_binary,
    concat_ranges,
    segment_sums,
    whole,
)
from siltworks.llm.blocks import REQUEST_SCHEMA, DocumentBlocks, get_block_id
from siltworks.llm.census import ShardedKeyCounter, hashes_to_keys
from siltworks.llm.words import TokenizedTexts, window_hashes

_SUMMARY_SCHEMA = """doc_id bigint, block bigint, row bigint, size bigint, shared bigint,
    commonness double, fingerprint binary, prefix array<bigint>"""


def summarise_sets(blocks: DocumentBlocks, words: int, percent: int) -> DataFrame:
    """Summarise each document's shingle set for a similarity join with threshold `percent`.

    Returns one row per document, located by `block` and `row`.

    Shingles are sorted by ascending document frequency. Two similar sets must share a shingle in
    their first (100 - `percent`) %, so boilerplate, which sorts last, generates no candidate pairs.
    `prefix` holds those leading shingles, excluding any that are unique to the document. If none
    remain, as for most documents, no match is possible, and both `prefix` and the set's
    `fingerprint` are null.

    `size` is the number of shingles and `shared` the number that may also occur in other documents.
    `commonness` is higher for the original in a near-duplicate cluster than for its edited copies.
    """
    key_counter = ShardedKeyCounter.of(blocks)
    responses = key_counter.replies(
        blocks.map(
            REQUEST_SCHEMA, partial(_request_shingle_counts, words, key_counter)
        ),
        hashes_per_key=1,
    )
    return blocks.map(
        _SUMMARY_SCHEMA,
        partial(_summarise_block, words, key_counter, percent),
        responses,
    )


def with_shingles(rows: DataFrame, blocks: DocumentBlocks, words: int) -> DataFrame:
    """Add `shingles`, the sorted 64-bit hashes of the document at each row's `block` and `row`.

    Rows are routed to the blocks that hold their text, so shingle sets are computed on demand
    instead of being stored or shuffled in advance.
    """

    def attach_shingles(block: pa.Table, requested_rows: pa.Table) -> Sequence:
        distinct_rows, codes = factorize(whole(requested_rows["row"]))
        shingle_sets = pack_binary(
            *_build_shingle_sets(block["text"].take(distinct_rows), words)
        )
        return *requested_rows.columns, shingle_sets.take(codes)

    return blocks.map(f"{rows.schema.toDDL()}, shingles binary", attach_shingles, rows)


def _build_shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles and their offsets, padding short texts to one shingle."""
    words = TokenizedTexts.of(texts, lower=True)
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, length), 0)
    text_starts = counts_to_offsets(padded_lengths)[:-1]
    padded_hashes = np.zeros(padded_lengths.sum(), np.uint64)
    padded_hashes[concat_ranges(text_starts, words.counts)] = words.hashes()
    shingle_counts = np.maximum(padded_lengths - length + 1, 0)
    shingles = window_hashes(padded_hashes, length)[
        concat_ranges(text_starts, shingle_counts)
    ]
    offsets = counts_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = run_start_mask(shingles)
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return shingles[is_first_occurrence], counts_to_offsets(
        segment_sums(is_first_occurrence, offsets)
    )


def _request_shingle_counts(
    length: int, census: ShardedKeyCounter, block: pa.Table
) -> Sequence:
    shingles, _ = _build_shingle_sets(block["text"], length)
    return census.ask(get_block_id(block), hashes_to_keys([shingles]))


def _summarise_block(
    length: int,
    census: ShardedKeyCounter,
    percent: int,
    block: pa.Table,
    received: pa.Table,
) -> Sequence:
    shingles, offsets = _build_shingle_sets(block["text"], length)
    frequencies = census.frequencies(hashes_to_keys([shingles]), received)
    sizes = np.diff(offsets)
    unique_counts = segment_sums(frequencies == 0, offsets)
    prefix_ends = np.minimum(sizes * (100 - percent) // 100 + 1, sizes)
    fingerprints = [None] * len(block)
    prefixes = [None] * len(block)
    for row in np.flatnonzero(unique_counts < prefix_ends):
        doc_slice = slice(offsets[row], offsets[row + 1])
        prefix_indices = np.argsort(frequencies[doc_slice], kind="stable")[
            unique_counts[row] : prefix_ends[row]
        ]
        prefixes[row] = shingles[doc_slice][prefix_indices].view(np.int64)
        fingerprints[row] = xxh3_128_digest(shingles[doc_slice])
    mean_frequencies = segment_sums(frequencies, offsets) / np.maximum(sizes, 1)
    id_columns = block["doc_id"], block["block"], np.arange(len(block))
    return (
        *id_columns,
        sizes,
        sizes - unique_counts,
        mean_frequencies,
        fingerprints,
        prefixes,
    )
