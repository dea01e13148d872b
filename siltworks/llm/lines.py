"""Remove boilerplate lines that many documents share, such as menus and licence notices.

Two Bloom filters track the lines seen at least once and at least twice. Only candidate lines that
match the second filter are shuffled, with their text, to count them exactly and to select the first
occurrence.

The filters grow with the corpus, so they are never collected or broadcast. Each block builds its
own sparse pair of filters, the pairs are merged by shard, and each block receives only the 64-bit
words of the seen-twice filter that its lines hash to.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from siltworks.llm import arrays
from siltworks.llm.blocks import (
    REQUEST_SCHEMA,
    DocumentBlocks,
    unpack_replies,
    get_block_id,
    compute_replies,
    requests,
)
from siltworks.llm.identity import require_integer_ids
from siltworks.llm.scratch import stored
from siltworks.operators.joins import lookup_join

# All bits of a line fall in one 64-bit word. These settings give a false positive rate of 1 in 200.
LINES_PER_WORD = 4
BITS_PER_LINE = 5
WORDS_PER_SHARD = 1 << 16

_FILTER_WORD_DTYPE = np.dtype([("once", np.uint64), ("twice", np.uint64)])
_CANDIDATE_SCHEMA = """key string, digest binary, block bigint, documents bigint, first_doc bigint,
    lines array<int>"""


def remove_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Drop lines whose key has >= `min_chars` characters and is in >= `min_documents` documents.

    Texts are split on line feeds. A line's key is the line trimmed of ASCII whitespace, with A-Z
    lowercased. With `keep_first`, the first occurrence of each key in the document with the lowest
    `doc_id` is kept.

    Returns `docs` with the remaining lines as `text`, plus `n_lines` (the original count) and
    `n_dropped`, which replace any existing columns of those names. A null or empty text counts as
    one empty line and is left unchanged. Each row is a separate document, so duplicate rows are
    each counted, and only one of them can hold the first occurrence. `doc_id` must be an integer,
    and nulls sort last. Texts are never truncated, and empty input produces empty output.
    """
    if min_documents < 2 or min_chars < 1:
        raise ValueError(
            "a repeated line is in at least two documents and is not blank"
        )
    require_integer_ids(docs)
    line_feeds = "octet_length(text) - octet_length(replace(text, chr(10)))"
    blocks = DocumentBlocks.of(docs, lines=f"coalesce(sum({line_feeds} + 1), 0)")
    read_lines = partial(_BlockLines, min_chars=min_chars)
    filter_size = blocks.measured["lines"] // LINES_PER_WORD + 1

    filters = blocks.map(
        REQUEST_SCHEMA,
        lambda block: _BloomFilters(read_lines(block), filter_size).requests(block),
    )
    seen_twice = compute_replies(
        filters, np.uint16, _FILTER_WORD_DTYPE, _get_seen_twice_bits
    )
    candidates, _ = stored(
        blocks.map(
            _CANDIDATE_SCHEMA,
            lambda block, received: _find_duplicate_candidates(
                block, read_lines(block), filter_size, received
            ),
            seen_twice,
        ),
        "suspected-lines",
    )
    lines_to_drop = _confirmed(candidates, min_documents, keep_first)
    return blocks.with_computed(
        "text string, n_lines bigint, n_dropped bigint", _drop_lines, lines_to_drop
    )


def _split_lines(block: pa.Table) -> pa.ListArray:
    return pc.split_pattern(arrays.whole(block["text"]).fill_null(""), "\n")


class _BlockLines:
    """The position, document index and key of each line in a block whose key meets `min_chars`."""

    def __init__(self, block: pa.Table, min_chars: int):
        lines = _split_lines(block)
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        self.places = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        self.owners = lines.value_parent_indices().to_numpy()[self.places]
        self.keys, self.numbers = arrays.factorize(keys.take(self.places))
        key_doc_pairs, _ = arrays.unique_counts(self.numbers * len(block) + self.owners)
        self.documents = np.bincount(key_doc_pairs // len(block))


class _BloomFilters:
    """The word index and bitmask of each key in a block, for Bloom filters of `size` words."""

    def __init__(self, lines: _BlockLines, size: int):
        keys = lines.keys.cast(pa.binary()).to_pylist()
        hashes = np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))
        self._documents = lines.documents
        self._words, self._word_of_key = np.unique(hashes % size, return_inverse=True)
        bit_positions = (
            arrays.mix64(hashes)[:, None]
            >> 6 * np.arange(BITS_PER_LINE, dtype=np.uint64)
            & 63
        )
        self._bits = np.bitwise_or.reduce(np.uint64(1) << bit_positions, axis=1)

    def requests(self, block: pa.Table) -> list:
        """Build shard requests from the nonzero words of the block's two local filters."""
        entries = np.empty(len(self._bits), _FILTER_WORD_DTYPE)
        entries["once"], entries["twice"] = self._bits, self._bits * (
            self._documents > 1
        )
        shards, shard_offsets = np.divmod(self._words, WORDS_PER_SHARD)
        merged = _merge_filter_words(self._word_of_key, entries)
        return requests(
            get_block_id(block), shards, shard_offsets.astype(np.uint16), merged
        )

    def suspected(self, received: pa.Table) -> np.ndarray:
        """Return a mask of the keys whose bits are all set in the corpus-wide seen-twice filter."""
        return (
            unpack_replies(received, np.uint64)[self._word_of_key] & self._bits
            == self._bits
        )


def _merge_filter_words(places: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Merge filter words by index.

    A `twice` bit is set if any entry has it in `twice`, or at least two entries have it in `once`.
    """
    merged = np.zeros(
        int(places.max(initial=0)) + bool(len(places)), _FILTER_WORD_DTYPE
    )
    np.bitwise_or.at(merged["once"], places, entries["once"])
    np.bitwise_or.at(merged["twice"], places, entries["twice"])
    for bit in np.uint64(1) << np.arange(64, dtype=np.uint64):
        bit_counts = np.bincount(
            places[entries["once"] & bit != 0], minlength=len(merged)
        )
        merged["twice"][bit_counts > 1] |= bit
    return merged


def _get_seen_twice_bits(places: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return _merge_filter_words(places, entries)["twice"][places]


def _find_duplicate_candidates(
    block: pa.Table, lines: _BlockLines, size: int, received: pa.Table
) -> Sequence:
    """Return one row per candidate key in the block, with its line positions sorted by `doc_id`."""
    is_candidate = _BloomFilters(lines, size).suspected(received)
    doc_ranks = pc.rank(block["doc_id"]).to_numpy()
    line_indices = np.flatnonzero(is_candidate[lines.numbers])
    line_indices = line_indices[
        np.lexsort((doc_ranks[lines.owners[line_indices]], lines.numbers[line_indices]))
    ]
    run_starts = np.flatnonzero(arrays.run_start_mask(lines.numbers[line_indices]))
    keys = lines.keys.filter(is_candidate)
    return (
        keys,
        [xxh3_128_digest(key) for key in keys.cast(pa.binary()).to_pylist()],
        np.full(len(run_starts), get_block_id(block)),
        lines.documents[is_candidate],
        block["doc_id"].take(lines.owners[line_indices[run_starts]]),
        arrays.lists(
            lines.places[line_indices], np.append(run_starts, len(line_indices))
        ),
    )


def _confirmed(suspects: DataFrame, min_documents: int, keep_first: bool) -> DataFrame:
    """Return `block` and the `lines` to drop for keys whose exact count reaches `min_documents`.

    Keys are counted by their full text, which is shuffled only once: the results are joined back to
    the blocks on a 128-bit digest.
    """
    totals = suspects.groupBy("digest", "key").agg(
        F.sum("documents").alias("total"),
        expr("min(struct(first_doc IS NULL, first_doc, block)).block AS first_block"),
    )
    repeated_keys = totals.where(col("total") >= min_documents).select(
        "digest", "first_block"
    )
    matched = lookup_join(suspects, repeated_keys, ["digest"], "inner", ["block"])
    keeps_first_line = lit(keep_first) & (col("block") == col("first_block"))
    lines = when(keeps_first_line, F.slice("lines", 2, F.size("lines"))).otherwise(
        col("lines")
    )
    return matched.select("block", lines.alias("lines"))


def _drop_lines(block: pa.Table, received: pa.Table) -> Sequence:
    lines = _split_lines(block)
    offsets = lines.offsets.to_numpy()
    keep_mask = np.ones(offsets[-1], bool)
    keep_mask[pc.list_flatten(received["lines"]).to_numpy()] = False
    n_lines = np.diff(offsets)
    n_kept = arrays.segment_sums(keep_mask, offsets)
    kept_lines = arrays.lists(
        lines.flatten().filter(keep_mask), arrays.counts_to_offsets(n_kept)
    )
    texts = pc.binary_join(kept_lines, pa.scalar("\n", block["text"].type))
    return pc.if_else(block["text"].is_valid(), texts, None), n_lines, n_lines - n_kept
