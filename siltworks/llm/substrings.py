"""Remove long duplicate passages, detected by repeatedly doubling the window length.

A window of words can be a duplicate only if both of its halves are. Short windows are therefore
counted across the corpus first, and only adjacent duplicates are merged into windows of twice the
length and counted again. This continues until no candidates remain or the windows reach the
removal length. Longer duplicates need no further level, because those windows already cover them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from siltworks.llm.arrays import coverage_mask, segment_sums, unpack_binary
from siltworks.llm.blocks import REQUEST_SCHEMA, DocumentBlocks, get_block_id
from siltworks.llm.census import ShardedKeyCounter, hashes_to_keys
from siltworks.llm.words import SPANS_SCHEMA, TokenizedTexts, window_hashes
from siltworks.session import measured_checkpoint


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, first_words: int = 9
) -> DataFrame:
    """Remove every word covered by a window of `min_words` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are
    removed, including repeats within one document, and duplicates are detected on the original
    input. `first_words` is the window length of the first level and affects only performance.

    Returns `docs` with the passages removed from `text`, plus `n_words` (before removal),
    `n_removed` and `removed_spans`, which overwrite existing columns of the same name. Null text
    stays null and has no words. Each row is a separate document regardless of `doc_id`, so
    duplicate rows count as repeats of each other. Texts are never truncated, and empty input
    produces empty output.
    """
    if min(min_words, first_words) < 1:
        raise ValueError("a window has at least one word")
    blocks = DocumentBlocks.of(docs)
    level = _DoublingLevel(
        min(first_words, min_words), min_words, ShardedKeyCounter.of(blocks)
    )
    requests = blocks.map(REQUEST_SCHEMA, partial(_request_all_window_counts, level))
    while True:
        responses, metrics = measured_checkpoint(
            level.census.replies(requests, level.hashes_per_key),
            survivors="count_if(found)",
        )
        if level.is_last or not metrics["survivors"]:
            break
        requests = blocks.map(
            REQUEST_SCHEMA, partial(_request_doubled_window_counts, level), responses
        )
        level = level.doubled()
    schema = (
        f"text string, n_words bigint, n_removed bigint, removed_spans {SPANS_SCHEMA}"
    )
    return blocks.with_computed(
        schema, partial(_remove_repeated_windows, level), responses
    )


@dataclass(frozen=True)
class _DoublingLevel:
    length: int
    last_length: int
    census: ShardedKeyCounter

    @property
    def is_last(self) -> bool:
        return self.length == self.last_length

    @property
    def hashes_per_key(self) -> int:
        """Two hashes at the last level; one earlier, where a collision only adds a candidate."""
        return 2 if self.is_last else 1

    def doubled(self) -> _DoublingLevel:
        """Return the next level. At the last level, the two halves of a window may overlap."""
        return _DoublingLevel(
            min(2 * self.length, self.last_length), self.last_length, self.census
        )

    def ask(
        self, block: pa.Table, words: TokenizedTexts, starts: np.ndarray
    ) -> Sequence:
        """Build count requests for the windows at `starts`, plus a bitmap row recording `starts`."""
        block_id = get_block_id(block)
        block_ids, shard_ids, keys, counts = self.census.ask(
            block_id, self._keys(words, starts)
        )
        is_start = np.zeros(len(words), bool)
        is_start[starts] = True
        return (
            np.append(block_ids, block_id),
            np.append(shard_ids, ~block_id),
            pa.concat_arrays([keys, pa.array([b""])]),
            pa.concat_arrays([counts, pa.array([np.packbits(is_start).tobytes()])]),
        )

    def repeats(self, words: TokenizedTexts, received: pa.Table) -> np.ndarray:
        """Return the start positions of the requested windows that occur more than once."""
        start_bitmap = received.filter(received["shard"].to_numpy() < 0)["values"]
        starts = np.flatnonzero(np.unpackbits(unpack_binary(start_bitmap, np.uint8)[0]))
        return starts[self.census.frequencies(self._keys(words, starts), received) > 0]

    def _keys(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        seeds = range(self.hashes_per_key)
        return hashes_to_keys(
            [window_hashes(words.hashes(seed), self.length)[starts] for seed in seeds]
        )


def _request_all_window_counts(level: _DoublingLevel, block: pa.Table) -> Sequence:
    words = TokenizedTexts.of(block["text"])
    return level.ask(block, words, words.window_starts(level.length))


def _request_doubled_window_counts(
    level: _DoublingLevel, block: pa.Table, received: pa.Table
) -> Sequence:
    words = TokenizedTexts.of(block["text"])
    next_level = level.doubled()
    is_repeated = np.zeros(len(words), bool)
    is_repeated[level.repeats(words, received)] = True
    starts = words.window_starts(next_level.length)
    both_halves_repeat = (
        is_repeated[starts] & is_repeated[starts + next_level.length - level.length]
    )
    return next_level.ask(block, words, starts[both_halves_repeat])


def _remove_repeated_windows(
    level: _DoublingLevel, block: pa.Table, received: pa.Table
) -> Sequence:
    words = TokenizedTexts.of(block["text"])
    starts = level.repeats(words, received)
    is_removed = coverage_mask(starts, starts + level.length, len(words))
    return (
        words.without(is_removed),
        words.counts,
        segment_sums(is_removed, words.bounds),
        words.spans(is_removed),
    )
