"""Vectorized word tokenization, hashing and span removal for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siltworks.llm.arrays import (
    counts_to_offsets,
    lists,
    mix64,
    pack_binary,
    concat_ranges,
    segment_sums,
    unpack_binary,
    whole,
)

# Lookup tables that flag which bytes belong to a word, one per tokenization mode.
NON_SPACE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_MASK = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# Zero-based word ranges within a text: `start` is inclusive and `end` is exclusive.
SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, indexed across the whole batch. Null texts have no words."""

    texts: pa.Array
    # The concatenated texts, each prefixed with a space, plus padding for 8-byte reads.
    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    # The index of each text's first word, followed by the total word count.
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, lower: bool = False, alphabet: bytes = NON_SPACE_MASK
    ) -> TokenizedTexts:
        """Tokenize `texts`. `lower` affects only A-Z, so locale and Unicode version don't matter."""
        raw, offsets = unpack_binary(texts, np.uint8)
        data = np.insert(raw, offsets[:-1], ord(" ")).tobytes() + b" " * 8
        data = data.lower() if lower else data
        is_word_byte = np.frombuffer(data.translate(alphabet), bool)
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts, ends = edges[0::2] + 1, edges[1::2] + 1
        bounds = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        return cls(whole(texts), data, starts, ends, bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def strings(self) -> pa.BinaryArray:
        """Return the bytes of each word."""
        edges = np.append(np.column_stack((self.starts, self.ends)), len(self.data))
        words_and_gaps = pack_binary(np.frombuffer(self.data, np.uint8), edges)
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each full word. Different seeds give independent hashes."""
        lengths = self.ends - self.starts
        hashes = self._hash_eight(self.starts, lengths, seed)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(1, extra_chunks)
        chunk_hashes = self._hash_eight(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets, seed
        )
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, counts_to_offsets(extra_chunks)[:-1]
        )
        return hashes

    def _hash_eight(
        self, starts: np.ndarray, remaining: np.ndarray, seed: int
    ) -> np.ndarray:
        """Hash chunks of up to eight bytes, mixing in their distance from the end of the word."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)[starts]
        chunks <<= (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)
        chunks ^= mix64((remaining + (seed << 32)).view(np.uint64))
        return mix64(chunks)

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of `window_size` words within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - window_size + 1, 0)
        )

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's maximal runs of words selected by `mask`, as `SPANS_SCHEMA`."""
        first_idx, last_idx, text_idx = self._runs(mask)
        endpoints = [
            first_idx - self.bounds[text_idx],
            last_idx + 1 - self.bounds[text_idx],
        ]
        spans = pa.StructArray.from_arrays(endpoints, ["start", "end"])
        return lists(spans, np.searchsorted(first_idx, self.bounds))

    def without(self, mask: np.ndarray) -> pa.StringArray:
        """Remove the runs of words selected by `mask`, leaving the surrounding text unchanged."""
        raw, offsets = unpack_binary(self.texts, np.uint8)
        first_idx, last_idx, text_idx = self._runs(mask)
        starts = self.starts[first_idx] - text_idx - 1
        ends = self.ends[last_idx] - text_idx - 1
        segment_lengths = np.diff(
            np.column_stack((starts, ends)).ravel(), prepend=0, append=len(raw)
        )
        retained = raw[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        removed_lengths = segment_sums(
            ends - starts, np.searchsorted(first_idx, self.bounds)
        )
        texts = pack_binary(
            retained, offsets - counts_to_offsets(removed_lengths)
        ).view(pa.string())
        return pc.if_else(self.texts.is_valid(), texts, None)

    def _runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        first_idx = np.flatnonzero(mask & ~continues_run[:-1])
        last_idx = np.flatnonzero(mask & ~continues_run[1:])
        return first_idx, last_idx, np.searchsorted(self.bounds, first_idx, "right") - 1


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` hashes by repeatedly combining two subwindows."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = mix64(hashes[:-step] * np.uint64(_GOLDEN_RATIO) + hashes[step:])
        current_size += step
    return hashes
