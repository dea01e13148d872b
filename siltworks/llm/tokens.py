"""Encode texts to token ids using a `tokenizers` file, tokenizing each distinct word only once."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from siltworks.llm.arrays import (
    counts_to_offsets,
    factorize,
    pack_binary,
    unpack_binary,
)
from siltworks.llm.tasks import slice_by_bytes
from siltworks.llm.words import TokenizedTexts

# Cache limits per Python worker: number of words and bytes per word (about 40 MB in total).
CACHED_WORDS = 1_000_000
CACHED_WORD_BYTES = 32
ID_TYPE = np.dtype("<u4")
# Longer texts are encoded in chunks of about this size, split at whitespace.
STRETCH_BYTES = 3 << 20

_SPACE = re.compile(rb"\s")
_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.large_binary()})
# Mixes words, punctuation and whitespace to detect whether tokenization depends on a word's context.
_PROBE_TEXT = " It's  a test,\n\nof the 12 3 \t WORDS . in\r\nété \u0301x 東 京 (New York) e.g. The end."


@dataclass(frozen=True)
class CachingEncoder:
    """A tokenizer with a per-process cache of token ids by word.

    If a tokenizer discards whitespace, a text's ids are the concatenation of its words' ids, and
    most words are cache hits. If it is also case-insensitive and splits on punctuation, texts can
    be normalized first (`simplified`), which raises the hit rate further. `load` detects these
    properties with a probe text. Other tokenizers fall back to encoding whole texts.
    """

    tokenizer: Tokenizer
    by_word: bool = False
    simplified: bool = False
    cache: list[pa.RecordBatch] = field(default_factory=list)

    @classmethod
    def load(cls, path: str | Path) -> CachingEncoder:
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        probe = pa.array([_PROBE_TEXT])
        expected_ids, _ = cls(tokenizer).encode(probe)
        for simplified in (True, False):
            if np.array_equal(
                cls(tokenizer, True, simplified).encode(probe)[0], expected_ids
            ):
                return cls(tokenizer, True, simplified)
        return cls(tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, without adding special tokens."""
        if not self.by_word:
            encodings = self.tokenizer.encode_batch_fast(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            packed_ids = [
                np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings
            ]
            return unpack_binary(pa.array(packed_ids, pa.large_binary()), ID_TYPE)
        chunks, chunk_offsets = _in_stretches(texts)
        id_arrays = [np.empty(0, ID_TYPE)]
        token_counts = np.zeros(len(chunks), np.int64)
        for chunk_slice in slice_by_bytes(chunks, STRETCH_BYTES):
            slice_ids, token_counts[chunk_slice] = self._encode_by_word(
                chunks[chunk_slice]
            )
            id_arrays.append(slice_ids)
        return np.concatenate(id_arrays), counts_to_offsets(token_counts)[chunk_offsets]

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        words = TokenizedTexts.of(
            _normalize_boundary_words(texts) if self.simplified else texts
        )
        distinct_words, codes = factorize(words.strings())
        ids, word_offsets = unpack_binary(
            self._look_up(distinct_words).take(codes), ID_TYPE
        )
        return ids, np.diff(word_offsets[words.bounds])

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of the distinct `words`, calling the tokenizer on cache misses."""
        cache_table = pa.Table.from_batches(self.cache, _CACHE_SCHEMA)
        # Build the hash table on the small word list and probe it with the cache, not vice versa.
        word_indices = pc.index_in(cache_table["word"], words)
        hit_indices = word_indices.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices] = False
        miss_indices = np.flatnonzero(is_miss)
        raw_words = words.take(miss_indices).to_numpy(zero_copy_only=False)
        decoded_words = np.array(
            [word.decode(errors="replace") for word in raw_words], object
        )
        order = np.argsort([word.isalpha() for word in decoded_words], kind="stable")
        packed_ids = [
            ids
            for batch in batched(decoded_words[order], 512)
            for ids in self._encode_words(batch)
        ]
        new_entries = pa.record_batch(
            [words.take(miss_indices[order]), packed_ids], schema=_CACHE_SCHEMA
        )
        self._remember(new_entries)
        ids = pa.concat_arrays(
            [
                *cache_table["ids"].filter(word_indices.is_valid()).chunks,
                new_entries["ids"],
            ]
        )
        return ids.take(np.argsort(np.append(hit_indices, miss_indices[order])))

    def _remember(self, entries: pa.RecordBatch) -> None:
        """Cache the short words in `entries`, clearing the cache first if it would overflow.

        Without eviction, rare words from a worker's first source would prevent the most frequent
        words of every later source or language from being cached.
        """
        is_short = pc.less_equal(pc.binary_length(entries["word"]), CACHED_WORD_BYTES)
        short_entries = entries.filter(is_short)[:CACHED_WORDS]
        if sum(map(len, self.cache)) + len(short_entries) > CACHED_WORDS:
            self.cache.clear()
        if len(short_entries):
            self.cache.append(short_entries)

    def _encode_words(self, words: tuple[str, ...]) -> list[bytes]:
        """Return the packed token ids of each word.

        Alphabetic words are faster to encode as one string, provided the pre-tokenizer splits none.
        """
        encode = partial(self.tokenizer.encode, add_special_tokens=False)
        encoding = encode(" ".join(words) if all(map(str.isalpha, words)) else "")
        if (
            not len(encoding)
            or encoding.token_to_word(len(encoding) - 1) != len(words) - 1
        ):
            encoding = encode(words, is_pretokenized=True)
        packed_ids = np.array(encoding.ids, ID_TYPE).tobytes()
        byte_offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * ID_TYPE.itemsize
        )
        return [packed_ids[start:end] for start, end in pairwise(byte_offsets.tolist())]


def _in_stretches(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split long texts at whitespace and return the chunks and each text's offsets into them."""
    raw_bytes, offsets = unpack_binary(texts, np.uint8)
    split_points = [0]
    while space_match := _SPACE.search(raw_bytes, split_points[-1] + STRETCH_BYTES):
        split_points.append(space_match.start())
    chunk_byte_offsets = np.union1d(offsets, split_points)
    return pack_binary(raw_bytes, chunk_byte_offsets), np.searchsorted(
        chunk_byte_offsets, offsets
    )


def _normalize_boundary_words(texts: pa.Array) -> pa.Array:
    """Lowercase word-initial capitals and separate periods and commas from the preceding word.

    This makes the first and last word of a sentence or clause match their mid-sentence form. A
    capital followed by a non-ASCII character is unchanged, as the two might combine differently.
    """
    raw_bytes, offsets = unpack_binary(texts, np.uint8)
    data = raw_bytes.copy()
    capital_indices = np.flatnonzero(data[1:-1] - ord("A") < 26) + 1
    capital_indices = capital_indices[
        (data[capital_indices - 1] <= ord(" ")) & (data[capital_indices + 1] < 128)
    ]
    data[capital_indices] += ord("a") - ord("A")
    punct_indices = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    punct_indices = punct_indices[data[punct_indices - 1] - ord("a") < 26]
    return pack_binary(
        np.insert(data, punct_indices, ord(" ")),
        offsets + np.searchsorted(punct_indices, offsets),
    )
