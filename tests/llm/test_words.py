"""Tests for the vectorised tokenizer, using regular expressions as the reference."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from siltworks.llm.tasks import slice_by_bytes
from siltworks.llm.words import ALPHANUMERIC_MASK, TokenizedTexts, window_hashes
from tests.llm.corpus import EDGE_CASE_TEXTS, lowercase_ascii, words_of

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAb \n\x0b\x00é.𝄞", max_size=40), max_size=6
)


def create_sliced_array(texts: list[str | None]) -> pa.Array:
    return pa.array(["before", *texts, "after"], pa.string())[1:-1]


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_tokenization_matches_regex(texts):
    default_tokens = TokenizedTexts.of(create_sliced_array(texts))
    assert default_tokens.counts.tolist() == [len(words_of(text)) for text in texts]
    assert default_tokens.strings().to_pylist() == [
        w.encode() for text in texts for w in words_of(text)
    ]
    lowercase_tokens = TokenizedTexts.of(
        create_sliced_array(texts), lower=True, alphabet=ALPHANUMERIC_MASK
    )
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    expected = [
        word.encode()
        for text in texts
        for word in re.findall(pattern, lowercase_ascii(text))
    ]
    assert lowercase_tokens.strings().to_pylist() == expected


@given(TEXTS_STRATEGY, st.integers(1, 7))
@settings(deadline=None)
def test_window_hashes_are_equal_iff_windows_are_equal(texts, length):
    texts = [*texts, *EDGE_CASE_TEXTS]
    words = TokenizedTexts.of(create_sliced_array(texts))
    hashes = window_hashes(words.hashes(), length)[words.window_starts(length)].tolist()
    token_lists = map(words_of, texts)
    windows = [
        tuple(tokens[n : n + length])
        for tokens in token_lists
        for n in range(len(tokens) - length + 1)
    ]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_word_hash_depends_on_every_byte_and_byte_order():
    variants = ["a" * n + "b" + "a" * (40 - n) for n in range(41)]
    variants += ["a" * 8 + "b" * 8, "b" * 8 + "a" * 8, "a\x00", "\x00a", "a"]
    words = TokenizedTexts.of(pa.array(variants))
    assert len({*words.hashes(), *words.hashes(seed=1)}) == 2 * len(variants)


def test_masked_spans_are_removed_and_do_not_cross_text_boundaries():
    words = TokenizedTexts.of(create_sliced_array(["a b\nc d", None, "é  f ", ""]))
    mask = np.array([False, True, True, True, True, False])
    assert words.without(mask).to_pylist() == ["a ", None, "  f ", ""]
    spans = [
        [tuple(span.values()) for span in text_spans]
        for text_spans in words.spans(mask).to_pylist()
    ]
    assert spans == [[(1, 4)], [], [(0, 1)], []]


def test_slice_by_bytes_covers_all_rows_without_splitting_texts():
    texts = pa.array(["x" * 500, None, "y", "z" * 10, ""])
    assert [(part.start, part.stop) for part in slice_by_bytes(texts, 140)] == [
        (0, 1),
        (1, 4),
        (4, 5),
    ]
    assert not list(slice_by_bytes(texts[:0]))
