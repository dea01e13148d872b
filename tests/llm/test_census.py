"""Tests for direct and relayed corpus-wide key counts, checked against collections.Counter."""

from __future__ import annotations

from collections import Counter
from math import ceil, log2

import pytest

from siltworks.llm.blocks import REQUEST_SCHEMA, DocumentBlocks, get_block_id
from siltworks.llm.census import ShardedKeyCounter, hashes_to_keys
from siltworks.llm.words import TokenizedTexts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words_of
from tests.support import get_query_plan


@pytest.mark.usefixtures("tiny_blocks")
@pytest.mark.parametrize(
    "census", [ShardedKeyCounter(shards=5), ShardedKeyCounter(shards=9, lanes=3)]
)
def test_returns_corpus_frequency_for_every_word(spark, census):
    def build_requests(block):
        return census.ask(
            get_block_id(block),
            hashes_to_keys([TokenizedTexts.of(block["text"]).hashes()]),
        )

    def read_frequencies(block, block_replies):
        words = TokenizedTexts.of(block["text"])
        return words.strings(), census.frequencies(
            hashes_to_keys([words.hashes()]), block_replies
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *(f"the {generate_text(seed, 20, 'ab')}" for seed in range(300)),
    ]
    blocks = DocumentBlocks.of(documents(spark, texts))
    assert blocks.rows.select("block").distinct().count() > 20
    replies = census.replies(
        blocks.map(REQUEST_SCHEMA, build_requests), hashes_per_key=1
    )
    frequencies_df = blocks.map("word string, frequency int", read_frequencies, replies)
    counts = Counter(word for text in texts for word in words_of(text))
    expected = {(word, ceil(4 * log2(count))): count for word, count in counts.items()}
    assert Counter(map(tuple, frequencies_df.collect())) == expected
    assert ("ReusedExchange" in get_query_plan(frequencies_df)) == bool(census.lanes)
