"""Test substring deduplication against brute-force sliding window counts."""

from __future__ import annotations

import random
from collections import Counter
from unittest.mock import Mock

import pytest

from siltworks.llm import substrings
from siltworks.llm.substrings import remove_repeated_passages
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words_of
from tests.support import create_df, get_query_plan, values


def reference_deduplicate_substrings(
    texts: list[str | None], min_words: int
) -> list[list[str]]:
    tokenized = [words_of(text) for text in texts]
    windows = [
        [tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)]
        for words in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    deduplicated = []
    for words, doc_windows in zip(tokenized, windows, strict=True):
        removed_indices = {
            i + k
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for k in range(min_words)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    return deduplicated


@pytest.mark.usefixtures("tiny_blocks")
@pytest.mark.parametrize(("min_words", "first_words"), [(35, 9), (11, 1), (3, 9)])
def test_removal_matches_brute_force(spark, min_words, first_words):
    rng = random.Random(min_words)
    passage = generate_text(1, 80).split()
    texts = [*EDGE_CASE_TEXTS, "again " * 35, "more " * 36, " ".join(passage).upper()]
    for size in (34, 35, 36, 17, 18, 70):
        shared_text = generate_text(size, size)
        texts += [
            f"{generate_text(size + 100, 5)}\t{shared_text}",
            shared_text.replace(" ", "\n ") + " end",
        ]
    texts += [" ".join(passage[:20]), " ".join(passage[20:40]), " ".join(passage)]
    texts += [" ".join(rng.choices("ab", k=60)) for _ in range(20)]
    rows = values(
        remove_repeated_passages(documents(spark, texts), min_words, first_words)
    )
    assert [words_of(row[1]) for row in rows] == reference_deduplicate_substrings(
        texts, min_words
    )
    for (_, text, n_words, n_removed, spans), original in zip(rows, texts, strict=True):
        assert n_words == len(words_of(original)) == n_removed + len(words_of(text))
        assert n_removed == sum(span.end - span.start for span in spans)
        assert n_removed or text == original


def test_doubling_stops_when_no_candidates_remain(spark, monkeypatch):
    checkpoint_spy = Mock(wraps=substrings.measured_checkpoint)
    monkeypatch.setattr(substrings, "measured_checkpoint", checkpoint_spy)
    docs_df = documents(
        spark, [f"{generate_text(seed, 300)} {generate_text(0, 10)}" for seed in (1, 2)]
    )
    assert values(remove_repeated_passages(docs_df, min_words=200), "n_removed") == [
        (0,),
        (0,),
    ]
    assert checkpoint_spy.call_count == 2


def test_handles_duplicate_rows_long_texts_and_column_collisions(spark):
    short_text = generate_text(1, 40)
    long_text = generate_text(2, 200_000)
    rows = [(1, short_text, "a", 1, 2.0)] * 2 + [
        (None, f"{long_text} {short_text}", None, None, None)
    ]
    docs_df = create_df(
        spark,
        "doc_id bigint, text string, block string, N_words int, place double",
        rows,
    )
    result_df = remove_repeated_passages(docs_df)
    assert result_df.columns[:5] == ["doc_id", "text", "block", "n_words", "place"]
    assert values(
        result_df, "doc_id", "text", "block", "n_words", "place", "n_removed"
    ) == [
        (None, f"{long_text} ", None, 200_040, None, 40),
        (1, "", "a", 40, 2.0, 40),
        (1, "", "a", 40, 2.0, 40),
    ]


def test_texts_are_never_shuffled(spark):
    plan = get_query_plan(
        remove_repeated_passages(documents(spark, [generate_text(1, 40)] * 2))
    )
    assert "Bucketed: true" in plan and plan.count("hashpartitioning") == 1
    assert not [
        table for table in spark.catalog.listTables() if "scratch" in table.name
    ]
