"""Tests for line deduplication, checked against brute-force line counts."""

from __future__ import annotations

import random
from collections import Counter
from unittest.mock import Mock

import pytest

from siltworks.llm import lines
from siltworks.llm.lines import remove_repeated_lines
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, lowercase_ascii, generate_text
from tests.support import create_df, values


def reference_deduplicate_lines(
    texts: list, min_documents: int, min_chars: int, keep_first: bool
) -> list[tuple]:
    def normalise(line: str) -> str:
        return lowercase_ascii(line.strip(" \t\n\x0b\x0c\r"))

    lines_by_doc = [(text or "").split("\n") for text in texts]
    doc_counts = Counter(
        key for doc_lines in lines_by_doc for key in set(map(normalise, doc_lines))
    )
    seen, rows = set(), []
    for doc_id, doc_lines in enumerate(lines_by_doc):
        retained_lines = []
        for line in doc_lines:
            is_common = (
                len(normalise(line)) >= min_chars
                and doc_counts[normalise(line)] >= min_documents
            )
            if not is_common or keep_first and normalise(line) not in seen:
                retained_lines.append(line)
            seen.add(normalise(line))
        text = None if texts[doc_id] is None else "\n".join(retained_lines)
        rows.append(
            (doc_id, text, len(doc_lines), len(doc_lines) - len(retained_lines))
        )
    return rows


def pages() -> list[str | None]:
    rng = random.Random(1)
    common_lines = [
        "Home",
        " HOME\r",
        "home\u00a0",
        "",
        "  ",
        "é",
        "É",
        "ééé",
        "All rights reserved.",
    ]
    line_pool = [*common_lines * 3, *(generate_text(seed, 4) for seed in range(60))]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 9))) for _ in range(80)]
    return [
        *texts,
        *EDGE_CASE_TEXTS,
        "\n".join(["only here"] * 30),
        *["nine"] * 9,
        *["ten\nten"] * 10,
    ]


@pytest.mark.usefixtures("tiny_blocks")
@pytest.mark.parametrize("options", [(10, 1, False), (10, 1, True), (2, 3, True)])
def test_removal_matches_brute_force(spark, options):
    deduped_df = remove_repeated_lines(documents(spark, pages()), *options)
    assert values(deduped_df) == reference_deduplicate_lines(pages(), *options)


def test_filter_false_positives_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(lines, "LINES_PER_WORD", 10_000)
    deduped_df = remove_repeated_lines(documents(spark, pages()), 2)
    assert values(deduped_df) == reference_deduplicate_lines(pages(), 2, 1, False)


def test_most_unique_lines_are_filtered_before_shuffle(spark, monkeypatch):
    confirmed_spy = Mock(wraps=lines._confirmed)
    monkeypatch.setattr(lines, "_confirmed", confirmed_spy)
    texts = [
        "\n".join(f"line {n} of {doc}" for n in range(100)) + "\nmenu"
        for doc in range(200)
    ]
    assert values(remove_repeated_lines(documents(spark, texts)), "sum(n_dropped)") == [
        (200,)
    ]
    assert confirmed_spy.call_args.args[0].count() < 200


def test_handles_duplicate_rows_null_ids_long_texts_and_column_collisions(spark):
    long_text = "\n".join(map(str, range(200_000)))
    rows = [(None, "menu", "a", 7), (5, "menu", "b", 7), (5, "menu", "b", 7)]
    rows.append((6, f"{long_text}\nmenu", None, None))
    docs = create_df(spark, "doc_id bigint, text string, key string, n_lines int", rows)
    assert values(remove_repeated_lines(docs, min_documents=4, keep_first=True)) == [
        (None, "", "a", 1, 1),
        (5, "", "b", 1, 1),
        (5, "menu", "b", 1, 0),
        (6, long_text, None, 200_001, 1),
    ]
