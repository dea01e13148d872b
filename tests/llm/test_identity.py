"""Tests for row IDs and for spreading heavily duplicated rows across tasks without data loss."""

from __future__ import annotations

from functools import partial

import pytest

from siltworks.llm import jaccard, lines, packing, search
from siltworks.llm.identity import with_row_ids
from siltworks.llm.queries import tokenizer_file
from tests.support import create_df, values

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def test_rejects_string_ids_before_any_task_runs(spark):
    docs = create_df(spark, "doc_id string, text string", [("a", "b")])
    pack = partial(packing.pack_documents, tokenizer_file=tokenizer_file())
    for operator in (jaccard.similarity_groups, lines.remove_repeated_lines, pack):
        with pytest.raises(TypeError, match="doc_id must be an integer, not string"):
            operator(docs)


def test_unique_non_null_doc_ids_are_reused_as_row_ids(spark):
    docs = create_df(
        spark,
        "doc_id int, text string, row_id string",
        [(7, "a", "x"), (-1, None, "x")],
    )
    assert values(with_row_ids(docs)) == [(-1, None, -1), (7, "a", 7)]


@pytest.mark.parametrize("odd", [(None, "c"), (1, "a"), (1, None)])
def test_generated_row_ids_are_independent_of_input_order(spark, odd):
    rows = [(1, "a"), (2, "b"), odd]
    forward, backward = (
        values(with_row_ids(create_df(spark, DOCUMENTS_SCHEMA, input_rows).coalesce(1)))
        for input_rows in (rows, rows[::-1])
    )
    assert forward == backward and {row[2] for row in forward} == {0, 1, 2}


def test_duplicate_rows_are_balanced_across_packing_pools(spark):
    docs = create_df(
        spark, DOCUMENTS_SCHEMA, [(n if n % 3 else 0, "a b") for n in range(900)]
    )
    packed_df = packing.pack_documents(
        docs, tokenizer_file(), 30, effort=packing.PackingConfig(100)
    )
    pool_counts_df = packed_df.groupBy(packed_df.sequence_id % 10).count()
    sizes = [size for (size,) in values(pool_counts_df, "count")]
    assert sum(sizes) == 900 and max(sizes) < 130


def test_vectors_are_deduplicated_before_tiling(spark, monkeypatch):
    monkeypatch.setattr(search, "TILE_ENTRIES", 10)
    rows = [(1, {0: 3 + n % 2}) for n in range(300)] + [(2, {0: 5})]
    vectors_df = create_df(spark, "vec_id bigint, vector map<bigint,bigint>", rows)
    prepared_df, num_partitions = search._prepare_vectors(vectors_df)
    assert (prepared_df.count(), num_partitions) == (2, 1)
    assert values(search.find_top_k_matches(vectors_df, vectors_df)) == [
        (1, 1, 2, 15),
        (2, 1, 1, 15),
    ]
