"""Test the queries on sample data, edge-case rows and empty tables."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from siltworks.definitions import load_sql_definitions
from siltworks.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    mutate_text,
    generate_text,
    write_corpus_tables,
)
from tests.support import values

SQL_DEFINITIONS = load_sql_definitions(queries)
QUERIES_WITHOUT_SQL = (
    "language_model_scores",
    "packed_pieces",
    "predicted_languages",
    "quality_scores",
    "url_verdicts",
)
QUERIES = {
    name: getattr(queries, name) for name in (*SQL_DEFINITIONS, *QUERIES_WITHOUT_SQL)
}


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    base_text = generate_text(1, 90)
    texts = [
        *EDGE_CASE_TEXTS * 10,
        *(f" {mutate_text(base_text, n, n % 3)}\r\n\tOne " for n in range(12)),
    ]
    vectors = [
        None,
        [],
        [None],
        [float("nan")],
        [1.0, float("inf")],
        [-0.001],
        [0.5, 0.25],
    ]
    # Use only a few distinct full-length vectors so that distances tie and some clusters stay empty.
    tied_embeddings = [
        (500 + n, [(n * i % 11 - 5) / 7 for i in range(64)], None) for n in range(40)
    ]
    return write_corpus_tables(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[
            (n - 9, text, [None, "aa"][n % 2], None, None)
            for n, text in enumerate(texts)
        ],
        labels=[(n, [None, 0, 1][n % 3], None) for n in range(60)],
        benchmark=[(2, base_text[:200]), (10, "one"), (3, None), (4, ""), (10, "one")],
        embeddings=[(10 * n, vectors[n % 7], None) for n in range(-10, 40)]
        + tied_embeddings,
        pages=[
            (n, url, None)
            for n, url in enumerate([*EDGE_CASE_TEXTS, "x://com/de/", "x://org/"])
        ],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(request, spark, name, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = QUERIES[name](spark, data_dir)
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = conn.sql(SQL_DEFINITIONS[name])
        assert result_df.columns == expected.columns
        assert Counter(values(result_df)) == Counter(expected.fetchall())


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_every_edge_case_row_has_non_null_result(spark, odd_corpus, name):
    result_pdf = QUERIES[name](spark, odd_corpus).drop("rule").toPandas()
    table, key = (
        ("pages", "page_id") if "page_id" in result_pdf else ("documents", "doc_id")
    )
    assert result_pdf.notna().all(axis=None)
    assert result_pdf[key].nunique() == queries.read(spark, odd_corpus, table).count()


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_produce_no_rows(spark, tmp_path, name):
    assert QUERIES[name](spark, write_corpus_tables(tmp_path)).collect() == []


def test_quality_and_language_accuracy_on_held_out_sample(spark, sample_dir):
    docs_df, labels_df = (
        queries.read(spark, sample_dir, name) for name in ("documents", "labels")
    )
    quality_df = queries.quality_scores(spark, sample_dir).join(labels_df, "doc_id")
    assert values(
        quality_df.where("held_out"), "avg(int(predicted = quality)) > 0.97"
    ) == [(True,)]
    languages_df = queries.predicted_languages(spark, sample_dir).join(
        docs_df, "doc_id"
    )
    assert values(
        languages_df.where("held_out"), "avg(int(lang_pred = lang)) > 0.98"
    ) == [(True,)]


def test_language_model_beats_baseline_on_held_out_sample(spark, sample_dir):
    held_out_df = queries.language_model_scores(spark, sample_dir).where("held_out")
    assert values(held_out_df, "sum(score - base_score) / sum(n_tokens) > 0.1") == [
        (True,)
    ]


def test_sample_packs_into_minimum_number_of_sequences(spark, sample_dir):
    pieces_df = queries.packed_pieces(spark, sample_dir)
    assert values(
        pieces_df, "count(DISTINCT sequence_id) - ceil(sum(length) / 2048)"
    ) == [(0,)]
