"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from siltworks.llm.queries import read
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_text,
    generate_text,
    write_corpus_tables,
)
from tests.support import create_df, values

BENCHMARK_TEXT = generate_text(99, 20)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    texts = {n: f"{generate_text(n, 100)}\nShared footer" for n in range(10)}
    texts |= {
        10: generate_text(10, 100),
        11: generate_text(10, 100),
        12: mutate_text(generate_text(10, 100), 1, 1),
    }
    texts |= {
        13: None,
        14: "12345",
        15: "shared FOOTER",
        16: BENCHMARK_TEXT,
        17: f"{generate_text(17, 50)} {BENCHMARK_TEXT}",
    }
    texts |= {18: generate_text(18, 3_000)}
    rows = [(n, text, "aa", "web", len(text or "")) for n, text in texts.items()]
    rows.append((19, generate_text(19, 20, "αβγδεζη"), None, "web", None))
    return write_corpus_tables(
        tmp_path_factory.mktemp("planted"),
        documents=rows,
        benchmark=[(1, BENCHMARK_TEXT)],
    )


def test_each_stage_drops_or_modifies_only_expected_documents(spark, planted):
    docs_df, outcomes = read(spark, planted, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, planted)
        before, after = (
            {row[0]: row for row in values(df)} for df in (docs_df, result_df)
        )
        assert result_df.dtypes == docs_df.dtypes and all(
            len(row[1]) == row[4] for row in after.values()
        )
        changed_ids = [doc_id for doc_id, row in after.items() if row != before[doc_id]]
        outcomes[name] = (sorted(before.keys() - after.keys()), changed_ids)
        docs_df = spark.createDataFrame(after.values(), docs_df.schema)
    assert outcomes == {
        "language_id": ([13, 14, 19], []),
        "line_dedup": ([15], list(range(1, 10))),
        "near_duplicates": ([11, 12], []),
        "decontamination": ([16], [17]),
    }


def test_run_packs_documents_that_pass_all_stages(spark, planted):
    pieces_df = corpus_pipeline.run(spark, planted)
    assert values(pieces_df.where("piece = 0"), "doc_id") == [
        (n,) for n in (*range(11), 17, 18)
    ]
    invariants = ("max(offset + length)", "bool_and(octet_length(ids) = 4 * length)")
    assert values(pieces_df, *invariants) == [(2048, True)]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_column_collisions(
    spark, planted, name, stage
):
    extra_columns = ["lang_score", "N_DROPPED", "component_id", "n_words", "length"]
    schema = ", ".join(
        ["doc_id bigint", *map("{} string".format, ["text", "lang", *extra_columns])]
    )
    rows = [
        (n or None, text, "aa" if text else None, *extra_columns)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = create_df(spark, schema, rows * 2)
    result_df = stage(spark, docs_df, planted)
    if name == "packing":
        assert result_df.where("piece = 0").count() == 2 * len(rows)
        return
    rows_with_letters = [row for row in rows if any(map(str.isalpha, row[1] or ""))]
    deduplicated_rows = [row for row in rows if row[0] and row[1] != "one"]
    expected = {
        "language_id": rows_with_letters * 2,
        "near_duplicates": deduplicated_rows,
    }.get(name, rows * 2)
    assert result_df.columns == docs_df.columns
    assert values(result_df) == values(create_df(spark, schema, expected))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_processes_long_texts_without_truncation(spark, planted, name, stage):
    long_text = generate_text(1, 150_000)
    texts = {
        "language_id": [
            long_text,
            f"{generate_text(2, 300)} {generate_text(3, 150_000, 'αβγδεζη')}",
        ],
        "line_dedup": [*["footer"] * 9, f"{long_text}\nfooter"],
        "near_duplicates": [
            long_text,
            f"{long_text[:500_000]} {generate_text(2, 70_000)}",
            f"another start {long_text}",
        ],
        "decontamination": [f"{long_text} {BENCHMARK_TEXT}"],
        "packing": ["a " * 300_000],
    }[name]
    rows = [(n, text, None if n else "aa") for n, text in enumerate(texts)]
    result_df = stage(
        spark,
        create_df(spark, "doc_id bigint, text string, lang string", rows),
        planted,
    )
    size_expr = "sum(length)" if name == "packing" else "sum(length(text))"
    assert (
        dict(values(result_df.groupBy("doc_id").agg(expr(size_expr))))
        == {
            "language_id": {0: len(long_text)},
            "line_dedup": {0: 6, 9: len(long_text)},
            "near_duplicates": dict(enumerate(map(len, texts[:2]))),
            "decontamination": {0: len(long_text) + 1},
            "packing": {0: 300_001},
        }[name]
    )


def test_drops_unlabelled_language_with_known_script(spark, sample_dir):
    docs_df = read(spark, sample_dir, "documents").selectExpr(
        "doc_id", "text", "nullif(lang, 'fr') AS lang", "lang AS truth"
    )

    def compute_retention_rates(**options) -> dict[str, float]:
        result_df = corpus_pipeline.keep_known_languages(
            spark, docs_df, sample_dir, **options
        )
        before, after = (
            dict(values(df.groupBy("truth").count())) for df in (docs_df, result_df)
        )
        return {lang: after.get(lang, 0) / count for lang, count in before.items()}

    retention_rates = compute_retention_rates()
    assert retention_rates.pop("fr") <= 0.1 and min(retention_rates.values()) >= 0.99
    assert [
        lang
        for lang, rate in compute_retention_rates(wanted=["de"]).items()
        if rate > 0.1
    ] == ["de"]


def test_keeps_texts_with_letters_when_no_language_labels_exist(spark, planted):
    docs_df = create_df(
        spark,
        "doc_id bigint, text string, lang string",
        [(1, "é", None), (2, "1", None)],
    )
    assert values(
        corpus_pipeline.keep_known_languages(spark, docs_df, planted), "doc_id"
    ) == [(1,)]


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus_tables(tmp_path)).collect() == []
