"""Pipeline that turns raw documents into packed training sequences using `siltworks.llm` operators.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve their input columns. `doc_id` is an integer.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, when

from siltworks.llm.decontamination import remove_benchmark_passages
from siltworks.llm.jaccard import drop_near_duplicates
from siltworks.llm.language import identify_languages, train_language_identifier
from siltworks.llm.lines import remove_repeated_lines
from siltworks.llm.packing import pack_documents
from siltworks.llm.queries import SEQUENCE_TOKENS, read, tokenizer_file
from siltworks.llm.scratch import ScratchTable, scratch_scope

MIN_LANGUAGE_SCORE = 0.65
MAX_BENCHMARK_SHARE = 0.5

# Columns that the stages read or update. All other columns are passed through.
_PIPELINE_COLUMNS = ("doc_id", "text", "lang", "n_chars")


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents confidently identified as a known language, optionally limited to `wanted`.

    The model is trained on the `lang` labels. A text must be far more likely in its predicted
    language than in any other (ties are dropped), and about as likely as that language's training
    texts. Null, empty and letterless texts are dropped. A null or incorrect `lang` does not drop a
    row and is not corrected. If no row has a `lang`, no model can be trained and every text
    containing a letter is kept. Duplicate rows are kept or dropped together. Texts are never
    truncated, extra columns pass through regardless of name, and empty input yields empty output.
    """
    aliased_df = _alias_passthrough_columns(docs)
    model = train_language_identifier(aliased_df)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    keep_condition = col("lang_fits") & (col("lang_score") >= MIN_LANGUAGE_SCORE)
    if wanted is not None:
        keep_condition &= col("lang_pred").isin(list(wanted))
    return _restore_columns(
        identify_languages(aliased_df, model).where(keep_condition), docs
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in at least ten documents, and drop documents left blank as a result.

    The first occurrence of each line is kept; otherwise a text with ten copies would be removed
    entirely. Documents with no removed lines, including null and empty ones, are unchanged.
    Duplicate rows count as separate documents, and only one can hold the first occurrence. Texts
    are never truncated, extra columns pass through regardless of name, and empty input yields
    empty output.
    """
    cleaned_df = remove_repeated_lines(
        _alias_passthrough_columns(docs), min_documents=10, keep_first=True
    )
    filtered_df = cleaned_df.where((col("n_dropped") == 0) | col("text").rlike(r"\S"))
    return _restore_columns(_update_char_counts(filtered_df, "n_dropped"), docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping one row with each group's lowest `doc_id`.

    Null and blank texts never count as duplicates and are kept. Rows with a null `doc_id` are
    dropped. The 80% similarity threshold is inclusive. Texts are never truncated, extra columns
    pass through regardless of name, and empty input yields empty output.
    """
    return drop_near_duplicates(docs, words=5, percent=80)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in the `benchmark` table and drop mostly contaminated documents.

    Documents with no matching passage, including null and empty ones, are unchanged. A document
    that is exactly half benchmark text is kept. Duplicate rows are kept or dropped together. Texts
    are never truncated, extra columns pass through regardless of name, and empty input yields
    empty output.
    """
    cleaned_df = remove_benchmark_passages(
        _alias_passthrough_columns(docs), read(spark, sf_dir, "benchmark"), min_words=10
    )
    filtered_df = cleaned_df.where(col("n_hit") <= MAX_BENCHMARK_SHARE * col("n_words"))
    return _restore_columns(_update_char_counts(filtered_df, "n_hit"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence.

    A null or empty text yields only the end token, and long texts are split into as many chunks as
    needed. Duplicate rows are packed separately, and chunks of equal length are placed in `doc_id`
    order. Extra columns are ignored, and empty input yields empty output.
    """
    return pack_documents(docs, tokenizer_file(), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input yields empty output.

    Each stage's output is written to shared storage as Parquet and read back, so losing an executor
    only recomputes part of one stage. That output is deleted once the next stage has been written.
    A stage's scratch tables are deleted as soon as its own output is written.
    """
    docs = read(spark, sf_dir, "documents")
    previous_table = None
    for name, stage in STAGES:
        table = ScratchTable(spark, name)
        with scratch_scope():
            docs = table.write(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.remove()
        previous_table = table
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename passthrough columns so that operator output columns cannot overwrite them."""
    indexed_columns = enumerate(docs.columns)
    return docs.toDF(
        *(
            name if name in _PIPELINE_COLUMNS else f"carried_{i}"
            for i, name in indexed_columns
        )
    )


def _restore_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(*_alias_passthrough_columns(docs).columns).toDF(*docs.columns)


def _update_char_counts(df: DataFrame, removed_count_col: str) -> DataFrame:
    if "n_chars" not in df.columns:
        return df
    char_count = when(col(removed_count_col) > 0, char_length("text")).otherwise(
        col("n_chars")
    )
    return df.withColumn("n_chars", char_count)
