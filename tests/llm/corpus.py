"""Helpers for building small test corpora. All texts, URLs and labels are synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import arrow, create_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n",
    "One",
    "one",
    "É é İ ß",
    "no\u00a0break\u2003here\x1cor\x85there",
    "nul\x00inside \x00",
    "𝄞 東京 🙂",
    "1234 5678 !?",
    "abcdefgh abcdefghi abcdefghabcdefgh",
    "x" * 3_000,
]
_ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, words: int, alphabet: str = "abcdefghijkl") -> str:
    """Generate a reproducible sequence of random words that differs from seed to seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(words)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of texts, using each text's index as its doc_id."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts)).repartition(
        3
    )


def write_corpus_tables(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write all corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow(schema, rows_by_table.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
