"""Tests for partitioning the corpus across tasks."""

from __future__ import annotations

from siltworks.llm import blocks
from siltworks.llm.lines import remove_repeated_lines
from tests.llm.corpus import documents, generate_text
from tests.support import values


def test_bucket_count_scales_with_input_without_changing_results(
    spark, tmp_path, monkeypatch, tiny_blocks
):
    documents(
        spark, [f"{generate_text(n, 50)}\nfooter" for n in range(60)]
    ).write.parquet(f"{tmp_path}/d")
    docs = spark.read.parquet(f"{tmp_path}/d")
    default_df = remove_repeated_lines(docs)
    monkeypatch.setattr(blocks, "BUCKET_BYTES", 100)
    small_buckets_df = remove_repeated_lines(docs)
    assert [df.rdd.getNumPartitions() for df in (default_df, small_buckets_df)] == [
        8,
        3 * blocks.BUCKETS_PER_FILE,
    ]
    assert values(default_df) == values(small_buckets_df)
