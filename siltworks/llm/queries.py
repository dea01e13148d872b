"""Queries that run each operator on a full table in a data directory, reporting texts as digests."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    crc32,
    get,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from siltworks.llm import packing, search, warc
from siltworks.llm.clustering import cluster_vectors, quantize_dense_vectors
from siltworks.llm.decontamination import remove_benchmark_passages
from siltworks.llm.jaccard import similarity_groups
from siltworks.llm.language import identify_languages, train_language_identifier
from siltworks.llm.language_model import score_texts, train_language_model
from siltworks.llm.lines import remove_repeated_lines
from siltworks.llm.quality import score_quality, train_quality_classifier
from siltworks.llm.scratch import ScratchTable
from siltworks.llm.substrings import remove_repeated_passages
from siltworks.llm.url_rules import ALLOW, BLOCK
from siltworks.llm.urls import classify_urls

SEQUENCE_TOKENS = 2048
TOKENIZER_NAME = "word_bpe_49k.json"
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by at least 80% Jaccard similarity of their five-word shingles."""
    return similarity_groups(read(spark, data_dir, "documents"), words=5, percent=80)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = read(spark, data_dir, "documents")
    held_out = _is_in_fold(1, of=3)
    model = train_quality_classifier(
        docs, read(spark, data_dir, "labels").where(~held_out)
    )
    score = col("quality_score")
    return score_quality(docs, model).select(
        "doc_id",
        held_out,
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner-product matches of every fiftieth embedding among all others."""
    vectors = search.quantize_sparse_vectors(
        read(spark, data_dir, "embeddings"), scale=256
    )
    return search.find_top_k_matches(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word windows that occur more than once and summarize each remaining text."""
    deduped_df = remove_repeated_passages(_read_texts(spark, data_dir), min_words=35)
    normalized_text = trim(
        regexp_replace("text", r"[\x09-\x0D][ \x09-\x0D]*| [ \x09-\x0D]+", " ")
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's placement."""
    docs = read(spark, data_dir, "documents")
    pieces = packing.tokenize_and_chunk(
        docs, tokenizer_file(tokenizer_dir), SEQUENCE_TOKENS
    )
    pieces = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    estimated_count = packing.piece_count_upper_bound(docs, SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS, estimated_count).drop("row_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a seventh of them from training."""
    docs = read(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=7)
    model = train_language_model(docs.where(~held_out))
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rules, falling back to a model trained on those rules."""
    classified_df = classify_urls(read(spark, data_dir, "pages"), URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of them from training."""
    docs = read(spark, data_dir, "documents")
    held_out = _is_in_fold(0, of=5)
    predictions_df = identify_languages(
        docs, train_language_identifier(docs.where(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out, "lang_pred", col("lang_score").alias("score")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination, matching ten-word spans or whole items."""
    items = read(spark, data_dir, "benchmark")
    return remove_benchmark_passages(
        _read_texts(spark, data_dir), items, min_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in at least ten documents and summarize each remaining text."""
    deduped_df = remove_repeated_lines(
        _read_texts(spark, data_dir), min_documents=10, min_chars=1
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", _sha256(col("text")).alias("kept_sha256")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC archives, deduplicating payloads of 100 bytes or more."""
    pages = read(spark, data_dir, "pages")
    folder = ScratchTable(spark, "archives").filled_by(
        lambda folder: warc.write_archives(pages, folder, min_revisit_bytes=100)
    )
    records = warc.filter_page_records(
        warc.read_archives(spark, folder, payloads=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 64-dimensional embeddings to eight clusters using ten iterations of exact k-means."""
    vectors = quantize_dense_vectors(
        read(spark, data_dir, "embeddings"), dimensions=64, scale=1024
    )
    result = cluster_vectors(vectors, k=8, rounds=10, seed=3)
    centroid_strings = lit(
        [",".join(map(str, centroid)) for centroid in result.centroids]
    ).cast("array<string>")
    clusters = result.sizes().select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
        _sha256(get(centroid_strings, "cluster")).alias("centroid_sha256"),
    )
    return result.assignments.join(broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", *clusters.columns[1:]
    )


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(folder: str | None = None) -> Path:
    """Return the path of the packing tokenizer in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of == fold).alias("held_out")


def _sha256(text: Column) -> Column:
    return sha2(coalesce(text, lit("")), 256)
