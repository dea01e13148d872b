"""Score texts with a log-bilinear language model and an add-one smoothed unigram baseline.

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Every training
token is counted and trained on, and every word has learned context and output embeddings (see
`log_bilinear`). The most frequent words have dedicated embedding rows. Other words are hashed by
suffix to a shared row, whose probability is divided among its words in proportion to their add-one
counts. Probabilities therefore sum to 1 over all observed words plus one unknown word per shared
row.

The word counts grow with the corpus, so they remain a DataFrame. A bounded number of the most
frequent words are broadcast, and only the rarer words of each batch are joined to the full table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, desc, expr, lit, pmod, xxhash64

from siltworks.llm import arrays
from siltworks.llm.identity import with_row_ids
from siltworks.llm.log_bilinear import LogBilinear, ModelShape, train
from siltworks.llm.scratch import stored
from siltworks.llm.tasks import Batches, run_parameter_mixing_step, map_texts, shared
from siltworks.llm.words import TokenizedTexts

# Embedding row layout: the end token, the most frequent words in order, then the shared rows.
END, FIRST_WORD = 0, 1
# Suffix length hashed to a shared row. Suffixes indicate a word's language and part of speech.
SUFFIX_BYTES = 3
# Tasks train independently, and their parameters are averaged at these percentages of the corpus.
# Short early rounds align the embedding dimensions, so later rounds average compatible models.
AVERAGING_SCHEDULE = (0, 10, 40, 100)
# Larger slices contain more duplicate words, which reduces counting and lookup work.
SLICE_BYTES = 2 << 20
# A task aggregates and flushes its buffered word counts once they exceed this many entries.
PENDING_WORDS = 1 << 19


@dataclass(frozen=True)
class Lexicon:
    """The most frequent training words by descending count, and their embedding row mapping."""

    words: pa.Array
    counts: np.ndarray
    own_rows: int
    shared_rows: int

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the lexicon, or -1 if it is absent."""
        return pc.index_in(words, self.words).fill_null(-1).to_numpy().astype(np.int64)

    def rows(self, words: pa.Array, ranks: np.ndarray) -> np.ndarray:
        """Return each word's embedding row."""
        rows = FIRST_WORD + ranks
        rare_indices = np.flatnonzero((ranks < 0) | (ranks >= self.own_rows))
        rows[rare_indices] = (
            FIRST_WORD
            + self.own_rows
            + _hash_to_shared_rows(words.take(rare_indices), self.shared_rows)
        )
        return rows


def _hash_to_shared_rows(words: pa.Array, rows: int) -> np.ndarray:
    raw, offsets = arrays.unpack_binary(words, np.uint8)
    suffixes = np.zeros(len(words), np.uint64)
    for offset_from_end in range(1, SUFFIX_BYTES + 1):
        suffixes = (
            suffixes << 8 | raw[np.maximum(offsets[1:] - offset_from_end, offsets[:-1])]
        )
    return (arrays.mix64(suffixes) % rows).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    # One row per distinct training word, with columns `word` and `seen` (its count).
    counts: DataFrame
    lexicon: Lexicon
    # The network's frequencies are the add-one word counts, summed per embedding row.
    network: LogBilinear
    texts: int
    # Total and distinct training token counts, including end tokens.
    tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame,
    own_rows: int = 8_191,
    shared_rows: int = 8_192,
    dimensions: int = 16,
    broadcast_words: int = 131_072,
) -> LanguageModel:
    """Count all tokens in `text` and train for one epoch. Null texts are treated as empty.

    The `own_rows` most frequent words get dedicated embeddings, and all others are hashed into
    `shared_rows` rows. `broadcast_words` only affects performance. Duplicate rows are counted each
    time, and frequency ties go to the word that sorts first.
    """
    docs = docs.select("doc_id", "text")
    counts = map_texts(
        docs.select("text"), "word binary, seen bigint", _count_words, SLICE_BYTES
    )
    counts, metrics = stored(
        counts.groupBy("word").agg(F.sum("seen").alias("seen")),
        "word-counts",
        words="coalesce(sum(seen), 0)",
    )
    n_texts = docs.count()
    n_words = metrics["words"]
    n_distinct = metrics["rows"]
    top_words, top_counts = _get_most_frequent_words(
        counts, n_words, max(broadcast_words, own_rows)
    )
    own_rows = min(own_rows, len(top_words))
    lexicon = Lexicon(
        top_words, top_counts, own_rows, min(shared_rows, n_distinct - own_rows + 1)
    )

    train_lexicon = replace(
        lexicon, words=top_words.take(np.arange(own_rows)), counts=top_counts[:own_rows]
    )
    train_lexicon = shared(docs.sparkSession, train_lexicon)
    shape = ModelShape(FIRST_WORD + own_rows + lexicon.shared_rows, dimensions)
    token_counts, distinct_counts = _count_by_embedding_row(
        counts, train_lexicon, shape
    )
    token_counts[END], distinct_counts[END] = n_texts, 1
    distinct_counts[FIRST_WORD + own_rows :] += 1
    params = _fit(
        docs, train_lexicon, shape, (token_counts + 1) / (token_counts + 1).sum()
    )
    # Unseen texts have more rare words than the training set, so scoring also smooths their mass.
    network = LogBilinear(params, token_counts + distinct_counts)
    return LanguageModel(
        counts, lexicon, network, n_texts, n_words + n_texts, n_distinct + bool(n_texts)
    )


def _count_words(batches: Batches) -> Iterator[Sequence]:
    def merge_counts(tables: list[pa.Table]) -> Sequence:
        totals = pa.concat_tables(tables).group_by("values", use_threads=False)
        totals = totals.aggregate([("counts", "sum")])
        return arrays.whole(totals["values"]), arrays.whole(totals["counts_sum"])

    pending = []
    for batch in batches:
        words = TokenizedTexts.of(batch["text"], lower=True).strings()
        pending.append(pa.Table.from_struct_array(words.value_counts()))
        if sum(map(len, pending)) > PENDING_WORDS:
            yield merge_counts(pending)
            pending = []
    if pending:
        yield merge_counts(pending)


def _get_most_frequent_words(
    counts: DataFrame, total: int, size: int
) -> tuple[pa.Array, np.ndarray]:
    # At most 128 * size words can pass this filter, which bounds the single-node sort.
    frequent = counts.where(col("seen") >= total / (128 * size))
    top = frequent.orderBy(desc("seen"), "word").limit(size).toArrow()
    return arrays.whole(top["word"]).cast(pa.binary()), top["seen"].to_numpy()


def _count_by_embedding_row(
    counts: DataFrame, lexicon: Callable[[], Lexicon], shape: ModelShape
) -> np.ndarray:
    """Return the total token count and the distinct word count for each embedding row."""

    def aggregate_partition(batches: Batches) -> Iterator[Sequence]:
        token_counts, distinct_counts = np.zeros((2, shape.tokens), np.int64)
        for batch in batches:
            rows = lexicon().rows(batch["text"], lexicon().ranks(batch["text"]))
            np.add.at(token_counts, rows, batch["seen"].to_numpy())
            np.add.at(distinct_counts, rows, 1)
        used_rows = np.flatnonzero(distinct_counts)
        yield used_rows, token_counts[used_rows], distinct_counts[used_rows]

    words = counts.withColumnRenamed("word", "text")
    partial_sums = map_texts(
        words,
        "row bigint, seen bigint, varieties bigint",
        aggregate_partition,
        SLICE_BYTES,
    )
    rows, *sum_columns = (
        partial_sums.groupBy("row").sum("seen", "varieties").toArrow().columns
    )
    totals = np.zeros((2, shape.tokens), np.int64)
    totals[:, rows.to_numpy()] = [column.to_numpy() for column in sum_columns]
    return totals


def _fit(
    docs: DataFrame,
    lexicon: Callable[[], Lexicon],
    shape: ModelShape,
    frequencies: np.ndarray,
) -> np.ndarray:
    def iter_examples(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            words = TokenizedTexts.of(batch["text"], lower=True)
            strings = words.strings()
            yield _build_trigrams(
                words, lexicon().rows(strings, lexicon().ranks(strings))
            )

    def train_partition(params: np.ndarray, batches: Batches) -> int:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        return train(shape, params, frequencies, iter_examples(batches), rng)

    params, bucket = shape.initial(), pmod(
        xxhash64("doc_id"), lit(AVERAGING_SCHEDULE[-1])
    )
    for start, end in pairwise(AVERAGING_SCHEDULE):
        round_docs = docs.where(bucket.between(start, end - 1)).select("text")
        params = run_parameter_mixing_step(round_docs, params, train_partition)
    return params


def _build_trigrams(words: TokenizedTexts, rows: np.ndarray) -> np.ndarray:
    """Stack each token with its two predecessors, left-padding each text with two end tokens."""
    targets = np.insert(rows, words.bounds[1:], END)
    previous = np.roll(targets, 1)
    return np.stack(
        (np.where(previous == END, END, np.roll(previous, 1)), previous, targets)
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each row.

    `n_known` counts the tokens seen in training. Both scores are the log10 probability of the full,
    untruncated text: `score` under the network and `base_score` under the add-one unigram baseline.
    A null or empty text consists of just the end token. Every row gets a result, even with a null
    or duplicate `doc_id`; other columns are ignored. Empty input produces empty output, and a model
    trained on empty input treats every token as unknown.
    """
    keyed = with_row_ids(docs).withColumn("no_word", concat_ws(" ", lit(""), "row_id"))
    joined = _score_common_words(keyed, model).join(model.counts, "word", "left")
    totals = joined.selectExpr("seen", "own.*", "explode(uses) AS row_id").groupBy(
        "row_id"
    )
    totals = totals.agg(
        expr("max(doc_id) AS doc_id"),
        expr("max(tokens) AS n_tokens"),
        expr("max(known) + count(seen) AS n_known"),
        expr("max(base) AS base"),
        expr("max(network) AS network"),
        expr("coalesce(sum(log10(seen + 1)), 0) AS rare"),
    )
    log_normalizer = log10(model.tokens + model.distinct_tokens + 1)
    return totals.selectExpr(
        "doc_id",
        "n_tokens",
        "n_known",
        f"base + rare - n_tokens * {log_normalizer!r}D AS base_score",
        "network + rare AS score",
        "power(10, -(network + rare) / n_tokens) AS perplexity",
    )


def _score_common_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each text with out-of-lexicon words treated as unknown, and emit those for lookup.

    Each rare `word` gets one row per batch, with a `row_id` in `uses` for each occurrence. A text's
    partial sums (`own`) use the placeholder join key `no_word`, which contains a space and so
    passes through the join unmatched.
    """
    lexicon = shared(docs.sparkSession, model.lexicon)
    network = shared(docs.sparkSession, model.network)
    n_texts = model.texts

    def score_partition(batches: Batches) -> Iterator[Sequence]:
        log_counts = np.append(np.log10(lexicon().counts + 1), 0)
        log_weights = np.log10(network().frequencies)
        for batch in batches:
            words = TokenizedTexts.of(batch["text"], lower=True)
            unique_words, codes = arrays.factorize(words.strings())
            ranks = lexicon().ranks(unique_words)
            ranks, rows = ranks[codes], lexicon().rows(unique_words, ranks)[codes]
            trigrams = _build_trigrams(words, rows)
            token_offsets = words.bounds + np.arange(len(words.bounds))
            row_log_probs = arrays.segment_sums(
                network().log_probabilities(trigrams), token_offsets
            ) / log(10)
            within_row_log_probs = arrays.segment_sums(
                log_counts[ranks] - log_weights[rows], words.bounds
            )
            fields = {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "tokens": words.counts + 1,
                "known": arrays.segment_sums(ranks >= 0, words.bounds) + bool(n_texts),
                "base": arrays.segment_sums(log_counts[ranks], words.bounds)
                + log10(n_texts + 1),
                "network": row_log_probs + within_row_log_probs,
            }
            row_ids = batch["row_id"]
            partial_sums = pa.record_batch(fields).to_struct_array()
            yield batch["no_word"], arrays.lists(
                row_ids, np.arange(len(batch) + 1)
            ), partial_sums

            rare_indices = np.flatnonzero(ranks < 0)
            rare_indices = rare_indices[np.argsort(codes[rare_indices])]
            run_starts = np.flatnonzero(arrays.run_start_mask(codes[rare_indices]))
            rare_row_ids = row_ids.take(
                arrays.parent_indices(words.counts)[rare_indices]
            )
            postings = arrays.lists(
                rare_row_ids, np.append(run_starts, len(rare_indices))
            )
            yield unique_words.take(
                codes[rare_indices[run_starts]]
            ), postings, pa.nulls(len(postings), partial_sums.type)

    schema = """word binary, uses array<bigint>,
        own struct<doc_id: bigint, tokens: bigint, known: bigint, base: double, network: double>"""
    return map_texts(docs, schema, score_partition, SLICE_BYTES)
