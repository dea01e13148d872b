"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

Each shard of the labelled texts runs the follow-the-regularised-leader updates of McMahan et al.
(2013), and the shard states are averaged after every pass. Scoring is a sparse dot product with a
fixed-size broadcast weight vector.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, lit, pmod, xxhash64

from siltworks.llm.arrays import (
    run_start_mask,
    mix64,
    parent_indices,
    sigmoid,
    segment_sums,
    unique_counts,
)
from siltworks.llm.tasks import (
    Batches,
    run_parameter_mixing_step,
    shared,
    with_computed,
)
from siltworks.llm.words import TokenizedTexts, window_hashes
from siltworks.session import checkpoint, measured_checkpoint

EXAMPLES_PER_SHARD = 4_000
# Longer texts are processed in chunks of about this size, split at whitespace.
STRETCH_BYTES = 1 << 20

# The first columns are reserved for the bias term and the text length bucket.
_RESERVED_FEATURES = 64
_SPACE_OR_END = re.compile(rb"\s|\Z")

# Word shape lookup table: letters and digits map to their character class, other bytes to themselves.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = ord("a")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class FeatureHasher:
    """Extracts hashed word and word-shape n-grams, a text length bucket and a bias term.

    A word's shape is the character class of its first and last byte, and whether it repeats the
    previous word. Shapes let patterns learned from low-quality text generalize to unseen words.
    """

    longest_gram: int = 2
    bits: int = 18

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return one sparse row per text in CSR form: column indices, values and row offsets.

        Each value is the square root of the n-gram's relative frequency, which normalizes for length.
        """
        rows = np.arange(len(texts))
        is_long = pc.binary_length(texts).fill_null(0).to_numpy() > STRETCH_BYTES
        words = TokenizedTexts.of(texts.take(pa.array(rows, mask=is_long)))
        word_counts, long_text_counts = words.counts, {}
        for row in np.flatnonzero(is_long):
            long_text_counts[row], word_counts[row] = self._in_stretches(
                texts[row].as_buffer()
            )
        length_buckets = 1 + np.log2(word_counts + 1).astype(np.int64)
        reserved_keys = rows << self.bits, rows << self.bits | length_buckets
        keys, counts = unique_counts(
            np.concatenate((*reserved_keys, *self._cells(words)))
        )
        for row, totals in long_text_counts.items():
            nonzero = np.flatnonzero(totals)
            insert_at = np.searchsorted(keys, row + 1 << self.bits)
            keys = np.insert(keys, insert_at, row << self.bits | nonzero)
            counts = np.insert(counts, insert_at, totals[nonzero])

        row_indices = keys >> self.bits
        columns = keys & (1 << self.bits) - 1
        values = np.sqrt(counts / np.maximum(word_counts, 1)[row_indices])
        values[columns < _RESERVED_FEATURES] = 1
        return columns, values, np.searchsorted(row_indices, np.arange(len(texts) + 1))

    def _cells(self, words: TokenizedTexts) -> Iterator[np.ndarray]:
        """Yield packed n-gram keys, with the text index in the high bits and the column in the low."""
        row_prefixes = parent_indices(words.counts) << self.bits
        for tokens in (words.hashes(), _hash_word_shapes(words)):
            for length in range(1, self.longest_gram + 1):
                starts = words.window_starts(length)
                hashes = window_hashes(tokens, length)[starts] >> 64 - self.bits
                yield row_prefixes[starts] | np.maximum(
                    hashes.view(np.int64), _RESERVED_FEATURES
                )

    def _in_stretches(self, text: pa.Buffer) -> tuple[np.ndarray, int]:
        """Return the per-column feature counts and word count of a long text, computed in chunks.

        Each chunk is prefixed with the last words of the previous one to capture n-grams that span
        the boundary. The overlap's own counts are subtracted to avoid double counting.
        """
        totals = np.zeros(1 << self.bits, np.int64)
        num_words = 0
        start = 0
        overlap = b""
        while start < len(text):
            end = _SPACE_OR_END.search(text, start + STRETCH_BYTES).start()
            for sign, chunk in (
                (-1, overlap),
                (1, overlap + text[start:end].to_pybytes()),
            ):
                words = TokenizedTexts.of(pa.array([chunk]))
                np.add.at(totals, np.concatenate(list(self._cells(words))), sign)
                num_words += sign * len(words)
            start = end
            overlap = b" ".join(words.strings()[-self.longest_gram :].to_pylist())
        return totals, num_words


def _hash_word_shapes(words: TokenizedTexts) -> np.ndarray:
    data = np.frombuffer(words.data, np.uint8)
    is_run_start = run_start_mask(words.hashes())
    is_run_start[words.bounds[:-1][words.counts > 0]] = True
    return mix64(
        _BYTE_CLASSES[data[words.starts]] << 16
        | _BYTE_CLASSES[data[words.ends - 1]] << 8
        | is_run_start
    )


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal. The state has two rows: adjusted gradient sums z and squared gradient sums n."""

    rate: float = 0.5
    damping: float = 1.0
    l1: float = 0.5
    l2: float = 0.1

    def weights(self, state: np.ndarray) -> np.ndarray:
        z, n = state
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.damping + np.sqrt(n)) / self.rate + self.l2)

    def learn(
        self, state: np.ndarray, columns: np.ndarray, values: np.ndarray, label: float
    ):
        """Update `state` in place with one example, whose columns must be distinct."""
        z, n = active_state = state.take(columns, axis=1)
        weights = self.weights(active_state)
        gradient = (sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.rate
        state[0, columns], state[1, columns] = z + gradient - sigma * weights, new_n


@dataclass(frozen=True)
class QualityClassifier:
    weights: np.ndarray
    longest_gram: int
    bits: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        columns, values, offsets = FeatureHasher(self.longest_gram, self.bits).of(texts)
        return sigmoid(segment_sums(self.weights[columns] * values, offsets))


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 200_000,
    passes: int = 3,
    features: FeatureHasher = FeatureHasher(),
    learner: FtrlOptimizer = FtrlOptimizer(),
) -> QualityClassifier:
    """Train a classifier to predict the 0/1 `label_col` of `labels` from `text`, joined on `doc_id`.

    At most `max_examples` labelled documents are sampled by a hash of their id. This limit allows
    the labels to be broadcast, so only sampled texts are shuffled. Null ids and labels are ignored.
    Documents are deduplicated by id and their labels averaged. With no examples, every score
    is 0.5.
    """
    labels_df = labels.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).dropna()
    labels_df = labels_df.groupBy("doc_id").agg(avg("label").alias("label"))
    labels_df, metrics = measured_checkpoint(
        labels_df.join(docs.groupBy("doc_id").agg(count("*").alias("rows")), "doc_id"),
        labelled="greatest(count(*), 1)",
        repeated="count_if(rows > 1)",
    )
    # Pre-filter by hash so that only about twice the sample size is sorted in a single partition.
    bucket = pmod(xxhash64("doc_id"), lit(metrics["labelled"]))
    sample_df = (
        labels_df.where(bucket < 2 * max_examples + 100)
        .orderBy(bucket, "doc_id")
        .limit(max_examples)
    )
    num_shards = ceil(min(metrics["labelled"], max_examples) / EXAMPLES_PER_SHARD)
    examples = docs.select("doc_id", "text").join(
        broadcast(sample_df.drop("rows")), "doc_id"
    )
    if metrics["repeated"]:
        examples = examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    examples = examples.repartition(num_shards, "doc_id").sortWithinPartitions(
        xxhash64("doc_id")
    )
    examples = checkpoint(examples.drop("doc_id"))

    def train_shard(state: np.ndarray, batches: Batches) -> int:
        num_examples = 0
        for batch in batches:
            columns, values, offsets = features.of(batch["text"])
            for (start, end), label in zip(
                pairwise(offsets), batch["label"].to_numpy()
            ):
                learner.learn(state, columns[start:end], values[start:end], label)
            num_examples += len(batch)
        return num_examples

    state = np.zeros((2, 1 << features.bits))
    for _ in range(passes):
        state = run_parameter_mixing_step(examples, state, train_shard)
    return QualityClassifier(
        learner.weights(state), features.longest_gram, features.bits
    )


def score_quality(docs: DataFrame, model: QualityClassifier) -> DataFrame:
    """Add or replace the `quality_score` column, the predicted probability of label 1.

    Only `text` is read, and it is never truncated. A null text is scored as an empty one, by its
    length alone. Duplicate rows get the same score, and empty input produces empty output.
    """
    get_classifier = shared(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> Sequence:
        return [get_classifier().scores(texts)]

    return with_computed(docs, "quality_score double", score_batch, "text")
