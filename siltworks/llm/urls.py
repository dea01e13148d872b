"""Filter URLs by rules, falling back to character-level language models where no rule matches.

Two variable-order Markov models are trained, one on the URLs that the rules allow and one on those
they block. A URL's `evidence` is its per-character log-likelihood ratio under the two models.
Platt scaling, fitted on held-out rule-labelled URLs, converts that score to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    crc32,
    exp,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from siltworks.llm.arrays import (
    counts_to_offsets,
    run_start_mask,
    concat_ranges,
    sigmoid,
    segment_sums,
    unique_counts,
    unpack_binary,
)
from siltworks.llm.tasks import Batches, map_texts, shared, with_computed
from siltworks.llm.url_rules import ALLOW, BLOCK, Rules, apply_rules
from siltworks.session import checkpoint, measured_checkpoint

# Target bytes of labelled URLs per n-gram counting task.
TASK_URL_BYTES = 1 << 18
# One in this many labelled URLs is held out for calibration.
CALIBRATION_FOLDS = 5
# Bin width of the calibration histogram, and the absolute value at which evidence is clipped.
EVIDENCE_STEP, EVIDENCE_LIMIT = 0.002, 20.0

# This byte never occurs in UTF-8, so it can mark the start and end of every URL.
_BOUNDARY_BYTE = 0xFF


@dataclass(frozen=True)
class MarkovModel:
    """Byte-level language model with Witten-Bell interpolation over the retained contexts.

    Each n-gram is packed into an integer: a leading 1, the context bytes, then the next byte.
    """

    order: int
    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    varieties: np.ndarray

    @classmethod
    def of(cls, order: int, ngrams: np.ndarray, counts: np.ndarray) -> MarkovModel:
        sort_idx = np.argsort(ngrams)
        ngrams = ngrams[sort_idx]
        counts = counts[sort_idx]
        starts = np.flatnonzero(run_start_mask(ngrams >> 8))
        bounds = np.append(starts, len(ngrams))
        return cls(
            order,
            ngrams,
            counts,
            ngrams[starts] >> 8,
            segment_sums(counts, bounds),
            np.diff(bounds),
        )

    def probabilities(self, ngrams_by_order: Sequence[np.ndarray]) -> np.ndarray:
        """Return the probability of each position's byte, given its n-grams in ascending order."""
        probs = np.full(len(ngrams_by_order[0]), 1 / 256)
        for ngrams in ngrams_by_order:
            matched, context_idx = _search_sorted(self.contexts, ngrams >> 8)
            counts = np.zeros(len(matched))
            seen, ngram_idx = _search_sorted(self.grams, ngrams[matched])
            counts[seen] = self.counts[ngram_idx]
            escapes = self.varieties[context_idx]
            probs[matched] = (counts + escapes * probs[matched]) / (
                self.totals[context_idx] + escapes
            )
        return probs


def _search_sorted(
    table: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the keys found in the sorted `table`, and their positions in it."""
    positions = np.searchsorted(table, keys)
    in_bounds = np.flatnonzero(positions < len(table))
    found = in_bounds[table[positions[in_bounds]] == keys[in_bounds]]
    return found, positions[found]


def extract_url_ngrams(
    urls: pa.Array, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-grams of each order ending at every byte and end marker, and per-URL offsets."""
    raw, offsets = unpack_binary(pc.ascii_lower(urls), np.uint8)
    lengths = np.diff(offsets)
    starts = counts_to_offsets(lengths + order + 1)[:-1] + order
    symbols = np.full(len(raw) + len(urls) * (order + 1), _BOUNDARY_BYTE)
    symbols[concat_ranges(starts, lengths)] = raw
    positions = concat_ranges(starts, lengths + 1)
    ngrams, packed = [], 0
    for lag in range(order + 1):
        packed = packed | symbols[positions - lag] << 8 * lag
        ngrams.append(packed | 256 << 8 * lag)
    return ngrams, counts_to_offsets(lengths + 1)


@dataclass(frozen=True)
class UrlModel:
    allowed: MarkovModel
    blocked: MarkovModel
    slope: float
    intercept: float


def train_url_model(
    examples: DataFrame, order: int = 6, min_count: int = 2, sample_bytes: int = 4 << 20
) -> UrlModel:
    """Train on the distinct URLs whose `verdict` is `allow` or `block`, without truncating them.

    A hash-based sample of at most `sample_bytes` is used, which bounds the size of the broadcast
    model. Contexts are up to `order` bytes long, and n-grams seen fewer than `min_count` times are
    pruned. If either class has no examples, all URLs get the same probability.
    """
    if not 0 <= order <= 6:
        raise ValueError("order is from 0 to 6")
    labelled = examples.where(
        col("verdict").isin(ALLOW, BLOCK) & col("url").isNotNull()
    )
    labelled = labelled.select(
        col("url").alias("text"), (col("verdict") == BLOCK).alias("blocked")
    )
    labelled = _sample_examples(labelled, sample_bytes)
    is_holdout = crc32("text") % CALIBRATION_FOLDS == 0
    frequent = _count_frequent_ngrams(labelled.where(~is_holdout), order, min_count)
    ngrams, counts, is_blocked = (
        frequent[name].to_numpy() for name in ("gram", "seen", "blocked")
    )
    allow_model = MarkovModel.of(order, ngrams[~is_blocked], counts[~is_blocked])
    block_model = MarkovModel.of(order, ngrams[is_blocked], counts[is_blocked])

    holdout = _with_evidence(
        labelled.where(is_holdout), "text", allow_model, block_model
    )
    histogram = holdout.groupBy(F.round(col("evidence") / EVIDENCE_STEP).alias("step"))
    histogram = histogram.agg(
        count_if("blocked").alias("blocked"), count("*").alias("urls")
    ).toArrow()
    bins, positives, totals = (
        column.to_numpy() for column in histogram.sort_by("step").columns
    )
    return UrlModel(
        allow_model, block_model, *_calibrate(bins * EVIDENCE_STEP, positives, totals)
    )


def _sample_examples(examples: DataFrame, size: int) -> DataFrame:
    row_bytes_sql = "octet_length(text) + 1"
    distinct, metrics = measured_checkpoint(
        examples.distinct(), total=f"coalesce(sum({row_bytes_sql}), 1)"
    )
    # Pre-filter by hash so the single-partition window sorts only about twice the sample size.
    bucket = pmod(xxhash64("text"), lit(metrics["total"]))
    running_bytes = F.sum(expr(row_bytes_sql)).over(
        Window.orderBy(bucket, "text", "blocked")
    )
    sample = (
        distinct.where(bucket < 2 * size)
        .withColumn("so_far", running_bytes)
        .where(f"so_far <= {size}")
    )
    num_partitions = min(metrics["total"], size) // TASK_URL_BYTES + 1
    return checkpoint(sample.drop("so_far").repartition(num_partitions))


def _count_frequent_ngrams(examples: DataFrame, order: int, min_count: int) -> pa.Table:
    def count_ngrams(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            for is_blocked in (False, True):
                urls = batch["text"].filter(pc.equal(batch["blocked"], is_blocked))
                ngrams, counts = unique_counts(
                    np.concatenate(extract_url_ngrams(urls, order)[0])
                )
                yield np.full(len(ngrams), is_blocked), ngrams, counts

    counts = map_texts(
        examples, "blocked boolean, gram bigint, seen bigint", count_ngrams
    )
    counts = counts.groupBy("blocked", "gram").agg(F.sum("seen").alias("seen"))
    return counts.where(col("seen") >= min_count).toArrow()


def _with_evidence(df: DataFrame, url_col: str, *models: MarkovModel) -> DataFrame:
    allow_model, block_model = (shared(df.sparkSession, model) for model in models)

    def score_urls(urls: pa.Array) -> Sequence:
        if not (len(allow_model().grams) and len(block_model().grams)):
            return [np.zeros(len(urls))]
        ngrams, bounds = extract_url_ngrams(urls, allow_model().order)
        log_ratios = np.log(
            block_model().probabilities(ngrams) / allow_model().probabilities(ngrams)
        )
        return [
            np.clip(
                segment_sums(log_ratios, bounds) / np.diff(bounds),
                -EVIDENCE_LIMIT,
                EVIDENCE_LIMIT,
            )
        ]

    return with_computed(df, "evidence double", score_urls, url_col)


def _calibrate(
    evidence: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling to a histogram. Use slope 1 and intercept 0 unless the slope is positive."""
    negatives = totals - positives
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    features = np.column_stack((evidence, np.ones(len(evidence))))
    prior, reg_param = np.array([1.0, 0.0]), 0.01

    def loss(coefs: np.ndarray) -> float:
        logits = features @ coefs
        penalty = reg_param / 2 * np.sum((coefs - prior) ** 2)
        return totals @ np.logaddexp(0, logits) - targets @ logits + penalty

    coefs = prior
    for _ in range(50):
        probs = sigmoid(features @ coefs)
        gradient = features.T @ (totals * probs - targets) + reg_param * (coefs - prior)
        hessian = (
            features.T * (totals * probs * (1 - probs))
        ) @ features + reg_param * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs = min(
            [coefs, *(coefs - step / 2**halvings for halvings in range(8))], key=loss
        )
    return tuple((coefs if coefs[0] > 0 else prior).tolist())


def classify_urls(
    pages: DataFrame,
    rules: Rules,
    model: UrlModel | None = None,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Run `apply_rules`, then use the model to fill in `verdict` where no rule matches.

    By default the model is trained on the rule-labelled URLs in `pages`. Adds `evidence` and
    `block_probability`, replacing existing columns of the same name. The model blocks a URL only
    if its probability is strictly above `block_threshold`. Null URLs are treated as empty and long
    ones are not truncated. Duplicate rows get the same result, and empty input gives empty output.
    """
    labelled = apply_rules(pages, rules)
    model = model or train_url_model(labelled)
    scored = _with_evidence(labelled, "url", model.allowed, model.blocked)
    probability = 1 / (1 + exp(-(model.slope * col("evidence") + model.intercept)))
    prediction = when(probability > block_threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumns(
        {"block_probability": probability, "verdict": coalesce("verdict", prediction)}
    )
