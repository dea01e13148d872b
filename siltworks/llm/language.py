"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts. The model is a languages-by-buckets matrix of
log-probabilities, whose size does not depend on the texts. It is broadcast, and a batch of texts is
scored by multiplying its sparse n-gram count matrix by the model matrix. Large numbers of languages
are split into groups, with one pass over the texts per group.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from siltworks.llm.arrays import counts_to_offsets, run_start_mask, segment_sums
from siltworks.llm.passes import with_computed_in_passes
from siltworks.llm.tasks import Batches, to_pyarrow_schema, map_texts, shared
from siltworks.session import measured_checkpoint

UNDETERMINED = "und"
# Prior odds that a text is in none of the training languages.
UNKNOWN_ODDS = 0.01
# With the default bucket count, a group's matrix takes about 32 MB.
LANGUAGES_PER_GROUP = 64
# Long texts are hashed in chunks of this many characters.
STRETCH_CHARS = 1 << 16

# A group's most likely language for a text, its log-odds, and the log of the group's total odds.
_PARTIAL_RESULT_SCHEMA = "language string, odds double, group_odds double, fits boolean"


@dataclass(frozen=True)
class LanguageIdentifier:
    """The model for one group of languages. `further` lazily loads any remaining groups."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    # Per language, the mean and standard deviation of the leave-one-out log-probability of the
    # n-grams in its training texts.
    expected: np.ndarray
    deviations: np.ndarray
    longest_gram: int
    bucket_bits: int
    further: Callable[[], Iterable[LanguageIdentifier]] = tuple

    def log_posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return the log posterior of each language in this group for each text.

        The remaining probability mass goes to an unknown language with a uniform distribution over
        buckets. Without it, a text in an unseen script would still be confidently assigned to a
        known language.
        """
        log_odds, unknown_log_odds, _ = self._weighed(texts)
        return (
            log_odds
            - np.logaddexp(np.logaddexp.reduce(log_odds, axis=1), unknown_log_odds)[
                :, None
            ]
        )

    def likeliest(self, texts: pa.Array) -> tuple[list, np.ndarray]:
        """Return the `_PARTIAL_RESULT_SCHEMA` columns and the unknown language's log-odds."""
        log_odds, unknown_log_odds, fits = self._weighed(texts)
        best = np.arange(len(texts)), log_odds.argmax(axis=1)
        names = pa.array(self.languages).take(best[1])
        return [
            names,
            log_odds[best],
            np.logaddexp.reduce(log_odds, axis=1),
            fits[best],
        ], unknown_log_odds

    def _weighed(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores = np.zeros((len(self.languages), len(texts)))
        n_ngrams = np.zeros(len(texts))
        for buckets, offsets in _hash_ngrams(
            texts, self.longest_gram, self.bucket_bits
        ):
            n_ngrams += np.diff(offsets)
            for language_scores, bucket_log_probs in zip(
                scores, self.log_probabilities, strict=True
            ):
                language_scores += segment_sums(bucket_log_probs.take(buckets), offsets)
        # Normalize, since each character is counted once per n-gram length.
        scores = scores.T / self.longest_gram
        n_chars = n_ngrams[:, None] / self.longest_gram
        unknown_log_odds = np.log(UNKNOWN_ODDS) - n_chars[
            :, 0
        ] * self.bucket_bits * np.log(2)
        fits = (
            scores
            >= n_chars * self.expected
            - (n_chars + 2 * np.sqrt(n_chars)) * self.deviations
        )
        return scores + self.log_priors, unknown_log_odds, fits


def train_language_identifier(
    docs: DataFrame,
    longest_gram: int = 4,
    bucket_bits: int = 17,
    smoothing: float = 0.1,
) -> LanguageIdentifier:
    """Train on the full `text` of every row with a non-null `text` and `lang`, duplicates included.

    Texts are lowercased, and n-grams of one to `longest_gram` characters are hashed into
    2 ** `bucket_bits` buckets. Each distinct `lang` value is a language, with no limit on their
    number. If there are no labelled rows, the model has no languages.
    """
    labelled = docs.select("text", col("lang").cast("string")).dropna()
    n_buckets = 1 << bucket_bits

    def count_ngrams(batches: Batches) -> Iterator[Sequence]:
        """Yield raw and length-normalized n-gram counts by bucket. An extra bucket counts texts."""
        totals = defaultdict(
            lambda: (np.zeros(n_buckets + 1, np.int64), np.zeros(n_buckets + 1))
        )
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                (counts, normalized_counts), lengths = (
                    totals[language],
                    pc.binary_length(texts).to_numpy() + 1,
                )
                counts[n_buckets] += len(texts)
                for buckets, offsets in _hash_ngrams(texts, longest_gram, bucket_bits):
                    np.add.at(counts, buckets, 1)
                    np.add.at(
                        normalized_counts,
                        buckets,
                        np.repeat(1 / lengths, np.diff(offsets)),
                    )
                if len(totals) > LANGUAGES_PER_GROUP:
                    yield from _drain_totals(totals)
        yield from _drain_totals(totals)

    bucket_stats = map_texts(
        labelled, "lang string, bucket bigint, seen bigint, share float", count_ngrams
    )
    bucket_stats, metrics = measured_checkpoint(
        bucket_stats.groupBy("lang", "bucket")
        .sum("seen", "share")
        .toDF(*bucket_stats.columns),
        languages=f"count_if(bucket = {n_buckets})",
        texts=f"coalesce(sum(IF(bucket = {n_buckets}, seen, 0)), 1)",
    )

    def load_next_group(last_language: str | None) -> LanguageIdentifier:
        stats = (
            bucket_stats
            if last_language is None
            else bucket_stats.where(col("lang") > last_language)
        )
        if metrics["languages"] > LANGUAGES_PER_GROUP:
            names = (
                stats.where(col("bucket") == n_buckets)
                .orderBy("lang")
                .limit(LANGUAGES_PER_GROUP)
            )
            stats = stats.join(broadcast(names.select("lang")), "lang", "left_semi")
        stats = stats.toArrow()
        languages = stats["lang"].unique().sort()
        counts, normalized_counts = np.zeros(
            (2, len(languages), n_buckets + 1), np.float32
        )
        indices = (
            pc.index_in(stats["lang"], languages).to_numpy(),
            stats["bucket"].to_numpy(),
        )
        counts[indices], normalized_counts[indices] = (
            stats["seen"].to_numpy(),
            stats["share"].to_numpy(),
        )
        log_priors = np.log(counts[:, n_buckets].astype(float) / metrics["texts"])
        estimates = _estimate_parameters(
            counts[:, :n_buckets], normalized_counts[:, :n_buckets], smoothing
        )
        return LanguageIdentifier(
            languages.tolist(), log_priors, *estimates, longest_gram, bucket_bits
        )

    def iter_remaining_groups() -> Iterator[LanguageIdentifier]:
        group = first_group
        remaining = metrics["languages"]
        while (remaining := remaining - len(group.languages)) > 0:
            yield (group := load_next_group(group.languages[-1]))

    first_group = load_next_group(None)
    return replace(first_group, further=iter_remaining_groups)


def _drain_totals(
    totals: dict[str, tuple[np.ndarray, np.ndarray]],
) -> Iterator[Sequence]:
    while totals:
        language, (counts, normalized_counts) = totals.popitem()
        buckets = np.flatnonzero(counts)
        yield pa.repeat(language, len(buckets)), buckets, counts[
            buckets
        ], normalized_counts[buckets].astype(np.float32)


def _estimate_parameters(
    counts: np.ndarray, normalized_counts: np.ndarray, smoothing: float
) -> list[np.ndarray]:
    """Return `log_probabilities`, `expected` and `deviations`; the last two weight texts evenly."""
    totals = (counts + smoothing).sum(axis=1, keepdims=True)
    held_out = np.log((np.maximum(counts - 1, 0) + smoothing) / (totals - 1))
    weights = normalized_counts / normalized_counts.sum(axis=1, keepdims=True)
    means = (weights * held_out).sum(axis=1)
    deviations = np.sqrt((weights * (held_out - means[:, None]) ** 2).sum(axis=1))
    return [np.log((counts + smoothing) / totals), means, deviations]


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add or replace the columns `lang_pred`, `lang_score` (its probability) and `lang_fits`.

    A text in an unseen language can still score highly for the closest known one. `lang_fits`
    detects this: it is false if the text's per-character log-likelihood is below the held-out mean
    for `lang_pred` by more than one standard deviation, plus two standard errors to allow for short
    texts.

    Only `text` is read, and it is never truncated. If a text is null or has no letters, or the
    model has no languages, the result is `und` with a score of 0 and `lang_fits` false. A text that
    resembles no language gets the closest one, with a score near 0. Ties go to the language that
    sorts first. Duplicate rows each get the same result, and empty input produces empty output.
    """
    first_group = shared(docs.sparkSession, replace(model, further=tuple))
    partial_schema = to_pyarrow_schema(_PARTIAL_RESULT_SCHEMA)

    def score_group(group: dict, texts: pa.Array) -> tuple[list, pa.Array]:
        return LanguageIdentifier(**group).likeliest(texts)[0], texts.is_valid()

    def predict(texts: pa.Array, earlier: pa.ListArray) -> Sequence:
        if not first_group().languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.zeros(len(texts), bool),
            )
        columns, unknown_log_odds = first_group().likeliest(texts)
        best, total_log_odds = _merge_group_predictions(
            pa.Table.from_arrays(columns, schema=partial_schema), earlier
        )
        scores = np.exp(
            best["odds"].to_numpy() - np.logaddexp(total_log_odds, unknown_log_odds)
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        return (
            pc.if_else(has_letter, best["language"].combine_chunks(), UNDETERMINED),
            pc.if_else(has_letter, scores, 0.0),
            pc.and_(has_letter, best["fits"].combine_chunks()),
        )

    groups = map(vars, model.further())
    schema = "lang_pred string, lang_score double, lang_fits boolean"
    return with_computed_in_passes(
        docs, groups, _PARTIAL_RESULT_SCHEMA, score_group, schema, predict
    )


def _merge_group_predictions(
    current: pa.Table, earlier: pa.ListArray
) -> tuple[pa.Table, np.ndarray]:
    """Return each text's best prediction across all groups, and the log of their total odds."""
    previous = pa.Table.from_arrays(earlier.flatten().flatten(), schema=current.schema)
    text_indices = np.append(
        np.arange(len(current)), earlier.value_parent_indices().to_numpy()
    )
    sort_keys = [
        ("text", "ascending"),
        ("odds", "descending"),
        ("language", "ascending"),
    ]
    ranked = (
        pa.concat_tables([current, previous])
        .append_column("text", [text_indices])
        .sort_by(sort_keys)
    )
    run_starts = np.flatnonzero(run_start_mask(ranked["text"].to_numpy()))
    return ranked.take(run_starts), np.logaddexp.reduceat(
        ranked["group_odds"].to_numpy(), run_starts
    )


def _hash_ngrams(
    texts: pa.Array, longest: int, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sparse matrices, as bucket indices and row offsets, that sum to the n-gram counts.

    One n-gram of each length ends at every character and at an appended trailing space. Each text
    is left-padded with spaces, so its n-grams do not depend on adjacent texts in the batch.
    """
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    lowered = [text.decode(errors="replace").lower() + " " for text in raw]
    padding = longest - 1
    lengths = np.array([len(text) for text in lowered])
    code_points = np.frombuffer(
        (" " * padding).join(["", *lowered]).encode("utf-32-le"), np.uint32
    )
    is_text = np.ones(len(code_points), bool)
    padded_offsets = counts_to_offsets(lengths + padding)
    is_text[(padded_offsets[:-1, None] + np.arange(padding)).ravel()] = False
    for start in range(padding, len(code_points), STRETCH_CHARS):
        end = min(start + STRETCH_CHARS, len(code_points))
        positions = np.flatnonzero(is_text[start:end])
        offsets = np.searchsorted(positions, padded_offsets - start)
        hashes = np.ones(end - start, np.uint32)
        for lag in range(longest):
            hashes = (
                hashes ^ hashes >> 15 ^ code_points[start - lag : end - lag]
            ) * 0x9E3779B1
            yield (hashes >> 32 - bits).take(positions).astype(np.intp), offsets
