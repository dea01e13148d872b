"""Detect and remove benchmark passages by streaming documents through a suffix automaton.

The automaton indexes every substring of every benchmark item and tracks the longest match ending at
each word of a document. It is broadcast, so the corpus is scanned once and never shuffled. A
benchmark too large for one automaton is sharded: executors build the per-shard automata, the corpus
is scanned once per shard, and only the matched spans are kept for removal in the final pass.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from siltworks.llm import arrays
from siltworks.llm.automaton import SuffixAutomaton
from siltworks.llm.passes import with_computed_in_passes
from siltworks.llm.scratch import ScratchTable
from siltworks.llm.tasks import ROW_BYTES, shared
from siltworks.llm.words import ALPHANUMERIC_MASK, SPANS_SCHEMA, TokenizedTexts
from siltworks.session import measured_checkpoint

# Bytes of benchmark text per automaton. The resulting arrays use about 12x this much memory, and
# building them uses about 60x.
AUTOMATON_BYTES = 4 << 20

_PARTIAL_RESULT_SCHEMA = f"hit_spans {SPANS_SCHEMA}, item_ids array<string>"


def remove_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
) -> DataFrame:
    """Remove matches spanning at least `min_words` words or a `min_coverage` fraction of an item.

    By default, an item shorter than `min_words` must therefore match in full. Words are runs of
    ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so matching ignores
    punctuation and whitespace. `benchmark` must have `item_id` and `text` columns.

    Returns `docs` with matches removed from `text`, plus `n_words` (before removal), `n_hit`,
    `hit_spans` and the matched `item_ids` as sorted, distinct strings. Existing columns with these
    names are overwritten. A null text stays null and has zero words, and an item with no words
    matches nothing. Matches of an item with a null ID are removed but not listed in `item_ids`.
    Texts are never truncated, duplicate rows get identical results, an empty benchmark removes
    nothing, and empty `docs` produce an empty DataFrame.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words is at least 1, and min_coverage is above 0 and at most 1"
        )
    items, metrics = measured_checkpoint(
        benchmark.select(col("item_id").cast("string"), "text").distinct(),
        size=f"coalesce(sum(coalesce(octet_length(text), 0) + {ROW_BYTES}), 1)",
    )
    num_shards = ceil(metrics["size"] / AUTOMATON_BYTES)
    items = items.selectExpr(
        "*", f"pmod(xxhash64(item_id, text), {num_shards}) AS share"
    )
    build_index = partial(_build_index, min_words=min_words, coverage=min_coverage)
    final_index = build_index(items.where("share = 0").toArrow())
    get_automaton, get_windows = (
        shared(docs.sparkSession, part) for part in final_index
    )

    def find_shard_hits(
        shard_index: tuple[dict, dict], texts: pa.Array
    ) -> tuple[Sequence, np.ndarray]:
        words = _words(texts)
        hit_mask, matched_ids = _find_hits(
            SuffixAutomaton(**shard_index[0]), _WindowIndex(**shard_index[1]), words
        )
        has_hit = arrays.segment_sums(hit_mask, words.bounds) > 0
        return (words.spans(hit_mask), [sorted(ids) for ids in matched_ids]), has_hit

    def remove_hits(texts: pa.Array, partial_results: pa.ListArray) -> Sequence:
        words = _words(texts)
        hit_mask, matched_ids = _find_hits(get_automaton(), get_windows(), words)
        doc_indices = partial_results.value_parent_indices().to_pylist()
        for doc_index, result in zip(
            doc_indices, partial_results.flatten().to_pylist(), strict=True
        ):
            matched_ids[doc_index].update(result["item_ids"])
            for span in result["hit_spans"]:
                hit_mask[words.bounds[doc_index] :][span["start"] : span["end"]] = True
        counts = words.counts, arrays.segment_sums(hit_mask, words.bounds)
        return (
            words.without(hit_mask),
            *counts,
            words.spans(hit_mask),
            [sorted(ids) for ids in matched_ids],
        )

    other_indexes = (
        _build_indexes_on_executors(items, range(1, num_shards), build_index)
        if num_shards > 1
        else ()
    )
    schema = f"text string, n_words bigint, n_hit bigint, {_PARTIAL_RESULT_SCHEMA}"
    return with_computed_in_passes(
        docs,
        other_indexes,
        _PARTIAL_RESULT_SCHEMA,
        find_shard_hits,
        schema,
        remove_hits,
    )


def _build_indexes_on_executors(
    items: DataFrame, shard_ids: range, build_index: Callable
) -> Iterator[tuple]:
    """Build the shards' automata and window indexes in parallel, then yield their fields per shard."""

    def build_shard_index(shard_items: pa.Table) -> pa.Table:
        serialized = pickle.dumps(
            tuple(vars(part) for part in build_index(shard_items))
        )
        return pa.table({"share": shard_items["share"][:1], "fields": [serialized]})

    partitioned_df = items.where(col("share") >= shard_ids.start).repartition(
        4 * len(shard_ids), "share"
    )
    table = ScratchTable(items.sparkSession, "automata")
    indexes_df = table.write(
        partitioned_df.groupBy("share").applyInArrow(
            build_shard_index, "share bigint, fields binary"
        )
    )
    for shard_id in shard_ids:
        for serialized in indexes_df.where(col("share") == shard_id).toArrow()[
            "fields"
        ]:
            yield pickle.loads(serialized.as_buffer())
    table.remove()


@dataclass(frozen=True)
class _WindowIndex:
    """The shortest qualifying matches (windows), each with its state, length and source item IDs.

    Every word of a longer match lies within such a window, so the windows alone determine all hits.
    """

    vocabulary: pa.Array
    states: np.ndarray
    lengths: np.ndarray
    item_ids: pa.ListArray


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(texts, lower=True, alphabet=ALPHANUMERIC_MASK)


def _build_index(
    items: pa.Table, min_words: int, coverage: float
) -> tuple[SuffixAutomaton, _WindowIndex]:
    words = _words(items["text"])
    vocabulary, tokens = arrays.factorize(words.strings())
    automaton = SuffixAutomaton.of(
        item.tolist() for item in np.split(tokens, words.bounds[1:-1])
    )
    item_indices = arrays.parent_indices(words.counts)
    window_sizes = (
        np.ceil(np.round(coverage * words.counts, 9))
        .clip(1, min_words)
        .astype(np.int64)
    )
    ends = np.flatnonzero(
        arrays.concat_ranges(1, words.counts) >= window_sizes[item_indices]
    )
    _, states, _ = _find_matches(automaton, words, tokens, 1, min_words)
    lengths = window_sizes[item_indices[ends]]
    keys = automaton.shortened(states[ends], lengths) << 32 | lengths
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(arrays.run_start_mask(keys[order]))
    ids = arrays.whole(items["item_id"]).take(item_indices[ends[order]])
    keys = keys[order[group_starts]]
    item_ids = arrays.lists(ids, np.append(group_starts, len(order)))
    return automaton, _WindowIndex(vocabulary, keys >> 32, keys & 0xFFFFFFFF, item_ids)


def _find_matches(
    automaton: SuffixAutomaton,
    words: TokenizedTexts,
    tokens: np.ndarray,
    shortest: int,
    longest: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the end position, state and length of each match of at least `shortest` words.

    An out-of-vocabulary word ends any match, so shorter runs of in-vocabulary words are skipped.
    """
    in_vocabulary = tokens >= 0
    is_run_start = arrays.run_start_mask(in_vocabulary)
    is_run_start[words.bounds[:-1][words.counts > 0]] = True
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = np.diff(run_starts, append=len(tokens))
    is_candidate = in_vocabulary[run_starts] & (run_lengths >= shortest)
    positions = arrays.concat_ranges(
        run_starts[is_candidate], run_lengths[is_candidate]
    )
    stream = np.insert(
        tokens[positions], arrays.counts_to_offsets(run_lengths[is_candidate])[:-1], -1
    )
    states, lengths = (
        values[stream >= 0] for values in automaton.stream(stream, longest)
    )
    long_enough = lengths >= shortest
    return positions[long_enough], states[long_enough], lengths[long_enough]


def _find_occurrences(
    automaton: SuffixAutomaton, windows: _WindowIndex, words: TokenizedTexts
) -> np.ndarray:
    """Return a 2 x N array of the last word position and window ID of each window occurrence."""
    occurrences = [np.empty((2, 0), np.int64)]
    if not len(windows.lengths):
        return occurrences[0]
    tokens = pc.index_in(words.strings(), windows.vocabulary).fill_null(-1).to_numpy()
    shortest = windows.lengths.min()
    longest = windows.lengths.max()
    ends, states, lengths = _find_matches(automaton, words, tokens, shortest, longest)
    while len(ends):
        range_starts = np.searchsorted(windows.states, states)
        counts = np.searchsorted(windows.states, states, "right") - range_starts
        match_indices = arrays.parent_indices(counts)
        candidates = arrays.concat_ranges(range_starts, counts)
        within_match = windows.lengths[candidates] <= lengths[match_indices]
        occurrences.append(
            np.stack((ends[match_indices[within_match]], candidates[within_match]))
        )
        states = automaton.links[states]
        is_active = automaton.lengths[states] >= shortest
        ends = ends[is_active]
        states = states[is_active]
        lengths = lengths[is_active]
    return np.concatenate(occurrences, axis=1)


def _find_hits(
    automaton: SuffixAutomaton, windows: _WindowIndex, words: TokenizedTexts
) -> tuple[np.ndarray, list]:
    """Return a mask of the words covered by a window occurrence, and each text's matched item IDs."""
    ends, window_ids = _find_occurrences(automaton, windows, words)
    doc_indices = np.searchsorted(words.bounds, ends, "right") - 1
    matched_ids = [set() for _ in words.counts]
    for doc_index, window_id in set(
        zip(doc_indices.tolist(), window_ids.tolist(), strict=True)
    ):
        matched_ids[doc_index].update(
            windows.item_ids[window_id].values.drop_null().to_pylist()
        )
    return (
        arrays.coverage_mask(
            ends + 1 - windows.lengths[window_ids], ends + 1, len(words)
        ),
        matched_ids,
    )
