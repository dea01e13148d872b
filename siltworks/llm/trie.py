"""Build a prefix trie of conversations to measure the savings from training on shared turns once.

Each conversation is reduced to a path: a 128-bit key and a word count per turn. Paths are
range-partitioned into shards, so even duplicates of one conversation can span many shards. Each
shard sorts a padded matrix of its turn ids, detects node boundaries from changes within each
column, and aggregates all depths at once. Only nodes on a shard's first and last path can continue
in other shards; these boundary nodes are merged afterwards.

Very long conversations are split into sections, each a path whose root represents all preceding
turns. Aggregates for the subtree below a section are computed first and propagated up through one
of its member conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    regexp_count,
    sort_array,
    struct,
)

from siltworks.llm import arrays
from siltworks.llm.scratch import ScratchTable, stored
from siltworks.llm.tasks import Batches, to_pyarrow_schema, release_memory
from siltworks.session import checkpoint

KEY_BYTES = 16
# A shard uses about 300 bytes of memory per turn.
TURNS_PER_SHARD = 1 << 19
SECTION_TURNS = 1 << 12
# The matrix is built in depth bands, each as wide as all previous bands combined, clamped to these
# limits. A band includes only conversations that reach it, so one long one does not pad the rest.
NARROWEST_BAND, WIDEST_BAND = 8, 1024

COUNT_COLUMNS = ("n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens")
# One shard's partial aggregate of a node. `edge` identifies a node that may span multiple shards.
_PARTIAL_NODE_SCHEMA = f"""shard bigint, edge binary, parent_edge binary, conv_id bigint, depth bigint,
    parent_conv_id bigint, n_words bigint, {", ".join(f"{name} bigint" for name in COUNT_COLUMNS)},
    ends array<bigint>"""


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns. A node's members are the conversations
    with that prefix. It is keyed by its minimum member id, `conv_id`, and its turn count, `depth`.

    `nodes` has `parent_conv_id` (null for the root, at depth 0), `n_words` (words in the last
    turn), `n_convs` (members), `n_ends` (members that end at this node) and `n_children`. Over the
    node's subtree, including the node itself, `n_leaves` counts the leaves and `saved_tokens` sums
    (`n_convs` - 1) * `n_words`.

    `endings` lists the ids of those `n_ends` members in `ends`, in ascending order. A node with
    many members has multiple rows with non-overlapping id ranges.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build the trie of `turns`, which has integer `conv_id` and `turn`, plus `role` and `text`.

    Two turns are equal if their role and full text match, treating null as empty. Turns are ordered
    by `turn`, nulls first. Ties are broken deterministically by content, and a duplicate row counts
    as an additional turn. Rows with a null `conv_id` and extra columns are ignored. `conversations`
    optionally lists every `conv_id`, so that conversations without turns are counted at the root.
    With no conversations at all, the trie has no root.
    """
    word_count = regexp_count("text", lit(r"[^\x20\x09-\x0D]+")).alias("words")
    scratch_table = ScratchTable(turns.sparkSession, "turn-keys")
    turns = scratch_table.write(
        _with_turn_keys(turns).select("conv_id", "turn", "key", word_count)
    )
    needs_split = (
        not turns.groupBy("conv_id")
        .count()
        .where(col("count") >= SECTION_TURNS)
        .isEmpty()
    )
    sections, metrics = stored(
        _split_into_sections(turns, conversations, needs_split),
        "paths",
        turns="coalesce(sum(size(words)), 0)",
        longest="coalesce(max(size(words)), 0)",
    )
    scratch_table.remove()
    if not needs_split:
        return _build_section_tries(sections, metrics)

    join_keys = ["conv_id", "start"]
    section_roots = checkpoint(_compute_section_roots(sections))
    subtrie_nodes = _build_section_tries(
        sections.where("start > 0").join(section_roots, join_keys), metrics
    ).nodes
    subtrie_roots = checkpoint(
        subtrie_nodes.where("parent_conv_id IS NULL").withColumn("start", col("depth"))
    )
    reverse_window = "OVER (PARTITION BY conv_id ORDER BY start DESC)"
    subtree_totals = section_roots.join(subtrie_roots, join_keys, "left").selectExpr(
        *section_roots.columns,
        f"sum(n_leaves - 1) {reverse_window} - coalesce(n_leaves - 1, 0) AS leaves_below",
        f"sum(saved_tokens) {reverse_window} - coalesce(saved_tokens, 0) AS saved_below",
    )
    trie = _build_section_tries(
        sections.join(subtree_totals, join_keys, "left"), metrics
    )

    # A section's last node takes its `n_children` and `n_ends` from the next section's root.
    next_root_counts = subtrie_roots.selectExpr(
        "conv_id", "depth", "struct(n_ends, n_children) AS onward"
    )
    nodes = trie.nodes.where("depth = 0 OR parent_conv_id IS NOT NULL")
    nodes = nodes.join(next_root_counts, ["conv_id", "depth"], "left").withColumns(
        {name: coalesce(f"onward.{name}", name) for name in ("n_ends", "n_children")}
    )
    return PrefixTrie(nodes.drop("onward"), trie.endings)


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the `role` and `text` of each node's last turn, so every shared turn appears once."""
    numbered_turns = with_depths(_with_turn_keys(turns), "key").select(
        "conv_id", "depth", "role", "text"
    )
    return nodes.join(numbered_turns, ["conv_id", "depth"], "left")


def with_depths(turns: DataFrame, *tiebreakers: str) -> DataFrame:
    """Add `depth`, each turn's 1-based position in its conversation by `turn` and `tiebreakers`.

    Turns are numbered within range buckets of `turn`, so no task sorts an entire long conversation.
    """
    bucket_keys = ["conv_id", "_span"]
    turns = turns.selectExpr(
        "*", f"coalesce(turn DIV {SECTION_TURNS}, {-(2**63)}L) AS _span"
    )
    running_count = F.sum("count").over(Window.partitionBy("conv_id").orderBy("_span"))
    bucket_offsets = (
        turns.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, (running_count - col("count")).alias("_before"))
    )
    # Number rows before joining, so any join strategy can reuse the window's shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("turn", *tiebreakers)
    )
    joined = turns.withColumn("depth", row_number).join(bucket_offsets, bucket_keys)
    return joined.withColumn("depth", col("_before") + col("depth")).drop(
        "_span", "_before"
    )


def _with_turn_keys(turns: DataFrame) -> DataFrame:
    normalized_turns = turns.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    key_expr = f"left(sha2(concat(length(role), ':', role, text), 256), {2 * KEY_BYTES}) AS key"
    return normalized_turns.selectExpr("*", key_expr)


def _split_into_sections(
    turns: DataFrame, conversations: DataFrame | None, needs_split: bool
) -> DataFrame:
    """Return one row per section, with the `keys` and `words` of its turns after depth `start`.

    A full section is always followed by another, which may be empty.
    """
    start = lit(0).cast("bigint")
    if needs_split:
        turns = with_depths(turns, "key")
        start = expr(f"depth - 1 - (depth - 1) % {SECTION_TURNS}")
    step = struct("turn", "key", "words").alias("step")
    steps = turns.select("conv_id", start.alias("start"), step)
    if needs_split:
        last_section_start = expr(f"count(*) - count(*) % {SECTION_TURNS} AS start")
        steps = steps.unionByName(
            turns.groupBy("conv_id").agg(last_section_start), allowMissingColumns=True
        )
    if conversations is not None:
        placeholder_rows = conversations.selectExpr(
            "bigint(conv_id) AS conv_id", "0L AS start"
        )
        steps = steps.unionByName(placeholder_rows, allowMissingColumns=True)
    return (
        steps.where("conv_id IS NOT NULL")
        .groupBy("conv_id", "start")
        .agg(sort_array(collect_list("step")).alias("steps"))
        .selectExpr(
            "conv_id",
            "start",
            "unhex(array_join(steps.key, '')) AS keys",
            "array_prepend(steps.words, 0) AS words",
            f"size(steps) < {SECTION_TURNS} AS is_last",
        )
    )


def _compute_section_roots(sections: DataFrame) -> DataFrame:
    """Compute a `root` key for each section of a split conversation by hashing all prior turns."""
    digests = sections.where("start > 0 OR NOT is_last").selectExpr(
        "conv_id", "start", "sha2(concat(binary(start || ':'), keys), 256) AS digest"
    )
    preceding_window = "PARTITION BY conv_id ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    digest_parts = (
        f"bigint(conv(substr(digest, {1 + 8 * n}, 8), 16, 10))" for n in range(4)
    )
    root_exprs = ", ".join(
        f"lpad(hex(bit_xor({part}) OVER ({preceding_window})), 8, '0')"
        for part in digest_parts
    )
    return digests.selectExpr(
        "conv_id", "start", f"unhex(concat({root_exprs})) AS root"
    )


def _build_section_tries(sections: DataFrame, metrics: dict[str, int]) -> PrefixTrie:
    """Build the tries of `sections`, which may have `root`, `leaves_below` and `saved_below`."""
    defaults = {"root": bytes(KEY_BYTES), "leaves_below": 0, "saved_below": 0}
    for name, value in defaults.items():
        input_col = col(name) if name in sections.columns else lit(None)
        sections = sections.withColumn(name, coalesce(input_col, lit(value)))
    paths = sections.selectExpr("* EXCEPT (root, keys)", "concat(root, keys) AS path")
    parallelism = paths.sparkSession.sparkContext.defaultParallelism
    num_partitions, max_turns = (
        max(ceil(metrics["turns"] / TURNS_PER_SHARD), parallelism),
        inf,
    )
    paths = paths.repartitionByRange(num_partitions, "path", "conv_id")
    if metrics["longest"] * metrics["rows"] > 2 * num_partitions * TURNS_PER_SHARD:
        # Partitions are balanced by path count, so long paths can skew one. Split it into shards.
        paths, max_turns = (
            paths.sortWithinPartitions("path", "conv_id"),
            TURNS_PER_SHARD,
        )
    schema = to_pyarrow_schema(_PARTIAL_NODE_SCHEMA)

    def build_partition_nodes(batches: Batches) -> Batches:
        first_shard_id = TaskContext.get().partitionId() << 32
        for shard_id, shard in enumerate(
            _iter_shards(batches, max_turns), first_shard_id
        ):
            columns = _build_partial_nodes(shard.sort_by("conv_id"), shard_id)
            yield from pa.Table.from_pydict(columns, schema).to_batches(1 << 14)
            release_memory()

    partial_nodes, _ = stored(
        paths.mapInArrow(build_partition_nodes, _PARTIAL_NODE_SCHEMA), "trie"
    )
    return _merge_partial_nodes(partial_nodes)


def _iter_shards(batches: Batches, max_turns: float) -> Iterator[pa.Table]:
    """Yield shards of consecutive paths, flushing each as soon as it reaches `max_turns` turns."""
    pending, num_turns = [], 0
    for batch in batches:
        while len(batch):
            cumulative_turns = num_turns + np.cumsum(
                pc.list_value_length(batch["words"]).to_numpy()
            )
            num_rows = min(
                np.count_nonzero(cumulative_turns < max_turns) + 1, len(batch)
            )
            pending.append(batch[:num_rows])
            batch = batch[num_rows:]
            num_turns = cumulative_turns[num_rows - 1]
            if num_turns >= max_turns:
                yield pa.Table.from_batches(pending)
                pending, num_turns = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def _group_turns_by_node(
    turn_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return turn indices sorted by depth and node, and a mask marking each node's first entry."""
    turn_indices, start_masks, depth = [], [], 0
    rows = np.arange(len(offsets) - 1)
    prefix_ids = np.zeros_like(rows)
    while len(rows):
        width = min(max(depth, NARROWEST_BAND), WIDEST_BAND)
        band_indices = offsets[rows, None] + np.arange(depth, depth + width)
        matrix = np.where(
            band_indices < offsets[rows + 1, None],
            turn_ids.take(band_indices, mode="clip"),
            -1,
        )
        matrix = np.column_stack((prefix_ids, matrix))
        order = np.lexsort(matrix.T[::-1])
        rows = rows[order]
        band_indices = band_indices[order]
        matrix = matrix[order]
        is_new_node = np.logical_or.accumulate(
            np.diff(matrix, axis=0, prepend=-1) != 0, axis=1
        )
        is_turn = matrix.T[1:] >= 0
        turn_indices.append(band_indices.T[is_turn])
        start_masks.append(is_new_node.T[1:][is_turn])
        depth += width
        has_more_turns = offsets[rows] + depth < offsets[rows + 1]
        rows = rows[has_more_turns]
        prefix_ids = np.cumsum(is_new_node[:, -1])[has_more_turns]
    return np.concatenate(turn_indices), np.concatenate(start_masks)


def _build_partial_nodes(shard: pa.Table, shard_id: int) -> dict[str, object]:
    """Return the `_PARTIAL_NODE_SCHEMA` columns for one shard, which must be sorted by `conv_id`."""
    keys, offsets = arrays.unpack_binary(shard["path"], f"S{KEY_BYTES}")
    word_counts = pc.list_flatten(shard["words"]).to_numpy()
    row_by_turn = arrays.parent_indices(np.diff(offsets))
    turn_indices, is_node_start = _group_turns_by_node(
        np.unique(keys, return_inverse=True)[1], offsets
    )
    node_starts = np.flatnonzero(is_node_start)
    member_rows = row_by_turn[turn_indices]
    node_by_turn = np.empty_like(turn_indices)
    node_by_turn[turn_indices] = np.cumsum(is_node_start) - 1

    # Keep one representative turn per node. The words of all other turns count as saved.
    representative_turns = turn_indices[node_starts]
    conv_ids = shard["conv_id"].to_numpy()[member_rows]
    depths = representative_turns - offsets[member_rows[node_starts]]
    parents = node_by_turn[representative_turns - 1]
    child_counts = np.bincount(parents[depths > 0], minlength=len(node_starts))
    leaf_counts = np.bincount(
        member_rows[node_starts[child_counts == 0]], minlength=len(shard)
    )
    leaf_counts += shard["leaves_below"].to_numpy()
    saved_words = word_counts.astype(np.int64)
    saved_words[representative_turns] = 0
    saved_prefix_sums = arrays.counts_to_offsets(saved_words)
    saved_suffix_sums = (
        saved_prefix_sums[offsets[member_rows + 1]] - saved_prefix_sums[turn_indices]
    )
    saved_suffix_sums += shard["saved_below"].to_numpy()[member_rows]
    is_end = (turn_indices + 1 == offsets[member_rows + 1]) & shard[
        "is_last"
    ].to_numpy()[member_rows]
    end_counts = np.add.reduceat(is_end, node_starts, dtype=np.int64)

    min_conv_ids = pa.array(np.minimum.reduceat(conv_ids, node_starts))
    boundary_hashes = _hash_boundary_nodes(
        arrays.whole(shard["path"]), offsets, node_by_turn, len(node_starts)
    )
    parents = pa.array(parents, mask=depths == 0)
    return {
        "shard": np.full(len(node_starts), shard_id),
        "edge": boundary_hashes,
        "parent_edge": boundary_hashes.take(parents),
        "conv_id": min_conv_ids,
        "depth": depths + shard["start"].to_numpy()[member_rows[node_starts]],
        "parent_conv_id": min_conv_ids.take(parents),
        "n_words": word_counts[representative_turns],
        "n_convs": np.diff(node_starts, append=len(turn_indices)),
        "n_ends": end_counts,
        "n_children": child_counts,
        "n_leaves": np.add.reduceat(leaf_counts[member_rows], node_starts),
        "saved_tokens": np.add.reduceat(saved_suffix_sums, node_starts),
        "ends": arrays.lists(conv_ids[is_end], arrays.counts_to_offsets(end_counts)),
    }


def _hash_boundary_nodes(
    paths: pa.Array, offsets: np.ndarray, node_by_turn: np.ndarray, nodes: int
) -> pa.Array:
    """Return a prefix hash for each node on the first and last path, and null for other nodes."""
    digests = np.full(nodes, None, object)
    for path in pc.min_max(paths).as_py().values():
        path_start = offsets[pc.index(paths, path).as_py()]
        hasher = hashlib.sha256()
        for depth in range(len(path) // KEY_BYTES):
            hasher.update(path[depth * KEY_BYTES : (depth + 1) * KEY_BYTES])
            digests[node_by_turn[path_start + depth]] = hasher.digest()[:KEY_BYTES]
    return pa.array(digests, pa.binary())


def _merge_partial_nodes(partial_nodes: DataFrame) -> PrefixTrie:
    """Merge the partial aggregates of nodes on shard boundaries.

    The nodes that continue into a later shard form a chain from the root. To avoid double counting,
    only a node's last shard counts it as a child or leaf and keeps the one copy of its words that
    does not count as saved.
    """
    boundary_nodes = partial_nodes.where("edge IS NOT NULL").selectExpr(
        "* EXCEPT (conv_id, ends)",
        "min(conv_id) OVER (PARTITION BY edge) AS conv_id",
        "shard < max(shard) OVER (PARTITION BY edge) AS goes_on",
    )
    chain_window = "OVER (PARTITION BY shard, goes_on ORDER BY depth DESC)"
    correction_exprs = {
        "n_children": f"n_children - int(goes_on AND row_number() {chain_window} > 1)",
        "n_leaves": f"n_leaves - int(goes_on AND first(n_children) {chain_window} = 0)",
        "saved_tokens": f"saved_tokens + IF(goes_on, sum(n_words) {chain_window}, 0)",
    }
    merged_nodes = (
        boundary_nodes.withColumns(
            {name: expr(sql) for name, sql in correction_exprs.items()}
        )
        .groupBy("conv_id", "depth", "parent_edge", "n_words")
        .agg(
            F.min("shard").alias("shard"),
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        )
    )

    def resolve_global_ids(df: DataFrame, edge_col: str, id_col: str) -> DataFrame:
        # Include the shard in the join key to avoid skew from the root's children landing in one task.
        id_mapping = boundary_nodes.selectExpr(
            "shard", f"edge AS {edge_col}", "conv_id AS smallest"
        )
        joined = df.join(id_mapping, ["shard", edge_col], "left")
        return joined.withColumn(id_col, coalesce("smallest", id_col))

    nodes = partial_nodes.where("edge IS NULL").unionByName(
        merged_nodes, allowMissingColumns=True
    )
    nodes = resolve_global_ids(nodes, "parent_edge", "parent_conv_id")
    return PrefixTrie(
        nodes.select("conv_id", "depth", "parent_conv_id", "n_words", *COUNT_COLUMNS),
        resolve_global_ids(partial_nodes.where("n_ends > 0"), "edge", "conv_id").select(
            "conv_id", "depth", "ends"
        ),
    )
