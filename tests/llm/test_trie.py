"""Test the conversation trie against a dict-based reference. All chat turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from siltworks.llm import trie
from siltworks.llm.trie import build_prefix_trie, with_last_turns
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, words_of
from tests.support import create_df, values

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return expected `PrefixTrie.nodes` rows, each with the IDs of conversations ending there."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    rows, leaf_counts, saved_words = [], {}, {}
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_nodes = ids_by_prefix[node], children[node]
        n_words = len(words_of(node[-1][1])) if node else 0
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        saved_words[node] = (
            sum(saved_words[child] for child in child_nodes) + (len(ids) - 1) * n_words
        )
        ending_ids = [
            conv_id for conv_id in ids if len(conversations[conv_id]) == len(node)
        ]
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        counts = (
            len(ids),
            len(ending_ids),
            len(child_nodes),
            leaf_counts[node],
            saved_words[node],
        )
        rows.append((ids[0], len(node), parent_id, n_words, *counts, ending_ids))
    return sorted(rows, key=lambda row: row[:2])


def collect_trie_rows(prefix_trie: trie.PrefixTrie) -> list[tuple]:
    ending_ids = defaultdict(list)
    for conv_id, depth, ids in values(prefix_trie.endings):
        ending_ids[conv_id, depth] += ids
    return [(*node, ending_ids[node[:2]]) for node in values(prefix_trie.nodes)]


def build_test_trie(spark, conversations: dict[int, list[tuple]]) -> trie.PrefixTrie:
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    conv_ids_df = create_df(
        spark, "conv_id bigint", [(conv_id,) for conv_id in conversations]
    )
    return build_prefix_trie(
        create_df(spark, TURNS_SCHEMA, rows).repartition(3), conv_ids_df
    )


@pytest.mark.parametrize(
    ("seed", "shard", "section"),
    [(1, 10**6, 999), (2, 40, 999), (3, 10**6, 2), (4, 60, 5)],
)
def test_branching_conversations_match_reference_trie(
    spark, monkeypatch, seed, shard, section
):
    monkeypatch.setattr(trie, "TURNS_PER_SHARD", shard)
    monkeypatch.setattr(trie, "SECTION_TURNS", section)
    monkeypatch.setattr(trie, "NARROWEST_BAND", seed)
    rng, generated = random.Random(seed), [[]]
    choices = [
        ("user", "hi"),
        ("user", "hi there"),
        ("bot", "hi"),
        ("", "a b c"),
        ("us", "erhi"),
    ]
    while len(generated) < 200:
        prefix = rng.choice(generated)[: rng.randint(0, 30)]
        generated.append(prefix + rng.choices(choices, k=rng.choice([0, 0, 1, 5])))
    conversations = dict(
        zip(rng.sample(range(-500, 500), len(generated)), generated, strict=True)
    )
    assert collect_trie_rows(build_test_trie(spark, conversations)) == reference_trie(
        conversations
    )


def test_duplicate_conversations_are_distributed_across_shards(spark, monkeypatch):
    monkeypatch.setattr(trie, "TURNS_PER_SHARD", 600)
    common_prefix = [("user", "hello there"), ("bot", "how can I help")]
    conversations = {
        n: common_prefix + [("user", f"case {n}")] * (n % 3 == 0) for n in range(3_000)
    }
    prefix_trie = build_test_trie(spark, conversations)
    assert collect_trie_rows(prefix_trie) == reference_trie(conversations)
    assert values(prefix_trie.endings, "max(size(ends)) < 400") == [(True,)]


def test_long_conversations_and_texts_are_compared_without_truncation(spark):
    turns = [("user", f"step {n}") for n in range(2_500)]
    text = generate_text(1, 50_000)
    conversations = {
        1: turns,
        2: [*turns[:2_400], ("bot", "no")],
        3: turns[:2_048],
        4: turns,
    }
    conversations |= {
        5: [("user", text)],
        6: [("user", text)],
        7: [("user", text + "!")],
    }
    assert collect_trie_rows(build_test_trie(spark, conversations)) == reference_trie(
        conversations
    )


def test_handles_skewed_conversation_lengths(spark):
    turns_df = spark.range(30_000).selectExpr(
        "IF(id < 10000, 0, id DIV 2) AS conv_id",
        "id AS turn",
        "'user' AS role",
        "'a b' AS text",
    )
    nodes_df = build_prefix_trie(turns_df).nodes
    assert values(nodes_df.where("depth IN (0, 3, 4096, 10000)")) == [
        (0, 0, None, 0, 10_001, 0, 1, 1, 40_000),
        (0, 3, 0, 2, 1, 0, 1, 1, 0),
        (0, 4_096, 0, 2, 1, 0, 1, 1, 0),
        (0, 10_000, 0, 2, 1, 1, 0, 1, 0),
    ]
    assert nodes_df.count() == 10_001


def test_handles_nulls_ties_duplicates_and_column_collisions(spark):
    tied_turns = [(1, "user", "a"), (1, "bot", "b c")]
    rows = [(1, *turn) for turn in tied_turns] + [
        (2, *turn) for turn in reversed(tied_turns)
    ]
    rows += [(1, None, None, None), (2, -4, "", ""), (None, 0, "user", "lost")]
    rows += [(3, 0, "user", "again")] * 2
    turns_df = create_df(spark, TURNS_SCHEMA, rows).selectExpr(
        "*", "1 AS key", "2 AS path", "3 AS depth"
    )
    prefix_trie = build_prefix_trie(turns_df)
    assert values(prefix_trie.nodes, "conv_id", "depth", "n_convs") == [
        *[(1, 0, 3), (1, 1, 2), (1, 2, 2), (1, 3, 2)],
        *[(3, 1, 1), (3, 2, 1)],
    ]
    assert values(with_last_turns(prefix_trie.nodes, turns_df), "text", "n_words") == [
        *[(None, 0), ("", 0), ("a", 1)],
        *[("again", 1), ("again", 1), ("b c", 2)],
    ]


def test_edge_case_texts_match_reference_trie(spark):
    conversations = {
        n: [("user", text or "")] for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    }
    assert collect_trie_rows(build_test_trie(spark, conversations)) == reference_trie(
        conversations
    )


def test_empty_table_produces_no_root_node(spark):
    assert collect_trie_rows(build_test_trie(spark, {})) == []
