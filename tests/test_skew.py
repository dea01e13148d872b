"""Tests that hot keys are detected and spread across tasks without changing results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from siltworks.catalog import QUERIES
from siltworks.operators import skew
from siltworks.operators.skew import (
    has_hot_key,
    find_hot_keys,
    isolate_hot_keys,
    max_splits,
)
from tests.support import get_query_plan, values


@pytest.fixture
def rows(spark):
    """Return skewed rows: a third with key 0, a third with a null key, the rest with unique keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END"
    return spark.range(30_000).selectExpr("id % 7 AS kind", f"{key_expr} AS key")


def largest_kind(rows):
    return rows.groupBy("key", "kind").count().groupBy("key").agg(F.max("count"))


def test_isolating_hot_keys_preserves_results(rows):
    isolated_df = isolate_hot_keys(rows, keys=["key"], compute=largest_kind)
    assert values(isolated_df) == values(largest_kind(rows))


def test_hot_key_in_any_input_is_isolated_in_all_inputs(spark, rows):
    small_df = spark.range(2).selectExpr("id AS key").union(spark.sql("SELECT NULL"))
    flagged_df = isolate_hot_keys(
        rows,
        small_df,
        keys=["key"],
        compute=lambda _, df: df.withColumn("is_hot", lit(False)),
        compute_hot=lambda _, df: df.withColumn("is_hot", lit(True)),
    )
    assert values(flagged_df) == [(None, True), (0, True), (1, False)]


def test_unskewed_keys_are_shuffled_once(rows):
    plan = get_query_plan(
        isolate_hot_keys(rows.where("key > 0"), keys=["key"], compute=largest_kind)
    )
    assert plan.count("hashpartitioning") == 1


@pytest.mark.parametrize("condition", ["true", "key > 0"])
def test_partition_count_scales_with_row_count(rows, monkeypatch, condition):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200, raising=False)
    partitioned_df = isolate_hot_keys(
        rows.where(condition),
        keys=["key"],
        compute=lambda df: df.withColumn("task", spark_partition_id()),
    )
    sizes = [
        size
        for _, size in values(partitioned_df.where("key > 0").groupBy("task").count())
    ]
    assert sum(sizes) == 10_000 and max(sizes) < 300


def test_uniformly_frequent_keys_are_not_isolated(spark):
    uniform_df = spark.range(1_000_000).selectExpr(
        "0 AS kind", "pmod(hash(id), 100) AS key"
    )
    assert "_hot_" not in get_query_plan(
        isolate_hot_keys(uniform_df, keys=["key"], compute=largest_kind)
    )


def test_hot_key_list_is_bounded_and_keeps_most_frequent_key(spark):
    skewed_df = spark.range(250_000).selectExpr("int(sqrt(id)) AS key")
    assert find_hot_keys(skewed_df, ["key"], rows_per_part=1) is None
    hot_keys = values(
        find_hot_keys(skewed_df, ["key"], rows_per_part=1, among=max_splits(skewed_df)),
        "key",
    )
    assert len(hot_keys) <= max_splits(skewed_df)
    assert hot_keys[-1] == (499,)


def test_detects_hot_key_among_unique_keys(rows):
    assert has_hot_key(rows.where("key IS NOT NULL"), ["key"])
    assert not has_hot_key(rows.where("key > 0"), ["key"])
    assert not has_hot_key(rows.limit(0), ["key"])
