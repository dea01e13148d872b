"""Compare blockwise timeline operators with standard window functions and Python loops."""

from __future__ import annotations

from datetime import timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from siltworks.functions.times import truncate_to_day
from siltworks.operators.blocks import apply_to_timelines, range_partition_filters
from siltworks.operators.keyed import with_ids
from siltworks.operators.ordered import (
    sessionize,
    with_previous,
    with_rank,
    with_running_total,
)
from siltworks.operators.trailing import with_trailing_day_stats
from tests.support import at, create_df, values

FULL_TIMELINE_WINDOW = "OVER (PARTITION BY key ORDER BY time)"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(4)
    events = {("dense", at(rng.randrange(400) / 2)) for _ in range(700)}
    events |= {("sparse", at(rng.randrange(900))) for _ in range(25)} | {
        ("single", at(0))
    }
    random_rows = [
        (key, time, rng.choice([None, 0, 3, 5, 8, 9])) for key, time in sorted(events)
    ]
    return random_rows + [("unbroken", at(hour), 9) for hour in range(100)]


@pytest.fixture
def timeline(spark, rows):
    return create_df(spark, "key string, time timestamp_ntz, value int", rows)


def test_hot_key_within_one_second_is_split_into_ordered_blocks(spark):
    df = spark.range(150_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key",
        "TIMESTAMP_NTZ '1969-12-31 12:00:00' + id * INTERVAL '0.000001' SECOND AS time",
    )

    def add_block_number(df, block):
        return df.withColumn("number", lit(block))

    hot_key_groups = (
        apply_to_timelines(df, ["key"], "time", add_block_number)
        .where("key = 0")
        .groupBy("number")
    )
    blocks = values(hot_key_groups.agg(F.min("time"), F.max("time"), count("*")))
    assert max(size for *_, size in blocks) < 6_000
    assert all(previous[2] < current[1] for previous, current in pairwise(blocks))


@pytest.mark.usefixtures("any_block_size")
def test_with_previous_matches_lag_across_blocks(timeline):
    def add_previous(df, block):
        return with_previous(df, ["key"], ["time"], block, ["value"])

    result_df = apply_to_timelines(timeline, ["key"], "time", add_previous)
    assert values(result_df, "key", "time", "previous") == values(
        timeline, "key", "time", f"lag(struct(value)) {FULL_TIMELINE_WINDOW}"
    )


def test_running_totals_carry_across_blocks(timeline):
    amount = zeroifnull("value")
    totals_df = with_running_total(
        timeline, ["key"], ["time"], truncate_to_day("time"), amount, "total"
    )
    assert values(totals_df, "key", "time", "total") == values(
        timeline, "key", "time", f"sum(coalesce(value, 0)) {FULL_TIMELINE_WINDOW}"
    )


def test_ranks_are_global_and_equal_for_ties(spark):
    scores_df = spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, 7D, (id - 900) / 64D) AS score"
    )
    assert values(
        with_rank(scores_df, "score", "place", ["id"]), "id", "place"
    ) == values(scores_df, "id", "rank() OVER (ORDER BY score)")


@pytest.mark.usefixtures("any_block_size")
def test_trailing_window_excludes_rows_exactly_24_hours_old(rows, timeline):
    def compute_expected_stats(key, time):
        start = time - timedelta(hours=24)
        window_values = [
            v for k, t, v in rows if k == key and start < t <= time and v is not None
        ]
        return len(window_values), sum(window_values), max(window_values, default=None)

    result_df = with_trailing_day_stats(timeline, ["key"], "time", "value")
    assert values(result_df, "key", "time", "day_count", "day_sum", "day_max") == [
        (key, time, *compute_expected_stats(key, time)) for key, time, _ in rows
    ]


@pytest.mark.usefixtures("any_block_size")
@pytest.mark.parametrize("hours", [1, 24])
def test_sessions_are_merged_across_blocks(rows, timeline, hours):
    gap = timedelta(hours=hours)
    expected = []
    current = None
    for key, time, value in rows:
        if not value:
            current = None
        elif current and current[0] == key and time - current[2] <= gap:
            current[2:] = time, current[3] + value
        else:
            expected.append(current := [key, time, time, value])

    def sessionize_positive_values(df, block):
        is_active = col("value") > 0
        return sessionize(
            df, ["key"], "time", block, is_active, gap, total=(F.sum, "value")
        )

    result_df = apply_to_timelines(
        timeline, ["key"], "time", sessionize_positive_values
    )
    assert values(result_df) == [tuple(session) for session in expected]


def test_range_partitions_are_ordered_and_balanced(spark):
    df = spark.range(3000).selectExpr("nullif(id, 0) AS number")
    first, second, third = (
        values(df.where(predicate), "min(number)", "max(number)", "count(*)")[0]
        for predicate in range_partition_filters(df, "number", 3)
    )
    assert first[1] < second[0] <= second[1] < third[0]
    sizes = [size for *_, size in (first, second, third)]
    assert sum(sizes) == 3000 and min(sizes) > 900


def test_new_ids_are_distinct_and_do_not_depend_on_partitioning(spark):
    keys_df = spark.range(200_000).selectExpr("id AS key", "IF(id < 5, id, NULL) AS id")
    result_df = with_ids(keys_df, ["key"], after=4)
    preserved_count_expr = "count_if(id <= 4 AND id = key)"
    assert values(result_df, "count(DISTINCT id)", preserved_count_expr) == [
        (200_000, 5)
    ]
    assert result_df.exceptAll(
        with_ids(keys_df.repartition(3), ["key"], after=4)
    ).isEmpty()
