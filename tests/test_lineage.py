"""Tests that appends and backfills in any order lose no readings and keep the run log accurate."""

from __future__ import annotations

import random
from functools import partial

import pytest

from siltworks.feeds.readings import AIR, WEATHER
from siltworks.plans import series
from siltworks.plans.lineage import read_lineage
from siltworks.plans.maintenance import (
    compact_cold_partitions,
    import_table,
    compact_small_files,
)
from siltworks.plans.rollup import HOURLY_AQI, sync_air_rollup
from siltworks.plans.runs import RUN_LOG
from siltworks.schemas import AIR_HISTORY, FEED_RESPONSES
from siltworks.session import run_concurrently
from siltworks.sources.store import TableSet
from siltworks.sources.tables import read_table
from tests.support import (
    make_air_response,
    at,
    create_df,
    list_parquet_files,
    unreadable,
    values,
    make_weather_response,
)

# Two runs contain the same key. An invalid response (missing station) fails its entire run.
FIRST = make_air_response(10, 1, 1, at(1), aqi=10)
SECOND = make_air_response(20, 2, 1, at(1), aqi=20)
SPOILS_FIRST = make_air_response(11, 1, None, at(1))
SPOILS_SECOND = make_air_response(21, 2, None, at(1))


@pytest.fixture
def append(spark, warehouse):
    return lambda *rows: series.load_air_quality(
        create_df(spark, FEED_RESPONSES, rows), warehouse
    )


def outcome(spark, warehouse) -> tuple[list[tuple], list[tuple]]:
    lineage_df = read_lineage(spark, warehouse, AIR)
    log_df = TableSet(spark, warehouse, AIR_HISTORY).read(RUN_LOG)
    return (
        values(lineage_df, "aqi", "origin", "response_id", "passed_over"),
        values(log_df, "execution_id", "status", "inserted", "duplicates", "total"),
    )


def test_late_run_is_retained_when_newer_run_is_rejected(spark, warehouse, append):
    for response in (SECOND, FIRST, SPOILS_SECOND):
        assert append(response).total == 1
    assert outcome(spark, warehouse) == (
        [(10, "append", 10, 1)],
        [("run-1", "SUCCESS", 1, 0, 1), ("run-2", "FAILED", 0, 0, 1)],
    )
    staged_df = TableSet(spark, warehouse, AIR_HISTORY).read(series.stage_table(AIR))
    assert values(staged_df, "execution_id") == [("run-1",)]


def test_replacing_row_preserves_other_files_in_partition(spark, warehouse, append):
    existing_rows = [{"id": 1, "station_id": 7, "measured_at": at(1), "aqi": 70}]
    tables = import_table(
        create_df(spark, AIR_HISTORY, existing_rows), warehouse, AIR_HISTORY
    )
    imported_files = set(tables.read().inputFiles())
    for response in (SECOND, FIRST):
        assert append(response).total == 2
    assert outcome(spark, warehouse)[0] == [
        (10, "append", 10, 1),
        (70, "stored", None, 0),
    ]
    assert imported_files < set(tables.read().inputFiles())


def test_duplicate_is_promoted_without_redelivery(spark, warehouse, append):
    append(FIRST, SECOND)
    ids = values(read_table(spark, warehouse, AIR_HISTORY), "id")
    sync_air_rollup(spark, warehouse)
    append(SPOILS_FIRST)
    assert outcome(spark, warehouse) == (
        [(20, "append", 20, 1)],
        [("run-1", "FAILED", 0, 0, 0), ("run-2", "SUCCESS", 1, 0, 1)],
    )
    assert values(read_table(spark, warehouse, AIR_HISTORY), "id") == ids
    sync_air_rollup(spark, warehouse)
    assert values(
        read_table(spark, warehouse, HOURLY_AQI), "avg_aqi", "measurements"
    ) == [(20, 1)]


def test_backfilled_row_is_retained_when_its_run_is_rejected(spark, warehouse, append):
    append(FIRST, SECOND)
    corrections = [FIRST, SECOND, make_air_response(22, 2, 2, at(1), aqi=30)]
    series.backfill_series(
        create_df(spark, FEED_RESPONSES, corrections), warehouse, AIR
    )
    assert outcome(spark, warehouse)[1][-1] == ("run-2", "SUCCESS", 0, 1, 2)
    append(SPOILS_SECOND)
    assert outcome(spark, warehouse) == (
        [(20, "backfill", 20, 1), (30, "backfill", 22, 0)],
        [("run-1", "SUCCESS", 0, 1, 2), ("run-2", "FAILED", 0, 0, 2)],
    )


def test_rejected_run_rolls_back_only_its_own_rows_after_compaction(
    spark, warehouse, append
):
    base_row = {"execution_id": "run-1", "loaded_at": at(1), "station_id": 2, "aqi": 5}
    rows = [
        base_row | {"id": n, "measured_at": at(hour)}
        for n, hour in enumerate([-2_000, 1])
    ]
    tables = import_table(create_df(spark, AIR_HISTORY, rows), warehouse, AIR_HISTORY)
    append(FIRST)
    assert compact_small_files(tables, max_pieces=1) and compact_cold_partitions(
        tables, at(20_000)
    )
    december_files = {path for path in tables.read().inputFiles() if "2025-12" in path}
    append(SPOILS_FIRST)
    assert outcome(spark, warehouse) == (
        [(5, "stored", None, 0)] * 2,
        [("run-1", "FAILED", 0, 0, 2)],
    )
    assert december_files and december_files < set(tables.read().inputFiles())


def test_late_and_rejected_runs_do_not_read_partitions_of_older_runs(
    spark, warehouse, append
):
    append(make_air_response(1, 0, 1, at(-2_000), aqi=5))
    append(SECOND)
    december_files = [
        file for file in list_parquet_files(warehouse) if "month=2025-12" in str(file)
    ]
    assert len(december_files) == 2
    with unreadable(december_files):
        append(FIRST)
        append(SPOILS_FIRST)
    assert outcome(spark, warehouse)[1] == [
        ("run-0", "SUCCESS", 1, 0, 1),
        ("run-1", "FAILED", 0, 0, 1),
        ("run-2", "SUCCESS", 1, 0, 2),
    ]


@pytest.mark.parametrize(
    ("seed", "feed"), [(1, AIR), (2, WEATHER)], ids=["air", "weather"]
)
def test_batches_in_any_order_match_single_load(spark, tmp_path, seed, feed):
    rng = random.Random(seed)

    def make_random_response(response_id: int) -> dict:
        run = rng.randrange(8)
        location = rng.randrange(8)
        time = at(rng.choice([-900, -1, 0]))
        if feed is AIR:
            return make_air_response(
                response_id,
                run,
                location,
                time,
                aqi=response_id if response_id % 23 else "high",
            )
        temperature = response_id if response_id % 23 else "high"
        return make_weather_response(
            response_id, run, f"city {location}", time, temperature_2m=temperature
        )

    def run_scenario(name: str, steps: list[tuple]) -> tuple:
        warehouse = str(tmp_path / name)
        for load, rows in steps:
            load(create_df(spark, FEED_RESPONSES, rows), warehouse, feed)
        snapshot = TableSet(spark, warehouse, feed.history).snapshot()
        rows = values(read_lineage(spark, warehouse, feed).drop("id"))
        log = values(snapshot.read(RUN_LOG))
        assert log[-1][-1] == snapshot.row_count(feed.history) == len(rows)
        assert values(snapshot.read(feed.history), "count(DISTINCT id)") == [
            (len(rows),)
        ]
        return rows, log, values(snapshot.read(series.stage_table(feed)))

    def make_random_scenario() -> list[tuple]:
        shuffled = rng.sample(responses, len(responses))
        steps = [
            backfill,
            *((series.load_series, shuffled[n : n + 25]) for n in (0, 20, 40)),
        ]
        return rng.sample(steps, len(steps))

    responses = [make_random_response(response_id) for response_id in range(60)]
    backfill = series.backfill_series, rng.sample(responses, 6)
    scenarios = [
        [backfill, (series.load_series, responses)],
        make_random_scenario(),
        make_random_scenario(),
        make_random_scenario(),
    ]
    tasks = (
        partial(run_scenario, str(index), steps)
        for index, steps in enumerate(scenarios)
    )
    expected, *results = run_concurrently(spark, *tasks)
    assert results == [expected] * 3
