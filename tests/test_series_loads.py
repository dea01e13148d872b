"""Tests for the weather and air quality loads, the hourly rollup and the full load cycle."""

from __future__ import annotations

from urllib.parse import unquote

import pytest

from siltworks.environment.air import aggregate_hourly_by_city
from siltworks.feeds.readings import AIR
from siltworks.operators.joins import BROADCAST_LIMIT_SETTING
from siltworks.plans import cycle, series
from siltworks.plans.maintenance import import_table
from siltworks.plans.rollup import HOURLY_AQI, sync_air_rollup, refresh_hourly_aqi
from siltworks.plans.runs import RUN_LOG, LoadReport
from siltworks.schemas import AIR_HISTORY, COUNTRIES, FEED_RESPONSES
from siltworks.sources.store import TableSet
from siltworks.sources.synthetic import air_series, sparse_air
from siltworks.sources.tables import read_table
from tests.support import (
    make_air_response,
    at,
    make_country_responses,
    create_df,
    settings,
    values,
    make_weather_response,
    write_input_tables,
)

LAST_YEAR = at(-9000)


@pytest.fixture
def tables(spark, warehouse):
    rows = [
        {"id": 1, "station_id": 1, "measured_at": LAST_YEAR, "aqi": 30},
        {
            "id": 2,
            "station_id": 1,
            "measured_at": at(10),
            "aqi": 40,
            "city_name": "Alba",
        },
    ]
    return import_table(create_df(spark, AIR_HISTORY, rows), warehouse, AIR_HISTORY)


@pytest.fixture
def responses(spark):
    rows = [
        make_air_response(1, 1, 1, at(10), aqi=99),
        make_air_response(2, 1, 1, at(11), aqi=50),
        make_air_response(2, 1, 1, at(11), aqi=50),
        make_air_response(3, 1, 1, at(11), aqi=60),
        make_air_response(4, 2, 1, at(12), aqi=70),
        make_air_response(5, 2, None, at(12)),
        make_air_response(6, 3, 1, at(13), aqi="-"),
    ]
    return create_df(spark, FEED_RESPONSES, rows)


@pytest.fixture(params=["small batch", "large batch"])
def any_batch_size(request, spark):
    with settings(
        spark, {BROADCAST_LIMIT_SETTING: "0"} if request.param == "large batch" else {}
    ):
        yield


@pytest.mark.usefixtures("any_batch_size")
def test_append_is_atomic_per_run_and_first_write_wins(warehouse, tables, responses):
    files_before = set(tables.read().inputFiles())
    report = series.load_air_quality(responses, warehouse)
    assert (report.inserted, report.duplicates, report.total) == (1, 2, 3)
    assert values(tables.read(), "aqi", "id > 2") == [
        (30, False),
        (40, False),
        (50, True),
    ]
    assert files_before < set(tables.read().inputFiles())
    assert values(
        tables.read(RUN_LOG), "execution_id", "status", "extracted", "staged"
    ) == [
        ("run-1", "SUCCESS", 3, 3),
        ("run-2", "FAILED", 2, 2),
        ("run-3", "NO_DATA", 0, 0),
    ]
    assert values(tables.read(series.stage_table(AIR)), "aqi") == [(50,), (60,), (99,)]
    invalid_df = tables.read(series.INVALID_READINGS)
    assert values(invalid_df, "response_id", "reason") == [(5, "missing_key")]
    assert series.load_air_quality(responses, warehouse) == LoadReport("air", total=3)


def create_air_run_df(spark, run: int):
    """Create a run where one station repeats last year's reading and another reports a new one."""
    rows = [
        make_air_response(2 * run, run, 1, LAST_YEAR),
        make_air_response(2 * run + 1, run, 2, at(run)),
    ]
    return create_df(spark, FEED_RESPONSES, rows)


def test_stale_reading_scans_its_partition_only_on_first_load(spark, warehouse, tables):
    def scans_old_partition(run: int) -> bool:
        keys_df = series.FeedBatch.parse(
            create_air_run_df(spark, run), AIR
        ).stored_keys(tables.snapshot())
        return any("month=2025-02" in unquote(path) for path in keys_df.inputFiles())

    for run, is_first in ((1, True), (2, False)):
        assert scans_old_partition(run) == is_first
        report = series.load_air_quality(create_air_run_df(spark, run), warehouse)
        assert (report.inserted, report.duplicates) == (1, 1)


def test_deduplication_ignores_staging_after_history_is_replaced(
    spark, warehouse, tables
):
    series.load_air_quality(create_air_run_df(spark, 1), warehouse)
    import_table(create_df(spark, AIR_HISTORY, []), warehouse, AIR_HISTORY)
    assert series.load_air_quality(create_air_run_df(spark, 2), warehouse).inserted == 2


@pytest.mark.usefixtures("any_batch_size")
def test_backfill_upserts_rows_without_rewriting_other_partitions(
    warehouse, tables, responses
):
    old_month_files = {path for path in tables.read().inputFiles() if "2025-02" in path}
    assert series.backfill_series(responses, warehouse, AIR) == (2, 1, 4)
    assert values(tables.read(), "measured_at", "aqi", "city_name", "least(id, 3)") == [
        (LAST_YEAR, 30, None, 1),
        (at(10), 99, None, 2),
        (at(11), 60, None, 3),
        (at(12), 70, None, 3),
    ]
    assert old_month_files and old_month_files < set(tables.read().inputFiles())

    rows_before_rerun = values(tables.read())
    assert series.backfill_series(responses, warehouse, AIR) == (0, 3, 4)
    assert values(tables.read()) == rows_before_rerun
    assert tables.read(series.INVALID_READINGS).count() == 1


def test_synthetic_tables_have_expected_key_cardinality(spark, warehouse):
    dense_df = air_series(spark, 100_000, at(0))
    agg_exprs = (
        "count(DISTINCT station_id, measured_at)",
        "count(DISTINCT station_id)",
        "max(aqi)",
    )
    assert values(dense_df, *agg_exprs) == [(100_000, 20_000, 400)]

    sparse_df = sparse_air(spark, 5_000, at(0), days=1)
    [(key_count, null_co_count)] = values(
        sparse_df, agg_exprs[0], "count_if(co IS NULL)"
    )
    assert key_count < 5_000 and 1_300 < null_co_count < 1_700
    assert series.upsert_series(sparse_df, warehouse, AIR) == (key_count, 0, key_count)


def test_rollup_stays_in_sync_with_history(spark, warehouse, tables, responses):
    def is_rollup_current() -> bool:
        expected_df = aggregate_hourly_by_city(tables.read())
        return values(
            read_table(spark, warehouse, HOURLY_AQI), *expected_df.columns
        ) == values(expected_df)

    refresh_hourly_aqi(tables.read(), warehouse)
    series.load_air_quality(responses, warehouse)
    changed_df = refresh_hourly_aqi(tables.read(), warehouse)
    assert values(changed_df, "hour", "new_readings") == [(at(11), 1)]
    assert refresh_hourly_aqi(tables.read(), warehouse).isEmpty()
    assert is_rollup_current()

    series.backfill_series(responses, warehouse, AIR)
    refresh_hourly_aqi(tables.read(), warehouse, rebuild=True)
    assert is_rollup_current()


def test_rollup_recomputes_only_backfilled_partitions(
    spark, warehouse, tables, responses
):
    rollup_tables = TableSet(spark, warehouse, HOURLY_AQI)
    sync_air_rollup(spark, warehouse)
    old_month_files = {
        path for path in rollup_tables.read().inputFiles() if "2025-02" in path
    }
    for batch_df in (responses.where("response_id = 1"), responses):
        series.backfill_series(batch_df, warehouse, AIR)
        sync_air_rollup(spark, warehouse)
        expected_df = aggregate_hourly_by_city(tables.read())
        assert values(rollup_tables.read(), *expected_df.columns) == values(expected_df)
        assert rollup_tables.snapshot().row_count(HOURLY_AQI) == expected_df.count()
    assert old_month_files and old_month_files < set(rollup_tables.read().inputFiles())
    assert sync_air_rollup(spark, warehouse).isEmpty()


def test_rollup_drops_stale_rows_after_history_is_replaced(spark, warehouse, tables):
    sync_air_rollup(spark, warehouse)
    import_table(tables.read().where("id = 1"), warehouse, AIR_HISTORY)
    sync_air_rollup(spark, warehouse)
    assert values(read_table(spark, warehouse, HOURLY_AQI), "hour", "measurements") == [
        (LAST_YEAR, 1)
    ]


@pytest.fixture
def landing(spark, tmp_path):
    return write_input_tables(
        tmp_path / "landing",
        country_responses=make_country_responses(1, AAA=1)
        + make_country_responses(2, AAA=2),
        feed_responses=[
            make_air_response(1, 1, 1, at(1)),
            make_weather_response(2, 1, "Alba", at(1)),
        ],
    )


def test_interrupted_cycle_resumes_without_reprocessing(spark, landing, warehouse):
    cycle.run_cycle(spark, landing, warehouse, jobs=["countries"])
    reports = cycle.run_cycle(spark, landing, warehouse)
    runs_by_job = {job: report.runs for job, report in reports.items()}
    assert runs_by_job == {"countries": 0, "regions": 0, "weather": 1, "air": 1}
    assert values(read_table(spark, warehouse, COUNTRIES), "version") == [(2,)]
    assert values(cycle.run_log(spark, warehouse), "job", "inserted", "updated") == [
        ("air", 1, 0),
        ("countries", 0, 1),
        ("countries", 1, 0),
        ("weather", 1, 0),
    ]


def test_run_log_matches_for_bulk_and_incremental_loads(spark, tmp_path):
    rows = [make_weather_response(n, n // 2, "Alba", at(n // 3)) for n in range(6)]
    for name, sizes in {"together": [6], "singly": [2, 4, 6]}.items():
        for size in sizes:
            series.load_weather(
                create_df(spark, FEED_RESPONSES, rows[:size]), str(tmp_path / name)
            )
        log_df = cycle.run_log(spark, str(tmp_path / name))
        assert values(
            log_df, "execution_id", "staged", "inserted", "duplicates", "total"
        ) == [
            ("run-0", 2, 1, 1, 1),
            ("run-1", 2, 1, 1, 2),
            ("run-2", 2, 0, 2, 2),
        ]


@pytest.mark.parametrize("failures", [2, 3])
def test_failing_job_is_retried_twice(spark, landing, warehouse, monkeypatch, failures):
    calls = []

    def make_stub_job(name: str):
        def load(responses, warehouse):
            calls.append(name)
            if name == "countries" and calls.count(name) <= failures:
                raise OSError("disk lost")
            return LoadReport(name, total=0)

        return cycle.JOBS[name]._replace(load=load)

    monkeypatch.setattr(
        cycle, "JOBS", {name: make_stub_job(name) for name in cycle.JOBS}
    )
    if failures == 2:
        assert (
            len(cycle.run_cycle(spark, landing, warehouse, retry_wait_seconds=0)) == 4
        )
    else:
        with pytest.raises(cycle.CycleError, match="countries") as exc_info:
            cycle.run_cycle(spark, landing, warehouse, retry_wait_seconds=0)
        assert set(exc_info.value.reports) == {"regions", "weather", "air"}
    assert calls.count("countries") == 3
