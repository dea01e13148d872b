"""Tests for withdrawing (rolling back) and restoring runs. Expected values are computed by hand."""

from __future__ import annotations

from functools import partial

import pytest

from siltworks import cli
from siltworks.feeds.readings import AIR
from siltworks.plans import countries, series
from siltworks.plans.lineage import read_skipped_readings, readings_table
from siltworks.plans.runs import RUN_LOG
from siltworks.plans.versions import read_as_of
from siltworks.plans.withdrawal import withdraw_runs
from siltworks.schemas import (
    AIR_HISTORY,
    COUNTRIES,
    COUNTRY_RESPONSES,
    FEED_RESPONSES,
    REGION_STATS,
)
from siltworks.sources.store import TableSet, is_compact
from tests.support import (
    make_air_response,
    at,
    make_country_responses,
    create_df,
    response,
    values,
)

RUN_LOG_COLUMNS = (
    "execution_id",
    "status",
    "inserted",
    "updated",
    "duplicates",
    "total",
)
# Station 1 appears in both runs; station 2 appears only in the first.
AIR_RESPONSES = [
    make_air_response(10, 1, 1, at(1), aqi=999),
    make_air_response(11, 1, 2, at(1), aqi=998),
    make_air_response(20, 2, 1, at(1), aqi=20),
]


def test_withdrawn_air_run_is_excluded_until_explicitly_reloaded(spark, warehouse):
    tables = TableSet(spark, warehouse, AIR_HISTORY)
    series.load_air_quality(create_df(spark, FEED_RESPONSES, AIR_RESPONSES), warehouse)
    report = withdraw_runs(spark, warehouse, AIR_HISTORY, ["run-1"])
    assert (report.job, report.runs, report.total) == ("air", 1, 1)
    assert withdraw_runs(spark, warehouse, AIR_HISTORY, ["run-1"]).runs == 0
    assert tables.version() == 2

    extended_df = create_df(
        spark,
        FEED_RESPONSES,
        [*AIR_RESPONSES, make_air_response(12, 1, 3, at(1), aqi=997)],
    )
    series.load_air_quality(extended_df, warehouse)
    assert values(tables.read(), "station_id", "aqi") == [(1, 20)]
    assert values(tables.read(RUN_LOG), *RUN_LOG_COLUMNS) == [
        ("run-1", "WITHDRAWN", 0, 0, 0, 0),
        ("run-2", "SUCCESS", 1, 0, 0, 1),
    ]

    series.load_air_quality(extended_df, warehouse, ["run-1"])
    assert values(tables.read(), "station_id", "aqi") == [(1, 999), (2, 998), (3, 997)]
    assert values(tables.read(RUN_LOG), *RUN_LOG_COLUMNS) == [
        ("run-1", "SUCCESS", 3, 0, 0, 3),
        ("run-2", "SUCCESS", 0, 0, 1, 3),
    ]


def test_keys_can_be_reinserted_after_latest_run_is_withdrawn(spark, warehouse):
    series.load_air_quality(
        create_df(spark, FEED_RESPONSES, AIR_RESPONSES[:2]), warehouse
    )
    assert withdraw_runs(spark, warehouse, AIR_HISTORY, ["run-1"]).total == 0
    report = series.load_air_quality(
        create_df(spark, FEED_RESPONSES, AIR_RESPONSES), warehouse
    )
    assert (report.runs, report.inserted, report.total) == (1, 1, 1)


def test_withdrawal_promotes_compacted_readings_and_reports_skip_reasons(
    spark, warehouse
):
    third_run = [
        make_air_response(30, 3, 1, at(1), aqi=20),
        make_air_response(31, 3, 4, at(1), aqi=30),
    ]
    series.load_air_quality(
        create_df(spark, FEED_RESPONSES, AIR_RESPONSES + third_run), warehouse
    )
    correction = make_air_response(13, 1, 4, at(1), dominentpol="o3")
    series.backfill_series(
        create_df(spark, FEED_RESPONSES, [correction]), warehouse, AIR
    )
    cli.main(["--now", "2026-05-01", "compact", warehouse], spark)
    snapshot = TableSet(spark, warehouse, AIR_HISTORY).snapshot()
    assert list(map(is_compact, snapshot.folders(readings_table(AIR)))) == [True]
    cli.main(["withdraw", "air", warehouse, "run-1"], spark)
    skipped_df = read_skipped_readings(spark, warehouse, AIR)
    assert values(skipped_df, "response_id", "reason", "held_by", "differs_in") == [
        (10, "run_withdrawn", 20, ["aqi"]),
        (11, "run_withdrawn", None, None),
        (30, "earlier_response", 20, []),
        (31, "backfilled", 13, ["aqi", "dominant_pollutant"]),
    ]


def test_withdrawn_country_run_is_removed_from_all_later_snapshots(spark, warehouse):
    tables = TableSet(spark, warehouse, COUNTRIES)
    columns = ("code_iso3", "population", "version", "first_loaded_at")
    # The last run falls in the next month.
    rows = (
        make_country_responses(1, AAA=1)
        + make_country_responses(2, AAA=9, BBB=9, CCC=9)
        + make_country_responses(800, BBB=3)
    )
    load = partial(countries.load_countries, warehouse=warehouse)
    load(create_df(spark, COUNTRY_RESPONSES, rows))
    original_state = values(tables.read(), *columns), values(tables.read(RUN_LOG))

    withdraw_runs(spark, warehouse, COUNTRIES, ["run-2"])
    as_of_df = read_as_of(tables.snapshot(), COUNTRIES, at(799))
    assert values(as_of_df, *columns) == [("AAA", 1, 1, at(1))]
    extended_df = create_df(
        spark, COUNTRY_RESPONSES, [*rows, response(25, 2, "", 500, field_set="geo")]
    )
    load(extended_df)
    assert values(tables.read(), *columns) == [
        ("AAA", 1, 1, at(1)),
        ("BBB", 3, 1, at(800)),
    ]
    assert values(tables.read(RUN_LOG), *RUN_LOG_COLUMNS) == [
        ("run-1", "SUCCESS", 1, 0, 0, 1),
        ("run-2", "WITHDRAWN", 0, 0, 0, 1),
        ("run-800", "SUCCESS", 1, 0, 0, 2),
    ]
    load(extended_df, runs=["run-2"])
    assert (
        values(tables.read(), *columns),
        values(tables.read(RUN_LOG)),
    ) == original_state


def test_withdrawal_can_empty_table_and_rejects_unknown_runs(spark, warehouse):
    tables = TableSet(spark, warehouse, REGION_STATS)
    region_response = response(
        1, 1, [{"population": 5}], field_set="region", region_name="east"
    )
    countries.load_region_stats(
        create_df(spark, COUNTRY_RESPONSES, [region_response]), warehouse
    )
    with pytest.raises(ValueError, match="no run run-7"):
        withdraw_runs(spark, warehouse, REGION_STATS, ["run-1", "run-7"])
    assert tables.version() == 1
    withdraw_runs(spark, warehouse, REGION_STATS, ["run-1"])
    assert tables.read().isEmpty()
    assert values(tables.read(RUN_LOG), *RUN_LOG_COLUMNS) == [
        ("run-1", "WITHDRAWN", 0, 0, 0, 0)
    ]
