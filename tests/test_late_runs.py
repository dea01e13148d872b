"""Tests for partial, out-of-order and missing runs. Expected values are calculated by hand."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from siltworks.feeds.countries import BASIC
from siltworks.feeds.readings import AIR
from siltworks.plans import countries, cycle, series
from siltworks.plans.capitals import load_air_after_countries
from siltworks.plans.lineage import readings_table
from siltworks.plans.maintenance import import_table
from siltworks.plans.runs import RUN_LOG
from siltworks.schemas import (
    AIR_HISTORY,
    COUNTRIES,
    COUNTRY_RESPONSES,
    FEED_RESPONSES,
    REGION_STATS,
)
from siltworks.sources.store import TableSet
from tests.support import (
    make_air_response,
    at,
    make_country_responses,
    create_df,
    get_query_plan,
    response,
    values,
    make_weather_response,
    write_input_tables,
)

RUN_LOG_COLUMNS = (
    "execution_id",
    "status",
    "staged",
    "inserted",
    "updated",
    "duplicates",
    "total",
)
AUDIT_COLUMNS = ("version", "first_loaded_at", "last_updated_at")


def wide_run(run: int, population: int) -> list[dict]:
    return [
        response(
            run, run, [{"cca3": "AAA", "population": population}], field_set="wide"
        )
    ]


def region_run(
    run: int, population: int, name: str = "east", number: int = 0
) -> list[dict]:
    body = [{"population": population}]
    return [
        response(10 * run + number, run, body, field_set="region", region_name=name)
    ]


@pytest.mark.parametrize("offered_again", [True, False])
def test_air_run_in_two_batches_is_stored_and_logged_as_one_run(
    spark, warehouse, offered_again
):
    first = [make_air_response(1, 1, 1, at(1), aqi=10)]
    second = [
        make_air_response(2, 1, 2, at(1), aqi=20),
        make_air_response(3, 1, 1, at(1), aqi=99),
    ]
    for batch in (first, first * offered_again + second):
        series.load_air_quality(create_df(spark, FEED_RESPONSES, batch), warehouse)
    tables = TableSet(spark, warehouse, AIR_HISTORY)
    assert values(tables.read(), "station_id", "aqi") == [(1, 10), (2, 20)]
    assert values(tables.read(series.stage_table(AIR)), "aqi") == [(10,), (20,), (99,)]
    assert values(tables.read(RUN_LOG), *RUN_LOG_COLUMNS) == [
        ("run-1", "SUCCESS", 3, 2, 0, 1, 2)
    ]
    rerun = series.load_air_quality(
        create_df(spark, FEED_RESPONSES, first + second), warehouse
    )
    assert (rerun.runs, tables.version()) == (0, 2)


def test_invalid_batch_rolls_back_entire_run(spark, warehouse):
    responses = [
        make_air_response(1, 1, 1, at(1), aqi=10),
        make_air_response(2, 1, 2, at(1), aqi=20),
    ]
    responses.append(make_air_response(4, 2, 1, at(1), aqi=11))
    for batch in (
        [],
        [make_air_response(3, 1, None, at(1))],
        [make_air_response(5, 1, 3, at(1))],
    ):
        responses += batch
        series.load_air_quality(create_df(spark, FEED_RESPONSES, responses), warehouse)
    tables = TableSet(spark, warehouse, AIR_HISTORY)
    assert values(tables.read(), "station_id", "aqi", "execution_id") == [
        (1, 11, "run-2")
    ]
    assert tables.snapshot().row_count(AIR_HISTORY) == 1
    assert values(tables.read(RUN_LOG), *RUN_LOG_COLUMNS) == [
        ("run-1", "FAILED", 4, 0, 0, 0, 0),
        ("run-2", "SUCCESS", 1, 1, 0, 0, 1),
    ]

    valid_df = create_df(spark, FEED_RESPONSES, responses).where("response_id <> 3")
    assert series.load_air_quality(valid_df, warehouse, runs=["run-1"]).inserted == 3
    assert values(tables.read(), "station_id", "aqi") == [(1, 10), (2, 20), (3, None)]
    assert values(tables.read(RUN_LOG), *RUN_LOG_COLUMNS) == [
        ("run-1", "SUCCESS", 3, 3, 0, 0, 3),
        ("run-2", "SUCCESS", 1, 0, 0, 1, 3),
    ]
    assert tables.read(readings_table(AIR)).count() == 4


@pytest.mark.parametrize(
    ("load", "table", "run", "value"),
    [
        (
            countries.load_countries,
            COUNTRIES,
            lambda n, p: make_country_responses(n, AAA=p),
            "population",
        ),
        (countries.load_region_stats, REGION_STATS, region_run, "total_population"),
        (
            countries.load_countries_single_pass,
            countries.SINGLE_PASS_COUNTRIES,
            wide_run,
            "population",
        ),
    ],
)
def test_late_run_is_counted_without_overwriting_newer_data(
    spark, warehouse, load, table, run, value
):
    tables = TableSet(spark, warehouse, table)
    load(create_df(spark, COUNTRY_RESPONSES, run(2, 200)), warehouse)
    ids = values(tables.read(), "id")
    load(create_df(spark, COUNTRY_RESPONSES, run(1, 100)), warehouse)
    assert values(tables.read(), value, *AUDIT_COLUMNS) == [(200, 2, at(1), at(2))]
    assert values(tables.read(), "id") == ids
    assert values(tables.read(RUN_LOG), *RUN_LOG_COLUMNS) == [
        ("run-1", "SUCCESS", 1, 1, 0, 0, 1),
        ("run-2", "SUCCESS", 1, 0, 1, 0, 1),
    ]


def test_late_retry_supersedes_earlier_results_of_its_run(spark, warehouse):
    original = {"id": 7, "code_iso3": "BBB", "population": 5, "version": 4}
    tables = import_table(create_df(spark, COUNTRIES, [original]), warehouse, COUNTRIES)
    responses = make_country_responses(1, AAA=1, BBB=1, CCC=1) + make_country_responses(
        2, AAA=2
    )
    countries.load_countries(create_df(spark, COUNTRY_RESPONSES, responses), warehouse)
    retry = response(30, 1, [{"cca3": "AAA", "population": 9}], field_set="basic")
    with pytest.raises(
        ValueError, match="run-1 must be offered with its earlier parts"
    ):
        countries.load_countries(
            create_df(spark, COUNTRY_RESPONSES, [retry]), warehouse
        )
    countries.load_countries(
        create_df(spark, COUNTRY_RESPONSES, [*responses, retry]), warehouse
    )
    assert values(tables.read(), "code_iso3", "population", *AUDIT_COLUMNS) == [
        ("AAA", 2, 2, at(1), at(2)),
        ("BBB", 5, 4, None, None),
    ]
    assert values(tables.read(countries.stage_table(BASIC)), "execution_id") == [
        ("run-2",)
    ]
    assert values(tables.read(RUN_LOG), *RUN_LOG_COLUMNS, "extracted") == [
        ("run-1", "SUCCESS", 1, 1, 0, 0, 2, 7),
        ("run-2", "SUCCESS", 1, 0, 1, 0, 2, 3),
    ]


def test_regions_can_be_loaded_incrementally(spark, warehouse):
    responses_df = create_df(
        spark, COUNTRY_RESPONSES, region_run(1, 4) + region_run(1, 6, "west", 1)
    )
    for regions in (["east"], ["west"], None):
        countries.load_region_stats(responses_df, warehouse, regions=regions)
    tables = TableSet(spark, warehouse, REGION_STATS)
    assert values(tables.read(), "region", "total_population", "version") == [
        ("east", 4, 1),
        ("west", 6, 1),
    ]
    assert values(tables.read(countries.REGION_STAGE), "region") == [
        ("east",),
        ("west",),
    ]
    assert values(tables.read(RUN_LOG), *RUN_LOG_COLUMNS) == [
        ("run-1", "SUCCESS", 2, 2, 0, 0, 2)
    ]
    assert tables.version() == 2


def test_outages_are_logged_and_raised_after_all_jobs_finish(
    spark, warehouse, tmp_path
):
    def mark_failed(row: dict) -> dict:
        return row | {"status": 503, "ok": False}

    landing_dir = write_input_tables(
        tmp_path / "landing",
        country_responses=[
            *map(mark_failed, make_country_responses(1)),
            *make_country_responses(2, AAA=1),
            *region_run(3, 1),
        ],
        feed_responses=[
            mark_failed(make_weather_response(1, 1, "Alba", at(1))),
            mark_failed(make_air_response(2, 1, 1, at(1))),
            make_weather_response(3, 2, "Alba", at(2)),
            make_air_response(4, 2, 1, at(2)),
        ],
    )
    with pytest.raises(cycle.CycleError, match="air, countries, weather$") as exc_info:
        cycle.run_cycle(spark, landing_dir, warehouse)
    assert [report.total for report in exc_info.value.reports.values()] == [1, 1, 1, 1]
    assert values(cycle.run_log(spark, warehouse), "job", "execution_id", "status") == [
        ("air", "run-1", "NO_DATA"),
        ("air", "run-2", "SUCCESS"),
        ("countries", "run-1", "FAILED"),
        ("countries", "run-2", "SUCCESS"),
        ("regions", "run-3", "SUCCESS"),
        ("weather", "run-1", "FAILED"),
        ("weather", "run-2", "SUCCESS"),
    ]


def test_new_capital_is_requested_in_the_run_that_merges_it(spark, warehouse):
    existing_row = {"id": 1, "code_iso3": "AAA", "code_iso2": "AA", "capital": ["Old"]}
    import_table(create_df(spark, COUNTRIES, [existing_row]), warehouse, COUNTRIES)
    updated_body = [{"cca2": "AA", "cca3": "AAA", "capital": [" Alba "]}]
    country_rows = [
        response(n, 2, updated_body, field_set=s)
        for n, s in enumerate(["basic", "geo", "culture"])
    ]
    air_rows = [
        make_air_response(1, 1, 1, at(1), aqi=1),
        make_air_response(2, 2, 1, at(1), aqi=2),
    ]
    air_rows += [
        make_air_response(3, 2, 1, at(2), aqi=3),
        make_air_response(4, 3, 1, at(2), aqi=4),
    ]
    outcomes_df, _ = load_air_after_countries(
        create_df(spark, COUNTRY_RESPONSES, country_rows),
        create_df(spark, FEED_RESPONSES, air_rows),
        warehouse,
    )
    assert values(
        outcomes_df, "execution_id", "capital", "is_new", "response_id", "aqi"
    ) == [
        ("run-1", "old", False, None, None),
        ("run-2", "alba", True, 3, 3),
        ("run-3", "alba", False, 4, None),
    ]
    assert values(TableSet(spark, warehouse, AIR_HISTORY).read(), "aqi") == [(3,)]


def test_batch_with_only_new_responses_is_parsed_without_join(
    spark, warehouse, monkeypatch
):
    parse_spy = Mock(wraps=series.parse_feed)
    monkeypatch.setattr(series, "parse_feed", parse_spy)
    for response_ids, total, expect_join in (
        ([2], 1, False),
        ([1, 1], 2, False),
        ([1, 3], 3, True),
    ):
        batch_df = create_df(
            spark,
            FEED_RESPONSES,
            [make_air_response(n, 1, n, at(1)) for n in response_ids],
        )
        report = series.load_air_quality(batch_df, warehouse)
        assert report.extracted == report.total == total
        assert ("Join" in get_query_plan(parse_spy.call_args.args[0])) == expect_join
