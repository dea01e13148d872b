"""Tests for the output tables, reports and guarantees of the country and region loads."""

from __future__ import annotations

import pytest

from siltworks.feeds.countries import BASIC, CULTURE
from siltworks.plans import countries
from siltworks.plans.maintenance import import_table
from siltworks.plans.runs import FAILED_CALLS, RUN_LOG
from siltworks.schemas import COUNTRIES, COUNTRY_RESPONSES, REGION_STATS
from siltworks.sources.store import TableSet, Transaction
from tests.support import at, make_country_responses, create_df, response, values


@pytest.fixture
def tables(spark, warehouse):
    rows = [
        {
            "id": 41,
            "code_iso3": "AAA",
            "population": 1,
            "version": 1,
            "first_loaded_at": at(-9),
        },
        {
            "id": 42,
            "code_iso3": "BBB",
            "population": 2,
            "version": 1,
            "first_loaded_at": at(-9),
        },
    ]
    return import_table(create_df(spark, COUNTRIES, rows), warehouse, COUNTRIES)


def landed(spark, *rows):
    return create_df(spark, COUNTRY_RESPONSES, rows)


def test_upsert_increments_versions_overwrites_with_nulls_and_preserves_ids(
    spark, warehouse, tables
):
    responses_df = landed(
        spark,
        *make_country_responses(1, BBB=2, CCC=3),
        *make_country_responses(2, BBB=None),
    )
    report = countries.load_countries(responses_df, warehouse)
    assert (report.runs, report.inserted, report.updated, report.total) == (2, 1, 2, 3)
    columns = (
        "code_iso3",
        "population",
        "version",
        "first_loaded_at",
        "last_updated_at",
    )
    assert values(tables.read(), *columns, "least(id, 43)") == [
        ("AAA", 1, 1, at(-9), None, 41),
        ("BBB", None, 3, at(-9), at(2), 42),
        ("CCC", 3, 1, at(1), at(1), 43),
    ]


def test_load_is_idempotent_per_run(spark, warehouse, tables):
    responses_df = landed(
        spark, *make_country_responses(1, AAA=5), *make_country_responses(2, AAA=6)
    )
    assert countries.load_countries(responses_df, warehouse, runs=["run-1"]).runs == 1
    assert values(tables.read().where("id = 41"), "population", "version") == [(5, 2)]
    assert countries.load_countries(responses_df, warehouse).runs == 1
    committed_version = tables.version()
    assert countries.load_countries(responses_df, warehouse).runs == 0
    assert countries.load_countries(responses_df, warehouse, runs=["run-1"]).runs == 0
    assert tables.version() == committed_version
    assert values(tables.read().where("id = 41"), "population", "version") == [(6, 3)]


@pytest.mark.parametrize("runs", [None, ["run-1"]])
def test_incomplete_run_is_loaded_once_complete(spark, warehouse, tables, runs):
    responses = make_country_responses(1, AAA=5)
    assert (
        countries.load_countries(landed(spark, *responses[:2]), warehouse).empty_runs
        == 1
    )
    assert (
        countries.load_countries(landed(spark, *responses), warehouse, runs).updated
        == 1
    )
    assert values(tables.read(RUN_LOG), "status") == [("SUCCESS",)]


def test_failed_merge_rolls_back_all_tables(spark, warehouse, tables, monkeypatch):
    original_merge = Transaction.merge

    def merge_and_fail(*args):
        original_merge(*args)
        raise OSError("disk lost")

    monkeypatch.setattr(Transaction, "merge", merge_and_fail)
    with pytest.raises(OSError, match="disk lost"):
        countries.load_countries(
            landed(spark, *make_country_responses(1, AAA=5)), warehouse
        )
    assert values(tables.read(), "population") == [(1,), (2,)]
    assert tables.read(RUN_LOG).isEmpty()
    assert tables.read(countries.stage_table(BASIC)).isEmpty()


def test_staging_keeps_latest_valid_run_and_preserves_nested_json(
    spark, warehouse, tables
):
    euro_country = {"cca3": "BBB", "currencies": {"EUR": {"symbol": "€"}}}
    responses_df = landed(
        spark,
        response(1, 1, [{"cca3": "AAA"}], field_set="culture"),
        response(
            2,
            2,
            [euro_country, {"cca3": "CCC", "flags": None}, "text"],
            field_set="culture",
        ),
        response(3, 3, [], field_set="culture"),
    )
    _, report = countries.stage_countries(responses_df, warehouse, CULTURE)
    assert (report.extracted, report.transformed, report.staged, report.empty_runs) == (
        4,
        2,
        2,
        1,
    )
    countries.stage_countries(responses_df.where("response_id = 3"), warehouse, CULTURE)
    staged_df = tables.read(countries.stage_table(CULTURE))
    assert values(staged_df, "execution_id", "loaded_at", "currencies") == [
        ("run-2", at(2), '{"EUR":{"symbol":"€"}}')
    ]
    assert values(tables.read(countries.QUARANTINE), "code", "reason") == [
        ("CCC", "bad_flags"),
        ("UNKNOWN", "not_object"),
    ]


def test_single_pass_load_rejects_runs_with_duplicate_or_missing_keys(
    spark, warehouse, tables
):
    bodies = (
        [{"cca3": "AAA"}],
        [{"cca3": "AAA"}, {"cca3": "AAA"}],
        [{"cca3": "BBB"}, {}],
    )
    rows = (
        response(run, run, body, field_set="wide") for run, body in enumerate(bodies)
    )
    report = countries.load_countries_single_pass(landed(spark, *rows), warehouse)
    assert (report.refused_runs, report.inserted, report.total) == (2, 1, 1)
    single_pass_df = TableSet(spark, warehouse, countries.SINGLE_PASS_COUNTRIES).read()
    assert values(single_pass_df, "code_iso3", "version", "borders") == [
        ("AAA", 1, None)
    ]
    assert tables.version() == 1


def test_failed_region_is_recorded_without_blocking_others(spark, warehouse):
    responses_df = landed(
        spark,
        response(1, 1, [{"population": 4}], field_set="region", region_name="east"),
        response(2, 1, "down", status=503, field_set="region", region_name="west"),
        response(3, 1, [{}], field_set="region", region_name="unwanted"),
    )
    countries.load_region_stats(responses_df, warehouse, regions=["east", "west"])
    tables = TableSet(spark, warehouse, REGION_STATS)
    assert values(tables.read(), "region", "total_population") == [("east", 4)]
    assert values(tables.read(countries.REGION_STAGE), "region") == [("east",)]
    assert values(tables.read(FAILED_CALLS), "subject", "action") == [
        ("west", "record_and_skip")
    ]
