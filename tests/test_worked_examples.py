"""Test report queries on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from siltworks.catalog import QUERIES
from tests.support import make_air_response, at, response, values, write_input_tables


@pytest.fixture
def report(spark, tmp_path):
    def run_query(name: str, **tables: list[dict]):
        return QUERIES[name](spark.newSession(), write_input_tables(tmp_path, **tables))

    return run_query


def rows(columns: str, *records: tuple) -> list[dict]:
    """Build row dicts from space-separated column names and tuples, with a sequential `id`."""
    return [
        dict(zip(columns.split(), row, strict=True), id=i)
        for i, row in enumerate(records)
    ]


def test_region_averages_ignore_nulls_and_include_negative_areas(report):
    records = [
        ("East", 1, -1),
        ("East", 4, None),
        ("East", None, 4),
        ("east", 9, 2),
        (None,) * 3,
    ]
    summary_df = report(
        "region_summary", countries=rows("region population area", *records)
    )
    assert [tuple(row) for row in summary_df.collect()] == [
        (None, 1, None, None, None, None),
        ("east", 1, 9, 9, 9, 2),
        ("East", 3, 5, 2.5, 4, 1.5),
    ]


def test_regions_are_ranked_by_latest_response_and_ties_share_a_rank(report):
    region_payloads = [
        ("east", [{"population": 99}]),
        ("east", [{"population": 4}, {"population": "many"}, {}]),
        ("west", [{"population": 4}]),
        ("west", "not an array"),
        ("north", []),
        (None, [{"population": 7}]),
    ]
    responses = [
        response(response_id, 1, body, field_set="region", region_name=region)
        for response_id, (region, body) in enumerate(region_payloads)
    ]
    ranked_df = report("rank_regions", country_responses=responses * 2)
    assert values(ranked_df.drop("run_ts", "execution_id")) == [
        ("east", 3, 4, 1, 1),
        ("north", 0, 0, 3, 3),
        ("west", 1, 4, 1, 2),
    ]


def test_as_of_lookup_uses_latest_run_containing_the_country(report):
    def make_run_response(run_id: int, *records: tuple) -> dict:
        body = [
            {"cca3": code, "population": population} for code, population in records
        ]
        return response(run_id, run_id, body, field_set="basic")

    responses = [
        make_run_response(1, ("AAA", 1), ("AAA", 2)),
        make_run_response(3, ("BBB", 9)),
        make_run_response(5, ("AAA", None)),
    ]
    lookups = [("AAA", 0.5), (" aaa ", 1), ("AAA", 4), ("AAA", 5), ("AA", 9), (None, 9)]
    requests = [
        {
            "request_id": request_id,
            "kind": "code",
            "term": term,
            "requested_at": at(hour),
        }
        for request_id, (term, hour) in enumerate(lookups)
    ]
    result_df = report(
        "country_as_of", country_responses=responses, lookup_requests=requests
    )
    assert values(result_df, "request_id", "population") == [(1, 2), (2, 2), (3, None)]


def test_silent_meters_uses_seven_day_threshold_and_ignores_future_readings(report):
    week_ago = datetime(2026, 2, 23)
    before_cutoff = datetime(2026, 2, 22, 23, 59, 59)
    readings = [
        ("A", week_ago),
        ("B", before_cutoff),
        ("B", datetime(2026, 3, 2, 0, 1)),
        ("c", at(0)),
    ]
    meters = [
        ("A", "x", None),
        ("B", "new", at(1)),
        ("B", "old", None),
        ("C", None, None),
    ]
    silent_meters_df = report(
        "silent_meters",
        meters=rows("meter_serial account_ref extracted_at", *meters),
        telemetry=rows("meter_serial timestamp_utc", *readings),
    )
    assert values(
        silent_meters_df, "meter_serial", "account_ref", "last_read_at", "silent_days"
    ) == [
        ("B", "new", before_cutoff, 8),
        ("C", None, None, None),
    ]


def test_activity_windows_have_inclusive_start_and_no_upper_bound(report):
    month_ago = datetime(2026, 1, 31)
    week_ago = at(-6 * 24)
    next_year = datetime(2027, 1, 1)
    air_readings = [
        (1, datetime(2026, 1, 30, 23)),
        (1, month_ago),
        (2, week_ago),
        (2, next_year),
    ]
    activity_df = report(
        "recent_activity_by_sql",
        air_history=rows("station_id measured_at", *air_readings),
        telemetry=rows(
            "meter_serial timestamp_utc", ("A", at(1)), ("A", at(1)), ("a", at(2))
        ),
        daily_backflow=rows("meter_serial backflow_date", ("A", date(2026, 1, 31))),
    )
    assert values(activity_df) == [
        ("air_history", 7, 2, 1, 2, week_ago, next_year),
        ("air_history", 30, 3, 2, 3, month_ago, next_year),
        ("daily_backflow", 7, 0, 0, 0, None, None),
        ("daily_backflow", 30, 1, 1, 1, month_ago, month_ago),
        ("telemetry", 7, 2, 2, 1, at(1), at(2)),
        ("telemetry", 30, 2, 2, 1, at(1), at(2)),
        ("weather_history", 7, 0, 0, 0, None, None),
        ("weather_history", 30, 0, 0, 0, None, None),
    ]


def test_pollutants_are_compared_year_on_year_by_month(report):
    air_readings = [
        ("AA", datetime(2026, 1, 1), 10, 5),
        ("AA", datetime(2026, 1, 31, 23), -4, None),
        ("AA", datetime(2025, 1, 9), 2, 0),
        (None, datetime(2025, 3, 31, 23), None, 7),
        ("AA", datetime(2025, 4, 1), 99, 99),
        ("AA", datetime(2024, 1, 1), 99, 99),
    ]
    history_rows = rows("country_code measured_at pm25 co", *air_readings)
    assert values(report("pollutants_year_on_year", air_history=history_rows)) == [
        (None, 3, "co", 0, None, 1, 7, None),
        ("AA", 1, "co", 1, 5, 1, 0, None),
        ("AA", 1, "pm25", 2, 3, 1, 2, 1.5),
    ]


def test_second_load_applies_corrections_to_meter_status(report):
    readings = [
        ("A", at(1), 100, None),
        ("A", at(2), 130, None),
        ("A", at(2), 110, at(-48)),
    ]
    readings.append(("B", datetime(2026, 2, 1), None, None))
    backflow = [("A", date(2026, 2, 23), 101, None), ("A", date(2026, 2, 23), 0, at(0))]
    backflow += [("C", date(2026, 3, 9), 10, at(0)), ("D", date(2026, 2, 22), 5, None)]
    status_df = report(
        "meter_status_from_views",
        telemetry=rows(
            "meter_serial timestamp_utc index_value extracted_at", *readings
        ),
        daily_backflow=rows(
            "meter_serial backflow_date backflow_volume extracted_at", *backflow
        ),
    )
    assert values(status_df.drop("last_read_at")) == [
        (1, "A", 130, 1, 30, 1, Decimal(101), "CRÍTICO"),
        (1, "B", None, 0, None, None, None, None),
        (2, "A", 110, 1, 10, None, None, None),
        (2, "B", None, 0, None, None, None, None),
        (2, "C", None, 0, None, 1, Decimal(10), "BAJO"),
    ]


def test_lineage_prefers_backfill_then_stored_row_then_first_valid_append(report):
    # (response ID, run, station). IDs divisible by 3 are backfills; response 8 invalidates run 1.
    calls = [
        (3, 1, 1),
        (13, 2, 1),
        (10, 2, 2),
        (4, 1, 3),
        (14, 2, 3),
        (16, 2, 3),
        (7, 1, 4),
    ]
    responses = [make_air_response(*call, at(0)) for call in (*calls, (8, 1, None))]
    history_rows = rows("station_id measured_at", (1, at(0)), (2, at(0)))
    lineage_df = report(
        "trace_air_lineage", feed_responses=responses * 2, air_history=history_rows
    )
    assert values(lineage_df, "station_id", "origin", "response_id", "passed_over") == [
        (1, "backfill", 3, 1),
        (2, "stored", None, 1),
        (3, "append", 14, 2),
    ]
