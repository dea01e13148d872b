"""Tests that SQL views over stored tables prune partitions without dropping matching rows."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from urllib.parse import unquote

import pytest

from siltworks.catalog import register_views
from siltworks.functions.times import DEFAULT_AS_OF
from siltworks.metering.queries import recent_backflow
from siltworks.plans import serving
from siltworks.plans.maintenance import import_table
from siltworks.plans.meters import load_staged
from siltworks.plans.series import load_air_quality
from siltworks.schemas import AIR_HISTORY, DAILY_BACKFLOW, FEED_RESPONSES, TELEMETRY
from siltworks.sources import instants, store, views
from siltworks.sources.synthetic import air_series
from siltworks.sources.tables import register_table_view
from tests.support import (
    make_air_response,
    at,
    create_df,
    list_parquet_files,
    get_query_plan,
    unreadable,
    values,
)

NOW_SQL = "TIMESTAMP_NTZ '2026-03-02 00:00:00'"
COUNT_QUERY_PREFIX = "SELECT count(*) FROM air_history WHERE"
ALL_MONTHS = {11, 12, 1, 2, 3}


def readings(spark, *rows: tuple):
    columns = ("id", "meter_serial", "timestamp_utc", "index_value")
    return create_df(
        spark, TELEMETRY, [dict(zip(columns, row, strict=True)) for row in rows]
    )


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory) -> str:
    warehouse = str(tmp_path_factory.mktemp("filled"))
    import_table(air_series(spark, 24 * 100, DEFAULT_AS_OF), warehouse, AIR_HISTORY)
    days = [date(2026, 1, 31), date(2026, 2, 22), date(2026, 2, 23), date(2026, 3, 1)]
    rows = [
        {"meter_serial": "A", "backflow_date": day, "backflow_volume": 1}
        for day in days
    ]
    load_staged(create_df(spark, DAILY_BACKFLOW, rows), warehouse, DAILY_BACKFLOW)
    hourly_df = readings(
        spark, *((n, "A", at(n + 1 / 7), 2 * n) for n in range(-48, 48))
    )
    load_staged(hourly_df, warehouse, TELEMETRY)
    return warehouse


@pytest.fixture(scope="module")
def caller(spark, filled):
    session = spark.newSession()
    register_views(session, filled, DEFAULT_AS_OF)
    return session


@pytest.fixture(scope="module")
def plain(spark, filled):
    """Return a baseline session that reads the same files as plain Parquet tables."""
    session = spark.newSession()
    for name in ("air_history", "daily_backflow_history"):
        df = session.read.parquet(f"{filled}/{name}/{name}", recursiveFileLookup=True)
        df.createOrReplaceTempView(name)
    return session


def list_files_outside_partitions(
    warehouse: str, partition_col: str, predicate
) -> list[Path]:
    """List files in `partition_col` partitions whose start date does not satisfy `predicate`."""
    parsed_paths = (
        (file, *file.parent.name.partition("="))
        for file in list_parquet_files(warehouse)
    )
    return [
        f
        for f, name, _, day in parsed_paths
        if name == partition_col and not predicate(date.fromisoformat(day))
    ]


def get_scanned_months(df) -> set[int]:
    return {int(unquote(path).split("month=")[1][5:7]) for path in df.inputFiles()}


@pytest.mark.parametrize(
    ("query", "months"),
    [
        (
            f"""SELECT measured_at, aqi FROM air_history
            WHERE station_id > 5000 AND measured_at >= {NOW_SQL} - INTERVAL '7 days'
            ORDER BY measured_at DESC LIMIT 10;""",
            {2, 3},
        ),
        (
            f"""SELECT country_code, max(aqi), count(*) FROM air_history
            WHERE measured_at >= {NOW_SQL} - INTERVAL '30 days' GROUP BY 1 ORDER BY 1""",
            {1, 2, 3},
        ),
        (f"{COUNT_QUERY_PREFIX} measured_at >= now() + INTERVAL '9' YEAR", set()),
        (
            f"{COUNT_QUERY_PREFIX} '2026-01-01' > measured_at AND city_name <> '{{x}}' -- before",
            {11, 12},
        ),
        (f"{COUNT_QUERY_PREFIX} measured_at <= '2026-01-01'", {11, 12, 1}),
        (
            f"{COUNT_QUERY_PREFIX} date(measured_at) = '2026-01-31' OR measured_at IN ({NOW_SQL}, '2025-11-30')",
            {11, 1, 3},
        ),
        (
            f"WITH a AS (FROM air_history) SELECT count(*) FROM a WHERE measured_at = {NOW_SQL}",
            {3},
        ),
        (f"{COUNT_QUERY_PREFIX} measured_at > {NOW_SQL} OR aqi > 300", ALL_MONTHS),
        (f"{COUNT_QUERY_PREFIX} year(measured_at) = 2025", {11, 12}),
        (f"{COUNT_QUERY_PREFIX} month(measured_at) IN (12, 2)", {12, 2}),
        (f"{COUNT_QUERY_PREFIX} loaded_at >= {NOW_SQL}", ALL_MONTHS),
        (
            f"{COUNT_QUERY_PREFIX} measured_at > '2026-03-01' AND id < (SELECT avg(id) FROM air_history)",
            ALL_MONTHS,
        ),
        (
            "SELECT count(*) FROM daily_backflow_history WHERE backflow_date > '2026-01-31'",
            {2, 3},
        ),
    ],
)
def test_query_scans_only_matching_partitions(caller, plain, filled, query, months):
    expected = plain.sql(query).collect()
    with unreadable(
        list_files_outside_partitions(
            filled, "month", lambda start: start.month in months
        )
    ):
        assert caller.sql(query).collect() == expected


def test_query_fails_when_required_partition_is_unreadable(caller, filled):
    corrupted_partition = unreadable(
        list_files_outside_partitions(filled, "month", lambda start: start.month != 12)
    )
    with corrupted_partition, pytest.raises(Exception, match="month=2025-12-01"):
        caller.sql(f"{COUNT_QUERY_PREFIX} year(measured_at) = 2025").collect()


def test_year_on_year_report_scans_only_requested_quarters(caller, plain, filled):
    expected = values(serving.pollutants_year_on_year(plain, 2026, quarter=4))
    with unreadable(
        list_files_outside_partitions(filled, "month", lambda start: start.month >= 10)
    ):
        assert (
            values(serving.pollutants_year_on_year(caller, 2026, quarter=4))
            == expected
            != []
        )


def test_predicates_are_pushed_down_through_meter_views(caller, filled):
    consumption_query = "SELECT readings, consumption FROM daily_consumption WHERE day = DATE '2026-03-01'"
    telemetry_query = "SELECT index_value FROM telemetry_history WHERE timestamp_utc BETWEEN :low AND :high"
    with unreadable(
        list_files_outside_partitions(
            filled, "date", lambda day: day == date(2026, 3, 1)
        )
    ):
        assert values(caller.sql(consumption_query)) == [(24, 46)]
        bounds = {"low": "2026-03-01 12:00", "high": "2026-03-01 13:00"}
        assert values(caller.sql(telemetry_query, bounds)) == [(24,)]
    severity_query = "SELECT day(backflow_date) FROM backflow_severity WHERE month(backflow_date) = 2"
    with unreadable(
        list_files_outside_partitions(filled, "month", lambda start: start.month == 2)
    ):
        assert values(caller.sql(severity_query)) == [(22,), (23,)]
    with unreadable(
        list_files_outside_partitions(filled, "month", lambda start: start.month > 1)
    ):
        status_df = serving.meter_status(caller, date(2026, 2, 23))
        assert values(status_df.drop("last_read_at")) == [
            ("A", 94, 4, 184, 2, 2, "BAJO")
        ]


def test_views_refresh_automatically_after_loads(spark, warehouse):
    session = spark.newSession()
    import_table(create_df(spark, AIR_HISTORY, []), warehouse, AIR_HISTORY)
    load_staged(
        readings(spark, (1, "A", at(1), 10), (2, "A", at(2), 15)), warehouse, TELEMETRY
    )
    register_views(session, warehouse, DEFAULT_AS_OF)
    session.sql(
        "CREATE TEMP VIEW own AS SELECT day(day), consumption FROM daily_consumption"
    )
    session.catalog.dropTempView("latest_meter_reading")
    original_df = session.table("own")
    assert session.table("air_history").isEmpty()

    warehouse_uri = f"file:{warehouse}/"
    load_staged(
        readings(spark, (3, "A", at(2), 19), (4, "A", at(30), 40)),
        warehouse_uri,
        TELEMETRY,
    )
    load_air_quality(
        create_df(spark, FEED_RESPONSES, [make_air_response(7, 1, 1, at(0.25))]),
        warehouse_uri,
    )
    assert (values(original_df), values(session.table("own"))) == (
        [(1, 5)],
        [(1, 9), (2, 0)],
    )
    assert values(session.table("air_history"), "measured_at") == [(at(0.25),)]
    assert values(session.table("air_lineage"), "origin", "response_id") == [
        ("append", 7)
    ]
    assert values(session.table("run_log"), "total") == [(1,)]
    assert not session.catalog.tableExists("latest_meter_reading")


def test_loads_from_another_process_are_visible_after_refresh(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(views, "_views", {})
    monkeypatch.setattr(store, "refresh_views", lambda folder: None)
    session = spark.newSession()
    import_table(air_series(spark, 3, at(0)), warehouse, AIR_HISTORY)
    register_table_view(session, warehouse, AIR_HISTORY)
    import_table(air_series(spark, 5, at(0)), warehouse, AIR_HISTORY)
    assert session.table("air_history").count() == 3
    views.refresh_views()
    assert session.table("air_history").count() == 5


def test_exceeding_timestamp_limit_skips_broadcast_and_preserves_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(instants, "MOST_INSTANTS", 10)
    tables = import_table(air_series(spark, 20, at(0)), warehouse, AIR_HISTORY)
    with tables.transaction() as transaction:
        transaction.append(AIR_HISTORY, air_series(spark, 7, at(100)))
    session = spark.newSession()
    register_table_view(session, warehouse, AIR_HISTORY)
    df = session.table("air_history")
    assert df.count() == 27 and "Broadcast" not in get_query_plan(df)
    with unreadable(
        list_files_outside_partitions(
            warehouse, "month", lambda start: start.month == 3
        )
    ):
        assert values(
            session.sql(f"{COUNT_QUERY_PREFIX} month = DATE '2026-03-01'")
        ) == [(7,)]


def test_recent_backflow_prunes_partitions(spark, filled):
    recent_df = recent_backflow(spark, filled)
    assert (get_scanned_months(recent_df), values(recent_df, "backflow_days")) == (
        {2, 3},
        [(2,)],
    )
