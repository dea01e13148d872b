"""End-to-end CLI tests covering the warehouse lifecycle."""

from __future__ import annotations

from functools import partial

import pytest

from siltworks import cli
from siltworks.metering.history import history_table
from siltworks.plans.cycle import CycleError
from siltworks.plans.queries import load_air_quality
from siltworks.plans.trials import merge_staged_batches, read_output_table
from siltworks.schemas import COUNTRIES, FEED_RESPONSES, METER_ALARMS, WEATHER_HISTORY
from siltworks.sources.http import Client
from siltworks.sources.jdbc import JdbcDatabase
from siltworks.sources.landing import write_json_lines
from siltworks.sources.tables import read_table, read_tables
from tests.support import at, create_df, settings, values, make_weather_response


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args: str) -> str:
        cli.main(["--now", "2026-03-02", *args], spark)
        return capsys.readouterr().out

    return run_cli


def test_import_load_maintain_and_report(
    spark, run, awkward_dir, warehouse, tmp_path, capsys
):
    assert "countries 6" in run("import", awkward_dir, warehouse)
    assert "total=1," in run(
        "load", "regions", awkward_dir, warehouse, "--regions", "east"
    )
    with pytest.raises(CycleError, match="weather"):
        run("cycle", awkward_dir, warehouse, "--retry-wait", "0")
    assert capsys.readouterr().out.count("LoadReport") == 4
    assert run("cycle", awkward_dir, warehouse).count(" runs=0,") == 4
    assert "telemetry MergeCounts" in run("load-meters", awkward_dir, warehouse)
    assert "hours changed" in run("refresh", warehouse)
    assert f"{warehouse}/countries/countries/" in run("compact", warehouse)

    expected = load_air_quality(spark, awkward_dir).count()
    run("query", "hourly_city_aqi", warehouse, "--to-folder", str(tmp_path / "hours"))
    assert values(spark.read.parquet(str(tmp_path / "hours")), "sum(measurements)") == [
        (expected,)
    ]
    views = """daily_consumption latest_meter_reading backflow_severity recent_backflow run_log
    countries_basic_stage air_stage quarantined_countries failed_calls telemetry_rejected
    extract_log countries_journal"""
    views_not_empty = " AND ".join(
        f"EXISTS (SELECT * FROM {view})" for view in views.split()
    )
    output = run(
        "sql",
        warehouse,
        f"SELECT sum(measurements) FROM hourly_aqi WHERE {views_not_empty}",
    )
    assert f"|{expected} " in output
    freshness = run("query", "freshness_report", warehouse, "--show", "50")
    assert all(
        name in freshness
        for name in ("weather_stage", "region_stats", "meters_history")
    )


def test_imports_tables_from_jdbc_database(spark, run, awkward_dir, warehouse):
    database = JdbcDatabase.from_session(spark, or_in_memory=True)
    countries_df, alarms_df = read_tables(spark, awkward_dir, COUNTRIES, METER_ALARMS)
    database.replace(countries_df, "old_countries")
    database.replace(alarms_df.withColumnRenamed("alarm_date", "raised"), "old_alarms")
    alarms_subquery = '(SELECT a.*, "raised" AS "alarm_date" FROM old_alarms a) renamed'
    with settings(spark, {"spark.siltworks.jdbc.url": database.url}):
        run("import-database", "countries", "old_countries", warehouse)
        run("import-database", "meter_alarms", alarms_subquery, warehouse)
    assert values(read_table(spark, warehouse, COUNTRIES)) == values(countries_df)
    loaded_df = read_output_table(spark, warehouse, history_table(METER_ALARMS))
    assert values(loaded_df) == values(merge_staged_batches(alarms_df, METER_ALARMS))


def test_generate_and_backfill(run, awkward_dir, warehouse):
    assert "inserted=50, updated=0" in run("generate", warehouse, "--rows", "50")
    assert "inserted=10, updated=50" in run("generate", warehouse, "--rows", "60")
    assert "updated=0" in run("backfill", "weather", awkward_dir, warehouse)


def test_land_and_stream(spark, run, warehouse, tmp_path):
    responses_df = create_df(
        spark, FEED_RESPONSES, [make_weather_response(1, 0, "Alba", at(0))] * 2
    )
    write_json_lines(responses_df, str(tmp_path / "lines"))
    assert "'feed_responses': 1" in run(
        "land", "feed", str(tmp_path / "lines"), str(tmp_path)
    )
    responses_df.write.parquet(str(tmp_path / "incoming"))
    run("stream", "weather", str(tmp_path / "incoming"), warehouse, "--max-files", "1")
    assert values(read_table(spark, warehouse, WEATHER_HISTORY), "city") == [("Alba",)]


def test_poll_records_unreachable_services_as_failures(
    spark, run, warehouse, tmp_path, monkeypatch
):
    pytest.importorskip("requests")
    monkeypatch.setattr(cli, "Client", partial(Client, sleep=lambda seconds: None))
    # Use an unsupported URL scheme so that no network requests are sent.
    url_options = [
        f"--{service}-url=nowhere://service"
        for service in ("countries", "weather", "air")
    ]
    run("poll", str(tmp_path), warehouse, *url_options)
    responses_df = read_table(spark, str(tmp_path), FEED_RESPONSES)
    columns = ("execution_id", "status", "startswith(body, 'InvalidSchema')")
    assert values(responses_df, *columns) == [("manual_20260302_000000", 0, True)] * 10

    (tmp_path / "places.csv").write_text(
        "country,city,latitude,longitude\nAA,Alba,1.5,-2\n"
    )
    options = [f"--places={tmp_path}/places.csv", "--run=own", "--load"]
    with pytest.raises(CycleError, match="countries, weather"):
        run("poll", str(tmp_path), warehouse, *url_options, *options)
    responses_df = read_table(spark, str(tmp_path), FEED_RESPONSES).where(
        "execution_id = 'own'"
    )
    assert values(
        responses_df, "city", "contains(url, '=1.500000&longitude=-2.0')"
    ) == [("Alba", True)]


def test_query_rejects_unknown_report(run, awkward_dir):
    with pytest.raises(SystemExit):
        run("query", "no_such_report", awkward_dir)
