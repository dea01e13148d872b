"""Offline tests for the HTTP, file and JDBC sources. All credentials are fake."""

from __future__ import annotations

import subprocess
import sys
import time
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle

from siltworks.plans import polling
from siltworks.plans.maintenance import import_table
from siltworks.plans.queries import service_requests
from siltworks.schemas import FEED_RESPONSES, WEATHER_HISTORY
from siltworks.sources import http
from siltworks.sources.http import (
    AIR_RETRY_POLICY,
    DEFAULT_RETRY_POLICY,
    Client,
    HttpTransport,
)
from siltworks.sources.jdbc import JdbcDatabase
from siltworks.sources.landing import MALFORMED_LINES, write_json_lines
from siltworks.sources.store import TableSet
from siltworks.sources.tables import read_table
from tests.support import at, create_df, response, settings, values, write_input_tables


@pytest.mark.parametrize(
    ("policy", "script", "status", "ok", "waits"),
    [
        (DEFAULT_RETRY_POLICY, [503, 429, 200], 200, True, [2, 4]),
        (DEFAULT_RETRY_POLICY, [500, 502, 504], 504, False, [2, 4]),
        (DEFAULT_RETRY_POLICY, [404], 404, False, []),
        (DEFAULT_RETRY_POLICY, [304], 304, False, []),
        (DEFAULT_RETRY_POLICY, [ConnectionRefusedError()] * 3, 0, False, [2, 4]),
        (AIR_RETRY_POLICY, [304], 304, True, []),
        (AIR_RETRY_POLICY, [ConnectionRefusedError()], 0, False, []),
        (AIR_RETRY_POLICY, [TimeoutError(), 200], 200, True, [2]),
    ],
)
def test_retry_policies(policy, script, status, ok, waits):
    def transport(request, attempt, timeout):
        assert timeout == 30
        if isinstance(script[attempt - 1], Exception):
            raise script[attempt - 1]
        return script[attempt - 1], ""

    delays = []
    outcome = Client(transport, policy, sleep=delays.append).answer({})
    assert (outcome["status"], outcome["ok"], delays) == (status, ok, waits)
    assert (outcome["attempts"], outcome["waited_seconds"]) == (len(script), sum(waits))


def test_connections_share_rate_limit():
    delays = []
    client = Client(
        lambda *_: (200, ""), connections=4, requests_per_second=2, sleep=delays.append
    )
    client.answer({})
    assert delays == [pytest.approx(2, abs=0.5)]


def create_requests_df(spark, count: int):
    return spark.range(count).selectExpr(
        "id", "concat('https://x.example/', id) AS url"
    )


def test_resumed_send_retries_only_failed_chunk(spark, tmp_path):
    calls_file = tmp_path / "calls"
    outage_file = tmp_path / "outage"

    def transport(request, attempt, timeout):
        with calls_file.open("a") as log:
            log.write(f"{request['id']}\n")
        # A non-numeric status fails the whole task, simulating executor loss.
        return "lost" if outage_file.read_text() == str(request["id"]) else 200, ""

    client = Client(transport, connections=3, chunk_requests=20)
    output_dir = str(tmp_path / "answers")
    outage_file.write_text("77")
    with pytest.raises(Exception, match="lost"):
        client.send(create_requests_df(spark, 200), output_dir)
    outage_file.write_text("over")
    calls_file.write_text("")
    for _ in range(2):
        responses_df = client.send(
            create_requests_df(spark, 200).repartition(5), output_dir
        )
        assert values(responses_df, "id", "ok") == [
            (request_id, True) for request_id in range(200)
        ]
    retried_ids = calls_file.read_text().split()
    assert retried_ids.count("77") == 1 and len(retried_ids) < 40
    assert client.send(create_requests_df(spark, 3), output_dir).count() == 3


def test_large_send_uses_bounded_number_of_chunks(spark, tmp_path):
    client = Client(lambda request, *_: (200, str(request["id"])), chunk_requests=10)
    responses_df = client.send(
        create_requests_df(spark, 700), str(tmp_path / "answers")
    )
    assert values(responses_df, "id", "body") == [
        (request_id, str(request_id)) for request_id in range(700)
    ]
    assert len(responses_df.inputFiles()) == 48


def test_requests_run_concurrently_within_rate_limit(spark, tmp_path):
    def transport(request, attempt, timeout):
        start_time = time.time()
        time.sleep(0.2)
        return 200, str(start_time)

    client = Client(transport, connections=2, requests_per_second=40, chunk_requests=20)
    responses_df = client.send(create_requests_df(spark, 80), str(tmp_path / "answers"))
    start_times = [start for (start,) in values(responses_df, "double(body)")]

    def max_requests_in_window(seconds: float) -> int:
        return max(
            sum(first <= start < first + seconds for start in start_times)
            for first in start_times
        )

    assert max_requests_in_window(0.2) > client.connections
    # Each task may be one request ahead, and a busy machine may wake a few threads late.
    assert max_requests_in_window(1) <= 40 + 3 * client.connections


def test_task_deserializes_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(Client(HttpTransport())._connection().answer_all)
    script = "import pickle, sys; sys.modules['siltworks'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_task, cwd=tmp_path, check=True
    )


def test_token_bucket_does_not_burst_after_idle_period(monkeypatch):
    clock, delays = iter([0, 0, 0, 60, 60, 60]), []
    monkeypatch.setattr(http, "time", SimpleNamespace(monotonic=lambda: next(clock)))
    bucket = http.TokenBucket(rate=2, sleep=delays.append)
    for _ in range(5):
        bucket.take()
    assert delays == [0.5, 1, 0.5, 1]


def test_request_is_sent_once_and_stored_with_credentials_redacted(spark, tmp_path):
    calls_file = tmp_path / "calls"

    def transport(request, attempt, timeout):
        with calls_file.open("a") as log:
            log.write("called\n")
        raise ValueError(f"cannot reach {request['url']} today")

    url = "https://ann:pass@air.example/feed?token=s3cret&city=alba&api_key=k3y"
    responses_df = Client(transport, AIR_RETRY_POLICY, connections=2).send(
        create_df(spark, "url string, asked timestamp_ntz", [(url, at(0))]),
        str(tmp_path / "answers"),
    )
    redacted_url = "https://***@air.example/feed?token=***&city=alba&api_key=***"
    for _ in range(2):
        assert values(responses_df, "url", "asked", "status", "body") == [
            (redacted_url, at(0), 0, f"ValueError: cannot reach {redacted_url} today")
        ]
    assert calls_file.read_text() == "called\n"


def test_http_transport_exposes_credentials_only_in_outgoing_requests():
    def get(url, params, timeout):
        if url == "down":
            raise TimeoutError(f"no answer for {params['token']}")
        return SimpleNamespace(status_code=200, content=f"é {params['token']}".encode())

    transport = HttpTransport({"token": "s3cret"})
    transport.session = SimpleNamespace(get=get)
    assert transport({"url": "up"}, 1, 30) == (200, "é ***")
    assert transport({"url": "down"}, 1, 30) == (0, "timeout: no answer for ***")
    assert "s3cret" not in repr(transport)


def test_requests_cover_configured_and_stored_places(spark, tmp_path):
    def make_weather_row(hour: int, latitude: int | None) -> dict:
        location = {"country": None, "latitude": latitude, "longitude": -68}
        return {"city": "La Paz", "measured_at": at(hour), **location}

    countries = [
        {"code_iso2": "BO", "region": "South/West", "capital": [" La Páz ", "Sucre"]},
        {"code_iso2": "AQ", "capital": []},
    ]
    weather = [
        make_weather_row(1, -1),
        make_weather_row(2, -16),
        make_weather_row(3, None),
        make_weather_row(1, 40) | {"city": "Madrid"},
    ]
    requests_df = service_requests(
        spark,
        write_input_tables(tmp_path, countries=countries, weather_history=weather),
    )
    paths = dict(values(requests_df, "coalesce(subject, task)", "path"))
    assert requests_df.count() == len(paths) == 5 + 6 + 11 + 1
    assert paths["Madrid"].startswith(
        "/forecast?latitude=40.416800&longitude=-3.703800"
    )
    assert paths["la páz"] == "/feed/la%20p%C3%A1z/"
    assert paths["geo"] == "/all?fields=cca2,cca3,latlng,landlocked,borders"
    assert paths["south/west"].startswith("/region/south%2Fwest?fields=")
    assert paths["La Paz"] == (
        "/forecast?latitude=-16.000000&longitude=-68.000000&current=temperature_2m,"
        "relative_humidity_2m,precipitation,wind_speed_10m,weather_code&timezone=UTC"
    )


def test_each_run_polls_all_places_and_merged_capitals(spark, warehouse, tmp_path):
    def make_service(body: str, failing_url_part: str = "nothing") -> polling.Service:
        def transport(request, attempt, timeout):
            return 404 if failing_url_part in request["url"] else 200, body

        return polling.Service("https://x.example/", Client(transport, connections=2))

    weather_body = '{"latitude":1,"longitude":2,"current":{"time":"2026-03-01T00:00"}}'
    landing = str(tmp_path / "landing")
    row_counts = []
    for hour, failing_url_part in enumerate(["latitude=48.8566", "nothing"]):
        services = polling.Services(
            countries=make_service(
                '[{"cca2":"AA","cca3":"AAA","region":"East","capital":["Alba"]}]'
            ),
            weather=make_service(weather_body, failing_url_part),
            air=make_service(
                '{"data":{"idx":1,"aqi":42,"time":{"s":"2026-03-01 01:00:00"}}}'
            ),
        )
        places = polling.places_to_poll(
            polling.refresh_weather_places(spark, warehouse)
        )
        reports = polling.poll_and_load(
            services,
            landing,
            warehouse,
            places,
            at(hour),
            since=at(hour),
            retry_wait_seconds=0,
        )
        row_counts.append({job: report.total for job, report in reports.items()})
    assert row_counts == [
        {"countries": 1, "regions": 5, "weather": 9, "air": 1},
        {"countries": 1, "regions": 6, "weather": 10, "air": 1},
    ]
    responses_df = read_table(spark, landing, FEED_RESPONSES)
    assert values(responses_df, "count(DISTINCT response_id)") == [(22,)]


def test_places_table_reflects_appends_and_imports(spark, warehouse):
    def create_weather_df(row_id: int, city: str):
        row = {"id": row_id, "city": city, "measured_at": at(row_id)}
        return create_df(
            spark, WEATHER_HISTORY, [row | {"latitude": row_id, "longitude": 0}]
        )

    def refresh_places() -> list[tuple]:
        return values(
            polling.refresh_weather_places(spark, warehouse), "city", "latitude"
        )

    history = import_table(
        create_weather_df(1, "Alba").union(create_weather_df(2, "Brea")),
        warehouse,
        WEATHER_HISTORY,
    )
    assert refresh_places() == [("Alba", 1), ("Brea", 2)]
    with history.transaction() as transaction:
        transaction.append(WEATHER_HISTORY, create_weather_df(3, "Alba"))
    assert refresh_places() == [("Alba", 3), ("Brea", 2)]
    import_table(create_weather_df(1, "Cora"), warehouse, WEATHER_HISTORY)
    assert refresh_places() == [("Cora", 1)]


def test_json_lines_round_trip_and_malformed_lines_are_quarantined(spark, tmp_path):
    row = {**response(1, 0, '{\r\n"é 𝄞": ""}', feed="air"), "run_ts": at(1 / 7)}
    responses_df = create_df(spark, FEED_RESPONSES, [row, response(2, 0, "")])
    write_json_lines(responses_df, str(tmp_path / "files"))
    # Synthetic malformed input: a truncated record and a record with no run metadata.
    lines = ['{"response_id":3,"bo', '{"response_id":4}']
    (tmp_path / "files" / "cut.json").write_text("\n".join(lines))
    counts = polling.land_files(
        spark, str(tmp_path / "files"), str(tmp_path), FEED_RESPONSES
    )
    assert counts == {"feed_responses": 2, "broken_lines": 2}
    landing_tables = TableSet(spark, str(tmp_path), FEED_RESPONSES)
    assert values(landing_tables.read()) == values(responses_df)
    malformed_rows = values(
        landing_tables.read(MALFORMED_LINES), "endswith(file, 'cut.json')", "line"
    )
    assert malformed_rows == [(True, line) for line in lines]


def test_jdbc_replace_overwrites_table_and_round_trips_values(spark):
    database = JdbcDatabase.from_session(spark, or_in_memory=True)
    schema = "id bigint, seen timestamp_ntz, label string, size decimal(10,6), tags array<string>"
    row = (1, datetime(2026, 3, 8, 2, 30), ' O\'Né "𝄞" ', Decimal("-0.000001"))
    database.replace(create_df(spark, schema, [{"id": 99}]), "sample")
    assert (
        database.replace(
            create_df(spark, schema, [(*row, ["a"]), {"id": 50}]), "sample"
        )
        == 2
    )
    stored_df = database.read(spark, "sample", split=("id", 10, 40))
    assert stored_df.rdd.getNumPartitions() == database.connections
    assert values(stored_df) == [(*row, '["a"]'), (50, None, None, None, None)]


def test_jdbc_replace_retries_then_fails_on_row_count_mismatch(spark, monkeypatch):
    database = JdbcDatabase.from_session(spark, or_in_memory=True)
    counts = iter([4, 2, 4, 4, 4])
    monkeypatch.setattr(JdbcDatabase, "count", lambda *_: next(counts))
    assert database.replace(spark.range(2), "sample") == 2
    with pytest.raises(RuntimeError, match="holds 4 rows after loading 2"):
        database.replace(spark.range(5, 7), "sample")
    assert values(database.read(spark, "sample")) == [(0,), (1,)]


def test_jdbc_replace_preserves_existing_rows_on_constraint_violation(spark):
    database = JdbcDatabase.from_session(spark, or_in_memory=True)
    database.replace(spark.range(2), "sample")
    database.execute(spark, 'ALTER TABLE sample ADD CHECK ("id" < 5)')
    with pytest.raises(Py4JJavaError, match="check constraint"):
        database.replace(spark.range(2, 9), "sample")
    assert values(database.read(spark, "sample")) == [(0,), (1,)]
    tables_df = database.read(
        spark, "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') own"
    )
    assert values(tables_df) == [("SAMPLE",)]


def test_jdbc_database_reads_session_config_and_omits_password_from_repr(spark):
    with pytest.raises(ValueError, match="jdbc.url"):
        JdbcDatabase.from_session(spark)
    jdbc_conf = {
        "spark.siltworks.jdbc.url": "jdbc:x",
        "spark.siltworks.jdbc.password": "s3cret",
    }
    with settings(spark, jdbc_conf):
        database = JdbcDatabase.from_session(spark)
    assert (database.url, database.properties) == ("jdbc:x", {"password": "s3cret"})
    assert "s3cret" not in repr(database)
