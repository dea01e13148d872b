"""Tests for meter table loads and edge cases in meter reports."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from itertools import accumulate
from unittest.mock import Mock

import pytest

from siltworks.metering import audits, leaks, queries
from siltworks.metering.history import history_table
from siltworks.operators import skew
from siltworks.plans import extracts, meters
from siltworks.plans.meters import load_staged, rejects_table
from siltworks.plans.queries import assign_surrogate_ids
from siltworks.schemas import METERS, NETWORK_ALARMS, TELEMETRY
from siltworks.sources.store import TableSet
from siltworks.sources.tables import read_table
from tests.support import at, create_df, run_duckdb_query, values, write_input_tables

READINGS_SCHEMA = "meter_serial string, timestamp_utc timestamp_ntz, index_value bigint"


def test_load_is_independent_of_batching_and_order(spark, awkward_dir, tmp_path):
    staged_df = read_table(spark, awkward_dir, TELEMETRY)
    load_staged(staged_df, str(tmp_path / "whole"), TELEMETRY)
    for predicate in ("id % 2 = 1", "id < 300", "id % 2 = 0"):
        load_staged(staged_df.where(predicate), str(tmp_path / "parts"), TELEMETRY)
    full_load, batched_load = (
        TableSet(spark, str(tmp_path / name), history_table(TELEMETRY))
        for name in ("whole", "parts")
    )
    assert values(batched_load.read().drop("id")) == values(full_load.read().drop("id"))
    assert values(batched_load.read(), "count(DISTINCT id) = count(*)") == [(True,)]
    rejects = rejects_table(TELEMETRY)
    assert values(batched_load.read(rejects)) == values(full_load.read(rejects)) != []
    assert values(queries.daily_consumption(spark, str(tmp_path / "parts"))) == values(
        queries.daily_consumption(spark, awkward_dir)
    )


def test_hot_key_is_deduplicated_before_shuffle(spark, warehouse, monkeypatch):
    upsert_spy = Mock(wraps=meters.upsert_audited)
    monkeypatch.setattr(meters, "upsert_audited", upsert_spy)
    rows = [
        {
            "id": n,
            "meter_serial": f"M{n % 3 and n}",
            "timestamp_utc": at(0),
            "index_value": n,
        }
        for n in range(30_000)
    ]
    assert load_staged(create_df(spark, TELEMETRY, rows), warehouse, TELEMETRY) == [
        (20_001, 0, 20_001)
    ]
    history_df = read_table(spark, warehouse, history_table(TELEMETRY))
    assert values(history_df.where("meter_serial = 'M0'"), "index_value") == [(29_997,)]
    _, source_df, _ = upsert_spy.call_args.args
    assert source_df.count() == 20_001


def test_only_newer_extract_counts_as_update(spark, warehouse):
    def load(*rows):
        records = [
            dict(zip(("id", "meter_serial", "extracted_at", "units"), row))
            for row in rows
        ]
        return load_staged(create_df(spark, METERS, records), warehouse, METERS)

    assert load((1, "A", at(5), "L"), (2, "B", at(5), "L")) == [(2, 0, 2)]
    second_batch = (
        (3, "A", at(6), None),
        (4, "B", at(1), "m3"),
        (5, "C", None, "L"),
        (6, None, None, "L"),
    )
    assert load(*second_batch) == [(1, 1, 3)]
    assert load(*second_batch) == [(0, 0, 3)]
    tables = TableSet(spark, warehouse, history_table(METERS))
    assert values(
        tables.read(), "meter_serial", "units", "created_at", "updated_at"
    ) == [
        ("A", None, at(5), at(6)),
        ("B", "L", at(1), at(5)),
        ("C", "L", None, None),
    ]
    rejects_df = tables.read(rejects_table(METERS))
    assert values(rejects_df, "id", "reason") == [(6, "missing_meter_serial")]


def test_batch_rewrites_only_affected_partitions(spark, warehouse):
    def load(row_id: int, day: date) -> set[str]:
        row = {"id": row_id, "meter_serial": "A", "alarm_date": day, "alarm_type": ""}
        load_staged(create_df(spark, NETWORK_ALARMS, [row]), warehouse, NETWORK_ALARMS)
        return set(
            read_table(spark, warehouse, history_table(NETWORK_ALARMS)).inputFiles()
        )

    assert load(1, date(2026, 1, 31)) < load(2, date(2026, 2, 1))


def test_files_are_rewritten_only_when_existing_rows_change(spark, warehouse):
    def load(*rows: tuple) -> set[str]:
        records = [
            {"id": n, "meter_serial": meter, "timestamp_utc": at(h)}
            for n, meter, h in rows
        ]
        load_staged(create_df(spark, TELEMETRY, records), warehouse, TELEMETRY)
        return set(read_table(spark, warehouse, history_table(TELEMETRY)).inputFiles())

    initial_files = load((1, "A", 1), (2, "A", 25))
    assert load((1, "A", 1), (2, "A", 25)) == initial_files
    tables = TableSet(spark, warehouse, history_table(TELEMETRY))
    assert len(tables.folder.children("telemetry_history")) == 1
    files_after_insert = load((1, "A", 1), (3, "B", 1), (4, "B", 25))
    assert initial_files < files_after_insert
    replaced_files = files_after_insert - load((5, "A", 25), (6, "C", 1))
    assert len(replaced_files) == 2 and all(
        "2026-03-02" in path for path in replaced_files
    )
    assert values(tables.read(), "source_id") == [(1,), (3,), (4,), (5,), (6,)]


@pytest.mark.parametrize("limits", [[None], [1, 1, 1]])
def test_meter_cycle_logs_each_day_and_preserves_ids(
    spark, warehouse, tmp_path, limits
):
    rows = [
        ("A", None),
        ("A", at(1)),
        ("B", at(1)),
        ("B", at(2)),
        (None, at(2)),
        ("B", at(25)),
    ]
    staged = [
        {"id": n, "meter_serial": m, "extracted_at": t} for n, (m, t) in enumerate(rows)
    ]
    staged.append(
        {"id": 9, "meter_serial": "C", "extracted_at": at(26), "units": "x" * 21}
    )
    tables, ids = TableSet(spark, warehouse, history_table(METERS)), set()
    for row_count, max_days in [
        *((6, limit) for limit in limits),
        (7, None),
        (7, None),
    ]:
        staging_dir = write_input_tables(
            tmp_path / "staging", meters=staged[:row_count]
        )
        extracts.run_meter_cycle(spark, staging_dir, warehouse, max_days)
        ids |= set(values(tables.read(), "meter_serial", "id"))
    assert values(extracts.extract_log(spark, warehouse)) == [
        ("meters", None, 1, 0, 1, 0, 0, 1, 0),
        ("meters", date(2026, 3, 1), 4, 1, 1, 1, 1, 2, 0),
        ("meters", date(2026, 3, 2), 2, 0, 1, 1, 0, 3, 1),
    ]
    assert tables.version() == len(limits) + 1
    assert len(ids) == len({row_id for _, row_id in ids}) == 3
    assert values(tables.read(meters.long_texts_table(METERS))) == [
        (9, None, "units", 21, 20)
    ]
    assert values(tables.read(), "max(length(units))") == [(21,)]


@pytest.mark.usefixtures("any_block_size")
def test_undated_master_data_sorts_first_in_meter_history(spark):
    rows = [
        (1, "A", None, "x"),
        (2, "B", None, "x"),
        (3, "B", at(1), "x"),
        (4, "B", at(30), "y"),
    ]
    records = [
        dict(zip(("id", "meter_serial", "extracted_at", "account_ref"), row))
        for row in rows
    ]
    history_df = audits.assignment_history(create_df(spark, METERS, records))
    columns = (
        "meter_serial",
        "change_no",
        "account_ref",
        "valid_from",
        "valid_to",
        "is_current",
    )
    assert values(history_df, *columns) == [
        ("A", 1, "x", None, None, True),
        ("B", 1, "x", None, at(30), False),
        ("B", 2, "y", at(30), None, True),
    ]


def test_surrogate_ids_are_unique_and_stable_across_loads(spark, awkward_dir):
    ids_df = assign_surrogate_ids(spark, awkward_dir)
    _, expected_keys = run_duckdb_query(
        awkward_dir,
        """SELECT meter_serial, timestamp_utc, (min(extracted_at) < '2026-02-20') IS TRUE
        FROM telemetry WHERE meter_serial NOTNULL AND timestamp_utc NOTNULL GROUP BY ALL""",
    )
    assert values(ids_df, "meter_serial", "timestamp_utc", "in_first_load") == sorted(
        expected_keys
    )
    assert values(
        ids_df, "count(DISTINCT surrogate_id)", "bool_and(first_id = surrogate_id)"
    ) == [(len(expected_keys), True)]


@pytest.mark.parametrize("hot_rows", [1, 5_000])
def test_disjoint_batches_are_counted_incrementally(
    spark, tmp_path, monkeypatch, hot_rows
):
    uncounted_spy = Mock(wraps=extracts._uncounted)
    monkeypatch.setattr(extracts, "_uncounted", uncounted_spy)
    monkeypatch.setattr(skew, "ROWS_TO_ISOLATE", hot_rows)
    batches = (
        [(1, "A", at(25)), (2, "B", at(25)), (3, "B", at(49))],
        [
            (4, "A", at(1)),
            (5, "A", at(26)),
            (6, "A", None),
            (7, "C", at(49)),
            (8, "C", at(50)),
        ],
    )
    for batch in batches:
        records = [
            dict(zip(("id", "meter_serial", "extracted_at"), row)) for row in batch
        ]
        extracts.load_extract_days(
            create_df(spark, METERS, records), str(tmp_path), METERS
        )
    columns = (
        "day(extract_day)",
        "staged",
        "inserted",
        "updated",
        "duplicates",
        "total",
    )
    assert values(extracts.extract_log(spark, str(tmp_path)), *columns) == [
        (None, 1, 1, 0, 0, 1),
        (1, 1, 0, 1, 0, 1),
        (2, 3, 1, 1, 1, 2),
        (3, 3, 1, 1, 1, 3),
    ]
    uncounted_spy.assert_not_called()


def test_continuous_flow_requires_last_hour_of_previous_day(spark):
    rows = [("whole", at(hour), 2 * hour + 2) for hour in range(-1, 24)]
    rows += [("late", at(hour), hour) for hour in range(24)]
    rows += [("paused", at(hour), min(hour + 1, 23)) for hour in range(-1, 24)]
    result_df = leaks.continuous_flow_days(create_df(spark, READINGS_SCHEMA, rows))
    assert values(result_df) == [("whole", date(2026, 3, 1), 2, 48)]


def test_severity_thresholds_and_sort_order(spark):
    volumes = [None, *map(Decimal, ["0", "10", "10.001", "100", "100.001"])]
    schema = "meter_serial string, backflow_date date, backflow_volume decimal(15,3)"
    backflow_df = create_df(
        spark, schema, [("A", date(2026, 3, 1), volume) for volume in volumes]
    )
    labels = [row.severity for row in leaks.severity(backflow_df).collect()]
    assert labels == ["CRÍTICO", "ALTO", "ALTO", "BAJO"]
