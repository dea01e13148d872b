"""Tests that loads are incremental. Old files are corrupted to verify they are not reread."""

from __future__ import annotations

from datetime import date
from functools import partial
from pathlib import Path

import pytest

from siltworks.metering.history import history_table
from siltworks.plans import countries, cycle, extracts, meters
from siltworks.plans.maintenance import compact_cold_partitions, import_table
from siltworks.plans.runs import RUN_LOG
from siltworks.plans.versions import journal_table, baseline_table, snapshots_table
from siltworks.schemas import (
    COUNTRIES,
    COUNTRY_RESPONSES,
    FEED_RESPONSES,
    METERS,
    REGION_STATS,
    TELEMETRY,
    Table,
)
from siltworks.session import run_concurrently
from siltworks.sources.inbox import IncrementalSource
from siltworks.sources.store import TableSet
from siltworks.sources.tables import read_table
from tests.support import (
    make_air_response,
    at,
    make_country_responses,
    create_df,
    list_parquet_files,
    response,
    unreadable,
    values,
    make_weather_response,
    write_input_tables,
)

RUN_COUNT_COLUMNS = (
    "day(extract_day)",
    "staged",
    "inserted",
    "updated",
    "duplicates",
    "total",
)


def drop_files(spark, folder: Path, table: Table, rows: list[dict]) -> None:
    create_df(spark, table, rows).coalesce(1).write.parquet(
        f"{folder}/{table.name}.parquet", "append"
    )


def publish(spark, folder: Path, table: Table, rows: list[dict]) -> None:
    with TableSet(spark, str(folder), table).transaction() as transaction:
        transaction.append(table, create_df(spark, table, rows))


@pytest.mark.parametrize("land", [drop_files, publish])
def test_cycle_does_not_reread_processed_files(spark, warehouse, tmp_path, land):
    landing_dir = tmp_path / "the landing"

    def land_run(run: int) -> None:
        country_rows = make_country_responses(run, AAA=run)
        country_rows.append(
            response(10 * run + 5, run, [{}], field_set="region", region_name="east")
        )
        land(spark, landing_dir, COUNTRY_RESPONSES, country_rows)
        feed_rows = [make_air_response(2 * run, run, 1, at(run))]
        feed_rows.append(make_weather_response(2 * run + 1, run, "Alba", at(run)))
        land(spark, landing_dir, FEED_RESPONSES, feed_rows)

    def load_and_count_runs() -> list[int]:
        reports = cycle.run_cycle(
            spark, str(landing_dir), warehouse, retry_wait_seconds=0
        )
        return [report.runs for report in reports.values()]

    land_run(1)
    assert load_and_count_runs() == [1] * 4
    processed_files = [
        file for file in list_parquet_files(landing_dir) if "instants" not in str(file)
    ]
    with unreadable(processed_files):
        assert load_and_count_runs() == [0] * 4
        assert TableSet(spark, warehouse, COUNTRIES).version() == 1
        land_run(2)
        assert load_and_count_runs() == [1] * 4


def test_late_response_completes_run_without_reading_older_partitions(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    source = IncrementalSource(spark, str(landing_dir), COUNTRY_RESPONSES)
    load = partial(countries.load_countries, source, warehouse)
    *early_responses, late_response = make_country_responses(30, AAA=2)
    publish(
        spark,
        landing_dir,
        COUNTRY_RESPONSES,
        make_country_responses(1, AAA=1) + early_responses,
    )
    assert load().empty_runs == 1
    landing_tables = TableSet(spark, str(landing_dir), COUNTRY_RESPONSES)
    assert compact_cold_partitions(landing_tables, at(301 * 24)) == [date(2026, 3, 1)]
    publish(spark, landing_dir, COUNTRY_RESPONSES, [late_response])
    with unreadable(
        file for file in list_parquet_files(landing_dir) if "2026-03-01" in str(file)
    ):
        assert load().updated == 1
    assert values(read_table(spark, warehouse, COUNTRIES), "population", "version") == [
        (2, 2)
    ]

    new_runs_df = create_df(
        spark,
        COUNTRY_RESPONSES,
        make_country_responses(31, AAA=3) + make_country_responses(32, AAA=4),
    )
    import_table(new_runs_df, str(landing_dir), COUNTRY_RESPONSES)
    assert load().runs == 2


@pytest.mark.parametrize(
    ("load", "table", "field_set"),
    [
        (countries.load_region_stats, REGION_STATS, "region"),
        (countries.load_countries_single_pass, countries.SINGLE_PASS_COUNTRIES, "wide"),
    ],
)
def test_late_run_is_replayed_from_nearest_snapshot(
    spark, tmp_path, load, table, field_set
):
    def create_responses_df(*days: int):
        bodies = {day: [{"cca3": f"C{day % 3}", "population": day}] for day in days}
        make_response = partial(response, field_set=field_set)
        rows = [
            make_response(day, 24 * day, bodies[day], region_name=f"r{day % 3}")
            for day in days
        ]
        return create_df(spark, COUNTRY_RESPONSES, rows)

    # Day offsets from March 1: two runs in each of four months, plus a late-arriving May run.
    on_time_days = (0, 3, 31, 39, 61, 70, 92, 100)
    late_day = 65
    full_tables, incremental_tables = (
        TableSet(spark, str(tmp_path / name), table) for name in ("whole", "parts")
    )
    run_concurrently(
        spark,
        partial(
            load, create_responses_df(*on_time_days, late_day), str(tmp_path / "whole")
        ),
        partial(load, create_responses_df(*on_time_days), str(tmp_path / "parts")),
    )
    folders_before = set(incremental_tables.snapshot().folders(journal_table(table)))
    old_path_parts = ("2026-03-01", "2026-04-01", baseline_table(table).name)
    with unreadable(
        f
        for f in list_parquet_files(tmp_path / "parts")
        if any(p in str(f) for p in old_path_parts)
    ):
        load(create_responses_df(late_day), str(tmp_path / "parts"))

    rewritten_folders = folders_before ^ set(
        incremental_tables.snapshot().folders(journal_table(table))
    )
    assert {folder[-10:] for folder in rewritten_folders} == {"2026-05-01"}
    for target in (table, RUN_LOG, snapshots_table(table)):
        assert (
            values(incremental_tables.read(target).drop("id"))
            == values(full_tables.read(target).drop("id"))
            != []
        )


def extracted(*rows: tuple) -> list[dict]:
    return [
        dict(zip(("id", "meter_serial", "extracted_at"), row, strict=True))
        for row in rows
    ]


def test_daily_meter_load_reads_only_new_files(spark, warehouse, tmp_path):
    staging_dir = tmp_path / "staging"
    tables = TableSet(spark, warehouse, history_table(METERS))
    load = partial(extracts.run_meter_cycle, spark, str(staging_dir), warehouse)
    drop_files(
        spark,
        staging_dir,
        METERS,
        extracted(*((n, f"M{n}", at(1)) for n in range(200))),
    )
    load()
    before = set(tables.snapshot().folders(tables.main_table))
    with unreadable(list_parquet_files(staging_dir)):
        assert (load(), tables.version()) == ({"meters": (0, 0, 200)}, 1)
        drop_files(spark, staging_dir, METERS, extracted((200, "M7", at(25))))
        assert load() == {"meters": (0, 1, 200)}
    after = set(tables.snapshot().folders(tables.main_table))
    assert (len(before), len(before - after), len(after - before)) == (16, 1, 1)


def test_master_data_is_rebucketed_as_it_grows(spark, warehouse, monkeypatch):
    monkeypatch.setattr(meters, "ROWS_PER_BUCKET", 5)
    tables = TableSet(spark, warehouse, history_table(METERS))
    ids = set()
    for hour, serials in ((1, range(100)), (2, range(90, 110))):
        rows = extracted(*((n, f"M{n}", at(hour)) for n in serials))
        [counts] = meters.load_staged(create_df(spark, METERS, rows), warehouse, METERS)
        ids |= set(values(tables.read(), "meter_serial", "id"))
    assert counts == (10, 10, 110) and len(ids) == tables.read().count() == 110
    assert max(tables.snapshot().partitions(tables.main_table)) > 16


def test_large_load_rebuckets_so_next_load_rewrites_one_bucket(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(meters, "ROWS_PER_BUCKET", 2)
    tables = TableSet(spark, warehouse, history_table(METERS))

    def load_and_list_folders(hour: int, num_meters: int) -> set[str]:
        rows = extracted(*((n, f"M{n}", at(hour)) for n in range(num_meters)))
        meters.load_staged(create_df(spark, METERS, rows), warehouse, METERS)
        return set(tables.snapshot().folders(tables.main_table))

    load_and_list_folders(1, num_meters=5)
    ids = set(values(tables.read(), "meter_serial", "id"))
    before = load_and_list_folders(2, num_meters=60)
    after = load_and_list_folders(3, num_meters=1)
    assert len(before) > 16 and len(before - after) == len(after - before) == 1
    assert (
        ids < set(values(tables.read(), "meter_serial", "id"))
        and tables.read().count() == 60
    )


def test_late_batch_updates_its_daily_counts_and_all_later_totals(
    spark, warehouse, tmp_path
):
    def load_and_read_log(*rows: tuple) -> list[tuple]:
        staging_dir = write_input_tables(tmp_path / "staging", meters=extracted(*rows))
        extracts.load_extract_days(
            IncrementalSource(spark, staging_dir, METERS), warehouse, METERS
        )
        return values(extracts.extract_log(spark, warehouse), *RUN_COUNT_COLUMNS)

    load_and_read_log((1, "A", at(1)), (2, "B", at(1)))
    assert load_and_read_log((3, "C", at(2)), (4, "D", at(25))) == [
        (1, 3, 3, 0, 0, 3),
        (2, 1, 1, 0, 0, 4),
    ]
    late_rows = (2, "B", at(1)), (5, "A", at(3)), (6, "D", at(3)), (7, "E", at(3))
    assert load_and_read_log(*late_rows) == [(1, 6, 5, 0, 1, 5), (2, 1, 0, 1, 0, 5)]


def test_overlapping_batches_in_any_order_produce_same_log_as_full_load(
    spark, awkward_dir, tmp_path
):
    staged_df = read_table(spark, awkward_dir, TELEMETRY)

    def load_and_read_log(name: str, *batch_filters: str) -> list[tuple]:
        for batch_filter in batch_filters:
            extracts.load_extract_days(
                staged_df.where(batch_filter), str(tmp_path / name), TELEMETRY
            )
        return values(extracts.extract_log(spark, str(tmp_path / name)))

    full_log, *incremental_logs = run_concurrently(
        spark,
        partial(load_and_read_log, "whole", "true"),
        partial(load_and_read_log, "mixed", "id % 2 = 1", "id < 300", "id % 2 = 0"),
        partial(load_and_read_log, "undated last", "extracted_at IS NOT NULL", "true"),
    )
    assert incremental_logs == [full_log] * 2 and full_log[0][1] is None
