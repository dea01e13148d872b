"""Tests for table store transactions, partition pruning and compaction."""

from __future__ import annotations

from datetime import date, datetime
from itertools import pairwise
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from siltworks.operators.constraints import ConstraintError, enforce_constraints
from siltworks.plans.maintenance import (
    compact_cold_partitions,
    import_table,
    compact_small_files,
)
from siltworks.schemas import AIR_HISTORY, Table
from siltworks.session import get_shared_dir
from siltworks.sources import store
from siltworks.sources.store import TableSet
from siltworks.sources.synthetic import air_series
from siltworks.sources.tables import read_table
from tests.support import get_query_plan, settings, values

NOW = datetime(2026, 3, 2)


@pytest.fixture
def air(spark):
    """Return a year of hourly readings spread across three stations."""
    readings_df = air_series(spark, 24 * 365, NOW)
    return readings_df.withColumn("station_id", readings_df.id % 3)


def get_scanned_months(df) -> set[str]:
    return {unquote(path).split("month=")[1][:7] for path in df.inputFiles()}


def test_failed_transaction_commits_nothing(spark, warehouse, air):
    tables = import_table(air.where("id <= 10"), warehouse, AIR_HISTORY)
    with pytest.raises(ZeroDivisionError), tables.transaction() as transaction:
        transaction.replace(AIR_HISTORY, air.where("id = 11"))
        transaction.marks["input"] = 1
        assert transaction.read(AIR_HISTORY).count() == 1
        raise ZeroDivisionError
    assert (tables.read().count(), tables.snapshot().marks) == (10, {})
    tables_with_orphans = sorted(
        folder.split("/")[-2] for folder in tables.snapshot().unused_folders()
    )
    assert tables_with_orphans == ["air_history", "air_history_instants"]


def test_clearing_unwritten_table_is_noop(warehouse, air):
    tables = import_table(air.where("id = 1"), warehouse, AIR_HISTORY)
    with tables.transaction() as transaction:
        transaction.clear(Table("log", "id bigint"))
    assert (tables.version(), tables.snapshot().unused_folders()) == (1, [])


def test_reader_keeps_its_snapshot_when_table_is_replaced(warehouse, air):
    original_df = import_table(air.where("id <= 10"), warehouse, AIR_HISTORY).read()
    tables = import_table(air.where("id <= 3"), warehouse, AIR_HISTORY)
    assert (original_df.count(), tables.read().count()) == (10, 3)
    assert tables.snapshot().max_id(AIR_HISTORY) == 10


def test_second_concurrent_commit_fails(spark, warehouse):
    tables = TableSet(spark, warehouse, AIR_HISTORY)
    with pytest.raises(FileExistsError), tables.transaction() as slow_transaction:
        with tables.transaction() as fast_transaction:
            fast_transaction.marks["winner"] = 1
        slow_transaction.marks["loser"] = 1
    assert tables.snapshot().marks == {"winner": 1}


def test_latest_version_is_found_and_unchanged_by_noop_transactions(spark, warehouse):
    tables = TableSet(spark, warehouse, AIR_HISTORY)
    for version in range(20):
        assert tables.version() == version
        for _ in range(2):
            with tables.transaction() as transaction:
                transaction.marks["step"] = version


def test_time_range_read_prunes_partitions(spark, warehouse, air):
    snapshot = import_table(air, warehouse, AIR_HISTORY).snapshot()
    assert snapshot.read(AIR_HISTORY).exceptAll(air).isEmpty()
    winter_df = snapshot.read_range(
        AIR_HISTORY, datetime(2025, 12, 31), datetime(2026, 2, 1)
    )
    assert (get_scanned_months(winter_df), winter_df.count()) == (
        {"2025-12", "2026-01"},
        32 * 24,
    )
    recent_df = read_table(spark, warehouse, AIR_HISTORY, since=datetime(2026, 2, 28))
    assert (get_scanned_months(recent_df), recent_df.count()) == (
        {"2026-02", "2026-03"},
        2 * 24,
    )


def test_read_days_pushes_down_one_range_filter_per_month(warehouse, air):
    snapshot = import_table(air, warehouse, AIR_HISTORY).snapshot()
    days = [date(2026, 2, 5), date(2025, 6, 30), date(2026, 2, 3), date.max]
    df = snapshot.read_days(AIR_HISTORY, days)
    assert (get_scanned_months(df), df.count()) == ({"2025-06", "2026-02"}, 4 * 24)
    assert "GreaterThanOrEqual(measured_at,2026-02-03" in get_query_plan(df)
    assert snapshot.read_days(AIR_HISTORY, []).isEmpty()


def test_many_input_partitions_do_not_create_many_files(spark, warehouse, air):
    january_df = air.where("measured_at::date BETWEEN '2026-01-01' AND '2026-01-31'")
    with settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        stored_df = import_table(
            january_df.repartition(100), warehouse, AIR_HISTORY
        ).read()
    assert stored_df.count() == 31 * 24
    assert len(stored_df.inputFiles()) == 1


def test_compaction_rewrites_only_cold_partitions_and_preserves_rows(warehouse, air):
    tables = import_table(air, warehouse, AIR_HISTORY)
    files_before = set(tables.read().inputFiles())
    assert compact_cold_partitions(tables, NOW) == [date(2025, 3, 1), date(2025, 4, 1)]
    assert values(tables.read()) == values(air)

    files_after = set(tables.read().inputFiles())
    assert all(
        "2025-03" in path or "2025-04" in path for path in files_before ^ files_after
    )
    for path in files_after - files_before:
        file = pq.ParquetFile(unquote(urlparse(path).path))
        assert file.metadata.row_group(0).column(0).compression == "ZSTD"
        sort_keys = [
            (row["station_id"], NOW - row["measured_at"])
            for row in file.read().to_pylist()
        ]
        assert all(previous < current for previous, current in pairwise(sort_keys))

    assert compact_cold_partitions(tables, NOW) == []
    with tables.transaction() as transaction:
        transaction.append(
            AIR_HISTORY, air_series(air.sparkSession, 1, datetime(2025, 4, 9))
        )
    assert compact_cold_partitions(tables, NOW) == [date(2025, 4, 1)]


def test_small_files_are_compacted_when_count_exceeds_limit(spark, warehouse, air):
    tables = TableSet(spark, warehouse, AIR_HISTORY)
    for row_id in (1, 2, 3, 1000):
        with tables.transaction() as transaction:
            transaction.append(AIR_HISTORY, air.where(air.id == row_id))
    assert compact_small_files(tables, max_pieces=2) == [date(2026, 3, 1)]
    assert set(tables.snapshot().partitions(AIR_HISTORY).values()) == {1}
    assert values(tables.read(), "id") == [(1,), (2,), (3,), (1000,)]


def test_compaction_skips_large_files(spark, warehouse, air, monkeypatch):
    monkeypatch.setattr(store, "SMALL_PIECE_BYTES", 20_000)
    tables = import_table(air.where("id BETWEEN 100 AND 690"), warehouse, AIR_HISTORY)
    large_files = set(tables.read().inputFiles())
    for row_id in (50, 51, 52):
        with tables.transaction() as transaction:
            transaction.append(AIR_HISTORY, air.where(air.id == row_id))
    assert compact_small_files(tables, max_pieces=2) == [date(2026, 2, 1)]
    compacted_df = tables.read()
    assert large_files < set(compacted_df.inputFiles())
    assert (len(compacted_df.inputFiles()), compacted_df.count()) == (2, 594)


def test_log_table_auto_compacts_on_append(spark, warehouse, monkeypatch):
    monkeypatch.setattr(store, "MAX_PIECES", 2)
    log_table = Table("log", "id bigint")
    tables = TableSet(spark, warehouse, log_table)
    for row_id in range(5):
        with tables.transaction() as transaction:
            transaction.append(
                log_table, spark.range(row_id, row_id + 1, numPartitions=1)
            )
    snapshot = tables.snapshot()
    assert (len(snapshot.folders(log_table)), snapshot.row_count(log_table)) == (2, 5)
    assert values(tables.read()) == [(row_id,) for row_id in range(5)]


def test_constraint_error_lists_all_violations(air):
    valid_df = air.where("id <= 2")
    enforce_constraints(valid_df, AIR_HISTORY)
    invalid_df = valid_df.withColumns(
        {"station_id": valid_df.id + None, "country_code": valid_df.city_name}
    )
    expected = "'key_missing': 2, 'key_repeated': 2, 'country_code_too_long': 2"
    with pytest.raises(ConstraintError, match=expected):
        enforce_constraints(valid_df.union(valid_df).union(invalid_df), AIR_HISTORY)


def test_shared_dir_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_dir(spark)


def test_shared_dir_does_not_fall_back_to_local_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
