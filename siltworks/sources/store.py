"""Parquet tables with atomic multi-table transactions.

Overwriting Parquet in place deletes the old rows before the new ones are durable. Instead, every
write goes to a new folder, and a job commits by publishing one small manifest that lists the active
folders. A job that stops before committing has no effect. A table set has one writer at a time.

    air_history/                     a table set, named after its main table
        _manifests/7.json
        air_history/<write>/month=2026-02-01/*.parquet
        air_stage/<write>/*.parquet
        runs/<write>/*.parquet
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime
from itertools import groupby
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, substring_index

from siltworks.functions.times import timestamp_ntz_literal
from siltworks.operators.keyed import with_partition_local_ids
from siltworks.schemas import BUCKET_COLUMN, Table
from siltworks.session import observe_metrics
from siltworks.sources.files import HadoopFolder
from siltworks.sources.instants import update_timestamp_index
from siltworks.sources.views import refresh_views

# A piece is the output of one write to one partition. This many small pieces trigger a merge.
MAX_PIECES = 64
SMALL_PIECE_BYTES = 128 * 1024**2

_EMPTY_TABLE_STATE = {"folders": [], "rows": 0, "max_id": 0, "replaced_in": 0}
_COMPACT_SUFFIX = "-compact"

# A period start date, a bucket number, or None for an unpartitioned table.
PartitionValue = date | int | None


class MergeCounts(NamedTuple):
    """Inserted and updated row counts for a merge, and the table's resulting row count."""

    inserted: int
    updated: int
    total: int


class TableSet:
    """The tables that one job commits together: history, staging, rejected rows and run log."""

    def __init__(self, spark: SparkSession, warehouse: str, main_table: Table):
        self.spark = spark
        self.main_table = main_table
        self.folder = HadoopFolder(spark, f"{warehouse}/{main_table.name}")

    def version(self) -> int:
        """Return the latest committed version, using exponential search to avoid a file listing."""

        def is_missing(version: int) -> bool:
            return not self.folder.exists(_get_manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def snapshot(self) -> Snapshot:
        return Snapshot(self, self.version())

    def read(self, table: Table | None = None) -> DataFrame:
        """Read the latest version of a table, defaulting to the main table."""
        return self.snapshot().read(table or self.main_table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits without an exception."""
        txn = Transaction(self, self.version())
        old_manifest = json.dumps(txn.manifest)
        yield txn
        new_manifest = json.dumps(txn.manifest)
        if new_manifest != old_manifest:
            self.folder.publish_text(_get_manifest_path(txn.version + 1), new_manifest)
            refresh_views(self.folder)


class Snapshot:
    """The state of a table set at one committed version."""

    def __init__(self, tables: TableSet, version: int):
        self.spark = tables.spark
        self.folder = tables.folder
        self.main_table = tables.main_table
        self.version = version
        self.manifest: dict[str, Any] = {"tables": {}, "marks": {}}
        if version:
            self.manifest = json.loads(
                self.folder.read_text(_get_manifest_path(version))
            )

    @property
    def marks(self) -> dict[str, int | str]:
        """High-water marks for the job's inputs, committed atomically with the data."""
        return self.manifest["marks"]

    def _entry(self, table: Table) -> dict[str, Any]:
        return _EMPTY_TABLE_STATE | self.manifest["tables"].get(table.name, {})

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written, even with zero rows."""
        return table.name in self.manifest["tables"]

    def row_count(self, table: Table) -> int:
        return self._entry(table)["rows"]

    def max_id(self, table: Table) -> int:
        """Return the highest `id` ever written to the table."""
        return self._entry(table)["max_id"]

    def replaced_in(self, table: Table) -> int:
        """Return the version of the table's last full overwrite, or 0 if there was none."""
        return self._entry(table)["replaced_in"]

    def folders(self, table: Table) -> list[str]:
        return self._entry(table)["folders"]

    def partitions(self, table: Table) -> Counter[PartitionValue]:
        """Return the number of active write folders in each partition."""
        return Counter(parse_partition_value(folder) for folder in self.folders(table))

    def read(
        self, table: Table, partitions: Collection[PartitionValue] | None = None
    ) -> DataFrame:
        """Read the whole table or the given partitions. An unwritten table reads as empty."""
        selected = self.partitions(table) if partitions is None else partitions
        folders = [
            folder
            for folder in self.folders(table)
            if parse_partition_value(folder) in selected
        ]
        return self.read_folders(table, folders)

    def read_folders(
        self, table: Table, folders: Collection[str], **options: Any
    ) -> DataFrame:
        """Read the given `folders` with the table's schema."""
        paths = [f"{self.folder.path}/{folder}" for folder in folders]
        reader = self.spark.read.schema(table.schema)
        return (
            reader.options(**options).parquet(*paths)
            if paths
            else reader.parquet().limit(0)
        )

    def read_with_folder(
        self, table: Table, partitions: Collection[PartitionValue]
    ) -> DataFrame:
        """Read the given partitions of a partitioned table, adding each row's source `folder`."""
        folder = substring_index(
            substring_index("_metadata.file_path", "/", -4), "/", 3
        )
        return self.read(table, partitions).withColumn("folder", folder)

    def read_with_period(self, table: Table) -> DataFrame:
        """Read the table with its `month` or `date` column to enable partition pruning."""
        return self.read_folders(
            replace(table, schema=f"{table.schema}, {table.period.unit} date"),
            self.folders(table),
            basePath=f"{self.folder.path}/{table.name}",
            # Otherwise partition discovery rejects partitions under different write folders.
            ignoreInvalidPartitionPaths=True,
        )

    def read_range(
        self, table: Table, start: datetime, end: datetime = datetime.max
    ) -> DataFrame:
        """Read rows in the time range [`start`, `end`) without listing other partitions."""
        first_period = table.period.start_of(start.date())
        partitions = {
            p
            for p in self.partitions(table)
            if first_period <= p and _start_of_day(p) < end
        }
        time_col = col(table.period.column)
        return self.read(table, partitions).where(
            (time_col >= timestamp_ntz_literal(start))
            & (time_col < timestamp_ntz_literal(end))
        )

    def read_days(self, table: Table, days: Collection[date]) -> DataFrame:
        """Read each matching partition from the earliest to the latest of the `days` it covers."""
        partitions = self.partitions(table)
        time_col = table.period.column
        predicates = {}
        for period, period_days in groupby(sorted(days), table.period.start_of):
            if period in partitions:
                period_days = list(period_days)
                start = f"{period_days[0]} 00:00:00"
                end = f"{period_days[-1]} 23:59:59.999999"
                predicates[period] = (
                    f"{time_col} BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{end}'"
                )
        return self.read(table, predicates).where(
            " OR ".join(predicates.values()) or "false"
        )

    def unused_folders(self) -> list[str]:
        """List write folders this snapshot does not reference. Deletion is a retention decision."""
        referenced = {
            tuple(folder.split("/")[:2])
            for entry in self.manifest["tables"].values()
            for folder in entry["folders"]
        }
        return [
            f"{self.folder.path}/{name}/{write_id}"
            for name in self.manifest["tables"]
            for write_id in self.folder.children(name)
            if (name, write_id) not in referenced
        ]


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes. Different tables may be written concurrently.

    Rows for a partitioned table are range-partitioned by `Table.layout`, so a large month is split
    across tasks, a small one produces a single file, and each file covers a narrow key range. Rows
    that already have the partition column (see `with_partition_column`) are assumed to be
    range-partitioned and are not shuffled again.
    """

    def replace(self, table: Table, rows: DataFrame, **metrics: str) -> dict[str, Any]:
        """Overwrite the table with `rows` and return the same metrics as `append`."""
        folders, stats = self._write(table, rows, **metrics)
        self._record(table, folders, stats["written"] - self.row_count(table), stats)
        self.manifest["tables"][table.name]["replaced_in"] = self.version + 1
        return stats

    def append(self, table: Table, rows: DataFrame, **metrics: str) -> dict[str, Any]:
        """Append rows and return their count as `written`, plus the given SQL aggregates.

        An unpartitioned table, such as a log, is compacted first if it has too many small pieces.
        """
        if not table.partitioning:
            self.merge_small_pieces(table, MAX_PIECES)
        folders, stats = self._write(table, rows, **metrics)
        self._record(table, self.folders(table) + folders, stats["written"], stats)
        return stats

    def append_unseen(self, table: Table, rows: DataFrame) -> None:
        """Append only rows whose keys are not in the table, making the write idempotent.

        The first key column increases over time, which lets the scan skip older files.
        """
        if self.row_count(table):
            sequence_col = col(table.key[0])
            recent_df = self.read(table).where(
                sequence_col >= rows.agg(F.min(sequence_col)).first()[0]
            )
            rows = rows.join(recent_df, list(table.key), "left_anti")
        self.append(table, rows)

    def merge(
        self,
        table: Table,
        merged_df: DataFrame,
        adds_to: Collection[PartitionValue] = (),
    ) -> MergeCounts:
        """Write the result of an upsert, which must include an `operation` column.

        `merged_df` overwrites the partitions it has rows for, or all of an unpartitioned table.
        Partitions in `adds_to` are appended to instead, so it must hold only their inserted rows.
        """
        folders, stats = self._write(
            table,
            merged_df,
            inserted="count_if(operation = 'INSERT')",
            updated="count_if(operation = 'UPDATE')",
        )
        self._record(
            table, self._swapped(table, folders, adds_to), stats["inserted"], stats
        )
        return MergeCounts(stats["inserted"], stats["updated"], self.row_count(table))

    def rewrite(self, table: Table, rows: DataFrame, compact: bool = False) -> int:
        """Overwrite the partitions present in `rows` and return the change in row count.

        `compact` uses zstd, sorts each entity's rows newest first and marks the output compacted.
        """
        folders, stats = self._write(table, rows, compact)
        replaced = {parse_partition_value(folder) for folder in folders} & set(
            self.partitions(table)
        )
        row_delta = stats["written"] - (
            self.read(table, replaced).count() if replaced else 0
        )
        self._record(table, self._swapped(table, folders), row_delta, stats)
        return row_delta

    def merge_small_pieces(self, table: Table, at_least: int) -> list[PartitionValue]:
        """Compact small pieces in partitions with `at_least` that many; return those partitions.

        Large pieces are not rewritten, so the cost does not grow with partition size.
        """
        small_pieces = {}
        for partition, piece_count in self.partitions(table).items():
            if piece_count >= at_least:
                pieces = (
                    f
                    for f in self.folders(table)
                    if parse_partition_value(f) == partition
                )
                small_pieces[partition] = [
                    f for f in pieces if self.folder.size(f) < SMALL_PIECE_BYTES
                ]
        to_compact = [
            partition
            for partition, folders in small_pieces.items()
            if len(folders) >= at_least
        ]
        if old_folders := {
            folder for partition in to_compact for folder in small_pieces[partition]
        }:
            new_folders, stats = self._write(
                table, self.read_folders(table, old_folders)
            )
            self._record(
                table,
                [f for f in self.folders(table) if f not in old_folders] + new_folders,
                0,
                stats,
            )
        return to_compact

    def clear(
        self, table: Table, partitions: Collection[PartitionValue] | None = None
    ) -> None:
        """Drop the given partitions, or truncate the table if `partitions` is None."""
        to_drop = self.partitions(table) if partitions is None else partitions
        self.clear_folders(
            table,
            {f for f in self.folders(table) if parse_partition_value(f) in to_drop},
        )

    def clear_folders(self, table: Table, folders: Collection[str]) -> None:
        """Remove `folders` from the table's manifest entry without deleting their files."""
        remaining = [folder for folder in self.folders(table) if folder not in folders]
        if remaining != self.folders(table):
            removed_count = (
                self.read_folders(table, folders).count()
                if remaining
                else self.row_count(table)
            )
            self._record(table, remaining, -removed_count, {})

    def _swapped(
        self, table: Table, folders: list[str], adds_to: Collection[PartitionValue] = ()
    ) -> list[str]:
        replaced = {parse_partition_value(folder) for folder in folders} - set(adds_to)
        return [
            f for f in self.folders(table) if parse_partition_value(f) not in replaced
        ] + folders

    def _record(
        self, table: Table, folders: list[str], growth: int, stats: dict[str, Any]
    ) -> None:
        self.manifest["tables"][table.name] = self._entry(table) | {
            "folders": folders,
            "rows": self.row_count(table) + growth,
            "max_id": max(self.max_id(table), stats.get("max_id") or 0),
        }

    def _write(
        self, table: Table, rows: DataFrame, compact: bool = False, **metrics: str
    ) -> tuple[list[str], dict[str, Any]]:
        partition_cols = list(table.partitioning)
        sort_cols = _get_layout_order_newest_first(table) if compact else table.layout
        if not set(partition_cols) <= set(rows.columns):
            rows = with_partition_column(rows, table).repartitionByRange(*sort_cols)
        if "id" in table.types:
            metrics["max_id"] = "max(id)"
        # Collect metrics in the final stage, where a retried task is counted only once.
        rows, observation = observe_metrics(rows, {"written": "count(*)", **metrics})
        rows = rows.selectExpr(*build_conform_exprs(table), *partition_cols)
        if partition_cols:
            rows = rows.sortWithinPartitions(*sort_cols)

        folder = f"{table.name}/{uuid4().hex}{_COMPACT_SUFFIX if compact else ''}"
        codec = "zstd" if compact else None
        rows.write.parquet(
            f"{self.folder.path}/{folder}",
            partitionBy=partition_cols,
            compression=codec,
        )
        stats = observation.get
        if not partition_cols:
            return [folder] if stats["written"] else [], stats
        folders = [f"{folder}/{child}" for child in self.folder.children(folder)]
        if folders and table.period and table.name == self.main_table.name:
            update_timestamp_index(self, table, self.read_folders(table, folders))
        return folders, stats


def is_compact(folder: str) -> bool:
    """Return whether a folder was written by a rewrite with `compact` enabled."""
    return folder.split("/")[1].endswith(_COMPACT_SUFFIX)


def parse_partition_value(folder: str) -> PartitionValue:
    """Parse the partition value from a folder path."""
    name, _, value = folder.rpartition("/")[2].partition("=")
    if not value:
        return None
    return int(value) if name == BUCKET_COLUMN else date.fromisoformat(value)


def partitions_of(rows: DataFrame, table: Table) -> list[PartitionValue] | None:
    """Collect the distinct partition values in `rows`, at most one per bucket or calendar day."""
    if not table.partitioning:
        return None
    return rows.selectExpr(f"collect_set({table.partition_sql})").first()[0]


def build_partition_filter(
    table: Table, partitions: Collection[PartitionValue]
) -> Column:
    """Build a predicate matching rows in the given partitions of a partitioned table."""
    return expr(table.partition_sql).isin(list(partitions))


def repartition_by_layout(rows: DataFrame, table: Table) -> DataFrame:
    """Add the partition column and range-partition rows by the table's layout for writing."""
    return with_partition_column(rows, table).repartitionByRange(*table.layout)


def repartition_and_assign_ids(rows: DataFrame, table: Table, after: int) -> DataFrame:
    """Repartition rows for writing and assign IDs to new rows, using a single shuffle."""
    return with_partition_local_ids(
        repartition_by_layout(rows, table), table.layout, after
    )


def build_conform_exprs(table: Table) -> list[str]:
    """Build select expressions that conform rows to the table's columns, order and types."""
    return [
        f"CAST({column} AS {type_}) AS {column}"
        for column, type_ in table.types.items()
    ]


def with_partition_column(rows: DataFrame, table: Table) -> DataFrame:
    """Add the table's partition column, if any."""
    return rows.withColumns(
        {name: expr(sql) for name, sql in table.partitioning.items()}
    )


def _get_layout_order_newest_first(table: Table) -> list[str | Column]:
    return [
        desc(name) if name == table.period.column else name for name in table.layout
    ]


def _get_manifest_path(version: int) -> str:
    return f"_manifests/{version}.json"


def _start_of_day(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)
