"""Incremental reads of growing input tables, so that a job opens only unprocessed files.

A job's cursor is committed together with its output. For tables written by this library, the cursor
is a table set version. For external Parquet files, it is a list of files with their sizes and
modification times, so a replaced file is read again. Both are only optimizations: loads still
detect rows that are delivered twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from siltworks.schemas import Table
from siltworks.sources.store import (
    Snapshot,
    TableSet,
    Transaction,
    parse_partition_value,
)
from siltworks.sources.tables import repartition_if_skewed, read_table

PROCESSED_FILES = Table(
    "read_files", "file_path string, file_size bigint, modified_micros bigint"
)


class PendingBatch(NamedTuple):
    """Rows to load, and a callback to mark them as processed once all have been loaded."""

    rows: DataFrame
    note_read: Callable[[], object] = lambda: None


@dataclass(frozen=True)
class IncrementalSource:
    """A table in a landing or staging directory, which loads accept in place of a DataFrame.

    Set `deals_out` to repartition a few small files across all cores when rows are costly to process.
    """

    # Like `where`, this name matches the DataFrame API so that loads can use either type.
    sparkSession: SparkSession
    folder: str
    table: Table
    deals_out: bool = False
    conditions: tuple[Column | str, ...] = ()

    def where(self, condition: Column | str) -> IncrementalSource:
        """Add a row filter. Once a job has processed a file, it never sees the excluded rows."""
        return replace(self, conditions=(*self.conditions, condition))

    def rows(self, since: datetime | None = None) -> DataFrame:
        """Return all rows, including those already processed."""
        return self._own(read_table(self.sparkSession, self.folder, self.table, since))

    def unread(self, transaction: Transaction) -> PendingBatch | None:
        """Return the data added since the cursor stored in `transaction`, or None if there is none."""
        source = TableSet(self.sparkSession, self.folder, self.table)
        version = source.version()
        batch = (
            _read_unprocessed_writes(source, version, transaction)
            if version
            else self._unread_files(transaction)
        )
        return batch and batch._replace(rows=self._own(batch.rows))

    def _own(self, df: DataFrame) -> DataFrame:
        return reduce(
            DataFrame.where,
            self.conditions,
            repartition_if_skewed(df) if self.deals_out else df,
        )

    def _unread_files(self, transaction: Transaction) -> PendingBatch | None:
        # List files before reading the table, so a file arriving in between is not marked processed.
        files_df = self.sparkSession.read.load(
            f"{self.folder}/{self.table.name}.parquet",
            "binaryFile",
            recursiveFileLookup=True,
        ).selectExpr(
            "_metadata.file_path",
            "_metadata.file_size",
            "unix_micros(_metadata.file_modification_time) AS modified_micros",
        )
        files_df = files_df.coalesce(self.sparkSession.sparkContext.defaultParallelism)
        df = read_table(self.sparkSession, self.folder, self.table)
        if transaction.row_count(PROCESSED_FILES):
            files_df = files_df.join(
                transaction.read(PROCESSED_FILES), PROCESSED_FILES.columns, "left_anti"
            )
            paths = [file.file_path for file in files_df.collect()]
            if not paths:
                return None
            df = df.where(col("_metadata.file_path").isin(paths))
        return PendingBatch(df, partial(transaction.append, PROCESSED_FILES, files_df))


def _read_unprocessed_writes(
    source: TableSet, version: int, transaction: Transaction
) -> PendingBatch | None:
    table = source.main_table
    cursor_key = f"read {source.folder.uri}"

    def get_folders(snapshot: Snapshot) -> set[str]:
        return set(snapshot.folders(table))

    def build_cursor(snapshot: Snapshot) -> str:
        """Return the version plus a digest, which detects a recreated table at the same version."""
        return f"{snapshot.version} {hashlib.sha256(str(snapshot.folders(table)).encode()).hexdigest()}"

    current = Snapshot(source, version)
    saved_cursor = transaction.marks.get(cursor_key, "0")
    if saved_cursor == build_cursor(current):
        return None
    previous, pending = Snapshot(
        source, min(int(saved_cursor.split()[0]), version)
    ), get_folders(current)
    if saved_cursor == build_cursor(previous):
        # Compaction also creates new folders, but they contain no new rows.
        snapshot_pairs = pairwise(
            Snapshot(source, v) for v in range(previous.version, version + 1)
        )
        changed_partitions = {
            parse_partition_value(folder)
            for old, new in snapshot_pairs
            if new.row_count(table) != old.row_count(table)
            or new.replaced_in(table) == new.version
            for folder in get_folders(new) - get_folders(old)
        }
        pending = {
            folder
            for folder in pending - get_folders(previous)
            if parse_partition_value(folder) in changed_partitions
        }
    mark_processed = partial(
        transaction.marks.update, {cursor_key: build_cursor(current)}
    )
    return PendingBatch(current.read_folders(table, sorted(pending)), mark_processed)


LoadInput = DataFrame | IncrementalSource


def read_pending_batch(
    source: LoadInput, transaction: Transaction
) -> PendingBatch | None:
    """Return the unprocessed rows of an `IncrementalSource`, or all rows of a DataFrame."""
    return (
        source.unread(transaction)
        if isinstance(source, IncrementalSource)
        else PendingBatch(source)
    )


def read_all_rows(source: LoadInput, since: datetime | None = None) -> DataFrame:
    """Return all rows of either input type. If `since` is set, earlier rows may be omitted."""
    return source.rows(since) if isinstance(source, IncrementalSource) else source
