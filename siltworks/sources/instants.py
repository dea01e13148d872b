"""An index of a time series' distinct timestamps, which lets Spark prune partitions for a filter.

A series has far fewer timestamps than rows, since all its sources report at the same times. Daily
and hourly timestamps are generated from the calendar. Others are stored in a side table on write.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from siltworks.schemas import Table
from siltworks.session import create_local_df

if TYPE_CHECKING:
    from siltworks.sources.store import Snapshot, Transaction

# An index larger than this is no longer broadcast or maintained.
MOST_INSTANTS = 1_000_000

# Marker set on a table whose index has been disabled.
_TIMESTAMPS_UNINDEXED = "instants unlisted"


def get_timestamp_index_table(table: Table) -> Table:
    return Table(f"{table.name}_instants", table.schema_of(table.period.column))


def update_timestamp_index(
    transaction: Transaction, table: Table, written: DataFrame
) -> None:
    """Index the timestamps of rows that are about to be added to `table`."""
    index_table = get_timestamp_index_table(table)
    time_column = table.period.column
    if table.period.step or _TIMESTAMPS_UNINDEXED in transaction.marks:
        return
    if not transaction.has(index_table):
        written = written.union(transaction.read(table))
    unindexed_df = (
        written.select(time_column)
        .distinct()
        .join(transaction.read(index_table), time_column, "left_anti")
    )
    transaction.append(index_table, unindexed_df)
    if transaction.row_count(index_table) > MOST_INSTANTS:
        transaction.clear(index_table)
        transaction.marks[_TIMESTAMPS_UNINDEXED] = transaction.version + 1


def read_timestamp_index(snapshot: Snapshot, table: Table) -> DataFrame | None:
    """Return a broadcastable superset of the timestamps in `table`, or None if it has no index."""
    period = table.period
    index_table = get_timestamp_index_table(table)
    if period.step:
        partition_starts = [{"start": start} for start in snapshot.partitions(table)]
        start_sql = f"CAST(start AS {table.types[period.column]})"
        period_length = "1 month" if period.unit == "month" else "1 day"
        end_sql = f"{start_sql} + INTERVAL {period_length} - INTERVAL {period.step}"
        sequence_sql = f"explode(sequence({start_sql}, {end_sql}, INTERVAL {period.step})) AS {period.column}"
        return create_local_df(
            snapshot.spark, "start date", partition_starts
        ).selectExpr(sequence_sql)
    return (
        snapshot.read(index_table)
        if snapshot.has(index_table) and _TIMESTAMPS_UNINDEXED not in snapshot.marks
        else None
    )
