"""Import existing tables into the warehouse and compact their files."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from siltworks.functions.times import truncate_to_month
from siltworks.schemas import Table
from siltworks.sources.store import (
    MAX_PIECES,
    TableSet,
    is_compact,
    parse_partition_value,
)

COLD_PARTITION_AGE = timedelta(days=300)


def import_table(rows: DataFrame, warehouse: str, table: Table) -> TableSet:
    """Overwrite a warehouse table with `rows`, using the table's declared partitioning."""
    tables = TableSet(rows.sparkSession, warehouse, table)
    with tables.transaction() as transaction:
        transaction.replace(table, rows)
    return tables


def cold_partition_cutoff(
    table: Table, as_of: datetime, age: timedelta = COLD_PARTITION_AGE
) -> date:
    """Return the cutoff date: partitions that start before it are entirely older than `age`."""
    return table.period.start_of((as_of - age).date())


def compact_cold_partitions(
    tables: TableSet,
    as_of: datetime,
    age: timedelta = COLD_PARTITION_AGE,
    side: Table | None = None,
) -> list[date]:
    """Compact cold partitions of the main table or a `side` table; return those rewritten.

    A compacted partition is rewritten again only if it receives late-arriving rows.
    """
    table = side or tables.main_table.traced
    cutoff = cold_partition_cutoff(table, as_of, age)
    with tables.transaction() as transaction:
        uncompacted = {
            parse_partition_value(f)
            for f in transaction.folders(table)
            if not is_compact(f)
        }
        to_compact = sorted(
            partition for partition in uncompacted if partition < cutoff
        )
        if to_compact and transaction.rewrite(
            table, transaction.read(table, to_compact), compact=True
        ):
            raise RuntimeError(
                f"compacting {table.name} changed its size; nothing was published"
            )
    return to_compact


def compact_small_files(tables: TableSet, max_pieces: int = MAX_PIECES) -> list[date]:
    """Compact the small files left by frequent appends; return the affected partitions."""
    with tables.transaction() as transaction:
        return transaction.merge_small_pieces(
            tables.main_table.traced, at_least=max_pieces + 1
        )


def summarize_air_partitions(air_df: DataFrame) -> DataFrame:
    """Return the bounds, row and station counts, and time range of each month of air readings."""
    return (
        air_df.groupBy(truncate_to_month("measured_at").alias("range_start"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("station_id").alias("station_count"),
            F.min("measured_at").alias("first_measured_at"),
            F.max("measured_at").alias("last_measured_at"),
        )
        .selectExpr(
            "range_start",
            "add_months(range_start, 1) AS range_end",
            "* EXCEPT (range_start)",
        )
    )
