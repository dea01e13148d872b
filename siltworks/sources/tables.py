"""Read a declared table from a data directory."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from siltworks.functions.times import timestamp_ntz_literal
from siltworks.operators.keyed import last_per_key
from siltworks.schemas import Table
from siltworks.sources.files import HadoopFolder
from siltworks.sources.instants import read_timestamp_index
from siltworks.sources.store import TableSet, with_partition_column
from siltworks.sources.views import register_view


def table_exists(spark: SparkSession, data_dir: str, table: Table) -> bool:
    """Return whether `read_table` would find the table."""
    has_commits = TableSet(spark, data_dir, table).version() > 0
    return has_commits or HadoopFolder(spark, data_dir).exists(f"{table.name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, table: Table, since: datetime | None = None
) -> DataFrame:
    """Read the table's latest snapshot in `data_dir`, falling back to `<name>.parquet`.

    With `since`, only rows at or after that time are read, and older partitions are pruned.
    """
    snapshot = TableSet(spark, data_dir, table).snapshot()
    if snapshot.version:
        return drop_superseded_rows(
            snapshot.read_range(table, since) if since else snapshot.read(table), table
        )
    df = spark.read.schema(table.schema).parquet(f"{data_dir}/{table.name}.parquet")
    return (
        df.where(col(table.period.column) >= timestamp_ntz_literal(since))
        if since
        else df
    )


def read_pruning(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read like `read_table`, but let time filters applied later prune partitions.

    A stored time series includes its `month` or `date` column and is semi-joined to its small
    timestamp index. The join changes no rows, but Spark pushes time filters to the index too and
    scans only partitions with matching timestamps. A series with too many distinct timestamps
    relies on partition column filters and file statistics instead.
    """
    snapshot = TableSet(spark, data_dir, table).snapshot()
    if not (snapshot.version and table.period):
        return read_table(spark, data_dir, table)
    df = snapshot.read_with_period(table)
    index_df = read_timestamp_index(snapshot, table)
    if index_df is None:
        return df
    index_df = with_partition_column(index_df, table)
    return df.join(broadcast(index_df), index_df.columns, "left_semi").select(
        *df.columns
    )


def register_table_view(
    spark: SparkSession, data_dir: str, table: Table, name: str | None = None
) -> None:
    """Register a temp view that reads the table with `read_pruning` and refreshes on commit."""
    definition = partial(read_pruning, data_dir=data_dir, table=table)
    register_view(spark, name or table.name, definition, data_dir, table)


def drop_superseded_rows(df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate to the latest row per key if the table defines `latest_by`."""
    if not table.latest_by:
        return df
    return last_per_key(
        df, table.key, table.latest_by, table.columns_except(*table.key)
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables and return them in the given order."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_responses(
    spark: SparkSession, data_dir: str, table: Table, since: datetime | None = None
) -> DataFrame:
    """Read raw responses, repartitioning them for parsing if needed.

    JSON compresses well, so even small files can be expensive to parse.
    """
    return repartition_if_skewed(read_table(spark, data_dir, table, since))


def repartition_if_skewed(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if most would be idle. Balanced scans are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        2 * df.rdd.getNumPartitions() >= parallelism
        and _estimate_max_task_fraction(df) * parallelism <= 2
    ):
        return df
    # Hash partitioning by ID avoids the sort that round-robin needs to be deterministic.
    id_cols = (name for name in ("id", "response_id") if name in df.columns)
    return df.repartition(parallelism, *id_cols)


def _estimate_max_task_fraction(df: DataFrame) -> float:
    """Return the fraction of a scan's rows read by its largest task.

    Spark splits files by size, but each Parquet row group is read by a single task. A file with few
    row groups therefore leaves most tasks empty, which can only be detected by counting rows.
    """
    task_counts_df = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    return task_counts_df.agg(F.max("count") / F.sum("count")).first()[0] or 0.0
