"""Sandbox warehouses for dry-running a load without modifying the real warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siltworks.metering.history import history_table
from siltworks.plans.maintenance import import_table
from siltworks.plans.meters import load_staged
from siltworks.schemas import Table
from siltworks.session import run_concurrently, new_scratch_path
from siltworks.sources.store import TableSet
from siltworks.sources.tables import read_table

METER_BATCHES = 2


def create_sandbox_warehouse(spark: SparkSession, data_dir: str, *tables: Table) -> str:
    """Copy `tables` into a new warehouse in the shared scratch directory and return its path."""
    warehouse = new_scratch_path(spark, "warehouse")

    def copy_table(table: Table) -> None:
        import_table(read_table(spark, data_dir, table), warehouse, table)

    run_concurrently(spark, *(partial(copy_table, table) for table in tables))
    return warehouse


def read_output_table(spark: SparkSession, warehouse: str, table: Table) -> DataFrame:
    """Read an output table with its key columns first, dropping the ids that only loads need."""
    value_columns = table.columns_except("id", "source_id", *table.key)
    return (
        TableSet(spark, warehouse, table).read().selectExpr(*table.key, *value_columns)
    )


def merge_staged_batches(staged: DataFrame, staging: Table) -> DataFrame:
    """Merge staged meter rows into an empty history table in batches and return the result."""
    warehouse = new_scratch_path(staged.sparkSession, "warehouse")
    load_staged(staged, warehouse, staging, METER_BATCHES)
    return read_output_table(staged.sparkSession, warehouse, history_table(staging))
