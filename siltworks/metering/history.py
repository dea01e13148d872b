"""Deduplicate staged extracts to one row per key.

The row with the latest extraction time is kept (nulls are oldest). Ties go to the highest staging id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from siltworks.operators.keyed import key_not_null_sql, last_per_key
from siltworks.operators.merge import AUDIT_ORDER
from siltworks.operators.skew import isolate_hot_keys
from siltworks.schemas import TELEMETRY, Table
from siltworks.sources.store import TableSet
from siltworks.sources.tables import read_table

_STAGING_ONLY_COLUMNS = ("id", "execution_id", "extracted_at", "date_from", "date_to")
# Initial number of hash buckets for master data. Loads add more as the table grows.
INITIAL_BUCKETS = 16


def history_table(staging: Table) -> Table:
    """Return the definition of the deduplicated history table for a staging table.

    `id` is a stable surrogate key. `source_id` is the staging id of the retained row, stored to
    break ties with later batches.
    """
    business_schema = staging.schema_of(*staging.columns_except(*_STAGING_ONLY_COLUMNS))
    audit_schema = """created_at timestamp_ntz, updated_at timestamp_ntz, source_execution_id string,
    source_id bigint"""
    schema = f"id bigint, {business_schema}, {audit_schema}"
    buckets = 0 if staging.period else INITIAL_BUCKETS
    return replace(
        staging, name=f"{staging.name}_history", schema=schema, buckets=buckets
    )


def to_history_rows(staged: DataFrame, staging: Table) -> DataFrame:
    """Convert staged rows with a non-null key to history rows, without deduplicating them."""
    return staged.where(key_not_null_sql(staging.key)).selectExpr(
        *staging.columns_except(*_STAGING_ONLY_COLUMNS),
        "extracted_at AS created_at",
        "extracted_at AS updated_at",
        "execution_id AS source_execution_id",
        "id AS source_id",
    )


def deduplicate_versions(
    versions: DataFrame, staging: Table, columns: Sequence[str]
) -> DataFrame:
    """Return each key with `columns` from its latest version."""
    return last_per_key(versions, staging.key, AUDIT_ORDER, columns)


def to_latest_readings(versions: DataFrame) -> DataFrame:
    """Return the latest `index_value` for each meter and timestamp in the telemetry."""
    return deduplicate_versions(versions, TELEMETRY, ["index_value"])


def read_versions(spark: SparkSession, data_dir: str, staging: Table) -> DataFrame:
    """Read the history table if `data_dir` has one, else the staged rows as history rows."""
    history_df = _read_history_if_loaded(spark, data_dir, staging)
    if history_df is not None:
        return history_df
    return to_history_rows(read_table(spark, data_dir, staging), staging)


def read_current(
    spark: SparkSession,
    data_dir: str,
    staging: Table,
    *columns: str,
    since: datetime | None = None,
) -> DataFrame:
    """Read each key's current `columns` from the history table, or else by deduplicating staging.

    With `since`, only keys at or after that time are read, and older partitions are pruned.
    """
    history_df = _read_history_if_loaded(spark, data_dir, staging, since)
    if history_df is not None:
        return history_df.select(*staging.key, *columns)
    staged = read_table(spark, data_dir, staging, since)
    return deduplicate_versions(to_history_rows(staged, staging), staging, columns)


def summarize_readings(
    spark: SparkSession, data_dir: str, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate the current readings per meter, sharing one shuffle with any deduplication."""
    history_df = _read_history_if_loaded(spark, data_dir, TELEMETRY)
    if history_df is not None:
        return aggregate(history_df)
    return isolate_hot_keys(
        to_history_rows(read_table(spark, data_dir, TELEMETRY), TELEMETRY),
        keys=["meter_serial"],
        compute=lambda versions: aggregate(to_latest_readings(versions)),
    )


def _read_history_if_loaded(
    spark: SparkSession, data_dir: str, staging: Table, since: datetime | None = None
) -> DataFrame | None:
    history = history_table(staging)
    is_loaded = TableSet(spark, data_dir, history).version() > 0
    return read_table(spark, data_dir, history, since) if is_loaded else None
