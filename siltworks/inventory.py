"""Discover the tables in a data directory and register them as SQL views."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from siltworks import schemas
from siltworks.feeds.countries import STAGED_FIELD_SETS, WIDE
from siltworks.feeds.readings import FEEDS
from siltworks.metering.history import history_table
from siltworks.plans import (
    countries,
    lineage,
    meters,
    polling,
    rollup,
    runs,
    series,
    versions,
)
from siltworks.schemas import Table
from siltworks.sources.files import HadoopFolder
from siltworks.sources.landing import MALFORMED_LINES
from siltworks.sources.store import TableSet
from siltworks.sources.tables import table_exists, register_table_view, read_table
from siltworks.sources.views import register_view
from siltworks.streaming.telemetry import LATEST_READINGS

# Tables stored in their own directory or file.
MAIN_TABLES = (
    schemas.COUNTRY_RESPONSES,
    schemas.FEED_RESPONSES,
    schemas.LOOKUP_REQUESTS,
    *schemas.HISTORY_TABLES,
    *schemas.METER_TABLES,
    *map(history_table, schemas.METER_TABLES),
    countries.SINGLE_PASS_COUNTRIES,
    polling.WEATHER_PLACES,
    rollup.HOURLY_AQI,
    LATEST_READINGS,
)
# Tables that jobs store alongside their main table: staging, journals and quarantined records.
AUXILIARY_TABLES = (
    *map(countries.stage_table, (*STAGED_FIELD_SETS, WIDE)),
    countries.REGION_STAGE,
    *map(series.stage_table, FEEDS),
    *map(series.backfill_table, FEEDS),
    *map(lineage.readings_table, FEEDS),
    *map(meters.rejects_table, schemas.METER_TABLES),
    *map(meters.long_texts_table, schemas.METER_TABLES),
    *map(versions.journal_table, (schemas.COUNTRIES, schemas.REGION_STATS)),
    countries.QUARANTINE,
    series.INVALID_READINGS,
    runs.FAILED_CALLS,
    MALFORMED_LINES,
)


def read_stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all stored tables, keyed by name. Tables written by several jobs are unioned."""
    main_tables = _find_main_tables(spark, data_dir)
    tables = {table.name: read_table(spark, data_dir, table) for table in main_tables}
    for aux_table, parent_tables in _find_auxiliary_tables(
        spark, data_dir, main_tables
    ):
        tables[aux_table.name] = _read_auxiliary_table(
            spark, data_dir, aux_table, parent_tables
        )
    return tables


def register_tables(spark: SparkSession, data_dir: str) -> list[Table]:
    """Register all stored tables as SQL views in the session and return the main tables."""
    main_tables = _find_main_tables(spark, data_dir)
    for table in main_tables:
        register_table_view(spark, data_dir, table)
    for aux_table, parent_tables in _find_auxiliary_tables(
        spark, data_dir, main_tables
    ):
        read_fn = partial(
            _read_auxiliary_table,
            data_dir=data_dir,
            side=aux_table,
            keepers=parent_tables,
        )
        register_view(spark, aux_table.name, read_fn, data_dir, *parent_tables)
    return main_tables


def _find_main_tables(spark: SparkSession, data_dir: str) -> list[Table]:
    entries = {
        entry.removesuffix(".parquet")
        for entry in HadoopFolder(spark, data_dir).children("")
    }
    candidates = (table for table in MAIN_TABLES if table.name in entries)
    return [table for table in candidates if table_exists(spark, data_dir, table)]


def _find_auxiliary_tables(
    spark: SparkSession, data_dir: str, main_tables: list[Table]
) -> Iterator[tuple[Table, list[Table]]]:
    """Yield each existing auxiliary table with the main tables it is stored alongside."""
    snapshots = [TableSet(spark, data_dir, table).snapshot() for table in main_tables]
    for aux_table in AUXILIARY_TABLES:
        if parent_tables := [
            snapshot.main_table for snapshot in snapshots if snapshot.has(aux_table)
        ]:
            yield aux_table, parent_tables


def _read_auxiliary_table(
    spark: SparkSession, data_dir: str, side: Table, keepers: list[Table]
) -> DataFrame:
    dfs = (TableSet(spark, data_dir, table).read(side) for table in keepers)
    return reduce(DataFrame.unionByName, dfs)
