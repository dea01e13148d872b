"""The four meter reports exposed as SQL views, structured to allow predicate pushdown."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from siltworks.metering import consumption, leaks
from siltworks.metering.history import history_table, read_current, read_versions
from siltworks.schemas import DAILY_BACKFLOW, TELEMETRY
from siltworks.sources.store import TableSet
from siltworks.sources.tables import read_pruning

TELEMETRY_HISTORY = history_table(TELEMETRY)
BACKFLOW_HISTORY = history_table(DAILY_BACKFLOW)


def daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = TableSet(spark, data_dir, TELEMETRY_HISTORY).snapshot()
    if snapshot.version:
        return consumption.daily(snapshot.read_with_period(TELEMETRY_HISTORY))
    return consumption.daily(read_current(spark, data_dir, TELEMETRY, "index_value"))


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    versions = read_versions(spark, data_dir, TELEMETRY)
    return consumption.latest(versions, "timestamp_utc", "index_value")


def backflow_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    value_columns = ("last_index", "backflow_volume", "backflow_count")
    if TableSet(spark, data_dir, BACKFLOW_HISTORY).version():
        backflow = read_pruning(spark, data_dir, BACKFLOW_HISTORY)
        return leaks.severity(backflow.select(*DAILY_BACKFLOW.key, *value_columns))
    return leaks.severity(read_current(spark, data_dir, DAILY_BACKFLOW, *value_columns))


def backflow_since(spark: SparkSession, data_dir: str, first_day: date) -> DataFrame:
    since = datetime.combine(first_day, time.min)
    value_columns = ("backflow_volume", "backflow_count")
    backflow = read_current(
        spark, data_dir, DAILY_BACKFLOW, *value_columns, since=since
    )
    return leaks.backflow_since(backflow, first_day)
