"""Registry of report queries and SQL views over the warehouse."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siltworks import schemas
from siltworks.countries import queries as countries
from siltworks.environment import queries as environment
from siltworks.feeds.readings import FEEDS
from siltworks.inventory import register_tables
from siltworks.metering import queries as metering
from siltworks.metering.history import history_table
from siltworks.monitoring import queries as monitoring
from siltworks.plans import queries as plans
from siltworks.plans.cycle import run_log
from siltworks.plans.extracts import extract_log
from siltworks.plans.lineage import read_lineage
from siltworks.sources.views import register_view
from siltworks.streaming import queries as streaming

QUERY_MODULES = (plans, streaming, monitoring, countries, environment, metering)
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Reports that are also exposed as views, mapped to the staging table each depends on.
METER_VIEWS = {
    "daily_consumption": schemas.TELEMETRY,
    "latest_meter_reading": schemas.TELEMETRY,
    "backflow_severity": schemas.DAILY_BACKFLOW,
    "recent_backflow": schemas.DAILY_BACKFLOW,
}


def describe_queries() -> str:
    """Return the name and summary of each report, grouped by package."""
    lines = []
    for module in QUERY_MODULES:
        lines.append(f"\n{module.__package__}")
        for name, query in QUERIES.items():
            if query.__module__ == module.__name__:
                lines.append(f"  {name:<28} {query.__doc__.splitlines()[0]}")
    return "\n".join(lines)


def run_query(
    spark: SparkSession, name: str, data_dir: str, as_of: datetime
) -> DataFrame:
    """Run a report by name. `as_of` is the reference time for reports with a lookback window."""
    query = QUERIES[name]
    if "as_of" in inspect.signature(query).parameters:
        return query(spark, data_dir, as_of=as_of)
    return query(spark, data_dir)


def register_views(spark: SparkSession, data_dir: str, as_of: datetime) -> None:
    """Register SQL views for the tables, their lineage, meter reports, and run and extract logs.

    Time predicates in queries prune partitions, and the views automatically reflect later loads
    made by this process.
    """
    registered_tables = register_tables(spark, data_dir)
    for name, staging_table in METER_VIEWS.items():
        if (
            staging_table in registered_tables
            or history_table(staging_table) in registered_tables
        ):
            run_query(spark, name, data_dir, as_of)
    for feed in FEEDS:
        build_view = partial(read_lineage, warehouse=data_dir, feed=feed)
        register_view(spark, f"{feed.name}_lineage", build_view, data_dir, feed.history)
    tables_by_log = {
        run_log: schemas.HISTORY_TABLES,
        extract_log: map(history_table, schemas.METER_TABLES),
    }
    for read_log, tables in tables_by_log.items():
        register_view(
            spark,
            read_log.__name__,
            partial(read_log, warehouse=data_dir),
            data_dir,
            *tables,
        )


def run_sql(
    spark: SparkSession, statement: str, data_dir: str, as_of: datetime
) -> DataFrame:
    """Register the warehouse views and run a SQL statement against them."""
    register_views(spark, data_dir, as_of)
    return spark.sql(statement)
