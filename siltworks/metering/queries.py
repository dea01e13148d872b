"""Water meter report entry points, each taking a Spark session and a data directory.

Reports read the deduplicated history tables if present and fall back to the staging tables.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siltworks.functions.times import DEFAULT_AS_OF
from siltworks.metering import audits, leaks, profiles, views
from siltworks.metering.history import read_current, read_versions, summarize_readings
from siltworks.schemas import (
    DAILY_BACKFLOW,
    MANUAL_READS,
    METER_ALARMS,
    METERS,
    ROUTES,
    TELEMETRY,
)
from siltworks.sources.tables import read_table
from siltworks.sources.views import register_view


def daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consumption per meter and day, and register the `daily_consumption` view."""
    build_view = partial(views.daily_consumption, data_dir=data_dir)
    return register_view(
        spark, "daily_consumption", build_view, data_dir, views.TELEMETRY_HISTORY
    )


def latest_meter_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's latest reading, and register the `latest_meter_reading` view."""
    build_view = partial(views.latest_reading, data_dir=data_dir)
    return register_view(
        spark, "latest_meter_reading", build_view, data_dir, views.TELEMETRY_HISTORY
    )


def backflow_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label meter days with backflow by severity, and register the `backflow_severity` view."""
    build_view = partial(views.backflow_severity, data_dir=data_dir)
    return register_view(
        spark, "backflow_severity", build_view, data_dir, views.BACKFLOW_HISTORY
    )


def recent_backflow(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each meter's backflow over the past week, and register the `recent_backflow` view."""
    first_day = as_of.date() - timedelta(days=7)
    build_view = partial(views.backflow_since, data_dir=data_dir, first_day=first_day)
    return register_view(
        spark, "recent_backflow", build_view, data_dir, views.BACKFLOW_HISTORY
    )


def backflow_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive backflow days and count the days with a leak alarm in each."""
    return leaks.backflow_streaks(
        read_current(spark, data_dir, DAILY_BACKFLOW, "backflow_volume"),
        read_current(spark, data_dir, METER_ALARMS, "alarm_types"),
    )


def continuous_flow_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected leaks: days on which a meter's counter increased every hour."""
    return summarize_readings(spark, data_dir, leaks.continuous_flow_days)


def manual_read_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each manual reading against the adjacent telemetry readings."""
    manual_reads = read_current(spark, data_dir, MANUAL_READS, "index_value")
    return audits.check_manual_reads(
        manual_reads, read_versions(spark, data_dir, TELEMETRY)
    )


def route_membership_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each route's meter list with the route code on each meter."""
    return audits.check_route_membership(
        read_current(spark, data_dir, ROUTES, "meter_serials"),
        read_current(spark, data_dir, METERS, "route_code"),
    )


def meter_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's account and route history; the loaded table keeps only the latest."""
    return audits.assignment_history(read_table(spark, data_dir, METERS))


def silent_meters(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return known meters with no telemetry reading in the week before `as_of`."""
    meters = read_current(
        spark, data_dir, METERS, "account_ref", "route_code", "collection_method"
    )
    return audits.silent_meters(
        meters, read_versions(spark, data_dir, TELEMETRY), as_of
    )


def telemetry_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose counter value differs between extracts."""
    return audits.find_corrections(read_table(spark, data_dir, TELEMETRY))


def alarms_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alarms by reading route and type, for dispatching field crews."""
    return audits.alarms_by_route(
        read_current(spark, data_dir, METER_ALARMS, "alarm_types"),
        read_current(spark, data_dir, METERS, "route_code"),
    )


def reporting_meters_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct meters and readings per day in the raw telemetry staging table."""
    return audits.estimate_reporting(read_table(spark, data_dir, TELEMETRY))
