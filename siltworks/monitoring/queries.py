"""Monitoring report entry points, each taking a Spark session and a data directory."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from siltworks import schemas
from siltworks.feeds.calls import failures
from siltworks.feeds.countries import (
    STAGED_FIELD_SETS,
    WIDE,
    extract_all_records,
    get_rejected_records,
)
from siltworks.feeds.readings import FEEDS, Feed, parse_feed, get_invalid_readings
from siltworks.inventory import read_stored_tables
from siltworks.monitoring import calls, drift, loads, quality
from siltworks.operators.constraints import count_constraint_violations
from siltworks.plans.countries import QUARANTINE
from siltworks.plans.maintenance import import_table
from siltworks.schemas import AIR_HISTORY, COUNTRIES, COUNTRY_RESPONSES, FEED_RESPONSES
from siltworks.session import run_concurrently, new_scratch_path
from siltworks.sources.tables import (
    table_exists,
    read_responses,
    read_table,
    read_tables,
)


def failed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every failed API call and how its job handles the failure."""
    country_responses, feed_responses = read_tables(
        spark, data_dir, COUNTRY_RESPONSES, FEED_RESPONSES
    )
    return failures(country_responses).unionByName(failures(feed_responses))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize extraction per run and task: calls, errors, records, duration and status."""
    return calls.run_summary(
        read_responses(spark, data_dir, COUNTRY_RESPONSES),
        read_responses(spark, data_dir, FEED_RESPONSES),
    )


def call_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency percentiles per run for the weather and air quality APIs."""
    return calls.latency_percentiles(read_table(spark, data_dir, FEED_RESPONSES))


def air_response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each air quality response yields a reading, or why not, with its UTC time."""
    return calls.air_outcomes(read_responses(spark, data_dir, FEED_RESPONSES))


def unread_response_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON fields that the APIs return but no load parses, to detect schema drift."""
    return drift.find_unused_fields(
        read_responses(spark, data_dir, COUNTRY_RESPONSES),
        read_responses(spark, data_dir, FEED_RESPONSES),
    )


def capital_air_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report air quality API coverage for each capital to be polled."""
    responses = read_responses(spark, data_dir, FEED_RESPONSES)
    return calls.capital_coverage(read_table(spark, data_dir, COUNTRIES), responses)


def quarantine_country_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write country records that cannot be flattened to a quarantine table, and return them."""
    responses = read_responses(spark, data_dir, COUNTRY_RESPONSES)
    records = extract_all_records(responses, [*STAGED_FIELD_SETS, WIDE], ["code_iso3"])
    quarantine = import_table(
        get_rejected_records(records), new_scratch_path(spark, "warehouse"), QUARANTINE
    )
    return quarantine.read().drop("run_ts", "element")


def check_feed_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's readings against the not-null, length and precision constraints."""
    responses = read_responses(spark, data_dir, FEED_RESPONSES)
    return reduce(
        DataFrame.unionByName,
        (quality.validate_feed_constraints(responses, feed) for feed in FEEDS),
    )


def unfit_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invalid readings that fail runs, with the reason, to report to the API provider."""
    responses = read_responses(spark, data_dir, FEED_RESPONSES)
    invalid_dfs = (
        get_invalid_readings(parse_feed(responses, feed)).selectExpr(
            f"'{feed.name}' AS feed", "*"
        )
        for feed in FEEDS
    )
    return reduce(DataFrame.unionByName, invalid_dfs).distinct()


def check_meter_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check meter staging tables against their history's not-null, unique and length rules."""

    def count_violations(table: schemas.Table) -> DataFrame:
        violations = count_constraint_violations(
            read_table(spark, data_dir, table), table
        )
        return violations.selectExpr(f"'{table.name}' AS table_name", "*")

    existing_tables = [
        table for table in schemas.METER_TABLES if table_exists(spark, data_dir, table)
    ]
    if not existing_tables:
        raise FileNotFoundError(f"{data_dir} holds no meter staging table")
    return reduce(DataFrame.unionByName, map(count_violations, existing_tables))


def air_quality_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each data quality rule in the air quality history table."""
    return quality.check_air_rules(
        *read_tables(spark, data_dir, AIR_HISTORY, COUNTRIES)
    )


def country_merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the countries each run inserts and updates, with the resulting table size."""
    responses = read_responses(spark, data_dir, COUNTRY_RESPONSES)
    return loads.country_merge_counts(responses, read_table(spark, data_dir, COUNTRIES))


def append_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weather and air quality readings each run stages, inserts and skips."""

    def count_feed_appends(feed: Feed) -> DataFrame:
        responses = read_responses(spark, data_dir, FEED_RESPONSES)
        return loads.append_counts(
            responses, read_table(spark, data_dir, feed.history), feed
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *(partial(count_feed_appends, feed) for feed in FEEDS)),
    )


def reconcile_air_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed air quality readings with the history table, by month."""
    responses = read_responses(spark, data_dir, FEED_RESPONSES)
    return loads.reconcile_air(responses, read_table(spark, data_dir, AIR_HISTORY))


def freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and latest load time of every landing, staging and history table."""
    return loads.table_freshness(read_stored_tables(spark, data_dir))
