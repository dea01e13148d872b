"""Consistency checks across the meter tables, and fleet-level reports."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    expr,
    hll_sketch_agg,
    lit,
    xxhash64,
)

from siltworks.functions.times import truncate_to_day, timestamp_ntz_literal
from siltworks.metering.consumption import counter_columns, counter_values
from siltworks.metering.leaks import alarm_types_sql
from siltworks.operators.asof import asof_join
from siltworks.operators.blocks import apply_to_timelines
from siltworks.operators.joins import salted_join
from siltworks.operators.keyed import key_not_null_sql, last_per_key
from siltworks.operators.ordered import build_validity_ranges
from siltworks.operators.skew import isolate_hot_keys
from siltworks.schemas import TELEMETRY

ASSIGNMENT_COLUMNS = ("account_ref", "route_code", "units", "collection_method")
INACTIVITY_THRESHOLD = timedelta(days=7)
COMPARISON_WINDOW = timedelta(hours=24)
# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def check_manual_reads(manual_reads: DataFrame, versions: DataFrame) -> DataFrame:
    """Check that each manual reading lies between the previous and next automatic readings."""
    valid_reads = manual_reads.where("index_value IS NOT NULL").selectExpr(
        "meter_serial", "timestamp_utc", "index_value AS manual_index"
    )
    with_neighbors = asof_join(
        valid_reads,
        counter_columns(versions),
        ["meter_serial"],
        "timestamp_utc",
        "timestamp_utc",
        within=COMPARISON_WINDOW,
        look_ahead=True,
        consolidate=counter_values,
    )
    return with_neighbors.selectExpr(
        *valid_reads.columns,
        "before.index_value AS index_before",
        "after.index_value AS index_after",
        """CASE WHEN index_before IS NULL OR index_after IS NULL THEN 'unchecked'
        WHEN manual_index BETWEEN least(index_before, index_after)
            AND greatest(index_before, index_after) THEN 'consistent'
        ELSE 'mismatch' END AS verdict""",
    )


def check_route_membership(routes: DataFrame, meters: DataFrame) -> DataFrame:
    """Reconcile the route-meter pairs in both tables, returning a `finding` for each pair."""
    key_cols = ["route_code", "meter_serial"]
    listed = routes.selectExpr(
        "route_code", "explode(meter_serials) AS meter_serial", "1 AS times"
    )
    memberships = (
        listed.unionByName(meters.selectExpr(*key_cols, "0 AS times"))
        .where(key_not_null_sql(key_cols))
        .groupBy(*key_cols)
        .agg(
            expr("int(sum(times)) AS times_listed"),
            expr("min(times) = 0 AS is_assigned"),
        )
    )
    known_meters = meters.selectExpr("meter_serial", "true AS is_known")
    return salted_join(
        memberships, known_meters, ["meter_serial"], "left", ["route_code"]
    ).selectExpr(
        *key_cols,
        "times_listed",
        """CASE WHEN is_assigned THEN IF(times_listed > 0, 'agreed', 'not_listed')
        WHEN is_known THEN 'not_assigned' ELSE 'unknown_meter' END AS finding""",
    )


def assignment_history(staged_meters: DataFrame) -> DataFrame:
    """Build each meter's SCD Type 2 history of `ASSIGNMENT_COLUMNS`.

    An assignment is valid from the first extract that contains it. Within an extract, the row with
    the highest id is kept. Rows with a null extraction time are treated as the oldest extract and
    get a null `valid_from`.
    """
    dedup_keys = ["meter_serial", "extracted_at"]

    def deduplicate(df: DataFrame) -> DataFrame:
        return last_per_key(df, dedup_keys, ["id"], ASSIGNMENT_COLUMNS)

    def build_ranges(df: DataFrame, block: Column | None) -> DataFrame:
        return build_validity_ranges(
            df, ["meter_serial"], ["extracted_at"], block, ASSIGNMENT_COLUMNS
        )

    assignments = staged_meters.where("meter_serial IS NOT NULL").select(
        "id", *dedup_keys, *ASSIGNMENT_COLUMNS
    )
    return apply_to_timelines(
        assignments, ["meter_serial"], "extracted_at", build_ranges, deduplicate
    )


def silent_meters(
    meters: DataFrame,
    versions: DataFrame,
    as_of: datetime,
    threshold: timedelta = INACTIVITY_THRESHOLD,
) -> DataFrame:
    """Return meters whose last automatic reading at `as_of` is missing or older than `threshold`."""
    last_reads = (
        versions.where(col("timestamp_utc") <= timestamp_ntz_literal(as_of))
        .groupBy("meter_serial")
        .agg(F.max("timestamp_utc").alias("last_read_at"))
    )
    return (
        meters.join(last_reads, "meter_serial", "left")
        .where(
            col("last_read_at").isNull()
            | (col("last_read_at") < timestamp_ntz_literal(as_of - threshold))
        )
        .withColumn(
            "silent_days", datediff(lit(as_of.date()), truncate_to_day("last_read_at"))
        )
    )


def find_corrections(staged: DataFrame) -> DataFrame:
    """Find telemetry keys whose counter value differs between extracts. Null counts as a value."""
    valid_df = staged.where(key_not_null_sql(TELEMETRY.key))
    return isolate_hot_keys(
        valid_df, keys=["meter_serial"], compute=_aggregate_corrections
    )


def _aggregate_corrections(staged: DataFrame) -> DataFrame:
    distinct_count = count_distinct("index_value") + expr(
        "max(int(index_value IS NULL))"
    )
    return (
        staged.selectExpr("*", "struct(extracted_at, id, index_value) AS version")
        .groupBy(*TELEMETRY.key)
        .agg(
            expr("min(version).index_value AS first_index"),
            expr("max(version).index_value AS final_index"),
            expr("max(version).extracted_at AS final_extracted_at"),
            expr("count(*) AS extracts"),
            distinct_count.alias("distinct_values"),
        )
        .where("distinct_values > 1")
    )


def alarms_by_route(alarms: DataFrame, meters: DataFrame) -> DataFrame:
    """Count alarm days and affected meters per route and type. Null routes form their own group."""
    per_meter = (
        alarms.selectExpr(
            "*", f"explode({alarm_types_sql('alarm_types')}) AS alarm_type"
        )
        .groupBy("meter_serial", "alarm_type")
        .agg(
            count("*").alias("days"),
            F.min("alarm_date").alias("first_date"),
            F.max("alarm_date").alias("last_date"),
        )
    )
    return (
        per_meter.join(meters, "meter_serial", "left")
        .groupBy("route_code", "alarm_type")
        .agg(
            F.sum("days").alias("alarm_days"),
            count("*").alias("meter_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def estimate_reporting(staged: DataFrame) -> DataFrame:
    """Estimate the distinct meters and readings per day in the staged telemetry.

    Only HyperLogLog sketches are shuffled. Each day's meter sketch is merged into those of the
    next six days, giving a rolling 7-day count of reporting meters.
    """
    daily_sketches = (
        staged.where(key_not_null_sql(TELEMETRY.key))
        .groupBy(truncate_to_day("timestamp_utc").alias("own_day"))
        .agg(
            count("*").alias("staged_rows"),
            hll_sketch_agg(xxhash64("meter_serial"), SKETCH_BITS).alias("meters"),
            hll_sketch_agg(xxhash64(*TELEMETRY.key), SKETCH_BITS).alias("readings"),
        )
    )
    daily_metrics = ["staged_rows", "meters_estimate", "readings_estimate"]
    return (
        daily_sketches.selectExpr(
            "* EXCEPT (readings)",
            "hll_sketch_estimate(meters) AS meters_estimate",
            "hll_sketch_estimate(readings) AS readings_estimate",
        )
        .selectExpr("*", "explode(sequence(0, 6)) AS days_on")
        .groupBy(expr("own_day + days_on AS day"))
        .agg(
            *(
                expr(f"max({name}) FILTER (WHERE days_on = 0) AS {name}")
                for name in daily_metrics
            ),
            expr(
                "hll_sketch_estimate(hll_union_agg(meters)) AS meters_7_days_estimate"
            ),
        )
        .where("staged_rows IS NOT NULL")
    )
