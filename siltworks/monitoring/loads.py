"""Dry-run load reports for landed runs, computed without modifying the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from siltworks.feeds.countries import (
    STAGED_FIELD_SETS,
    join_field_sets,
    extract_run_records,
)
from siltworks.feeds.readings import AIR, Feed, get_valid_readings, parse_feed
from siltworks.functions.times import truncate_to_month
from siltworks.plans.runs import aggregate_run_counts, with_table_size
from siltworks.plans.series import FeedBatch, plan_append
from siltworks.plans.versions import upsert_count_deltas
from siltworks.schemas import COUNTRIES, RUN_KEY
from siltworks.session import checkpoint

# Candidate load timestamp columns in priority order; the first one present in a table is used.
LOAD_TIME_COLUMNS = (
    "run_ts",
    "last_updated_at",
    "loaded_at",
    "extracted_at",
    "updated_at",
)


def country_merge_counts(responses: DataFrame, countries: DataFrame) -> DataFrame:
    """Count joined, inserted and updated countries per run, with the resulting table size."""
    staged_countries = checkpoint(
        join_field_sets(
            extract_run_records(responses, STAGED_FIELD_SETS, ["code_iso3"])
        )
    )
    counts = aggregate_run_counts(
        responses, upsert_count_deltas(countries, staged_countries, COUNTRIES.key)
    )
    return with_table_size(counts, countries.count()).selectExpr(
        *RUN_KEY, "staged AS combined", "inserted", "updated", "total"
    )


def append_counts(responses: DataFrame, history: DataFrame, feed: Feed) -> DataFrame:
    """Return each feed run's status, new and duplicate reading counts, and resulting table size."""
    responses = responses.where(col("feed") == feed.name)
    counts = aggregate_run_counts(
        responses, plan_append(FeedBatch.parse(responses, feed), history).tallies
    )
    return with_table_size(counts, history.count()).selectExpr(
        f"'{feed.name}' AS feed",
        *RUN_KEY,
        "status",
        "staged",
        "inserted",
        "duplicates",
        "total",
    )


def reconcile_air(responses: DataFrame, air_history: DataFrame) -> DataFrame:
    """Count staged-only, stored-only, matched and conflicting keys per month."""
    keys = list(AIR.history.key)
    # Wrap the AQI in a struct to make comparisons null-safe.
    staged = (
        get_valid_readings(parse_feed(responses, AIR))
        .select("response_id", *keys, "aqi")
        .distinct()
        .groupBy(*keys)
        .agg(
            expr("count(*) AS readings"),
            expr("min(struct(aqi)) AS lowest"),
            expr("max(struct(aqi)) AS highest"),
        )
    )
    return (
        staged.join(
            air_history.selectExpr(*keys, "struct(aqi) AS stored"), keys, "full"
        )
        .groupBy(truncate_to_month("measured_at").alias("month_start"))
        .agg(
            expr("coalesce(sum(readings), 0) AS staged_rows"),
            expr("count(readings) AS staged_keys"),
            expr("count(stored) AS stored_rows"),
            expr("count_if(stored IS NULL) AS new_keys"),
            expr("count(readings, stored) AS matched_keys"),
            expr("count_if(readings IS NULL) AS retained_keys"),
            expr("count_if(lowest <> stored OR highest <> stored) AS conflicting_keys"),
        )
    )


def table_freshness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and latest load time of each table with a load timestamp column."""
    summaries = []
    for name, df in tables.items():
        if time_columns := [
            column for column in LOAD_TIME_COLUMNS if column in df.columns
        ]:
            summary = df.agg(
                lit(name).alias("table_name"),
                count("*").alias("row_count"),
                F.max(time_columns[0]).alias("last_load_at"),
            )
            summaries.append(summary)
    if not summaries:
        raise ValueError("there is no loaded table to report on")
    return reduce(DataFrame.unionByName, summaries)
