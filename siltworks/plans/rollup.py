"""Incrementally maintain a rollup table of AQI per city and hour."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from siltworks.functions.times import truncate_to_hour, is_in_month
from siltworks.plans.lineage import record_revisions, get_revisions
from siltworks.schemas import AIR_HISTORY, TimePartitioning, Table
from siltworks.sources.store import TableSet, Transaction, partitions_of

# Sums and counts are stored with the mean because they are additive. `changed_in` is the table
# version in which a group last received readings, and `new_readings` is how many it received.
HOURLY_AQI = Table(
    "hourly_aqi",
    """city_name string, hour timestamp_ntz, avg_aqi double, measurements bigint, aqi_sum bigint,
    aqi_count bigint, new_readings bigint, changed_in int""",
    key=("city_name", "hour"),
    period=TimePartitioning("date", "hour", step="1 hour"),
)
WATERMARK_KEY = "air_history.id"


def add_readings(transaction: Transaction, readings: DataFrame) -> DataFrame:
    """Merge readings, however late, into their hourly aggregates; return the changed groups."""
    next_version = transaction.version + 1
    increments_df = readings.withColumn(
        "hour", truncate_to_hour("measured_at")
    ).selectExpr(
        "city_name",
        "hour",
        "1L AS measurements",
        "bigint(aqi) AS aqi_sum",
        "bigint(aqi IS NOT NULL) AS aqi_count",
        f"{next_version} AS changed_in",
    )
    affected_partitions = partitions_of(increments_df, HOURLY_AQI)
    new_count_sql = f"count_if(changed_in = {next_version})"
    merged_df = (
        transaction.read(HOURLY_AQI, affected_partitions)
        .unionByName(increments_df, allowMissingColumns=True)
        .groupBy(*HOURLY_AQI.key)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("measurements", "aqi_sum", "aqi_count")
            ),
            expr("try_divide(sum(aqi_sum), sum(aqi_count)) AS avg_aqi"),
            expr(
                f"IF({new_count_sql} > 0, {new_count_sql}, max(new_readings)) AS new_readings"
            ),
            expr("max(changed_in) AS changed_in"),
            expr(f"""CASE {new_count_sql} WHEN 0 THEN 'KEEP' WHEN count(*) THEN 'INSERT'
                ELSE 'UPDATE' END AS operation"""),
        )
    )
    transaction.merge(HOURLY_AQI, merged_df)
    return transaction.read(HOURLY_AQI, affected_partitions).where(
        f"changed_in = {next_version}"
    )


def refresh_hourly_aqi(
    air: DataFrame,
    warehouse: str,
    rebuild: bool = False,
    revised: Mapping[date, int] | None = None,
) -> DataFrame:
    """Aggregate the rows appended to `air` since the last refresh; return the changed groups.

    Ids increase monotonically, so new rows are found from Parquet statistics alone and the
    refresh is idempotent. Months `revised` since the last refresh are recomputed, and `rebuild`
    recomputes every month.
    """
    with TableSet(air.sparkSession, warehouse, HOURLY_AQI).transaction() as transaction:
        stale_months = dict(
            (revised or {}).items() - get_revisions(transaction).items()
        )
        record_revisions(transaction, stale_months)
        partition_dates = transaction.partitions(HOURLY_AQI)
        transaction.clear(
            HOURLY_AQI,
            {d for d in partition_dates if rebuild or d.replace(day=1) in stale_months},
        )

        watermark = None if rebuild else transaction.marks.get(WATERMARK_KEY)
        if watermark is not None:
            refresh_filter = col("id") > watermark
            for month in stale_months:
                refresh_filter |= is_in_month("measured_at", month)
            air = air.where(refresh_filter)
        max_id = air.agg(F.max("id")).first()[0]
        if max_id is None:
            return transaction.read(HOURLY_AQI, partitions=[])
        transaction.marks[WATERMARK_KEY] = (
            max_id if watermark is None else max(max_id, watermark)
        )
        return add_readings(transaction, air)


def sync_air_rollup(
    spark: SparkSession, warehouse: str, rebuild: bool = False
) -> DataFrame:
    """Sync the rollup with appends, backfills and imports to the warehouse's air history."""
    air_snapshot, rollup_snapshot = (
        TableSet(spark, warehouse, t).snapshot() for t in (AIR_HISTORY, HOURLY_AQI)
    )
    backfill_versions = get_revisions(air_snapshot)
    import_version = air_snapshot.replaced_in(AIR_HISTORY)
    months = {*air_snapshot.partitions(AIR_HISTORY), *get_revisions(rollup_snapshot)}
    revisions = {
        month: max(backfill_versions.get(month, 0), import_version) for month in months
    }
    return refresh_hourly_aqi(
        air_snapshot.read(AIR_HISTORY), warehouse, rebuild, revisions
    )
