"""Analytics over the air-quality time series. Timestamps are in each station's local time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    desc_nulls_first,
    expr,
    lit,
    row_number,
)

from siltworks.countries.lookups import join_country_columns
from siltworks.functions.statistics import percentile_columns
from siltworks.functions.times import truncate_to_hour, truncate_to_month
from siltworks.operators.blocks import apply_to_timelines
from siltworks.operators.ordered import sessionize, with_previous, with_rank
from siltworks.operators.trailing import with_trailing_day_stats

# Air quality index (AQI) health bands, mapped to their inclusive upper bounds.
HEALTH_BANDS = {
    "Good": 50,
    "Moderate": 100,
    "Unhealthy for Sensitive Groups": 150,
    "Unhealthy": 200,
    "Very Unhealthy": 300,
}
WORST_BAND = "Hazardous"
UNHEALTHY_AQI_THRESHOLD = HEALTH_BANDS["Unhealthy for Sensitive Groups"]
MAX_AQI = 500


def aggregate_hourly_by_city(air: DataFrame) -> DataFrame:
    """Return the mean AQI and row count per city and hour, latest hour first."""
    return (
        air.groupBy("city_name", truncate_to_hour("measured_at").alias("hour"))
        .agg(avg("aqi").alias("avg_aqi"), count("*").alias("measurements"))
        .orderBy(desc("hour"), asc_nulls_last("city_name"))
    )


def aggregate_by_country(air: DataFrame) -> DataFrame:
    """Return the mean and maximum AQI per country, highest mean first."""
    return (
        air.groupBy("country_code")
        .agg(
            avg("aqi").alias("avg_aqi"),
            F.max("aqi").alias("max_aqi"),
            count("*").alias("measurements"),
        )
        .orderBy(desc_nulls_first("avg_aqi"), "country_code")
    )


def rank_cities_by_aqi(air: DataFrame) -> DataFrame:
    """Rank all cities by mean AQI. Ties share a rank."""
    city_stats = (
        air.where("city_name IS NOT NULL AND aqi IS NOT NULL")
        .groupBy("city_name")
        .agg(avg("aqi").alias("avg_aqi"), count("*").alias("measurements"))
    )
    return with_rank(city_stats, "avg_aqi", "clean_rank", spread_by=["city_name"])


def count_by_health_band(air: DataFrame) -> DataFrame:
    """Return the count and share of each city's readings in each health band."""
    when_clauses = " ".join(
        f"WHEN aqi <= {bound} THEN '{band}'" for band, bound in HEALTH_BANDS.items()
    )
    return (
        air.where("aqi IS NOT NULL")
        .groupBy(
            "city_name", expr(f"CASE {when_clauses} ELSE '{WORST_BAND}' END AS band")
        )
        .agg(count("*").alias("measurements"))
        .selectExpr(
            "*",
            "measurements / sum(measurements) OVER (PARTITION BY city_name) AS share",
        )
    )


def compute_monthly_percentiles(air: DataFrame) -> DataFrame:
    """Compute the median, p90 and p98 AQI per country and month from a single quantile sketch."""
    return (
        air.where("aqi IS NOT NULL")
        .groupBy("country_code", truncate_to_month("measured_at").alias("month_start"))
        .agg(count("*").alias("measurements"), *percentile_columns("aqi", suffix="aqi"))
    )


def get_latest_per_run(air: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest `limit` readings inserted by each run.

    Each task shuffles only its local top-N rows.
    """
    run_window = Window.partitionBy("execution_id").orderBy(
        desc("measured_at"), "station_id"
    )
    return (
        air.where("execution_id IS NOT NULL")
        .select(
            "execution_id",
            row_number().over(run_window).alias("recency"),
            "station_id",
            "measured_at",
            "city_name",
            "aqi",
            "pm25",
            "dominant_pollutant",
        )
        .where(col("recency") <= limit)
    )


def with_country_attributes(air: DataFrame, countries: DataFrame) -> DataFrame:
    """Enrich each reading with its country's name, region and population."""
    country_cols = ["code_iso3", "name_common", "region", "subregion", "population"]
    return join_country_columns(air, countries, "country_code", *country_cols).select(
        "station_id", "measured_at", "country_code", "aqi", *country_cols
    )


def with_rolling_24h_aqi(air: DataFrame) -> DataFrame:
    """Add the station's mean and maximum AQI over a trailing 24-hour window to each reading."""
    readings = air.select("station_id", "measured_at", "aqi")
    return with_trailing_day_stats(
        readings, ["station_id"], "measured_at", "aqi"
    ).selectExpr(
        *readings.columns,
        "day_count AS aqi_count",
        "try_divide(day_sum, day_count) AS avg_aqi_24h",
        "day_max AS max_aqi_24h",
    )


def find_unhealthy_episodes(
    air: DataFrame, threshold: int = UNHEALTHY_AQI_THRESHOLD
) -> DataFrame:
    """Sessionize each station's readings into episodes with AQI above `threshold`.

    An episode ends on a reading at or below the threshold, or on a gap of more than one hour.
    """

    def build_episodes(readings: DataFrame, block: Column | None) -> DataFrame:
        return sessionize(
            readings,
            ["station_id"],
            "measured_at",
            block,
            active=col("aqi") > threshold,
            max_gap=timedelta(hours=1),
            readings=(F.sum, lit(1)),
            peak=(F.min, expr("struct(-bigint(aqi) AS negated_aqi, measured_at)")),
        )

    aqi_readings = air.where("aqi IS NOT NULL").select(
        "station_id", "measured_at", "aqi"
    )
    return apply_to_timelines(
        aqi_readings, ["station_id"], "measured_at", build_episodes
    ).selectExpr(
        "station_id",
        "first_at AS started_at",
        "last_at AS ended_at",
        "readings",
        "int(-peak.negated_aqi) AS peak_aqi",
        "peak.measured_at AS peak_at",
    )


def find_reporting_gaps(air: DataFrame) -> DataFrame:
    """Find gaps of at least two hours between a station's consecutive readings."""

    def add_previous_timestamp(readings: DataFrame, block: Column | None) -> DataFrame:
        return with_previous(
            readings, ["station_id"], ["measured_at"], block, ["measured_at"]
        )

    readings = air.select("station_id", "measured_at")
    gap_hours_sql = "bigint(CAST(measured_at - previous.measured_at AS INTERVAL HOUR))"
    return (
        apply_to_timelines(
            readings, ["station_id"], "measured_at", add_previous_timestamp
        )
        .selectExpr(
            "station_id",
            "previous.measured_at AS last_before",
            "measured_at AS first_after",
            f"{gap_hours_sql} - 1 AS missing_hours",
        )
        .where("missing_hours > 0")
    )
