"""Report queries over the warehouse views, for any SQL client; see `catalog.register_views`."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from siltworks.schemas import Table

POLLUTANTS_YEAR_ON_YEAR_SQL = """
SELECT *, try_divide(mean_value, previous_mean) AS ratio
FROM (
    SELECT country_code, month(measured_at) AS month_number, pollutant,
        count_if(is_current) AS readings,
        double(sum(value) FILTER (WHERE is_current)) / count_if(is_current) AS mean_value,
        count_if(NOT is_current) AS previous_readings,
        double(sum(value) FILTER (WHERE NOT is_current)) / count_if(NOT is_current) AS previous_mean
    FROM (
        SELECT *, year(measured_at) = :year AS is_current
        FROM air_history
        WHERE year(measured_at) IN (:year - 1, :year)
            AND month(measured_at) BETWEEN 3 * :quarter - 2 AND 3 * :quarter
    )
    UNPIVOT (value FOR pollutant IN (pm25, pm10, o3, no2, so2, co))
    GROUP BY country_code, month(measured_at), pollutant
)"""

METER_STATUS_SQL = """
SELECT meter_serial, timestamp_utc AS last_read_at, index_value,
    coalesce(days_read, 0) AS days_read, consumption, backflow_days, total_volume, worst_severity
FROM latest_meter_reading
LEFT JOIN (
    SELECT meter_serial, count(*) AS days_read, sum(consumption) AS consumption
    FROM daily_consumption
    WHERE day >= :first_day
    GROUP BY meter_serial
) USING (meter_serial)
FULL JOIN (
    SELECT meter_serial, backflow_days, total_volume, worst_severity
    FROM recent_backflow
    LEFT JOIN (
        SELECT meter_serial, max_by(severity, backflow_volume) AS worst_severity
        FROM backflow_severity
        WHERE backflow_date >= :first_day
        GROUP BY meter_serial
    ) USING (meter_serial)
) USING (meter_serial)"""


def pollutants_year_on_year(spark: SparkSession, year: int, quarter: int) -> DataFrame:
    """Compare a quarter's monthly means with the previous year's, by country and pollutant."""
    return spark.sql(POLLUTANTS_YEAR_ON_YEAR_SQL, {"year": year, "quarter": quarter})


def meter_status(spark: SparkSession, first_day: date) -> DataFrame:
    """Return each meter's latest reading, with its consumption and backflow since `first_day`."""
    return spark.sql(METER_STATUS_SQL, {"first_day": first_day})


def summarize_activity(spark: SparkSession, table: Table, since: datetime) -> DataFrame:
    """Return a time series' row, source and day counts and its time range, starting at `since`."""
    time_col = table.period.column
    return spark.sql(
        f"""SELECT count(*) AS row_count, count(DISTINCT {table.key[0]}) AS source_count,
            count(DISTINCT CAST({time_col} AS date)) AS day_count,
            CAST(min({time_col}) AS timestamp_ntz) AS first_at,
            CAST(max({time_col}) AS timestamp_ntz) AS last_at
        FROM {table.name}
        WHERE {time_col} >= TIMESTAMP_NTZ '{since}'"""
    )
