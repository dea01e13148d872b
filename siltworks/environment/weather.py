"""Analytics over the weather time series. Weather timestamps are in UTC."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, row_number

from siltworks.countries.lookups import join_country_columns
from siltworks.functions.statistics import decimal_mean
from siltworks.functions.times import truncate_to_day, parse_utc_offset
from siltworks.operators.asof import asof_join

MAX_WEATHER_AGE = timedelta(hours=2)


def average_temperature_by_country(weather_df: DataFrame) -> DataFrame:
    """Return the mean temperature per country, weighting all readings equally."""
    return weather_df.groupBy("country").agg(
        decimal_mean("temperature").alias("avg_temperature"),
        count("temperature").alias("temperature_count"),
    )


def newest(weather_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest `limit` readings across all cities, ranked after the limit is applied."""
    sort_cols = [desc("measured_at"), "city"]
    readings_df = weather_df.select("city", "measured_at", "temperature", "humidity")
    recency = row_number().over(Window.orderBy(*sort_cols))
    return (
        readings_df.orderBy(*sort_cols)
        .limit(limit)
        .select(recency.alias("recency"), "*")
    )


def aggregate_daily_by_region(
    weather_df: DataFrame, countries_df: DataFrame
) -> DataFrame:
    """Aggregate weather readings by region and day. Unmatched countries get a null region."""
    return (
        join_country_columns(weather_df, countries_df, "country", "region")
        .groupBy("region", truncate_to_day("measured_at").alias("day"))
        .agg(
            count("*").alias("readings"),
            count_distinct("city").alias("cities"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            decimal_mean("temperature").alias("avg_temperature"),
            F.sum("precipitation").alias("total_precipitation"),
            F.max("wind_speed").alias("max_wind_speed"),
        )
    )


def join_weather_to_air(
    air_df: DataFrame, weather_df: DataFrame, countries_df: DataFrame
) -> DataFrame:
    """As-of join each air reading, in UTC, to its city's latest weather in the prior two hours.

    Station timestamps are assumed to be in the first time zone listed for their country.
    """
    timezones_df = countries_df.selectExpr(
        "code_iso2",
        "code_iso3",
        """CASE WHEN get(timezones, 0) = 'UTC' THEN '+00:00'
        WHEN get(timezones, 0) LIKE 'UTC%' THEN substring(get(timezones, 0), 4) END AS zone""",
    ).withColumn("ahead_of_utc", parse_utc_offset("zone"))
    air_utc_df = join_country_columns(
        air_df, timezones_df, "country_code", "ahead_of_utc"
    ).selectExpr(
        "station_id",
        "measured_at",
        "aqi",
        "measured_at - ahead_of_utc AS measured_utc",
        "city_name AS city",
    )
    city_weather_df = weather_df.selectExpr(
        "city",
        "measured_at AS weather_at",
        "temperature",
        "precipitation",
        "wind_speed",
    )
    joined_df = asof_join(
        air_utc_df,
        city_weather_df,
        ["city"],
        "measured_utc",
        "weather_at",
        within=MAX_WEATHER_AGE,
        spread_by=["station_id", "measured_at"],
    )
    return joined_df.select(
        "station_id", "measured_at", "aqi", "measured_utc", "before.*"
    )
