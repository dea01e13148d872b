"""Air quality, station and weather reports. Each takes a Spark session and a data directory."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from siltworks.environment import air, models, weather
from siltworks.functions.times import DEFAULT_AS_OF
from siltworks.schemas import AIR_HISTORY, COUNTRIES, LOOKUP_REQUESTS, WEATHER_HISTORY
from siltworks.sources.tables import read_table, read_tables

# The period before `as_of` that is excluded from training and used to evaluate the models.
HOLDOUT_PERIOD = timedelta(days=3)


def hourly_city_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean AQI and measurement count per city and hour."""
    return air.aggregate_hourly_by_city(read_table(spark, data_dir, AIR_HISTORY))


def country_aqi_30_days(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the mean and peak AQI per country, starting 30 days before `as_of`."""
    return air.aggregate_by_country(
        read_table(spark, data_dir, AIR_HISTORY, as_of - timedelta(days=30))
    )


def cleanest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by mean AQI, lowest (cleanest) first."""
    return air.rank_cities_by_aqi(read_table(spark, data_dir, AIR_HISTORY))


def aqi_health_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each city's readings in each health band."""
    return air.count_by_health_band(read_table(spark, data_dir, AIR_HISTORY))


def aqi_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of AQI per country and month."""
    return air.compute_monthly_percentiles(read_table(spark, data_dir, AIR_HISTORY))


def latest_air_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest air readings inserted by each run."""
    return air.get_latest_per_run(read_table(spark, data_dir, AIR_HISTORY))


def air_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each air reading with its country's attributes."""
    return air.with_country_attributes(
        *read_tables(spark, data_dir, AIR_HISTORY, COUNTRIES)
    )


def rolling_24h_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each air reading with its station's trailing 24-hour mean and peak AQI."""
    return air.with_rolling_24h_aqi(read_table(spark, data_dir, AIR_HISTORY))


def unhealthy_air_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's continuous periods with an AQI above 150."""
    return air.find_unhealthy_episodes(read_table(spark, data_dir, AIR_HISTORY))


def station_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each station's hourly time series that need backfilling."""
    return air.find_reporting_gaps(read_table(spark, data_dir, AIR_HISTORY))


def country_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperature per country."""
    return weather.average_temperature_by_country(
        read_table(spark, data_dir, WEATHER_HISTORY)
    )


def latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest weather readings."""
    return weather.newest(read_table(spark, data_dir, WEATHER_HISTORY))


def daily_weather_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather readings by region and day."""
    return weather.aggregate_daily_by_region(
        *read_tables(spark, data_dir, WEATHER_HISTORY, COUNTRIES)
    )


def air_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each air reading with its UTC timestamp and its city's weather as of that time."""
    tables = read_tables(spark, data_dir, AIR_HISTORY, WEATHER_HISTORY, COUNTRIES)
    return weather.join_weather_to_air(*tables)


def forecast_next_hour_aqi(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast next-hour AQI for the three-day holdout period, training on earlier data."""
    return models.forecast_next_hour(
        read_table(spark, data_dir, AIR_HISTORY), as_of - HOLDOUT_PERIOD
    )


def estimate_missing_pm25(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate pm25 where it is missing and, for validation, over the three-day holdout period."""
    return models.estimate_pm25(
        read_table(spark, data_dir, AIR_HISTORY), as_of - HOLDOUT_PERIOD
    )
