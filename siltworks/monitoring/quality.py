"""Data quality checks on landed and stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from siltworks.countries.lookups import join_country_columns
from siltworks.environment.air import MAX_AQI
from siltworks.feeds.readings import VALIDATION_ERRORS, Feed, parse_feed
from siltworks.operators.constraints import count_rule_violations
from siltworks.schemas import RUN_KEY

# Maps each rule name to a SQL predicate that is true when a stored air quality row violates it.
AIR_RULES = {
    "aqi_missing": "aqi IS NULL",
    "aqi_range": f"aqi NOT BETWEEN 0 AND {MAX_AQI}",
    "humidity_range": "humidity NOT BETWEEN 0 AND 100",
    "pollutant_negative": "least(pm25, pm10, o3, no2, so2, co) < 0",
    "position_missing": "latitude IS NULL OR longitude IS NULL",
    "position_range": "abs(latitude) > 90 OR abs(longitude) > 180",
    "city_missing": "coalesce(trim(city_name), '') = ''",
    "country_unknown": "code_iso3 IS NULL",
}


def validate_feed_constraints(responses: DataFrame, feed: Feed) -> DataFrame:
    """Count readings per run and validation error. Duplicate keys alone do not fail an append."""
    key_sql = ", ".join(feed.history.key)
    return (
        parse_feed(responses, feed)
        .select("response_id", *RUN_KEY, *feed.history.key, "faults")
        .distinct()
        .groupBy(lit(feed.name).alias("feed"), *RUN_KEY)
        .agg(
            expr("count(*) AS readings"),
            *(
                expr(f"count_if(array_contains(faults, '{name}')) AS {name}")
                for name in VALIDATION_ERRORS
            ),
            expr(f"count({key_sql}) - count(DISTINCT {key_sql}) AS repeated_keys"),
            expr("bool_and(size(faults) = 0) AS passes"),
        )
    )


def check_air_rules(air_history: DataFrame, countries: DataFrame) -> DataFrame:
    """Count the rows and stations that violate each rule in `AIR_RULES`."""
    air_with_country = join_country_columns(
        air_history, countries, "country_code", "code_iso3"
    )
    report = count_rule_violations(air_with_country, AIR_RULES, "station_id")
    return report.withColumnRenamed("entities", "stations")
