"""Parse and validate weather and air quality readings from API responses."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from siltworks.functions.documents import (
    ANY_OBJECT_TYPE,
    Field,
    json_cast_sql,
    once,
    parse_json,
    record_schema,
    typed_columns,
)
from siltworks.schemas import AIR_HISTORY, RUN_KEY, WEATHER_HISTORY, Table

# Reasons a reading can fail validation against its history table's schema.
VALIDATION_ERRORS = ("missing_key", "unreadable", "too_long", "too_large")


@dataclass(frozen=True)
class Feed:
    """Mapping from an API's responses to rows of a history table.

    `paths` maps columns to JSON paths in the body, and `from_request` to columns of the response
    row. `outcomes` lists, in order, the SQL conditions where a successful call yields no reading.
    """

    name: str
    history: Table
    paths: Mapping[str, str]
    from_request: Mapping[str, str]
    outcomes: Mapping[str, str]

    def fields(self, *columns: str) -> list[Field]:
        """Return the field definitions for the given body columns (default: all)."""
        types = self.history.types
        return [
            Field(name, self.paths[name], types[name]) for name in columns or self.paths
        ]


WEATHER = Feed(
    "weather",
    WEATHER_HISTORY,
    paths={
        "latitude": "latitude",
        "longitude": "longitude",
        "measured_at": "current.time",
        "temperature": "current.temperature_2m",
        "humidity": "current.relative_humidity_2m",
        "precipitation": "current.precipitation",
        "wind_speed": "current.wind_speed_10m",
        "weather_code": "current.weather_code",
    },
    from_request={"city": "city", "country": "country_code"},
    outcomes={},
)
AIR = Feed(
    "air",
    AIR_HISTORY,
    paths={
        "station_id": "data.idx",
        "measured_at": "data.time.s",
        "city_name": "data.city.name",
        "latitude": "data.city.geo[0]",
        "longitude": "data.city.geo[1]",
        "aqi": "data.aqi",
        "dominant_pollutant": "data.dominentpol",
        "pm25": "data.iaqi.pm25.v",
        "pm10": "data.iaqi.pm10.v",
        "o3": "data.iaqi.o3.v",
        "no2": "data.iaqi.no2.v",
        "so2": "data.iaqi.so2.v",
        "co": "data.iaqi.co.v",
        "temperature": "data.iaqi.t.v",
        "humidity": "data.iaqi.h.v",
        "pressure": "data.iaqi.p.v",
        "wind_speed": "data.iaqi.w.v",
    },
    from_request={"country_code": "country_code"},
    outcomes={
        "not_json": "record IS NULL",
        "no_data": f"(size({json_cast_sql(ANY_OBJECT_TYPE, '.data')}) > 0) IS NOT TRUE",
        "no_aqi": f"{json_cast_sql('string', '.data.aqi')} = '-'",
        "no_time": "coalesce(record.data.time.s, '') = ''",
    },
)
FEEDS = (WEATHER, AIR)


def classify_responses(
    responses: DataFrame, feed: Feed, fields: Sequence[Field] = ()
) -> DataFrame:
    """Label the feed's responses with an `outcome`: 'reading', or the reason there is none.

    The `record` struct holds the raw values of the given fields. Duplicate responses are kept.
    """
    schema = record_schema([*feed.fields("measured_at"), *fields])
    rules = {"call_failed": "NOT ok", **feed.outcomes}
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in rules.items()
    )
    return (
        parse_json(responses.where(f"feed = '{feed.name}'"), "body")
        .selectExpr("*", once(json_cast_sql(schema), "record"))
        .selectExpr(
            "* EXCEPT (parsed)", f"CASE {when_clauses} ELSE 'reading' END AS outcome"
        )
    )


def parse_feed(responses: DataFrame, feed: Feed) -> DataFrame:
    """Parse responses into one row per reading, without deduplicating.

    Each row has the response ID, run key, history table columns and `faults`, an array of
    validation errors that is empty for a valid reading.
    """
    fields = feed.fields()
    key_fields = [field for field in fields if field.column in feed.history.key]
    missing_key = " OR ".join(f"{field.raw_sql} IS NULL" for field in key_fields)
    too_long = " OR ".join(
        f"length({name}) > {n}" for name, n in feed.history.max_chars.items()
    )
    checks = [
        f"IF({missing_key}, 'missing_key', NULL)",
        f"IF({too_long}, 'too_long', NULL)",
        *(field.fault_sql for field in fields),
    ]
    errors_sql = f"array_intersect(array{VALIDATION_ERRORS}, array_compact(array({', '.join(checks)})))"
    return (
        classify_responses(responses, feed, fields)
        .where("outcome = 'reading'")
        .selectExpr(
            "response_id",
            *RUN_KEY,
            "record",
            *(f"{source} AS {column}" for column, source in feed.from_request.items()),
            *typed_columns(fields),
            "run_ts AS loaded_at",
        )
        .selectExpr("* EXCEPT (record)", f"{errors_sql} AS _faults")
        .selectExpr("* EXCEPT (_faults)", once("_faults", "faults"))
    )


def get_valid_readings(readings_df: DataFrame) -> DataFrame:
    """Return the readings that passed validation."""
    return readings_df.where("size(faults) = 0").drop("faults")


def get_invalid_readings(readings_df: DataFrame) -> DataFrame:
    """Return the response ID, run key and `reason` of each reading that failed validation."""
    return readings_df.where("size(faults) > 0").selectExpr(
        "response_id", *RUN_KEY, "array_join(faults, ',') AS reason"
    )
