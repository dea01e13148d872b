"""Synthetic air quality readings at any scale, for testing partitioning, compaction and backfills.

Values are hashes of the row ID, so the output is deterministic across partitionings and retries.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from siltworks.functions.times import timestamp_ntz_literal
from siltworks.schemas import AIR_HISTORY
from siltworks.sources.store import build_conform_exprs

FIRST_STATION, STATIONS = 1_000, 20_000
# A prime stride, so consecutive rows cycle through every station before repeating.
STATION_STRIDE = 7_919
POLLUTANTS = ("pm25", "pm10", "o3", "no2", "so2", "co")

# The range of each generated measure.
VALUE_RANGES = {
    "latitude": (-60, 80),
    "longitude": (-170, 170),
    "aqi": (0, 401),
    "pm25": (0, 250),
    "pm10": (0, 300),
    "o3": (0, 200),
    "no2": (0, 200),
    "so2": (0, 50),
    "co": (0, 20),
    "temperature": (-15, 40),
    "humidity": (10, 100),
    "pressure": (950, 1050),
    "wind_speed": (0, 20),
}
# The fraction of nulls per column in a sparse table.
NULL_FRACTIONS = {
    "dominant_pollutant": 0.05,
    "pm25": 0.10,
    "pm10": 0.15,
    "o3": 0.20,
    "no2": 0.20,
    "so2": 0.25,
    "co": 0.30,
}


def air_series(
    spark: SparkSession, rows: int, until: datetime, days: int = 1_440, seed: int = 0
) -> DataFrame:
    """Generate non-null readings spread evenly over all stations and the hours before `until`."""
    keys = spark.range(1, rows + 1).selectExpr(
        "id",
        f"id % {24 * days} AS hours_ago",
        f"id * {STATION_STRIDE} % {STATIONS} AS station",
    )
    return _readings(keys, until, seed, null_shares={})


def sparse_air(
    spark: SparkSession, rows: int, until: datetime, days: int = 30, seed: int = 0
) -> DataFrame:
    """Generate readings with nulls at random hours and stations. Duplicate keys are possible."""
    keys = spark.range(1, rows + 1).selectExpr(
        "id",
        f"int({_build_uniform_sql('hours_ago', seed)} * {24 * days}) AS hours_ago",
        f"int({_build_uniform_sql('station', seed)} * {STATIONS}) AS station",
    )
    return _readings(keys, until, seed, NULL_FRACTIONS)


def _readings(
    keys: DataFrame, until: datetime, seed: int, null_shares: Mapping[str, float]
) -> DataFrame:
    exprs = {
        name: f"{low} + {_build_uniform_sql(name, seed)} * {high - low}"
        for name, (low, high) in VALUE_RANGES.items()
    }
    pollutant_index = (
        f"int({_build_uniform_sql('dominant_pollutant', seed)} * {len(POLLUTANTS)})"
    )
    exprs["dominant_pollutant"] = f"array{POLLUTANTS}[{pollutant_index}]"
    for name, fraction in null_shares.items():
        exprs[name] = (
            f"IF({_build_uniform_sql(f'no {name}', seed)} < {fraction}, NULL, {exprs[name]})"
        )
    last_hour = until.replace(minute=0, second=0, microsecond=0)
    return keys.select(
        "id",
        (
            timestamp_ntz_literal(last_hour)
            - expr("make_dt_interval(0, int(hours_ago))")
        ).alias("measured_at"),
        expr(f"{FIRST_STATION} + station AS station_id"),
        expr("concat('City-', station DIV 25 + 1) AS city_name"),
        expr("concat('X', chr(ascii('A') + station DIV 1000)) AS country_code"),
        *(expr(f"{sql} AS {name}") for name, sql in exprs.items()),
        lit(f"generated_{until:%Y%m%d_%H%M%S}").alias("execution_id"),
        timestamp_ntz_literal(until).alias("loaded_at"),
    ).selectExpr(*build_conform_exprs(AIR_HISTORY))


def _build_uniform_sql(salt: str, seed: int) -> str:
    """Build SQL for a uniform value in [0, 1) that is independent for each row and salt."""
    return f"(pmod(xxhash64(id, '{salt}', {seed}), {2**53}) / {2**53})"
