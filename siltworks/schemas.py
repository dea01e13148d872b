"""Schema definitions for the warehouse tables. Schemas are never inferred from data."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property
from typing import Literal

# A run is one execution of the polling schedule. Runs are applied in the order of this key.
RUN_KEY = ("run_ts", "execution_id")
BUCKET_COLUMN = "bucket"


@dataclass(frozen=True)
class TimePartitioning:
    """Partitioning by the calendar month or date of a time column."""

    unit: Literal["month", "date"]
    column: str
    # The column's granularity, set only if all values fall on whole days or hours.
    step: Literal["1 day", "1 hour"] | None = None

    @property
    def start_sql(self) -> str:
        """SQL expression for the first day of a row's period."""
        date_sql = f"CAST({self.column} AS date)"
        return f"trunc({date_sql}, 'month')" if self.unit == "month" else date_sql

    def start_of(self, day: date) -> date:
        return day.replace(day=1) if self.unit == "month" else day


@dataclass(frozen=True)
class Table:
    """A table's name, columns, business key, partitioning and string length limits."""

    name: str
    schema: str
    key: tuple[str, ...] = ()
    period: TimePartitioning | None = None
    max_chars: Mapping[str, int] = field(default_factory=dict)
    # If set, changes are appended, and only the latest row per key by these columns is current.
    latest_by: tuple[str, ...] = ()
    # A table without a period may be hash-partitioned by its key into this many buckets.
    buckets: int = 0
    # Extra columns in which loads record the source of each row. Exposed only by `traced`.
    lineage: str = ""

    @cached_property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in re.split(r",\s+", self.schema.strip()))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def partitioning(self) -> dict[str, str]:
        """The partition column's name mapped to its SQL expression; empty if unpartitioned."""
        if self.buckets:
            return {
                BUCKET_COLUMN: f"int(pmod(xxhash64({', '.join(self.key)}), {self.buckets}))"
            }
        return {self.period.unit: self.period.start_sql} if self.period else {}

    @property
    def partition_sql(self) -> str:
        """SQL expression for a row's partition value, which is null in an unpartitioned table."""
        return next(iter(self.partitioning.values()), "date(NULL)")

    @property
    def layout(self) -> list[str]:
        """The sort order of stored rows: the partition column, if any, then the key."""
        return [*self.partitioning, *self.key]

    @property
    def traced(self) -> Table:
        """This table with its `lineage` columns. Any rewrite of stored rows must read from it."""
        if not self.lineage:
            return self
        return replace(self, schema=f"{self.schema}, {self.lineage}", lineage="")

    def columns_except(self, *names: str) -> list[str]:
        return [column for column in self.types if column not in names]

    def schema_of(self, *names: str) -> str:
        """Return the DDL for the given columns, for use in derived tables."""
        return ", ".join(f"{name} {self.types[name]}" for name in names)

    def narrowed(self, *names: str) -> Table:
        """Return a copy of this table with its schema pruned to the given columns."""
        return replace(self, schema=self.schema_of(*names))


# Landing tables for API calls. Rows with the same response_id are duplicates.

COUNTRY_RESPONSES = Table(
    "country_responses",
    """response_id bigint, execution_id string, run_ts timestamp_ntz, field_set string,
    region_name string, url string, status int, ok boolean, elapsed_ms bigint, body string""",
    key=("response_id",),
    period=TimePartitioning("date", "run_ts"),
)
FEED_RESPONSES = Table(
    "feed_responses",
    """response_id bigint, execution_id string, run_ts timestamp_ntz, feed string,
    country_code string, city string, url string, status int, ok boolean, elapsed_ms bigint,
    body string""",
    key=("response_id",),
    period=TimePartitioning("date", "run_ts"),
)
LOOKUP_REQUESTS = Table(
    "lookup_requests",
    """request_id bigint, requested_at timestamp_ntz, kind string, term string,
    station_id bigint, lat1 double, lng1 double, lat2 double, lng2 double""",
    key=("request_id",),
)

# Entity history tables: one current row per key, with the number of times it was loaded.

VERSION_COLUMNS = ("first_loaded_at", "last_updated_at", "version")
_VERSION_SCHEMA = (
    "first_loaded_at timestamp_ntz, last_updated_at timestamp_ntz, version int"
)

COUNTRIES = Table(
    "countries",
    f"""id bigint, code_iso2 string, code_iso3 string, code_numeric string, name_common string,
    name_official string, name_native string, capital array<string>, region string,
    subregion string, latitude decimal(10,6), longitude decimal(10,6), area decimal(15,2),
    landlocked boolean, population bigint, languages string, currencies string,
    timezones array<string>, borders array<string>, flag_emoji string, flag_svg string,
    independent boolean, un_member boolean, {_VERSION_SCHEMA}""",
    key=("code_iso3",),
)
REGION_STATS = Table(
    "region_stats",
    f"""id bigint, region string, total_countries int, total_population bigint,
    avg_population bigint, total_area decimal(15,2), landlocked_count int,
    independent_count int, un_member_count int, {_VERSION_SCHEMA}""",
    key=("region",),
)

# Time series history tables: one row per location and timestamp.

_LINEAGE_SCHEMA = "origin string, response_id bigint"

WEATHER_HISTORY = Table(
    "weather_history",
    """id bigint, measured_at timestamp_ntz, country string, city string,
    latitude decimal(10,6), longitude decimal(10,6), temperature decimal(5,2),
    humidity decimal(5,2), precipitation decimal(7,2), wind_speed decimal(6,2),
    weather_code int, execution_id string, loaded_at timestamp_ntz""",
    key=("city", "measured_at"),
    period=TimePartitioning("month", "measured_at"),
    max_chars={"country": 100, "city": 100},
    lineage=_LINEAGE_SCHEMA,
)
AIR_HISTORY = Table(
    "air_history",
    """id bigint, measured_at timestamp_ntz, station_id bigint, city_name string,
    country_code string, latitude decimal(10,6), longitude decimal(10,6), aqi int,
    dominant_pollutant string, pm25 decimal(10,2), pm10 decimal(10,2), o3 decimal(10,2),
    no2 decimal(10,2), so2 decimal(10,2), co decimal(10,2), temperature decimal(5,2),
    humidity decimal(5,2), pressure decimal(7,2), wind_speed decimal(6,2),
    execution_id string, loaded_at timestamp_ntz""",
    key=("station_id", "measured_at"),
    period=TimePartitioning("month", "measured_at"),
    max_chars={"city_name": 100, "country_code": 2, "dominant_pollutant": 10},
    lineage=_LINEAGE_SCHEMA,
)

HISTORY_TABLES = (COUNTRIES, REGION_STATS, WEATHER_HISTORY, AIR_HISTORY)

# Water meter staging tables: extracts are stored as received, so keys may be null or duplicated.

_EXTRACT_SCHEMA = "id bigint, execution_id string, extracted_at timestamp_ntz"

TELEMETRY = Table(
    "telemetry",
    f"""{_EXTRACT_SCHEMA}, meter_serial string, timestamp_iso string, timestamp_utc timestamp_ntz,
    index_value bigint, index_value_str string, date_from string, date_to string""",
    key=("meter_serial", "timestamp_utc"),
    period=TimePartitioning("date", "timestamp_utc"),
    max_chars={"meter_serial": 50, "timestamp_iso": 50, "index_value_str": 50},
)
PERIODIC_INDICES = Table(
    "periodic_indices",
    f"{_EXTRACT_SCHEMA}, meter_serial string, timestamp_utc timestamp_ntz, index_value bigint",
    key=("meter_serial", "timestamp_utc"),
    period=TimePartitioning("date", "timestamp_utc"),
    max_chars={"meter_serial": 50},
)
MANUAL_READS = Table(
    "manual_reads",
    f"""{_EXTRACT_SCHEMA}, meter_serial string, timestamp_iso string, timestamp_utc timestamp_ntz,
    index_value bigint, read_comment string""",
    key=("meter_serial", "timestamp_utc"),
    period=TimePartitioning("month", "timestamp_utc"),
    max_chars={"meter_serial": 50, "timestamp_iso": 50},
)
DAILY_BACKFLOW = Table(
    "daily_backflow",
    f"""{_EXTRACT_SCHEMA}, meter_serial string, backflow_date date, last_index bigint,
    backflow_volume decimal(15,3), backflow_count int""",
    key=("meter_serial", "backflow_date"),
    period=TimePartitioning("month", "backflow_date", step="1 day"),
    max_chars={"meter_serial": 50},
)
METER_ALARMS = Table(
    "meter_alarms",
    f"""{_EXTRACT_SCHEMA}, meter_serial string, alarm_date date, alarm_types array<string>,
    date_from string, date_to string""",
    key=("meter_serial", "alarm_date"),
    period=TimePartitioning("month", "alarm_date", step="1 day"),
    max_chars={"meter_serial": 50},
)
NETWORK_ALARMS = Table(
    "network_alarms",
    f"""{_EXTRACT_SCHEMA}, meter_serial string, alarm_date date, alarm_type string,
    alarm_description string""",
    key=("meter_serial", "alarm_date", "alarm_type"),
    period=TimePartitioning("month", "alarm_date", step="1 day"),
    max_chars={"meter_serial": 50, "alarm_type": 100},
)
METERS = Table(
    "meters",
    f"""{_EXTRACT_SCHEMA}, meter_serial string, account_ref string, meter_format string, units string,
    collection_method string, installation_date string, route_code string, raw_data string""",
    key=("meter_serial",),
    max_chars={
        "meter_serial": 50,
        "account_ref": 50,
        "meter_format": 20,
        "units": 20,
        "collection_method": 50,
        "installation_date": 20,
        "route_code": 50,
    },
)
ROUTES = Table(
    "routes",
    f"""{_EXTRACT_SCHEMA}, route_code string, route_name string, meter_serials array<string>,
    raw_data string""",
    key=("route_code",),
    max_chars={"route_code": 50, "route_name": 255},
)
ACCOUNTS = Table(
    "accounts",
    f"""{_EXTRACT_SCHEMA}, account_ref string, account_name string, address string,
    address_postcode string, phone_number string, customer_email string, raw_data string""",
    key=("account_ref",),
    max_chars={
        "account_ref": 50,
        "account_name": 255,
        "address_postcode": 20,
        "phone_number": 50,
        "customer_email": 255,
    },
)

METER_TABLES = (
    ROUTES,
    METERS,
    ACCOUNTS,
    MANUAL_READS,
    TELEMETRY,
    METER_ALARMS,
    PERIODIC_INDICES,
    DAILY_BACKFLOW,
    NETWORK_ALARMS,
)
