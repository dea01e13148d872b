"""Poll the country, weather and air APIs for one run and write all responses to landing tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit

from siltworks.countries.lookups import get_capitals
from siltworks.feeds.countries import (
    POLITICAL,
    REGION,
    STAGED_FIELD_SETS,
    WIDE,
    FieldSet,
)
from siltworks.feeds.readings import AIR, WEATHER
from siltworks.functions.times import timestamp_ntz_literal
from siltworks.operators.keyed import key_not_null_sql, last_per_key, with_ids
from siltworks.plans.cycle import run_cycle
from siltworks.plans.lineage import get_revisions
from siltworks.plans.runs import LoadReport
from siltworks.schemas import (
    COUNTRIES,
    COUNTRY_RESPONSES,
    FEED_RESPONSES,
    WEATHER_HISTORY,
    Table,
)
from siltworks.session import run_concurrently, new_scratch_path, create_local_df
from siltworks.sources.http import Client
from siltworks.sources.landing import MALFORMED_LINES, read_json_lines
from siltworks.sources.store import TableSet, build_conform_exprs

# Polled on every run, in addition to the regions and weather places already in the warehouse.
DEFAULT_REGIONS = ("africa", "americas", "asia", "europe", "oceania")
DEFAULT_PLACES = (
    ("ES", "Madrid", 40.4168, -3.7038),
    ("FR", "Paris", 48.8566, 2.3522),
    ("DE", "Berlin", 52.5200, 13.4050),
    ("IT", "Rome", 41.9028, 12.4964),
    ("PT", "Lisbon", 38.7223, -9.1393),
    ("GB", "London", 51.5074, -0.1278),
    ("US", "Washington", 38.9072, -77.0369),
    ("CN", "Beijing", 39.9042, 116.4074),
    ("JP", "Tokyo", 35.6762, 139.6503),
    ("BR", "Brasilia", -15.8267, -47.9218),
)
PLACE_SCHEMA = "country string, city string, latitude double, longitude double"
_PLACE_COLUMNS = ("country", "city", "latitude", "longitude")
# Latest coordinates of each city in the weather history, so polls avoid scanning the history.
WEATHER_PLACES = Table(
    "weather_places",
    WEATHER_HISTORY.schema_of(*_PLACE_COLUMNS, "measured_at"),
    key=("city",),
)

_LAST_RESPONSE_MARKER = "response_id"


@dataclass(frozen=True)
class Service:
    """A service's base URL and the client that handles its credentials, quota and retry policy.

    `progress` is a persistent checkpoint directory for one run's responses. When an interrupted
    run is polled again, only requests without a saved response are sent.
    """

    base_url: str
    client: Client
    progress: str | None = None

    def call(self, requests_df: DataFrame) -> DataFrame:
        """Send requests whose `path` column is relative to the base URL."""
        url = concat(lit(self.base_url.rstrip("/")), col("path"))
        responses_dir = self.progress or new_scratch_path(
            requests_df.sparkSession, "answers"
        )
        return self.client.send(
            requests_df.withColumn("url", url).drop("path"), responses_dir
        )


@dataclass(frozen=True)
class Services:
    """The three services that a run polls."""

    countries: Service
    weather: Service
    air: Service


def regions_to_poll(
    countries_df: DataFrame, requested_regions: Sequence[str] = DEFAULT_REGIONS
) -> DataFrame:
    """Return the requested regions plus those of the stored countries, as `region_name`."""
    requested_df = create_local_df(
        countries_df.sparkSession,
        "region string",
        [{"region": r} for r in requested_regions],
    )
    regions_df = requested_df.union(countries_df.select("region"))
    return (
        regions_df.selectExpr("lower(region) AS region_name")
        .where("region_name <> ''")
        .distinct()
    )


def places_to_poll(
    weather_df: DataFrame, requested_df: DataFrame | None = None
) -> DataFrame:
    """Return the requested places (ten capitals by default) plus all other cities in `weather_df`.

    Requested cities use the supplied coordinates; the others use their latest known coordinates.
    """
    if requested_df is None:
        rows = [
            dict(zip(_PLACE_COLUMNS, place, strict=True)) for place in DEFAULT_PLACES
        ]
        requested_df = create_local_df(weather_df.sparkSession, PLACE_SCHEMA, rows)
    conformed_df = requested_df.selectExpr(
        *build_conform_exprs(WEATHER_HISTORY.narrowed(*_PLACE_COLUMNS))
    ).distinct()
    other_cities_df = _get_latest_coordinates(weather_df).join(
        conformed_df, "city", "left_anti"
    )
    return conformed_df.unionByName(other_cities_df.select(*_PLACE_COLUMNS))


def refresh_weather_places(spark: SparkSession, warehouse: str) -> DataFrame:
    """Incrementally refresh `WEATHER_PLACES` from new weather history rows and return it.

    The full history is rescanned only after an import or a backfill.
    """
    history_snapshot = TableSet(spark, warehouse, WEATHER_HISTORY).snapshot()
    last_rewrite_version = max(
        [
            history_snapshot.replaced_in(WEATHER_HISTORY),
            *get_revisions(history_snapshot).values(),
        ]
    )
    markers = {
        "rewritten": last_rewrite_version,
        "id": history_snapshot.max_id(WEATHER_HISTORY),
    }
    with TableSet(spark, warehouse, WEATHER_PLACES).transaction() as transaction:
        if transaction.marks != markers:
            source_df = history_snapshot.read(WEATHER_HISTORY)
            if transaction.marks.get("rewritten") == last_rewrite_version:
                new_rows_df = source_df.where(col("id") > transaction.marks["id"])
                source_df = transaction.read(WEATHER_PLACES).union(
                    new_rows_df.select(*WEATHER_PLACES.columns)
                )
            transaction.replace(WEATHER_PLACES, _get_latest_coordinates(source_df))
            transaction.marks.update(markers)
        return transaction.read(WEATHER_PLACES)


def _get_latest_coordinates(weather_df: DataFrame) -> DataFrame:
    with_coordinates_df = weather_df.where(key_not_null_sql(["latitude", "longitude"]))
    return last_per_key(
        with_coordinates_df,
        ["city"],
        ["measured_at"],
        WEATHER_PLACES.columns_except("city"),
    )


def build_country_requests(regions_df: DataFrame) -> DataFrame:
    """Build one all-countries request per field set, and one request per region's countries."""

    def build_fields_query(field_set: FieldSet) -> str:
        return f"?fields={','.join(field_set.members)}"

    global_requests_sql = ", ".join(
        f"struct('{field_set.name}' AS field_set, '/all{build_fields_query(field_set)}' AS path)"
        for field_set in (*STAGED_FIELD_SETS, POLITICAL, WIDE)
    )
    path = concat(
        lit("/region/"),
        _encode_path_segment("region_name"),
        lit(build_fields_query(REGION)),
    )
    return regions_df.select(
        lit(REGION.name).alias("field_set"), "region_name", path.alias("path")
    ).unionByName(
        regions_df.sparkSession.range(1).selectExpr(
            f"inline(array({global_requests_sql}))"
        ),
        allowMissingColumns=True,
    )


def build_weather_requests(places: DataFrame) -> DataFrame:
    """Build one current-weather request per place, with times in UTC."""
    json_paths = [
        path for column, path in WEATHER.paths.items() if column != "measured_at"
    ]
    current_fields = ",".join(
        path.partition(".")[2] for path in json_paths if path.startswith("current.")
    )
    return places.selectExpr(
        f"'{WEATHER.name}' AS feed",
        "country AS country_code",
        "city",
        f"""concat('/forecast?latitude=', latitude, '&longitude=', longitude,
        '&current={current_fields}&timezone=UTC') AS path""",
    )


def build_air_requests(countries_df: DataFrame) -> DataFrame:
    """Build one station feed request per stored capital."""
    return get_capitals(countries_df).select(
        lit(AIR.name).alias("feed"),
        col("code_iso2").alias("country_code"),
        col("capital").alias("city"),
        concat(lit("/feed/"), _encode_path_segment("capital"), lit("/")).alias("path"),
    )


def _encode_path_segment(column: str) -> Column:
    return expr(f"replace(url_encode({column}), '+', '%20')")


def poll(
    services: Services,
    landing: str,
    countries_df: DataFrame,
    places: DataFrame,
    run_ts: datetime,
    execution_id: str | None = None,
    regions: Sequence[str] = DEFAULT_REGIONS,
    with_air: bool = True,
) -> dict[str, int]:
    """Call the services concurrently and land the responses as one run; return counts per table.

    Failed calls are landed too. The write to each table is atomic.
    """
    spark = countries_df.sparkSession
    country_responses_df, *feed_response_dfs = run_concurrently(
        spark,
        partial(
            services.countries.call,
            build_country_requests(regions_to_poll(countries_df, regions)),
        ),
        partial(services.weather.call, build_weather_requests(places)),
        *(
            [partial(services.air.call, build_air_requests(countries_df))]
            if with_air
            else []
        ),
    )
    land_responses = partial(_land_responses, landing, run_ts, execution_id)
    table_counts = run_concurrently(
        spark,
        partial(land_responses, COUNTRY_RESPONSES, country_responses_df),
        partial(
            land_responses,
            FEED_RESPONSES,
            reduce(DataFrame.unionByName, feed_response_dfs),
        ),
    )
    return dict(table_counts)


def poll_and_load(
    services: Services,
    landing: str,
    warehouse: str,
    places: DataFrame,
    run_ts: datetime,
    execution_id: str | None = None,
    **cycle_options: Any,
) -> dict[str, LoadReport]:
    """Execute one scheduled run end to end: `poll`, then `run_cycle`.

    The air service is polled only after the run's country merge, so it uses the latest capitals.
    """
    spark = places.sparkSession
    country_tables = TableSet(spark, warehouse, COUNTRIES)

    def poll_air() -> None:
        responses_df = services.air.call(build_air_requests(country_tables.read()))
        _land_responses(landing, run_ts, execution_id, FEED_RESPONSES, responses_df)

    poll(
        services,
        landing,
        country_tables.read(),
        places,
        run_ts,
        execution_id,
        with_air=False,
    )
    return run_cycle(
        spark, landing, warehouse, before={"air": poll_air}, **cycle_options
    )


def _land_responses(
    landing: str,
    run_ts: datetime,
    execution_id: str | None,
    table: Table,
    answers: DataFrame,
) -> tuple[str, int]:
    run_columns = {
        "run_ts": timestamp_ntz_literal(run_ts),
        "execution_id": lit(execution_id or f"manual_{run_ts:%Y%m%d_%H%M%S}"),
    }
    request_columns = [
        column for column in ("url", "country_code", "city") if column in table.columns
    ]
    with TableSet(answers.sparkSession, landing, table).transaction() as transaction:
        last_response_id = transaction.marks.get(_LAST_RESPONSE_MARKER, 0)
        with_ids_df = with_ids(
            answers, request_columns, last_response_id
        ).withColumnRenamed("id", "response_id")
        write_metrics = transaction.append(
            table, with_ids_df.withColumns(run_columns), last="max(response_id)"
        )
        transaction.marks[_LAST_RESPONSE_MARKER] = (
            write_metrics["last"] or last_response_id
        )
    return table.name, write_metrics["written"]


def land_files(
    spark: SparkSession, source_dir: str, landing: str, table: Table
) -> dict[str, int]:
    """Land deduplicated JSON Lines responses and quarantine malformed lines; return both counts.

    The files supply their own response ids, so landing them again only adds exact duplicates.
    """
    records_df, malformed_df = read_json_lines(spark, source_dir, table)
    with TableSet(spark, landing, table).transaction() as transaction:
        landed_metrics, malformed_metrics = run_concurrently(
            spark,
            partial(
                transaction.append,
                table,
                records_df.distinct(),
                last="max(response_id)",
            ),
            partial(transaction.append, MALFORMED_LINES, malformed_df),
        )
        last_response_id = transaction.marks.get(_LAST_RESPONSE_MARKER, 0)
        transaction.marks[_LAST_RESPONSE_MARKER] = max(
            last_response_id, landed_metrics["last"] or 0
        )
    return {
        table.name: landed_metrics["written"],
        MALFORMED_LINES.name: malformed_metrics["written"],
    }
