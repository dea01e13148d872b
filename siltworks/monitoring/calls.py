"""API call metrics. Responses that landed more than once are deduplicated."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from siltworks.countries.lookups import get_capitals
from siltworks.feeds.calls import normalize_responses
from siltworks.feeds.countries import FIELDS
from siltworks.feeds.readings import AIR, WEATHER, classify_responses
from siltworks.functions.documents import (
    Field,
    json_cast_sql,
    parse_json,
    record_schema,
)
from siltworks.functions.statistics import percentile_columns
from siltworks.functions.times import parse_utc_offset
from siltworks.schemas import RUN_KEY


def run_summary(country_responses: DataFrame, feed_responses: DataFrame) -> DataFrame:
    """Summarize calls, errors, records, distinct countries, duration and status by run and task."""
    code_field = FIELDS["code_iso3"]
    country_codes_sql = f"transform({json_cast_sql(f'array<{record_schema([code_field])}>')}, record -> {code_field.value_sql})"

    def single_code_array_sql(condition: str) -> str:
        return f"IF({condition}, array(country_code), NULL)"

    # Pair each set of responses with the SQL for `codes`, an array of one country code per record.
    sources = [
        (parse_json(country_responses, "body"), f"IF(ok, {country_codes_sql}, NULL)"),
        (
            classify_responses(feed_responses, AIR),
            single_code_array_sql("outcome = 'reading'"),
        ),
        (
            feed_responses.where(f"feed <> '{AIR.name}'"),
            single_code_array_sql(f"ok AND feed = '{WEATHER.name}'"),
        ),
    ]
    group_keys = ["source", "task", *RUN_KEY]
    calls = reduce(
        DataFrame.unionByName,
        (
            normalize_responses(df).selectExpr(
                *group_keys, "response_id", "ok", "elapsed_ms", f"{codes_sql} AS codes"
            )
            for df, codes_sql in sources
        ),
    )
    return (
        calls.distinct()
        .selectExpr(
            *group_keys,
            "ok",
            "elapsed_ms",
            "posexplode_outer(codes) AS (position, code)",
        )
        .selectExpr("*", "coalesce(position, 0) = 0 AS opens_call")
        .groupBy(*group_keys)
        .agg(
            expr("count_if(opens_call) AS calls"),
            expr("count_if(NOT ok) AS errors"),
            expr("count_if(position = 0) AS with_data"),
            expr("count_if(position IS NULL) AS without_data"),
            expr("count(position) AS records"),
            expr("count(DISTINCT code) AS countries"),
            expr("sum(IF(opens_call, elapsed_ms, 0)) AS call_ms"),
        )
        .selectExpr(
            "*",
            """CASE WHEN records > 0 THEN 'SUCCESS' WHEN errors = calls THEN 'FAILED'
            ELSE 'NO_DATA' END AS status""",
        )
    )


def latency_percentiles(feed_responses: DataFrame) -> DataFrame:
    """Compute latency percentiles per feed and run.

    Transport errors are excluded because they have no meaningful duration.
    """
    return (
        feed_responses.where("status <> 0")
        .select("feed", *RUN_KEY, "response_id", "elapsed_ms")
        .distinct()
        .groupBy("feed", *RUN_KEY)
        .agg(
            count("*").alias("calls"),
            F.max("elapsed_ms").alias("max_ms"),
            *percentile_columns("elapsed_ms", suffix="ms"),
        )
    )


def air_outcomes(feed_responses: DataFrame) -> DataFrame:
    """Return the outcome of each air quality response.

    Readings also include the city URL and time zone, which the history table does not store.
    """
    fields = [
        *AIR.fields("station_id", "aqi"),
        Field("city_url", "data.city.url", "string"),
        *AIR.fields("measured_at"),
        Field("time_zone", "data.time.tz", "string"),
        Field("epoch_seconds", "data.time.v", "bigint"),
    ]
    value_exprs = (
        f"IF(outcome = 'reading', {f.value_sql}, NULL) AS {f.column}" for f in fields
    )
    return (
        classify_responses(feed_responses, AIR, fields)
        .selectExpr("response_id", "outcome", *value_exprs)
        .distinct()
        .withColumn("measured_utc", col("measured_at") - parse_utc_offset("time_zone"))
    )


def capital_coverage(countries: DataFrame, feed_responses: DataFrame) -> DataFrame:
    """Count the air quality calls made and readings returned for each capital to be polled."""
    join_keys = ["capital", "code_iso2"]
    call_counts = (
        classify_responses(feed_responses, AIR)
        .selectExpr(
            "response_id",
            "city AS capital",
            "country_code AS code_iso2",
            "IF(outcome = 'reading', run_ts, NULL) AS read_in",
        )
        .distinct()
        .groupBy(*join_keys)
        .agg(
            count("*").alias("calls"),
            count("read_in").alias("readings"),
            F.max("read_in").alias("last_reading_run"),
        )
    )
    return (
        get_capitals(countries)
        .join(call_counts, join_keys, "left")
        .fillna(0, ["calls", "readings"])
    )
