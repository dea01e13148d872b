"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siltworks import schemas
from siltworks.schemas import Table

INPUT_TABLES = (
    schemas.COUNTRY_RESPONSES,
    schemas.FEED_RESPONSES,
    schemas.LOOKUP_REQUESTS,
    schemas.COUNTRIES,
    schemas.WEATHER_HISTORY,
    schemas.AIR_HISTORY,
    schemas.TELEMETRY,
    schemas.MANUAL_READS,
    schemas.DAILY_BACKFLOW,
    schemas.METER_ALARMS,
    schemas.METERS,
    schemas.ROUTES,
)
START_TIME = datetime(2026, 3, 1)


def at(hours: float) -> datetime:
    return START_TIME + timedelta(hours=hours)


def arrow(schema: Table | str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(getattr(schema, "schema", schema))
    )
    records = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow(schema, rows), getattr(schema, "schema", schema))


def write_input_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all input tables to `folder` and return its path. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            arrow(table, rows.get(table.name, [])), folder / f"{table.name}.parquet"
        )
    return str(folder)


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or SQL expressions as sorted tuples, nulls first."""
    collected = [tuple(row) for row in rows.selectExpr(*columns or ["*"]).collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def get_query_plan(rows: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def response(
    number: int, run: int, body: object, status: int = 200, **request: str
) -> dict:
    """Build a landed API response row for the run starting `run` hours after `START_TIME`."""
    return {
        "response_id": number,
        "execution_id": f"run-{run}",
        "run_ts": at(run),
        "url": "https://service.example/",
        "status": status,
        "ok": status == 200,
        "elapsed_ms": 10,
        "body": body if isinstance(body, str) else json.dumps(body),
        **request,
    }


def make_air_response(
    number: int, run: int, station_id: int | None, timestamp: datetime, **data
) -> dict:
    body = {
        "data": {"idx": station_id, "time": {"s": timestamp.isoformat(" ")}, **data}
    }
    return response(number, run, body, feed="air", country_code="AA", city="alba")


def make_weather_response(
    number: int, run: int, city: str, timestamp: datetime, **current
) -> dict:
    body = {"current": {"time": timestamp.isoformat(), **current}}
    return response(number, run, body, feed="weather", country_code="AA", city=city)


def make_country_responses(run: int, **populations: int | None) -> list[dict]:
    """Build a run's basic, geo and culture responses for the given country codes."""
    records = [
        {"cca3": code, "population": population}
        for code, population in populations.items()
    ]
    return [
        response(10 * run + index, run, records, field_set=field_set)
        for index, field_set in enumerate(["basic", "geo", "culture"])
    ]


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files so that reads fail, preserving their sizes and timestamps."""
    originals = {file: (file.read_bytes(), file.stat()) for file in files}

    def rewrite_files(corrupt: bool) -> None:
        for file, (content, file_stat) in originals.items():
            file.write_bytes(bytes(len(content)) if corrupt else content)
            os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    rewrite_files(corrupt=True)
    try:
        yield
    finally:
        rewrite_files(corrupt=False)


def list_parquet_files(folder: str | Path) -> set[Path]:
    return {file for file in Path(folder).rglob("*.parquet") if file.is_file()}


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_duckdb_query(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result: pa.Table, data_dir: str, sql: str) -> None:
    columns, rows = run_duckdb_query(data_dir, sql)
    assert result.column_names == columns
    actual = Counter(_normalise_value(list(row.values())) for row in result.to_pylist())
    expected = Counter(_normalise_value(row) for row in rows)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus rows {unexpected[:3]}, missing rows {missing[:3]}"


def _normalise_value(value: object) -> object:
    if isinstance(value, list | tuple):
        return tuple(_normalise_value(item) for item in value)
    if isinstance(value, float):
        # Add a small offset to keep short decimal fractions away from rounding boundaries.
        return round(value + 1.234e-10, 7)
    return value
