"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siltworks import catalog, inventory, schemas
from siltworks.feeds.readings import AIR, FEEDS, WEATHER
from siltworks.operators.constraints import enforce_constraints
from siltworks.plans import (
    countries,
    cycle,
    extracts,
    maintenance,
    meters,
    polling,
    rollup,
    series,
)
from siltworks.plans.lineage import readings_table
from siltworks.plans.runs import LoadReport
from siltworks.plans.withdrawal import withdraw_runs
from siltworks.schemas import AIR_HISTORY, COUNTRIES, Table
from siltworks.session import build_session, checkpoint
from siltworks.sources import synthetic
from siltworks.sources.http import AIR_RETRY_POLICY, Client, HttpTransport
from siltworks.sources.jdbc import JdbcDatabase
from siltworks.sources.store import TableSet
from siltworks.sources.tables import table_exists, read_responses, read_table
from siltworks.streaming import feeds, telemetry
from siltworks.streaming.batches import read_stream

AIR_TOKEN_VARIABLE = "SILTWORKS_AIR_TOKEN"
# The readings tables are highly redundant and rarely read, so they are compacted early.
READINGS_LOOKBACK = timedelta(days=30)

FEED_BY_NAME = {feed.name: feed for feed in FEEDS}
RESPONSE_TABLES = {"country": schemas.COUNTRY_RESPONSES, "feed": schemas.FEED_RESPONSES}
IMPORTABLE_TABLES = {
    table.name: table for table in (*schemas.HISTORY_TABLES, *schemas.METER_TABLES)
}
LOAD_JOBS = {
    **cycle.JOBS,
    "countries-single-pass": cycle.Job(
        countries.load_countries_single_pass,
        schemas.COUNTRY_RESPONSES,
        countries.SINGLE_PASS_COUNTRIES,
    ),
}
STREAMS = {
    "air": (schemas.FEED_RESPONSES, partial(feeds.append_series, feed=AIR)),
    "weather": (schemas.FEED_RESPONSES, partial(feeds.append_series, feed=WEATHER)),
    "countries": (schemas.COUNTRY_RESPONSES, feeds.upsert_countries),
    "hourly-aqi": (AIR_HISTORY, feeds.hourly_aqi),
    "daily-consumption": (schemas.TELEMETRY, telemetry.daily_consumption),
    "latest-readings": (schemas.TELEMETRY, telemetry.latest_readings),
}


def import_history(spark: SparkSession, args: Namespace) -> None:
    """Validate existing history tables and import them into the warehouse."""
    for table in schemas.HISTORY_TABLES:
        if table_exists(spark, args.source, table):
            _import_and_report(
                read_table(spark, args.source, table), args.warehouse, table
            )


def import_database(spark: SparkSession, args: Namespace) -> None:
    """Import a history table or load a meter staging table from the configured database."""
    table = IMPORTABLE_TABLES[args.table]
    # Checkpoint the JDBC read so that all downstream steps see the same rows.
    rows = checkpoint(
        JdbcDatabase.from_session(spark).read_as(spark, args.source, table)
    )
    if table in schemas.METER_TABLES:
        print(table.name, *meters.load_staged(rows, args.warehouse, table))
    else:
        _import_and_report(rows, args.warehouse, table)


def _import_and_report(rows: DataFrame, warehouse: str, table: Table) -> None:
    enforce_constraints(rows, table)
    print(
        table.name,
        maintenance.import_table(rows, warehouse, table).snapshot().row_count(table),
    )


def poll(spark: SparkSession, args: Namespace) -> None:
    """Poll the country, weather and air APIs for tracked locations and land the responses as one run."""
    token = os.environ.get(AIR_TOKEN_VARIABLE)
    make_client = partial(Client, requests_per_second=args.requests_per_second)
    air_client = make_client(
        HttpTransport({"token": token} if token else {}), AIR_RETRY_POLICY
    )
    if args.progress and not args.run:
        raise ValueError("--progress needs --run, to know which run it resumes")
    make_service = partial(
        polling.Service, progress=args.progress and f"{args.progress}/{args.run}"
    )
    services = polling.Services(
        countries=make_service(args.countries_url, make_client(HttpTransport())),
        weather=make_service(args.weather_url, make_client(HttpTransport())),
        air=make_service(args.air_url, air_client),
    )

    requested_places = None
    if args.places:
        requested_places = spark.read.csv(
            args.places, polling.PLACE_SCHEMA, header=True, mode="FAILFAST"
        )
    places = polling.places_to_poll(
        polling.refresh_weather_places(spark, args.warehouse), requested_places
    )
    if args.load:
        poll_args = (services, args.landing, args.warehouse, places, args.now, args.run)
        _run_and_print_cycle(partial(polling.poll_and_load, *poll_args), args)
    else:
        stored_countries = TableSet(spark, args.warehouse, COUNTRIES).read()
        print(
            polling.poll(
                services, args.landing, stored_countries, places, args.now, args.run
            )
        )


def land(spark: SparkSession, args: Namespace) -> None:
    """Ingest responses from JSON Lines files into the landing zone."""
    print(
        polling.land_files(spark, args.files, args.landing, RESPONSE_TABLES[args.kind])
    )


def run_cycle(spark: SparkSession, args: Namespace) -> None:
    """Load all pending country, region, weather and air-quality runs."""
    _run_and_print_cycle(
        partial(cycle.run_cycle, spark, args.landing, args.warehouse), args
    )


def _run_and_print_cycle(
    run: Callable[..., dict[str, LoadReport]], args: Namespace
) -> None:
    try:
        print(
            *run(since=args.since, retry_wait_seconds=args.retry_wait).values(),
            sep="\n",
        )
    except cycle.CycleError as error:
        print(*error.reports.values(), sep="\n")
        raise


def load(spark: SparkSession, args: Namespace) -> None:
    """Run a single load job for all pending runs or the specified runs."""
    job = LOAD_JOBS[args.job]
    options = {"regions": args.regions} if args.job == "regions" else {}
    responses = job.input(spark, args.landing, args.since)
    report = job.load(responses, args.warehouse, args.runs, **options)
    print(report)
    if job.has_failed(report):
        raise cycle.FailedRunsError(report)


def withdraw(spark: SparkSession, args: Namespace) -> None:
    """Roll back the specified runs from a job's target table. `load --runs` restores them."""
    print(withdraw_runs(spark, args.warehouse, LOAD_JOBS[args.job].writes, args.runs))


def load_meters(spark: SparkSession, args: Namespace) -> None:
    """Load the pending daily extracts of each water-meter table in the staging directory."""
    counts_by_table = extracts.run_meter_cycle(
        spark, args.staging, args.warehouse, args.max_days
    )
    for name, counts in counts_by_table.items():
        print(name, counts)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a feed from the landing zone, overwriting matching stored readings."""
    responses = read_responses(spark, args.landing, schemas.FEED_RESPONSES, args.since)
    print(series.backfill_series(responses, args.warehouse, FEED_BY_NAME[args.feed]))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Update a table by streaming new Parquet files from a directory."""
    source, job = STREAMS[args.job]
    stream_df = read_stream(spark, args.folder, source, args.max_files)
    job(stream_df, args.warehouse, every=args.every).awaitTermination()


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh the hourly AQI rollup from the air-quality history."""
    print(
        rollup.sync_air_rollup(spark, args.warehouse, args.rebuild).count(),
        "hours changed",
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact cold partitions and small files, and list unused directories."""
    for feed in FEEDS:
        tables = TableSet(spark, args.folder, feed.history)
        maintenance.compact_cold_partitions(
            tables, args.now, READINGS_LOOKBACK, readings_table(feed)
        )
    for table in inventory.MAIN_TABLES:
        tables = TableSet(spark, args.folder, table)
        if table.period:
            maintenance.compact_cold_partitions(tables, args.now)
            maintenance.compact_small_files(tables)
        for folder in tables.snapshot().unused_folders():
            print(folder)


def generate(spark: SparkSession, args: Namespace) -> None:
    """Upsert synthetic air-quality readings. Intended for sandbox warehouses."""
    generate_readings = synthetic.sparse_air if args.sparse else synthetic.air_series
    print(
        series.upsert_series(
            generate_readings(spark, args.rows, args.now), args.warehouse, AIR
        )
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a report on a warehouse or a directory of Parquet tables."""
    _write_output(catalog.run_query(spark, args.report, args.data, args.now), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the tables and views of a warehouse or a directory of Parquet tables."""
    _write_output(catalog.run_sql(spark, args.statement, args.data, args.now), args)


def _write_output(rows: DataFrame, args: Namespace) -> None:
    if args.to_folder:
        rows.write.parquet(args.to_folder)
    elif args.to_table:
        print(
            JdbcDatabase.from_session(rows.sparkSession).replace(rows, args.to_table),
            "rows",
        )
    else:
        rows.show(args.show, truncate=False)


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand uses its handler's docstring as help text."""
    parser = ArgumentParser(prog="siltworks", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    parser.add_argument(
        "--now", type=datetime.fromisoformat, default=now, help="in UTC"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        run: Callable[..., None],
        *positional_args: str,
        **choices: Sequence[str],
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        for argument, values in choices.items():
            command_parser.add_argument(
                argument, choices=values, metavar=argument, help=", ".join(values)
            )
        for arg_name in positional_args:
            command_parser.add_argument(arg_name)
        command_parser.set_defaults(command=run)
        return command_parser

    add_command("import", import_history, "source", "warehouse")
    add_command(
        "import-database",
        import_database,
        "source",
        "warehouse",
        table=list(IMPORTABLE_TABLES),
    )
    add_command("land", land, "files", "landing", kind=list(RESPONSE_TABLES))
    add_command("compact", compact).add_argument(
        "folder", help="a warehouse or a landing folder"
    )

    poll_parser = add_command("poll", poll, "landing", "warehouse")
    for service in ("countries", "weather", "air"):
        poll_parser.add_argument(f"--{service}-url", required=True)
    poll_parser.add_argument(
        "--requests-per-second", type=float, default=10.0, help="per service"
    )
    poll_parser.add_argument(
        "--places",
        metavar="CSV",
        help="country,city,latitude,longitude; by default ten capitals",
    )
    poll_parser.add_argument("--run", metavar="EXECUTION_ID")
    poll_parser.add_argument(
        "--progress",
        metavar="FOLDER",
        help="keep answers here, so that a stopped run can resume",
    )
    poll_parser.add_argument(
        "--load",
        action="store_true",
        help="also run the cycle, and ask for air after the merge",
    )

    cycle_parser = add_command("cycle", run_cycle, "landing", "warehouse")
    for subparser in (poll_parser, cycle_parser):
        subparser.add_argument(
            "--retry-wait", type=float, default=cycle.RETRY_WAIT_SECONDS
        )
    load_parser = add_command("load", load, "landing", "warehouse", job=list(LOAD_JOBS))
    load_parser.add_argument("--runs", nargs="+", metavar="EXECUTION_ID")
    load_parser.add_argument("--regions", nargs="+")
    backfill_parser = add_command(
        "backfill", backfill, "landing", "warehouse", feed=list(FEED_BY_NAME)
    )
    for subparser in (poll_parser, cycle_parser, load_parser, backfill_parser):
        subparser.add_argument(
            "--since", type=datetime.fromisoformat, help="skip earlier runs"
        )

    withdraw_parser = add_command(
        "withdraw", withdraw, "warehouse", job=list(LOAD_JOBS)
    )
    withdraw_parser.add_argument("runs", nargs="+", metavar="EXECUTION_ID")

    load_meters_parser = add_command("load-meters", load_meters, "staging", "warehouse")
    load_meters_parser.add_argument(
        "--max-days", type=int, help="stop after this many days per table"
    )

    stream_parser = add_command(
        "stream", stream, "folder", "warehouse", job=list(STREAMS)
    )
    stream_parser.add_argument(
        "--every", help="such as '5 minutes'; by default, stop when caught up"
    )
    stream_parser.add_argument("--max-files", type=int, help="per micro-batch")

    add_command("refresh", refresh, "warehouse").add_argument(
        "--rebuild", action="store_true"
    )

    generate_parser = add_command("generate", generate, "warehouse")
    generate_parser.add_argument("--rows", type=int, default=100_000)
    generate_parser.add_argument("--sparse", action="store_true")

    query_parser = add_command("query", query)
    query_parser.epilog = catalog.describe_queries()
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.add_argument(
        "report", choices=catalog.QUERIES, metavar="report", help="see below"
    )
    query_parser.add_argument("data")
    for subparser in (query_parser, add_command("sql", sql, "data", "statement")):
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument("--show", type=int, default=20, metavar="ROWS")
        output_group.add_argument(
            "--to-folder", help="write Parquet to this new folder"
        )
        output_group.add_argument(
            "--to-table", help="replace this table of the configured database"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. A failed job raises, so the process exits with a non-zero status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    args.command(spark or build_session(args.master, spark_conf), args)
