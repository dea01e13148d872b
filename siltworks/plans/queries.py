"""End-to-end load jobs, each exposed as a function of a Spark session and a data directory.

The directory is never modified. Each job runs in a sandbox warehouse under `spark.checkpoint.dir`,
seeded with the directory's stored history, and its result is read back from the output tables.
These functions are therefore dry runs; to load a persistent warehouse, call the jobs with its path.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

from siltworks import schemas
from siltworks.feeds.calls import normalize_responses
from siltworks.feeds.countries import (
    BASIC,
    CULTURE,
    GEO,
    STAGED_FIELD_SETS,
    WIDE,
    FieldSet,
    join_field_sets,
    extract_run_records,
)
from siltworks.feeds.readings import AIR, WEATHER, Feed, get_valid_readings, parse_feed
from siltworks.functions.times import (
    DEFAULT_AS_OF,
    timestamp_ntz_literal,
    truncate_to_month,
)
from siltworks.metering import queries as metering
from siltworks.metering.history import history_table
from siltworks.operators.joins import lookup_join
from siltworks.operators.keyed import with_ids
from siltworks.plans import (
    capitals,
    countries,
    cycle,
    extracts,
    lineage,
    maintenance,
    meters,
    polling,
    rollup,
    series,
    serving,
    versions,
)
from siltworks.plans.runs import RUN_LOG
from siltworks.plans.trials import (
    merge_staged_batches,
    read_output_table,
    create_sandbox_warehouse,
)
from siltworks.plans.withdrawal import withdraw_runs
from siltworks.schemas import AIR_HISTORY, COUNTRIES, COUNTRY_RESPONSES, FEED_RESPONSES
from siltworks.session import run_concurrently, measured_checkpoint, new_scratch_path
from siltworks.sources.jdbc import JdbcDatabase
from siltworks.sources.store import TableSet
from siltworks.sources.tables import register_table_view, read_responses, read_table

# Maps each JSON object column to the output column that lists its keys.
_OBJECT_KEYS = {
    "name_native": "native_languages",
    "languages": "language_codes",
    "currencies": "currency_codes",
}
# Report label for each job in the cycle.
_JOB_LABELS = {
    "countries": "countries",
    "regions": "region_stats",
    "weather": "weather",
    "air": "air_quality",
}


def service_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests the next poll would send, for checking against the services' quotas."""
    countries_df = read_table(spark, data_dir, COUNTRIES)
    places_df = polling.places_to_poll(
        read_table(spark, data_dir, schemas.WEATHER_HISTORY)
    )
    request_dfs = (
        polling.build_country_requests(polling.regions_to_poll(countries_df)),
        polling.build_weather_requests(places_df),
        polling.build_air_requests(countries_df),
    )
    normalized_dfs = (
        normalize_responses(df).select("source", "task", "subject", "path")
        for df in request_dfs
    )
    return reduce(DataFrame.unionByName, normalized_dfs)


def _staged_countries(
    spark: SparkSession, data_dir: str, field_set: FieldSet
) -> DataFrame:
    responses_df = read_responses(spark, data_dir, COUNTRY_RESPONSES)
    staged_df, _ = countries.stage_countries(
        responses_df, create_sandbox_warehouse(spark, data_dir), field_set
    )
    select_exprs = (
        (
            f"sort_array(json_object_keys({name})) AS {_OBJECT_KEYS[name]}"
            if name in _OBJECT_KEYS
            else name
        )
        for name in field_set.columns
    )
    return staged_df.selectExpr(
        "response_id", "position", *select_exprs, "execution_id", "run_ts AS loaded_at"
    )


def stage_countries_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's staging rows for names, capitals, region, area and population."""
    return _staged_countries(spark, data_dir, BASIC)


def stage_countries_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's staging rows for coordinates and land borders."""
    return _staged_countries(spark, data_dir, GEO)


def stage_countries_culture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's staging rows for languages, currencies, time zones and flags."""
    return _staged_countries(spark, data_dir, CULTURE)


def combine_country_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's input to the country merge: its three field sets joined on country code."""
    records_df = extract_run_records(
        read_responses(spark, data_dir, COUNTRY_RESPONSES), STAGED_FIELD_SETS
    )
    value_columns = COUNTRIES.columns_except(
        "id", "code_iso3", *_OBJECT_KEYS, *schemas.VERSION_COLUMNS
    )
    joined_df = join_field_sets(records_df.drop(*_OBJECT_KEYS))
    return joined_df.select(*schemas.RUN_KEY, "code_iso3", *value_columns, "upserts")


def load_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed runs and return the versioned country table."""
    warehouse = create_sandbox_warehouse(spark, data_dir, COUNTRIES)
    countries.load_countries(
        read_responses(spark, data_dir, COUNTRY_RESPONSES), warehouse
    )
    return read_output_table(spark, warehouse, COUNTRIES).drop(*_OBJECT_KEYS)


def countries_a_week_ago(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the loaded country table as of seven days earlier, from a snapshot and the journal."""
    warehouse = create_sandbox_warehouse(spark, data_dir, COUNTRIES)
    countries.load_countries(
        read_responses(spark, data_dir, COUNTRY_RESPONSES), warehouse
    )
    snapshot = TableSet(spark, warehouse, COUNTRIES).snapshot()
    week_ago_df = versions.read_as_of(snapshot, COUNTRIES, as_of - timedelta(days=7))
    return week_ago_df.selectExpr("code_iso3", "* EXCEPT (code_iso3)").drop(
        *_OBJECT_KEYS
    )


def load_countries_single_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the single-request country feed and return its table with each row's last operation."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    responses_df = read_responses(spark, data_dir, COUNTRY_RESPONSES)
    countries.load_countries_single_pass(responses_df, warehouse)
    unpopulated_columns = COUNTRIES.columns_except(
        *WIDE.columns, *schemas.VERSION_COLUMNS
    )
    return (
        read_output_table(spark, warehouse, countries.SINGLE_PASS_COUNTRIES)
        .drop(*unpopulated_columns, *_OBJECT_KEYS)
        .selectExpr("*", "IF(version = 1, 'INSERT', 'UPDATE') AS operation")
    )


def load_region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed runs and return the versioned statistics for each requested region."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    countries.load_region_stats(
        read_responses(spark, data_dir, COUNTRY_RESPONSES), warehouse
    )
    return read_output_table(spark, warehouse, schemas.REGION_STATS)


def _flatten_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    readings_df = get_valid_readings(
        parse_feed(read_responses(spark, data_dir, FEED_RESPONSES), feed)
    )
    return readings_df.selectExpr(
        "response_id", *feed.history.columns_except("id")
    ).distinct()


def flatten_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid weather responses into typed history rows, keeping duplicate readings."""
    return _flatten_feed(spark, data_dir, WEATHER)


def flatten_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid air responses into typed history rows, keeping duplicate readings."""
    return _flatten_feed(spark, data_dir, AIR)


def _load_feed_history(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = create_sandbox_warehouse(spark, data_dir, feed.history)
    series.load_series(read_responses(spark, data_dir, FEED_RESPONSES), warehouse, feed)
    return read_output_table(spark, warehouse, feed.history)


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new readings from every valid run and return the weather history."""
    return _load_feed_history(spark, data_dir, WEATHER)


def load_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new readings from every valid run and return the air history."""
    return _load_feed_history(spark, data_dir, AIR)


def _backfill_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = create_sandbox_warehouse(spark, data_dir, feed.history)
    series.backfill_series(
        read_responses(spark, data_dir, FEED_RESPONSES), warehouse, feed
    )
    changes_df = TableSet(spark, warehouse, feed.history).read(
        series.backfill_table(feed)
    )
    history_df = read_output_table(spark, warehouse, feed.history)
    join_keys = feed.history.key
    return lookup_join(history_df, changes_df, join_keys, "left", join_keys).fillna(
        {"operation": "KEEP"}
    )


def backfill_air_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill corrections into the air history and return it with each row's operation."""
    return _backfill_feed(spark, data_dir, AIR)


def backfill_weather_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill corrections into the weather history and return it with each row's operation."""
    return _backfill_feed(spark, data_dir, WEATHER)


def _split_round_robin(rows: DataFrame, id_column: str) -> list[DataFrame]:
    """Split rows by `id_column` modulo 3 into three batches that each span the full time range."""
    return [rows.where(pmod(id_column, lit(3)) == remainder) for remainder in range(3)]


def trace_air_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operation and response that wrote each air row, after appends and a backfill.

    Responses are loaded in three batches, so runs arrive in parts and some are rejected only later.
    The first batch is also backfilled before the second is loaded.
    """
    warehouse = create_sandbox_warehouse(spark, data_dir, AIR_HISTORY)
    responses_df = read_responses(spark, data_dir, FEED_RESPONSES)
    for batch_index, batch_df in enumerate(
        _split_round_robin(responses_df, "response_id")
    ):
        series.load_air_quality(batch_df, warehouse)
        if batch_index == 0:
            series.backfill_series(batch_df, warehouse, AIR)
    output_columns = (
        "origin",
        "response_id",
        "aqi",
        "execution_id",
        "loaded_at",
        "passed_over",
    )
    return lineage.read_lineage(spark, warehouse, AIR).select(
        *AIR_HISTORY.key, *output_columns
    )


def _get_skipped_readings(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = create_sandbox_warehouse(spark, data_dir, feed.history)
    series.load_series(read_responses(spark, data_dir, FEED_RESPONSES), warehouse, feed)
    return lineage.read_skipped_readings(spark, warehouse, feed)


def passed_over_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skipped weather readings with the reason and their differences from stored rows."""
    return _get_skipped_readings(spark, data_dir, WEATHER)


def passed_over_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skipped air readings with the reason and their differences from stored rows."""
    return _get_skipped_readings(spark, data_dir, AIR)


def _withdraw_run(
    spark: SparkSession, warehouse: str, table: schemas.Table, newest: bool
) -> None:
    """Roll back the oldest or newest run that wrote to a table."""
    runs_with_writes_df = (
        TableSet(spark, warehouse, table).read(RUN_LOG).where("inserted + updated > 0")
    )
    selected_runs = runs_with_writes_df.orderBy(
        *schemas.RUN_KEY, ascending=not newest
    ).take(1)
    withdraw_runs(spark, warehouse, table, [run.execution_id for run in selected_runs])


def withdraw_first_air_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the air history after rolling back its first run and promoting later readings."""
    warehouse = create_sandbox_warehouse(spark, data_dir, AIR_HISTORY)
    series.load_air_quality(read_responses(spark, data_dir, FEED_RESPONSES), warehouse)
    _withdraw_run(spark, warehouse, AIR_HISTORY, newest=False)
    return read_output_table(spark, warehouse, AIR_HISTORY)


def withdraw_last_country_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country table after rolling back its last run and restoring prior versions."""
    warehouse = create_sandbox_warehouse(spark, data_dir, COUNTRIES)
    countries.load_countries(
        read_responses(spark, data_dir, COUNTRY_RESPONSES), warehouse
    )
    _withdraw_run(spark, warehouse, COUNTRIES, newest=True)
    return read_output_table(spark, warehouse, COUNTRIES).drop(*_OBJECT_KEYS)


def _run_and_resume_cycle(
    spark: SparkSession, data_dir: str
) -> tuple[str, dict[str, int]]:
    """Run a cycle without the air job, then resume; return the warehouse and initial row counts."""
    warehouse = create_sandbox_warehouse(
        spark, data_dir, COUNTRIES, schemas.WEATHER_HISTORY, AIR_HISTORY
    )
    initial_counts = {
        name: TableSet(spark, warehouse, job.writes).snapshot().row_count(job.writes)
        for name, job in cycle.JOBS.items()
    }
    for jobs in (["countries", "regions", "weather"], list(cycle.JOBS)):
        _run_sandbox_cycle(spark, data_dir, warehouse, jobs)
    return warehouse, initial_counts


def _run_sandbox_cycle(
    spark: SparkSession, landing: str, warehouse: str, jobs: Collection[str]
) -> None:
    """Run a cycle, treating failed runs as results. Raise only if a job could not finish."""
    try:
        cycle.run_cycle(spark, landing, warehouse, jobs, retry_wait_seconds=0)
    except cycle.CycleError as error:
        if error.failures.keys() - error.reports.keys():
            raise


def run_warehouse_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each history table before and after a cycle that is resumed at the air job."""
    warehouse, initial_counts = _run_and_resume_cycle(spark, data_dir)

    def summarize_job_table(job: str) -> DataFrame:
        table_df = TableSet(spark, warehouse, cycle.JOBS[job].writes).read()
        is_versioned = "version" in table_df.columns
        return table_df.selectExpr(
            f"'{_JOB_LABELS[job]}' AS table_name",
            f"{initial_counts[job]}L AS rows_before",
            "count(*) AS rows_after",
            f"{'sum(version)' if is_versioned else 'bigint(NULL)'} AS version_sum",
            f"max({'last_updated_at' if is_versioned else 'loaded_at'}) AS last_load_at",
        )

    return reduce(DataFrame.unionByName, map(summarize_job_table, cycle.JOBS))


def warehouse_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and counts a full cycle logs for each job and run, including outages."""
    warehouse, _ = _run_and_resume_cycle(spark, data_dir)
    return _read_labelled_log(spark, warehouse)


def load_late_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and load each run in three batches; the returned run log matches a single load's."""
    landing = new_scratch_path(spark, "landing")
    warehouse = create_sandbox_warehouse(
        spark, data_dir, COUNTRIES, schemas.WEATHER_HISTORY, AIR_HISTORY
    )
    tables = (COUNTRY_RESPONSES, FEED_RESPONSES)

    def land_responses(table: schemas.Table, responses_df: DataFrame) -> None:
        with TableSet(spark, landing, table).transaction() as transaction:
            transaction.append(table, responses_df)

    for batch_dfs in zip(
        *(
            _split_round_robin(read_table(spark, data_dir, t), "response_id")
            for t in tables
        )
    ):
        run_concurrently(
            spark,
            *(
                partial(land_responses, *args)
                for args in zip(tables, batch_dfs, strict=True)
            ),
        )
        _run_sandbox_cycle(spark, landing, warehouse, cycle.JOBS)
    return _read_labelled_log(spark, warehouse)


def _read_labelled_log(spark: SparkSession, warehouse: str) -> DataFrame:
    log_df = cycle.run_log(spark, warehouse).drop("extracted", "transformed")
    return log_df.replace(_JOB_LABELS, subset=["job"])


def poll_capitals_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's air requests for its post-merge capitals, and what each request added."""
    outcomes_df, _ = capitals.load_air_after_countries(
        read_responses(spark, data_dir, COUNTRY_RESPONSES),
        read_table(spark, data_dir, FEED_RESPONSES),
        create_sandbox_warehouse(spark, data_dir, COUNTRIES, AIR_HISTORY),
    )
    return outcomes_df


def recent_activity_by_sql(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize the last 7 and 30 days of four time series, using SQL with partition pruning."""
    feed_tables = (AIR_HISTORY, schemas.WEATHER_HISTORY)
    staging_tables = (schemas.TELEMETRY, schemas.DAILY_BACKFLOW)
    warehouse = create_sandbox_warehouse(spark, data_dir)

    def load_and_register_view(table: schemas.Table) -> None:
        load_table = (
            meters.load_staged if table in staging_tables else maintenance.import_table
        )
        load_table(read_table(spark, data_dir, table), warehouse, table)
        target_table = history_table(table) if table in staging_tables else table
        register_table_view(spark, warehouse, target_table, table.name)

    def summarize_window(table: schemas.Table, days: int) -> DataFrame:
        activity_df = serving.summarize_activity(
            spark, table, as_of - timedelta(days=days)
        )
        return activity_df.selectExpr(
            f"'{table.name}' AS table_name", f"{days} AS window_days", "*"
        )

    run_concurrently(
        spark,
        *(
            partial(load_and_register_view, table)
            for table in (*feed_tables, *staging_tables)
        ),
    )
    summary_dfs = (
        summarize_window(table, days)
        for table in (*feed_tables, *staging_tables)
        for days in (7, 30)
    )
    return reduce(DataFrame.unionByName, summary_dfs)


def pollutants_year_on_year(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compare this quarter's pollutants year on year, using SQL with partition pruning."""
    register_table_view(
        spark, create_sandbox_warehouse(spark, data_dir, AIR_HISTORY), AIR_HISTORY
    )
    return serving.pollutants_year_on_year(
        spark, as_of.year, quarter=(as_of.month + 2) // 3
    )


def meter_status_from_views(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Query meter status from the four views before and after the last three days' extracts load.

    The views are defined once, after the first load, and reflect the second load automatically.
    """
    warehouse = create_sandbox_warehouse(spark, data_dir)
    is_recent = (
        col("extracted_at") >= timestamp_ntz_literal(as_of - timedelta(days=3))
    ).eqNullSafe(True)

    def load_batch(batch_filter: Column) -> None:
        load_tasks = (
            partial(
                meters.load_staged,
                read_table(spark, data_dir, t).where(batch_filter),
                warehouse,
                t,
            )
            for t in (schemas.TELEMETRY, schemas.DAILY_BACKFLOW)
        )
        run_concurrently(spark, *load_tasks)

    def query_status(load_number: int) -> DataFrame:
        status_df = serving.meter_status(spark, as_of.date() - timedelta(days=7))
        return status_df.selectExpr(f"{load_number} AS load_number", "*")

    load_batch(~is_recent)
    metering.daily_consumption(spark, warehouse)
    metering.latest_meter_reading(spark, warehouse)
    metering.backflow_severity(spark, warehouse)
    metering.recent_backflow(spark, warehouse, as_of)
    first_status_df = query_status(1)
    load_batch(is_recent)
    return first_status_df.union(query_status(2))


def partition_air_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the air history by month and list the partitions with their bounds and sizes.

    This layout lets `read_table(..., since)` and `Snapshot.read_range` prune partitions by month.
    """
    warehouse = create_sandbox_warehouse(spark, data_dir, AIR_HISTORY)
    return maintenance.summarize_air_partitions(
        read_table(spark, warehouse, AIR_HISTORY)
    )


def compact_cold_air_months(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compact monthly air partitions older than 300 days, then aggregate by station and month."""
    tables = TableSet(
        spark, create_sandbox_warehouse(spark, data_dir, AIR_HISTORY), AIR_HISTORY
    )
    maintenance.compact_cold_partitions(tables, as_of)
    month = truncate_to_month("measured_at")
    is_cold = month < maintenance.cold_partition_cutoff(AIR_HISTORY, as_of)
    return (
        tables.read()
        .groupBy(month.alias("month_start"), "station_id", is_cold.alias("compacted"))
        .agg(
            count("*").alias("row_count"),
            F.sum("aqi").alias("aqi_sum"),
            F.max("measured_at").alias("newest_at"),
        )
    )


def refresh_hourly_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly AQI rollup rows that change when the landed air readings are added."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    history_df = read_table(spark, data_dir, AIR_HISTORY)

    def get_new_readings() -> DataFrame:
        batch = series.FeedBatch.parse(
            read_responses(spark, data_dir, FEED_RESPONSES), AIR
        )
        return series.plan_append(batch, history_df).new

    new_readings_df, _ = run_concurrently(
        spark,
        get_new_readings,
        partial(rollup.refresh_hourly_aqi, history_df, warehouse),
    )
    markers = TableSet(spark, warehouse, rollup.HOURLY_AQI).snapshot().marks
    with_ids_df = with_ids(
        new_readings_df, AIR_HISTORY.key, markers.get(rollup.WATERMARK_KEY, 0)
    )
    updated_history_df = history_df.unionByName(
        with_ids_df.selectExpr(*history_df.columns)
    )
    return rollup.refresh_hourly_aqi(updated_history_df, warehouse).select(
        "city_name", "hour", "new_readings", "measurements", "avg_aqi"
    )


def assign_surrogate_ids(
    spark: SparkSession,
    data_dir: str,
    first_load_until: datetime = datetime(2026, 2, 20),
) -> DataFrame:
    """Return each telemetry key's id after loading the earlier extracts and after the rest."""
    warehouse = create_sandbox_warehouse(spark, data_dir)
    staged_df = read_table(spark, data_dir, schemas.TELEMETRY)
    in_first_load = (
        col("extracted_at") < timestamp_ntz_literal(first_load_until)
    ).eqNullSafe(True)
    first_ids_df = meters.assign_ids(
        staged_df.where(in_first_load), warehouse, schemas.TELEMETRY
    )
    second_ids_df = meters.assign_ids(
        staged_df.where(~in_first_load), warehouse, schemas.TELEMETRY
    )
    join_keys = list(schemas.TELEMETRY.key)
    return second_ids_df.join(
        first_ids_df.withColumnRenamed("id", "first_id"), join_keys, "left"
    ).selectExpr(
        *join_keys,
        "first_id IS NOT NULL AS in_first_load",
        "first_id",
        "id AS surrogate_id",
    )


def load_late_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily meters and telemetry in three files; the returned log matches a single load's."""
    staging_dir = new_scratch_path(spark, "staging")
    warehouse = create_sandbox_warehouse(spark, data_dir)
    tables = (schemas.METERS, schemas.TELEMETRY)
    for batch_dfs in zip(
        *(
            _split_round_robin(read_table(spark, data_dir, table), "id")
            for table in tables
        )
    ):
        for table, batch_df in zip(tables, batch_dfs, strict=True):
            batch_df.write.parquet(f"{staging_dir}/{table.name}.parquet", mode="append")
        extracts.run_meter_cycle(spark, staging_dir, warehouse)
    return extracts.extract_log(spark, warehouse).drop("too_long")


def load_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged automatic readings into one row per meter and timestamp."""
    return merge_staged_batches(
        read_table(spark, data_dir, schemas.TELEMETRY), schemas.TELEMETRY
    )


def load_manual_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged manual readings into one row per meter and timestamp."""
    return merge_staged_batches(
        read_table(spark, data_dir, schemas.MANUAL_READS), schemas.MANUAL_READS
    )


def load_daily_backflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged backflow measurements into one row per meter and day."""
    return merge_staged_batches(
        read_table(spark, data_dir, schemas.DAILY_BACKFLOW), schemas.DAILY_BACKFLOW
    )


def load_meter_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged alarm records into one alarm list per meter and day."""
    return merge_staged_batches(
        read_table(spark, data_dir, schemas.METER_ALARMS), schemas.METER_ALARMS
    )


def load_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current master data for each meter."""
    return merge_staged_batches(
        read_table(spark, data_dir, schemas.METERS), schemas.METERS
    )


def load_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current name and meter list for each reading route."""
    return merge_staged_batches(
        read_table(spark, data_dir, schemas.ROUTES), schemas.ROUTES
    )
