"""Dependent job: each run merges its countries, then requests air quality for their capitals.

All runs are processed in a single plan. The country journal gives the capitals in the table after
each run's merge, so a new capital is requested in the same run that adds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from siltworks.countries.lookups import CAPITAL_SQL
from siltworks.feeds.readings import AIR
from siltworks.functions.times import truncate_to_day
from siltworks.operators.joins import lookup_join
from siltworks.operators.keyed import key_not_null_sql
from siltworks.operators.ordered import build_validity_ranges, with_running_total
from siltworks.plans.countries import load_countries
from siltworks.plans.runs import LoadReport
from siltworks.plans.series import load_air_quality
from siltworks.plans.versions import read_journal
from siltworks.schemas import AIR_HISTORY, COUNTRIES, RUN_KEY
from siltworks.session import checkpoint, measured_checkpoint
from siltworks.sources.store import Snapshot, TableSet

PLACE_COLUMNS = ("capital", "code_iso2")
# Each country's runs are processed in blocks of this size.
RUNS_PER_BLOCK = 4_096


def load_air_after_countries(
    country_responses: DataFrame, feed_responses: DataFrame, warehouse: str
) -> tuple[DataFrame, list[LoadReport]]:
    """Merge the countries, then load the air responses that match each run's `capital_requests`.

    Each request is matched to its run's latest air response for that city and country, even if it
    failed. Other air responses are not loaded. Returns the request outcomes and both load reports.
    Each outcome has the matched `response_id` and, if this load `inserted` a history row from that
    response, the row's key and `aqi`.
    """
    spark = feed_responses.sparkSession
    key = list(AIR_HISTORY.key)
    country_report = load_countries(country_responses, warehouse)
    runs = country_responses.select(*RUN_KEY).union(feed_responses.select(*RUN_KEY))
    requests = capital_requests(TableSet(spark, warehouse, COUNTRIES).snapshot(), runs)

    air_responses = feed_responses.where(col("feed") == AIR.name)
    latest_ids = air_responses.groupBy(*RUN_KEY, "city", "country_code").agg(
        F.max("response_id")
    )
    latest_ids = latest_ids.toDF(*RUN_KEY, *PLACE_COLUMNS, "response_id")
    requests = checkpoint(requests.join(latest_ids, [*RUN_KEY, *PLACE_COLUMNS], "left"))
    matched_ids = requests.where("response_id IS NOT NULL").select("response_id")
    matched_responses = checkpoint(
        lookup_join(air_responses, matched_ids, ["response_id"], "left_semi", ["url"])
    )

    air_tables = TableSet(spark, warehouse, AIR_HISTORY)
    previous_max_id = air_tables.snapshot().max_id(AIR_HISTORY)
    air_report = load_air_quality(matched_responses, warehouse)
    new_rows = air_tables.read(AIR_HISTORY.traced).where(col("id") > previous_max_id)
    new_readings = new_rows.selectExpr(
        "loaded_at AS run_ts", "execution_id", "response_id", *key, "aqi"
    )
    outcomes = lookup_join(
        requests, new_readings, [*RUN_KEY, "response_id"], "left", PLACE_COLUMNS
    ).selectExpr(
        *RUN_KEY,
        *PLACE_COLUMNS,
        "is_new",
        "response_id",
        "station_id IS NOT NULL AS inserted",
        *key,
        "aqi",
    )
    return outcomes, [country_report, air_report]


def capital_requests(snapshot: Snapshot, runs: DataFrame) -> DataFrame:
    """Return one row per run and place (`PLACE_COLUMNS`) in the country table after its merge.

    `is_new` is true if the place was not in the table immediately before that merge.
    """
    initial_rows, journal = read_journal(snapshot, COUNTRIES)
    all_runs = runs.selectExpr(*RUN_KEY, "true AS wanted").union(
        journal.selectExpr(*RUN_KEY, "false")
    )
    all_runs = checkpoint(
        all_runs.groupBy(*RUN_KEY).agg(F.max("wanted").alias("wanted"))
    )
    numbered_runs, metrics = measured_checkpoint(
        with_running_total(
            all_runs, [], RUN_KEY, truncate_to_day("run_ts"), lit(1), "turn"
        ),
        last="count(*)",
    )
    state_exprs = ["code_iso3", f"{CAPITAL_SQL} AS capital", "code_iso2"]
    upserts = lookup_join(
        journal.selectExpr(*RUN_KEY, *state_exprs),
        numbered_runs,
        RUN_KEY,
        "inner",
        ["code_iso3"],
    )
    states = initial_rows.selectExpr(*state_exprs, "0L AS turn").unionByName(
        upserts.drop(*RUN_KEY, "wanted")
    )
    block = expr(f"turn DIV {RUNS_PER_BLOCK}")
    ranges = build_validity_ranges(
        checkpoint(states), ["code_iso3"], ["turn"], block, PLACE_COLUMNS
    )

    # Each range includes the run that closes it: the place exists before that merge but not after.
    places = _explode_run_ranges(
        ranges.where(key_not_null_sql(PLACE_COLUMNS)), metrics["last"]
    ).groupBy("turn", *PLACE_COLUMNS)
    places = places.agg(
        expr("bool_or(is_current OR turn < valid_to) AS is_held"),
        expr("bool_and(turn = valid_from) AS is_new"),
    )
    requests = lookup_join(
        places.where("is_held"),
        numbered_runs.where("wanted"),
        ["turn"],
        "inner",
        PLACE_COLUMNS,
    )
    return requests.select(*RUN_KEY, *PLACE_COLUMNS, "is_new")


def _explode_run_ranges(ranges: DataFrame, last_run_number: int) -> DataFrame:
    """Explode each validity range into one row per run number (`turn`), including both bounds.

    Long ranges are split into blocks to spread the work across tasks.
    """
    end_sql = f"coalesce(valid_to, {last_run_number})"
    block_starts_sql = f"sequence(valid_from, {end_sql}, {RUNS_PER_BLOCK})"
    blocks = ranges.selectExpr("*", f"explode({block_starts_sql}) AS start")
    run_numbers_sql = f"sequence(start, least(start + {RUNS_PER_BLOCK - 1}, {end_sql}))"
    return blocks.repartition("code_iso3", "start").selectExpr(
        "*", f"explode({run_numbers_sql}) AS turn"
    )
