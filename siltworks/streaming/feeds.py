"""Streaming jobs over raw responses and stored air quality readings.

No stream uses a watermark, because late data is always accepted. Deduplication state is kept in
partitioned tables rather than in a state store, which would grow without bound.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from siltworks.feeds.countries import (
    BASIC,
    get_accepted_records,
    extract_all_records,
    get_rejected_records,
    filter_responses,
)
from siltworks.feeds.readings import Feed, get_valid_readings
from siltworks.operators.keyed import last_per_key, with_ids
from siltworks.operators.merge import upsert_versioned
from siltworks.plans.countries import QUARANTINE
from siltworks.plans.lineage import STREAM, append_readings
from siltworks.plans.rollup import HOURLY_AQI, add_readings
from siltworks.plans.series import FeedBatch, set_unfit_aside, stage_table
from siltworks.schemas import COUNTRIES, Table
from siltworks.session import checkpoint, run_concurrently
from siltworks.sources.store import TableSet, Transaction
from siltworks.streaming.batches import start

_RECORD_ORDER = ("run_ts", "response_id", "position")

APPLIED_RESPONSES = Table(
    "applied_responses", "response_id bigint", key=("response_id",)
)
# State per country: the latest record (so an older one cannot overwrite it), the earliest run
# timestamp, whether the stream inserted the country, and the last micro-batch's upsert count.
LATEST_RECORDS = Table(
    "latest_records",
    f"""{COUNTRIES.schema_of(*BASIC.columns)}, run_ts timestamp_ntz, response_id bigint,
    position int, first_run_ts timestamp_ntz, is_new boolean, upserts bigint""",
    key=("code_iso3",),
)


def append_series(
    responses: DataFrame, warehouse: str, feed: Feed, every: str | None = None
) -> StreamingQuery:
    """Append readings with new keys and keep the latest micro-batch in the staging table.

    A stream never sees a complete run, so invalid readings are quarantined individually.
    """

    def process_batch(transaction: Transaction, arrived: DataFrame) -> None:
        batch = FeedBatch.parse(arrived, feed)
        valid_df = get_valid_readings(batch.readings)
        new_df = batch.unseen(valid_df, batch.stored_keys(transaction))
        run_concurrently(
            transaction.spark,
            partial(append_readings, transaction, feed, new_df, STREAM),
            partial(transaction.replace, stage_table(feed), valid_df),
            partial(set_unfit_aside, transaction, batch),
        )

    tables = TableSet(responses.sparkSession, warehouse, feed.history)
    feed_df = responses.where(col("feed") == feed.name)
    return start(feed_df, tables, f"{feed.name}_responses", process_batch, every)


def upsert_countries(
    responses: DataFrame, warehouse: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the basic fields of each distinct response exactly once, in any arrival order.

    Geographic and cultural columns are left unchanged.
    """
    tables = TableSet(responses.sparkSession, warehouse, COUNTRIES)
    basic_df = filter_responses(responses, [BASIC])
    return start(basic_df, tables, "country_responses", _upsert_countries, every)


def _upsert_countries(transaction: Transaction, arrived: DataFrame) -> None:
    key_cols = list(COUNTRIES.key)
    target_df = transaction.read(COUNTRIES)
    id_range = arrived.agg(F.min("response_id"), F.max("response_id")).first()
    applied_df = transaction.read(APPLIED_RESPONSES).where(
        col("response_id").between(*id_range)
    )
    records_df = checkpoint(
        extract_all_records(arrived, [BASIC]).join(
            applied_df, "response_id", "left_anti"
        )
    )
    latest_df = checkpoint(
        _get_latest_records(records_df, transaction.read(LATEST_RECORDS), target_df)
    )

    updates_df = latest_df.where("upserts > 0")
    merged_df = (
        upsert_versioned(target_df, updates_df, key_cols, _RECORD_ORDER)
        .join(
            updates_df.where("is_new").select(*key_cols, "first_run_ts"),
            key_cols,
            "left",
        )
        .withColumn("first_loaded_at", coalesce("first_run_ts", "first_loaded_at"))
        .transform(with_ids, key_cols, transaction.max_id(COUNTRIES))
    )
    run_concurrently(
        transaction.spark,
        partial(transaction.merge, COUNTRIES, merged_df),
        partial(transaction.replace, LATEST_RECORDS, latest_df),
        partial(
            transaction.append, APPLIED_RESPONSES, records_df.where("position = 0")
        ),
        partial(transaction.append, QUARANTINE, get_rejected_records(records_df)),
    )


def _get_latest_records(
    records_df: DataFrame, state_df: DataFrame, countries_df: DataFrame
) -> DataFrame:
    incoming_df = (
        get_accepted_records(records_df, BASIC)
        .where("code_iso3 IS NOT NULL")
        .selectExpr("*", "run_ts AS first_run_ts", "1L AS upserts")
    )
    latest_df = last_per_key(
        incoming_df.unionByName(
            state_df.withColumn("upserts", lit(0)), allowMissingColumns=True
        ),
        ["code_iso3"],
        _RECORD_ORDER,
        ["code_iso2", *BASIC.values, *_RECORD_ORDER],
        first_run_ts="min(first_run_ts)",
        was_new="bool_or(is_new)",
        upserts="sum(upserts)",
    )
    return latest_df.join(
        countries_df.select("code_iso3", "id"), "code_iso3", "left"
    ).selectExpr("* EXCEPT (id, was_new)", "coalesce(was_new, id IS NULL) AS is_new")


def hourly_aqi(
    readings: DataFrame, warehouse: str, every: str | None = None
) -> StreamingQuery:
    """Aggregate a stream of already deduplicated air readings into the hourly AQI table."""
    tables = TableSet(readings.sparkSession, warehouse, HOURLY_AQI)
    aqi_df = readings.select("city_name", "measured_at", "aqi")
    return start(aqi_df, tables, "air_readings", add_readings, every)
