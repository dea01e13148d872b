"""Load the versioned country and region tables."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit

from siltworks.feeds.countries import (
    REGION,
    STAGED_FIELD_SETS,
    WIDE,
    FieldSet,
    get_accepted_records,
    join_field_sets,
    compute_region_statistics,
    get_rejected_records,
    filter_responses,
    extract_run_records,
)
from siltworks.operators.joins import lookup_join, size_sql
from siltworks.operators.keyed import last_per_key
from siltworks.plans.runs import (
    RUN_LOG,
    Load,
    LoadReport,
    load_pending,
    latest_run_sql,
    to_count_deltas,
)
from siltworks.plans.versions import read_journaled_upserts, plan_upsert
from siltworks.schemas import COUNTRIES, REGION_STATS, RUN_KEY, VERSION_COLUMNS, Table
from siltworks.session import checkpoint, measured_checkpoint
from siltworks.sources.inbox import LoadInput, read_all_rows
from siltworks.sources.store import TableSet

_LINEAGE_SCHEMA = "execution_id string, loaded_at timestamp_ntz"

QUARANTINE = Table(
    "quarantined_countries",
    """response_id bigint, position int, run_ts timestamp_ntz, execution_id string,
    field_set string, code string, reason string, element string""",
    key=("response_id", "position"),
)
STAGING_LOG = replace(RUN_LOG, name="staging_runs")
# The single-pass feed lacks nine columns, so it must not overwrite the full country table.
SINGLE_PASS_COUNTRIES = replace(COUNTRIES, name="countries_single_pass")
REGION_STAGE = Table(
    "region_stats_stage",
    f"{REGION_STATS.schema_of(*REGION_STATS.columns_except('id', *VERSION_COLUMNS))}, {_LINEAGE_SCHEMA}",
)


def stage_table(field_set: FieldSet) -> Table:
    """Return the staging table definition for a field set."""
    field_schema = COUNTRIES.schema_of(*field_set.columns)
    return Table(
        f"countries_{field_set.name}_stage",
        f"response_id bigint, position int, {field_schema}, {_LINEAGE_SCHEMA}",
    )


def stage_countries(
    responses: DataFrame, warehouse: str, field_set: FieldSet
) -> tuple[DataFrame, LoadReport]:
    """Stage one field set without merging it; return all runs' accepted rows and the report."""
    responses = filter_responses(responses, [field_set])
    with TableSet(
        responses.sparkSession, warehouse, COUNTRIES
    ).transaction() as transaction:
        job_name = f"stage_{field_set.name}"
        staging_table = stage_table(field_set)
        load = Load(job_name, staging_table, transaction, responses, log=STAGING_LOG)
        accepted = get_accepted_records(_plan_staging(load, [field_set]), field_set)
        load.tallies.append(to_count_deltas(accepted, staged=1))
        return accepted, load.finish()


def load_countries(
    responses: LoadInput, warehouse: str, runs: Collection[str] | None = None
) -> LoadReport:
    """Stage the three field sets of each pending run, join them and upsert the country table.

    A run fails if every request for one of its field sets failed. A loaded run that receives more
    responses is re-evaluated in full, so `responses` must still include its earlier responses.
    """

    def plan_load(load: Load) -> None:
        records = _plan_staging(load, STAGED_FIELD_SETS)
        plan_upsert(load, checkpoint(join_field_sets(records)))

    responses = filter_responses(responses, STAGED_FIELD_SETS)
    return load_pending("countries", responses, warehouse, COUNTRIES, runs, plan_load)


def load_countries_single_pass(
    responses: LoadInput, warehouse: str, runs: Collection[str] | None = None
) -> LoadReport:
    """Upsert each pending run's single wide response. Reject runs with a null or duplicate code."""

    def plan_load(load: Load) -> None:
        accepted = get_accepted_records(_plan_staging(load, [WIDE]), WIDE).withColumn(
            "upserts", lit(1)
        )
        invalid_keys, metrics = measured_checkpoint(
            accepted.groupBy(*RUN_KEY, "code_iso3")
            .count()
            .where("count > 1 OR code_iso3 IS NULL"),
            size=size_sql(RUN_KEY),
        )
        rejected_runs = invalid_keys.select(*RUN_KEY)
        load.tallies.append(to_count_deltas(rejected_runs, refused=1))
        batch = lookup_join(
            accepted, rejected_runs, RUN_KEY, "left_anti", ["position"], metrics["size"]
        )
        plan_upsert(load, batch)

    responses = filter_responses(responses, [WIDE])
    return load_pending(
        "single_pass", responses, warehouse, SINGLE_PASS_COUNTRIES, runs, plan_load
    )


def load_region_stats(
    responses: LoadInput,
    warehouse: str,
    runs: Collection[str] | None = None,
    regions: Collection[str] | None = None,
) -> LoadReport:
    """Upsert each pending run's region statistics. A failed region does not block the others.

    If `regions` is given, only those are loaded and the runs' other regions stay pending.
    """

    def plan_load(load: Load) -> None:
        batch = compute_region_statistics(load.responses)
        if load.earlier is not None:
            combined = batch.unionByName(
                read_journaled_upserts(load).select(*batch.columns)
            )
            value_columns = [
                column for column in batch.columns if column not in (*RUN_KEY, "region")
            ]
            batch = last_per_key(
                combined, [*RUN_KEY, "region"], ["response_id"], value_columns
            )
        batch, metrics = measured_checkpoint(batch, newest=latest_run_sql())
        load.tallies.append(
            to_count_deltas(batch, extracted="total_countries", transformed=1)
        )
        load.stage(REGION_STAGE, batch, metrics["newest"])
        plan_upsert(load, batch.withColumn("upserts", lit(1)))

    responses = filter_responses(responses, [REGION])
    if regions is not None:
        responses = read_all_rows(responses).where(
            col("region_name").isin(list(regions))
        )
    return load_pending("regions", responses, warehouse, REGION_STATS, runs, plan_load)


def _plan_staging(load: Load, field_sets: Sequence[FieldSet]) -> DataFrame:
    """Parse the load's records once, plan the staging and quarantine writes, and return them."""
    responses = load.whole_runs()
    field_set_status = responses.groupBy(*RUN_KEY, "field_set").agg(
        bool_or("ok").alias("ok")
    )
    load.tallies.append(to_count_deltas(field_set_status, refused="NOT ok"))
    records, latest_runs = measured_checkpoint(
        extract_run_records(responses, field_sets),
        **{
            field_set.name: latest_run_sql(field_set.accepts_sql)
            for field_set in field_sets
        },
    )
    load.tallies.append(
        to_count_deltas(records, extracted=1, transformed="reason IS NULL")
    )
    load.write(
        load.transaction.append_unseen, QUARANTINE, get_rejected_records(records)
    )
    for field_set in field_sets:
        load.stage(
            stage_table(field_set),
            get_accepted_records(records, field_set),
            latest_runs[field_set.name],
        )
    return records
