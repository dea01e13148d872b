"""Load the weather and air-quality time series."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit

from siltworks.feeds.readings import (
    AIR,
    WEATHER,
    Feed,
    get_valid_readings,
    parse_feed,
    get_invalid_readings,
)
from siltworks.functions.times import truncate_to_day
from siltworks.operators.joins import lookup_join, size_sql
from siltworks.operators.keyed import last_per_key, with_ids
from siltworks.operators.merge import get_new_rows, upsert_overwrite
from siltworks.plans import lineage
from siltworks.plans.runs import (
    IS_WITHDRAWN,
    RUN_LOG,
    Load,
    LoadReport,
    load_pending,
    latest_run_sql,
    filter_by_runs,
    to_count_deltas,
)
from siltworks.schemas import RUN_KEY, Table
from siltworks.session import checkpoint, run_concurrently, measured_checkpoint
from siltworks.sources.inbox import LoadInput
from siltworks.sources.store import (
    MergeCounts,
    Snapshot,
    TableSet,
    Transaction,
    repartition_by_layout,
    partitions_of,
    with_partition_column,
)

INVALID_READINGS = Table(
    "unfit_readings",
    "response_id bigint, run_ts timestamp_ntz, execution_id string, reason string",
    key=("response_id",),
)
# Matches runs that contain an invalid reading or were withdrawn.
_IS_REJECTED = "(transformed < extracted OR withdrawn > 0)"


def stage_table(feed: Feed) -> Table:
    """Return the staging table for a feed."""
    history = feed.history
    return Table(f"{feed.name}_stage", history.schema_of(*history.columns_except("id")))


def backfill_table(feed: Feed) -> Table:
    """Return the table of keys that the last backfill inserted or updated."""
    key_schema = feed.history.schema_of(*feed.history.key)
    return Table(f"{feed.name}_backfill", f"{key_schema}, operation string")


@dataclass(frozen=True)
class FeedBatch:
    """A feed's deduplicated readings, parsed once, and the dates covered by the valid ones."""

    feed: Feed
    readings: DataFrame
    days: list[date]
    key_bytes: int

    @classmethod
    def parse(cls, responses: DataFrame, feed: Feed) -> FeedBatch:
        readings, metrics = measured_checkpoint(
            parse_feed(responses, feed).distinct(),
            days="collect_set(IF(size(faults) = 0, CAST(measured_at AS date), NULL))",
            key_bytes=size_sql(feed.history.key),
        )
        return cls(feed, readings, **metrics)

    @property
    def months(self) -> list[date]:
        return sorted({self.feed.history.period.start_of(day) for day in self.days})

    def stored_keys(self, snapshot: Snapshot) -> DataFrame:
        """Read history keys covering all the batch's duplicates, from as few files as possible.

        An inactive station returns the same stale reading on every poll. Staging holds the last
        run, whose keys are all stored, so those duplicates are found without scanning old months.
        """
        history = self.feed.history
        staging = stage_table(self.feed)
        if snapshot.replaced_in(staging) <= snapshot.replaced_in(history):
            return snapshot.read_days(history, self.days).select(*history.key)
        staged_keys = snapshot.read(staging).select(*history.key).distinct()
        batch_keys = get_valid_readings(self.readings).select(*history.key).distinct()
        unmatched_keys = batch_keys.join(staged_keys, list(history.key), "left_anti")
        days = unmatched_keys.agg(collect_set(truncate_to_day("measured_at"))).first()[
            0
        ]
        return (
            snapshot.read_days(history, days)
            .select(*history.key)
            .unionByName(staged_keys)
        )

    def unseen(self, readings: DataFrame, history: DataFrame) -> DataFrame:
        """From a subset of the batch, return the earliest reading for each key not in `history`."""
        keys = self.feed.history.key
        return get_new_rows(history, readings, keys, ["response_id"], self.key_bytes)


@dataclass(frozen=True)
class AppendPlan:
    """The planned result of appending a batch: accepted readings, new rows and count deltas."""

    admitted: DataFrame
    newest_run: list[str] | None
    new: DataFrame
    tallies: list[DataFrame]


def plan_append(batch: FeedBatch, history: DataFrame) -> AppendPlan:
    """Plan an append of the runs whose readings are all valid.

    On duplicate keys, existing rows take precedence, followed by the earliest response.
    """
    runs, metrics = _count_valid_by_run(batch)
    rejected = runs.where(_IS_REJECTED).select(*RUN_KEY)
    accepted = lookup_join(
        get_valid_readings(batch.readings),
        rejected,
        RUN_KEY,
        "left_anti",
        ["response_id"],
        metrics["size"],
    )
    new_rows = checkpoint(batch.unseen(accepted, history))
    deltas = _build_count_deltas(runs, new_rows.withColumn("inserted", lit(1)))
    return AppendPlan(accepted, metrics["newest"], new_rows, deltas)


def _count_valid_by_run(
    batch: FeedBatch, log: DataFrame | None = None
) -> tuple[DataFrame, dict]:
    """Count all (`extracted`) and valid (`transformed`) readings per run, plus any `log` counts."""
    counts = to_count_deltas(
        batch.readings, extracted=1, transformed="size(faults) = 0", withdrawn=0
    )
    if log is not None:
        counts = counts.union(_logged_run_counts(log))
    runs = counts.groupBy(*RUN_KEY).sum("extracted", "transformed", "withdrawn")
    return _checkpoint_runs(runs.toDF(*counts.columns))


def _logged_run_counts(log: DataFrame) -> DataFrame:
    return to_count_deltas(
        log, extracted="extracted", transformed="transformed", withdrawn=IS_WITHDRAWN
    )


def _checkpoint_runs(runs: DataFrame) -> tuple[DataFrame, dict]:
    latest_run_expr = latest_run_sql(f"extracted > 0 AND NOT {_IS_REJECTED}")
    return measured_checkpoint(runs, newest=latest_run_expr, size=size_sql(RUN_KEY))


def _build_count_deltas(runs: DataFrame, inserts: DataFrame) -> list[DataFrame]:
    """Build count deltas, counting an accepted run's readings as duplicates unless `inserted`."""
    run_deltas = to_count_deltas(
        runs,
        extracted="extracted",
        transformed="transformed",
        staged="extracted",
        duplicates=f"IF({_IS_REJECTED}, 0, extracted)",
        refused=_IS_REJECTED,
        withdrawn="withdrawn",
    )
    return [
        run_deltas,
        to_count_deltas(inserts, inserted="inserted", duplicates="-inserted"),
    ]


def load_series(
    responses: LoadInput,
    warehouse: str,
    feed: Feed,
    runs: Collection[str] | None = None,
) -> LoadReport:
    """Append new readings from the pending responses, accepting or rejecting each run as a whole.

    Regardless of how responses are batched or ordered, the history and run log match the result of
    loading them all at once. In-order runs read only the keys for the affected days and do not
    rewrite any files.
    """

    def plan(load: Load) -> None:
        batch = FeedBatch.parse(load.responses, feed)
        load.empty_status = _empty_status(feed)
        load.write(set_unfit_aside, load.transaction, batch)
        (_plan_in_order if load.earlier is None else _plan_out_of_order)(load, batch)

    responses = responses.where(col("feed") == feed.name)
    return load_pending(feed.name, responses, warehouse, feed.history, runs, plan)


def _empty_status(feed: Feed) -> str:
    """Return the status for a run with no readings.

    Every successful weather call returns a reading, so an empty weather run counts as failed.
    """
    return "NO_DATA" if feed.outcomes else "FAILED"


def _plan_in_order(load: Load, batch: FeedBatch) -> None:
    feed, transaction = batch.feed, load.transaction
    plan = plan_append(batch, batch.stored_keys(transaction))
    load.stage(stage_table(feed), plan.admitted, plan.newest_run)
    load.write(lineage.append_readings, transaction, feed, plan.new, lineage.APPEND)
    load.write(
        lineage.keep_readings, transaction, feed, get_valid_readings(batch.readings)
    )
    load.tallies.extend(plan.tallies)


def _plan_out_of_order(load: Load, batch: FeedBatch) -> None:
    """Resolve conflicts again for the batch's keys and those of loaded runs that it invalidates."""
    feed = batch.feed
    transaction = load.transaction
    key = batch.feed.history.key
    if load.retried is not None:
        lineage.delete_run_readings(transaction, feed, load.retried)
    invalidated = filter_by_runs(
        load.earlier.where("inserted > 0"), get_invalid_readings(batch.readings)
    )
    (runs, metrics), (invalidated_since,), _ = run_concurrently(
        transaction.spark,
        partial(_count_valid_by_run, batch, load.earlier),
        invalidated.selectExpr("string(min(run_ts))").first,
        partial(
            lineage.keep_readings, transaction, feed, get_valid_readings(batch.readings)
        ),
    )
    rejected = runs.where(_IS_REJECTED)
    affected_keys = get_valid_readings(batch.readings).select(*key)
    if invalidated_since is not None:
        retracted = filter_by_runs(
            lineage.read_appended_since(transaction, feed, invalidated_since), rejected
        )
        affected_keys = affected_keys.union(retracted.select(*key))
    _recount_runs(
        load,
        feed,
        runs,
        lineage.resolve_key_conflicts(transaction, feed, affected_keys, rejected),
    )
    _restage(load, feed, metrics["newest"])


def plan_withdrawal(load: Load, feed: Feed) -> None:
    """Replace the withdrawn runs' rows with any readings that were skipped as their duplicates."""
    transaction = load.transaction
    (runs, metrics), (since,) = run_concurrently(
        transaction.spark,
        partial(_checkpoint_runs, _logged_run_counts(load.earlier)),
        load.responses.selectExpr("string(min(run_ts))").first,
    )
    rejected = runs.where(_IS_REJECTED)
    retracted = filter_by_runs(
        lineage.read_appended_since(transaction, feed, since), rejected
    )
    _recount_runs(
        load,
        feed,
        runs,
        lineage.resolve_key_conflicts(transaction, feed, retracted, rejected),
    )
    _restage(load, feed, metrics["newest"])


def _restage(load: Load, feed: Feed, latest_run: list[str] | None) -> None:
    readings = lineage.read_candidates_since(
        load.transaction, feed, latest_run and latest_run[0]
    )
    load.transaction.clear(stage_table(feed))
    load.stage(stage_table(feed), readings, latest_run)


def _recount_runs(load: Load, feed: Feed, runs: DataFrame, since: str | None) -> None:
    """Recompute counts for `runs` from the current history. Runs before `since` are unaffected."""
    inserted = lineage.count_inserts_by_run(load.transaction, feed, load.earlier, since)
    load.tallies.extend(_build_count_deltas(runs, inserted))
    load.rows_after = load.transaction.row_count(feed.history)


def load_weather(
    responses: LoadInput, warehouse: str, runs: Collection[str] | None = None
) -> LoadReport:
    """Append new readings to the weather history; see `load_series`."""
    return load_series(responses, warehouse, WEATHER, runs)


def load_air_quality(
    responses: LoadInput, warehouse: str, runs: Collection[str] | None = None
) -> LoadReport:
    """Append new readings to the air-quality history; see `load_series`."""
    return load_series(responses, warehouse, AIR, runs)


def backfill_series(responses: DataFrame, warehouse: str, feed: Feed) -> MergeCounts:
    """Upsert readings, overwriting existing rows with the latest response for each key.

    Invalid readings are quarantined individually. Only monthly partitions with batch rows are
    rewritten. Later appends never change these rows, and the run log is recomputed as if the
    backfill had preceded all runs.
    """
    batch = FeedBatch.parse(responses, feed)
    readings = get_valid_readings(batch.readings).withColumn("id", col("response_id"))
    with TableSet(
        responses.sparkSession, warehouse, feed.history
    ).transaction() as transaction:
        counts, _ = run_concurrently(
            transaction.spark,
            partial(
                _backfill, transaction, feed, readings, batch.months, batch.key_bytes
            ),
            partial(set_unfit_aside, transaction, batch),
        )
        return counts


def upsert_series(rows: DataFrame, warehouse: str, feed: Feed) -> MergeCounts:
    """Backfill from rows that already match the history schema, using the highest `id` per key."""
    rows = rows.withColumn("response_id", lit(None).cast("bigint"))
    with TableSet(
        rows.sparkSession, warehouse, feed.history
    ).transaction() as transaction:
        return _backfill(transaction, feed, rows, partitions_of(rows, feed.history))


def _backfill(
    transaction: Transaction,
    feed: Feed,
    rows: DataFrame,
    months: list[date],
    key_bytes: int | None = None,
) -> MergeCounts:
    history = feed.history.traced
    key = list(feed.history.key)
    existing = transaction.read(history, months)
    latest = last_per_key(
        rows, key, ["id"], history.columns_except("id", "origin", *key)
    )
    latest = latest.withColumn("origin", lit(lineage.BACKFILL))
    latest_with_ids = with_ids(latest, key, transaction.max_id(history))
    merged = upsert_overwrite(existing, latest_with_ids, key, key_bytes)
    changes = merged.where("operation <> 'KEEP'")
    # Unchanged rows come from files that already have the target layout, so they need no shuffle.
    unchanged = with_partition_column(merged.where("operation = 'KEEP'"), history)
    counts, _ = run_concurrently(
        transaction.spark,
        partial(
            transaction.merge,
            history,
            unchanged.unionByName(repartition_by_layout(changes, history)),
        ),
        partial(transaction.replace, backfill_table(feed), changes),
    )
    lineage.record_revisions(
        transaction, dict.fromkeys(months, transaction.version + 1)
    )
    if transaction.row_count(RUN_LOG):
        overwritten = existing.where(col("origin") == lineage.APPEND).join(
            latest, key, "left_semi"
        )
        _recompute_log(
            transaction,
            feed,
            overwritten.selectExpr("string(min(loaded_at))").first()[0],
        )
    return counts


def _recompute_log(transaction: Transaction, feed: Feed, since: str | None) -> None:
    log = transaction.read(RUN_LOG)
    load = Load(
        feed.name, feed.history, transaction, responses=log.limit(0), earlier=log
    )
    load.empty_status = _empty_status(feed)
    _recount_runs(load, feed, _logged_run_counts(log), since)
    load.write_log()


def set_unfit_aside(transaction: Transaction, batch: FeedBatch) -> None:
    """Record which of the batch's responses contain invalid readings, and why."""
    transaction.append_unseen(INVALID_READINGS, get_invalid_readings(batch.readings))
