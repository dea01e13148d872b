"""Upsert runs into a versioned table, even when they arrive out of order or in parts.

Each table is stored with a baseline of its rows before any run, a journal of every run's upserts
partitioned by month, and start-of-month snapshots. In-order runs are merged directly into the
table. A late run, or an additional part of a run, updates its journal partition, and the table is
rebuilt by replaying the journal from the nearest preceding snapshot. Values, timestamps and
versions therefore always match the result of loading every run exactly once and in order.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from siltworks.functions.times import timestamp_ntz_literal
from siltworks.operators.keyed import first_per_key, with_partition_local_ids
from siltworks.operators.merge import upsert_versioned
from siltworks.plans.runs import IS_WITHDRAWN, Load, filter_by_runs, to_count_deltas
from siltworks.schemas import RUN_KEY, VERSION_COLUMNS, TimePartitioning, Table
from siltworks.session import checkpoint
from siltworks.sources.store import (
    MAX_PIECES,
    Snapshot,
    Transaction,
    build_partition_filter,
    partitions_of,
)

# A load spanning more months than this snapshots only the latest ones. Late runs are rarely older.
SNAPSHOTS_PER_LOAD = 3


def baseline_table(table: Table) -> Table:
    return replace(table, name=f"{table.name}_originals")


def journal_table(table: Table) -> Table:
    """Define the journal: one row per run and key with its values, response id and upsert count."""
    value_schema = table.schema_of(*table.columns_except("id", *VERSION_COLUMNS))
    lineage_schema = (
        "run_ts timestamp_ntz, execution_id string, response_id bigint, upserts bigint"
    )
    schema = f"{lineage_schema}, {value_schema}"
    key = (*RUN_KEY, *table.key)
    return Table(
        f"{table.name}_journal", schema, key, TimePartitioning("month", "run_ts")
    )


def snapshots_table(table: Table) -> Table:
    """Define the snapshots: table state, without ids, after all runs before month start `as_of`."""
    schema = f"as_of date, {table.schema_of(*table.columns_except('id'))}"
    return Table(
        f"{table.name}_snapshots", schema, table.key, TimePartitioning("month", "as_of")
    )


def read_journal(
    store: Snapshot, table: Table, month: date = date.min
) -> tuple[DataFrame, DataFrame]:
    """Return the table's last saved state before `month`, and all upserts since that state.

    By default, the state is the table as it was created or last imported.
    """
    journal = journal_table(table)
    snapshots = snapshots_table(table)
    if not _has_journal(store, table):
        return store.read(table), store.read(journal, [])
    start = max(
        (start for start in store.partitions(snapshots) if start <= month), default=None
    )
    if start is None:
        return store.read(baseline_table(table)), store.read(journal)
    replay_months = [
        partition for partition in store.partitions(journal) if partition >= start
    ]
    return store.read(snapshots, [start]).drop("as_of"), store.read(
        journal, replay_months
    )


def read_as_of(store: Snapshot, table: Table, timestamp: datetime) -> DataFrame:
    """Return the table state as of `timestamp`, without ids and including late-arriving runs."""
    start, entries = read_journal(store, table, timestamp.date())
    upserts = entries.where(col("run_ts") <= timestamp_ntz_literal(timestamp))
    return upsert_versioned(start, upserts, table.key, RUN_KEY).select(
        *table.columns_except("id")
    )


def read_journaled_upserts(load: Load) -> DataFrame:
    """Return the upserts from previously loaded parts of the load's runs."""
    transaction = load.transaction
    journal = journal_table(load.table)
    months = {None, *partitions_of(load.responses, journal)}
    entries = transaction.read(
        journal, months if _has_journal(transaction, load.table) else []
    )
    return filter_by_runs(entries, load.responses)


def _has_journal(store: Snapshot, table: Table) -> bool:
    return store.replaced_in(baseline_table(table)) > store.replaced_in(table)


def upsert_count_deltas(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str], sign: int = 1
) -> list[DataFrame]:
    """Count the first upsert of each new key as an insert and all other upserts as updates."""
    first_runs = first_per_key(batch, keys, RUN_KEY, RUN_KEY)
    new_keys = first_runs.join(existing.select(*keys), list(keys), "left_anti")
    upserts = f"{sign} * upserts"
    return [
        to_count_deltas(batch, staged=upserts, updated=upserts),
        to_count_deltas(new_keys, inserted=sign, updated=-sign),
    ]


def plan_upsert(load: Load, batch: DataFrame) -> None:
    """Plan the writes and count deltas for a `batch` containing all upserts of the load's runs."""
    table = load.table
    transaction = load.transaction
    journal = journal_table(load.table)
    if not _has_journal(transaction, table):
        transaction.clear(journal)
        transaction.clear(snapshots_table(table))
        load.write(transaction.replace, baseline_table(table), transaction.read(table))
    elif None in transaction.partitions(journal):
        # One-time migration of an unpartitioned journal to monthly partitions.
        transaction.replace(journal, transaction.read(journal))
    if load.earlier is None:
        _plan_merge(load, batch)
    else:
        _plan_replay(
            load, filter_by_runs(batch, load.earlier.where(IS_WITHDRAWN), "left_anti")
        )


def plan_withdrawal(load: Load) -> None:
    """Rebuild the table by replaying the journal without the load's withdrawn runs."""
    inserted = load.earlier.agg(F.sum("inserted")).first()[0]
    load.rows_before = load.transaction.row_count(load.table) - inserted
    load.tallies.append(
        to_count_deltas(
            load.responses, extracted="extracted", transformed="transformed"
        )
    )
    _plan_replay(load, load.transaction.read(journal_table(load.table), []))


def _plan_merge(load: Load, batch: DataFrame) -> None:
    table = load.table
    transaction = load.transaction
    journal = journal_table(load.table)
    existing = transaction.read(table)

    def append_to_journal() -> None:
        existing_months = set(transaction.partitions(journal))
        transaction.merge_small_pieces(journal, MAX_PIECES)
        transaction.append(
            journal, _union_with_journal(transaction.read(journal, []), batch)
        )
        snapshot_months = set(sorted(transaction.partitions(journal))[1:])
        _write_snapshots(
            transaction, table, existing, batch, snapshot_months - existing_months
        )

    merged = upsert_versioned(existing, batch, table.key, RUN_KEY)
    load.write(transaction.merge, table, _with_surrogate_ids(merged, load))
    load.write(append_to_journal)
    load.tallies.extend(upsert_count_deltas(existing, batch, table.key))


def _plan_replay(load: Load, batch: DataFrame) -> None:
    table = load.table
    transaction = load.transaction
    journal = journal_table(load.table)
    affected_months = partitions_of(load.responses, journal)
    existing = transaction.read(table)
    start, prior_entries = read_journal(transaction, table, min(affected_months))
    entries = checkpoint(
        _union_with_journal(
            filter_by_runs(prior_entries, load.responses, "left_anti"), batch
        )
    )
    upserts = entries.select(*batch.columns)
    months = {*affected_months, *transaction.partitions(journal)}
    months.update(transaction.partitions(snapshots_table(table)))
    stale_months = {month for month in months if month > min(affected_months)}

    rebuilt = upsert_versioned(start, upserts, table.key, RUN_KEY).drop("id")
    rebuilt = rebuilt.join(existing.select("id", *table.key), list(table.key), "left")
    transaction.clear(table)
    transaction.clear(journal, affected_months)
    load.write(transaction.append, table, _with_surrogate_ids(rebuilt, load))
    load.write(
        transaction.append,
        journal,
        entries.where(build_partition_filter(journal, affected_months)),
    )
    load.write(_write_snapshots, transaction, table, start, upserts, stale_months)
    load.tallies.extend(_prior_count_deltas(load))
    load.tallies.extend(upsert_count_deltas(start, prior_entries, table.key, sign=-1))
    load.tallies.extend(upsert_count_deltas(start, entries, table.key))


def _union_with_journal(journal: DataFrame, batch: DataFrame) -> DataFrame:
    return journal.unionByName(batch, allowMissingColumns=True)


def _with_surrogate_ids(rows: DataFrame, load: Load) -> DataFrame:
    return with_partition_local_ids(
        rows, load.table.key, load.transaction.max_id(load.table)
    )


def _write_snapshots(
    transaction: Transaction,
    table: Table,
    start: DataFrame,
    upserts: DataFrame,
    months: Collection[date],
) -> None:
    """Replace the snapshots for `months` by applying `upserts` to the initial state `start`."""
    if not months:
        return
    as_of = explode(lit(sorted(months)[-SNAPSHOTS_PER_LOAD:])).alias("as_of")
    prior_upserts = upserts.select("*", as_of).where("CAST(run_ts AS date) < as_of")
    snapshots = upsert_versioned(
        start.select("*", as_of), prior_upserts, ["as_of", *table.key], RUN_KEY
    )
    transaction.clear(snapshots_table(table), months)
    transaction.append(snapshots_table(table), snapshots)


def _prior_count_deltas(load: Load) -> list[DataFrame]:
    """Return the existing log as count deltas, except counts recomputed from the load's responses."""
    unaffected_runs = filter_by_runs(load.earlier, load.responses, "left_anti")
    read_counts = {
        "extracted": "extracted",
        "transformed": "transformed",
        "refused": "status = 'FAILED'",
    }
    merge_counts = {"staged": "staged", "inserted": "inserted", "updated": "updated"}
    return [
        to_count_deltas(unaffected_runs, **read_counts),
        to_count_deltas(load.earlier, **merge_counts, withdrawn=IS_WITHDRAWN),
    ]
