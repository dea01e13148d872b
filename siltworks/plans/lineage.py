"""Row-level lineage and key conflict resolution for time series.

Every history row records its `origin` and source response. A side table stores all candidate
readings submitted to appends, whether or not they were inserted. This allows a key to be resolved
again when a run arrives late or is later rejected, and run log counts to be derived from the table.
Both tables track the latest run per month, so these operations can prune unaffected partitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct

from siltworks.feeds.readings import Feed
from siltworks.operators.joins import (
    lookup_join,
    salted_join,
    bloom_filter_join,
    size_sql,
)
from siltworks.operators.keyed import first_per_key
from siltworks.plans.runs import RUN_LOG, filter_by_runs
from siltworks.schemas import RUN_KEY, Table
from siltworks.session import measured_checkpoint
from siltworks.sources.store import (
    MAX_PIECES,
    Snapshot,
    TableSet,
    Transaction,
    repartition_and_assign_ids,
    partitions_of,
)

# Row origins. Only appended rows can be replaced by another reading.
STORED = "stored"
APPEND = "append"
BACKFILL = "backfill"
STREAM = "stream"

# Markers with this prefix map a month to the latest version in which its rows were replaced.
_REVISION_MARKER_PREFIX = "revised "


def readings_table(feed: Feed) -> Table:
    """Return the table of all valid readings submitted to appends, including from rejected runs."""
    history = feed.history
    schema = f"response_id bigint, {history.schema_of(*history.columns_except('id'))}"
    return Table(
        f"{feed.name}_readings", schema, (*history.key, "response_id"), history.period
    )


def read_candidate_readings(
    snapshot: Snapshot, feed: Feed, months: list[date] | None = None
) -> DataFrame:
    """Read `readings_table` with `run_ts` added. Importing the history invalidates these rows."""
    df = snapshot.read(
        readings_table(feed), months if _has_readings(snapshot, feed) else []
    )
    return _with_run_ts(df)


def read_candidates_since(
    snapshot: Snapshot, feed: Feed, since: str | None
) -> DataFrame:
    """Read the candidate readings of runs at or after `since`; empty if `since` is None."""
    months = _months_since(snapshot, readings_table(feed), since)
    return _filter_runs_since(read_candidate_readings(snapshot, feed, months), since)


def _has_readings(snapshot: Snapshot, feed: Feed) -> bool:
    return snapshot.replaced_in(readings_table(feed)) > snapshot.replaced_in(
        feed.history
    )


def _with_run_ts(df: DataFrame) -> DataFrame:
    return df.withColumn("run_ts", col("loaded_at"))


def _filter_runs_since(df: DataFrame, since: str | None) -> DataFrame:
    return df.where(col("run_ts") >= lit(since).cast("timestamp_ntz"))


def _latest_run_marker(table: Table, month: date) -> str:
    return f"newest run in {table.name} {month}"


def _months_since(snapshot: Snapshot, table: Table, since: str | None) -> list[date]:
    """Return the month partitions that may contain rows from runs at or after `since`."""
    return [
        month
        for month in snapshot.partitions(table)
        if since is not None
        and snapshot.marks.get(_latest_run_marker(table, month), "") >= since
    ]


def _write_stats_sql(table: Table, condition: str = "true") -> dict[str, str]:
    """Return aggregates for `_record_write_stats`: the months and latest run of matching rows."""
    return {
        "reached": f"collect_set(IF({condition}, {table.period.start_sql}, NULL))",
        "newest": f"string(max(IF({condition}, loaded_at, NULL)))",
    }


def _record_write_stats(
    transaction: Transaction, table: Table, stats: Mapping[str, Any]
) -> None:
    for month in stats["reached"]:
        marker = _latest_run_marker(table, month)
        transaction.marks[marker] = max(
            stats["newest"], transaction.marks.get(marker, "")
        )


def append_readings(
    transaction: Transaction, feed: Feed, new: DataFrame, origin: str
) -> None:
    """Assign IDs to `new` readings and append them to the history. Their keys must not exist yet."""
    history = feed.history.traced
    rows = new.withColumn("origin", lit(origin))
    rows_with_ids = repartition_and_assign_ids(
        rows, history, transaction.max_id(history)
    )
    stats_exprs = _write_stats_sql(history, f"origin = '{APPEND}'")
    _record_write_stats(
        transaction, history, transaction.append(history, rows_with_ids, **stats_exprs)
    )


def keep_readings(transaction: Transaction, feed: Feed, readings: DataFrame) -> None:
    """Add candidate readings to `readings_table`. They must not have been submitted before."""
    table = readings_table(feed)
    if _has_readings(transaction, feed):
        transaction.merge_small_pieces(table, MAX_PIECES)
        stats = transaction.append(table, readings, **_write_stats_sql(table))
    else:
        stats = transaction.replace(table, readings, **_write_stats_sql(table))
    _record_write_stats(transaction, table, stats)


def delete_run_readings(transaction: Transaction, feed: Feed, runs: DataFrame) -> None:
    """Delete the candidate readings of failed `runs` that are about to be retried."""
    table = readings_table(feed)
    since = runs.selectExpr("string(min(run_ts))").first()[0]
    if months := partitions_of(
        filter_by_runs(read_candidates_since(transaction, feed, since), runs), table
    ):
        remaining_rows = filter_by_runs(
            read_candidate_readings(transaction, feed, months), runs, "left_anti"
        )
        transaction.clear(table, months)
        transaction.append(table, remaining_rows)


def read_appended_since(snapshot: Snapshot, feed: Feed, since: str | None) -> DataFrame:
    """Read the rows appended by runs at or after `since`; empty if `since` is None.

    Only the affected months are read, and older files within them are skipped using file statistics.
    """
    df = snapshot.read(
        feed.history.traced, _months_since(snapshot, feed.history, since)
    )
    return _filter_runs_since(_with_run_ts(df.where(col("origin") == APPEND)), since)


def resolve_key_conflicts(
    transaction: Transaction, feed: Feed, keys: DataFrame, rejected_runs: DataFrame
) -> str | None:
    """Resolve each of `keys` to its earliest candidate reading outside `rejected_runs`, if any.

    Only appended rows can be replaced or deleted, and a replaced row keeps its `id`. Within a month,
    only the folders containing such rows are rewritten. Returns the timestamp of the earliest run
    that gained or lost a row, or None if nothing changed.
    """
    history = feed.history.traced
    key = list(feed.history.key)
    month_sql = feed.history.period.start_sql
    keys, key_stats = measured_checkpoint(
        keys.select(*key).distinct(),
        months=f"collect_set({month_sql})",
        size=size_sql(key),
    )
    candidates = read_candidate_readings(transaction, feed, key_stats["months"])
    matching_candidates = lookup_join(
        candidates, keys, key, "left_semi", ["response_id"], key_stats["size"]
    )
    value_columns = readings_table(feed).columns_except(*key)
    earliest = first_per_key(
        filter_by_runs(matching_candidates, rejected_runs, "left_anti"),
        key,
        ["response_id"],
        value_columns,
    )
    history_rows = transaction.read_with_folder(history, key_stats["months"])
    existing_rows = bloom_filter_join(
        history_rows, keys, key, "left_semi", key_stats["size"]
    ).selectExpr(*key, "id", "struct(origin, response_id, loaded_at, folder) AS held")
    changes, change_stats = measured_checkpoint(
        earliest.join(existing_rows, key, "full").where(
            f"held IS NULL OR held.origin = '{APPEND}' AND NOT held.response_id <=> response_id"
        ),
        months=f"collect_set(IF(held IS NULL, NULL, {month_sql}))",
        folders="collect_set(held.folder)",
        since="string(min(least(loaded_at, held.loaded_at)))",
        **_write_stats_sql(history, "response_id IS NOT NULL"),
    )
    if change_stats["since"] is not None:
        folder_rows = transaction.read_folders(history, change_stats["folders"])
        unchanged_rows = bloom_filter_join(
            folder_rows, changes, key, "left_anti", key_stats["size"]
        )
        upserts = changes.where("response_id IS NOT NULL").withColumn(
            "origin", lit(APPEND)
        )
        rows = unchanged_rows.unionByName(upserts.drop("held"))
        transaction.clear_folders(history, change_stats["folders"])
        transaction.append(
            history,
            repartition_and_assign_ids(rows, history, transaction.max_id(history)),
        )
        _record_write_stats(transaction, history, change_stats)
        record_revisions(
            transaction, dict.fromkeys(change_stats["months"], transaction.version + 1)
        )
    return change_stats["since"]


def count_inserts_by_run(
    snapshot: Snapshot, feed: Feed, log: DataFrame, since: str | None
) -> DataFrame:
    """Return the number of history rows `inserted` by each run.

    Runs at or after `since` are recounted from row lineage. Other counts are taken from `log`.
    """
    recounted = (
        read_appended_since(snapshot, feed, since)
        .groupBy(*RUN_KEY)
        .agg(count("*").alias("inserted"))
    )
    if since is not None:
        log = log.where(col("run_ts") < lit(since).cast("timestamp_ntz"))
    return recounted.unionByName(log.select(*RUN_KEY, "inserted"))


def read_lineage(spark: SparkSession, warehouse: str, feed: Feed) -> DataFrame:
    """Read the history with `origin`, `response_id` and a skipped reading count (`passed_over`)."""
    snapshot = TableSet(spark, warehouse, feed.history).snapshot()
    key = list(feed.history.key)
    history_rows = snapshot.read(feed.history.traced).fillna({"origin": STORED})
    skipped = read_candidate_readings(snapshot, feed).join(
        history_rows, [*key, "response_id"], "left_anti"
    )
    skipped_counts = skipped.groupBy(*key).agg(count("*").alias("passed_over"))
    return history_rows.join(skipped_counts, key, "left").fillna({"passed_over": 0})


def read_skipped_readings(spark: SparkSession, warehouse: str, feed: Feed) -> DataFrame:
    """Return the candidate readings not in the history, to show what a backfill would change.

    `reason` is `run_failed` or `run_withdrawn`, or else describes the existing row for the key:
    `earlier_response`, `backfilled` or `already_stored`. `held_by` is that row's response ID, if
    known, and `differs_in` lists the columns that differ. Both are null if the key has no row.
    """
    snapshot = TableSet(spark, warehouse, feed.history).snapshot()
    history = feed.history
    key = list(history.key)
    log = snapshot.read(RUN_LOG).select(*RUN_KEY, "status")
    value_columns = history.columns_except("id", "execution_id", "loaded_at", *key)
    existing_rows = snapshot.read(
        history.traced, snapshot.partitions(readings_table(feed))
    )
    existing_rows = existing_rows.select(
        *key, struct("origin", "response_id", *value_columns).alias("held")
    )
    candidates = salted_join(
        read_candidate_readings(snapshot, feed),
        existing_rows,
        key,
        "left",
        ["response_id"],
    )
    skipped = candidates.where("NOT response_id <=> held.response_id")
    diff_sql = ", ".join(
        f"IF({name} <=> held.{name}, NULL, '{name}')" for name in value_columns
    )
    return lookup_join(skipped, log, RUN_KEY, "inner", ["response_id"]).selectExpr(
        *key,
        "response_id",
        "execution_id",
        f"""CASE WHEN status <> 'SUCCESS' THEN 'run_' || lower(status)
        WHEN held.origin = '{APPEND}' THEN 'earlier_response'
        WHEN held.origin = '{BACKFILL}' THEN 'backfilled' ELSE 'already_stored' END AS reason""",
        "held.response_id AS held_by",
        f"IF(held IS NULL, NULL, array_compact(array({diff_sql}))) AS differs_in",
    )


def get_revisions(snapshot: Snapshot) -> dict[date, int]:
    """Map each month with replaced or deleted rows to the latest version that revised it.

    Tables derived from a history compare these with the revisions they have already processed.
    """
    return {
        date.fromisoformat(marker.removeprefix(_REVISION_MARKER_PREFIX)): version
        for marker, version in snapshot.marks.items()
        if marker.startswith(_REVISION_MARKER_PREFIX)
    }


def record_revisions(transaction: Transaction, revisions: Mapping[date, int]) -> None:
    """Record `revisions` so they are committed together with the transaction's rows."""
    transaction.marks.update(
        {
            f"{_REVISION_MARKER_PREFIX}{month}": version
            for month, version in revisions.items()
        }
    )
