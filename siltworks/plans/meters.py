"""Load the nine water-meter tables with one shared routine driven by their table definitions."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, bool_and, col, expr, xxhash64

from siltworks.metering.history import to_history_rows, history_table
from siltworks.operators.blocks import range_partition_filters
from siltworks.operators.keyed import key_not_null_sql, with_partition_local_ids
from siltworks.operators.merge import (
    AUDIT_ORDER,
    get_audited_changes,
    deduplicate_audited,
    upsert_audited,
)
from siltworks.operators.skew import has_hot_key
from siltworks.schemas import Table
from siltworks.session import run_concurrently
from siltworks.sources.store import (
    MAX_PIECES,
    MergeCounts,
    PartitionValue,
    Snapshot,
    TableSet,
    Transaction,
    build_partition_filter,
    repartition_and_assign_ids,
    partitions_of,
    with_partition_column,
)

logger = logging.getLogger(__name__)

# Approximate maximum bucket size. Updating a meter, account or route rewrites its whole bucket.
ROWS_PER_BUCKET = 250_000
# Marker that stores a history table's current bucket count.
_BUCKET_COUNT_MARKER = "buckets"


def rejects_table(staging: Table) -> Table:
    """Return the table that quarantines full staged rows with a null key, along with a reason."""
    return Table(
        f"{staging.name}_rejected", f"{staging.schema}, reason string", key=("id",)
    )


def id_mapping_table(staging: Table) -> Table:
    """Return the table that maps natural keys to surrogate ids."""
    schema = f"id bigint, {staging.schema_of(*staging.key)}"
    return replace(staging, name=f"{staging.name}_ids", schema=schema, max_chars={})


def long_texts_table(staging: Table) -> Table:
    """Return the table that logs length violations. Those rows are still loaded, untruncated."""
    schema = (
        "id bigint, execution_id string, column_name string, chars int, max_chars int"
    )
    return Table(f"{staging.name}_too_long", schema, key=("id", "column_name"))


def merge_batch(
    transaction: Transaction, staged: DataFrame, staging: Table
) -> tuple[MergeCounts, set[PartitionValue]]:
    """Upsert staged rows into their history table; return the counts and the written partitions.

    Rows with a null key are quarantined. A row counts as updated only if the batch supersedes it.
    """
    history = _rebucket_if_needed(transaction, history_table(staging), staged)
    reason_cases = " ".join(
        f"WHEN {key} IS NULL THEN 'missing_{key}'" for key in staging.key
    )
    rejected_df = staged.where(f"NOT ({key_not_null_sql(staging.key)})").selectExpr(
        "*", f"CASE {reason_cases} END AS reason"
    )
    (counts, written_partitions), *_ = run_concurrently(
        transaction.spark,
        partial(_upsert, transaction, to_history_rows(staged, staging), history),
        partial(transaction.append_unseen, rejects_table(staging), rejected_df),
        partial(
            transaction.append_unseen,
            long_texts_table(staging),
            _find_length_violations(staged, staging),
        ),
    )
    logger.info("%s: %s", history.name, counts)
    return counts, written_partitions


def with_stored_buckets(snapshot: Snapshot, history: Table) -> Table:
    """Return the history table definition with the bucket count recorded in the snapshot."""
    return replace(history, buckets=snapshot.marks.get(_BUCKET_COUNT_MARKER, 0))


def _rebucket_if_needed(
    transaction: Transaction, history: Table, staged: DataFrame
) -> Table:
    """Add buckets if the table or the batch needs more; return the resulting table definition."""
    if not history.buckets:
        return history
    row_count = transaction.row_count(history)
    num_buckets = transaction.marks.get(_BUCKET_COUNT_MARKER, history.buckets)
    incoming_key_count = staged.agg(
        approx_count_distinct(xxhash64(*history.key))
    ).first()[0]
    while max(row_count, incoming_key_count) > num_buckets * ROWS_PER_BUCKET:
        num_buckets *= 4
    history = replace(history, buckets=num_buckets)
    if row_count and num_buckets != transaction.marks.get(_BUCKET_COUNT_MARKER):
        transaction.replace(history, transaction.read(history))
    transaction.marks[_BUCKET_COUNT_MARKER] = num_buckets
    transaction.merge_small_pieces(history, MAX_PIECES)
    return history


def _find_length_violations(staged: DataFrame, staging: Table) -> DataFrame:
    limits = staging.max_chars.items()
    stack_args = ", ".join(
        f"'{name}', length({name}), {limit}" for name, limit in limits
    )
    unpivot_expr = (
        f"stack({len(limits)}, {stack_args}) AS (column_name, chars, max_chars)"
    )
    # Prefilter on byte length, which is cheap to get and an upper bound on character length.
    candidates_df = staged.where(
        " OR ".join(f"octet_length({name}) > {limit}" for name, limit in limits)
    )
    return candidates_df.selectExpr("id", "execution_id", unpivot_expr).where(
        "chars > max_chars"
    )


def _upsert(
    transaction: Transaction, versions: DataFrame, history: Table
) -> tuple[MergeCounts, set[PartitionValue]]:
    """Rewrite partitions that have updates, and append new keys to insert-only partitions."""
    batch_partitions, is_skewed = run_concurrently(
        transaction.spark,
        partial(partitions_of, versions, history),
        partial(has_hot_key, versions, history.key),
    )
    if is_skewed:
        versions = deduplicate_audited(versions, history.key)
    rewrite_partitions = set()
    append_partitions = set(batch_partitions)
    if append_partitions & set(transaction.partitions(history)):
        rewrite_partitions, append_partitions = _compare(
            transaction.read(history, batch_partitions), versions, history
        )
    if not rewrite_partitions | append_partitions:
        return MergeCounts(0, 0, transaction.row_count(history)), set()

    existing_keys_df = transaction.read(history, append_partitions).select(
        *history.key, *AUDIT_ORDER
    )
    target_df = transaction.read(history, rewrite_partitions).unionByName(
        existing_keys_df, allowMissingColumns=True
    )
    source_df = versions.where(
        build_partition_filter(history, rewrite_partitions | append_partitions)
    )
    target_df, source_df = (
        with_partition_column(df, history) for df in (target_df, source_df)
    )
    merged_df = upsert_audited(target_df, source_df, history.layout)
    output_df = merged_df.where(
        build_partition_filter(history, rewrite_partitions)
        | (col("operation") == "INSERT")
    )
    with_ids_df = with_partition_local_ids(
        output_df, history.layout, transaction.max_id(history)
    )
    return (
        transaction.merge(history, with_ids_df, adds_to=append_partitions),
        rewrite_partitions | append_partitions,
    )


def _compare(
    target_df: DataFrame, versions: DataFrame, history: Table
) -> tuple[set[PartitionValue], set[PartitionValue]]:
    """Return the partitions where the batch updates rows, and those where it only inserts."""
    changes_df = get_audited_changes(target_df, versions, history.key)
    by_partition = changes_df.groupBy(expr(history.partition_sql))
    insert_only_flags = dict(by_partition.agg(bool_and("is_new")).collect())
    append_partitions = {
        partition
        for partition, is_insert_only in insert_only_flags.items()
        if is_insert_only
    }
    return insert_only_flags.keys() - append_partitions, append_partitions


def load_staged(
    staged: DataFrame, warehouse: str, staging: Table, batches: int = 1
) -> list[MergeCounts]:
    """Upsert a staging table, oldest extracts first, committing the history after each batch."""
    tables = TableSet(staged.sparkSession, warehouse, history_table(staging))
    batch_counts = []
    for batch_filter in range_partition_filters(staged, "extracted_at", batches):
        with tables.transaction() as transaction:
            counts, _ = merge_batch(transaction, staged.where(batch_filter), staging)
        batch_counts.append(counts)
    return batch_counts


def assign_ids(staged: DataFrame, warehouse: str, staging: Table) -> DataFrame:
    """Assign a surrogate id to every new key; return the full key-to-`id` mapping.

    The mapping table is append-only, so ids are stable and never reused.
    """
    mapping_table = id_mapping_table(staging)
    keys_df = staged.where(key_not_null_sql(mapping_table.key)).select(
        *mapping_table.key
    )
    with TableSet(
        staged.sparkSession, warehouse, mapping_table
    ).transaction() as transaction:
        existing_df = transaction.read(
            mapping_table, partitions_of(keys_df, mapping_table)
        )
        # Unlike an anti join, groupBy partially aggregates hot keys before the shuffle.
        new_keys_df = (
            keys_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*mapping_table.key)
            .agg(F.max("id").alias("id"))
            .where("id IS NULL")
        )
        transaction.append(
            mapping_table,
            repartition_and_assign_ids(
                new_keys_df, mapping_table, transaction.max_id(mapping_table)
            ),
        )
        return transaction.read(mapping_table)
