"""Four strategies for merging a batch into a stored table: one append and three upserts.

Each upsert returns the merged rows with an `operation` column: INSERT, UPDATE or KEEP.

A batch is usually much smaller than a stored time series. If `key_bytes`, the measured size of its
keys, is small enough, the keys are broadcast and the stored rows are never shuffled. Otherwise a
Bloom filter limits the shuffle to stored rows that might match a batch key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lead, lit, when

from siltworks.operators.joins import bloom_filter_join
from siltworks.operators.keyed import first_per_key, last_per_key
from siltworks.schemas import VERSION_COLUMNS
from siltworks.session import checkpoint

# Keep each key's most recently extracted row (null sorts oldest); the highest id breaks ties.
AUDIT_ORDER = ("updated_at", "source_id")


def get_new_rows(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    key_bytes: int | None = None,
) -> DataFrame:
    """Return the rows to append: the first batch row by `order_by` for each key not yet stored."""
    existing_keys = bloom_filter_join(
        stored.select(*keys), batch, keys, "left_semi", key_bytes
    )
    value_columns = [column for column in batch.columns if column not in keys]
    return first_per_key(batch, keys, order_by, value_columns).join(
        existing_keys, list(keys), "left_anti"
    )


def upsert_overwrite(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    key_bytes: int | None = None,
) -> DataFrame:
    """Upsert the batch, overwriting matching stored rows, nulls included.

    An updated row keeps only its stored `id`; new keys use the batch's ids. Batch keys must be
    unique.
    """
    stored_ids = stored.selectExpr(*keys, "id AS old_id")
    matched_ids = bloom_filter_join(stored_ids, batch, keys, "left_semi", key_bytes)
    changes = batch.join(matched_ids, list(keys), "left").selectExpr(
        "coalesce(old_id, id) AS id",
        "* EXCEPT (old_id, id)",
        "IF(old_id IS NULL, 'INSERT', 'UPDATE') AS operation",
    )
    unchanged = bloom_filter_join(stored, batch, keys, "left_anti", key_bytes)
    return unchanged.selectExpr("*", "'KEEP' AS operation").unionByName(
        checkpoint(changes)
    )


def upsert_versioned(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the table as if the batch rows were upserted one at a time, sorted by `order_by`.

    A batch row has value columns, a `run_ts`, and `upserts`, the number of upserts it represents.
    Every upsert increments `version`, even if nothing changed, and overwrites the columns present
    in the batch, nulls included. Only a key's latest values and upsert count matter, so any number
    of runs can be applied in a single join.
    """
    value_columns = [
        column
        for column in batch.columns
        if column in stored.columns and column not in keys
    ]
    latest = last_per_key(
        batch,
        keys,
        order_by,
        [*value_columns, "run_ts"],
        upserts="sum(upserts)",
        first_run_ts="min(run_ts)",
    )
    data_columns = [
        column for column in stored.columns if column not in VERSION_COLUMNS
    ]
    return _join_old_and_new(stored, latest, keys).selectExpr(
        *_merged_column_exprs(data_columns, value_columns, keys),
        "IF(old IS NULL, new.first_run_ts, old.first_loaded_at) AS first_loaded_at",
        "IF(new IS NULL, old.last_updated_at, new.run_ts) AS last_updated_at",
        "int(IF(old IS NULL, 0, old.version) + coalesce(new.upserts, 0)) AS version",
        "operation",
    )


def upsert_audited(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep each key's latest row by `AUDIT_ORDER`, with the key's earliest `created_at`.

    Both sides have the same columns, except that `stored` may have an `id`, which is preserved.
    The merge is idempotent and independent of batch boundaries and order. Its single shuffle
    leaves the result range-partitioned and sorted by `keys`, ready to be written. A batch with a
    hot key must go through `deduplicate_audited` first.
    """
    combined = stored.withColumn("_stored", lit(True)).unionByName(
        batch.withColumn("_stored", lit(False)), allowMissingColumns=True
    )
    key_window = Window.partitionBy(*keys).orderBy(*AUDIT_ORDER, "_stored")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    key_exists = bool_or("_stored").over(running_window)
    operation = (
        when(col("_stored"), "KEEP").when(key_exists, "UPDATE").otherwise("INSERT")
    )
    preserved_columns = [
        column for column in ("id", "created_at") if column in stored.columns
    ]
    return (
        combined.repartitionByRange(*keys)
        .withColumns(
            {
                **{
                    column: F.min(column).over(running_window)
                    for column in preserved_columns
                },
                "operation": operation,
                "_superseded": lead(lit(True), 1, False).over(key_window),
            }
        )
        .where("NOT _superseded")
        .drop("_stored", "_superseded")
    )


def get_audited_changes(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys of the batch rows that affect `upsert_audited`, with an `is_new` flag.

    Only key and audit columns are read.
    """
    audit_exprs = (f"struct({', '.join(AUDIT_ORDER)})", "created_at")
    old = stored.selectExpr(*keys, *audit_exprs).toDF(*keys, "old_rank", "old_start")
    new = batch.selectExpr(*keys, *audit_exprs).toDF(*keys, "new_rank", "new_start")
    return (
        new.join(old, list(keys), "left")
        .where("old_rank IS NULL OR new_rank > old_rank OR new_start < old_start")
        .selectExpr(*keys, "old_rank IS NULL AS is_new")
    )


def deduplicate_audited(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reduce the batch to one row per key without changing the result of `upsert_audited`."""
    value_columns = [
        column for column in batch.columns if column not in (*keys, "created_at")
    ]
    return last_per_key(
        batch, keys, AUDIT_ORDER, value_columns, created_at="min(created_at)"
    )


def _join_old_and_new(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join as structs `old` and `new`, to distinguish missing rows from null values."""
    old = stored.selectExpr(*keys, "struct(*) AS old")
    new = batch.selectExpr(*keys, "struct(*) AS new")
    return old.join(new, list(keys), "full").selectExpr(
        "*",
        """CASE WHEN old IS NULL THEN 'INSERT' WHEN new IS NULL THEN 'KEEP'
        ELSE 'UPDATE' END AS operation""",
    )


def _merged_column_exprs(
    columns: Sequence[str], update_columns: Sequence[str], keys: Sequence[str]
) -> list[str]:
    def build_expr(column: str) -> str:
        if column in keys:
            return column
        if column in update_columns:
            return f"IF(new IS NULL, old.{column}, new.{column}) AS {column}"
        return f"old.{column} AS {column}"

    return [build_expr(column) for column in columns]
