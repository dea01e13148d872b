"""Deduplication by key and surrogate id generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

MAX_ID_PARTITIONS = 65_536


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    **aggregates: str,
) -> DataFrame:
    """Return the keys, `columns` of each key's last row by `order_by`, and any SQL `aggregates`.

    All `columns` come from the same row, nulls included, and nulls in `order_by` sort first.
    Partial aggregation reduces each key to one row per task before the shuffle, however skewed
    the key is.
    """
    return _pick_per_key("max_by", rows, keys, order_by, columns, aggregates)


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    **aggregates: str,
) -> DataFrame:
    """Like `last_per_key`, but return each key's first row."""
    return _pick_per_key("min_by", rows, keys, order_by, columns, aggregates)


def _pick_per_key(
    agg_function: str,
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    aggregates: dict[str, str],
) -> DataFrame:
    selected_row_sql = (
        f"{agg_function}(struct({', '.join(columns)}), struct({', '.join(order_by)}))"
    )
    agg_exprs = {"_winner": selected_row_sql, **aggregates}
    grouped = rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )
    return grouped.selectExpr(*keys, "_winner.*", *aggregates)


def key_not_null_sql(keys: Sequence[str]) -> str:
    """Return a SQL predicate that is true when no key column is null."""
    return " AND ".join(f"{key} IS NOT NULL" for key in keys)


def with_ids(rows: DataFrame, keys: Sequence[str], after: int) -> DataFrame:
    """Assign a unique `id` greater than `after` to each row without one. `keys` must be unique.

    Keys are hashed into buckets (`_lane`) with independent, interleaved id sequences. Ids
    therefore cannot collide, need no global sort, and are deterministic across task retries.
    """
    key_list = ", ".join(keys)
    row_index = f"row_number() OVER (PARTITION BY _lane ORDER BY {key_list}) - 1"
    new_id = f"{after + 1}L + ({row_index}) * {MAX_ID_PARTITIONS}L + _lane"
    return (
        rows.selectExpr(
            "*", f"pmod(xxhash64({key_list}), {MAX_ID_PARTITIONS}) AS _lane"
        )
        .withColumn(
            "id", expr(f"coalesce(id, {new_id})" if "id" in rows.columns else new_id)
        )
        .drop("_lane")
    )


def with_partition_local_ids(
    rows: DataFrame, order_by: Sequence[str], after: int
) -> DataFrame:
    """Assign ids like `with_ids`, but without a shuffle, for rows that are already shuffled.

    Each partition has its own id sequence and is left sorted by `order_by`, which must be unique.
    """
    stride = max(
        MAX_ID_PARTITIONS,
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    partition_id = f"IF(_lane < {stride}, _lane, raise_error('too many partitions for distinct ids'))"
    new_id = (
        f"{after + 1}L + (_place - shiftleft(_lane, 33)) * {stride}L + {partition_id}"
    )
    return (
        rows.sortWithinPartitions(*order_by)
        .selectExpr("*", "bigint(spark_partition_id()) AS _lane")
        .withColumn("_place", monotonically_increasing_id())
        .withColumn(
            "id", expr(f"coalesce(id, {new_id})" if "id" in rows.columns else new_id)
        )
        .drop("_lane", "_place")
    )
