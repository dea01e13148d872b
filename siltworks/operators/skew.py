"""Detect data skew and process hot keys separately from the rest."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, pmod, xxhash64

from siltworks.session import checkpoint, measured_checkpoint, observe_metrics

# Number of hot-key splits per shuffle partition, to keep tasks balanced.
PARTS_PER_PARTITION = 4
# Row count above which a key is worth a separate query plan.
ROWS_TO_ISOLATE = 5_000
# Hash buckets per split, used to compute an upper bound on the size of any one key.
BUCKETS_PER_SPLIT = 8
# Approximate maximum rows for one task to sort and group. Larger inputs get more tasks.
ROWS_PER_TASK = 500_000


def max_splits(rows: DataFrame) -> int:
    """Return the number of splits shared by all hot keys, which also bounds the hot key count."""
    return PARTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def shuffled_by(rows: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Repartition about `size` rows by `keys`, so that memory per task does not grow with `size`.

    Adaptive query execution (AQE) never adds partitions, and coalesces them by compressed size,
    which is a poor proxy for the memory used by a chain of sorts and aggregations. The partition
    count is therefore left to AQE only for small inputs.
    """
    if size <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(ceil(size / ROWS_PER_TASK), cores), *keys)


def find_hot_keys(
    rows: DataFrame,
    on: Sequence[str],
    rows_per_part: int,
    among: int | None = None,
    **aggregates: str,
) -> DataFrame | None:
    """Return the hot keys with their split count `_parts` and any SQL `aggregates`, or None.

    The keys with over `rows_per_part` rows, or just the `among` largest of them, share
    `max_splits` equal splits. A key is hot if it is larger than one split. There cannot be more
    hot keys than splits, so the result is broadcast.
    """
    return _select_hot_keys(_count_by_key(rows, on, **aggregates), rows_per_part, among)


def _count_by_key(rows: DataFrame, on: Sequence[str], **aggregates: str) -> DataFrame:
    agg_exprs = {"_rows": "count(*)", **aggregates}
    return rows.groupBy(*on).agg(
        *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )


def _select_hot_keys(
    key_counts: DataFrame, rows_per_part: int, among: int | None = None
) -> DataFrame | None:
    frequent_keys = key_counts.where(f"_rows > {rows_per_part}")
    frequent_keys, metrics = measured_checkpoint(
        frequent_keys.orderBy(desc("_rows")).limit(among) if among else frequent_keys,
        total="coalesce(sum(_rows), 0)",
        largest="coalesce(max(_rows), 0)",
    )
    split_size = max(metrics["total"] // max_splits(key_counts), rows_per_part)
    if metrics["largest"] <= split_size:
        return None
    splits_sql = f"int(ceil(_rows / {split_size})) AS _parts"
    return broadcast(
        frequent_keys.where(f"_rows > {split_size}").selectExpr(
            "* EXCEPT (_rows)", splits_sql
        )
    )


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key may be large enough to skew a task."""
    return measure_size_and_skew(rows, keys)[1]


def measure_size_and_skew(rows: DataFrame, keys: Sequence[str]) -> tuple[int, bool]:
    """Return the row count and whether any key may be large enough to skew a task.

    Rows are counted by hash bucket, which gives an upper bound on the size of each key. Unlike
    `find_hot_keys`, this shuffles few rows even when almost every key is distinct.
    """
    num_splits = max_splits(rows)
    bucket_counts = rows.groupBy(
        pmod(xxhash64(*keys), num_splits * BUCKETS_PER_SPLIT)
    ).count()
    largest, total = bucket_counts.agg(F.max("count"), F.sum("count")).first()
    return total or 0, total is not None and largest > max(
        total / num_splits, ROWS_TO_ISOLATE
    )


def isolate_hot_keys(
    *tables: DataFrame,
    keys: Sequence[str],
    compute: Callable[..., DataFrame],
    compute_hot: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Run a per-key computation separately on regular keys and hot keys, and union the results.

    Regular keys are repartitioned by `keys` first, so the aggregations and windows in `compute`
    need no further shuffle. Hot keys are passed without repartitioning to `compute_hot`, which must
    reduce or split them. It defaults to `compute`, which is sufficient for a chain of aggregates.
    Splitting reads the rows several times, so an explicit `compute_hot` receives them checkpointed,
    with all columns.
    """
    all_keys = reduce(DataFrame.unionByName, (rows.select(*keys) for rows in tables))
    key_counts, observation = observe_metrics(
        _count_by_key(all_keys, keys), {"size": "coalesce(sum(_rows), 0)"}
    )
    hot_keys = _select_hot_keys(key_counts, ROWS_TO_ISOLATE)
    repartition = partial(shuffled_by, keys=keys, size=observation.get["size"])
    if hot_keys is None:
        return compute(*map(repartition, tables))

    hot_lookup = hot_keys.select(*(col(key).alias(f"_hot_{key}") for key in keys))
    join_condition = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in keys]
    regular_tables = (
        repartition(rows.join(hot_lookup, join_condition, "left_anti"))
        for rows in tables
    )
    hot_tables = (rows.join(hot_lookup, join_condition, "left_semi") for rows in tables)
    hot_result = (
        compute_hot(*map(checkpoint, hot_tables))
        if compute_hot
        else compute(*hot_tables)
    )
    return compute(*regular_tables).unionByName(hot_result)
