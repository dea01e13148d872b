"""Skew-resistant window operations over each key's timeline.

A plain window sends all rows of a key to one task. Here a timeline is split into blocks that are
processed independently, and only one or two rows per block are combined to carry state across
block boundaries. `block` must be monotonic in the timeline's order, as a date is. It may be None
for timelines that are known to be short; `blocks.apply_to_timelines` detects which ones are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    expr,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from siltworks.functions.times import interval_literal
from siltworks.operators.joins import salted_join
from siltworks.session import checkpoint


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    block: Column | None,
    columns: Sequence[str],
    name: str = "previous",
) -> DataFrame:
    """Add the struct `name` with `columns` of the key's preceding row; null for its first row."""

    def lag_struct(window: WindowSpec) -> Column:
        values = struct(*(lag(column).over(window).alias(column) for column in columns))
        return when(lag(lit(True)).over(window), values)

    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    if block is None:
        return df.withColumn(name, lag_struct(key_window))

    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    lagged = df.withColumn("_block", block).withColumns(
        {
            name: lag_struct(block_window),
            "_has_next": lead(lit(True), 1, False).over(block_window),
        }
    )
    block_first_rows = (
        lagged.where(f"{name} IS NULL OR NOT _has_next")
        .withColumn("_carried", lag_struct(key_window))
        .where(f"{name} IS NULL")
        .selectExpr(f"* EXCEPT ({name}, _carried)", f"_carried AS {name}")
    )
    remaining_rows = lagged.where(f"{name} IS NOT NULL")
    return remaining_rows.unionByName(block_first_rows).drop("_block", "_has_next")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column | None,
    amount: Column,
    name: str,
) -> DataFrame:
    """Add `name`, the cumulative sum of `amount` per key, including the current row.

    Keys must not be null. With no keys the total runs over the whole table, but only one subtotal
    per block is shuffled to a single task.
    """
    if block is None:
        return df.withColumn(
            name, F.sum(amount).over(Window.partitionBy(*keys).orderBy(*order_by))
        )

    df = df.withColumn("_block", block)
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*keys, "_block")
        .agg(F.sum(amount).alias("_subtotal"))
        .select(
            *keys, "_block", F.sum("_subtotal").over(preceding_blocks).alias("_offset")
        )
    )
    block_running_total = F.sum(amount).over(
        Window.partitionBy(*keys, "_block").orderBy(*order_by)
    )
    return (
        df.join(offsets, [*keys, "_block"])
        .withColumn(name, expr("coalesce(_offset, 0)") + block_running_total)
        .drop("_block", "_offset")
    )


def build_validity_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column | None,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history: each version of `tracked_columns` with its validity range.

    `order_by` must start with a time column and be unique within a key. A version ends where the
    next begins, and reverting to earlier values creates a new version. Comparisons are null-safe.
    """
    time_column = order_by[0]
    changes = (
        with_previous(df, keys, order_by, block, tracked_columns)
        .where(~col("previous").eqNullSafe(struct(*tracked_columns)))
        .drop("previous")
    )
    if block is not None:
        # Checkpoint because carrying state across blocks reads the changes several times.
        changes = checkpoint(changes)
    numbered = with_running_total(changes, keys, order_by, block, lit(1), "change_no")
    descending = [desc(column) for column in order_by]
    return with_previous(
        numbered, keys, descending, block, [time_column], name="successor"
    ).select(
        *keys,
        col("change_no").cast("int"),
        *tracked_columns,
        col(time_column).alias("valid_from"),
        col("successor")[time_column].alias("valid_to"),
        isnull("successor").alias("is_current"),
    )


def with_rank(
    df: DataFrame, value_column: str, name: str, spread_by: Sequence[str]
) -> DataFrame:
    """Add `name`, the global rank: one plus the number of rows with a lower finite `value_column`.

    Rows are first counted per distinct value. The values are then bucketed into log-scale blocks,
    each 0.1% wider than the last, which keeps blocks narrow while bounding their number.
    """
    df = checkpoint(df)
    block = expr(f"floor(signum({value_column}) * log1p(abs({value_column})) * 1000)")
    counts = df.groupBy(value_column).agg(count("*").alias("_ties"))
    ranks = with_running_total(
        counts, [], [value_column], block, col("_ties"), "_reached"
    ).selectExpr(value_column, f"_reached - _ties + 1 AS {name}")
    return salted_join(df, ranks, [value_column], "inner", spread_by).select(
        *df.columns, name
    )


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    block: Column | None,
    active: Column,
    max_gap: timedelta,
    **measures: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Return one row per session: a maximal sequence of `active` rows at most `max_gap` apart.

    An inactive row ends the session. The result has the keys, `first_at`, `last_at` and one column
    per measure. Each measure is an (aggregate, value) pair whose aggregate can be reapplied to its
    own partial results: sum, min or max.
    """
    gap = interval_literal(max_gap)
    block_window = Window.partitionBy(*keys, "_block").orderBy(time_column)
    previous_time = lag(time_column).over(block_window)
    partial_sessions = (
        df.withColumns(
            {"_block": lit(0) if block is None else block, "_active": active}
        )
        .withColumns(
            {
                "_opens": previous_time.isNull(),
                "_closes": col("_active")
                & lead(time_column).over(block_window).isNull(),
                "_continues": lag("_active").over(block_window)
                & (col(time_column) - previous_time <= gap),
            }
        )
        # Keep a block's first row for now, even if inactive, so sessions cannot merge across it.
        .where("_active OR _opens")
        .withColumn(
            "_piece", expr("count_if(_continues IS NOT TRUE)").over(block_window)
        )
        .groupBy(*keys, "_block", "_piece", "_active")
        .agg(
            F.min(time_column).alias("first_at"),
            F.max(time_column).alias("last_at"),
            bool_or("_opens").alias("_opens"),
            bool_or("_closes").alias("_closes"),
            *(
                aggregate(value).alias(name)
                for name, (aggregate, value) in measures.items()
            ),
        )
    )
    if block is None:
        return partial_sessions.where("_active").select(
            *keys, "first_at", "last_at", *measures
        )

    # Only partial sessions at a block boundary can merge. They share one window partition per key
    # (a null `_lane`); the rest stay partitioned by block.
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("first_at")
    is_adjacent = expr("_active AND _opens") & lag("_closes").over(merge_window)
    is_within_gap = col("first_at") - lag("last_at").over(merge_window) <= gap
    return (
        partial_sessions.selectExpr("*", "IF(_opens OR _closes, NULL, _block) AS _lane")
        .withColumn("_continues", is_adjacent & is_within_gap)
        .where("_active")
        .withColumn(
            "_stretch", expr("count_if(_continues IS NOT TRUE)").over(merge_window)
        )
        .groupBy(*keys, "_lane", "_stretch")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *(aggregate(name).alias(name) for name, (aggregate, _) in measures.items()),
        )
        .drop("_lane", "_stretch")
    )
