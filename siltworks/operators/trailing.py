"""Trailing 24-hour aggregates, computed in linear time regardless of a key's event rate.

A sliding window frame would re-aggregate all its rows for every row. Instead, the 24 hours are
split into the *head* of the row's own date and the *tail* of the previous date. Every value is
copied to an expiry row 24 hours later. Within one date, the head is then a running aggregate over
the original rows, and the tail is a reverse running aggregate over the expiry rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, desc, expr

from siltworks.functions.times import truncate_to_day
from siltworks.operators.blocks import TimeBlocks

# Maps each aggregate to the function that merges its partial results.
_MERGE_FUNCTIONS = {"count": "sum", "sum": "sum", "max": "max"}
_SUBTOTALS = [
    (side, aggregate) for side in ("head", "tail") for aggregate in _MERGE_FUNCTIONS
]


def with_trailing_day_stats(
    df: DataFrame, keys: Sequence[str], time_column: str, value_column: str
) -> DataFrame:
    """Add `day_count`, `day_sum` and `day_max` of `value_column` over the trailing 24 hours.

    Rows exactly 24 hours older than the current row are excluded.
    """
    expanded = _with_expiry_rows(df, time_column, value_column)
    blocks = TimeBlocks.of(expanded, keys, "_at")
    expanded = blocks.assign(expanded, "_at")

    block_window = Window.partitionBy(*keys, "block")
    # An expiry row with the same timestamp as an original row sorts after it, and so is excluded.
    running_windows = {
        "head": block_window.orderBy("_at"),
        "tail": block_window.orderBy(desc("_at"), "_is_copy"),
    }
    block_aggregates = {
        f"_{aggregate}_{side}": expr(f"{aggregate}(_{side})").over(
            running_windows[side]
        )
        for side, aggregate in _SUBTOTALS
    }
    subtotals = expanded.withColumns(block_aggregates).where("NOT _is_copy")
    if blocks.crowded_days is not None:
        subtotals = subtotals.join(
            _aggregate_other_blocks(expanded, blocks), [*keys, "block"], "left"
        )

    def get_subtotal_columns(aggregate: str) -> list[str]:
        return [
            column
            for column in subtotals.columns
            if column.startswith(f"_{aggregate}_")
        ]

    def build_total_sql(aggregate: str) -> str:
        return " + ".join(
            f"coalesce({column}, 0)" for column in get_subtotal_columns(aggregate)
        )

    return subtotals.selectExpr(
        *df.columns,
        f"{build_total_sql('count')} AS day_count",
        f"{build_total_sql('sum')} AS day_sum",
        f"greatest({', '.join(get_subtotal_columns('max'))}) AS day_max",
    )


def _with_expiry_rows(df: DataFrame, time_column: str, value_column: str) -> DataFrame:
    return (
        df.selectExpr("*", "explode(array(false, true)) AS _is_copy")
        .where(f"NOT _is_copy OR {value_column} IS NOT NULL")
        .selectExpr(
            "*",
            f"IF(_is_copy, {time_column} + INTERVAL 24 HOURS, {time_column}) AS _at",
            f"IF(_is_copy, NULL, {value_column}) AS _head",
            f"IF(_is_copy, {value_column}, NULL) AS _tail",
        )
    )


def _aggregate_other_blocks(expanded: DataFrame, blocks: TimeBlocks) -> DataFrame:
    """For each block of a skewed day, return the subtotals contributed by that day's other blocks.

    Skewed days share a fixed number of blocks, so the result is small enough to broadcast.
    """
    day_keys = [*blocks.keys, "_day"]
    preceding_blocks = Window.partitionBy(*day_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    windows = {
        "head": preceding_blocks.orderBy("block"),
        "tail": preceding_blocks.orderBy(desc("block")),
    }

    def merge_subtotals(side: str, aggregate: str) -> Column:
        merged = expr(f"{_MERGE_FUNCTIONS[aggregate]}({aggregate}(_{side}))").over(
            windows[side]
        )
        return merged.alias(f"_{aggregate}_{side}_outside")

    skewed_rows = expanded.withColumn("_day", truncate_to_day("_at")).join(
        blocks.crowded_days, day_keys, "left_semi"
    )
    return broadcast(
        skewed_rows.groupBy(*day_keys, "block").agg(
            *(merge_subtotals(*spec) for spec in _SUBTOTALS)
        )
    )
