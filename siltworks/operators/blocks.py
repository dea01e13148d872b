"""Cut ordered data into blocks that tasks can work on apart."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    try_divide,
    unix_date,
)

from siltworks.functions.times import truncate_to_day, seconds_between
from siltworks.operators.skew import find_hot_keys, isolate_hot_keys

# A key's day is cut further only into blocks of at least about this many rows.
ROWS_PER_BLOCK = 5_000
_BLOCKS_PER_DAY = 2**31
_MIN_DAY = -(2**31)


@dataclass(frozen=True)
class TimeBlocks:
    """Cuts each key's timeline into days, and its crowded days into equal spans of time.

    Blocks therefore stay small however often a key reports.
    """

    keys: Sequence[str]
    crowded_days: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], time: str) -> TimeBlocks:
        """Count the rows per key and day, which runs a job.

        Any cheaper table with about the same keys and times will do, such as the rows before
        deduplication. Blocks affect the balance of work only, never a result.
        """
        days = rows.withColumn("_day", truncate_to_day(time))
        span = {"_from": f"min({time})", "_to": f"max({time})"}
        return cls(keys, find_hot_keys(days, [*keys, "_day"], ROWS_PER_BLOCK, **span))

    def assign(self, rows: DataFrame, time: str) -> DataFrame:
        """Add `block`, a number that grows along each key's timeline. Null times come first."""
        day = coalesce(unix_date(truncate_to_day(time)), lit(_MIN_DAY))
        first_of_day = day.cast("bigint") * _BLOCKS_PER_DAY
        if self.crowded_days is None:
            return rows.withColumn("block", first_of_day)

        def seconds_until(end: str) -> Column:
            return seconds_between(col("_from"), col(end)).cast("double")

        parts = coalesce("_parts", lit(1))
        share = try_divide(seconds_until(time), seconds_until("_to"))
        span = least(greatest(floor(share * parts), lit(0)), parts - 1)
        return (
            rows.withColumn("_day", truncate_to_day(time))
            .join(self.crowded_days, [*self.keys, "_day"], "left")
            .select(*rows.columns, (first_of_day + span).alias("block"))
        )


def apply_to_timelines(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    compute: Callable[[DataFrame, Column | None], DataFrame],
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Run an operation of `operators.ordered` on whole timelines, but on hot ones in blocks.

    `compute` is given rows and the `block` to pass on. `prepare` goes first and may drop or merge
    rows of the same key and time; for ordinary keys the two share one shuffle and one sort.
    """

    def whole(ordinary: DataFrame) -> DataFrame:
        return compute(prepare(ordinary), None)

    def blockwise(hot: DataFrame) -> DataFrame:
        in_blocks = TimeBlocks.of(hot, keys, time).assign(prepare(hot), time)
        return compute(in_blocks, col("block")).drop("block")

    return isolate_hot_keys(rows, keys=keys, compute=whole, compute_hot=blockwise)


def range_partition_filters(rows: DataFrame, column: str, slices: int) -> list[Column]:
    """Conditions that cut all of `rows` along `column` into about equal slices, lowest first.

    Equal values share a slice, and nulls go to the first. Being ranges, they reach the scan.
    """
    if slices < 2:
        return [lit(True)]
    quantiles = percentile_approx(
        column, [n / slices for n in range(1, slices)], accuracy=100
    )
    # As text, times come back without passing through this machine's zone.
    written = rows.select(quantiles.cast("array<string>")).first()[0]
    if not written:
        return [lit(True)]
    value = col(column)
    cuts = [lit(cut).cast(rows.schema[column].dataType) for cut in written]
    between = ((value >= low) & (value < high) for low, high in pairwise(cuts))
    return [value.isNull() | (value < cuts[0]), *between, value >= cuts[-1]]
