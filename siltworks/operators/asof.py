"""As-of join: match each row to the nearest earlier or later event with the same key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, expr, isnull, struct, when

from siltworks.functions.times import interval_literal
from siltworks.operators.blocks import TimeBlocks
from siltworks.operators.joins import Salting
from siltworks.operators.keyed import key_not_null_sql
from siltworks.operators.skew import has_hot_key, isolate_hot_keys


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    event_time: str,
    *,
    within: timedelta | None = None,
    look_ahead: bool = False,
    spread_by: Sequence[str] = (),
    consolidate: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add a `before` struct to each probe row: its key's latest event at or before `probe_time`.

    With `look_ahead`, also add `after`, the earliest strictly later event. Events further away
    than `within` are ignored. Events must be unique by key and time, or be deduplicated by
    `consolidate`. If many probes can share a key and time, `spread_by` lists extra columns to
    salt on.

    Probes and events are unioned and sorted rather than joined pairwise. Hot keys are sorted per
    time block, and each block receives only the nearest events from outside its boundaries.
    """
    sides = ["before", "after"] if look_ahead else ["before"]
    match_nearest = partial(
        _match_nearest_events, probe_time=probe_time, event_time=event_time, sides=sides
    )

    def pack_events(events: DataFrame) -> DataFrame:
        events = consolidate(events) if consolidate else events
        value_columns = [
            column for column in events.columns if column not in (*keys, event_time)
        ]
        return events.select(*keys, struct(event_time, *value_columns).alias("_event"))

    def join_by_key(asked: DataFrame, events: DataFrame) -> DataFrame:
        return match_nearest(asked, pack_events(events), keys)

    def join_by_block(asked: DataFrame, events: DataFrame) -> DataFrame:
        blocks = TimeBlocks.of(events, keys, event_time)
        block_keys = [*keys, "block"]
        asked = blocks.assign(asked, probe_time)
        timeline = blocks.assign(pack_events(events), f"_event.{event_time}")
        timeline = timeline.unionByName(
            _get_adjacent_block_events(timeline, asked, keys, look_ahead)
        )
        salting = Salting.of(asked, block_keys)
        asked = salting.spread(asked, [probe_time, *spread_by])
        matched = match_nearest(
            asked, salting.replicate(timeline), [*block_keys, *salting.columns]
        )
        return matched.drop("block", *salting.columns)

    events = events.where(key_not_null_sql([*keys, event_time]))
    if consolidate:
        # Isolating hot keys costs extra scans, so it is only worthwhile when it saves a shuffle.
        joined = isolate_hot_keys(
            probes, events, keys=keys, compute=join_by_key, compute_hot=join_by_block
        )
    elif has_hot_key(probes.select(*keys).union(events.select(*keys)), keys):
        joined = join_by_block(probes, events)
    else:
        joined = join_by_key(probes, events)

    for side in sides:
        time_diff = F.abs(col(side)[event_time] - col(probe_time))
        is_within_tolerance = (
            time_diff.isNotNull()
            if within is None
            else time_diff <= interval_literal(within)
        )
        joined = joined.withColumn(side, when(is_within_tolerance, col(side)))
    return joined


def _match_nearest_events(
    asked: DataFrame,
    timeline: DataFrame,
    group: Sequence[str],
    probe_time: str,
    event_time: str,
    sides: Sequence[str],
) -> DataFrame:
    """Match each probe in `asked` to its group's nearest event on each side, in a single sort."""
    time_window = Window.partitionBy(*group).orderBy("_at", "_is_probe")
    nearest_event_sql = {
        "before": "lag(_event) IGNORE NULLS",
        "after": "lead(_event) IGNORE NULLS",
    }
    return (
        asked.unionByName(timeline, allowMissingColumns=True)
        .withColumn("_at", coalesce(f"_event.{event_time}", probe_time))
        .withColumn("_is_probe", isnull("_event"))
        .withColumns(
            {side: expr(nearest_event_sql[side]).over(time_window) for side in sides}
        )
        .where("_is_probe")
        .select(*asked.columns, *sides)
    )


def _get_adjacent_block_events(
    timeline: DataFrame, asked: DataFrame, keys: Sequence[str], look_ahead: bool
) -> DataFrame:
    """Return the last event from earlier blocks for each block that has probes.

    With `look_ahead`, also return the first event from later blocks.
    """
    boundary_events = timeline.groupBy(*keys, "block").agg(
        F.min("_event").alias("_first"), F.max("_event").alias("_last")
    )
    # A block's own boundary events sort after its probe row, so the frame only covers other blocks.
    preceding_window = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    nearest_events = [
        F.max("_last").over(preceding_window.orderBy("block", "_has_events"))
    ]
    if look_ahead:
        nearest_events.append(
            F.min("_first").over(preceding_window.orderBy(desc("block"), "_has_events"))
        )
    return (
        boundary_events.unionByName(
            asked.select(*keys, "block").distinct(), allowMissingColumns=True
        )
        .selectExpr("*", "_last IS NOT NULL AS _has_events")
        .withColumn("_nearest", array(*nearest_events))
        .where("NOT _has_events")
        .selectExpr(*keys, "block", "explode(_nearest) AS _event")
        .where("_event IS NOT NULL")
    )
