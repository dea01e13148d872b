"""Schema drift detection: find API response fields that no load parses.

Loads ignore unknown fields, so a renamed field only shows up as a column that becomes null. This
report lists it as a new field, along with the run in which it first appeared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    lit,
    map_keys,
    transform,
    try_variant_get,
    when,
)

from siltworks.feeds.calls import normalize_responses
from siltworks.feeds.countries import FIELD_SETS, FIELDS, filter_responses
from siltworks.feeds.readings import FEEDS, Feed
from siltworks.functions.documents import (
    ANY_OBJECT_TYPE,
    Field,
    json_cast_sql,
    parse_json,
)


def find_unused_fields(
    country_responses: DataFrame, feed_responses: DataFrame
) -> DataFrame:
    """Count successful responses per task and unused field (`member`), with first and last run."""
    unused_field_dfs = [
        _unused_country_fields(country_responses),
        *(_unused_feed_fields(feed_responses, feed) for feed in FEEDS),
    ]
    return (
        reduce(DataFrame.unionByName, unused_field_dfs)
        .distinct()
        .select("task", "run_ts", explode("unread").alias("member"))
        .groupBy("task", "member")
        .agg(
            count("*").alias("responses"),
            F.min("run_ts").alias("first_run_ts"),
            F.max("run_ts").alias("last_run_ts"),
        )
    )


def _unused_country_fields(responses: DataFrame) -> DataFrame:
    """Find unused fields in country records and in the nested objects their load parses."""
    parsed_paths = {
        field_set.name: _get_parsed_paths(FIELDS[name] for name in field_set.columns)
        for field_set in FIELD_SETS
    }

    def get_received_paths(paths: list[str]) -> Column:
        records = expr(json_cast_sql("array<variant>"))
        return flatten(transform(records, lambda record: _members(record, paths)))

    def select_by_field_set(build_column: Callable[[list[str]], Column]) -> Column:
        return coalesce(
            *(
                when(col("field_set") == name, build_column(parsed_paths[name]))
                for name in parsed_paths
            )
        )

    return _diff_fields(
        filter_responses(responses, FIELD_SETS),
        select_by_field_set(get_received_paths),
        select_by_field_set(lit),
    )


def _unused_feed_fields(responses: DataFrame, feed: Feed) -> DataFrame:
    """Find unused fields in every object that the feed's load parses."""
    parsed_paths = _get_parsed_paths(feed.fields())
    received_paths = _members(expr(json_cast_sql("variant")), parsed_paths)
    return _diff_fields(
        responses.where(col("feed") == feed.name), received_paths, lit(parsed_paths)
    )


def _get_parsed_paths(fields: Iterable[Field]) -> list[str]:
    return sorted({path for field in fields for path in field.steps})


def _members(record: Column, parsed_paths: list[str]) -> Column:
    """Return the dotted paths of all variant fields in the parent objects of `parsed_paths`."""

    def get_child_paths(parent: str) -> Column:
        names = map_keys(
            try_variant_get(record, f"$.{parent}".rstrip("."), ANY_OBJECT_TYPE)
        )
        return transform(names, lambda name: concat_ws(".", lit(parent or None), name))

    parent_paths = sorted({path.rpartition(".")[0] for path in parsed_paths})
    return flatten(array_compact(array(*map(get_child_paths, parent_paths))))


def _diff_fields(
    responses: DataFrame, received_paths: Column, parsed_paths: Column
) -> DataFrame:
    return parse_json(normalize_responses(responses.where("ok")), "body").select(
        "task",
        "response_id",
        "run_ts",
        array_except(received_paths, parsed_paths).alias("unread"),
    )
