"""Normalization and diagnostics for API responses, independent of the endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame

from siltworks.functions.documents import ANY_OBJECT_TYPE, json_cast_sql, parse_json

MAX_DETAIL_CHARS = 200


def normalize_responses(responses_df: DataFrame) -> DataFrame:
    """Add common `source`, `task` and `subject` columns to country or feed responses."""
    if "field_set" in responses_df.columns:
        return responses_df.selectExpr(
            "*", "'country' AS source", "field_set AS task", "region_name AS subject"
        )
    return responses_df.selectExpr(
        "*", "'feed' AS source", "feed AS task", "city AS subject"
    )


def failures(responses_df: DataFrame) -> DataFrame:
    """Return each failed call with its truncated error body and the action its job takes.

    A failed country field set fails the task, since there is nothing to merge without it. Region
    and weather failures are recorded and skipped so the rest can proceed. Air failures are only
    skipped, because many capitals have no air quality station.
    """
    action_sql = """CASE WHEN source = 'country'
        THEN IF(task = 'region', 'record_and_skip', 'fail_task')
        ELSE IF(task = 'weather', 'record_and_skip', 'skip') END"""
    return (
        normalize_responses(responses_df.where("NOT ok"))
        .selectExpr(
            "source",
            "response_id",
            "execution_id",
            "task",
            "subject",
            "status",
            f"{action_sql} AS action",
            f"left(body, {MAX_DETAIL_CHARS}) AS detail",
        )
        .distinct()
    )


def describe_bodies(feed_responses_df: DataFrame) -> DataFrame:
    """Profile each distinct response body: JSON validity, top-level keys, raw text if invalid."""
    return (
        parse_json(feed_responses_df, "body")
        .selectExpr(
            "response_id",
            "feed",
            "run_ts",
            "status",
            "ok",
            "parsed IS NOT NULL AS is_json",
            f"sort_array(map_keys({json_cast_sql(ANY_OBJECT_TYPE)})) AS top_keys",
            "IF(parsed IS NULL, body, NULL) AS unparsed_text",
            "length(body) AS body_chars",
        )
        .distinct()
    )
