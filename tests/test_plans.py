"""Tests for physical plan properties that affect report scalability."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from siltworks.catalog import QUERIES
from siltworks.operators import skew
from siltworks.schemas import COUNTRY_RESPONSES
from siltworks.sources.tables import read_responses
from tests.support import get_query_plan, response, settings, write_input_tables


@pytest.mark.parametrize(
    "name",
    ["country_as_of", "air_with_weather", "run_summary"],
)
def test_lookups_avoid_nested_loop_joins_and_python_udfs(spark, sample_dir, name):
    plan = get_query_plan(QUERIES[name](spark, sample_dir))
    assert not re.search("NestedLoop|Cartesian|EvalPython|InArrow|InPandas", plan)


@pytest.mark.parametrize(
    "name", ["flatten_air", "reconcile_air_stage", "population_differences"]
)
def test_each_response_body_is_parsed_once(spark, sample_dir, name):
    assert get_query_plan(QUERIES[name](spark, sample_dir)).count("parseJson") == 1


def test_population_alerts_reuse_parsed_json(spark, sample_dir):
    assert "parseJson" not in get_query_plan(
        QUERIES["population_alerts"](spark, sample_dir)
    )


@pytest.mark.parametrize("name", ["manual_read_check"])
def test_hot_meter_keys_are_split_without_extra_scans(
    spark, sample_dir, monkeypatch, name
):
    monkeypatch.setattr(skew, "ROWS_TO_ISOLATE", 1_000)
    plan = get_query_plan(QUERIES[name](spark, sample_dir))
    assert plan.count("telemetry.parquet") == 1
    assert re.search(r"hashpartitioning\(meter_serial#\d+, _?block#", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    assert "EqualTo(feed,air)" in get_query_plan(
        QUERIES["flatten_air"](spark, sample_dir)
    )
    backflow_plan = get_query_plan(QUERIES["recent_backflow"](spark, sample_dir))
    assert "GreaterThanOrEqual(backflow_date,2026-02-23)" in backflow_plan
    assert "last_index" not in backflow_plan
    hourly_plan = get_query_plan(QUERIES["hourly_city_aqi"](spark, sample_dir))
    assert "struct<measured_at:timestamp_ntz,city_name:string,aqi:int>" in hourly_plan


def test_rows_are_reduced_before_shuffle(spark, sample_dir):
    plan = get_query_plan(QUERIES["latest_meter_reading"](spark, sample_dir))
    assert "partial_max_by" in plan and plan.count("hashpartitioning") == 1
    assert "5, Partial" in get_query_plan(
        QUERIES["latest_air_per_run"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("region_summary", "total_population"),
        ("country_version_audit", "last_updated_at"),
        ("hourly_city_aqi", "hour"),
        ("country_aqi_30_days", "avg_aqi"),
        ("backflow_severity", "backflow_date"),
        ("recent_backflow", "total_volume"),
    ],
)
def test_reports_sort_descending_with_nulls_first(spark, awkward_dir, name, column):
    actual = [row[column] for row in QUERIES[name](spark, awkward_dir).collect()]
    assert actual == sorted(
        actual, key=lambda value: (value is None, value), reverse=True
    )


def test_responses_in_one_row_group_are_parsed_by_all_cores(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    rows = [response(n, 0, [n], field_set="basic") for n in range(500 * num_cores)]
    input_dir = write_input_tables(tmp_path, country_responses=rows)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        responses_df = read_responses(spark, input_dir, COUNTRY_RESPONSES)
        sizes = [
            size
            for _, size in responses_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == len(rows) and max(sizes) <= 1_000
