"""Tests for JSON parsing. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from siltworks.feeds.countries import (
    BASIC,
    GEO,
    extract_all_records,
    compute_region_statistics,
)
from siltworks.feeds.readings import AIR, classify_responses, parse_feed
from siltworks.functions.documents import (
    LIST_TYPE,
    OBJECT_TYPE,
    Field,
    json_cast_sql,
    parse_json,
    record_schema,
)
from siltworks.monitoring.drift import find_unused_fields
from siltworks.schemas import COUNTRY_RESPONSES, FEED_RESPONSES
from tests.support import make_air_response, at, create_df, response, settings, values


def test_parse_json_accepts_only_a_single_complete_value(spark):
    valid = ["{}", " [1]\n", "null", "7", '"text"', '{"a":1,"a":2}']
    invalid = [
        "",
        " ",
        "{",
        "{} x",
        "{}{}",
        "1,2",
        "1] [2",
        "{'a':1}",
        "[NaN]",
        "[1,]",
        None,
    ]
    texts_df = create_df(spark, "text string", [(text,) for text in valid + invalid])
    validity_by_text = dict(
        values(parse_json(texts_df, "text"), "text", "parsed IS NOT NULL")
    )
    assert validity_by_text == {
        **dict.fromkeys(valid, True),
        **dict.fromkeys(invalid, False),
    }


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            "decimal(5,2)",
            {
                "2.675": (Decimal("2.68"), None),
                "-2.675": (Decimal("-2.68"), None),
                "2.67499999999999999999": (Decimal("2.67"), None),
                "1e2": (Decimal("100.00"), None),
                "999.995": (None, "too_large"),
                "true": (None, "unreadable"),
                '"1e-999999999"': (None, "unreadable"),
                "null": (None, None),
            },
        ),
        (
            "int",
            {
                "2.5": (3, None),
                '"57"': (57, None),
                "2147483647.5": (None, "too_large"),
                "[1]": (None, "unreadable"),
            },
        ),
        (
            "timestamp_ntz",
            {
                '"2026-03-08T02:30"': (datetime(2026, 3, 8, 2, 30), None),
                '"2026-03-01 10:00:59"': (datetime(2026, 3, 1, 10, 0, 59), None),
                '"2026-02-30 10:00"': (None, "unreadable"),
                '"2026-03-01"': (None, "unreadable"),
                '"2026-03-01 10:00+01:00"': (None, "unreadable"),
            },
        ),
        (
            "string",
            {
                '"{\\"a\\":1}"': ('{"a":1}', None),
                '""': ("", None),
                "12.50": ("12.5", None),
                '{"a":1}': (None, "unreadable"),
                '["a"]': (None, "unreadable"),
                "null": (None, None),
            },
        ),
        (LIST_TYPE, {'[{},["a"],"[",7]': ([None, None, "[", "7"], None)}),
        ("boolean", {"false": (False, None), "1": (None, "unreadable")}),
        (
            LIST_TYPE,
            {
                '["b",null,"a"]': (["b", None, "a"], None),
                '"a"': ([], None),
                "null": ([], None),
            },
        ),
        (OBJECT_TYPE, {'{"a":{"b":1}}': ('{"a":{"b":1}}', None), "[]": ("{}", None)}),
    ],
)
def test_json_values_are_cast_to_field_type(spark, kind, cases):
    field = Field("value", "outer.inner", kind)
    rows = [
        (literal, f'{{"outer":{{"INNER":0,"inner":{literal}}}}}') for literal in cases
    ]
    parsed_df = (
        parse_json(create_df(spark, "written string, text string", rows), "text")
        .selectExpr("written", f"{json_cast_sql(record_schema([field]))} AS record")
        .selectExpr("written", f"{field.value_sql} AS value", field.fault_sql)
    )
    assert {
        literal: (value, error) for literal, value, error in parsed_df.collect()
    } == cases


def test_parse_json_preserves_explicit_session_config(spark):
    config_key = "spark.sql.variant.allowDuplicateKeys"
    with settings(spark, {config_key: "false"}):
        parse_json(create_df(spark, "text string", []), "text")
        assert spark.conf.get(config_key) == "false"


def test_json_object_is_invalid_as_country_code_or_city_name(spark):
    country_response = response(1, 0, [{"cca3": {"a": 1}}], field_set="basic")
    records_df = extract_all_records(
        create_df(spark, COUNTRY_RESPONSES, [country_response]), [BASIC]
    )
    assert values(records_df, "code_iso3") == [(None,)]
    air_df = create_df(
        spark,
        FEED_RESPONSES,
        [make_air_response(1, 0, 1, at(0), city={"name": {"en": "x"}})],
    )
    assert values(parse_feed(air_df, AIR), "faults") == [(["unreadable"],)]


def test_renamed_nested_country_fields_are_reported_as_unused(spark):
    record = {"name": {"usual": "A", "official": "B"}, "flags": {"vector": "c"}}
    responses = [
        response(n, 0, [record], field_set=name)
        for n, name in enumerate(["wide", "basic"])
    ]
    empty_feeds_df = create_df(spark, FEED_RESPONSES, [])
    unused_df = find_unused_fields(
        create_df(spark, COUNTRY_RESPONSES, responses), empty_feeds_df
    )
    assert values(unused_df, "task", "member") == [
        ("basic", "flags"),
        ("basic", "name.usual"),
        ("wide", "flags.vector"),
        ("wide", "name.usual"),
    ]


def test_country_is_rejected_for_null_field_but_not_missing_field(spark):
    body = [{"cca3": "AAA"}, {"cca3": "BBB", "name": None}, None, {"latlng": None}]
    responses_df = create_df(
        spark, COUNTRY_RESPONSES, [response(1, 0, body, field_set="basic")] * 2
    )
    assert values(
        extract_all_records(responses_df, [BASIC]), "position", "reason", "element"
    ) == [
        (0, None, None),
        (1, "bad_name", '{"cca3":"BBB","name":null}'),
        (2, "not_object", "null"),
        (3, None, None),
    ]


def test_missing_coordinates_become_nulls(spark):
    body = [{"latlng": []}, {"latlng": [1.5]}, {"latlng": [1.5, 2.5]}]
    responses_df = create_df(
        spark, COUNTRY_RESPONSES, [response(1, 0, body, field_set="geo")]
    )
    assert values(
        extract_all_records(responses_df, [GEO]), "latitude", "longitude"
    ) == [
        (None, None),
        (1.5, None),
        (1.5, 2.5),
    ]


def test_region_averages_divide_by_total_countries_and_are_rounded_twice(spark):
    countries_by_region = {
        "empty": [],
        "gaps": [{"population": 10, "area": 0.004}, {"area": 0.004}, {"population": 1}],
        "twice": [{"population": 624}] + [{}] * 249,
    }
    rows = [
        response(response_id, 0, body, field_set="region", region_name=name)
        for response_id, (name, body) in enumerate(countries_by_region.items())
    ]
    stats_df = compute_region_statistics(create_df(spark, COUNTRY_RESPONSES, rows))
    assert values(
        stats_df, "region", "total_countries", "avg_population", "total_area"
    ) == [
        ("empty", 0, 0, 0),
        ("gaps", 3, 4, Decimal("0.01")),
        ("twice", 250, 3, 0),
    ]


def test_classifies_air_response_outcomes(spark):
    outcome_by_body = {
        "[]": "not_json",
        '{"data":{}}': "no_data",
        '{"data":"unknown"}': "no_data",
        '{"data":{"aqi":"-"}}': "no_aqi",
        '{"data":{"time":{"s":""}}}': "no_time",
        '{"data":{"time":{"s":"soon"}}}': "reading",
    }
    responses_df = create_df(
        spark,
        FEED_RESPONSES,
        [response(1, 0, body, feed="air") for body in outcome_by_body],
    )
    assert (
        dict(values(classify_responses(responses_df, AIR), "body", "outcome"))
        == outcome_by_body
    )


def test_renamed_field_is_reported_as_unused(spark):
    drifted_response = make_air_response(
        2, 5, 7, at(0), iaqi={"pm2_5": {"v": 1}, "o3": {"value": 2}}
    )
    feed_rows = [
        make_air_response(1, 0, 7, at(0), iaqi={"pm25": {"v": 1}}),
        drifted_response,
        drifted_response,
    ]
    country_rows = [
        response(1, 0, [{"cca3": "AAA"}, None, {"latLng": []}], field_set="geo")
    ]
    unused_df = find_unused_fields(
        create_df(spark, COUNTRY_RESPONSES, country_rows),
        create_df(spark, FEED_RESPONSES, feed_rows),
    )
    assert values(unused_df, "task", "member", "responses", "first_run_ts") == [
        ("air", "data.iaqi.o3.value", 1, at(5)),
        ("air", "data.iaqi.pm2_5", 1, at(5)),
        ("geo", "latLng", 1, at(0)),
    ]


def test_parse_feed_lists_all_validation_errors_per_reading(spark):
    rows = [
        make_air_response(1, 0, 7, at(0)),
        make_air_response(2, 0, None, at(0), city={"name": "x" * 101}),
        make_air_response(
            3, 0, 7, at(0), aqi="high", iaqi={"t": {"v": 1000}, "h": {"v": 1000}}
        ),
    ]
    assert values(
        parse_feed(create_df(spark, FEED_RESPONSES, rows), AIR), "response_id", "faults"
    ) == [
        (1, []),
        (2, ["missing_key", "too_long"]),
        (3, ["unreadable", "too_large"]),
    ]
