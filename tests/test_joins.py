"""Tests that compare the join operators with brute-force results on skewed inputs."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import pytest

from siltworks.operators import joins
from siltworks.operators.asof import asof_join
from siltworks.operators.boxes import join_points_to_boxes
from siltworks.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    Salting,
    lookup_join,
    many_to_many_join,
    salted_join,
    bloom_filter_join,
)
from siltworks.operators.substring import substring_join
from tests.support import at, create_df, get_query_plan, settings, values


@pytest.fixture
def facts(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END"
    return spark.range(30_000).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture
def lookup(spark):
    return create_df(
        spark, "key bigint, label string", [(0, "a"), (0, "b"), (4, "c"), (None, "d")]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, lookup, how):
    salted_df = salted_join(facts, lookup, ["key"], how, ["id"])
    assert values(salted_df) == values(facts.join(lookup, "key", how))


def test_salting_distributes_hot_and_null_keys_without_replicating_rare_keys(
    facts, lookup
):
    salting = Salting.of(facts, ["key"])
    salted_df = salting.spread(facts, ["id"])
    replicated_df = salting.replicate(lookup)
    assert values(salted_df.groupBy("key", "_salt").count(), "max(count) < 1000") == [
        (True,)
    ]
    assert replicated_df.where("key = 4").count() == 1


def test_salting_is_skipped_without_hot_keys(facts, lookup):
    uniform_df = facts.where("key > 0")
    assert "_salt" not in get_query_plan(
        salted_join(uniform_df, lookup, ["key"], "left", ["id"])
    )


def test_lookup_over_broadcast_limit_falls_back_to_salted_join(spark, facts, lookup):
    broadcast_df = lookup_join(facts, lookup, ["key"], "left", ["id"])
    with settings(spark, {BROADCAST_LIMIT_SETTING: "10"}):
        salted_df = lookup_join(facts, lookup, ["key"], "left", ["id"])
    assert "_salt" not in get_query_plan(broadcast_df)
    assert "_salt" in get_query_plan(salted_df)
    assert values(broadcast_df) == values(salted_df)


def test_many_to_many_join_emits_each_pair_once_when_both_sides_are_skewed(spark):
    left_df = spark.range(700).selectExpr("id AS a", "int(id < 600) AS key")
    right_df = spark.range(500).selectExpr("id AS b", "int(id < 450) AS key")
    pairs_df = many_to_many_join(left_df, right_df, ["key"], "a", "b")
    expected = 600 * 450 + 100 * 50
    assert values(pairs_df, "count(*)", "count(DISTINCT a, b)") == [
        (expected, expected)
    ]


def test_substring_join_matches_brute_force(spark):
    rng = Random(1)
    texts = ["".join(rng.choices("ab é𝄞%", k=rng.randrange(30))) for _ in range(400)]
    terms = [text[rng.randrange(5) : rng.randrange(30)] for text in texts[:80]] + [
        "z",
        "a",
        "a",
    ]
    matches_df = substring_join(
        create_df(spark, "term string", [(term,) for term in [*terms, None]]),
        create_df(spark, "number int, text string", enumerate([*texts, None])),
        "number",
    )
    assert values(matches_df, "term", "number") == sorted(
        {
            (term, n)
            for term in terms
            for n, text in enumerate(texts)
            if term and term in text
        }
    )


def test_bounding_box_join_matches_brute_force_for_any_size_and_shape(spark):
    rng = Random(2)

    def sample_interval() -> tuple[float, float]:
        low = rng.choice([rng.randint(-8, 8) / 4, -1e300, -200.0, 185.0])
        return low, low + rng.choice([0, 1e-7, 0.25, 1, 3.9, 64, 1e301])

    coordinates = [n / 4 for n in range(-8, 9)] + [-180.0, 180.0, 185.0, 250.0]
    points = [(n, rng.choice(coordinates), rng.choice(coordinates)) for n in range(400)]
    boxes = [(n, *sample_interval(), *sample_interval()) for n in range(300)]
    matches_df = join_points_to_boxes(
        create_df(
            spark,
            "point int, latitude double, longitude double",
            [*points, (-1, None, 0.0)],
        ),
        create_df(
            spark,
            "box int, south double, north double, west double, east double",
            boxes,
        ),
        "point",
        "box",
    )
    assert values(matches_df, "box", "point") == [
        (box, point)
        for box, south, north, west, east in boxes
        for point, latitude, longitude in points
        if south <= latitude <= north and west <= longitude <= east
    ]


@pytest.mark.usefixtures("any_block_size")
@pytest.mark.parametrize(
    "within", [None, timedelta(hours=2), timedelta(days=1), timedelta(days=3)]
)
def test_asof_join_finds_the_nearest_events_across_days(spark, within):
    rng = Random(3)
    random_events = {(rng.choice("ab"), at(rng.randrange(400))) for _ in range(16)}
    events = sorted(
        random_events | {("a", at(hour)) for hour in (50, 51, 52, 53, 66, 67)}
    )
    keys = ["a", "b", "c", None]
    probes = [(n, rng.choice(keys), at(rng.randrange(-30, 430))) for n in range(900)]
    probes += [(n, *events[0]) for n in range(900, 1500)] + [(1500, "a", None)]

    def find_nearest_times(key, probe_ts):
        event_times = [ts for event_key, ts in events if event_key == key and probe_ts]
        candidates = [
            ts for ts in event_times if within is None or abs(ts - probe_ts) <= within
        ]
        previous_ts = max((ts for ts in candidates if ts <= probe_ts), default=None)
        return previous_ts, min(
            (ts for ts in candidates if ts > probe_ts), default=None
        )

    joined_df = asof_join(
        create_df(spark, "number int, key string, asked timestamp_ntz", probes),
        create_df(
            spark,
            "key string, happened timestamp_ntz",
            [*events, (None, at(0)), ("a", None)],
        ),
        ["key"],
        "asked",
        "happened",
        within=within,
        look_ahead=True,
        spread_by=["number"],
    )
    assert values(joined_df, "number", "before.happened", "after.happened") == [
        (probe_id, *find_nearest_times(key, probe_ts))
        for probe_id, key, probe_ts in probes
    ]


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize("words", [1, joins.FILTER_WORDS])
def test_bloom_filter_join_matches_plain_join_even_when_saturated(
    spark, monkeypatch, how, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    left_df = spark.range(3_000).selectExpr("id", "nullif(id, 7) AS key")
    keys_df = spark.range(2_000).selectExpr("int(nullif(id % 1000 * 7, 14)) AS key")
    assert values(bloom_filter_join(left_df, keys_df, ["key"], how)) == values(
        left_df.join(keys_df, "key", how)
    )
