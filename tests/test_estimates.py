"""Tests that compare sketches with exact results and evaluate models on held-out data."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import expr

from siltworks.catalog import QUERIES
from siltworks.environment import models
from siltworks.schemas import AIR_HISTORY
from siltworks.sources.tables import read_table
from tests.support import at, create_df, run_duckdb_query, values

SPLIT_TIME = datetime(2026, 2, 27)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("name", "groups_sql"),
    [
        (
            "aqi_percentiles",
            """SELECT country_code, date_trunc('month', measured_at)::DATE, count(*), list(aqi)
            FROM air_history WHERE aqi NOTNULL GROUP BY ALL""",
        ),
        (
            "call_latency_percentiles",
            """SELECT feed, run_ts, execution_id, count(*), max(elapsed_ms), list(elapsed_ms)
            FROM (SELECT DISTINCT * FROM feed_responses WHERE status <> 0) GROUP BY ALL""",
        ),
    ],
    ids=["aqi", "latency"],
)
def test_percentiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir, name, groups_sql
):
    groups = {
        tuple(key): np.array(group)
        for *key, group in run_duckdb_query(data_dir, groups_sql)[1]
    }
    estimates = {row[:-3]: row[-3:] for row in values(QUERIES[name](spark, data_dir))}
    assert estimates.keys() == groups.keys()
    for key, group in groups.items():
        for quantile, estimate in zip((0.5, 0.9, 0.98), estimates[key], strict=True):
            assert estimate in group
            assert (
                (group < estimate).mean() - 0.01
                <= quantile
                <= (group <= estimate).mean() + 0.01
            )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    _, exact_counts = run_duckdb_query(
        data_dir,
        """WITH keyed AS (
            SELECT meter_serial, timestamp_utc, timestamp_utc::DATE AS day FROM telemetry
            WHERE meter_serial NOTNULL AND timestamp_utc NOTNULL
        )
        SELECT day, count(*), count(DISTINCT meter_serial),
            count(DISTINCT (meter_serial, timestamp_utc)),
            (SELECT count(DISTINCT meter_serial) FROM keyed WHERE day BETWEEN k.day - 6 AND k.day)
        FROM keyed k GROUP BY day ORDER BY day""",
    )
    assert values(QUERIES["reporting_meters_estimate"](spark, data_dir)) == [
        (
            day,
            row_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )
        for day, row_count, *distinct_counts in exact_counts
    ]


def test_every_held_out_example_gets_a_forecast_in_range(spark, data_dir):
    _, expected = run_duckdb_query(
        data_dir,
        f"""SELECT a.station_id, a.measured_at, a.aqi, b.aqi, true
        FROM air_history a JOIN air_history b
            ON a.station_id = b.station_id AND b.measured_at = a.measured_at + INTERVAL 1 HOUR
        WHERE a.measured_at >= '{SPLIT_TIME}' AND a.aqi BETWEEN 0 AND 500 AND b.aqi BETWEEN 0 AND 500""",
    )
    forecasts_df = QUERIES["forecast_next_hour_aqi"](spark, data_dir)
    columns = ("* EXCEPT (predicted_aqi)", "predicted_aqi BETWEEN 0 AND 500")
    assert values(forecasts_df, *columns) == sorted(expected)


def test_forecast_beats_persistence_baseline_without_data_leakage(spark, sample_dir):
    air_df = read_table(spark, sample_dir, AIR_HISTORY)
    forecasts_df = models.forecast_next_hour(air_df, SPLIT_TIME)
    rmse_exprs = (
        f"sqrt(avg(pow({column} - next_aqi, 2)))" for column in ("predicted_aqi", "aqi")
    )
    [(model_rmse, persistence_rmse)] = values(forecasts_df, *rmse_exprs)
    assert model_rmse < 0.95 * persistence_rmse

    altered_future_df = air_df.withColumn(
        "aqi", expr(f"IF(measured_at > '{SPLIT_TIME}', 500 - aqi, aqi)")
    )
    original, altered = (
        values(
            df.where(f"measured_at = '{SPLIT_TIME}'"),
            "station_id",
            "round(predicted_aqi, 4)",
        )
        for df in (
            forecasts_df,
            models.forecast_next_hour(altered_future_df, SPLIT_TIME),
        )
    )
    assert original == altered != []


def test_every_non_training_row_gets_a_pm25_estimate(spark, data_dir):
    _, expected = run_duckdb_query(
        data_dir,
        f"""SELECT station_id, measured_at, pm25, true FROM air_history
        WHERE pm25 IS NULL OR measured_at >= '{SPLIT_TIME}'""",
    )
    estimates_df = QUERIES["estimate_missing_pm25"](spark, data_dir)
    columns = ("* EXCEPT (estimated_pm25)", "estimated_pm25 BETWEEN 0 AND 1e9")
    assert values(estimates_df, *columns) == sorted(expected)


def test_pm25_estimates_beat_mean_baseline_without_target_leakage(spark, sample_dir):
    air_df = read_table(spark, sample_dir, AIR_HISTORY)
    [(mean,)] = values(air_df.where(f"measured_at < '{SPLIT_TIME}'"), "avg(pm25)")
    estimates_df = models.estimate_pm25(air_df, SPLIT_TIME)
    [(mae_ratio,)] = values(
        estimates_df, f"avg(abs(estimated_pm25 - pm25)) / avg(abs({mean} - pm25))"
    )
    assert mae_ratio < 0.5

    masked_df = air_df.drop("aqi", "dominant_pollutant").withColumn(
        "pm25", expr(f"IF(measured_at < '{SPLIT_TIME}', pm25, NULL)")
    )
    total_expr = "round(sum(estimated_pm25), 2)"
    assert values(models.estimate_pm25(masked_df, SPLIT_TIME), total_expr) == values(
        estimates_df, total_expr
    )


@pytest.mark.parametrize("examples", [[(1, 5)], [(1, 0), (2, 0)], [(1, 4), (1, 6)]])
def test_fit_linear_predicts_mean_for_degenerate_training_data(spark, examples):
    training_df = create_df(spark, "x int, y int", examples)
    prediction = models.fit_linear(training_df, ["x", "2 * x", "0"], "y")
    mean = np.mean([y for _, y in examples])
    assert training_df.select(prediction).first()[0] == pytest.approx(mean, abs=1e-3)
