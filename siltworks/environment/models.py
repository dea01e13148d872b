"""Linear models of air quality, fitted on Spark and applied as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, least, lit

from siltworks.environment.air import MAX_AQI
from siltworks.functions.times import timestamp_ntz_literal
from siltworks.operators.trailing import with_trailing_day_stats
from siltworks.session import checkpoint

# A small ridge penalty keeps the fit well defined when features are constant or collinear.
RIDGE_PENALTY = 0.01

# Valid range of each pm25 model feature. Out-of-range values are treated as missing.
PM25_FEATURE_RANGES = {
    "pm10": (0, 1000),
    "o3": (0, 1000),
    "no2": (0, 1000),
    "so2": (0, 1000),
    "co": (0, 1000),
    "temperature": (-90, 60),
    "humidity": (0, 100),
    "wind_speed": (0, 120),
}


def fit_linear(train_df: DataFrame, features: Sequence[str], label: str) -> Column:
    """Regress `label` on SQL `features` and return the prediction column (0 for empty input)."""
    if train_df.isEmpty():
        return lit(0.0)
    vector = array_to_vector(
        expr(f"array({', '.join(f'double({x})' for x in features)})")
    )
    assembled_df = train_df.select(
        vector.alias("features"), expr(f"double({label}) AS label")
    )
    model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(assembled_df)
    terms = (
        f"{weight}D * ({x})"
        for weight, x in zip(model.coefficients, features, strict=True)
    )
    return expr(" + ".join([f"{model.intercept}D", *terms]))


def forecast_next_hour(air_df: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Return predicted and actual next-hour AQI for readings at or after `train_cutoff`.

    The model predicts the hourly change from the current AQI, its difference from the previous
    hour and from the trailing 24-hour mean, and daily seasonality. No feature uses future data.
    """
    keys = ["station_id", "measured_at"]
    readings_df = air_df.where(f"aqi BETWEEN 0 AND {MAX_AQI}").select(*keys, "aqi")

    def shift_readings(hours: int, alias: str) -> DataFrame:
        time_sql = f"measured_at + INTERVAL {hours} HOURS AS measured_at"
        return readings_df.selectExpr("station_id", time_sql, f"aqi AS {alias}").hint(
            "merge"
        )

    samples_df = checkpoint(
        with_trailing_day_stats(readings_df, ["station_id"], "measured_at", "aqi")
        .join(shift_readings(-1, "next_aqi"), keys)
        .join(shift_readings(1, "previous_aqi"), keys, "left")
    )
    seasonal_terms = [
        f"aqi * {trig_func}(2 * pi() * hour(measured_at) / {period})"
        for period in (24, 12)
        for trig_func in ("sin", "cos")
    ]
    delta = fit_linear(
        samples_df.where(
            expr("measured_at + INTERVAL 1 HOUR") < timestamp_ntz_literal(train_cutoff)
        ),
        [
            "aqi",
            "coalesce(previous_aqi - aqi, 0)",
            "day_sum / day_count - aqi",
            *seasonal_terms,
        ],
        "next_aqi - aqi",
    )
    predicted = least(greatest(col("aqi") + delta, lit(0.0)), lit(float(MAX_AQI)))
    return samples_df.where(
        col("measured_at") >= timestamp_ntz_literal(train_cutoff)
    ).select(*keys, "aqi", "next_aqi", predicted.alias("predicted_aqi"))


def estimate_pm25(air_df: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Estimate pm25 for every row outside the training set.

    pm10 is the strongest predictor of pm25, so no2, so2 and co get separate coefficients for
    rows where pm10 is missing. Each feature also has an indicator to account for missing values.
    """
    validity_checks = {
        name: f"(double({name}) BETWEEN {low} AND {high}) IS TRUE"
        for name, (low, high) in PM25_FEATURE_RANGES.items()
    }
    terms = {
        name: [f"IF({is_valid}, double({name}), 0)", f"int({is_valid})"]
        for name, is_valid in validity_checks.items()
    }
    features = [term for pair in terms.values() for term in pair]
    features += [
        f"IF({validity_checks['pm10']}, 0, {term})"
        for gas in ("no2", "so2", "co")
        for term in terms[gas]
    ]
    is_train = col("pm25").isNotNull() & (
        col("measured_at") < timestamp_ntz_literal(train_cutoff)
    )
    estimate = fit_linear(air_df.where(is_train), features, "pm25")
    return air_df.where(~is_train).select(
        "station_id",
        "measured_at",
        "pm25",
        greatest(estimate, lit(0.0)).alias("estimated_pm25"),
    )
