"""Leak detection: backflow, continuous flow and consumption spikes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hour,
    lag,
    lit,
    max_by,
    unix_date,
    zeroifnull,
)

from siltworks.functions.times import truncate_to_day, truncate_to_month
from siltworks.metering.consumption import counted
from siltworks.operators.ordered import sessionize

# Maps each severity label to its exclusive lower bound on daily backflow volume.
SEVERITY_THRESHOLDS = {"CRÍTICO": 100, "ALTO": 10, "BAJO": 0}
LEAK_ALARMS = ("backflow", "leak")
# A spike exceeds this multiple of the trailing mean, which requires enough complete days.
SPIKE_FACTOR = 3
BASELINE_DAYS, FEWEST_BASELINE_DAYS = 7, 4


def alarm_types_sql(column: str) -> str:
    """Return SQL for the distinct, non-empty types in an alarm array, trimmed and lowercased."""
    normalized_sql = f"transform({column}, name -> lower(trim(name)))"
    return f"array_distinct(filter({normalized_sql}, name -> name <> ''))"


def severity(backflow: DataFrame) -> DataFrame:
    """Label meter days with backflow by severity, sorted by date and volume descending."""
    cases = " ".join(
        f"WHEN backflow_volume > {threshold} THEN '{label}'"
        for label, threshold in SEVERITY_THRESHOLDS.items()
    )
    return (
        backflow.where("backflow_volume > 0")
        .selectExpr("*", f"CASE {cases} END AS severity")
        .orderBy(desc("backflow_date"), desc("backflow_volume"), "meter_serial")
    )


def backflow_since(backflow: DataFrame, first_day: date) -> DataFrame:
    """Aggregate backflow per meter from `first_day` onward, sorted by total volume descending."""
    return (
        backflow.where(
            (col("backflow_date") >= first_day) & (col("backflow_volume") > 0)
        )
        .groupBy("meter_serial")
        .agg(
            count("*").alias("backflow_days"),
            F.sum("backflow_volume").alias("total_volume"),
            F.sum("backflow_count").alias("total_events"),
            F.max("backflow_volume").alias("max_volume"),
            F.max("backflow_date").alias("last_date"),
        )
        .orderBy(desc("total_volume"), "meter_serial")
    )


def backflow_streaks(
    backflow: DataFrame, alarms: DataFrame, min_days: int = 2
) -> DataFrame:
    """Find streaks of consecutive backflow days and count the days with a leak alarm in each."""
    leak_alarms = alarms.where(
        f"arrays_overlap({alarm_types_sql('alarm_types')}, array{LEAK_ALARMS})"
    ).selectExpr("meter_serial", "alarm_date AS backflow_date", "1 AS alarmed")
    backflow_days = backflow.where("backflow_volume > 0").join(
        leak_alarms, ["meter_serial", "backflow_date"], "left"
    )
    streaks = sessionize(
        backflow_days,
        ["meter_serial"],
        "backflow_date",
        block=truncate_to_month("backflow_date"),
        active=lit(True),
        max_gap=timedelta(days=1),
        streak_days=(F.sum, lit(1)),
        total_volume=(F.sum, "backflow_volume"),
        max_volume=(F.max, "backflow_volume"),
        alarm_days=(F.sum, zeroifnull("alarmed")),
    )
    return streaks.where(col("streak_days") >= min_days).selectExpr(
        "meter_serial",
        "first_at AS start_date",
        "last_at AS end_date",
        "int(streak_days) AS streak_days",
        "CAST(total_volume AS decimal(25,3)) AS total_volume",
        "max_volume",
        "int(alarm_days) AS alarm_days",
    )


def continuous_flow_days(readings: DataFrame) -> DataFrame:
    """Return the days on which a meter's counter increased in all 24 hours."""
    hourly_readings = (
        counted(readings)
        .groupBy(
            "meter_serial",
            truncate_to_day("timestamp_utc").alias("date"),
            hour("timestamp_utc").alias("clock"),
        )
        .agg(max_by("index_value", "timestamp_utc").alias("counter"))
        # Copy hour 23 into the next day as hour -1, so the lag never crosses day partitions.
        .selectExpr("*", "explode(IF(clock = 23, array(0, 1), array(0))) AS days_on")
        .selectExpr("*", "date + days_on AS day", "clock - 24 * days_on AS hour")
    )
    day_window = Window.partitionBy("meter_serial", "day").orderBy("hour")
    return (
        hourly_readings.withColumn(
            "flow", col("counter") - lag("counter").over(day_window)
        )
        .groupBy("meter_serial", "day")
        .agg(
            count("flow").alias("flows"),
            F.min("flow").alias("min_hourly_flow"),
            F.sum("flow").alias("total_flow"),
        )
        .where("flows = 24 AND min_hourly_flow > 0")
        .drop("flows")
    )


def detect_spikes(daily_usage: DataFrame, factor: int = SPIKE_FACTOR) -> DataFrame:
    """Return complete days whose consumption exceeds `factor` times the meter's `baseline`.

    Expects the output of `consumption.prorated_daily`. A meter with no consumption in the trailing
    window has no baseline. Each meter contributes only one row per day to the window, regardless
    of its reporting frequency.
    """
    baseline_window = (
        Window.partitionBy("meter_serial")
        .orderBy(unix_date("day"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    usage = col("consumption").cast("decimal(20,0)")
    baseline_days = col("baseline_days")
    baseline_total = col("used_before")
    return (
        daily_usage.where("is_complete")
        .withColumns(
            {
                "baseline_days": count("*").over(baseline_window),
                "used_before": F.sum(usage).over(baseline_window),
            }
        )
        .where(
            (baseline_days >= FEWEST_BASELINE_DAYS)
            & (baseline_total > 0)
            & (usage * baseline_days > baseline_total * factor)
        )
        .withColumn("baseline", baseline_total.cast("double") / baseline_days)
        .select("meter_serial", "day", "consumption", "baseline_days", "baseline")
    )
