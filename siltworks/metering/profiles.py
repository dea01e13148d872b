"""Customer segmentation by time-of-day water usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from siltworks.session import measured_checkpoint

# Six-hour periods of a UTC day, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")
HOURS_PER_DAY_PART = 24 // len(DAY_PARTS)
SHARE_COLUMNS = [f"{part}_share" for part in DAY_PARTS]


def usage_shares(intervals: DataFrame) -> DataFrame:
    """Compute each meter's usage share per day part, skipping intervals too long to attribute."""
    usage_intervals = intervals.where(
        f"consumption > 0 AND timestamp_utc - previous_at <= INTERVAL {HOURS_PER_DAY_PART} HOURS"
    )
    day_part_sql = f"hour(previous_at) DIV {HOURS_PER_DAY_PART}"
    return usage_intervals.groupBy("meter_serial").agg(
        *(
            expr(
                f"sum(IF({day_part_sql} = {index}, consumption, 0)) / sum(consumption) AS {column}"
            )
            for index, column in enumerate(SHARE_COLUMNS)
        )
    )


def usage_profiles(
    intervals: DataFrame, num_profiles: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster meters by their usage shares with k-means, adding the cluster ID as `profile`."""
    features_sql = f"array({', '.join(SHARE_COLUMNS)})"
    shares, metrics = measured_checkpoint(
        usage_shares(intervals), varied=f"min({features_sql}) <> max({features_sql})"
    )
    # K-means fails on fewer than two distinct points.
    if not metrics["varied"]:
        return shares.withColumn("profile", lit(0))
    features_df = shares.withColumn("features", array_to_vector(expr(features_sql)))
    model = KMeans(k=num_profiles, seed=seed, predictionCol="profile").fit(features_df)
    return model.transform(features_df).drop("features")
