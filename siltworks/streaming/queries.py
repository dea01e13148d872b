"""End-to-end runs of each streaming job, given a Spark session and a data directory.

A stored table is replayed in slices into a new warehouse under `spark.checkpoint.dir`. The stream
stops after each slice and resumes from its checkpoint for the next.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from siltworks.feeds.countries import BASIC
from siltworks.feeds.readings import AIR, WEATHER, Feed
from siltworks.operators.blocks import range_partition_filters
from siltworks.plans.rollup import HOURLY_AQI
from siltworks.plans.trials import read_output_table, create_sandbox_warehouse
from siltworks.schemas import (
    AIR_HISTORY,
    COUNTRIES,
    COUNTRY_RESPONSES,
    FEED_RESPONSES,
    TELEMETRY,
    VERSION_COLUMNS,
    Table,
)
from siltworks.session import run_concurrently, new_scratch_path
from siltworks.sources.store import TableSet
from siltworks.sources.tables import repartition_if_skewed, read_table
from siltworks.streaming import feeds

NUM_SLICES = 3
