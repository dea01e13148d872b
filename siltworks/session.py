"""Spark session setup, shared scratch storage, and checkpointing and concurrency helpers."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siltworks.sources.files import HadoopFolder

# Duplicate keys are valid JSON, and the last value is used. Spark has no per-call option for this.
PARSER_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}
DEFAULT_SETTINGS = {
    **PARSER_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loads and streams repeatedly run the same few hundred small query plans.
    "spark.sql.codegen.cache.maxEntries": "4000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library's default settings; `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("siltworks")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def prepare_session(spark: SparkSession) -> None:
    """Apply `PARSER_SETTINGS` to an existing session without overriding values already set."""
    for name, value in PARSER_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def create_local_df(
    spark: SparkSession, schema: str, rows: list[dict[str, Any]]
) -> DataFrame:
    """Create a small DataFrame from local rows without requiring Python on the executors."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema))
    ).coalesce(1)


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all executors run on this machine and so share its local file system."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may leave the setting out. It then gets a temporary folder
    that lasts as long as the process.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not is_single_machine(spark):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = _get_local_dir()
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def _get_local_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="siltworks-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[HadoopFolder]:
    """Yield a folder at a `new_scratch_path` and delete it on exit."""
    folder = HadoopFolder(spark, new_scratch_path(spark, label))
    try:
        yield folder
    finally:
        folder.remove()


def observe_metrics(
    rows: DataFrame, metrics: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    """Attach named SQL aggregates that are computed as part of the next action on `rows`."""
    observation = Observation()
    aggregates = [expr(f"{aggregate} AS {name}") for name, aggregate in metrics.items()]
    return rows.observe(observation, *aggregates), observation


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def measured_checkpoint(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and evaluate the given SQL aggregates in the same pass."""
    rows, observation = observe_metrics(rows, metrics)
    return checkpoint(rows), observation.get


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_most: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently, up to `at_most` if set; return their results.

    All actions run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=at_most or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
