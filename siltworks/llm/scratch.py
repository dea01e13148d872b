"""Intermediate Parquet tables on shared storage, where they survive executor loss.

Unlike a checkpoint, a scratch table is compressed and supports column pruning. Each table has its
own directory, which is deleted when the application ends or its enclosing `scratch_scope` exits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from siltworks.session import observe_metrics, new_scratch_path

# Spark's default limit for a bucketed table.
MAX_BUCKETS = 100_000

_scoped_tables: ContextVar[list[ScratchTable]] = ContextVar("made_in_scope")


class ScratchTable:
    """A temporary table backed by a new scratch directory."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, label)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        _scoped_tables.get([]).append(self)

    def filled_by(self, write_fn: Callable[[str], object]) -> str:
        """Call `write_fn` to create the table directory in any file format, and return its path."""
        write_fn(self._folder)
        self._system.deleteOnExit(self._path)
        return self._folder

    def write(self, df: DataFrame) -> DataFrame:
        """Append `df` and return a DataFrame over the table's full contents."""
        df.write.parquet(self._folder, "append", compression="zstd")
        self._system.deleteOnExit(self._path)
        return self._spark.read.schema(df.schema).parquet(self._folder)

    def write_bucketed(
        self, df: DataFrame, key: str, min_buckets: int = 1
    ) -> DataFrame:
        """Like `write`, but the result can be grouped by `key` without a shuffle.

        Uses one bucket per shuffle partition, and at least `min_buckets`. Scans only get bucketing
        metadata from the catalog, so the table is registered there until its scan is planned.
        """
        table_name = f"siltworks_scratch_{uuid4().hex}"
        num_buckets = max(
            int(self._spark.conf.get("spark.sql.shuffle.partitions")), min_buckets
        )
        writer = df.write.bucketBy(min(num_buckets, MAX_BUCKETS), key)
        writer.saveAsTable(table_name, "parquet", path=self._folder, compression="zstd")
        self._system.deleteOnExit(self._path)
        try:
            return self._spark.table(table_name)
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")

    def remove(self) -> None:
        """Delete the table's files early. Only call this once nothing will read the table again."""
        self._system.delete(self._path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created in the block on exit. Write out any results before exiting."""
    tables: list[ScratchTable] = []
    token = _scoped_tables.set(tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for table in tables:
            table.remove()


def stored(
    df: DataFrame, label: str, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Write `df` to a scratch table, observing its row count (`rows`) and the given SQL aggregates."""
    df, observation = observe_metrics(df, {"rows": "count(*)", **metrics})
    return ScratchTable(df.sparkSession, label).write(df), observation.get
