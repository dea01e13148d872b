"""Assign unique row IDs so that null or duplicate document IDs do not become hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64
from pyspark.sql.types import IntegralType


def require_integer_ids(docs: DataFrame) -> None:
    """Fail fast on the driver if `doc_id` is not an integer. Convert string IDs with `xxhash64`."""
    [field] = docs.select("doc_id").schema
    if not isinstance(field.dataType, IntegralType):
        raise TypeError(
            f"doc_id must be an integer, not {field.dataType.simpleString()}"
        )


def is_unique_key(df: DataFrame, column: str) -> bool:
    """Return whether `column` is unique and non-null. No other column is read."""
    counts = df.groupBy(column).count()
    return counts.where((col("count") > 1) | col(column).isNull()).isEmpty()


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and a unique `row_id`, reusing `doc_id` if it is a unique key.

    Otherwise, IDs are generated per partition. Rows are sorted within each partition first, so a
    retried task assigns the same IDs even if its input arrives in a different order.
    """
    require_integer_ids(docs)
    docs = docs.select("doc_id", "text")
    if is_unique_key(docs, "doc_id"):
        return docs.withColumn("row_id", col("doc_id").cast("bigint"))
    sorted_df = docs.sortWithinPartitions(xxhash64("text"), "doc_id")
    return sorted_df.withColumn("row_id", monotonically_increasing_id())
