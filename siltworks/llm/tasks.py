"""Run NumPy code on size-bounded slices in Spark tasks, and broadcast and aggregate models."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siltworks.llm.arrays import run_start_mask, pack_binary, unpack_binary

# Intermediate arrays are about 20x the size of their text, so keep slices small for cache locality.
SLICE_BYTES = 1 << 19
# Per-row overhead added to the text size, which bounds the number of empty rows in a slice.
ROW_BYTES = 64
# `run_parameter_mixing_step` aggregates a model in chunks of this size, distributed across tasks.
PARAMETERS_PER_CHUNK = 1 << 10

Batches = Iterator[pa.RecordBatch]


def to_pyarrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows with about `size` bytes of text, never splitting a text."""
    row_sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    slice_starts = np.flatnonzero(
        run_start_mask((np.cumsum(row_sizes) - row_sizes) // size)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(texts)])
    )


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system.

    Python workers are reused across tasks, and each allocator would otherwise retain its peak
    allocation indefinitely.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    df: DataFrame,
    schema: str,
    compute: Callable[[Batches], Iterable[Sequence]],
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `compute` to each partition, sliced by `text` size. It must yield `schema`'s columns."""
    arrow_schema = to_pyarrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        sliced_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"], size)
        )
        for columns in compute(sliced_batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
            # Otherwise Arrow retains the slice's freed memory, which NumPy's allocator cannot reuse.
            pa.default_memory_pool().release_unused()
        release_memory()

    return df.mapInArrow(process_partition, schema)


def with_computed(
    df: DataFrame, schema: str, compute: Callable[..., Sequence], *inputs: Column | str
) -> DataFrame:
    """Add or replace the columns of `schema` by applying `compute` to slices of `inputs`.

    The first input must be a text column. Columns not in `inputs` never leave the JVM, and Spark
    can still prune the unused ones.
    """
    arrow_schema = to_pyarrow_schema(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            compute(*(column[row_slice] for column in columns))
            for row_slice in slice_by_bytes(columns[0])
        )
        batches = [
            pa.RecordBatch.from_arrays(list(result), schema=arrow_schema)
            for result in results
        ]
        release_memory()
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # If deterministic, the UDF would be inlined into any filter on its result and evaluated twice.
    compute_udf = arrow_udf(
        process_batch, StructType.fromDDL(schema)
    ).asNondeterministic()
    temp_col = f"_{uuid4().hex}"
    computed_df = df.withColumn(temp_col, compute_udf(*inputs))
    return computed_df.withColumns(
        {name: col(temp_col)[name] for name in arrow_schema.names}
    ).drop(temp_col)


def shared[Model](spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a size-bounded dataclass of plain values and return a getter for tasks to call."""
    model_cls, broadcast_fields = type(model), spark.sparkContext.broadcast(vars(model))
    return lambda: model_cls(**broadcast_fields.value)


def run_parameter_mixing_step(
    df: DataFrame,
    initial_params: np.ndarray,
    update_fn: Callable[[np.ndarray, Batches], int],
) -> np.ndarray:
    """Train a copy of `initial_params` on each partition and return the weighted average.

    `update_fn` updates its copy in place and returns the number of training examples, which is that
    copy's weight. Only deltas are shuffled, as they compress well when updates are sparse. They are
    averaged on the executors, one batch of task results at a time, so the driver collects only one
    model.
    """
    schema = "first bigint, examples bigint, values binary"
    broadcast_params = df.sparkSession.sparkContext.broadcast(initial_params)
    num_params = initial_params.size

    def train_partition(batches: Batches) -> Iterator[Sequence]:
        params = broadcast_params.value.copy()
        chunk_starts = np.arange(0, num_params, PARAMETERS_PER_CHUNK)
        if num_examples := update_fn(params, batches):
            delta = (params - broadcast_params.value).astype(np.float32).ravel()
            yield chunk_starts, np.full(len(chunk_starts), num_examples), pack_binary(
                delta, np.append(chunk_starts, num_params)
            )

    def average_deltas(batches: Batches) -> Batches:
        weighted_sum = total_weight = 0
        for batch in batches:
            deltas = unpack_binary(batch["values"], np.float32)[0].reshape(
                len(batch), -1
            )
            example_counts = batch["examples"].to_numpy()
            chunk_start = batch["first"][:1]
            weighted_sum = weighted_sum + example_counts @ deltas
            total_weight = total_weight + example_counts.sum()
        yield pa.record_batch(
            {
                "first": chunk_start,
                "values": [np.float32(weighted_sum / total_weight).tobytes()],
            }
        )

    deltas_by_chunk = map_texts(df, schema, train_partition).groupBy("first")
    chunk_means = deltas_by_chunk.applyInArrow(
        average_deltas, "first bigint, values binary"
    ).toArrow()
    broadcast_params.destroy()
    if not len(chunk_means):
        return initial_params
    mean_delta, _ = unpack_binary(chunk_means.sort_by("first")["values"], np.float32)
    return initial_params + mean_delta.reshape(initial_params.shape)
