"""Corpus-wide key lookups that avoid shuffling document text.

The corpus is written once in blocks of a few megabytes, bucketed by block ID. Each block sends
packed hashes to the shards that own them, each shard replies to every request, and the replies are
cogrouped with the bucketed blocks. Keys are deduplicated within a block, so even a hot key that
appears in every document produces only one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, monotonically_increasing_id, octet_length
from pyspark.sql.types import StructType

from siltworks.llm.arrays import run_start_mask, pack_binary, unpack_binary
from siltworks.llm.scratch import ScratchTable
from siltworks.llm.tasks import ROW_BYTES, to_pyarrow_schema, release_memory
from siltworks.session import observe_metrics

# Each block is one file and needs about 20x its size in memory, so the block size only grows
# (up to 8x) when there would otherwise be too many blocks.
BLOCK_BYTES = 4 << 20
MAX_BLOCKS = 100_000
# Target input size per bucket; each task reads one bucket. Size estimates after a join can be far
# too high, so the bucket count is also capped based on the number of input files.
BUCKET_BYTES = 128 << 20
BUCKETS_PER_FILE = 8

REQUEST_SCHEMA = "block bigint, shard bigint, keys binary, values binary"
REPLY_SCHEMA = "block bigint, shard bigint, values binary, found boolean"

ReplyFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents partitioned into blocks, with a deterministic row order within each block."""

    # `block`, `place`, `doc_id`, `text`, and any other columns, aliased to avoid name collisions.
    rows: DataFrame
    stored_names: dict[str, str]
    measured: dict[str, Any]
    table: ScratchTable

    @classmethod
    def of(cls, docs: DataFrame, **metrics: str) -> DocumentBlocks:
        """Write `docs` without a shuffle, observing SQL aggregates of `text` during the write."""
        aliases = {
            name: (
                name.lower() if name.lower() in ("doc_id", "text") else f"other_{index}"
            )
            for index, name in enumerate(docs.columns)
        }
        estimated_bytes = int(
            docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        block_bytes = min(
            max(estimated_bytes // MAX_BLOCKS, BLOCK_BYTES), 8 * BLOCK_BYTES
        )
        block_id = _block_id_udf(block_bytes)(octet_length("text"))
        rows = docs.toDF(*aliases.values()).withColumn("block", block_id)
        rows, observation = observe_metrics(
            rows.withColumn("place", monotonically_increasing_id()),
            {"size": "coalesce(sum(octet_length(text)), 0)", **metrics},
        )
        num_buckets = min(
            estimated_bytes // BUCKET_BYTES, BUCKETS_PER_FILE * len(docs.inputFiles())
        )
        table = ScratchTable(docs.sparkSession, "blocks")
        return cls(
            table.write_bucketed(rows, "block", num_buckets),
            aliases,
            observation.get,
            table,
        )

    def map(
        self,
        schema: str,
        compute: Callable[..., Sequence],
        replies: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `compute` to each block and its `replies`, if given, and return the output columns."""
        rows = self.rows.select("block", "place", "doc_id", "text")
        return _map_blocks(rows, StructType.fromDDL(schema), compute, replies)

    def with_computed(
        self, schema: str, compute: Callable[..., Sequence], replies: DataFrame
    ) -> DataFrame:
        """Return the documents with the `schema` columns added or replaced, computed as in `map`."""
        computed_schema = StructType.fromDDL(schema)
        aliases = {
            name.lower() if name.lower() in computed_schema.names else name: alias
            for name, alias in self.stored_names.items()
        }
        passthrough_cols = [
            alias
            for name, alias in aliases.items()
            if name not in computed_schema.names
        ]
        output_schema = StructType(
            [*(self.rows.schema[alias] for alias in passthrough_cols), *computed_schema]
        )

        def append_columns(block: pa.Table, block_replies: pa.Table) -> Sequence:
            return [
                *block.select(passthrough_cols).columns,
                *compute(block, block_replies),
            ]

        aliases |= {name: name for name in computed_schema.names}
        result_df = _map_blocks(self.rows, output_schema, append_columns, replies)
        return result_df.select(*aliases.values()).toDF(*aliases)

    def at(self, places: DataFrame) -> DataFrame:
        """Return the documents at the (`block`, `row`) positions in `places`, with all columns."""

        def take_rows(block: pa.Table, positions: pa.Table) -> Sequence:
            return block.take(np.sort(positions["row"].to_numpy())).columns

        selected_df = _map_blocks(self.rows, self.rows.schema, take_rows, places)
        return selected_df.select(*self.stored_names.values()).toDF(*self.stored_names)


def _block_id_udf(size: int) -> Callable:
    def assign_block_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        base_id = TaskContext.get().partitionId() << 32
        byte_offset = 0
        for lengths in batches:
            row_sizes = lengths.fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
            yield pa.array(
                base_id + (byte_offset + np.cumsum(row_sizes) - row_sizes) // size
            )
            byte_offset += row_sizes.sum()

    return arrow_udf(assign_block_ids, "bigint").asNondeterministic()


def _map_blocks(
    rows: DataFrame,
    schema: StructType,
    compute: Callable[..., Sequence],
    replies: DataFrame | None,
) -> DataFrame:
    arrow_schema = to_pyarrow_schema(schema)

    def process_block(block: pa.Table, *block_replies: pa.Table) -> pa.Table:
        columns = list(compute(block.sort_by("place"), *block_replies))
        release_memory()
        return pa.Table.from_arrays(columns, schema=arrow_schema)

    blocks = rows.groupBy("block")
    if replies is None:
        return blocks.applyInArrow(lambda block: process_block(block), schema)
    cogrouped = blocks.cogroup(replies.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, block_replies: process_block(block, block_replies), schema
    )


def get_block_id(block: pa.Table) -> int:
    return block["block"][0].as_py()


def requests(
    sender_id: int, shards: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> list:
    """Build `REQUEST_SCHEMA` columns with one row per shard. Entries must be sorted by shard."""
    shard_starts = np.flatnonzero(run_start_mask(shards))
    offsets = np.append(shard_starts, len(shards))
    sender_ids = np.full(len(shard_starts), sender_id)
    return [
        sender_ids,
        shards[shard_starts].astype(np.int64),
        pack_binary(keys, offsets),
        pack_binary(values, offsets),
    ]


def compute_replies(
    requests_df: DataFrame,
    key_type: DTypeLike,
    value_type: DTypeLike,
    reply: ReplyFunction,
) -> DataFrame:
    """Group requests by shard and apply `answer` to each group."""
    process_shard = partial(answer, key_type, value_type, reply)
    return requests_df.groupBy("shard").applyInArrow(
        lambda shard: process_shard(shard), REPLY_SCHEMA
    )


def answer(
    key_type: DTypeLike, value_type: DTypeLike, reply: ReplyFunction, shard: pa.Table
) -> pa.Table:
    """Apply `reply` to all keys and values in a shard, producing one value per entry.

    `found` flags rows with a nonzero value. Requests with a negative shard ID carry a block's own
    state, and their values are passed through unchanged.
    """
    values = shard["values"]
    found = np.zeros(len(shard), bool)
    if shard["shard"][0].as_py() >= 0:
        keys, offsets = unpack_binary(shard["keys"], key_type)
        results = reply(keys, unpack_binary(values, value_type)[0])
        values = pack_binary(results, offsets)
        found = np.maximum.reduceat(results, offsets[:-1]) > 0
    routing_columns = {name: shard[name] for name in ("block", "shard")}
    return pa.table(routing_columns | {"values": values, "found": found})


def unpack_replies(block_replies: pa.Table, value_type: DTypeLike) -> np.ndarray:
    """Unpack a block's replies into one value per entry, in request order."""
    shard_replies = block_replies.filter(block_replies["shard"].to_numpy() >= 0)
    return unpack_binary(shard_replies.sort_by("shard")["values"], value_type)[0]
