"""Compute corpus-wide frequencies for each block's keys (roughly one key per word).

A key consists of one or more 64-bit hashes. Four bytes select the shard, and only the remaining
bytes are shuffled. A single-hash key therefore costs four bytes, and collisions overcount about one
key in a thousand. With two hashes, collisions are negligible. A duplicate key is never reported as
unique.

In a large corpus, shards outnumber the keys in a block, so each key would be shuffled as a separate
row. In that case, requests to n^2 shards are routed through n^2 relays. Each relay receives 1/n of
the keys from 1/n of the blocks, pre-aggregates their counts, and queries n shards as a block would.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from siltworks.llm.arrays import factorize, unpack_binary
from siltworks.llm.blocks import (
    REPLY_SCHEMA,
    REQUEST_SCHEMA,
    DocumentBlocks,
    answer,
    unpack_replies,
    compute_replies,
    requests,
)
from siltworks.llm.tasks import to_pyarrow_schema

# Bytes of text whose keys are counted by one shard. The word count is at most half of this.
TEXT_BYTES_PER_SHARD = 8 << 20
# Up to this many shards, a block has on the order of 100 keys per shard and queries them directly.
MOST_DIRECT_SHARDS = 8_192


def hashes_to_keys(hashes: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate equal-length hash arrays element-wise into composite keys."""
    return np.column_stack(hashes).view(f"V{8 * len(hashes)}").ravel()


@dataclass(frozen=True)
class ShardedKeyCounter:
    """Routes keys to shards. Blocks call `ask`, then decode the `replies` with `frequencies`."""

    shards: int
    # Number of relays each block sends to, or 0 if blocks query the shards directly.
    lanes: int = 0

    @classmethod
    def of(cls, corpus: DocumentBlocks) -> ShardedKeyCounter:
        shuffle_partitions = int(
            corpus.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        min_shards = corpus.measured["size"] // TEXT_BYTES_PER_SHARD + 1
        if min_shards <= MOST_DIRECT_SHARDS:
            return cls(max(min_shards, min(shuffle_partitions, MOST_DIRECT_SHARDS)))
        fan_out = isqrt(min_shards) + 1
        return cls(fan_out * fan_out, fan_out)

    def ask(
        self, sender_id: int, keys: np.ndarray, counts: np.ndarray | None = None
    ) -> list:
        """Build `REQUEST_SCHEMA` columns for `keys`, which may contain duplicates."""
        unique_keys, codes, order, destinations = self._route(keys)
        totals = np.minimum(np.bincount(codes, counts), 255).astype(np.uint8)
        if self.lanes:
            relay_group = xxh3_64_intdigest(str(sender_id).encode()) % self.lanes
            destinations = destinations.astype(np.int64) + relay_group * self.lanes
        request_keys = (
            unique_keys.view(keys.dtype) if self.lanes else unique_keys["rest"]
        )
        return requests(
            sender_id, destinations[order], request_keys[order], totals[order]
        )

    def frequencies(self, keys: np.ndarray, block_replies: pa.Table) -> np.ndarray:
        """Return the approximate log count of each requested key; 0 only if it occurs once."""
        _, codes, order, _ = self._route(keys)
        log_counts = np.empty(len(order), np.uint8)
        log_counts[order] = unpack_replies(block_replies, np.uint8)
        return log_counts[codes]

    def replies(self, requests_df: DataFrame, hashes_per_key: int) -> DataFrame:
        """Count the requested keys across all blocks and return the replies."""
        if not self.lanes:
            return compute_replies(
                requests_df, f"V{8 * hashes_per_key - 4}", np.uint8, _count
            )
        direct_counter = replace(self, lanes=0)
        key_type = f"V{8 * hashes_per_key}"
        schema = to_pyarrow_schema(REQUEST_SCHEMA)

        def forward_requests(relay: pa.Table) -> pa.Table:
            relay_id, (keys, _) = relay["shard"][0].as_py(), unpack_binary(
                relay["keys"], key_type
            )
            if relay_id < 0:
                return schema.empty_table()
            counts, _ = unpack_binary(relay["values"], np.uint8)
            return pa.Table.from_arrays(
                direct_counter.ask(relay_id, keys, counts), schema=schema
            )

        def forward_replies(relay: pa.Table, shard_replies: pa.Table) -> pa.Table:
            return answer(
                key_type,
                np.uint8,
                lambda k, _: direct_counter.frequencies(k, shard_replies),
                relay,
            )

        relays = requests_df.groupBy("shard")
        shard_replies_df = direct_counter.replies(
            relays.applyInArrow(forward_requests, REQUEST_SCHEMA), hashes_per_key
        )
        return relays.cogroup(shard_replies_df.groupBy("block")).applyInArrow(
            forward_replies, REPLY_SCHEMA
        )

    def _route(self, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the unique keys, each input key's index in them, the send order and destinations."""
        unique_keys, codes = _factorize_keys(keys)
        unique_keys = unique_keys.view(
            [("route", np.uint32), ("rest", f"V{keys.itemsize - 4}")]
        )
        fan_out = self.lanes or self.shards
        destinations = (unique_keys["route"] % fan_out).astype(
            np.min_scalar_type(fan_out)
        )
        return unique_keys, codes, np.argsort(destinations, kind="stable"), destinations


def _count(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    _, codes = _factorize_keys(keys)
    return np.ceil(4 * np.log2(np.bincount(codes, counts))).astype(np.uint8)[codes]


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    arrow_type = {4: pa.uint32(), 8: pa.uint64()}.get(
        keys.itemsize, pa.binary(keys.itemsize)
    )
    data = pa.py_buffer(keys.view(np.uint8))
    unique_keys, codes = factorize(
        pa.Array.from_buffers(arrow_type, len(keys), [None, data])
    )
    return (
        np.frombuffer(unique_keys.buffers()[1] or b"", keys.dtype, len(unique_keys)),
        codes,
    )
