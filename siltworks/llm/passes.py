"""Process data too large for a single broadcast one shard at a time, without moving the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, collect_set, sha2, struct, unhex
from pyspark.sql.types import ArrayType, StructType

from siltworks.llm.scratch import ScratchTable
from siltworks.llm.tasks import Batches, to_pyarrow_schema, map_texts, with_computed
from siltworks.operators.joins import lookup_join


def compute_in_passes(
    spark: SparkSession, shards: Iterable, compute_fn: Callable[[Broadcast], DataFrame]
) -> DataFrame | None:
    """Broadcast each shard to `compute_fn` and union the results; return None if there are none.

    Shards must hold plain values. Each pass is materialized before its broadcast is destroyed, so
    only one shard is broadcast at a time.
    """
    table = ScratchTable(spark, "passes")
    result_df = None
    for shard in shards:
        broadcast_shard = spark.sparkContext.broadcast(shard)
        result_df = table.write(compute_fn(broadcast_shard))
        broadcast_shard.destroy()
    return result_df


def with_lookup_column(
    rows: DataFrame, lookup_df: DataFrame, name: str, **keys: Column
) -> DataFrame:
    """Left join `lookup_df` on `keys` and add its `value` as column `name`, null if unmatched."""
    keyed_df = rows.select(
        struct("*").alias("row"), *(key.alias(n) for n, key in keys.items())
    )
    joined_df = lookup_join(keyed_df, lookup_df, list(keys), "left", ["to_json(row)"])
    return joined_df.select("row.*", col("value").alias(name))


def with_computed_in_passes(
    docs: DataFrame,
    shards: Iterable,
    match_schema: str,
    match_fn: Callable[[object, pa.Array], tuple[Sequence, Sequence]],
    schema: str,
    finalize_fn: Callable[[pa.Array, pa.ListArray], Sequence],
) -> DataFrame:
    """Like `with_computed`, but `finalize_fn` also receives each text's matches from all `shards`.

    `match_fn` takes a shard and texts, and returns the columns of `match_schema` and a mask of the
    rows to keep. Matches are keyed by the digest of their text, so no pass writes the text itself.
    """
    digest = unhex(sha2("text", 256))
    arrow_schema = to_pyarrow_schema(match_schema)

    def run_pass(shard: Broadcast) -> DataFrame:
        def match_batches(batches: Batches) -> Iterator[Sequence]:
            for batch in batches:
                columns, mask = match_fn(shard.value, batch["text"])
                matches = pa.RecordBatch.from_arrays(
                    list(columns), schema=arrow_schema
                ).filter(mask)
                yield batch["digest"].filter(mask), *matches.columns

        texts = docs.select("text", digest.alias("digest"))
        return map_texts(texts, f"digest binary, {match_schema}", match_batches)

    temp_col = f"_{uuid4().hex}"
    if (matches_df := compute_in_passes(docs.sparkSession, shards, run_pass)) is None:
        docs = docs.withColumn(
            temp_col, array().cast(ArrayType(StructType.fromDDL(match_schema)))
        )
    else:
        match_set = collect_set(struct(*arrow_schema.names)).alias("value")
        docs = with_lookup_column(
            docs, matches_df.groupBy("digest").agg(match_set), temp_col, digest=digest
        )
    return with_computed(docs, schema, finalize_fn, "text", temp_col).drop(temp_col)
