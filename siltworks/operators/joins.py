"""Equi-joins for skewed join keys.

Adaptive query execution (AQE) splits a skewed partition only when both sides come directly from a
shuffle, and it considers input size rather than output size. These joins salt hot keys explicitly
instead.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from siltworks.operators.keyed import key_not_null_sql
from siltworks.operators.skew import find_hot_keys, max_splits
from siltworks.session import measured_checkpoint

BROADCAST_LIMIT_SETTING = "spark.sql.autoBroadcastJoinThreshold"

# Minimum rows per salt value. Kept low because a join can multiply the row count.
ROWS_PER_SALT = 200
# Only the most frequent keys are salted. Any other key holds less than 0.1% of the rows.
MAX_SALTED_KEYS = 1_000
# Bloom filter size in 64-bit words. The size is fixed because the filter is broadcast.
FILTER_WORDS = 2**18


def size_sql(columns: Sequence[str]) -> str:
    """Return a SQL aggregate for the size of `columns` in bytes, measured as JSON text."""
    return f"coalesce(sum(octet_length(to_json(struct({', '.join(columns)})))), 0)"


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether a measured size in bytes is within the session's auto-broadcast threshold."""
    threshold = spark.conf.get(BROADCAST_LIMIT_SETTING).strip().lower()
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", threshold).groups()
    return size <= int(number) * 1024 ** "bkmgtp".index(unit or "b")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    size: int | None = None,
) -> DataFrame:
    """Join to a lookup table, using a broadcast join if it fits and a salted join otherwise.

    Pass `size` to skip measuring the table when `size_sql` has already given an upper bound.
    """
    if size is None:
        lookup, metrics = measured_checkpoint(lookup, size=size_sql(lookup.columns))
        size = metrics["size"]
    if fits_broadcast(facts.sparkSession, size):
        return facts.join(broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how, spread_by)


def bloom_filter_join(
    stored: DataFrame,
    keys_df: DataFrame,
    on: Sequence[str],
    how: str,
    size: int | None = None,
) -> DataFrame:
    """Semi- or anti-join a large table with unique keys to a smaller table of keys.

    `keys_df` is broadcast if its `size` is known and fits. Otherwise a Bloom filter of its keys is
    broadcast, and only the rows that pass the filter are shuffled and compared. A saturated filter
    slows the join down but does not change the result.
    """
    keys_df = keys_df.select(*on)
    if size is not None and fits_broadcast(stored.sparkSession, size):
        return stored.join(broadcast(keys_df), list(on), how)

    # Cast to the stored types, since equal keys only hash equally when their types match.
    cast_keys = (
        f"try_cast({key} AS {stored.schema[key].dataType.simpleString()})" for key in on
    )
    key_hash = f"xxhash64({', '.join(cast_keys)})"
    word_index = expr(f"pmod({key_hash}, {FILTER_WORDS}) AS _word")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (40, 46, 52)
    )
    bloom_filter = keys_df.groupBy(word_index).agg(expr(f"bit_or({bitmask}) AS _bits"))
    with_bits = stored.select("*", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = expr(f"(({bitmask}) & ~coalesce(_bits, 0)) = 0")
    joined = (
        with_bits.where(might_match)
        .select(*stored.columns)
        .join(keys_df.distinct(), list(on), how)
    )
    if how == "left_semi":
        return joined
    return joined.unionByName(with_bits.where(~might_match).select(*stored.columns))


def salted_join(
    facts: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of `facts` across tasks.

    `spread_by` names the columns of `facts` hashed into the salt. They should vary within a key.
    """
    salting = Salting.of(facts, on)
    joined = salting.spread(facts, spread_by).join(
        salting.replicate(other), [*on, *salting.columns], how
    )
    return joined.drop(*salting.columns)


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Run an inner join with two-sided salting, for keys that are hot on either or both sides."""
    left_salting = Salting.of(left, on, "_row")
    right_salting = Salting.of(right, on, "_column")
    left = right_salting.replicate(left_salting.spread(left, [left_id]))
    right = left_salting.replicate(right_salting.spread(right, [right_id]))
    salt_columns = [*left_salting.columns, *right_salting.columns]
    return left.join(right, [*on, *salt_columns]).drop(*salt_columns)


@dataclass(frozen=True)
class Salting:
    """Adds a salt column that splits one table's hot join keys. A no-op without hot keys."""

    on: Sequence[str]
    name: str
    hot: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, on: Sequence[str], name: str = "_salt") -> Salting:
        """Build a salting from the key counts of `rows`. Triggers a Spark job."""
        return cls(
            on, name, find_hot_keys(rows, on, ROWS_PER_SALT, among=MAX_SALTED_KEYS)
        )

    @property
    def columns(self) -> list[str]:
        return [] if self.hot is None else [self.name]

    def spread(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        """Assign each row one of its key's salts. Null keys never match, so any salt is valid."""
        num_salts = (
            f"IF({key_not_null_sql(self.on)}, coalesce(_parts, 1), {max_splits(rows)})"
        )
        return self._with_salt(
            rows, f"int(pmod(xxhash64({', '.join(by)}), {num_salts}))"
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row on the other side of the join once per salt of its key."""
        return self._with_salt(rows, "explode(sequence(0, coalesce(_parts, 1) - 1))")

    def _with_salt(self, rows: DataFrame, salt_sql: str) -> DataFrame:
        if self.hot is None:
            return rows
        with_split_counts = rows.join(self.hot, list(self.on), "left")
        return with_split_counts.selectExpr(
            "* EXCEPT (_parts)", f"{salt_sql} AS {self.name}"
        )
