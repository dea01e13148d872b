"""Daily meter job: load and log the extract days missing from each of the nine history tables.

A day may arrive in parts, more than once, or out of order. Each history has a narrow side table of
the staged rows already counted, so the log always matches a single load of all those rows. The log
has one row per calendar day, which is small enough to compare and update on the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    lag,
    lit,
    nullif,
    when,
    xxhash64,
)

from siltworks.metering.history import history_table
from siltworks.operators.keyed import key_not_null_sql
from siltworks.operators.skew import shuffled_by, measure_size_and_skew
from siltworks.plans.meters import with_stored_buckets, merge_batch
from siltworks.schemas import METER_TABLES, TimePartitioning, Table
from siltworks.session import checkpoint, run_concurrently, create_local_df
from siltworks.sources.inbox import IncrementalSource, LoadInput, read_pending_batch
from siltworks.sources.store import (
    MergeCounts,
    Snapshot,
    TableSet,
    Transaction,
    partitions_of,
    with_partition_column,
)
from siltworks.sources.tables import table_exists

# A day's distinct keys count as `inserted` if no earlier day has them, and otherwise as `updated`,
# even if unchanged. `digest` is a checksum of the day's latest delivery, used to skip redeliveries.
EXTRACT_LOG = Table(
    "extract_days",
    """table_name string, extract_day date, staged bigint, set_aside bigint, inserted bigint,
    updated bigint, duplicates bigint, total bigint, too_long bigint, digest bigint""",
)
# Counts that accumulate across partial deliveries of a day.
_COUNT_COLUMNS = ("staged", "set_aside", "too_long", "inserted", "updated")
# Event kinds for a key on a day: created in the history, already counted, or newly staged.
_CREATED, _KNOWN, _NEW = range(3)

# Days are represented as epoch days. Rows with no extraction time use a sentinel that sorts first.
_NULL_DAY = -(2**31)
_EPOCH = date(1970, 1, 1)
_EPOCH_DAY_SQL = f"coalesce(unix_date(CAST({{}} AS date)), {_NULL_DAY})".format
_LOG_ENTRIES = replace(
    EXTRACT_LOG, schema=EXTRACT_LOG.schema.replace("extract_day date", "day int")
)


def counted_rows_table(staging: Table) -> Table:
    """Return the table of staged rows already counted in the log, keyed by extract day.

    Rows with no extraction time are stored in the January 1970 partition.
    """
    schema = "filed_on date, day int, row_digest bigint, copies bigint"
    schema = f"{schema}, {staging.schema_of(*staging.key)}"
    return Table(
        f"{staging.name}_sightings",
        schema,
        ("day",),
        TimePartitioning("month", "filed_on"),
    )


def run_meter_cycle(
    spark: SparkSession,
    staging: str | Sequence[str],
    warehouse: str,
    max_days: int | None = None,
) -> dict[str, MergeCounts]:
    """Load every meter table found in any of the `staging` folders; see `load_extract_days`."""
    folders = [staging] if isinstance(staging, str) else staging
    loads = {
        table.name: partial(
            load_extract_days, IncrementalSource(spark, folder, table), warehouse, table
        )
        for table in METER_TABLES
        for folder in reversed(folders)
        if table_exists(spark, folder, table)
    }
    counts = run_concurrently(
        spark, *(partial(load, max_days) for load in loads.values())
    )
    return dict(zip(loads, counts, strict=True))


def extract_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the counts for every meter table and extract day loaded into the warehouse."""
    table_sets = (
        TableSet(spark, warehouse, history_table(table)) for table in METER_TABLES
    )
    return reduce(
        DataFrame.union, (tables.read(EXTRACT_LOG) for tables in table_sets)
    ).drop("digest")


def load_extract_days(
    staged: LoadInput, warehouse: str, staging: Table, max_days: int | None = None
) -> MergeCounts:
    """Merge new or changed extract days, limited to the oldest `max_days` if given.

    For an `IncrementalSource`, only new and replaced files are read. All days are merged at once
    and committed with their log rows, so an interrupted load resumes where it stopped.
    """
    tables = TableSet(staged.sparkSession, warehouse, history_table(staging))
    with tables.transaction() as transaction:
        noop_counts = MergeCounts(0, 0, transaction.row_count(tables.main_table))
        if (pending_batch := read_pending_batch(staged, transaction)) is None:
            return noop_counts
        log = transaction.read(EXTRACT_LOG).withColumn(
            "day", expr(_EPOCH_DAY_SQL("extract_day"))
        )
        logged = {row.day: row for row in log.select(*_LOG_ENTRIES.columns).collect()}
        rows = pending_batch.rows.withColumn(
            "day", expr(_EPOCH_DAY_SQL("extracted_at"))
        )
        digest = expr("sum(hash(id, execution_id, extracted_at))")
        incoming_digests = set(map(tuple, rows.groupBy("day").agg(digest).collect()))
        pending_days = sorted(
            incoming_digests - {(day, entry.digest) for day, entry in logged.items()}
        )
        if not (days_to_load := dict(pending_days[:max_days])):
            return noop_counts
        before = Snapshot(tables, transaction.version)
        load = partial(
            _load_days,
            transaction,
            before,
            _filter_days(rows, days_to_load),
            staging,
            logged,
            days_to_load,
        )
        steps = (
            [load, pending_batch.note_read]
            if len(days_to_load) == len(pending_days)
            else [load]
        )
        return run_concurrently(transaction.spark, *steps)[0]


def _filter_days(rows: DataFrame, days: Collection[int]) -> DataFrame:
    if _NULL_DAY not in days:
        # Unlike the filter on `day`, a lower bound can be pushed down to skip older extracts.
        start = date_from_unix_date(lit(min(days))).cast("timestamp_ntz")
        rows = rows.where(col("extracted_at") >= start)
    return rows.where(col("day").isin(list(days)))


def _load_days(
    transaction: Transaction,
    before: Snapshot,
    batch: DataFrame,
    staging: Table,
    logged: dict[int, Row],
    digests: dict[int, int],
) -> MergeCounts:
    """Merge a batch and add its previously uncounted rows to the daily log counts."""
    counted_table = counted_rows_table(staging)
    reloaded_days = digests.keys() & logged.keys()
    known = _read_counted_rows(before, counted_table, {*reloaded_days, _NULL_DAY})
    new = _to_counted_rows(batch, staging)
    # Later deliveries of a day rarely repeat rows, and the row digests are enough to detect that.
    if reloaded_days and new.join(known, "row_digest", "left_semi").count():
        new = checkpoint(_uncounted(new, known))
    (counts, _), count_deltas, _ = run_concurrently(
        transaction.spark,
        partial(merge_batch, transaction, batch.drop("day"), staging),
        lambda: _compute_count_deltas(new, known, before, staging).collect(),
        partial(
            transaction.append, counted_table, with_partition_column(new, counted_table)
        ),
    )
    entries = list(
        _build_log_entries(staging, logged, count_deltas, digests, counts.total)
    )
    log = create_local_df(transaction.spark, _LOG_ENTRIES.schema, entries)
    extract_day = date_from_unix_date(nullif("day", lit(_NULL_DAY)))
    transaction.replace(EXTRACT_LOG, log.withColumn("extract_day", extract_day))
    return counts


def _to_counted_rows(batch: DataFrame, staging: Table) -> DataFrame:
    too_long_sql = " OR ".join(
        f"length({name}) > {max_length}"
        for name, max_length in staging.max_chars.items()
    )
    return batch.selectExpr(
        f"coalesce(CAST(extracted_at AS date), DATE '{_EPOCH}') AS filed_on",
        "day",
        "xxhash64(id, execution_id, extracted_at) AS row_digest",
        "1L AS copies",
        *staging.key,
        f"({too_long_sql}) IS TRUE AS is_too_long",
    )


def _read_counted_rows(
    snapshot: Snapshot, counted_table: Table, days: Collection[int]
) -> DataFrame:
    dates = (_EPOCH if day == _NULL_DAY else _EPOCH + timedelta(day) for day in days)
    months = set(map(counted_table.period.start_of, dates))
    return snapshot.read(counted_table, months).where(col("day").isin(list(days)))


def _uncounted(offered: DataFrame, known: DataFrame) -> DataFrame:
    """Return the multiset difference of `offered` and `known`, with `copies` as the row count."""
    combined = offered.unionByName(known.withColumn("copies", -col("copies")), True)
    grouped = combined.groupBy(*known.drop("copies").columns)
    net_counts = grouped.agg(
        F.sum("copies").alias("copies"), F.max("is_too_long").alias("is_too_long")
    )
    return net_counts.where("copies > 0")


def _compute_count_deltas(
    new: DataFrame, known: DataFrame, snapshot: Snapshot, staging: Table
) -> DataFrame:
    """Compute how the `new` rows change each day's `_COUNT_COLUMNS`.

    A key counts as inserted on its first day and as updated on every later day. If it arrives for
    an even earlier day, the insert moves to that day. The history provides the key's first non-null
    day, and `known` provides any occurrence with a null day.
    """
    history = with_stored_buckets(snapshot, history_table(staging))
    key = list(staging.key)
    valid_rows = new.where(key_not_null_sql(key))
    history_rows = snapshot.read(history, partitions_of(valid_rows, history))
    events = (
        valid_rows.selectExpr(*key, "day", f"{_NEW} AS kind")
        .union(known.where(key_not_null_sql(key)).selectExpr(*key, "day", f"{_KNOWN}"))
        .union(
            history_rows.selectExpr(*key, _EPOCH_DAY_SQL("created_at"), f"{_CREATED}")
        )
    )
    row_deltas = new.selectExpr(
        "day",
        "copies AS staged",
        f"IF({key_not_null_sql(key)}, 0, copies) AS set_aside",
        "IF(is_too_long, copies, 0) AS too_long",
    )
    deltas = _compute_event_deltas(events, key).unionByName(
        row_deltas, allowMissingColumns=True
    )
    return (
        deltas.groupBy("day")
        .sum(*_COUNT_COLUMNS)
        .toDF("day", *_COUNT_COLUMNS)
        .fillna(0, list(_COUNT_COLUMNS))
    )


def _compute_event_deltas(events: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute each event's `inserted` and `updated` deltas with a single shuffle and sort.

    Each key's events are ordered by day and `kind`. A new event counts unless it follows a known or
    new event on the same day. If it is the key's first event, it counts as the insert, and the
    earliest existing event changes from an insert to an update.
    """
    size, is_skewed = measure_size_and_skew(events, key)
    # Sorting by hash first avoids most key comparisons, as keys tend to share a prefix.
    hashed = (events.distinct() if is_skewed else events).withColumn(
        "_hash", xxhash64(*key)
    )
    window = Window.partitionBy("_hash", *key).orderBy("day", "kind")
    day, kind = col("day"), col("kind")
    min_prior_kind = F.min(kind).over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_duplicate = lag(when(kind != _CREATED, day)).over(window).eqNullSafe(day)
    counted = ((kind == _NEW) & ~is_duplicate).cast("int")
    inserted = (
        when((kind == _NEW) & min_prior_kind.isNull(), 1)
        .when((kind != _NEW) & (min_prior_kind == _NEW), -1)
        .otherwise(0)
    )
    return (
        shuffled_by(hashed, ["_hash"], size)
        .select(day, inserted.alias("inserted"), counted.alias("counted"))
        .selectExpr("day", "inserted", "counted - inserted AS updated")
    )


def _build_log_entries(
    staging: Table,
    logged: dict[int, Row],
    count_deltas: list[Row],
    digests: dict[int, int],
    total: int,
) -> Iterator[dict]:
    """Yield log rows, latest day first, deriving running totals from the history's current size."""
    counts_by_day = {day: Counter() for day in (*logged, *digests)}
    for row in (*logged.values(), *count_deltas):
        if row.day in counts_by_day:
            counts_by_day[row.day].update({name: row[name] for name in _COUNT_COLUMNS})
    for day, counts in sorted(counts_by_day.items(), reverse=True):
        distinct_keys = counts["inserted"] + counts["updated"]
        yield {name: counts[name] for name in _COUNT_COLUMNS} | {
            "table_name": staging.name,
            "day": day,
            "duplicates": counts["staged"] - counts["set_aside"] - distinct_keys,
            "total": total,
            "digest": digests[day] if day in digests else logged[day].digest,
        }
        total -= counts["inserted"]
