"""Common logic for loading landed responses: pending response selection, staging and the run log.

A load combines all responses that its job has not loaded yet into one plan, then commits history,
staging, rejected rows and the run log atomically. Each response is therefore applied exactly once,
even if a load is interrupted or rerun. A run may arrive in parts or out of order and still has a
single row in the log.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from siltworks.feeds.calls import failures
from siltworks.functions.times import truncate_to_day, timestamp_ntz_literal
from siltworks.operators.joins import lookup_join, size_sql
from siltworks.operators.keyed import key_not_null_sql
from siltworks.operators.ordered import with_running_total
from siltworks.schemas import RUN_KEY, Table
from siltworks.session import checkpoint, run_concurrently, measured_checkpoint
from siltworks.sources.inbox import LoadInput, read_all_rows, read_pending_batch
from siltworks.sources.store import TableSet, Transaction

logger = logging.getLogger(__name__)

COUNT_COLUMNS = (
    "extracted",
    "transformed",
    "staged",
    "inserted",
    "updated",
    "duplicates",
)
# Status of a run that was rolled back on request, and the SQL predicate that matches it in the log.
WITHDRAWN = "WITHDRAWN"
IS_WITHDRAWN = f"status = '{WITHDRAWN}'"

# `total` is the row count of the job's history table after the run.
RUN_LOG = Table(
    "runs",
    """job string, run_ts timestamp_ntz, execution_id string, status string, extracted bigint,
    transformed bigint, staged bigint, inserted bigint, updated bigint, duplicates bigint,
    total bigint""",
)
LOADED_RESPONSES = Table(
    "loaded_responses", "response_id bigint, run_ts timestamp_ntz, execution_id string"
)
FAILED_CALLS = Table(
    "failed_calls",
    """source string, response_id bigint, execution_id string, task string, subject string,
    status int, action string, detail string""",
    key=("response_id",),
)
# Marker key for the high watermark: the highest response id loaded so far.
_LAST_LOADED_MARKER = "last loaded response"


@dataclass(frozen=True)
class LoadReport:
    """Run log counts summed over one load's runs, and the table's row count after the load."""

    job: str
    total: int
    runs: int = 0
    refused_runs: int = 0
    empty_runs: int = 0
    extracted: int = 0
    transformed: int = 0
    staged: int = 0
    inserted: int = 0
    updated: int = 0
    duplicates: int = 0


def to_count_deltas(rows: DataFrame, **deltas: str | int) -> DataFrame:
    """Select each row's contribution to its run's `COUNT_COLUMNS`, given as SQL expressions.

    A positive `refused` fails the run, and a positive `withdrawn` marks it as withdrawn.
    """
    return rows.selectExpr(
        *RUN_KEY, *(f"bigint({sql}) AS {name}" for name, sql in deltas.items())
    )


def aggregate_run_counts(
    responses: DataFrame, deltas: Sequence[DataFrame], empty_status: str = "NO_DATA"
) -> DataFrame:
    """Return one row per run with its `status`, summed count deltas and `has_responses` flag."""
    columns = (*COUNT_COLUMNS, "refused", "withdrawn", "responses")
    zeros = to_count_deltas(responses, **dict.fromkeys(columns, 0) | {"responses": 1})
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), deltas, zeros)
        .groupBy(*RUN_KEY)
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns))
        .selectExpr(
            *RUN_KEY,
            f"""CASE WHEN withdrawn > 0 THEN '{WITHDRAWN}' WHEN refused > 0 THEN 'FAILED'
            WHEN staged > 0 THEN 'SUCCESS' ELSE '{empty_status}' END AS status""",
            *COUNT_COLUMNS,
            "responses > 0 AS has_responses",
        )
    )


def with_table_size(
    counts: DataFrame, rows_before: int = 0, rows_after: int | None = None
) -> DataFrame:
    """Add `total`, the table's row count after each run, to the output of `aggregate_run_counts`.

    It is derived from the row count either before the first run or after the last.
    """
    counts, metrics = measured_checkpoint(counts, growth="coalesce(sum(inserted), 0)")
    if rows_after is not None:
        rows_before = rows_after - metrics["growth"]
    totals = with_running_total(
        counts, [], RUN_KEY, truncate_to_day("run_ts"), col("inserted"), "total"
    )
    return totals.withColumn("total", col("total") + rows_before)


def latest_run_sql(condition: str = "true") -> str:
    """Build a SQL aggregate for `Load.stage`: the latest run among rows matching `condition`."""
    return f"max(IF({condition}, array(string(run_ts), execution_id), NULL))"


def filter_by_runs(
    rows: DataFrame, runs: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows that belong to `runs`, or exclude them if `how` is `left_anti`."""
    return lookup_join(
        rows, runs.select(*RUN_KEY).distinct(), RUN_KEY, how, rows.columns
    )


@dataclass
class Load:
    """Collects one job's writes and count deltas for concurrent execution at the end.

    `responses` holds the responses to load, which are usually newer than all logged runs. If not,
    `earlier` holds the existing log, which the plan must carry over in its count deltas, and
    `repeated` holds the input responses that were already loaded. `retried` holds the unsuccessful
    runs being retried.
    """

    job: str
    table: Table
    transaction: Transaction
    responses: DataFrame
    # The table's row count before the first run to be logged or, alternatively, after the last.
    rows_before: int = 0
    rows_after: int | None = None
    earlier: DataFrame | None = None
    repeated: DataFrame | None = None
    retried: DataFrame | None = None
    empty_status: str = "NO_DATA"
    log: Table = RUN_LOG
    writes: list[Callable[[], object]] = field(default_factory=list)
    tallies: list[DataFrame] = field(default_factory=list)

    def write(self, func: Callable[..., object], *args: object) -> None:
        self.writes.append(partial(func, *args))

    def whole_runs(self) -> DataFrame:
        """Union `responses` with already loaded parts of their runs, which must be in the input."""
        if self.repeated is None:
            return self.responses
        parts = checkpoint(filter_by_runs(self.repeated, self.responses))
        loaded = filter_by_runs(self.transaction.read(LOADED_RESPONSES), self.responses)
        missing = filter_by_runs(loaded, self.earlier).join(
            parts, LOADED_RESPONSES.columns, "left_anti"
        )
        if missing_row := missing.first():
            raise ValueError(
                f"run {missing_row.execution_id} must be offered with its earlier parts"
            )
        return self.responses.unionByName(parts)

    def stage(
        self, staging: Table, rows: DataFrame, latest_run: list[str] | None
    ) -> None:
        """Stage the latest non-empty run, if any, to match the result of loading runs one by one."""
        staged_run = None
        if self.earlier is not None:
            staged = self.transaction.read(staging).withColumnRenamed(
                "loaded_at", "run_ts"
            )
            staged_run = staged.selectExpr(latest_run_sql()).first()[0]
        if latest_run is None or latest_run < (staged_run or []):
            return
        run_ts, execution_id = latest_run
        rows = rows.where(col("run_ts") == lit(run_ts).cast("timestamp_ntz"))
        rows = rows.where(col("execution_id") == execution_id)
        self.write(
            self.transaction.replace,
            staging,
            rows.withColumn("loaded_at", col("run_ts")),
        )

    def finish(self) -> LoadReport:
        """Execute the queued writes, record the failed calls and log every run."""

        def record_failures() -> None:
            self.transaction.append_unseen(FAILED_CALLS, failures(self.responses))

        self.write(record_failures)
        return self.carry_out()

    def carry_out(self) -> LoadReport:
        """Execute the queued writes and log every run."""
        metrics, *_ = run_concurrently(
            self.transaction.spark, self.write_log, *self.writes
        )
        del metrics["written"]
        report = LoadReport(self.job, self.transaction.row_count(self.table), **metrics)
        logger.log(
            logging.WARNING if report.refused_runs else logging.INFO, "%s", report
        )
        return report

    def write_log(self) -> dict[str, int]:
        """Log every run with responses or count deltas; return sums over those with responses."""
        counts = aggregate_run_counts(self.responses, self.tallies, self.empty_status)
        totals = with_table_size(counts, self.rows_before, self.rows_after)
        if self.earlier is not None:
            self.transaction.clear(self.log)
        return self.transaction.append(
            self.log,
            totals.withColumn("job", lit(self.job)),
            runs="count_if(has_responses)",
            refused_runs="count_if(has_responses AND status = 'FAILED')",
            empty_runs="count_if(has_responses AND status = 'NO_DATA')",
            **{
                name: f"coalesce(sum(IF(has_responses, {name}, 0)), 0)"
                for name in COUNT_COLUMNS
            },
        )


def load_pending(
    job: str,
    responses: LoadInput,
    warehouse: str,
    table: Table,
    runs: Collection[str] | None,
    plan: Callable[[Load], None],
) -> LoadReport:
    """Plan and execute a load of all responses that `job` has not loaded, in one transaction.

    For an `IncrementalSource`, only the files that the job has not read are scanned. `runs`
    restricts the load to the given execution ids. A listed run that failed, was empty or was
    withdrawn is retried; a successful run is never applied twice.
    """
    if runs is not None:
        responses = read_all_rows(responses).where(col("execution_id").isin(list(runs)))
    with TableSet(
        responses.sparkSession, warehouse, table
    ).transaction() as transaction:
        row_count = transaction.row_count(table)
        if (batch := read_pending_batch(responses, transaction)) is None:
            return LoadReport(job, row_count)
        load = Load(job, table, transaction, batch.rows, row_count)
        if transaction.row_count(RUN_LOG) and not _filter_pending(
            load, responses, runs or []
        ):
            batch.note_read()
            return LoadReport(job, row_count)
        load.write(batch.note_read)
        load.write(_advance_watermark, transaction, load.responses)
        plan(load)
        return load.finish()


def _advance_watermark(transaction: Transaction, responses: DataFrame) -> None:
    max_id = transaction.append(LOADED_RESPONSES, responses, last="max(response_id)")[
        "last"
    ]
    if max_id is not None:
        transaction.marks[_LAST_LOADED_MARKER] = max(
            max_id, transaction.marks.get(_LAST_LOADED_MARKER, max_id)
        )


def _filter_pending(
    load: Load, source: LoadInput, execution_ids: Collection[str]
) -> bool:
    """Restrict a load to its pending responses; return whether there are any."""
    transaction = load.transaction
    incoming = load.responses
    keys = LOADED_RESPONSES.columns
    if not transaction.has(LOADED_RESPONSES):
        raise ValueError(
            f"{load.table.name} lists no loaded responses; import it elsewhere"
        )
    log, loaded = transaction.read(RUN_LOG), transaction.read(LOADED_RESPONSES)
    (min_incoming_id, incoming_count), (latest_run, inserted) = run_concurrently(
        incoming.sparkSession,
        incoming.selectExpr("min(response_id)", "count(*)").first,
        log.selectExpr(latest_run_sql(), "sum(inserted)").first,
    )
    if execution_ids:
        unsuccessful = log.where("status <> 'SUCCESS'")
        load.retried = filter_by_runs(
            unsuccessful.where(col("execution_id").isin(list(execution_ids))), incoming
        )
        log, loaded = (
            filter_by_runs(df, load.retried, "left_anti") for df in (log, loaded)
        )
    # Response ids increase in call order, so filtering on them lets the scans skip old runs.
    recently_loaded = loaded.where(col("response_id") >= min_incoming_id)
    pending, metrics = measured_checkpoint(
        incoming.select(*keys).join(recently_loaded, keys, "left_anti"),
        first_id="min(response_id)",
        oldest_run="min(array(string(run_ts), execution_id))",
        size=size_sql(keys),
        responses=f"count_if({key_not_null_sql(keys)})",
    )
    first_id = metrics["first_id"]
    oldest_run = metrics["oldest_run"]
    if first_id is None:
        return False
    # Usually all incoming responses are pending, which avoids passing their bodies through a join.
    if metrics["responses"] < incoming_count:
        recent = incoming.where(col("response_id") >= first_id)
        load.responses = lookup_join(
            recent, pending, keys, "left_semi", ["url"], metrics["size"]
        )
    if oldest_run <= latest_run or first_id < transaction.marks.get(
        _LAST_LOADED_MARKER, first_id
    ):
        since = datetime.fromisoformat(oldest_run[0])
        loaded_since = loaded.where(col("run_ts") >= timestamp_ntz_literal(since))
        load.repeated = read_all_rows(source, since).join(
            loaded_since, keys, "left_semi"
        )
        load.earlier, load.rows_before = log, load.rows_before - inserted
    return True
