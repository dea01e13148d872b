"""Roll back loaded runs when an upstream service has sent incorrect values that passed validation.

Deleting a run's rows is not enough. In a time series, later readings with the same keys were
skipped as duplicates; in a versioned table, the run overwrote earlier values. Both are still stored
alongside the table and are restored in place of the run's rows.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, when

from siltworks.feeds.readings import FEEDS
from siltworks.plans import series, versions
from siltworks.plans.runs import RUN_LOG, WITHDRAWN, Load, LoadReport
from siltworks.schemas import Table
from siltworks.sources.store import TableSet

_FEED_BY_TABLE = {feed.history.name: feed for feed in FEEDS}


def withdraw_runs(
    spark: SparkSession, warehouse: str, table: Table, runs: Collection[str]
) -> LoadReport:
    """Roll back execution ids from a country, region, weather or air table as if never loaded.

    The runs remain in the log as `WITHDRAWN`, and other runs' counts are recomputed. Imported and
    backfilled rows are preserved. Later parts of a withdrawn run are also skipped until a load
    explicitly requests the run, which restores it. Withdrawal is idempotent; an unknown id raises
    `ValueError`.
    """
    with TableSet(spark, warehouse, table).transaction() as transaction:
        log = transaction.read(RUN_LOG)
        is_requested = col("execution_id").isin(list(runs))
        is_pending = is_requested & (col("status") != WITHDRAWN)
        job, known_ids, pending_count = log.agg(
            F.max("job"),
            collect_set(when(is_requested, col("execution_id"))),
            count_if(is_pending),
        ).first()
        if unknown_ids := set(runs) - set(known_ids):
            raise ValueError(
                f"{table.name} has loaded no run {', '.join(sorted(unknown_ids))}"
            )
        if not pending_count:
            return LoadReport(job or table.name, transaction.row_count(table))
        updated_log = log.withColumn(
            "status", when(is_requested, WITHDRAWN).otherwise(col("status"))
        )
        load = Load(
            job,
            table,
            transaction,
            responses=log.where(is_pending),
            earlier=updated_log,
        )
        if table.name in _FEED_BY_TABLE:
            series.plan_withdrawal(load, _FEED_BY_TABLE[table.name])
        else:
            versions.plan_withdrawal(load)
        return load.carry_out()
