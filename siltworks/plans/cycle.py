"""Entry point for all load jobs that run on the polling schedule."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from siltworks.plans.countries import load_countries, load_region_stats
from siltworks.plans.runs import RUN_LOG, LoadReport
from siltworks.plans.series import load_air_quality, load_weather
from siltworks.schemas import (
    AIR_HISTORY,
    COUNTRIES,
    COUNTRY_RESPONSES,
    FEED_RESPONSES,
    REGION_STATS,
    WEATHER_HISTORY,
    Table,
)
from siltworks.session import run_concurrently
from siltworks.sources.inbox import IncrementalSource, LoadInput
from siltworks.sources.store import TableSet

logger = logging.getLogger(__name__)

MAX_RETRIES = 2
RETRY_WAIT_SECONDS = 300


class Job(NamedTuple):
    """A load function with its source landing table and target history table."""

    load: Callable[..., LoadReport]
    reads: Table
    writes: Table
    needs_data: bool = False

    def input(
        self, spark: SparkSession, landing: str, since: datetime | None = None
    ) -> LoadInput:
        """Return the unprocessed landing files or, if `since` is set, all responses from then on."""
        source = IncrementalSource(spark, landing, self.reads, deals_out=True)
        return source.rows(since) if since else source

    def has_failed(self, report: LoadReport) -> bool:
        """Return whether the report has rejected runs, or empty runs when data is required."""
        return report.refused_runs > 0 or self.needs_data and report.empty_runs > 0


JOBS = {
    "countries": Job(load_countries, COUNTRY_RESPONSES, COUNTRIES),
    "regions": Job(load_region_stats, COUNTRY_RESPONSES, REGION_STATS),
    "weather": Job(load_weather, FEED_RESPONSES, WEATHER_HISTORY),
    "air": Job(load_air_quality, FEED_RESPONSES, AIR_HISTORY, needs_data=True),
}
# Chains run concurrently. Air readings reference stored countries, so they load after that merge.
JOB_CHAINS = (("countries", "air"), ("regions",), ("weather",))


class FailedRunsError(RuntimeError):
    """A load completed, but logged runs that failed or were empty when data was required."""


class CycleError(RuntimeError):
    """One or more jobs raised on every attempt or ended with `FailedRunsError`.

    `reports` contains the report of every job that completed.
    """

    def __init__(self, failures: dict[str, Exception], reports: dict[str, LoadReport]):
        super().__init__(f"jobs failed: {', '.join(sorted(failures))}")
        self.failures = failures
        self.reports = reports


def run_cycle(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    jobs: Collection[str] = tuple(JOBS),
    since: datetime | None = None,
    retry_wait_seconds: float = RETRY_WAIT_SECONDS,
    before: Mapping[str, Callable[[], object]] | None = None,
) -> dict[str, LoadReport]:
    """Load all runs in `landing` that are not yet in `warehouse`, optionally from `since` onward.

    Each job commits its own output and read progress, so an interrupted cycle resumes where it
    stopped and a cycle with no new data opens no landing files. A job that raises is retried twice.
    Job errors and failed runs do not block other jobs or later runs; they raise `CycleError` once
    all jobs have finished, as does an air run with no readings. `before` maps job names to hooks
    that are called just before the job starts.
    """
    if unknown_jobs := set(jobs) - set(JOBS):
        raise ValueError(f"unknown jobs: {sorted(unknown_jobs)}")
    reports: dict[str, LoadReport] = {}
    failures: dict[str, Exception] = {}

    def run_job(job: Job) -> LoadReport:
        return job.load(job.input(spark, landing, since), warehouse)

    def run_chain(chain: Sequence[str]) -> None:
        for name in (name for name in chain if name in jobs):
            try:
                if before and name in before:
                    before[name]()
                reports[name] = _run_with_retries(
                    name, partial(run_job, JOBS[name]), retry_wait_seconds
                )
                if JOBS[name].has_failed(reports[name]):
                    failures[name] = FailedRunsError(reports[name])
            except Exception as error:
                failures[name] = error

    run_concurrently(spark, *(partial(run_chain, chain) for chain in JOB_CHAINS))
    if failures:
        raise CycleError(failures, reports) from next(iter(failures.values()))
    return reports


def _run_with_retries(
    name: str, job_fn: Callable[[], LoadReport], wait_seconds: float
) -> LoadReport:
    for _ in range(MAX_RETRIES):
        try:
            return job_fn()
        except Exception:
            logger.exception("job %s failed; trying again in %s s", name, wait_seconds)
            time.sleep(wait_seconds)
    return job_fn()


def run_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the status and counts of every run and job logged in the warehouse."""
    logs = (
        TableSet(spark, warehouse, job.writes).read(RUN_LOG) for job in JOBS.values()
    )
    return reduce(DataFrame.unionByName, logs)
