"""Send a DataFrame of HTTP requests from the executors and return each result as a row.

Requests are sent in chunks, and each chunk's responses are written as soon as it completes, so a
failed task or restarted job repeats only the chunks that were in progress. This is the only Python
code that the warehouse runs inside Spark tasks.
"""

from __future__ import annotations

import sys
import threading
import time
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from math import ceil
from typing import Any
from urllib.parse import quote_plus
from uuid import uuid4

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from siltworks.session import run_concurrently, observe_metrics, temporary_folder
from siltworks.sources.files import HadoopFolder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRANSPORT_ERROR_STATUS = 0
# HTTP statuses that indicate a transient failure.
RETRY_STATUSES = (429, 500, 502, 503, 504)

REDACTED = "***"
# Matches a URL's userinfo, or the value of a query parameter whose name suggests a credential.
CREDENTIAL_PATTERN = r"(?i)(://)[^/@\s]+(?=@)|([?&][\w.-]*(?:token|key|secret|password|signature)=)[^&\s\"']*"

RESPONSE_SCHEMA = pa.schema(
    {
        "status": pa.int32(),
        "ok": pa.bool_(),
        "elapsed_ms": pa.int64(),
        "body": pa.string(),
        "attempts": pa.int32(),
        "waited_seconds": pa.int32(),
    }
)

# Takes a request row, the 1-based attempt number and a timeout in seconds, and returns the
# response status and body. Each task gets its own copy, shared by that task's threads.
Transport = Callable[[Mapping[str, Any], int, float], tuple[int, str]]


@dataclass(frozen=True)
class RetryPolicy:
    """A service's success criteria and retry rules, with exponential backoff."""

    ok_statuses: range = range(200, 300)
    retry_any_error: bool = True
    attempts: int = 3
    first_wait_seconds: int = 2
    timeout_seconds: float = 30.0

    def should_retry(self, status: int, body: str) -> bool:
        if status == TRANSPORT_ERROR_STATUS:
            return self.retry_any_error or "timeout" in body
        return status in RETRY_STATUSES


DEFAULT_RETRY_POLICY = RetryPolicy()
# For the air quality API, redirects also succeed, and timeouts are the only transport error retried.
AIR_RETRY_POLICY = RetryPolicy(ok_statuses=range(1, 400), retry_any_error=False)


@dataclass
class HttpTransport:
    """GET each request's `url` using one connection pool per task. Requires `requests`.

    `credentials` are query parameters that are added only when a request is sent.
    """

    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)

    @cached_property
    def session(self):
        try:
            import requests
        except ImportError as error:
            raise ImportError("polling over HTTP needs the requests package") from error
        session = requests.Session()
        session.headers.update(
            {"Accept": "application/json", "User-Agent": "siltworks"}
        )
        return session

    def __call__(
        self, request: Mapping[str, Any], attempt: int, timeout: float
    ) -> tuple[int, str]:
        try:
            response = self.session.get(
                request["url"], params=self.credentials, timeout=timeout
            )
            status, body = response.status_code, response.content.decode(
                errors="replace"
            )
        except OSError as error:
            status, body = TRANSPORT_ERROR_STATUS, _format_error(error)
        for secret in filter(None, self.credentials.values()):
            body = body.replace(secret, REDACTED).replace(quote_plus(secret), REDACTED)
        return status, body


class TokenBucket:
    """A rate limiter that allows a task's threads a combined `rate` calls per second.

    It starts empty and holds at most one token, preventing bursts at startup or after idling.
    """

    def __init__(self, rate: float | None, sleep: Callable[[float], None] = time.sleep):
        self._rate = rate
        self._sleep = sleep
        self._lock = threading.Lock()
        self._tokens = 0.0
        self._filled_at = time.monotonic()

    def take(self) -> None:
        """Reserve the next token and block until it is available. No-op if no rate is set."""
        if not self._rate:
            return
        with self._lock:
            now = time.monotonic()
            self._tokens = (
                min(self._tokens + (now - self._filled_at) * self._rate, 1) - 1
            )
            self._filled_at, deficit = now, -self._tokens
        if deficit > 0:
            self._sleep(deficit / self._rate)


@dataclass(frozen=True)
class Client:
    """A client that calls one service from `connections` tasks sharing `requests_per_second`.

    Each task sends a chunk of about `chunk_requests` requests, `calls_in_flight` at a time, so one
    slow response or backoff does not block the others. Retries count against the rate limit.
    Each chunk costs a Spark job and a few files, so chunks are enlarged when their number would
    exceed `most_chunks`. A failed task still repeats only one chunk.
    """

    transport: Transport
    policy: RetryPolicy = DEFAULT_RETRY_POLICY
    connections: int = 8
    requests_per_second: float | None = None
    sleep: Callable[[float], None] = time.sleep
    calls_in_flight: int = 8
    chunk_requests: int = 1_000
    most_chunks: int = 48

    def send(self, requests_df: DataFrame, landing_dir: str) -> DataFrame:
        """Request each row's `url` and return the rows with the `RESPONSE_SCHEMA` columns added.

        Responses are written under `landing_dir` and read back, so later actions never call the
        service again. Resending the same requests with the same directory processes only the
        chunks that have not completed.
        """
        spark = requests_df.sparkSession
        row_hash_sql = "xxhash64(to_json(struct(*))) AS _lot"
        schema = StructType([*requests_df.schema, *from_arrow_schema(RESPONSE_SCHEMA)])
        # Requests may contain credentials, so they are stored only while they are being sent.
        with temporary_folder(spark, "requests") as scratch:
            hashed_df = requests_df.selectExpr("*", row_hash_sql)
            observed_df, metrics = observe_metrics(
                hashed_df, {"size": "count(*)", "digest": "sum(hash(_lot))"}
            )
            observed_df.write.parquet(f"{scratch.path}/all")
            max_chunks = max(self.most_chunks, self.connections)
            chunks = min(ceil(metrics.get["size"] / self.chunk_requests), max_chunks)
            progress = HadoopFolder(
                spark,
                f"{landing_dir}/{metrics.get['size']}_{chunks}_{metrics.get['digest']}",
            )
            chunk_paths = _write_request_chunks(
                spark, scratch, hashed_df.schema, chunks
            )
            completed = _get_completed_chunks(progress)
            pending = sorted(chunk_paths.keys() - completed.keys())
            client = replace(self, connections=min(self.connections, len(pending)))
            actions = (
                partial(client._send_chunk, spark, schema, chunk_paths[n], n, progress)
                for n in pending
            )
            run_concurrently(spark, *actions, at_most=client.connections)
        paths = list(_get_completed_chunks(progress).values())
        responses_df = spark.read.schema(schema).parquet(*paths)
        return responses_df if paths else responses_df.limit(0)

    def _send_chunk(
        self,
        spark: SparkSession,
        schema: StructType,
        chunk: str,
        number: int,
        progress: HadoopFolder,
    ) -> None:
        """Send one chunk in a single task, write its responses and mark it as completed."""

        def redact_credentials(column: str):
            return regexp_replace(column, CREDENTIAL_PATTERN, f"$1$2{REDACTED}")

        attempt_id = f"{number}-{uuid4().hex}"
        requests_df = spark.read.schema(schema[: -len(RESPONSE_SCHEMA)]).parquet(chunk)
        responses_df = requests_df.coalesce(1).mapInArrow(
            self._connection().answer_all, schema
        )
        body = when(col("ok"), col("body")).otherwise(redact_credentials("body"))
        responses_df = responses_df.withColumns(
            {"url": redact_credentials("url"), "body": body}
        )
        responses_df.write.parquet(f"{progress.path}/answers/{attempt_id}")
        progress.publish_text(f"landed/{attempt_id}", "")

    def answer(self, request: Mapping[str, Any]) -> dict[str, Any]:
        """Send one request from this process, using a single task's retry policy and rate limit."""
        task_client = self._connection()
        return task_client.answer(request, TokenBucket(task_client.rate, self.sleep))

    def _connection(self) -> _TaskClient:
        rate = self.requests_per_second and self.requests_per_second / self.connections
        return _TaskClient(
            self.transport, self.policy, rate, self.sleep, self.calls_in_flight
        )


@dataclass(frozen=True)
class _TaskClient:
    """The executor-side client for one task. It depends on no other module in the package."""

    transport: Transport
    policy: RetryPolicy
    rate: float | None
    sleep: Callable[[float], None]
    calls_in_flight: int

    def answer_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limiter = TokenBucket(self.rate, self.sleep)
        with ThreadPoolExecutor(self.calls_in_flight) as pool:
            for batch in batches:
                responses = self._answer_batch(batch.to_pylist(), limiter, pool)
                columns = (
                    batch.columns
                    + pa.RecordBatch.from_pylist(responses, RESPONSE_SCHEMA).columns
                )
                yield pa.RecordBatch.from_arrays(
                    columns, batch.schema.names + RESPONSE_SCHEMA.names
                )

    def _answer_batch(
        self,
        requests: list[dict[str, Any]],
        limiter: TokenBucket,
        pool: ThreadPoolExecutor,
    ) -> list[dict[str, Any]]:
        """Send requests from a queue shared by the threads, avoiding one future per request."""
        queue = deque(enumerate(requests))
        responses = [None] * len(requests)

        def drain_queue() -> None:
            while True:
                try:
                    index, request = queue.popleft()
                except IndexError:
                    return
                responses[index] = self.answer(request, limiter)

        try:
            for future in as_completed(
                pool.submit(drain_queue) for _ in range(self.calls_in_flight)
            ):
                future.result()
        finally:
            queue.clear()
        return responses

    def answer(
        self, request: Mapping[str, Any], limiter: TokenBucket
    ) -> dict[str, Any]:
        """Send one request, retrying as the policy allows, and return the final response."""
        policy, waited_seconds = self.policy, 0
        for attempt in range(1, policy.attempts + 1):
            limiter.take()
            status, body, elapsed_seconds = self._attempt(request, attempt)
            if attempt == policy.attempts or not policy.should_retry(status, body):
                break
            backoff_seconds = policy.first_wait_seconds * 2 ** (attempt - 1)
            self.sleep(backoff_seconds)
            waited_seconds += backoff_seconds
        return {
            "status": status,
            "ok": status in policy.ok_statuses,
            "elapsed_ms": round(elapsed_seconds * 1000),
            "body": body,
            "attempts": attempt,
            "waited_seconds": waited_seconds,
        }

    def _attempt(
        self, request: Mapping[str, Any], attempt: int
    ) -> tuple[int, str, float]:
        start_time = time.monotonic()
        try:
            status, body = self.transport(request, attempt, self.policy.timeout_seconds)
        except Exception as error:
            status, body = TRANSPORT_ERROR_STATUS, _format_error(error)
        return status, body, time.monotonic() - start_time


def _write_request_chunks(
    spark: SparkSession, scratch: HadoopFolder, schema: StructType, chunks: int
) -> dict[int, str]:
    """Hash-partition the requests into chunks and return each non-empty chunk's path by number."""
    if chunks <= 1:
        return dict.fromkeys(range(chunks), f"{scratch.path}/all")
    requests_df = spark.read.schema(schema).parquet(f"{scratch.path}/all")
    chunked_df = requests_df.selectExpr("*", f"pmod(_lot, {chunks}) AS request_chunk")
    chunks_dir = f"{scratch.path}/dealt"
    chunked_df.repartition("request_chunk").write.parquet(
        chunks_dir, partitionBy="request_chunk"
    )
    return {
        int(name.partition("=")[2]): f"{chunks_dir}/{name}"
        for name in scratch.children("dealt")
    }


def _get_completed_chunks(progress: HadoopFolder) -> dict[int, str]:
    """Return the response directory of each completed chunk, keyed by chunk number."""
    markers = progress.children("landed") if progress.exists("landed") else []
    published = (marker for marker in markers if "." not in marker)
    return {
        int(marker.partition("-")[0]): f"{progress.path}/answers/{marker}"
        for marker in published
    }


def _format_error(error: Exception) -> str:
    error_type = type(error).__name__
    return f"{'timeout' if 'Timeout' in error_type else error_type}: {error}"
