"""Write web pages to WARC archives with payload deduplication, and read them back.

Archives are written through Spark's file sink, so any filesystem Spark supports works and task
retries leave no duplicates. Each archive is read sequentially by one task (see `warc_records`).
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import Any, BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, length, lit, sha2, struct

from siltworks.llm.tasks import (
    Batches,
    to_pyarrow_schema,
    release_memory,
    slice_by_bytes,
)
from siltworks.llm.warc_records import encode_headers, encode_record, iter_records
from siltworks.operators.joins import lookup_join

SUFFIX = ".warc.gz"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Spark loads archives up to this size into memory. Larger ones are streamed from their path.
WHOLE_ARCHIVE_BYTES = 64 << 20
# Approximate size of the record batches that the reader yields.
BATCH_BYTES = 4 << 20
# Object stores implement rename as a copy, so renames run concurrently.
MAX_CONCURRENT_RENAMES = 32

_RECORD_SCHEMA = """file string, offset bigint, length bigint, headers map<string, string>,
    payload_bytes bigint, payload_digest string, payload binary, fault string"""
_HEADER_BYTES = 1 << 10
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 16 << 20,
    captured_at: datetime | None = None,
) -> None:
    """Write each row's `page_id`, `url` and `html` as a record to archives in the new `folder`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is
    written as a `response`, and the rest as `revisit` records that refer to it. Smaller payloads
    and rows with a null id are always responses. A new archive is started once the current one
    reaches `archive_bytes`; pages are never split or truncated. Records are timestamped with
    `captured_at` (UTC), which defaults to now.

    A null `html` becomes an empty payload, and a null or empty `url` becomes `about:blank`. Spaces
    and control characters in URLs are percent-encoded. Duplicate rows produce identical records,
    other columns are ignored, and empty input produces no records.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select(
        col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    canonical_pages = (
        pages.where(
            col("page_id").isNotNull() & (length("payload") >= min_revisit_bytes)
        )
        .groupBy("digest")
        .agg(
            F.min(struct("page_id", "url")).alias("first"),
            F.max("page_id").alias("last_id"),
        )
        .where("first.page_id < last_id")
        .selectExpr("digest", "first.page_id AS first_id", "first.url AS first_url")
    )
    deduplicated = lookup_join(
        pages, canonical_pages, ["digest"], "left", ["page_id", "url"]
    ).selectExpr(
        "* EXCEPT (payload)",
        "length(payload) AS size",
        "IF(page_id > first_id, NULL, payload) AS payload",
    )
    warc_date = f"{captured_at or datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def build_archives(batches: Batches) -> Batches:
        records, size = [], 0
        for batch in batches:
            for row_slice in slice_by_bytes(batch["payload"]):
                for page in batch[row_slice].to_pylist():
                    records.append(_build_page_record(page, warc_date))
                    size += len(records[-1])
                    if size >= archive_bytes:
                        yield _build_archive(records, warc_date)
                        records, size = [], 0
        if records:
            yield _build_archive(records, warc_date)
        release_memory()

    # The text sink writes each row verbatim; its line separator supplies the archive's last byte.
    archives = deduplicated.mapInArrow(build_archives, "value binary").selectExpr(
        "string(value)"
    )
    archives.write.option("maxRecordsPerFile", 1).text(
        folder, compression="none", lineSep="\0"
    )
    _add_archive_suffixes(pages.sparkSession, folder)


def _build_page_record(page: Mapping[str, Any], warc_date: str) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"], warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["payload"] is None:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["first_id"], page["digest"], warc_date),
            "WARC-Refers-To-Target-URI": _encode_target_uri(page["first_url"]),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": page["first_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["size"],
    }
    return encode_record(
        fields,
        encode_headers("HTTP/1.1 200 OK", http_headers) + (page["payload"] or b""),
    )


def _record_id(page_id: int | None, digest: str, warc_date: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id} {digest} {warc_date}').urn}>"


def _encode_target_uri(url: str | None) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def _build_archive(records: list[bytes], warc_date: str) -> pa.RecordBatch:
    """Build an archive without its last byte, which the text sink appends.

    That byte is the high byte of the gzip size field, so it is 0 for the short closing record.
    """

    def build_info_record(record_type: str, body: str) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<{uuid4().urn}>",
            "WARC-Date": warc_date,
        }
        return encode_record(
            fields | {"Content-Type": "application/warc-fields"}, body.encode()
        )

    header = build_info_record(
        "warcinfo", "software: siltworks\r\nformat: WARC File Format 1.1\r\n"
    )
    footer = build_info_record("metadata", f"pages: {len(records)}\r\n")
    return pa.record_batch({"value": [b"".join((header, *records, footer[:-1]))]})


def _add_archive_suffixes(spark: SparkSession, folder: str) -> None:
    """Rename the `.txt` output files to `.warc.gz` so that other tools recognize them."""
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    fs = path_class(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def rename(name: str) -> None:
        target_path = path_class(folder, name.removesuffix(".txt") + SUFFIX)
        if not fs.rename(path_class(folder, name), target_path):
            raise OSError(f"cannot rename {name} in {folder}")

    names = (entry.getPath().getName() for entry in fs.listStatus(path_class(folder)))
    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, (name for name in names if name.endswith(".txt"))))


def read_archives(
    spark: SparkSession, path: str, payloads: bool = True, strict: bool = True
) -> DataFrame:
    """Read the archives at `path` into one row per record, verifying lengths and digests.

    Each row has the record's `file`, `offset`, compressed `length`, `record_type`, `url` and
    `headers`. Archives from `write_archives` also populate `page_id` and `refers_to`.
    `payload_bytes` and `payload_digest` (hex SHA-256) describe the full payload; for revisits they
    come from the headers, if present. `payload` is null for revisits, and for all records when
    `payloads` is false.

    Corrupt data raises an error. If `strict` is false, each corrupt byte range instead becomes a
    row with a `fault`, and the valid records around it are still read. Empty files and folders
    produce no rows. Archives larger than `WHOLE_ARCHIVE_BYTES` must be on a filesystem that PyArrow
    can open: a shared disk, HDFS, S3 or GCS.
    """
    schema = to_pyarrow_schema(_RECORD_SCHEMA)

    def parse_archives(batches: Batches) -> Batches:
        records, size = [], 0
        for file_path, archive in _open_archives(batches):
            for record in iter_records(archive, payloads):
                if strict and "fault" in record:
                    raise ValueError(
                        f"{file_path} at byte {record['offset']}: {record['fault']}"
                    )
                records.append(record | {"file": file_path})
                size += _HEADER_BYTES + len(record.get("payload") or b"")
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, size = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)
        release_memory()

    files = spark.read.format("binaryFile").load(path)
    is_small = col("length") <= WHOLE_ARCHIVE_BYTES
    small_files = files.where(is_small).select("path", "content")
    large_files = files.where(~is_small)
    files = small_files.unionByName(
        large_files.select("path"), allowMissingColumns=True
    )
    return files.mapInArrow(parse_archives, _RECORD_SCHEMA).selectExpr(
        "try_cast(headers['page-id'] AS bigint) AS page_id",
        "headers['warc-type'] AS record_type",
        "headers['warc-target-uri'] AS url",
        "try_cast(headers['refers-to-page-id'] AS bigint) AS refers_to",
        "*",
    )


def _open_archives(batches: Batches) -> Iterator[tuple[str, BinaryIO]]:
    for batch in batches:
        for file_path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            if content.is_valid:
                stream = pa.BufferReader(content.as_buffer())
            else:
                fs, fs_path = FileSystem.from_uri(
                    re.sub("^s3a:", "s3:", quote(file_path, ":/@"))
                )
                stream = fs.open_input_file(fs_path)
            with io.BufferedReader(stream, BATCH_BYTES) as archive:
                yield file_path, archive


def filter_page_records(records: DataFrame) -> DataFrame:
    """Keep only `response` and `revisit` records, dropping archive metadata."""
    return records.where(col("record_type").isin("response", "revisit"))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the `page_id`, `url` and `html` stored by `write_archives`, resolving revisits."""
    responses = read_archives(spark, path).where("record_type = 'response'")
    responses = responses.selectExpr(
        "page_id", "url", "string(payload) AS html", "payload_digest"
    )
    revisits = read_archives(spark, path, payloads=False).where(
        "record_type = 'revisit'"
    )
    revisits = revisits.select("page_id", "url", "payload_digest")
    join_keys = ["payload_digest"]
    referenced = lookup_join(
        responses,
        revisits.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
        ["url"],
    )
    html_by_digest = referenced.groupBy(*join_keys).agg(first("html").alias("html"))
    resolved = lookup_join(
        revisits, html_by_digest, join_keys, "left", ["page_id", "url"]
    )
    return responses.unionByName(resolved).drop(*join_keys)
