"""Test WARC round trips, compatibility with Python's gzip module, and corruption handling.

All pages and archives in these tests are synthetic.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import tracemalloc
from base64 import b32encode
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from siltworks.llm import warc, warc_records
from siltworks.llm.warc_records import encode_record, iter_records
from siltworks.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMAS, generate_text
from tests.support import create_df, settings, values

HTTP = {"WARC-Type": "response", "Content-Type": "application/http"}
WARC_LIKE_TEXT = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 4


def create_pages_df(spark, rows):
    return create_df(spark, SCHEMAS["pages"], rows).repartition(3)


def resource(block: bytes) -> bytes:
    return encode_record({"WARC-Type": "resource"}, block)


def outcomes(archive: bytes) -> list[bytes | str]:
    records = list(iter_records(io.BytesIO(archive)))
    assert sum(record["length"] for record in records) == len(archive)
    return [record.get("fault") or record["payload"] for record in records]


@pytest.mark.parametrize("route", ["small", "large"])
def test_pages_round_trip_through_archives(spark, tmp_path, monkeypatch, route):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        WARC_LIKE_TEXT,
        generate_text(1, 60_000),
        *[generate_text(2, 40)] * 500,
    ]
    rows = [(n - 5, f"https://site.example/é{n}", text) for n, text in enumerate(texts)]
    output_dir = str(tmp_path / "some archives")
    if route == "large":
        monkeypatch.setattr(warc, "WHOLE_ARCHIVE_BYTES", 0)
    with settings(spark, {BROADCAST_LIMIT_SETTING: "0"} if route == "large" else {}):
        warc.write_archives(
            create_pages_df(spark, rows), output_dir, archive_bytes=20_000
        )
        restored = values(warc.read_pages(spark, output_dir))
    assert restored == [(page_id, url, html or "") for page_id, url, html in rows]
    assert len(list(Path(output_dir).glob(f"*{warc.SUFFIX}"))) > 6


def test_only_large_duplicate_payloads_with_higher_ids_become_revisits(spark, tmp_path):
    short_html, long_html = "é" * 49 + "x", "é" * 50
    rows = [
        (1, None, short_html),
        (2, "", short_html),
        (7, "a b\r\nX: 1", long_html),
        (None, "u", long_html),
    ]
    rows += [
        (3, "u", long_html),
        (3, "u", long_html),
        (8, "v", long_html),
        (8, "v", long_html),
        (9, "w", None),
    ]
    pages_df = create_pages_df(spark, rows).selectExpr(
        "*", "1 AS digest", "2 AS payload", "3 AS first_id"
    )
    warc.write_archives(pages_df, str(tmp_path / "a"))
    records_df = warc.filter_page_records(
        warc.read_archives(spark, str(tmp_path / "a"))
    )
    assert values(
        records_df, "page_id", "url", "record_type", "refers_to", "payload_bytes"
    ) == [
        (None, "u", "response", None, 100),
        (1, "about:blank", "response", None, 99),
        (2, "about:blank", "response", None, 99),
        *[(3, "u", "response", None, 100)] * 2,
        (7, "a%20b%0D%0AX:%201", "revisit", 3, 100),
        *[(8, "v", "revisit", 3, 100)] * 2,
        (9, "w", "response", None, 0),
    ]
    revisit_refs = values(
        records_df.where("page_id = 7"), "headers['warc-refers-to']", "payload_digest"
    )
    assert revisit_refs * 2 == values(
        records_df.where("page_id = 3"),
        "headers['warc-record-id']",
        "sha2(payload, 256)",
    )


def test_each_record_is_a_standard_gzip_member(spark, tmp_path):
    rows = [(1, "u", "small"), (2, "v", "x" * (17 << 20))]
    output_dir = tmp_path / "a"
    captured_at = datetime(2026, 3, 1, 12)
    warc.write_archives(
        create_pages_df(spark, rows).coalesce(1),
        str(output_dir),
        captured_at=captured_at,
    )
    [archive_path] = output_dir.glob(f"*{warc.SUFFIX}")
    records_df = warc.read_archives(spark, str(output_dir), payloads=False)
    content = archive_path.read_bytes()
    byte_ranges = values(records_df, "offset", "length")
    members = [
        gzip.decompress(content[offset:][:length]) for offset, length in byte_ranges
    ]
    assert len(members) == 4 and b"".join(members) == gzip.decompress(content)
    for member in members:
        header, _, rest = member.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2026-03-01T12:00:00Z" in header
        )
        assert header.endswith(b"Content-Length: %d" % (len(rest) - 4))


def test_empty_table_produces_no_records(spark, tmp_path):
    warc.write_archives(create_pages_df(spark, []), str(tmp_path / "a"))
    assert warc.read_pages(spark, str(tmp_path / "a")).collect() == []


def test_reads_records_from_third_party_writers():
    payload = b"<p>hello</p>"
    block = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + payload
    header = (
        b"WARC/1.0\r\nwarc-type: response\r\nX-Note: folded\r\n\tline\r\n"
        b"WARC-Payload-Digest: sha1:%s\r\nContent-Type: application/http\r\ncontent-length:%d"
    ) % (b32encode(hashlib.sha1(payload).digest()), len(block))
    [record] = iter_records(
        io.BytesIO(gzip.compress(b"\r\n\r\n".join((header, block, b""))))
    )
    assert (record["payload"], record["headers"]["x-note"]) == (payload, "folded line")
    assert record["payload_digest"] == hashlib.sha256(payload).hexdigest()


@pytest.mark.parametrize("step", [1, 2, 3, 8192])
@pytest.mark.parametrize("line_end", [b"\n", b"\r\n"])
def test_payload_starts_after_first_blank_line_with_lf_or_crlf(
    monkeypatch, step, line_end
):
    monkeypatch.setattr(warc_records, "INFLATE_BYTES", step)
    payload = b"\n\none\r\n\r\ntwo"
    headers = HTTP | {
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}"
    }
    block = line_end.join((b"HTTP/1.0 200 OK", b"Server: x", b"", payload))
    assert outcomes(
        encode_record(headers, block) + encode_record(HTTP, b"HTTP/1.0 2\n")
    ) == [payload, b""]


def test_unterminated_header_is_scanned_only_once(monkeypatch):
    # Rescanning from the start after each of these 130,000 chunks would take many minutes.
    monkeypatch.setattr(warc_records, "INFLATE_BYTES", 256)
    unterminated = gzip.compress(b"WARC/1.1\r\n" + b"x" * (32 << 20))
    assert outcomes(unterminated + resource(b"next")) == ["a head has no end", b"next"]


def test_segmented_record_skips_payload_digest_validation():
    digest_header = {
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(b'one two').hexdigest()}"
    }
    assert outcomes(
        encode_record(digest_header | {"WARC-Segment-Number": 1}, b"one")
    ) == [b"one"]


def test_revisit_reports_hex_digest_only_for_sha256():
    digest = hashlib.sha256(b"page").digest()
    cases = {
        f"sha-256:{b32encode(digest).decode()}": digest.hex(),
        f"SHA256:{digest.hex().upper()}": digest.hex(),
        f"blake2s:{hashlib.blake2s(b'page').hexdigest()}": None,
    }
    for declared, expected in cases.items():
        revisit = encode_record(
            {"WARC-Type": "revisit", "WARC-Payload-Digest": declared}, b""
        )
        assert next(iter_records(io.BytesIO(revisit)))["payload_digest"] == expected


@pytest.mark.parametrize("step", [1, 7, 8192])
@pytest.mark.parametrize(
    ("old", "new", "fault"),
    [
        (b"second", b"sekond", "the block does not match its digest"),
        (
            b"WARC-Type",
            b"WARC-Payload-Digest: md5:0\r\nX",
            "the payload does not match its digest",
        ),
        (b"Length: 6", b"Length: 5", "the record is longer than its Content-Length"),
        (b"Length: 6", b"Length: 60", "the record is shorter than its Content-Length"),
        (b"Length: 6", b"Length: -6", "the record has no Content-Length"),
        (b"WARC/1.1", b"HTTP/1.1", "not a WARC record"),
        (
            b"second\r\n\r\n",
            b"second\r\n\r\nmore",
            "the gzip member goes on after its record",
        ),
    ],
)
def test_corrupt_record_does_not_affect_adjacent_records(
    monkeypatch, step, old, new, fault
):
    monkeypatch.setattr(warc_records, "READ_BYTES", step)
    monkeypatch.setattr(warc_records, "INFLATE_BYTES", step)
    corrupted = gzip.compress(gzip.decompress(resource(b"second")).replace(old, new))
    assert outcomes(resource(b"first") + corrupted + resource(b"")) == [
        b"first",
        fault,
        b"",
    ]


def test_detects_truncation_and_byte_corruption():
    first = resource(b"first")
    second = resource(generate_text(3, 30).encode())
    for offset in range(1, len(second)):
        assert outcomes(first + second[:offset]) == [
            b"first",
            "the archive ends inside a record",
        ]
    for offset in range(10, len(second)):
        corrupted = (
            second[:offset] + bytes([second[offset] ^ 0xFF]) + second[offset + 1 :]
        )
        fault, next_payload = outcomes(corrupted + first)
        assert isinstance(fault, str) and next_payload == b"first"


def test_large_record_is_verified_with_bounded_memory():
    archive = io.BytesIO(resource(bytes(100 << 20)))
    tracemalloc.start()
    [record] = iter_records(archive, payloads=False)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert record["payload_bytes"] == 100 << 20 and peak < 8 << 20


def test_corrupt_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / f"torn{warc.SUFFIX}").write_bytes(b"junk" + resource(b"kept"))
    with pytest.raises(PythonException, match=r"torn\.warc\.gz at byte 0"):
        warc.read_archives(spark, str(tmp_path)).collect()
    records_df = warc.read_archives(spark, str(tmp_path), strict=False)
    assert values(records_df, "offset", "fault IS NULL", "string(payload)") == [
        (0, False, None),
        (4, True, "kept"),
    ]
