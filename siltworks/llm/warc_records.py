"""Encode and parse WARC 1.1 (ISO 28500) records, with one gzip member per record."""

from __future__ import annotations

import hashlib
import re
import sys
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO

# Maximum compressed input and decompressed output per zlib call.
READ_BYTES = 1 << 13
INFLATE_BYTES = 1 << 20

_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
# Archives store HTTP headers verbatim, and some servers end lines with LF instead of CRLF.
_HEADER_END_PATTERN = re.compile(rb"\n\r?\n")
_LINE_FOLD_PATTERN = re.compile(r"\n[ \t]+")
_NUMBER_PATTERN = re.compile(r"[0-9]{1,18}")


def encode_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Encode WARC or HTTP headers and the closing blank line, omitting fields that are None."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join((start_line, *lines)).encode() + _BLANK_LINE


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode one gzip-compressed record, adding the block's length and digest to its headers."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    block_fields = {"WARC-Block-Digest": digest, "Content-Length": len(block)}
    record = b"".join(
        (encode_headers("WARC/1.1", {**fields, **block_fields}), block, _BLANK_LINE)
    )
    return zlib.compress(record, wbits=_GZIP_WBITS)


def iter_records(archive: BinaryIO, payloads: bool = True) -> Iterator[dict[str, Any]]:
    """Yield each record of an archive with its `offset` and compressed `length`.

    A corrupt byte range yields one entry with a `fault`, and reading resumes at the next valid
    record. If `payloads` is false, memory use is independent of record size.
    """
    offset, corrupt_range = 0, None
    while archive.seek(offset) == offset and archive.read(1):
        reader = _GzipMemberReader(archive, offset)
        try:
            record, end = _parse_record(reader, payloads), reader.end()
        except (ValueError, zlib.error) as error:
            corrupt_range = corrupt_range or {"offset": offset, "fault": str(error)}
            offset = _find_next_member(archive, offset + 1)
            continue
        if corrupt_range:
            yield corrupt_range | {"length": offset - corrupt_range["offset"]}
        yield record | {"offset": offset, "length": end - offset}
        offset, corrupt_range = end, None
    if corrupt_range:
        yield corrupt_range | {"length": offset - corrupt_range["offset"]}


class _GzipMemberReader:
    """Streaming reader that decompresses a single gzip member on demand."""

    def __init__(self, archive: BinaryIO, offset: int):
        archive.seek(offset)
        self._archive = archive
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._ready = b""

    def _inflate(self) -> bool:
        """Decompress more bytes into the buffer. Return False at the end of the member."""
        if self._inflater.eof:
            return False
        compressed = self._inflater.unconsumed_tail or self._archive.read(READ_BYTES)
        decompressed = self._inflater.decompress(compressed, INFLATE_BYTES)
        if not (compressed or decompressed):
            raise ValueError("the archive ends inside a record")
        self._ready += decompressed
        return True

    def head(self, within: int = sys.maxsize) -> bytes:
        """Read through the next blank line, or read `within` bytes if they contain none."""
        chunks = []
        while not (match := _HEADER_END_PATTERN.search(self._ready, 0, within)):
            if len(self._ready) >= within:
                break
            # Rescan only the last two bytes, since the terminator may span a chunk boundary.
            consumed = max(len(self._ready) - 2, 0)
            chunks.extend(self.parts(consumed))
            within -= consumed
            if not self._inflate():
                raise ValueError("a head has no end")
        return b"".join((*chunks, *self.parts(match.end() if match else within)))

    def parts(self, size: int) -> Iterator[bytes]:
        """Yield exactly the next `size` bytes, in chunks."""
        while size:
            if not self._ready and not self._inflate():
                raise ValueError("the record is shorter than its Content-Length")
            chunk, self._ready = self._ready[:size], self._ready[size:]
            size -= len(chunk)
            yield chunk

    def end(self) -> int:
        """Return the offset of the next member, after zlib has verified this one's checksum."""
        while not self._ready and self._inflate():
            pass
        if self._ready:
            raise ValueError("the gzip member goes on after its record")
        return self._archive.tell() - len(self._inflater.unused_data)


def _parse_record(reader: _GzipMemberReader, payloads: bool) -> dict[str, Any]:
    if b"".join(reader.parts(5)) != b"WARC/":
        raise ValueError("not a WARC record")
    fields = _parse_headers(reader.head())
    if (size := _content_length(fields)) is None:
        raise ValueError("the record has no Content-Length")
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers = reader.head(within=size) if is_http else b""

    block_algorithm, block_digest = _parse_digest(fields, "warc-block-digest")
    payload_algorithm, payload_digest = _parse_digest(fields, "warc-payload-digest")
    block_hasher = hashlib.new(block_algorithm, http_headers)
    payload_hashers = {
        algorithm: hashlib.new(algorithm) for algorithm in {"sha256", payload_algorithm}
    }
    chunks = []
    for chunk in reader.parts(size - len(http_headers)):
        for hasher in (block_hasher, *payload_hashers.values()):
            hasher.update(chunk)
        if payloads:
            chunks.append(chunk)
    if b"".join(reader.parts(len(_BLANK_LINE))) != _BLANK_LINE:
        raise ValueError("the record is longer than its Content-Length")

    _verify_digest("block", block_digest, block_hasher.digest())
    if fields.get("warc-type") == "revisit":
        return {
            "headers": fields,
            "payload_bytes": _content_length(_parse_headers(http_headers)),
            "payload_digest": _to_sha256_hex(payload_algorithm, payload_digest),
        }
    # Skip verification for segments: they declare the full payload's digest but hold only a part.
    if "warc-segment-number" not in fields:
        _verify_digest(
            "payload", payload_digest, payload_hashers[payload_algorithm].digest()
        )
    return {
        "headers": fields,
        "payload_bytes": size - len(http_headers),
        "payload_digest": payload_hashers["sha256"].hexdigest(),
        "payload": b"".join(chunks) if payloads else None,
    }


def _parse_headers(head: bytes) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name. Repeated fields keep their last value."""
    _, *lines = _LINE_FOLD_PATTERN.sub(
        " ", head.decode(errors="replace").replace("\r\n", "\n")
    ).split("\n")
    pairs = (line.partition(":") for line in lines if line)
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _content_length(fields: Mapping[str, str]) -> int | None:
    value = fields.get("content-length", "")
    return int(value) if _NUMBER_PATTERN.fullmatch(value) else None


def _parse_digest(fields: Mapping[str, str], name: str) -> tuple[str, str]:
    """Return a digest header's algorithm and value. The value is empty if the header is missing."""
    algorithm, _, value = fields.get(name, "sha256:").lower().partition(":")
    return algorithm.replace("-", ""), value.rstrip("=")


def _to_sha256_hex(algorithm: str, declared: str) -> str | None:
    """Return a declared digest as hex, or None if it is not a SHA-256 digest."""
    if algorithm != "sha256" or len(declared) not in (52, 64):
        return None
    return (
        declared
        if len(declared) == 64
        else b32decode(f"{declared}====", casefold=True).hex()
    )


def _verify_digest(section: str, declared: str, digest: bytes) -> None:
    """Check `digest` against the declared one, if any. Real-world archives use hex or base32."""
    if declared in ("", digest.hex()):
        return
    if declared != b32encode(digest).decode().lower().rstrip("="):
        raise ValueError(f"the {section} does not match its digest")


def _find_next_member(archive: BinaryIO, offset: int) -> int:
    """Return the position of the first gzip magic number at or after `offset`, or of EOF."""
    while True:
        archive.seek(offset)
        chunk = archive.read(READ_BYTES + len(_GZIP_MAGIC) - 1)
        if (position := chunk.find(_GZIP_MAGIC)) >= 0:
            return offset + position
        if len(chunk) <= READ_BYTES:
            return offset + len(chunk)
        offset += READ_BYTES
