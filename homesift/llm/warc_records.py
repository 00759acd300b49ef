"""Serialize and parse WARC 1.1 (ISO 28500) records, uncompressed or one gzip member per record."""

import base64
import hashlib
import io
import re
import uuid
import zlib
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_RECORD_TERMINATOR = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.\d\r\n")
_HTTP_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d{1,18})", re.IGNORECASE)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PRINTABLE_ASCII = "".join(map(chr, range(33, 127)))
_DECOMPRESS_CHUNK_BYTES = 1 << 13


class WarcRecord(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its content block if requested."""

    fields: dict[str, str]
    block: bytes | None


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit record if ``original`` (``page_id``, ``url``) is set."""
    digest = base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()
    http_headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_headers += f"Content-Length: {len(payload)}\r\n\r\n"
    block = http_headers.encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_headers = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{warc_headers}\r\n".encode() + block + _RECORD_TERMINATOR


def compress_record(record: bytes) -> bytes:
    """Compress a record as a standalone gzip member, so that readers can seek directly to it."""
    return zlib.compress(record, 1, wbits=31)


def read_record(
    file: BinaryIO, is_compressed: bool, with_block: bool
) -> WarcRecord | None:
    """Consume the record at the current position. Return ``None`` if it is invalid or truncated."""
    if is_compressed:
        file = io.BytesIO(_decompress_member(file))
    fields = _read_header_fields(file)
    length = (fields or {}).get("content-length", "")
    if not (length.isascii() and length.isdigit() and len(length) <= 18):
        return None
    block_start = file.tell()
    try:
        file.seek(block_start + int(length))
    except OSError:
        # Some filesystems raise an error when seeking past the end of a file.
        if block_start + int(length) <= file.seek(0, io.SEEK_END):
            raise
    if file.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR or (
        is_compressed and file.read(1)
    ):
        return None
    if not with_block:
        return WarcRecord(fields, None)
    file.seek(block_start)
    return WarcRecord(
        fields, file.read(int(length) + len(_RECORD_TERMINATOR))[: int(length)]
    )


def parse_page_record(record: WarcRecord) -> dict:
    """Extract a record's page fields, recomputing the size and digest if it has a payload."""
    fields = record.fields
    http_headers = b""
    payload = record.block
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = payload.partition(_RECORD_TERMINATOR)
    if fields.get("warc-type") == "revisit":
        length_match = _HTTP_LENGTH.search(http_headers)
        payload = None
        n_bytes = length_match and int(length_match[1])
        digest = _parse_sha1_digest(fields.get("warc-payload-digest", ""))
    else:
        n_bytes = len(payload)
        digest = hashlib.sha1(payload, usedforsecurity=False).hexdigest()
    return {
        "record_type": fields.get("warc-type"),
        "page_id": _parse_int(fields.get("page-id", "")),
        "url": fields.get("warc-target-uri"),
        "refers_to": _parse_int(fields.get("refers-to-page-id", "")),
        "payload": payload,
        "payload_bytes": n_bytes,
        "payload_digest": digest,
    }


def _read_header_fields(file: BinaryIO) -> dict[str, str] | None:
    if not _VERSION_LINE.fullmatch(file.readline(16)):
        return None
    fields: dict[str, str] = {}
    while (line := file.readline()).endswith(b"\r\n"):
        name, colon, value = line.partition(b":")
        if line == b"\r\n":
            return fields
        if fields and line.startswith((b" ", b"\t")):
            fields[next(reversed(fields))] += " " + line.strip().decode(
                errors="replace"
            )
        elif colon:
            fields[name.decode(errors="replace").lower()] = value.strip().decode(
                errors="replace"
            )
        else:
            return None
    return None


def _decompress_member(file: BinaryIO) -> bytes:
    """Decompress the gzip member at the current position. Return empty bytes if it is corrupt."""
    decompressor = zlib.decompressobj(wbits=31)
    chunks = []
    try:
        while not decompressor.eof and (data := file.read(_DECOMPRESS_CHUNK_BYTES)):
            chunks.append(decompressor.decompress(data))
    except zlib.error:
        return b""
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return b"".join(chunks) if decompressor.eof else b""


def _make_record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=_PRINTABLE_ASCII) if url else "about:blank"


def _parse_int(text: str) -> int | None:
    is_int64 = re.fullmatch(r"-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_int64 else None


def _parse_sha1_digest(value: str) -> str | None:
    if re.fullmatch(r"sha1:[A-Z2-7]{32}", value):
        return base64.b32decode(value[5:]).hex()
    return value[5:].lower() if re.fullmatch(r"sha1:[0-9a-fA-F]{40}", value) else None
