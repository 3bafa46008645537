"""Encode and decode WARC 1.1 response and revisit records, one gzip member per record."""

from __future__ import annotations

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 2**14
_BLANK_LINE = b"\r\n\r\n"


def encode_record(page: Mapping, compression_level: int) -> bytes:
    """Encode a page as a compressed record: a revisit if ``original`` is set, else a response.

    A revisit omits the payload but keeps the HTTP headers, which preserve the payload length. Page
    IDs are stored in two extension fields.
    """
    original = page["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"]),
        "WARC-Date": _format_date(page),
        "WARC-Target-URI": _format_uri(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["digest"]),
            "WARC-Refers-To-Date": _format_date(original),
            "WARC-Refers-To-Target-URI": _format_uri(original),
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _encode_headers("WARC/1.1", fields) + block + _BLANK_LINE,
        compression_level,
        _GZIP_WBITS,
    )


def decode_record(record: bytes) -> dict | None:
    """Decode a response or revisit record into a capture. Return None for other record types.

    For a response, the length and digest are computed from the payload, and the digest must match
    the declared SHA-256, if any. For a revisit, both are read from the headers.
    """
    version, fields, body = _parse_headers(record)
    if (
        not version.startswith("WARC/")
        or len(body) != int(fields["content-length"]) + 4
    ):
        raise ValueError("a gzip member doesn't hold exactly one WARC record")
    if fields["warc-type"] not in ("response", "revisit"):
        return None
    _, http_headers, payload = _parse_headers(body[:-4])
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    digest = (
        declared_digest.lower()
        if algorithm == "sha256" and len(declared_digest) == 64
        else None
    )
    if fields["warc-type"] == "revisit":
        payload = None
        size = _parse_optional_int(http_headers.get("content-length"))
    elif digest in (None, computed_digest := hashlib.sha256(payload).hexdigest()):
        digest, size = computed_digest, len(payload)
    else:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} doesn't match its digest"
        )
    return {
        "page_id": _parse_optional_int(fields.get("warc-page-id")),
        "url": fields["warc-target-uri"].strip("<>"),
        "captured_at": datetime.fromisoformat(fields["warc-date"]).replace(tzinfo=None),
        "record_type": fields["warc-type"],
        "refers_to": _parse_optional_int(fields.get("warc-refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield each gzip member's offset, compressed length and content, buffering one at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = [decompressor.decompress(buffer)]
        length = len(buffer)
        while not decompressor.eof:
            if not (buffer := stream.read(_READ_BYTES)):
                raise ValueError(f"the archive ends inside the record at byte {offset}")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer)
        buffer = decompressor.unused_data
        yield offset, length - len(buffer), b"".join(chunks)
        offset += length - len(buffer)


def _encode_headers(first_line: str, fields: Mapping) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[str, dict[str, str], bytes]:
    header_block, _, body = message.partition(_BLANK_LINE)
    first_line, *lines = header_block.decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first_line, {name.lower(): value.strip() for name, _, value in pairs}, body


def _parse_optional_int(text: str | None) -> int | None:
    return int(text) if text else None


def _format_uri(page: Mapping) -> str:
    return quote(page["url"] or "about:blank", string.punctuation.replace("<=>", "="))


def _format_date(page: Mapping) -> str:
    return f"{page['captured_at'].isoformat()}Z"


def _record_id(page: Mapping, digest: str) -> str:
    name = f"{_format_uri(page)} {_format_date(page)} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
