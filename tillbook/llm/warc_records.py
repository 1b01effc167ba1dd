"""Serialize and parse WARC 1.1 response and revisit records."""

from __future__ import annotations

import base64
import hashlib
import string
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

_HEADER_TERMINATOR = b"\r\n\r\n"


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no ``payload``; its ``refers_to`` is the id of the original response."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str
    payload_digest: str
    refers_to: str | None
    payload: bytes | None


def compute_payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, following the WARC convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(
    record_id: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: str | None,
    date: str,
) -> bytes:
    """Serialize a response record, or a revisit record with only the HTTP header if ``refers_to`` is set.

    Whitespace, control characters and non-ASCII characters in the URL are percent-encoded.
    """
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _HEADER_TERMINATOR + (b"" if refers_to else payload)
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or UNKNOWN_URL, safe=string.punctuation),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{compute_payload_digest(payload)}",
        "WARC-Profile": refers_to and REVISIT_PROFILE,
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return b"".join((header.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR))


def parse_records(content: bytes) -> Iterator[Record]:
    """Parse all records in ``content``. Raise an error on a truncated record or a payload digest mismatch."""
    start = 0
    while start < len(content):
        block_start = content.index(_HEADER_TERMINATOR, start) + len(_HEADER_TERMINATOR)
        version, *lines = content[start:block_start].decode().rstrip().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        block_end = block_start + int(fields["Content-Length"])
        start = block_end + len(_HEADER_TERMINATOR)
        if (
            not version.startswith("WARC/")
            or content[block_end:start] != _HEADER_TERMINATOR
        ):
            raise ValueError(f"Record {fields.get('WARC-Record-ID')} is malformed")

        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = None
        if fields["WARC-Type"] == "response":
            payload = content[
                content.index(_HEADER_TERMINATOR, block_start)
                + len(_HEADER_TERMINATOR) : block_end
            ]
            if compute_payload_digest(payload) != digest:
                raise ValueError(
                    f"The payload of record {fields['WARC-Record-ID']} does not match its digest"
                )
        yield Record(
            record_id=fields["WARC-Record-ID"].strip("<>"),
            record_type=fields["WARC-Type"],
            page_id=int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None,
            url=fields["WARC-Target-URI"],
            payload_digest=digest,
            refers_to=fields.get("WARC-Refers-To", "").strip("<>") or None,
            payload=payload,
        )
