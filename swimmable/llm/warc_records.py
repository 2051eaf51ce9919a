"""Serialize and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

from __future__ import annotations

import string
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Custom header fields. Other readers ignore them, and third-party records do not have them.
_PAGE_ID = "Page-ID"
_REFERS_TO_PAGE_ID = "Refers-To-Page-ID"
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


class PageMetadata(NamedTuple):
    """The id and URL of the page captured in a record."""

    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        """The header-safe URL, with everything but printable ASCII percent-encoded."""
        return quote(self.url or "about:blank", safe=string.punctuation)

    def record_id(self, digest: str) -> str:
        """Return a deterministic response record id, so tasks writing revisits can derive it."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.target} {self.page_id} {digest}').urn}>"


class WarcRecord(NamedTuple):
    """A parsed WARC record. Revisit records have an empty payload."""

    page_id: int | None
    url: str
    record_type: str
    refers_to: int | None
    payload: bytes


def pack_warcinfo(file_name: str, date: str) -> bytes:
    """Serialize the ``warcinfo`` record that starts a WARC file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _pack(headers, b"software: swimmable\r\nformat: WARC File Format 1.1\r\n")


def pack_capture(
    page: PageMetadata,
    payload: bytes,
    digest: str,
    date: str,
    original: PageMetadata | None,
) -> bytes:
    """Serialize a response record, or a revisit without the payload if ``original`` is given."""
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": (
            f"<{uuid.uuid4().urn}>" if original else page.record_id(digest)
        ),
        _PAGE_ID: page.page_id,
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            _REFERS_TO_PAGE_ID: original.page_id,
        }
    http_header = _HTTP_HEADER % len(payload) + _BLANK_LINE
    return _pack(headers, http_header if original else http_header + payload)


def unpack_capture(member: bytes) -> WarcRecord:
    """Parse a response or revisit. Corruption fails the gzip checksum and raises ``zlib.error``."""
    head, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return WarcRecord(
        _parse_optional_int(headers.get(_PAGE_ID)),
        headers["WARC-Target-URI"],
        headers["WARC-Type"],
        _parse_optional_int(headers.get(_REFERS_TO_PAGE_ID)),
        body[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2],
    )


def _pack(headers: dict[str, object], block: bytes) -> bytes:
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    head = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(head + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS)


def _parse_optional_int(digits: str | None) -> int | None:
    return int(digits) if digits else None
