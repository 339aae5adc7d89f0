"""Encode and decode WARC 1.1 records (ISO 28500). Each record is a separate gzip member to allow random access."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A decoded record. A revisit has the digest and size of the referenced payload, but not the payload itself."""

    record_type: str
    refers_to: int | None
    payload_digest: str
    payload_bytes: int
    payload: bytes | None


@dataclass(frozen=True)
class Encoder:
    """Record encoder for a single crawl with the ISO timestamp ``date``. Record ids are derived from ``crawl``."""

    crawl: uuid.UUID
    date: str
    level: int = 3

    def info(self, file_name: str) -> bytes:
        """Encode the ``warcinfo`` record that starts a file."""
        headers = {
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
        return self._record(
            "warcinfo",
            file_name,
            headers,
            b"software: raillake\r\nformat: WARC File Format 1.1\r\n",
        )

    def response(
        self, page_id: int | None, url: str | None, payload: bytes, digest: str
    ) -> bytes:
        """Encode a ``response`` record containing the page's payload."""
        block = _http_header(len(payload)) + payload
        return self._record(
            RESPONSE, f"{page_id} {digest}", _page_fields(page_id, url, digest), block
        )

    def revisit(
        self,
        page_id: int,
        url: str | None,
        size: int,
        digest: str,
        first_id: int,
        first_url: str | None,
    ) -> bytes:
        """Encode a ``revisit`` record that references the payload of page ``first_id``."""
        headers = {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": self._record_id(f"{first_id} {digest}"),
            "WARC-Refers-To-Target-URI": _target_uri(first_id, first_url),
            "WARC-Refers-To-Date": self.date,
            "Refers-To-Page-ID": first_id,
        }
        headers = _page_fields(page_id, url, digest) | headers
        return self._record(REVISIT, f"{page_id} {digest}", headers, _http_header(size))

    def _record_id(self, name: str) -> str:
        return f"<{uuid.uuid5(self.crawl, name).urn}>"

    def _record(
        self, record_type: str, name: str, headers: dict[str, object], block: bytes
    ) -> bytes:
        required = {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._record_id(name),
            "WARC-Date": self.date,
        }
        lines = [
            f"{field}: {value}"
            for field, value in (
                required | headers | {"Content-Length": len(block)}
            ).items()
        ]
        warc_header = "\r\n".join(["WARC/1.1", *lines]).encode()
        return zlib.compress(
            warc_header + _BLANK_LINE + block + _BLANK_LINE, self.level, _GZIP_WBITS
        )


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def decode(member: bytes) -> Record:
    """Decode a response or revisit record from its gzip member. Raises if the record is corrupt."""
    warc_header, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in warc_header.decode().split("\r\n")[1:]
    )
    http_header, _, payload = body[: int(headers["Content-Length"])].partition(
        _BLANK_LINE
    )
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == REVISIT:
        return Record(
            REVISIT,
            int(headers["Refers-To-Page-ID"]),
            digest,
            int(http_header.rpartition(b" ")[2]),
            None,
        )
    if payload_digest(payload) != digest:
        raise ValueError(
            f"The payload of {headers['WARC-Record-ID']} does not match its digest."
        )
    return Record(RESPONSE, None, digest, len(payload), payload)


def _page_fields(
    page_id: int | None, url: str | None, digest: str
) -> dict[str, object]:
    return {
        "WARC-Target-URI": _target_uri(page_id, url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        **({} if page_id is None else {"Page-ID": page_id}),
    }


def _target_uri(page_id: int | None, url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else f"urn:page:{page_id}"


def _http_header(size: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % size
    )
