"""WARC record encoding and decoding, and the directory layout of the archives and index."""

from __future__ import annotations

import gzip
import re
from base64 import b32encode
from dataclasses import dataclass
from hashlib import sha1
from urllib.parse import quote, unquote
from uuid import NAMESPACE_OID, uuid5

ARCHIVES, INDEX = "archives", "index"
RESPONSE, REVISIT = "response", "revisit"

# The WARC version line and the standard profile URI for identical-payload revisits.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[^\x21-\x7e]+")
_DEFAULT_URL = "about:blank"


@dataclass(frozen=True)
class WarcRecord:
    """An archived page. For a revisit, ``payload`` is None and ``refers_to`` is the original's id."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload: bytes | None


def _format_digest(digest: bytes) -> str:
    return f"sha1:{b32encode(digest).decode()}"


def _record_id(page_id: int | None, digest: bytes) -> str:
    return f"<{uuid5(NAMESPACE_OID, f'{page_id} {digest.hex()}').urn}>"


def encode(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    refers_to: int | None,
    date: str,
    level: int,
) -> bytes:
    """Encode a page as a gzip member: a revisit if ``refers_to`` is set, otherwise a response.

    URLs that are not header-safe are percent-encoded, with the original preserved in ``Page-URL``.
    """
    is_revisit = refers_to is not None
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    target_uri = _INVALID_URI_CHARS.sub(
        lambda match: quote(match[0]), url or _DEFAULT_URL
    )
    url_round_trips = url is None or url == target_uri != _DEFAULT_URL
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": _format_digest(digest),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(refers_to, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Page-URL": None if url_round_trips else quote(url),
        "Page-Refers-To": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([_VERSION, *lines]).encode()
    return gzip.compress(header + _BLANK_LINE + block + _BLANK_LINE, level, mtime=0)


def decode(member: bytes) -> WarcRecord:
    """Decode a gzip member into a record, validating its version, length and payload digest."""
    header, _, body = gzip.decompress(member).partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if version != _VERSION or body[length:] != _BLANK_LINE:
        raise ValueError(f"the record {fields['WARC-Record-ID']} is malformed")
    payload = None
    if fields["WARC-Type"] == RESPONSE:
        payload = body[:length].partition(_BLANK_LINE)[2]
        if _format_digest(sha1(payload).digest()) != fields["WARC-Payload-Digest"]:
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} does not match its digest"
            )

    url = (
        None if fields["WARC-Target-URI"] == _DEFAULT_URL else fields["WARC-Target-URI"]
    )
    if "Page-URL" in fields:
        url = unquote(fields["Page-URL"])
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Page-Refers-To")
    )
    return WarcRecord(page_id, url, fields["WARC-Type"], refers_to, payload)
