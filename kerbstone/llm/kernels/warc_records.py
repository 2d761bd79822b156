"""Build and parse individual WARC 1.1 records (ISO 28500). Page ids are stored in two extension fields."""

import hashlib
import re
from collections.abc import Mapping
from urllib.parse import quote

DOUBLE_CRLF = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The standard requires a target URI for every response, so pages without a URL use this placeholder.
PLACEHOLDER_URL = "about:invalid"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def build_warcinfo_record(record_id: str, date: str, file_name: str) -> bytes:
    fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    return _build_record(
        "warcinfo",
        record_id,
        date,
        fields,
        b"software: kerbstone\r\nformat: WARC File Format 1.1\r\n",
    )


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a response record, or a revisit record with only the HTTP headers if the page has an ``original``."""
    http_headers = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}".encode()
        + DOUBLE_CRLF
    )
    fields = {
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if (original := page["original"]) is None:
        return _build_record(
            "response", page["record_id"], date, fields, http_headers + page["payload"]
        )
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": f"<{original['record_id']}>",
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _build_record("revisit", page["record_id"], date, fields, http_headers)


def parse_page_record(record: bytes) -> dict:
    """Parse a record into a page. Raise ``ValueError`` on a content length or response digest mismatch."""
    fields, body = _split_headers_and_body(record)
    if len(body) != int(fields["Content-Length"]) + len(
        DOUBLE_CRLF
    ) or not body.endswith(DOUBLE_CRLF):
        raise ValueError(
            f"Record {fields['WARC-Record-ID']} does not have its stated length"
        )
    http_headers, payload = _split_headers_and_body(body[: -len(DOUBLE_CRLF)])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"The payload of record {fields['WARC-Record-ID']} does not match its digest"
        )
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": _parse_optional_int(fields.get("Page-ID")),
        "url": (
            None
            if fields["WARC-Target-URI"] == PLACEHOLDER_URL
            else fields["WARC-Target-URI"]
        ),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest,
        "refers_to": _parse_optional_int(fields.get("Refers-To-Page-ID")),
        "refers_to_record": (
            None if is_response else fields["WARC-Refers-To"].strip("<>")
        ),
        "payload": payload if is_response else None,
    }


def _build_record(
    record_type: str, record_id: str, date: str, fields: Mapping, block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        **fields,
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
        + DOUBLE_CRLF
        + block
        + DOUBLE_CRLF
    )


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    headers, _, body = message.partition(DOUBLE_CRLF)
    return (
        dict(line.split(": ", 1) for line in headers.decode().split("\r\n")[1:]),
        body,
    )


def _encode_target_uri(url: str | None) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url or PLACEHOLDER_URL)


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
