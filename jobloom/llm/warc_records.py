"""Serializes and parses WARC 1.1 response and revisit records (ISO 28500:2017)."""

import base64
import re
from urllib.parse import quote

# The standard's profile URI for revisits with an unchanged payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def format_record(row: dict, date: str) -> bytes:
    """Serialize a row as a response, or as a revisit (headers only) if it has an ``original``."""
    original = row["original"] or {}
    payload = row["payload"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(row["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": row["page_id"],
    }
    if original:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = f"<{original['record_id']}>"
        fields["WARC-Refers-To-Target-URI"] = _escape_url(original["url"])
        fields["WARC-Refers-To-Date"] = date
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def parse_record(data: bytes, offset: int) -> tuple[dict, int]:
    """Return the record at ``offset`` and the next offset. A revisit's payload is None."""
    fields, block_start = _parse_header(data, offset, "WARC/")
    end = block_start + int(fields["content-length"])
    if not data.startswith(_BLANK_LINE, end):
        raise ValueError(f"The record {fields['warc-record-id']} is cut short.")
    payload_start = _parse_header(data, block_start, "HTTP/")[1]
    record = {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": fields["warc-type"],
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "payload_digest": base64.b32decode(
            fields["warc-payload-digest"].partition(":")[2]
        ).hex(),
        "original_id": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload": (
            data[payload_start:end] if fields["warc-type"] == "response" else None
        ),
    }
    return record, end + len(_BLANK_LINE)


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_header(
    data: bytes, offset: int, protocol: str
) -> tuple[dict[str, str], int]:
    end = data.index(_BLANK_LINE, offset)
    first_line, *lines = data[offset:end].decode().split("\r\n")
    if not first_line.startswith(protocol):
        raise ValueError(f"There is no {protocol} header at offset {offset}.")
    pairs = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}, end + len(
        _BLANK_LINE
    )


def _escape_url(url: str | None) -> str | None:
    return url and _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url)
