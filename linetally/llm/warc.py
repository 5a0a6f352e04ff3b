"""Derives metadata and plain-text records from archived web responses.

For each WARC response two records are made: a ``conversion`` with the page's
visible text, and ``metadata`` with the source's HTTP headers, digest and title.
Both refer to the response, and the metadata names the conversion made with it.
Identifiers follow from the response's own, so a repeated run gives the same.

Chunked and compressed bodies are undone first. Bodies of media types that are not
text, or in an encoding that is not known here, give an empty text.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.batches import text_slices

#: What ends a tag's name. A hyphen does not: <title-bar> is an element of its own.
NAME_END = r"(?=[\s/>]|\Z)"
#: Parts of a page that are not text. An unclosed one runs to the end.
HIDDEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title){NAME_END}.*?(?:</\1\s*>|\Z)", re.S | re.I)
#: What follows a tag's name. A tag that never closes takes the rest of the page.
TAG_REST = r"[^>]*(?:>|\Z)"
TITLE = re.compile(rf"<title{NAME_END}{TAG_REST}", re.I)
TITLE_END = re.compile(r"</title\s*>", re.I)
#: Tags that end a line of text.
BREAK = re.compile(
    r"</?(?:p|div|br|li|ul|ol|dl|dt|dd|tr|td|th|caption|table|h[1-6]|section|article|header|footer|nav|main|blockquote|pre|hr|body)"
    rf"{NAME_END}{TAG_REST}",
    re.I,
)
TAG = re.compile(rf"</?[a-zA-Z!?]{TAG_REST}")
#: Media types with markup. Other types of text are taken as they are.
MARKUP = re.compile(r"html|xml", re.I)
PLAIN = re.compile(r"text/|json|javascript", re.I)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
FIELDS = ("_key", "record_id", "target_uri", "date", "payload_digest")


def visible_text(page: str) -> str:
    """Text of an HTML page, a line for each block, without markup or empty lines."""
    text = TAG.sub("", BREAK.sub("\n", HIDDEN.sub(" ", page)))
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def split_response(block: bytes) -> tuple[list[str], bytes]:
    """Status line and headers, and the body, of an HTTP response. Without an empty line all is body."""
    head, gap, body = block.partition(b"\r\n\r\n")
    return (head.decode("latin-1").split("\r\n"), body) if gap else ([], block)


def header(headers: list[str], name: str) -> str:
    """The value of the first header of that name, empty if there is none."""
    return next((line.partition(":")[2].strip() for line in headers if line.lower().startswith(f"{name}:")), "")


def without_chunks(body: bytes) -> bytes:
    """The joined chunks of a chunked body. One that was archived without its chunk sizes stays."""
    parts, at = [], 0
    while at < len(body):
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].partition(b";")[0], 16)
        except ValueError:
            return b"".join(parts) or body
        if end < 0 or size <= 0:
            break
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size
    return b"".join(parts)


def decompressed(body: bytes, encoding: str) -> bytes:
    """The body before ``encoding``, as far as it is whole; empty if the encoding is not known."""
    if encoding in ("", "identity"):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        return b""
    # Some servers send deflated bodies without a header, and some archives keep only the name of an encoding.
    for form in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        try:
            return zlib.decompressobj(form).decompress(body)
        except zlib.error:
            continue
    return body


def payload(headers: list[str], body: bytes) -> bytes:
    """The body as its page was written, without transfer and content encodings."""
    if "chunked" in header(headers, "transfer-encoding").lower():
        body = without_chunks(body)
    for encoding in reversed(header(headers, "content-encoding").lower().split(",")):
        body = decompressed(body, encoding.strip())
    return body


def decoded(body: bytes, media_type: str) -> str:
    """The body by the charset that its type names, UTF-8 if none or unknown; bad bytes are replaced."""
    named = CHARSET.search(media_type)
    try:
        return body.decode(named[1] if named else "utf-8", errors="replace")
    except LookupError:
        return body.decode("utf-8", errors="replace")


def text_and_title(headers: list[str], body: bytes) -> tuple[str, str]:
    """The text that a reader of the response sees, and the page's title."""
    media_type = header(headers, "content-type")
    if media_type and not MARKUP.search(media_type) and not PLAIN.search(media_type):
        return "", ""
    page = decoded(payload(headers, body), media_type)
    if media_type and not MARKUP.search(media_type):
        return "\n".join(line for line in map(str.strip, page.splitlines()) if line), ""
    title = TITLE.search(page)
    end = TITLE_END.search(page, title.end()) if title else None
    return visible_text(page), one_line(html.unescape(page[title.end() : end.start()])) if end else ""


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def derived_id(source: str, kind: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>"


def one_line(value: str | None) -> str:
    """A header value: line breaks would end the header."""
    return " ".join((value or "").split())


def record(headers: dict[str, str], block: bytes) -> bytes:
    """A whole WARC record. Empty headers are left out."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def derive(source: dict[str, str | None], block: bytes) -> list[tuple[str, str, str, bytes]]:
    """Type, id, block digest and bytes of both records for one response."""
    headers, body = split_response(block)
    text, title = text_and_title(headers, body)
    origin = one_line(source["record_id"])
    made = {kind: derived_id(origin, kind) for kind in ("conversion", "metadata")}
    fields = [
        ("source-payload-digest", one_line(source["payload_digest"]) or digest(body)),
        ("source-payload-length", str(len(body))),
        ("title", title),
        *(("source-http-header", one_line(line)) for line in headers),
    ]
    blocks = {"conversion": text.encode(), "metadata": "".join(f"{name}: {value}\r\n" for name, value in fields if value).encode()}
    records = []
    for kind, own in blocks.items():
        head = {
            "WARC-Type": kind,
            "WARC-Record-ID": made[kind],
            "WARC-Refers-To": origin,
            "WARC-Concurrent-To": made["conversion"] if kind == "metadata" else "",
            "WARC-Target-URI": one_line(source["target_uri"]),
            "WARC-Date": one_line(source["date"]),
            "WARC-Block-Digest": digest(own),
            "Content-Type": "text/plain; charset=utf-8" if kind == "conversion" else "application/warc-fields",
        }
        records.append((kind, made[kind], head["WARC-Block-Digest"], record(head, own)))
    return records


def derive_records(responses: DataFrame, key: str) -> DataFrame:
    """Two rows for each response: the key, ``warc_type``, ``record_id``, ``refers_to``, ``block_digest`` and ``record``.

    ``responses`` holds the key, ``record_id``, ``target_uri``, ``date``, ``payload_digest``
    (strings) and ``block``, the HTTP response as bytes. ``record`` is a whole WARC record;
    joined, the records of any rows make a valid file. A null block is an empty
    response with empty text; other nulls leave their header out. Repeated rows
    give repeated records; other columns are ignored; no rows give no rows.
    """
    rows = responses.select(F.col(key).alias("_key"), *FIELDS[1:], F.col("block"))
    names = [key, "warc_type", "record_id", "refers_to", "block_digest", "record"]

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "block"):
            made = []
            for source in batch.to_pylist():
                made += [(source["_key"], kind, own, source["record_id"], check, whole) for kind, own, check, whole in derive(source, source["block"] or b"")]
            if made:
                kinds = [batch.schema.field("_key").type, *[pa.string()] * 4, pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(column, type=kind) for column, kind in zip(zip(*made), kinds)], names=names)

    kind = rows.schema["_key"].dataType.simpleString()
    return rows.mapInArrow(convert, f"`{key}` {kind}, warc_type string, record_id string, refers_to string, block_digest string, record binary")
