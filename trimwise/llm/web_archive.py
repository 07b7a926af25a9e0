"""Derivatives of archived web pages: a metadata record and a plain-text conversion record per response."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RECORD = ("record_id string, warc_type string, refers_to string, target_uri string, warc_date string, content_type string, "
          "content_length long, block_digest string, source_digest string, block binary")
_HIDDEN = re.compile(r"<!--|<(script|style|noscript|template|head)\b", re.I)
_HIDDEN_END = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "head")} | {"": re.compile("-->")}
_BREAK = re.compile(r"\s*<(?:/?(?:p|div|h[1-6]|li|ul|ol|tr|table|section|article|nav|header|footer|blockquote|pre)|br|hr)\b[^>]*>\s*", re.I)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
_TITLE = re.compile(r"<title\b[^>]*>", re.I)
_TITLE_END = re.compile(r"</title\s*>", re.I)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)
_PAGE_CHARSET = re.compile(rb"<(?:meta|\?xml)\b[^>]{0,200}?(?:charset|encoding)\s*=\s*[\"']?([\w-]+)", re.I)
_PAGE_HEAD = 4096  # bytes in which a page names its own charset


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def split_http(message: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in order, and body of an HTTP response. Without a blank line, all is body."""
    head, found, body = message.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"HTTP/"):
        return "", [], message
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(k.strip(), v.strip()) for k, _, v in (x.partition(":") for x in lines)], body


def _unchunked(body: bytes) -> bytes:
    """A chunked body put together; what follows a damaged chunk is left out, and a body that isn't chunked stays as it is."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].partition(b";")[0], 16)
        except ValueError:
            break
        if size <= 0:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size
    return b"".join(parts) if parts else body


def _inflated(body: bytes, wbits: int) -> bytes:
    """A compressed body as far as it can be read, member by member."""
    parts = []
    while body:
        reader = zlib.decompressobj(wbits)
        try:
            parts.append(reader.decompress(body))
        except zlib.error:
            break
        body = reader.unused_data
    return b"".join(parts)


def content(headers: list[tuple[str, str]], body: bytes) -> tuple[bytes, bytes]:
    """The payload (``body`` without its transfer encoding) and the page in it (without its content encodings as well).

    A body that was stored unpacked under its old headers is taken as it is. An encoding other than gzip and deflate
    leaves no page.
    """
    named = lambda name: [x.strip().lower() for k, v in headers if k.lower() == name for x in v.split(",")]
    payload = page = _unchunked(body) if "chunked" in named("transfer-encoding") else body
    for encoding in reversed(named("content-encoding")):
        if encoding in ("gzip", "x-gzip"):
            page = _inflated(page, 31) if page.startswith(b"\x1f\x8b") else page
        elif encoding == "deflate":
            page = _inflated(page, 15) or _inflated(page, -15) or page
        elif encoding not in ("", "identity"):
            return payload, b""
    return payload, page


def _shown(page: str) -> str:
    """``page`` without comments, scripts and the like. Those that never end stay; each kind's end is sought in vain only once."""
    parts, copied, at, endless = [], 0, 0, set()
    while opened := _HIDDEN.search(page, at):
        kind, at = (opened[1] or "").lower(), opened.end()
        end = None if kind in endless else _HIDDEN_END[kind].search(page, at)
        if end:
            parts.append(page[copied:opened.start()])
            copied = at = end.end()
        else:
            endless.add(kind)
    return " ".join([*parts, page[copied:]])


def plain_text(page: str) -> str:
    """Visible text of an HTML page, one line per block, white space within a line collapsed."""
    page = " ".join(_shown(page).split())
    tags = page.rfind(">") + 1  # no tag ends after this
    text = _TAG.sub("", _BREAK.sub("\n", page[:tags])) + page[tags:]
    lines = (" ".join(x.split()) for x in html.unescape(text).split("\n"))
    return "\n".join(x for x in lines if x)


def title_of(page: str) -> str:
    start = _TITLE.search(page, 0, page.rfind(">") + 1)
    end = start and _TITLE_END.search(page, start.end())
    return " ".join(html.unescape(page[start.end():end.start()]).split()) if end else ""


def _decoded(headers: list[tuple[str, str]], page: bytes) -> str:
    """The page as text, by the charset that its byte order mark, its header or the page itself names; UTF-8 otherwise."""
    for mark, charset in ((b"\xef\xbb\xbf", "utf-8-sig"), (b"\xff\xfe", "utf-16"), (b"\xfe\xff", "utf-16")):
        if page.startswith(mark):
            return page.decode(charset, "replace")
    named = _CHARSET.search(next((v for k, v in headers if k.lower() == "content-type"), ""))
    own = None if named else _PAGE_CHARSET.search(page[:_PAGE_HEAD])
    try:
        return page.decode(named[1] if named else own[1].decode() if own else "utf-8", "replace")
    except (LookupError, UnicodeError):
        return page.decode("utf-8", "replace")


def record_bytes(record: dict) -> bytes:
    """A derivative in WARC 1.1 format, ready to be appended to a file."""
    fields = (("WARC-Type", "warc_type"), ("WARC-Record-ID", "record_id"), ("WARC-Date", "warc_date"), ("WARC-Refers-To", "refers_to"),
              ("WARC-Target-URI", "target_uri"), ("WARC-Block-Digest", "block_digest"), ("Content-Type", "content_type"), ("Content-Length", "content_length"))
    head = "".join(f"{name}: {record[key]}\r\n" for name, key in fields if record[key] is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + record["block"] + b"\r\n\r\n"


def derivatives(responses: DataFrame) -> DataFrame:
    """Two records per response: ``metadata`` with the source's headers, title and links to both, and ``conversion``.

    ``responses`` has ``record_id``, ``target_uri``, ``warc_date`` and ``http``, the archived HTTP message. Both records
    name the response in ``refers_to`` and keep its address and date; ``source_digest`` is the digest of the response's
    message, and the metadata also gives that of its body and the id of the conversion. New ids follow from the response's,
    so a repeated run gives the same records. Chunked and compressed bodies are unpacked. A null ``http`` counts as empty and gives an empty conversion; a null id
    gives null references. Repeated rows give repeated records. Other columns are carried to both records, unless they are
    named like one of a record's.
    """
    own = {"record_id", "target_uri", "warc_date", "http"}
    extra = [c for c in responses.columns if c not in own]
    clash = {f.split()[0] for f in RECORD.split(", ")} & set(extra)
    responses = responses.drop(*clash)
    extra = [c for c in extra if c not in clash]

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part, out = batch.slice(at, 200), []
                for r in part.select(["record_id", "target_uri", "warc_date", "http"]).to_pylist():
                    message = r["http"] or b""
                    status, headers, body = split_http(message)
                    payload, page = content(headers, body)
                    page = _decoded(headers, page)
                    source = digest(message)
                    ids = [f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{r['record_id']} {source} {kind}')}>" for kind in ("metadata", "conversion")]
                    fields = [("source-status", status), *((f"source-header-{k.lower()}", v) for k, v in headers), ("source-block-digest", source), ("source-payload-digest", digest(payload)),
                              ("title", title_of(page)), ("conversion-record", ids[1])]
                    blocks = ("".join(f"{k}: {v}\r\n" for k, v in fields).encode(), plain_text(page).encode("utf-8", "replace"))
                    for kind, new, block, mime in zip(("metadata", "conversion"), ids, blocks, ("application/warc-fields", "text/plain; charset=utf-8")):
                        out.append((new, kind, r["record_id"], r["target_uri"], r["warc_date"], mime, len(block), digest(block), source, block))
                twice = pa.array([i for i in range(part.num_rows) for _ in range(2)])
                columns = [pa.array(c, pa.int64() if k == 6 else pa.binary() if k == 9 else pa.string()) for k, c in enumerate(zip(*out))]
                yield pa.RecordBatch.from_arrays([part.column(c).take(twice) for c in extra] + columns, extra + [f.split()[0] for f in RECORD.split(", ")])

    schema = StructType([responses.schema[c] for c in extra] + StructType.fromDDL(RECORD).fields)
    return responses.withColumn("http", F.col("http").cast("binary")).mapInArrow(built, schema)
