"""Derives metadata and plain-text conversion records from WARC response records.

Each response gives two records that refer to it. The metadata record lists, as JSON, the source's WARC and HTTP headers,
its digests, and the page's title, language and links. The conversion record holds the page's visible text. Both carry
the source's target URI and date, name the source in WARC-Refers-To and have ids derived from the source's id, so a
repeated run gives the same records.

Input columns: ``headers`` map<string,string> (the WARC headers) and ``block`` binary (the HTTP response message).

The text is that of the decoded body: chunks are joined and gzip and deflate undone. Digests are those of the bytes as they
stand in the source. HTTP headers are listed as they came, repeated ones included. Pages are read in one pass, so unclosed
tags cost no more than others.

Defined results: records of another type are left out. A null or empty block gives a metadata record and an empty
conversion record; an empty table gives none. Without a digest in the source's headers, it is computed from the block.
Bytes that the page's charset cannot decode become replacement characters. A body that is not encoded as its headers say,
as in archives that store it decoded, is taken as it is; of one cut short, what can be decoded counts. Repeated rows give
equal records. A source without an id gets derived ids from its target, date and content.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE = 128

_TAG = re.compile(r"<!--|<(/?)([a-zA-Z][a-zA-Z0-9]*)[^>]*>|<[a-zA-Z/!?][^>]*>")
#: What ends each kind of element whose content isn't shown.
_ENDS = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "template", "noscript", "head")} | {"!": re.compile("-->")}
_BREAKS = {"p", "div", "br", "li", "ul", "ol", "h1", "h2", "h3", "h4", "h5", "h6", "tr", "table", "article", "section", "nav", "header", "footer", "blockquote", "pre", "hr"}
_SPACES = re.compile(r"[ \t\r\f\v]+")
_LINES = re.compile(r" ?\n[ \n]*")
_TITLE_END = re.compile(r"</title\s*>", re.I)
_LANGUAGE = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([\w-]+)", re.I)
_LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_CHUNK = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


@dataclass
class Page:
    """What an HTML page shows, a line for each block of it, and what it says about itself."""

    text: str = ""
    title: str | None = None
    language: str | None = None
    links: list[str] = field(default_factory=list)


def read_page(page: str) -> Page:
    out, pieces, at, shown_from = Page(), [], 0, 0
    last = page.rfind(">") + 1  # no tag ends after it
    unclosed = set()
    while tag := _TAG.search(page, at, last):
        at, name = tag.end(), "!" if tag[0] == "<!--" else (tag[2] or "").lower()
        if tag[1] != "/":
            if name == "a" and (link := _LINK.match(tag[0])):
                out.links.append(next(filter(None, link.groups()), ""))
            elif name == "html" and out.language is None and (language := _LANGUAGE.match(tag[0])):
                out.language = language[1]
            elif name == "title" and out.title is None and name not in unclosed:
                end = _TITLE_END.search(page, at)
                out.title = " ".join(html.unescape(page[at : end.start()]).split()) if end else None
                unclosed |= set() if end else {name}
        if shown_from > tag.start():  # within the head: its tags are read, its text isn't shown
            if name in _ENDS and name != "head" and tag[1] != "/" and name not in unclosed and (end := _ENDS[name].search(page, at)):
                at = end.end()
                shown_from = max(shown_from, at)
            continue
        pieces.append(page[shown_from : tag.start()].replace("\n", " "))
        shown_from = at
        if name in _ENDS and tag[1] != "/" and name not in unclosed:
            end = _ENDS[name].search(page, at)
            if end:
                pieces.append(" ")
                shown_from = end.end()
                at = at if name == "head" else shown_from
            else:
                unclosed.add(name)  # nor can a later one be closed
        elif name in _BREAKS:
            pieces.append("\n")
    pieces.append(page[shown_from:].replace("\n", " "))
    out.text = _LINES.sub("\n", _SPACES.sub(" ", html.unescape("".join(pieces)))).strip()
    return out


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers in their order, and body of an HTTP response message."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    fields = (line.partition(":") for line in lines)
    return status, [(name.strip(), value.strip()) for name, _, value in fields], body


def _joined(body: bytes) -> bytes:
    """The content of a chunked body."""
    parts, at = [], 0
    while size := _CHUNK.match(body, at):
        start, n = size.end(), int(size[1], 16)
        if not n:
            break
        parts.append(body[start : start + n])
        at = start + n + 2
    return b"".join(parts) if at or size else body


def _inflated(body: bytes) -> bytes:
    """The content of a gzip or deflate body, of all its members."""
    for window in (47, -15):  # with a header, or without
        parts, rest = [], body
        try:
            while rest:
                stream = zlib.decompressobj(window)
                parts.append(stream.decompress(rest))
                rest = stream.unused_data
        except zlib.error:
            pass  # what came before still counts
        if any(parts):
            return b"".join(parts)
    return body


def decoded(body: bytes, headers: list[tuple[str, str]]) -> bytes:
    """The body without the encodings that its headers name."""
    named = lambda header: [c.strip().lower() for name, value in headers if name.lower() == header for c in value.split(",")]
    if "chunked" in named("transfer-encoding"):
        body = _joined(body)
    for coding in reversed(named("content-encoding")):
        if coding in ("gzip", "x-gzip", "deflate"):
            body = _inflated(body)
    return body


def _record(kind: str, source: dict[str, str], name: str, content_type: str, block: bytes) -> tuple[dict[str, str], bytes]:
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, kind + name)}>",
        "WARC-Refers-To": source.get("WARC-Record-ID", ""),
        "WARC-Target-URI": source.get("WARC-Target-URI", ""),
        "WARC-Date": source.get("WARC-Date", ""),
        "WARC-Block-Digest": digest(block),
        "Content-Type": content_type,
        "Content-Length": str(len(block)),
    }
    return headers, block


def derive(source: dict[str, str], block: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The metadata and the conversion record of one response."""
    status, http, body = split_response(block)
    charset = re.search(r"charset=[\"']?([\w-]+)", " ".join(v for k, v in http if k.lower() == "content-type"), re.I)
    content = decoded(body, http)
    try:
        page = read_page(content.decode(charset[1] if charset else "utf-8", "replace"))
    except LookupError:  # a charset that does not exist
        page = read_page(content.decode("utf-8", "replace"))
    base = source.get("WARC-Target-URI", "")
    name = source.get("WARC-Record-ID") or " ".join([base, source.get("WARC-Date", ""), digest(block)])

    def absolute(link: str) -> str:
        try:
            return urljoin(base, html.unescape(link))
        except ValueError:  # not a URL at all: kept as it is
            return link

    metadata = {
        "source": source,
        "status": status,
        "http": http,
        "block_digest": source.get("WARC-Block-Digest") or digest(block),
        "payload_digest": source.get("WARC-Payload-Digest") or digest(body),
        "title": page.title,
        "language": page.language,
        "links": [absolute(link) for link in page.links],
    }
    yield _record("metadata", source, name, "application/json", json.dumps(metadata, ensure_ascii=False, sort_keys=True).encode())
    yield _record("conversion", source, name, "text/plain; charset=utf-8", page.text.encode("utf-8", "replace"))


def derivatives(responses: DataFrame, key: str = "page_id") -> DataFrame:
    """Two rows for each response record: its key, and the headers and block of a derived record."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.map_(pa.string(), pa.string()), pa.binary()]
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE):
                rows = [
                    (page_id, list(headers.items()), block)
                    for page_id, source, data in zip(*(c.to_pylist() for c in whole.slice(at, SLICE).columns))
                    for headers, block in derive({k: v or "" for k, v in source}, data or b"")
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], [key, "headers", "block"])

    only = responses.where(F.col("headers")["WARC-Type"] == "response")
    return only.select(F.col(key).cast("long"), "headers", "block").mapInArrow(run, f"{key} long, headers map<string,string>, block binary")


def serialised(headers: Column, block: Column) -> Column:
    """A record's bytes as they stand in a WARC file; a file is any number of them one after the other."""
    lines = F.transform(F.map_entries(headers), lambda e: F.concat(e["key"], F.lit(": "), e["value"], F.lit("\r\n")))
    head = F.concat(F.lit("WARC/1.0\r\n"), F.array_join(lines, ""), F.lit("\r\n"))
    return F.concat(F.encode(head, "UTF-8"), block, F.encode(F.lit("\r\n\r\n"), "UTF-8"))
