"""Derived web-archive records: metadata and plain text for every fetched page.

Each response record yields two records that refer to it by its identifier: ``metadata`` (its source
headers, digest and what was derived) and ``conversion`` (the page as plain text). Digests are SHA-1
in base 32, as is usual in these files.
"""

from __future__ import annotations

import base64
import html
import re
import uuid
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricframe.llm.common import sliced

DERIVED = ("page_id long, warc_type string, record_id string, refers_to string, target_uri string, source_digest string, "
           "block_digest string, content_length long, record string")

# A tag that is never closed reaches to the end of the page, so no pattern looks at the rest of a page again and again.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg)\b[^>]*+(?:>|\Z).*?(?:</\1\s*+>|\Z)", re.S | re.I)
_BREAKS = re.compile(r"</?(?:p|div|br|hr|h[1-6]|li|ul|ol|tr|table|section|article|nav|header|footer|main|aside|blockquote|pre|title|dd|dt)\b[^>]*+(?:>|\Z)", re.I)
_TAGS = re.compile(r"</?[A-Za-z!?][^>]*(?:>|\Z)")
_BLANKS = re.compile(r"[^\S\n]+")
_TITLE, _TITLE_END = re.compile(r"<title\b[^>]*+(?:>|\Z)", re.I), re.compile("</title", re.I)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1(data, usedforsecurity=False).digest()).decode()


def record_id(*parts: object) -> str:
    """An identifier that is the same for the same parts, so a repeated run writes the same records."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts)))}>"


def title_of(page: str) -> str | None:
    """The page's title on one line; None without one that is closed."""
    start = _TITLE.search(page)
    end = _TITLE_END.search(page, start.end()) if start else None
    return _BLANKS.sub(" ", html.unescape(page[start.end():end.start()])).strip() if end else None


def plain_text(page: str) -> str:
    """The visible text of a page, one line per block, character references resolved."""
    bare = _TAGS.sub("", _BREAKS.sub("\n", _HIDDEN.sub(" ", page)))
    lines = (_BLANKS.sub(" ", line).strip() for line in html.unescape(bare).split("\n"))
    return "\n".join(line for line in lines if line)


def serialised(headers: dict[str, str | None], block: str) -> tuple[str, str, int]:
    """A whole record as text, its block's digest and length in bytes. Headers without a value are left out."""
    data = block.encode("utf-8", "replace")
    own = headers | {"WARC-Block-Digest": digest(data), "Content-Length": str(len(data))}
    head = "".join(f"{k}: {re.sub(r'[\r\n]+', ' ', v)}\r\n" for k, v in own.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n{block}\r\n\r\n", own["WARC-Block-Digest"], len(data)


def responses(pages: DataFrame, fetched: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Response records for a table of fetched pages; ``fetched`` is their time (ISO 8601, UTC)."""
    payload = F.coalesce(F.col(html_col), F.lit(""))
    return pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("target_uri"), F.lit(fetched).alias("date"),
                        F.lit("Content-Type: text/html; charset=utf-8").alias("http_headers"), payload.alias("payload"))


def derived(response: DataFrame) -> DataFrame:
    """The metadata and the conversion record of every response, as columns and as whole records.

    ``response`` has page_id, target_uri, date, http_headers and payload; its record_id and
    payload_digest are kept if it has them, else made. A page without text gives an empty conversion.
    """
    given = [c for c in ("record_id", "payload_digest") if c in response.columns]
    schema = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in map(str.split, DERIVED.split(", "))])

    def both(row: dict) -> Iterator[tuple]:
        page, uri, page_id = row["payload"] or "", row["target_uri"], row["page_id"]
        source = row.get("record_id") or record_id("response", page_id, uri, row["date"])
        source_digest = row.get("payload_digest") or digest(page.encode("utf-8", "replace"))
        text = plain_text(page)
        ids = {kind: record_id(kind, source) for kind in ("metadata", "conversion")}
        shared = {"WARC-Date": row["date"], "WARC-Target-URI": uri, "WARC-Refers-To": source,
                  "WARC-Refers-To-Target-URI": uri, "WARC-Refers-To-Date": row["date"]}
        fields = {"source-payload-digest": source_digest, "conversion": ids["conversion"],
                  "title": title_of(page), "characters": str(len(text))}
        about = "".join(f"source-header: {h}\r\n" for h in (row["http_headers"] or "").splitlines() if h)
        about += "".join(f"{k}: {re.sub(r'[\r\n]+', ' ', v)}\r\n" for k, v in fields.items() if v is not None)
        for kind, mime, block in (("metadata", "application/warc-fields", about), ("conversion", "text/plain; charset=utf-8", text)):
            record, block_digest, length = serialised({"WARC-Type": kind, "WARC-Record-ID": ids[kind], **shared, "Content-Type": mime}, block)
            yield page_id, kind, ids[kind], source, uri, source_digest, block_digest, length, record

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches, "payload"):
            rows = [r for row in part.to_pylist() for r in both(row)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    return response.select("page_id", "target_uri", "date", "http_headers", "payload", *given).mapInArrow(run, DERIVED)
