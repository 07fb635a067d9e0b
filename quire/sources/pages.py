"""Navigation links of raw web pages (the shared ``pages`` table)."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from quire.functions.html import nav_links
from quire.functions.text import squash_ws
from quire.session import ship_package, spread

_SCHEMA = pa.schema([("page_id", pa.int64()), ("pos", pa.int32()),
                     ("href", pa.string()), ("text", pa.string())])


def _links_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: dict[str, list] = {"page_id": [], "pos": [], "href": [], "text": []}
        for page_id, html in zip(batch.column("page_id").to_pylist(),
                                 batch.column("html").to_pylist()):
            if html is None:
                continue
            for pos, href, text in nav_links(html):
                out["page_id"].append(page_id)
                out["pos"].append(pos)
                out["href"].append(href)
                out["text"].append(text)
        yield pa.RecordBatch.from_pydict(out, schema=_SCHEMA)


def nav_link_records(pages: DataFrame) -> DataFrame:
    """One row per link inside a list item inside a nav element, in document
    order: (page_id, pos, href, text), text with white space runs made one
    space and ends trimmed."""
    ship_package(pages.sparkSession)
    raw = spread(pages.select("page_id", "html")).mapInArrow(
        _links_batches, "page_id bigint, pos int, href string, text string")
    return raw.select("page_id", "pos", "href", squash_ws("text").alias("text"))
