"""Scraped catalogue listing pages: product cards and fetch validation.

Card extraction is the only Python step. Only ``page_id`` and ``html`` of
fetches with status 200 enter it (the filter and the projection are applied
before ``mapInArrow``, so they reach the Parquet scan); the parser emits raw
fields and every typed rule (price cleaning, site, keys) is a built-in
expression afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.arrow import record_batches
from quire.functions.html import card_details, product_cards
from quire.functions.text import card_price, squash_ws, url_site
from quire.session import ship_package, spread

RAW_CARD_SCHEMA = "page_id bigint, pos int, title string, price_text string, has_price boolean"


_CARD_SCHEMA = pa.schema([("page_id", pa.int64()), ("pos", pa.int32()), ("title", pa.string()),
                         ("price_text", pa.string()), ("has_price", pa.bool_())])


def _bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str]]:
    for batch in batches:
        for page_id, html in zip(batch.column("page_id"), batch.column("html")):
            if html.is_valid:
                yield page_id.as_py(), html.as_py()


def _cards_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return record_batches(((page_id, *card) for page_id, html in _bodies(batches) for card in product_cards(html)),
                          _CARD_SCHEMA)


def raw_cards(pages: DataFrame) -> DataFrame:
    """Raw card fields of listing fetches with status 200 and a body."""
    ship_package(pages.sparkSession)
    ok = pages.where((F.col("status") == 200) & F.col("html").isNotNull()).select("page_id", "html")
    return spread(ok).mapInArrow(_cards_batches, RAW_CARD_SCHEMA)


def cards(pages: DataFrame) -> DataFrame:
    """One row per product card: (page_id, pos, title, price).

    price is the card's price text with every '£' and 'Â' removed, Unicode
    white space stripped, read as a double when it is digits[.digits].
    """
    return raw_cards(pages).select("page_id", "pos", "title",
                                   card_price("price_text").alias("price"))


def page_validation(pages: DataFrame) -> DataFrame:
    """Per fetch: status, card counts, usability and the mis-decoding mark.

    Card counts are aggregated per page_id and joined back to the fetch list;
    both sides are keyed by the unique page_id.
    """
    counts = cards(pages).groupBy("page_id").agg(
        F.count(F.lit(1)).cast("int").alias("cards"),
        F.count("price").cast("int").alias("priced_cards"))
    base = pages.select("page_id", "url", "status",
                        F.coalesce(F.col("html").contains("Â£"), F.lit(False)).alias("mis_decoded"))
    out = base.join(counts, "page_id", "left")
    c = F.coalesce(F.col("cards"), F.lit(0))
    return out.select(
        "page_id", "url", "status", c.alias("cards"),
        F.coalesce(F.col("priced_cards"), F.lit(0)).alias("priced_cards"),
        ((F.col("status") == 200) & (c > 0)).alias("usable"),
        "mis_decoded")


def usable_cards(pages: DataFrame) -> DataFrame:
    """Cards of usable fetches (status 200 and at least one card) with the
    fetch's url, site and fetched_at. A fetch with cards is usable by
    definition, so the cards themselves carry the usability test."""
    fetch = pages.select("page_id", "url", "fetched_at")
    return (cards(pages).join(fetch, "page_id")
            .withColumn("site", url_site("url")))


_DETAIL_SCHEMA = pa.schema([("page_id", pa.int64()), ("pos", pa.int32()), ("title", pa.string()),
                           ("price_text", pa.string()), ("rating", pa.int32()),
                           ("availability", pa.string())])


def _detail_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return record_batches(((page_id, *card) for page_id, html in _bodies(batches) for card in card_details(html)),
                          _DETAIL_SCHEMA)


def card_detail_records(pages: DataFrame) -> DataFrame:
    """Per product card of fetches with status 200: (page_id, pos, title,
    price, rating, availability) - the card's star rating (1-5) and its
    availability line with white space normalised, beside title and price."""
    ship_package(pages.sparkSession)
    ok = pages.where((F.col("status") == 200) & F.col("html").isNotNull()).select("page_id", "html")
    details = spread(ok).mapInArrow(
        _detail_batches,
        "page_id bigint, pos int, title string, price_text string, rating int, availability string")
    return details.select("page_id", "pos", "title", card_price("price_text").alias("price"),
                          "rating", squash_ws("availability").alias("availability"))
