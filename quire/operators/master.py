"""One table of all books that the shop sells, lists or finds by search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import title_key
from quire.sources.listing import usable_cards
from quire.sources.search import docs


def _keyed(rows: DataFrame) -> DataFrame:
    """Rows with the key of their ``title``, those without a key left out."""
    return rows.withColumn("key", title_key("title")).where(F.col("key").isNotNull())


def ordered_titles(orders: DataFrame) -> DataFrame:
    """Orders, units and revenue per title key."""
    amounts = {"orders": F.count(F.lit(1)), "units": F.sum("quantity"),
               "revenue": F.sum(F.col("quantity") * F.col("price"))}
    per_title = orders.groupBy(F.col("book_title").alias("title")).agg(*[v.alias(k) for k, v in amounts.items()])
    return _keyed(per_title).groupBy("key").agg(*[F.sum(k).alias(k) for k in amounts])


def catalogue_prices(pages: DataFrame) -> DataFrame:
    """Per title key, the least price in the latest fetch with a priced card.

    A maximum of (fetch, negated price) gives both at once, so cards shrink to
    one row per title before their keys are made.
    """
    seen = F.when(F.col("price").isNotNull(), F.struct("fetched_at", "page_id", (-F.col("price")).alias("negated")))
    per_title = usable_cards(pages).groupBy("title").agg(F.max(seen).alias("latest"))
    return _keyed(per_title).groupBy("key").agg((-F.max("latest")["negated"]).alias("catalogue_price"))


def searched_titles(responses: DataFrame) -> DataFrame:
    """Works, authors and first publication year per title key."""
    found = docs(responses).where(F.col("doc.key").isNotNull()).select(
        F.col("doc.title").alias("title"), F.col("doc.key").alias("work"),
        F.col("doc.author_name").alias("authors"), F.col("doc.first_publish_year").alias("year")).distinct()
    each = _keyed(found).select("key", "work", "year", F.explode_outer("authors").alias("author"))
    return each.groupBy("key").agg(
        F.count_distinct("work").alias("works"), F.array_sort(F.collect_set("author")).alias("authors"),
        F.min("year").alias("first_year"))


def book_master(orders: DataFrame, pages: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per title key found in any of the three sources. Counts and sums
    are 0, and authors empty, where a source lacks the title."""
    joined = (ordered_titles(orders).join(catalogue_prices(pages), "key", "full")
              .join(searched_titles(responses), "key", "full"))

    def or_zero(name: str, kind: str):
        return F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name)

    return joined.select(
        F.col("key").alias("title"), or_zero("orders", "bigint"), or_zero("units", "bigint"),
        or_zero("revenue", "double"), "catalogue_price", or_zero("works", "bigint"),
        F.coalesce("authors", F.array().cast("array<string>")).alias("authors"), "first_year")
