"""Books from the web: catalogue pages and book searches fetched, read and
landed in one run.

All requests go through one fetch stage. A request that fails, or an answer
without books, shows in the outcome and doesn't stop the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.plans.book_refresh import land
from quire.session import prepare, stored
from quire.sources import fetch, listing, search

#: Kinds of request: catalogue pages and book searches.
PAGES, SEARCHES = "books", "api_books"


def extract_books(requests: DataFrame, landing: str, transport: fetch.Transport = fetch.urllib_transport,
                  retries: int = 3, backoff: float = 0.5, connections: int = 8) -> DataFrame:
    """Fetch ``requests`` (``source``: 'books' or 'api_books', ``request``: its
    name, ``day``, ``url``, and what the transport reads) and land their book
    records as CSV under ``landing``, one folder for each source. A source
    without any record keeps its earlier landing.

    Returns for each request ``source``, ``request``, ``day``, ``attempts``,
    ``outcome`` (no_response, http_error, no_records or landed) and ``titles``.
    Answers are written out before they are read, so nothing is fetched again
    for a later step.
    """
    prepare(requests.sparkSession)
    asked = stored(requests.withColumn("request_id", F.monotonically_increasing_id()), "web-requests")
    answers = stored(fetch.fetch(asked, transport, retries=retries, backoff=backoff, connections=connections, until_ok=True),
                     "web-answers")
    answers = asked.select("request_id", "source", "request", "day").join(answers, "request_id")
    pages = answers.where(F.col("source") == PAGES).select(F.col("request_id").alias("page_id"), "status", F.col("body").alias("html"))
    cards = stored(listing.cards(pages).withColumnRenamed("page_id", "request_id"), "web-cards")
    found = answers.where(F.col("source") == SEARCHES).select(
        F.col("request_id").alias("response_id"), F.col("request").alias("term_id"), F.col("day").alias("requested_at"), "status", "body")
    records = stored(search.book_records(found).withColumnRenamed("response_id", "request_id"), "web-records")
    land(cards.select("title", "price"), f"{landing}/{PAGES}")
    land(records.select(*search.BOOK_COLUMNS), f"{landing}/{SEARCHES}")

    titles = (cards.select("request_id", "pos", "title").unionByName(records.select("request_id", "pos", "title"))
              .groupBy("request_id").agg(F.array_sort(F.collect_list(F.struct("pos", "title")))["title"].alias("titles")))
    outcome = (F.when(F.col("status").isNull(), "no_response").when(F.col("status") != 200, "http_error")
               .when(F.col("titles").isNull(), "no_records").otherwise("landed"))
    return answers.join(titles, "request_id", "left").select(
        "source", "request", "day", "attempts", outcome.alias("outcome"),
        F.coalesce("titles", F.array().cast("array<string>")).alias("titles"))
