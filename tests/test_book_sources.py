"""Jobs that bring several sources together, on small made-up rows and against
plain Python over the given tables."""

import datetime as dt
import hashlib
import json
import os
from collections import defaultdict
from quire.operators.master import book_master

T0 = dt.datetime(2024, 1, 1)
PAGES = "page_id bigint, url string, fetched_at timestamp, status int, html string"
RESPONSES = "response_id bigint, term_id bigint, requested_at timestamp, status int, body string"


def _page(page_id, day, cards, url="https://shop/a", status=200):
    html = "".join(f'<article class="product_pod"><h3><a title="{t}">x</a></h3><p class="price_color">{p}</p></article>'
                   for t, p in cards)
    return page_id, url, T0 + dt.timedelta(days=day), status, html


def _response(response_id, term, day, docs):
    return response_id, term, T0 + dt.timedelta(days=day), 200, json.dumps({"docs": docs})


def test_master_joins_titles_of_all_sources(spark):
    orders = spark.createDataFrame(
        [(1, "Dune", 2, 3.0), (2, " DUNE ", None, 4.0), (3, "Only sold", 1, None), (4, None, 1, 1.0)],
        "order_id bigint, book_title string, quantity int, price double")
    pages = spark.createDataFrame([
        _page(1, 0, [("Dune", "£1")]), _page(2, 1, [("dune", "£9"), ("Dune", "£7")]),
        _page(3, 2, [("Dune", "n/a"), ("Free", "£0")]), _page(4, 3, [("Dune", "£2")], status=500)], PAGES)
    responses = spark.createDataFrame([
        _response(1, 1, 0, [{"key": "w1", "title": "Dune", "author_name": ["B", None, "A"], "first_publish_year": 1970},
                            {"key": "w2", "title": "dune", "first_publish_year": 1965}, {"title": "No key"}]),
        _response(2, 1, 1, [{"key": "w1", "title": "Dune", "author_name": ["b"]}])], RESPONSES)
    got = {r.title: tuple(r)[1:] for r in book_master(orders, pages, responses).collect()}
    assert got == {
        "dune": (2, 2, 6.0, 7.0, 2, ["A", "B", "b"], 1965),
        "only sold": (1, 1, 0.0, None, 0, [], None),
        "free": (0, 0, 0.0, 0.0, 0, [], None)}
