"""One run from requests to landed books, with made-up answers in place of the
web: one failing address stops no other."""

import datetime as dt
import json

from quire.plans import sinks
from quire.plans.web_extract import extract_books
from quire.sources.fetch import Response, recorded_transport

DAY = dt.date(2024, 5, 1)
CARD = '<article class="product_pod"><h3><a title="{}">x</a></h3><p class="price_color">£{}</p></article>'
API_BOOKS = "title string, author string, year int, isbn string, publisher string, language string, edition_count int"
SCHEMA = "source string, request string, day date, url string, retries int, answers array<struct<status:int, body:string>>"


def test_requests_to_landing(spark, tmp_path):
    docs = json.dumps({"docs": [{"title": "É, \"B\"", "author_name": ["Ann", "Bo"]}, {"key": "/works/1"}]})
    page = CARD.format("Second", "2.00") + CARD.format("First", "1.50") + CARD.format("Second", "bad")
    rows = [("books", "a", [(500, "oops"), (None, None), (200, page)]), ("books", "b", [(404, page)]),
            ("books", "c", [(200, "<p>closed</p>")]), ("api_books", "7", [(200, docs)]), ("api_books", "8", [(None, None)] * 2)]
    requests = spark.createDataFrame([(s, r, DAY, f"http://shop.example/{r}", len(a) - 1, a) for s, r, a in rows], SCHEMA)
    landing = str(tmp_path / "landing")
    found = {r.request: tuple(r)[3:] for r in extract_books(requests, landing, recorded_transport, backoff=0).collect()}
    assert found == {"a": (3, "landed", ["Second", "First", "Second"]), "b": (1, "http_error", []), "c": (1, "no_records", []),
                     "7": (1, "landed", ["É, \"B\"", ""]), "8": (2, "no_response", [])}
    books = sinks.read_csv(spark, f"{landing}/books", "title string, price double")
    assert sorted(map(tuple, books.collect()), key=str) == [("First", 1.5), ("Second", 2.0), ("Second", None)]

    # The next day all searches fail: their landing stays, that of the pages is replaced.
    def web(request, timeout):
        if request["source"] == "api_books":
            raise ConnectionError("refused")
        return Response(200, "text/html; charset=iso-8859-1", CARD.format("Été", "3").encode("latin-1"))

    found = extract_books(requests.drop("answers", "retries"), landing, web, retries=1, backoff=0).collect()
    assert {r.outcome for r in found if r.source == "api_books"} == {"no_response"}
    assert {r.attempts for r in found if r.source == "api_books"} == {2}
    assert {tuple(r) for r in sinks.read_csv(spark, f"{landing}/books", "title string, price double").collect()} == {("Été", 3.0)}
    assert sinks.read_csv(spark, f"{landing}/api_books", API_BOOKS).where("author = 'Ann, Bo'").count() == 1
