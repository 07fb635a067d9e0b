"""Odd values that must not end a job or lose rows. All inputs are made up."""

import datetime as dt
import http.client
import os
import time

import pytest
from pyspark.sql import functions as F

from quire.functions import html
from quire.plans import books, sinks
from quire.sources import search
from quire.sources.fetch import fetch_one
from quire.storage import ObjectStore, filesystem, qualified

DOC = '{"docs":[{"key":"/works/1","title":"T","first_publish_year":%s,"author_name":%s}]}'


@pytest.mark.parametrize("body, outcome, year, authors", [
    (DOC % ("1999", '["A","B"]'), "ok", 1999, ["A", "B"]),
    (DOC % ('"n.d."', '["A"]'), "ok", None, ["A"]),
    (DOC % ("1999", '"A"'), "ok", 1999, None),
    (DOC % ("99999999999", '["A"]'), "ok", None, ["A"]),
    (DOC % ("1999", '["A"]') + '{"x":1}', "malformed", None, None),
    (DOC % ("1999", '["A"]') + " trailing }", "malformed", None, None),
    (DOC % ("1999", '["A"]') + "] }", "malformed", None, None),
    ((DOC % ("1999", '["A"]')).replace('"', "'"), "malformed", None, None),
    ((DOC % ("1999", '["A"]'))[:-3], "malformed", None, None),
    ("[1]", "malformed", None, None),
    ("{}", "no_docs", None, None),
])
def test_search_bodies(spark, body, outcome, year, authors):
    rows = spark.createDataFrame([(1, 1, 200, body)], "response_id long, term_id long, status int, body string")
    row = search.parsed_responses(rows).first()
    assert row["outcome"] == outcome
    if outcome == "ok":
        assert (row["docs"][0]["key"], row["docs"][0]["first_publish_year"], row["docs"][0]["author_name"]) == (
            "/works/1", year, authors)


def test_unknown_section_in_page():
    card = ('<article class="product_pod"><h3><a title="Book">B</a></h3><p class="price_color">£5.00</p></article>')
    assert [c[1] for c in html.product_cards(f"<![foo bar]>{card}<![x")] == ["Book"]


def test_fetch_errors():
    calls = []

    def cut_off(request, timeout):
        calls.append(1)
        raise http.client.IncompleteRead(b"")

    def no_address(request, timeout):
        raise ValueError("unknown url type: 'x'")

    response, error, attempts = fetch_one({}, cut_off, 1, 2, 0)
    assert response is None and "IncompleteRead" in error and attempts == 3 == len(calls)
    assert fetch_one({}, no_address, 1, 2, 0)[2] == 1


def test_missing_order_table(spark, tmp_path):
    assert books.snapshot_sales_table(spark, str(tmp_path)).count() == 0


def test_partitioned_table_read():
    asked = {}

    class Session:  # stands in for a session; no database is opened
        class read:
            @staticmethod
            def jdbc(url, table, **options):
                asked.update(options)

    sinks.JdbcTable("jdbc:x", "sales", partitions=4).read(Session, "order_id", 1, 100)
    assert (asked["column"], asked["lowerBound"], asked["upperBound"], asked["numPartitions"]) == ("order_id", 1, 100, 4)


def test_object_store_settings(spark):
    # Made-up keys.
    store = ObjectStore("http://store.example:9000", "user", "word", path_style=True)
    assert store.spark_options() == {
        "spark.hadoop.fs.s3a.endpoint": "http://store.example:9000", "spark.hadoop.fs.s3a.access.key": "user",
        "spark.hadoop.fs.s3a.secret.key": "word", "spark.hadoop.fs.s3a.path.style.access": "true"}
    assert store.arrow_options() == {
        "endpoint_override": "store.example:9000", "scheme": "http", "access_key": "user", "secret_key": "word",
        "force_virtual_addressing": False}
    fs, inner = filesystem("s3a://bucket/raw", store)
    assert (fs.type_name, inner) == ("s3", "bucket/raw")
    assert filesystem(qualified(spark, "/tmp/x"))[1] == "/tmp/x"
    assert os.path.isabs(filesystem(qualified(spark, "x"))[1])
