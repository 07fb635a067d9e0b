"""Repeating records of pages, against plain Python over marked-up pages."""

from collections import Counter

from pyspark.sql import functions as F

from quire.functions.html import container_paths, product_cards
from quire.plans import books

# Made-up pages with broken markup, hidden markup and a menu that repeats too.
SHOP = """<nav><ul><li>Home<li>About</ul></nav><main><!-- <div>old</div> -->
<div>A &amp; B&nbsp; <b>5</b></p></section></div><script>x = "<div>no</div>"</script><div>Second
 one with more</div><div/></main>"""
ONE = "<main><div>A single card, but a very long one</div></main>"
TIE = "<ul><li><div>x</div></li><li><div>y</div></li></ul>"
SCHEMA = "source string, page_id long, url string, html string"


def test_paths_of_broken_pages():
    assert container_paths(SHOP) == [
        ("nav", 1, 9), ("nav/ul", 1, 9), ("nav/ul/li", 1, 9), ("nav/ul/li/li", 1, 5), ("main", 1, 21), ("main/div", 3, 21)]
    assert container_paths("") == container_paths("</div>text") == []


def test_product_cards_are_found(spark, sf001):
    """Without knowing their class, each page gives as many records as cards."""
    found = books.discover_page_records(spark, sf001).where("source = 'listing_pages'")
    got = dict(map(tuple, found.groupBy("page_id").agg(F.count("*")).collect()))
    pages = spark.read.parquet(f"{sf001}/listing_pages.parquet").where("html is not null").select("page_id", "html")
    cards = {i: len(product_cards(html)) for i, html in pages.collect()}
    assert got == {i: n for i, n in cards.items() if n}
