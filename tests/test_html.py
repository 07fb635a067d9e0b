"""HTML card and navigation-link extraction."""

import os
import re
from html.parser import HTMLParser

from quire.functions.html import _PageParser, nav_links, parse, product_cards
from quire.sources import listing
from quire.sources.tables import read_table

# A made-up listing page with the awkward cases of real pages.
PAGE = """<html><body>
<script>var tpl = '<article class="product_pod"><h3><a title="TEMPLATE">x</a></h3></article>';
if (a < b) { go('</div>'); }</script>
<!-- <article class="product_pod"><h3><a title="OLD">o</a></h3></article> -->
<ol>
<li><article class="col product_pod extra"><h3><a href="a" title="Tom &amp; Jerry">Tom...</a></h3>
<div class="product_price"><p class="price_color"> £9.50 </p>
<p class="instock availability">In stock
<form></form></div></article></li>
<li><article class="product_pod"><h3><a href="b">No title attribute</a></h3></article></li>
<li><article class="product_pod"><h3><a href="c" title="Priced">P</a></h3>
<p class="price_color">Â£1,299.00</p></article></li>
</ol></body></html>"""


def test_cards_skip_script_and_comment_and_decode_entities():
    cards = product_cards(PAGE)
    assert [(pos, title) for pos, title, _, _ in cards] == [
        (1, "Tom & Jerry"), (2, None), (3, "Priced")]
    assert cards[0][2] == " £9.50 "
    assert cards[1][2] is None and cards[1][3] is False
    assert cards[2][2] == "Â£1,299.00"


def test_unclosed_element_ends_with_its_parent():
    html = "<div><article class='product_pod'><p class='price_color'>£1.00<span>x</span></div>"
    assert product_cards(html) == [(1, None, "£1.00x", True)]


def test_runs_of_plain_tags_are_read_at_once_and_alike(monkeypatch):
    """The reader leaves only unusual tags to the standard rules, and gives
    the tree that those give for the whole page."""
    standard = []
    rules = HTMLParser.parse_starttag
    monkeypatch.setattr(HTMLParser, "parse_starttag", lambda self, i: standard.append(i) or rules(self, i))
    # A made-up page; the title with an entity and the script are unusual.
    page = ('<ol class="row"><li><h3><a title="Tom &amp; Jerry">Tom &amp; J</a></h3>\n</li><script>"<b>"</script>'
            + '<li class="a b"><p>1 &lt; 2</p><br></li>' * 50 + "</ol>")

    def tree(node):
        return node if isinstance(node, str) else (node.tag, node.attrs, [tree(c) for c in node.children])

    fast = tree(parse(page))
    assert len(standard) == 2
    monkeypatch.setattr(_PageParser, "parse_starttag", HTMLParser.parse_starttag)
    assert fast == tree(parse(page)) and len(standard) > 150


NAV = """<html><head><title>t</title><script>var t="</p><nav><li><a href='x'>no</a>";</script></head>
<body><nav><ul><li><a href="/one">One&nbsp;&amp;  two</a></li>
<li><a href="/b?x=1&amp;y=2"><b>Bold</b>
 text</a><li><a>no href</a><li><a href="">empty</a></ul></nav>
<ul><li><a href="/outside">outside nav</a></li></ul>
<nav><a href="/not-in-li">x</a></nav></body></html>"""


def test_nav_links_inside_li_inside_nav():
    got = [(p, h, " ".join(t.split())) for p, h, t in nav_links(NAV)]
    assert got == [(1, "/one", "One & two"), (2, "/b?x=1&y=2", "Bold text"), (3, "", "empty")]


def _regex_cards(html):
    """Independent extraction for well-formed cards: regular expressions
    over the page with scripts and comments removed."""
    html = re.sub(r"<script.*?</script>|<!--.*?-->", "", html, flags=re.S)
    out = []
    for m in re.finditer(r'<article class="[^"]*\bproduct_pod\b[^"]*">(.*?)</article>', html, re.S):
        card = m.group(1)
        t = re.search(r'<h3><a [^>]*title="([^"]*)"', card)
        p = re.search(r'class="price_color">([^<]*)<', card)
        out.append((t.group(1) if t else None, p.group(1) if p else None))
    return out


def test_cards_of_real_pages_match_regex_extraction(spark):
    import html as htmllib
    pages = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "listing_pages")
    got = {}
    for r in listing.raw_cards(pages).collect():
        got.setdefault(r.page_id, []).append((r.pos, r.title, r.price_text))
    for row in pages.where("status = 200 and html is not null").collect():
        want = [(htmllib.unescape(t) if t else t, htmllib.unescape(p) if p else p)
                for t, p in _regex_cards(row.html)]
        have = [(t, p) for _, t, p in sorted(got.get(row.page_id, []))]
        assert have == want, row.page_id


def test_card_details_rating_and_availability():
    from quire.functions.html import card_details
    # Made-up card with an unclosed availability paragraph followed by a form.
    html = ('<article class="product_pod"><p class="star-rating Four"></p>'
            '<h3><a title="T">t</a></h3><p class="price_color">£1.50</p>'
            '<p class="instock availability"><i></i>\n  In stock\n<form><button>Add</button></form>'
            '</article><article class="product_pod"><p class="star-rating"></p></article>')
    assert card_details(html) == [(1, "T", "£1.50", 4, "\n  In stock\n"), (2, None, None, None, None)]
