"""Jobs without a SQL statement, checked against plain-Python versions of
their rules on the sf0.01 tables and on the odd copy (nulls, repeats)."""

import collections
import json
import math
import os
import unicodedata
import urllib.parse

import pyarrow.parquet as pq
import pytest
from quire.plans import books, sales
from quire.sources import listing

# The Unicode White_Space characters.
WS = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
      + "\u2028\u2029\u202f\u205f\u3000")


def _key(s, nfc=False):
    if s is None:
        return None
    if nfc:
        s = unicodedata.normalize("NFC", s)
    s = s.lower()
    k = " ".join(x for x in "".join(" " if c in WS else c for c in s).split(" ") if x)
    return k or None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder_path(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _rows(folder_path, table):
    return pq.read_table(os.path.join(folder_path, f"{table}.parquet")).to_pylist()


def _ok_docs(folder_path):
    """(response row, pos, doc) for every document of ok responses, parsed
    with the standard json module."""
    out = []
    for r in _rows(folder_path, "search_responses"):
        if r["status"] != 200 or r["body"] is None:
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(body, dict) or not body.get("docs"):
            continue
        for i, d in enumerate(body["docs"], start=1):
            out.append((r, i, d if isinstance(d, dict) else {}))
    return out


def _cards(spark, folder_path):
    pages = spark.read.parquet(os.path.join(folder_path, "listing_pages.parquet"))
    meta = {r["page_id"]: r for r in _rows(folder_path, "listing_pages")}
    return [(c, meta[c.page_id]) for c in listing.cards(pages).collect()]


def test_heavy_products_bounds(spark, folder_path):
    counts = collections.Counter(_key(r["product"]) for r in _rows(folder_path, "txn_input"))
    counts.pop(None, None)
    n = sum(counts.values())
    got = {r.product: r for r in sales.heavy_products(spark, folder_path).collect()}
    for k, c in counts.items():
        if c >= 0.011 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, r in got.items():
        assert abs(r.approx_rows - counts[k]) <= 0.0001 * n
        assert math.isclose(r.share, r.approx_rows / n)


def test_monthly_distinct_ids_within_two_percent(spark, folder_path):
    exact = collections.defaultdict(set)
    for r in sales.publish_transactions(spark, folder_path).select("year", "month", "txn_id").collect():
        if r.year is not None:
            exact[(r.year, r.month)].add(r.txn_id)
    got = {(r.year, r.month): r.approx_ids for r in sales.monthly_distinct_txns(spark, folder_path).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        assert abs(got[k] - len(ids)) <= 0.02 * len(ids)


def test_distinct_titles_within_five_percent(spark, folder_path):
    scraped = {_key(c.title, True) for c, _ in _cards(spark, folder_path) if c.title is not None}
    search = {_key(d.get("title"), True) for _, _, d in _ok_docs(folder_path)
              if d.get("title") is not None}
    scraped.discard(None)
    search.discard(None)
    exact = {"scraped": len(scraped), "search": len(search), "either": len(scraped | search)}
    got = {r.source: r.approx_titles for r in books.approx_distinct_titles(spark, folder_path).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_price_percentiles_rank_error(spark, folder_path):
    groups = collections.defaultdict(list)
    for c, page in _cards(spark, folder_path):
        if c.price is not None:
            site = "/".join(page["url"].split("/")[:3])
            groups[(site, page["fetched_at"].year, page["fetched_at"].month)].append(c.price)
    got = {(r.site, r.year, r.month): r for r in books.price_percentiles(spark, folder_path).collect()}
    assert set(got) == set(groups)
    for k, prices in groups.items():
        prices.sort()
        n = len(prices)
        assert got[k].cards == n
        for q, est in ((0.5, got[k].p50), (0.9, got[k].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == est]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_edition_clusters_union_find(spark, folder_path):
    isbns = collections.defaultdict(set)
    for _, _, d in _ok_docs(folder_path):
        if d.get("key") is None:
            continue
        for i in d.get("isbn") or []:
            if i:
                isbns[d["key"]].add(i)
    parent = {w: w for w in isbns}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_isbn = collections.defaultdict(list)
    for w, s in isbns.items():
        for i in s:
            by_isbn[i].append(w)
    for ws in by_isbn.values():
        for w in ws[1:]:
            a, b = find(ws[0]), find(w)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = collections.defaultdict(list)
    for w in isbns:
        comp[find(w)].append(w)
    want = set()
    for members in comp.values():
        least = min(members, key=lambda s: [ord(ch) for ch in s])
        want |= {(w, least, len(members)) for w in members}
    assert {tuple(r) for r in books.book_edition_clusters(spark, folder_path).collect()} == want


def test_match_scraped_to_search(spark, folder_path):
    scraped = {("/".join(p["url"].split("/")[:3]), c.title) for c, p in _cards(spark, folder_path)
               if c.title is not None}
    first_title, keys = {}, collections.defaultdict(set)
    docs = sorted(((r["requested_at"], r["response_id"], pos, d) for r, pos, d in _ok_docs(folder_path)
                   if d.get("key") is not None and d.get("title") is not None),
                  key=lambda x: x[:3])
    for _, _, _, d in docs:
        first_title.setdefault(d["key"], d["title"])
        k = _key(d["title"], True)
        if k:
            keys[k].add(d["key"])
    want = {(site, t, w, first_title[w]) for site, t in scraped for w in keys.get(_key(t, True), ())}
    got = {tuple(r) for r in books.match_scraped_to_search_books(spark, folder_path).collect()}
    assert got == want


def test_reconcile_order_prices(spark, folder_path):
    latest = {}
    per_fetch = collections.defaultdict(dict)
    for c, p in _cards(spark, folder_path):
        k = _key(c.title)
        if k and c.price is not None:
            d = per_fetch[(p["fetched_at"], p["page_id"])]
            d[k] = min(d.get(k, c.price), c.price)
    for fetch in sorted(per_fetch):
        latest.update(per_fetch[fetch])
    want = set()
    for o in _rows(folder_path, "book_orders"):
        k = _key(o["book_title"])
        if o["price"] is not None and k in latest and abs(o["price"] - latest[k]) > 0.005:
            want.add((o["order_id"], o["book_title"], o["price"], latest[k], o["price"] - latest[k]))
    got = {tuple(r) for r in books.reconcile_order_prices(spark, folder_path).collect()}
    assert {g[:4] for g in got} == {w[:4] for w in want}


def test_repair_titles(spark, folder_path):
    counts = collections.Counter(c.title for c, _ in _cards(spark, folder_path) if c.title is not None)
    want = set()
    for t, n in counts.items():
        repaired = t
        if all(ord(ch) <= 0xFF for ch in t):
            try:
                repaired = t.encode("latin-1").decode("utf-8")
            except UnicodeDecodeError:
                repaired = t
        want.add((t, n, repaired, repaired != t))
    assert {tuple(r) for r in books.repair_mis_decoded_titles(spark, folder_path).collect()} == want


def test_listing_page_validation(spark, folder_path):
    per_page = collections.defaultdict(lambda: [0, 0])
    for c, _ in _cards(spark, folder_path):
        per_page[c.page_id][0] += 1
        per_page[c.page_id][1] += c.price is not None
    want = set()
    for p in _rows(folder_path, "listing_pages"):
        n, priced = per_page.get(p["page_id"], (0, 0))
        want.add((p["page_id"], p["url"], p["status"], n, priced, p["status"] == 200 and n > 0,
                  p["html"] is not None and "Â£" in p["html"]))
    assert {tuple(r) for r in books.listing_page_validation(spark, folder_path).collect()} == want


def test_search_request_urls(spark, folder_path):
    base = "https://search.example/search.json"
    want = {(t["term_id"], t["query"], t["max_results"],
             f"{base}?q={urllib.parse.quote_plus(t['query'], safe='~')}&limit={t['max_results']}")
            for t in _rows(folder_path, "search_terms") if t["enabled"]}
    got = {tuple(r) for r in books.build_search_requests(spark, folder_path, base).collect()}
    assert got == want


def test_search_term_freshness(spark, folder_path):
    ok_ids = {r["response_id"] for r, _, _ in _ok_docs(folder_path)}
    responses = _rows(folder_path, "search_responses")
    as_of = max(r["requested_at"] for r in responses)
    want = set()
    for t in _rows(folder_path, "search_terms"):
        if not t["enabled"]:
            continue
        mine = [r for r in responses if r["term_id"] == t["term_id"]]
        oks = [r["requested_at"] for r in mine if r["response_id"] in ok_ids]
        last = max(oks) if oks else None
        since = sum(1 for r in mine if last is None or r["requested_at"] > last)
        age = None if last is None else round((as_of - last).total_seconds() / 3600, 6)
        want.add((t["term_id"], t["query"], last, since, age))
    got = {(r.term_id, r.query, r.last_ok, r.requests_since_ok,
            None if r.age_hours is None else round(r.age_hours, 6))
           for r in books.search_term_freshness(spark, folder_path).collect()}
    assert got == want
