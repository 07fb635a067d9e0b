"""Catalogue jobs against plain-Python versions of their rules, computed
from the extracted cards (changes between fetches, price history and the
current catalogue have no SQL statement, because card extraction is HTML)."""

import collections
import os

import pytest

from quire.plans import books
from quire.sources import listing


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    pages = spark.read.parquet(os.path.join(folder, "listing_pages.parquet"))
    meta = {r.page_id: (r.url, r.fetched_at)
            for r in pages.select("page_id", "url", "fetched_at").collect()}
    by_page = collections.defaultdict(list)
    for c in listing.cards(pages).collect():
        by_page[c.page_id].append(c)
    return folder, meta, by_page


def _least_prices(cards, need_price):
    out = {}
    for c in cards:
        if c.title is None or (need_price and c.price is None):
            continue
        if c.title not in out:
            out[c.title] = c.price
        elif c.price is not None:
            out[c.title] = c.price if out[c.title] is None else min(out[c.title], c.price)
    return out


def test_daily_changes(spark, world):
    folder, meta, by_page = world
    by_url = collections.defaultdict(list)
    for p in by_page:
        by_url[meta[p][0]].append((meta[p][1], p))
    want = set()
    for url, fetches in by_url.items():
        fetches.sort()
        for (_, p0), (t1, p1) in zip(fetches, fetches[1:]):
            a, b = _least_prices(by_page[p0], False), _least_prices(by_page[p1], False)
            for t in b:
                if t not in a:
                    want.add((url, t1, t, "added", None, b[t]))
                elif a[t] is not None and b[t] is not None and a[t] != b[t]:
                    want.add((url, t1, t, "price_changed", a[t], b[t]))
            want |= {(url, t1, t, "removed", a[t], None) for t in a if t not in b}
    got = {tuple(r) for r in books.catalogue_daily_changes(spark, folder).collect()}
    assert got == want


def test_price_history_and_periods(spark, world):
    folder, meta, by_page = world
    obs = collections.defaultdict(list)
    for p, cards in by_page.items():
        for t, price in _least_prices(cards, True).items():
            obs[(meta[p][0], t)].append((meta[p][1], p, price))
    changes, periods = set(), set()
    for (url, t), seq in obs.items():
        seq.sort()
        starts = []
        for i, (ft, _, price) in enumerate(seq):
            if i == 0 or price != seq[i - 1][2]:
                changes.add((url, t, ft, price, seq[i - 1][2] if i else None))
                starts.append((ft, price))
        for j, (ft, price) in enumerate(starts):
            periods.add((url, t, ft, starts[j + 1][0] if j + 1 < len(starts) else None, price))
    assert {tuple(r) for r in books.book_price_history(spark, folder).collect()} == changes
    assert {tuple(r) for r in books.book_catalogue_history(spark, folder).collect()} == periods


def test_current_catalogue(spark, world):
    folder, meta, by_page = world
    cat = {}
    for p, cards in by_page.items():
        url, ft = meta[p]
        site = "/".join(url.split("/")[:3])
        for t, price in _least_prices(cards, False).items():
            e = cat.setdefault((site, t), {"latest": None, "first": ft, "last": ft})
            e["first"], e["last"] = min(e["first"], ft), max(e["last"], ft)
            if price is not None and (e["latest"] is None or (ft, p) > e["latest"][:2]):
                e["latest"] = (ft, p, price)
    want = {(s, t, e["latest"][2] if e["latest"] else None, e["first"], e["last"])
            for (s, t), e in cat.items()}
    assert {tuple(r) for r in books.upsert_book_catalogue(spark, folder).collect()} == want


def test_stock_changes(spark, world):
    from quire.functions.html import card_details
    folder, meta, _ = world
    pages = spark.read.parquet(os.path.join(folder, "listing_pages.parquet"))
    avail = {}
    for r in pages.where("status = 200 and html is not null").collect():
        cards = card_details(r.html)
        if not cards:
            continue
        first = {}
        for pos, title, _, _, a in sorted(cards, key=lambda c: c[0]):
            if title is not None and title not in first:
                first[title] = None if a is None else " ".join(a.split()) or None
        avail[r.page_id] = first
    by_url = collections.defaultdict(list)
    for p in avail:
        by_url[meta[p][0]].append((meta[p][1], p))
    want = set()
    for url, fetches in by_url.items():
        fetches.sort()
        for (_, p0), (t1, p1) in zip(fetches, fetches[1:]):
            for t, a in avail[p1].items():
                if t in avail[p0] and avail[p0][t] != a:
                    want.add((url, t1, t, avail[p0][t], a))
    got = {tuple(r) for r in books.catalogue_stock_changes(spark, folder).collect()}
    assert got == want
