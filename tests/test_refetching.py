"""The plan of fetches against a direct solver, on made-up pages."""

import datetime as dt
import math
import random

import pytest

from quire.operators.refetching import refetch_plan

SCHEMA = "page_id long, url string, fetched_at timestamp_ntz, status int, content_type string, html string"


def _solve(function, low, high):
    """Where a falling function is zero."""
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if function(middle) > 0 else (low, middle)
    return (low + high) / 2


def test_plan(spark):
    rng, rows, pairs = random.Random(6), [], {}
    for n in range(40):
        url, at, price, chance = f"http://shop.example/{n}", dt.datetime(2024, 1, 1), 100, rng.random() ** 3
        pairs[url], last = [], None
        for _ in range(1 if n < 2 else rng.randint(2, 60)):
            changed = last is not None and rng.random() < chance
            price += changed
            html = f'<article class="product_pod"><h3><a title="{rng.random()}">x</a></h3><p class="price_color">£{price}</p></article>'
            rows.append((len(rows), url, at, 200, "text/html", html))
            if last is not None and at > last:
                pairs[url].append(((at - last).total_seconds() / 86400, changed))
            elif changed:
                price -= 1
                rows[-1] = (*rows[-1][:5], html.replace(f"£{price + 1}", f"£{price}"))
            last = at
            at += dt.timedelta(minutes=rng.choice([0, 7, 1440, 1440, 5000]))
        rows.append((len(rows), url, at, 500, None, "<h1>down</h1>"))
    rows.append((len(rows), "http://shop.example/never", dt.datetime(2024, 1, 1), None, None, None))

    rates = {}
    for url, own in pairs.items():
        still = 1 + sum(t for t, changed in own if not changed)
        rates[url] = _solve(lambda r, own=own, still=still: 1 / math.expm1(r) + sum(
            t / math.expm1(r * t) for t, changed in own if changed) - still, 1e-6, 100)

    def fetches(rate, price):
        if price * rate >= 1:
            return 0.0
        return rate / _solve(lambda x: price * rate - 1 + math.exp(-x) * (1 + x), 1e-9, 700)

    price = _solve(lambda p: sum(fetches(r, p) for r in rates.values()) - len(rates), 1e-9, 1 / min(rates.values()))
    found = {r.url: r for r in refetch_plan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == set(rates)
    for url, rate in rates.items():
        f = fetches(rate, price)
        fresh = f / rate * -math.expm1(-rate / f) if f else 0
        assert tuple(found[url])[1:] == pytest.approx((rate, f, fresh), rel=1e-3), url
    assert sum(r.fetches_per_day for r in found.values()) == pytest.approx(len(rates), rel=1e-3)
    assert refetch_plan(spark.createDataFrame([], SCHEMA)).count() == 0
