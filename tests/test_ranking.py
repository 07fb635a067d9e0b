"""Ranking of books for searches, against the formula in plain Python. All
books and searches here are made up."""

import collections
import datetime as dt
import json
import math
import random
import unicodedata

import regex

from quire.operators.ranking import rank_books

WORDS = "red blue river night stone café ÉTÉ 7 winter's sea-side Œuvre data".split()


def _words(text):
    return regex.findall(r"[\p{L}\p{Nd}]+", unicodedata.normalize("NFC", text).lower())


def test_scores_and_ranks(spark):
    rng, when = random.Random(8), dt.datetime(2024, 1, 1)
    titles = sorted({" ".join(rng.choices(WORDS, k=rng.randint(1, 6))) for _ in range(120)})
    authors = {t: rng.choices(["Ann River", "Bo Stone", "Café Noir"], k=2) for t in titles[::3]}
    card = '<article class="product_pod"><h3><a title="{}">x</a></h3><p class="price_color">£1.00</p></article>'
    pages = [(k, "http://a/b", when, 200, "text/html", "".join(card.format(t) for t in titles[k::4])) for k in range(4)]
    docs = [{"key": f"/works/{k}", "title": t, "author_name": a} for k, (t, a) in enumerate(authors.items())]
    docs.append({"key": "/works/other", "title": "Data not sold here", "author_name": ["Ann River"]})
    responses = [(1, 1, "q", 10, when, 200, json.dumps({"docs": docs}))]
    terms = [(1, "Stone STONE river!", 5, True, when), (2, "café 7", 5, True, when), (3, "", 5, True, when),
             (4, "red", 5, False, when), (5, "unheard", 5, True, when), (6, "s data", 5, True, when)]

    texts = {}
    for title in titles:
        key = unicodedata.normalize("NFC", title).lower()
        texts.setdefault(key, set()).update(authors.get(title, ()))
    texts = {k: _words(" ".join([k, *a])) for k, a in texts.items()}
    mean = sum(map(len, texts.values())) / len(texts)
    having = collections.Counter(w for t in texts.values() for w in set(t))
    want = []
    for term, query, _, enabled, _ in terms:
        scores = {}
        for key, own in texts.items():
            hits = [w for w in set(_words(query)) if w in own and enabled]
            if hits:
                scores[key] = sum(math.log(1 + (len(texts) - having[w] + 0.5) / (having[w] + 0.5)) * 2.2 * own.count(w)
                                  / (own.count(w) + 0.3 + 0.9 * len(own) / mean) for w in hits)
        best = sorted(scores, key=lambda k: (-round(scores[k], 6), k))[:10]
        want += [(term, n, k, round(scores[k], 5)) for n, k in enumerate(best, start=1)]

    found = rank_books(
        spark.createDataFrame(terms, "term_id long, query string, max_results int, enabled boolean, added_at timestamp"),
        spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp, status int, content_type string, html string"),
        spark.createDataFrame(responses, "response_id long, term_id long, query string, max_results int, requested_at timestamp, status int, body string"))
    assert sorted((r.term_id, r.rank, r.title, round(r.score, 5)) for r in found.collect()) == sorted(want)
    assert {w[0] for w in want} == {1, 2, 6} and len(want) == 30
