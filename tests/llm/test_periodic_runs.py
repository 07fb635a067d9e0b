"""Periodic runs against a direct search of every period."""

import random

import numpy as np

from quire.llm.periodic_runs import _found, find_periodic_runs


def direct(words):
    """Runs as (start, length, period), and the words that stay."""
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(12, 2 * period):
                runs.setdefault((start, end + period), period)
            start = end + 1
    found = sorted(((s, e - s, p) for (s, e), p in runs.items()), key=lambda r: (r[0], r[2]))
    gone = {k for s, n, p in found for k in range(s + p, s + n)}
    return found, " ".join(w for k, w in enumerate(words) if k not in gone)


def random_words(rng):
    size, kind = rng.randint(0, 70), rng.random()
    if kind < 0.3:
        return [rng.choice("ab") for _ in range(size)]
    if kind < 0.5:
        return [rng.choice("abcdefgh") for _ in range(size)]
    if kind < 0.7:  # Fibonacci words hold the most runs
        a, b = "a", "ab"
        while len(b) < size:
            a, b = b, b + a
        return list(b[:size])
    words = ([rng.choice("abc") for _ in range(rng.randint(1, 12))] * 70)[:size]
    if words and rng.random() < 0.5:
        words[rng.randrange(len(words))] = "x"
    return words * rng.randint(1, 2)


def test_all_runs_are_found():
    rng = random.Random(3)
    for _ in range(400):
        texts = [random_words(rng) for _ in range(rng.randint(0, 4))]
        found = _found([" ".join(t).encode() for t in texts]).to_pylist()
        for words, own in zip(texts, found, strict=True):
            runs, collapsed = direct(words)
            assert [(r["start"], r["length"], r["period"]) for r in own["runs"]] == runs
            assert own["collapsed"] == collapsed


def test_tables(spark):
    long = "one two three " * 40_000
    rows = [(1, None, "x"), (2, "", "y"), (3, " \t\n", None), (None, "a b\n" * 8 + "é", "z"), (3, "a  b\n" * 8 + "é", "z"),
            (4, long, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, collapsed string").withColumnRenamed("collapsed", "_found")
    table = table.withColumns({"runs": table.doc_id, "n.x": table.doc_id})
    found = find_periodic_runs(table)
    assert found.columns == ["doc_id", "text", "_found", "n.x", "runs", "collapsed"]
    found = sorted(found.collect(), key=lambda r: len(r["text"] or ""))
    assert [len(r["runs"]) for r in found] == [0, 0, 0, 1, 1, 1]
    assert [r["collapsed"] for r in found] == ["", "", "", "a b é", "a b é", "one two three"]
    assert tuple(found[3]["runs"][0]) == (0, 16, 2)
    assert tuple(found[5]["runs"][0]) == (0, 120_000, 3)
    assert find_periodic_runs(table.limit(0)).count() == 0


def test_all_words_are_kept_apart_by_text():
    """The same words in two texts are no run across them."""
    assert [len(r["runs"]) for r in _found([b"a b c d e f g", b"a b c d e f g"]).to_pylist()] == [0, 0]
    assert np.array_equal(_found([]).to_pylist(), [])
