"""The language model: exact counts against plain Python, gradients against
differences, and whether it learns."""

import collections
import math
import random
import resource
import zlib

import numpy as np
import pytest

from quire.llm import language_model
from quire.llm.gated_network import GatedNetwork


def small_network():
    network = GatedNetwork(np.array([5.0, 3, 2, 2, 1]), np.array([0, 2]), np.array([4.0, 1]))
    rng = np.random.default_rng(2)
    network.p = {k: v + rng.normal(0, 0.3, v.shape) for k, v in network.p.items()}
    return network


def test_probabilities_add_up():
    network = small_network()
    texts = [np.array([3, 1, k]) for k in range(7)]
    whole = network.score([np.array([3, 1])])[0]
    assert np.exp(network.score(texts) - whole).sum() == pytest.approx(1, abs=1e-5)
    assert network.score([np.arange(7), np.array([2])])[1] == pytest.approx(network.score([np.array([2])])[0], abs=1e-6)


def test_gradients(monkeypatch):
    network = small_network()
    words = np.random.default_rng(4).integers(0, 7, (9, 3))
    words[0] = words[4, 1] = network.start
    h = np.zeros((3, 24))

    def loss():
        total, state = 0.0, h
        for now, after in zip(words[:-1], words[1:], strict=True):
            state = network._step(now, state * (now != network.start)[:, None])[0]
            asked = after != network.start
            total -= network._outputs(state[asked], after[asked]).sum()
        return total / 3

    found = {}
    monkeypatch.setattr(network, "_change", lambda name, rows, g, seen: found.update({name: (rows, g)}))
    network._learn(words, h, {})
    rng = np.random.default_rng(5)
    for name, (rows, gradient) in found.items():
        whole = np.zeros(network.p[name].shape)
        whole[rows] = gradient
        for _ in range(12):
            at = tuple(rng.integers(0, n) for n in whole.shape)
            old = network.p[name][at]
            network.p[name][at] = old + 1e-5
            more = loss()
            network.p[name][at] = old - 1e-5
            less = loss()
            network.p[name][at] = old
            assert whole[at] == pytest.approx((more - less) / 2e-5, abs=1e-4), name


def test_training_reuses_memory():
    """Arrays of one step stay in the process for the next one, instead of being paged in each time."""
    network = GatedNetwork(np.ones(2000), np.arange(0, 2000, 50), np.ones(4))
    texts = [np.random.default_rng(k).integers(0, 2000, 400) for k in range(200)]
    network.train(texts)
    before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
    network.train(texts)
    assert resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before < 5000


def test_counts_and_learning(spark, monkeypatch):
    """Sentences of one grammar: counts are exact, and the network finds held-out ones likelier than counts alone do."""
    monkeypatch.setattr(language_model, "SENT", 1 << 7)
    monkeypatch.setattr(language_model, "OWN_WEIGHTS", 1 << 6)
    monkeypatch.setattr(language_model, "AVERAGED", 1)
    rng = random.Random(1)
    rows = [(k, " ".join(f"The {rng.choice(('cat', 'dog'))} saw {rng.choice('abcdef')}{rng.randrange(60)}." for _ in range(rng.randint(5, 40))), k)
            for k in range(400)]
    rows += [(1000, None, 1), (1001, "", 2), (1002, " \n ", 3), (None, "The é " + "x" * 100, 4), (5, "The é " + "x" * 100, 5),
             (5, "The é " + "x" * 100, 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, score long").withColumn("row", language_model.F.lit(1))
    found = language_model.score_texts(table).collect()
    assert len(found) == len(rows)

    def out(i):
        return i is not None and zlib.crc32(str(i).encode()) % 7 == 2

    tokens = [[*(t or "").lower().encode().split(), b""] for _, t, _ in rows]
    counts = collections.Counter(w for (i, *_), own in zip(rows, tokens, strict=True) if not out(i) for w in own)
    total = sum(counts.values())
    want = sorted((str(i), len(own), sum(counts[w] > 0 for w in own), total,
                   round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), 6))
                  for (i, *_), own in zip(rows, tokens, strict=True))
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in found) == want
    assert {r["row"] for r in found} == {1}
    held = [r for r in found if out(r["doc_id"]) and r["n_tokens"] > 5]
    assert len(held) > 30 and all(r["score"] > r["base_score"] for r in held)
    assert language_model.score_texts(table.limit(0)).count() == 0


def test_every_training_text_trains(spark, monkeypatch):
    """The network is trained on each token outside the fold once, and on no other."""
    trained = []
    learn = language_model._learn
    monkeypatch.setattr(language_model, "_learn", lambda examples, network: (
        trained.extend((r["round"], len(r["ids"])) for r in examples.collect()), learn(examples, network)))
    rows = [(k, " ".join(["word"] * (k % 9))) for k in range(300)]
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).first()
    sizes = [k % 9 + 1 for k, _ in rows if zlib.crc32(str(k).encode()) % 7 != 2]
    width = language_model.NUMBER().nbytes
    assert sorted(n for _, n in trained) == sorted(width * n for n in sizes)
    assert {r for r, _ in trained} == set(range(language_model.ROUNDS))
    assert sum(n for _, n in trained) == width * found["train_tokens"]
