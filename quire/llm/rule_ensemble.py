"""A quality classifier made of weighted rules.

Small decision trees, each grown on its own share of labelled texts and of
their statistics, propose rules: every path from a root to a node is a
conjunction of thresholds. Logistic regression with a lasso penalty weighs
them and drops most. What stays is compiled into one Spark column expression
that scores every text next to its statistics.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.samples import in_fold, training_labels
from quire.llm.text_statistics import RULE_STATISTICS, with_statistics
from quire.session import prepare, stored

#: Labelled texts to learn from, at most about.
LABELLED_ROWS = 20_000
TREES, DEPTH, LEAST_ROWS = 40, 3, 5
PENALTY, STEPS = 0.001, 300

Rule = tuple[tuple[int, bool, float], ...]  # (statistic, above, threshold)


def _covers(rule: Rule, x: np.ndarray) -> np.ndarray:
    held = np.ones(len(x), bool)
    for k, above, threshold in rule:
        held &= (x[:, k] > threshold) == above
    return held


def _split(x: np.ndarray, y: np.ndarray, columns: np.ndarray) -> tuple[int, float] | None:
    """The threshold that leaves the least Gini impurity."""
    best, found = 1e-9, None
    whole = y.mean() * (1 - y.mean()) * len(y)
    for k in columns:
        for cut in np.unique(np.quantile(x[:, k], np.linspace(0.02, 0.98, 33))):
            right = x[:, k] > cut
            n = int(right.sum())
            if LEAST_ROWS <= n <= len(y) - LEAST_ROWS:
                p, q = y[right].mean(), y[~right].mean()
                gain = whole - n * p * (1 - p) - (len(y) - n) * q * (1 - q)
                if gain > best:
                    best, found = gain, (int(k), float(cut))
    return found


def _paths(x: np.ndarray, y: np.ndarray, columns: np.ndarray, path: Rule = ()) -> set[Rule]:
    if len(path) == DEPTH or not 0 < y.mean() < 1 or not (found := _split(x, y, columns)):
        return set()
    k, cut = found
    right = x[:, k] > cut
    out: set[Rule] = set()
    for above, rows in ((True, right), (False, ~right)):
        own = (*path, (k, above, cut))
        out |= {own} | _paths(x[rows], y[rows], columns, own)
    return out


def _lasso(z: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Weights of logistic regression with a lasso penalty, by accelerated
    proximal gradient steps."""
    w = ahead = np.zeros(z.shape[1] + 1, np.float32)
    z = np.hstack([np.ones((len(z), 1), np.float32), z])
    v = np.ones(z.shape[1], np.float32)
    for _ in range(20):
        v = z.T @ (z @ v)
        v /= np.linalg.norm(v)
    step = 4 * len(y) / np.linalg.norm(z @ v) ** 2
    shrink = np.full(len(w), step * PENALTY, np.float32)
    shrink[0] = 0
    for k in range(STEPS):
        p = 1 / (1 + np.exp(-np.clip(z @ ahead, -30, 30)))
        new = ahead - step * (z.T @ (p - y)) / len(y)
        new = np.sign(new) * np.maximum(np.abs(new) - shrink, 0)
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return float(w[0]), w[1:]


def learn_ensemble(x: np.ndarray, y: np.ndarray) -> tuple[float, list[tuple[float, Rule]]]:
    """The intercept and the weighted rules that tell ``y`` = 1 from 0. Without
    both labels there are no rules, and the intercept says which one is known."""
    if len(y) == 0 or y.min() == y.max():
        return (0.0 if len(y) == 0 else 4.0 if y[0] else -4.0), []
    rng = np.random.default_rng(5)
    rules: set[Rule] = set()
    for _ in range(TREES):
        rows = rng.random(len(y)) < max(0.3, min(1.0, 2000 / len(y)) * 0.7)
        if rows.any():
            rules |= _paths(x[rows], y[rows], rng.permutation(x.shape[1])[:max(3, x.shape[1] // 2)])
    proposed = sorted(rules)
    if not proposed:
        return float(np.log(y.mean() / (1 - y.mean()))), []
    intercept, weights = _lasso(np.stack([_covers(r, x) for r in proposed], axis=1).astype(np.float32),
                                y.astype(np.float32))
    return intercept, [(float(w), r) for w, r in zip(weights, proposed, strict=True) if abs(w) > 1e-4]


def score_column(intercept: float, rules: list[tuple[float, Rule]]) -> Column:
    """The ensemble as one Spark expression, between 0 and 1."""
    names = list(RULE_STATISTICS)
    total = F.lit(intercept)
    for weight, rule in rules:
        held = reduce(and_, ((F.col(names[k]) > t) if above else (F.col(names[k]) <= t) for k, above, t in rule))
        total = total + F.when(held, weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def score_quality(documents: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0) -> DataFrame:
    """The quality of every row of ``documents`` (``doc_id``, ``text``; others
    are ignored), learned from ``labels`` (``doc_id``, ``quality``) outside
    the fold ``fold`` of ``folds``.

    Returns ``doc_id``, ``held_out`` (whether it is in that fold), ``score``
    (0 to 1, higher is better) and ``predicted`` (1 from 0.3 on). Null and
    empty texts are scored by their statistics, all 0. Repeated rows are scored
    each; a null ``doc_id`` is never held out.
    """
    prepare(documents.sparkSession)
    counted = stored(with_statistics(documents.select("doc_id", "text")), "text-statistics")
    counted = counted.withColumns({k: F.expr(v) for k, v in RULE_STATISTICS.items()})
    sample = training_labels(labels, "quality", in_fold("doc_id", folds, fold), LABELLED_ROWS)
    known = counted.join(sample, "doc_id").select("doc_id", *RULE_STATISTICS, "label").toPandas().sort_values("doc_id")
    intercept, rules = learn_ensemble(known[list(RULE_STATISTICS)].to_numpy(float), known["label"].to_numpy(float))
    return (counted.select("doc_id", in_fold("doc_id", folds, fold).alias("held_out"),
                           score_column(intercept, rules).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def quality_score_report(spark, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    from quire.sources.tables import read_table
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
