"""Quality rules learned as a decision list.

Sequential covering on the statistics of labelled texts: grow a conjunction of
thresholds that singles out bad texts, prune it on texts it hasn't seen, keep
it if it is precise there, take away what it covers, and start again. The
ordered rules become one Spark conditional expression. Spark does all counting;
the Python process only sees counts per statistic and threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.text_statistics import RULE_STATISTICS, with_statistics
from quire.session import prepare, stored

#: Labelled texts to learn from, about; chosen by a hash of their id.
LABELLED_ROWS = 20_000
#: Thresholds tried for each statistic.
THRESHOLDS = 24
MAX_CONDITIONS, MAX_RULES = 4, 12
#: Share of bad texts among those that a rule rejects, on unseen texts.
PRECISION = 0.9
#: Unseen bad texts that a rule has to find, at least.
SUPPORT = 5


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value > self.threshold if self.above else value <= self.threshold


def _all(rule: list[Condition]) -> Column:
    return reduce(and_, (c.column() for c in rule), F.lit(True))


def _gain(p0: int, n0: int, p: int, n: int) -> float:
    """Bits saved on the bad texts that stay covered (FOIL's gain)."""
    return p * (math.log2(p / (p + n)) - math.log2(p0 / (p0 + n0))) if p else 0.0


def _bins(thresholds: dict[str, list[float]]) -> Column:
    """For each statistic, how many of its thresholds a text exceeds."""
    return F.array(*[
        F.struct(F.lit(name).alias("statistic"),
                 sum((F.when(F.col(name) > t, 1).otherwise(0) for t in cuts), F.lit(0)).alias("bin"))
        for name, cuts in thresholds.items()])


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]]) -> tuple[float, Condition | None]:
    """The threshold that best tells bad texts (``bad`` = 1) from good ones."""
    counts = (rows.select("bad", F.explode("bins").alias("x")).groupBy("x.statistic", "x.bin")
              .agg(F.sum("bad").alias("p"), F.sum(1 - F.col("bad")).alias("n")).collect())
    best, found = 0.0, None
    for name, cuts in sorted(thresholds.items()):
        own = {r["bin"]: (r["p"], r["n"]) for r in counts if r["statistic"] == name}
        p0, n0 = (sum(x[k] for x in own.values()) for k in (0, 1))
        low_p = low_n = 0
        for k, cut in enumerate(cuts):
            low_p, low_n = low_p + own.get(k, (0, 0))[0], low_n + own.get(k, (0, 0))[1]
            for above, p, n in ((False, low_p, low_n), (True, p0 - low_p, n0 - low_n)):
                if (gain := _gain(p0, n0, p, n)) > best + 1e-9:
                    best, found = gain, Condition(name, above, cut)
    return best, found


def _prune(rows: DataFrame, rule: list[Condition]) -> tuple[list[Condition], int, int]:
    """The first conditions of ``rule`` that do best on unseen texts, and the
    bad and good texts that they cover there."""
    counts = rows.agg(*[F.sum(F.when(_all(rule[:k]), x).otherwise(0))
                        for k in range(1, len(rule) + 1) for x in (F.col("bad"), 1 - F.col("bad"))]).first()
    scored = []
    for k in range(1, len(rule) + 1):
        p, n = counts[2 * k - 2] or 0, counts[2 * k - 1] or 0
        scored.append(((p - n) / (p + n + 1), k, p, n))
    _, k, p, n = max(scored, key=lambda x: (x[0], -x[1]))
    return rule[:k], p, n


def learn_rules(labelled: DataFrame) -> list[list[Condition]]:
    """Ordered rules that reject bad texts, from the columns of
    ``RULE_STATISTICS``, ``bad`` (0 or 1) and ``doc_id``. No rules come from a
    table that is empty or holds a single label."""
    names = list(RULE_STATISTICS)
    steps = [k / THRESHOLDS for k in range(THRESHOLDS)]
    cuts = labelled.agg(*[F.percentile_approx(c, F.array(*map(F.lit, steps)), 2000) for c in names]).first()
    thresholds = {c: sorted(set(cuts[k] or [])) for k, c in enumerate(names)}
    thresholds = {c: t for c, t in thresholds.items() if t}
    if not thresholds:
        return []
    unseen = F.pmod(F.xxhash64("doc_id", F.lit("prune")), F.lit(3)) == 0
    left, rules = stored(labelled.withColumn("bins", _bins(thresholds)), "binned"), []
    while len(rules) < MAX_RULES:
        grow, prune = left.where(~unseen), left.where(unseen)
        rule: list[Condition] = []
        while len(rule) < MAX_CONDITIONS:
            gain, condition = _best_condition(grow.where(_all(rule)), thresholds)
            if condition is None or gain < 1:
                break
            rule.append(condition)
        if not rule:
            break
        rule, bad, good = _prune(prune, rule)
        if bad < SUPPORT or bad < PRECISION * (bad + good):
            break
        rules.append(rule)
        left = left.where(~_all(rule))
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The rules as one conditional expression: false where the first rule
    that holds rejects the text, true where none holds."""
    out = F.lit(True)
    for rule in reversed(rules):
        out = F.when(_all(rule), F.lit(False)).otherwise(out)
    return out


def apply_quality_rules(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Base checks and learned rules over every row of ``documents``
    (``doc_id``, ``text``; others are ignored), learned from ``labels``
    (``doc_id``, ``quality``: 0 is bad).

    Returns ``doc_id``, the statistics of :func:`with_statistics`,
    ``base_failed`` (under 10 words, or over a fifth of them in repeated
    windows) and ``kept``. Null and empty texts fail the base check. Repeated
    rows are judged each; labels without a text, or null, teach nothing.
    """
    prepare(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    counted = stored(with_statistics(texts), "text-statistics")
    counted = counted.withColumns({k: F.expr(v) for k, v in RULE_STATISTICS.items()})
    marked = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    sample = marked.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(LABELLED_ROWS)
    labelled = stored(counted.join(sample, "doc_id").select(
        "doc_id", *RULE_STATISTICS, F.when(F.col("quality") == 0, 1).otherwise(0).alias("bad")), "labelled")
    rules = learn_rules(labelled)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (counted.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & verdict(rules)))


def quality_rule_report(spark, data_dir: str) -> DataFrame:
    """Word counts, base checks and learned verdict of every document."""
    from quire.sources.tables import read_table
    return apply_quality_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
