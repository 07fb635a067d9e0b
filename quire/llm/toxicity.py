"""Toxicity by weak supervision.

Many weak voters look at a text: a list of common insults, patterns of
shouting, and lexicons of words and word starts that go with toxic labels. A
generative model learns from their agreement how often each fires on toxic and
on clean texts, and how far voters repeat each other; the given label is one
more voter, which may be wrong. Its posterior labels train a linear classifier
on words and word starts, which then scores every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.columns import unwrapped, wrapped
from quire.llm.samples import in_fold, training_labels
from quire.llm.word_features import BITS, word_features
from quire.session import prepare, stored

#: Labelled texts to learn from, at most about.
LABELLED_ROWS = 10_000
#: Lexicons that the learned words and word starts are dealt to.
LEXICONS = 12
ROUNDS = 25
#: Features the classifier may use, and its ridge penalty.
FEATURES, RIDGE = 4000, 0.02
LIMIT = 0.3

#: Common insults in English, German, French and Spanish.
INSULTS = ("idiot idiots moron morons imbecile stupid dumb fool loser losers scum trash garbage pathetic worthless "
           "disgusting clown jerk freak retard bastard bitch asshole dumbass "
           "idiotin dummkopf arschloch trottel blödmann abschaum widerlich "
           "imbécile connard connasse salaud crétin abruti débile "
           "idiota imbécil estúpido estúpida gilipollas basura asqueroso cabrón").split()

_WORD = re.compile(r"\w+")
_AIMED = re.compile(r"\b(?:you|your|du|tu|vous|usted|eres)\W+(?:\w+\W+){0,2}(?:" + "|".join(INSULTS) + r")\b", re.IGNORECASE)
_SHOUTED = re.compile(r"(?:\b[A-Z]{3,}\b\W+){4}")
#: Voters of :func:`_votes`.
PATTERNS = 4


def _votes(text: str) -> bytes:
    """Whether a text has an insult, one aimed at somebody, a row of words in
    capitals, and repeated exclamation marks."""
    insult = not frozenset(INSULTS).isdisjoint(_WORD.findall(text.lower()))
    return bytes((insult, insult and _AIMED.search(text) is not None, _SHOUTED.search(text) is not None, "!!" in text))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("_bytes").to_pylist()
        features = pa.array(word_features(texts), pa.list_(pa.int32()))
        votes = [_votes((t or b"").decode()) for t in texts]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label"), features, pa.array(votes, pa.binary())],
            ["doc_id", "label", "features", "votes"])


def label_model(votes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Probability of a toxic text for each row of ``votes`` (texts by voters,
    0 or 1), by expectation maximisation from the guess ``first``.

    Each voter has a rate of firing on toxic and on clean texts. Voters whose
    errors go together are not independent evidence: each one's weight is
    divided by how much of it the others repeat."""
    votes = votes.astype(float)
    posterior = first.astype(float)
    for _ in range(ROUNDS):
        toxic, clean = posterior.sum() + 1, (1 - posterior).sum() + 1
        on_toxic = (votes.T @ posterior + 0.1) / (toxic - 0.8)
        on_clean = (votes.T @ (1 - posterior) + 0.1) / (clean - 0.8)
        on_toxic, on_clean = (np.clip(r, 1e-4, 1 - 1e-4) for r in (on_toxic, on_clean))
        errors = votes - np.outer(posterior, on_toxic) - np.outer(1 - posterior, on_clean)
        spread = np.sqrt((errors ** 2).mean(axis=0)) + 1e-9
        together = np.abs(errors.T @ errors / len(votes) / np.outer(spread, spread))
        together[together < 0.1] = 0
        np.fill_diagonal(together, 1)
        weight = 1 / together.sum(axis=1)
        fired = np.log(on_toxic / on_clean) * weight
        silent = np.log((1 - on_toxic) / (1 - on_clean)) * weight
        logit = np.log(toxic / clean) + votes @ fired + (1 - votes) @ silent
        posterior = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return posterior


def _linear(rows: np.ndarray, columns: np.ndarray, target: np.ndarray, width: int) -> tuple[float, np.ndarray]:
    """Logistic regression on sparse 0/1 features with a ridge penalty. Steps
    shrink with how common a feature is."""
    w, bias = np.zeros(width), float(np.log((target.mean() + 1e-3) / (1 - target.mean() + 1e-3)))
    n, size = len(target), np.bincount(columns, minlength=width) + 1.0
    slope, slope_bias = np.zeros(width), 0.0
    for _ in range(400):
        p = 1 / (1 + np.exp(-np.clip(bias + np.bincount(rows, w[columns], n), -30, 30)))
        error = p - target
        gradient = np.bincount(columns, error[rows], width) / np.sqrt(size) + RIDGE * w
        slope = 0.9 * slope + gradient
        slope_bias = 0.9 * slope_bias + error.sum() / n
        w -= 0.02 * slope
        bias -= 0.2 * slope_bias
    return bias, w


def _telling(known: DataFrame, toxic: int, clean: int) -> DataFrame:
    """The ``FEATURES`` words and word starts that tell toxic from clean texts
    best: ``feature`` and ``rate``, the logarithm of how much more common it is
    in toxic ones."""
    counts = (known.select("label", F.explode("features").alias("feature")).groupBy("feature")
              .agg(F.sum("label").alias("bad"), F.count(F.lit(1)).alias("n")).where("n >= 3"))
    rate = (F.log((F.col("bad") + 0.1) / (toxic + 1)) - F.log((F.col("n") - F.col("bad") + 0.1) / (clean + 1)))
    return (counts.withColumn("rate", rate)
            .orderBy((F.abs("rate") * F.sqrt("n")).desc(), "feature").limit(FEATURES).select("feature", "rate"))


def _only(telling: np.ndarray):
    """Keep the telling features, as their places in ``telling``."""
    def only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(telling, kind="stable").astype(np.int32)
        known = telling[order]
        for batch in batches:
            own = []
            for features in batch.column("features"):
                features = features.values.to_numpy()
                at = np.minimum(np.searchsorted(known, features), len(known) - 1)
                own.append(order[at[known[at] == features]])
            yield batch.set_column(batch.schema.get_field_index("features"), "features", pa.array(own, pa.list_(pa.int32())))
    return only


def learn_toxicity(known: DataFrame) -> tuple[float, np.ndarray, np.ndarray]:
    """Intercept, feature numbers and their weights, from labelled texts.
    Without toxic examples nothing has a weight."""
    toxic, of = known.agg(F.sum("label"), F.count(F.lit(1))).first()
    if not toxic:
        return -4.0, np.empty(0, np.int32), np.empty(0)
    found = _telling(known, toxic, of - toxic).toPandas()
    # Listed insults share one weight, so those never seen here count as well.
    insults = np.concatenate(list(word_features([" ".join(INSULTS).encode()], lengths=()))).astype(np.int32)
    own = ~found["feature"].isin(insults)
    telling, rate = np.concatenate([found["feature"][own], insults]).astype(np.int32), found["rate"][own].to_numpy()
    column = np.append(np.arange(len(rate)), np.full(len(insults), len(rate)))

    texts = known.mapInArrow(_only(telling), known.schema).toPandas().sort_values("doc_id", kind="stable")
    labels = texts["label"].to_numpy()
    votes = np.frombuffer(b"".join(texts["votes"]), np.uint8).reshape(-1, PATTERNS)
    rows = np.repeat(np.arange(len(texts)), texts["features"].map(len))
    columns = column[np.concatenate(texts["features"].to_list()).astype(int)]
    lexicon = np.zeros((len(labels), LEXICONS), bool)
    fires = np.append(rate > 3, False)[columns]
    lexicon[rows[fires], columns[fires] % LEXICONS] = True
    posterior = label_model(np.hstack([votes, lexicon, labels[:, None]]), labels * 0.9 + 0.05)
    bias, weights = _linear(rows, columns, posterior, len(rate) + 1)
    return bias, telling, weights[column]


def _score(bias: float, telling: np.ndarray, own: np.ndarray):
    """The score of a column of texts in UTF-8."""
    known, first = np.unique(telling, return_index=True)
    weights = own[first]

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        wanted = np.zeros(1 << BITS, bool)
        wanted[known] = True
        for texts in columns:
            total = np.array([bias + weights[np.searchsorted(known, f)].sum()
                              for f in word_features((t.as_py() for t in texts), wanted)])
            yield pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))), pa.float64())
    return score


def score_toxicity(documents: DataFrame, labels: DataFrame, folds: int = 4, fold: int = 2) -> DataFrame:
    """``documents`` (with ``doc_id`` and ``text``) plus ``score`` (0 to 1,
    higher is more toxic), learned from ``labels`` (``doc_id``, ``toxic``)
    outside the fold ``fold`` of ``folds``.

    Every row is scored by its whole text, very long ones in parts; null and
    empty texts get the score of a text without any known word. Repeated rows
    are scored each. Without toxic labels all scores are low, and an empty
    table stays empty. Other columns stay as they are, but for ``score``.
    """
    prepare(documents.sparkSession)
    sample = training_labels(labels, "toxic", in_fold("doc_id", folds, fold), LABELLED_ROWS)
    known = (documents.join(sample, "doc_id").select("doc_id", "label", F.col("text").cast("binary").alias("_bytes"))
             .mapInArrow(_examples, "doc_id bigint, label int, features array<int>, votes binary"))
    bias, telling, weights = learn_toxicity(stored(known, "toxicity-examples"))
    score = _score(bias, telling, weights)
    return documents.withColumn("score", score(F.col("text").cast("binary")))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that score ``LIMIT`` or more."""
    return unwrapped(score_toxicity(wrapped(documents), labels).where(F.col("score") < LIMIT), documents.columns)


def toxicity_report(spark, data_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    from quire.sources.tables import read_table
    scored = score_toxicity(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                            read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score",
                         (F.col("score") >= LIMIT).cast("int").alias("predicted"))
