"""Log-likelihood of texts by a recurrent language model of the same corpus.

Words are anything but ASCII white space, with A-Z lower-cased, and every text
ends with an end mark. Words of all training texts are counted. Common ones get
weights of their own in a gated recurrent network; the others are predicted as
a class of words of one form, and within it by their counts. So every word of
the corpus has a probability, however large the vocabulary grows.

Spark tasks train copies of the network on their shares of the texts. After
each round the copies are averaged, and the next round starts from there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.gated_network import GatedNetwork
from quire.llm.samples import in_fold
from quire.session import prepare, stored

#: Words with more than one in so many of all training tokens have weights of
#: their own, or are sent to the tasks with their counts. Others are joined on.
OWN_WEIGHTS, SENT = 1 << 15, 1 << 19
CLASSES = 64
#: Every training text trains the network in one of so many rounds of like size.
ROUNDS = 6
#: Tokens that a task trains on between two averages, about.
TASK_TOKENS = 1_000_000
#: Networks averaged by one task.
AVERAGED = 16
#: Word numbers, of which there are ``OWN_WEIGHTS`` and one for each form at most.
NUMBER = np.uint16
#: Longer words are known by a digest.
LONGEST = 48

END = b""
_MARK = np.isin(np.arange(256), list(b".,;:!?\"')"))
FORMS = 4

PARTLY = ("struct<n_tokens: bigint, n_known: bigint, base_score: double, within: double, ids: binary, "
          "others: array<struct<word: binary, form: int>>>")


def _words(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]


def _key(word: bytes) -> bytes:
    return word if len(word) <= LONGEST else blake2b(word, digest_size=32).hexdigest().encode()


def _forms(words: list[bytes]) -> np.ndarray:
    """Whether each word ends in a mark, and whether it has letters beyond ASCII."""
    data = np.frombuffer(b"".join([b" ", *words]), np.uint8)
    ends = np.cumsum([len(w) for w in words], dtype=np.int64)
    beyond = np.append(0, np.cumsum(data > 127))
    begins = np.append(0, ends[:-1])[:len(ends)]
    return _MARK[data[ends]] * (ends > begins) + 2 * (beyond[ends + 1] > beyond[begins + 1])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(words := [_key(w) for w in counts], pa.binary()), pa.array(_forms(words), pa.int32()),
             pa.array(counts.values(), pa.int64())], ["word", "form", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column("text"):
            counts.update(_words(text.as_py()))
            if len(counts) > 100_000:
                yield rows(counts)
                counts = Counter()
    yield rows(counts)


class Vocabulary:
    """The words that are sent to the tasks, and what is known of the others.

    ``common``: rows of word, form and count; ``total`` and ``distinct``: all
    training tokens and their distinct words; ``mass``: for each form, counts
    plus one of its words without weights of their own."""

    def __init__(self, common: list[tuple[bytes, int, int]], total: int, distinct: int, mass: np.ndarray):
        common = sorted(common, key=lambda r: (r[2] * OWN_WEIGHTS <= total, r[1], -r[2], r[0]))
        forms, counts = (np.array([r[k] for r in common], np.int64) for k in (1, 2))
        self.own = int((counts * OWN_WEIGHTS > total).sum())
        self.place = {r[0]: k for k, r in enumerate(common)}
        self.unseen, self.mass, self.counts = total + distinct + 1, mass, counts
        self.number = np.where(np.arange(len(common)) < self.own, np.arange(len(common)), self.own + forms)
        self.base = np.log10((counts + 1) / self.unseen)
        self.within = np.where(np.arange(len(common)) < self.own, 0, np.log10((counts + 1) / (mass[forms] + 1)))
        new_form = np.flatnonzero(np.diff(forms[:self.own], prepend=-1))
        size = max(1, -(-self.own // CLASSES))
        self.classes = np.array([k for a, b in pairwise([*new_form, self.own]) for k in range(a, b, size)], np.int64)

    def network(self) -> GatedNetwork:
        return GatedNetwork(self.counts[:self.own].astype(float), self.classes, self.mass)

    def places(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes], np.ndarray]:
        """For the network the number of each word; its place here, or -1; and
        the words that have none, with their forms."""
        def find() -> tuple[np.ndarray, list[bytes]]:
            place = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
            return place, [words[k] for k in np.flatnonzero(place < 0).tolist()]

        place, others = find()
        if max(map(len, others), default=0) > LONGEST:
            words = [_key(w) for w in words]
            place, others = find()
        known, forms = place >= 0, _forms(others)
        number = np.empty(len(words), np.int64)
        number[known] = self.number[place[known]]
        number[~known] = self.own + forms
        return number, place, others, forms


def _numbered(vocabulary: Vocabulary):
    """Texts as word numbers for the network, with what needs no network."""
    def rows(texts: pa.Array) -> pa.Array:
        words, sizes = [], []
        for text in texts:
            own = _words(text.as_py())
            words += own
            sizes.append(len(own))
        number, place, others, forms = vocabulary.places(words)
        ends, owner = np.cumsum(sizes, dtype=np.int64), np.repeat(np.arange(len(texts)), sizes)
        known = place >= 0
        base, within = (np.bincount(owner[known], of[place[known]], len(texts)) for of in (vocabulary.base, vocabulary.within))
        n_known = np.bincount(owner[known], minlength=len(texts))
        ids = [own.tobytes() for own in np.split(number.astype(NUMBER), ends[:-1])] if len(texts) else []
        lists = pa.ListArray.from_arrays(
            pa.array(np.append(0, ends - np.cumsum(n_known)), pa.int32()),
            pa.StructArray.from_arrays([pa.array(others, pa.binary()), pa.array(forms, pa.int32())], ["word", "form"]))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(n_known, pa.int64()), pa.array(base, pa.float64()),
             pa.array(within, pa.float64()), pa.array(ids, pa.binary()), lists],
            ["n_tokens", "n_known", "base_score", "within", "ids", "others"])

    def number(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield rows(texts)
    return number


def _trained(network: GatedNetwork):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, size, total = [], 0, 0
        for ids in chain.from_iterable(b.column("ids") for b in batches):
            texts.append(np.frombuffer(ids.as_py(), NUMBER))
            size += len(texts[-1])
            if size >= TASK_TOKENS:
                network.train(texts)
                texts, size, total = [], 0, total + size
        if texts:
            network.train(texts)
        if total + size:
            yield _row(np.concatenate([w.ravel() for w in network.p.values()]), total + size)
    return train


def _row(weights: np.ndarray, size: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([weights.astype(np.float32).tobytes()], pa.binary()),
                                       pa.array([size], pa.int64())], ["weights", "size"])


def _mean(rows: Iterator[tuple[bytes, int]]) -> tuple[np.ndarray, int]:
    total, size = np.zeros(1), 0
    for weights, own in rows:
        total, size = total + own * np.frombuffer(weights, np.float32).astype(float), size + own
    return total / max(1, size), size


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights, size = _mean((w.as_py(), n.as_py()) for b in batches for w, n in zip(b["weights"], b["size"], strict=True))
    if size:
        yield _row(weights, size)


def _learn(examples: DataFrame, network: GatedNetwork) -> None:
    """Train ``network`` on ``examples`` (``round``, ``ids``)."""
    tokens = (examples.agg(F.sum(F.length("ids"))).first()[0] or 0) // NUMBER().nbytes
    tasks = -(-tokens // (ROUNDS * TASK_TOKENS))
    for k in range(ROUNDS if tokens else 0):
        own = examples.where(F.col("round") == k).coalesce(tasks)
        copies = stored(own.mapInArrow(_trained(network), "weights binary, size bigint"), "networks")
        while (n := copies.count()) > AVERAGED:
            copies = stored(copies.repartition(-(-n // AVERAGED)).mapInArrow(_averaged, copies.schema), "networks")
        weights, size = _mean((r["weights"], r["size"]) for r in copies.collect())
        at = 0
        for name, old in network.p.items() if size else ():
            network.p[name] = weights[at:at + old.size].reshape(old.shape).astype(np.float32)
            at += old.size


def _scored(network: GatedNetwork):
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            found = network.score([np.frombuffer(ids.as_py(), NUMBER) for ids in texts])
            yield pa.array(found / np.log(10), pa.float64())
    return score


def score_texts(documents: DataFrame, folds: int = 7, fold: int = 2) -> DataFrame:
    """How likely each text is, by a model of those outside the fold ``fold``
    of ``folds`` (by ``doc_id``).

    Returns the columns of ``documents`` but ``text``, and ``n_tokens`` (words
    and the end mark), ``n_known`` (those that the training texts have),
    ``train_tokens`` (in all training texts), ``base_score`` (log10 probability
    by word counts alone, plus one each) and ``score`` (by the network).
    Columns of these names are replaced.

    Whole texts are scored; a null or empty one is an end mark. Repeated rows
    count and are scored each. Without training texts scores are 0.
    """
    prepare(documents.sparkSession)
    text = F.col("text").cast("binary").alias("text")
    training = documents.where(~in_fold("doc_id", folds, fold)).select(text)
    counts = stored(training.mapInArrow(_counted, "word binary, form int, n bigint")
                    .groupBy("word").agg(F.max("form").alias("form"), F.sum("n").alias("count")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    mass = np.zeros(FORMS)
    for form, own in (counts.where(F.col("count") * OWN_WEIGHTS <= total).groupBy("form")
                      .agg(F.sum(F.col("count") + 1)).collect()):
        mass[form] = own
    sent = F.col("count") * SENT > total
    vocabulary = Vocabulary([(bytes(r[0]), r[1], r[2]) for r in counts.where(sent).select("word", "form", "count").collect()],
                            total, distinct, mass)
    network = vocabulary.network()
    new = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    own = [c for c in documents.columns if c != "text" and c not in new]
    turn = F.when(~in_fold("doc_id", folds, fold), F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)).cast("int"))
    rows = stored(documents.select(
        F.struct(*[F.col(f"`{c}`") for c in own]).alias("document"), turn.alias("round"),
        F.arrow_udf(_numbered(vocabulary), PARTLY)(text).alias("found"), F.monotonically_increasing_id().alias("row")), "numbered")
    _learn(rows.where("round is not null").select("round", F.col("found.ids").alias("ids")), network)

    others = rows.select("row", F.explode("found.others").alias("other")).select("row", "other.*")
    count = F.coalesce("count", F.lit(0)) + 1
    of_form = F.element_at(F.array(*[F.lit(float(m + 1)) for m in mass]), F.col("form") + 1)
    added = (others.join(counts.where(~sent).select("word", "count"), "word", "left").groupBy("row").agg(
        F.count("count").alias("n_known"), F.sum(F.log10(count / F.lit(float(total + distinct + 1)))).alias("base_score"),
        F.sum(F.log10(count / of_form)).alias("score")))
    rows = rows.select("row", "document", "found.n_tokens", "found.n_known", "found.base_score",
                       (F.arrow_udf(_scored(network), "double")("found.ids") + F.col("found.within")).alias("score"))
    both = {c: rows[c] + F.coalesce(added[c], F.lit(0)) for c in ("n_known", "base_score", "score")}
    return rows.join(added, "row", "left").select(
        *[F.col("document").getField(c).alias(c) for c in own], "n_tokens", both["n_known"].alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), both["base_score"].alias("base_score"), both["score"].alias("score"))


def likelihood_report(spark, data_dir: str) -> DataFrame:
    """How likely every document is by its words alone and by the network."""
    from quire.sources.tables import read_table
    scored = score_texts(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return scored.select("doc_id", in_fold("doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
