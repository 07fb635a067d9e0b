"""Near-duplicate documents by HyperMinHash sketches.

Two texts are linked when their sets of word shingles have a Jaccard
similarity of at least 0.75; linked texts, directly or through others, form a
group. The search runs in five steps, each a Spark job over the whole table:

1. Every text gets the fingerprint of its shingle set and a sketch of
   ``BANDS * ROWS`` registers. Texts with equal sets are one *class* from here
   on, so thousands of copies cost as much as one.
2. Registers are cut into bands. Classes that agree in a band are candidates;
   each is tied to one class of the band's bucket, never to all of them. A pair
   at a similarity of 0.75 is missed with a probability of 3 in a million.
3. Connected candidates form clusters. Texts of one template can chain into a
   huge cluster though few of them are alike. A cluster too large for one task
   is therefore split: members that share a band are compared by their sketches,
   and only those that may be alike stay together. What is still too large is
   dealt into blocks, and every pair of blocks is compared in a task of its own,
   so memory stays bounded and no pair is left out.
4. Within a task, sketches rule out most pairs; the others are compared on
   their full shingle sets. Pairs that other links already join are skipped,
   so a task returns fewer links than it has classes.
5. Connected links give each class the least ``doc_id`` of its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from quire.llm.columns import unwrapped, wrapped
from quire.llm.hyperminhash import Sketcher
from quire.llm.shingles import mix, shingle_sets
from quire.operators.clusters import star_components
from quire.session import prepare, stored

BANDS, ROWS = 48, 5
#: Shingles in a block of a large cluster; two blocks meet in a task.
BLOCK_SHINGLES = 1 << 20
#: An estimate this far under the limit is out of reach of a true link. Sketches
#: of sets with at most ``SMALL_SET`` shingles rule nothing out.
ESTIMATE_SLACK = 0.2
SMALL_SET = 64

_SKETCH = "doc_id bigint, text_key bigint, n_shingles bigint, set_hi bigint, set_lo bigint, registers binary"
_LINK = "u bigint, v bigint"


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sketcher = Sketcher(BANDS * ROWS)
    for batch in batches:
        sizes, marks, registers = [], [], []
        for found in shingle_sets(t.as_py() for t in batch.column("text")):
            sizes.append(len(found))
            marks.append(xxh3_128_digest(found))
            registers.append(sketcher.registers(found).tobytes() if len(found) else b"")
        halves = np.frombuffer(b"".join(marks), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
             pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(registers, pa.binary())],
            ["doc_id", "text_key", "n_shingles", "set_hi", "set_lo", "registers"])


def _band_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(band, class_id): a 64-bit key for each band of each class."""
    for batch in batches:
        for part in (batch.slice(k, 2000) for k in range(0, batch.num_rows, 2000)):
            registers = np.frombuffer(b"".join(part.column("registers").to_pylist()), np.uint16)
            registers = registers.reshape(part.num_rows, BANDS, ROWS).astype(np.uint64)
            keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), registers.shape[:2])
            for k in range(ROWS):
                keys = mix(keys * np.uint64(1 << 16) + registers[:, :, k])
            ids = np.repeat(part.column("class_id").to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), pa.array(ids)], ["band", "class_id"])


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.tobytes() for s in shingle_sets(t.as_py() for t in batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("class_id"), pa.array(sets, pa.binary())], ["class_id", "shingles"])


class _Members:
    """Classes that meet in a task. With two blocks at hand only pairs across
    them are compared; pairs that other links already join are skipped."""

    def __init__(self, rows: pd.DataFrame, percent: int):
        self.ids, self.block = rows["class_id"].to_numpy(), rows["block"].to_numpy()
        self.sizes = rows["n_shingles"].to_numpy()
        self.registers = np.frombuffer(b"".join(rows["registers"]), np.uint16).reshape(len(rows), -1)
        self.group = np.arange(len(rows))
        self.percent = percent
        self._across = len(np.unique(self.block)) > 1
        self._sketcher = Sketcher(BANDS * ROWS)

    def candidates(self, a: int) -> np.ndarray:
        """Later members that sizes and sketches allow a link with ``a``."""
        sizes, rest = self.sizes, slice(a + 1, None)
        fits = ((100 * np.minimum(sizes[rest], sizes[a]) >= self.percent * np.maximum(sizes[rest], sizes[a]))
                & (self.group[rest] != self.group[a]))
        if self._across:
            fits &= self.block[rest] != self.block[a]
        other = np.flatnonzero(fits) + a + 1
        if len(other) and sizes[a] > SMALL_SET:
            likely = self._sketcher.similarity(self.registers[a], self.registers[other])
            other = other[likely >= self.percent / 100 - ESTIMATE_SLACK]
        return other

    def join(self, a: int, others: np.ndarray) -> Iterator[tuple[int, int]]:
        """Links of ``a`` with one member of each group among ``others``."""
        groups, first = np.unique(self.group[others], return_index=True)
        self.group[np.isin(self.group, groups)] = self.group[a]
        for b in others[first]:
            yield int(self.ids[a]), int(self.ids[b])


def _likely_links(rows: pd.DataFrame, percent: int) -> Iterator[tuple[int, int]]:
    """Links that join the members which may be alike by their sketches."""
    members = _Members(rows, percent)
    for a in range(len(rows) - 1):
        yield from members.join(a, members.candidates(a))


def _links(rows: pd.DataFrame, percent: int) -> Iterator[tuple[int, int]]:
    """Links that join the members which are alike by their shingles."""
    members = _Members(rows, percent)
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes = members.sizes
    starts = np.concatenate(([0], np.cumsum(sizes)))
    mine = np.zeros(numbers.max() + 1, bool)
    for a in range(len(rows) - 1):
        other = members.candidates(a)
        if not len(other):
            continue
        own = numbers[starts[a]:starts[a + 1]]
        mine[own] = True
        held = np.concatenate([numbers[starts[b]:starts[b + 1]] for b in other])
        begins = np.concatenate(([0], np.cumsum(sizes[other])[:-1]))
        common = np.add.reduceat(mine[held].astype(np.int64), begins)
        mine[own] = False
        yield from members.join(a, other[100 * common >= percent * (sizes[a] + sizes[other] - common)])


def _compare(links, percent: int):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, cluster in rows.groupby("cluster", sort=False):
            if len(cluster) > 1:
                found += links(cluster, percent)
        return pd.DataFrame(found, columns=["u", "v"], dtype="int64")
    return compare


def _bands(classes: DataFrame) -> DataFrame:
    return (classes.where("n_shingles > 0").select("class_id", "registers")
            .mapInArrow(_band_batches, "band bigint, class_id bigint"))


def _with_centers(links: DataFrame) -> DataFrame:
    """(class_id, cluster) of all that ``links`` connect."""
    least = stored(star_components(links), "clusters")
    return least.select(F.col("u").alias("class_id"), F.col("v").alias("cluster")).unionByName(
        least.select(F.col("v").alias("class_id"), F.col("v").alias("cluster")).distinct())


def _clusters(bands: DataFrame) -> DataFrame:
    """(class_id, cluster) of the classes that share a band with another."""
    centers = (bands.groupBy("band").agg(F.min("class_id").alias("v"), F.max("class_id").alias("_last"))
               .where("v < _last").select("band", "v"))
    return _with_centers(bands.join(centers, "band").where("class_id > v")
                         .select(F.col("class_id").alias("u"), "v").distinct())


def _split(members: DataFrame, percent: int) -> DataFrame:
    """``members`` with clusters too large for one task split up: only members
    that share a band and may be alike by their sketches stay connected. Those
    that are like no other are left out."""
    large = stored(members.groupBy("cluster").agg(F.sum("n_shingles").alias("_weight"))
                   .where(F.col("_weight") > BLOCK_SHINGLES).select("cluster"), "large-clusters")
    if large.isEmpty():
        return members
    wide = stored(members.join(large, "cluster"), "large-members")
    buckets = _bands(wide).select("class_id", F.col("band").alias("cluster"), F.lit(BANDS * ROWS).alias("weight"))
    likely = (_tasks(buckets).join(wide.select("class_id", "n_shingles", "registers"), "class_id")
              .groupBy("task", "low", "high").applyInPandas(_compare(_likely_links, percent), _LINK))
    parts = wide.drop("cluster").join(_with_centers(likely), "class_id")
    return members.join(large, "cluster", "left_anti").unionByName(parts)


def _tasks(members: DataFrame) -> DataFrame:
    """Deal clusters of two or more to tasks by their ``weight``: small ones
    share a task, large ones are cut into blocks, with a task for every pair
    of blocks."""
    clusters = (members.groupBy("cluster").agg(F.sum("weight").alias("_weight"), F.count(F.lit(1)).alias("_size"))
                .where("_size > 1"))
    tasks = 1 + (clusters.agg(F.sum("_weight")).first()[0] or 0) // BLOCK_SHINGLES
    clusters = clusters.select("cluster", F.ceil(F.col("_weight") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = members.drop("weight").join(clusters, "cluster").withColumn(
        "block", F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int"))
    one = dealt.where("blocks = 1").select(
        "*", F.lit(-1).cast("bigint").alias("task"), F.pmod(F.xxhash64("cluster"), F.lit(tasks)).cast("int").alias("low"),
        F.lit(0).alias("high"))
    many = (dealt.where("blocks > 1")
            .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("_other"))
            .select(*dealt.columns, F.col("cluster").alias("task"), F.least("block", "_other").alias("low"),
                    F.greatest("block", "_other").alias("high")))
    return one.unionByName(many)


def _class_sets(keyed: DataFrame, rows: DataFrame, members: DataFrame) -> DataFrame:
    """(class_id, shingles) of ``members``, each from one text. Rows that repeat
    an id with its text are reduced to one before they are hashed."""
    own = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_text"))
    wanted = members.select("class_id", "_doc", "_text")
    repeated = stored(rows.where("n_shingles > 0").groupBy("doc_id", "text_key").agg(F.count(F.lit(1)).alias("_copies"))
                      .where("_copies > 1").join(wanted, own).select("class_id"), "repeated")
    if repeated.isEmpty():
        texts = keyed.join(wanted, own).select("class_id", "text")
    else:
        once = keyed.join(wanted.join(repeated, "class_id", "left_anti"), own).select("class_id", "text")
        many = keyed.join(wanted.join(repeated, "class_id"), own)
        texts = once.unionByName(many.groupBy("class_id").agg(F.first("text").alias("text")))
    return texts.mapInArrow(_set_batches, "class_id bigint, shingles binary")


def near_duplicate_groups(documents: DataFrame, percent: int = 75) -> DataFrame:
    """The near-duplicate group of every row of ``documents`` (columns
    ``doc_id`` and ``text``; others are ignored).

    Returns one row per input row: ``doc_id``, ``text_key`` (a 64-bit hash of
    the text), ``n_shingles`` (size of its shingle set), ``group`` (a number for
    its group, null without shingles), ``component_id`` (the least ``doc_id``
    of the group) and ``kept`` (``doc_id`` equals ``component_id``). A null, empty or blank text has no shingles and is
    linked with nothing. Rows that repeat a ``doc_id`` are grouped by their own
    texts. A null ``doc_id`` counts for a group only if it has no other, and is
    then kept. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    prepare(spark)
    keyed = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                             F.xxhash64("text").alias("text_key"),
                             F.col("text").cast("binary").alias("text"))
    rows = stored(keyed.mapInArrow(_sketch_batches, _SKETCH), "sketches")
    filled = rows.where("n_shingles > 0")
    classes = stored(
        filled.groupBy("set_hi", "set_lo")
        .agg(F.min("doc_id").alias("least_doc"), F.first("n_shingles").alias("n_shingles"),
             F.min(F.struct("doc_id", "text_key", "registers")).alias("_of"))
        .select(F.monotonically_increasing_id().alias("class_id"), "set_hi", "set_lo", "least_doc", "n_shingles",
                F.col("_of.doc_id").alias("_doc"), F.col("_of.text_key").alias("_text"), "_of.registers"), "classes")

    members = stored(_clusters(stored(_bands(classes), "bands")).join(classes, "class_id").select(
        "class_id", "cluster", "n_shingles", "registers", "_doc", "_text"), "members")
    members = _split(members, percent)
    links = (_tasks(members.select("class_id", "cluster", "n_shingles", "registers", F.col("n_shingles").alias("weight")))
             .join(_class_sets(keyed, rows, members), "class_id")
             .groupBy("task", "low", "high").applyInPandas(_compare(_links, percent), _LINK))

    groups = star_components(links).select(F.col("u").alias("class_id"), F.col("v").alias("group"))
    grouped = (classes.select("class_id", "set_hi", "set_lo", "least_doc").join(groups, "class_id", "left")
               .withColumn("group", F.coalesce("group", "class_id")))
    least = grouped.groupBy("group").agg(F.min("least_doc").alias("component_id"))
    found = grouped.join(least, "group").select("set_hi", "set_lo", "group", "component_id")
    out = filled.join(found, ["set_hi", "set_lo"]).select("doc_id", "text_key", "n_shingles", "group", "component_id")
    alone = rows.where("n_shingles = 0").select("doc_id", "text_key", "n_shingles", F.lit(None).cast("bigint").alias("group"),
                                              F.col("doc_id").alias("component_id"))
    return out.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each near-duplicate group, that of the
    least ``doc_id``. Texts without words are no duplicates and stay. Of rows
    that repeat an id, the one whose text has the least hash is taken."""
    groups = stored(near_duplicate_groups(documents).where("kept and group is not null")
                    .groupBy("group", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("copies")), "kept-texts")
    first = stored(groups.groupBy("group").agg(F.min(F.struct("doc_id", "text_key", "copies")).alias("of"))
                   .select(F.col("of.doc_id").alias("_doc"), F.col("of.text_key").alias("_text"), "of.copies"), "survivors")
    first = first.withColumnRenamed("copies", "_copies")
    marked = wrapped(documents).join(
        first, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_text")), "left")
    blank = F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\x0c\r")) == ""
    kept = marked.where(blank | (F.col("_copies") == 1))
    if not first.where("_copies > 1").isEmpty():
        kept = kept.unionByName(marked.where(~blank & (F.col("_copies") > 1)).dropDuplicates(["_doc", "_text"]))
    return unwrapped(kept, documents.columns)


def near_duplicate_report(spark, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the table ``documents``."""
    from quire.sources.tables import read_table
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).drop("text_key", "group")
