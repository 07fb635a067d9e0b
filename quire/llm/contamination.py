"""Benchmark passages in training text, by a generalised suffix automaton.

The automaton holds every run of words that occurs in a benchmark item. A
document's words stream through it, and at each word it knows the longest run
ending there that some item contains. Runs of ``WINDOW`` words or more are
hits, as are whole items that are shorter. Words are runs of ASCII letters,
digits and all characters beyond ASCII, with A-Z lower-cased.

Items are dealt to blocks of a bounded number of words. Each block is one pass
over the documents, so a benchmark of any size fits the memory of a task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.columns import unwrapped, wrapped
from quire.session import prepare, stored

WINDOW = 13
#: Words of benchmark items in one automaton, about.
BLOCK_WORDS = 200_000
#: A document is contaminated if passages make up this share of its words.
COVERAGE_PERCENT = 5

_WORD_BYTES = bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
_TABLE = bytes(b if b in _WORD_BYTES else 32 for b in range(256)).lower()
_WORD = re.compile(b"[" + re.escape(_WORD_BYTES) + b"]+")

_SCANNED = "n_words bigint, n_hit bigint, hits binary, items array<bigint>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_TABLE).split()


class SuffixAutomaton:
    """All runs of words of a set of items."""

    def __init__(self, items: list[tuple[int | None, list[bytes]]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[tuple[int, int | None, int]] = []
        for item, words in items:
            last = 0
            for word in words:
                last = self._add(last, word)
                if len(words) >= WINDOW:
                    ends.append((last, item, 0))
            if words and len(words) < WINDOW:
                ends.append((last, item, len(words)))
        self._find_owners(ends)

    def _copy(self, state: int, length: int) -> int:
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        return len(self.next) - 1

    def _add(self, last: int, word: bytes) -> int:
        """The state of the run ending in ``word``, added if it is new."""
        at, new = last, None
        if word not in self.next[last]:
            self.next.append({})
            self.link.append(0)
            self.length.append(self.length[last] + 1)
            new = len(self.next) - 1
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = new
                at = self.link[at]
            if at < 0:
                return new
        found = self.next[at][word]
        if self.length[found] != self.length[at] + 1:
            short = self._copy(found, self.length[at] + 1)
            self.link[found] = short
            while at >= 0 and self.next[at].get(word) == found:
                self.next[at][word] = short
                at = self.link[at]
            found = short
        if new is None:
            return found
        self.link[new] = found
        return new

    def _find_owners(self, ends: list[tuple[int, int | None, int]]) -> None:
        """For each state, the items with a window that ends there, and the
        whole short items that end there with their lengths."""
        n = len(self.next)
        window: list[set] = [set() for _ in range(n)]
        self.short: list[list[tuple[int, int | None]]] = [[] for _ in range(n)]
        for state, item, short in ends:
            if short:
                self.short[state].append((short, item))
            else:
                window[state].add(item)
        order = sorted(range(1, n), key=self.length.__getitem__)
        for state in reversed(order):
            if self.length[self.link[state]] >= WINDOW:
                window[self.link[state]] |= window[state]
        self.owners: list = [()] * n
        for state in order:  # longer runs end in the same last window
            up = self.link[state]
            if self.length[state] >= WINDOW:
                self.owners[state] = self.owners[up] if self.length[up] >= WINDOW else window[state]
            self.short[state] = self.short[state] + self.short[up]

    def scan(self, words: list[bytes], hits: bytearray) -> set:
        """Mark the words of all hits; the items that they come from."""
        step, link, length, short = self.next, self.link, self.length, self.short
        start, found = step[0], set()
        state = run = 0
        for i, word in enumerate(words):
            if not state:
                state = start.get(word, 0)
                run = 1 if state else 0
                if not state:
                    continue
            else:
                to = step[state].get(word)
                while to is None and state:
                    state = link[state]
                    run = length[state]
                    to = step[state].get(word)
                if to is None:
                    run = 0
                    continue
                state = to
                run += 1
            if run >= WINDOW:
                hits[i + 1 - WINDOW:i + 1] = b"\1" * WINDOW
                found |= self.owners[state]
            for long, item in short[state]:
                if long <= run:
                    hits[i + 1 - long:i + 1] = b"\1" * long
                    found.add(item)
        return found


def _scan(items: list[tuple[int | None, bytes]]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton([(i, words_of(t)) for i, t in items])
        for batch in batches:
            total, hit, marks, owners = [], [], [], []
            for text, before, known in zip(*(batch.column(c) for c in ("_bytes", "hits", "items")), strict=True):
                words = words_of(text.as_py() or b"")
                hits = bytearray(before.as_py() or bytes(len(words)))
                found = automaton.scan(words, hits) - {None} | set(known.as_py() or ())
                total.append(len(words))
                hit.append(hits.count(1))
                marks.append(bytes(hits) if hit[-1] else None)
                owners.append(sorted(found))
            keep = [c for c in batch.schema.names if c not in ("n_words", "n_hit", "hits", "items")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keep] + [
                    pa.array(total, pa.int64()), pa.array(hit, pa.int64()), pa.array(marks, pa.binary()),
                    pa.array(owners, pa.list_(pa.int64()))],
                [*keep, "n_words", "n_hit", "hits", "items"])
    return scan


def _with_ids(found: DataFrame, named: DataFrame) -> DataFrame:
    """``found`` with the ids of all copies (``named``: _text, item_id) in
    place of the hashes of texts. Each combination of texts is looked up once."""
    hit = found.where(F.size("items") > 0)
    ids = (hit.select(F.col("items").alias("_texts")).distinct().select("_texts", F.explode("_texts").alias("_text"))
           .join(named, "_text").groupBy("_texts").agg(F.array_sort(F.collect_set("item_id")).alias("_ids")))
    none = F.array().cast("array<bigint>")
    hit = hit.join(ids, F.col("items") == F.col("_texts"), "left").withColumn("items", F.coalesce("_ids", none))
    return found.where(F.size("items") == 0).unionByName(hit.select(*found.columns))


def _without_ids(benchmark: DataFrame) -> DataFrame:
    """``benchmark`` for jobs that only ask what is shared, not with which item."""
    return benchmark.select(F.lit(None).cast("bigint").alias("item_id"), "text")


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` (with ``text``) plus what they share with ``benchmark``
    (``item_id``, ``text``): ``n_words``, ``n_hit`` (words inside shared
    passages), ``items`` (sorted ids of the items they come from),
    ``contaminated`` and ``hits`` (a byte for each word, null without hits).

    Null and empty texts have no words and are clean; items without words match
    nothing. An item with a null id marks words but isn't listed. Repeated rows
    are judged each. An empty benchmark leaves every document clean. Items that
    repeat a text are all listed, but only one copy of the text is scanned for.
    Columns of ``documents`` named like the new ones are replaced; ``_bytes``,
    ``_texts`` and ``_ids`` are working names and left out.
    """
    spark = documents.sparkSession
    prepare(spark)
    items = stored(benchmark.where("text is not null").select(
        F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("binary").alias("text")), "items")
    copied = not items.groupBy("text").agg(F.min("item_id").alias("a"), F.max("item_id").alias("b")).where("a < b").isEmpty()
    if copied:  # each text is scanned for once, under its hash
        named = items.select(F.xxhash64("text").alias("_text"), "item_id").where("item_id is not null").distinct()
        items = items.select(F.xxhash64("text").alias("item_id"), "text")
    items = items.distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + int(size) // (6 * BLOCK_WORDS)
    block = F.pmod(F.xxhash64("text"), F.lit(blocks))
    clash = {"n_words", "n_hit", "hits", "items", "contaminated", "_bytes", "_texts", "_ids"}
    current = documents.select(*[c for c in documents.columns if c not in clash]).withColumns({
        "_bytes": F.col("text").cast("binary"), "n_words": F.lit(0).cast("bigint"), "n_hit": F.lit(0).cast("bigint"),
        "hits": F.lit(None).cast("binary"), "items": F.lit(None).cast("array<bigint>")})
    for k in range(blocks):
        own = [(r[0], bytes(r[1])) for r in items.where(block == k).distinct().collect()]
        current = current.mapInArrow(_scan(own), current.schema)
        if k + 1 < blocks:
            current = stored(current, "passages")
    current = current.drop("_bytes")
    if copied:
        current = _with_ids(stored(current, "passages"), named)
    return current.withColumn(
        "contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= COVERAGE_PERCENT * F.col("n_words")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, hits in zip(batch.column("text"), batch.column("hits"), strict=True):
            text, hits = text.as_py(), hits.as_py()
            if hits:
                data, kept, at = text.encode(), [], 0
                for hit, word in zip(hits, _WORD.finditer(data), strict=True):
                    if hit:
                        kept.append(data[at:word.start()])
                        at = word.end()
                text = b"".join([*kept, data[at:]]).decode()
            texts.append(text)
        k = batch.schema.get_field_index("text")
        yield batch.drop_columns(["hits"]).set_column(k, "text", pa.array(texts, pa.string()))


def cut_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without contaminated ones; from the others, the words of
    shared passages are cut. Other columns stay as they are, except that
    ``n_chars``, if there, follows the new text."""
    found = find_benchmark_passages(wrapped(documents), _without_ids(benchmark)).where("not contaminated")
    kept = found.select("_document", "text", "hits")
    return unwrapped(kept.mapInArrow(_cut, kept.drop("hits").schema), documents.columns,
                     n_chars=F.length("text").cast("bigint"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without contaminated ones; the others stay untouched."""
    return unwrapped(find_benchmark_passages(wrapped(documents), _without_ids(benchmark)).where("not contaminated"), documents.columns)


def contamination_report(spark, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words, hits, and the items."""
    from quire.sources.tables import read_table
    found = find_benchmark_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                                    read_table(spark, data_dir, "benchmark"))
    names = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(names.cast("binary"), 256).alias("items_sha256"), "contaminated")
