"""Main text of web pages by a recurrent block labeller.

A page is a sequence of blocks. Each becomes a vector of the tags around it,
its hashed words and a few measures. A bidirectional LSTM reads the sequence
both ways, so the label of a block depends on the whole page. It learns from
pages that say themselves what is what (``article``, ``main``, ``nav``,
``footer`` and so on), with those tags hidden half of the time, and then labels
pages with and without them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.html_blocks import Block, blocks_of
from quire.session import prepare

#: Windows of pages to learn from, at most, and the longest of them in blocks.
SAMPLE_WINDOWS, WINDOW_BLOCKS = 600, 200
UNITS, EPOCHS, BATCH = 12, 14, 32
PATH_SIZE, WORD_SIZE, MEASURES = 96, 32, 4
SIZE = PATH_SIZE + WORD_SIZE + MEASURES

_MAIN = frozenset(("article", "main"))
_OTHER = frozenset("nav header footer aside form menu dialog ad ads advert advertisement banner cookie notice sidebar "
                   "comment comments comment-list respond promo share social related breadcrumb newsletter popup".split())
_TELLING = _MAIN | _OTHER


@lru_cache(100_000)
def _path_vector(path: tuple[str, ...], hidden: bool) -> np.ndarray:
    out = np.zeros(PATH_SIZE, np.float32)
    for label in path:
        for name in label.split():
            if not (hidden and name in _TELLING):
                out[zlib.crc32(name.encode()) % PATH_SIZE] = 1
    return out


def _vectors(blocks: list[Block], first: int = 0, of: int = 0) -> np.ndarray:
    """A vector for each of ``blocks``, which start at block ``first`` of a page
    of ``of`` blocks (default: they are the page)."""
    out = np.zeros((len(blocks), SIZE), np.float32)
    for k, block in enumerate(blocks):
        out[k, :PATH_SIZE] = _path_vector(block.path, False)
        words = block.text.split()
        for word in words:
            out[k, PATH_SIZE + zlib.crc32(word.encode()) % WORD_SIZE] += 1 / len(words)
        size = len(block.text)
        out[k, -MEASURES:] = (np.log1p(size) / 8, min(1, block.link_chars / size), (first + k) / (of or len(blocks)),
                              sum(block.text.count(c) for c in ".,;!?") / size * 10)
    return out


def _own_label(block: Block) -> int:
    """1 for main text, 0 for other text, -1 where the page doesn't say. The
    innermost telling tag decides."""
    for label in reversed(block.path):
        names = set(label.split())
        if names & _OTHER:
            return 0
        if names & _MAIN:
            return 1
    return -1


@dataclass(slots=True)
class Window:
    """Consecutive blocks of a page, to learn from."""
    vectors: np.ndarray
    hidden: np.ndarray  # the tags' part of the vectors without telling tags
    labels: np.ndarray


def _windows(blocks: list[Block]) -> list[Window]:
    """A page as one window or, if it is long, its first and last window and
    those with the most main and the most other text. So the windows of a page
    that tells both apart hold both."""
    labels = np.array([_own_label(b) for b in blocks], np.int8)
    starts = range(0, len(blocks), WINDOW_BLOCKS)
    if len(starts) > 1:
        most = [max(starts, key=lambda s: int((labels[s:s + WINDOW_BLOCKS] == kind).sum())) for kind in (0, 1)]
        starts = sorted({starts[0], starts[-1], *most})
    out = []
    for s in starts:
        own = blocks[s:s + WINDOW_BLOCKS]
        out.append(Window(_vectors(own, s, len(blocks)), np.array([_path_vector(b.path, True) for b in own]),
                          labels[s:s + WINDOW_BLOCKS]))
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with a logistic output for each block."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.p = {f"w{d}": rng.normal(0, 0.1, (SIZE + UNITS, 4 * UNITS)).astype(np.float32) for d in "lr"}
        self.p |= {f"b{d}": np.repeat([0, 1, 0, 0], UNITS).astype(np.float32) for d in "lr"}
        self.p |= {"out": rng.normal(0, 0.1, 2 * UNITS).astype(np.float32), "bias": np.zeros(1, np.float32)}

    def _run(self, x: np.ndarray, there: np.ndarray, d: str, keep: list | None = None) -> np.ndarray:
        """States of one direction over ``x`` (pages, blocks, SIZE); past a
        page's last block the state stays as it is."""
        pages, length, _ = x.shape
        w, inputs = self.p[f"w{d}"], x @ self.p[f"w{d}"][:SIZE] + self.p[f"b{d}"]
        h = c = np.zeros((pages, UNITS), np.float32)
        out = np.zeros((pages, length, UNITS), np.float32)
        for t in range(length) if d == "l" else range(length - 1, -1, -1):
            gates = inputs[:, t] + h @ w[SIZE:]
            i, f, o = (_sigmoid(gates[:, k * UNITS:(k + 1) * UNITS]) for k in range(3))
            g = np.tanh(gates[:, 3 * UNITS:])
            on = there[:, t, None]
            new_c = np.where(on, f * c + i * g, c)
            new_h = np.where(on, o * np.tanh(new_c), h)
            if keep is not None:
                keep.append((t, h, c, i, f, o, g, new_c, on))
            h, c = new_h, new_c
            out[:, t] = h
        return out

    def label(self, x: np.ndarray, there: np.ndarray) -> np.ndarray:
        """Probability of main text for each block."""
        both = np.concatenate([self._run(x, there, d) for d in "lr"], axis=2)
        return _sigmoid(both @ self.p["out"] + self.p["bias"])

    def gradients(self, x: np.ndarray, there: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over blocks with a label (``y`` >= 0)."""
        kept: dict[str, list] = {"l": [], "r": []}
        both = np.concatenate([self._run(x, there, d, kept[d]) for d in "lr"], axis=2)
        known = there & (y >= 0)
        error = np.where(known, _sigmoid(both @ self.p["out"] + self.p["bias"]) - y, 0) / max(1, known.sum())
        found = {"out": np.einsum("pb,pbu->u", error, both), "bias": error.sum(keepdims=True).reshape(1)}
        for n, d in enumerate("lr"):
            w = self.p[f"w{d}"]
            found[f"w{d}"], found[f"b{d}"] = np.zeros_like(w), np.zeros(4 * UNITS, np.float32)
            dh = dc = np.zeros((len(x), UNITS), np.float32)
            for t, h, c, i, f, o, g, new_c, on in reversed(kept[d]):
                dh = dh + error[:, t, None] * self.p["out"][n * UNITS:(n + 1) * UNITS]
                squashed = np.tanh(new_c)
                inner = dc + dh * o * (1 - squashed ** 2)
                gates = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f),
                                        dh * squashed * o * (1 - o), inner * i * (1 - g ** 2)], axis=1) * on
                found[f"w{d}"][:SIZE] += x[:, t].T @ gates
                found[f"w{d}"][SIZE:] += h.T @ gates
                found[f"b{d}"] += gates.sum(axis=0)
                dh = np.where(on, gates @ w[SIZE:].T, dh)
                dc = np.where(on, inner * f, dc)
        return found

    def fit(self, windows: list[Window]) -> None:
        """Learn from the pages' own tags, by Adam."""
        rng = np.random.default_rng(1)
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.p.items()}
        windows, step = sorted(windows, key=lambda w: len(w.labels)), 0
        for _ in range(EPOCHS):
            for first in rng.permutation(range(0, len(windows), BATCH)):
                own = windows[first:first + BATCH]
                x, there = _stack([w.vectors for w in own])
                y = np.full(there.shape, -1)
                for k, window in enumerate(own):
                    y[k, :len(window.labels)] = window.labels
                    if rng.random() < 0.5:
                        x[k, :len(window.labels), :PATH_SIZE] = window.hidden
                step += 1
                for name, slope in self.gradients(x, there, y).items():
                    mean, square = moments[name]
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope ** 2 - square)
                    self.p[name] -= 0.02 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)


def _stack(vectors: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(v) for v in vectors])
    x = np.zeros((len(vectors), max(1, sizes.max()), SIZE), np.float32)
    for k, v in enumerate(vectors):
        x[k, :len(v)] = v
    return x, np.arange(x.shape[1]) < sizes[:, None]


def _cut_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, page in zip(batch.column("_k"), batch.column("html"), strict=True):
            rows = [(key.as_py(), n, w.vectors.tobytes(), w.hidden.astype(np.uint8).tobytes(), w.labels.tobytes())
                    for n, w in enumerate(_windows(blocks_of(page.as_py())))]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.binary()] * 3), strict=True)],
                    ["_k", "n", "vectors", "hidden", "labels"])


def _sample(pages: DataFrame) -> list[Window]:
    """Windows of the distinct pages with the least hashes."""
    hashed = pages.where("html is not null").select(F.xxhash64("html").alias("_k"), "html")
    least = [r[0] for r in hashed.select("_k").distinct().orderBy("_k").limit(SAMPLE_WINDOWS).collect()]
    windows = (hashed.where(F.col("_k").isin(least)).distinct()
               .mapInArrow(_cut_windows, "_k bigint, n int, vectors binary, hidden binary, labels binary")
               .orderBy("_k", "n").limit(SAMPLE_WINDOWS))
    return [Window(np.frombuffer(r["vectors"], np.float32).reshape(-1, SIZE),
                   np.frombuffer(r["hidden"], np.uint8).reshape(-1, PATH_SIZE),
                   np.frombuffer(r["labels"], np.int8)) for r in windows.collect()]


def _extract(weights: dict[str, np.ndarray] | None):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = BlockLabeller()
        labeller.p = weights or labeller.p
        for batch in batches:
            for part in (batch.slice(k, 512) for k in range(0, batch.num_rows, 512)):
                pages = [blocks_of(t.as_py() or "") for t in part.column("html")]
                texts = ["\n\n".join(b.text for b in page) for page in pages]
                order = sorted((k for k, p in enumerate(pages) if p), key=lambda k: len(pages[k]))
                at = 0
                while weights and at < len(order):
                    # Pages of like length together, and few long ones at once.
                    own = [k for k in order[at:at + 64] if len(pages[k]) <= 2 * len(pages[order[at]]) + 8]
                    own = own[:max(1, 20_000 // len(pages[own[-1]]))]
                    main = labeller.label(*_stack([_vectors(pages[k]) for k in own])) >= 0.5
                    for k, held in zip(own, main, strict=True):
                        texts[k] = "\n\n".join(b.text for b, yes in zip(pages[k], held, strict=False) if yes)
                    at += len(own)
                yield part.drop_columns(["html"]).append_column("text", pa.array(texts, pa.string()))
    return extract


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``html`` replaced by ``text``, its main text: blocks with
    single spaces, joined by blank lines.

    The labeller learns from a sample of the same pages, chosen by a hash of
    the page; of long pages it reads some windows. Null and empty pages give an empty text, repeated rows the same
    one. If no page tells main text from other text by its tags, all text is
    kept but that of scripts, styles and form fields.
    """
    prepare(pages.sparkSession)
    known = _sample(pages)
    weights = None
    if {0, 1} <= {int(label) for w in known for label in np.unique(w.labels)}:
        labeller = BlockLabeller()
        labeller.fit(known)
        weights = labeller.p
    keep = [c for c in pages.columns if c not in ("html", "text")]
    schema = pages.select(*keep, F.lit("").alias("text")).schema
    return pages.select(*keep, "html").mapInArrow(_extract(weights), schema)


def main_text_report(spark, data_dir: str) -> DataFrame:
    """The main text of every page."""
    from quire.sources.tables import read_table
    found = extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
