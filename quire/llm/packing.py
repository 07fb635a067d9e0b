"""Packing of documents into training sequences, in their order.

Documents are tokenized and laid end to end. Dynamic programming then chooses
where to cut the stream into windows of at most ``SEQUENCE`` tokens, so that
padding plus penalties for cut documents is least. A cut between documents is
free, one between sentences is cheap, any other is dear. The best earlier cut
for each position comes from a monotone queue, so the work is linear.

Every partition is packed on its own, in pieces of bounded size. Its last
tokens, too few for a sequence, go to sequences of a power of two in length,
which need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.token_ids import token_ids
from quire.session import prepare

SEQUENCE = 2048
END_OF_DOCUMENT = 1
#: Penalties in tokens of padding.
SENTENCE_CUT, OTHER_CUT = 4, 24
#: Without a sentence's end for so many tokens, a cut may go anywhere this far apart.
STRIDE = 64
#: Tokens that are packed at a time.
SPAN = 1 << 20

PACKED = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def best_cuts(places: np.ndarray, penalties: np.ndarray) -> list[int]:
    """Ends of the windows over a stream that may be cut at ``places`` (the
    last is its end) at the cost of ``penalties``. Places are at most
    ``SEQUENCE`` apart."""
    places, penalties = [0, *places.tolist()], [0, *penalties.tolist()]
    before = [0] * len(places)
    queue: deque[tuple[int, int, int]] = deque([(0, 0, 0)])  # (cost + place, place, number)
    for k in range(1, len(places)):
        place = places[k]
        while queue[0][1] < place - SEQUENCE:
            queue.popleft()
        before[k] = queue[0][2]
        total = queue[0][0] + SEQUENCE + penalties[k]
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, place, k))
    cuts, k = [], len(places) - 1
    while k:
        cuts.append(places[k])
        k = before[k]
    return cuts[::-1]


def _places(ids: np.ndarray, ends: np.ndarray, sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a stream may be cut, and the penalties. ``ends``: of documents."""
    cost = np.zeros(len(ids) + 1, np.int64)
    cost[1:][sentence[np.minimum(ids, len(sentence) - 1)]] = SENTENCE_CUT
    cost[STRIDE::STRIDE] = np.where(cost[STRIDE::STRIDE], cost[STRIDE::STRIDE], OTHER_CUT)
    cost[ends] = -1
    places = np.flatnonzero(cost)
    return places, np.maximum(cost[places], 0)


def _rest(length: int) -> list[int]:
    """``length`` as powers of two, the largest first."""
    return [1 << k for k in reversed(range(length.bit_length())) if length >> k & 1]


def _pack(path: str):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_ids(path)
        sentence = np.zeros(tokens.tokenizer.get_vocab_size() + 1, bool)
        sentence[tokens.sentence_ends()] = True
        task = TaskContext.get()
        sequence = (task.partitionId() if task else 0) << 36
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        waiting: list[tuple[int | None, int, bytes]] = []  # (doc_id, tokens before, ids)

        def cut(last: bool) -> pa.RecordBatch:
            nonlocal sequence, waiting
            data = b"".join(w[2][4 * w[1]:] for w in waiting)
            ids = np.frombuffer(data, "<u4")
            ends = np.cumsum([len(w[2]) // 4 - w[1] for w in waiting])
            windows = best_cuts(*_places(ids, ends, sentence))
            if not last or len(windows) > 1 or len(ids) < SEQUENCE:
                at = windows[-2] if len(windows) > 1 else 0
                windows = windows[:-1] + ([at + x for x in np.cumsum(_rest(len(ids) - at)).tolist()] if last else [])
            rows, k, at = [], 0, 0
            for window in windows:
                begin = at
                while at < window:
                    doc_id, start, own = waiting[k]
                    size = min(window - at, len(own) // 4 - start)
                    rows.append((doc_id, start, size, zlib.crc32(memoryview(own)[4 * start:4 * (start + size)]),
                                 len(own) // 4, sequence, at - begin))
                    at += size
                    waiting[k] = (doc_id, start + size, own)
                    k += start + size == len(own) // 4
                sequence += 1
            waiting = waiting[k:]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                              [f.split()[0] for f in PACKED.split(", ")])

        held = 0
        for batch in batches:
            for part in (batch.slice(k, 256) for k in range(0, batch.num_rows, 256)):
                for doc_id, ids in zip(part.column("doc_id").to_pylist(),
                                       tokens.encode(part.column("text").to_pylist()), strict=True):
                    waiting.append((doc_id, 0, ids + end))
                    held += len(ids) // 4 + 1
                if held > SPAN:
                    yield cut(False)
                    held = sum(len(w[2]) // 4 - w[1] for w in waiting)
        if waiting:
            yield cut(True)
    return pack


def pack_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack every row of ``documents`` (``doc_id``, ``text``; others are
    ignored) into sequences, tokenized by the file ``tokenizer`` (default: the
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names).

    A document's ids are those of its text and then the end mark 1, so a null
    or empty text is one token. Returns a row for each piece of a document:
    ``doc_id``, ``start`` (ids before it), ``length``, ``ids_crc32`` (of its
    ids as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Repeated rows are packed each; a null
    ``doc_id`` stays null. An empty table gives no rows.
    """
    prepare(documents.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(_pack(path), PACKED)


def packing_report(spark, data_dir: str) -> DataFrame:
    """The pieces of every document in packed sequences."""
    from quire.sources.tables import read_table
    return pack_documents(read_table(spark, data_dir, "documents"))
