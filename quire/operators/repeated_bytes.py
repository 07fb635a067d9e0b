"""How much of each file repeats earlier files.

Files are cut into chunks where their content says so, not at fixed places. An
inserted line then changes only the chunks around it, and all others are found
again in the next version of the file.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.arrow import record_batches
from quire.session import prepare, spread, stored
from quire.sources.landing import eligible_files

#: A chunk ends where the last ``WINDOW`` bytes, as one number, are divisible by
#: the prime ``DIVISOR``, so chunks have about as many bytes as that.
WINDOW, DIVISOR = 48, 1021
#: Bytes looked at together.
PART = 1 << 20

_POWERS = np.array([pow(256, k, DIVISOR) for k in range(DIVISOR - 1)])
_INVERSE = np.array([pow(256, -k, DIVISOR) for k in range(DIVISOR - 1)])

_SCHEMA = pa.schema([("source", pa.string()), ("file_id", pa.int64()), ("modified_at", pa.timestamp("us", "UTC")),
                     ("chunk", pa.binary()), ("times", pa.int64()), ("bytes", pa.int64())])


def chunk_ends(content: bytes) -> list[int]:
    """Ends of the chunks of a file. The number that the last bytes make is the
    difference of two running sums, in which each byte is worth a power of 256
    by its place."""
    ends: list[int] = []
    for at in range(0, len(content), PART):
        begin = max(0, at - WINDOW + 1)
        data = np.frombuffer(content, np.uint8, min(at + PART, len(content)) - begin, begin)
        place = np.arange(len(data)) % (DIVISOR - 1)
        sums = np.append(0, np.cumsum(data * _INVERSE[place]))
        number = (sums[WINDOW:] - sums[:-WINDOW]) * _POWERS[place[WINDOW - 1:]] % DIVISOR
        ends += (np.flatnonzero(number == 0) + begin + WINDOW).tolist()
    return ends if ends and ends[-1] == len(content) else [*ends, len(content)]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for source, file_id, modified_at, content in zip(*(batch.column(k) for k in range(4)), strict=True):
            data, times, sizes, begin = memoryview(content.as_buffer()), Counter(), {}, 0
            for end in chunk_ends(data):
                digest = blake2b(data[begin:end], digest_size=20).digest()
                times[digest] += 1
                sizes[digest] = end - begin
                begin = end
            yield from ((source.as_py(), file_id.as_py(), modified_at.as_py(), d, n, n * sizes[d]) for d, n in times.items())


def repeated_bytes(tables: dict[str, DataFrame]) -> DataFrame:
    """Per non-empty CSV file of the given tables: ``source`` (its table's
    name), ``file_id``, ``length``, number of ``chunks``, and
    ``repeated_bytes``, the length of those chunks that an earlier file holds.
    Files are in order of time, then source, then id.

    Each chunk is counted for the first file that holds it, as a minimum over
    files, and what is left of a file is repeated. So a chunk that stands in
    very many files needs no join.
    """
    files = reduce(DataFrame.unionByName, [
        eligible_files(files).select(F.lit(name).alias("source"), "file_id", "modified_at", "content")
        for name, files in tables.items()])
    prepare(files.sparkSession)
    chunks = stored(spread(files).mapInArrow(
        lambda batches: record_batches(_chunks(batches), _SCHEMA),
        "source string, file_id bigint, modified_at timestamp, chunk binary, times bigint, bytes bigint"), "chunks")
    first = chunks.groupBy("chunk").agg(F.min(F.struct("modified_at", "source", "file_id", "bytes")).alias("first"))
    new = first.groupBy("first.source", "first.file_id").agg(F.sum("first.bytes").alias("new"))
    whole = chunks.groupBy("source", "file_id").agg(F.sum("bytes").alias("length"), F.sum("times").alias("chunks"))
    return whole.join(new, ["source", "file_id"], "left").select(
        "source", "file_id", "length", "chunks", (F.col("length") - F.coalesce("new", F.lit(0))).alias("repeated_bytes"))
