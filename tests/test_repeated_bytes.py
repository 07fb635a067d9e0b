"""Repeated parts of files against plain Python, and chunks that stay in place
when a line is inserted."""

import os
import random

import pyarrow.parquet as pq
import pytest

from quire.operators import repeated_bytes


def _direct(content):
    """Chunks of a file, from the number that its latest 48 bytes make."""
    chunks, begin, number = [], 0, 0
    for k, byte in enumerate(content):
        number = (number * 256 + byte) % 256**48
        if k >= 47 and number % 1021 == 0:
            chunks.append(content[begin:k + 1])
            begin = k + 1
    return chunks + [content[begin:]] * (begin < len(content))


def test_chunks_of_long_and_changed_files(monkeypatch):
    content = random.Random(2).randbytes(60_000)
    ends = [len(c) for c in _direct(content)]
    found = repeated_bytes.chunk_ends(content)
    assert [b - a for a, b in zip([0, *found], found)] == ends
    monkeypatch.setattr(repeated_bytes, "PART", 100)
    assert repeated_bytes.chunk_ends(content) == found
    changed = _direct(content[:30_000] + b"one more line\n" + content[30_000:])
    assert len(set(changed) - set(_direct(content))) <= 3
    assert repeated_bytes.chunk_ends(b"short") == [5]
