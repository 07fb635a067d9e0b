"""Word shingles of texts as 64-bit hashes, for near-duplicate work.

Words are runs of anything but ASCII white space, with A-Z lower-cased. A
text's set holds its distinct five-word shingles; a text of fewer words, but
not none, has its whole word sequence as the one element. Hashes do not
depend on the process or machine, so they can be compared across executors.

A batch of texts is hashed at once: each byte is worth a random 64-bit number
times a power of an odd multiplier, so a word's hash is a difference of two
running sums, shifted back to the start of the word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 18

_MULTIPLIER = 0x9E3779B97F4A7C15
_rng = np.random.default_rng(7)
_WORTH = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_WORTH[65:91] = _WORTH[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, up to n. Only
    those for parts of the usual size are kept."""
    usual = 2 * CHUNK_BYTES
    known = _powers if n < usual else {}
    if not known:
        for name, base in (("up", _MULTIPLIER), ("down", pow(_MULTIPLIER, -1, 1 << 64))):
            factors = np.full(max(n + 1, usual), base, np.uint64)
            factors[0] = 1
            known[name] = np.cumprod(factors, dtype=np.uint64)
    return known["up"], known["down"]


def chunks(texts: Iterable[bytes | None]) -> Iterator[list[bytes]]:
    """The texts in lists of about ``CHUNK_BYTES``; an empty text for none."""
    chunk, size = [], 0
    for text in texts:
        text = text or b""
        if chunk and size + len(text) > CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text) + 1
    if chunk:
        yield chunk


def parts(data: np.ndarray, apart: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """``data`` in parts of about ``CHUNK_BYTES`` with their places, so that a
    very long text needs no more memory than others. Parts end only at bytes
    that stand between words (``apart``, a flag for each byte value)."""
    at = 0
    while at < len(data):
        end = at + CHUNK_BYTES
        while end < len(data):
            gaps = np.flatnonzero(apart[data[end:end + 4096]])
            if len(gaps):
                end += int(gaps[0])
                break
            end += 4096
        yield at, data[at:end]
        at = end


def byte_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of what bytes are worth, and factors: the hash of bytes
    ``a`` to ``b`` is the difference of the sums at both, times the factor at
    ``a``, wherever in the data they stand."""
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_WORTH[data] * up[:len(data)], out=sums[1:])
    return sums, down


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and the words in each."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    hashes, places = [], []
    for at, part in parts(data, _SPACE):
        edges = np.flatnonzero(np.diff(_SPACE[part], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        sums, down = byte_sums(part)
        hashes.append(mix((sums[ends] - sums[starts]) * down[starts]))
        places.append(starts + at)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(np.concatenate(places), text_ends), prepend=0)
    return np.concatenate(hashes), counts


def shingle_sets(texts: Iterable[bytes | None]) -> Iterator[np.ndarray]:
    """For each UTF-8 text, its sorted distinct shingle hashes (uint64);
    an empty array for a text without words."""
    multiplier = np.uint64(_MULTIPLIER)
    for chunk in chunks(texts):
        words, counts = _word_hashes(chunk)
        full = np.full(max(0, len(words) - SHINGLE_WORDS + 1), SHINGLE_WORDS, np.uint64)
        for k in range(SHINGLE_WORDS):
            full = (full ^ (full >> np.uint64(32))) * multiplier + words[k:k + len(full)]
        full = mix(full)
        at = 0
        for n in counts.tolist():
            if n >= SHINGLE_WORDS:
                found = np.sort(full[at:at + n - SHINGLE_WORDS + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif n:
                whole = np.array([n], np.uint64)
                for k in range(at, at + n):
                    whole = (whole ^ (whole >> np.uint64(32))) * multiplier + words[k:k + 1]
                yield mix(whole)
            else:
                yield np.empty(0, np.uint64)
            at += n
